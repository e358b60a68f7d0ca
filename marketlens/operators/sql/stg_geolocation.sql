-- Every zip point, repeated ones included.
SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix, lower(trim(geolocation_city, ' ')) AS city,
       upper(trim(geolocation_state, ' ')) AS state, geolocation_lat::DOUBLE AS lat, geolocation_lng::DOUBLE AS lng
FROM geolocation
