-- Every customer's and seller's zip at its own centroid or that of the closest known number.
WITH points AS (
  SELECT trim(geolocation_zip_code_prefix, ' ') AS z, avg(geolocation_lat::DOUBLE) AS lat, avg(geolocation_lng::DOUBLE) AS lng
  FROM geolocation WHERE geolocation_lat::DOUBLE BETWEEN -34 AND 6 AND geolocation_lng::DOUBLE BETWEEN -74 AND -34 GROUP BY 1
), zips AS (SELECT trim(customer_zip_code_prefix, ' ') AS zip_prefix FROM order_customers UNION SELECT trim(seller_zip_code_prefix, ' ') FROM sellers)
SELECT zip_prefix, z AS known_zip, lat, lng FROM zips, points
QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY z <> zip_prefix, abs(z::INT - zip_prefix::INT), z::INT, z) = 1
