"""Per-key roll-ups of the staged child tables.

Each roll-up is one hash aggregate, so Spark combines partial results on the
map side before the shuffle; a hot key (one seller with many items, one zip
with many points) never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import count_where, ts_micros

# Inclusive bounding box of the country, used to drop misplaced points.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)

# Reference SQL (DuckDB, raw extracts registered as views) for order_items_rollup.
ORDER_ITEMS_ROLLUP_SQL = """
SELECT trim(order_id, ' ') AS order_id,
       count(*) AS items_count,
       count(DISTINCT trim(seller_id, ' ')) AS sellers_count,
       CAST(sum(CAST(NULLIF(trim(price, ' '), '') AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS items_value,
       CAST(sum(CAST(NULLIF(trim(freight_value, ' '), '') AS DECIMAL(10,2))) AS DECIMAL(20,2))
           AS freight_value
FROM order_items
GROUP BY 1
"""

# Reference SQL (DuckDB, raw extracts registered as views) for order_payments_rollup.
ORDER_PAYMENTS_ROLLUP_SQL = """
WITH p AS (
  SELECT trim(order_id, ' ') AS order_id,
         CAST(NULLIF(trim(payment_sequential, ' '), '') AS INTEGER) AS seq,
         lower(trim(payment_type, ' ')) AS ptype,
         CAST(NULLIF(trim(payment_installments, ' '), '') AS INTEGER) AS inst,
         CAST(NULLIF(trim(payment_value, ' '), '') AS DECIMAL(10,2)) AS val
  FROM order_payments
)
SELECT order_id,
       CAST(sum(val) AS DECIMAL(20,2)) AS payment_value,
       max(inst) AS max_installments,
       count(*) AS payment_rows,
       arg_min(ptype, ROW(val IS NULL, -val, seq IS NULL, seq)) AS payment_type_primary
FROM p
GROUP BY order_id
"""

# Reference SQL (DuckDB, raw extracts registered as views) for zip_centroids.
ZIP_CENTROIDS_SQL = """
WITH pts AS (
  SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix,
         CAST(NULLIF(trim(geolocation_lat, ' '), '') AS DOUBLE) AS lat,
         CAST(NULLIF(trim(geolocation_lng, ' '), '') AS DOUBLE) AS lng
  FROM geolocation
)
SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng, count(*) AS n_points
FROM pts
WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -34
GROUP BY zip_prefix
"""


def order_items_rollup(items: DataFrame) -> DataFrame:
    """Per order: item rows, distinct sellers, and exact sums of price and freight."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.countDistinct("seller_id").alias("sellers_count"),
        F.sum("price").cast("decimal(20,2)").alias("items_value"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_value"),
    )


def order_payments_rollup(payments: DataFrame) -> DataFrame:
    """Per order: payment total, largest instalment count, rows and primary type.

    The primary type is the type of the single largest payment row, ties to the
    smallest sequence number; values are not summed by type first. ``min_by``
    over a (negated value, sequence) key keeps this a single aggregate.
    """
    key = F.struct(
        F.col("payment_value").isNull().alias("_no_value"),
        (-F.col("payment_value")).alias("_neg_value"),
        F.col("payment_sequential").isNull().alias("_no_seq"),
        F.col("payment_sequential").alias("_seq"),
    )
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.min_by("payment_type", key).alias("payment_type_primary"),
    )


def review_rank_key(answered: str = "review_answered_at", created: str = "review_created_at",
                    review_id: str = "review_id"):
    """Sort key whose minimum is the review to keep for an order.

    Latest answer time first, with an unanswered review ranking before every
    time; then latest creation time (NULL first likewise); then the smallest id.
    """
    return F.struct(
        F.col(answered).isNotNull().alias("_answered"),
        (-ts_micros(answered)).alias("_neg_answered"),
        F.col(created).isNotNull().alias("_created"),
        (-ts_micros(created)).alias("_neg_created"),
        F.col(review_id).isNull().alias("_no_id"),
        F.col(review_id).alias("_id"),
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per order: latest answered, then latest created, then smallest id.

    Expressed as ``min_by`` over a sort key rather than a ranking window, so
    the choice is a partial aggregate that tolerates orders with many reviews.
    ``has_review_comment`` looks at the message only.
    """
    picked = reviews.groupBy("order_id").agg(
        F.min_by(
            F.struct(
                "review_id",
                "review_score",
                "review_created_at",
                "review_answered_at",
                F.col("review_comment_message").isNotNull().alias("has_review_comment"),
            ),
            review_rank_key(),
        ).alias("r")
    )
    return picked.select(
        "order_id",
        "r.review_id",
        "r.review_score",
        "r.review_created_at",
        "r.review_answered_at",
        "r.has_review_comment",
    )


def zip_centroids(points: DataFrame, lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> DataFrame:
    """Mean position and point count per zip prefix, inside the bounding box only.

    Exact repeated points all count; a zip with no point inside disappears.
    The box is tested inside the aggregates: as a filter it would move below the
    staging and parse each coordinate's text again for every comparison.
    """
    inside = F.col("lat").between(*lat_range) & F.col("lng").between(*lng_range)
    means = points.groupBy("zip_prefix").agg(
        F.avg(F.when(inside, F.col("lat"))).alias("lat"),
        F.avg(F.when(inside, F.col("lng"))).alias("lng"),
        count_where(inside).alias("n_points"),
    )
    return means.where("n_points > 0")
