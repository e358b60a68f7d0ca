"""Staging: one typed, cleaned frame per raw extract, one row per raw row.

Every text field is trimmed of spaces first. Times become zone-less
timestamps, money two-place decimals, counts integers; blank text becomes NULL
only where a typed value needs it. Casts are strict: malformed text fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    blank_to_null,
    clean,
    lower_text,
    to_int,
    to_money,
    to_ts,
    upper_text,
)


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean("order_id").alias("order_id"),
        clean("customer_id").alias("customer_id"),
        lower_text("order_status").alias("order_status"),
        to_ts("order_purchase_timestamp").alias("purchased_at"),
        to_ts("order_approved_at").alias("approved_at"),
        to_ts("order_delivered_carrier_date").alias("delivered_carrier_at"),
        to_ts("order_delivered_customer_date").alias("delivered_customer_at"),
        to_ts("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean("customer_id").alias("customer_id"),
        clean("customer_unique_id").alias("customer_unique_id"),
        clean("customer_zip_code_prefix").alias("zip_prefix"),
        lower_text("customer_city").alias("city"),
        upper_text("customer_state").alias("state"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean("order_id").alias("order_id"),
        to_int("order_item_id").alias("order_item_id"),
        clean("product_id").alias("product_id"),
        clean("seller_id").alias("seller_id"),
        to_ts("shipping_limit_date").alias("shipping_limit_at"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean("order_id").alias("order_id"),
        to_int("payment_sequential").alias("payment_sequential"),
        lower_text("payment_type").alias("payment_type"),
        to_int("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def stg_reviews(raw: DataFrame) -> DataFrame:
    """Reviews keep every row, including review ids shared by several orders."""
    return raw.select(
        clean("review_id").alias("review_id"),
        clean("order_id").alias("order_id"),
        to_int("review_score").alias("review_score"),
        blank_to_null("review_comment_title").alias("review_comment_title"),
        blank_to_null("review_comment_message").alias("review_comment_message"),
        to_ts("review_creation_date").alias("review_created_at"),
        to_ts("review_answer_timestamp").alias("review_answered_at"),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean("seller_id").alias("seller_id"),
        clean("seller_zip_code_prefix").alias("zip_prefix"),
        lower_text("seller_city").alias("city"),
        upper_text("seller_state").alias("state"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Every point is kept, exact repeats included; coordinates become doubles."""
    return raw.select(
        clean("geolocation_zip_code_prefix").alias("zip_prefix"),
        blank_to_null("geolocation_lat").cast("double").alias("lat"),
        blank_to_null("geolocation_lng").cast("double").alias("lng"),
        lower_text("geolocation_city").alias("city"),
        upper_text("geolocation_state").alias("state"),
    )


def stg_category_translation(raw: DataFrame) -> DataFrame:
    return raw.select(
        lower_text("product_category_name").alias("category_pt"),
        lower_text("product_category_name_english").alias("category_en"),
    )


def stg_state_region(raw: DataFrame) -> DataFrame:
    """State lookup, trimmed; state upper case, region kept as written."""
    return raw.select(
        upper_text("state").alias("state"),
        clean("state_name").alias("state_name"),
        clean("region").alias("region"),
    )


def stg_products(raw: DataFrame, translation: DataFrame, patch: DataFrame) -> DataFrame:
    """Products with typed sizes and the category translated through lookup plus patch.

    The lookup is the translation rows followed by the patch rows, not
    deduplicated: a category present in both lookups yields its products twice,
    as the warehouse always has. A missing or blank category becomes 'unknown'
    in both languages; a category with no translation keeps a NULL English name.
    The lookup is a fixed-size table, so the join is planned as a broadcast.
    """
    lookup = stg_category_translation(translation).unionByName(stg_category_translation(patch))
    category = blank_to_null("product_category_name")
    base = raw.select(
        clean("product_id").alias("product_id"),
        F.lower(category).alias("_category"),
        to_int("product_name_lenght").alias("name_length"),
        to_int("product_description_lenght").alias("description_length"),
        to_int("product_photos_qty").alias("photos_qty"),
        to_int("product_weight_g").alias("weight_g"),
        to_int("product_length_cm").alias("length_cm"),
        to_int("product_height_cm").alias("height_cm"),
        to_int("product_width_cm").alias("width_cm"),
    )
    joined = base.join(
        lookup.withColumnRenamed("category_pt", "_lookup_pt"),
        base["_category"] == F.col("_lookup_pt"),
        "left",
    )
    return joined.select(
        "product_id",
        F.coalesce(F.col("_category"), F.lit("unknown")).alias("category_pt"),
        F.when(F.col("_category").isNull(), F.lit("unknown"))
        .otherwise(F.col("category_en"))
        .alias("category_en"),
        "name_length",
        "description_length",
        "photos_qty",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )
