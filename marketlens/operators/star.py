"""Star schema: calendar, customer, seller and product dimensions and two facts.

Entity keys are natural keys; dimensions keep no history. Joins between the
order-grain frames all use ``order_id``, so after the roll-ups (which already
leave their output hash-partitioned by ``order_id``) the fact needs one
exchange per large input. Lookup tables (states, categories) are fixed-size and
small, so Spark's size-checked broadcast planning takes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import date_key, fractional_days, ts_micros

# Default calendar span of dim_date: start inclusive, end exclusive.
CALENDAR_START = dt.date(2016, 9, 1)
CALENDAR_END = dt.date(2019, 1, 1)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end) with calendar attributes (ISO week and weekday)."""
    n_days = (end - start).days
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return _calendar(spark.range(0, n_days, 1, numPartitions=1).select(day.alias("date_day")))


def _calendar(days: DataFrame) -> DataFrame:
    iso_weekday = (F.weekday("date_day") + 1).cast("int")
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        F.trunc("date_day", "month").alias("month_start"),
        F.weekofyear("date_day").alias("iso_week"),
        iso_weekday.alias("iso_weekday"),
        F.date_format("date_day", "EEEE").alias("weekday_name"),
        iso_weekday.isin(6, 7).alias("is_weekend"),
    )


def dim_date_for(orders: DataFrame) -> DataFrame:
    """The planned calendar, one row per day, longer where orders were placed outside it.

    It then starts with the month of the first purchase or ends with the month
    of the last, so that every order finds its day.
    """
    bounds = orders.agg(F.to_date(F.min("purchased_at")).alias("_lo"), F.to_date(F.max("purchased_at")).alias("_hi"))
    days = bounds.select(F.explode(F.sequence(
        F.least(F.lit(CALENDAR_START), F.trunc("_lo", "month")),
        F.greatest(F.lit(CALENDAR_END - dt.timedelta(days=1)), F.last_day("_hi")),
    )).alias("date_day"))
    return _calendar(days)


def dim_customer(customers: DataFrame, orders: DataFrame, regions: DataFrame,
                 centroids: DataFrame) -> DataFrame:
    """One row per person who placed an order, located by their latest order.

    The latest order is chosen with ``min_by`` over (latest purchase, smallest
    order id), inside the same aggregate that counts orders and finds the first
    and last dates: one shuffle on the person key, partial aggregation first.
    """
    person_orders = customers.join(orders, "customer_id", "inner")
    latest_key = F.struct(
        F.col("purchased_at").isNull().alias("_no_ts"),
        (-ts_micros("purchased_at")).alias("_neg_ts"),
        F.col("order_id").alias("_order_id"),
    )
    people = person_orders.groupBy(F.col("customer_unique_id").alias("customer_key")).agg(
        F.min_by(F.struct("zip_prefix", "city", "state"), latest_key).alias("loc"),
        F.to_date(F.min("purchased_at")).alias("first_order_date"),
        F.to_date(F.max("purchased_at")).alias("last_order_date"),
        F.count(F.lit(1)).alias("orders_count"),
        F.count(F.when(F.col("order_status") == "delivered", 1)).alias("delivered_orders_count"),
    )
    people = people.select(
        "customer_key", "loc.zip_prefix", "loc.city", "loc.state",
        "first_order_date", "last_order_date", "orders_count", "delivered_orders_count",
    )
    located = (
        people.join(regions.select("state", "region"), "state", "left")
        .join(centroids.select("zip_prefix", "lat", "lng"), "zip_prefix", "left")
    )
    return located.select(
        "customer_key", "zip_prefix", "city", "state", "region", "lat", "lng",
        "first_order_date", "last_order_date", "orders_count", "delivered_orders_count",
    )


def dim_seller(sellers: DataFrame, items: DataFrame, orders: DataFrame, regions: DataFrame,
               centroids: DataFrame) -> DataFrame:
    """One row per staged seller with region, position and first sale date (any status)."""
    first_sale = (
        items.select("order_id", "seller_id")
        .join(orders.select("order_id", "purchased_at"), "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.to_date(F.min("purchased_at")).alias("first_sale_date"))
    )
    joined = (
        sellers.join(regions.select("state", "region"), "state", "left")
        .join(centroids.select("zip_prefix", "lat", "lng"), "zip_prefix", "left")
        .join(first_sale, "seller_id", "left")
    )
    return joined.select(
        F.col("seller_id").alias("seller_key"), "zip_prefix", "city", "state", "region",
        "lat", "lng", "first_sale_date",
    )


def dim_product(products: DataFrame) -> DataFrame:
    """One row per staged product row, with volume when all three sizes are known."""
    volume = (
        F.col("length_cm").cast("bigint") * F.col("height_cm").cast("bigint")
        * F.col("width_cm").cast("bigint")
    )
    return products.select(
        F.col("product_id").alias("product_key"), "category_pt", "category_en", "weight_g",
        volume.alias("volume_cm3"), "photos_qty", "name_length", "description_length",
    )


FACT_ORDER_COLUMNS = [
    "order_id", "customer_key", "purchase_date_key", "order_status", "purchased_at",
    "approved_at", "delivered_carrier_at", "delivered_customer_at", "estimated_delivery_at",
    "items_count", "sellers_count", "items_value", "freight_value", "order_value",
    "payment_value", "payment_type_primary", "max_installments", "is_delivered",
    "delivery_days", "promised_days", "days_late", "is_late", "review_score", "is_one_star",
    "has_review_comment", "customer_state", "customer_region",
]


def fact_orders(orders: DataFrame, customers: DataFrame, items_rollup: DataFrame,
                payments_rollup: DataFrame, reviews_latest: DataFrame,
                regions: DataFrame) -> DataFrame:
    """One row per order with a known customer, with measures, durations and flags.

    Missing item measures become 0 while missing payments and reviews stay
    NULL. ``is_late`` and ``days_late`` exist only for delivered orders with a
    delivery time; ``promised_days`` is set for every order.
    """
    base = orders.join(
        customers.select(
            "customer_id", F.col("customer_unique_id").alias("customer_key"),
            F.col("state").alias("customer_state"),
        ),
        "customer_id",
        "inner",
    )
    joined = (
        base.join(items_rollup, "order_id", "left")
        .join(payments_rollup, "order_id", "left")
        .join(reviews_latest.select("order_id", "review_score", "has_review_comment"),
              "order_id", "left")
        .join(regions.select(F.col("state").alias("customer_state"),
                             F.col("region").alias("customer_region")),
              "customer_state", "left")
    )
    is_delivered = F.col("order_status") == "delivered"
    dated = is_delivered & F.col("delivered_customer_at").isNotNull()
    days_late = F.datediff(F.to_date("delivered_customer_at"), F.to_date("estimated_delivery_at"))
    items_value = F.coalesce(F.col("items_value"), F.lit(0).cast("decimal(20,2)"))
    freight_value = F.coalesce(F.col("freight_value"), F.lit(0).cast("decimal(20,2)"))
    out = joined.select(
        "order_id",
        "customer_key",
        date_key("purchased_at").alias("purchase_date_key"),
        "order_status",
        "purchased_at",
        "approved_at",
        "delivered_carrier_at",
        "delivered_customer_at",
        "estimated_delivery_at",
        F.coalesce(F.col("items_count"), F.lit(0).cast("bigint")).alias("items_count"),
        F.coalesce(F.col("sellers_count"), F.lit(0).cast("bigint")).alias("sellers_count"),
        items_value.alias("items_value"),
        freight_value.alias("freight_value"),
        (items_value + freight_value).cast("decimal(21,2)").alias("order_value"),
        "payment_value",
        "payment_type_primary",
        "max_installments",
        is_delivered.alias("is_delivered"),
        F.when(is_delivered, fractional_days("purchased_at", "delivered_customer_at"))
        .alias("delivery_days"),
        fractional_days("purchased_at", "estimated_delivery_at").alias("promised_days"),
        F.when(dated, days_late).alias("days_late"),
        F.when(dated, days_late > 0).alias("is_late"),
        "review_score",
        (F.col("review_score") == 1).alias("is_one_star"),
        "has_review_comment",
        "customer_state",
        "customer_region",
    )
    return out


def fact_order_items(items: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per item whose order is in the order fact, with the order's flags copied."""
    order_cols = facts.select(
        "order_id", "customer_key", "purchase_date_key", "order_status", "is_delivered",
        "is_late", "review_score",
    )
    joined = items.join(order_cols, "order_id", "inner")
    return joined.select(
        "order_id", "order_item_id", F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"), "customer_key", "purchase_date_key", "price",
        "freight_value", "shipping_limit_at", "order_status", "is_delivered", "is_late",
        "review_score",
    )
