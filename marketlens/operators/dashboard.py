"""Figures behind the dashboard pages and the insight memo.

All of them start from items as staged (order, seller, product, price) and join
the order fact once. Ratios are unrounded and NULL over zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    attach_scalars,
    count_where,
    exact_ratio,
    month_start,
    plain_ratio,
    seconds_between,
    sum_where,
)
from marketlens.operators.ranking import exact_quantiles, with_row_index
from marketlens.sources.store import stored_once

ALL = "ALL"
SECONDS_PER_DAY = 86400

# What the memo hopes to reach: one-star rate of late orders, and share of people who buy again.
VOUCHER_DROP = 0.08
REPEAT_GAIN = 0.01
REPEAT_FROM, REPEAT_UNTIL = "2017-09-01", "2018-09-01"


def product_categories(products: DataFrame) -> DataFrame:
    """One English category per product: the smallest, where a product has several rows."""
    return products.groupBy("product_key").agg(F.min("category_en").alias("category"))


def dashboard_kpis(items: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Headline figures for every choice of month, region and category, 'ALL' included.

    Items are first summed per order and category choice, then orders per
    person and choice, so no distinct counts are needed and a person with very
    many orders is combined before the shuffle.
    """
    orders = facts.where("is_delivered").select(
        "order_id", "customer_key", F.date_format("purchased_at", "yyyy-MM").alias("year_month"),
        "customer_region", "is_late", "review_score")

    def with_all(frame: DataFrame, name: str) -> DataFrame:
        return frame.withColumn(name, F.explode(F.array(F.col(name), F.lit(ALL))))

    baskets = (with_all(items.join(product_categories(products), "product_key", "left"), "category")
               .groupBy("order_id", "category").agg(F.sum("price").alias("gmv"))
               .join(orders, "order_id"))
    choices = ["year_month", "customer_region", "category"]
    people = with_all(with_all(baskets, "year_month"), "customer_region").groupBy(*choices, "customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv"),
        count_where(~F.col("is_late")).alias("on_time"), F.count("is_late").alias("dated"),
        F.sum("review_score").alias("scores"), F.count("review_score").alias("reviews"))
    cells = people.groupBy(*choices).agg(
        F.sum("orders").alias("orders"), F.count("customer_key").alias("customers"),
        count_where(F.col("customer_key").isNotNull() & (F.col("orders") >= 2)).alias("repeaters"),
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"),
        *[F.sum(name).alias(name) for name in ("on_time", "dated", "scores", "reviews")])
    return cells.select(
        *choices, "orders", "customers", plain_ratio("repeaters", "customers").alias("repeat_rate"), "gmv",
        F.round(exact_ratio("gmv", "orders"), 2).cast("decimal(20,2)").alias("aov"),
        plain_ratio("on_time", "dated").alias("on_time_rate"), plain_ratio("scores", "reviews").alias("avg_review"))


def seller_detail_monthly(items: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each seller's months: sales, rank, lateness and reviews beside the marketplace, and the leading category."""
    orders = facts.where("is_delivered").select(
        "order_id", month_start("purchased_at").alias("month_start"), "is_late", "review_score")
    keys = ["seller_key", "month_start"]
    lines = (items.join(product_categories(products), "product_key", "left").join(orders, "order_id")
             .groupBy(*keys, "order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
             .agg(F.sum("price").alias("price"), F.first("is_late").alias("is_late"),
                  F.first("review_score").alias("review_score")))
    leading = lines.groupBy(*keys, "category").agg(F.sum("price").alias("price")).groupBy(*keys).agg(
        F.min_by("category", F.struct(-F.col("price"), "category")).alias("top_category"))
    sales = lines.groupBy(*keys, "order_id").agg(
        F.sum("price").alias("price"), F.first("is_late").alias("is_late"), F.first("review_score").alias("review_score"))
    months = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(20,2)").alias("gmv"),
        count_where(F.col("is_late")).alias("late"), F.count("is_late").alias("dated"),
        F.sum("review_score").alias("scores"), F.count("review_score").alias("reviews"))
    months = stored_once(months.join(leading, keys), "seller_months")
    # A month's amounts are numbered by range, so that no task has to sort all of its sellers.
    amounts = with_row_index(months.select(F.col("month_start").alias("month"), F.col("gmv").alias("amount")).distinct(),
                             [F.col("month").asc(), F.col("amount").desc()], out="place")
    market = months.groupBy("month_start").agg(
        plain_ratio(F.sum("late"), F.sum("dated")).alias("marketplace_late_rate"),
        plain_ratio(F.sum("scores"), F.sum("reviews")).alias("marketplace_avg_review")).join(
        amounts.groupBy(F.col("month").alias("month_start")).agg(F.min("place").alias("first")), "month_start")
    same = (F.col("month_start") == F.col("month")) & F.col("gmv").eqNullSafe(F.col("amount"))
    return months.join(amounts, same).join(F.broadcast(market), "month_start").select(  # one row a month
        *keys, "orders", "gmv", (F.col("place") - F.col("first") + 1).cast("int").alias("gmv_rank"),
        plain_ratio("late", "dated").alias("late_rate"), plain_ratio("scores", "reviews").alias("avg_review"),
        "marketplace_late_rate", "marketplace_avg_review", "top_category")


def delivery_stage_times(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Mean days in approval, handling and transit of late and on-time orders per region.

    Only orders whose four times are known and in order are timed.
    """
    deadlines = items.groupBy("order_id").agg(F.max("shipping_limit_at").alias("deadline"))
    times = ["purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at"]
    steps = list(zip(times, times[1:]))
    in_order = reduce(Column.__and__, [F.col(a) <= F.col(b) for a, b in steps])
    dated = facts.where(F.col("is_late").isNotNull()).join(deadlines, "order_id", "left").withColumn("timed", in_order)
    totals = dated.groupBy("customer_region", "is_late").agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("timed")).alias("timed_orders"),
        *[sum_where(seconds_between(a, b), F.col("timed")).alias(f"to_{b}") for a, b in steps],
        count_where(F.col("timed") & (F.col("delivered_carrier_at") > F.col("deadline"))).alias("missed"),
        count_where(F.col("timed") & F.col("deadline").isNotNull()).alias("with_deadline"))
    days = F.col("timed_orders") * SECONDS_PER_DAY
    return totals.select(
        "customer_region", "is_late", "orders", "timed_orders",
        plain_ratio("to_approved_at", days).alias("avg_approval_days"),
        plain_ratio("to_delivered_carrier_at", days).alias("avg_handling_days"),
        plain_ratio("to_delivered_customer_at", days).alias("avg_transit_days"),
        plain_ratio("missed", "with_deadline").alias("missed_deadline_rate"))


def memo_impact(facts: DataFrame, sales: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Reach and effect of the memo's four recommendations.

    ``sales`` holds delivered seller-orders and ``scorecard`` the ranked
    sellers. An effect is the change in cases if the rate moves to its target.
    """
    late, dated, reviewed = F.col("is_late"), F.col("is_late").isNotNull(), F.col("review_score").isNotNull()
    northeast = F.coalesce(F.col("customer_region") == "Northeast", F.lit(False))
    counts = facts.agg(
        count_where(late & reviewed).alias("late_reviewed"),
        count_where(late & (F.col("review_score") == 1)).alias("late_one_star"),
        count_where(dated & reviewed).alias("dated_reviewed"), F.count("is_late").alias("dated"),
        count_where(dated & northeast).alias("northeast"), count_where(late & northeast).alias("northeast_late"),
        count_where(dated & ~northeast).alias("elsewhere"), count_where(late & ~northeast).alias("elsewhere_late"))
    ranked = scorecard.withColumn("rate", plain_ratio("late_orders", "orders_with_delivery_date"))
    worst = F.col("late_decile") == 10
    sellers = attach_scalars(attach_scalars(
        ranked.agg(sum_where("late_orders", worst).alias("late"),
                   F.coalesce(sum_where("orders_with_delivery_date", worst), F.lit(0)).alias("dated")),
        exact_quantiles(ranked, "rate", [0.5], names=["median"])), sales.agg(F.count("is_late").alias("market")))
    people = (facts.where(F.col("is_delivered") & (F.col("purchased_at") >= REPEAT_FROM)
                          & (F.col("purchased_at") < REPEAT_UNTIL))
              .groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("items_value").alias("value"))
              .agg(F.count(F.lit(1)).alias("people"), count_where(F.col("orders") >= 2).alias("repeaters"),
                   plain_ratio(F.sum("value"), F.sum("orders")).alias("order_value")))

    def row(source: DataFrame, name: str, base: str, rate: Column, target: Column, market: str,
            value: Column = F.lit(None).cast("double")) -> DataFrame:
        return source.select(F.lit(name).alias("recommendation"), F.col(base).alias("base_count"),
                             rate.alias("base_rate"), target.alias("target_rate"),
                             F.col(market).alias("market_count"), value.alias("value"))

    one_star, again = plain_ratio("late_one_star", "late_reviewed"), plain_ratio("repeaters", "people")
    rows = reduce(DataFrame.unionByName, [
        row(counts, "late_voucher", "late_reviewed", one_star,
            F.when(one_star > VOUCHER_DROP, one_star - VOUCHER_DROP).when(one_star.isNotNull(), 0.0), "dated_reviewed"),
        row(sellers, "seller_sla", "dated", plain_ratio("late", "dated"), F.col("median"), "market"),
        row(counts, "northeast_delivery", "northeast", plain_ratio("northeast_late", "northeast"),
            plain_ratio("elsewhere_late", "elsewhere"), "dated"),
        row(people, "second_purchase", "people", again, again + REPEAT_GAIN, "people", F.col("order_value"))])
    effect = F.col("base_count") * (F.col("target_rate") - F.col("base_rate"))
    return rows.withColumn("effect", effect).select(
        "recommendation", "base_count", "base_rate", "target_rate", "effect", "market_count",
        plain_ratio("effect", "market_count").alias("market_change"), (F.col("effect") * F.col("value")).alias("gmv_effect"))
