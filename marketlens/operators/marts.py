"""Analytics marts over the star schema.

Money, days and percentages are rounded to 2 places, mean reviews to 3 and
rates to 4, always half up and only on output; classes and tiers are decided
on the exact values. A zero denominator gives NULL.

Windows over months or categories run in one partition on purpose: their
inputs are one row per calendar month or per product category, bounded by the
calendar and the category lookup rather than by the data. Windows over people
or sellers use the distributed ranking helpers instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    attach_scalars,
    count_where,
    exact_ratio,
    month_start,
    plain_ratio,
    rounded_ratio,
    sum_where,
)
from marketlens.operators.ranking import exact_quantiles, with_rank
from marketlens.operators.selection import with_ntile
from marketlens.sources.store import stored_once

# Trend window used by the monthly KPIs and the cohort flag (month starts, inclusive).
TREND_START = dt.date(2017, 1, 1)
TREND_END = dt.date(2018, 8, 1)

# Pareto class limits on the running GMV share before a category.
PARETO_A = "0.80"
PARETO_B = "0.95"

# Sellers need this many delivered seller-orders to be ranked.
MIN_SELLER_ORDERS = 20

# Statuses that do not count as activity for cohorts.
INACTIVE_STATUSES = ("canceled", "unavailable")

def _single() -> Window:
    """A window over all rows of a small, bounded frame."""
    return Window.partitionBy(F.lit(1))


def _round_dec(c, places: int, dtype: str = "decimal(20,2)"):
    return F.round(c, places).cast(dtype)


def _monthly_measures(facts: DataFrame, start: dt.date, end: dt.date, *keys: str) -> DataFrame:
    """Counts and sums behind the monthly KPIs, per purchase month and further keys."""
    delivered = F.col("is_delivered")
    return (
        facts.withColumn("month_start", month_start("purchased_at"))
        .filter(F.col("month_start").between(F.lit(start), F.lit(end)))
        .groupBy("month_start", *keys)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_where(delivered).alias("delivered_orders"),
            sum_where("items_value", delivered).cast("decimal(20,2)").alias("gmv"),
            F.countDistinct(F.when(delivered, F.col("customer_key"))).alias("customers"),
            count_where(F.col("is_late") == F.lit(False)).alias("_on_time"),
            F.count("is_late").alias("_dated"),
            sum_where("review_score", delivered).alias("_review_sum"),
            F.count(F.when(delivered, F.col("review_score"))).alias("_reviews"),
            count_where(delivered & (F.col("review_score") == 1)).alias("_one_star"),
            sum_where("freight_value", delivered).cast("decimal(20,2)").alias("_freight"),
        )
    )


def _monthly_ratios() -> list[Column]:
    return [
        _round_dec(exact_ratio("gmv", "delivered_orders"), 2).alias("aov"),
        "customers",
        rounded_ratio("_on_time", "_dated", 4).alias("on_time_rate"),
        rounded_ratio("_review_sum", "_reviews", 3).alias("avg_review"),
        rounded_ratio("_one_star", "_reviews", 4).alias("one_star_rate"),
        rounded_ratio("_freight", F.col("gmv") + F.col("_freight"), 4).alias("freight_share"),
    ]


def kpi_monthly(facts: DataFrame, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """Monthly sales, delivery and review KPIs with month-on-month and 12-row growth.

    The month filter runs before the lags, and lags count rows, not months, so
    a gap in the series compares with the previous present month.
    """
    monthly = _monthly_measures(facts, start, end)
    by_month = _single().orderBy("month_start")
    return monthly.select(
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        "month_start",
        "orders",
        "delivered_orders",
        "gmv",
        *_monthly_ratios(),
        F.round(exact_ratio("gmv", F.lag("gmv").over(by_month)) - 1, 4)
        .cast("double").alias("gmv_mom"),
        F.round(exact_ratio("orders", F.lag("orders", 12).over(by_month)) - 1, 4)
        .cast("double").alias("orders_yoy"),
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Thirteen headline measures in one row.

    One scan: sums and counts are aggregated per person first (which also
    gives delivered orders per person for the repeat rate), then globally.
    """
    delivered = F.col("is_delivered")
    per_person = facts.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(delivered).alias("delivered_orders"),
        sum_where("items_value", delivered).alias("gmv"),
        sum_where("freight_value", delivered).alias("freight"),
        count_where(F.col("is_late")).alias("late_orders"),
        F.count("is_late").alias("dated"),
        sum_where("review_score", delivered).alias("review_sum"),
        F.count(F.when(delivered, F.col("review_score"))).alias("reviews"),
        count_where(delivered & (F.col("review_score") == 1)).alias("one_star"),
    )
    total = per_person.agg(
        F.sum("orders").alias("orders"),
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"),
        F.sum("freight").cast("decimal(20,2)").alias("_freight"),
        count_where(F.col("delivered_orders") >= 1).alias("customers"),
        count_where(F.col("delivered_orders") >= 2).alias("repeat_customers"),
        F.sum("late_orders").alias("late_orders"),
        F.sum("dated").alias("orders_with_delivery_date"),
        F.sum("review_sum").alias("_review_sum"),
        F.sum("reviews").alias("_reviews"),
        F.sum("one_star").alias("_one_star"),
    )
    return total.select(
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        "gmv",
        _round_dec(exact_ratio("gmv", "delivered_orders"), 2).alias("aov"),
        rounded_ratio("_freight", F.col("gmv") + F.col("_freight"), 4).alias("freight_share"),
        "customers",
        "repeat_customers",
        rounded_ratio("repeat_customers", "customers", 4).alias("repeat_purchase_rate"),
        F.coalesce(F.col("late_orders"), F.lit(0)).cast("bigint").alias("late_orders"),
        F.coalesce(F.col("orders_with_delivery_date"), F.lit(0)).cast("bigint")
        .alias("orders_with_delivery_date"),
        rounded_ratio("late_orders", "orders_with_delivery_date", 4).alias("late_share"),
        rounded_ratio("_review_sum", "_reviews", 3).alias("avg_review"),
        rounded_ratio("_one_star", "_reviews", 4).alias("one_star_rate"),
    )


def kpi_monthly_by_region(facts: DataFrame, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """The monthly KPIs of each customer region; growth compares calendar months of the same region.

    Orders without a region form a group of their own. A month without orders
    has no row, and growth against it is NULL.
    """
    measures = _monthly_measures(facts, start, end, "customer_region").withColumns({
        "gmv": F.coalesce("gmv", F.lit(0).cast("decimal(20,2)")),
        "_month": F.year("month_start") * 12 + F.month("month_start")})
    months = Window.partitionBy("customer_region").orderBy("_month")

    def growth(name: str, back: int) -> Column:
        return F.round(exact_ratio(name, F.max(name).over(months.rangeBetween(-back, -back))) - 1, 4).cast("double")

    return measures.select(
        F.date_format("month_start", "yyyy-MM").alias("year_month"), "month_start", "customer_region", "orders",
        "delivered_orders", "gmv", *_monthly_ratios(), growth("gmv", 1).alias("gmv_mom"),
        growth("orders", 12).alias("orders_yoy"))


def seller_state_flows(items: DataFrame, facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered orders, sales and lateness per lane from seller state to customer state.

    An order counts once on a lane however many items it has there.
    """
    orders = facts.where("is_delivered").select(
        "order_id", "customer_state", "delivery_days", F.col("is_late").alias("late"))
    homes = sellers.select(F.col("seller_id").alias("seller_key"), F.col("state").alias("seller_state"))
    lanes = (items.join(orders, "order_id").join(homes, "seller_key", "left")
             .groupBy("order_id", "seller_state", "customer_state", "late", "delivery_days")
             .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight")))
    totals = lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(20,2)").alias("gmv"),
        F.sum("freight").cast("decimal(20,2)").alias("freight"), count_where(F.col("late")).alias("late_orders"),
        F.count("late").alias("orders_with_delivery_date"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"))
    return totals.select("seller_state", "customer_state", "orders", "gmv", "freight", "late_orders",
                         "orders_with_delivery_date",
                         plain_ratio("late_orders", "orders_with_delivery_date").alias("late_rate"), "avg_delivery_days")


def cohort_revenue(facts: DataFrame) -> DataFrame:
    """Delivered sales of each acquisition cohort per month since its first order, beside its retention."""
    month = month_start("purchased_at")
    active = facts.where(~F.col("order_status").isin(*INACTIVE_STATUSES))
    joined = active.groupBy("customer_key").agg(F.min(month).alias("cohort_month"))
    sales = (facts.where("is_delivered").join(joined, "customer_key")
             .groupBy("cohort_month", F.months_between(month, "cohort_month").cast("int").alias("month_index"))
             .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("items_value").alias("gmv")))
    cells = cohort_retention(facts).select("cohort_month", "month_index", "cohort_size", "active_customers", "retention_pct")
    money = F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)")
    so_far = Window.partitionBy("cohort_month").orderBy("month_index")
    rows = cells.join(sales, ["cohort_month", "month_index"], "left").withColumns({
        "delivered_orders": F.coalesce("delivered_orders", F.lit(0)), "gmv": money})
    rows = rows.withColumn("cumulative_gmv", F.sum("gmv").over(so_far).cast("decimal(20,2)"))
    return rows.withColumn("gmv_per_customer", _round_dec(exact_ratio("cumulative_gmv", "cohort_size"), 2))


def cohort_retention(facts: DataFrame, start: dt.date = TREND_START,
                     end: dt.date = TREND_END) -> DataFrame:
    """Acquisition cohorts by first active month and the share active in later months.

    Each person's set of active months is collected once (bounded by the
    calendar, not by the number of orders), so one shuffle on the person key
    gives both the cohort month and every (cohort, index) cell.
    """
    active = facts.filter(~F.col("order_status").isin(*INACTIVE_STATUSES))
    months = active.groupBy("customer_key").agg(
        F.collect_set(month_start("purchased_at")).alias("months")
    )
    cells = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month")
    )
    counts = cells.groupBy("cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    counts = counts.withColumn(
        "month_index",
        F.months_between("active_month", "cohort_month").cast("int"),
    )
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    counts = counts.withColumn("cohort_size", size)
    return counts.select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_year_month"),
        "month_index",
        "active_customers",
        "cohort_size",
        rounded_ratio(F.col("active_customers") * 100, "cohort_size", 2).alias("retention_pct"),
        F.col("cohort_month").between(F.lit(start), F.lit(end)).alias("in_trend_window"),
    )


def rfm_segments(facts: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores and a named segment per delivered customer.

    Recency counts from the day after the latest delivered purchase in the
    data. Quintiles are exact ``ntile(5)`` over all customers, who are stored
    once and never sorted as a whole.
    """
    delivered = facts.filter(F.col("is_delivered"))
    per_person = delivered.groupBy("customer_key").agg(
        F.to_date(F.max("purchased_at")).alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("items_value").cast("decimal(20,2)").alias("monetary"),
    )
    as_of = delivered.agg(F.date_add(F.to_date(F.max("purchased_at")), 1).alias("_as_of"))
    scored = attach_scalars(per_person, as_of).withColumn(
        "recency_days", F.datediff("_as_of", "last_order_date")
    ).drop("_as_of")
    scored = stored_once(scored, "people")
    scored = with_ntile(scored, 5, [-F.col("recency_days"), F.col("customer_key")], "r_score")
    scored = with_ntile(scored, 5, [F.col("monetary"), F.col("customer_key")], "m_score")
    f_flag = F.col("frequency") >= 2
    r, m = F.col("r_score"), F.col("m_score")
    segment = (
        F.when(f_flag & (r >= 3), "Champions")
        .when(f_flag, "Loyal-lapsing")
        .when((r >= 4) & (m >= 4), "New high-value")
        .when(r >= 4, "New/promising")
        .when(m >= 4, "At-risk high-value")
        .otherwise("Hibernating")
    )
    return scored.select(
        "customer_key", "last_order_date", "recency_days", "frequency", "monetary",
        "r_score", "m_score", f_flag.alias("f_flag"), segment.alias("segment"),
    )


def category_pareto(items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered GMV by English category with rank, shares and an A/B/C class.

    The class uses the exact running GMV *before* the row: A under 80% of the
    total, B under 95%, else C.
    """
    joined = items.filter(F.col("is_delivered")).join(
        products.select("product_key", "category_pt", "category_en"), "product_key", "inner"
    )
    kept = joined.filter(F.col("category_en").isNotNull() & (F.col("category_en") != "unknown"))
    cats = kept.groupBy("category_en").agg(
        F.min("category_pt").alias("category_pt"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("gmv"),
    )
    ordered = _single().orderBy(F.col("gmv").desc(), F.col("category_en").asc())
    running = F.sum("gmv").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cats = cats.select(
        "*",
        F.rank().over(_single().orderBy(F.col("gmv").desc())).alias("gmv_rank"),
        F.sum("gmv").over(_single()).alias("_total"),
        running.alias("_running"),
    )
    before = F.col("_running") - F.col("gmv")
    abc = (
        F.when(before < F.lit(PARETO_A).cast("decimal(4,2)") * F.col("_total"), "A")
        .when(before < F.lit(PARETO_B).cast("decimal(4,2)") * F.col("_total"), "B")
        .otherwise("C")
    )
    return cats.select(
        "category_en", "category_pt", "items", "orders", "gmv",
        F.col("gmv_rank").cast("int").alias("gmv_rank"),
        rounded_ratio("gmv", "_total", 4).alias("gmv_share"),
        rounded_ratio("_running", "_total", 4).alias("cum_share"),
        abc.alias("abc_class"),
    )


def seller_orders(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Delivered (seller, order) pairs with the seller's GMV and the order's outcome.

    ``items`` need only order, seller and price; the rest comes from the order
    fact. The join and the grouping share the ``order_id`` partitioning, so
    grouping by (seller, order) after the join adds no exchange.
    """
    delivered = facts.where("is_delivered").select("order_id", "is_late", "review_score", "delivery_days")
    joined = items.select("order_id", "seller_key", "price").join(delivered, "order_id")
    return joined.groupBy("order_id", "seller_key").agg(
        F.sum("price").cast("decimal(20,2)").alias("gmv"),
        F.max("is_late").alias("is_late"),
        F.max("review_score").alias("review_score"),
        F.max("delivery_days").alias("delivery_days"),
    )


def seller_scorecard(items: DataFrame, facts: DataFrame, sellers: DataFrame,
                     min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """Per-seller delivered GMV, late and one-star rates, ranks, decile and tier.

    Marketplace rates use every seller-order; ranks, deciles and the median
    late rate use only sellers with at least ``min_orders`` seller-orders.
    Tier C: worst late decile or a one-star rate at least twice the
    marketplace's; A: GMV percent rank >= 0.8 and late rate at or below the
    median; otherwise B. Tiers compare exact values.
    """
    so = seller_orders(items, facts)
    one_star = F.col("review_score") == 1
    per_seller = so.groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"),
        count_where(F.col("is_late")).alias("late_orders"),
        F.count("is_late").alias("orders_with_delivery_date"),
        F.sum("review_score").alias("_review_sum"),
        F.count("review_score").alias("_reviewed"),
        count_where(one_star).alias("_one_star"),
        F.sum("delivery_days").alias("_days_sum"),
        F.count("delivery_days").alias("_days_n"),
    )
    per_seller = stored_once(per_seller, "sellers")
    market = per_seller.agg(
        F.coalesce(F.sum("late_orders"), F.lit(0)).alias("_m_late"),
        F.coalesce(F.sum("orders_with_delivery_date"), F.lit(0)).alias("_m_dated"),
        F.coalesce(F.sum("_one_star"), F.lit(0)).alias("_m_one"),
        F.coalesce(F.sum("_reviewed"), F.lit(0)).alias("_m_reviewed"),
    )
    listed = per_seller.filter(F.col("orders") >= min_orders).withColumn(
        "_late_rate", F.try_divide(F.col("late_orders").cast("double"),
                                   F.col("orders_with_delivery_date").cast("double"))
    )
    listed = with_rank(listed, "gmv", ascending=True, out="_gmv_rank", total="_listed")
    unknown_last = [F.col("_late_rate").isNull(), F.col("_late_rate"), F.col("seller_key")]
    listed = with_ntile(listed, 10, unknown_last, "late_decile")
    median = exact_quantiles(listed, "_late_rate", [0.5], names=["_median"])
    scored = attach_scalars(attach_scalars(listed, market), median)
    n_listed = F.col("_listed")
    pct_rank = F.when(n_listed <= 1, F.lit(0)).otherwise(
        exact_ratio(F.col("_gmv_rank") - 1, n_listed - 1)
    )
    top_rank = (n_listed > 1) & ((F.col("_gmv_rank") - 1) * 5 >= (n_listed - 1) * 4)
    worst_one_star = (
        F.col("_one_star").cast("decimal(38,0)") * F.col("_m_reviewed")
        >= F.col("_m_one").cast("decimal(38,0)") * F.col("_reviewed") * 2
    ) & (F.col("_reviewed") > 0)
    tier = (
        F.when((F.col("late_decile") == 10) | worst_one_star, "C")
        .when(top_rank & (F.col("_late_rate") <= F.col("_median")), "A")
        .otherwise("B")
    )
    out = scored.join(
        sellers.select("seller_key", F.col("state").alias("seller_state"),
                       F.col("region").alias("seller_region")),
        "seller_key", "left",
    )
    return out.select(
        "seller_key", "seller_state", "seller_region", "orders", "gmv", "late_orders",
        "orders_with_delivery_date",
        rounded_ratio("late_orders", "orders_with_delivery_date", 4).alias("late_rate"),
        rounded_ratio("_review_sum", "_reviewed", 3).alias("avg_review"),
        rounded_ratio("_one_star", "_reviewed", 4).alias("one_star_rate"),
        rounded_ratio("_days_sum", "_days_n", 2).alias("avg_delivery_days"),
        F.round(pct_rank, 4).cast("double").alias("gmv_percent_rank"),
        "late_decile",
        tier.alias("tier"),
        rounded_ratio("_m_late", "_m_dated", 4).alias("marketplace_late_rate"),
        rounded_ratio("_m_one", "_m_reviewed", 4).alias("marketplace_one_star_rate"),
        F.round(F.col("_median"), 4).cast("double").alias("median_seller_late_rate"),
    )


def freight_by_state(facts: DataFrame) -> DataFrame:
    """Delivery economics per customer state and region over delivered orders."""
    d = facts.filter(F.col("is_delivered"))
    has_days = F.col("delivery_days").isNotNull()
    agg = d.groupBy("customer_state", "customer_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast("decimal(20,2)").alias("gmv"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        count_where(F.col("is_late")).alias("_late"),
        F.count("is_late").alias("_dated"),
        F.sum("delivery_days").alias("_days_sum"),
        F.count("delivery_days").alias("_days_n"),
        sum_where("promised_days", has_days).alias("_promised_sum"),
        F.count(F.when(has_days, F.col("promised_days"))).alias("_promised_n"),
        F.sum("review_score").alias("_review_sum"),
        F.count("review_score").alias("_reviews"),
    )
    return agg.select(
        "customer_state", "customer_region", "orders", "gmv", "freight",
        rounded_ratio("freight", F.col("gmv") + F.col("freight"), 4).alias("freight_share"),
        rounded_ratio("_late", "_dated", 4).alias("late_rate"),
        rounded_ratio("_days_sum", "_days_n", 2).alias("avg_delivery_days"),
        rounded_ratio("_promised_sum", "_promised_n", 2).alias("avg_promised_days"),
        rounded_ratio("_review_sum", "_reviews", 3).alias("avg_review"),
    )
