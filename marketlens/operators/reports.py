"""Reports on the marts: short answers to the questions the marts exist for.

Each report reads a mart (or the facts beneath it) and returns a few rows.
Inputs here are per month, per state, per cohort, per category or per score,
so single-partition windows below run over bounded frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, count_where, exact_ratio, plain_ratio
from marketlens.operators.marts import kpi_summary, seller_orders

# Months of the year compared by the same-period growth report.
SAME_PERIOD_MONTHS = (1, 8)

# Cohort month-1 retention is averaged over cohorts of at least this size.
MIN_COHORT_SIZE = 500


def same_period_growth(kpi: DataFrame, months: tuple[int, int] = SAME_PERIOD_MONTHS) -> DataFrame:
    """Orders in months ``months[0]..months[1]`` per year against the previous present year."""
    first, last = months
    per_year = (
        kpi.filter(F.month("month_start").between(first, last))
        .groupBy(F.year("month_start").alias("year"))
        .agg(F.sum("orders").cast("bigint").alias("orders"))
    )
    prior = F.lag("orders").over(Window.partitionBy(F.lit(1)).orderBy("year"))
    per_year = per_year.withColumn("prior_orders", prior)
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "orders",
        "prior_orders",
        F.round(exact_ratio("orders", "prior_orders") - 1, 4).cast("double").alias("growth"),
    )


def top_late_states(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customer states with the highest exact late rate, beside the overall share.

    Ranking uses the unrounded rate as an exact decimal, ties by state; the
    top-k is a distributed ``TakeOrderedAndProject``.
    """
    delivered = facts.filter(F.col("is_delivered"))
    per_state = delivered.groupBy("customer_state", "customer_region").agg(
        count_where(F.col("is_late")).alias("_late"), F.count("is_late").alias("_dated")
    ).filter(F.col("_dated") > 0)
    per_state = per_state.withColumn("_rate", exact_ratio("_late", "_dated"))
    top = per_state.orderBy(F.col("_rate").desc(), F.col("customer_state").asc_nulls_last()).limit(k)
    overall = kpi_summary(facts).select(F.col("late_share").alias("overall_late_share"))
    rank_no = F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("_rate").desc(), F.col("customer_state").asc_nulls_last())
    )
    return attach_scalars(top, overall).select(
        rank_no.cast("int").alias("rank_no"),
        "customer_state",
        "customer_region",
        F.round(F.col("_rate"), 4).cast("double").alias("late_rate"),
        "overall_late_share",
    )


def review_mix(facts: DataFrame) -> DataFrame:
    """Share of each review score among late and among on-time reviewed orders."""
    rows = facts.filter(F.col("is_late").isNotNull() & F.col("review_score").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [count_where(F.col("review_score") == s).alias(f"_s{s}") for s in range(1, 6)]
    grouped = rows.groupBy("is_late").agg(*aggs)
    return grouped.select(
        "is_late", "n",
        *[(F.col(f"_s{s}").cast("double") / F.col("n")).alias(f"share_{s}") for s in range(1, 6)],
    )


def mean_retention(cohorts: DataFrame, index: int = 1, min_size: int = MIN_COHORT_SIZE) -> DataFrame:
    """Plain mean of month-``index`` retention over cohorts of at least ``min_size`` people."""
    rows = cohorts.filter((F.col("month_index") == index) & (F.col("cohort_size") >= min_size))
    pct = F.col("active_customers").cast("double") * 100 / F.col("cohort_size")
    return rows.agg(
        F.count(F.lit(1)).alias("cohorts"), F.avg(pct).alias("mean_retention_pct")
    )


def pareto_cutoff(pareto: DataFrame) -> DataFrame:
    """Categories in the A class of GMV, and all categories."""
    return pareto.agg(
        count_where(F.col("abc_class") == "A").alias("class_a_categories"),
        F.count(F.lit(1)).alias("categories"),
    )


def worst_decile_share(scorecard: DataFrame, items: DataFrame, facts: DataFrame) -> DataFrame:
    """Sellers in the worst late decile and their share of all and of late seller-orders."""
    so = seller_orders(items, facts)
    worst = scorecard.filter(F.col("late_decile") == 10).select("seller_key")
    flagged = so.join(worst.withColumn("_worst", F.lit(True)), "seller_key", "left")
    totals = flagged.agg(
        count_where(F.col("_worst")).alias("their_orders"),
        F.count(F.lit(1)).alias("all_orders"),
        count_where(F.col("_worst") & F.col("is_late")).alias("their_late"),
        count_where(F.col("is_late")).alias("all_late"),
    )
    n_worst = worst.agg(F.count(F.lit(1)).alias("sellers"))
    return attach_scalars(n_worst, totals).select(
        "sellers", "their_orders", "all_orders",
        F.try_divide(F.col("their_orders").cast("double"), F.col("all_orders").cast("double"))
        .alias("order_share"),
        "their_late", "all_late",
        F.try_divide(F.col("their_late").cast("double"), F.col("all_late").cast("double"))
        .alias("late_share"),
    )


def median_of_counts(counts: DataFrame, by: list[str], value: str, n: str = "_cnt",
                     out: str = "median") -> DataFrame:
    """Exact median per group from a histogram of (group, value, count) rows.

    For a discrete measure (a 1-5 score) the histogram is bounded by the value
    domain, so a running count per group finds the middle one or two values
    without sorting raw rows. Even counts average the two middle values.
    """
    w = Window.partitionBy(*by).orderBy(value)
    cum = counts.withColumn("_hi_pos", F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_lo_pos", F.col("_hi_pos") - F.col(n))
    cum = cum.withColumn("_total", F.sum(n).over(Window.partitionBy(*by)))
    lo_rank = F.floor((F.col("_total") - 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2)

    def covers(r):
        return (F.col("_lo_pos") <= r) & (r < F.col("_hi_pos"))

    picked = cum.groupBy(*by).agg(
        F.max(F.when(covers(lo_rank), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("_hi"),
    )
    return picked.select(*by, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out))


def late_vs_on_time(facts: DataFrame) -> DataFrame:
    """Order share, one-star rate and mean and median score of late and on-time orders."""
    dated = facts.filter(F.col("is_late").isNotNull())
    groups = dated.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed"),
        count_where(F.col("review_score") == 1).alias("_one"),
        F.sum("review_score").alias("_sum"),
    )
    hist = (
        dated.filter(F.col("review_score").isNotNull())
        .groupBy("is_late", "review_score").agg(F.count(F.lit(1)).alias("_cnt"))
    )
    medians = median_of_counts(hist, ["is_late"], "review_score", out="median_score")
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    out = groups.join(medians, "is_late", "left")
    return out.select(
        "is_late", "orders",
        (F.col("orders").cast("double") / total).alias("order_share"),
        "reviewed",
        F.try_divide(F.col("_one").cast("double"), F.col("reviewed").cast("double"))
        .alias("one_star_rate"),
        F.try_divide(F.col("_sum").cast("double"), F.col("reviewed").cast("double"))
        .alias("mean_score"),
        "median_score",
    )



def promise_review(facts: DataFrame) -> DataFrame:
    """Days to add to each customer state's promises so that it is late no more often than the marketplace.

    Works on how many orders came how many days late, so a state is a few
    hundred rows however many orders it has. Shares are compared as products of
    whole numbers. Without a single punctual order there is no such shift.
    """
    dated = facts.filter(F.col("is_late").isNotNull())
    cells = dated.groupBy("customer_state", "days_late").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late"),
        F.sum("promised_days").alias("promised"))
    state, everything = Window.partitionBy("customer_state"), Window.partitionBy(F.lit(1))
    later = state.orderBy(F.desc("days_late")).rowsBetween(Window.unboundedPreceding, -1)
    moved = cells.select(
        "*", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("still_late"), F.sum("n").over(state).alias("orders"),
        F.sum("n").over(everything).alias("all_orders"), F.sum("late").over(everything).alias("all_late"))
    enough = (F.col("still_late") * F.col("all_orders") <= F.col("all_late") * F.col("orders")) & (
        F.col("all_late") < F.col("all_orders"))
    best = F.min(F.when(enough, F.struct("days_late", "still_late")))
    return moved.groupBy("customer_state").agg(
        F.sum("n").alias("orders"), F.sum("late").alias("late"), F.sum("promised").alias("promised"), best.alias("best"),
    ).select(
        "customer_state", "orders", plain_ratio("late", "orders").alias("late_rate"),
        plain_ratio("promised", "orders").alias("avg_promised_days"), F.col("best.days_late").cast("int").alias("shift_days"),
        plain_ratio("best.still_late", "orders").alias("new_late_rate"))


def category_affinity(items: DataFrame, facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of categories that the same people buy, with the lift over buying them independently.

    ``categories(product_key, category)`` has one row per product. People and
    orders are first reduced to the categories they hold, of which there are a
    few dozen, so even a reseller's pairs are bounded.
    """
    sold = (items.select("order_id", "product_key").join(facts.where("is_delivered").select("order_id", "customer_key"), "order_id")
            .join(categories.where("category <> 'unknown'"), "product_key").select("customer_key", "order_id", "category").distinct())

    def pairs(held: DataFrame, count: str) -> DataFrame:
        ordered = F.array_sort(F.collect_set("category"))
        both = F.flatten(F.transform("held", lambda a, i: F.transform(
            F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
        return held.agg(ordered.alias("held")).select(F.explode(both).alias("pair")).groupBy("pair").agg(
            F.count(F.lit(1)).alias(count))

    bought = sold.select("customer_key", "category").distinct()
    people = bought.groupBy("category").agg(F.count(F.lit(1)).alias("people"))
    together = pairs(bought.groupBy("customer_key"), "people_both").join(
        pairs(sold.groupBy("order_id"), "orders_both"), "pair", "left").select(
            "pair.*", "people_both", F.coalesce("orders_both", F.lit(0)).alias("orders_both"))
    named = (together.join(people.select(F.col("category").alias("category_a"), F.col("people").alias("people_a")), "category_a")
             .join(people.select(F.col("category").alias("category_b"), F.col("people").alias("people_b")), "category_b"))
    everyone = bought.agg(F.count_distinct("customer_key").alias("everyone"))
    lift = plain_ratio(F.col("people_both").cast("double") * F.col("everyone"), F.col("people_a").cast("double") * F.col("people_b"))
    return attach_scalars(named, everyone).select(
        "category_a", "category_b", "people_a", "people_b", "people_both", "orders_both", lift.alias("lift"))
