"""The late-delivery study: its frame, buckets, intervals and hypothesis tests.

Every test here reduces the study rows to a small table of counts first
(per group, per score value, per bucket) with one distributed aggregate, and
computes the statistic from those counts with column expressions. Nothing
per-order reaches the driver, and the final windows run over tables bounded
by the value domain (two lateness flags by five scores, six buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, count_where
from marketlens.functions.stats import (
    Z_975,
    chi2_sf,
    normal_p_two_sided,
    pooled_z,
    safe_div,
    wilson_bounds,
)

# Right-closed lateness bin edges in days late, and the six bucket labels.
LATENESS_EDGES = (-7, 0, 3, 7, 14)
LATENESS_LABELS = ("<=-7", "-6..0", "1-3", "4-7", "8-14", "15+")

# Number of top categories kept before the rest become 'other'.
TOP_CATEGORIES = 15
OTHER = "other"

# Lateness cut-offs (days late) of the sensitivity analysis.
SENSITIVITY_CUTS = (1,)

ALL = "ALL"

STUDY_COLUMNS = [
    "order_id", "is_late", "days_late", "review_score", "is_one_star", "items_value",
    "freight_value", "items_count", "sellers_count", "promised_days", "payment_type_primary",
    "customer_region",
]


def study_frame(facts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Dated orders with study fields and the English category of their dearest item.

    The dearest item (highest price, ties to the smallest item number) is an
    arg-min aggregate per order, combined map-side before the shuffle.
    """
    dated = facts.filter(F.col("is_late").isNotNull()).select(*STUDY_COLUMNS)
    item_cats = items.select("order_id", "order_item_id", "product_key", "price").join(
        products.select("product_key", "category_en"), "product_key", "left"
    )
    key = F.struct(
        (-F.col("price")).alias("_neg_price"), F.col("order_item_id").alias("_item"),
        F.col("category_en").isNull().alias("_no_cat"), F.col("category_en").alias("_cat"),
    )
    top = item_cats.groupBy("order_id").agg(
        F.min_by(F.coalesce(F.col("category_en"), F.lit("unknown")), key).alias("top_category")
    )
    return dated.join(top, "order_id", "left")


def bucket_column(days: Column, edges: Sequence[int] = LATENESS_EDGES,
                  labels: Sequence[str] = LATENESS_LABELS) -> tuple[Column, Column]:
    """(bucket number, label) of right-closed bins over ``edges``; NULL days give NULLs."""
    no = None
    for i, edge in enumerate(edges):
        cond = days <= edge
        no = F.when(cond, F.lit(i + 1)) if no is None else no.when(cond, F.lit(i + 1))
    no = F.when(days.isNull(), F.lit(None).cast("int")).otherwise(no.otherwise(F.lit(len(edges) + 1)))
    label = F.element_at(F.array(*[F.lit(s) for s in labels]), no)
    return no.cast("int"), label


def lateness_buckets(study: DataFrame) -> DataFrame:
    """Each study order's lateness bucket from days late."""
    no, label = bucket_column(F.col("days_late"))
    return study.select("order_id", "days_late", label.alias("bucket"), no.alias("bucket_no"))


def top_categories_or_other(study: DataFrame, n: int = TOP_CATEGORIES, other: str = OTHER) -> DataFrame:
    """Keep the ``n`` most frequent top categories, relabelling the rest (and NULL) as other."""
    counts = study.filter(F.col("top_category").isNotNull()).groupBy("top_category").agg(
        F.count(F.lit(1)).alias("_n")
    )
    kept = counts.orderBy(F.col("_n").desc(), F.col("top_category").asc()).limit(n).select(
        F.col("top_category").alias("_kept")
    )
    joined = study.join(F.broadcast(kept), study["top_category"] == F.col("_kept"), "left")
    return joined.select(
        "order_id", "top_category",
        F.when(F.col("_kept").isNotNull(), F.col("top_category")).otherwise(F.lit(other))
        .alias("category_group"),
    )


def _with_all(df: DataFrame, group: str, aggs: list[Column]) -> DataFrame:
    """Grouped aggregates plus one more row for every row, labelled 'ALL'."""
    per = df.groupBy(group).agg(*aggs)
    total = df.agg(*aggs).select(F.lit(ALL).alias(group), "*")
    return per.unionByName(total)


def late_rate_ci(facts: DataFrame, group: str = "customer_region") -> DataFrame:
    """Late rate of dated orders with a 95% Wilson interval, per group and overall."""
    dated = facts.filter(F.col("is_late").isNotNull())
    counts = _with_all(dated, group, [F.count(F.lit(1)).alias("n"),
                                      count_where(F.col("is_late")).alias("late")])
    lo, hi = wilson_bounds("late", "n")
    return counts.select(group, "n", "late", safe_div("late", "n").alias("rate"),
                         lo.alias("ci_low"), hi.alias("ci_high"))


def late_one_star_crosstab(facts: DataFrame) -> DataFrame:
    """Late by one-star counts on reviewed dated orders, with a total row (is_late NULL)."""
    rows = facts.filter(F.col("is_late").isNotNull() & F.col("is_one_star").isNotNull())
    aggs = [count_where(~F.col("is_one_star")).alias("not_one_star"),
            count_where(F.col("is_one_star")).alias("one_star")]
    per = rows.groupBy("is_late").agg(*aggs)
    total = rows.agg(*aggs).select(F.lit(None).cast("boolean").alias("is_late"), "*")
    out = per.unionByName(total)
    return out.select(
        "is_late", "not_one_star", "one_star",
        (F.col("not_one_star") + F.col("one_star")).alias("total"),
        safe_div("one_star", F.col("not_one_star") + F.col("one_star")).alias("one_star_rate"),
    )


def lateness_dose_response(study: DataFrame, edges: Sequence[int] = LATENESS_EDGES,
                           labels: Sequence[str] = LATENESS_LABELS) -> DataFrame:
    """One-star rate, mean score and Wilson interval per lateness bucket, empty buckets kept."""
    spark = study.sparkSession
    no, _ = bucket_column(F.col("days_late"), edges, labels)
    reviewed = study.filter(F.col("review_score").isNotNull()).withColumn("bucket_no", no)
    counts = reviewed.groupBy("bucket_no").agg(
        F.count(F.lit(1)).alias("_orders"),
        count_where(F.col("is_one_star")).alias("_one"),
        F.sum("review_score").alias("_sum"),
    )
    grid = spark.createDataFrame([(i + 1, s) for i, s in enumerate(labels)],
                                 "bucket_no int, bucket string")
    joined = grid.join(counts, "bucket_no", "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0).cast("bigint"))
    one = F.coalesce(F.col("_one"), F.lit(0).cast("bigint"))
    lo, hi = wilson_bounds(one, orders)
    return joined.select(
        "bucket_no", "bucket", orders.alias("orders"), one.alias("one_star"),
        safe_div(one, orders).alias("rate"), safe_div("_sum", orders).alias("mean_score"),
        lo.alias("ci_low"), hi.alias("ci_high"),
    ).orderBy("bucket_no")


def _reviewed_dated(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("is_late").isNotNull() & F.col("review_score").isNotNull())


def two_proportion_columns(z_crit: float = Z_975) -> list[Column]:
    """Test columns over x1, n1, x2, n2: rates, pooled z, p, Newcombe diff, risk and odds ratios."""
    x1, n1, x2, n2 = (F.col(c).cast("double") for c in ("x1", "n1", "x2", "n2"))
    p1, p2 = safe_div(x1, n1), safe_div(x2, n2)
    z = pooled_z("x1", "n1", "x2", "n2")
    l1, u1 = wilson_bounds("x1", "n1", z_crit)
    l2, u2 = wilson_bounds("x2", "n2", z_crit)
    d = p1 - p2

    def inv(v: Column) -> Column:
        return safe_div(F.lit(1.0), v)

    # A ratio is undefined only over zero; its interval also when a cell is empty.
    rr = safe_div(p1, p2)
    rr_se = F.sqrt(inv(x1) - inv(n1) + inv(x2) - inv(n2))
    a, b, c, dd = x1, n1 - x1, x2, n2 - x2
    odds = safe_div(a * dd, b * c)
    or_se = F.sqrt(inv(a) + inv(b) + inv(c) + inv(dd))
    return [
        p1.alias("p1"), p2.alias("p2"), z.alias("z"), normal_p_two_sided(z).alias("p_value"),
        d.alias("diff"),
        (d - F.sqrt(F.pow(p1 - l1, 2) + F.pow(u2 - p2, 2))).alias("diff_low"),
        (d + F.sqrt(F.pow(u1 - p1, 2) + F.pow(p2 - l2, 2))).alias("diff_high"),
        rr.alias("risk_ratio"),
        F.exp(F.log(F.nullif(rr, F.lit(0.0))) - z_crit * rr_se).alias("rr_low"),
        F.exp(F.log(F.nullif(rr, F.lit(0.0))) + z_crit * rr_se).alias("rr_high"),
        odds.alias("odds_ratio"),
        F.exp(F.log(F.nullif(odds, F.lit(0.0))) - z_crit * or_se).alias("or_low"),
        F.exp(F.log(F.nullif(odds, F.lit(0.0))) + z_crit * or_se).alias("or_high"),
    ]


def _arm_counts(exposed: Column, outcome: Column) -> list[Column]:
    return [
        count_where(exposed & outcome).alias("x1"), count_where(exposed).alias("n1"),
        count_where(~exposed & outcome).alias("x2"), count_where(~exposed).alias("n2"),
    ]


def late_one_star_test(facts: DataFrame, group: str = "customer_region") -> DataFrame:
    """Two-proportion comparison of one-star rates, late (1) against on time (2)."""
    rows = _reviewed_dated(facts)
    counts = _with_all(rows, group, _arm_counts(F.col("is_late"), F.col("is_one_star")))
    return counts.select(group, "x1", "n1", "x2", "n2", *two_proportion_columns())


def late_threshold_sensitivity(facts: DataFrame, cuts: Sequence[int] = SENSITIVITY_CUTS) -> DataFrame:
    """The one-star comparison with exposure redefined as more than ``cut`` days late."""
    rows = _reviewed_dated(facts)
    parts = []
    for cut in cuts:
        exposed = F.col("days_late") > cut
        parts.append(rows.agg(*_arm_counts(exposed, F.col("is_one_star"))).select(
            F.lit(cut).cast("int").alias("cut"), "*"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    keep = ["p1", "p2", "z", "p_value", "risk_ratio", "odds_ratio"]
    tests = [c for c in two_proportion_columns()]
    out = counts.select("cut", "x1", "n1", "x2", "n2", *tests)
    return out.select(
        "cut", safe_div("n1", F.col("n1") + F.col("n2")).alias("exposed_share"),
        "x1", "n1", "x2", "n2", *keep,
    )


def score_counts(facts: DataFrame) -> DataFrame:
    """Reviewed dated orders counted per (is_late, review_score)."""
    return _reviewed_dated(facts).groupBy("is_late", "review_score").agg(
        F.count(F.lit(1)).alias("o")
    )


def score_independence_test(facts: DataFrame) -> DataFrame:
    """Chi-square test of lateness against review score with Cramér's V.

    The full grid of present lateness values by present scores is built from
    the two margins' level lists (at most 2 x 5 cells), so empty cells count as 0. Yates'
    correction (capped at |O - E|) applies only at one degree of freedom.
    """
    cells = score_counts(facts)
    # The present levels of each margin (at most 2 and 5 values) as two arrays;
    # exploding both lists every cell of the table, observed or not.
    levels = cells.agg(F.collect_set("is_late").alias("_rows"),
                       F.collect_set("review_score").alias("_cols"))
    grid = (levels.select(F.explode("_rows").alias("is_late"), "_cols")
            .select("is_late", F.explode("_cols").alias("review_score"))
            .join(cells, ["is_late", "review_score"], "left").fillna(0, ["o"]))
    one = Window.partitionBy(F.lit(1))
    grid = grid.select(
        "*",
        F.sum("o").over(Window.partitionBy("is_late")).alias("_row"),
        F.sum("o").over(Window.partitionBy("review_score")).alias("_col"),
        F.sum("o").over(one).alias("_n"),
        F.size(F.collect_set("is_late").over(one)).alias("_r"),
        F.size(F.collect_set("review_score").over(one)).alias("_c"),
    )
    grid = grid.withColumn("_e", F.col("_row").cast("double") * F.col("_col") / F.col("_n"))
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    diff = F.abs(F.col("o") - F.col("_e"))
    adj = F.when(dof == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    grid = grid.withColumn("_term", F.when(F.col("_e") > 0, adj * adj / F.col("_e")))
    stats = grid.groupBy().agg(
        F.max("_n").alias("n"), F.max(dof).cast("int").alias("dof"),
        F.sum("_term").alias("chi_square"), F.min(F.least("_r", "_c")).alias("_k"),
    )
    return stats.select(
        "n", "dof", F.when(F.col("dof") > 0, F.col("chi_square")).alias("chi_square"),
        F.when(F.col("dof") > 0, chi2_sf("chi_square", "dof")).alias("p_value"),
        F.when((F.col("_k") > 1) & (F.col("n") > 0),
               F.sqrt(F.col("chi_square") / (F.col("n") * (F.col("_k") - 1)))).alias("cramers_v"),
    )


def score_rank_test(facts: DataFrame) -> DataFrame:
    """Mann-Whitney U of late against on-time scores from the score histogram.

    Normal approximation with tie correction and continuity correction;
    medians are exact, read off the same histogram.
    """
    from marketlens.operators.reports import median_of_counts

    cells = score_counts(facts)
    per_value = cells.groupBy("review_score").agg(
        F.sum(F.when(F.col("is_late"), F.col("o")).otherwise(0)).cast("double").alias("a"),
        F.sum(F.when(~F.col("is_late"), F.col("o")).otherwise(0)).cast("double").alias("b"),
    )
    below = Window.partitionBy(F.lit(1)).orderBy("review_score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_value = per_value.withColumn("b_below", F.coalesce(F.sum("b").over(below), F.lit(0.0)))
    per_value = per_value.withColumn("t", F.col("a") + F.col("b"))
    sums = per_value.agg(
        F.sum("a").alias("n1d"), F.sum("b").alias("n2d"),
        F.sum(F.col("a") * (F.col("b_below") + F.col("b") / 2)).alias("u"),
        F.sum(F.pow("t", 3) - F.col("t")).alias("ties"),
    )
    n = F.col("n1d") + F.col("n2d")
    var = F.col("n1d") * F.col("n2d") / 12 * (n + 1 - F.coalesce(safe_div(F.col("ties"), n * (n - 1)), F.lit(0.0)))
    z = F.when(var > 0, F.greatest(F.lit(0.0), F.abs(F.col("u") - F.col("n1d") * F.col("n2d") / 2) - 0.5)
               / F.sqrt(var))
    medians = median_of_counts(
        cells.withColumnRenamed("o", "_cnt"), ["is_late"], "review_score", out="_median"
    ).groupBy().agg(
        F.max(F.when(F.col("is_late"), F.col("_median"))).alias("median_late"),
        F.max(F.when(~F.col("is_late"), F.col("_median"))).alias("median_on_time"),
    )
    return attach_scalars(sums, medians).select(
        *[F.coalesce(F.col(f"{n}d").cast("bigint"), F.lit(0)).alias(n) for n in ("n1", "n2")],
        "u", z.alias("z"), normal_p_two_sided(z).alias("p_value"), "median_late", "median_on_time",
        F.when(F.col("n1d") * F.col("n2d") > 0,
               2 * F.col("u") / (F.col("n1d") * F.col("n2d")) - 1).alias("rank_biserial"),
    )
