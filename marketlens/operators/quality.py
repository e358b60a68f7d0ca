"""Data-quality checks: each returns the failing rows, so an empty result is a pass.

Checks are plain DataFrames (anti joins, grouped counts, filters) over the
staged tables and marts. :func:`grade` turns a failure count into pass, warn
or error with the warehouse's severity rules; storing failing rows and
running the whole suite lives in :mod:`marketlens.plans.publish`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, blank_to_null, count_where

# Accepted values after staging (trimmed, lower-case codes; regions in exact case).
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REGIONS = ("North", "Northeast", "Center-West", "Southeast", "South")
REVIEW_SCORE_RANGE = (1, 5)

# Required (non-blank) columns per raw table.
REQUIRED_COLUMNS = {
    "shop_orders": ["order_id"],
    "order_customers": ["customer_id", "customer_unique_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
    "state_region": ["state", "region"],
}

# Payments may differ from items plus freight by at most this much.
PAYMENT_TOLERANCE = "1.00"
# payment_mismatch warns up to this many failing orders and errors above it.
PAYMENT_MISMATCH_ERROR_ABOVE = 994

# Checks whose failures only warn; every other check errors on any failure.
WARN_ONLY = ("dup_review_ids",)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB, raw extracts registered as views) for dup_review_ids.
DUP_REVIEW_IDS_SQL = """
SELECT trim(review_id, ' ') AS review_id, count(*) AS n_records
FROM order_reviews
WHERE trim(review_id, ' ') IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
"""


def dup_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids carried by two or more review rows, with the number of rows."""
    return (
        reviews.filter(F.col("review_id").isNotNull())
        .groupBy("review_id").agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") >= 2)
    )


def missing_required_values(raw: Mapping[str, DataFrame],
                            required: Mapping[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """(table, column, failures) for required columns that are NULL or blank after trimming."""
    parts = []
    for table, cols in required.items():
        row = raw[table].agg(*[count_where(blank_to_null(c).isNull()).alias(c) for c in cols])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("failures")) for c in cols
        ])).alias("_r")).select("_r.*"))
    return _union_all(parts).filter(F.col("failures") > 0)


def unexpected_values(orders: DataFrame, payments: DataFrame, reviews: DataFrame,
                      regions: DataFrame) -> DataFrame:
    """Staged values outside the accepted lists, one row per (column, value)."""
    lo, hi = REVIEW_SCORE_RANGE
    specs = [
        ("order_status", orders, F.col("order_status"), ~F.col("order_status").isin(*ORDER_STATUSES)),
        ("payment_type", payments, F.col("payment_type"), ~F.col("payment_type").isin(*PAYMENT_TYPES)),
        ("review_score", reviews, F.col("review_score"), ~F.col("review_score").between(lo, hi)),
        ("region", regions, F.col("region"), ~F.col("region").isin(*REGIONS)),
    ]
    parts = []
    for name, df, value, bad in specs:
        parts.append(
            df.filter(value.isNotNull() & bad)
            .groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(name).alias("column_name"), "value", "n_records")
        )
    return _union_all(parts)


def orphan_items(items: DataFrame, payments: DataFrame, reviews: DataFrame, orders: DataFrame,
                 products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, per relationship (anti joins)."""
    rels = [
        ("order_items.product_id", items, "product_id", products, "product_id"),
        ("order_items.seller_id", items, "seller_id", sellers, "seller_id"),
        ("order_items.order_id", items, "order_id", orders, "order_id"),
        ("order_payments.order_id", payments, "order_id", orders, "order_id"),
        ("order_reviews.order_id", reviews, "order_id", orders, "order_id"),
    ]
    parts = []
    for name, child, key, parent, field in rels:
        keys = child.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
        parent_keys = parent.select(F.col(field).alias("_k")).filter(F.col("_k").isNotNull())
        orphans = keys.join(parent_keys, "_k", "left_anti")
        parts.append(orphans.agg(
            F.lit(name).alias("relationship"),
            F.count(F.lit(1)).alias("orphan_rows"),
            F.countDistinct("_k").alias("orphan_keys"),
        ))
    return _union_all(parts).filter(F.col("orphan_rows") > 0)


def duplicate_composite_keys(items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Composite keys of items, payments and reviews that occur on two or more rows."""
    specs = [
        ("order_items", items, ["order_id", "order_item_id"]),
        ("order_payments", payments, ["order_id", "payment_sequential"]),
        ("order_reviews", reviews, ["review_id", "order_id"]),
    ]
    parts = []
    for name, df, cols in specs:
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(
            df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") >= 2)
            .select(F.lit(name).alias("table_name"), key.alias("key_text"), "n_records")
        )
    return _union_all(parts)


def negative_amounts(items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows with a negative price, freight or payment value, or a score outside 1 to 5."""
    lo, hi = REVIEW_SCORE_RANGE

    def key(*cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    rules = [
        ("order_items.price", items, "price", F.col("price") < 0, ["order_id", "order_item_id"]),
        ("order_items.freight_value", items, "freight_value", F.col("freight_value") < 0,
         ["order_id", "order_item_id"]),
        ("order_payments.payment_value", payments, "payment_value", F.col("payment_value") < 0,
         ["order_id", "payment_sequential"]),
        ("order_reviews.review_score", reviews, "review_score",
         ~F.col("review_score").between(lo, hi), ["order_id", "review_id"]),
    ]
    parts = []
    for name, df, value, bad, cols in rules:
        parts.append(df.filter(F.col(value).isNotNull() & bad).select(
            F.lit(name).alias("rule"), key(*cols).alias("row_key"),
            F.col(value).cast("string").alias("value"),
        ))
    return _union_all(parts)


def mart_expression_checks(summary: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Mart rows that break the marts' declared invariants, counted per rule."""
    s = summary.agg(
        count_where(~(F.col("repeat_customers") < F.col("customers"))).alias("f")
    ).select(F.lit("kpi_summary.repeat_lt_customers").alias("rule_name"), F.col("f").alias("failures"))
    c = cohorts.agg(
        count_where(~(F.col("active_customers") <= F.col("cohort_size"))).alias("size"),
        count_where(~F.col("retention_pct").between(0, 100)).alias("pct"),
    )
    c = c.select(F.explode(F.array(
        F.struct(F.lit("cohort_retention.active_le_size").alias("rule_name"),
                 F.col("size").alias("failures")),
        F.struct(F.lit("cohort_retention.pct_range").alias("rule_name"), F.col("pct").alias("failures")),
    )).alias("_r")).select("_r.*")
    return s.unionByName(c).filter(F.col("failures") > 0)


def delivered_before_purchase(facts: DataFrame) -> DataFrame:
    """Delivered orders whose delivery time is earlier than their purchase time."""
    return facts.filter(
        F.col("is_delivered") & (F.col("delivered_customer_at") < F.col("purchased_at"))
    ).select("order_id", "purchased_at", "delivered_customer_at")


def payment_mismatch(facts: DataFrame, tolerance: str = PAYMENT_TOLERANCE) -> DataFrame:
    """Orders with items whose payments differ from items plus freight by more than ``tolerance``."""
    paid = F.coalesce(F.col("payment_value"), F.lit(0).cast("decimal(20,2)"))
    diff = (paid - F.col("order_value")).cast("decimal(22,2)")
    return facts.filter(F.col("items_count") > 0).select(
        "order_id", "order_value", "payment_value", diff.alias("diff")
    ).filter(F.abs(F.col("diff")) > F.lit(tolerance).cast("decimal(4,2)"))


def reconcile_totals(items: DataFrame, facts: DataFrame, reviews_latest: DataFrame,
                     cohorts: DataFrame) -> DataFrame:
    """Item against order GMV, latest reviews against reviewed orders, cohorts against people."""
    dec = "decimal(38,2)"
    gmv_left = items.filter(F.col("is_delivered")).agg(F.sum("price").cast(dec).alias("v"))
    gmv_right = facts.filter(F.col("is_delivered")).agg(F.sum("items_value").cast(dec).alias("v"))
    rev_left = reviews_latest.join(facts.select("order_id"), "order_id", "left_semi").agg(
        F.count(F.lit(1)).cast(dec).alias("v")
    )
    rev_right = facts.agg(F.count("review_score").cast(dec).alias("v"))
    coh_left = cohorts.filter(F.col("month_index") == 0).agg(F.sum("cohort_size").cast(dec).alias("v"))
    coh_right = facts.filter(~F.col("order_status").isin("canceled", "unavailable")).agg(
        F.countDistinct("customer_key").cast(dec).alias("v")
    )
    parts = []
    for name, left, right in (("gmv", gmv_left, gmv_right), ("reviews", rev_left, rev_right),
                              ("cohorts", coh_left, coh_right)):
        parts.append(attach_scalars(
            left.select(F.col("v").alias("left_value")),
            right.select(F.col("v").alias("right_value")),
        ).select(F.lit(name).alias("measure"), "left_value", "right_value",
                 F.col("left_value").eqNullSafe(F.col("right_value")).alias("matches")))
    return _union_all(parts)


def grade(check_name: str, failures: int | None) -> str:
    """Severity of a check result: pass, warn or error."""
    if failures is None:
        return "error"
    if failures == 0:
        return "pass"
    if check_name in WARN_ONLY:
        return "warn"
    if check_name == "payment_mismatch":
        return "warn" if failures <= PAYMENT_MISMATCH_ERROR_ABOVE else "error"
    return "error"


def grade_column(check_name, failures):
    """:func:`grade` as a column expression over (check_name, failures) columns."""
    c, f = F.col(check_name), F.col(failures)
    return (
        F.when(f.isNull(), "error")
        .when(f == 0, "pass")
        .when(c.isin(*WARN_ONLY), "warn")
        .when((c == "payment_mismatch") & (f <= PAYMENT_MISMATCH_ERROR_ABOVE), "warn")
        .otherwise("error")
    )
