"""Jobs that store what they compute: landing, warehouse build, checks, exports.

Each job takes the session, the folder of raw extracts and optionally a store
root (default: ``<spark.checkpoint.dir>/marketlens``). It does its writes when
called and returns a lazy report DataFrame that reads the stored results back,
so the reported counts are counts of what was actually written.

* :func:`seed_lookups` types and validates the two hand-kept lookups.
* :func:`raw_landing` lands all eleven extracts as one published set.
* :func:`warehouse_build` stores the six core tables and seven marts as one set;
  the marts are computed from the stored core tables, not from the raw plan.
* :func:`warehouse_tests` runs the ten data checks, stores each check's failing
  rows and grades each check.
* :func:`mart_export` writes each mart as a CSV folder with a header.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality, star
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import (RAW_COLUMNS, RAW_TABLES, SchemaMismatch, read_raw,
                                    schema_problems, table_path)
from marketlens.sources.store import TableStore, default_root, new_run_id, stored_once

_LOG = logging.getLogger(__name__)

# Accepted region names of the state lookup.
REGIONS = quality.REGIONS

CHECKS = ("dup_review_ids", "missing_required_values", "unexpected_values", "orphan_items",
          "duplicate_composite_keys", "negative_amounts", "mart_expression_checks",
          "delivered_before_purchase", "payment_mismatch", "reconcile_totals")

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "sep": ",", "quote": '"', "escape": '"',
    "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd",
}


class LookupInvalid(ValueError):
    """A seed lookup has a missing or repeated key, or an unknown region."""


def _store(spark: SparkSession, root: str | None) -> TableStore:
    return TableStore(spark, root or default_root(spark))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# seed lookups ---------------------------------------------------------------------
def seed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hand-kept lookups as (source, code, name, region), validated first.

    Validation is one aggregate per lookup (rows, distinct codes, NULL codes,
    unknown regions); any violation raises :class:`LookupInvalid`.
    """
    states = read_raw(spark, data_dir, "state_region").select(
        F.lit("state_region").alias("source"), F.trim("state").alias("code"),
        F.trim("state_name").alias("name"), F.trim("region").alias("region"))
    patch = read_raw(spark, data_dir, "category_patch").select(
        F.lit("category_patch").alias("source"),
        F.lower(F.trim("product_category_name")).alias("code"),
        F.lower(F.trim("product_category_name_english")).alias("name"),
        F.lit(None).cast("string").alias("region"))
    problems = []
    for frame, check_region in ((states, True), (patch, False)):
        stats = frame.agg(
            F.count("code").alias("codes"), F.count_distinct("code").alias("distinct_codes"),
            F.count(F.when(F.col("code").isNull(), 1)).alias("null_codes"),
            F.count(F.when(F.col("region").isNull() | ~F.col("region").isin(*REGIONS), 1))
            .alias("bad_regions"),
            F.first("source").alias("source"),
        ).first()
        if stats["null_codes"]:
            problems.append(f"{stats['source']}: {stats['null_codes']} missing codes")
        if stats["distinct_codes"] < stats["codes"]:
            problems.append(f"{stats['source']}: repeated codes")
        if check_region and stats["bad_regions"]:
            problems.append(f"{stats['source']}: {stats['bad_regions']} unknown regions")
    if problems:
        raise LookupInvalid("; ".join(problems))
    return states.unionByName(patch)


# raw landing ----------------------------------------------------------------------
def raw_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land all eleven extracts as one published set and report their sizes.

    Every footer schema is checked before anything is written, so a missing
    table or a wrong column fails the run with no partial set; values are
    written exactly as read.
    """
    problems = []
    for name in RAW_TABLES:
        try:
            found = spark.read.parquet(table_path(data_dir, name)).schema
        except Exception as exc:
            problems.append(f"{name}: cannot be read ({type(exc).__name__})")
            continue
        problems.extend(schema_problems(name, found))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    store = _store(spark, root)
    frames = {name: read_raw(spark, data_dir, name, check=False) for name in RAW_TABLES}
    run_id = store.write_set("landed", frames)
    reports = []
    for name in RAW_TABLES:
        landed = spark.read.parquet(store.run_path("landed", run_id, name))
        ok = landed.columns == RAW_COLUMNS[name]
        reports.append(landed.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(landed.columns)).cast("int").alias("column_count"),
            F.lit(len(RAW_COLUMNS[name])).cast("int").alias("expected_columns"),
            F.lit(ok).alias("schema_ok")))
    return _union(reports)


class RowsDiffer(ValueError):
    """A landed table doesn't have the rows that were expected."""


def compare_row_counts(landed: Mapping[str, DataFrame], expected: DataFrame) -> DataFrame:
    """Rows and columns of each landed table beside ``expected(table_name, expected_rows)``; without an expectation nothing matches."""
    counted = _union([frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(frame.columns)).alias("column_count"))
        for name, frame in landed.items()])
    return counted.join(expected, "table_name", "left").select(
        "table_name", "row_count", "column_count", "expected_rows",
        F.coalesce(F.col("row_count") == F.col("expected_rows"), F.lit(False)).alias("matches"))


def row_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Count the extracts, land them, and compare what landed with the counts.

    The counts are stored apart from the landed set, and so is the report. A
    table that differs fails the run once the report is stored.
    """
    store = _store(spark, root)
    sources = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    counted = _union([frame.agg(F.count(F.lit(1)).alias("expected_rows")).select(F.lit(name).alias("table_name"), "expected_rows")
                      for name, frame in sources.items()])
    store.write_set("expected-rows", {"tables": counted})
    raw_landing(spark, data_dir, root)
    store.write_set("row-counts", {"tables": compare_row_counts(store.read_set("landed"), store.read("expected-rows", "tables"))})
    report = store.read("row-counts", "tables")
    differing = [row["table_name"] for row in report.where("NOT matches").orderBy("table_name").collect()]
    if differing:
        raise RowsDiffer(", ".join(differing))
    return report


# warehouse build ------------------------------------------------------------------
def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the six core tables, then the seven marts computed from the stored core.

    All thirteen tables belong to one run that is published only after the
    last write, replacing the previous warehouse as a whole.
    """
    store = _store(spark, root)
    wh = Warehouse(spark, data_dir, check_schema=True)
    run_id = new_run_id()
    for name in Warehouse.CORE_MODELS:
        wh.use_stored(name, store.write("warehouse", run_id, name, wh.model(name)))
    for name in Warehouse.ANALYTICS_MODELS:
        store.write("warehouse", run_id, name, wh.model(name))
    models = list(Warehouse.CORE_MODELS) + list(Warehouse.ANALYTICS_MODELS)
    store.publish("warehouse", run_id, models, "parquet")
    reports = []
    for name in models:
        layer = "core" if name in Warehouse.CORE_MODELS else "analytics"
        stored = spark.read.parquet(store.run_path("warehouse", run_id, name))
        reports.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(layer).alias("layer"), "row_count"))
    return _union(reports)


# warehouse checks -----------------------------------------------------------------
def check_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """Failing rows of each data check over one warehouse (lazy)."""
    return {
        "dup_review_ids": quality.dup_review_ids(wh.stg_reviews),
        "missing_required_values": quality.missing_required_values(wh.raw_tables),
        "unexpected_values": quality.unexpected_values(wh.stg_orders, wh.stg_payments,
                                                       wh.stg_reviews, wh.regions),
        "orphan_items": quality.orphan_items(wh.stg_order_items, wh.stg_payments, wh.stg_reviews,
                                             wh.stg_orders, wh.stg_products, wh.stg_sellers),
        "duplicate_composite_keys": quality.duplicate_composite_keys(
            wh.stg_order_items, wh.stg_payments, wh.stg_reviews),
        "negative_amounts": quality.negative_amounts(wh.stg_order_items, wh.stg_payments,
                                                     wh.stg_reviews),
        "mart_expression_checks": quality.mart_expression_checks(wh.kpi_summary,
                                                                 wh.cohort_retention),
        "delivered_before_purchase": quality.delivered_before_purchase(wh.fact_orders),
        "payment_mismatch": quality.payment_mismatch(wh.fact_orders),
        "reconcile_totals": quality.reconcile_totals(
            wh.fact_order_items, wh.fact_orders, wh.latest_review, wh.cohort_retention
        ).filter(~F.col("matches")),
    }


def warehouse_tests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run every check, store its failing rows and grade it pass, warn or error.

    A check whose own computation fails is reported with NULL failures and
    status error; the other checks still run and are stored.
    """
    store = _store(spark, root)
    wh = Warehouse(spark, data_dir)
    run_id = new_run_id()
    wh.use_stored("fact_orders", stored_once(wh.fact_orders, "fact_orders"))
    stored: dict[str, DataFrame] = {}
    for name, frame in check_frames(wh).items():
        try:
            stored[name] = store.write("checks", run_id, name, frame)
        except Exception:  # reported as an error; the other checks still run
            _LOG.exception("check %s could not be computed", name)
    store.publish("checks", run_id, list(stored), "parquet")
    reports = []
    for name in CHECKS:
        if name in stored:
            counted = stored[name].agg(F.count(F.lit(1)).alias("failures"))
        else:
            counted = spark.range(1).select(F.lit(None).cast("bigint").alias("failures"))
        reports.append(counted.select(F.lit(name).alias("check_name"), "failures"))
    return _union(reports).select("check_name", "failures",
                                  quality.grade_column("check_name", "failures").alias("status"))


# Rules on the stored warehouse: (rule, table, column, what the rule needs).
KEYS = [("dim_date", "date_key"), ("dim_customer", "customer_key"), ("dim_seller", "seller_key"),
        ("dim_product", "product_key"), ("fact_orders", "order_id"), ("rfm_segments", "customer_key"),
        ("seller_scorecard", "seller_key"), ("category_pareto", "category_en"), ("kpi_monthly", "year_month"),
        ("freight_by_state", "customer_state")]
CLASSES = ["A", "B", "C"]
BUILT_RULES = [
    *[(rule, table, column, None) for table, column in KEYS for rule in ("not_null", "unique")],
    ("not_null", "dim_customer", "region", None),
    ("not_null", "dim_product", "category_en", None),
    ("relationship", "fact_orders", "customer_key", ("dim_customer", "customer_key")),
    ("relationship", "rfm_segments", "customer_key", ("dim_customer", "customer_key")),
    ("relationship", "fact_orders", "purchase_date_key", ("dim_date", "date_key")),
    ("relationship", "fact_order_items", "product_key", ("dim_product", "product_key")),
    ("relationship", "fact_order_items", "seller_key", ("dim_seller", "seller_key")),
    ("relationship", "seller_scorecard", "seller_key", ("dim_seller", "seller_key")),
    ("range", "kpi_monthly", "on_time_rate", (0, 1)),
    ("range", "cohort_retention", "month_index", (0, None)),
    ("range", "category_pareto", "cum_share", (0, 1.0001)),
    ("range", "seller_scorecard", "orders", (20, None)),
    ("range", "seller_scorecard", "late_decile", (1, 10)),
    ("accepted", "category_pareto", "abc_class", CLASSES),
    ("accepted", "seller_scorecard", "tier", CLASSES),
    ("accepted", "rfm_segments", "segment", ["Champions", "Loyal-lapsing", "New high-value", "New/promising",
                                             "At-risk high-value", "Hibernating"]),
]


def rule_failures(tables: Mapping[str, DataFrame], rule: str, table: str, column: str, needs) -> DataFrame:
    """Rows of one table that break a rule; for 'unique', each repeated value with its rows. NULL breaks only 'not_null'."""
    frame, value = tables[table], F.col(column)
    if rule == "not_null":
        return frame.where(value.isNull())
    if rule == "unique":
        return frame.where(value.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if rule == "relationship":
        parent, key = needs
        keys = tables[parent].select(F.col(key).alias(column))
        return frame.where(value.isNotNull()).join(keys, column, "left_anti")
    if rule == "accepted":
        return frame.where(~value.isin(needs))
    low, high = needs
    return frame.where((value < low) if high is None else (value < low) | (value > high))


def check_built(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Check the stored warehouse as it is, store all failing rows as one table and count them per rule.

    The calendar counts only between its planned first and last day, so an
    order dated outside them fails its link to ``dim_date``.
    """
    store = _store(spark, root)
    tables = store.read_set("warehouse")
    tables["dim_date"] = tables["dim_date"].where(
        (F.col("date_day") >= star.CALENDAR_START) & (F.col("date_day") < star.CALENDAR_END))
    failing = _union([
        rule_failures(tables, rule, table, column, needs).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
            F.to_json(F.struct("*")).alias("failing_row"))
        for rule, table, column, needs in BUILT_RULES])
    run_id = store.write_set("built-checks", {"failing_rows": failing})
    found = spark.read.schema(failing.schema).parquet(store.run_path("built-checks", run_id, "failing_rows"))
    keys = ["table_name", "column_name", "rule"]
    rules = spark.createDataFrame([(table, column, rule) for rule, table, column, _ in BUILT_RULES], keys)
    counts = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"))
    return rules.join(counts, keys, "left").select(*keys, F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))


def audited(spark: SparkSession, name: str, failing: DataFrame, root: str | None = None) -> DataFrame:
    """Store a check's failing rows as an audit table of their own and return them."""
    store = _store(spark, root)
    run_id = store.write_set(f"audit-{name}", {name: failing})
    return spark.read.schema(failing.schema).parquet(store.run_path(f"audit-{name}", run_id, name))


def ask_marts(spark: SparkSession, data_dir: str, query: str, values: Mapping[str, object],
              root: str | None = None) -> DataFrame:
    """Run SQL over the built core tables and marts under their own names.

    ``values`` fill the query's named parameters (``:name``). They are bound as
    literals after parsing, so they can't change the query; a parameter
    without a value fails it.
    """
    warehouse_build(spark, data_dir, root)
    asking = spark.newSession()
    run_id, models, _ = _store(spark, root).current_run("warehouse")
    for name in models:
        path = _store(spark, root).run_path("warehouse", run_id, name)
        asking.read.parquet(path).createOrReplaceTempView(name)
    return asking.sql(query, args=dict(values))


# mart export ----------------------------------------------------------------------
def mart_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each mart as a CSV folder (header, UTF-8, NULL as empty) and count its rows.

    Each mart is written by its own tasks in parallel part files, replacing
    the earlier export of that mart; the row count reads the files back.
    """
    out = os.path.join(root or default_root(spark), "exports")
    wh = Warehouse(spark, data_dir)
    wh.use_stored("fact_orders", stored_once(wh.fact_orders, "fact_orders"))
    reports = []
    for name in Warehouse.ANALYTICS_MODELS:
        path = os.path.join(out, name)
        wh.model(name).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        back = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
        reports.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), "rows"))
    return _union(reports)
