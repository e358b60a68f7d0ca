"""Stored outputs: landing, lookups, warehouse build, checks, exports."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs, publish
from marketlens.sources.raw import RAW_TABLES, SchemaMismatch
from marketlens.sources.store import TableStore


def _copy_tables(src: str, dst: str) -> None:
    for name in RAW_TABLES:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def test_raw_landing_counts_and_keeps_previous_set_on_failure(spark, small_dir, scratch):
    root = os.path.join(scratch, "store")
    report = {r["table_name"]: r for r in publish.raw_landing(spark, small_dir, root).collect()}
    assert set(report) == set(RAW_TABLES)
    for name in RAW_TABLES:
        rows = pq.ParquetFile(os.path.join(small_dir, f"{name}.parquet")).metadata.num_rows
        assert report[name]["row_count"] == rows
        assert report[name]["schema_ok"]
    store = TableStore(spark, root)
    first_run = store.current_run("landed")[0]
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    _copy_tables(small_dir, broken)
    table = pq.read_table(os.path.join(broken, "sellers.parquet")).drop_columns(["seller_city"])
    pq.write_table(table, os.path.join(broken, "sellers.parquet"))
    with pytest.raises(SchemaMismatch):
        publish.raw_landing(spark, broken, root)
    assert store.current_run("landed")[0] == first_run
    publish.raw_landing(spark, small_dir, root)
    assert store.current_run("landed")[0] > first_run


def test_seed_lookups_rejects_repeated_codes(spark, small_dir, scratch):
    ok = publish.seed_lookups(spark, small_dir)
    assert ok.filter("source = 'state_region'").count() == 27
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    _copy_tables(small_dir, bad)
    regions = pq.read_table(os.path.join(bad, "state_region.parquet"))
    pq.write_table(pa.concat_tables([regions, regions.slice(0, 1)]),
                   os.path.join(bad, "state_region.parquet"))
    with pytest.raises(publish.LookupInvalid):
        publish.seed_lookups(spark, bad)


def test_warehouse_build_and_export_counts_match_queries(spark, small_dir, scratch):
    root = os.path.join(scratch, "store")
    built = {r["model"]: r for r in publish.warehouse_build(spark, small_dir, root).collect()}
    assert len(built) == 13
    for name in ("fact_orders", "dim_customer", "kpi_summary", "seller_scorecard"):
        assert built[name]["row_count"] == getattr(jobs, name)(spark, small_dir).count()
    stored = TableStore(spark, root).read("warehouse", "fact_orders")
    assert stored.exceptAll(jobs.fact_orders(spark, small_dir)).count() == 0
    exported = {r["model"]: r["rows"] for r in publish.mart_export(spark, small_dir, root).collect()}
    assert exported == {k: v["row_count"] for k, v in built.items() if v["layer"] == "analytics"}


def test_warehouse_tests_reports_every_check(spark, small_dir, scratch):
    out = {r["check_name"]: r for r in publish.warehouse_tests(spark, small_dir, scratch).collect()}
    assert set(out) == set(publish.CHECKS)
    for name, row in out.items():
        assert row["status"] in ("pass", "warn", "error")
        assert (row["status"] == "pass") == (row["failures"] == 0)
    stored = TableStore(spark, scratch).read("checks", "dup_review_ids").count()
    assert stored == out["dup_review_ids"]["failures"]


def test_raw_csv_round_trip_keeps_text_exactly(spark, small_dir, scratch):
    from marketlens.sources.raw import read_raw, read_raw_csv, register_views

    for name in ("order_reviews", "order_customers"):
        original = read_raw(spark, small_dir, name)
        path = os.path.join(scratch, name)
        original.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                               ignoreTrailingWhiteSpace="false").csv(path)
        back = read_raw_csv(spark, path, name)
        assert back.count() == original.count()
        # NULL and empty text both arrive as empty fields in CSV, so compare with NULL as empty.
        norm = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in original.columns]
        assert back.select(*norm).exceptAll(original.select(*norm)).count() == 0
    register_views(spark, {"reviews_raw": read_raw(spark, small_dir, "order_reviews")})
    hit = spark.sql("SELECT count(*) AS n FROM reviews_raw WHERE trim(review_score) = :s",
                    args={"s": "5"}).first()["n"]
    assert hit > 0
