"""Tables and reports with reference SQL hold the values that DuckDB finds; rounding of outputs aside."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from marketlens import operators
from marketlens.plans import jobs, publish
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RAW_TABLES
from marketlens.sources.store import TableStore

REFERENCES = sorted((Path(operators.__file__).parent / "sql").glob("*.sql"))


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    """The built warehouse as DuckDB views beside the raw tables; built ones carry their own names."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    publish.warehouse_build(spark, small_dir, root)
    store = TableStore(spark, root)
    run, tables, _ = store.current_run("warehouse")
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS FROM '{os.path.join(small_dir, name)}.parquet'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS FROM '{store.run_path('warehouse', run, name)}/*.parquet'")
    return con


def alike(got, wanted) -> bool:
    if isinstance(wanted, float | Decimal) and got is not None:
        rounded = 0.000501 if abs(wanted) <= 1 else 0.00501
        return abs(float(got) - float(wanted)) <= rounded
    if isinstance(wanted, dt.datetime):
        return got == wanted.date() if type(got) is dt.date else got == wanted
    return got == wanted


def place(row: tuple) -> tuple:
    """Order rows by what is no measured number, then by the numbers."""
    numbers = [isinstance(v, float | Decimal) for v in row]
    return (repr([v for v, n in zip(row, numbers, strict=True) if not n and v is not None]),
            [round(float(v), 6) for v, n in zip(row, numbers, strict=True) if n])


@pytest.mark.parametrize("reference", REFERENCES, ids=lambda path: path.stem)
def test_values(spark, small_dir, built, reference):
    if not built.execute("FROM duckdb_views() WHERE view_name = ?", [reference.stem]).fetchall():
        built.register(reference.stem, getattr(jobs, reference.stem)(spark, small_dir).toArrow())
    wanted = built.sql(reference.read_text())
    columns = wanted.columns
    want = sorted(wanted.fetchall(), key=place)
    got = sorted(built.sql(f"SELECT {', '.join(columns)} FROM {reference.stem}").fetchall(), key=place)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want, strict=True):
        assert all(map(alike, a, b)), dict(zip(columns, zip(a, b, strict=True), strict=True))


def test_centroids_parse_each_coordinate_once(spark, small_dir):
    plan = Warehouse(spark, small_dir).zip_centroids._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" as double)") == 2
