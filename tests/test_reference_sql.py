"""Queries against their reference SQL, run by DuckDB over the same raw files."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from marketlens.operators import quality, rollups
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RAW_TABLES

CASES = [
    ("order_items_rollup", rollups.ORDER_ITEMS_ROLLUP_SQL, ["order_id"]),
    ("zip_centroids", rollups.ZIP_CENTROIDS_SQL, ["zip_prefix"]),
    ("order_payments_rollup", rollups.ORDER_PAYMENTS_ROLLUP_SQL, ["order_id"]),
    ("dup_review_ids", quality.DUP_REVIEW_IDS_SQL, ["review_id"]),
]


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _frame(spark, data_dir: str, name: str):
    wh = Warehouse(spark, data_dir)
    if name == "dup_review_ids":
        return quality.dup_review_ids(wh.stg_reviews)
    return wh.model(name)


def _normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if c in keys:
            continue
        numeric = pd.to_numeric(out[c].astype("object"), errors="coerce")
        if numeric.notna().sum() == out[c].notna().sum():
            out[c] = numeric.astype("float64")
        else:
            out[c] = out[c].astype("object").where(out[c].notna(), None)
    return out.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, name, sql, keys):
    data_dir = small_dir if which == "small" else odd_dir
    expected = _normalise(_duck(data_dir).execute(sql).df(), keys)
    got = _normalise(_frame(spark, data_dir, name).toPandas(), keys)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-9, atol=1e-9)
