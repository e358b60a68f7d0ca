"""Distributed ranks and tiles against brute force, on input that follows a shuffle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.ranking import with_rank, with_row_index, with_running_sum
from marketlens.operators.selection import rows_at, with_ntile


def _shuffled_input(spark):
    rng = np.random.default_rng(5)
    rows = [(f"k{i % 3001:05d}", int(v)) for i, v in enumerate(rng.integers(0, 40, 9000))]
    # The aggregate's output order is not fixed, which is what range sampling must survive.
    return spark.createDataFrame(rows, "k string, v int").groupBy("k").agg(F.sum("v").alias("v"))


def test_row_index_ntile_rank_and_running_sum(spark):
    df = _shuffled_input(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    expected = df.toPandas().sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    n = len(expected)

    idx = with_row_index(df, order, out="_r").toPandas().sort_values("_r")
    assert list(idx["k"]) == list(expected["k"])

    tiles = with_ntile(df, 7, [-F.col("v"), F.col("k")], "t").toPandas().sort_values(["v", "k"], ascending=[False, True])
    base, extra = divmod(n, 7)
    assert list(tiles["t"]) == list(np.repeat(np.arange(1, 8), [base + (i < extra) for i in range(7)]))

    ranks = with_rank(df, "v", ascending=False, out="rk").toPandas()
    brute = ranks["v"].rank(method="min", ascending=False).astype(int)
    assert list(ranks["rk"]) == list(brute)

    run = with_running_sum(df, order, "v", "cum").toPandas().sort_values(["v", "k"], ascending=[False, True])
    assert list(run["cum"]) == list(expected["v"].cumsum())


def test_rows_at_places_narrows_down_to_the_sorted_row(spark):
    rng = np.random.default_rng(3)
    values = [None if v < 200 else int(v) for v in rng.integers(0, 900, 9000)]  # NULLs and long ties
    df = spark.createDataFrame([(v, f"k{i:05d}") for i, v in enumerate(values)], "v int, k string")
    want = sorted((v is not None, v or 0, f"k{i:05d}") for i, v in enumerate(values))
    places = [0, 1, 1999, 4500, 4501, 8999, 9000]
    got = rows_at(df, [F.col("v"), F.col("k")], places, sorted_rows=300)
    assert {at: key["k1"] for at, key in got.items()} == {at: want[at][2] for at in places[:-1]}


def test_tiles_of_few_rows_and_of_repeated_keys(spark):
    few = spark.createDataFrame([(i,) for i in range(3)], "v int")
    assert [r["t"] for r in with_ntile(few, 5, [F.col("v")], "t").orderBy("v").collect()] == [1, 2, 3]
    assert with_ntile(few.limit(0), 5, [F.col("v")], "t").count() == 0
    alike = spark.range(900).select(F.lit(1).alias("v"))
    with pytest.raises(ValueError, match="equal keys"):
        rows_at(alike, [F.col("v")], [450], sorted_rows=100)
