"""Statistical column expressions against known values and brute force."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import stats
from marketlens.operators import regression


def _one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_normal_and_chi_square_tails(spark):
    row = _one(spark, stats.normal_p_two_sided(F.lit(1.959964)).alias("p"),
               stats.chi2_sf(F.lit(3.841459), F.lit(1)).alias("c1"),
               stats.chi2_sf(F.lit(5.991465), F.lit(2)).alias("c2"),
               stats.chi2_sf(F.lit(11.0705), F.lit(5)).alias("c5"))
    assert row["p"] == pytest.approx(0.05, abs=1e-6)
    assert row["c1"] == pytest.approx(0.05, abs=1e-6)
    assert row["c2"] == pytest.approx(0.05, abs=1e-6)
    assert row["c5"] == pytest.approx(0.05, abs=1e-5)


def test_wilson_interval(spark):
    low, high = stats.wilson_bounds(F.lit(10), F.lit(100))
    row = _one(spark, low.alias("l"), high.alias("h"))
    assert row["l"] == pytest.approx(0.05523, abs=1e-4)
    assert row["h"] == pytest.approx(0.17437, abs=1e-4)
    low0, high0 = stats.wilson_bounds(F.lit(0), F.lit(0))
    empty = _one(spark, low0.alias("l"), high0.alias("h"))
    assert empty["l"] is None and empty["h"] is None


def test_sample_size_formulas(spark):
    row = _one(spark, stats.cohen_n_per_arm(F.lit(0.30), F.lit(0.25)).alias("h"),
               stats.pooled_n_per_arm(F.lit(0.30), F.lit(0.25)).alias("p"))
    h = abs(2 * math.asin(math.sqrt(0.30)) - 2 * math.asin(math.sqrt(0.25)))
    assert row["h"] == math.ceil(2 * (stats.Z_975 + stats.Z_80) ** 2 / h ** 2)
    assert 1200 < row["p"] < 1300


def test_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across and within classes.
    data = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.4, 1), (0.1, 0), (0.7, 0), (0.7, 1)]
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    df = spark.createDataFrame(data, "score double, label int")
    assert regression.roc_auc(df).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
