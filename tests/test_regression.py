"""The distributed logistic fit against a single-machine Newton solve, and the split."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import regression


def _newton(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ beta)))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def test_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    n = 3000
    a = rng.normal(size=n)
    b = (rng.random(n) < 0.3).astype(float)
    eta = -0.5 + 0.8 * a - 1.2 * b
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = spark.createDataFrame(
        [(int(y[i]), float(a[i]), float(b[i])) for i in range(n)], "label int, a double, b double"
    ).repartition(4)
    model = regression.fit_logit(rows, ["a", "b"], {"b"})
    expected = _newton(np.column_stack([np.ones(n), a, b]), y)
    assert model.converged
    assert model.n == n
    np.testing.assert_allclose(model.beta, expected, rtol=1e-6, atol=1e-8)


def test_stratified_split_holds_out_each_class(spark):
    ids = [(f"o{i:04d}", 1 if i % 7 == 0 else 0) for i in range(700)]
    design = spark.createDataFrame(ids, "order_id string, label int")
    split = regression.stratified_split(design, test=0.2, seed=11)
    counts = {(r["label"], r["split"]): r["n"] for r in
              split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts[(1, "test")] == 20 and counts[(1, "train")] == 80
    assert counts[(0, "test")] == 120 and counts[(0, "train")] == 480
    again = regression.stratified_split(design, test=0.2, seed=11)
    assert split.exceptAll(again).count() == 0


@pytest.mark.parametrize("share", [0.25])
def test_vif_of_independent_terms_is_near_one(spark, share):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame(
        [(float(u), float(v)) for u, v in rng.normal(size=(2000, 2))], "a double, b double")
    out = {r["term"]: r["vif"] for r in regression.variance_inflation(spark, rows, ["a", "b"]).collect()}
    assert out["a"] == pytest.approx(1.0, abs=share) and out["b"] == pytest.approx(1.0, abs=share)
