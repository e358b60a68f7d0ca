"""Bootstrap intervals against plain resampling of made-up customers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.intervals import kpi_intervals, poisson_weight

def _customers(count: int) -> list[list[tuple[float, float, float]]]:
    draw = np.random.default_rng(2)
    # Orders of one customer are alike, so that resampling orders would be wrong.
    return [[(round(float(v), 2), round(float(d), 2), round(float(d) + 9, 2)) for v, d in
             zip(draw.lognormal(4 + mean, 0.3, n), draw.gamma(4, 2.5 + mean, n), strict=True)]
            for mean, n in zip(draw.uniform(0, 1.5, count), draw.integers(1, 5, count), strict=True)]


def test_ends_match_plain_resampling(spark):
    customers = _customers(1500)
    rows = [(f"c{i}", "South" if i % 3 else None, v, True, False, d, p) for i, orders in enumerate(customers) for v, d, p in orders]
    facts = spark.createDataFrame(rows, "customer_key string, customer_region string, v double, is_delivered boolean, is_late boolean, "
                                        "d double, p double").select(
        "customer_key", "customer_region", F.col("v").cast("decimal(20,2)").alias("items_value"), "is_delivered", "is_late",
        F.col("d").cast("decimal(10,2)").alias("delivery_days"), F.col("p").cast("decimal(10,2)").alias("promised_days"))
    got = {(r["metric"], r["customer_region"]): r for r in kpi_intervals(facts).collect()}
    assert len(got) == 9 and got["aov", "ALL"]["customers"] == 1500 and got["aov", None]["customers"] == 500

    draw, plain = np.random.default_rng(1), []
    for _ in range(1500):
        orders = np.array([o for i in draw.integers(0, 1500, 1500) for o in customers[i]])
        plain.append((orders[:, 0].mean(), np.median(orders[:, 1]), np.median(orders[:, 2])))
    everything = np.array([o for orders in customers for o in orders])
    whole = (everything[:, 0].mean(), np.median(everything[:, 1]), np.median(everything[:, 2]))
    for place, metric in enumerate(("aov", "median_delivery_days", "median_promised_days")):
        row = got[metric, "ALL"]
        low, high = np.percentile([p[place] for p in plain], [2.5, 97.5])
        assert row["estimate"] == pytest.approx(whole[place])
        assert abs(row["low"] - low) < 0.15 * (high - low) and abs(row["high"] - high) < 0.15 * (high - low), metric
    again = {(r["metric"], r["customer_region"]): r for r in kpi_intervals(facts.orderBy(F.rand(3)).repartition(7)).collect()}
    assert got == again


def test_few_orders(spark):
    rows = [("a", "South", 10, True, None, None, 5), ("a", "South", 20, True, False, 3, 6), ("b", "North", 7, False, None, None, 5)]
    frame = spark.createDataFrame([(k, r, v, d, late, a, p) for k, r, v, d, late, a, p in rows],
                                  "k string, r string, v int, d boolean, l boolean, a int, p int").select(
        F.col("k").alias("customer_key"), F.col("r").alias("customer_region"), F.col("v").cast("decimal(20,2)").alias("items_value"),
        F.col("d").alias("is_delivered"), F.col("l").alias("is_late"), F.col("a").cast("decimal(10,2)").alias("delivery_days"),
        F.col("p").cast("decimal(10,2)").alias("promised_days"))
    got = {(r["metric"], r["customer_region"]): tuple(r)[2:] for r in kpi_intervals(frame).collect()}
    assert got == {(m, r): v for r in ("South", "ALL") for m, v in {
        "aov": (1, 15.0, 15.0, 15.0), "median_delivery_days": (1, 3.0, 3.0, 3.0), "median_promised_days": (1, 6.0, 6.0, 6.0)}.items()}
    assert kpi_intervals(frame.limit(0)).count() == 0


def test_weights_count_draws(spark):
    weights = spark.range(200_000).select(poisson_weight(F.lit(1), F.col("id")).alias("w")).agg(
        F.avg("w"), F.variance("w"), F.avg((F.col("w") == 0).cast("int"))).first()
    assert weights[0] == pytest.approx(1, abs=0.02) and weights[1] == pytest.approx(1, abs=0.03)
    assert weights[2] == pytest.approx(0.3679, abs=0.01)
