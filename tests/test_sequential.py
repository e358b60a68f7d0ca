"""Limits for interim looks against simulated random walks, and decisions on made-up readouts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import sequential

FACTS = ("customer_key string, purchased_at timestamp_ntz, is_late boolean, review_score int, order_status string")


def test_limits_spend_what_they_may():
    shares = [0.0, 0.2, 0.35, 0.35, 0.5, 0.6, 0.75, 0.9, 1.0]
    limits = sequential.look_limits(shares)
    assert limits[0] is limits[3] is None and limits[-1] == pytest.approx(2.07, abs=0.06)
    draw, walks = np.random.default_rng(5), 400_000
    walk, running = np.zeros(walks), np.ones(walks, bool)
    for before, share, limit in zip([0.0, *shares], shares, limits, strict=False):
        walk += draw.normal(size=walks) * np.sqrt(share - before)
        if limit is not None:
            running &= np.abs(walk) < limit * np.sqrt(share)
        assert 1 - running.mean() == pytest.approx(sequential.alpha_spent(share), abs=0.0015)
    assert sequential.alpha_spent(1.0) == pytest.approx(0.05, abs=1e-6)


def test_single_look_has_the_usual_limit():
    assert sequential.look_limits([1.0])[0] == pytest.approx(1.959964, rel=0.001)


def test_looks_without_orders_never_stop(spark):
    start = dt.datetime(2018, 3, 1)
    facts = spark.createDataFrame([(f"c{i}", start + dt.timedelta(hours=i), True, 1 + i % 2, "delivered") for i in range(700)], FACTS)
    rows = sorted(sequential.sequential_limits(facts, splits=300).collect())
    assert [r["look"] for r in rows] == list(range(1, 11)) and rows[0]["cum_orders"] == 0 and rows[-1]["cum_orders"] == 700
    rates = [r["ever_stopped_rate"] for r in rows]
    assert rates == sorted(rates) and 0 < rates[-1] < 0.1 and rows[0]["z_limit"] is None
    nothing = sorted(sequential.sequential_limits(facts.limit(0), splits=10).collect())
    assert [tuple(r) for r in nothing] == [(k, 0, 0.0, None, 0.0) for k in range(1, 11)]


def test_readout_of_few_orders(spark):
    day = dt.datetime(2018, 2, 1)
    treated = sequential.is_treated
    rows = [("a", day, True, 1, "delivered"), ("a", day, True, 3, "delivered"), ("b", day, True, 5, "delivered"),
            ("b", day, True, None, "delivered"), ("b", day, False, 5, "delivered"), ("c", day, None, None, "canceled"),
            ("d", dt.datetime(2019, 1, 1), True, 1, "delivered")]
    frame = spark.createDataFrame(rows, FACTS)
    got = {r["metric"]: tuple(r)[1:] for r in sequential.ab_test_readout(frame, frame["customer_key"] == "b").collect()}
    assert got["assigned"][:2] == (2, 1) and got["assigned"][5] == pytest.approx(0.5637, abs=1e-4)
    assert got["late_one_star"][:5] == (2, 1, 0.5, 0.0, -0.5) and got["late_one_star"][5] == pytest.approx(0.3865, abs=1e-4)
    assert got["late_score"] == (2, 1, 2.0, 5.0, 3.0, None)  # one score has no spread
    assert got["late_reviewed"][:2] == (2, 2) and got["on_time_score"] == (0, 1, None, 5.0, None, None)
    assert got["canceled"][:3] == (3, 3, 1 / 3)
    assert len(sequential.ab_test_readout(frame.limit(0)).collect()) == 6
    assert frame.select(treated(frame["customer_key"])).distinct().count() <= 2


@pytest.mark.parametrize("change,ship", [({}, True), ({"assigned": (0.1, 0.0001)}, False), ({"late_one_star": (-0.1, 0.2)}, False),
                                         ({"on_time_score": (-0.2, 0.01)}, False), ({"canceled": (0.01, 0.01)}, False),
                                         ({"canceled": (0.01, 0.6)}, True), ({"late_one_star": (None, None)}, False)])
def test_decision(spark, change, ship):
    readout = {"assigned": (0.0, 0.9), "late_one_star": (-0.1, 0.01), "on_time_score": (0.1, 0.01), "canceled": (-0.01, 0.01)} | change
    frame = spark.createDataFrame([(m, *v) for m, v in readout.items()], "metric string, difference double, p_value double")
    assert sequential.ship_decision(frame).first()["ship"] is ship
