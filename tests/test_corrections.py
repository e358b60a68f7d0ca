"""Small hand-made cases: money, ratios, separation, collinear terms, late changes, regional marts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import to_money
from marketlens.operators import inference, regression
from marketlens.plans import jobs, publish
from marketlens.plans.warehouse import Warehouse
from marketlens.streaming import incremental


def test_money_is_never_rounded(spark):
    good = spark.createDataFrame([("58.9",), (" 58 ",), ("58.900",), ("",)], "v string")
    assert [str(r[0]) for r in good.select(to_money("v")).collect()] == ["58.90", "58.00", "58.90", "None"]
    with pytest.raises(Exception, match="more than two decimals"):
        spark.createDataFrame([("58.999",)], "v string").select(to_money("v")).collect()


def test_ratio_is_zero_when_only_the_first_rate_is(spark):
    row = spark.createDataFrame([(0, 1, 2, 33), (1, 4, 0, 9)], "x1 long, n1 long, x2 long, n2 long").select(
        *inference.two_proportion_columns()).collect()
    assert (row[0]["risk_ratio"], row[0]["odds_ratio"], row[0]["rr_low"]) == (0.0, 0.0, None)
    assert (row[1]["risk_ratio"], row[1]["odds_ratio"]) == (None, None)


def test_separated_design_does_not_converge(spark):
    draw = np.random.default_rng(0)
    rows = [(int(draw.random() < 0.3), float(draw.normal()), 0) for _ in range(400)] + [(0, float(draw.normal()), 1)] * 30
    frame = spark.createDataFrame(rows, "label int, x double, level int")
    assert not regression.fit_logit(frame, ["x", "level"]).converged
    assert regression.fit_logit(frame, ["x"]).converged
    small = frame.withColumn("x", F.col("x") / 1000)  # a large coefficient is no separation
    assert regression.fit_logit(small, ["x"]).converged


def test_only_collinear_terms_lose_their_inflation(spark):
    draw = np.random.default_rng(1)
    rows = [(float(a), float(2 * a), float(b)) for a, b in draw.normal(size=(300, 2))]
    frame = spark.createDataFrame(rows, "a double, twice double, b double")
    got = {r["term"]: r["vif"] for r in regression.variance_inflation(spark, frame, ["a", "twice", "b"]).collect()}
    assert got["a"] is None and got["twice"] is None and 1 <= got["b"] < 1.1


def test_merge_takes_late_orders_and_changed_rows(spark, small_dir, scratch):
    raw = dict(Warehouse(spark, small_dir).raw_tables)
    late = raw["shop_orders"].orderBy("order_id").limit(1)
    before = raw | {"shop_orders": raw["shop_orders"].join(late, "order_id", "left_anti")}
    out = os.path.join(scratch, "merge")
    first = incremental.merge_fact_orders(spark, before, out).count()
    runs = len(os.listdir(os.path.join(out, "facts")))
    paid = raw["order_payments"].orderBy(F.desc("order_id")).first()["order_id"]
    after = raw | {"order_payments": raw["order_payments"].withColumn(
        "payment_value", F.when(F.col("order_id") == paid, "1.00").otherwise(F.col("payment_value")))}
    merged = incremental.merge_fact_orders(spark, after, out)
    rebuilt = incremental.merge_fact_orders(spark, after, os.path.join(scratch, "rebuilt"))
    assert merged.count() == first + 1
    assert merged.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(merged).isEmpty()
    newest = max(os.listdir(os.path.join(out, "facts")))
    assert runs == 1 and 1 <= sum(d.startswith("purchase_month") for d in os.listdir(os.path.join(out, "facts", newest))) <= 2


def test_regional_and_cohort_marts_add_up(spark, small_dir):
    monthly = jobs.kpi_monthly(spark, small_dir).agg(F.sum("orders"), F.sum("delivered_orders"), F.sum("gmv")).first()
    regional = jobs.kpi_monthly_by_region(spark, small_dir).agg(F.sum("orders"), F.sum("delivered_orders"), F.sum("gmv")).first()
    assert tuple(monthly) == tuple(regional)
    gmv = jobs.kpi_summary(spark, small_dir).first()["gmv"]
    assert jobs.cohort_revenue(spark, small_dir).agg(F.sum("gmv")).first()[0] == gmv
    lanes = jobs.seller_state_flows(spark, small_dir).agg(F.sum("gmv")).first()[0]
    assert lanes == jobs.fact_order_items(spark, small_dir).where("is_delivered").agg(F.sum("price")).first()[0]


def test_marts_answer_sql_with_bound_values(spark, small_dir, scratch):
    query = "SELECT count(*) AS n FROM dim_seller WHERE state = :state"
    root = os.path.join(scratch, "store")
    hostile = "SP' OR '1' = '1"
    assert publish.ask_marts(spark, small_dir, query, {"state": hostile}, root).first()["n"] == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        publish.ask_marts(spark, small_dir, query, {}, root).collect()
