"""Quality checks, split experiments and model effects on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import experiments, quality, regression, reports
from marketlens.sources.raw import RAW_COLUMNS, raw_schema, schema_report


def _rows(frame) -> set[tuple]:
    return set(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def children(spark):
    """Staged items, payments and reviews with an orphan, a repeated key and a bad amount each."""
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", 5.0, 1.0), ("o1", 1, "p1", "s1", 5.0, 0.0), ("o2", 1, "p9", None, -1.0, 0.0), ("o9", 2, "p9", "s9", None, -0.5)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    payments = spark.createDataFrame([("o1", 1, "boleto", 0.0), ("o9", 1, "cash", -2.0), ("o9", 1, None, None)],
                                     "order_id string, payment_sequential int, payment_type string, payment_value double")
    reviews = spark.createDataFrame([("r1", "o1", 5), ("r1", "o2", 0), ("r1", "o2", 6), (None, None, None)],
                                    "review_id string, order_id string, review_score int")
    return items, payments, reviews


def test_failing_rows(spark, children):
    items, payments, reviews = children
    orders = spark.createDataFrame([("o1", "delivered"), ("o2", "lost"), (None, None)], "order_id string, order_status string")
    products, sellers = (spark.createDataFrame([(k,)], f"{c} string") for k, c in (("p1", "product_id"), ("s1", "seller_id")))
    regions = spark.createDataFrame([("AA", "South"), ("BB", "south")], "state string, region string")
    assert _rows(quality.orphan_items(items, payments, reviews, orders, products, sellers)) == {
        ("order_items.product_id", 2, 1), ("order_items.seller_id", 1, 1), ("order_items.order_id", 1, 1), ("order_payments.order_id", 2, 1)}
    assert _rows(quality.duplicate_composite_keys(items, payments, reviews)) == {
        ("order_items", "o1|1", 2), ("order_payments", "o9|1", 2), ("order_reviews", "r1|o2", 2)}
    assert _rows(quality.negative_amounts(items, payments, reviews)) == {
        ("order_items.price", "o2|1", "-1.0"), ("order_items.freight_value", "o9|2", "-0.5"), ("order_payments.payment_value", "o9|1", "-2.0"),
        ("order_reviews.review_score", "o2|r1", "0"), ("order_reviews.review_score", "o2|r1", "6")}
    assert _rows(quality.unexpected_values(orders, payments, reviews, regions)) == {
        ("order_status", "lost", 1), ("payment_type", "cash", 1), ("review_score", "0", 1), ("review_score", "6", 1), ("region", "south", 1)}


def test_blank_keys_and_broken_marts(spark):
    raw = {t: spark.createDataFrame([[" "] * len(c), [None] * len(c), ["x"] * len(c)], raw_schema(t)) for t, c in RAW_COLUMNS.items()}
    assert _rows(quality.missing_required_values(raw)) == {(t, c, 2) for t, cs in quality.REQUIRED_COLUMNS.items() for c in cs}
    summary = spark.createDataFrame([(3, 3)], "repeat_customers long, customers long")
    cohorts = spark.createDataFrame([(5, 4, 125.0), (1, 4, 25.0), (0, 4, None)], "active_customers long, cohort_size long, retention_pct double")
    assert _rows(quality.mart_expression_checks(summary, cohorts)) == {
        ("kpi_summary.repeat_lt_customers", 1), ("cohort_retention.active_le_size", 1), ("cohort_retention.pct_range", 1)}
    day = dt.datetime(2018, 1, 2)
    facts = spark.createDataFrame([("a", True, day, day), ("b", True, day, day - dt.timedelta(seconds=1)), ("c", False, day, dt.datetime(2017, 1, 1)),
                                   ("d", True, None, day)], "order_id string, is_delivered boolean, purchased_at timestamp_ntz, delivered_customer_at timestamp_ntz")
    assert [r["order_id"] for r in quality.delivered_before_purchase(facts).collect()] == ["b"]


def test_mean_retention_takes_large_cohorts_only(spark):
    cohorts = spark.createDataFrame([(1, 50, 500), (1, 10, 1000), (1, 400, 499), (0, 500, 500)], "month_index int, active_customers long, cohort_size long")
    assert tuple(reports.mean_retention(cohorts).first()) == (2, 5.5)
    assert tuple(reports.mean_retention(cohorts.limit(0)).first()) == (0, None)


def test_columns_are_compared_by_position(spark):
    found = {t: raw_schema(t) for t in RAW_COLUMNS}
    fields = found["sellers"].fields
    found["sellers"] = type(found["sellers"])([fields[1], fields[0], *fields[2:]]).add("extra", "integer")
    del found["category_patch"]
    wrong = [tuple(r) for r in schema_report(spark, found).where("NOT matches").collect()]
    names = [f.name for f in fields]
    assert wrong == [("sellers", 1, names[0], names[1], "string", False), ("sellers", 2, names[1], names[0], "string", False),
                     ("sellers", 5, None, "extra", "int", False),
                     *[("category_patch", i + 1, c, None, None, False) for i, c in enumerate(RAW_COLUMNS["category_patch"])]]


def test_splits_without_effect_and_with_one(spark):
    draw, start = np.random.default_rng(4), dt.datetime(2018, 1, 1)
    rows = [(f"o{i}", f"c{i // 2}", True, 1 if draw.random() < 0.5 else 4, start + dt.timedelta(minutes=80 * i), "South") for i in range(3000)]
    facts = spark.createDataFrame(rows, "order_id string, customer_key string, is_late boolean, review_score int, purchased_at timestamp_ntz, customer_region string")
    tested = experiments.aa_calibration(facts, splits=600).toPandas()
    assert (tested["n_a"] + tested["n_b"] == 3000).all() and tested["n_a"].std() > 20
    assert 0.02 < tested["significant"].mean() < 0.085 and ((tested["z"].abs() > 1.96) == tested["significant"]).all()
    # Half of 3000 orders an arm: a drop of ten points is found nearly always, none of it hardly ever.
    power = [experiments.empirical_power(facts, effect_pp=e, splits=200).first()["power"] for e in (10, 0)]
    assert power[0] > 0.97 and power[1] < 0.07
    looks = sorted(experiments.interim_looks(facts, splits=600).collect())
    ever = [r["ever_rejected_rate"] for r in looks]
    assert looks[-1]["cum_orders"] == 3000 and ever == sorted(ever) and ever[-1] > 2 * looks[-1]["reject_rate"] > 0.04


def test_baselines_without_late_reviews(spark):
    facts = spark.createDataFrame([], "order_id string, customer_key string, is_late boolean, review_score int, purchased_at timestamp_ntz, customer_region string")
    assert tuple(experiments.experiment_baseline(facts).first()) == ("ALL", *[None] * 7)
    assert [tuple(r) for r in experiments.ab_test_plan(facts).collect()] == [(None,) * 5]


def test_plan_takes_the_smallest_effect_in_time(spark):
    start = dt.datetime(2018, 1, 1)
    rows = [(f"o{i}", f"c{i}", True, 1 + i % 2, start + dt.timedelta(days=i % 31), "South") for i in range(700)]
    facts = spark.createDataFrame(rows, "order_id string, customer_key string, is_late boolean, review_score int, purchased_at timestamp_ntz, customer_region string")
    plan = experiments.ab_test_plan(facts).first()
    # From 50%: a drop of 8 points takes 610 units an arm by Cohen's h, of 7 points 798.
    assert (plan["baseline"], plan["monthly_traffic"], plan["mde_pp"]) == (0.5, 700.0, 7)
    assert plan["n_per_arm"] == pytest.approx(798, abs=3) and plan["months"] == pytest.approx(2 * plan["n_per_arm"] / 700)


def test_orders_without_a_region_stay_in_the_model(spark):
    rows = [(f"o{i}", bool(i % 2), 5 - i % 3, i % 3 == 2, 10 + i, 2, 1, 1, 20, "boleto" if i % 2 else None, region, "toys")
            for i, region in enumerate(["North", None, "Southeast", None])]
    study = spark.createDataFrame(rows, "order_id string, is_late boolean, review_score int, is_one_star boolean, items_value int, freight_value int, "
                                        "items_count int, sellers_count int, promised_days int, payment_type_primary string, customer_region string, top_category string")
    design = regression.build_design(study)
    assert {r["order_id"]: r["region_north"] for r in design.frame.collect()} == {"o0": 1, "o1": 0, "o2": 0, "o3": 0}
    assert regression.complete_rows(design).count() == 4


def test_effects_match_numeric_derivatives(spark):
    draw = np.random.default_rng(9)
    x = np.column_stack([draw.normal(size=2000), draw.random(2000) < 0.4])
    y = draw.random(2000) < 1 / (1 + np.exp(0.3 - 0.7 * x[:, 0] - x[:, 1]))
    rows = spark.createDataFrame([(int(c), float(a), float(b)) for c, (a, b) in zip(y, x, strict=True)], "label int, a double, b double")
    model = regression.fit_logit(rows, ["a", "b"], {"b"})

    def effects(beta: np.ndarray) -> np.ndarray:
        def p(a, b):
            return 1 / (1 + np.exp(-(beta[0] + beta[1] * a + beta[2] * b)))
        return np.array([(p(x[:, 0] + 1e-5, x[:, 1]) - p(x[:, 0] - 1e-5, x[:, 1])).mean() / 2e-5, (p(x[:, 0], 1) - p(x[:, 0], 0)).mean()])

    slopes = np.column_stack([(effects(model.beta + step) - effects(model.beta - step)) / 2e-4 for step in np.eye(3) * 1e-4])
    errors = np.sqrt(np.einsum("ij,jk,ik->i", slopes, model.cov, slopes))
    got = {r["term"]: r for r in regression.marginal_effects(spark, rows, model).collect()}
    assert [got[t]["ame"] for t in "ab"] == pytest.approx(effects(model.beta), rel=1e-4)
    assert [got[t]["std_err"] for t in "ab"] == pytest.approx(errors, rel=1e-3)
    odds = {r["term"]: r for r in regression.odds_ratios(spark, model).collect()}
    assert odds["b"]["odds_ratio"] == pytest.approx(np.exp(model.beta[2]))
    assert odds["b"]["or_high"] == pytest.approx(np.exp(model.beta[2] + 1.959964 * np.sqrt(model.cov[2, 2])))
