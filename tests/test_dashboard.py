"""Dashboard, memo, comment and risk figures, worked out by hand or again in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketlens.operators import comments, dashboard, late_risk, marts
from marketlens.plans.warehouse import Warehouse

FACTS = ("order_id string, customer_key string, purchased_at timestamp_ntz, approved_at timestamp_ntz, "
         "delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz, is_delivered boolean, is_late boolean, "
         "review_score int, customer_region string, items_value int, delivery_days int")


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2018, month, day, hour)


@pytest.fixture(scope="module")
def orders(spark):
    """Two sellers, one order that both share, one order never delivered and one without a region."""
    return spark.createDataFrame([
        ("a", "p", at(1), at(2), at(3), at(5), True, False, 5, "South", 30, 4),
        ("b", "p", at(2), at(3), at(4), at(9), True, True, 1, "South", 10, 7),
        ("c", "q", at(3), at(2), at(4), at(6), True, False, None, None, 20, 3),
        ("d", "r", at(4), None, None, None, False, None, 2, "South", 99, None),
        ("e", "r", at(1, month=2), at(1, 12, 2), at(2, 0, 2), at(3, 0, 2), True, None, 3, "Northeast", 5, 2),
    ], FACTS).withColumn("items_value", F.col("items_value").cast("decimal(20,2)"))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        ("a", "s", "x", 10, at(4)), ("a", "t", "y", 20, at(2)), ("b", "s", "x", 10, at(3)),
        ("c", "s", "gone", 20, None), ("d", "s", "x", 99, at(9)), ("e", "t", "z", 5, at(9, 0, 2)),
    ], "order_id string, seller_key string, product_key string, price int, shipping_limit_at timestamp_ntz").withColumn(
        "price", F.col("price").cast("decimal(10,2)"))


@pytest.fixture(scope="module")
def products(spark):
    """Product y has two rows, z no translation."""
    return spark.createDataFrame([("x", "toys"), ("y", "toys"), ("y", "art"), ("z", None)], "product_key string, category_en string")


def test_every_dashboard_choice(orders, items, products):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard.dashboard_kpis(items, orders, products).collect()}
    category = {"x": "toys", "y": "art"}
    known = {r["order_id"]: r for r in orders.where("is_delivered").collect()}
    cells = defaultdict(list)
    for item in items.collect():
        if order := known.get(item["order_id"]):
            own = f"{order['purchased_at']:%Y-%m}", order["customer_region"], category.get(item["product_key"])
            for key in product(*[(value, "ALL") for value in own]):
                cells[key].append((item["price"], order))
    assert set(got) == set(cells)
    for key, lines in cells.items():
        basket = {order["order_id"]: order for _, order in lines}.values()
        people = [order["customer_key"] for order in basket]
        scores = [order["review_score"] for order in basket if order["review_score"]]
        late = [order["is_late"] for order in basket if order["is_late"] is not None]
        gmv = sum(price for price, _ in lines)
        count, buyers, repeat, sales, aov, on_time, review = got[key]
        assert (count, buyers, sales, float(aov)) == (len(basket), len(set(people)), gmv, round(float(gmv) / len(basket), 2))
        assert repeat == sum(people.count(p) > 1 for p in set(people)) / buyers
        assert on_time == (late.count(False) / len(late) if late else None)
        assert review == (sum(scores) / len(scores) if scores else None)


def test_seller_months(orders, items, products):
    got = {(r["seller_key"], r["month_start"].month): tuple(r)[2:] for r in
           dashboard.seller_detail_monthly(items, orders, products).collect()}
    # In January s sells toys for 20 and an unknown product for 20: the smaller name leads.
    assert got == {
        ("s", 1): (3, 40, 1, 1 / 3, 3.0, 1 / 4, 11 / 3, "toys"),
        ("t", 1): (1, 20, 2, 0.0, 5.0, 1 / 4, 11 / 3, "art"),
        ("t", 2): (1, 5, 1, None, 3.0, None, 3.0, "unknown"),
    }


def test_stage_times_need_all_times_in_order(orders, items):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in dashboard.delivery_stage_times(orders, items).collect()}
    assert got == {("South", False): (1, 1, 1.0, 1.0, 2.0, 0.0), ("South", True): (1, 1, 1.0, 1.0, 5.0, 1.0),
                   (None, False): (1, 0, None, None, None, None)}


def test_memo_effects(spark, orders, items):
    card = spark.createDataFrame([("s", 1, 3, 10), ("t", 0, 1, 1)],
                                 "seller_key string, late_orders long, orders_with_delivery_date long, late_decile int")
    got = {r[0]: tuple(r)[1:] for r in dashboard.memo_impact(orders, marts.seller_orders(items, orders), card).collect()}
    assert got["late_voucher"] == (1, 1.0, 0.92, pytest.approx(-0.08), 2, pytest.approx(-0.04), None)
    assert got["seller_sla"] == (3, 1 / 3, pytest.approx(1 / 6), pytest.approx(-0.5), 4, pytest.approx(-0.125), None)
    assert got["northeast_delivery"] == (0, None, 1 / 3, None, 3, None, None)
    assert got["second_purchase"] == (3, 1 / 3, pytest.approx(1 / 3 + 0.01), pytest.approx(0.03), 3, pytest.approx(0.01),
                                      pytest.approx(0.03 * 65 / 4))
    nothing = dashboard.memo_impact(orders.limit(0), marts.seller_orders(items, orders.limit(0)), card.limit(0)).collect()
    assert all(tuple(r)[1:] == (0, None, None, None, 0, None, None) for r in nothing) and len(nothing) == 4


def test_comment_terms(spark, orders):
    reviews = spark.createDataFrame([
        ("1", "a", "Não recebi, NÃO\r\nrecebi!", 5, at(3)), ("2", "a", "old words", 5, at(2)),
        ("3", "b", "nao recebi", 1, at(3)), ("4", "c", "10/10 :)", 1, at(3)), ("5", "d", None, 1, at(3)),
    ], "review_id string, order_id string, review_comment_message string, review_score int, review_answered_at timestamp_ntz"
    ).withColumn("review_created_at", F.col("review_answered_at"))
    got = {r["term"]: tuple(r)[1:] for r in comments.review_terms(orders, reviews).collect()}
    assert set(got) == {"não", "recebi", "não recebi", "recebi não", "nao", "nao recebi"}
    assert got["recebi"] == (2, 1, 0.5, pytest.approx(0.75), 1)
    assert got["não recebi"] == (1, 0, 0.0, 0.0, 0)


def test_risk_ignores_what_happens_after_purchase(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    homes = spark.createDataFrame([], "order_id string, home_lat double, home_lng double")
    facts = wh.fact_orders
    new = F.col("purchased_at") >= late_risk.CUTOFF

    def risks(frame):
        features = late_risk.purchase_features(frame, wh.sold_items, wh.dim_product, wh.dim_seller, homes)
        return {r["order_id"]: r["late_risk"] for r in late_risk.late_risk_scores(features).collect()}

    before = risks(facts)
    after = risks(facts.withColumn("is_late", F.when(~new, F.col("is_late"))))
    assert before.keys() == after.keys() and len(before) == facts.where(new).count()
    assert all(0 <= risk <= 1 and risk == pytest.approx(after[key]) for key, risk in before.items())
    unlearnt = facts.where(new)
    assert set(risks(unlearnt).values()) == {0.0}


def test_average_precision_with_ties(spark):
    rows = [("a", 0.9, True), ("b", 0.5, False), ("c", 0.5, True), ("d", 0.1, False), ("e", 1.0, None)]
    got = late_risk.average_precision(spark.createDataFrame(rows, "order_id string, late_risk double, is_late boolean")).first()
    assert tuple(got) == (pytest.approx((1 + 2 / 3) / 2), 0.5, 4)
