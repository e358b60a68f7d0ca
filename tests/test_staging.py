"""Staging and roll-ups on small hand-built raw rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import rollups, staging
from marketlens.sources.raw import raw_schema


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def test_stg_orders_cleans_status_and_times(spark):
    rows = [
        (" o1 ", "c1", " DELIVERED ", "2017-01-02 03:04:05", "", None, "2017-01-09 10:00:00",
         "2017-01-20 00:00:00"),
        ("o2", "c2", "canceled", "2017-02-01 00:00:00", "   ", None, None, "2017-02-10 00:00:00"),
    ]
    out = {r["order_id"]: r for r in staging.stg_orders(_raw(spark, "shop_orders", rows)).collect()}
    assert set(out) == {"o1", "o2"}
    assert out["o1"]["order_status"] == "delivered"
    assert out["o1"]["purchased_at"] == dt.datetime(2017, 1, 2, 3, 4, 5)
    assert out["o1"]["approved_at"] is None
    assert out["o2"]["approved_at"] is None
    assert out["o2"]["delivered_customer_at"] is None


def test_stg_order_items_money_and_item_number(spark):
    rows = [("o1", " 1", "p1", "s1", "2017-01-05 00:00:00", " 58 ", "0.00"),
            ("o1", "2", "p1", "s2", "2020-01-05 00:00:00", "10.5", "3.25")]
    out = staging.stg_order_items(_raw(spark, "order_items", rows)).orderBy("order_item_id").collect()
    assert [r["order_item_id"] for r in out] == [1, 2]
    assert out[0]["price"] == Decimal("58.00")
    assert out[1]["freight_value"] == Decimal("3.25")


def test_items_rollup_counts_sellers_and_sums(spark):
    rows = [("o1", "1", "p1", "s1", "2017-01-05 00:00:00", "10.00", "1.00"),
            ("o1", "2", "p1", "s1", "2017-01-05 00:00:00", "10.00", "1.00"),
            ("o1", "3", "p2", "s2", "2017-01-05 00:00:00", "5", "0.50"),
            ("o2", "1", "p3", "s2", "2017-01-05 00:00:00", "7.25", "0")]
    items = staging.stg_order_items(_raw(spark, "order_items", rows))
    out = {r["order_id"]: r for r in rollups.order_items_rollup(items).collect()}
    assert (out["o1"]["items_count"], out["o1"]["sellers_count"]) == (3, 2)
    assert out["o1"]["items_value"] == Decimal("25.00")
    assert out["o1"]["freight_value"] == Decimal("2.50")
    assert out["o2"]["items_value"] == Decimal("7.25")


def test_latest_review_ranking(spark):
    # Made-up reviews: order a has an unanswered review that must win, order b
    # ties on answer time and falls back to creation time, order c ties on
    # both and falls back to the smallest review id.
    rows = [
        ("r1", "a", "5", None, "nice", "2017-01-01 00:00:00", "2017-01-03 00:00:00"),
        ("r2", "a", "1", None, None, "2017-01-02 00:00:00", ""),
        ("r3", "b", "4", None, "  ", "2017-01-01 00:00:00", "2017-01-05 00:00:00"),
        ("r4", "b", "2", None, None, "2017-01-02 00:00:00", "2017-01-05 00:00:00"),
        ("r9", "c", "3", None, None, "2017-01-01 00:00:00", "2017-01-05 00:00:00"),
        ("r5", "c", "4", None, None, "2017-01-01 00:00:00", "2017-01-05 00:00:00"),
        ("r5", "d", "4", None, None, "2017-01-01 00:00:00", "2017-01-05 00:00:00"),
    ]
    reviews = staging.stg_reviews(_raw(spark, "order_reviews", rows))
    out = {r["order_id"]: r for r in rollups.latest_review(reviews).collect()}
    assert out["a"]["review_id"] == "r2"
    assert out["b"]["review_id"] == "r4"
    assert out["c"]["review_id"] == "r5"
    assert out["d"]["review_id"] == "r5"
    assert out["a"]["has_review_comment"] is False
    assert out["b"]["has_review_comment"] is False


def test_payments_primary_type_is_largest_row(spark):
    rows = [("o1", "1", "credit_card", "3", "50.00"),
            ("o1", "2", "VOUCHER", "1", "80.00"),
            ("o1", "3", "voucher", "1", "10.00"),
            ("o2", "2", "boleto", "1", "20"),
            ("o2", "1", "voucher", "1", "20")]
    pays = staging.stg_payments(_raw(spark, "order_payments", rows))
    out = {r["order_id"]: r for r in rollups.order_payments_rollup(pays).collect()}
    assert out["o1"]["payment_type_primary"] == "voucher"
    assert out["o1"]["payment_value"] == Decimal("140.00")
    assert out["o1"]["max_installments"] == 3
    assert out["o2"]["payment_type_primary"] == "voucher"
