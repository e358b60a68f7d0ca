"""Seller records at purchase against a plain version; all orders are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators.history import seller_record_at_purchase
from marketlens.plans.warehouse import Warehouse

FACTS = ("order_id string, purchased_at timestamp_ntz, delivered_carrier_at timestamp_ntz, "
         "delivered_customer_at timestamp_ntz, is_late boolean")


def _orders(count: int) -> tuple[list[tuple], list[tuple]]:
    draw, start = random.Random(7), dt.datetime(2018, 1, 1)

    def time(low: int, high: int) -> dt.datetime | None:
        # Half hours, so that many times are equal; some lie before the purchase.
        return None if draw.random() < 0.1 else start + dt.timedelta(minutes=30 * draw.randint(low, high))

    facts = [(f"o{i}", time(0, 60), time(-5, 90), delivered := time(-5, 120),
              None if delivered is None or draw.random() < 0.1 else draw.random() < 0.4) for i in range(count)]
    items = [(f"o{i}", draw.choice("aaab")) for i in range(count) for _ in range(draw.randint(0, 3))]
    return facts, items


def _plain(facts: list[tuple], items: list[tuple]) -> dict[tuple, tuple]:
    by_id, out = {f[0]: f for f in facts}, {}
    for order, seller in set(items):
        at = by_id[order][1]
        earlier = [by_id[o] for o, s in set(items) if at and s == seller and o != order and by_id[o][1] and by_id[o][1] < at]
        known = [late for *_, delivered, late in earlier if late is not None and delivered < at]
        waiting = sum(handed is not None and handed > at for _, _, handed, *_ in earlier)
        out[order, seller] = len(known), sum(known) / len(known) if known else None, waiting, by_id[order][4]
    return out


def test_record_matches_all_pairs(spark):
    facts, items = _orders(250)
    rows = seller_record_at_purchase(spark.createDataFrame(items, "order_id string, seller_key string"),
                                     spark.createDataFrame(facts, FACTS)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == _plain(facts, items) and len(rows) == len(set(items))


def test_later_orders_change_nothing(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    earlier = F.col("purchased_at") < "2018-03-01"
    everything = seller_record_at_purchase(wh.sold_items, wh.fact_orders)
    cut = seller_record_at_purchase(wh.sold_items, wh.fact_orders.where(earlier))
    kept = everything.join(wh.fact_orders.where(earlier).select("order_id"), "order_id", "left_semi")
    assert cut.exceptAll(kept).count() == 0 and kept.exceptAll(cut).count() == 0 < cut.where("known_deliveries > 0").count()


def test_only_counted_orders_are_seen(spark):
    facts, items = _orders(60)
    rows = seller_record_at_purchase(
        spark.createDataFrame(items, "order_id string, seller_key string"), spark.createDataFrame(facts, FACTS),
        counted=F.lit(False)).collect()
    assert len(rows) == len(set(items)) and {tuple(r)[2:5] for r in rows} == {(0, None, 0)}
