"""Streams and the incremental fact equal their batch definitions."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import raw_schema
from marketlens.streaming import incremental


def _split_into_files(src: str, dst: str, parts: int) -> None:
    """Write a raw table as several files, rows in their file order, oldest file first."""
    os.makedirs(dst)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(dst, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_monthly_stream_equals_batch_counts_across_restarts(spark, small_dir, scratch):
    src = os.path.join(scratch, "orders")
    _split_into_files(os.path.join(small_dir, "shop_orders.parquet"), src, 4)
    out = os.path.join(scratch, "out")
    first = incremental.orders_monthly_stream(spark, src, out, files_per_trigger=1)
    again = incremental.orders_monthly_stream(spark, src, out, files_per_trigger=1)
    expected = incremental.monthly_order_counts(Warehouse(spark, small_dir).stg_orders)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    assert again.exceptAll(expected).count() == 0


def _micro_batches(out: str) -> int:
    return len([name for name in os.listdir(os.path.join(out, "checkpoint", "commits")) if name.isdigit()])


def test_monthly_stream_takes_waiting_files_together(spark, small_dir, scratch):
    src, out = os.path.join(scratch, "orders"), os.path.join(scratch, "out")
    _split_into_files(os.path.join(small_dir, "shop_orders.parquet"), src, 6)
    got = incremental.orders_monthly_stream(spark, src, out)
    expected = incremental.monthly_order_counts(Warehouse(spark, small_dir).stg_orders)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert _micro_batches(out) <= 2  # the second one only drops old ids


def _orders(spark, rows: list[tuple[str, str | None]], path: str) -> None:
    """Add a file of delivered orders, each of the customer with its own id."""
    frame = spark.createDataFrame([(o, o, "delivered", at, None, None, None, "2018-12-31 00:00:00") for o, at in rows],
                                  raw_schema("shop_orders"))
    frame.coalesce(1).write.mode("append").parquet(path)


def test_monthly_stream_forgets_old_ids_and_counts_late_orders(spark, scratch):
    src, out = os.path.join(scratch, "orders"), os.path.join(scratch, "out")
    batches = [[("a", "2018-01-05 10:00:00"), ("b", "2018-01-20 10:00:00"), ("blank", " ")],
               [("c", "2018-03-10 10:00:00"), ("b", "2018-01-20 10:00:00")],
               [("late", "2018-01-15 10:00:00"), ("d", "2018-08-01 10:00:00")],
               [("e", "2018-08-02 10:00:00")]]
    for batch in batches:
        _orders(spark, batch, src)
        got = incremental.orders_monthly_stream(spark, src, out)
    assert {str(r["month_start"])[:7]: r["orders"] for r in got.collect()} == {"2018-01": 3, "2018-03": 1, "2018-08": 2}
    ids = spark.read.format("statestore").option("operatorId", 1).load(os.path.join(out, "checkpoint"))
    assert {r["key"][0] for r in ids.collect()} == {"d", "e"}


def _occasions(times: dict[str, list[dt.datetime]]) -> set[tuple]:
    out = set()
    for person, own in times.items():
        group: list[dt.datetime] = []
        for at in [*sorted(own), None]:
            if group and (at is None or at - group[-1] > dt.timedelta(days=1)):
                out.add((person, group[0], group[-1], len(group)))
                group = []
            group.append(at)
    return out


def test_occasions_match_plain_grouping_whatever_arrives_first(spark, scratch):
    draw, start = random.Random(3), dt.datetime(2018, 1, 1)
    placed = [(f"o{i}", draw.choice("pqr"), start + dt.timedelta(hours=12 * draw.randint(0, 80))) for i in range(70)]
    customers = spark.createDataFrame([(o, p) for o, p, _ in placed] + [("blank", "p"), ("none", None)],
                                      "customer_id string, customer_unique_id string")
    src, out = os.path.join(scratch, "orders"), os.path.join(scratch, "out")
    times: dict[str, list[dt.datetime]] = {}
    for part in range(0, len(placed), 25):
        rows = placed[part:part + 25]
        _orders(spark, [(o, str(at)) for o, _, at in rows] + [("blank", ""), ("unknown", str(start)), ("none", str(start))], src)
        got = incremental.occasions_stream(spark, src, customers, out)
        for _, person, at in rows:
            times.setdefault(person, []).append(at)
        assert {tuple(r) for r in got.collect()} == _occasions(times) and got.count() == len(_occasions(times))
    # Much later orders close all occasions so far, which leave the state but stay in the result.
    for late in (dt.datetime(2018, 8, 1), dt.datetime(2018, 8, 5)):
        customers = customers.unionByName(spark.createDataFrame([(str(late), "p")], customers.schema))
        _orders(spark, [(str(late), str(late))], src)
        got = incremental.occasions_stream(spark, src, customers, out)
        times["p"].append(late)
    assert {tuple(r) for r in got.collect()} == _occasions(times)
    state = spark.read.format("statestore").option("stateVarName", "open").load(os.path.join(out, "checkpoint"))
    assert {r["key"][0] for r in state.collect()} == {"p"}


class _CountedState:
    """Stands in for a person's state and timers and notes every call."""

    def __init__(self):
        self.calls, self.kept = [], []

    def getListState(self, name: str, schema: str) -> _CountedState:
        return self

    def get(self):
        self.calls.append("get")
        return iter(self.kept)

    def put(self, occasions):
        self.calls.append("put")
        self.kept = occasions

    def registerTimer(self, at: int):
        self.calls.append(f"timer at {at}")

    def deleteTimer(self, at: int):
        self.calls.append(f"no timer at {at}")


def test_occasions_call_their_state_only_as_often_as_needed():
    state, person, day = _CountedState(), incremental.Occasions(), incremental.GAP_SECONDS
    person.init(state)

    def order(*times: int) -> list[tuple]:
        state.calls = []
        return [tuple(row) for row in person.handleInputRows(("p",), iter([Row(at=at) for at in times]), None)]

    assert order(0, 3 * day) == [("p", 0, 0, 1), ("p", 3 * day, 3 * day, 1)]
    assert state.calls == ["get", "put", f"timer at {(day + 1) * 1000}"]
    assert order(4 * day) == [("p", 3 * day, 4 * day, 2)]
    assert state.calls == ["get", "put"]
    assert order(day, 2 * day) == [("p", 0, 4 * day, 5), ("p", 3 * day, 4 * day, 0)]
    assert state.calls == ["get", "put", f"no timer at {(day + 1) * 1000}", f"timer at {(5 * day + 1) * 1000}"]


def test_merge_takes_orders_without_customer_or_time(spark, small_dir, scratch):
    wh = Warehouse(spark, small_dir)
    orders = wh.raw["shop_orders"]
    month = F.substring("order_purchase_timestamp", 1, 7)
    blank = F.when(F.col("order_id") == orders.first()["order_id"], F.lit(" ")).otherwise(F.col("order_purchase_timestamp"))
    orphans = orders.where(month == "2018-03").select("customer_id")
    raw = wh.raw_tables | {"shop_orders": orders.withColumn("order_purchase_timestamp", blank),
                           "order_customers": wh.raw["order_customers"].join(orphans, "customer_id", "left_anti")}
    merged = incremental.merge_fact_orders(spark, raw, os.path.join(scratch, "merge"))
    full = jobs.fact_orders(spark, small_dir)
    assert merged.count() == full.where("purchase_date_key not between 20180301 and 20180331").count() < full.count()
    assert merged.where("purchased_at IS NULL").count() == 1
    assert incremental.merge_fact_orders(spark, raw, os.path.join(scratch, "merge")).exceptAll(merged).count() == 0


def test_latest_review_stream_equals_batch(spark, small_dir, scratch):
    src = os.path.join(scratch, "reviews")
    _split_into_files(os.path.join(small_dir, "order_reviews.parquet"), src, 3)
    got = incremental.reviews_latest_stream(spark, src, os.path.join(scratch, "out"))
    expected = Warehouse(spark, small_dir).latest_review
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_latest_review_stream_takes_waiting_files_together(spark, small_dir, scratch):
    src, out = os.path.join(scratch, "reviews"), os.path.join(scratch, "out")
    _split_into_files(os.path.join(small_dir, "order_reviews.parquet"), src, 6)
    got, expected = incremental.reviews_latest_stream(spark, src, out), Warehouse(spark, small_dir).latest_review
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert _micro_batches(out) == 1


def test_merge_equals_rebuild_and_resumes(spark, small_dir, scratch):
    wh = Warehouse(spark, small_dir)
    out = os.path.join(scratch, "merge")
    merged = incremental.merge_fact_orders(spark, wh.raw_tables, out)
    rebuilt = jobs.fact_orders(spark, small_dir)
    assert merged.count() == rebuilt.count()
    assert merged.select("order_id").distinct().count() == merged.count()
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0
    resumed = incremental.merge_fact_orders(spark, wh.raw_tables, out)
    assert resumed.exceptAll(rebuilt).count() == 0
    assert resumed.groupBy("order_id").count().filter(F.col("count") > 1).count() == 0
