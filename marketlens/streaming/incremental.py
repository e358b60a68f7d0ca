"""Structured Streaming versions of three jobs, plus the incremental order fact.

The streams read raw Parquet files as they land and keep their state in the
checkpoint folder, so a restarted query resumes where it stopped. All files
waiting at the start share a micro-batch unless ``files_per_trigger`` limits
it: each micro-batch has a fixed cost per state partition, however few rows
it brings, so one per file would cost more than the files' rows. Each micro-batch appends the
rows it changed, with its number, to the result's folder; a key's newest row
counts. A micro-batch repeated after a failure appends the same rows again,
which changes nothing.

* :func:`orders_monthly_stream` - orders, delivered and late orders per
  purchase month. Order ids are remembered for as long as rows may be late,
  then dropped from the state.
* :func:`reviews_latest_stream` - the latest review per order, a streaming
  aggregate with one row of state per order.
* :func:`occasions_stream` - purchase occasions. Session windows would hand
  out an occasion only once no order can join it any more; here it shows at
  once, and two occasions become one when a late order closes the gap.
* :func:`merge_fact_orders` - keeps the order fact current by replacing the
  purchase months whose inputs changed.
"""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marketlens.functions.columns import attach_scalars, count_where, month_start, ts_micros
from marketlens.operators import rollups, staging, star
from marketlens.sources.raw import raw_schema
from marketlens.sources.store import new_run_id, read_if_there

# The state processor travels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATEST = "60 days"  # how long after later purchases an order may arrive
GAP_SECONDS = 24 * 60 * 60  # orders up to this far apart belong to one occasion
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _raw_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(raw_schema(table))
    return (reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)).parquet(source)


def _dated(orders: DataFrame) -> DataFrame:
    """Orders with a purchase time, which is also their event time."""
    return (orders.where("purchased_at IS NOT NULL")
            .withColumn("event_time", F.timestamp_micros(ts_micros("purchased_at"))).withWatermark("event_time", LATEST))


def _newest(changed: DataFrame, key: Sequence[str], out_dir: str) -> DataFrame:
    """Run a stream of changed rows over all files there now; return the newest row of each key."""
    spark, path = changed.sparkSession, os.path.join(out_dir, "changes")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    query = (changed.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    rows = read_if_there(spark, path)
    if rows is None:
        return spark.createDataFrame([], changed.schema)
    rest = [c for c in changed.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("newest"))
    return newest.select(*[c if c in key else f"newest.{c}" for c in changed.columns])


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders, delivered and late orders per purchase month of staged orders."""
    delivered = F.col("order_status") == "delivered"
    late = (delivered & F.col("delivered_customer_at").isNotNull()
            & (F.to_date("delivered_customer_at") > F.to_date("estimated_delivery_at")))
    return orders.where("purchased_at IS NOT NULL").groupBy(month_start("purchased_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(delivered).alias("delivered_orders"),
        count_where(late).alias("late_orders"),
    )


def orders_monthly_stream(spark: SparkSession, source: str, out_dir: str, *,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the monthly order count stream over all files now in ``source``.

    ``source`` is a folder or glob of raw order Parquet files; ``out_dir``
    holds the query checkpoint and the changed months. Orders without a
    purchase time are left out, as are those that arrive later than ``LATEST``.
    """
    orders = _dated(staging.stg_orders(_raw_stream(spark, source, "shop_orders", files_per_trigger)))
    return _newest(monthly_order_counts(orders.dropDuplicatesWithinWatermark(["order_id"])), ["month_start"], out_dir)


def reviews_latest_stream(spark: SparkSession, source: str, out_dir: str, *,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the latest-review-per-order stream over all files now in ``source``."""
    staged = staging.stg_reviews(_raw_stream(spark, source, "order_reviews", files_per_trigger))
    return _newest(rollups.latest_review(staged), ["order_id"], out_dir)


class Occasions(StatefulProcessor):
    """Keeps a person's occasions for as long as a late order can still join them.

    Times are seconds since 1970. Changed occasions are handed out; one that
    became part of an earlier one is handed out with 0 orders.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "started long, ended long, orders long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = [tuple(occasion) for occasion in self.open.get()]
        now: list[tuple[int, int, int]] = []
        for started, ended, orders in sorted([*before, *((row.at, row.at, 1) for row in rows)]):
            if now and started - now[-1][1] <= GAP_SECONDS:
                first, last, count = now.pop()
                started, ended, orders = first, max(last, ended), count + orders
            now.append((started, ended, orders))
        self.open.put(now)
        if not before or self._due(before) != self._due(now):
            if before:
                self.handle.deleteTimer(self._due(before))
            self.handle.registerTimer(self._due(now))
        starts = {started for started, *_ in now}
        changed = [o for o in now if o not in before] + [(s, e, 0) for s, e, _ in before if s not in starts]
        return (Row(customer_key=key[0], started=s, ended=e, orders=n) for s, e, n in changed)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        closed_until = timerValues.getCurrentWatermarkInMs() // 1000 - GAP_SECONDS
        if still_open := [tuple(o) for o in self.open.get() if o[1] >= closed_until]:
            self.open.put(still_open)
            self.handle.registerTimer(self._due(still_open))
        else:
            self.open.clear()
        return iter(())

    @staticmethod
    def _due(occasions: list[tuple[int, int, int]]) -> int:
        """When the first of a person's occasions closes: the time of their only timer, so it need not be looked up."""
        return (min(ended for _, ended, _ in occasions) + GAP_SECONDS + 1) * 1000

    def close(self) -> None:
        pass


def occasions_stream(spark: SparkSession, source: str, customers: DataFrame, out_dir: str, *,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Group each person's orders into purchase occasions, over all order files now in ``source``.

    Orders at most a day apart belong together, and so do those linked by
    others between them. ``customers`` are staged customer rows, which name the
    person of each order; orders without one, or without a time, are left out.
    """
    orders = _dated(staging.stg_orders(_raw_stream(spark, source, "shop_orders", files_per_trigger)))
    people = customers.select("customer_id", F.col("customer_unique_id").alias("customer_key"))
    placed = (orders.join(people, "customer_id").where("customer_key IS NOT NULL")
              .select("customer_key", F.unix_seconds("event_time").alias("at"), "event_time"))
    changed = placed.groupBy("customer_key").transformWithState(
        Occasions(), "customer_key string, started long, ended long, orders long", "Update", "EventTime")
    store = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKS_DB)  # the only one that holds lists and timers
    try:
        newest = _newest(changed, ["customer_key", "started"], out_dir)
    finally:
        spark.conf.set(_STATE_STORE, store)

    def time(seconds: str) -> Column:
        return F.expr(f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")

    return newest.where("orders > 0").select(
        "customer_key", time("started").alias("started_at"), time("ended").alias("ended_at"), "orders")


def _purchase_month() -> Column:
    """The month as text; orders without a purchase time share one of their own."""
    return F.coalesce(F.date_format("purchased_at", "yyyy-MM"), F.lit("undated"))


def _month_digests(orders: DataFrame, customers: DataFrame, children: list[DataFrame], lookup: DataFrame) -> DataFrame:
    """``(month, digest)``: what each purchase month's order facts depend on, as one checksum.

    A row counts in the month of its order, so a new or changed item, payment,
    review or customer changes the digest as an order does.
    """
    def checked(frame: DataFrame) -> Column:
        return F.xxhash64(*frame.columns).cast("decimal(38,0)").alias("check")

    months = orders.select("order_id", "customer_id", _purchase_month().alias("month"))
    own = orders.select(_purchase_month().alias("month"), checked(orders))
    linked = [child.select("order_id", checked(child)).join(months, "order_id") for child in children]
    linked.append(customers.select("customer_id", checked(customers)).join(months, "customer_id"))
    rows = reduce(DataFrame.unionByName, [own, *(x.select("month", "check") for x in linked)])
    sums = rows.groupBy("month").agg(F.concat_ws("-", F.count(F.lit(1)), F.sum("check")).alias("digest"))
    same = lookup.agg(F.concat_ws("-", F.sum(checked(lookup))).alias("lookup"))
    return attach_scalars(sums, same).select("month", F.concat_ws("/", "digest", "lookup").alias("digest"))


def merge_fact_orders(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Bring the stored order fact up to date; only purchase months with changed inputs are computed and written.

    A batch is a purchase month with the digest of everything that its facts
    depend on. Late orders, and later changes to an applied month's orders,
    items, payments or reviews, give a new digest and so a new batch. All
    open batches are written in one step and recorded after it: a run that
    stops half-way leaves the table as it was, and the next one repeats it.
    """
    orders, customers = staging.stg_orders(raw["shop_orders"]), staging.stg_customers(raw["order_customers"])
    items, payments = staging.stg_order_items(raw["order_items"]), staging.stg_payments(raw["order_payments"])
    reviews, regions = staging.stg_reviews(raw["order_reviews"]), staging.stg_state_region(raw["state_region"])
    digests = _month_digests(orders, customers, [items, payments, reviews], regions).collect()  # one row per month
    current = {(row["month"], row["digest"]) for row in digests}
    markers_path = os.path.join(out_dir, "applied")
    markers = read_if_there(spark, markers_path)
    applied = {} if markers is None else {
        (row["month"], row["digest"]): row["run"] for row in
        markers.groupBy("month", "digest").agg(F.max("run").alias("run")).collect()}
    if open_ := sorted(current - applied.keys()):
        run = new_run_id()
        batch = orders.where(_purchase_month().isin([month for month, _ in open_]))
        ids = batch.select("order_id")
        facts = star.fact_orders(
            batch, customers,
            rollups.order_items_rollup(items.join(ids, "order_id", "left_semi")),
            rollups.order_payments_rollup(payments.join(ids, "order_id", "left_semi")),
            rollups.latest_review(reviews.join(ids, "order_id", "left_semi")),
            regions,
        )
        facts.select("*", _purchase_month().alias("purchase_month")).write.partitionBy("purchase_month").parquet(os.path.join(out_dir, "facts", run))
        recorded = spark.createDataFrame([(*batch, run) for batch in open_], "month string, digest string, run string")
        recorded.coalesce(1).write.mode("append").parquet(markers_path)
        applied |= dict.fromkeys(open_, run)
    empty = star.fact_orders(orders, customers, rollups.order_items_rollup(items), rollups.order_payments_rollup(payments),
                             rollups.latest_review(reviews), regions).where("false")
    months = defaultdict(list)
    for month, digest in current:
        months[applied[month, digest]].append(month)
    schema = T.StructType(empty.schema.fields + [T.StructField("purchase_month", T.StringType())])
    # A month whose orders all lack a customer has no folder, which a filter on the run's folder allows.
    stored = [spark.read.schema(schema).parquet(os.path.join(out_dir, "facts", run)).where(F.col("purchase_month").isin(own))
              for run, own in sorted(months.items())]
    return reduce(DataFrame.unionByName, [frame.drop("purchase_month") for frame in stored]) if stored else empty
