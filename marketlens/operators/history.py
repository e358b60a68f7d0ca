"""What was known of a seller at a point in time, as an as-of join by prefix sums.

Joining every order with all earlier orders of its seller would make a row per
pair. Instead each order becomes a few events, such as "a delivery became known"
or "hand-over done", and what was known at a purchase is the sum of the
seller's events up to then. Sums are taken in two steps: within each hour, and
over the hours before it. A seller's hours are bounded by the calendar, however
many orders fall into them, so one seller with a third of all orders is spread
over as many tasks as there are hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE, _ASKED, _AFTER = 0, 1, 2  # order of events at one instant: what a purchase sees, it, and what it doesn't see
SUMS = ["known_deliveries", "late_deliveries", "open_orders"]


def with_earlier_sums(events: DataFrame, key: str, at: str, step: str, sums: list[str]) -> DataFrame:
    """Replace each of ``sums`` by its total over the key's events up to each event, in order of ``at`` and ``step``."""
    hour = F.date_trunc("hour", F.col(at))
    dated = events.withColumn("_hour", hour)
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = dated.groupBy(key, "_hour").agg(*[F.sum(c).alias(c) for c in sums]).select(
        key, "_hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(key, "_hour").orderBy(at, step).rowsBetween(Window.unboundedPreceding, 0)
    return (dated.join(hours, [key, "_hour"])
            .withColumns({c: F.sum(c).over(within) + F.col(f"_{c}") for c in sums})
            .drop("_hour", *[f"_{c}" for c in sums]))


def seller_record_at_purchase(items: DataFrame, facts: DataFrame, *, counted: Column | None = None) -> DataFrame:
    """One row per order and seller with the seller's record when the order was placed.

    Only the seller's orders purchased strictly before count, each once:
    ``known_deliveries`` are those delivered by then that have a lateness,
    ``known_late_rate`` is the late share among them (NULL without any), and
    ``open_orders`` were still to be handed to the carrier. An order without a
    purchase time sees nothing and is never seen. With ``counted``, a condition
    on the order fact, only orders that meet it are seen.
    """
    seen = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    orders = items.select("order_id", "seller_key").distinct().join(facts.select(
        "order_id", "purchased_at", "delivered_carrier_at", "delivered_customer_at", "is_late", seen.alias("seen")), "order_id")

    def event(at: Column, step: int, known: int | Column = 0, late: Column | int = 0, open_: int = 0) -> Column:
        values = zip(SUMS, (known, late, open_), strict=True)
        return F.struct(at.alias("at"), F.lit(step).alias("step"),
                        *[(v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(n) for n, v in values])

    placed, handed = F.col("purchased_at"), F.col("delivered_carrier_at")
    waits = F.col("seen") & (handed > placed)
    events = F.array_compact(F.array(
        event(placed, _ASKED),
        F.when(waits, event(placed, _AFTER, open_=1)),
        F.when(waits, event(handed, _BEFORE, open_=-1)),
        F.when(F.col("seen") & placed.isNotNull() & F.col("is_late").isNotNull(),
               event(F.greatest(placed, "delivered_customer_at"), _AFTER, 1, F.col("is_late").cast("int")))))
    rows = orders.select("order_id", "seller_key", "is_late", F.explode(events).alias("event")).select(
        "order_id", "seller_key", "is_late", "event.*")
    undated = rows.where("at IS NULL")
    record = with_earlier_sums(rows.where("at IS NOT NULL"), "seller_key", "at", "step", SUMS).unionByName(undated)
    return record.where(F.col("step") == _ASKED).select(
        "order_id", "seller_key", "known_deliveries",
        F.try_divide("late_deliveries", "known_deliveries").alias("known_late_rate"), "open_orders", "is_late")
