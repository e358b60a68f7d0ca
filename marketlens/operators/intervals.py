"""Bootstrap intervals for headline figures without a simple formula, by customer.

A resample gives every customer a Poisson weight, which counts how often it is
drawn. Customers are first dealt into blocks by a hash, and a block is drawn as
a whole: sums over independent customers vary like the customers themselves, so
the interval stays the same while the work doesn't grow with their number.

An average is resampled as a ratio of sums. A median is resampled through the
share of orders below it: where that share comes out too high by some amount,
the resample's median stands that much lower in the order of all values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import plain_ratio
from marketlens.operators.experiments import ALL, SEED, hash_uniform
from marketlens.operators.reports import median_of_counts
from marketlens.sources.store import stored_once

BLOCKS = 4096
RESAMPLES = 1000
LEVELS = (0.025, 0.975)
MEDIANS = {"median_delivery_days": "delivery_days", "median_promised_days": "promised_days"}
GROUP = ["overall", "customer_region"]


def poisson_weight(*key: Column) -> Column:
    """A Poisson draw with mean 1 from a hash of ``key``."""
    upto = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(10)]
    draw = hash_uniform(*key)
    return sum((F.when(draw >= p, 1).otherwise(0) for p in upto[1:]), F.when(draw >= upto[0], 1).otherwise(0))


def _alike(left: str, right: str) -> Column:
    """Rows of the same group; orders without a region are a group of their own."""
    return (F.col(f"{left}.overall") == F.col(f"{right}.overall")) & F.col(f"{left}.customer_region").eqNullSafe(
        F.col(f"{right}.customer_region"))


def kpi_intervals(facts: DataFrame, *, blocks: int = BLOCKS, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Average order value and median delivery and promised days of delivered orders, with 95% intervals.

    One row per figure and customer region, and one over all regions ('ALL').
    All sums are of whole numbers, so the same orders always give the same
    interval, in whatever order they are read.
    """
    groups = F.array(F.struct(F.lit(False).alias("overall"), "customer_region"),
                     F.struct(F.lit(True).alias("overall"), F.lit(ALL).alias("customer_region")))
    orders = stored_once(facts.where("is_delivered").select(
        F.explode(groups).alias("group"), "customer_key", (F.col("items_value") * 100).cast("long").alias("cents"),
        F.col("is_late").isNotNull().alias("dated"), *MEDIANS.values()).select(
            "group.*", "customer_key", "cents", "dated", *MEDIANS.values()), "interval_orders")
    cells = {name: orders.where("dated").groupBy(*GROUP, F.col(days).alias("days")).agg(F.count(F.lit(1)).alias("orders"))
             for name, days in MEDIANS.items()}
    medians = None
    for name, histogram in cells.items():
        found = median_of_counts(histogram, GROUP, "days", n="orders", out=name)
        medians = found if medians is None else medians.alias("a").join(found.alias("b"), _alike("a", "b")).select("a.*", name)
    medians = stored_once(medians, "medians")

    # Twice the share below a median, so that values equal to it count by half and sums stay whole.
    placed = orders.alias("o").join(F.broadcast(medians).alias("m"), _alike("o", "m"), "left").select(
        "o.*", *[F.when(F.col("dated"), F.when(F.col(days) < F.col(f"m.{name}"), 2).when(F.col(days) == F.col(f"m.{name}"), 1)
                        .otherwise(0)).alias(name) for name, days in MEDIANS.items()])
    people = placed.groupBy(*GROUP, "customer_key").agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("orders"), F.count_if("dated").alias("dated"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEDIANS])
    sums = ["cents", "orders", "dated", *MEDIANS]
    blocked = stored_once(people.groupBy(*GROUP, F.pmod(F.xxhash64(F.lit(seed), "customer_key"), F.lit(blocks)).alias("block")).agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("dated") > 0).alias("dated_customers")), "interval_blocks")

    def ratios(frame: DataFrame) -> list[Column]:
        return [plain_ratio(F.col("cents") / 100, "orders").alias("aov"),
                *[(plain_ratio(name, "dated") / 2).alias(name) for name in MEDIANS]]

    drawn = blocked.repartition(blocked.sparkSession.sparkContext.defaultParallelism, "block").select(
        *GROUP, "block", *sums, F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    weight = poisson_weight(F.lit(seed), F.col("resample"), F.col("block"))
    drawn = drawn.withColumn("weight", weight).groupBy(*GROUP, "resample").agg(
        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in sums])
    names = ["aov", *MEDIANS]
    spread = drawn.select(*GROUP, *ratios(drawn)).groupBy(*GROUP).agg(
        *[F.percentile(name, F.array(*map(F.lit, LEVELS))).alias(f"{name}_ends") for name in names])
    whole = blocked.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in [*sums, "customers", "dated_customers"]])
    whole = stored_once(whole.select(*GROUP, "customers", "dated_customers", *ratios(whole)).alias("w").join(
        spread.alias("s"), _alike("w", "s")).select("w.*", *[f"{name}_ends" for name in names]), "interval_ends")

    rows = whole.select(F.lit("aov").alias("metric"), "customer_region", "customers", F.col("aov").alias("estimate"),
                        F.col("aov_ends")[0].alias("low"), F.col("aov_ends")[1].alias("high"))
    for name, histogram in cells.items():
        upto = F.sum("orders").over(Window.partitionBy(*GROUP).orderBy("days"))
        total = F.sum("orders").over(Window.partitionBy(*GROUP))
        ranked = histogram.select(*GROUP, "days", (upto / total).alias("share"))
        ends = [0.5 + F.col(f"w.{name}") - F.col(f"w.{name}_ends")[i] for i in (1, 0)]
        levels = ranked.alias("r").join(F.broadcast(whole).alias("w"), _alike("r", "w")).groupBy(
            *[F.col(f"r.{c}") for c in GROUP]).agg(
                F.max("w.dated_customers").alias("customers"),
                *[F.coalesce(F.min(F.when(F.col("share") >= end, F.col("days"))), F.max("days")).cast("double").alias(side)
                  for side, end in zip(("low", "high"), ends, strict=True)])
        rows = rows.unionByName(levels.alias("l").join(medians.alias("m"), _alike("l", "m")).select(
            F.lit(name).alias("metric"), "l.customer_region", "customers", F.col(name).alias("estimate"), "low", "high"))
    return rows.select("metric", "customer_region", "customers", "estimate", "low", "high")
