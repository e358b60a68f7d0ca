"""Exact global ranks and order statistics without a one-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead the
rows are range-partitioned on the sort key (Spark samples the boundaries),
sorted within each partition, numbered locally with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits), and shifted by the sizes of the earlier partitions. The
per-partition size table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

Equal sort values always fall in the same range partition, so ties are
resolved inside one partition: ``rank`` is the first global position of a
value, found with a window partitioned by that value (which the range
partitioning already satisfies, so no extra exchange is planned).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _materialize(df: DataFrame) -> DataFrame:
    """Store range-partitioned rows once so every later use sees the same partitions.

    Range bounds come from sampling the input; when the input's row order is
    not fixed (it follows a shuffle), two evaluations can draw different
    bounds and disagree on which rows share a partition. A reliable
    checkpoint in the session's checkpoint folder fixes the partitions and
    survives lost executors; without a checkpoint folder the rows are
    persisted instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def with_row_index(df: DataFrame, order: Sequence[Column], out: str = "_row",
                   total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 0-based global position in the given order (ties in arbitrary order).

    ``order`` holds sort expressions (``F.col(c).asc()``, ``.desc_nulls_last()``,
    ...). With ``total`` the overall row count is added as another column.
    """
    n_parts = partitions or _partitions(df)
    sorted_rows = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    numbered = _materialize(numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    one = Window.partitionBy(F.lit(1))
    before = one.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(one).alias("_total"),
    )
    joined = numbered.join(F.broadcast(offsets), "_pid", "inner")
    joined = joined.withColumn(out, F.col("_offset") + F.col("_local"))
    if total:
        joined = joined.withColumn(total, F.col("_total"))
    return joined.drop("_mid", "_pid", "_local", "_offset", "_total")


def with_rank(df: DataFrame, value: str, ascending: bool = True, out: str = "rank",
              total: str | None = None) -> DataFrame:
    """SQL ``rank()`` over one column for the whole frame (ties share the lowest rank)."""
    order = [F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()]
    idx = with_row_index(df, order, out="_r", total=total)
    first = F.min("_r").over(Window.partitionBy(value))
    return idx.withColumn(out, (first + 1).cast("int")).drop("_r")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact ``percentile_cont`` of ``value`` per group, without a per-group buffer.

    Non-NULL values are globally ordered by (group, value); each group's first
    position and size give the two order statistics around each probability.
    Those positions (groups x probabilities x 2 rows) are equi-joined back to
    the numbered values and interpolated linearly.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col("_v").asc()]
    idx = with_row_index(vals, order, out="_r")
    stats = idx.groupBy(*by).agg(F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_n"))
    ends = []
    for name, p in zip(names, probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        for end, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            ends.append(F.struct(
                F.lit(name).alias("_name"), F.lit(end).alias("_end"), frac.alias("_frac"),
                (F.col("_start") + at).cast("bigint").alias("_pos"),
            ))
    plan = stats.select(*by, F.explode(F.array(*ends)).alias("_e")).select(*by, "_e.*")
    picked = plan.join(idx.select(F.col("_r").alias("_pos"), "_v"), "_pos", "inner")
    per_q = picked.groupBy(*by, "_name").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_end") == "hi", F.col("_v"))).alias("_hi_v"),
        F.max("_frac").alias("_frac"),
    )
    value_q = F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    per_q = per_q.select(*by, "_name", value_q.alias("_q"))
    return per_q.groupBy(*by).pivot("_name", names).agg(F.first("_q"))


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str,
                     partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in a total order (rows up to and including each row).

    Rows are range-partitioned and summed within each partition; each
    partition then adds the totals of the partitions before it, read from a
    table with one row per partition.
    """
    n_parts = partitions or _partitions(df)
    ranged = _materialize(
        df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_local", F.sum(value).over(local))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_size"))
    before = Window.partitionBy(F.lit(1)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = summed.join(F.broadcast(offsets), "_pid", "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def with_closest(df: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-NULL ``value`` at or before, and at or after, each row's ``key``.

    Values have to ascend with the key, as a struct that starts with it does.
    Rows are range-partitioned, and each partition takes over the last value
    of those before it and the first of those after it.
    """
    ranged = _materialize(df.repartitionByRange(partitions or _partitions(df), key).withColumn("_pid", F.spark_partition_id()))
    ends = ranged.groupBy("_pid").agg(F.min(value).alias("_first"), F.max(value).alias("_last"))
    one = Window.partitionBy(F.lit(1))
    carried = ends.select(
        "_pid", F.max("_last").over(one.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(one.orderBy(F.desc("_pid")).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    local = Window.partitionBy("_pid")
    return (ranged.join(F.broadcast(carried), "_pid")
            .withColumn("before", F.coalesce(F.max(value).over(local.orderBy(key)), "_before"))
            .withColumn("after", F.coalesce(F.min(value).over(local.orderBy(F.desc(key))), "_after"))
            .drop("_pid", "_before", "_after"))
