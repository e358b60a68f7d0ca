"""Rows at given places of an order, and even tiles, without sorting the rows.

A tile needs only the keys of its first rows. A seeded sample shows between
which two keys each of them must stand; one pass then counts the rows below
these keys exactly, and the next pass looks only between them. Each pass leaves
a few percent of the rows, until so few are left that they can be sorted. The
counts decide, so samples only affect how many passes it takes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SORTED_ROWS = 20_000  # rows per wanted place that are sorted, as a sample or as all that is left
_MARGIN = 2.5  # distance of the bounds from the expected place in the sample, in roots of its size
_PASSES = 20


@dataclass
class _Span:
    """The keys from ``low`` to below ``high`` (None: no bound), among which a wanted place lies."""

    place: int
    before: int
    size: int
    low: Row | None = None
    high: Row | None = None


def _joined(keys: Sequence[Column]) -> Column:
    return F.struct(*[key.alias(f"k{i}") for i, key in enumerate(keys)])


def _literal(row: Row, kind: StructType) -> Column:
    return _joined([F.lit(value).cast(field.dataType) for value, field in zip(row, kind, strict=True)])


def rows_at(df: DataFrame, keys: Sequence[Column], places: Sequence[int],
            sorted_rows: int = SORTED_ROWS) -> dict[int, Row]:
    """The keys of the rows at 0-based ``places`` when all rows ascend by ``keys``, NULL first.

    No two rows may have equal keys, so the last one should be an id. ``df`` is
    read several times and should be stored. Places beyond the rows are left out.
    """
    rows = df.select(_joined(keys).alias("key"))
    kind = rows.schema["key"].dataType
    total = rows.count()
    spans = [_Span(place, 0, total) for place in sorted(set(places)) if 0 <= place < total]
    found: dict[int, Row] = {}
    for seed in range(_PASSES):
        if not spans:
            return found
        drawn = []
        for number, span in enumerate(spans):
            inside = F.lit(True) if span.low is None else ~(F.col("key") < _literal(span.low, kind))
            inside = inside if span.high is None else inside & (F.col("key") < _literal(span.high, kind))
            drawn.append(F.when(inside & (F.col("draw") < min(1.0, sorted_rows / span.size)), F.lit(number)))
        one = Window.partitionBy("span")
        ranked = (rows.withColumn("draw", F.rand(seed)).select("key", F.explode(F.array_compact(F.array(*drawn))).alias("span"))
                  .withColumn("rank", F.row_number().over(one.orderBy("key")) - 1).withColumn("n", F.count(F.lit(1)).over(one)))
        spots = F.array(*[F.struct(F.lit(s.place - s.before).alias("at"), F.lit(s.size).alias("size"),
                                   F.lit(s.size <= sorted_rows).alias("whole")) for s in spans])[F.col("span")]
        expected, margin = F.col("n") * spots["at"] / spots["size"], _MARGIN * F.sqrt("n")
        picked = F.when(spots["whole"] & (F.col("rank") == spots["at"]), "found").when(
            ~spots["whole"] & (F.col("rank") == F.floor(expected - margin)), "low").when(
            ~spots["whole"] & (F.col("rank") == F.ceil(expected + margin)), "high")
        bounds = {(r["span"], r["picked"]): r["key"] for r in
                  ranked.select("span", "key", picked.alias("picked")).where("picked IS NOT NULL").collect()}
        found |= {spans[n].place: key for (n, what), key in bounds.items() if what == "found"}
        bounds = {at: key for at, key in bounds.items() if at[1] != "found"}
        if bounds:
            counts = rows.agg(*[F.count_if(F.col("key") < _literal(key, kind)) for key in bounds.values()]).first()
            for ((n, _), key), smaller in zip(bounds.items(), counts, strict=True):
                span = spans[n]
                if span.before < smaller <= span.place:
                    span.size, span.before, span.low = span.size - (smaller - span.before), smaller, key
                elif span.place < smaller < span.before + span.size:
                    span.size, span.high = smaller - span.before, key
        spans = [s for s in spans if s.place not in found]
    raise ValueError("too many rows have equal keys, so their order isn't defined")


def with_ntile(df: DataFrame, k: int, keys: Sequence[Column], out: str) -> DataFrame:
    """``ntile(k)`` over the whole frame in ascending order of ``keys``, whose last one is an id.

    Like the SQL function, n rows split into k tiles whose sizes differ by at
    most one, the first ``n mod k`` tiles taking the extra row. ``df`` should be
    stored; the tile is then computed from each row alone, without a shuffle.
    """
    size, extra = divmod(df.count(), k)
    starts = rows_at(df, keys, [i * size + min(i, extra) for i in range(1, k)] if size else range(1, extra))
    tile, kind = F.lit(1), df.select(_joined(keys).alias("key")).schema["key"].dataType
    for start in starts.values():
        tile = tile + (_joined(keys) >= _literal(start, kind)).cast("int")
    return df.withColumn(out, tile)
