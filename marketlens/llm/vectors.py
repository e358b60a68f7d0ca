"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions. In the middle of a sorted
projection a window around a vector holds a fixed share of all others, so
windows there don't tell near from far. At its end vectors are sparse: a
vector's neighbours stand beside it and few others do. So a collision counts
only where both vectors are among those that a direction sorts to its end,
which are the directions that each vector points along most. Pairs that
collide often enough are verified by their cosine. How many directions a
vector keeps and how many collisions a pair needs is calibrated on simulated
pairs at the threshold, for a wanted recall.

Directions are sums of one vector from each of two sets. So a number of
directions in proportion to the vectors costs only its square root in
projections, and each sorted end stays short however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.runs import complete_runs
from marketlens.llm.storage import Scratch

_BEST = 24  # of each set, the vectors whose sums are compared
_BLOCK = 4096  # vectors of one direction that a task compares with each other
_COLUMNS = 2048  # directions counted at once
_SIMULATED = 2000


class Plan(NamedTuple):
    side: int  # vectors in each set of half-directions
    kept: int  # directions kept of each vector
    collisions: int  # shared directions from which on a pair is verified
    seed: int


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def strongest(x: np.ndarray, plan: Plan) -> np.ndarray:
    """The numbers of the ``kept`` directions that each unit vector points along most."""
    first, second = np.random.default_rng([plan.seed, x.shape[1]]).normal(size=(2, x.shape[1], plan.side))
    best = min(_BEST, plan.side)
    a, b = x @ first, x @ second
    i, j = (np.argpartition(-p, best - 1, axis=1)[:, :best] for p in (a, b))
    sums = (np.take_along_axis(a, i, 1)[:, :, None] + np.take_along_axis(b, j, 1)[:, None, :]).reshape(len(x), -1)
    top = np.argpartition(-sums, plan.kept - 1, axis=1)[:, :plan.kept]
    return np.take_along_axis(i, top // best, 1) * plan.side + np.take_along_axis(j, top % best, 1)


def calibrated(vectors: int, dimensions: int, cosine: float, recall: float, seed: int) -> Plan:
    """The cheapest plan that finds a share of ``recall`` of simulated pairs exactly at the threshold."""
    side = max(8, int(np.ceil(np.sqrt(vectors))))
    draw = np.random.default_rng(seed)
    x, z = (unit(draw.normal(size=(_SIMULATED, dimensions))) for _ in range(2))
    if dimensions > 1:
        z = unit(z - (z * x).sum(axis=1, keepdims=True) * x)
    y = unit(cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * z)
    for kept in (8, 16, 32, 48, 64):
        plan = Plan(side, kept, 1, seed)
        a, b = strongest(x, plan), strongest(y, plan)
        shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
        enough = [c for c in (1, 2, 3, 4) if (shared >= c).mean() >= recall]
        if enough and (enough[-1] > 1 or kept == 64):
            return plan._replace(collisions=enough[-1])
    return plan


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _linked(x: np.ndarray, own: np.ndarray, here: int, cosine: float, collisions: int) -> np.ndarray:
    """Which vectors of one direction are linked; each pair counts in the first direction that it shares only."""
    names, place = np.unique(own, return_inverse=True)
    place = place.reshape(own.shape)
    shared = np.flatnonzero(np.bincount(place.ravel()) > 1)
    counts, earlier = np.zeros((2, len(x), len(x)), np.float32)
    for at in range(0, len(shared), _COLUMNS):
        part = shared[at:at + _COLUMNS]
        column = np.full(len(names), -1)
        column[part] = np.arange(len(part))
        row, k = np.nonzero(column[place] >= 0)
        has = np.zeros((len(x), len(part)), np.float32)
        has[row, column[place[row, k]]] = 1
        counts += has @ has.T
        if (before := names[part] < here).any():
            earlier += has[:, before] @ has[:, before].T
    passing = (counts >= collisions) & (earlier == 0)
    np.fill_diagonal(passing, False)
    return passing & (x @ x.T >= cosine) if passing.any() else passing


def near_vectors(vectors: DataFrame, scratch: Scratch, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.9, recall: float = 0.97, seed: int = 42) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row: direct links and the smallest id reachable by links.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing; neither do vectors of different lengths.
    Equal vectors are compared once and count as linked with each other. The
    vectors of a direction that very many share are compared in blocks, each
    by a task of its own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(sound & F.exists("vector", lambda v: v != 0))
    distinct = scratch.keep(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                            "distinct")
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size")
    usual = sizes.first()
    plan = calibrated(usual["n"] if usual else 1, usual["size"] if usual else 1, cosine, recall, seed)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(batch.column(0).value_lengths())
            for size in np.unique(length):
                part = batch.filter(pa.array(length == size))
                lists = np.sort(strongest(unit(_matrix(part.column(0), part.num_rows)), plan), axis=1)
                lists = lists + (int(size) << 40)  # directions of their own for each length
                owned = pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * plan.kept, lists.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, owned], ["vector", "id", "copies", "lists"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(projected, f"vector {kind}, id long, copies long, lists array<long>")
    placed = scratch.keep(placed, "placed")
    crowded = placed.select(F.explode("lists").alias("list")).groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("parts")).where("parts > 1")
    members = placed.select(F.explode("lists").alias("list"), "*").join(scratch.keep(crowded, "crowded"), "list", "left")
    parts = F.coalesce("parts", F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    blocks = members.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    block = F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other"))
    blocks = (blocks.select(block.alias("block"), "list", "part", (F.col("other") == F.col("part")).alias("same"),
                            "vector", "id", "copies", "lists").repartition("block").sortWithinPartitions("block"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, 1 << 14):
            key = table.column("block").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start < 2:
                    continue
                rows = table.slice(start, end - start)
                ids, copies, part = (rows.column(c).to_numpy() for c in ("id", "copies", "part"))
                linked = _linked(unit(_matrix(rows.column("vector"), len(ids))), _matrix(rows.column("lists"), len(ids)),
                                 rows.column("list")[0].as_py(), cosine, plan.collisions)
                if not rows.column("same")[0].as_py():
                    linked &= part[:, None] != part[None, :]
                if linked.any():
                    root = local_roots(len(ids), *np.nonzero(linked))
                    found = np.flatnonzero(linked.any(axis=1))
                    out.append((ids[found], (linked[found] @ copies), ids[root[found]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)],
                                             ["id", "links", "near"])

    found = scratch.keep(blocks.mapInArrow(compared, "id long, links long, near long"), "found")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding; the smallest id of a class is kept."""
    found = near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), Scratch(spark, "vectors"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
