"""Mine hard negatives: rows that score almost as high as an anchor's positives but have another label.

Pair scores are shuffled by anchor and sorted by (anchor, descending score,
id). One streaming pass over a sorted partition opens a window at each positive
and hands out the negatives that fall into it, so no anchor's pairs are ever
held together.

Only pairs that can matter are shuffled. Anchors are scored in blocks of
bounded size against all rows. A first pass finds each anchor's positives; the
second sends on, per task and window, the first few negatives in it. What a
task leaves out stands behind as many better ones of the same task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch

_BLOCK_BYTES = 1 << 26  # of anchor vectors that every task holds at once
_ROWS = 4096  # rows scored at once
_ANCHORS = 512  # anchors scored at once
_NONE = -np.iinfo(np.int64).max  # no score
_EXACT = 2**53  # doubles hold whole numbers below this exactly
_PAIRS = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("negative", pa.bool_()), ("id", pa.int64())])


class Window(NamedTuple):
    """Negatives count from ``low`` to ``high`` hundredths of the positive's score."""

    low: int = 80
    high: int = 100


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  # one row per anchor
    positives: np.ndarray  # scores of each anchor's positives, _NONE where it has fewer


def _vectors(column: pa.Array, rows: int) -> np.ndarray:
    """Whole-number vectors as doubles, checked to give exact scores, also in hundredths."""
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)
    if found.size and np.abs(found).max() ** 2 * found.shape[1] * 100 >= _EXACT:
        raise OverflowError("vector components are too large for exact scores")
    return found


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row, ties by smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The same among the allowed columns of ``(anchors, rows)`` scores, whose ids ascend; rest filled with _NONE."""
    rows = scores.shape[1]
    if np.abs(scores).max() * rows >= _EXACT:
        return _first(np.where(allowed, scores.astype(np.int64), _NONE), np.broadcast_to(ids, scores.shape), count)
    # One number orders by score and then by id, so ties at the cut fall right.
    rank = np.where(allowed, scores * rows + np.arange(rows - 1, -1, -1), -np.inf)
    if rows > count:
        at = np.argpartition(-rank, count - 1, axis=1)[:, :count]
    else:
        at = np.broadcast_to(np.arange(rows), scores.shape)
    found = np.isfinite(np.take_along_axis(rank, at, 1))
    chosen = np.take_along_axis(scores, at, 1).astype(np.int64)
    return np.where(found, chosen, _NONE), np.where(found, ids[at], _NONE)


def _scored(rows: DataFrame, known: Anchors, count: int, window: Window | None) -> DataFrame:
    """Pairs of the anchors with their first positives or, given a window, with the first negatives in each."""
    anchors = rows.sparkSession.sparkContext.broadcast(known)
    windows = 1 if window is None else known.positives.shape[1]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.value
        top = np.full((2, windows, len(own.ids), count), _NONE)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
                ids, labels = (part.column(c).to_numpy() for c in (0, 1))
                vectors = _vectors(part.column(2), part.num_rows)
                for start in range(0, len(own.ids), _ANCHORS):
                    some = slice(start, start + _ANCHORS)
                    scores = own.vectors[some] @ vectors.T
                    same = own.labels[some, None] == labels[None, :]
                    for w in range(windows):
                        if window is None:
                            allowed = same & (own.ids[some, None] != ids[None, :])
                        else:
                            positive = own.positives[some, w, None]
                            allowed = ~same & (positive != _NONE) & (100 * scores >= window.low * positive) & (
                                100 * scores <= window.high * positive)
                        if allowed.any():
                            found = _best(scores, allowed, ids, count)
                            both = (np.concatenate([top[i, w, some], found[i]], axis=1) for i in (0, 1))
                            top[0, w, some], top[1, w, some] = _first(*both, count)
        for start in range(0, len(own.ids), _ANCHORS):
            scores, ids = top[:, :, start:start + _ANCHORS]
            _, anchor, _ = there = np.nonzero(scores != _NONE)
            pairs = np.unique(np.stack([own.ids[start + anchor], scores[there], ids[there]]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0]), pa.array(pairs[1]), pa.array(np.full(pairs.shape[1], window is not None)),
                 pa.array(pairs[2])], schema=_PAIRS)

    return rows.mapInArrow(scored, "anchor_id long, score long, negative boolean, id long")


def _mined(pairs: DataFrame, count: int, window: Window) -> DataFrame:
    """Stream pairs sorted by anchor and descending score; a positive stands before the negatives that equal it."""
    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []
        for batch in batches:
            out: list[tuple[int, ...]] = []
            for own, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != anchor:
                    anchor, open_ = own, []
                if not negative:
                    open_.append([row, score, 0])
                    continue
                for entry in open_:
                    positive, reference, given = entry
                    if given < count and window.low * reference <= 100 * score <= window.high * reference:
                        entry[2] += 1
                        out.append((own, positive, entry[2], row, reference, score))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, columns, strict=True)],
                names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(streamed, ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scratch: Scratch, *, positives: int = 5, negatives: int = 5,
                   scale: int = 256, window: Window = Window()) -> DataFrame:
    """For each anchor and each of its positives, the first negatives whose score lies in the positive's window.

    ``vectors(vec_id, label, embedding)`` are all rows, ``anchors(vec_id)`` the
    ids of those to mine for. Components are rounded down to whole numbers
    after multiplying by ``scale``, and a score is the inner product. An
    anchor's positives are its best other rows of the same label. Higher
    scores come first, ties by smaller id.

    Rows without an id or label take no part, nor do those whose vector is
    null, empty, or holds null or non-finite components. Vectors of different
    lengths aren't compared. Ids are expected to be unique: of rows that share
    an id, one is used. An anchor without positives, or a positive without
    negatives in its window, gives no row.
    """
    if window.high > 100:
        raise ValueError("a window ends at the positive's own score at most")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))
    rows = scratch.keep(rows, "rows")
    wanted = scratch.keep(rows.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id"), "anchors")
    sizes = wanted.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("anchors")).orderBy("size").collect()

    found = []
    for size, anchors_there in sizes:
        alike = rows.where(F.size("vector") == size)
        blocks = math.ceil(anchors_there * size * 8 / _BLOCK_BYTES)
        for block in range(blocks):
            name = f"{size}-{block}"
            chosen = (wanted.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
                      .orderBy("id").toArrow().combine_chunks())
            if not chosen.num_rows:
                continue
            ids, labels = (chosen.column(c).to_numpy() for c in ("id", "label"))
            own = Anchors(ids, labels, _vectors(chosen.column("vector").combine_chunks(), len(ids)),
                          np.full((len(ids), positives), _NONE))
            near = _scored(alike, own, positives, None)
            first = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, positives)
            near = scratch.keep(near.groupBy("anchor_id").agg(first.alias("best")), f"positives-{name}")
            scores = near.select("anchor_id", F.posexplode("best.below").alias("place", "below")).toArrow()
            at = np.searchsorted(ids, scores.column("anchor_id").to_numpy())
            own.positives[at, scores.column("place").to_numpy()] = -scores.column("below").to_numpy()
            pairs = near.select("anchor_id", F.explode("best").alias("p")).select(
                "anchor_id", (-F.col("p.below")).alias("score"), F.lit(False).alias("negative"), "p.id")
            pairs = pairs.unionByName(_scored(alike, own, negatives, window))
            found.append(scratch.keep(_mined(pairs, negatives, window), f"mined-{name}"))
    if not found:
        nothing = rows.where("false").select(F.col("id").alias("anchor_id"), F.lit(False).alias("negative"),
                                             F.col("id").alias("score"), "id")
        return _mined(nothing.select("anchor_id", "score", "negative", "id"), negatives, window)
    return reduce(DataFrame.unionByName, found)
