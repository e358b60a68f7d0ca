"""Which sources share passages, and how much of each source they make up.

A source that copies others shows as a pair of sources with many passages in
common that are a large part of one of them. Passages are found as
:mod:`marketlens.llm.substrings` finds those to remove: texts with a key in
common send the stretches under it to one task, where a suffix array brings
equal strings together. Each string's set of sources goes back to the texts
as bits, so a passage that all sources have costs no more than one that two
have, and pairs are only formed from sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch
from marketlens.llm.substrings import (
    BUCKET, LENGTH, STRETCH, ByRow, gather_stretches, key_parts, packed_schema, per_row, shared_keys, sorted_groups,
    sorted_strings, spread)

_NUMBERED = 1 << 16  # sources numbered by one task
_SUMMED = 1 << 10  # texts summed at once
# Where a text has strings of the same sources: bits of 64 neighbouring source numbers, the range of bytes, and how many
# of its strings are the first of their kind in the text's source.
_RANGE = {"word": np.int64, "bits": np.uint64, "from": np.uint32, "to": np.uint32, "firsts": np.uint32}


def _edges(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def shared_ranges(source: np.ndarray, strings: np.ndarray, text: bytes) -> tuple[np.ndarray, ...]:
    """``(stretch, word, bits, from, to, firsts)`` of strings that stretches of several sources have."""
    which, begins, holder, order, first = sorted_strings(strings, text)
    kind = np.zeros(len(holder), np.int64)
    kind[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    numbers, local = np.unique(source, return_inverse=True)
    # A source's equal stretches are looked at once.
    _, seen, same = np.unique(which * len(numbers) + local, return_index=True, return_inverse=True)
    n = strings[seen]
    starts = n.cumsum() - n
    kinds = kind[spread(begins[which[seen]], n)]
    held, at = np.unique(kinds * len(numbers) + np.repeat(local[seen], n), return_index=True)
    firsts = np.zeros(len(kinds), np.int64)
    firsts[at] = 1

    of, number = held // len(numbers), numbers[held % len(numbers)]
    several = np.bincount(of, minlength=len(first))[of] > 1
    of, number = of[several], number[several]
    if not len(of):
        return (np.zeros(0, np.int64),) * 6
    edge = _edges(of, number >> 6)
    bits = np.bitwise_or.reduceat(np.uint64(1) << (number & 63).astype(np.uint64), edge)
    of, word = of[edge], number[edge] >> 6
    words = np.bincount(of, minlength=len(first))

    string = np.repeat(np.arange(len(kinds)), words[kinds])
    entry = spread((words.cumsum() - words)[kinds], words[kinds])
    owner = np.repeat(np.arange(len(seen)), n)[string]
    turn = np.lexsort((string, word[entry], owner))
    string, entry, owner = string[turn], entry[turn], owner[turn]
    edge = _edges(owner, word[entry], bits[entry], string - np.arange(len(string)))
    last = np.append(edge[1:], len(string)) - 1
    firsts = np.add.reduceat(firsts[string], edge)
    string, last, entry, owner = string[edge], string[last], entry[edge], owner[edge]

    ranges = np.bincount(owner, minlength=len(seen))
    stretch = np.repeat(np.arange(len(which)), ranges[same])
    found = spread((ranges.cumsum() - ranges)[same], ranges[same])
    begin = starts[owner]
    return (stretch, word[entry][found], bits[entry][found], (string - begin)[found], (last - begin + LENGTH)[found],
            np.where(seen[same[stretch]] == stretch, firsts[found], 0))


def _ranges(gathered: DataFrame, buckets: int) -> DataFrame:
    """One row per text with its :data:`_RANGE` arrays."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = ByRow([*_RANGE], buckets)
        for g in sorted_groups(batches, STRETCH | {"bytes": np.uint8}):
            g |= {name: g[name].astype(np.int64) for name in ("start", "strings")}
            for part, text in key_parts(g):
                stretch, word, bits, begin, end, firsts = shared_ranges(g["doc"][part], g["strings"][part], text)
                if len(stretch):
                    at, row = g["start"][part][stretch], g["row"][part][stretch]
                    values = dict(zip(_RANGE, (word, bits, at + begin, at + end, firsts), strict=True))
                    yield from ranges.add(row, *(values[name].astype(kind) for name, kind in _RANGE.items()))
        yield from ranges.rest()

    return per_row(gathered.mapInArrow(found, packed_schema(["row", *_RANGE], "bucket")), _RANGE)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared bytes and passages of some texts at a time by their source and each other one."""
    for batch in batches:
        for at in range(0, batch.num_rows, _SUMMED):
            yield _summed(batch.slice(at, _SUMMED))


def _summed(batch: pa.RecordBatch) -> pa.RecordBatch:
    lists = {name: batch.column(name).to_pylist() for name in _RANGE}
    r = {name: np.frombuffer(b"".join(lists[name]), kind) for name, kind in _RANGE.items()}
    text = np.repeat(np.arange(batch.num_rows), [len(w) // 8 for w in lists["word"]])
    turn = np.lexsort((r["from"], r["word"], text))
    r, text = {name: v[turn] for name, v in r.items()}, text[turn]
    source, copies = (batch.column(c).to_numpy() for c in ("source", "copies"))
    out = []
    for bit in range(64):
        has = np.flatnonzero(r["bits"] >> np.uint64(bit) & np.uint64(1))
        if not len(has):
            continue
        of, word = text[has], r["word"][has]
        edge = _edges(of, word)
        # Texts lie one after the other, so that one running maximum tells how far each is covered.
        base = np.repeat(np.arange(len(edge)) << 32, np.diff(np.append(edge, len(has))))
        start, end = base + r["from"][has], base + r["to"][has]
        start[1:] = np.maximum(start[1:], np.maximum.accumulate(end)[:-1])
        covered = np.add.reduceat(np.maximum(end - start, 0), edge) * copies[of[edge]]
        out.append(pd.DataFrame({"source": source[of[edge]], "other": word[edge] << 6 | bit, "bytes": covered,
                                 "passages": np.add.reduceat(r["firsts"][has].astype(np.int64), edge)}))
    sums = pd.concat(out).groupby(["source", "other"], as_index=False).sum()
    return pa.RecordBatch.from_pandas(sums[sums["source"] != sums["other"]], preserve_index=False)


def source_overlap(docs: DataFrame, scratch: Scratch, *, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per pair of sources that have a string of :data:`LENGTH` bytes in common.

    ``shared_passages`` counts such strings once each. ``shared_bytes_a`` are
    the bytes of the first source's texts that lie in at least one of them, in
    every copy, and ``share_a`` is their part of all its bytes; the same for
    the second. Rows without a source or a text are left out. Shorter texts
    share nothing but count in their source's bytes.
    """
    texts = docs.select(F.col(source_col).cast("string").alias("name"), F.col(text_col).cast("binary").alias("text")).where(
        "name IS NOT NULL AND text IS NOT NULL")
    sizes = scratch.keep(texts.groupBy("name").agg(F.sum(F.octet_length("text")).alias("size")), "sizes")
    total = sizes.agg(F.sum("size"), F.count("*")).first()
    buckets = (total[0] or 0) // BUCKET + 1
    sources = scratch.keep(
        sizes.coalesce(total[1] // _NUMBERED + 1).withColumn("number", F.monotonically_increasing_id()), "sources")
    rows = texts.join(sources.select("name", "number"), "name").select(
        F.xxhash64("name", "text").alias("row"), F.col("number").alias("doc"), "text")
    shared = scratch.keep(shared_keys(rows, buckets), "shared")
    once = rows.groupBy("row").agg(F.first("doc").alias("doc"), F.first("text").alias("text"))
    ranges = scratch.keep(_ranges(gather_stretches(once.join(shared.hint("merge"), "row"), buckets), buckets), "ranges")
    copies = rows.groupBy("row").agg(F.first("doc").alias("source"), F.count("*").alias("copies"))
    sums = copies.join(ranges, "row").select("source", "copies", *_RANGE).mapInArrow(
        _sums, "source long, other long, bytes long, passages long")
    sums = sums.groupBy("source", "other").agg(F.sum("bytes").alias("bytes"), F.sum("passages").alias("passages"))

    one = sources.select(F.col("number").alias("source"), F.col("name").alias("one"), "size")
    two = sources.select(F.col("number").alias("other"), F.col("name").alias("two"))
    named = sums.join(one, "source").join(two, "other")
    ahead = F.col("one") < F.col("two")
    pairs = named.groupBy(F.least("one", "two").alias("source_a"), F.greatest("one", "two").alias("source_b")).agg(
        F.sum(F.when(ahead, F.col("passages"))).alias("shared_passages"),
        *(F.sum(F.when(side, F.col(c))).alias(f"{c}_{s}") for s, side in (("a", ahead), ("b", ~ahead)) for c in ("bytes", "size")))
    return pairs.select("source_a", "source_b", "shared_passages", *(
        c for s in "ab" for c in (F.col(f"bytes_{s}").alias(f"shared_bytes_{s}"),
                                  (F.col(f"bytes_{s}") / F.col(f"size_{s}")).alias(f"share_{s}"))))


def corpus_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sources of the corpus with passages in common, to find those that copy others."""
    return source_overlap(spark.read.parquet(f"{data_dir}/documents.parquet"), Scratch(spark, "overlap"))
