"""Remove passages that an earlier document already has, exactly, with suffix arrays.

A byte goes if some string of ``LENGTH`` bytes over it also starts in a
document with a smaller id. Equal strings have to meet in one task, without
sending every suffix there:

1. Each string is keyed by the smallest hash among the short grams inside it.
   Strings next to each other mostly share a key, so a document has few keys,
   and equal strings have equal keys.
2. Keys that only one document has can't repeat. For all others the stretches
   of text that they key are gathered by key.
3. Each task builds a suffix array over its distinct stretches. Suffixes with
   a common prefix of ``LENGTH`` bytes stand next to each other, and the
   smallest document among them keeps the string.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.runs import complete_runs
from marketlens.llm.storage import Scratch
from marketlens.llm.suffixes import common_with_previous, suffix_array

LENGTH = 50
_GRAM = 24
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19  # bytes of text keyed at once
_FLUSH = 1 << 24  # bytes of text after which a task hands on what it has gathered
BUCKET = 1 << 23  # bytes of input text per group of keys
_HELD = 1 << 21  # keys or ranges that a task gathers before it hands them on
_SORTED = 1 << 20  # bytes of distinct stretches in one suffix array


def _keys(text: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes, the smallest mixed hash of its grams."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64)
    powers = {width: np.uint64(pow(_BASE, width, 1 << 64)) for width in (1, 2, 4, 8)}
    hashed = {1: text.astype(np.uint64) + np.uint64(1)}
    for width in (1, 2, 4, 8):
        h = hashed[width]
        hashed[2 * width] = h[:-width] * powers[width] + h[width:]
    grams = hashed[16][:-8] * powers[8] + hashed[8][16:]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    span, width = LENGTH - _GRAM + 1, 1
    while 2 * width <= span:
        grams = np.minimum(grams[:-width], grams[width:])
        width *= 2
    return np.minimum(grams[:len(grams) - (span - width)], grams[span - width:]) if span > width else grams


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, owner, offset, start, strings, key)`` of blocks of texts.

    A stretch is a run of neighbouring strings with one key: ``strings`` of
    them from ``start`` in the block's ``text``, where ``offset`` turns places
    in the block into places in the owner's text. Long texts are cut so that
    each string falls in one block.
    """
    held, size = [], 0
    for owner, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), _BLOCK):
            part = text[at:at + _BLOCK + LENGTH - 1]
            held.append((owner, at, part))
            size += len(part)
            if size >= _BLOCK:
                yield _block(held)
                held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    text = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
    sizes = np.array([len(part) for _, _, part in held])
    begins = sizes.cumsum() - sizes
    keys = _keys(text)
    piece = np.repeat(np.arange(len(held)), sizes)[:len(keys)]
    whole = np.arange(len(keys)) + LENGTH <= (begins + sizes)[piece]  # strings don't cross texts
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    start, strings = edges[:-1], np.diff(edges)
    good = whole[start]
    start, strings = start[good], strings[good]
    owner, offset = (np.array([h[k] for h in held], np.int64)[piece[start]] for k in (0, 1))
    return text, owner, offset - begins[piece[start]], start, strings, keys[start]


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    """Even groups of keys, which are minima and so crowd at small values before they are mixed."""
    return ((key * np.uint64(_BASE) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _split(values: dict[str, np.ndarray], by: np.ndarray) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    turn = np.argsort(by, kind="stable")
    by = by[turn]
    edges = np.flatnonzero(np.concatenate(([True], by[1:] != by[:-1], [True]))) if len(by) else []
    values = {name: v[turn] for name, v in values.items()}
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(by[a]), {name: v[a:b] for name, v in values.items()}


def _packed(groups: Iterator[tuple[int, dict[str, np.ndarray]]], names: list[str], key: str) -> pa.RecordBatch:
    """One row per group, each array as its bytes."""
    rows = [(k, *(v[name].tobytes() for name in names)) for k, v in groups]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * (len(names) + 1)
    kinds = [pa.int64(), *[pa.binary()] * len(names)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [key, *names])


def packed_schema(names: list[str], key: str) -> str:
    return ", ".join([f"{key} long", *(f"{n} binary" for n in names)])


def sorted_groups(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[dict[str, np.ndarray]]:
    """The joined arrays of each value of the first column, by which the rows are sorted."""
    for table in complete_runs(batches, 1):
        key = table.column(0).to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part = table.slice(a, b - a)
            yield {n: np.frombuffer(b"".join(part.column(n).to_pylist()), kind) for n, kind in kinds.items()}


class ByRow:
    """Gathers values over the groups of a task, to hand them on by groups of documents."""

    def __init__(self, names: list[str], buckets: int):
        self.names, self.buckets, self.held, self.size = ["row", *names], buckets, [], 0

    def add(self, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(values)
        self.size += len(values[0])
        if self.size >= _HELD:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            values = dict(zip(self.names, map(np.concatenate, zip(*self.held, strict=True)), strict=True))
            self.held, self.size = [], 0
            yield _packed(_split(values, _bucket(values["row"].view(np.uint64), self.buckets)), self.names, "bucket")


def per_row(frame: DataFrame, kinds: dict[str, type]) -> DataFrame:
    """One row per document from what :class:`ByRow` handed on."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, {"row": np.int64} | kinds):
            row = group.pop("row")
            yield _packed(_split(group, row), [*kinds], "row")

    return _gathered(frame).mapInArrow(joined, packed_schema([*kinds], "row"))


def _gathered(frame: DataFrame) -> DataFrame:
    return frame.repartition("bucket").sortWithinPartitions("bucket")


def shared_keys(rows: DataFrame, buckets: int) -> DataFrame:
    """``(row, keys)``: the keys of each document that another one has too."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            row = batch.column("row").to_numpy()
            for text, owner, _, _, _, key in stretches(batch.column("text").to_pylist()):
                held.append((key, row[owner]))
                size += len(text)
                if size >= _FLUSH:
                    yield flushed(held)
                    held, size = [], 0
        if held:
            yield flushed(held)

    def flushed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, row = map(np.concatenate, zip(*held, strict=True))
        return _packed(_split({"key": key, "row": row}, _bucket(key, buckets)), ["key", "row"], "bucket")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ByRow(["keys"], buckets)
        for group in sorted_groups(batches, {"key": np.uint64, "row": np.int64}):
            turn = np.argsort(group["key"])
            key, row = group["key"][turn], group["row"][turn]
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            many = np.minimum.reduceat(row, first) != np.maximum.reduceat(row, first)
            kept = np.repeat(many, np.diff(np.append(first, len(key))))
            yield from out.add(row[kept], key[kept])
        yield from out.rest()

    keys = rows.select("row", "text").mapInArrow(keyed, packed_schema(["key", "row"], "bucket"))
    found = _gathered(keys).mapInArrow(shared, packed_schema(["row", "keys"], "bucket"))
    return per_row(found, {"keys": np.uint64})


# What is sent of a stretch beside its text; a text has under 2**31 bytes. Half a key is enough inside a bucket.
STRETCH = {"key": np.uint32, "doc": np.int64, "row": np.int64, "start": np.uint32, "strings": np.uint32}


def gather_stretches(rows: DataFrame, buckets: int) -> DataFrame:
    """The stretches of each document whose keys are shared, grouped by key."""
    names = [*STRETCH, "bytes"]

    def flushed(held: list[tuple]) -> pa.RecordBatch:
        values = dict(zip(STRETCH, map(np.concatenate, zip(*(h[:-1] for h in held), strict=True)), strict=True))
        text = np.concatenate([h[-1] for h in held])
        sizes = values["strings"] + LENGTH - 1
        begins = sizes.cumsum() - sizes

        def with_text() -> Iterator[tuple[int, dict[str, np.ndarray]]]:
            for bucket, v in _split(values | {"begin": begins}, _bucket(values["key"], buckets)):
                sent = {name: v[name].astype(kind) for name, kind in STRETCH.items()}
                yield bucket, sent | {"bytes": text[spread(v["begin"], v["strings"] + LENGTH - 1)]}

        return _packed(with_text(), names, "bucket")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            row, doc = (batch.column(c).to_numpy() for c in ("row", "doc"))
            wanted = [np.unique(np.frombuffer(k, np.uint64)) for k in batch.column("keys").to_pylist()]
            texts = batch.column("text").to_pylist()
            for text, owner, offset, start, strings, key in stretches(texts):
                edges = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True]))) if len(owner) else [0]
                used = np.concatenate([np.zeros(0, bool), *(
                    np.isin(key[a:b], wanted[owner[a]]) for a, b in zip(edges[:-1], edges[1:], strict=True))])
                owner, offset, start, strings, key = (v[used] for v in (owner, offset, start, strings, key))
                held.append((key, doc[owner], row[owner], start + offset, strings,
                             text[spread(start, strings + LENGTH - 1)]))
                size += len(held[-1][-1])
                if size >= _FLUSH:
                    yield flushed(held)
                    held, size = [], 0
        if held:
            yield flushed(held)

    return _gathered(rows.select("row", "doc", "text", "keys").mapInArrow(cut, packed_schema(names, "bucket")))


def spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``begin``, one after the other."""
    ends = sizes.cumsum()
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)


def sorted_strings(strings: np.ndarray, text: bytes) -> tuple[np.ndarray, ...]:
    """``(which, begins, holder, order, first)``: the strings of all distinct stretches, equal ones side by side.

    Stretch i equals distinct stretch ``which[i]``, which begins at
    ``begins[which[i]]`` of the text of distinct stretches. ``order`` lists the
    places there at which strings start, ``holder`` tells whose each place is,
    and a new string begins at each of ``first`` in ``order``.
    """
    ends = (strings + LENGTH - 1).cumsum().tolist()
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    which = np.array([numbers[text[a:b]] for a, b in zip([0, *ends[:-1]], ends, strict=True)], np.int64)
    sizes = np.array([len(s) for s in numbers], np.int64)
    joined = np.frombuffer(b"".join([*numbers, bytes(LENGTH + 8)]), np.uint8)
    begins = sizes.cumsum() - sizes
    place = spread(begins, sizes - LENGTH + 1)  # where the distinct stretches' strings start
    holder = np.full(len(joined), -1)
    holder[place] = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    order = suffix_array(joined, LENGTH)
    order = order[holder[order] >= 0]
    return which, begins, holder, order, np.flatnonzero(~common_with_previous(joined, order, LENGTH))


def repeated_strings(doc: np.ndarray, strings: np.ndarray, text: bytes) -> np.ndarray:
    """For all strings of all stretches in order: whether a stretch of a smaller document has it too."""
    which, begins, holder, order, first = sorted_strings(strings, text)
    least = np.full(len(begins), np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc)
    smallest = np.zeros(len(holder), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(least[holder[order]], first), np.diff(np.append(first, len(order))))
    return smallest[spread(begins[which], strings)] < np.repeat(doc, strings)


def key_parts(g: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The stretches of whole keys and their text, as many at a time as one suffix array takes."""
    sizes = g["strings"] + LENGTH - 1
    begins = sizes.cumsum() - sizes
    turn = np.argsort(g["key"], kind="stable")
    key = g["key"][turn]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    share = (sizes[turn].cumsum() - sizes[turn])[first] // _SORTED
    cuts = np.append(first[np.concatenate(([True], share[1:] != share[:-1]))], len(key))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = turn[a:b]
        yield part, g["bytes"][spread(begins[part], sizes[part])].tobytes()


def _repeats(gathered: DataFrame, buckets: int) -> DataFrame:
    """``(row, from, to)``: the ranges of bytes to remove from each document."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = ByRow(["from", "to"], buckets)
        for g in sorted_groups(batches, STRETCH | {"bytes": np.uint8}):
            g |= {name: g[name].astype(np.int64) for name in ("start", "strings")}
            out = []
            for part, text in key_parts(g):
                doc, strings = g["doc"][part], g["strings"][part]
                gone = repeated_strings(doc, strings, text)
                owner = np.repeat(np.arange(len(part)), strings)
                new = np.ones(len(gone) + 1, bool)
                new[1:-1] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
                edges = np.flatnonzero(new)
                run = edges[:-1][gone[edges[:-1]]]
                length = np.diff(edges)[gone[edges[:-1]]]
                place = spread(g["start"][part], strings)[run]
                out.append((g["row"][part][owner[run]], place, place + length - 1 + LENGTH))
            yield from ranges.add(*map(np.concatenate, zip(*out, strict=True)))
        yield from ranges.rest()

    ranges = gathered.mapInArrow(found, packed_schema(["row", "from", "to"], "bucket"))
    return per_row(ranges, {"from": np.int64, "to": np.int64})


def _without(text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text, and the number of removed runs."""
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    gone = edges[:-1].cumsum() > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def without_repeats(docs: DataFrame, scratch: Scratch, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_spans, kept)`` per row; ``kept`` holds the remaining UTF-8 bytes.

    What goes is judged on the input, so overlaps count. Null texts are empty.
    Rows with an equal id don't remove strings from each other; a null id
    counts as the largest. An empty input gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.col(id_col).alias("doc_id"), doc.alias("doc"), text.alias("text")).withColumn(
        "row", F.xxhash64("doc", "text"))
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    buckets = total // BUCKET + 1
    shared = scratch.keep(shared_keys(rows, buckets), "shared")
    gathered = gather_stretches(rows.join(shared.hint("merge"), "row"), buckets)
    ranges = scratch.keep(_repeats(gathered, buckets), "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, *spans in zip(*(batch.column(c).to_pylist() for c in ("text", "from", "to")), strict=True):
                start, end = (np.frombuffer(s or b"", np.int64) for s in spans)
                out.append((len(text), *(_without(text, start, end) if len(start) else (text, 0))))
            size, kept, n = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(n, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges.hint("merge"), "row", "left").select("doc_id", "text", "from", "to").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_spans long, kept binary")


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = without_repeats(docs, Scratch(spark, "substrings"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
