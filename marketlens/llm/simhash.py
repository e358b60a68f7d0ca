"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint is the bitwise majority of the 64-bit hashes of a document's
word shingles. To find all pairs within ``max_bits`` differing bits without
comparing every pair, fingerprints are cut into so few segments that two
linked ones differ by at most one bit in some segment. Each segment is indexed
once per bit position with that bit deleted (a one-bit wildcard), so such
segments meet under an equal key whether or not they differ in that bit.
Rows with equal keys are verified on the full fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.runs import complete_runs
from marketlens.llm.storage import Scratch

BITS = 64
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at once
_PAIRS = 1 << 22  # pairs compared at once
_RUN = 1 << 12  # longest run whose rows are all compared with each other


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned SimHash of one text; 0 for a text without words or a null."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at:at + _BLOCK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("id"), hashed(F.col(text_col)).alias("print"))


def _links_in(key: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows connected within these runs: (id, smallest connected id), not every pair."""
    key, prints, ids = _split(key, prints, ids, max_bits)
    nodes, node = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    at, gap, found, pending = np.arange(len(key) - 1), 1, [], 0
    while len(at):
        at = at[key[at] == key[at + gap]]
        for part in np.array_split(at, len(at) // _PAIRS + 1):
            near = part[np.bitwise_count((prints[part] ^ prints[part + gap]).view(np.uint64)) <= max_bits]
            found.append((node[near], node[near + gap]))
            pending += len(near)
        if pending > _PAIRS:
            root, found, pending = _merged(root, found), [], 0
        gap += 1
        at = at[at + gap < len(key)]
    root = _merged(root, found)
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def _split(key: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, ...]:
    """The same rows with each long run replaced by shorter ones in which all its linked rows still meet.

    The bits in which a run's fingerprints differ at all are dealt into one part
    more than two linked ones may differ in, so these are equal in some part.
    """
    edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True]))) if len(key) else np.zeros(1, int)
    long = np.diff(edges) > _RUN
    if not long.any():
        return key, prints, ids
    rows, keys = [np.flatnonzero(~np.repeat(long, np.diff(edges)))], []
    keys.append(np.cumsum(np.concatenate(([0], key[rows[0]][1:] != key[rows[0]][:-1]))) if len(rows[0]) else rows[0])
    for start, end in zip(edges[:-1][long], edges[1:][long], strict=True):
        bits = prints[start:end].view(np.uint64)
        varying = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits ^ bits[0]).reshape(1).view(np.uint8), bitorder="little"))
        for part in np.array_split(varying, max_bits + 1):
            value = bits & np.bitwise_or.reduce(np.uint64(1) << part.astype(np.uint64), initial=np.uint64(0))
            order = np.argsort(value, kind="stable")
            new = np.concatenate(([1], value[order][1:] != value[order][:-1]))
            keys.append((keys[-1][-1] if len(keys[-1]) else 0) + np.cumsum(new))
            rows.append(start + order)
    picked = np.concatenate(rows)
    return np.concatenate(keys), prints[picked], ids[picked]


def _merged(root: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    both = [np.arange(len(root)), *(a for a, _ in found)], [root, *(b for _, b in found)]
    return local_roots(len(root), np.concatenate(both[0]), np.concatenate(both[1]))


def near_duplicates(docs: DataFrame, scratch: Scratch, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """``(id, print, component)`` per input row: its fingerprint and the smallest id reachable by links.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits. Texts that are null or hold no word have fingerprint 0 and link like
    any other. Rows that share an id count as one document with several texts;
    rows with a null id keep their fingerprint and take the component of any
    rows it links to. Equal fingerprints are collapsed before the index is
    built, so a group of copies costs one entry however large it is. An empty
    input gives an empty result.
    """
    prints = scratch.keep(_with_fingerprints(docs, id_col, text_col, shingle), "prints")
    distinct = scratch.keep(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct")
    segments = max_bits // 2 + 1
    width = BITS // segments
    cuts = [(i * width, BITS if i == segments - 1 else (i + 1) * width) for i in range(segments)]
    variants = F.array(*[
        F.xxhash64(F.lit(low * BITS + bit), F.col("print").bitwiseAND(F.lit(_signed(_mask(low, high) & ~(1 << bit)))))
        for low, high in cuts for bit in range(low, high)])
    index = (distinct.where("id is not null").select(F.explode(variants).alias("key"), "print", "id")
             .repartition("key").sortWithinPartitions("key"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches):
            a, b = _links_in(*(c.to_numpy() for c in table.columns), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Several fingerprints of one repeated id already share a node.
    classes = connected_components(index.mapInArrow(compared, "a long, b long"), scratch)
    labelled = distinct.join(classes, distinct["id"] == classes["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component"))
    return prints.join(labelled, "print")


def _mask(low: int, high: int) -> int:
    return ((1 << high) - 1) ^ ((1 << low) - 1)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate class."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(docs, Scratch(spark, "simhash"), shingle=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame, scratch: Scratch, *, shingle: int, max_bits: int) -> DataFrame:
    """The documents with the smallest id of each near-duplicate class; all columns stay.

    Rows that share an id are one document and stay together. So are rows without an id, which stay if any of
    them is like no document that has one.
    """
    found = near_duplicates(docs, scratch, shingle=shingle, max_bits=max_bits)
    first = found.where("id <=> component").select(F.col("id").alias("first")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    first = scratch.keep(first, "first")
    return docs.join(first.hint("merge"), docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
