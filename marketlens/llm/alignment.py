"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

The byte offsets where tokens of both end cut a text into groups. A very long
text is encoded in byte ranges by many tasks. What a range yields is a
fragment: the tokens before its first common end, the closed groups after it,
and the tokens after its last common end. Joining two neighbouring fragments
closes the groups between them. This is associative, so the fragments of a text
are joined in a tree.

Each tokenizer is cut where its own tokens can't reach across, so the two
streams of a range may start and end at different offsets.
"""

from __future__ import annotations

import hashlib
import math
import os
import pickle
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch
from marketlens.llm.tokens import ByteTokenizer

_CHUNK = 1 << 16  # characters of a text that are encoded at once
_FAN = 8  # fragments joined by one task of the tree
_BLOCK = 1 << 22  # id pairs whose counts every task holds at once
_OUT = 1000  # texts in an output batch
#: A word's end always ends a token of byte-level BPE.
_BYTE_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})")
#: A single space always starts a piece.
_PIECE_CUT = regex.compile(r"(?<=\S)(?= \S)")


class Tokens(NamedTuple):
    """Neighbouring tokens of both tokenizers, with the offsets where they end."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other, strict=True)))

    def split(self, offset: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to an offset, and those after it."""
        a, b = (int(np.searchsorted(end, offset, side="right")) for end in (self.a_end, self.b_end))
        return (Tokens(self.a[:a], self.a_end[:a], self.b[:b], self.b_end[:b]),
                Tokens(self.a[a:], self.a_end[a:], self.b[b:], self.b_end[b:]))

    def common_ends(self) -> np.ndarray:
        at = np.searchsorted(self.b_end, self.a_end)
        a_end, at = self.a_end[at < len(self.b_end)], at[at < len(self.b_end)]
        return a_end[self.b_end[at] == a_end]


class Groups(NamedTuple):
    """Closed groups: their number, their ids as text, and every linked id pair as ``a << 32 | b``."""

    count: int
    text: str
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        if not self.count or not other.count:
            return self if self.count else other
        return Groups(self.count + other.count, f"{self.text};{other.text}", np.concatenate([self.links, other.links]))


class Fragment(NamedTuple):
    start: Tokens  # up to the first common end
    groups: Groups | None  # None: there is no common end, and all tokens are in start
    end: Tokens


class Encoded(NamedTuple):
    """What a range of a text yields: its numbers of tokens and its fragment."""

    n_a: int
    n_b: int
    fragment: Fragment

    def __add__(self, other: Encoded) -> Encoded:
        return Encoded(self.n_a + other.n_a, self.n_b + other.n_b, joined(self.fragment, other.fragment))


def stored(found: Encoded | None) -> bytes:
    """As plain values, which any task can read back."""
    if found is None:
        return b""
    start, groups, end = found.fragment
    return pickle.dumps((found.n_a, found.n_b, tuple(start), None if groups is None else tuple(groups), tuple(end)))


def restored(data: bytes) -> Encoded | None:
    if not data:
        return None
    n_a, n_b, start, groups, end = pickle.loads(data)
    return Encoded(n_a, n_b, Fragment(Tokens(*start), None if groups is None else Groups(*groups), Tokens(*end)))


NO_TOKENS = Tokens(*np.zeros((4, 0), np.int64))
NO_GROUPS = Groups(0, "", np.zeros(0, np.int64))


@cache
def _numerals(count: int) -> np.ndarray:
    """The numbers below ``count`` as rows of ASCII digits, filled up with at least one zero byte."""
    width = len(str(count)) + 1
    return np.arange(count).astype(f"S{width}").view(np.uint8).reshape(count, width)


def _written(ids: np.ndarray, marks: np.ndarray) -> str:
    """Each id in decimal, followed by its mark."""
    signs = _numerals(1 << int(ids.max()).bit_length())[ids]
    signs[:, -1] = marks
    return signs[signs != 0].tobytes().decode("ascii")


def closed(tokens: Tokens) -> tuple[Groups, Tokens]:
    """The groups of tokens that start at a common end, and the tokens after the last group."""
    at = np.searchsorted(tokens.b_end, tokens.a_end)  # the token of B under the end of each token of A
    common = np.zeros(len(at), bool)
    over = at < len(tokens.b_end)
    common[over] = tokens.b_end[at[over]] == tokens.a_end[over]
    a_last = np.flatnonzero(common)
    if not len(a_last):
        return NO_GROUPS, tokens
    b_last = at[a_last]
    n_a, n_b = int(a_last[-1]) + 1, int(b_last[-1]) + 1
    a, b, last, common = tokens.a[:n_a], tokens.b[:n_b], at[:n_a], common[:n_a]
    rest = Tokens(tokens.a[n_a:], tokens.a_end[n_a:], tokens.b[n_b:], tokens.b_end[n_b:])
    # Token i of A lies over tokens first[i] to last[i] of B.
    first = np.concatenate(([0], (last + common)[:-1]))
    count = last - first + 1
    links = np.repeat(a, count) << 32 | b[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]

    b_common = np.zeros(n_b, bool)
    b_common[b_last] = True
    a_place = np.arange(n_a) + np.concatenate(([0], b_last + 1))[np.cumsum(common) - common]
    b_place = np.arange(n_b) + a_last[np.cumsum(b_common) - b_common] + 1
    ids = np.empty(n_a + n_b, np.int64)
    ids[a_place], ids[b_place] = a, b
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[a_place[a_last]], marks[b_place[b_last]] = ord("|"), ord(";")
    return Groups(len(a_last), _written(ids, marks)[:-1], links), rest


def fragment(tokens: Tokens) -> Fragment:
    ends = tokens.common_ends()
    if not len(ends):
        return Fragment(tokens, None, NO_TOKENS)
    start, rest = tokens.split(ends[0])
    return Fragment(start, *closed(rest))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges together."""
    if left.groups is None:
        both = fragment(left.start + right.start)
        return both if right.groups is None else Fragment(both.start, both.groups + right.groups, right.end)
    between, rest = closed(left.end + right.start)
    if right.groups is None:
        return Fragment(left.start, left.groups + between, rest)
    return Fragment(left.start, left.groups + between + right.groups, right.end)


def whole(text: Fragment) -> Groups:
    """The groups of a fragment that covers a whole text."""
    return closed(text.start)[0] + (text.groups or NO_GROUPS)


class Tokenizers:
    """A byte-level BPE (A) and a piece model that puts a space before its text (B)."""

    def __init__(self, ranks: bytes, model: bytes):
        self._a, self._b = ByteTokenizer(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.get_piece_size())]
        self._b_bytes = np.array([bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode()
                                  for p, is_byte in pieces], object)
        self._a_size, self._b_size = (np.array([len(t) for t in table]) for table in (self._a.token_bytes, self._b_bytes))

    def tokens(self, a_text: str, a_offset: int, b_text: str, b_offset: int) -> Tokens | None:
        """Tokens of a range, or None if either tokenizer doesn't give its text back. A text for B starts with a space.

        Byte-level BPE only cuts its text, so its length tells; a piece model may also change what it cuts.
        """
        a = self._a.encode(a_text).astype(np.int64)
        b = np.array(self._b.encode(b_text[1:]) if b_text else (), np.int64)
        a_end, b_end = np.cumsum(self._a_size[a]), np.cumsum(self._b_size[b])
        if (a_end[-1] if len(a) else 0) != len(a_text.encode()) or b"".join(self._b_bytes[b].tolist()) != b_text.encode():
            return None
        return Tokens(a, a_offset + a_end, b, b_offset + b_end)


@cache
def kept_tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """A worker keeps its tokenizers from task to task."""
    return Tokenizers(ranks, model)


def ranges(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """Ranges of about ``size`` characters: each tokenizer's part of the text and its byte offset."""
    at, offset = [0, 0], [0, 0]
    for boundary in range(size, len(text) + size, size):
        parts = []
        for i, cut in enumerate((_BYTE_CUT, _PIECE_CUT)):
            found = cut.search(text, max(boundary, at[i])) if boundary < len(text) and at[i] <= boundary else None
            end = found.start() if found else len(text) if at[i] <= boundary or boundary >= len(text) else at[i]
            part = text[at[i]:end]
            parts += [part, offset[i]]
            at[i], offset[i] = end, offset[i] + len(part.encode())
        yield tuple(parts)


_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ALIGNED = f"{_COUNTS}, pairs array<long>, times array<int>"


def _row(doc: int | None, n_a: int, n_b: int, groups: Groups) -> tuple:
    pairs, times = np.unique(groups.links, return_counts=True)
    digest = hashlib.sha256(groups.text.encode()).hexdigest() if groups.count else ""
    return doc, n_a, n_b, groups.count, len(groups.links), digest, pairs, times.astype(np.int32)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [f.split()[0] for f in _ALIGNED.split(", ")])


def _aligned_at_once(docs: DataFrame, tokenizers: Callable[[], Tokenizers]) -> DataFrame:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers()
        for batch in batches:
            for at in range(0, batch.num_rows, _OUT):
                out = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(at, _OUT).columns), strict=True):
                    tokens = both.tokens(f" {text}", 0, f" {text}", 0) if text else None
                    out.append(_row(doc, 0, 0, NO_GROUPS) if tokens is None else
                               _row(doc, len(tokens.a), len(tokens.b), closed(tokens)[0]))
                yield _batch(out)

    return docs.mapInArrow(aligned, _ALIGNED)


def _aligned_in_ranges(docs: DataFrame, tokenizers: Callable[[], Tokenizers], scratch: Scratch) -> DataFrame:
    names = ["a_text", "a_offset", "b_text", "b_offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*batch.columns, strict=True):
                parts = pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in ranges(f" {text}", _CHUNK)])
                n = parts.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * n, pa.int64()), pa.array([doc.as_py()] * n, pa.int64()),
                     pa.array(range(n), pa.int64()), *parts.columns], ["row", "doc_id", "part", *names])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers()
        for batch in batches:
            for part in batch.to_pylist():
                tokens = both.tokens(*(part[n] for n in names))
                found = None if tokens is None else Encoded(len(tokens.a), len(tokens.b), fragment(tokens))
                yield pa.RecordBatch.from_arrays([pa.array([part[n]], pa.int64()) for n in ("row", "doc_id", "part")]
                                                 + [pa.array([stored(found)], pa.binary())], fields)

    def composed(group: pd.DataFrame) -> pd.DataFrame:
        parts = [restored(f) for f in group.sort_values("part")["fragment"]]
        found = reduce(Encoded.__add__, parts) if all(parts) else None  # a range that isn't given back spoils the text
        first = group.iloc[0]
        return pd.DataFrame([[first["row"], first["doc_id"], first["part"] // _FAN, stored(found)]], columns=fields)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "fragment")), strict=True):
                found = restored(data)
                yield _batch([_row(doc, 0, 0, NO_GROUPS) if found is None else
                              _row(doc, found.n_a, found.n_b, whole(found.fragment))])

    fields = ["row", "doc_id", "part", "fragment"]
    schema = "row long, doc_id long, part long"
    # The row numbers that tell repeated documents apart are fixed by storing them.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = scratch.keep(numbered.mapInArrow(
        cut, f"{schema}, a_text string, a_offset long, b_text string, b_offset long"), "ranges")
    most = parts.agg(F.max("part")).first()[0]
    level = parts.repartition("row", "part").mapInArrow(encoded, f"{schema}, fragment binary")
    while most:
        level = level.groupBy("row", (F.col("part") / _FAN).cast("long").alias("above")).applyInPandas(
            composed, f"{schema}, fragment binary")
        most //= _FAN
    return level.mapInArrow(finished, _ALIGNED)


def _with_counts(aligned: DataFrame, counts: DataFrame, blocks: int) -> DataFrame:
    """Add up each text's links by the counts of their pairs, one bounded block of pairs after the other."""
    context = aligned.sparkSession.sparkContext
    names = [f.split()[0] for f in _COUNTS.split(", ")]

    def summed(block: int) -> DataFrame:
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        known = context.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "documents", "best")))

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, documents, best = known.value
            for batch in batches:
                lists = batch.column("pairs")
                own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                at = np.minimum(np.searchsorted(pair, own), len(pair) - 1)
                times = np.where(pair[at] == own, times, 0)
                edges = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
                sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[edges]) for x in (times * best[at], times * documents[at])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", *names)), *map(pa.array, sums)],
                                                 ["row", *names, "n_best", "count_sum"])

        return aligned.mapInArrow(added, f"row long, {_COUNTS}, n_best long, count_sum long")

    sums = reduce(DataFrame.unionByName, [summed(block) for block in range(blocks)])
    if blocks > 1:
        sums = sums.groupBy("row", *names).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return sums.select(*names, "n_best", "count_sum")


def aligned_tokens(docs: DataFrame, scratch: Scratch, *, ranks_path: str, model_path: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other, one row per row of ``docs(doc_id, text)``.

    A is a byte-level BPE over a space and the text, B a piece model over the
    text; special tokens are plain text to both. n_a and n_b are their tokens,
    n_groups the groups between common ends, n_links the pairs of tokens whose
    bytes overlap. A pair of ids counts once per document that links it.
    count_sum adds these counts up over a document's links, and n_best is how
    many links go to the id of B that their id of A goes with most often.
    groups_sha256 is a digest of all ids by group.

    Null and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have no tokens: zeros and an empty digest. Repeated rows count each.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), model.read()))

    def tokenizers() -> Tokenizers:
        return kept_tokenizers(*files.value)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.char_length("text") > _CHUNK, F.lit(False))
    found = _aligned_at_once(texts.where(~long), tokenizers).unionByName(
        _aligned_in_ranges(texts.where(long), tokenizers, scratch))
    aligned = scratch.keep(found.withColumn("row", F.monotonically_increasing_id()), "aligned")

    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    held = scratch.keep(held.withColumn("a", F.shiftright("pair", 32)), "held")
    most = held.groupBy("a").agg(F.max("documents").alias("most"))
    counts = held.join(F.broadcast(most), "a").select(  # as many rows as A has ids at most
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    return _with_counts(aligned, counts, max(1, math.ceil(held.count() / _BLOCK)))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens of a byte-level BPE aligned with those of a piece model."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), Scratch(spark, "alignment"),
                          ranks_path=os.path.join(folder, "byte_bpe_50k.tiktoken"),
                          model_path=os.path.join(folder, "piece_bpe_32k.model"))
