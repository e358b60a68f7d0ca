"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffixes of a text's words are sorted. An interval of suffixes that share
more words with each other than with those around it is a passage that can't
be continued to the right in all its copies; if different words precede the
copies, it is a maximal repeat. The rules limit how much of a text the union
of such passages covers and how long the longest is, beside simple counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words from which on a repeat counts
_WORDS = 1 << 18  # words of short texts whose suffixes are sorted together


class Limits(NamedTuple):
    least_words: int = 20
    repeated_percent: int = 30  # words in repeated windows
    covered: float = 0.3  # share of characters in repeated passages
    longest: float = 0.1  # share of characters in one copy of the longest repeat; two copies stay below ``covered``
    longest_words: int = 50  # shorter repeats never count as long


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of all texts, and how many words each suffix shares with the next one in it.

    Suffixes are ranked by prefixes of 1, 2, 4, ... words; a suffix whose
    prefix is unique keeps its place, so later rounds sort only the repeated
    ones. The kept ranks of each round then give the common prefix of
    neighbours in the suffix array, longest part first.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranks = [np.unique(text * (int(words.max()) + 1) + words, return_inverse=True)[1] + 1]
    order, width = np.argsort(ranks[0], kind="stable"), 1
    sorted_ranks = ranks[0][order]
    while True:
        tied = np.zeros(n, bool)
        same = sorted_ranks[1:] == sorted_ranks[:-1]
        tied[1:] = same
        tied[:-1] |= same
        spots = np.flatnonzero(tied)
        if not len(spots):
            break
        rank, open_ = ranks[-1], order[spots]
        ahead = open_ + width
        inside = ahead < n
        inside[inside] = text[ahead[inside]] == text[open_[inside]]
        following = np.where(inside, rank[np.minimum(ahead, n - 1)], 0)
        turn = np.lexsort((following, rank[open_]))
        open_, following = open_[turn], following[turn]
        order[spots] = open_
        group = rank[open_]
        new = np.ones(len(spots), bool)
        new[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        at = np.maximum.accumulate(np.where(new, spots, 0))  # a rank is the place of its group's first suffix
        refined = _places(sorted_ranks)[_inverse(order)] if width == 1 else rank.copy()
        refined[open_] = at + 1
        ranks.append(refined)
        sorted_ranks, width = refined[order], width * 2
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        both = np.flatnonzero((a < n) & (b < n))
        both = both[(ranks[level][a[both]] == ranks[level][b[both]]) & (text[a[both]] == text[b[both]])]
        step = 1 << level
        common[both] += step
        a[both] += step
        b[both] += step
    return order, common


class Intervals(NamedTuple):
    """Nested intervals of the suffix array whose suffixes share their first ``length`` words."""

    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    parent: np.ndarray  # the next larger interval, -1 for none
    own: np.ndarray  # for each pair of neighbouring suffixes, the smallest interval with both, -1 for none


def prefix_intervals(common: np.ndarray, least: int) -> Intervals:
    """All intervals of suffixes that share at least ``least`` words, in one pass over the repeated part."""
    first, last, length, parent, around = [], [], [], [], []
    places = np.flatnonzero(common >= least)
    own, previous = np.full(len(common), -1), -1
    found = []
    for place, shared in zip(places.tolist(), common[places].tolist(), strict=True):
        if place != previous + 1:
            for number in around:
                last[number] = previous + 1
            around.clear()
        begin, inner = place, -1
        while around and length[around[-1]] > shared:
            inner = around.pop()
            begin, last[inner] = first[inner], place
        if not around or length[around[-1]] < shared:
            if inner >= 0:
                parent[inner] = len(first)
            parent.append(around[-1] if around else -1)
            around.append(len(first))
            first.append(begin)
            last.append(-1)
            length.append(shared)
        found.append(around[-1])
        previous = place
    for number in around:
        last[number] = previous + 1
    own[places] = found
    return Intervals(*(np.array(v, np.int64) for v in (first, last, length, parent)), own)


def longest_repeats(words: np.ndarray, text: np.ndarray, least: int = WINDOW) -> np.ndarray:
    """For each word, the length of the longest maximal repeat of its text that has a copy starting there.

    Repeats of fewer than ``least`` words don't count. Other repeated passages lie inside maximal ones.
    """
    longest = np.zeros(len(words), np.int64)
    order, common = sorted_suffixes(words, text)
    found = prefix_intervals(common, least)
    if not len(found.first):
        return longest
    inside = (order > 0) & (text[order] == text[order - 1])
    before = np.where(inside, words[order - 1], -1 - order)  # nothing precedes a text, which equals no word
    changes = np.concatenate(([0], (before[1:] != before[:-1]).cumsum()))
    # A last entry stands for no interval; intervals that aren't maximal point to the next larger one that is.
    maximal = np.append(changes[found.last] > changes[found.first], True)
    length = np.append(found.length, 0)
    nearest = np.where(maximal, np.arange(len(maximal)), np.append(found.parent, -1))
    while not maximal[nearest].all():
        nearest = nearest[nearest]
    left, right = np.append(-1, found.own), np.append(found.own, -1)
    longest[order] = length[nearest[np.where(length[left] > length[right], left, right)]]
    return longest


def _inverse(order: np.ndarray) -> np.ndarray:
    out = np.empty_like(order)
    out[order] = np.arange(len(order))
    return out


def _places(sorted_ranks: np.ndarray) -> np.ndarray:
    """The place (from 1) of the first suffix with each sorted suffix's rank."""
    first = np.ones(len(sorted_ranks), bool)
    first[1:] = sorted_ranks[1:] != sorted_ranks[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(sorted_ranks)), 0)) + 1


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return edges[:-1].cumsum() > 0


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat_words",
           "longest_repeat_chars"]


def _measured(texts: list[bytes]) -> np.ndarray:
    out = np.zeros((len(texts), len(COLUMNS)), np.int64)
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    words = np.fromiter((numbers[w] for ws in split for w in ws), np.int64, int(sizes.sum()))
    # Continuation bytes of UTF-8 don't begin a character.
    chars = np.fromiter((len(w) if w.isascii() else len(w.decode()) for w in numbers), np.int64, len(numbers))[words]
    text = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(words, text)
    starts = np.flatnonzero(longest >= WINDOW)
    covered = _covered(starts, longest[starts], len(words))
    through = np.concatenate(([0], chars.cumsum()))
    span = through[starts + longest[starts]] - through[starts]
    for i, t in enumerate(texts):
        lines = [line for line in t.split(b"\n") if line.strip()]
        out[i, 2] = sum(map(t.count, (SYMBOLS[k:k + 1] for k in range(len(SYMBOLS)))))
        out[i, 3] = len(lines) - len(set(lines))
    out[:, 0] = sizes
    for column, values in ((1, chars), (4, covered), (5, chars * covered)):
        out[:, column] = np.bincount(text, values, len(texts))
    np.maximum.at(out[:, 6], text[starts], longest[starts])
    np.maximum.at(out[:, 7], text[starts], span)
    return out


def measure(texts: Sequence[str | None]) -> np.ndarray:
    """``COLUMNS`` of each whole text; short ones are measured together."""
    out, held, size = [np.zeros((0, len(COLUMNS)), np.int64)], [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1]) // 6
        if size >= _WORDS:
            out.append(_measured(held))
            held, size = [], 0
    return np.concatenate([*out, _measured(held)] if held else out)


def with_repetition(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept``; a null or empty text has no words and fails.

    ``kept`` asks for the base rules, for repeated passages to cover a limited
    share of the characters and for the longest of them to be short or a
    small share.
    """
    counts = F.pandas_udf(lambda texts: pd.DataFrame(measure(texts.tolist()), columns=COLUMNS),
                          ", ".join(f"{c} long" for c in COLUMNS))
    found = docs.withColumn("_found", counts("text")).select(*docs.columns, "_found.*")
    failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    too_long = (F.col("longest_repeat_words") > limits.longest_words) & (
        F.col("longest_repeat_chars") > limits.longest * F.col("word_chars"))
    too_much = F.col("repeat_chars") > limits.covered * F.col("word_chars")
    return found.withColumn("base_failed", failed).withColumn("kept", ~(failed | too_long | too_much))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the repetition rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_repetition(docs).drop("text")
