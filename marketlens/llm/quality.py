"""Document quality by histogram gradient-boosted trees over text statistics.

Trees are grown on the driver from a bounded sample of labelled documents,
whose statistics executors compute. They are flattened into arrays, one row
per tree in heap order, so a batch of documents walks all trees at once in
numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS = ["words", "word_length", "distinct_words", "top_word", "lines_repeated", "words_per_line", "upper", "digit",
              "space", "beyond_ascii", "exclamation", "pipe", "symbol", "punctuation", "byte_entropy"]
_SYMBOLS = np.frombuffer(b"#$%&*<>=^~{}[]\\/_@+", np.uint8)
_PUNCTUATION = np.frombuffer(b".,;:?'\"()-", np.uint8)


def statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per whole text; all 0 for a null or empty one."""
    out = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        raw = text.encode()
        seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
        words = text.split()
        counts = Counter(words)
        lines = [line for line in text.split("\n") if line.strip()]
        n = max(1, len(words))
        some = seen[seen > 0]
        row[:] = (np.log1p(len(words)), sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n,
                  1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))), seen[65:91].sum(),
                  seen[48:58].sum(), seen[32] + seen[9:14].sum(), seen[128:].sum(), seen[33], seen[124],
                  seen[_SYMBOLS].sum(), seen[_PUNCTUATION].sum(), -(some * np.log2(some)).sum())
    return out


class Trees(NamedTuple):
    """Boosted trees of equal depth: each inner node's statistic and threshold, and the leaves' values."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node, tree, row = np.zeros((len(x), trees), np.intp), np.arange(trees), np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64,
              least: float = 2.0, penalty: float = 1.0) -> Trees:
    """Boost logistic loss; splits are sought on histograms over at most ``bins`` quantiles of a statistic.

    ``least`` is the smallest curvature (about 4 times as many rows) in a leaf. Without
    rows, or with one label only, the score is the labels' smoothed share.
    """
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.intp), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(np.unique(y)) < 2:
        return Trees(base, feature, threshold, leaf)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1], method="lower")).astype(np.float32) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)])
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.intp)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-9)
            for f, cuts in enumerate(edges):
                at = (node - first) * bins + binned[f]
                g = np.bincount(at, slope, width * bins).reshape(width, bins)
                h = np.bincount(at, curve, width * bins).reshape(width, bins)
                gl, hl = g.cumsum(axis=1), h.cumsum(axis=1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                gain = gl**2 / (hl + penalty) + gr**2 / (hr + penalty) - (gl + gr)**2 / (hl + hr + penalty)
                gain[(hl < least) | (hr < least)] = 0
                gain[:, len(cuts):] = 0
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain.max(axis=1) > best)
                best[better] = gain[better, cut[better]]
                feature[t, first + better], threshold[t, first + better] = f, cuts[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[t] = rate * g / (h + penalty)
        margin += leaf[t, node - inner]
    return Trees(base, feature, threshold, leaf)


def fold(doc_id: Column) -> Column:
    """Five parts of the documents by a checksum of their id; part 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def train(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, seed: int = 42) -> Trees:
    """Fit on at most ``sample`` labelled documents outside part 0, drawn by a seeded hash.

    Only their statistics reach the driver. Null labels, ids and labels without a document are left out.
    """
    usable = labels.where((fold(F.col("doc_id")) != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    drawn = usable.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "quality").limit(sample)
    measure = F.pandas_udf(lambda texts: pd.Series(list(statistics(texts))), "array<float>")
    rows = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", measure("text").alias("x")).toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_trees(x, rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability that the text is good) and ``predicted`` (1 from ``threshold`` on)."""
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(statistics(texts))), "double")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside the held-out part."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject; all columns stay."""
    scored = with_quality(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"),
                          train(docs, labels))
    return scored.where("predicted = 1").select("row.*")
