"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its character n-grams, which share a
fixed number of hashed slots. A linear layer with a softmax on top gives
language probabilities. Both are trained by stochastic gradient descent. After
training, embeddings and layer fold into one score per slot and language, so
a whole text is scored by summing table rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.quality import fold

SLOTS = 1 << 15
ORDERS = (2, 3, 4)  # bytes in an n-gram of lower-case text
UNKNOWN = "und"
_MIX = 2_654_435_761  # spreads neighbouring codes over the slots
_BLOCK = 1 << 20  # bytes scored at once


def _grams(raw: np.ndarray) -> list[np.ndarray]:
    """The slot of each n-gram of a byte array, one array per order."""
    code, out = raw.astype(np.uint32), []
    for order in range(2, max(ORDERS) + 1):
        code = (code[:-1] << np.uint32(8)) | raw[order - 1:]
        if order in ORDERS:
            spread = code * np.uint32(_MIX) + np.uint32(order * _MIX % 2**32)
            out.append((spread >> np.uint32(17)).astype(np.int32))
    return out


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray  # (slots, languages)
    bias: np.ndarray
    sharpness: float  # makes probabilities match how often they are right
    accepted_from: float  # probability under which a prediction is rejected

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        columns = np.ascontiguousarray(self.table.T)
        for row, text in zip(out, texts, strict=True):
            raw, seen = _bytes(text), 0
            for at in range(0, len(raw), _BLOCK):
                for slots in _grams(raw[at:at + _BLOCK + max(ORDERS) - 1]):
                    counts = np.bincount(slots, minlength=SLOTS) if len(slots) > SLOTS else None
                    row += columns @ counts if counts is not None else [c.take(slots).sum() for c in columns]
                    seen += len(slots)
            row /= max(1, seen)
        return _softmax((out + self.bias) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a text's n-grams fall into, and the share of n-grams in each; of bounded size for any text."""
    raw, counts = _bytes(text), np.zeros(SLOTS, np.int64)
    for at in range(0, len(raw), _BLOCK):
        for slots in _grams(raw[at:at + _BLOCK + max(ORDERS) - 1]):
            counts += np.bincount(slots, minlength=SLOTS)
    used = np.flatnonzero(counts).astype(np.int32)
    return used, (counts[used] / max(1, counts.sum())).astype(np.float32)


def fit_language(inputs: Sequence[tuple[np.ndarray, np.ndarray]], languages: Sequence[str], *, width: int = 16, epochs: int = 8, rate: float = 20.0,
                 wrongly_rejected: float = 0.01, seed: int = 42) -> LanguageModel:
    """Train on the features of whole texts; every tenth one only calibrates.

    ``sharpness`` is the temperature with the best likelihood there, and
    ``accepted_from`` the probability that right predictions stay under in a
    share of ``wrongly_rejected``.
    """
    names, y = np.unique(np.asarray(languages, object).astype(str), return_inverse=True)
    draw = np.random.default_rng(seed)
    slots = draw.normal(0, 0.1, (SLOTS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    learned = [i for i in range(len(y)) if i % 10 or len(y) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(learned):
            used, part = inputs[i]
            mean = part @ slots[used]
            error = -_softmax((mean @ layer + bias)[None])[0]
            error[y[i]] += 1
            back = layer @ error
            layer += 0.05 * step * np.outer(mean, error)
            bias += 0.001 * step * error
            slots[used] += step * part[:, None] * back
    model = LanguageModel(names.tolist(), slots @ layer, bias, 1.0, 0.0)
    held = [i for i in range(len(y)) if i not in set(learned)] or learned
    scores = np.stack([inputs[i][1] @ model.table[inputs[i][0]] + bias for i in held])
    truth = y[held]
    loss = {s: -np.log(_softmax(scores * s)[np.arange(len(held)), truth] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 6)}
    sharpness = min(loss, key=loss.get)
    sure = _softmax(scores * sharpness)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    return model._replace(sharpness=sharpness,
                          accepted_from=float(np.quantile(right, wrongly_rejected)) if len(right) else 0.0)


def train(docs: DataFrame, *, sample: int = 4_000, seed: int = 42) -> LanguageModel:
    """Fit on at most ``sample`` documents with a language outside the held-out part, drawn by a seeded hash.

    Texts without a letter are left out. If no document remains, the model knows no language.
    Only features come to the driver.
    """
    @F.pandas_udf("slots array<int>, shares array<float>")
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t) for t in texts], columns=["slots", "shares"])

    usable = docs.where((fold(F.col("doc_id")) != 0) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = usable.select("doc_id", F.xxhash64(F.lit(seed), "doc_id").alias("draw")).orderBy("draw").limit(sample)
    rows = usable.join(F.broadcast(drawn), "doc_id").withColumn("found", described("text")).select(
        "doc_id", "draw", "lang", "found.*").toArrow().to_pandas()
    if rows.empty:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    rows = rows.sort_values(["draw", "doc_id", "lang"])
    return fit_language(list(zip(rows["slots"], rows["shares"], strict=True)), rows["lang"].tolist(), seed=seed)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and whether it is ``accepted``.

    A text that is null or has no letter is ``und`` with score 0 and isn't accepted; so is every text if the
    model knows no language.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model = known.value
        if not model.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        p = model.probabilities(texts.tolist())
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        best, score = np.array(model.languages, object)[p.argmax(axis=1)], np.where(lettered, p.max(axis=1), 0.0)
        return pd.DataFrame({"lang_pred": np.where(lettered, best, UNKNOWN), "score": score,
                             "accepted": lettered & (score >= model.accepted_from)})

    return docs.withColumn("_found", predicted("text")).select(*docs.columns, "_found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out part."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text")
    return with_language(texts, train(docs.select("doc_id", "lang", "text"))).drop("text")
