"""Quality trees, language identification and repetition rules; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import language, quality, repetition


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5)).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    one_label = quality.fit_trees(x, np.ones(len(x)))
    assert (one_label.scores(x) > 0.9).all()
    assert quality.fit_trees(x[:0], y[:0]).scores(x[:1])[0] == 0.5


def test_quality_on_held_out_documents(spark, small_dir):
    base = os.path.join(os.path.dirname(small_dir), "sf0.01")
    scored = quality.document_quality(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x" * 50_000, "c")], "doc_id long, text string, score string")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = quality.train(docs, labels)
    assert quality.with_quality(odd.drop("score"), model).where("score between 0 and 1").count() == 3
    assert quality.without_poor(odd, labels.limit(0)).columns == odd.columns


def test_language_on_held_out_documents(spark, small_dir):
    base = os.path.join(os.path.dirname(small_dir), "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, base).join(truth, "doc_id").where("held_out").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.97 and rows["score"].between(0, 1).all()
    inputs = [language.features(text) for text in ["der die das und"] * 10 + ["the and of to"] * 10]
    model = language.fit_language(inputs, ["de"] * 10 + ["en"] * 10)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the and the")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.with_language(odd, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_language_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        got = language.with_language(rows, language.train(rows)).select("lang_pred", "score").collect()
        assert [tuple(r) for r in got] == [("und", 0.0)] * rows.count()


def _plain_counts(text: str | None) -> tuple[list[int], int]:
    words = (text or "").split()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    lines = [line for line in (text or "").split("\n") if line.strip()]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)], longest


def test_repetition_matches_brute_force(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abé|", k=draw.randint(0, 50))).replace("b a", "b\na") for _ in range(80)]
    texts += [None, "", " \n ", "a " * 200, "one line\none line\n\n"]
    for found, text in zip(repetition.measure(texts), texts, strict=True):
        counts, longest = _plain_counts(text)
        assert found[:5].tolist() == counts
        assert found[6] == (longest if longest >= repetition.WINDOW else 0)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = repetition.with_repetition(docs)
    assert rows.where("kept and base_failed").count() == 0 and rows.count() == len(texts)
    assert rows.where(F.col("text").isNull() & F.col("base_failed")).count() == 1
    assert repetition.with_repetition(docs.limit(0)).count() == 0


def test_prefix_intervals_match_a_plain_search():
    draw = np.random.default_rng(2)
    for _ in range(200):
        common = draw.integers(0, 6, draw.integers(0, 25))
        wanted = {(i, j + 1, int(common[i:j + 1].min())) for i in range(len(common)) for j in range(i, len(common))
                  if common[i:j + 1].min() >= 2 and (i == 0 or common[i - 1] < common[i:j + 1].min())
                  and (j + 1 == len(common) or common[j + 1] < common[i:j + 1].min())}
        found = repetition.prefix_intervals(common, 2)
        got = list(zip(found.first.tolist(), found.last.tolist(), found.length.tolist(), strict=True))
        assert len(got) == len(wanted) and set(got) == wanted
        for (first, last, length), parent in zip(got, found.parent.tolist(), strict=True):
            around = [w for w in wanted if w[0] <= first and w[1] >= last and w[2] < length]
            assert (got[parent] if parent >= 0 else None) == max(around, key=lambda w: w[2], default=None)


def test_one_long_repeat_decides_where_the_counts_do_not(spark):
    unlike = [f"w{i}" for i in range(1000)]
    passage = unlike[:140]
    texts = [" ".join(unlike), " ".join([*unlike[:860], *passage]), " ".join([*unlike[:960], *unlike[:40]])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = repetition.with_repetition(docs).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in rows] == [False] * 3
    assert [r["longest_repeat_words"] for r in rows] == [0, 140, 40]
    assert [r["kept"] for r in rows] == [True, False, True]


def test_language_training_does_not_depend_on_how_frames_are_collected(spark):
    rows = [(i, "de" if i % 2 else "en", "der Hund und die Katze" if i % 2 else "the dog and the cat") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = []
    for arrow in ("true", "false"):
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
        found.append(language.train(docs))
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    assert found[0].languages == found[1].languages == ["de", "en"] and (found[0].table == found[1].table).all()
