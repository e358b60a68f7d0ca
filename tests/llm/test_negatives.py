"""Hard negatives against brute force; all vectors are made up."""

from __future__ import annotations

import math
import random

import pytest

from marketlens.llm import negatives
from marketlens.llm.storage import Scratch

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _plain(rows: list[tuple], wanted: set[int], scale: int = 256) -> set[tuple]:
    usable = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v, _ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, own in (r for r in usable if r[0] in wanted):
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, other, v in usable
                        if i != anchor and len(v) == len(own))
        for below, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -below <= 100 * -s[0] <= 100 * -below][:5]
            out |= {(anchor, positive, rank, i, -below, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return out


def _rows(count: int, size: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    # Quarters are exact in single precision, and make many scores tie.
    rows = [(i, draw.randrange(3), [round(4 * (c + draw.gauss(0, 0.3))) / 4 for c in draw.choice(centres)], "x")
            for i in range(count)]
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 26, 400])
def test_negatives_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(negatives, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(negatives, "_ROWS", 37)
    rows = _rows(400, 6, 1)
    rows += [(1000 + i, 1, [1.0] * 6, "x") for i in range(60)] + [(1100 + i, 2, [1.0] * 6, "x") for i in range(60)]
    rows += [(2000, None, [1.0] * 6, "x"), (2001, 1, None, "x"), (2002, 1, [1.0, None] * 3, "x"), (None, 1, [2.0] * 6, "x"),
             (2003, 2, [float("nan")] * 6, "x"), (2004, 2, [float("inf")] * 6, "x"), (2005, 1, [], "x"),
             (2010, 1, [1.0, 2.0], "x"), (2011, 1, [1.0, 1.0], "x"), (2012, 2, [1.0, 0.75], "x"), (2013, 0, [0.0] * 6, "x"),
             (2014, 3, [5.0] * 6, "x")]
    wanted = {i for i, *_ in rows if i is not None and (i % 10 == 0 or i > 1990)}
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = spark.createDataFrame([(i,) for i in [*wanted, 0, 99999]], "vec_id long")
    got = negatives.hard_negatives(vectors, anchors, Scratch(spark, "t")).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _plain(rows, wanted)


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [float(3000 + i % 5), 2000.0], "x") for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(vectors, vectors.where("vec_id = 3"), Scratch(spark, "t")).collect()
    assert set(map(tuple, got)) == _plain(rows, {3})


def test_repeated_rows_count_once_and_empty_input_gives_nothing(spark):
    rows = _rows(50, 4, 2)
    twice = spark.createDataFrame(rows + rows, SCHEMA)
    got = negatives.hard_negatives(twice, twice, Scratch(spark, "t")).collect()
    assert set(map(tuple, got)) == _plain(rows, set(range(50))) and len(got) == len(set(got))
    nothing = negatives.hard_negatives(twice.where("false"), twice, Scratch(spark, "t"))
    assert nothing.collect() == [] and nothing.columns == ["anchor_id", "positive_id", "rank", "negative_id",
                                                           "positive_score", "negative_score"]
