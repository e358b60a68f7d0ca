"""Passages that sources share against a plain search; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from marketlens.llm import overlap
from marketlens.llm.storage import Scratch


def _plain(rows: list[tuple[str | None, str | None]]) -> dict[tuple[str, str], tuple[int, ...]]:
    texts = [(s, t.encode()) for s, t in rows if s is not None and t is not None]
    strings: dict[str, set[bytes]] = defaultdict(set)
    for source, text in texts:
        strings[source] |= {text[p:p + 50] for p in range(len(text) - 49)}
    found = {}
    for a, b in combinations(sorted(strings, key=str.encode), 2):
        common = strings[a] & strings[b]
        if common:
            covered = [len({(i, q) for i, (s, t) in enumerate(texts) if s == side
                            for p in range(len(t) - 49) if t[p:p + 50] in common for q in range(p, p + 50)})
                       for side in (a, b)]
            found[a, b] = (len(common), *covered)
    return found


@pytest.mark.parametrize("sources", [3, 90])
def test_overlap_matches_a_plain_search(spark, monkeypatch, sources):
    monkeypatch.setattr(overlap, "_NUMBERED", 40)
    draw = random.Random(sources)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    passages = [" ".join(draw.choices(words, k=draw.randint(9, 40))) for _ in range(12)]
    rows = [(f"s{draw.randrange(sources)}", " ".join(draw.choices([*passages, *words], k=draw.randint(0, 8))))
            for _ in range(150)]
    rows += [("s0", passages[0])] * 5 + [("é", "ab" * 90), ("s1", "ab" * 70), ("s1", "x" * 49), ("s2", "x" * 49)]
    rows += [(None, passages[1]), ("s1", None), ("s2", "")]
    docs = spark.createDataFrame(rows, "source string, text string")
    got = overlap.source_overlap(docs, Scratch(spark, "t")).collect()
    want = _plain(rows)
    assert len(got) == len(want) > 2
    size = defaultdict(int)
    for source, text in rows:
        size[source] += len((text or "").encode())
    for r in got:
        a, b = r["source_a"], r["source_b"]
        assert (r["shared_passages"], r["shared_bytes_a"], r["shared_bytes_b"]) == want[a, b]
        assert (r["share_a"], r["share_b"]) == (r["shared_bytes_a"] / size[a], r["shared_bytes_b"] / size[b])


def test_no_documents_share_nothing(spark):
    docs = spark.createDataFrame([], "source string, text string")
    assert overlap.source_overlap(docs, Scratch(spark, "t")).count() == 0
