"""SimHash classes, embedding links and removed substrings against brute force; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from marketlens.llm import simhash, substrings, suffixes, vectors
from marketlens.llm.components import connected_components, local_roots
from marketlens.llm.storage import Scratch


def _texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(count)]
    for text in texts[: count // 3]:
        parts = text.split()
        if parts:
            parts[draw.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return texts


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_classes_match_all_pairs(spark, scratch):
    texts = [*_texts(120, 1), None, "", " \n", *["same text here again"] * 40]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r["id"]: r for r in simhash.near_duplicates(docs, Scratch(spark, "t"), shingle=3).collect()}
    prints = np.array([_plain_fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    root = local_roots(len(texts), *np.nonzero(near))
    assert [got[i]["print"] for i in range(len(texts))] == prints.view(np.int64).tolist()
    assert [got[i]["component"] for i in range(len(texts))] == root.tolist()
    kept = simhash.without_near_duplicates(docs, Scratch(spark, "t"), shingle=3, max_bits=3)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(root.tolist())


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 160)] + [(100, 100)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark, "t")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(3)
    for _ in range(200):
        text = bytes(draw.choice(b"ab\x00c"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 90)))
        padded = text + bytes(28)
        order = suffixes.suffix_array(np.frombuffer(padded, np.uint8), 20)
        assert sorted(order) == list(range(len(text)))
        found = [padded[i:i + 20] for i in order]
        assert found == sorted(found)


def test_removed_substrings_match_brute_force(spark):
    passage = "This passage is repeated in several of the documents, word for word, é."
    texts = [*_texts(40, 5), passage, f"{passage} tail", f"head {passage}{passage}", None, "", "short", "ab" * 90, "ab" * 70]
    ids = list(range(len(texts)))
    random.Random(7).shuffle(ids)
    rows = [*zip(ids, texts, strict=True), (ids[0], texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first: dict[bytes, int] = {}
    raw = {i: (t or "").encode() for i, t in rows}
    for i, t in raw.items():
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(i, first.get(t[p:p + 50], i))
    for row in substrings.without_repeats(docs, Scratch(spark, "t")).collect():
        text = raw[row["doc_id"]]
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < row["doc_id"]:
                gone[p:p + 50] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert row["n_spans"] == int((np.diff(gone.astype(int)) == 1).sum()) + int(gone[0])


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(600, 24))
    x[300:] = x[:300] + 0.3 * draw.normal(size=(300, 24))
    x[:60] = x[0] + 0.01 * draw.normal(size=(60, 24))
    x[5] = x[6]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), Scratch(spark, "t"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    unit = vectors.unit(x)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i][0] for i in range(600)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    assert [got[600 + i] for i in range(8)] == [*((0, 600 + i) for i in range(6)), (1, 606), (1, 606)]


@pytest.mark.parametrize("job", ["simhash", "vectors", "substrings"])
def test_empty_tables(spark, job):
    docs = spark.createDataFrame([], "doc_id long, text string")
    if job == "simhash":
        assert simhash.near_duplicates(docs, Scratch(spark, "t")).count() == 0
    elif job == "substrings":
        assert substrings.without_repeats(docs, Scratch(spark, "t")).count() == 0
    else:
        empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
        assert vectors.near_vectors(empty, Scratch(spark, "t")).count() == 0


def test_digest_of_an_untouched_text(spark):
    docs = spark.createDataFrame([(1, "kept as it is")], "doc_id long, text string")
    kept = bytes(substrings.without_repeats(docs, Scratch(spark, "t")).first()["kept"])
    assert hashlib.sha256(kept).digest() == hashlib.sha256(b"kept as it is").digest()


@pytest.mark.parametrize("longest", [4, 1 << 12])
def test_long_runs_lose_no_link(monkeypatch, longest):
    monkeypatch.setattr(simhash, "_RUN", longest)
    draw = np.random.default_rng(longest)
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 20, 300), draw.integers(0, 1 << 9, 60)]).astype(np.int64) | (5 << 40))
    key = np.sort(draw.integers(0, 3, len(prints)))
    ids = draw.permutation(len(prints))
    near = (np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 3) & (key[:, None] == key[None, :])
    wanted = local_roots(len(ids), *(ids[side] for side in np.nonzero(near)))
    got = local_roots(len(ids), *simhash._links_in(key, prints, ids, 3))
    assert got.tolist() == wanted.tolist() and len(set(wanted)) > 20
