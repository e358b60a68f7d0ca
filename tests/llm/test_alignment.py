"""Token alignment against a plain version, and encoding of very long texts; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import alignment
from marketlens.llm.storage import Scratch
from marketlens.llm.tokens import ByteTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def byte_level() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _ends(ids: list[int], size: list[int]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + size[i]))
        at += size[i]
    return out


def _plain(texts: list[str | None], byte_level: Tokenizer) -> list[tuple]:
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    sizes = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in range(pieces.get_piece_size())]
    # Byte-level BPE writes each byte as one character.
    a_sizes = [len(byte_level.id_to_token(i)) for i in range(byte_level.get_vocab_size())]
    found, held = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        a = _ends(byte_level.encode(f" {text}", add_special_tokens=False).ids, a_sizes)
        b = _ends(pieces.encode(text), sizes)
        links = [(i, j) for i, s, e in a for j, start, end in b if s < end and start < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        held.update(set(links))
    highest: dict[int, int] = {}
    for (i, _), n in held.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(0, 0, 0, 0, "", 0, 0) if f is None else
            (*f[:3], len(f[3]), f[4], sum(held[x] == highest[x[0]] for x in f[3]), sum(held[x] for x in f[3])) for f in found]


def _texts(count: int) -> list[str | None]:
    draw = random.Random(4)
    words = ["Straße", "naïve", "don't", "12345", "ﬁne", "données", "日本語", "привет", "...", "a", "x_y", "</s>", "😀", "<|endoftext|>",
             "under standing", "tokenization", "\t", "\n", " ", "  ", "é", "Ⅷ5"]
    return ["".join(draw.choice(words) + draw.choice(["", " ", " "]) for _ in range(draw.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("chunk", [1 << 16, 9])
def test_alignment_matches_plain_version(spark, monkeypatch, byte_level, chunk):
    monkeypatch.setattr(alignment, "_CHUNK", chunk)
    monkeypatch.setattr(alignment, "_FAN", 3)
    monkeypatch.setattr(alignment, "_BLOCK", 1 << 22 if chunk > 9 else 300)
    texts = [*_texts(60), None, "", " ", "a▁b c d e f g h i j k", "same same", "same same", "x" * 50, " " * 50, "\n \n" * 9 + "end"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    got = {r["doc_id"]: r for r in alignment.aligned_tokens(docs, Scratch(spark, "t"), ranks_path=RANKS, model_path=MODEL).collect()}
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert [tuple(got[i][c] for c in columns) for i in range(len(texts))] == _plain(texts, byte_level)


def test_repeated_rows_missing_ids_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_CHUNK", 5)
    docs = spark.createDataFrame([(None, "one two three four"), (3, "one two three four"), (3, "one two three four"), (None, "one")],
                                 "doc_id long, text string")
    got = [tuple(r) for r in alignment.aligned_tokens(docs, Scratch(spark, "t"), ranks_path=RANKS, model_path=MODEL).collect()]
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, 1), (0, 4), (3, 4), (3, 4)]
    assert alignment.aligned_tokens(docs.where("false"), Scratch(spark, "t"), ranks_path=RANKS, model_path=MODEL).collect() == []


def test_joining_fragments_is_associative():
    with open(RANKS, "rb") as ranks, open(MODEL, "rb") as model:
        both = alignment.Tokenizers(ranks.read(), model.read())
    text = " " + "".join(filter(None, _texts(20)))
    parts = [alignment.fragment(both.tokens(*r)) for r in alignment.ranges(text, 7)]
    assert any(len(p.start.a) and p.groups for p in parts) and any(len(p.end.a) or len(p.end.b) for p in parts)
    draw, whole = random.Random(1), alignment.whole(reduce(alignment.joined, parts))
    for _ in range(5):
        left = list(parts)
        while len(left) > 1:
            at = draw.randrange(len(left) - 1)
            left[at:at + 2] = [alignment.joined(*left[at:at + 2])]
        again = alignment.whole(left[0])
        assert again[:2] == whole[:2] and again.links.tolist() == whole.links.tolist()


@pytest.mark.parametrize("special", [None, "<|endoftext|>"])
def test_long_white_space_keeps_its_ids(byte_level, monkeypatch, special):
    with open(RANKS, "rb") as ranks:
        tokenizer = ByteTokenizer(ranks.read(), special)
    byte_level.encode_special_tokens = special is None
    for blank in (" ", "\n", " \n", "　"):
        for after in ("", "end", "\u0085x", "<|endoftext|>", "1"):
            text = f"start{blank * 70_000}{after} more{blank * 70_000}"
            assert tokenizer.encode(text).tolist() == byte_level.encode(text, add_special_tokens=False).ids
    byte_level.encode_special_tokens = True
    assert len(tokenizer.encode(" " * 2_000_000)) and len(tokenizer.encode("\n" * 2_000_000 + "x"))
