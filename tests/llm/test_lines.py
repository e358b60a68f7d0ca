"""Dropping of frequent lines against a plain version; all texts are made up."""

from __future__ import annotations

import random
import string
from collections import Counter

from marketlens.llm.lines import without_common_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def _plain(texts: list[str | None], min_documents: int, min_chars: int) -> list[tuple[int, int, str]]:
    split = [(t or "").split("\n") for t in texts]
    held = Counter(key for lines in split for key in {_key(line) for line in lines})
    out = []
    for lines in split:
        kept = [line for line in lines if len(_key(line)) < min_chars or held[_key(line)] < min_documents]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_frequent_lines_go_everywhere(spark):
    draw = random.Random(5)
    lines = ["Home | About", " home | about\t", "HOME | ABOUT\r", "Äpfel", "äpfel", "ÄPFEL", "ÄpFEL", "", " ", " ", "x",
             *(f"line {i}" for i in range(30))]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(60)]
    texts += [None, "", "\n", "x\n" * 3000 + "end", *["same\ntext"] * 12, "only home | about"[5:]]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    for min_documents, min_chars in ((10, 1), (3, 6)):
        got = {r["doc_id"]: tuple(r)[1:] for r in without_common_lines(
            docs, min_documents=min_documents, min_chars=min_chars).collect()}
        assert [got[i] for i in range(len(texts))] == _plain(texts, min_documents, min_chars)


def test_rows_without_id_and_repeated_ids_count_as_documents(spark):
    rows = [(None, "menu\na"), (None, "menu\nb"), (7, "Menu\nc"), (7, "d"), (7, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_dropped"], r["text"]) for r in without_common_lines(docs, min_documents=3).collect())
    assert got == [(0, 1, "a"), (0, 1, "b"), (7, 0, "d"), (7, 0, "d"), (7, 1, "c")]


def test_no_documents(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
