"""Pack token sequences by a vector bin packing heuristic.

A training sequence has limits on several things at once: tokens, segments
(pieces of different examples) and loss-bearing tokens. Of the examples that
fit, the one whose needs point most in the direction of what is left goes in
(largest dot product). When none fits, an example is cut to fill the sequence
exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.tokens import ByteTokenizer

END_OF_TEXT = "<|endoftext|>"
_POOL = 512  # examples among which the next one is chosen
_OUT = 20_000  # pieces in an output batch


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    example: int | None
    start: int
    ids: np.ndarray
    example_tokens: int
    sequence: int
    offset: int


def pack(examples: Iterator[tuple[int | None, np.ndarray, np.ndarray | None]], limits: Limits) -> Iterator[Piece]:
    """Pieces of ``(example, ids, loss mask)`` items, numbered by sequence; no mask means that all tokens count.

    Every id lands in exactly one piece and pieces of a sequence follow each
    other without a gap. An item without ids gives no piece.
    """
    limit = np.array(limits, float)
    needs = np.zeros((_POOL, 3))  # tokens, segments and loss-bearing tokens left of each item; no tokens: free
    items: list[list] = [[] for _ in range(_POOL)]
    sequence, more = 0, True
    while True:
        for slot in np.flatnonzero(needs[:, 0] == 0) if more else ():
            if (item := next((x for x in examples if len(x[1])), None)) is None:
                more = False
                break
            example, ids, mask = item
            loss = None if mask is None else np.concatenate(([0], np.cumsum(mask)))
            items[slot] = [example, ids, loss, 0]
            needs[slot] = len(ids), 1, len(ids) if loss is None else loss[-1]
        if not needs[:, 0].any():
            return
        room, offset = limit.copy(), 0
        while room[0] > 0 and room[1] > 0:
            there = needs[:, 0] > 0
            fits = there & (needs <= room).all(axis=1)
            if room[1] == 1 and (needs[:, 0] >= room[0]).any():
                fits[:] = False  # the last segment fills the sequence
            if fits.any():
                slot = int(np.argmax(np.where(fits, needs @ (room / limit**2), -1)))
                length = int(needs[slot, 0])
            elif there.any():
                slot = int(np.argmax(needs[:, 0]))
                length = _cut(items[slot], int(min(room[0], needs[slot, 0])), int(room[2]))
            else:
                break
            if not length:
                break
            example, ids, loss, start = items[slot]
            counted = length if loss is None else int(loss[start + length] - loss[start])
            yield Piece(example, start, ids[start:start + length], len(ids), sequence, offset)
            items[slot][3] += length
            needs[slot] -= length, 0, counted
            room -= length, 1, counted
            offset += length
        sequence += 1


def _cut(item: list, length: int, loss_room: int) -> int:
    """The longest piece of an item, up to ``length``, whose loss-bearing tokens fit."""
    _, _, loss, start = item
    if loss is None:
        return min(length, loss_room)
    return min(length, int(np.searchsorted(loss, loss[start] + loss_room, side="right")) - 1 - start)


def _packed(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator], limits: Limits, with_ids: bool) -> DataFrame:
    """Pack each input partition by itself: no shuffle, and a lost task packs the same rows the same way again."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64()] * len(names)
    if with_ids:
        names, types = [*names, "ids"], [*types, pa.list_(pa.int32())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for p in pack((x for b in batches for x in read(b)), limits):
            row = (p.example, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.example_tokens,
                   first + p.sequence, p.offset)
            out.append((*row, p.ids.astype(np.int32)) if with_ids else row)
            if len(out) >= _OUT:
                yield batch()
                out.clear()
        yield batch()

    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names)
    return rows.mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, *, ranks_path: str, end_id: int = 1, limits: Limits = Limits(),
                   with_ids: bool = True) -> DataFrame:
    """Tokenize ``text`` whole, end each document with ``end_id`` and pack all tokens.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32, doc_tokens, sequence_id, offset and, if asked, the ids. A null
    or empty text is just its end id. Repeated rows are packed each.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    known: list[ByteTokenizer] = []

    def read(batch: pa.RecordBatch) -> Iterator:
        if not known:
            known.append(ByteTokenizer(ranks.value, END_OF_TEXT))
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            ids = known[0].encode(text.as_py() or "")
            yield doc.as_py(), np.append(ids, np.uint32(end_id)), None

    return _packed(docs.select("doc_id", "text"), read, limits, with_ids)


def pack_examples(examples: DataFrame, *, limits: Limits = Limits(), with_ids: bool = True) -> DataFrame:
    """Pack ``(doc_id, ids array<int>, trainable array<boolean>)`` rows of instruction data.

    A null ``trainable`` means that all tokens bear loss; null or empty ids give no piece.
    """
    def read(batch: pa.RecordBatch) -> Iterator:
        for doc, ids, mask in zip(*batch.columns, strict=True):
            mask = mask.as_py()
            yield doc.as_py(), np.array(ids.as_py() or [], np.uint32), None if mask is None else np.array(mask, bool)

    return _packed(examples.select("doc_id", "ids", "trainable"), read, limits, with_ids)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, ranks_path=default_ranks(), with_ids=False)
