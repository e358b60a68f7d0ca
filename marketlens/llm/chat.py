"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, and only that reply trainable. Turns after the last reply form a
final example without a trainable part, so no text is lost. Control strings
inside texts are escaped reversibly: a text can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>\n"
TARGET = "assistant"
# Turn marks of this template and of a common other one, with any backslashes after their first character.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]))")
_TURN = re.compile(rf"{OPEN}([^\n]*)\n(.*?){CLOSE}", re.DOTALL)
_FLUSH = 1 << 24  # characters in an output batch


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def expand(turns: Iterator[tuple[str | None, str | None]]) -> Iterator[tuple[str, int, int]]:
    """``(text, start, end)`` of each example; the reply from start to end is trainable."""
    so_far, open_ = "", False
    for role, text in turns:
        head, body = f"{OPEN}{quote(role or '')}\n", escape(text or "")
        start = len(so_far) + len(head)
        so_far = f"{so_far}{head}{body}{CLOSE}"
        open_ = role != TARGET
        if not open_:
            yield so_far, start, start + len(body)
    if open_:
        yield so_far, 0, 0


def read_turns(example: str) -> list[tuple[str, str]]:
    """The roles and texts that an example was made from."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(example)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``size`` is the place of a long text."""
    held, amount = [], 0
    for row in rows:
        held.append(row)
        amount += 100 if size is None else 100 + len(row[size])
        if amount >= _FLUSH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, amount = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)``, a conversation's examples following each other.

    Turns are ordered by ``turn``, then role and text; repeated rows are
    turns of their own, null roles and texts are empty. Conversations are
    read as a stream of sorted rows, so a task holds one example at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = ((conv, number, *example) for conv, turns in groupby(_rows(batches), key=lambda r: r[0])
                    for number, example in enumerate(expand((role, text) for _, role, text in turns)))
        return _batches(examples, schema, size=2)

    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return turns.select("conv_id", "role", "text").mapInArrow(
        formatted, "conv_id long, example long, text string, loss_start long, loss_end long")


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and trainable replies, read from formatted examples.

    The last example holds all turns; each example adds its reply. Examples
    must follow each other as :func:`format_examples` returns them.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, examples in groupby(_rows(batches), key=lambda r: r[0]):
            loss, chars, total, text = hashlib.sha256(), 0, 0, ""
            for _, _, text, start, end in examples:
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                chars, total = chars + len(reply), total + len(text)
            turns = read_turns(text)
            whole = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
            yield conv, len(turns), whole.hexdigest(), chars, loss.hexdigest(), total

    kinds = {pa.int64(): "long", pa.string(): "string"}
    return examples.mapInArrow(lambda batches: _batches(digests(batches), schema),
                               ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report on each what its examples hold."""
    return read_back(format_examples(conversations.withColumn("conv_id", F.col("conv_id").cast("long"))))
