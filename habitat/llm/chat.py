"""Format conversations as training examples, one for each assistant turn.

An example holds all turns before an assistant turn as context, then the turn
itself, whose text alone is trainable. What follows the last assistant turn
makes one more example without a trainable part, so no turn is lost.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. A text that holds ``<|`` gets a backslash between the two
characters (one more if there are some), so it can never be taken for a mark,
and reading removes exactly that backslash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_BATCH_CHARS = 4 << 20
_EXAMPLE = "example bigint, text string, loss_start bigint, loss_end bigint, last boolean"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def read_turns(example: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in an example's text."""
    turns = []
    for part in example.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        turns.append((_unescape_role(role), unescape(text)))
    return turns


def _examples(turns: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, int | None, int | None, bool]]:
    """(number, text, start and end of the trainable part, whether it is the last) of a conversation's examples."""
    written, number, waiting = "", 0, None
    for role, text in turns:
        if waiting:
            yield (*waiting, False)
            waiting = None
        written += f"{START}{_escape_role(role)}\n"
        start = len(written)
        written += escape(text)
        end = len(written)
        written += END
        if role == TRAINED_ROLE:
            waiting = (number, written, start, end)
            number += 1
    yield (*waiting, True) if waiting else (number, written, None, None, True)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation with its turns, from rows in which they follow each other."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text"))))
    row = next(rows, None)

    def turns(conversation: object) -> Iterator[tuple[str, str]]:
        nonlocal row
        while row is not None and row[0] == conversation:
            yield row[1] or "", row[2] or ""
            row = next(rows, None)

    while row is not None:
        yield row[0], turns(row[0])


def format_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Training examples: the conversation, the example's number, its text and its trainable part.

    ``loss_start`` and ``loss_end`` are code points of ``text``, null in a last
    example that trains nothing. Examples of a conversation follow each other in
    one partition. Null roles and texts are empty; turns that repeat a number
    are ordered by role and text; rows with a null id form one conversation.
    """
    rows = conversations.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    )
    kind = rows.schema["conv"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for conversation, turns in _conversations(batches):
            for example in _examples(turns):
                ready.append((conversation, *example))
                size += len(example[1])
                if size > _BATCH_CHARS:
                    yield _batch(ready)
                    ready, size = [], 0
        if ready:
            yield _batch(ready)

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.mapInArrow(write, f"conv {kind}, {_EXAMPLE}").withColumnRenamed("conv", id_col)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv", "example", "text", "loss_start", "loss_end", "last"]
    kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def conversation_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    The turns come from the last example, the trained text from the trainable
    part of each. ``examples`` is the output of :func:`format_conversations`.
    """
    kind = examples.schema[id_col].dataType.simpleString()
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, chars, written = sha256(), 0, 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                written += len(row["text"])
                if row["loss_start"] is not None:
                    reply = unescape(row["text"][row["loss_start"] : row["loss_end"]])
                    trained.update(reply.encode())
                    chars += len(reply)
                if row["last"]:
                    turns = read_turns(row["text"])
                    said = sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
                    done.append((row[id_col], len(turns), said, chars, trained.hexdigest(), written))
                    trained, chars, written = sha256(), 0, 0
            if done:
                kinds = [batch.schema.field(id_col).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    schema = f"conv {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return examples.mapInArrow(read, schema).withColumnRenamed("conv", id_col)
