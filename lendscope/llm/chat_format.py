"""Conversations as training text with a loss mask, and reading such text back."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.chat_template import compile_template, unescape
from lendscope.llm.tables import BATCH_BYTES, slices

#: Marks turns by role; a model learns what assistants say.
TURNS = (
    "{% for message in messages %}<turn {{ message.role | escape }}>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>{% endfor %}"
)
#: Characters after which a conversation goes on in another row.
PART_CHARS = 1 << 20
_FORMATTED = [
    ("conv_id", "long", pa.int64()),
    ("part", "int", pa.int32()),
    ("formatted", "string", pa.string()),
    ("loss_starts", "array<int>", pa.list_(pa.int32())),
    ("loss_ends", "array<int>", pa.list_(pa.int32())),
]
_DESCRIBED = [
    ("conv_id", "long", pa.int64()),
    ("n_turns", "long", pa.int64()),
    ("turns_sha256", "string", pa.string()),
    ("loss_chars", "long", pa.int64()),
    ("loss_sha256", "string", pa.string()),
    ("formatted_chars", "long", pa.int64()),
]
_TURN = re.compile(r"<turn ([^>]*)>([^<]*)</turn>")


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Render each conversation's rows (conv_id, turn, role, text), in the order of their turns.

    Returns conv_id, part, formatted and the characters that count for the loss, from loss_starts to
    loss_ends. Null roles and texts are empty; null turns come first, and equal ones are ordered by
    role and text. Rows with a null conv_id are one conversation. Conversations of over a million
    characters continue in further parts, cut between pieces of the template; the parts of one are
    neighbours in one partition, in order.
    """
    compile_template(template)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template)
        for conversation, own in groupby(_rows(batches, "conv_id", "role", "text"), key=itemgetter(0)):
            part, held, size, starts, ends = 0, [], 0, [], []
            for text, learn in render((role or "", text or "") for _, role, text in own):
                if size >= PART_CHARS:
                    yield conversation, part, "".join(held), starts, ends
                    part, held, size, starts, ends = part + 1, [], 0, [], []
                if learn and text:
                    starts.append(size)
                    ends.append(size + len(text))
                held.append(text)
                size += len(text)
            yield conversation, part, "".join(held), starts, ends

    return ordered.mapInArrow(_batched(run, _FORMATTED), ", ".join(f"{n} {t}" for n, t, _ in _FORMATTED))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted text, one row each.

    Takes the output of ``format_conversations`` with the default template, as it was returned.
    Columns: conv_id, n_turns, turns_sha256 (role, line end, text and line end of every turn),
    loss_chars and loss_sha256 (all text under the loss mask, without escapes) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        names = ("conv_id", "formatted", "loss_starts", "loss_ends")
        for conversation, parts in groupby(_rows(batches, *names), key=itemgetter(0)):
            turns, loss, rest = sha256(), sha256(), ""
            count = loss_chars = chars = 0
            for _, text, starts, ends in parts:
                chars += len(text)
                for start, end in zip(starts, ends):
                    learned = unescape(text[start:end])
                    loss.update(learned.encode("utf-8", "surrogatepass"))
                    loss_chars += len(learned)
                rest, end = rest + text, 0
                for mark in _TURN.finditer(rest):
                    turns.update(f"{unescape(mark[1])}\n{unescape(mark[2])}\n".encode("utf-8", "surrogatepass"))
                    count, end = count + 1, mark.end()
                rest = rest[end:]
            yield conversation, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return formatted.mapInArrow(_batched(run, _DESCRIBED), ", ".join(f"{n} {t}" for n, t, _ in _DESCRIBED))


def _batched(run: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], fields: list[tuple]) -> Callable:
    """Gather the rows that ``run`` yields into batches of a bounded size."""

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in run(incoming):
            rows.append(row)
            size += 100 + len(row[2]) if isinstance(row[2], str) else 100
            if size >= BATCH_BYTES:
                yield _batch(rows, fields)
                rows, size = [], 0
        if rows:
            yield _batch(rows, fields)

    return batches


def _batch(rows: list[tuple], fields: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, (_, _, kind) in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(columns, names=[name for name, _, _ in fields])


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(batch.column(n).to_pylist() for n in names))
