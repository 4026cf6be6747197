"""Packing tokenised documents into fixed-length training sequences with a controlled source mixture.

Each source is a queue of tokens. Deficit round-robin serves every window of consecutive sequences the
sources' target proportions: what rounding leaves a queue short is carried into the next window. The
tokens a queue has been served after any number of windows therefore have a closed form, so every
task finds the place of its own documents without waiting for others.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import map_arrow
from lendscope.llm.tokens import text_encoder, vocabulary_size
from lendscope.plans.reuse import checkpointed

#: Sources beyond the largest ones share one queue, in which they are interleaved by whole documents.
MAX_QUEUES = 1_000
#: Tokens of the shared queue that one task puts in order, about.
SLOT_TOKENS = 1 << 22
#: Sequences to a window, over which the proportions hold.
WINDOW_SEQUENCES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    sequence_length: int = 2048,
    proportions: dict[str, float] | None = None,
) -> DataFrame:
    """Pack every token of every document; returns one row per piece of a document.

    A document is its text's ids (null text: none) and ``end_id``. Columns: ``id_col``, start (the
    document's ids before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (gapless from 0 within a sequence), source_queue and window.

    ``proportions`` gives the target share of each source; sources without one follow at the end.
    By default all sources last equally long. When a queue runs dry, the others share its part. All
    sequences are full but the last one. Null and empty sources count as one. The largest sources and
    those in ``proportions`` have a queue each; the others share one, any part of which holds their
    shares of its tokens to within a document each.
    """
    encoded = checkpointed(
        map_arrow(
            docs.select(
                F.col(id_col).cast("long").alias("id"),
                F.col(text_col).alias("text"),
                F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
            ),
            _Encode(tokenizer, end_id),
            "id long, source string, part int, before long, tokens long, ids binary",
        )
    )
    counts = encoded.groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
    named = F.col("source").isin([*(proportions or {})])
    own = counts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc(named), F.desc("tokens"), "source")
    largest = own.limit(max(MAX_QUEUES, len(proportions or {}))).collect()
    totals = {row["source"]: row["tokens"] for row in largest}
    queues = {source: i for i, source in enumerate(totals)}
    everything = counts.agg(F.sum("tokens")).first()[0] or 0
    sizes = [*totals.values(), everything - sum(totals.values())]
    wanted = sizes if proportions is None else [round(1e9 * proportions.get(s, 0)) for s in totals] + [0]
    schedule = MixtureSchedule(sizes, wanted, WINDOW_SEQUENCES * sequence_length)

    numbered = docs.sparkSession.createDataFrame([*queues.items()] or [("", 0)], "source string, queue int")
    source = Window.partitionBy("source")
    before = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = checkpointed(
        counts.join(F.broadcast(numbered), "source", "left")
        .withColumn("queue", F.coalesce("queue", F.lit(len(queues))))
        .select("source", "part", "queue", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"), F.sum("tokens").over(source).alias("total"))
    )
    placed = encoded.join(bases, ["source", "part"]).withColumn("first", F.col("base") + F.col("before"))
    if sizes[-1]:
        shared = F.col("queue") == len(queues)
        placed = placed.where(~shared).unionByName(_interleaved(placed.where(shared), sizes[-1]))
    return map_arrow(
        placed.select("id", "queue", "first", "ids"),
        _Place(schedule, sequence_length, _id_type(tokenizer), id_col),
        f"{id_col} long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, source_queue int, window long",
    )


def _interleaved(placed: DataFrame, tokens: int) -> DataFrame:
    """Documents of several sources in one queue: ``first`` in the source becomes ``first`` in the queue.

    A document's turn is the share of its source that is served when it comes. Sources start at
    different points of their first document, so that those with few documents are spread too.
    """
    point = F.xxhash64("source").bitwiseAND(F.lit(2**32 - 1)) / F.lit(2**32)
    turn = (F.col("first") + point * F.col("tokens")) / F.col("total")
    placed = placed.withColumn("turn", turn).withColumn("slot", F.floor(F.col("turn") * (1 + tokens // SLOT_TOKENS)))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("slot").agg(F.sum("tokens").alias("size"))
    begins = slots.select("slot", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("slot").orderBy("turn", "source", "part", "before").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("begin") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return placed.join(F.broadcast(begins), "slot").withColumn("first", first).drop("turn", "slot", "begin")


def _id_type(tokenizer: str) -> str:
    return "<u2" if vocabulary_size(tokenizer) <= 1 << 16 else "<u4"


class _Encode:
    """Per task: documents to ids, each with the tokens of its source that came before it in the task."""

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id

    def __call__(self):
        encoder, kind, seen = text_encoder(self.tokenizer), _id_type(self.tokenizer), {}
        part, end = TaskContext.get().partitionId(), np.array([self.end_id], np.uint32)

        def work(batch):
            sources, before, sizes, ids = batch.column("source").to_pylist(), [], [], []
            for source, text in zip(sources, batch.column("text").to_pylist()):
                tokens = np.concatenate([encoder.encode(text), end])
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + len(tokens)
                sizes.append(len(tokens))
                ids.append(tokens.astype(kind).tobytes())
            yield {"id": batch.column("id"), "source": sources, "part": [part] * len(ids), "before": before, "tokens": sizes, "ids": ids}

        return work


class _Place:
    """Per task: cut documents where windows and sequences end."""

    def __init__(self, schedule: MixtureSchedule, length: int, kind: str, id_col: str):
        self.schedule, self.length, self.kind, self.id_col = schedule, length, kind, id_col

    def __call__(self):
        length = self.length

        def work(batch):
            rows = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], self.kind).astype("<u4")
                first, start = row["first"], 0
                while start < len(ids):
                    window, place, room = self.schedule.place(row["queue"], first + start)
                    offset = place % length
                    size = min(room, length - offset, len(ids) - start)
                    piece = ids[start : start + size].tobytes()
                    rows.append((row["id"], start, size, piece, len(ids), place // length, offset, row["queue"], window))
                    start += size
            columns = [*zip(*rows)] or [()] * 9
            names = [self.id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source_queue", "window"]
            yield dict(zip(names, columns))

        return work


class MixtureSchedule:
    """Deficit round-robin over token queues, in closed form.

    While the same queues hold tokens, a queue of weight w among weights that sum to W has been
    served floor(k * window * w / W) tokens after k windows; the fraction cut off is its deficit,
    carried on. The window in which a queue runs dry is served on its own and ends the phase.
    """

    def __init__(self, sizes: list[int], weights: list[int], window: int):
        self.phases: list[_Phase] = []
        served, left, first = [0] * len(sizes), list(sizes), 0
        while any(left):
            active = [w if n else 0 for w, n in zip(weights, left)]
            active = active if any(active) else left
            total = sum(active)
            even = _Phase(first, served, [window * w for w in active], total)
            full = min(((n + 1) * total - 1) // (window * w) for n, w in zip(left, active) if w)
            last = [min(n, even.within(q, full + 1) - even.within(q, full)) for q, n in enumerate(left)]
            if full:
                self.phases.append(even)
                served = [s + even.within(q, full) for q, s in enumerate(served)]
            last = [min(n, size - s) for n, size, s in zip(last, sizes, served)]
            if any(last):
                self.phases.append(_Phase(first + full, served, last, 1))
                served = [s + n for s, n in zip(served, last)]
            left = [size - s for size, s in zip(sizes, served)]
            first += full + 1
        self.starts = [[phase.served[q] for phase in self.phases] for q in range(len(sizes))]

    def place(self, queue: int, position: int) -> tuple[int, int, int]:
        """Window, place in the packed stream and tokens left in the window, for a queue's token."""
        phase = self.phases[bisect_right(self.starts[queue], position) - 1]
        inside = position - phase.served[queue]
        count = phase.windows_before(queue, inside)
        start = phase.within(queue, count)
        return phase.first + count, phase.begin(count, queue) + inside - start, phase.within(queue, count + 1) - inside


class _Phase:
    """Windows from ``first`` on, each serving every queue its rate."""

    def __init__(self, first: int, served: list[int], rates: list[int], total: int):
        self.first, self.served, self.rates, self.total = first, served, rates, total
        self.recent: dict[int, list[int]] = {}

    def within(self, queue: int, windows: int) -> int:
        """Tokens that the phase has served a queue after some of its windows."""
        return windows * self.rates[queue] // self.total

    def windows_before(self, queue: int, inside: int) -> int:
        return ((inside + 1) * self.total - 1) // self.rates[queue]

    def begin(self, window: int, queue: int) -> int:
        """Where a queue's tokens of a window begin in the packed stream."""
        if window not in self.recent:
            if len(self.recent) >= 64:
                self.recent.clear()
            before = [self.within(q, window) for q in range(len(self.rates))]
            sizes = [self.within(q, window + 1) - b for q, b in enumerate(before)]
            self.recent[window] = [*accumulate(sizes, initial=sum(self.served) + sum(before))]
        return self.recent[window][queue]
