"""Exact duplicates by an exchange of compressed fingerprints.

Every task sends the sorted fingerprints of its texts, Golomb-coded, to the owners of the fingerprint
ranges. An owner answers each message with a bitmap of the fingerprints that other messages hold too. The answers
go back to where the texts lie, and only texts marked there are shuffled. They are grouped by their bytes,
so no two different texts ever count as equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm import golomb
from lendscope.llm.tables import map_arrow
from lendscope.plans.reuse import checkpointed, scratch_tables

#: Groups with more than this share of all rows are joined by broadcast; there are at most its inverse of them.
LARGE_SHARE = 0.001
WHITE_SPACE = b" \t\n\v\f\r"

_SENT = (
    "sender int, row long, id long, chars long, digest binary, text binary, slot int, again boolean, "
    "messages array<struct<owner:int,first:int,count:int,unary:binary,rest:binary>>"
)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fingerprint_bits: int = 48) -> DataFrame:
    """Groups of texts that are equal once ASCII white space is deleted; one row per row of ``docs``.

    Columns: ``id_col``, keep_id (id of the row of the group that stays), group_size, kept and text_sha256 (of
    the text without white space). The longest original text stays, then the smallest id, null ids last;
    of rows alike in all that, one. Null texts count as empty, and all empty texts are one group.
    Shorter fingerprints make smaller messages and more texts to compare, with the same result.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = _Fingerprints(fingerprint_bits, owners)
    texts = docs.select(F.col(text_col).cast("binary").alias("text"), F.length(text_col).alias("chars"), F.col(id_col).cast("long").alias("id"))
    # A task's rows share a bucket, so the answers can come back to them without moving any text.
    sent = scratch_tables(spark).keep_bucketed(map_arrow(texts, _Send(prints), _SENT), owners, "sender")
    messages = sent.where("messages IS NOT NULL").select("sender", F.explode("messages").alias("m")).select("sender", "m.*")
    answers = messages.repartition(owners, "owner").mapInArrow(_Own(prints), "sender int, first int, bitmap binary")
    bitmaps = answers.groupBy("sender").agg(F.expr("listagg(bitmap) WITHIN GROUP (ORDER BY first)").alias("bitmap"))
    answered = sent.join(bitmaps.hint("shuffle_hash"), "sender")
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("slot") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    suspect = F.col("again") | (F.getbit(byte, 7 - F.col("slot") % 8) == 1)

    first = F.min(F.struct((-F.col("chars")).alias("longest"), F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    compared = answered.where(suspect).groupBy("text").agg(F.count("*").alias("group_size"), first, F.first("digest").alias("digest"))
    groups = checkpointed(
        compared.where("group_size > 1").select("digest", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    large_from = LARGE_SHARE * sent.count()
    large, small = F.broadcast(groups.where(F.col("group_size") > large_from)), groups.where(F.col("group_size") <= large_from)

    rows = answered.select("row", "id", "digest", suspect.alias("suspect"))
    suspects = rows.where("suspect")
    alone = rows.where("NOT suspect").select("*", *(F.lit(None).cast("long").alias(c) for c in ("group_size", "keep_id", "keep_row")))
    in_small = suspects.join(large, "digest", "left_anti").join(small, "digest", "left")
    joined = alone.unionByName(suspects.join(large, "digest")).unionByName(in_small)
    single = F.col("keep_row").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_white_space(text: bytes | None) -> bytes:
    return (text or b"").translate(None, WHITE_SPACE)


class _Fingerprints:
    """The leading bits of digests, and which owner has which range of them."""

    def __init__(self, bits: int, owners: int):
        self.bits, self.owners = bits, owners

    def of(self, digests: list[bytes]) -> np.ndarray:
        return (np.frombuffer(b"".join(digests), ">u8")[::4] >> np.uint64(64 - self.bits)).astype(np.int64)

    def bounds(self, owner: int) -> tuple[int, int]:
        """The least fingerprint of ``owner`` and of the next one."""
        return -(-(owner << self.bits) // self.owners), -(-((owner + 1) << self.bits) // self.owners)


class _Send:
    """Per task: all texts with their digests, and for every slice of them one message to each owner."""

    def __init__(self, prints: _Fingerprints):
        self.prints = prints

    def __call__(self):
        sender = TaskContext.get().partitionId()
        bounds = np.array([self.prints.bounds(owner)[0] for owner in range(self.prints.owners)])
        rows = filled = 0

        def work(batch):
            nonlocal rows, filled
            texts = [without_white_space(t) for t in batch.column("text").to_pylist()]
            digests = [hashlib.sha256(t).digest() for t in texts]
            values, place, counts = np.unique(self.prints.of(digests), return_inverse=True, return_counts=True)
            owner_of = np.searchsorted(bounds, values, "right") - 1
            owners, begins = np.unique(owner_of, return_index=True)
            sizes = np.diff([*begins, len(values)])
            # Each message's part of the sender's bitmap begins with a new byte.
            firsts = filled + np.cumsum([0, *(sizes + 7) // 8])
            slots = np.arange(len(values)) + np.repeat(8 * firsts[:-1] - begins, sizes)
            messages = []
            for owner, begin, size, first in zip(owners.tolist(), begins.tolist(), sizes.tolist(), firsts.tolist()):
                unary, rest = golomb.encode(values[begin : begin + size], *self.prints.bounds(owner))
                messages.append({"owner": owner, "first": first, "count": size, "unary": unary, "rest": rest})
            yield {
                "sender": np.full(len(texts), sender),
                "row": (sender << 33) + rows + np.arange(len(texts)),
                "id": batch.column("id"),
                "chars": pc.fill_null(batch.column("chars"), 0).cast(pa.int64()),
                "digest": digests,
                "text": texts,
                "slot": slots[place],
                "again": counts[place] > 1,
                "messages": [messages, *[None] * (len(texts) - 1)],
            }
            rows, filled = rows + len(texts), int(firsts[-1])

        return work


class _Own:
    """Per task: a bitmap for each message, of the fingerprints that another message holds too."""

    def __init__(self, prints: _Fingerprints):
        self.prints = prints

    def __call__(self, batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        messages = pa.Table.from_batches(batches)
        columns = (messages.column(c).to_pylist() for c in ("owner", "count", "unary", "rest"))
        values = [golomb.decode(count, unary, rest, *self.prints.bounds(owner)) for owner, count, unary, rest in zip(*columns)]
        _, place, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        marks = np.split(counts[place] > 1, np.cumsum([*map(len, values)])[:-1])
        bitmaps = pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())
        sender, first = (messages.column(c).combine_chunks() for c in ("sender", "first"))
        yield pa.RecordBatch.from_arrays([sender, first, bitmaps], names=["sender", "first", "bitmap"])
