"""Token ids on disk in the fewest bits that the vocabulary needs.

A file set is a Parquet folder, so that any store Spark writes to can hold it. Each row is a segment of
consecutive documents: their ids and lengths, the bit width, the packed ids and the byte offset of
every block of 4,096 ids. 64 ids fill a whole number of 8-byte words, which lets numpy unpack any
range of ids without reading what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import map_arrow, slices
from lendscope.llm.tokens import text_encoder, vocabulary_size

BLOCK_IDS = 4_096
SEGMENT_IDS = 262_144
_SEGMENT = "part int, before long, tokens long, width int, doc_ids array<long>, lengths array<long>, block_offsets array<long>, packed binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack ids of at most ``width`` bits (1 to 32), 64 to every ``width`` 8-byte words."""
    grid = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    grid.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(grid), width), "<u8")
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, word] |= grid[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= grid[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, reading only the words that hold them."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(packed, "<u8", max(0, last - first) * width, first * width * 8).reshape(-1, width)
    grid, mask = np.empty((len(words), 64), np.uint32), np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        grid[:, i] = value & mask
    return grid.reshape(-1)[start - first * 64 : stop - first * 64]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending id order.

    A null text counts as empty. Null ids come first; rows with equal ids are ordered by text.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id", F.xxhash64("text"), "text")
    )
    ordered.mapInArrow(_Segments(tokenizer, end_id), _SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, start (ids of all documents before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers with the end id last.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("base"))
    return map_arrow(segments.join(F.broadcast(bases), "part"), _Unpack(id_col), f"{id_col} long, start long, n_tokens long, ids binary")


class _Segments:
    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = text_encoder(self.tokenizer), max(1, (vocabulary_size(self.tokenizer) - 1).bit_length())
        part, before, end = TaskContext.get().partitionId(), 0, np.array([self.end_id], np.uint32)
        docs: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            offsets = list(range(0, -(-len(ids) // BLOCK_IDS) * BLOCK_IDS * width // 8, BLOCK_IDS * width // 8))
            row = {
                "part": part, "before": before, "tokens": len(ids), "width": width, "doc_ids": docs,
                "lengths": [len(t) for t in texts], "block_offsets": offsets, "packed": pack_ids(ids, width),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in slices(batches):
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                docs.append(doc)
                texts.append(np.concatenate([encoder.encode(text), end]))
                held += len(texts[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    before, held, docs, texts = before + held, 0, [], []
        if docs:
            yield segment()


_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("block_offsets", pa.list_(pa.int64())), ("packed", pa.binary()),
    ]
)


class _Unpack:
    def __init__(self, id_col: str):
        self.id_col = id_col

    def __call__(self):
        def work(batch: pa.RecordBatch):
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["width"], 0, row["tokens"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield {
                    self.id_col: row["doc_ids"],
                    "start": starts + row["base"] + row["before"],
                    "n_tokens": row["lengths"],
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                }

        return work
