"""Near-duplicate groups by min-max hashing with exact confirmation.

Every permutation of the shingles gives two signature values, its minimum and its maximum, so a
signature needs half as many hash evaluations as values. Bands of values bring candidates
together; links are confirmed on whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.shingles import WordHashes, scramble, shingle_set
from lendscope.llm.tables import map_arrow
from lendscope.plans.reuse import checkpointed

#: Largest part of a bucket that one task compares: shingles and distinct texts.
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 2_048
_CELLS = 1 << 22


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    permutations: int = 60,
    rows_per_band: int = 4,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``min_percent`` per cent (Jaccard).

    Returns one row per input row: ``id_col``, n_shingles, set_key (equal for equal sets),
    component_id (smallest id reachable over links, itself included) and kept (the id is its
    component's). Texts without words, or null, link with nothing; rows with a null id take no part
    in links: their component_id is null and they are kept. Rows that share an id are one node.
    With 60 permutations and bands of 4 values, a pair at 80 % shares no band, and is missed, with
    a probability under 1e-6; at 85 %, bands of 5 give the same.
    """
    signed = checkpointed(
        map_arrow(
            docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
            _Signatures(shingle_words, permutations, rows_per_band),
            "id long, n_shingles long, set_key binary, bands array<long>",
        )
    )
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    sets = linkable.groupBy("set_key").agg(F.min(F.struct("id", "n_shingles")).alias("first"))
    copies = linkable.select("set_key", "id").join(sets, "set_key").select(F.col("first.id").alias("a"), F.col("id").alias("b"))
    links = _links(docs, signed, id_col, text_col, shingle_words, min_percent)
    groups = connected_components(copies.where("a <> b").unionAll(links))
    return (
        signed.join(groups, signed["id"] == groups["node"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "set_key",
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **parameters) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Rows with a null id are kept; of rows equal in id and shingle set one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, **parameters)
    gone = groups.where("NOT kept").select(F.col(id_col).alias("_gone")).distinct()
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col, "set_key").count().where("count > 1")
    left = docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
    twice = repeated.select(F.col(id_col).alias("_twice")).distinct()
    single = left.join(twice, left[id_col] == twice["_twice"], "left_anti")
    several = left.join(twice, left[id_col] == twice["_twice"], "left_semi").dropDuplicates([id_col, text_col])
    return single.unionByName(several)


class _Signatures:
    """Per task: text to set size, set key and band hashes."""

    def __init__(self, width: int, permutations: int, rows: int):
        self.width, self.permutations, self.rows = width, permutations, rows

    def __call__(self):
        draw = np.random.default_rng(20_240_101)
        factor = draw.integers(0, 2**63, self.permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shift = draw.integers(0, 2**63, self.permutations, dtype=np.uint64)
        values = 2 * self.permutations // self.rows * self.rows
        known = WordHashes()

        def sign(hashes: np.ndarray) -> np.ndarray:
            low = np.full(self.permutations, np.iinfo(np.uint64).max, np.uint64)
            high = np.zeros(self.permutations, np.uint64)
            for start in range(0, len(hashes), 8_192):
                permuted = hashes[start : start + 8_192, None] * factor + shift
                low, high = np.minimum(low, permuted.min(0)), np.maximum(high, permuted.max(0))
            return np.concatenate([low, high])[:values].reshape(-1, self.rows)

        def work(batch: pa.RecordBatch):
            sizes, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                hashes = shingle_set(text, self.width, known)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                if not len(hashes):
                    bands.append(None)
                    continue
                signature = sign(hashes)
                band = np.arange(len(signature), dtype=np.uint64)
                for i in range(self.rows):
                    band = scramble(band * np.uint64(31) + signature[:, i])
                bands.append(band.view(np.int64))
            yield {"id": batch.column("id"), "n_shingles": sizes, "set_key": keys, "bands": bands}

        return work


def _links(docs: DataFrame, signed: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts whose sets overlap enough.

    Texts with equal sets are represented by their smallest id. Buckets with the same members are
    compared once; a bucket too large for one task is cut into blocks, and every pair of blocks
    is compared in its own task.
    """
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    first = linkable.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    entries = checkpointed(first.select("set_key", "id", "n", F.explode("bands").alias("band")))
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("members"), F.sum("n").alias("size"), F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).alias("who")
    )
    distinct = buckets.where("members > 1").groupBy("members", "size", "who").agg(F.min("band").alias("band"))
    blocks = distinct.select(
        "band", F.greatest(F.ceil(F.col("size") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_SETS)).cast("int").alias("blocks")
    )
    members = checkpointed(entries.join(blocks, "band").select("band", "blocks", "set_key", "id"))

    wanted = members.select(F.col("id").alias("wanted"), "set_key").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("wanted"), F.col(text_col).alias("text")).join(wanted, "wanted")
    sets = map_arrow(texts, _Sets(width), "set_key binary, hashes binary").dropDuplicates(["set_key"])
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    cells = members.join(sets, "set_key").withColumn("own", own)
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "hashes"
    )
    found = (
        cells.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j").mapInArrow(_Compare(percent), "a long, b long")
    )
    return found.distinct()


class _Sets:
    """Per task: the shingle set of each wanted text."""

    def __init__(self, width: int):
        self.width = width

    def __call__(self):
        known = WordHashes()

        def work(batch: pa.RecordBatch):
            wanted, keys, sets = batch.column("set_key").to_pylist(), [], []
            for key, text in zip(wanted, batch.column("text").to_pylist()):
                data = shingle_set(text, self.width, known).tobytes()
                if xxhash.xxh3_128_digest(data) == key:
                    keys.append(key)
                    sets.append(data)
            yield {"set_key": keys, "hashes": sets}

        return work


class _Compare:
    """Compare all sets of each cell, which arrive one cell after the other."""

    def __init__(self, percent: int):
        self.percent = percent

    def __call__(self, batches):
        cell, ids, own, sets = None, [], [], []
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("band", "i", "j", "own", "id", "hashes"))
            for band, i, j, block, doc, data in zip(*columns):
                if (band, i, j) != cell:
                    yield from self.links(cell, ids, own, sets)
                    cell, ids, own, sets = (band, i, j), [], [], []
                ids.append(doc)
                own.append(block)
                sets.append(np.frombuffer(data, np.uint64))
        yield from self.links(cell, ids, own, sets)

    def links(self, cell, ids, own, sets):
        if len(ids) < 2:
            return
        ids, own = np.array(ids), np.array(own)
        linked = overlaps(sets) if cell[1] == cell[2] or len(set(own)) < 2 else overlaps(sets, own == cell[1])
        sizes = np.array([len(s) for s in sets])
        union = sizes[:, None] + sizes[None, :] - linked
        rows, columns = np.nonzero(100 * linked >= self.percent * union)
        label = np.arange(len(ids))
        while len(rows):
            smaller = label.copy()
            np.minimum.at(smaller, rows, label[columns])
            smaller = smaller[smaller]
            if (smaller == label).all():
                break
            label = smaller
        tied = label != np.arange(len(ids))
        if tied.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[label[tied]]), pa.array(ids[tied])], names=["a", "b"])


def overlaps(sets: list[np.ndarray], left: np.ndarray | None = None) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets, as a symmetric matrix.

    Shingles held by one set only can't be shared and are left out; the others become columns of an
    incidence matrix, taken a bounded number at a time. ``left`` limits the work to pairs with one
    set on each side; other pairs are 0.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    step = max(1, _CELLS // len(sets))
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), min(step, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        if left is None:
            total += (held @ held.T).astype(np.int64)
        else:
            across = (held[left] @ held[~left].T).astype(np.int64)
            total[np.ix_(left, ~left)] += across
            total[np.ix_(~left, left)] += across.T
    np.fill_diagonal(total, 0)
    return total
