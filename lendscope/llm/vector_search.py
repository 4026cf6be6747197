"""Exact top-k inner products by pivot-table elimination.

Vectors of bounded length become points at equal distance from the origin when one coordinate is
added, and the largest inner product then belongs to the nearest point. Distances from every point to
a table of pivots are computed once; for a query, the largest difference between its own and a
candidate's pivot distances bounds their distance from below. Candidates are evaluated in the order
of that bound until no other can reach the k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import map_arrow
from lendscope.plans.reuse import checkpointed

PIVOTS = 32
#: Rows from which pivots are chosen; any pivots give exact results.
PIVOT_SAMPLE = 2_000
BLOCK_ROWS = 4_096
QUERY_ROWS = 512


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Columns vec_id and vector: floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull()).where(finite).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    ``vectors`` has vec_id and vector (integers). Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id. A row is no candidate of its own; another row with the same vec_id
    is. Only vectors with the same number of components are compared; scores must fit 63 bits.
    """
    sized = vectors.withColumn("dims", F.size("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sample = sized.where("dims > 0").orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOT_SAMPLE).collect()
    longest = sized.agg(F.max(norm)).first()[0] or 0.0
    pivots = {}
    for dims in {row["dims"] for row in sample}:
        pivots[dims] = choose_pivots(lifted(np.array([r["vector"] for r in sample if r["dims"] == dims], np.float64), longest))

    blocks = checkpointed(sized.withColumn("asked", F.expr(is_query)).mapInArrow(_Blocks(pivots, longest), _BLOCK))
    candidates = blocks.where("NOT asked").drop("asked")
    queries = blocks.where("asked").drop("asked").withColumnsRenamed({c: f"query_{c}" for c in candidates.columns if c != "dims"})
    pairs = candidates.select("dims", "block").join(queries.select("dims", "query_block"), "dims")
    cells = pairs.join(queries.drop("dims"), "query_block").join(candidates.drop("dims"), "block")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = map_arrow(
        cells.repartition(tasks, "block", "query_block"), _Search(k, longest), "query_id long, query_row long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_BLOCK = "dims int, asked boolean, block long, ids array<long>, rows array<long>, data binary, distances binary"


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a coordinate added that gives all of them the squared length ``longest``."""
    rest = np.maximum(longest - (vectors**2).sum(1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(points: np.ndarray) -> np.ndarray:
    """Points far from each other: each next one is the farthest from all chosen before."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


class _Blocks:
    """Gather a task's vectors into blocks of candidates, and its queries into smaller ones, with their pivot distances."""

    def __init__(self, pivots: dict[int, np.ndarray], longest: float):
        self.pivots, self.longest = pivots, longest

    def __call__(self, batches):
        task, row, waiting = TaskContext.get().partitionId() << 33, 0, {}
        number = 0
        for batch in batches:
            for doc, vector, asked in zip(*(batch.column(n).to_pylist() for n in ("vec_id", "vector", "asked"))):
                for kind in (False, True) if asked else (False,):
                    held = waiting.setdefault((len(vector), kind), [])
                    held.append((doc, task + row, vector))
                    if len(held) == (QUERY_ROWS if kind else BLOCK_ROWS):
                        yield self.block(waiting.pop((len(vector), kind)), kind, task + number)
                        number += 1
                row += 1
        for (_, kind), held in waiting.items():
            yield self.block(held, kind, task + number)
            number += 1

    def block(self, held, asked, name) -> pa.RecordBatch:
        ids, rows, vectors = zip(*held)
        data = np.array(vectors, np.int64).reshape(len(ids), -1)
        points = data.astype(np.float64)
        points = np.hstack([points, np.zeros((len(ids), 1))]) if asked else lifted(points, self.longest)
        # Candidates and queries need the same pivots: the origin serves lengths that the sample lacks.
        pivots = self.pivots.get(data.shape[1], np.zeros((1, data.shape[1] + 1)))
        row = {
            "dims": data.shape[1], "asked": asked, "block": name, "ids": ids, "rows": rows,
            "data": data.tobytes(), "distances": distances(points, pivots).tobytes(),
        }
        kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(list(zip(row, kinds))))


class _Search:
    """Per task: the best candidates of a block for each query of another."""

    def __init__(self, k: int, longest: float):
        self.k, self.longest = k, longest

    def __call__(self):
        def work(batch: pa.RecordBatch):
            for cell in batch.to_pylist():
                ids, rows = np.array(cell["ids"]), np.array(cell["rows"])
                own, query_rows = np.array(cell["query_ids"]), cell["query_rows"]
                data = np.frombuffer(cell["data"], np.int64).reshape(len(ids), -1)
                asked = np.frombuffer(cell["query_data"], np.int64).reshape(len(own), -1)
                table = np.ascontiguousarray(np.frombuffer(cell["distances"]).reshape(len(ids), -1).T)
                mine = np.frombuffer(cell["query_distances"]).reshape(len(own), -1)
                found = []
                for i, query in enumerate(asked):
                    others = rows != query_rows[i]
                    for at, score in self.search(query, data, ids, table, mine[i], others):
                        found.append((own[i], query_rows[i], ids[at], score))
                yield dict(zip(("query_id", "query_row", "vec_id", "score"), [*zip(*found)] or [()] * 4))

        return work

    def search(self, query, data, ids, table, mine, others):
        """Evaluate candidates by descending bound until the next bound is below the k-th best score."""
        bound = np.zeros(len(ids))
        for pivot, distance in zip(table, mine):
            np.maximum(bound, np.abs(pivot - distance), out=bound)
        length = float(query.astype(np.float64) @ query)
        slack = 1e-6 * (np.sqrt(length) + np.sqrt(self.longest))
        most = (length + self.longest - np.maximum(bound - slack, 0) ** 2) / 2 + 1
        order = np.argsort(-most, kind="stable")
        order = order[others[order]]
        exact = np.float64 if length + self.longest < 2**52 else np.int64
        best, scores, start, size = np.empty(0, np.int64), np.empty(0, np.int64), 0, 16 * self.k
        while start < len(order) and (len(best) < self.k or most[order[start]] >= scores[-1]):
            chunk = order[start : start + size]
            values = (data[chunk].astype(exact) @ query.astype(exact)).astype(np.int64)
            best, scores = np.concatenate([best, chunk]), np.concatenate([scores, values])
            first = np.lexsort((ids[best], -scores))[: self.k]
            best, scores = best[first], scores[first]
            start, size = start + size, 2 * size
        return zip(best, scores)
