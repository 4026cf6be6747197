"""Shards of near-equal size by histogram sort.

Documents are ordered by a key. Bytes below candidate key boundaries are counted exactly over all
partitions; around every wanted cut the boundaries are refined until one is close enough. Then the
documents move once, each to its key range.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.plans.reuse import checkpointed

#: A shard is cut into ranges of about this size that tasks sort on their own.
RANGE_BYTES = 512 << 20
#: Allowed distance of a cut from its place, as a share of a shard, between texts and inside equal ones.
TOLERANCE = 0.001
GROUP_TOLERANCE = 0.02
_TEXT_DIGITS, _DIGITS = 16, 32


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Add size (UTF-8 bytes of the text and ``overhead``), shard and slot to all rows of ``docs``.

    Shards have nearly equal total size; slot counts from 0 without gaps in each. The key is a hash of
    the text, then of the id: equal texts are neighbours and share a shard unless that would put a cut
    over 2 % of a shard out of place. Documents over a sixteenth of a shard are dealt first, so
    that small ones can even out the rest. Null texts count as empty. Columns of ``docs`` named
    size, shard or slot are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead
    digits = lambda column: F.lpad(F.hex(F.xxhash64(column)), 16, "0")
    key = F.concat(digits(F.coalesce(F.col(text_col), F.lit(""))), digits(F.col(id_col)))
    # The caller's columns travel as one, so that none can clash with those added here.
    keyed = docs.select(F.struct("*").alias("row"), size.alias("size"), key.alias("key"))
    keys = checkpointed(keyed.select("size", "key"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    large = max(1, total // (16 * shards))
    per_shard = 1 + total // shards // RANGE_BYTES

    cuts, places = [], []
    dealt = [0] * (shards + 1)
    filled = [0] * shards
    for heavy in (True, False):
        part = keys.where(F.col("size") > large if heavy else F.col("size") <= large)
        amount, _ = part.agg(F.sum("size"), F.count("*")).first()
        amount = amount or 0
        edges = [amount * s // shards if heavy else total * s // shards - dealt[s] for s in range(shards + 1)]
        edges = [min(max(e, 0), amount) for e in accumulate(edges, max)]
        targets = [a + (b - a) * i // per_shard for a, b in zip(edges, edges[1:]) for i in range(per_shard)]
        found = find_cuts(part, targets[1:], total / shards)
        rows = [0, *(c[2] for c in found), None]
        if heavy:
            dealt = [0, *(c[1] for c in found[per_shard - 1 :: per_shard]), amount]
        cuts.append(np.array([c[0] for c in found], "S33"))
        for i in range(len(targets)):
            shard, first = i // per_shard, i // per_shard * per_shard
            places.append((heavy, i, shard, filled[shard] + rows[i] - rows[first]))
        if heavy:
            count = part.count()
            ends = [*rows[per_shard:-1:per_shard], count]
            filled = [b - a for a, b in zip(rows[: -1 : per_shard], ends)]

    heavy_cuts, light_cuts = cuts

    @F.pandas_udf("int")
    def range_of(key: pd.Series, heavy: pd.Series) -> pd.Series:
        wanted = key.to_numpy().astype("S33")
        above = np.searchsorted(heavy_cuts, wanted, "right"), np.searchsorted(light_cuts, wanted, "right")
        return pd.Series(np.where(heavy.to_numpy(), *above).astype(np.int32))

    placed = keyed.withColumn("heavy", F.col("size") > large).withColumn("range", range_of("key", "heavy"))
    inside = F.row_number().over(Window.partitionBy("heavy", "range").orderBy("key")) - 1
    table = docs.sparkSession.createDataFrame(places, "heavy boolean, range int, shard int, first long")
    ranked = placed.withColumn("inside", inside).join(F.broadcast(table), ["heavy", "range"])
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return ranked.select(*kept, "size", "shard", (F.col("first") + F.col("inside")).alias("slot"))


def find_cuts(keys: DataFrame, targets: list[int], shard_size: float) -> list[tuple[str, int, int]]:
    """For each target, a key with about that many bytes below it: the key, and exact bytes and rows below.

    Every pass counts, for all open targets at once, the bytes under each prefix that extends the
    one in which the target lies. Targets ascend, and so do the cuts.
    """
    found: dict[int, tuple[str, int, int]] = {}
    open_in = {i: ("", 0, 0) for i in range(len(targets))}
    while open_in:
        length = len(next(iter(open_in.values()))[0])
        step = 3 if not length else 2 if length != 15 else 1
        prefixes = {p for p, _, _ in open_in.values()}
        within = keys.where(F.substring("key", 1, length).isin(*prefixes)) if length else keys
        counted = within.groupBy(F.substring("key", 1, length + step).alias("p")).agg(F.sum("size"), F.count("*")).collect()
        bins: dict[str, list] = {}
        for row in sorted(counted):
            bins.setdefault(row[0][:length], []).append(row)
        following = {}
        for i, (prefix, size, rows) in open_in.items():
            inner = bins.get(prefix, [])
            sizes, counts = ([*accumulate((r[k] for r in inner), initial=start)] for k, start in ((1, size), (2, rows)))
            at = min(max(0, bisect_right(sizes, targets[i]) - 1), len(inner) - 1)
            if not inner:
                found[i] = ("", 0, 0)
                continue
            near = at if targets[i] - sizes[at] <= sizes[at + 1] - targets[i] else at + 1
            deep = length + step
            allowed = shard_size * GROUP_TOLERANCE if deep >= _TEXT_DIGITS else min(shard_size * TOLERANCE, RANGE_BYTES / 2)
            if abs(sizes[near] - targets[i]) <= allowed or inner[at][2] == 1 or deep >= _DIGITS:
                edge = inner[near][0] if near < len(inner) else inner[-1][0] + "G"
                found[i] = (edge, sizes[near], counts[near])
            else:
                following[i] = (inner[at][0], sizes[at], counts[at])
        open_in = following
    return [found[i] for i in range(len(targets))]
