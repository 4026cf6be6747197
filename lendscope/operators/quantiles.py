"""Quantiles for cleaning statistics.

``percentile`` is exact with linear interpolation. Its aggregation buffer is a
map from distinct value to count that Spark merges across tasks, so its memory
follows the number of distinct values (ages, rates, whole-currency amounts),
not the number of rows. ``percentile_approx`` gives the same statistic within a
rank error for columns whose distinct count is itself unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantile(col: str, q: float) -> Column:
    """Linearly interpolated quantile at position q(n - 1) of the sorted non-null values."""
    return F.percentile(F.col(col), F.lit(q))


def approx_accuracy(relative_rank_error: float, margin: int = 10) -> int:
    """``percentile_approx`` accuracy that keeps the rank error ``margin`` times inside the allowed one.

    The sketch's memory grows with the accuracy, not with the rows, so the
    margin is cheap.
    """
    return max(1, int(round(margin / relative_rank_error)))


def approx_quantile(col: str, q: float, relative_rank_error: float) -> Column:
    """A value of the column whose rank lies within ``relative_rank_error * n`` of q(n - 1)."""
    return F.percentile_approx(F.col(col), F.lit(q), F.lit(approx_accuracy(relative_rank_error))).cast("double")


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate (a handful of statistics) to the Spark driver."""
    row = df.first()
    return {} if row is None else row.asDict()


def _bin_of(v, lo: float, hi: float, bins: int):
    return F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def _value_and_next(values: DataFrame, rank: int, lo: float, hi: float, below: int, inside: int, bins: int, max_collect: int):
    """Values at ``rank`` and ``rank + 1`` (0-based, ascending) of the ``v`` column.

    ``[lo, hi]`` holds the target rank, ``below`` values lie under ``lo`` and
    ``inside`` values lie in the bracket. Each pass splits the bracket into
    ``bins`` equal-width bins in one distributed aggregate (at most ``bins``
    rows come back) and keeps the bin holding the rank, with its exact minimum
    and maximum as the new bracket. The slice is sorted only once it holds at
    most ``max_collect`` values, or when it is a single repeated value.
    """
    v = F.col("v")
    while inside > max_collect and lo < hi:
        stats = (
            values.where((v >= lo) & (v <= hi))
            .groupBy(_bin_of(v, lo, hi, bins).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
            .collect()
        )
        for row in sorted(stats, key=lambda r: r["b"]):
            if below + row["n"] > rank:
                lo, hi, inside = row["lo"], row["hi"], row["n"]
                break
            below += row["n"]
    if lo == hi:
        at = lo
        following = lo if rank + 1 < below + inside else None
    else:
        slice_ = sorted(r[0] for r in values.where((v >= lo) & (v <= hi)).select(v).collect())
        at = slice_[rank - below]
        following = slice_[rank + 1 - below] if rank + 1 - below < len(slice_) else None
    if following is None:
        following = values.where(v > hi).agg(F.min(v)).first()[0]
    return at, following


def exact_quantiles(values: DataFrame, col: str, qs: tuple, bins: int = 4096, max_collect: int = 1 << 16) -> dict:
    """Exact, linearly interpolated quantiles of a column, for any number of distinct values.

    Unlike ``percentile``, no task holds more than ``max_collect`` values or
    ``bins`` bin summaries, so it suits continuous columns such as predicted
    probabilities over very large tables. ``values`` is scanned a few times;
    pass a materialised frame.
    """
    vals = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    head = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = head["n"]
    if not n:
        return {q: None for q in qs}
    out = {}
    for q in qs:
        position = q * (n - 1)
        rank = int(position)
        frac = position - rank
        at, following = _value_and_next(vals, rank, head["lo"], head["hi"], 0, n, bins, max_collect)
        out[q] = at if frac == 0 or following is None else at + frac * (following - at)
    return out
