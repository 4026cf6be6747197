"""Value ranges of numeric loan fields that separate defaults best, for a scorecard.

Spark counts loans and defaults per value and groups neighbouring values by their share of the loans. Choosing
the cuts among a few hundred groups is then a small dynamic programme. A second pass splits the groups next to the
chosen cuts finely and chooses again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import NUMERIC_FEATURES, TARGET

#: Groups of values in the first pass, and parts of each group next to a cut in the second.
GROUPS, PARTS = 250, 50

BINS_SCHEMA = (
    "feature string, bin_no bigint, lowest_value double, highest_value double, total_loans bigint, default_loans bigint, "
    "default_rate double, weight_of_evidence double, information_value double"
)


def scorecard_bins(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    features: tuple = tuple(c for c in NUMERIC_FEATURES if c != "credit_risk_score"),
    max_bins: int = 5,
    min_share: float = 0.05,
) -> DataFrame:
    """Per feature, up to ``max_bins`` ranges whose default rates rise or fall throughout, with the most information.

    Every range holds ``min_share`` of the loans and both defaults and others; where no cut allows that, one range
    remains. ``keep`` stores the counts per value. Where a cut falls is exact to 1 / (GROUPS * PARTS) of the loans.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    values = frame.select(entries.alias("_e"), TARGET).groupBy("_e.feature", "_e.value").agg(F.count("*").alias("loans"), F.sum(TARGET).alias("defaults"))
    of_feature = Window.partitionBy("feature")
    place = F.sum("loans").over(of_feature.orderBy("value")) - F.col("loans")
    part = F.floor(place * GROUPS * PARTS / F.sum("loans").over(of_feature))
    placed = keep(values.withColumn("part", part))

    coarse = _grouped(placed, F.floor(F.col("part") / PARTS) * PARTS)
    near = F.lit(False)
    for feature, groups in coarse.items():
        cuts = best_cuts(groups["loans"], groups["defaults"], max_bins, min_share)[1:-1]
        beside = {int(groups["part"][g]) // PARTS for cut in cuts for g in (cut - 1, cut)}
        near = near | ((F.col("feature") == feature) & F.floor(F.col("part") / PARTS).isin(beside))
    fine = _grouped(placed, F.when(near, F.col("part")).otherwise(F.floor(F.col("part") / PARTS) * PARTS))

    rows = []
    for feature, groups in fine.items():
        rows += _describe(feature, groups, best_cuts(groups["loans"], groups["defaults"], max_bins, min_share))
    return frame.sparkSession.createDataFrame(rows, BINS_SCHEMA)


def _grouped(placed: DataFrame, part) -> dict[str, dict[str, np.ndarray]]:
    """Per feature, its groups of values in order: a bounded number, whatever the size of the table."""
    groups = placed.groupBy("feature", part.alias("part")).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest"), F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults")
    )
    found = groups.orderBy("feature", "part").toPandas()
    return {feature: {c: rows[c].to_numpy() for c in rows} for feature, rows in found.groupby("feature")}


def information(defaults, others, all_defaults, all_others):
    """What one range adds to the information value."""
    good, bad = others / all_others, defaults / all_defaults
    return (good - bad) * np.log(good / bad)


def best_cuts(loans: np.ndarray, defaults: np.ndarray, max_bins: int, min_share: float) -> list[int]:
    """Borders of the best ranges over groups in order, from 0 to their number.

    ``best[i, j]`` is the most information of ranges up to group j of which the last begins at i. A further range from j
    may follow those whose last rate is lower (or higher), so they are sorted by that rate once for every j.
    """
    n = len(loans)
    through = np.concatenate([[0], np.cumsum(loans)]).astype(float)
    bad = np.concatenate([[0], np.cumsum(defaults)]).astype(float)
    size, held = through[None, :] - through[:, None], bad[None, :] - bad[:, None]
    allowed = (size >= min_share * through[-1]) & (held > 0) & (size > held)
    with np.errstate(all="ignore"):
        rate = held / size
        gain = np.where(allowed, information(held, size - held, bad[-1], through[-1] - bad[-1]), -np.inf)
    most, chosen = 0.0, [0, n]
    for direction in (1, -1):
        best, steps = np.full((n + 1, n + 1), -np.inf), []
        best[0] = gain[0]
        for _ in range(max_bins - 1):
            following, before = np.full_like(best, -np.inf), np.zeros(best.shape, int)
            for j in range(1, n):
                firsts = np.flatnonzero(best[:j, j] > -np.inf)
                if not len(firsts):
                    continue
                firsts = firsts[np.argsort(direction * rate[firsts, j], kind="stable")]
                values = best[firsts, j]
                leader = np.maximum.accumulate(values)
                leads = np.maximum.accumulate(np.where(values == leader, np.arange(len(values)), 0))
                ends = np.flatnonzero(allowed[j])
                lower = np.searchsorted(direction * rate[firsts, j], direction * rate[j, ends])
                ends, lower = ends[lower > 0], lower[lower > 0] - 1
                following[j, ends], before[j, ends] = gain[j, ends] + leader[lower], firsts[leads[lower]]
            best = following
            steps.append(before)
            last = int(np.argmax(best[:, n]))
            if best[last, n] > most:
                most, borders = best[last, n], [n, last]
                for step in reversed(steps):
                    borders.append(int(step[borders[-1], borders[-2]]))
                chosen = borders[::-1]
    return chosen


def _describe(feature: str, groups: dict[str, np.ndarray], cuts: list[int]) -> list[tuple]:
    all_loans, all_defaults = int(groups["loans"].sum()), int(groups["defaults"].sum())
    rows, total = [], 0.0
    for number, (start, stop) in enumerate(zip(cuts, cuts[1:]), 1):
        loans, defaults = int(groups["loans"][start:stop].sum()), int(groups["defaults"][start:stop].sum())
        evidence = None
        if 0 < all_defaults < all_loans:
            evidence = float(np.log((loans - defaults) / (all_loans - all_defaults) / (defaults / all_defaults)))
            total += float(information(defaults, loans - defaults, all_defaults, all_loans - all_defaults))
        lowest, highest = float(groups["lowest"][start]), float(groups["highest"][stop - 1])
        rows.append((feature, number, lowest, highest, loans, defaults, defaults / loans, evidence))
    return [(*row, total) for row in rows]
