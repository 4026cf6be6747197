"""Combinations of borrower and loan traits that are frequent among defaulted loans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import BAND_COLUMNS, CATEGORY_FIELDS, TARGET

TRAIT_COLUMNS = CATEGORY_FIELDS + BAND_COLUMNS


def default_trait_combinations(segmented: DataFrame, min_share: float = 0.01, traits: tuple = TRAIT_COLUMNS) -> DataFrame:
    """Every combination of traits that at least ``min_share`` of all defaulted loans have, with its default rate.

    A value too rare among the defaults is in no such combination, so it is set aside first. At most
    1 / ``min_share`` values of a column remain, which bounds the distinct rows that the cube of all
    combinations is built from, however many loans there are.
    """
    loans = segmented.where(F.col(TARGET).isNotNull())
    alike = loans.groupBy(*traits).agg(F.count("*").alias("total_loans"), F.sum(TARGET).alias("default_loans"))
    values = alike.select("default_loans", F.explode(F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).alias("value")) for c in traits])).alias("_v"))
    total, defaults = alike.agg(F.sum("total_loans"), F.sum("default_loans")).first()
    frequent = {c: [] for c in traits}
    if defaults:
        # At most 1 / min_share values for each column.
        common = values.groupBy("_v.trait", "_v.value").agg(F.sum("default_loans").alias("n")).where(F.col("n") / defaults >= min_share)
        for trait, value, _ in common.where("value IS NOT NULL").collect():
            frequent[trait].append(value)
    kept = alike.withColumns({c: F.when(F.col(c).isin(frequent[c]), F.col(c)) for c in traits})
    rows = kept.groupBy(*traits).agg(F.sum("total_loans").alias("total_loans"), F.sum("default_loans").alias("default_loans"))
    cube = rows.cube(*traits).agg(
        F.sum("total_loans").alias("total"), F.sum("default_loans").alias("defaults"), *[F.grouping(c).alias(f"_open_{c}") for c in traits]
    )
    # A null is a column left open; one that stands for no trait makes no combination.
    present = reduce(lambda a, b: a & b, [(F.col(f"_open_{c}") == 1) | F.col(c).isNotNull() for c in traits])
    trait_count = reduce(lambda a, b: a + b, [1 - F.col(f"_open_{c}") for c in traits]).cast("bigint")
    share = F.col("defaults") / F.lit(defaults or None)
    found = cube.withColumn("trait_count", trait_count).where(present & (F.col("trait_count") > 0) & (share >= min_share))
    rate = F.col("defaults") / F.col("total")
    return found.select(
        *traits,
        "trait_count",
        F.col("total").alias("total_loans"),
        F.col("defaults").alias("default_loans"),
        rate.alias("default_rate"),
        (rate / F.lit(defaults / total if defaults else None)).alias("lift"),
    )
