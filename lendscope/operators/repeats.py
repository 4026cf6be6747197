"""Loans that repeat another one with one field changed."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, LOAN_FIELDS, LOAN_ID

DAY = 86_400_000_000
FIELD_GROUPS = 6


def with_lookalikes(
    loans: DataFrame, within_days: int, fields: tuple = LOAN_FIELDS, keep: Callable[[DataFrame], DataFrame] = lambda ids: ids
) -> DataFrame:
    """The loans that may repeat another: all that do, and a few more.

    Loans that differ in one field agree in all groups of fields but one. So for each group, the loans are sorted by a
    hash of all other fields and by time, and those with a neighbour near in time stay. Only hashes, times and
    ids are shuffled, for one group after another when ``keep`` writes the ids found.
    """
    ids = []
    for group in range(FIELD_GROUPS):
        others = [c for c in fields if c not in fields[group::FIELD_GROUPS]]
        keyed = loans.select(LOAN_ID, F.unix_micros(APPLICATION_TS).alias("at"), F.xxhash64(*others).alias("others"))
        in_time, at = Window.partitionBy("others").orderBy("at"), F.col("at")
        gap = F.least(at - F.lag("at").over(in_time), F.lead("at").over(in_time) - at)
        ids.append(keep(keyed.withColumn("gap", gap).where(F.col("gap") <= within_days * DAY).select(LOAN_ID)))
    near = reduce(DataFrame.unionByName, ids).alias("near")
    return loans.alias("loans").join(near, F.col(f"loans.{LOAN_ID}").eqNullSafe(F.col(f"near.{LOAN_ID}")), "left_semi")


def suspected_repeats(
    loans: DataFrame, within_days: int = 30, fields: tuple = LOAN_FIELDS, keep: Callable[[DataFrame], DataFrame] = lambda ids: ids
) -> DataFrame:
    """Pairs of loans applied for within ``within_days`` of each other that differ in at most one field.

    Two such loans agree in all fields but one, so for each field the loans are matched by a digest of the others,
    and only within neighbouring periods of ``within_days``. Every match is a result or lies up to one
    period too far apart. ``differing_field`` is null for loans alike in all fields. ``keep`` writes an intermediate
    table and reads it back.
    """
    # Null is a value of its own here, and JSON leaves null fields out.
    digests = [F.md5(F.to_json(F.struct(*[c for c in fields if c != left_out]))) for left_out in fields]
    keyed = with_lookalikes(loans, within_days, fields, keep).select(
        LOAN_ID,
        F.unix_micros(APPLICATION_TS).alias("at"),
        F.md5(F.to_json(F.struct(*fields))).alias("whole"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("field"), d.alias("others")) for i, d in enumerate(digests)])).alias("_k"),
    ).select(LOAN_ID, "at", "whole", "_k.*", F.floor(F.col("at") / F.lit(within_days * DAY)).alias("period"))
    later = keyed.alias("later")
    earlier = keyed.withColumn("period", F.explode(F.array("period", F.col("period") + 1))).alias("earlier")
    in_order = F.struct("earlier.at", f"earlier.{LOAN_ID}") < F.struct("later.at", f"later.{LOAN_ID}")
    near = F.col("later.at") - F.col("earlier.at") <= within_days * DAY
    # Loans alike in every field match under each of them, and are taken once.
    alike = F.col("earlier.whole") == F.col("later.whole")
    same_key = reduce(lambda a, b: a & b, [F.col(f"earlier.{c}") == F.col(f"later.{c}") for c in ("field", "others", "period")])
    pairs = earlier.join(later, same_key & in_order & near & (~alike | (F.col("later.field") == 0)))
    names = F.array(*map(F.lit, fields))
    return pairs.select(
        F.least(f"earlier.{LOAN_ID}", f"later.{LOAN_ID}").alias(LOAN_ID),
        F.greatest(f"earlier.{LOAN_ID}", f"later.{LOAN_ID}").alias("repeat_loan_id"),
        F.when(~alike, F.get(names, F.col("later.field"))).alias("differing_field"),
    )
