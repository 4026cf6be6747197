"""The cleaning stage: de-duplication, tidying, imputation, filtering, capping, flags.

The steps run in a fixed order because each statistic is taken at a
particular point: group medians after de-duplication and before the age
filter, caps after the age filter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import (
    AGE_RANGE,
    CAP_QUANTILE,
    CATEGORY_FIELDS,
    HIGH_INTEREST_RATE,
    HIGH_LOAN_TO_INCOME,
    LOAN_FIELDS,
    LOAN_ID,
    UNKNOWN,
)
from lendscope.functions import is_missing_text, normalize_category
from lendscope.operators.quantiles import approx_quantile, exact_quantile, scalar_row

IMPUTED_FIELDS = ("person_emp_length", "loan_int_rate")
CAPPED_FIELDS = (("person_income", "person_income_capped", "income_cap"), ("loan_amnt", "loan_amnt_capped", "amount_cap"))
GRADE_KEY = "_grade_key"


def dedupe_loan_rows(current: DataFrame, fields: tuple = LOAN_FIELDS) -> DataFrame:
    """One loan per set of loans equal in all borrower and loan fields: the smallest loan_id.

    Nulls group together and text compares exactly, so this runs before any
    normalising. The minimum of a struct led by ``loan_id`` keeps that loan's
    other columns in the same aggregate, with a map-side partial step that also
    absorbs very large sets.
    """
    others = [c for c in current.columns if c not in fields and c != LOAN_ID]
    kept = current.groupBy(*fields).agg(F.min(F.struct(LOAN_ID, *others)).alias("_first"))
    return kept.select(*fields, *[F.col(f"_first.{c}").alias(c) for c in [LOAN_ID, *others]]).select(*current.columns)


def normalize_categories(df: DataFrame, cols: tuple = CATEGORY_FIELDS) -> DataFrame:
    """Strip outer Unicode white space and upper-case the categorical fields."""
    return df.withColumns({c: normalize_category(c) for c in cols})


def grade_group(col: str = "loan_grade"):
    """Normalised grade with every missing spelling folded into one null group."""
    c = F.col(col)
    return F.when(~is_missing_text(c), c)


@dataclass
class Imputation:
    """The imputed frame with the statistics it used."""

    frame: DataFrame
    group_medians: DataFrame
    overall_medians: dict


def impute_grade_medians(
    df: DataFrame, cols: tuple = IMPUTED_FIELDS, by: str = "loan_grade", keep: Callable[[DataFrame], DataFrame] = lambda medians: medians
) -> Imputation:
    """Fill nulls with the grade's median, then what is left with the column's median after that fill.

    The per-grade medians are a small aggregate joined back on the grade. When
    ``keep`` writes them as a table, Spark knows their size before the join and
    broadcasts them without first shuffling the loans by grade. The overall
    medians are two numbers, collected once and inlined.
    """
    keyed = df.withColumn(GRADE_KEY, grade_group(by))
    medians = keep(
        keyed.groupBy(F.col(GRADE_KEY).alias("_median_key")).agg(*[F.median(c).alias(f"_median_{c}") for c in cols])
    )
    joined = keyed.join(medians, keyed[GRADE_KEY].eqNullSafe(medians["_median_key"]), "left")
    group_filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols}).select(
        *df.columns
    )
    overall = scalar_row(group_filled.agg(*[F.median(c).alias(c) for c in cols]))
    filled = group_filled.withColumns(
        {c: F.coalesce(F.col(c), F.lit(overall.get(c)).cast("double")) for c in cols}
    )
    return Imputation(filled, medians, overall)


def approx_grade_medians(df: DataFrame, cols: tuple = IMPUTED_FIELDS, by: str = "loan_grade", rank_error: float = 0.01) -> DataFrame:
    """Per-grade medians within a rank error, from mergeable sketches (no exact value map)."""
    names = {"person_emp_length": "emp_length_median", "loan_int_rate": "int_rate_median"}
    return df.groupBy(F.coalesce(grade_group(by), F.lit(UNKNOWN)).alias(by)).agg(
        *[approx_quantile(c, 0.5, rank_error).alias(names.get(c, f"{c}_median")) for c in cols]
    )


def fill_unknown_categories(df: DataFrame, cols: tuple = CATEGORY_FIELDS) -> DataFrame:
    """Missing spellings of the categorical fields become UNKNOWN."""
    return df.withColumns({c: F.when(is_missing_text(F.col(c)), F.lit(UNKNOWN)).otherwise(F.col(c)) for c in cols})


def filter_age_range(df: DataFrame, col: str = "person_age", bounds: tuple = AGE_RANGE) -> DataFrame:
    """Keep lo <= age <= hi; a null age is dropped. Pushed into the scan when possible."""
    lo, hi = bounds
    return df.where(F.col(col).between(lo, hi))


@dataclass
class Capping:
    frame: DataFrame
    caps: dict


def cap_income_and_amount(
    df: DataFrame, fields: tuple = CAPPED_FIELDS, q: float = CAP_QUANTILE, measured: DataFrame | None = None
) -> Capping:
    """Add ``<col>_capped``: the value, or the exact q-quantile when above it. Originals stay.

    ``measured``, when given, holds the same loans by a cheaper plan and is read for the quantiles.
    """
    caps = scalar_row((measured if measured is not None else df).agg(*[exact_quantile(src, q).alias(cap) for src, _, cap in fields]))
    capped = df.withColumns(
        {
            out: F.when(F.col(src) > F.lit(caps.get(cap)), F.lit(caps.get(cap)).cast("double")).otherwise(
                F.col(src).cast("double")
            )
            for src, out, cap in fields
        }
    )
    return Capping(capped, caps)


def approx_caps(df: DataFrame, fields: tuple = CAPPED_FIELDS, q: float = CAP_QUANTILE, rank_error: float = 0.001) -> DataFrame:
    """The q-quantile caps within a rank error, from mergeable sketches."""
    return df.agg(*[approx_quantile(src, q, rank_error).alias(cap) for src, _, cap in fields])


def risk_indicator_flags(df: DataFrame) -> DataFrame:
    """default_flag copies loan_status; three 0/1 indicators are 0 on null input."""

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return df.withColumns(
        {
            "default_flag": F.col("loan_status").cast("bigint"),
            "high_loan_to_income_flag": flag(F.col("loan_percent_income") >= F.lit(HIGH_LOAN_TO_INCOME)),
            "previous_default_flag": flag(F.col("cb_person_default_on_file") == F.lit("Y")),
            "high_interest_flag": flag(F.col("loan_int_rate") >= F.lit(HIGH_INTEREST_RATE)),
        }
    )
