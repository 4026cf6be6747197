"""Current loan versions and servicing outcomes.

A loan can be delivered several times: exact re-sends and later corrections.
The current book keeps, per ``loan_id``, the record with the greatest
``received_at``. Aggregating a struct that starts with ``received_at`` picks it
in one hash-partitioned pass, with a map-side partial aggregate, so neither the
input order nor a hot key changes the result or the plan shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lendscope.columns import LOAN_ID, RECEIVED_AT
from lendscope.functions import nan_to_null


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floats:
        return df
    return df.withColumns({c: nan_to_null(c) for c in floats})


def latest_by(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col`` (ties broken by the other fields)."""
    others = [c for c in df.columns if c not in (key, order_col)]
    picked = df.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def latest_loan_versions(book: DataFrame) -> DataFrame:
    """The current book: one row per loan_id, its newest delivery, NaN read as null."""
    return latest_by(nan_as_null(book), LOAN_ID, RECEIVED_AT)


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per loan, the servicing message with the greatest ``observed_at``."""
    return (
        outcomes.groupBy(LOAN_ID)
        .agg(F.max(F.struct("observed_at", "loan_status")).alias("_o"))
        .select(LOAN_ID, F.col("_o.loan_status").alias("outcome_status"), F.col("_o.observed_at").alias("outcome_observed_at"))
    )


MERGED_STATUS_COLUMNS = (LOAN_ID, "loan_status", "status_source", "status_observed_at")


def apply_outcomes(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The current book with each loan's latest observed status, if any, and where and when it was observed."""
    joined = current.join(latest_outcomes(outcomes), LOAN_ID, "left")
    has_outcome = F.col("outcome_observed_at").isNotNull()
    status = F.when(has_outcome, F.col("outcome_status")).otherwise(F.col("loan_status"))
    return joined.select(
        *[status.alias(c) if c == "loan_status" else F.col(c) for c in current.columns],
        F.when(has_outcome, F.lit("outcome")).otherwise(F.lit("book")).alias("status_source"),
        F.col("outcome_observed_at").alias("status_observed_at"),
    )


def merge_loan_outcomes(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status per current loan: its latest outcome if any, else the book's own status."""
    return apply_outcomes(current.select(LOAN_ID, "loan_status"), outcomes).select(*MERGED_STATUS_COLUMNS)


def orphan_outcomes(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Servicing messages about loans the book never carried, aggregated per loan.

    Catalyst pushes the anti join below the per-loan aggregate; the join's
    shuffle by ``loan_id`` then also serves the aggregate, so both sides are
    shuffled once (or the book's ids are broadcast when measured small).
    """
    per_loan = outcomes.groupBy(LOAN_ID).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return per_loan.join(book.select(LOAN_ID), LOAN_ID, "left_anti")
