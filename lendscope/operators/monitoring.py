"""Portfolio and data-feed monitoring: roll rates between servicing states, sender data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import LOAN_ID


def utc_month(ts_col: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col) if isinstance(ts_col, str) else ts_col) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def roll_rate_matrix(outcomes: DataFrame) -> DataFrame:
    """Share of loans moving from each month-end status to the next month's status.

    A loan's month-end status is its last observation in the month. Transitions
    count pairs of consecutive calendar months in which the loan was observed.
    The window runs per loan over its few observed months, so no task holds
    more than one loan's history.
    """
    month_end = outcomes.groupBy(LOAN_ID, utc_month("observed_at").alias("month")).agg(
        F.max(F.struct("observed_at", "loan_status")).alias("_last")
    )
    per_loan = Window.partitionBy(LOAN_ID).orderBy("month")
    steps = month_end.select(
        LOAN_ID,
        "month",
        F.col("_last.loan_status").alias("from_status"),
        F.lead("month").over(per_loan).alias("next_month"),
        F.lead(F.col("_last.loan_status")).over(per_loan).alias("to_status"),
    ).where(F.col("next_month") == F.add_months(F.col("month"), 1))
    counts = steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    # The share's window runs over the few (from, to) pairs, not the loans.
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status"))
    ).orderBy("from_status", "to_status")


def originator_file_quality(files: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Per originator: files, re-sends, lines read and quarantined, short and unmanifested files.

    The originator is read from the delivered file name (``..._or12345_...``).
    """
    code = F.regexp_extract(F.col("file_name"), r"_or([0-9]+)_", 1)
    named = files.select("file_id", "file_name", F.when(code != "", F.concat(F.lit("OR-"), code)).alias("originator_code"))
    per_file = reconciliation.select("file_id", "data_lines", "parsed_rows", "quarantined_lines", "status").join(
        named, "file_id"
    )
    grouped = (
        per_file.where(F.col("originator_code").isNotNull())
        .groupBy("originator_code")
        .agg(
            F.count(F.lit(1)).alias("files"),
            (F.count(F.lit(1)) - F.count_distinct("file_name")).alias("resent_files"),
            F.sum("data_lines").cast("bigint").alias("data_lines"),
            F.sum("parsed_rows").cast("bigint").alias("parsed_rows"),
            F.sum("quarantined_lines").cast("bigint").alias("quarantined_lines"),
            F.count_if(F.col("status") == "short").cast("bigint").alias("short_files"),
            F.count_if(F.col("status") == "no_manifest").cast("bigint").alias("no_manifest_files"),
        )
    )
    return grouped.withColumn(
        "quarantine_share", F.try_divide(F.col("quarantined_lines").cast("double"), F.col("data_lines").cast("double"))
    ).orderBy(F.desc_nulls_last("quarantine_share"), "originator_code")


def score_drift_by_month(scored: DataFrame) -> DataFrame:
    """Per UTC application month: scored loans, mean probability, share at 0.5 or more, actual rate, pending loans."""
    p = F.col("predicted_default_probability")
    return (
        scored.groupBy(utc_month("application_ts").alias("application_month"))
        .agg(
            F.count(p).alias("scored_loans"),
            F.avg(p).alias("average_predicted_default_probability"),
            F.try_divide(F.count_if(p >= F.lit(0.5)).cast("double"), F.count(p).cast("double")).alias(
                "high_probability_share"
            ),
            F.avg("default_flag").alias("actual_default_rate"),
            F.count_if(F.col("default_flag").isNull()).cast("bigint").alias("pending_loans"),
        )
        .orderBy("application_month")
    )
