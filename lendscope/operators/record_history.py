"""Every version of each loan's record with the period in which it was valid, kept as a table that later deliveries join.

The table also holds when each version was delivered, so a record that arrives late still finds its place between
the versions around it. It is partitioned by a hash of the loan, and a delivery rewrites only the
partitions that its loans fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.columns import BOOK_COLUMNS, LOAN_ID, RECEIVED_AT
from lendscope.operators.versions import nan_as_null

RECORD_FIELDS = tuple(c for c in BOOK_COLUMNS if c not in (LOAN_ID, RECEIVED_AT))
INTERVAL_COLUMNS = (LOAN_ID, "version_no", "valid_from", "valid_to") + RECORD_FIELDS
DELIVERIES = "received_times"
PARTITION = "loan_group"


def record_intervals(records: DataFrame) -> DataFrame:
    """One row per run of equal successive records of a loan, with the times at which they were received."""
    distinct = nan_as_null(records).select(*BOOK_COLUMNS).dropDuplicates([LOAN_ID, RECEIVED_AT])
    in_order = Window.partitionBy(LOAN_ID).orderBy(RECEIVED_AT)
    fields = F.struct(*RECORD_FIELDS)
    changed = distinct.withColumn("_changed", (~fields.eqNullSafe(F.lag(fields).over(in_order))).cast("bigint"))
    numbered = changed.withColumn("version_no", F.sum("_changed").over(in_order))
    versions = numbered.groupBy(LOAN_ID, "version_no").agg(
        F.min(RECEIVED_AT).alias("valid_from"), F.first(fields).alias("_fields"), F.array_sort(F.collect_list(RECEIVED_AT)).alias(DELIVERIES)
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(LOAN_ID).orderBy("version_no"))
    return versions.select(LOAN_ID, "version_no", "valid_from", valid_to.alias("valid_to"), "_fields.*", DELIVERIES)


def merge_records(history: DataFrame, records: DataFrame) -> DataFrame:
    """The intervals of ``history`` with further records in their places, whatever order they arrive in."""
    loans = records.select(LOAN_ID).distinct()
    earlier = history.join(loans, LOAN_ID, "left_semi").withColumn(RECEIVED_AT, F.explode(DELIVERIES))
    again = record_intervals(earlier.select(*BOOK_COLUMNS).unionByName(records.select(*BOOK_COLUMNS)))
    return history.join(loans, LOAN_ID, "left_anti").unionByName(again)


def start_history(records: DataFrame, path: str, groups: int = 256) -> None:
    """Write a new history table from ``records``."""
    _grouped(record_intervals(records), groups).write.partitionBy(PARTITION).parquet(path)


def update_history(spark: SparkSession, records: DataFrame, path: str, keep, groups: int = 256) -> None:
    """Merge a delivery into the table; ``keep`` stores the changed partitions until they are in place.

    ``groups`` must be what the table was started with. Merging the same delivery again changes nothing, so an
    interrupted update is repeated.
    """
    touched = [r[0] for r in _grouped(records, groups).select(PARTITION).distinct().collect()]
    history = spark.read.parquet(path).where(F.col(PARTITION).isin(touched)).drop(PARTITION)
    merged = keep(_grouped(merge_records(history, records), groups))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)


def _grouped(df: DataFrame, groups: int) -> DataFrame:
    return df.withColumn(PARTITION, F.pmod(F.xxhash64(LOAN_ID), F.lit(groups)).cast("int"))


def book_at(history: DataFrame, moment) -> DataFrame:
    """The book as it was at ``moment``: one row per loan known by then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(LOAN_ID, *RECORD_FIELDS)
