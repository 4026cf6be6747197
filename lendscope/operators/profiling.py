"""Data checks returned as tables: shapes, missing values, duplicates, label counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lendscope.operators.quantiles import exact_quantiles


def table_shape(stages: list) -> DataFrame:
    """One row per (stage name, frame): row count, column count and names in order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in stages
    ]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, stage: str) -> DataFrame:
    """Missing values per column (NaN counts as missing), in one aggregate, then unpivoted."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c):
        cond = F.col(c).isNull() | F.isnan(F.col(c)) if c in floats else F.col(c).isNull()
        return F.count_if(cond).cast("bigint")

    counts = df.agg(*[missing(c).alias(c) for c in df.columns])
    return counts.select(
        F.lit(stage).alias("stage"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])),
    )


def duplicate_rows(df: DataFrame, cols: list | None = None, scope: str = "rows") -> DataFrame:
    """Rows beyond the first in each set of rows equal in ``cols`` (null equals null, NaN equals NaN)."""
    cols = list(cols or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
        .select(F.lit(scope).alias("scope"), "duplicate_rows")
    )


def value_counts(df: DataFrame, col: str, name: str = "loans") -> DataFrame:
    """Non-null frequencies, largest first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def describe_numeric(df: DataFrame, col: str, reuse=None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of the non-null values.

    The quartiles come from histogram refinement over the (materialised)
    column, so a continuous column of any size is never gathered in one task.
    """
    values = df.where(F.col(col).isNotNull()).select(col)
    if reuse is not None:
        values = reuse(values)
    quartiles = exact_quantiles(values, col, (0.25, 0.5, 0.75))
    return values.agg(
        F.count(F.col(col)).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).cast("double").alias("min"),
        F.lit(quartiles[0.25]).cast("double").alias("p25"),
        F.lit(quartiles[0.5]).cast("double").alias("p50"),
        F.lit(quartiles[0.75]).cast("double").alias("p75"),
        F.max(col).cast("double").alias("max"),
    )
