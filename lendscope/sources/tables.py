"""Parquet tables of the lending book."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOAN_BOOK = "loan_book"
LOAN_OUTCOMES = "loan_outcomes"
LOAN_FILES = "loan_files"
LOAN_CSV_LINES = "loan_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAN_BOOK)


def read_loan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAN_OUTCOMES)
