"""CSV exports for spreadsheet and dashboard tools: a header, no index, UTF-8 with a byte-order mark.

Spark has no ``utf-8-sig`` encoding; naming the first column with a leading
U+FEFF makes every written part start with the same three bytes (EF BB BF).
Spark's CSV reader drops the mark again when it reads the header.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_csv_with_bom(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV with a byte-order mark; ``single_file`` for small summaries only."""
    first, *rest = df.columns
    marked = df.select(F.col(f"`{first}`").alias(BOM + first), *[F.col(f"`{c}`") for c in rest])
    if single_file:
        marked = marked.coalesce(1)
    (
        marked.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_with_header(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headed CSV export back; with ``schema`` the values are typed, else kept as text."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if schema:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def header_names(spark: SparkSession, path: str) -> list:
    """Column names as the reader sees them (the mark must not appear in the first)."""
    return spark.read.option("header", True).csv(path).columns


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed loan CSV files, or folders of them, as typed raw loans.

    Every file's columns are found by its own header: files may order them differently and have others
    besides, and loan fields that a file lacks are null. A file without any loan field raises an error.
    Values are typed as those of delivered CSV lines are.
    """
    from lendscope.columns import LOAN_FIELDS
    from lendscope.sources.csv_lines import normalize_header_name, typed_loan_rows

    loans = spark.createDataFrame([], ", ".join(f"{c} string" for c in LOAN_FIELDS))
    for header, files in _files_by_header(spark, path):
        raw = spark.read.option("header", True).option("escape", '"').csv(files)
        names = [*spark.range(1).select(F.array(*[normalize_header_name(F.lit(c)) for c in raw.columns])).first()[0]]
        known = [c for c in LOAN_FIELDS if c in names]
        if not known:
            raise ValueError(f"no loan field in the header {header!r} of {files[0]}")
        raw = raw.toDF(*[str(i) for i in range(len(names))])
        loans = loans.unionByName(raw.select(*[F.col(str(names.index(c))).alias(c) for c in known]), allowMissingColumns=True)
    unnumbered = [F.lit(None).alias("file_id"), F.lit(None).alias("line_no")]
    return typed_loan_rows(loans.select(*unnumbered, *LOAN_FIELDS)).select(*LOAN_FIELDS)


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """Each header, the first line with text of a file, with the paths of its files."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), place.alias("place"), "value")
    headers = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    # Paths come URL-encoded, and the reader takes some characters of a path for a pattern.
    return [(g["header"], [re.sub(r"([][{}*?\\])", r"\\\1", unquote(f)) for f in g["files"]]) for g in groups]


def loan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files: file_id (the file's path), line_no (1 for its header, ascending) and line."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_id"), place.alias("place"), F.col("value").alias("line"))
    first = lines.groupBy("file_id").agg(F.min("place").alias("first"))
    number = F.when(F.col("place") == F.col("first"), F.lit(1)).otherwise(F.col("place.row") + 2).cast("bigint")
    return lines.join(first, "file_id").select("file_id", number.alias("line_no"), "line")
