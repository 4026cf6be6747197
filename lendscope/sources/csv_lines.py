"""Ingest originators' CSV files delivered as one row per text line.

Each file's first line is its header; columns are mapped by the normalised
header names, not by position, because originators order them differently.
Data lines are checked and split with quote-aware regular expressions that
stay inside Spark's generated code. A line is read only if it is a sequence of
exactly twelve well-formed fields; every other non-empty line is quarantined
with a reason.

Scale: lines are joined to their file's header on ``file_id``. The header
table has one row per file, so adaptive execution broadcasts it when small;
when it is large, the sort-merge join's skew handling splits a file that
holds an outsized share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, FIELD_TYPES, LOAN_FIELDS, LOAN_ID, ORIGINATOR, RECEIVED_AT
from lendscope.functions import parse_decimal, strip_unicode, whole_number
from lendscope.functions.numbers import DECIMAL_PATTERN

# Spellings of a missing value in a delivered field, compared exactly.
MISSING_FIELD_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# One field, preceded by a comma: a quoted field (doubled quotes inside) or an
# unquoted run without commas or quotes. Possessive quantifiers keep the Java
# matcher from backtracking or recursing per character on very long fields.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
FIELD_PATTERN = rf",({FIELD})"
# A whole line as comma-separated fields, and a whole line of exactly twelve.
WELL_FORMED_LINE = rf"^{FIELD}(?:,{FIELD})*+\z"
LOAN_LINE = rf"^{FIELD}(?:,{FIELD}){{{len(LOAN_FIELDS) - 1}}}\z"
BOM = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def normalize_header_name(raw: Column) -> Column:
    """Strip outer Unicode white space, lower-case, then each space becomes an underscore."""
    return F.regexp_replace(F.lower(strip_unicode(raw)), " ", "_")


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: file_id, position, raw_name, column_name."""
    text = strip_line_end(F.regexp_replace(F.col("line"), f"^{BOM}", ""))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_id", F.posexplode(F.split(text, ",", -1)).alias("_pos", "raw_name"))
        .select(
            "file_id",
            (F.col("_pos") + 1).cast("bigint").alias("position"),
            "raw_name",
            normalize_header_name(F.col("raw_name")).alias("column_name"),
        )
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its normalised column names in order, and whether they map the loan fields."""
    text = strip_line_end(F.regexp_replace(F.col("line"), f"^{BOM}", ""))
    names = F.transform(F.split(text, ",", -1), lambda n: normalize_header_name(n))
    expected = F.array_sort(F.array(*[F.lit(c) for c in LOAN_FIELDS]))
    return lines.where(F.col("line_no") == 1).select(
        "file_id",
        names.alias("header_names"),
        (F.array_sort(names) == expected).alias("header_ok"),
    )


def split_fields(text: Column) -> Column:
    """Raw fields of a line (quotes kept), by the comma-led field pattern."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and each doubled quote becomes one."""
    quoted = field.startswith('"')
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def missing_to_null(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_FIELD_TOKENS), value)


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields, its file's header, and a quarantine reason if unreadable."""
    body = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", strip_line_end(F.col("line")))
        .where(F.col("_text") != "")
    )
    headers = file_headers(lines)
    joined = body.join(headers, "file_id", "left")
    text = F.col("_text")
    reason = (
        F.when(F.col("header_names").isNull(), F.lit("no_header"))
        .when(~F.col("header_ok"), F.lit("header_mismatch"))
        .when(~text.rlike(WELL_FORMED_LINE), F.lit("malformed_quotes"))
        .when(~text.rlike(LOAN_LINE), F.lit("field_count"))
    )
    # Fields are split only for readable lines, once each, after the cheaper whole-line checks.
    fields = F.when(reason.isNull(), F.transform(split_fields(text), unquote))
    return joined.select(
        "file_id",
        "line_no",
        "line",
        fields.alias("fields"),
        "header_names",
        reason.alias("reason"),
    )


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header_names"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def raw_loan_fields(tokenized: DataFrame) -> DataFrame:
    """Readable lines as text: file_id, line_no and the twelve fields, unquoted, by header name."""
    readable = tokenized.where(F.col("reason").isNull())
    return readable.select("file_id", "line_no", *[_field(c).alias(c) for c in LOAN_FIELDS])


def typed_loan_rows(raw: DataFrame) -> DataFrame:
    """Typed raw loans: missing tokens become null, numbers parse as plain decimals.

    Each step is its own projection, so every regular expression runs once per
    field: a value used twice by the next step is not re-derived inside it.
    """
    numeric = [c for c in LOAN_FIELDS if FIELD_TYPES[c] != "string"]
    present = raw.select("file_id", "line_no", *[missing_to_null(F.col(c)).alias(c) for c in LOAN_FIELDS])
    stripped = present.withColumns({c: strip_unicode(F.col(c)) for c in numeric})
    parsed = stripped.withColumns(
        {c: F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double")) for c in numeric}
    )
    return parsed.withColumns(
        {c: whole_number(F.col(c)) for c in numeric if FIELD_TYPES[c] == "bigint"}
    ).select("file_id", "line_no", *LOAN_FIELDS)


def delivered_loans(typed: DataFrame) -> DataFrame:
    """Typed lines as loan records. The files carry no ``loan_id``: it is made of file and line number,
    which ``line_of_loan`` gives back. Numbers outside 31 and 32 bits raise an error."""
    fits = F.col("file_id").between(0, 2**31 - 1) & F.col("line_no").between(0, 2**32 - 1)
    number = F.when(fits, F.shiftleft(F.col("file_id"), 32) + F.col("line_no")).otherwise(
        F.raise_error(F.lit("file_id or line_no is too large to number the loans")).cast("bigint")
    )
    return typed.select(
        number.alias(LOAN_ID),
        F.lit(None).cast("string").alias(ORIGINATOR),
        F.lit(None).cast("timestamp").alias(APPLICATION_TS),
        F.lit(None).cast("timestamp").alias(RECEIVED_AT),
        *LOAN_FIELDS,
    )


def line_of_loan() -> list:
    """The file and line number of a loan numbered by ``delivered_loans``."""
    return [
        F.shiftright(F.col(LOAN_ID), 32).alias("file_id"),
        F.col(LOAN_ID).bitwiseAND(F.lit(2**32 - 1)).alias("line_no"),
    ]


def quarantined_lines(tokenized: DataFrame) -> DataFrame:
    return tokenized.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def numeric_field_values(raw: DataFrame) -> DataFrame:
    """One row per readable line and numeric field: the raw text and its parsed value."""
    numeric = [c for c in LOAN_FIELDS if FIELD_TYPES[c] != "string"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in numeric])
    exploded = raw.select("file_id", "line_no", F.inline(pairs))
    return exploded.withColumn("parsed_value", parse_decimal(missing_to_null(F.col("raw_value"))))


def reconcile_row_counts(files: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Declared against read rows per delivered file, files without lines included."""
    per_file = tokenized.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("parsed_rows"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("quarantined_lines"),
    )
    joined = files.select("file_id", "file_name", "declared_rows").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "file_id",
        "file_name",
        "declared_rows",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("parsed_rows", zero).alias("parsed_rows"),
        F.coalesce("quarantined_lines", zero).alias("quarantined_lines"),
    )
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("no_manifest"))
        .when(F.col("parsed_rows") == F.col("declared_rows"), F.lit("match"))
        .when(F.col("parsed_rows") < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return out.withColumn("status", status).orderBy("file_id")
