"""Compare Spark results with DuckDB results as canonical, order-free row sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("loan_book", "loan_outcomes", "loan_files", "loan_csv_lines")


def canon(value, digits: int = 12):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, int):
        return canon(float(value), digits)
    return value


def canon_rows(rows) -> list:
    """Rows as canonical tuples, sorted by a coarsely rounded key so float noise cannot reorder them."""
    full = [tuple(canon(v) for v in r) for r in rows]
    return sorted(full, key=lambda r: repr(tuple(canon(v, 6) for v in r)) + repr(r))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    names, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = canon_rows(spark_df.collect())
    want = canon_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not same_value(g, w)]
    assert not mismatches, mismatches[:3]
