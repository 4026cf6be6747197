"""Shards of equal size, whole and without gaps."""

from __future__ import annotations

import random

import pytest

from lendscope.llm.sharding import shard_documents

DOCS = "doc_id long, text string, shard string"


@pytest.mark.parametrize("range_bytes", [1 << 40, 20_000, 500])
def test_sizes_are_near_equal_and_slots_gapless(spark, monkeypatch, range_bytes):
    monkeypatch.setattr("lendscope.llm.sharding.RANGE_BYTES", range_bytes)
    draw = random.Random(6)
    rows = [(i, "é" * int(draw.paretovariate(1.1) * 50) if draw.random() < 0.9 else "same text", "x") for i in range(2_000)]
    rows = [(i, t[:12_000], s) for i, t, s in rows] + [(None, None, None), (None, None, None), (5, "", "y")]
    found = shard_documents(spark.createDataFrame(rows, DOCS), 7).collect()
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in found:
        assert r["size"] == 16 + len((r["text"] or "").encode())
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 7


def test_empty_and_tiny_tables(spark):
    assert shard_documents(spark.createDataFrame([], DOCS), 4).count() == 0
    found = shard_documents(spark.createDataFrame([(1, "a", "z")], DOCS), 4).collect()
    assert [(r["doc_id"], r["slot"]) for r in found] == [(1, 0)]


def test_callers_columns_come_back_as_they_were(spark):
    names = ["key", "_key", "heavy", "range", "first", "inside", "row"]
    rows = [(i, "a" * i, *range(i, i + len(names))) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    found = shard_documents(docs, 3)
    assert found.columns == [*docs.columns, "size", "shard", "slot"]
    assert sorted(tuple(r)[:-3] for r in found.collect()) == rows
