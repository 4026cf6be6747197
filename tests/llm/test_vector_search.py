"""Exact search against scoring all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lendscope.llm.vector_search import quantised, top_inner_products


@pytest.mark.parametrize("sample", [2_000, 1])
def test_matches_scoring_all_pairs(spark, monkeypatch, sample):
    """With a sample of one vector, other lengths than its own have no pivots from it."""
    monkeypatch.setattr("lendscope.llm.vector_search.BLOCK_ROWS", 50)
    monkeypatch.setattr("lendscope.llm.vector_search.PIVOT_SAMPLE", sample)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 8).tolist()) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 460)]
    rows += [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (600, [math.inf] * 8), *((700 + i, draw.normal(0, 0.2, 3).tolist()) for i in range(150)), (7, [0.1] * 8), (0, [0.3] * 8)]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 1024)
    found = top_inner_products(vectors, "vec_id % 20 = 0", k=10).collect()
    whole = [(i, np.array([math.floor(1024 * x) for x in v])) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (query, vector) in enumerate(whole):
        if query % 20 == 0:
            scores = sorted((-int(v @ vector), i) for j, (i, v) in enumerate(whole) if j != at and len(v) == len(vector))
            expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert top_inner_products(vectors, "true").count() == 0
