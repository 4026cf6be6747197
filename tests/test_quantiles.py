"""Exact quantiles by histogram refinement against numpy, with tiny bins to force many passes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lendscope.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_refinement_matches_numpy(spark, seed):
    rng = random.Random(seed)
    values = [rng.random() ** 3 for _ in range(700)] + [0.5] * 40 + [None] * 5 + [1e-9, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    qs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = exact_quantiles(df, "p", qs, bins=4, max_collect=8)
    arr = np.array([v for v in values if v is not None])
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(arr, q)), rel=1e-12, abs=1e-15)


def test_single_repeated_value_and_empty(spark):
    df = spark.createDataFrame([(2.0,)] * 50, "p double")
    assert exact_quantiles(df, "p", (0.5,), bins=4, max_collect=4) == {0.5: 2.0}
    empty = spark.createDataFrame([(None,)], "p double")
    assert exact_quantiles(empty, "p", (0.5,)) == {0.5: None}
