"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import inspect
import random

import numpy as np
import pytest

from lendscope.llm.components import connected_components
from lendscope.llm.near_dedup import drop_near_duplicates, near_duplicates, overlaps

DOCS = "doc_id long, text string, _gone int"


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(rows, width, percent):
    sets = [(doc, shingles(text, width)) for doc, text, *_ in rows]
    label = {doc: doc for doc, _ in sets}
    for a, first in sets:
        for b, second in sets:
            if a != b and first and second and 100 * len(first & second) >= percent * len(first | second):
                low, high = sorted((label[a], label[b]))
                label = {doc: low if x == high else x for doc, x in label.items()}
    return label


def made_up_texts(seed, families=12):
    """Texts in families of edited copies, with chains whose ends do not match each other."""
    draw = random.Random(seed)
    rows = []
    for _ in range(families):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([1, 2, 3, 20, 80, 200]))]
        for _ in range(draw.choice([1, 2, 6, 15])):
            rows.append(" ".join(words))
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                words[draw.randrange(len(words))] = f"x{draw.randint(0, 10**6)}"
    draw.shuffle(rows)
    return [(i, text, i) for i, text in enumerate(rows)]


def test_defaults_miss_hardly_any_pair():
    default = {name: p.default for name, p in inspect.signature(near_duplicates).parameters.items()}
    values, rows = 2 * default["permutations"], default["rows_per_band"]
    assert (1 - (default["min_percent"] / 100) ** rows) ** (values // rows) < 1e-6


@pytest.mark.parametrize(("width", "percent", "rows_per_band"), [(3, 85, 5), (5, 80, 4)])
def test_groups_match_all_pairs(spark, width, percent, rows_per_band):
    rows = made_up_texts(width)
    rows += [(1000, None, 0), (1001, "", 0), (1002, " \n\t", 0), (1003, "Only Two", 0), (1004, "only  two\n", 0), (1005, "x " * 30_000, 0)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=width, min_percent=percent, rows_per_band=rows_per_band).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(rows, width, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {doc: len(shingles(text, width)) for doc, text, _ in rows}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text, 1), (3, text + " more", 2), (3, text + " more", 3), (None, text, 4), (None, text, 5), (9, None, 6), (9, "other words here now then", 7)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r["_gone"] for r in kept if r["doc_id"] != 3) == [4, 5, 6, 7]
    assert len([r for r in kept if r["doc_id"] == 3]) == 1
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_blocks_of_a_large_group_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr("lendscope.llm.near_dedup.BLOCK_SETS", 4)
    base = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]]), 0) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=3, min_percent=85).collect()
    assert {r["component_id"] for r in found} == {0}


def test_overlaps_counts_shared_values():
    sets = [np.unique(np.random.default_rng(i).integers(0, 50, 30).astype(np.uint64)) for i in range(12)]
    expected = np.array([[len(np.intersect1d(a, b)) if a is not b else 0 for b in sets] for a in sets])
    assert (overlaps(sets) == expected).all()
    left = np.arange(12) < 5
    assert (overlaps(sets, left) == expected * (left[:, None] != left[None, :])).all()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 150)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {i: 0 for i in range(61)} | {150: 150, 200: 150}
