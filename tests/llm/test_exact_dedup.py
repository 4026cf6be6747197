"""Groups of equal texts against comparing them in Python, and the coding of fingerprints."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from lendscope.llm import exact_dedup, golomb
from lendscope.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string, row long, owner string"
TEXTS = [None, "", " \t\n", "a b", "ab", "a b", "a  b", "A b", "é", "é", "x" * 200_000, " " + "x" * 200_000, "x" * 199_999 + "y", "alone"]


def expected_rows(rows):
    """The result as tuples, from all texts at once."""
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is None, doc or 0, doc))
    found = []
    for text, members in groups.items():
        members.sort(key=lambda m: m[:3])
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(doc, members[0][3], len(members), i == 0, digest) for i, (*_, doc) in enumerate(members)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    repeated = [(100 + i, "the same text" + " " * (i % 3)) for i in range(900)]
    return [*enumerate(TEXTS), *repeated, *((1000 + i, f"text {i // 2}") for i in range(400)), (None, "ab"), (None, "ab"), (3, "a b")]


@pytest.mark.parametrize("large_share", [exact_dedup.LARGE_SHARE, 0.5])
def test_groups_equal_comparing_all_texts(spark, monkeypatch, rows, large_share):
    monkeypatch.setattr(exact_dedup, "LARGE_SHARE", large_share)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(7)
    found = exact_duplicates(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected_rows(rows)


def test_different_texts_with_one_fingerprint_stay_apart(spark, rows):
    """With three bits for a fingerprint nearly every text is suspected, and only bytes tell texts apart."""
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(3)
    assert sorted(map(tuple, exact_duplicates(docs, fingerprint_bits=3).collect()), key=str) == expected_rows(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 7, 5_000])
def test_coded_values_come_back(count):
    low, high = 1 << 40, 1 << 44
    values = np.unique(np.random.default_rng(count).integers(low, high, count))
    unary, rest = golomb.encode(values, low, high)
    assert golomb.decode(len(values), unary, rest, low, high).tolist() == values.tolist()
    # Near the least size for that many values: their range's share in bits, and two more.
    assert 8 * (len(unary) + len(rest)) <= len(values) * (np.log2((high - low) / max(1, count)) + 3) + 16
