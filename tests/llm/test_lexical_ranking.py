"""Ranked documents against scoring every document for every item in Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lendscope.llm import lexical_ranking
from lendscope.llm.lexical_ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, score int"

DOCUMENTS = [
    None, "", "?!", "The cat sat on the mat.", "the cat, the CAT; the-cat!", "a cat_a 'cat'", "café au lait", "CAFÉ au lait", "日本語 の テキスト",
    "cat" * 5_000, "cat " * 20_000, "one two three", "one two three", "one two", "two\x00one\x7fthree", "a1b2 c3", "İstanbul ǅ", "dog " * 30 + "cat",
]
QUESTIONS = [(1, "Cat cat mat"), (2, "café"), (3, "日本語"), (4, "one two three four"), (5, None), (6, "..."), (7, "absent"), (7, "a1b2"), (-3, "the a dog")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    held = [c for _, c in counts if c]
    n_docs, n_terms = len(held), sum(c.total() for c in held)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1))) for t in words}
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("group_bytes", [lexical_ranking.GROUP_BYTES, 10])
@pytest.mark.parametrize("k", [2, 50])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, k, group_bytes):
    monkeypatch.setattr(lexical_ranking, "GROUP_BYTES", group_bytes)
    docs = [*enumerate(DOCUMENTS), *((100 + i, f"cat number {i % 7}") for i in range(60)), (None, "cat")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(5)
    items = spark.createDataFrame([*((*q, 0) for q in QUESTIONS), (None, "cat", 0)], ITEMS)
    found = rank_documents(frame, items, k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, QUESTIONS, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "cat", "")], DOCS), spark.createDataFrame([(1, "cat", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1
