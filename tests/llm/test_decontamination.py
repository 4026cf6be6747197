"""Benchmark passages in made-up documents, as they are and edited."""

from __future__ import annotations

import random

import numpy as np

from lendscope.llm.decontamination import benchmark_passages, drop_contaminated, smith_waterman

DOCS = "doc_id long, text string, item_id int"


def test_finds_exact_and_edited_copies_and_leaves_clean_documents(spark):
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randint(0, 300)}" for _ in range(n)]
    items = [(i, " ".join(words(40))) for i in range(20)] + [(90, None), (91, ""), (92, "two words")]
    rows, expected = [(900, None, 0), (901, "", 0), (902, "Two words.", 0), (903, "not two words", 0)], {(902, 92)}
    for doc in range(60):
        text = words(300)
        if doc % 3 == 0:
            item = draw.randrange(20)
            copy = items[item][1].upper().split()
            for _ in range(0 if doc % 2 else 6):
                copy[draw.randrange(len(copy))] = "edited"
            if doc % 4 == 0:
                del copy[10:12]
            text[100:100] = [w + "," for w in copy]
            expected.add((doc, item))
        rows.append((doc, " ".join(text), 0))
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(docs, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert all(95 <= r["first_word"] <= 105 and 130 <= r["last_word"] <= 142 for r in found if r["doc_id"] < 900)
    kept = drop_contaminated(docs, tests)
    assert {r["doc_id"] for r in kept.collect()} == {doc for doc, *_ in rows} - {doc for doc, _ in expected}
    assert kept.columns == docs.columns
    assert benchmark_passages(docs, tests.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), tests).count() == 0


def test_finds_copies_with_edits_all_over(spark):
    draw = random.Random(6)
    items = [(i, " ".join(f"w{draw.randint(0, 5000)}" for _ in range(36))) for i in range(40)]
    rows = []
    for item, text in items:
        for every in (4, 6):
            copy = ["edited" if i % every == every - 1 else w for i, w in enumerate(text.split())]
            rows.append((item * 10 + every, " ".join(["before"] * 50 + copy + ["after"] * 50), 0))
        # Many words added behind the only three that are left in a row.
        spread = text.split()[:3] + [w for word in text.split()[3:] for w in (word, "added")][:-20]
        rows.append((item * 10, " ".join(spread), 0))
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_passages(docs, tests, min_score=0.4).collect()}
    assert set(found) == {(doc, doc // 10) for doc, *_ in rows}
    assert all(found[i * 10 + 4, i] == (2 * 27 - 8) / 72 for i in range(40))


def test_finds_copies_in_any_script_and_punctuation(spark):
    items = [
        (1, "The \"quick\" brown fox - it's said - jumps over the lazy dog"),
        (2, "ÉTÉ À LA PLAGE AVEC DES AMIS ÉLOIGNÉS"),
        (3, "日本の首都はどこですか。答えは東京です。"),
        (None, "an item that has no id of its own"),
    ]
    rows = [
        (1, "Intro. The “quick” brown fox — it’s said — jumps over the lazy dog… End", 0),
        (2, "un été à la plage avec des amis éloignés", 0),
        (3, "問題:日本の首都はどこですか?答えは、東京です", 0),
        (None, "here is an item that has no id of its own", 0),
        (5, "the lazy dog sleeps; 東京は大きい; à la carte", 0),
        (6, "so long " * 300_000 + items[0][1], 0),
    ]
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_passages(docs, tests).collect()}
    assert found == {(1, 1): 1.0, (2, 2): 1.0, (3, 3): 1.0, (None, None): 1.0, (6, 1): 1.0}


def test_equals_aligning_all_pairs(spark):
    draw = random.Random(8)
    words = lambda n: [f"w{min(draw.randint(0, 60), draw.randint(0, 60))}" for _ in range(n)]
    items = [(i, " ".join(words(draw.randint(4, 30)))) for i in range(30)]
    rows = []
    for doc in range(80):
        copy = [w for w in items[draw.randrange(30)][1].split() if draw.random() > 0.1]
        rows.append((doc, " ".join(words(draw.randint(0, 80)) + copy + words(20)), 0))
    code = lambda text: np.array([int(w[1:]) for w in text.split()])
    expected = {}
    for doc, text, _ in rows:
        for item, pattern in items:
            score = smith_waterman(code(pattern), code(text))[0] / 2 / len(pattern.split())
            shared = {tuple(pattern.split()[i : i + 3]) for i in range(len(pattern.split()) - 2)}
            if score >= 0.6 and shared & {tuple(text.split()[i : i + 3]) for i in range(len(text.split()) - 2)}:
                expected[doc, item] = score
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_passages(docs, tests, min_score=0.6).collect()}
    assert len(expected) >= 60 and found == expected


def test_alignment_matches_the_full_table():
    draw = np.random.default_rng(5)
    for _ in range(50):
        pattern, words = draw.integers(0, 4, draw.integers(1, 12)), draw.integers(0, 4, draw.integers(1, 30))
        table = np.zeros((len(pattern) + 1, len(words) + 1), int)
        for i, a in enumerate(pattern):
            for j, b in enumerate(words):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a == b else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert smith_waterman(pattern, words)[0] == table.max()
