"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import numpy as np
import pytest

from lendscope.llm.dom import parse_page
from lendscope.llm.html_extraction import decode, extract_main_text, train_extraction
from lendscope.llm.page_examples import MARK, example_page


@pytest.fixture(scope="module")
def model(spark):
    return train_extraction(spark)


def test_held_out_pages(spark, model):
    sources = [example_page(seed) for seed in range(100_000, 100_300)]
    pages = spark.createDataFrame([(i, s.replace(MARK, "")) for i, s in enumerate(sources)], "page_id int, html string")
    kept = {r["page_id"]: r["text"] for r in extract_main_text(pages, model).collect()}
    found = missed = added = 0
    for i, source in enumerate(sources):
        article = [t.removeprefix(MARK) for _, t in parse_page(source).blocks if t.startswith(MARK)]
        got = kept[i].split("\n") if kept[i] else []
        found, missed, added = found + len(set(article) & set(got)), missed + len(set(article) - set(got)), added + len(set(got) - set(article))
    assert found / (found + missed) >= 0.97
    assert found / (found + added) >= 0.97


def test_text_of_blocks():
    page = "<p>a &amp; <b>b\n\t c</b>&nbsp;d<p>e<script>var t='</p>x';</script>f<br>g<!-- <p>no --><li>h<li>i &lt;p&gt;</ul></div><td x='>'>j<a"
    assert [text for _, text in parse_page(page).blocks] == ["a & b c d", "ef g", "h", "i <p>", "j"]


@pytest.mark.parametrize("name", ["button", "svg", "object", "canvas", "select", "math"])
def test_a_missing_end_tag_hides_no_text_after_its_block(name):
    # Damaged on purpose: the first element has no end tag.
    page = f"<div><div>a<{name}></div><p>b</p><{name}>no<{name}>no</{name}><p>no</p></{name}><p>c</p></div><p>d"
    assert [text for _, text in parse_page(page).blocks] == ["a", "b", "c", "d"]
    assert [text for _, text in parse_page(f"<p>a<{name}><p>b</p>" * 20_000).blocks] == ["a", "b"] * 20_000


def test_stray_end_tags_close_nothing():
    page = "<div>" * 20_000 + "a</section>" * 40_000 + "</div>b"
    blocks = parse_page(page).blocks
    assert blocks[:40_000] == [(20_000, "a")] * 40_000 and blocks[40_000:] == [(19_999, "b")]


def test_odd_pages(spark, model):
    rows = [(None, "u", 1), ("", "u", 2), ("<html><script>x", "u", 3), ("<div" * 3_000, "u", 4), ("<div>" * 3_000 + "deep", "u", 5)]
    found = extract_main_text(spark.createDataFrame(rows, "html string, text string, n int"), model).collect()
    assert [r["text"] for r in found if r["n"] < 5] == [""] * 4
    assert extract_main_text(spark.createDataFrame([], "html string"), model).count() == 0


def test_nothing_is_kept_inside_what_is_dropped():
    assert decode([-1, 0, 1, 1, 0], np.array([1.0, -3.0, 2.0, 0.5, 1.0])) == [True, False, False, False, True]
    assert decode([-1, 0, 1, 1, 0], np.array([1.0, -2.0, 2.0, 0.5, -1.0])) == [True, True, True, True, False]
