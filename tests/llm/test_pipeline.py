"""The corpus pipeline over a small folder of tables, and what it leaves behind."""

from __future__ import annotations

import os

import corpus_pipeline
from lendscope.plans.reuse import intermediates_removed, shared_root


def test_packs_what_the_filters_keep_and_removes_the_rest(spark, small_dir):
    folder = os.path.join(shared_root(spark).removeprefix("file:"), "lendscope-tables")
    before = {*os.listdir(folder)} if os.path.isdir(folder) else set()
    given = {r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    with intermediates_removed(spark):
        pieces = corpus_pipeline.run(spark, small_dir).select("doc_id", "sequence_id", "offset", "length").collect()
    left = {name for name in {*os.listdir(folder)} - before if not name.startswith(".")}
    assert not left
    packed = {p["doc_id"] for p in pieces}
    assert packed < given and len(packed) > len(given) / 3
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    ends = [s * 2048 + o + n for s, o, n in places]
    assert [s * 2048 + o for s, o, _ in places] == [0, *ends[:-1]]
