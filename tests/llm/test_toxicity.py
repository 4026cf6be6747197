"""Toxicity scores on held-out documents and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscope.llm.toxicity import drop_toxic, score_toxicity


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (spark.read.parquet(os.path.join(medium_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    scored = score_toxicity(docs, labels.where(~held_out)).where(held_out).join(labels, "doc_id").select("score", "toxic").collect()
    right = sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored)
    assert right / len(scored) >= 0.93
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "some words", None), (3, "\N{SNOWMAN}" * 50_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert all(r["score"] < 0.01 for r in score_toxicity(docs, known).collect())
        kept = drop_toxic(docs, known)
        assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert score_toxicity(docs.limit(0), labels).count() == 0
