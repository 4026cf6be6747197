"""The seeded split, class weights and evaluation metrics against brute-force definitions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lendscope.operators import evaluation
from lendscope.operators.split import class_quotas, stratified_split


def test_quotas_follow_largest_remainder():
    assert class_quotas({0: 25322, 1: 7089}) == {0: 6331, 1: 1772}
    assert class_quotas({0: 3, 1: 1}) == {0: 1, 1: 0}
    assert sum(class_quotas({0: 7, 1: 6}).values()) == 4


def _labelled(spark, n, seed=7):
    rng = random.Random(seed)
    rows = [(i * 37 + 11, 1 if rng.random() < 0.3 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "loan_id bigint, default_flag bigint")


def test_split_counts_exact_disjoint_complete_and_order_free(spark):
    df = _labelled(spark, 3001)
    counts = {r["default_flag"]: r["count"] for r in df.groupBy("default_flag").count().collect()}
    quotas = class_quotas(counts)
    split = stratified_split(df)
    got = {
        (r["default_flag"], r["split"]): r["count"] for r in split.groupBy("default_flag", "split").count().collect()
    }
    for c, k in counts.items():
        assert got[(c, "test")] == quotas[c]
        assert got.get((c, "train"), 0) == k - quotas[c]
    assert split.count() == df.count() == split.select("loan_id").distinct().count()
    shuffled = stratified_split(df.repartition(7, "default_flag").orderBy(F.rand(3)))
    a = {r["loan_id"]: r["split"] for r in split.collect()}
    b = {r["loan_id"]: r["split"] for r in shuffled.collect()}
    assert a == b


def test_split_takes_smallest_keys_per_class(spark):
    df = _labelled(spark, 500)
    split = stratified_split(df).withColumn("k", F.md5(F.concat(F.lit("42:"), F.col("loan_id").cast("string"))))
    for c in (0, 1):
        rows = sorted(split.where(F.col("default_flag") == c).collect(), key=lambda r: (r["k"], r["loan_id"]))
        flags = [r["split"] for r in rows]
        n_test = flags.count("test")
        assert flags == ["test"] * n_test + ["train"] * (len(flags) - n_test)


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "predicted_default_probability double, default_flag bigint")


def brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    pairs = [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    assert evaluation.exact_roc_auc(_scored(spark, pairs)) == pytest.approx(0.875)
    rng = random.Random(1)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(400)]
    assert evaluation.exact_roc_auc(_scored(spark, pairs)) == pytest.approx(brute_auc(pairs), abs=1e-12)
    assert evaluation.exact_roc_auc(_scored(spark, [(0.2, 0), (0.3, 0)])) is None


def test_approx_auc_within_bound(spark):
    rng = random.Random(2)
    pairs = [(rng.random() ** 2, int(rng.random() < 0.35)) for _ in range(2000)]
    est = evaluation.approx_roc_auc(_scored(spark, pairs)).first()["roc_auc_estimate"]
    assert abs(est - brute_auc(pairs)) <= 0.005


def _counts(spark, tn, fp, fn, tp):
    return spark.createDataFrame(
        [(tn, fp, fn, tp)], "true_negative bigint, false_positive bigint, false_negative bigint, true_positive bigint"
    )




def test_classification_metrics_and_report(spark):
    row = evaluation.metrics_from_counts(_counts(spark, 5244, 1087, 411, 1361)).first()
    assert row["accuracy"] == pytest.approx(0.815130, abs=1e-6)
    assert row["precision"] == pytest.approx(0.555964, abs=1e-6)
    assert row["recall"] == pytest.approx(0.768059, abs=1e-6)
    assert row["f1_score"] == pytest.approx(0.645024, abs=1e-6)
    report = {r["label"]: r for r in evaluation.classification_report(_counts(spark, 5244, 1087, 411, 1361)).collect()}
    assert report["1"]["precision"] == pytest.approx(row["precision"])
    assert report["0"]["support"] == 6331 and report["1"]["support"] == 1772
    assert report["accuracy"]["precision"] is None
    assert report["accuracy"]["f1_score"] == pytest.approx(row["accuracy"])
    assert report["macro avg"]["recall"] == pytest.approx((report["0"]["recall"] + report["1"]["recall"]) / 2)
    zero = evaluation.metrics_from_counts(_counts(spark, 5, 0, 0, 0)).first()
    assert zero["precision"] == 0.0 and zero["recall"] == 0.0 and zero["f1_score"] == 0.0


@pytest.mark.parametrize("center", [1e-9, 0.7, 1 - 1e-9])
def test_approximate_auc_of_packed_scores(spark, center):
    import random

    draw = random.Random(8)
    pairs = [(center + draw.gauss(label * 0.8, 1) * 1e-12, label) for label in (draw.random() < 0.2 for _ in range(3_000))]
    pairs = [(min(max(score, 0.0), 1.0), int(label)) for score, label in pairs] + [(center, 1), (center, 0)] * 200
    scored = _scored(spark, pairs)
    estimate = evaluation.approx_roc_auc(scored).first()[0]
    assert estimate == pytest.approx(evaluation.exact_roc_auc(scored), abs=0.005)


def test_counting_for_the_split_sends_few_rows_for_many_loans(spark):
    from lendscope.operators import split

    loans = spark.range(20_000).select(F.col("id").alias("loan_id"), (F.col("id") % 5 == 0).cast("bigint").alias("default_flag"))
    found = split.stratified_split(loans)
    keyed = found.withColumn("key", split.split_key())
    edges = keyed.groupBy("default_flag").agg(
        F.max(F.when(F.col("split") == "test", F.col("key"))).alias("last_test"), F.min(F.when(F.col("split") == "train", F.col("key"))).alias("first_train")
    )
    assert found.where("split = 'test'").count() == 5_000
    assert all(r["last_test"] < r["first_train"] for r in edges.collect())
    assert 16**split.BUCKET_HEX_DIGITS < 10_000
