"""The MLlib fit against an independent Newton solve, and the saved model against the one in memory."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.operators import model as model_ops
from lendscope.operators.model import ScalingFit, feature_stages
from lendscope.plans.book import book_plan


def weighted_objective(theta, Z, y, w):
    z = Z @ theta
    return float((w * (np.logaddexp(0.0, z) - y * z)).sum() + 0.5 * theta[1:] @ theta[1:])


def newton_optimum(Z, y, w):
    theta = np.zeros(Z.shape[1])
    penalty = np.eye(Z.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(Z @ theta)))
        grad = Z.T @ (w * (p - y)) + penalty @ theta
        hess = (Z * (w * p * (1 - p))[:, None]).T @ Z + penalty
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_fit_reaches_the_penalised_optimum(spark, small_dir):
    plan = book_plan(spark, small_dir)
    train = plan.modeling.train
    fitted = model_ops.fit_default_model(train)
    rows = fitted.transform(train).select(vector_to_array("features").alias("x"), "default_flag").collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([float(r["default_flag"]) for r in rows])
    n, k1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * k1), n / (2 * (n - k1)))
    Z = np.hstack([np.ones((n, 1)), X])
    lr = fitted.stages[-1]
    ours = np.r_[lr.intercept, lr.coefficients.toArray()]
    best = newton_optimum(Z, y, w)
    f_ours, f_best = weighted_objective(ours, Z, y, w), weighted_objective(best, Z, y, w)
    assert (f_ours - f_best) / abs(f_best) < 1e-6


def test_scaling_uses_population_std_and_one_for_constants(spark, small_dir):
    plan = book_plan(spark, small_dir)
    stats = {r["feature"]: r for r in plan.modeling.scaling_table().collect()}
    train = plan.modeling.train
    want = train.agg(F.avg("person_age").alias("m"), F.stddev_pop("person_age").alias("s")).first()
    assert stats["person_age"]["mean"] == pytest.approx(want["m"])
    assert stats["person_age"]["scale"] == pytest.approx(want["s"])
    assert [stats[f]["position"] for f in model_ops.NUMERIC_FEATURES] == list(range(1, 9))


def test_one_hot_keeps_every_seen_category_and_zeros_an_unseen_one(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c")], "x double, c string")
    scaling = ScalingFit((("x", 0.0, 1.0),))
    stages = feature_stages(scaling, categorical=("c",))
    from pyspark.ml import Pipeline

    fitted = Pipeline(stages=stages).fit(train)
    test = spark.createDataFrame([(0.0, "c"), (0.0, "z")], "x double, c string")
    got = [r["f"][1:] for r in fitted.transform(test).select(vector_to_array("features").alias("f")).collect()]
    assert got == [[0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_saved_model_scores_exactly_as_in_memory(spark, small_dir, scratch_dir):
    plan = book_plan(spark, small_dir)
    path = f"{scratch_dir}/model-roundtrip"
    plan.modeling.model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model_ops.probability_of_default(plan.modeling.model, plan.segmented).withColumnRenamed(
        "predicted_default_probability", "a"
    )
    both = model_ops.probability_of_default(reloaded, a).withColumnRenamed("predicted_default_probability", "b")
    bad = both.where(
        (F.col("a").isNull() != F.col("b").isNull()) | (F.abs(F.col("a") - F.col("b")) > 1e-12)
    ).count()
    assert bad == 0


def test_scores_follow_their_probability(spark, small_dir):
    scored = book_plan(spark, small_dir).scored
    p = F.col("predicted_default_probability")
    assert scored.where(p.isNotNull() & ((p < 0) | (p > 1))).count() == 0
    assert scored.where(p.isNotNull() & (F.col("predicted_default_flag") != (p > 0.5).cast("bigint"))).count() == 0
    assert scored.where(p.isNull() & F.col("model_priority").isNotNull()).count() == 0
    high = scored.where(p >= 0.75)
    assert high.where(F.col("model_priority") != "Priority Review").count() == 0
    missing = scored.where(F.col("person_emp_length").isNull() | F.col("loan_int_rate").isNull())
    assert missing.where(p.isNotNull()).count() == 0


def test_one_class_alone_has_half_weight(spark):
    assert model_ops.class_weights(spark.createDataFrame([(1,)] * 5, "default_flag bigint"))[0] == {1: 0.5}


def test_feature_vectors_hold_scaled_numbers_and_one_slot_per_category(spark, small_dir):
    from lendscope.plans import queries

    scaling = queries.standardize_numeric_features(spark, small_dir).orderBy("position").collect()
    slots = {(r["column"], r["value"]): r["slot"] for r in queries.one_hot_categories(spark, small_dir).collect()}
    loans = {r["loan_id"]: r for r in queries.model_frame(spark, small_dir).collect()}
    found = queries.feature_vectors(spark, small_dir).collect()
    assert len(found) == len(loans)
    for row in found:
        loan = loans[row["loan_id"]]
        expected = [(loan[s["feature"]] - s["mean"]) / s["scale"] for s in scaling] + [0.0] * len(slots)
        for column in model_ops.CATEGORICAL_FEATURES:
            if (column, loan[column]) in slots:
                expected[slots[column, loan[column]] - 1] = 1.0
        assert np.allclose(row["features"], expected)


def test_steps_of_the_fit_do_not_carry_the_texts_of_categories(spark, small_dir, monkeypatch):
    plan, note = book_plan(spark, small_dir), "MEDICAL, AND A NOTE MADE UP FOR THIS TEST"
    intent = F.when(F.col("loan_id") % 50 == 0, F.lit(note)).otherwise(F.col("loan_intent"))
    train = plan.scratch.keep(plan.modeling.train.withColumn("loan_intent", intent))
    read, fit = [], model_ops.LogisticRegression.fit
    monkeypatch.setattr(model_ops.LogisticRegression, "fit", lambda self, df: (read.append(df), fit(self, df))[1])
    fitted = model_ops.fit_default_model(train, keep=plan.scratch.keep)
    assert f"loan_intent_{note}" in model_ops.feature_names(fitted)
    assert note not in read[0].schema.json()
    assert set(read[0].inputFiles()).isdisjoint(train.inputFiles())


@pytest.fixture
def without_classifier(spark, small_dir, monkeypatch):
    """A model plan of the small book that can't fit its classifier."""
    from lendscope.plans.modeling import ModelPlan

    def fit(self, df):
        raise AssertionError("the classifier was fitted")

    monkeypatch.setattr(model_ops.LogisticRegression, "fit", fit)
    plan = book_plan(spark, small_dir)
    return ModelPlan(plan.segmented, reuse=plan.scratch.keep)


def test_feature_vectors_need_no_classifier(without_classifier):
    slots = sum(len(values) for values in without_classifier.features.stages[1].labelsArray)
    assert {len(r["features"]) for r in without_classifier.feature_vectors().collect()} == {8 + slots}


def test_one_hot_categories_need_no_classifier(without_classifier):
    slots = sorted(r["slot"] for r in without_classifier.one_hot_table().collect())
    assert slots == list(range(9, 9 + len(slots)))


def test_measures_of_the_model_read_stored_predictions(spark, small_dir):
    modeling = book_plan(spark, small_dir).modeling
    assert set(modeling.scored_test.inputFiles()).isdisjoint(modeling.split.inputFiles())


def test_model_rows_are_picked_without_working_out_the_scorecard(spark, small_dir):
    frame = model_ops.model_frame(book_plan(spark, small_dir).segmented)
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("CASE WHEN" in line for line in filters)


def test_model_rows_have_every_feature(spark):
    rows = [(1, 30, 1.0, "A", 0), (2, None, 1.0, "A", 0), (3, 30, None, "A", 0), (4, 30, float("nan"), "A", 0), (5, 30, 1.0, None, 0)]
    loans = spark.createDataFrame([*rows, (6, 30, 1.0, "A", None)], "loan_id long, a long, b double, c string, y long")
    frame = model_ops.model_frame(loans, numeric=("a", "b"), categorical=("c",), target="y")
    assert [tuple(r) for r in frame.collect()] == [(1, 30.0, 1.0, "A", 0)]


def test_steps_of_scoring_are_short_enough_for_the_jvm_to_compile(spark, small_dir):
    scored = model_ops.score_loans(book_plan(spark, small_dir).modeling.model, book_plan(spark, small_dir).segmented)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", scored._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000


def test_scoring_sends_no_long_categories_with_its_tasks(spark, small_dir):
    plan, note = book_plan(spark, small_dir), "MEDICAL, " + "AND A NOTE MADE UP FOR THIS TEST " * 9
    train = plan.scratch.keep(plan.modeling.train.withColumn("loan_intent", F.when(F.col("loan_id") % 50 == 0, F.lit(note)).otherwise(F.col("loan_intent"))))
    fitted = model_ops.fit_default_model(train, keep=plan.scratch.keep)
    indexed = model_ops.index_categories(fitted.stages[1], train)
    assert note not in indexed.schema.json()
    scored = model_ops.probability_of_default(fitted, train).select("loan_id", F.col("predicted_default_probability").alias("p"))
    expected = fitted.transform(train).select("loan_id", vector_to_array("probability")[1].alias("q"))
    assert scored.join(expected, "loan_id").where(F.abs(F.col("p") - F.col("q")) < 1e-12).count() == train.count()
