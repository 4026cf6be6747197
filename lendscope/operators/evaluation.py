"""Test-set evaluation of scored loans: confusion counts, metrics, ROC AUC, report."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.columns import MODEL_NAME, TARGET


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def confusion_matrix(scored_test: DataFrame, target: str = TARGET, flag: str = "predicted_default_flag") -> DataFrame:
    y, p = F.col(target), F.col(flag)
    return scored_test.agg(
        _count((p == 0) & (y == 0)).alias("true_negative"),
        _count((p == 1) & (y == 0)).alias("false_positive"),
        _count((p == 0) & (y == 1)).alias("false_negative"),
        _count((p == 1) & (y == 1)).alias("true_positive"),
    )


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the default class from the four counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("true_negative", "false_positive", "false_negative", "true_positive"))
    with_pr = counts.withColumns(
        {
            "accuracy": _safe(tn + tp, tn + fp + fn + tp),
            "precision": _safe(tp, tp + fp),
            "recall": _safe(tp, tp + fn),
        }
    )
    pr, rc = F.col("precision"), F.col("recall")
    return with_pr.withColumn("f1_score", _safe(F.lit(2.0) * pr * rc, pr + rc))


def classification_metrics(scored_test: DataFrame) -> DataFrame:
    return metrics_from_counts(confusion_matrix(scored_test)).select("accuracy", "precision", "recall", "f1_score")


def exact_roc_auc(scored_test: DataFrame, target: str = TARGET, score: str = "predicted_default_probability") -> float | None:
    """Exact area under the ROC curve (ties count half); None when a class is absent.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores across the
    cluster and sums the curve from per-partition totals, so no single task
    holds all scores.
    """
    rows = scored_test.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(target).cast("double").alias("_label")
    )
    present = rows.agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")).first()
    if present is None or not present["pos"] or not present["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(rows))


def approx_roc_auc(scored_test: DataFrame, target: str = TARGET, score: str = "predicted_default_probability", bins: int = 1024) -> DataFrame:
    """ROC AUC from class counts in score bins of about equal row count.

    Pairs in different bins are ordered exactly and pairs sharing a bin count one half, so the error is at
    most half a bin's share of the rarer class's pairs, however closely scores are packed. A score on a
    bin's edge has a bin of its own, where one half is exact.
    """
    from pyspark.sql import Window

    step = 32
    rows = scored_test.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_s"), F.col(target).alias("_t"))
    edges = rows.agg(F.percentile_approx("_s", [i / bins for i in range(bins)], 100 * bins)).first()[0] or []
    edges = sorted({float("-inf"), *edges})
    every = F.array(*map(F.lit, edges))
    reached = F.size(F.filter(F.array(*map(F.lit, edges[::step])), lambda e: e <= F.col("_s"))) - 1
    near = F.slice(every, F.col("_far") * step + 1, step)
    place = F.col("_far") * step + F.size(F.filter(near, lambda e: e <= F.col("_s")))
    binned = rows.withColumn("_far", reached).withColumn("_place", place)
    above = (F.col("_s") > F.element_at(every, F.col("_place"))).cast("int")
    counts = binned.groupBy((2 * F.col("_place") + above).alias("_bin")).agg(
        F.count_if(F.col("_t") == 1).cast("double").alias("_pos"), F.count_if(F.col("_t") == 0).cast("double").alias("_neg")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = counts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    pairs = F.sum("_pos") * F.sum("_neg")
    return with_below.agg(F.try_divide(F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))), pairs).alias("roc_auc_estimate"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro/weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("true_negative", "false_positive", "false_negative", "true_positive"))
    c = counts.select(
        _safe(tn, tn + fn).alias("p0"),
        _safe(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _safe(tp, tp + fp).alias("p1"),
        _safe(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        _safe(tn + tp, tn + fp + fn + tp).alias("acc"),
    )
    c = c.withColumns(
        {
            "f0": _safe(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
            "f1": _safe(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
        }
    )
    total = F.col("s0") + F.col("s1")

    def wavg(a: str, b: str) -> Column:
        return _safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1_score"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), total),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            total,
        ),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), total),
    )
    return c.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1_score", F.col("support").cast("bigint").alias("support")
    )


def performance_summary(scored_split: DataFrame, roc_auc: float | None, target: str = TARGET) -> DataFrame:
    """One row describing the run, from one pass over the scored model rows.

    Sizes and the default rate cover every model row; metrics and confusion
    counts cover the rows whose ``split`` is test.
    """
    y, p = F.col(target), F.col("predicted_default_flag")
    test = F.col("split") == "test"
    counts = scored_split.agg(
        F.count(F.lit(1)).alias("rows_used"),
        _count(F.col("split") == "train").alias("train_rows"),
        _count(test).alias("test_rows"),
        F.avg(y.cast("double")).alias("default_rate"),
        _count(test & (p == 0) & (y == 0)).alias("true_negative"),
        _count(test & (p == 1) & (y == 0)).alias("false_positive"),
        _count(test & (p == 0) & (y == 1)).alias("false_negative"),
        _count(test & (p == 1) & (y == 1)).alias("true_positive"),
    )
    return metrics_from_counts(counts).select(
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(target).alias("target"),
        "rows_used",
        "train_rows",
        "test_rows",
        "default_rate",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        F.lit(roc_auc).cast("double").alias("roc_auc"),
        "true_negative",
        "false_positive",
        "false_negative",
        "true_positive",
    )


PERFORMANCE_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def performance_long(performance: DataFrame) -> DataFrame:
    """The five headline metrics as rows of (model_name, metric, value), in metric order."""
    return performance.select(
        "model_name",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in PERFORMANCE_METRICS])
        ),
    )
