"""The model stage: model rows, split, fit, test evaluation and portfolio scoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, LOAN_ID, TARGET
from lendscope.operators import evaluation, model
from lendscope.operators.calibration import fit_calibration
from lendscope.operators.monitoring import utc_month
from lendscope.operators.split import stratified_split
from lendscope.plans.reuse import identity


class ModelPlan:
    """Segmented loans -> fitted pipeline, evaluation tables and scored loans."""

    def __init__(self, segmented: DataFrame, reuse: Callable[[DataFrame], DataFrame] = identity, fitted: PipelineModel | None = None):
        self.segmented = segmented
        self.reuse = reuse
        self._fitted = fitted

    @cached_property
    def frame(self) -> DataFrame:
        return model.model_frame(self.segmented)

    @cached_property
    def split(self) -> DataFrame:
        """Model rows with their split; materialised once because the fit reads it many times."""
        return self.reuse(stratified_split(self.frame))

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @cached_property
    def features(self) -> PipelineModel:
        """The fitted scaling and one-hot stages alone."""
        return model.fit_features(self.train) if self._fitted is None else PipelineModel(self._fitted.stages[:-1])

    @cached_property
    def model(self) -> PipelineModel:
        if self._fitted is not None:
            return self._fitted
        return model.fit_default_model(self.train, keep=self.reuse, features=self.features)

    @cached_property
    def scored_split(self) -> DataFrame:
        """Outcome and prediction of the model rows; materialised once because every measure and the calibration read them."""
        scored = model.probability_of_default(self.model, self.split).withColumn("predicted_default_flag", model.predicted_flag())
        return self.reuse(scored.select(LOAN_ID, TARGET, "split", "predicted_default_probability", "predicted_default_flag"))

    @cached_property
    def scored_test(self) -> DataFrame:
        return self.scored_split.where(F.col("split") == "test")

    @cached_property
    def calibration(self) -> IsotonicRegressionModel:
        return fit_calibration(self.scored_test)

    @cached_property
    def roc_auc(self) -> float | None:
        return evaluation.exact_roc_auc(self.scored_test)

    @cached_property
    def performance(self) -> DataFrame:
        return evaluation.performance_summary(self.scored_split, self.roc_auc)

    def scaling_table(self) -> DataFrame:
        return model.fit_scaling(self.train).table(self.segmented.sparkSession)

    def one_hot_table(self) -> DataFrame:
        return self.segmented.sparkSession.createDataFrame(
            model.one_hot_table(self.features), "column string, value string, feature string, slot bigint"
        )

    def parameters(self) -> DataFrame:
        rows = model.coefficient_rows(self.model) + [("intercept", model.intercept(self.model))]
        return self.segmented.sparkSession.createDataFrame(rows, "parameter string, value double")

    def coefficients(self) -> DataFrame:
        rows = [(n, v, abs(v)) for n, v in model.coefficient_rows(self.model)]
        return (
            self.segmented.sparkSession.createDataFrame(rows, "feature string, coefficient double, absolute_coefficient double")
            .orderBy(F.desc("absolute_coefficient"), F.asc("feature"))
        )

    def class_weights(self) -> DataFrame:
        """Balanced weight per class; the window runs over the per-class counts, one row per class."""
        from pyspark.sql import Window

        whole = Window.partitionBy()
        counts = self.train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("class_rows"))
        return (
            counts.withColumn("train_rows", F.sum("class_rows").over(whole))
            .select(
                TARGET,
                F.col("train_rows").cast("bigint").alias("train_rows"),
                "class_rows",
                (F.col("train_rows") / (F.lit(2) * F.col("class_rows"))).alias("weight"),
            )
            .orderBy(TARGET)
        )

    def feature_vectors(self) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        prepared = self.features.transform(self.split)
        return prepared.select(LOAN_ID, "split", vector_to_array(F.col(model.FEATURES)).alias("features"))

    def score_portfolio(self) -> DataFrame:
        return model.score_loans(self.model, self.segmented)


BACKTEST_SCHEMA = (
    "test_year bigint, train_rows bigint, test_rows bigint, train_default_rate double, test_default_rate double, "
    "average_predicted_probability double, accuracy double, precision double, recall double, f1_score double, roc_auc double"
)


def walk_forward(segmented: DataFrame, reuse: Callable[[DataFrame], DataFrame] = identity) -> DataFrame:
    """Per application year, how a model fitted on all earlier years does on that year's loans.

    Years whose earlier loans are all of one class have no row. One fit per year runs on the cluster; only
    the yearly counts and metrics reach the Spark driver.
    """
    year = F.year(utc_month(APPLICATION_TS)).cast("bigint")
    frame = model.model_frame(segmented, carried=(APPLICATION_TS,))
    loans = reuse(frame.withColumn("_year", year).drop(APPLICATION_TS))
    counts = loans.groupBy("_year").agg(F.count(F.lit(1)), F.sum(TARGET)).where(F.col("_year").isNotNull()).orderBy("_year").collect()
    rows, seen, defaults = [], 0, 0
    for test_year, size, bad in counts:
        if 0 < defaults < seen:
            fitted = model.fit_default_model(loans.where(F.col("_year") < test_year).drop("_year"), keep=reuse)
            test = model.probability_of_default(fitted, loans.where(F.col("_year") == test_year))
            scored = reuse(test.withColumn("predicted_default_flag", model.predicted_flag()))
            average = scored.agg(F.avg("predicted_default_probability")).first()[0]
            metrics = evaluation.classification_metrics(scored).first()
            rows.append((test_year, seen, size, defaults / seen, bad / size, average, *metrics, evaluation.exact_roc_auc(scored)))
        seen, defaults = seen + size, defaults + bad
    return segmented.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)
