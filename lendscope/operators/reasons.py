"""Why the model finds a loan risky: what each feature adds to its log-odds of default."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import CATEGORICAL_FEATURES, LOAN_ID
from lendscope.operators.calibration import PREDICTED
from lendscope.operators.model import coefficient_rows, one_hot_table, scaling_of


def feature_contributions(model: PipelineModel, train: DataFrame, scored: DataFrame) -> DataFrame:
    """Each loan's features with their effect on the log-odds, compared with the average training loan, greatest first.

    A category that the training loans lack has a coefficient of 0.
    """
    coefficients = dict(coefficient_rows(model))
    slots = [(column, value, coefficients[name]) for column, value, name, _ in one_hot_table(model)]
    effects = scored.sparkSession.createDataFrame(slots, "feature string, category string, coefficient double")

    def categories(loans: DataFrame, *carried: str) -> DataFrame:
        entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in CATEGORICAL_FEATURES]))
        found = loans.select(*carried, entries.alias("_e")).select(*carried, "_e.*")
        return found.join(effects, ["feature", "category"], "left").withColumn("coefficient", F.coalesce("coefficient", F.lit(0.0)))

    average = categories(train).groupBy("feature").agg(F.avg("coefficient").alias("average"))
    by_category = categories(scored, LOAN_ID, PREDICTED).join(average, "feature")
    numbers = [
        F.struct(F.lit(name).alias("feature"), (F.lit(coefficients[name]) * (F.col(name) - F.lit(mean)) / F.lit(scale)).alias("contribution"))
        for name, mean, scale in scaling_of(model).stats
    ]
    by_number = scored.select(LOAN_ID, PREDICTED, F.explode(F.array(*numbers)).alias("_e")).select(LOAN_ID, "_e.feature", PREDICTED, "_e.contribution")
    both = by_number.unionByName(by_category.select(LOAN_ID, "feature", PREDICTED, (F.col("coefficient") - F.col("average")).alias("contribution")))
    rank = F.row_number().over(Window.partitionBy(LOAN_ID).orderBy(F.desc("contribution"), "feature"))
    return both.withColumn("reason_rank", rank.cast("bigint"))
