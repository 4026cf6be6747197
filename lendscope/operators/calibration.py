"""Calibrated default probabilities: what actually happened to loans with a given score.

The model weights both classes alike, so its probabilities rank loans but are far too high. An isotonic
regression over held-out loans gives them the level of the actual default rates without changing their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import TARGET

PREDICTED = "predicted_default_probability"
CALIBRATED = "calibrated_default_probability"


def fit_calibration(held_out: DataFrame, target: str = TARGET) -> IsotonicRegressionModel:
    """The never falling function of the predicted probability with the least squared error on ``held_out``.

    Loans with equal predictions are averaged first; neighbouring rates that fall are then pooled within ranges of
    predictions, and only the pooled levels meet on the Spark driver.
    """
    levels = held_out.where(F.col(PREDICTED).isNotNull()).groupBy(PREDICTED).agg(
        F.avg(target).alias("default_rate"), F.count("*").cast("double").alias("loans")
    )
    return IsotonicRegression(featuresCol=PREDICTED, labelCol="default_rate", weightCol="loans", predictionCol=CALIBRATED).fit(levels)


def calibrate(calibration: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """``scored`` with the calibrated probability; null where there is no prediction.

    Between two held-out predictions the value lies between theirs, and beyond the outermost it stays at theirs.
    """
    usable = scored.withColumn("_given", F.col(PREDICTED)).withColumn(PREDICTED, F.coalesce(PREDICTED, F.lit(0.0)))
    found = calibration.transform(usable)
    return found.select(
        *[F.col("_given").alias(c) if c == PREDICTED else F.col(c) for c in scored.columns],
        F.when(F.col("_given").isNotNull(), F.col(CALIBRATED)).alias(CALIBRATED),
    )
