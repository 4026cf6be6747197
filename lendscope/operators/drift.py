"""How far each month's applications lie from the population that the model was built on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from lendscope.operators.monitoring import utc_month


def feature_drift_by_month(segmented: DataFrame, numeric: tuple = NUMERIC_FEATURES, categorical: tuple = CATEGORICAL_FEATURES) -> DataFrame:
    """Distance of every feature's distribution in each application month from that of the complete, labelled loans.

    Numbers: the greatest difference of the two cumulative shares. Categories: half the sum of the differences
    of their shares. Loans are counted per month and value first; what follows grows with distinct values.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*numeric, *categorical, TARGET)])
    features = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("label")) for c in numeric]
    features += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("label")) for c in categorical]
    counts = (
        segmented.select(utc_month(APPLICATION_TS).alias("application_month"), complete.alias("_complete"), F.explode(F.array(*features)).alias("_f"))
        .groupBy("application_month", "_f.feature", "_f.number", "_f.label")
        .agg(F.count("*").alias("loans"), F.count_if("_complete").alias("base"))
    )
    valued = counts.where("number IS NOT NULL OR label IS NOT NULL")
    value = ["feature", "number", "label"]
    base = valued.groupBy(*value).agg(F.sum("base").alias("base"))
    of_feature = Window.partitionBy("feature")
    upto = of_feature.orderBy("number", "label").rowsBetween(Window.unboundedPreceding, 0)
    base_total = F.sum("base").over(of_feature)
    shares = base.select(
        *value, F.try_divide("base", base_total).alias("base_share"), F.try_divide(F.sum("base").over(upto), base_total).alias("base_upto")
    )
    of_month = Window.partitionBy("application_month", "feature")
    month_upto = of_month.orderBy("number", "label").rowsBetween(Window.unboundedPreceding, 0)
    same_value = reduce(lambda a, b: a & b, [F.col(f"m.{c}").eqNullSafe(F.col(f"s.{c}")) for c in value])
    both = valued.alias("m").join(shares.alias("s"), same_value).select("m.*", "base_share", "base_upto")
    compared = both.select(
        "application_month", "feature", "number", "loans", "base_share", "base_upto",
        (F.col("loans") / F.sum("loans").over(of_month)).alias("share"),
        (F.sum("loans").over(month_upto) / F.sum("loans").over(of_month)).alias("upto"),
    )
    # Between two values of the month only the base grows, so its distance is greatest at a value or just below one.
    below = F.abs((F.col("upto") - F.col("share")) - (F.col("base_upto") - F.col("base_share")))
    numbers = F.max(F.when(F.col("number").isNotNull(), F.greatest(below, F.abs(F.col("upto") - F.col("base_upto")))))
    labels = (F.sum(F.abs(F.col("share") - F.col("base_share"))) + 1 - F.sum("base_share")) / 2
    distances = compared.groupBy("application_month", "feature").agg(
        F.sum("loans").alias("loans"), F.when(F.max("number").isNotNull(), numbers).otherwise(labels).alias("distance")
    )
    months = counts.select("application_month", "feature").distinct()
    return months.join(distances, ["application_month", "feature"], "left").select(
        "application_month", "feature", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"), "distance"
    )
