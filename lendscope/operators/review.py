"""Review lists for credit and model teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import CRITICAL_REVIEW_FROM, HIGH_PROBABILITY_FROM

HIGH_PROBABILITY_COLUMNS = (
    "loan_id",
    "person_age",
    "person_income",
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_default_on_file",
    "credit_risk_score",
    "credit_risk_level",
    "predicted_default_probability",
    "model_risk_band",
    "review_priority",
)


def high_probability_order() -> list:
    """Most likely defaults first, then higher rule score, larger amount, smaller loan id."""
    return [
        F.desc_nulls_last("predicted_default_probability"),
        F.desc_nulls_last("credit_risk_score"),
        F.desc_nulls_last("loan_amnt"),
        F.asc("loan_id"),
    ]


def review_priority():
    p = F.col("predicted_default_probability")
    return F.when(p >= F.lit(CRITICAL_REVIEW_FROM), F.lit("Critical Review")).otherwise(F.lit("Priority Review"))


def high_probability_loans(scored: DataFrame, threshold: float = HIGH_PROBABILITY_FROM) -> DataFrame:
    """Loans at or above ``threshold``, most likely defaults first, with their review urgency."""
    return (
        scored.where(F.col("predicted_default_probability") >= F.lit(threshold))
        .withColumn("review_priority", review_priority())
        .orderBy(*high_probability_order())
        .select(*HIGH_PROBABILITY_COLUMNS)
    )


def top_model_features(coefficients: DataFrame, k: int = 20) -> DataFrame:
    return coefficients.orderBy(F.desc("absolute_coefficient"), F.asc("feature")).limit(k)
