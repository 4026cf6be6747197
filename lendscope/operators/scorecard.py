"""The points scorecard, risk levels, flags and the rule-based priority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.columns import (
    BAND_COLUMNS,
    CREDIT_HISTORY_POINTS,
    EMPLOYMENT_LENGTH_POINTS,
    HIGH_RISK_LEVELS,
    HOME_OWNERSHIP_POINTS,
    INTEREST_RATE_POINTS,
    LOAN_GRADE_POINTS,
    LOAN_TO_INCOME_POINTS,
    PREVIOUS_DEFAULT_POINTS,
    RISK_LEVEL_CUTS,
    RISK_LEVEL_FLOOR,
    RISK_ORDER,
    SCORE_COLUMNS,
)
from lendscope.functions import lookup_points, step_points


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def score_components() -> dict:
    """The seven component expressions, by output column."""
    return {
        "loan_grade_score": lookup_points(LOAN_GRADE_POINTS),
        "home_ownership_score": lookup_points(HOME_OWNERSHIP_POINTS),
        "loan_to_income_score": step_points(LOAN_TO_INCOME_POINTS),
        "interest_rate_score": step_points(INTEREST_RATE_POINTS),
        "previous_default_score": F.when(F.col("previous_default_flag") == 1, F.lit(PREVIOUS_DEFAULT_POINTS))
        .otherwise(F.lit(0))
        .cast("bigint"),
        "employment_length_score": step_points(EMPLOYMENT_LENGTH_POINTS),
        "credit_history_score": step_points(CREDIT_HISTORY_POINTS),
    }


def risk_level(score: Column) -> Column:
    expr = None
    for cut, label in RISK_LEVEL_CUTS:
        expr = F.when(score >= cut, F.lit(label)) if expr is None else expr.when(score >= cut, F.lit(label))
    return expr.otherwise(F.lit(RISK_LEVEL_FLOOR))


def risk_order(level: Column) -> Column:
    """Declared severity of a level label; exact labels and their upper-case spellings, else null."""
    expr = None
    for label, order in RISK_ORDER:
        cond = level.isin(label, label.upper())
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("bigint")


def rule_priority(level: Column, default_flag: Column) -> Column:
    return (
        F.when((level == F.lit("Very High")) | (default_flag == 1), F.lit("Priority Review"))
        .when(level == F.lit("High"), F.lit("Enhanced Monitoring"))
        .otherwise(F.lit("Routine Monitoring"))
    )


def add_scorecard(cleaned: DataFrame) -> DataFrame:
    """Append the segmentation columns to cleaned loans; band labels are upper-cased."""
    df = cleaned.withColumns({b: F.upper(F.col(b)) for b in BAND_COLUMNS})
    df = df.withColumns(score_components())
    total = None
    for c in SCORE_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    df = df.withColumn("credit_risk_score", total.cast("bigint"))
    df = df.withColumn("credit_risk_level", risk_level(F.col("credit_risk_score")))
    df = df.withColumn("high_risk_borrower_flag", _flag(F.col("credit_risk_level").isin(*HIGH_RISK_LEVELS)))
    df = df.withColumn(
        "watchlist_flag",
        _flag(
            (F.col("high_risk_borrower_flag") == 1)
            | (F.col("previous_default_flag") == 1)
            | (F.col("high_loan_to_income_flag") == 1)
            | (F.col("high_interest_flag") == 1)
        ),
    )
    return df.withColumn("model_priority", rule_priority(F.col("credit_risk_level"), F.col("default_flag")))
