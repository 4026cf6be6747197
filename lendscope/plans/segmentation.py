"""The segmentation stage: scorecard, levels, flags, summaries and review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import HIGH_RISK_LEVELS, SEGMENTED_COLUMNS
from lendscope.operators.scorecard import add_scorecard

TOP_RISK_COLUMNS = (
    "loan_id",
    "person_age",
    "person_income",
    "person_home_ownership",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_default_on_file",
    "credit_risk_score",
    "credit_risk_level",
    "model_priority",
)


def segment_loans(cleaned: DataFrame) -> DataFrame:
    """Cleaned loans with the scorecard columns appended."""
    return add_scorecard(cleaned).select(*SEGMENTED_COLUMNS)


def riskiest_first() -> list:
    return [
        F.desc_nulls_last("credit_risk_score"),
        F.desc_nulls_last("loan_amnt"),
        F.desc_nulls_last("loan_int_rate"),
        F.asc("loan_id"),
    ]


def high_risk_borrowers(segmented: DataFrame) -> DataFrame:
    """Every High and Very High loan, riskiest first (a range-partitioned global sort)."""
    return segmented.where(F.col("credit_risk_level").isin(*HIGH_RISK_LEVELS)).orderBy(*riskiest_first())


def top_risk_borrowers(segmented: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of the high-risk list; planned as a per-task top-k, not a full sort."""
    return high_risk_borrowers(segmented).limit(k).select(*TOP_RISK_COLUMNS)
