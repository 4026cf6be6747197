"""Report tables of six made-up scored loans, whose probabilities lie on the bands' and thresholds' edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.operators import evaluation, model, review, summaries
from lendscope.plans import queries

# loan_id, loan_grade, credit_risk_level, credit_risk_score, loan_status, loan_amnt, loan_int_rate, probability
LOANS = [
    (1, "A", "Low", 3, 0, 1000, 5.0, 0.10),
    (2, "A", "Medium", 7, 1, 2000, 6.0, 0.50),
    (3, "B", "High", 11, 0, 3000, 10.0, 0.75),
    (4, "B", "Very High", 16, 1, 4000, 12.0, 0.90),
    (5, "B", "Very High", 17, None, 5000, None, 0.90),
    (6, "C", "Low", 2, 0, None, 7.0, None),
]
SCHEMA = (
    "loan_id bigint, loan_grade string, credit_risk_level string, credit_risk_score bigint, loan_status bigint, "
    "loan_amnt bigint, loan_int_rate double, predicted_default_probability double"
)


@pytest.fixture(scope="module")
def scored(spark):
    loans = spark.createDataFrame(LOANS, SCHEMA)
    absent = [c for c in (*review.HIGH_PROBABILITY_COLUMNS, "loan_percent_income") if c not in loans.columns]
    return loans.withColumns({c: F.lit(None).cast("double") for c in absent}).withColumns(
        {
            "default_flag": F.col("loan_status"),
            "predicted_default_flag": model.predicted_flag(),
            "model_risk_band": model.model_risk_band(),
            "model_priority": model.model_priority(),
        }
    )


def rows(df, *columns):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()]


MEASURES = ("total_loans", "actual_default_loans", "predicted_default_loans", "total_loan_amount", "average_loan_amount")
RATES = ("average_predicted_default_probability", "actual_default_rate", "predicted_default_rate")


def test_probability_bands(scored):
    assert rows(summaries.probability_band_summary(scored), "model_risk_band", *MEASURES, *RATES) == [
        ("<10%", 1, 0, 0, 1000, 1000.0, 0.1, 0.0, 0.0),
        ("25%-50%", 1, 1, 0, 2000, 2000.0, 0.5, 1.0, 0.0),
        ("50%-75%", 1, 0, 1, 3000, 3000.0, 0.75, 0.0, 1.0),
        ("75%+", 1, 1, 2, 9000, 4500.0, 0.9, 1.0, 2.0),
    ]


def test_risk_levels(scored):
    assert rows(summaries.risk_level_model_summary(scored), "credit_risk_level", "risk_order", *MEASURES, *RATES) == [
        ("Very High", 4, 1, 1, 2, 9000, 4500.0, 0.9, 1.0, 2.0),
        ("High", 3, 1, 0, 1, 3000, 3000.0, 0.75, 0.0, 1.0),
        ("Medium", 2, 1, 1, 0, 2000, 2000.0, 0.5, 1.0, 0.0),
        ("Low", 1, 2, 0, 0, 1000, 1000.0, 0.1, 0.0, 0.0),
    ]


def test_loan_grades(scored):
    assert rows(summaries.loan_grade_model_summary(scored), "loan_grade", *MEASURES, "average_interest_rate", *RATES) == [
        ("A", 2, 1, 0, 3000, 1500.0, 5.5, 0.3, 0.5, 0.0),
        ("B", 2, 1, 3, 12000, 4000.0, 11.0, 0.85, 0.5, 1.5),
        ("C", 1, 0, 0, 0, None, 7.0, None, 0.0, 0.0),
    ]


def test_review_list(scored):
    assert rows(review.high_probability_loans(scored), "loan_id", "review_priority") == [
        (5, "Critical Review"),
        (4, "Critical Review"),
        (3, "Priority Review"),
    ]
    assert rows(summaries.high_probability_by_grade(scored), "*") == [("B", 3, 0.85)]


def test_priorities_and_agreement(scored):
    assert rows(summaries.priority_breakdown(scored), "*") == [
        ("Priority Review", 3, 0.6),
        ("Enhanced Monitoring", 1, 0.2),
        ("Routine Monitoring", 1, 0.2),
    ]
    assert rows(summaries.rule_vs_model_agreement(scored), "*") == [
        ("Very High", "75%+", 2, 1, 0.9),
        ("High", "50%-75%", 1, 0, 0.75),
        ("Medium", "25%-50%", 1, 1, 0.5),
        ("Low", "<10%", 1, 0, 0.1),
    ]


def test_overview(scored):
    overview = summaries.dashboard_overview(scored)
    assert rows(overview.drop("average_loan_percent_income"), "*") == [(6, 2, 0.4, 3, 0.6, 0.63, 15000, 3000.0, 8.0, 4, 3)]


def test_series_and_metrics(spark, scored):
    performance = spark.createDataFrame(
        [("m", 0.9, 0.8, 0.7, 0.6, 0.5)], "model_name string, accuracy double, precision double, recall double, f1_score double, roc_auc double"
    )
    metrics = evaluation.performance_long(performance)
    assert rows(metrics, "*") == [("m", "accuracy", 0.9), ("m", "precision", 0.8), ("m", "recall", 0.7), ("m", "f1_score", 0.6), ("m", "roc_auc", 0.5)]
    series = summaries.overview_series(
        summaries.loan_grade_model_summary(scored),
        summaries.risk_level_model_summary(scored),
        metrics,
        summaries.probability_band_summary(scored),
    )
    found = {}
    for name, category, value, place in rows(series.orderBy("series", "sort_order"), "*"):
        found.setdefault(name, []).append((category, value))
        assert place == len(found[name])
    assert found == {
        "default_rate_by_grade": [("A", 0.5), ("B", 0.5), ("C", 0.0)],
        "default_rate_by_risk_level": [("Low", 0.0), ("Medium", 1.0), ("High", 0.0), ("Very High", 1.0)],
        "model_metrics": [("accuracy", 0.9), ("precision", 0.8), ("recall", 0.7), ("f1_score", 0.6), ("roc_auc", 0.5)],
        "band_loans": [("<10%", 1.0), ("25%-50%", 1.0), ("50%-75%", 1.0), ("75%+", 1.0)],
        "band_default_rate": [("<10%", 0.0), ("25%-50%", 1.0), ("50%-75%", 0.0), ("75%+", 1.0)],
    }


def test_top_features_by_size_then_name(spark):
    fitted = spark.createDataFrame(
        [("b", -2.0, 2.0), ("c", 3.0, 3.0), ("a", 2.0, 2.0)], "feature string, coefficient double, absolute_coefficient double"
    )
    assert [r[0] for r in review.top_model_features(fitted, 2).collect()] == ["c", "a"]


def test_approximate_grade_medians_keep_their_rank(spark, medium_dir):
    from lendscope.plans.book import book_plan

    loans = book_plan(spark, medium_dir).cleaning.normalized.where(F.col("loan_int_rate").isNotNull())
    for grade, median in queries.approx_grade_medians(spark, medium_dir).select("loan_grade", "int_rate_median").collect():
        if grade == "UNKNOWN" or median is None:
            continue
        group = loans.where(F.col("loan_grade") == grade)
        below, upto, size = group.agg(
            F.count_if(F.col("loan_int_rate") < median), F.count_if(F.col("loan_int_rate") <= median), F.count(F.lit(1))
        ).first()
        slack = 0.01 * size + 0.5
        assert below - slack <= 0.5 * (size - 1) <= upto - 1 + slack, grade
