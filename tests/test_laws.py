"""Laws that tie the jobs' results together on the sample book."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.plans import queries as q


def test_summaries_add_up_and_risk_counts_nest(spark, medium_dir):
    cleaned = q.clean_raw_loans(spark, medium_dir)
    labelled = cleaned.where(F.col("loan_status").isNotNull()).count()
    for job in (q.default_rate_by_loan_grade, q.default_rate_by_home_ownership, q.default_rate_by_loan_intent, q.default_rate_by_age_band):
        assert job(spark, medium_dir).agg(F.sum("total_loans")).first()[0] == labelled
    portfolio = q.portfolio_risk_summary(spark, medium_dir).first()
    assert portfolio["high_risk_borrowers"] <= portfolio["watchlist_borrowers"]
    assert q.high_risk_borrowers(spark, medium_dir).count() == portfolio["high_risk_borrowers"]
    levels = {r["credit_risk_level"]: r for r in q.sort_by_risk_order(spark, medium_dir).collect()}
    assert levels["High"]["total_loans"] + levels["Very High"]["total_loans"] == portfolio["high_risk_borrowers"]
    stacked = q.default_rate_all_dimensions(spark, medium_dir)
    per_dim = {r["dimension"]: r["t"] for r in stacked.groupBy("dimension").agg(F.sum("total_loans").alias("t")).collect()}
    assert per_dim["loan_grade"] == per_dim["age_band"] == labelled


def test_cleaned_and_quarantined_partition_the_current_book(spark, medium_dir):
    current = q.latest_loan_versions(spark, medium_dir).select("loan_id")
    cleaned = q.clean_raw_loans(spark, medium_dir).select("loan_id")
    rejected = q.quarantine_rejected_loans(spark, medium_dir).select("loan_id")
    both = cleaned.unionByName(rejected)
    assert both.count() == both.distinct().count() == current.count()
    assert both.join(current, "loan_id", "left_anti").count() == 0


def test_model_laws(spark, medium_dir):
    perf = q.performance_summary(spark, medium_dir).first()
    cm = q.confusion_matrix(spark, medium_dir).first()
    assert sum(cm.asDict().values()) == perf["test_rows"]
    assert perf["rows_used"] == perf["train_rows"] + perf["test_rows"]
    overview = q.dashboard_overview(spark, medium_dir).first()
    scored = q.score_portfolio(spark, medium_dir)
    at_half = scored.where(F.col("predicted_default_probability") == 0.5).count()
    assert overview["high_probability_loans_50pct_plus"] == overview["predicted_default_loans"] + at_half
    bands = {r["model_risk_band"]: r["loans"] for r in q.probability_band_counts(spark, medium_dir).collect()}
    assert list(bands) == ["<10%", "10%-25%", "25%-50%", "50%-75%", "75%+"]
    assert bands["50%-75%"] + bands["75%+"] == overview["predicted_default_loans"]
    assert q.high_probability_loans(spark, medium_dir).count() == overview["very_high_probability_loans_75pct_plus"]
    coefficients = q.feature_coefficients(spark, medium_dir)
    slots = q.one_hot_categories(spark, medium_dir).count()
    assert coefficients.count() == 8 + slots
    weights = q.balanced_class_weights(spark, medium_dir).collect()
    for w in weights:
        assert w["class_rows"] * w["weight"] == pytest.approx(w["train_rows"] / 2)
    roundtrip = q.model_store_roundtrip(spark, medium_dir)
    bad = roundtrip.where(
        (F.col("probability_before").isNull() != F.col("probability_after").isNull())
        | (F.abs(F.col("probability_before") - F.col("probability_after")) > 1e-12)
    )
    assert bad.count() == 0


def test_describe_matches_numpy(spark, medium_dir):
    got = q.describe_predicted_probability(spark, medium_dir).first()
    values = np.array(
        [r[0] for r in q.score_portfolio(spark, medium_dir).where("predicted_default_probability IS NOT NULL").select("predicted_default_probability").collect()]
    )
    assert got["count"] == len(values)
    assert got["mean"] == pytest.approx(values.mean())
    assert got["std"] == pytest.approx(values.std(ddof=1))
    for key, qq in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert got[key] == pytest.approx(np.quantile(values, qq), rel=1e-12)


def test_approximate_statistics_within_their_rank_error(spark, medium_dir):
    aged = q.filter_age_range(spark, medium_dir)
    caps = q.approx_income_amount_caps(spark, medium_dir).first()
    cleaned = q.clean_raw_loans(spark, medium_dir)
    for col, cap in (("person_income", caps["income_cap"]), ("loan_amnt", caps["amount_cap"])):
        values = np.sort(np.array([r[0] for r in cleaned.where(F.col(col).isNotNull()).select(col).collect()], dtype=float))
        n = len(values)
        target = 0.99 * (n - 1)
        lo, hi = np.searchsorted(values, cap, "left"), np.searchsorted(values, cap, "right") - 1
        assert lo <= hi, "estimate is not a value of the column"
        assert min(abs(r - target) for r in (lo, hi)) <= 0.001 * n or lo <= target <= hi
    assert aged.count() == cleaned.count()
    medians = {r["loan_grade"]: r for r in q.approx_grade_medians(spark, medium_dir).collect()}
    assert "UNKNOWN" in medians


def test_score_drift_matches_brute_force(spark, small_dir):
    import pandas as pd

    got = {r["application_month"]: r for r in q.score_drift_by_month(spark, small_dir).collect()}
    rows = q.book_plan(spark, small_dir).scored.select(
        "application_ts", "predicted_default_probability", "default_flag"
    ).collect()
    df = pd.DataFrame([r.asDict() for r in rows])
    df["month"] = pd.to_datetime(df["application_ts"]).dt.to_period("M").dt.to_timestamp().dt.date
    for month, part in df.groupby("month"):
        r = got[month]
        p = part["predicted_default_probability"].dropna()
        assert r["scored_loans"] == len(p)
        if len(p):
            assert r["average_predicted_default_probability"] == pytest.approx(p.mean())
            assert r["high_probability_share"] == pytest.approx((p >= 0.5).mean())
        assert r["pending_loans"] == int(part["default_flag"].isna().sum())
    assert len(got) == df["month"].nunique()
