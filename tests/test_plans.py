"""Plan properties: no Python in any job's plan, pruned scans, and brute-force checks of the rules."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.columns import AGE_BANDS, INCOME_BANDS, INTEREST_RATE_BANDS, LOAN_AMOUNT_BANDS
from lendscope.functions import band
from lendscope.operators.scorecard import risk_level, score_components
from lendscope.plans import queries

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

PLANNED = [
    "latest_loan_versions",
    "clean_raw_loans",
    "segment_loans",
    "default_rate_all_dimensions",
    "monthly_default_rate_by_grade",
    "high_risk_borrowers",
    "ingest_loan_csv_files",
    "reconcile_file_row_counts",
    "merge_loan_outcomes",
    "orphan_outcomes",
    "stratified_split",
    "score_portfolio",
    "dashboard_overview",
    "rule_vs_model_agreement",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, small_dir, name):
    text = plan_text(getattr(queries, name)(spark, small_dir))
    assert not any(op in text for op in PYTHON_OPERATORS), name


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(queries.orphan_outcomes(spark, small_dir))
    assert "ReadSchema: struct<loan_id:bigint>" in text
    assert "ReadSchema: struct<loan_id:bigint,observed_at:timestamp>" in text


def brute_band(edges, labels, v):
    if v is None or v < edges[0]:
        return None
    for upper, label in zip(edges[1:], labels):
        if upper is None or v <= upper:
            return label
    return None


def brute_score(r):
    grade = {"A": 0, "B": 1, "C": 2, "D": 4, "E": 5, "F": 6, "G": 7}.get(r["loan_grade"], 3)
    home = {"OWN": 0, "MORTGAGE": 1, "RENT": 3, "OTHER": 3}.get(r["person_home_ownership"], 2)

    def steps(v, cuts, below, missing):
        if v is None:
            return missing
        for bound, points in cuts:
            if v >= bound:
                return points
        return below

    lti = steps(r["loan_percent_income"], [(0.30, 4), (0.20, 2), (0.10, 1)], 0, 2)
    rate = steps(r["loan_int_rate"], [(16, 4), (12, 2), (8, 1)], 0, 2)
    emp = steps(r["person_emp_length"], [(5, 0), (2, 1)], 2, 1)
    hist = steps(r["cb_person_cred_hist_length"], [(8, 0), (3, 1)], 2, 1)
    prev = 4 if r["previous_default_flag"] == 1 else 0
    return grade + home + lti + rate + emp + hist + prev


row = st.fixed_dictionaries(
    {
        "loan_grade": st.sampled_from(["A", "B", "C", "D", "E", "F", "G", "UNKNOWN", "Z"]),
        "person_home_ownership": st.sampled_from(["OWN", "MORTGAGE", "RENT", "OTHER", "UNKNOWN"]),
        "loan_percent_income": st.one_of(st.none(), st.sampled_from([0.0, 0.09, 0.1, 0.2, 0.3, 0.31]), st.floats(0, 2)),
        "loan_int_rate": st.one_of(st.none(), st.sampled_from([7.99, 8.0, 12.0, 16.0, 20.0]), st.floats(0, 30)),
        "person_emp_length": st.one_of(st.none(), st.floats(0, 60)),
        "cb_person_cred_hist_length": st.one_of(st.none(), st.integers(0, 30)),
        "previous_default_flag": st.sampled_from([0, 1]),
        "person_income_capped": st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 30000.0, 100000.0]), st.floats(-10, 3e5)),
        "person_age": st.integers(10, 120),
    }
)
SCHEMA = (
    "loan_grade string, person_home_ownership string, loan_percent_income double, loan_int_rate double, "
    "person_emp_length double, cb_person_cred_hist_length bigint, previous_default_flag bigint, "
    "person_income_capped double, person_age bigint"
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_rules_match_brute_force(spark, rows):
    cols = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA)
    comps = score_components()
    total = sum((comps[c] for c in comps), F.lit(0))
    out = df.select(
        total.alias("score"),
        risk_level(total).alias("level"),
        band(INCOME_BANDS).alias("income_band"),
        band(AGE_BANDS).alias("age_band"),
        band(INTEREST_RATE_BANDS).alias("rate_band"),
        band(LOAN_AMOUNT_BANDS, F.col("person_income_capped")).alias("amount_band"),
    ).collect()
    for r, got in zip(rows, out):
        assert got["score"] == brute_score(r)
        s = got["score"]
        assert got["level"] == ("Very High" if s >= 15 else "High" if s >= 10 else "Medium" if s >= 6 else "Low")
        assert got["income_band"] == brute_band(INCOME_BANDS.edges, INCOME_BANDS.labels, r["person_income_capped"])
        assert got["age_band"] == brute_band(AGE_BANDS.edges, AGE_BANDS.labels, r["person_age"])
        assert got["rate_band"] == brute_band(INTEREST_RATE_BANDS.edges, INTEREST_RATE_BANDS.labels, r["loan_int_rate"])
        assert got["amount_band"] == brute_band(LOAN_AMOUNT_BANDS.edges, LOAN_AMOUNT_BANDS.labels, r["person_income_capped"])


def test_same_results_after_repartition(spark, small_dir):
    from lendscope.operators.summaries import default_rate_all_dimensions

    cleaned = queries.clean_raw_loans(spark, small_dir)
    a = sorted(map(tuple, default_rate_all_dimensions(cleaned).collect()), key=repr)
    b = sorted(map(tuple, default_rate_all_dimensions(cleaned.repartition(13)).collect()), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5]
        assert all(v == pytest.approx(w) for v, w in zip(x[5:], y[5:]) if v is not None)
