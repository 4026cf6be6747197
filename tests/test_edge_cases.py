"""Hand-built edge cases for every cleaning, banding and scorecard rule.

All loans here are made up for the tests; odd rows (nulls, repeats, untidy
text, values on thresholds) are included on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope.columns import BOOK_COLUMNS
from lendscope.operators import cleaning, profiling
from lendscope.operators.banding import add_loan_bands
from lendscope.operators.scorecard import add_scorecard
from lendscope.operators.summaries import default_rate_summary, portfolio_risk_summary
from lendscope.operators.versions import latest_loan_versions, merge_loan_outcomes, orphan_outcomes
from lendscope.plans.cleaning import CleaningPlan
from lendscope.sources.csv_lines import normalize_header_name

BOOK_SCHEMA = (
    "loan_id bigint, originator_code string, application_ts timestamp, received_at timestamp, "
    "person_age bigint, person_income bigint, person_home_ownership string, person_emp_length double, "
    "loan_intent string, loan_grade string, loan_amnt bigint, loan_int_rate double, loan_status bigint, "
    "loan_percent_income double, cb_person_default_on_file string, cb_person_cred_hist_length bigint"
)
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

DEFAULTS = dict(
    originator_code="OR-1",
    application_ts=T0,
    received_at=T0,
    person_age=30,
    person_income=50000,
    person_home_ownership="RENT",
    person_emp_length=3.0,
    loan_intent="EDUCATION",
    loan_grade="B",
    loan_amnt=10000,
    loan_int_rate=11.0,
    loan_status=0,
    loan_percent_income=0.2,
    cb_person_default_on_file="N",
    cb_person_cred_hist_length=5,
)


def book(spark, rows):
    """Loans from partial dicts; unspecified fields take ordinary values."""
    full = [tuple({**DEFAULTS, **r}[c] for c in BOOK_COLUMNS) for r in rows]
    return spark.createDataFrame(full, BOOK_SCHEMA)


def by_id(df, col):
    return {r["loan_id"]: r[col] for r in df.select("loan_id", col).collect()}


def test_latest_version_wins_and_nan_becomes_null(spark):
    rows = [
        dict(loan_id=1, received_at=T0, loan_status=None, loan_int_rate=float("nan")),
        dict(loan_id=1, received_at=T0 + dt.timedelta(days=3), loan_status=1, loan_int_rate=float("nan")),
        dict(loan_id=1, received_at=T0 + dt.timedelta(days=3), loan_status=1, loan_int_rate=float("nan")),
        dict(loan_id=2, received_at=T0 + dt.timedelta(days=1), loan_status=0),
        dict(loan_id=2, received_at=T0, loan_status=None),
    ]
    current = latest_loan_versions(book(spark, rows))
    assert current.count() == 2
    assert by_id(current, "loan_status") == {1: 1, 2: 0}
    assert by_id(current, "loan_int_rate")[1] is None
    # Adding an older version changes nothing; reading twice changes nothing.
    more = book(spark, rows + [dict(loan_id=2, received_at=T0 - dt.timedelta(days=9), loan_status=1)])
    again = latest_loan_versions(more.unionByName(more))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))


def test_dedupe_keeps_smallest_id_null_equals_null_and_case_matters(spark):
    rows = [
        dict(loan_id=5, person_emp_length=None),
        dict(loan_id=3, person_emp_length=None, originator_code="OR-9"),
        dict(loan_id=7, person_home_ownership="rent"),
        dict(loan_id=8, person_home_ownership="RENT ", loan_amnt=10000),
    ]
    kept = cleaning.dedupe_loan_rows(book(spark, rows))
    ids = sorted(r["loan_id"] for r in kept.collect())
    assert ids == [3, 7, 8]
    assert by_id(kept, "originator_code")[3] == "OR-9"


def test_normalize_and_fill_unknown(spark):
    rows = [
        dict(loan_id=1, person_home_ownership="\trent ", loan_grade=" b ", loan_intent="medical"),
        dict(loan_id=2, person_home_ownership=None, loan_grade="nan", loan_intent="  "),
        dict(loan_id=3, person_home_ownership="own ", loan_grade="N/A", loan_intent="#N/A"),
        dict(loan_id=4, person_home_ownership="<NA>", loan_grade="unknown", loan_intent="venture  capital"),
    ]
    normalized = cleaning.normalize_categories(book(spark, rows))
    assert by_id(normalized, "person_home_ownership") == {1: "RENT", 2: None, 3: "OWN", 4: "<NA>"}
    assert by_id(normalized, "loan_intent")[4] == "VENTURE  CAPITAL"
    twice = cleaning.normalize_categories(normalized)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, normalized.collect()))
    filled = cleaning.fill_unknown_categories(normalized)
    assert by_id(filled, "person_home_ownership") == {1: "RENT", 2: "UNKNOWN", 3: "OWN", 4: "UNKNOWN"}
    assert by_id(filled, "loan_grade") == {1: "B", 2: "UNKNOWN", 3: "UNKNOWN", 4: "UNKNOWN"}
    assert by_id(filled, "loan_intent") == {1: "MEDICAL", 2: "UNKNOWN", 3: "UNKNOWN", 4: "VENTURE  CAPITAL"}


def test_group_median_then_overall_median_after_group_fill(spark):
    rows = [
        dict(loan_id=1, loan_grade="A", person_emp_length=1.0),
        dict(loan_id=2, loan_grade="A", person_emp_length=3.0),
        dict(loan_id=3, loan_grade="A", person_emp_length=None),
        dict(loan_id=4, loan_grade="A", person_emp_length=None),
        dict(loan_id=5, loan_grade="B", person_emp_length=10.0),
        dict(loan_id=6, loan_grade="C", person_emp_length=None),
    ]
    imputed = cleaning.impute_grade_medians(book(spark, rows)).frame
    # Grade A fills with 2; grade C then takes the median of 1, 3, 2, 2, 10, which is 2 (not 3).
    assert by_id(imputed, "person_emp_length") == {1: 1.0, 2: 3.0, 3: 2.0, 4: 2.0, 5: 10.0, 6: 2.0}


def test_missing_grade_spellings_form_one_group_apart_from_unknown(spark):
    rows = [
        dict(loan_id=1, loan_grade=None, loan_int_rate=20.0),
        dict(loan_id=2, loan_grade="NAN", loan_int_rate=None),
        dict(loan_id=3, loan_grade="UNKNOWN", loan_int_rate=5.0),
        dict(loan_id=4, loan_grade="UNKNOWN", loan_int_rate=None),
    ]
    imputed = cleaning.impute_grade_medians(book(spark, rows)).frame
    assert by_id(imputed, "loan_int_rate") == {1: 20.0, 2: 20.0, 3: 5.0, 4: 5.0}


def test_age_filter_keeps_inclusive_range_and_drops_null(spark):
    rows = [dict(loan_id=i, person_age=a) for i, a in enumerate([17, 18, 100, 101, None, -1])]
    kept = cleaning.filter_age_range(book(spark, rows))
    assert sorted(r["person_age"] for r in kept.collect()) == [18, 100]


def test_cap_is_interpolated_upper_quantile_and_null_stays_null(spark):
    rows = [dict(loan_id=i, person_income=v) for i, v in enumerate([1, 2, 3, 10, None])]
    capping = cleaning.cap_income_and_amount(book(spark, rows))
    assert capping.caps["income_cap"] == pytest.approx(9.79)
    capped = by_id(capping.frame, "person_income_capped")
    assert [capped[i] for i in range(3)] == [1.0, 2.0, 3.0]
    assert capped[4] is None
    assert capped[3] == pytest.approx(9.79)
    assert by_id(capping.frame, "person_income")[3] == 10


@pytest.mark.parametrize(
    "column, values, expected",
    [
        ("person_income_capped", [-1, 0, 30000, 30001, 100000, 100001, None], [None, "<30k", "<30k", "30k-50k", "75k-100k", "100k+", None]),
        ("person_age", [17, 25, 26, 60, 61, 100, 101], ["18-25", "18-25", "26-35", "46-60", "60+", "60+", None]),
        ("loan_amnt_capped", [0, 5000, 25000, 25001, -5], ["<5k", "<5k", "15k-25k", "25k+", None]),
        ("loan_int_rate", [8.0, 8.01, 16.0, 20.0, 20.5, None], ["<8%", "8%-12%", "12%-16%", "16%-20%", "20%+", None]),
    ],
)
def test_bands_are_right_closed(spark, column, values, expected):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"loan_id bigint, {column} double")
    for c in ("person_income_capped", "person_age", "loan_amnt_capped", "loan_int_rate"):
        if c != column:
            df = df.withColumn(c, F.lit(None).cast("double"))
    band_col = {
        "person_income_capped": "income_band",
        "person_age": "age_band",
        "loan_amnt_capped": "loan_amount_band",
        "loan_int_rate": "interest_rate_band",
    }[column]
    got = by_id(add_loan_bands(df), band_col)
    assert [got[i] for i in range(len(values))] == expected


def test_risk_indicator_edges(spark):
    rows = [
        dict(loan_id=1, loan_int_rate=16.0, loan_percent_income=0.30, cb_person_default_on_file="Y"),
        dict(loan_id=2, loan_int_rate=15.99, loan_percent_income=0.29, cb_person_default_on_file="N"),
        dict(loan_id=3, loan_int_rate=None, loan_percent_income=None, cb_person_default_on_file="UNKNOWN", loan_status=None),
    ]
    flags = cleaning.risk_indicator_flags(book(spark, rows))
    assert by_id(flags, "high_interest_flag") == {1: 1, 2: 0, 3: 0}
    assert by_id(flags, "high_loan_to_income_flag") == {1: 1, 2: 0, 3: 0}
    assert by_id(flags, "previous_default_flag") == {1: 1, 2: 0, 3: 0}
    assert by_id(flags, "default_flag") == {1: 0, 2: 0, 3: None}


def _segmented(spark, rows):
    df = cleaning.risk_indicator_flags(book(spark, rows))
    for c in ("income_band", "age_band", "loan_amount_band", "interest_rate_band"):
        df = df.withColumn(c, F.lit("x"))
    return add_scorecard(df)


def test_scorecard_edges(spark):
    rows = [
        dict(loan_id=1, loan_percent_income=0.09, loan_int_rate=7.99, person_emp_length=1.0, cb_person_cred_hist_length=2),
        dict(loan_id=2, loan_percent_income=0.10, loan_int_rate=8.0, person_emp_length=2.0, cb_person_cred_hist_length=3),
        dict(loan_id=3, loan_percent_income=0.20, loan_int_rate=12.0, person_emp_length=5.0, cb_person_cred_hist_length=8),
        dict(loan_id=4, loan_percent_income=0.30, loan_int_rate=16.0, person_emp_length=None, cb_person_cred_hist_length=None),
        dict(loan_id=5, loan_percent_income=None, loan_int_rate=None),
    ]
    seg = _segmented(spark, rows)
    assert by_id(seg, "loan_to_income_score") == {1: 0, 2: 1, 3: 2, 4: 4, 5: 2}
    assert by_id(seg, "interest_rate_score") == {1: 0, 2: 1, 3: 2, 4: 4, 5: 2}
    assert by_id(seg, "employment_length_score")[1] == 2
    assert by_id(seg, "employment_length_score")[2] == 1
    assert by_id(seg, "employment_length_score")[3] == 0
    assert by_id(seg, "employment_length_score")[4] == 1
    assert by_id(seg, "credit_history_score") == {1: 2, 2: 1, 3: 0, 4: 1, 5: 1}


def test_all_unknown_scores_eleven_and_levels_cut_at_edges(spark):
    rows = [
        dict(
            loan_id=1,
            loan_grade="UNKNOWN",
            person_home_ownership="UNKNOWN",
            loan_percent_income=None,
            loan_int_rate=None,
            person_emp_length=None,
            cb_person_cred_hist_length=None,
            cb_person_default_on_file="UNKNOWN",
        )
    ]
    seg = _segmented(spark, rows)
    row = seg.first()
    assert row["credit_risk_score"] == 11
    assert row["credit_risk_level"] == "High"
    levels = spark.createDataFrame([(s,) for s in [5, 6, 9, 10, 14, 15]], "s bigint")
    from lendscope.operators.scorecard import risk_level

    got = [r[0] for r in levels.select(risk_level(F.col("s"))).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Very High"]


def test_rule_priority_and_watchlist(spark):
    rows = [
        dict(loan_id=1, loan_grade="A", person_home_ownership="OWN", loan_status=1, loan_percent_income=0.05, loan_int_rate=6.0, person_emp_length=9.0, cb_person_cred_hist_length=9),
        dict(loan_id=2, loan_grade="A", person_home_ownership="OWN", loan_status=None, loan_percent_income=0.05, loan_int_rate=6.0, person_emp_length=9.0, cb_person_cred_hist_length=9),
        dict(loan_id=3, loan_grade="G", person_home_ownership="RENT", loan_status=0, loan_percent_income=0.4, loan_int_rate=22.0, person_emp_length=0.0, cb_person_cred_hist_length=1),
    ]
    seg = _segmented(spark, rows)
    assert by_id(seg, "credit_risk_level")[1] == "Low"
    assert by_id(seg, "model_priority") == {1: "Priority Review", 2: "Routine Monitoring", 3: "Priority Review"}
    wl, hr = by_id(seg, "watchlist_flag"), by_id(seg, "high_risk_borrower_flag")
    assert all(wl[k] >= hr[k] for k in wl)


def test_group_total_skips_missing_labels_portfolio_counts_all(spark):
    rows = [
        dict(loan_id=1, loan_status=1),
        dict(loan_id=2, loan_status=0),
        dict(loan_id=3, loan_status=None),
    ]
    df = _segmented(spark, rows)
    grade = default_rate_summary(df, "loan_grade").first()
    assert grade["total_loans"] == 2
    assert grade["default_rate"] == 0.5
    portfolio = portfolio_risk_summary(df).first()
    assert portfolio["total_loans"] == 3
    assert portfolio["overall_default_rate"] == 0.5


def test_group_with_only_missing_labels_still_appears(spark):
    rows = [dict(loan_id=1, loan_grade="C", loan_status=None)]
    row = default_rate_summary(cleaning.risk_indicator_flags(book(spark, rows)), "loan_grade").first()
    assert row["total_loans"] == 0 and row["default_loans"] == 0 and row["default_rate"] is None


def test_duplicate_count_treats_null_and_nan_as_equal(spark):
    rows = [
        dict(loan_id=1, loan_int_rate=float("nan"), person_emp_length=None),
        dict(loan_id=1, loan_int_rate=float("nan"), person_emp_length=None),
        dict(loan_id=2),
    ]
    got = profiling.duplicate_rows(book(spark, rows), scope="raw_rows").first()
    assert got["duplicate_rows"] == 1


def test_quarantine_and_cleaned_partition_current_loans(spark):
    rows = [
        dict(loan_id=1),
        dict(loan_id=2),  # same fields as loan 1: a duplicate
        dict(loan_id=3, person_age=17),
        dict(loan_id=4, person_age=None, loan_amnt=500),
        dict(loan_id=5, person_age=45, loan_amnt=2000),
    ]
    plan = CleaningPlan(book(spark, rows))
    cleaned = {r["loan_id"] for r in plan.cleaned.collect()}
    rejected = {r["loan_id"]: r["reason"] for r in plan.rejected.collect()}
    assert cleaned == {1, 5}
    assert rejected == {2: "duplicate", 3: "age_out_of_range", 4: "age_out_of_range"}


def test_outcomes_latest_observation_wins_regardless_of_arrival(spark):
    current = book(spark, [dict(loan_id=1, loan_status=0), dict(loan_id=2, loan_status=None)])
    outcomes = spark.createDataFrame(
        [
            (1, T0 + dt.timedelta(days=10), T0 + dt.timedelta(days=90), 1),
            (1, T0 + dt.timedelta(days=20), T0 + dt.timedelta(days=21), 0),
            (1, T0 + dt.timedelta(days=20), T0 + dt.timedelta(days=21), 0),
            (9, T0, T0, 1),
        ],
        "loan_id bigint, observed_at timestamp, received_at timestamp, loan_status bigint",
    )
    merged = {r["loan_id"]: (r["loan_status"], r["status_source"]) for r in merge_loan_outcomes(current, outcomes).collect()}
    assert merged == {1: (0, "outcome"), 2: (None, "book")}
    orphans = orphan_outcomes(current, outcomes).collect()
    assert [(r["loan_id"], r["messages"]) for r in orphans] == [(9, 1)]


@pytest.mark.parametrize(
    "raw, expected",
    [(" Person Age ", "person_age"), ("A  B", "a__b"), ("LOAN_GRADE\t", "loan_grade"), ("Loan-Amnt", "loan-amnt")],
)
def test_header_names(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "n string").select(normalize_header_name(F.col("n"))).first()[0]
    assert got == expected


def test_cleaning_fit_reproduces_the_batch_cleaning(spark, small_dir):
    from lendscope.plans.book import book_plan

    plan = book_plan(spark, small_dir)
    fit = plan.cleaning.fit()
    again = fit.apply(plan.cleaning.deduped)
    a = sorted(map(tuple, again.collect()), key=repr)
    b = sorted(map(tuple, plan.cleaned.collect()), key=repr)
    assert a == b


def test_one_dimension_equals_its_own_summary(spark, small_dir):
    from lendscope.operators.summaries import DEFAULT_RATE_DIMENSIONS, default_rate_all_dimensions, one_dimension
    from lendscope.plans.book import book_plan

    cleaned = book_plan(spark, small_dir).cleaned
    stacked = default_rate_all_dimensions(cleaned)
    for key in DEFAULT_RATE_DIMENSIONS:
        a = one_dimension(stacked, key).collect()
        b = default_rate_summary(cleaned, key).collect()
        assert [r[0] for r in a] == [r[0] for r in b]
        for x, y in zip(a, b):
            assert x[1:4] == y[1:4]
            assert all(v == pytest.approx(w) for v, w in zip(x[4:], y[4:]) if v is not None)
