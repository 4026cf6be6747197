"""Calibration, scorecard ranges, record history and layout against brute force on small or given tables."""

from __future__ import annotations

import itertools
import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from lendscope.columns import BOOK_COLUMNS, FIELD_TYPES
from lendscope.operators import binning, exposure, record_history
from lendscope.operators.calibration import calibrate, fit_calibration
from lendscope.plans import queries
from lendscope.plans.reuse import checkpointed


def pooled(pairs):
    """Least-squares never falling values by pooling neighbours, one loan at a time."""
    blocks = []
    for p, group in itertools.groupby(sorted(pairs), key=lambda x: x[0]):
        labels = [y for _, y in group]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, size, members = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + members]
    return {p: total / size for total, size, members in blocks for p in members}


def test_calibration_equals_pooling_neighbours(spark):
    draw = random.Random(3)
    loans = [(round(draw.random(), 2), int(draw.random() < 0.3)) for _ in range(500)]
    held_out = spark.createDataFrame(loans, "predicted_default_probability double, default_flag bigint")
    fitted = fit_calibration(held_out)
    expected = pooled(loans)
    for p, _, value in calibrate(fitted, held_out).distinct().collect():
        assert value == pytest.approx(expected[p], abs=1e-12)
    others = spark.createDataFrame([(None, 1), (-1.0, 1), (2.0, 1), (0.005, 1)], held_out.schema)
    null, low, high, between = (r[-1] for r in calibrate(fitted, others).collect())
    assert null is None and (low, high) == (expected[min(expected)], expected[max(expected)])
    assert expected[0.0] <= between <= expected[0.01]


def test_calibrated_book_keeps_its_laws(spark, medium_dir):
    found = queries.calibrated_default_probabilities(spark, medium_dir).toPandas()
    assert found["loan_id"].is_unique and set(found["split"].dropna()) == {"train", "test"}
    ordered = found.sort_values("predicted_default_probability")["calibrated_default_probability"].to_numpy()
    assert (np.diff(ordered) >= -1e-12).all()
    test = found[found["split"] == "test"]
    assert test["calibrated_default_probability"].mean() == pytest.approx(test["default_flag"].mean())
    expected = pooled(zip(test["predicted_default_probability"], test["default_flag"]))
    assert np.allclose(test["calibrated_default_probability"], [expected[p] for p in test["predicted_default_probability"]])


def most_information(loans, defaults, max_bins, min_share):
    """The greatest information value over all cuts."""
    n, most = len(loans), 0.0
    for count in range(1, max_bins):
        for inner in itertools.combinations(range(1, n), count):
            parts = [slice(a, b) for a, b in itertools.pairwise((0, *inner, n))]
            size, bad = np.array([loans[p].sum() for p in parts]), np.array([defaults[p].sum() for p in parts])
            steps = np.diff(bad / size)
            if (size >= min_share * loans.sum()).all() and (bad > 0).all() and (bad < size).all() and ((steps > 0).all() or (steps < 0).all()):
                most = max(most, binning.information(bad, size - bad, defaults.sum(), (loans - defaults).sum()).sum())
    return most


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_trying_all(seed):
    draw = np.random.default_rng(seed)
    loans = draw.integers(1, 40, 12)
    defaults = draw.binomial(loans, np.linspace(0.1, 0.6, 12) if seed % 2 else 0.3)
    cuts = binning.best_cuts(loans, defaults, 4, 0.05)
    bins = [slice(a, b) for a, b in itertools.pairwise(cuts)]
    size, bad = np.array([loans[p].sum() for p in bins]), np.array([defaults[p].sum() for p in bins])
    found = binning.information(bad, size - bad, defaults.sum(), (loans - defaults).sum()).sum() if len(bins) > 1 else 0.0
    assert found == pytest.approx(most_information(loans, defaults, 4, 0.05))


def test_ranges_cover_all_loans_and_keep_their_rules(spark, medium_dir):
    frame = queries.model_frame(spark, medium_dir).toPandas()
    found = queries.scorecard_bins(spark, medium_dir).toPandas()
    assert found["feature"].nunique() == 7
    for feature, bins in found.groupby("feature"):
        assert list(bins["bin_no"]) == list(range(1, len(bins) + 1)) and len(bins) <= 5
        assert bins["total_loans"].sum() == len(frame) and bins["default_loans"].sum() == frame["default_flag"].sum()
        for row in bins.itertuples():
            inside = frame[frame[feature].between(row.lowest_value, row.highest_value)]
            assert (len(inside), inside["default_flag"].sum()) == (row.total_loans, row.default_loans)
        steps = np.diff(bins["default_rate"])
        assert len(bins) == 1 or ((bins["total_loans"] >= 0.05 * len(frame)).all() and ((steps > 0).all() or (steps < 0).all()))
    # Ages are few enough to choose the cuts from every single one.
    ages = frame.groupby("person_age")["default_flag"].agg(["size", "sum"]).to_numpy().T
    bins = found[found["feature"] == "person_age"]
    cuts = binning.best_cuts(*ages, 5, 0.05)
    best = binning._describe("", dict(zip(("loans", "defaults", "lowest", "highest"), (*ages, *ages))), cuts)[0][-1]
    assert bins["information_value"].iloc[0] >= min(0.99 * best, best - 0.001)


def made_up_records(draw, loans=25):
    """Records of a few loans that change, change back and come twice."""
    start = datetime(2024, 1, 1)
    rows = []
    for loan in range(loans):
        for day in draw.sample(range(40), draw.randint(1, 8)):
            fields = {c: None for c in BOOK_COLUMNS} | {"loan_id": loan, "received_at": start + timedelta(days=day), "loan_status": draw.choice([None, 0, 1])}
            rows += [tuple(fields.values())] * draw.randint(1, 2)
    return rows


def test_late_records_find_their_place(spark, scratch_dir):
    kinds = {"loan_id": "bigint", "originator_code": "string", "application_ts": "timestamp", "received_at": "timestamp"} | FIELD_TYPES
    schema = ", ".join(f"{c} {kinds[c]}" for c in BOOK_COLUMNS)
    draw = random.Random(5)
    rows = made_up_records(draw)
    draw.shuffle(rows)
    whole = record_history.record_intervals(spark.createDataFrame(rows, schema))
    path = os.path.join(scratch_dir, "record-history")
    record_history.start_history(spark.createDataFrame(rows[:60], schema), path, groups=8)
    for part in (rows[60:63], rows[63:], rows[:10]):
        record_history.update_history(spark, spark.createDataFrame(part, schema), path, checkpointed, groups=8)
    stored = spark.read.parquet(path).select(*whole.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect()))
    # Any moment's rows are the newest records by then.
    moment = datetime(2024, 1, 20)
    newest = {}
    for row in sorted((r for r in rows if r[3] <= moment), key=lambda r: r[3]):
        newest[row[0]] = row[BOOK_COLUMNS.index("loan_status")]
    assert {r["loan_id"]: r["loan_status"] for r in record_history.book_at(stored, moment).collect()} == newest


def test_shocks_keep_the_totals_and_the_base_is_the_scored_book(spark, medium_dir):
    found = queries.stress_test_portfolio(spark, medium_dir).toPandas()
    totals = found.groupby("scenario")[["total_loans", "total_loan_amount"]].sum()
    assert len(totals) == 4 and len(totals.drop_duplicates()) == 1
    base = found[found["scenario"] == "base"].set_index("credit_risk_level")
    scored = queries.score_portfolio(spark, medium_dir).toPandas().groupby("credit_risk_level")
    assert scored.size().to_dict() == base["total_loans"].to_dict()
    means = scored["predicted_default_probability"].mean()
    assert np.allclose(means, base.loc[means.index, "average_predicted_default_probability"])
    low = found[found["credit_risk_level"] == "Low"].set_index("scenario")["total_loans"]
    assert low["combined"] <= min(low["income_down"], low["rates_up"]) and low["rates_up"] <= low["base"]


def test_contributions_add_up_to_the_log_odds(spark, medium_dir):
    found = queries.high_probability_reasons(spark, medium_dir).toPandas()
    per_loan = found.groupby("loan_id")
    assert (per_loan["reason_rank"].agg(lambda r: sorted(r) == list(range(1, 14)))).all()
    p = per_loan["predicted_default_probability"].first()
    rest = np.log(p / (1 - p)) - per_loan["contribution"].sum()
    assert len(p) == queries.high_probability_loans(spark, medium_dir).count() and np.ptp(rest) < 1e-6


def test_exposure_takes_the_last_balance_and_status(spark):
    """Made-up loans: one without messages, one that defaulted last, one cured whose last balance is missing."""
    at = [datetime(2024, 1, day) for day in (1, 2, 3)]
    loans = [(1, "Low", None, 100, 0.1), (2, "Low", 0, 100, 0.2), (3, "Low", 1, 100, 0.5), (4, "High", 1, None, 0.5)]
    calibrated = spark.createDataFrame(
        loans, "loan_id bigint, credit_risk_level string, loan_status bigint, loan_amnt bigint, calibrated_default_probability double"
    )
    messages = [(2, at[0], 0, 90.0), (2, at[1], 1, 80.0), (3, at[1], 0, 60.0), (3, at[2], 0, float("nan")), (3, at[0], 1, 70.0), (9, at[0], 1, 5.0)]
    outcomes = spark.createDataFrame([*messages, messages[0]], "loan_id bigint, observed_at timestamp, loan_status bigint, outstanding_balance double")
    rows = {r[0]: tuple(r)[1:] for r in exposure.expected_default_exposure(calibrated, outcomes).collect()}
    assert rows == {"Low": (2, 160.0, 1, 80.0, pytest.approx(40.0)), "High": (0, 0.0, 1, 0.0, 0.0)}
