"""The end-to-end run: a stopped run resumes without redoing committed stages and ends as one clean run would."""

from __future__ import annotations

from lendscope.plans.run import STAGES, RunFolder, run_workflow

from .compare import canon_rows


def test_stopped_run_resumes_and_matches_uninterrupted(spark, small_dir, scratch_dir):
    interrupted = f"{scratch_dir}/run-interrupted"
    first = run_workflow(spark, small_dir, interrupted, stop_after="segment")
    done_before = {s: first.committed_attempt(s) for s in STAGES}
    assert done_before["segment"] is not None and done_before["model"] is None

    # A stage that started but never committed leaves nothing a reader can see.
    partial = RunFolder(spark, interrupted)
    partial.begin("model")
    spark.range(3).write.parquet(partial.path("model", "scored_loans"))
    assert partial.committed_attempt("model") is None

    resumed = run_workflow(spark, small_dir, interrupted)
    for stage in ("current", "clean", "segment"):
        assert resumed.committed_attempt(stage) == done_before[stage]
    assert all(resumed.is_done(s) for s in STAGES)

    clean = run_workflow(spark, small_dir, f"{scratch_dir}/run-clean")
    for stage, table in [
        ("clean", "cleaned_loans"),
        ("clean", "default_rate_by_loan_grade"),
        ("clean", "quarantined_loans"),
        ("segment", "segmented_loans"),
        ("model", "performance_summary"),
        ("report", "dashboard_overview"),
    ]:
        a = canon_rows(resumed.read(stage, table).collect())
        b = canon_rows(clean.read(stage, table).collect())
        assert a == b, (stage, table)
    assert resumed.read("model", "scored_loans").count() == resumed.read("segment", "segmented_loans").count()


def test_run_with_ingest_and_outcomes_writes_every_table(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from lendscope.plans import queries

    run = run_workflow(spark, small_dir, f"{scratch_dir}/run-full", merge_outcomes=True, ingest=True, stop_after="clean")
    assert run.read("ingest", "typed_loan_rows").count() == queries.ingest_loan_csv_files(spark, small_dir).count()
    reconciliation = run.read("ingest", "file_reconciliation")
    totals = reconciliation.agg(F.sum("parsed_rows"), F.sum("quarantined_lines")).first()
    assert totals[1] == run.read("ingest", "quarantined_lines").count()
    assert run.read("current", "orphan_outcomes").count() == queries.orphan_outcomes(spark, small_dir).count()
    merged = {r["loan_id"]: r["loan_status"] for r in queries.merge_loan_outcomes(spark, small_dir).collect()}
    stored = {r["loan_id"]: r["loan_status"] for r in run.read("current", "current_loans").collect()}
    assert merged == stored
    raw_dupes = run.read("current", "raw_duplicate_count").first()["duplicate_rows"]
    expected = [r for r in queries.duplicate_count(spark, small_dir).collect() if r["scope"] == "raw_rows"][0]
    assert raw_dupes == expected["duplicate_rows"]


def test_other_inputs_are_refused_and_intermediates_removed(spark, small_dir, medium_dir, scratch_dir):
    import glob

    import pytest

    from lendscope.plans.reuse import shared_root

    def intermediates():
        return set(glob.glob(shared_root(spark).removeprefix("file:") + "/lendscope-tables/*"))

    before = intermediates()
    out = f"{scratch_dir}/run-inputs"
    run_workflow(spark, small_dir, out, stop_after="clean")
    assert intermediates() == before
    with pytest.raises(ValueError, match="other inputs"):
        run_workflow(spark, medium_dir, out, stop_after="clean")
    with pytest.raises(ValueError, match="other inputs"):
        run_workflow(spark, small_dir, out, stop_after="clean", merge_outcomes=True)


def test_delivered_loans_are_scored_by_the_stored_model(spark, small_dir):
    """Each line's result comes from its twelve fields alone, whatever else is delivered."""
    from pyspark.sql import functions as F

    from lendscope.columns import LOAN_FIELDS
    from lendscope.plans import queries
    from lendscope.plans.book import book_plan
    from lendscope.plans.run import score_with_stored_model
    from lendscope.sources.csv_lines import delivered_loans, line_of_loan

    scored = queries.score_delivered_loans(spark, small_dir)
    typed = queries.ingest_loan_csv_files(spark, small_dir)
    assert scored.count() == typed.where(F.col("person_age").between(18, 100)).count() > 0
    results = scored.join(typed, ["file_id", "line_no"]).groupBy(*LOAN_FIELDS).agg(F.countDistinct("predicted_default_probability").alias("n"))
    assert results.where("n > 1").count() == 0
    file_id = typed.agg(F.min("file_id")).first()[0]
    alone = score_with_stored_model(book_plan(spark, small_dir).stage("model"), delivered_loans(typed.where(F.col("file_id") == file_id)))
    columns = ("line_no", "credit_risk_score", "predicted_default_probability")
    assert canon_rows(alone.select(*line_of_loan(), "*").select(*columns).collect()) == canon_rows(
        scored.where(F.col("file_id") == file_id).select(*columns).collect()
    )


def test_backtest_trains_on_earlier_years_only(spark, small_dir):
    from lendscope.plans import queries

    years = queries.walk_forward_backtest(spark, small_dir).orderBy("test_year").collect()
    assert years
    for earlier, later in zip(years, years[1:]):
        assert later["train_rows"] == earlier["train_rows"] + earlier["test_rows"]
    assert all(0 < y["train_default_rate"] < 1 and 0 <= y["roc_auc"] <= 1 for y in years)
