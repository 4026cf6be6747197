"""The command line runs the workflow into a folder and resumes it."""

from __future__ import annotations

from lendscope.__main__ import main
from lendscope.columns import LOAN_FIELDS
from lendscope.plans.run import RunFolder
from lendscope.sources.tables import read_loan_book


def test_cli_runs_and_resumes(spark, small_dir, scratch_dir, capsys):
    out = f"{scratch_dir}/cli-run"
    main(["--tables", small_dir, "--out", out, "--stop-after", "current"])
    first = capsys.readouterr().out
    assert "current committed" in first and "clean pending" in first
    attempt = RunFolder(spark, out).committed_attempt("current")
    main(["--tables", small_dir, "--out", out, "--stop-after", "clean"])
    second = capsys.readouterr().out
    assert "clean committed" in second
    assert RunFolder(spark, out).committed_attempt("current") == attempt


def test_cli_starts_from_csv_files_and_scores_by_an_earlier_run(spark, small_dir, scratch_dir):
    files, run, scores = (f"{scratch_dir}/{name}" for name in ("loan-csv", "csv-run", "csv-scores"))
    loans = read_loan_book(spark, small_dir).select(*LOAN_FIELDS).limit(1_500)
    loans.repartition(3).write.option("header", True).option("escape", '"').csv(files)
    main(["--csv-files", files, "--out", run, "--stop-after", "model"])
    scored = RunFolder(spark, run).read("model", "scored_loans")
    assert 0 < scored.count() <= 1_500
    main(["--csv-files", files, "--score-with", run, "--out", scores])
    again = spark.read.parquet(scores)
    assert again.columns == scored.columns
    # Scoring alone removes no repeated loans, so it has all the run has.
    assert again.count() >= scored.count() and again.where("predicted_default_probability IS NULL").count() < again.count() / 10
