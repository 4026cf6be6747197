"""The whole workflow as resumable stages that write every output table.

Stages run in order: current loans, cleaning, segmentation, model, report.
Each stage reads its inputs from the tables the previous stage committed,
writes its own tables into a fresh attempt folder, and commits by writing a
small marker that names the attempt. Readers resolve tables through the
marker, so:

* a stage stopped part-way leaves no table that any reader can see;
* a restarted run skips every committed stage and redoes the rest;
* every committed output is whole, never a mix of two attempts.

Row-level tables are Parquet. Summary and dashboard tables are also exported
as headed UTF-8 CSV with a byte-order mark for spreadsheet and dashboard tools.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, BOOK_COLUMNS, LOAN_FIELDS, LOAN_ID, ORIGINATOR, RECEIVED_AT
from lendscope.operators import evaluation, profiling, review, summaries
from lendscope.operators.model import score_loans
from lendscope.operators.versions import apply_outcomes, latest_loan_versions, orphan_outcomes
from lendscope.plans.cleaning import CleaningFit, CleaningPlan
from lendscope.plans.modeling import ModelPlan
from lendscope.plans.reuse import ScratchTables
from lendscope.plans.segmentation import high_risk_borrowers, segment_loans
from lendscope.sources.csv_files import read_loan_csv, write_csv_with_bom
from lendscope.sources.tables import LOAN_CSV_LINES, LOAN_FILES, read_loan_book, read_loan_outcomes, read_table

STAGES = ("current", "clean", "segment", "model", "report")

DEFAULT_RATE_TABLES = (
    ("default_rate_by_loan_grade", "loan_grade"),
    ("default_rate_by_home_ownership", "person_home_ownership"),
    ("default_rate_by_loan_intent", "loan_intent"),
    ("default_rate_by_income_band", "income_band"),
    ("default_rate_by_age_band", "age_band"),
    ("default_rate_by_interest_rate_band", "interest_rate_band"),
    ("default_rate_by_loan_amount_band", "loan_amount_band"),
)


@dataclass
class RunFolder:
    """A run's output folder: ``<root>/<stage>/<attempt>/<table>`` plus ``<root>/_stages/<stage>`` markers."""

    spark: SparkSession
    root: str
    _attempts: dict = field(default_factory=dict)

    def __post_init__(self):
        self.scratch = ScratchTables(self.spark)

    def _marker(self, stage: str) -> str:
        return f"{self.root}/_stages/{stage}"

    def committed_attempt(self, stage: str) -> str | None:
        try:
            rows = self.spark.read.json(self._marker(stage)).collect()
        except AnalysisException:
            return None
        return rows[0]["attempt"] if rows else None

    def is_done(self, stage: str) -> bool:
        return self.committed_attempt(stage) is not None

    def begin(self, stage: str) -> None:
        self._attempts[stage] = uuid.uuid4().hex

    def path(self, stage: str, table: str, committed: bool = False) -> str:
        attempt = self.committed_attempt(stage) if committed else self._attempts[stage]
        return f"{self.root}/{stage}/{attempt}/{table}"

    def write(self, df: DataFrame, stage: str, table: str, export_csv: bool = False) -> None:
        """Write a table; a summary with ``export_csv`` is exported from the single file just written."""
        path = self.path(stage, table)
        (df.coalesce(1) if export_csv else df).write.mode("overwrite").parquet(path)
        if export_csv:
            write_csv_with_bom(self.spark.read.parquet(path), self.path(stage, f"csv/{table}"))

    def commit(self, stage: str, tables: list) -> None:
        """Make the stage's tables visible to readers and drop its intermediates."""
        self._mark(stage, {"stage": stage, "attempt": self._attempts[stage], "tables": ",".join(tables)})
        self.scratch.remove()

    def _mark(self, name: str, record: dict) -> None:
        schema = ", ".join(f"{key} string" for key in record)
        self.spark.createDataFrame([tuple(record.values())], schema).coalesce(1).write.mode("overwrite").json(self._marker(name))

    def claim(self, inputs: dict) -> None:
        """Record what the run reads; refuse a folder whose committed stages come from other inputs."""
        try:
            earlier = self.spark.read.json(self._marker("inputs")).first()
        except AnalysisException:
            earlier = None
        if earlier is None:
            self._mark("inputs", inputs)
        elif earlier.asDict() != inputs:
            raise ValueError(f"{self.root} holds a run with other inputs: {earlier.asDict()}")

    def read(self, stage: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, table, committed=True))

    def reuse(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate that several of a stage's tables read."""
        return self.scratch.keep(df)

    def model_path(self, stage: str = "model", committed: bool = True) -> str:
        return self.path(stage, "default_model", committed=committed)


def _ingest_stage(run: RunFolder, tables_dir: str) -> None:
    """Delivered CSV lines -> typed raw loans, quarantined lines, per-file reconciliation."""
    from lendscope.sources import csv_lines

    spark = run.spark
    lines = read_table(spark, tables_dir, LOAN_CSV_LINES)
    tokenized = run.reuse(csv_lines.tokenized_lines(lines))
    run.write(csv_lines.typed_loan_rows(csv_lines.raw_loan_fields(tokenized)), "ingest", "typed_loan_rows")
    run.write(csv_lines.quarantined_lines(tokenized), "ingest", "quarantined_lines")
    files = read_table(spark, tables_dir, LOAN_FILES)
    run.write(csv_lines.reconcile_row_counts(files, tokenized), "ingest", "file_reconciliation", export_csv=True)
    run.commit("ingest", ["typed_loan_rows", "quarantined_lines", "file_reconciliation"])


def csv_loans(spark: SparkSession, path: str) -> DataFrame:
    """The loans of headed CSV files as records of a book. The files number none: each gets a number as it is read."""
    absent = {ORIGINATOR: "string", APPLICATION_TS: "timestamp", RECEIVED_AT: "timestamp"}
    return read_loan_csv(spark, path).select(
        F.monotonically_increasing_id().alias(LOAN_ID), *[F.lit(None).cast(kind).alias(c) for c, kind in absent.items()], *LOAN_FIELDS
    )


def _current_stage(run: RunFolder, tables_dir: str, merge_outcomes: bool, from_csv: bool, csv_files: str | None) -> None:
    from lendscope.sources.csv_lines import delivered_loans

    spark = run.spark
    if csv_files:
        book = current = csv_loans(spark, csv_files)
    elif from_csv:
        book = current = delivered_loans(run.read("ingest", "typed_loan_rows"))
    else:
        book = read_loan_book(spark, tables_dir).select(*BOOK_COLUMNS)
        current = latest_loan_versions(book)
    tables = ["current_loans", "raw_duplicate_count"]
    if merge_outcomes:
        outcomes = read_loan_outcomes(spark, tables_dir)
        current = apply_outcomes(current, outcomes)
        run.write(orphan_outcomes(book, outcomes), "current", "orphan_outcomes")
        tables.append("orphan_outcomes")
    run.write(current, "current", "current_loans")
    run.write(profiling.duplicate_rows(book, scope="raw_rows"), "current", "raw_duplicate_count")
    run.commit("current", tables)


def _clean_stage(run: RunFolder) -> None:
    current = run.read("current", "current_loans").select(*BOOK_COLUMNS)

    def keep(df: DataFrame) -> DataFrame:
        run.write(df, "clean", "cleaned_loans")
        return run.spark.read.parquet(run.path("clean", "cleaned_loans"))

    plan = CleaningPlan(current, current=current, reuse=run.reuse, keep_cleaned=keep)
    cleaned = plan.cleaned
    names = ["cleaned_loans"]
    # All seven summaries come from one grouping-sets aggregate over one scan.
    stacked = run.reuse(summaries.default_rate_all_dimensions(cleaned))
    for name, key in DEFAULT_RATE_TABLES:
        run.write(summaries.one_dimension(stacked, key), "clean", name, export_csv=True)
        names.append(name)
    run.write(plan.rejected, "clean", "quarantined_loans")
    checks = profiling.null_counts(current, "before").unionByName(profiling.null_counts(cleaned, "after"))
    run.write(checks, "clean", "null_counts")
    run.write(profiling.duplicate_rows(current, list(LOAN_FIELDS), scope="loan_fields"), "clean", "duplicate_count")
    # What cleaning measured is stored too, so that later arrivals can be cleaned alike.
    fit = plan.fit()
    run.write(fit.group_medians, "clean", "grade_medians")
    run.write(fit.limits(), "clean", "medians_and_caps")
    run.commit("clean", names + ["quarantined_loans", "null_counts", "duplicate_count", "grade_medians", "medians_and_caps"])


def _segment_stage(run: RunFolder) -> None:
    cleaned = run.read("clean", "cleaned_loans")
    run.write(segment_loans(cleaned), "segment", "segmented_loans")
    segmented = run.spark.read.parquet(run.path("segment", "segmented_loans"))
    run.write(summaries.portfolio_risk_summary(segmented), "segment", "portfolio_risk_summary", export_csv=True)
    run.write(summaries.risk_level_summary(segmented), "segment", "risk_level_summary", export_csv=True)
    run.write(high_risk_borrowers(segmented), "segment", "high_risk_borrowers")
    run.commit("segment", ["segmented_loans", "portfolio_risk_summary", "risk_level_summary", "high_risk_borrowers"])


def _model_stage(run: RunFolder) -> None:
    segmented = run.read("segment", "segmented_loans")
    plan = ModelPlan(segmented, reuse=run.reuse)
    plan.model.write().overwrite().save(run.model_path(committed=False))
    if not plan.scored_test.isEmpty():
        plan.calibration.write().overwrite().save(run.path("model", "calibration"))
    run.write(plan.coefficients(), "model", "feature_coefficients", export_csv=True)
    run.write(plan.performance, "model", "performance_summary", export_csv=True)
    run.write(
        evaluation.classification_report(evaluation.confusion_matrix(plan.scored_test)),
        "model",
        "classification_report",
        export_csv=True,
    )
    run.write(plan.score_portfolio(), "model", "scored_loans")
    run.commit("model", ["default_model", "feature_coefficients", "performance_summary", "classification_report", "scored_loans"])


def _report_stage(run: RunFolder) -> None:
    scored = run.read("model", "scored_loans")
    performance = run.read("model", "performance_summary")
    coefficients = run.read("model", "feature_coefficients")
    tables = {
        "dashboard_overview": summaries.dashboard_overview(scored),
        "probability_band_summary": summaries.probability_band_summary(scored),
        "risk_level_model_summary": summaries.risk_level_model_summary(scored),
        "loan_grade_model_summary": summaries.loan_grade_model_summary(scored),
        "high_probability_loans": review.high_probability_loans(scored),
        "performance_long": evaluation.performance_long(performance),
        "top_model_features": review.top_model_features(coefficients),
    }
    for name, df in tables.items():
        run.write(df, "report", name, export_csv=name != "high_probability_loans")
    # The review list can be long: exported in its order as several CSV parts, each with header and mark.
    write_csv_with_bom(
        run.spark.read.parquet(run.path("report", "high_probability_loans")).orderBy(
            *review.high_probability_order()
        ),
        run.path("report", "csv/high_probability_loans"),
        single_file=False,
    )
    run.commit("report", list(tables))


STAGE_FUNCTIONS = {
    "clean": _clean_stage,
    "segment": _segment_stage,
    "model": _model_stage,
    "report": _report_stage,
}


def run_workflow(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    merge_outcomes: bool = False,
    stop_after: str | None = None,
    ingest: bool = False,
    from_csv: bool = False,
    csv_files: str | None = None,
) -> RunFolder:
    """Run every stage not yet committed in ``out_dir``; ``stop_after`` ends the run early.

    ``ingest`` also parses the delivered CSV lines; with ``from_csv`` the workflow
    runs on their loans instead of the loan book, and with ``csv_files`` on those of CSV files in that folder.
    """
    if (from_csv or csv_files) and merge_outcomes:
        raise ValueError("delivered CSV lines carry no loan number to merge outcomes by")
    run = RunFolder(spark, out_dir)
    run.claim({"tables": csv_files or tables_dir, "outcomes": str(merge_outcomes), "csv": "files" if csv_files else str(from_csv)})
    if (ingest or from_csv or stop_after == "ingest") and not run.is_done("ingest"):
        run.begin("ingest")
        _ingest_stage(run, tables_dir)
    if stop_after == "ingest":
        return run
    for stage in STAGES:
        if not run.is_done(stage):
            run.begin(stage)
            if stage == "current":
                _current_stage(run, tables_dir, merge_outcomes, from_csv, csv_files)
            else:
                STAGE_FUNCTIONS[stage](run)
        if stage == stop_after:
            break
    return run


def load_model(run: RunFolder) -> PipelineModel:
    return PipelineModel.load(run.model_path())


def load_calibration(run: RunFolder) -> IsotonicRegressionModel:
    """What turns the stored model's probabilities into actual default rates."""
    return IsotonicRegressionModel.load(run.path("model", "calibration", committed=True))


def score_with_stored_model(run: RunFolder, loans: DataFrame) -> DataFrame:
    """Clean, rate and score loan records by what an earlier run stored; nothing is measured or fitted on them."""
    fit = CleaningFit.stored(run.read("clean", "grade_medians"), run.read("clean", "medians_and_caps"))
    return score_loans(load_model(run), segment_loans(fit.apply(loans)))
