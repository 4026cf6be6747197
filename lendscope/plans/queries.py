"""Named jobs over a folder of loan tables: each takes (spark, tables_dir) and returns a DataFrame.

The folder holds ``loan_book``, ``loan_outcomes``, ``loan_files`` and
``loan_csv_lines`` as Parquet. Jobs build on one another in the order of the
workflow: current loans, cleaning, segmentation, model, reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, BOOK_COLUMNS, CATEGORY_FIELDS, HIGH_PROBABILITY_FROM, LOAN_FIELDS, LOAN_ID, ORIGINATOR, RECEIVED_AT
from lendscope.operators import (
    binning,
    calibration,
    cleaning,
    drift,
    evaluation,
    exposure,
    history,
    originators,
    profiling,
    reasons,
    record_history,
    repeats,
    review,
    summaries,
    traits,
)
from lendscope.operators import model as model_ops
from lendscope.operators.versions import MERGED_STATUS_COLUMNS, apply_outcomes
from lendscope.operators.versions import latest_loan_versions as latest_loan_versions_op
from lendscope.operators.versions import orphan_outcomes as orphan_outcomes_op
from lendscope.plans import segmentation
from lendscope.plans.book import book_plan
from lendscope.plans.modeling import ModelPlan, walk_forward


# ---------------------------------------------------------------- current loans


def latest_loan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current book, one record per loan: its newest delivery."""
    plan = book_plan(spark, tables_dir)
    return plan.written("current_loans", lambda: plan.current)


def merge_loan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the book with each loan's latest servicing outcome, and the outcomes of unknown loans apart."""
    plan = book_plan(spark, tables_dir)
    plan.written("orphan_outcomes", lambda: orphan_outcomes_op(plan.book, plan.outcomes))
    return plan.written("merged_loans", lambda: apply_outcomes(plan.current, plan.outcomes)).select(*MERGED_STATUS_COLUMNS)


def orphan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servicing messages naming loans the book never carried."""
    plan = book_plan(spark, tables_dir)
    return orphan_outcomes_op(plan.book, plan.outcomes).orderBy(LOAN_ID)


# ---------------------------------------------------------------- cleaning


def clean_raw_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned and banded loans with their summaries, checks and quarantine."""
    return book_plan(spark, tables_dir).stage("clean").read("clean", "cleaned_loans")


def dedupe_loan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).cleaning.deduped


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).cleaning.normalized.select(LOAN_ID, *CATEGORY_FIELDS)


def impute_grade_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).cleaning.imputation.frame.select(LOAN_ID, *cleaning.IMPUTED_FIELDS)


def approx_grade_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.approx_grade_medians(book_plan(spark, tables_dir).cleaning.normalized)


def fill_unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = book_plan(spark, tables_dir).cleaning.normalized
    return cleaning.fill_unknown_categories(normalized).select(LOAN_ID, *CATEGORY_FIELDS)


def filter_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).cleaning.aged.select(LOAN_ID, "person_age")


def cap_income_and_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    capping = book_plan(spark, tables_dir).cleaning.capping
    return capping.frame.select(
        LOAN_ID,
        "person_income_capped",
        "loan_amnt_capped",
        F.lit(capping.caps.get("income_cap")).cast("double").alias("income_cap"),
        F.lit(capping.caps.get("amount_cap")).cast("double").alias("amount_cap"),
    )


def approx_income_amount_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.approx_caps(book_plan(spark, tables_dir).cleaning.aged)


def _band_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return book_plan(spark, tables_dir).cleaned.select(LOAN_ID, name)

    job.__name__ = name
    job.__doc__ = f"Each cleaned loan's {name.replace('_', ' ')}."
    return job


income_band = _band_job("income_band")
age_band = _band_job("age_band")
loan_amount_band = _band_job("loan_amount_band")
interest_rate_band = _band_job("interest_rate_band")


def risk_indicator_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).cleaned.select(
        LOAN_ID, "default_flag", "high_loan_to_income_flag", "previous_default_flag", "high_interest_flag"
    )


def quarantine_rejected_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current loans that cleaning removes, each with its reason."""
    plan = book_plan(spark, tables_dir)
    return plan.written("quarantined_loans", lambda: plan.cleaning.rejected)


# ---------------------------------------------------------------- data checks


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = book_plan(spark, tables_dir)
    return profiling.table_shape(
        [("raw", plan.book), ("current", plan.current), ("cleaned", plan.cleaned), ("segmented", plan.segmented)]
    )


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = book_plan(spark, tables_dir)
    return profiling.null_counts(plan.current, "before").unionByName(profiling.null_counts(plan.cleaned, "after"))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = book_plan(spark, tables_dir)
    return profiling.duplicate_rows(plan.book.select(*BOOK_COLUMNS), scope="raw_rows").unionByName(
        profiling.duplicate_rows(plan.current, list(LOAN_FIELDS), scope="loan_fields")
    )


def loan_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(book_plan(spark, tables_dir).current, "loan_status")


# ---------------------------------------------------------------- default-rate summaries


def _summary_job(key: str, name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return summaries.default_rate_summary(book_plan(spark, tables_dir).cleaned, key)

    job.__name__ = name
    job.__doc__ = f"Loans, defaults, exposure and averages per {key} of cleaned loans."
    return job


default_rate_by_loan_grade = _summary_job("loan_grade", "default_rate_by_loan_grade")
default_rate_by_home_ownership = _summary_job("person_home_ownership", "default_rate_by_home_ownership")
default_rate_by_loan_intent = _summary_job("loan_intent", "default_rate_by_loan_intent")
default_rate_by_income_band = _summary_job("income_band", "default_rate_by_income_band")
default_rate_by_age_band = _summary_job("age_band", "default_rate_by_age_band")
default_rate_by_interest_rate_band = _summary_job("interest_rate_band", "default_rate_by_interest_rate_band")
default_rate_by_loan_amount_band = _summary_job("loan_amount_band", "default_rate_by_loan_amount_band")
default_rate_by_originator = _summary_job("originator_code", "default_rate_by_originator")


def default_rate_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.default_rate_all_dimensions(book_plan(spark, tables_dir).cleaned)


def monthly_default_rate_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_default_rate_by_grade(book_plan(spark, tables_dir).cleaned)


# ---------------------------------------------------------------- segmentation


def segment_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the segmented loans, two summaries and the review list; return the loans as written."""
    plan = book_plan(spark, tables_dir)
    segmented = plan.written("segmented_loans", lambda: plan.segmented)
    plan.written("portfolio_risk_summary", lambda: summaries.portfolio_risk_summary(segmented))
    plan.written("risk_level_summary", lambda: summaries.risk_level_summary(segmented))
    plan.written("high_risk_borrowers", lambda: segmentation.high_risk_borrowers(segmented))
    return segmented


def _score_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return book_plan(spark, tables_dir).segmented.select(LOAN_ID, name)

    job.__name__ = name
    job.__doc__ = f"Each cleaned loan's {name.replace('_', ' ')}."
    return job


loan_grade_score = _score_job("loan_grade_score")
home_ownership_score = _score_job("home_ownership_score")
loan_to_income_score = _score_job("loan_to_income_score")
interest_rate_score = _score_job("interest_rate_score")
previous_default_score = _score_job("previous_default_score")
employment_length_score = _score_job("employment_length_score")
credit_history_score = _score_job("credit_history_score")
credit_risk_score = _score_job("credit_risk_score")
high_risk_borrower_flag = _score_job("high_risk_borrower_flag")
watchlist_flag = _score_job("watchlist_flag")
rule_priority = _score_job("model_priority")


def credit_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).segmented.select(LOAN_ID, "credit_risk_score", "credit_risk_level")


def portfolio_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.portfolio_risk_summary(book_plan(spark, tables_dir).segmented)


def risk_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.risk_level_summary(book_plan(spark, tables_dir).segmented)


def sort_by_risk_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sort_by_risk_order(book_plan(spark, tables_dir).segmented)


def watchlist_by_originator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.watchlist_by_originator(book_plan(spark, tables_dir).segmented)


def high_risk_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review list of High and Very High loans, riskiest first."""
    plan = book_plan(spark, tables_dir)
    written = plan.written("high_risk_borrowers", lambda: segmentation.high_risk_borrowers(plan.segmented))
    return written.orderBy(*segmentation.riskiest_first()).select(
        LOAN_ID, "credit_risk_score", "credit_risk_level", "loan_amnt", "loan_int_rate", "model_priority"
    )


def top_risk_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.top_risk_borrowers(book_plan(spark, tables_dir).segmented)


# ---------------------------------------------------------------- model


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.frame


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.split.select(LOAN_ID, "default_flag", "split")


def standardize_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.scaling_table()


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.one_hot_table()


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.feature_vectors()


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).modeling.class_weights()


def fit_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model with its scaling and encoding; return its parameters as read back."""
    from lendscope.plans.run import load_model

    plan = book_plan(spark, tables_dir)
    return ModelPlan(plan.segmented, fitted=load_model(plan.stage("model"))).parameters()


def feature_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model's coefficients, strongest first."""
    written = book_plan(spark, tables_dir).stage("model").read("model", "feature_coefficients")
    return written.orderBy(F.desc("absolute_coefficient"), F.asc("feature"))


def top_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.top_model_features(book_plan(spark, tables_dir).modeling.coefficients())


def score_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all segmented loans with their scores, and return them as written."""
    plan = book_plan(spark, tables_dir)
    return plan.written("scored_loans", lambda: plan.scored)


def model_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).scored.select(LOAN_ID, "predicted_default_probability", "model_risk_band")


def model_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_plan(spark, tables_dir).scored.select(LOAN_ID, "predicted_default_probability", "model_priority")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(book_plan(spark, tables_dir).modeling.scored_test)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_metrics(book_plan(spark, tables_dir).modeling.scored_test)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    auc = book_plan(spark, tables_dir).modeling.roc_auc
    return spark.createDataFrame([(auc,)], "roc_auc double")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(book_plan(spark, tables_dir).modeling.scored_test)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluation.confusion_matrix(book_plan(spark, tables_dir).modeling.scored_test))


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model's performance on held-out loans."""
    return book_plan(spark, tables_dir).stage("model").read("model", "performance_summary")


def performance_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.performance_long(book_plan(spark, tables_dir).modeling.performance)


def describe_predicted_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lendscope.plans.reuse import checkpointed

    return profiling.describe_numeric(book_plan(spark, tables_dir).scored, "predicted_default_probability", reuse=checkpointed)


def probability_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.probability_band_counts(book_plan(spark, tables_dir).scored)


# ---------------------------------------------------------------- reports


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.dashboard_overview(book_plan(spark, tables_dir).scored)


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_overview(spark, tables_dir).select(
        "total_loans",
        "actual_default_rate",
        "average_predicted_default_probability",
        F.col("high_probability_loans_50pct_plus").alias("high_probability_loans"),
    )


def probability_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.probability_band_summary(book_plan(spark, tables_dir).scored)


def risk_level_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.risk_level_model_summary(book_plan(spark, tables_dir).scored)


def loan_grade_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.loan_grade_model_summary(book_plan(spark, tables_dir).scored)


def high_probability_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review list of loans likely to default, likeliest first."""
    written = book_plan(spark, tables_dir).stage("report").read("report", "high_probability_loans")
    return written.orderBy(*review.high_probability_order())


def review_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_probability_loans(spark, tables_dir).select(LOAN_ID, "predicted_default_probability", "review_priority")


def rule_vs_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rule_vs_model_agreement(book_plan(spark, tables_dir).scored)


def high_probability_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.high_probability_by_grade(book_plan(spark, tables_dir).scored)


def priority_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.priority_breakdown(book_plan(spark, tables_dir).scored)


# ---------------------------------------------------------------- delivered CSV files


def _tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lendscope.sources import csv_lines

    return csv_lines.tokenized_lines(book_plan(spark, tables_dir).csv_lines)


def normalize_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file's header fields mapped to canonical column names."""
    from lendscope.sources import csv_lines

    return csv_lines.header_fields(book_plan(spark, tables_dir).csv_lines)


def ingest_loan_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed loan of every readable delivered line, and the unreadable lines with their reason."""
    return book_plan(spark, tables_dir).stage("ingest").read("ingest", "typed_loan_rows")


def coerce_numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text and parsed value of every numeric field of every readable line."""
    from lendscope.sources import csv_lines

    return csv_lines.numeric_field_values(csv_lines.raw_loan_fields(_tokenized(spark, tables_dir)))


def reconcile_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against parsed and quarantined rows per delivered file."""
    from lendscope.sources import csv_lines

    plan = book_plan(spark, tables_dir)
    return csv_lines.reconcile_row_counts(plan.files, _tokenized(spark, tables_dir))


# ---------------------------------------------------------------- exports and the saved model


def export_csv_with_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the grade summary as CSV with a byte-order mark, then read it back typed."""
    from lendscope.plans.outputs import new_output_dir
    from lendscope.sources.csv_files import read_csv_with_header, write_csv_with_bom

    summary = default_rate_by_loan_grade(spark, tables_dir)
    path = new_output_dir(spark, "exports") + "/default_rate_by_loan_grade"
    write_csv_with_bom(summary, path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in summary.schema.fields)
    return read_csv_with_header(spark, path, schema)


def _saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    plan = book_plan(spark, tables_dir)
    path = getattr(plan, "_saved_model_path", None)
    if path is None:
        from lendscope.plans.outputs import new_output_dir

        path = new_output_dir(spark, "models") + "/default_model"
        plan.modeling.model.write().overwrite().save(path)
        plan._saved_model_path = path
    return path


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of the in-memory model and of the same model saved and reloaded in a new session."""
    from pyspark.ml import PipelineModel

    plan = book_plan(spark, tables_dir)
    path = _saved_model_path(spark, tables_dir)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    before = model_ops.probability_of_default(plan.modeling.model, plan.segmented).withColumnRenamed(
        "predicted_default_probability", "probability_before"
    )
    both = model_ops.probability_of_default(reloaded, before).withColumnRenamed(
        "predicted_default_probability", "probability_after"
    )
    return both.select(LOAN_ID, "probability_before", "probability_after")


def score_pending_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans without a known outcome, scored by the saved model reloaded from storage."""
    from pyspark.ml import PipelineModel

    plan = book_plan(spark, tables_dir)
    reloaded = PipelineModel.read().session(spark.newSession()).load(_saved_model_path(spark, tables_dir))
    pending = plan.segmented.where(F.col("loan_status").isNull())
    return model_ops.score_loans(reloaded, pending).select(
        LOAN_ID,
        "originator_code",
        "application_ts",
        "credit_risk_level",
        "predicted_default_probability",
        "model_risk_band",
        "model_priority",
    )


# ---------------------------------------------------------------- whole stages


def train_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stages up to the model (fit, evaluate, save, score, write) and return its performance row."""
    return performance_summary(spark, tables_dir)


def prepare_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dashboard tables from the stored model-stage tables and return the overview row."""
    return book_plan(spark, tables_dir).stage("report").read("report", "dashboard_overview")


def credit_risk_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run cleaning, segmentation, model and reporting end to end; return the overview row."""
    from lendscope.plans.outputs import new_output_dir
    from lendscope.plans.run import run_workflow

    run = run_workflow(spark, tables_dir, new_output_dir(spark, "runs"))
    return run.read("report", "dashboard_overview")


def credit_risk_run_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow on the loans of the delivered CSV files; return the overview row."""
    from lendscope.plans.outputs import new_output_dir
    from lendscope.plans.run import run_workflow

    run = run_workflow(spark, tables_dir, new_output_dir(spark, "runs"), from_csv=True)
    return run.read("report", "dashboard_overview")


def score_delivered_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the loans of delivered CSV files by the model and statistics that the book's run stored."""
    from lendscope.plans.outputs import new_output_dir
    from lendscope.plans.run import score_with_stored_model
    from lendscope.sources.csv_lines import delivered_loans, line_of_loan

    plan = book_plan(spark, tables_dir)
    delivered = delivered_loans(plan.stage("ingest").read("ingest", "typed_loan_rows"))
    path = new_output_dir(spark, "scored-deliveries")
    score_with_stored_model(plan.stage("model"), delivered).select(*line_of_loan(), "*").write.parquet(path)
    return spark.read.parquet(path).select(
        "file_id",
        "line_no",
        "credit_risk_score",
        "credit_risk_level",
        "predicted_default_probability",
        "predicted_default_flag",
        "model_risk_band",
        "model_priority",
    )


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the model on each application year after fitting it on all earlier ones."""
    plan = book_plan(spark, tables_dir)
    return walk_forward(plan.segmented, plan.scratch.keep)


def overview_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview dashboard's five chart series as one long table."""
    plan = book_plan(spark, tables_dir)
    # Three of the series read the scores, which are computed once.
    scored = plan.written("scored_loans", lambda: plan.scored)
    return summaries.overview_series(
        summaries.loan_grade_model_summary(scored),
        summaries.risk_level_model_summary(scored),
        evaluation.performance_long(plan.modeling.performance),
        summaries.probability_band_summary(scored),
    )


# ---------------------------------------------------------------- monitoring


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month transitions between servicing statuses, with their shares."""
    from lendscope.operators import monitoring

    return monitoring.roll_rate_matrix(book_plan(spark, tables_dir).outcomes)


def originator_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered-file quality per originator: re-sends, quarantined lines, short files."""
    from lendscope.operators import monitoring
    from lendscope.sources import csv_lines

    plan = book_plan(spark, tables_dir)
    reconciliation = csv_lines.reconcile_row_counts(plan.files, _tokenized(spark, tables_dir))
    return monitoring.originator_file_quality(plan.files, reconciliation)


def score_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores by application month, to see whether new business drifts from the training book."""
    from lendscope.operators import monitoring

    return monitoring.score_drift_by_month(book_plan(spark, tables_dir).scored)


# ---------------------------------------------------------------- the book over time


def outcome_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's servicing statuses in order of observation, with defaults and cures marked."""
    return history.outcome_status_history(book_plan(spark, tables_dir).outcomes)


def vintage_default_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default rate of every application month by the loans' age."""
    plan = book_plan(spark, tables_dir)
    versions = latest_loan_versions_op(plan.book.select(LOAN_ID, RECEIVED_AT, APPLICATION_TS))
    return history.vintage_default_curves(versions, plan.outcomes)


def default_rate_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default rate at each month's end, from the records that had arrived by then."""
    plan = book_plan(spark, tables_dir)
    return history.default_rate_as_known(plan.book, plan.outcomes)


def loan_record_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all loan records, with the last month's deliveries merged into the earlier ones."""
    from lendscope.operators.monitoring import utc_month
    from lendscope.plans.outputs import new_output_dir

    plan, path = book_plan(spark, tables_dir), new_output_dir(spark, "record-history")
    received = utc_month(RECEIVED_AT)
    last_month = F.lit(plan.book.agg(F.max(received)).first()[0])
    record_history.start_history(plan.book.where(received < last_month), path)
    record_history.update_history(spark, plan.book.where(received >= last_month), path, plan.scratch.keep)
    return spark.read.parquet(path).select(*record_history.INTERVAL_COLUMNS)


def originator_rate_at_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan with its originator's default rate as known when the loan was applied for."""
    plan = book_plan(spark, tables_dir)
    versions = latest_loan_versions_op(plan.book.select(LOAN_ID, RECEIVED_AT, ORIGINATOR, APPLICATION_TS))
    return originators.originator_rate_at_application(versions, plan.book, plan.outcomes)


# ---------------------------------------------------------------- findings in the cleaned and scored book


def suspected_repeat_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of loans that differ in one field at most and were applied for within 30 days."""
    plan = book_plan(spark, tables_dir)
    return repeats.suspected_repeats(cleaning.fill_unknown_categories(plan.cleaning.normalized), keep=plan.scratch.keep)


def default_trait_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trait combinations that at least 1 % of the defaulted loans share."""
    return traits.default_trait_combinations(book_plan(spark, tables_dir).segmented)


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each month's applications from the model's population, feature by feature."""
    return drift.feature_drift_by_month(book_plan(spark, tables_dir).segmented)


def scorecard_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value ranges of each numeric loan field that separate defaults best."""
    plan = book_plan(spark, tables_dir)
    return binning.scorecard_bins(plan.modeling.frame, plan.scratch.keep)


def _calibrated_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored loans with their calibrated probability, by the calibration stored with the model."""
    from lendscope.plans.run import load_calibration

    run = book_plan(spark, tables_dir).stage("model")
    return calibration.calibrate(load_calibration(run), run.read("model", "scored_loans").where(F.col(calibration.PREDICTED).isNotNull()))


def calibrated_default_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored loan's probability at the level of actual default rates."""
    calibrated = _calibrated_loans(spark, tables_dir)
    split = ModelPlan(book_plan(spark, tables_dir).stage("model").read("segment", "segmented_loans")).split.select(LOAN_ID, "split")
    return calibrated.join(split, LOAN_ID, "left").select(LOAN_ID, "split", "default_flag", calibration.PREDICTED, calibration.CALIBRATED)


def expected_default_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances per risk level, and how much of what is still performing is expected to default."""
    return exposure.expected_default_exposure(_calibrated_loans(spark, tables_dir), book_plan(spark, tables_dir).outcomes)


def stress_test_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk levels and predicted defaults if borrowers earned less or paid higher interest."""
    plan = book_plan(spark, tables_dir)
    return exposure.stress_test(plan.cleaned, plan.modeling.model)


def high_probability_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature adds to the predicted risk of every loan on the review list."""
    plan = book_plan(spark, tables_dir)
    likely = plan.scored.where(F.col(calibration.PREDICTED) >= HIGH_PROBABILITY_FROM)
    return reasons.feature_contributions(plan.modeling.model, plan.modeling.train, likely)
