"""Grouped and portfolio summaries.

Every summary is one ``groupBy().agg()`` (or a global ``agg``): Spark computes
partial aggregates on the map side, so only one small row per group and task
is shuffled, and a group holding a large share of the book costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.columns import PROBABILITY_BANDS
from lendscope.operators.scorecard import risk_order

DEFAULT_RATE_MEASURES = (
    "total_loans",
    "default_loans",
    "total_loan_amount",
    "average_income",
    "average_loan_amount",
    "average_interest_rate",
    "average_loan_percent_income",
    "default_rate",
)

DEFAULT_RATE_DIMENSIONS = (
    "loan_grade",
    "person_home_ownership",
    "loan_intent",
    "income_band",
    "age_band",
    "interest_rate_band",
    "loan_amount_band",
)


def sum0(col: str) -> Column:
    """Sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast("bigint")


def ratio(num: str, den: str) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def default_rate_measures() -> list:
    return [
        F.count(F.col("loan_status")).alias("total_loans"),
        sum0("default_flag").alias("default_loans"),
        sum0("loan_amnt").alias("total_loan_amount"),
        F.avg("person_income").alias("average_income"),
        F.avg("loan_amnt").alias("average_loan_amount"),
        F.avg("loan_int_rate").alias("average_interest_rate"),
        F.avg("loan_percent_income").alias("average_loan_percent_income"),
    ]


def default_rate_summary(cleaned: DataFrame, key: str) -> DataFrame:
    """Loans, defaults, exposure and averages per non-null ``key``, highest default rate first."""
    return (
        cleaned.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*default_rate_measures())
        .withColumn("default_rate", ratio("default_loans", "total_loans"))
        .orderBy(F.desc_nulls_last("default_rate"), F.desc("total_loans"), F.asc(key))
    )


def default_rate_all_dimensions(cleaned: DataFrame, dims: tuple = DEFAULT_RATE_DIMENSIONS) -> DataFrame:
    """All default-rate summaries stacked, from one scan and one shuffle (grouping sets).

    Each grouping set keeps its own rows apart through ``grouping_id``; rows
    whose grouped value is null are dropped, as each single summary drops them.
    """
    grouped = cleaned.groupingSets([[d] for d in dims], *dims).agg(
        *default_rate_measures(), F.grouping_id(*dims).alias("_gid")
    )
    n = len(dims)
    dimension = None
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        dimension = F.when(cond, F.lit(d)) if dimension is None else dimension.when(cond, F.lit(d))
    value = F.coalesce(*[F.col(d) for d in dims])
    order = F.array_position(F.array(*[F.lit(d) for d in dims]), F.col("dimension"))
    return (
        grouped.select(dimension.alias("dimension"), value.alias("dimension_value"), *default_rate_measures_names())
        .where(F.col("dimension_value").isNotNull())
        .withColumn("default_rate", ratio("default_loans", "total_loans"))
        .orderBy(order, F.desc_nulls_last("default_rate"), F.desc("total_loans"), F.asc("dimension_value"))
    )


def one_dimension(stacked: DataFrame, key: str) -> DataFrame:
    """One summary out of the stacked table, shaped and ordered as ``default_rate_summary`` gives it."""
    return (
        stacked.where(F.col("dimension") == F.lit(key))
        .select(F.col("dimension_value").alias(key), *DEFAULT_RATE_MEASURES)
        .orderBy(F.desc_nulls_last("default_rate"), F.desc("total_loans"), F.asc(key))
    )


def default_rate_measures_names() -> list:
    return [c for c in DEFAULT_RATE_MEASURES if c != "default_rate"]


def monthly_default_rate_by_grade(cleaned: DataFrame) -> DataFrame:
    """Default rates by UTC application month and grade, with pending (unlabelled) loans."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("application_ts")) / F.lit(86_400_000_000)).cast("int"))
    return (
        cleaned.where(F.col("loan_grade").isNotNull())
        .groupBy(F.trunc(utc_day, "month").alias("application_month"), "loan_grade")
        .agg(
            F.count(F.col("loan_status")).alias("total_loans"),
            sum0("default_flag").alias("default_loans"),
            F.count_if(F.col("loan_status").isNull()).cast("bigint").alias("pending_loans"),
        )
        .withColumn("default_rate", ratio("default_loans", "total_loans"))
        .orderBy("application_month", "loan_grade")
    )


def portfolio_risk_summary(segmented: DataFrame) -> DataFrame:
    """One row of portfolio measures over all segmented loans."""
    return segmented.agg(
        F.count(F.lit(1)).alias("total_loans"),
        sum0("default_flag").alias("total_defaults"),
        F.avg("default_flag").alias("overall_default_rate"),
        sum0("loan_amnt").alias("total_loan_amount"),
        F.avg("loan_amnt").alias("average_loan_amount"),
        F.avg("person_income").alias("average_income"),
        F.avg("loan_int_rate").alias("average_interest_rate"),
        F.avg("loan_percent_income").alias("average_loan_percent_income"),
        F.avg("credit_risk_score").alias("average_credit_risk_score"),
        sum0("high_risk_borrower_flag").alias("high_risk_borrowers"),
        sum0("watchlist_flag").alias("watchlist_borrowers"),
    )


def risk_level_summary(segmented: DataFrame) -> DataFrame:
    """Exposure, averages and default rate per rule-based level, highest level first."""
    return (
        segmented.groupBy("credit_risk_level")
        .agg(
            F.count(F.col("loan_status")).alias("total_loans"),
            sum0("default_flag").alias("default_loans"),
            sum0("loan_amnt").alias("total_loan_amount"),
            F.avg("loan_amnt").alias("average_loan_amount"),
            F.avg("person_income").alias("average_income"),
            F.avg("loan_int_rate").alias("average_interest_rate"),
            F.avg("loan_percent_income").alias("average_loan_percent_income"),
            F.avg("credit_risk_score").alias("average_credit_risk_score"),
        )
        .withColumn("default_rate", ratio("default_loans", "total_loans"))
        .withColumn("risk_order", risk_order(F.col("credit_risk_level")))
        .orderBy(F.desc_nulls_last("risk_order"), "credit_risk_level")
    )


def sort_by_risk_order(segmented: DataFrame) -> DataFrame:
    """Levels by declared severity, highest first, with their loan counts."""
    return (
        segmented.groupBy("credit_risk_level")
        .agg(F.count(F.lit(1)).alias("total_loans"))
        .select("credit_risk_level", risk_order(F.col("credit_risk_level")).alias("risk_order"), "total_loans")
        .orderBy(F.desc_nulls_last("risk_order"), "credit_risk_level")
    )


def watchlist_by_originator(segmented: DataFrame) -> DataFrame:
    """High-risk and watchlist counts per originator."""
    return (
        segmented.where(F.col("originator_code").isNotNull())
        .groupBy("originator_code")
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            sum0("high_risk_borrower_flag").alias("high_risk_borrowers"),
            sum0("watchlist_flag").alias("watchlist_borrowers"),
            F.avg("credit_risk_score").alias("average_credit_risk_score"),
        )
        .withColumn("watchlist_share", ratio("watchlist_borrowers", "total_loans"))
        .select(
            "originator_code",
            "total_loans",
            "high_risk_borrowers",
            "watchlist_borrowers",
            "watchlist_share",
            "average_credit_risk_score",
        )
        .orderBy(F.desc("watchlist_borrowers"), "originator_code")
    )


def model_comparison_measures() -> list:
    """Actual against predicted measures shared by the model summaries."""
    return [
        F.count(F.col("loan_status")).alias("total_loans"),
        sum0("default_flag").alias("actual_default_loans"),
        sum0("predicted_default_flag").alias("predicted_default_loans"),
        sum0("loan_amnt").alias("total_loan_amount"),
        F.avg("loan_amnt").alias("average_loan_amount"),
        F.avg("predicted_default_probability").alias("average_predicted_default_probability"),
        F.avg("credit_risk_score").alias("average_credit_risk_score"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumn("actual_default_rate", ratio("actual_default_loans", "total_loans")).withColumn(
        "predicted_default_rate", ratio("predicted_default_loans", "total_loans")
    )


def band_order(band: Column) -> Column:
    """Position of a probability band label in band order (1 = lowest)."""
    return F.array_position(F.array(*[F.lit(b) for b in PROBABILITY_BANDS.labels]), band)


def probability_band_summary(scored: DataFrame) -> DataFrame:
    """Calibration view: actual against predicted defaults per probability band, in band order."""
    return _with_rates(
        scored.where(F.col("model_risk_band").isNotNull()).groupBy("model_risk_band").agg(*model_comparison_measures())
    ).orderBy(band_order(F.col("model_risk_band")))


def risk_level_model_summary(scored: DataFrame) -> DataFrame:
    """Actual against predicted defaults per rule-based level, highest level first."""
    return (
        _with_rates(scored.groupBy("credit_risk_level").agg(*model_comparison_measures()))
        .withColumn("risk_order", risk_order(F.col("credit_risk_level")))
        .orderBy(F.desc_nulls_last("risk_order"), "credit_risk_level")
    )


def loan_grade_model_summary(scored: DataFrame) -> DataFrame:
    """Actual against predicted defaults and average probability per grade, grade order."""
    m = model_comparison_measures()
    measures = m[:5] + [F.avg("loan_int_rate").alias("average_interest_rate")] + m[5:]
    return _with_rates(
        scored.where(F.col("loan_grade").isNotNull()).groupBy("loan_grade").agg(*measures)
    ).orderBy("loan_grade")


def dashboard_overview(scored: DataFrame) -> DataFrame:
    """One row of portfolio KPIs comparing actual and predicted defaults."""
    p = F.col("predicted_default_probability")
    return scored.agg(
        F.count(F.lit(1)).alias("total_loans"),
        sum0("default_flag").alias("actual_default_loans"),
        F.avg("default_flag").alias("actual_default_rate"),
        sum0("predicted_default_flag").alias("predicted_default_loans"),
        F.avg("predicted_default_flag").alias("predicted_default_rate"),
        F.avg(p).alias("average_predicted_default_probability"),
        sum0("loan_amnt").alias("total_loan_amount"),
        F.avg("loan_amnt").alias("average_loan_amount"),
        F.avg("loan_int_rate").alias("average_interest_rate"),
        F.avg("loan_percent_income").alias("average_loan_percent_income"),
        F.count_if(p >= F.lit(0.50)).cast("bigint").alias("high_probability_loans_50pct_plus"),
        F.count_if(p >= F.lit(0.75)).cast("bigint").alias("very_high_probability_loans_75pct_plus"),
    )


def rule_vs_model_agreement(scored: DataFrame) -> DataFrame:
    """Rule-based levels crossed with model probability bands."""
    return (
        scored.where(F.col("predicted_default_probability").isNotNull())
        .groupBy("credit_risk_level", "model_risk_band")
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            sum0("default_flag").alias("actual_default_loans"),
            F.avg("predicted_default_probability").alias("average_predicted_default_probability"),
        )
        .orderBy(F.desc_nulls_last(risk_order(F.col("credit_risk_level"))), band_order(F.col("model_risk_band")))
    )


def high_probability_by_grade(scored: DataFrame, threshold: float = 0.75) -> DataFrame:
    p = F.col("predicted_default_probability")
    return (
        scored.where(p >= F.lit(threshold))
        .groupBy("loan_grade")
        .agg(F.count(F.lit(1)).alias("high_probability_loans"), F.avg(p).alias("average_predicted_default_probability"))
        .orderBy("loan_grade")
    )


def priority_breakdown(scored: DataFrame) -> DataFrame:
    """Scored loans per model priority with their share of all scored loans.

    The share uses a window over the few priority rows, not the loans.
    """
    from pyspark.sql import Window

    counts = scored.where(F.col("model_priority").isNotNull()).groupBy("model_priority").agg(
        F.count(F.lit(1)).alias("total_loans")
    )
    return counts.withColumn(
        "share", F.col("total_loans") / F.sum("total_loans").over(Window.partitionBy())
    ).orderBy(F.desc("total_loans"), "model_priority")


def probability_band_counts(scored: DataFrame) -> DataFrame:
    """Loans per probability band, every band listed in order, empty ones as 0."""
    spark = scored.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(PROBABILITY_BANDS.labels, 1)], "model_risk_band string, _pos int")
    counts = scored.where(F.col("model_risk_band").isNotNull()).groupBy("model_risk_band").agg(
        F.count(F.lit(1)).alias("loans")
    )
    return (
        bands.join(counts, "model_risk_band", "left")
        .select("model_risk_band", F.coalesce(F.col("loans"), F.lit(0)).cast("bigint").alias("loans"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def overview_series(
    grade_summary: DataFrame, level_summary: DataFrame, performance_long: DataFrame, band_summary: DataFrame
) -> DataFrame:
    """The overview dashboard's chart series as one long table of (series, category, value, sort_order).

    Each input is an already aggregated summary of a handful of rows, so the
    ordering windows run over those rows only.
    """
    from pyspark.sql import Window

    def series(df: DataFrame, name: str, category: str, value: str, order: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("series"),
            F.col(category).cast("string").alias("category"),
            F.col(value).cast("double").alias("value"),
            F.row_number().over(Window.orderBy(order)).cast("bigint").alias("sort_order"),
        )

    metric_pos = F.array_position(
        F.array(*[F.lit(m) for m in ("accuracy", "precision", "recall", "f1_score", "roc_auc")]), F.col("metric")
    )
    parts = [
        series(grade_summary, "default_rate_by_grade", "loan_grade", "actual_default_rate", F.col("loan_grade")),
        series(level_summary, "default_rate_by_risk_level", "credit_risk_level", "actual_default_rate", F.col("risk_order")),
        series(performance_long, "model_metrics", "metric", "value", metric_pos),
        series(band_summary, "band_loans", "model_risk_band", "total_loans", band_order(F.col("model_risk_band"))),
        series(band_summary, "band_default_rate", "model_risk_band", "actual_default_rate", band_order(F.col("model_risk_band"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
