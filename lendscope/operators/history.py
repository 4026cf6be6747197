"""The book over time: status histories, vintages at equal age, and default rates as they were known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, LOAN_ID, RECEIVED_AT
from lendscope.operators.monitoring import utc_month


def months_from(start: Column, end: Column) -> Column:
    """Whole calendar months from one month's first day to another's."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("bigint")


def outcome_status_history(outcomes: DataFrame) -> DataFrame:
    """Each loan's observed statuses in order of observation, with defaults and cures marked.

    Messages about the same loan and moment are one observation; arrival order plays no part.
    """
    observed = (
        outcomes.groupBy(LOAN_ID, "observed_at")
        .agg(F.max(F.struct("loan_status", "days_past_due")).alias("_seen"))
        .select(LOAN_ID, "observed_at", "_seen.*")
    )
    in_order = Window.partitionBy(LOAN_ID).orderBy("observed_at")
    ordered = observed.withColumns(
        {
            "sequence_no": F.row_number().over(in_order).cast("bigint"),
            "previous_status": F.lag("loan_status").over(in_order),
        }
    )
    defaulted = F.col("loan_status").eqNullSafe(F.lit(1))
    was_defaulted = F.col("previous_status").eqNullSafe(F.lit(1))
    transition = (
        F.when(F.col("sequence_no") == 1, F.lit("first"))
        .when(defaulted & ~was_defaulted, F.lit("default"))
        .when(~defaulted & was_defaulted, F.lit("cure"))
        .otherwise(F.lit("unchanged"))
    )
    return ordered.select(
        LOAN_ID, "sequence_no", "observed_at", "loan_status", "days_past_due", "previous_status", transition.alias("transition")
    )


def vintage_default_curves(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cumulative default rate of each application month's serviced loans, by months since application.

    A loan defaults once, in the month it was first observed in default. The loans are counted per month
    and age before any window runs, so the windows see calendar months only.
    """
    serviced = outcomes.groupBy(LOAN_ID).agg(
        utc_month(F.max("observed_at")).alias("_last_month"),
        utc_month(F.min(F.when(F.col("loan_status") == 1, F.col("observed_at")))).alias("_default_month"),
    )
    loans = current.select(LOAN_ID, utc_month(APPLICATION_TS).alias("application_month")).join(serviced, LOAN_ID)
    age = F.greatest(months_from(F.col("application_month"), F.col("_default_month")), F.lit(0))
    counts = loans.groupBy("application_month", F.when(F.col("_default_month").isNotNull(), age).alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("_loans"), F.max("_last_month").alias("_last_month")
    )
    months = counts.groupBy("application_month").agg(
        F.sum("_loans").alias("serviced_loans"), F.max("_last_month").alias("_last_month")
    )
    oldest = F.greatest(months_from(F.col("application_month"), F.col("_latest")), F.lit(0).cast("bigint"))
    ages = months.withColumn("_latest", F.max("_last_month").over(Window.partitionBy())).select(
        "application_month", "serviced_loans", F.explode(F.sequence(F.lit(0).cast("bigint"), oldest)).alias("months_on_book")
    )
    defaults = counts.where(F.col("months_on_book").isNotNull()).select(
        "application_month", "months_on_book", F.col("_loans").alias("new_defaults")
    )
    to_age = Window.partitionBy("application_month").orderBy("months_on_book")
    return (
        ages.join(defaults, ["application_month", "months_on_book"], "left")
        .withColumn("new_defaults", F.coalesce("new_defaults", F.lit(0).cast("bigint")))
        .withColumn("cumulative_defaults", F.sum("new_defaults").over(to_age))
        .select(
            "application_month",
            "months_on_book",
            "serviced_loans",
            "new_defaults",
            "cumulative_defaults",
            (F.col("cumulative_defaults") / F.col("serviced_loans")).alias("cumulative_default_rate"),
        )
        .orderBy("application_month", "months_on_book")
    )


def default_survival_curves(current: DataFrame, outcomes: DataFrame, grade: Column) -> DataFrame:
    """Per grade, the share of loans that has not defaulted by each age, loans still under observation included.

    A loan leaves the count when it defaults for the first time, or at its last message. Loans are counted per
    grade and age before any window runs, so the windows see one row per month of age.
    """
    serviced = outcomes.groupBy(LOAN_ID).agg(
        utc_month(F.max("observed_at")).alias("_last_month"),
        utc_month(F.min(F.when(F.col("loan_status") == 1, F.col("observed_at")))).alias("_default_month"),
    )
    loans = current.select(LOAN_ID, grade.alias("loan_grade"), utc_month(APPLICATION_TS).alias("_start")).join(serviced, LOAN_ID)
    left = F.coalesce("_default_month", "_last_month")
    counts = loans.groupBy("loan_grade", F.greatest(months_from(F.col("_start"), left), F.lit(0)).alias("months_on_book")).agg(
        F.count("*").alias("_leaving"), F.count("_default_month").alias("new_defaults")
    )
    ages = counts.groupBy("loan_grade").agg(F.max("months_on_book").alias("_oldest")).select(
        "loan_grade", F.explode(F.sequence(F.lit(0).cast("bigint"), "_oldest")).alias("months_on_book")
    )
    of_grade = Window.partitionBy("loan_grade").orderBy("months_on_book")
    observed = ages.join(counts, ["loan_grade", "months_on_book"], "left").na.fill(0, ["_leaving", "new_defaults"])
    at_risk = observed.withColumn("loans_at_risk", F.sum("_leaving").over(of_grade.rowsBetween(0, Window.unboundedFollowing)))
    surviving = F.product(1 - F.col("new_defaults") / F.col("loans_at_risk")).over(of_grade)
    return at_risk.select("loan_grade", "months_on_book", "loans_at_risk", "new_defaults", surviving.alias("survival_rate")).orderBy(
        "loan_grade", "months_on_book"
    )


def default_rate_as_known(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The book's default rate at each month's end, from what had arrived by then.

    A loan's known status can change only in months in which something about it arrives. Each such month
    adds its change to the totals, so every record is read once however many months are reported.
    """
    record = F.struct(RECEIVED_AT, "loan_status")
    message = F.struct("observed_at", "loan_status")
    arrivals = book.select(
        LOAN_ID, utc_month(RECEIVED_AT).alias("month"), record.alias("_record"), F.lit(None).cast("struct<observed_at:timestamp,loan_status:bigint>").alias("_message")
    ).unionByName(
        outcomes.select(
            LOAN_ID, utc_month(RECEIVED_AT).alias("month"), F.lit(None).cast("struct<received_at:timestamp,loan_status:bigint>").alias("_record"), message.alias("_message")
        )
    )
    monthly = arrivals.groupBy(LOAN_ID, "month").agg(F.max("_record").alias("_record"), F.max("_message").alias("_message"))
    by_month = Window.partitionBy(LOAN_ID).orderBy("month")
    known = monthly.select(
        LOAN_ID, "month", F.max("_record").over(by_month).alias("_record"), F.max("_message").over(by_month).alias("_message")
    )
    booked = F.col("_record").isNotNull()
    status = F.when(F.col("_message").isNotNull(), F.col("_message.loan_status")).otherwise(F.col("_record.loan_status"))
    states = {
        "known_loans": booked,
        "labelled_loans": booked & status.isNotNull(),
        "default_loans": booked & status.eqNullSafe(F.lit(1)),
    }
    flagged = known.select(LOAN_ID, "month", *[c.cast("bigint").alias(n) for n, c in states.items()])
    changes = flagged.select("month", *[(F.col(n) - F.lag(n, 1, 0).over(by_month)).alias(n) for n in states])
    per_month = changes.groupBy("month").agg(*[F.sum(n).alias(n) for n in states])
    # From here on there is one row per calendar month.
    span = per_month.agg(F.min(F.when(F.col("known_loans") > 0, F.col("month"))).alias("a"), F.max("month").alias("b"))
    months = span.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month")
    totals = months.join(per_month, "month", "left").select(
        F.col("month").alias("as_of_month"), *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in states]
    )
    return totals.withColumn("default_rate", F.try_divide(F.col("default_loans"), F.col("labelled_loans"))).orderBy("as_of_month")
