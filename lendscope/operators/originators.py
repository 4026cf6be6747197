"""What was known about an originator's loans at the moment of each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import APPLICATION_TS, LOAN_ID, ORIGINATOR, RECEIVED_AT

COUNTS = ("known_loans", "labelled_loans", "default_loans")


def _state_changes(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each arrival adds to and takes from the originators' counts: loan, originator, time, three changes."""
    record, message = "struct<received_at:timestamp,originator_code:string,loan_status:bigint>", "struct<observed_at:timestamp,loan_status:bigint>"
    arrivals = book.select(
        LOAN_ID, RECEIVED_AT, F.struct(RECEIVED_AT, ORIGINATOR, "loan_status").alias("_record"), F.lit(None).cast(message).alias("_message")
    ).unionByName(
        outcomes.select(LOAN_ID, RECEIVED_AT, F.lit(None).cast(record).alias("_record"), F.struct("observed_at", "loan_status").alias("_message"))
    )
    moments = arrivals.groupBy(LOAN_ID, RECEIVED_AT).agg(F.max("_record").alias("_record"), F.max("_message").alias("_message"))
    so_far = Window.partitionBy(LOAN_ID).orderBy(RECEIVED_AT)
    known = moments.select(LOAN_ID, RECEIVED_AT, F.max("_record").over(so_far).alias("_record"), F.max("_message").over(so_far).alias("_message"))
    status = F.when(F.col("_message").isNotNull(), F.col("_message.loan_status")).otherwise(F.col("_record.loan_status"))
    booked = known.where(F.col("_record").isNotNull()).select(
        LOAN_ID, RECEIVED_AT, F.struct(F.col(f"_record.{ORIGINATOR}").alias(ORIGINATOR), status.alias("status")).alias("_now")
    )
    steps = booked.withColumn("_before", F.lag("_now").over(so_far)).where(~F.col("_now").eqNullSafe(F.col("_before")))

    def effect(state: str, sign: int):
        labelled = F.col(f"{state}.status").isNotNull().cast("bigint")
        defaulted = F.coalesce(F.col(f"{state}.status") == 1, F.lit(False)).cast("bigint")
        changes = (F.lit(sign).cast("bigint"), sign * labelled, sign * defaulted)
        return F.struct(F.col(f"{state}.{ORIGINATOR}").alias(ORIGINATOR), *[c.alias(n) for c, n in zip(changes, COUNTS)])

    return steps.select(LOAN_ID, RECEIVED_AT, F.explode(F.array(effect("_now", 1), effect("_before", -1))).alias("_e")).select(
        LOAN_ID, RECEIVED_AT, "_e.*"
    ).where(F.col(ORIGINATOR).isNotNull())


def originator_rate_at_application(current: DataFrame, book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each loan with the default rate of its originator's other loans, as known when it was applied for.

    Counts up to a moment are those of all earlier hours plus those within its hour. Hours are totalled before
    they are added up, so an originator with a large share of the book is worked on by many tasks, one per hour.
    """
    changes = _state_changes(book, outcomes)
    loans = current.select(LOAN_ID, ORIGINATOR, APPLICATION_TS)
    asked = loans.where(F.col(ORIGINATOR).isNotNull()).select(
        LOAN_ID, ORIGINATOR, F.col(APPLICATION_TS).alias("_at"), F.lit(0).alias("_order"), *[F.lit(0).cast("bigint").alias(c) for c in COUNTS]
    )
    # At equal times the applications come first: what arrives at that moment was not known yet.
    timeline = asked.unionByName(changes.select(LOAN_ID, ORIGINATOR, F.col(RECEIVED_AT).alias("_at"), F.lit(1).alias("_order"), *COUNTS))
    timeline = timeline.withColumn("_hour", F.floor(F.unix_micros("_at") / F.lit(3_600_000_000)))
    by_hour = Window.partitionBy(ORIGINATOR).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timeline.groupBy(ORIGINATOR, "_hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
    before = hours.select(ORIGINATOR, "_hour", *[F.coalesce(F.sum(c).over(by_hour), F.lit(0)).alias(f"_{c}") for c in COUNTS])
    within = Window.partitionBy(ORIGINATOR, "_hour").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.select(LOAN_ID, ORIGINATOR, "_hour", "_order", *[F.sum(c).over(within).alias(c) for c in COUNTS])
    totals = running.where("_order = 0").join(before, [ORIGINATOR, "_hour"]).select(LOAN_ID, *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in COUNTS])
    # A loan delivered before its own application counts for others, not for itself.
    own = (
        changes.join(loans, [LOAN_ID, ORIGINATOR])
        .where(F.col(RECEIVED_AT) < F.col(APPLICATION_TS))
        .groupBy(LOAN_ID)
        .agg(*[(-F.sum(c)).alias(c) for c in COUNTS])
    )
    counted = totals.unionByName(own).groupBy(LOAN_ID).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return (
        loans.join(counted, LOAN_ID, "left")
        .na.fill(0, list(COUNTS))
        .withColumn("originator_default_rate", F.try_divide("default_loans", "labelled_loans"))
    )
