"""The cleaning stage as a chain of lazily built DataFrames.

Each step is built on first use, so a job that needs only the de-duplicated
loans never triggers the statistics jobs of later steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import AGE_RANGE, BOOK_COLUMNS, CLEANED_COLUMNS, LOAN_ID
from lendscope.operators import cleaning
from lendscope.operators.banding import add_loan_bands
from lendscope.operators.versions import latest_loan_versions
from lendscope.plans.reuse import identity


@dataclass
class CleaningFit:
    """Statistics of one cleaning run, to clean newly arriving loans the same way.

    ``group_medians`` has one row per grade group (column ``_median_key`` and
    one ``_median_<col>`` per imputed column); ``overall_medians`` and ``caps``
    are the scalars of that run.
    """

    group_medians: DataFrame
    overall_medians: dict
    caps: dict

    def limits(self) -> DataFrame:
        """The scalars as one row, to be stored beside ``group_medians``."""
        values = {**self.overall_medians, **self.caps}
        schema = ", ".join(f"{name} double" for name in values)
        return self.group_medians.sparkSession.createDataFrame([tuple(None if v is None else float(v) for v in values.values())], schema)

    @classmethod
    def stored(cls, group_medians: DataFrame, limits: DataFrame) -> CleaningFit:
        """The statistics of an earlier run, from the two tables it stored."""
        values = limits.first().asDict()
        medians = {name: values.pop(name) for name in cleaning.IMPUTED_FIELDS}
        return cls(group_medians, medians, values)

    def apply(self, loans: DataFrame) -> DataFrame:
        """Loans with the book's sixteen columns in; cleaned and banded loans out."""
        normalized = cleaning.normalize_categories(loans)
        keyed = normalized.withColumn(cleaning.GRADE_KEY, cleaning.grade_group())
        medians = self.group_medians
        joined = keyed.join(medians, keyed[cleaning.GRADE_KEY].eqNullSafe(medians["_median_key"]), "left")
        cols = list(self.overall_medians)
        filled = joined.withColumns(
            {
                c: F.coalesce(F.col(c), F.col(f"_median_{c}"), F.lit(self.overall_medians[c]).cast("double"))
                for c in cols
            }
        ).select(*loans.columns)
        aged = cleaning.filter_age_range(cleaning.fill_unknown_categories(filled))
        capped = aged.withColumns(
            {
                out: F.when(F.col(src) > F.lit(self.caps.get(cap)), F.lit(self.caps.get(cap)).cast("double")).otherwise(
                    F.col(src).cast("double")
                )
                for src, out, cap in cleaning.CAPPED_FIELDS
            }
        )
        return cleaning.risk_indicator_flags(add_loan_bands(capped)).select(*CLEANED_COLUMNS)


class CleaningPlan:
    """Raw deliveries -> current loans -> cleaned and banded loans.

    ``reuse`` materialises the two frames that several statistics and later
    stages read: the normalised loans (read by the median jobs and the
    imputation) and the cleaned loans (read by every summary and the model).
    ``keep_cleaned``, when given, materialises the cleaned loans instead, for
    instance straight into a run's output table.
    """

    def __init__(
        self,
        book: DataFrame,
        current: DataFrame | None = None,
        reuse: Callable[[DataFrame], DataFrame] = identity,
        keep_cleaned: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.book = book
        self._current = current
        self.reuse = reuse
        self.keep_cleaned = keep_cleaned or reuse

    @cached_property
    def current(self) -> DataFrame:
        return self._current if self._current is not None else latest_loan_versions(self.book.select(*BOOK_COLUMNS))

    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.dedupe_loan_rows(self.current)

    @cached_property
    def normalized(self) -> DataFrame:
        return self.reuse(cleaning.normalize_categories(self.deduped))

    @cached_property
    def imputation(self) -> cleaning.Imputation:
        return cleaning.impute_grade_medians(self.normalized, keep=self.reuse)

    @cached_property
    def filled(self) -> DataFrame:
        return cleaning.fill_unknown_categories(self.imputation.frame)

    @cached_property
    def aged(self) -> DataFrame:
        return cleaning.filter_age_range(self.filled)

    @cached_property
    def capping(self) -> cleaning.Capping:
        return cleaning.cap_income_and_amount(self.aged, measured=cleaning.filter_age_range(self.normalized))

    @cached_property
    def cleaned(self) -> DataFrame:
        banded = add_loan_bands(self.capping.frame)
        return self.keep_cleaned(cleaning.risk_indicator_flags(banded).select(*CLEANED_COLUMNS))

    def fit(self) -> CleaningFit:
        """The statistics this run used."""
        return CleaningFit(self.imputation.group_medians, dict(self.imputation.overall_medians), dict(self.capping.caps))

    @cached_property
    def rejected(self) -> DataFrame:
        """Current loans that cleaning removes, each with its first reason."""
        kept = self.normalized
        duplicates = self.current.select(LOAN_ID).join(kept.select(LOAN_ID), LOAN_ID, "left_anti")
        lo, hi = AGE_RANGE
        out_of_range = kept.where(~F.coalesce(F.col("person_age").between(lo, hi), F.lit(False)))
        return duplicates.select(LOAN_ID, F.lit("duplicate").alias("reason")).unionByName(
            out_of_range.select(LOAN_ID, F.lit("age_out_of_range").alias("reason"))
        )
