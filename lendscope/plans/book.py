"""One lazily built plan of the whole workflow over a folder of loan tables.

The named queries share it, so within one Spark session the cleaning
statistics are computed once, the model rows are checkpointed once and the
model is fitted once, however many reports are drawn from them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.cleaning import CleaningPlan
from lendscope.plans.modeling import ModelPlan
from lendscope.plans.outputs import new_output_dir
from lendscope.plans.reuse import ScratchTables
from lendscope.plans.run import RunFolder, run_workflow
from lendscope.plans.segmentation import segment_loans
from lendscope.sources.tables import (
    LOAN_BOOK,
    LOAN_CSV_LINES,
    LOAN_FILES,
    LOAN_OUTCOMES,
    read_loan_book,
    read_table,
    table_path,
)

_PLANS: dict = {}


class BookPlan:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.scratch = ScratchTables(spark)
        self._outputs: dict = {}

    @cached_property
    def book(self) -> DataFrame:
        return read_loan_book(self.spark, self.tables_dir)

    @cached_property
    def outcomes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LOAN_OUTCOMES)

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LOAN_FILES)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LOAN_CSV_LINES)

    @cached_property
    def cleaning(self) -> CleaningPlan:
        return CleaningPlan(self.book, reuse=self.scratch.keep)

    @cached_property
    def current(self) -> DataFrame:
        return self.cleaning.current

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.cleaning.cleaned

    @cached_property
    def segmented(self) -> DataFrame:
        return segment_loans(self.cleaned)

    @cached_property
    def modeling(self) -> ModelPlan:
        return ModelPlan(self.segmented, reuse=self.scratch.keep)

    @cached_property
    def scored(self) -> DataFrame:
        return self.modeling.score_portfolio()

    def written(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The output table of that name, built and written on first use, as read back."""
        path = self._outputs.get(table)
        if path is None:
            path = f"{new_output_dir(self.spark, 'tables')}/{table}"
            build().write.parquet(path)
            self._outputs[table] = path
        return self.spark.read.parquet(path)

    @cached_property
    def run_dir(self) -> str:
        """The output folder of this plan's end-to-end run; a second call resumes it."""
        return new_output_dir(self.spark, "runs")

    def stage(self, last: str) -> RunFolder:
        """The run's folder with all tables up to stage ``last`` written."""
        return run_workflow(self.spark, self.tables_dir, self.run_dir, stop_after=last)


def table_files(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, size and modification time of all files of the loan tables: they change when a table does."""
    found = []
    for name in (LOAN_BOOK, LOAN_OUTCOMES, LOAN_FILES, LOAN_CSV_LINES):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            listed = files.listFiles(path, True)
            while listed.hasNext():
                file = listed.next()
                found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def book_plan(spark: SparkSession, tables_dir: str) -> BookPlan:
    key = (spark.sparkContext.applicationId, tables_dir, table_files(spark, tables_dir))
    plan = _PLANS.get(key)
    if plan is None or plan.spark is not spark:
        plan = BookPlan(spark, tables_dir)
        _PLANS[key] = plan
    return plan


def clear_plans() -> None:
    """Forget all plans and remove their intermediate tables; frames built from them can't be read any more."""
    for plan in _PLANS.values():
        plan.scratch.remove()
    _PLANS.clear()
