"""Materialising a reused intermediate so later jobs do not recompute its lineage.

The intermediate is written once as a Parquet table into the shared folder the
cluster names in ``spark.checkpoint.dir`` and read back: the lineage is cut,
the data survives the loss of an executor (unlike cached or locally
checkpointed blocks), and later scans read only the columns they need. Only in
a local session (a laptop or a test) may the warehouse folder stand in for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import checkpoint_dir


def shared_root(spark: SparkSession) -> str:
    """The folder that the Spark driver and all executors share."""
    configured = checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


#: With this setting Spark deletes a query's shuffle files when the query ends, not at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside the block once its result is written."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class ScratchTables:
    """Intermediate tables of one job or run, removed together once nothing reads them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: list = []
        self._names: list = []

    def _new_path(self) -> str:
        self._paths.append(f"{shared_root(self.spark)}/lendscope-tables/{uuid.uuid4().hex}")
        return self._paths[-1]

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return a frame reading it back."""
        path = self._new_path()
        with shuffle_files_removed(self.spark):
            df.write.parquet(path)
        return self.spark.read.parquet(path)

    def keep_bucketed(self, df: DataFrame, buckets: int, column: str) -> DataFrame:
        """As ``keep``, in buckets by ``column``: joins and aggregates on it then leave these rows where they are."""
        name = f"lendscope_{uuid.uuid4().hex}"
        with shuffle_files_removed(self.spark):
            df.write.format("parquet").bucketBy(buckets, column).option("path", self._new_path()).saveAsTable(name)
        self._names.append(name)
        return self.spark.table(name)

    def remove(self) -> None:
        """Delete the tables that this object wrote."""
        while self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._names.pop()}")
        context = self.spark.sparkContext
        while self._paths:
            path = context._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


_OPEN_BLOCKS: list = []


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block the tables that ``checkpointed`` wrote inside it.

    What the block computes must have been written elsewhere by then.
    """
    scratch = ScratchTables(spark)
    _OPEN_BLOCKS.append(scratch)
    try:
        yield
    finally:
        _OPEN_BLOCKS.remove(scratch)
        scratch.remove()


def scratch_tables(spark: SparkSession) -> ScratchTables:
    """The tables of the innermost open block; outside of any, ones that stay for as long as the caller needs them."""
    return _OPEN_BLOCKS[-1] if _OPEN_BLOCKS else ScratchTables(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return a frame reading it back."""
    return scratch_tables(df.sparkSession).keep(df)


def identity(df: DataFrame) -> DataFrame:
    return df
