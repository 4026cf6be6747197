"""Reading corpus tables and passing Arrow batches through Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that Python objects made from one slice stay within a bounded size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = min(batch.num_rows, 1 + batch.nbytes // max_bytes)
        step = -(-batch.num_rows // parts)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_arrow(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterable[dict]]], schema: str, slice_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run ``make()`` once per task and its result on every slice of rows.

    The function returns dictionaries of column name to Arrow array (or list), one per output batch.
    """
    names = [field.split()[0] for field in _fields(schema)]
    types = _arrow_types(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in slices(batches, slice_bytes):
            for out in work(part):
                arrays = [
                    out[n] if isinstance(out[n], pa.Array) and out[n].type == t else pa.array(out[n], type=t)
                    for n, t in zip(names, types)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, schema)


def _fields(schema: str) -> list[str]:
    """Top-level fields of a DDL schema such as ``a long, b array<struct<x:int,y:int>>``."""
    fields, depth, start = [], 0, 0
    for i, c in enumerate(schema):
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth:
            fields.append(schema[start:i].strip())
            start = i + 1
    return [*fields, schema[start:].strip()]


def _arrow_types(spark: SparkSession, schema: str) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    return [to_arrow_type(f.dataType) for f in StructType.fromDDL(schema).fields]
