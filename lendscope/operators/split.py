"""Exact, reproducible stratified train/test split.

Test size is ceil(fraction * n), shared between classes by largest
remainder. Within a class the test rows are those with the smallest split key,
an MD5 of the seed and the loan id, so the split depends only on the data and
the seed, never on input order or partitioning.

Picking the first ``quota`` keys of a class without sorting the class in one
task: the leading 12 bits of the key define ordered buckets; per-bucket counts
(a small table) locate the bucket where each quota runs out, and only the rows
of that one bucket are ranked, down to one cut point per class. The buckets are
few, so that each task of the count sends a short table instead of nearly one
row per loan, and still small: one holds a 4,096th of a class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.columns import LOAN_ID, SPLIT_SEED, TARGET, TEST_FRACTION

BUCKET_HEX_DIGITS = 3  # 2**12 ordered buckets


def split_key(seed: int = SPLIT_SEED, id_col: str = LOAN_ID) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def class_quotas(class_rows: dict, test_fraction: float = TEST_FRACTION) -> dict:
    """Test rows per class: floor shares, then leftovers by largest remainder (ties: smaller class value)."""
    n = sum(class_rows.values())
    if n == 0:
        return {}
    test_size = math.ceil(test_fraction * n)
    exact = {c: test_size * k / n for c, k in class_rows.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    leftover = test_size - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:leftover]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    target: str = TARGET,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    id_col: str = LOAN_ID,
) -> DataFrame:
    """``df`` with a ``split`` column, train or test. ``target`` must be a small set of classes.

    Per-bucket counts (kept as a small table that also gives the class sizes)
    locate each class's edge bucket; ranking that one bucket's rows gives a cut
    point, one row per class; the split itself is then a projection with
    literal comparisons, with no join or shuffle of the rows.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", split_key(seed, id_col)).withColumn(
        "_bucket", F.conv(F.substring("_key", 1, BUCKET_HEX_DIGITS), 16, 10).cast("bigint")
    )
    counts = keyed.groupBy(target, "_bucket").agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        class_rows = {r[0]: r[1] for r in counts.groupBy(target).agg(F.sum("_n")).collect()}
        quotas = class_quotas(class_rows, test_fraction)
        quota_df = spark.createDataFrame(
            [(c, q) for c, q in quotas.items()], f"{target} {df.schema[target].dataType.simpleString()}, _quota bigint"
        )
        cumulative = counts.withColumn("_through", F.sum("_n").over(Window.partitionBy(target).orderBy("_bucket")))
        # The quota table has one row per class, so its broadcast is bounded by the number of classes.
        edges = [
            tuple(r)
            for r in cumulative.join(F.broadcast(quota_df), target)
            .where((F.col("_through") >= F.col("_quota")) & (F.col("_quota") > 0))
            .groupBy(target)
            .agg(F.min(F.struct("_bucket", (F.col("_quota") - F.col("_through") + F.col("_n")).alias("_need"))).alias("_e"))
            .select(target, F.col("_e._bucket"), F.col("_e._need"))
            .collect()
        ]
    finally:
        counts.unpersist()
    # Within each class's edge bucket, the cut is the (key, id) of the last test row: one row per class,
    # found for all classes in one scan of their edge buckets.
    cuts = {}
    if edges:
        at_edge = F.lit(False)
        need = F.lit(None).cast("bigint")
        for cls, edge, needed in edges:
            this = (F.col(target) == F.lit(cls)) & (F.col("_bucket") == F.lit(edge))
            at_edge = at_edge | this
            need = F.when(F.col(target) == F.lit(cls), F.lit(needed)).otherwise(need)
        ranked = (
            keyed.where(at_edge)
            .withColumn("_rank", F.row_number().over(Window.partitionBy(target).orderBy("_key", id_col)))
            .where(F.col("_rank") == need)
            .select(target, "_key", id_col)
            .collect()
        )
        edge_of = {cls: edge for cls, edge, _ in edges}
        cuts = {r[0]: (edge_of[r[0]], r[1], r[2]) for r in ranked}
    in_test = F.lit(False)
    for cls, (edge, cut_key, cut_id) in cuts.items():
        key, bucket = F.col("_key"), F.col("_bucket")
        upto_cut = (key < F.lit(cut_key)) | ((key == F.lit(cut_key)) & (F.col(id_col) <= F.lit(cut_id)))
        in_test = in_test | (
            (F.col(target) == F.lit(cls)) & ((bucket < F.lit(edge)) | ((bucket == F.lit(edge)) & upto_cut))
        )
    return keyed.withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).select(
        *df.columns, "split"
    )
