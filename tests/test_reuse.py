"""Intermediate tables leave neither shuffle files nor changed settings behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.plans.reuse import SHUFFLE_CLEANUP, checkpointed, intermediates_removed


@pytest.mark.parametrize("before", ["false", "true"])
def test_kept_tables_are_whole_and_the_setting_is_restored(spark, before):
    earlier = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, before)
    try:
        counts = spark.range(1_000).groupBy((F.col("id") % 7).alias("k")).count()
        with intermediates_removed(spark):
            # The same frame is written twice: its shuffle files are gone after the first time.
            first, second = checkpointed(counts), checkpointed(counts)
            assert sorted(first.collect()) == sorted(second.collect()) == sorted(counts.collect())
        assert spark.conf.get(SHUFFLE_CLEANUP) == before
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, earlier)
