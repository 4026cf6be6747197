"""Prepare a corpus of documents for training: filter, remove copies, decontaminate and pack.

    spark-submit corpus_pipeline.py <folder of tables> <output folder>

Each stage works on all documents that the one before kept.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.decontamination import drop_contaminated
from lendscope.llm.near_dedup import drop_near_duplicates
from lendscope.llm.packing import pack_documents
from lendscope.llm.tables import read_corpus_table
from lendscope.llm.tokens import tokenizer_path
from lendscope.llm.toxicity import drop_toxic
from lendscope.plans.reuse import intermediates_removed, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a classifier fitted to ``labels``."""
    return drop_toxic(docs, read_corpus_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80, rows_per_band=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, or an edited copy of one."""
    return drop_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of 2,048 tokens, with the sources evenly mixed."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=50256)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are written before the next reads them.

    What a stage stored on its way is removed then. The last stage's tables remain for as long as its result is read.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        kept = scratch_tables(spark)
        with intermediates_removed(spark):
            docs = kept.keep(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    with intermediates_removed(session):
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
