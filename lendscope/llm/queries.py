"""Named jobs over the corpus tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    lexical_ranking,
    near_dedup,
    packing,
    sharding,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from lendscope.llm.tables import read_corpus_table
from lendscope.llm.tokens import tokenizer_path
from lendscope.plans.outputs import new_output_dir


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of texts that share at least 85 % of their three-word shingles."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = near_dedup.near_duplicates(docs, shingle_words=3, min_percent=85, rows_per_band=5)
    return found.select("doc_id", F.col("n_shingles").cast("long"), "component_id", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens, with all sources evenly mixed."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source_queue", "window"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return decontamination.benchmark_passages(
        read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, against all others."""
    vectors = vector_search.quantised(read_corpus_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 1024)
    return vector_search.top_inner_products(vectors, "vec_id % 100 = 0", k=10)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and describe each document as read back."""
    path = new_output_dir(spark, "token-files")
    docs = read_corpus_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal size."""
    placed = sharding.shard_documents(read_corpus_table(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a hash of the id, is held out to judge the scores."""
    docs, labels = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    model = html_extraction.train_extraction(spark)
    return html_extraction.extract_main_text(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenizer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_tokenizers(
        docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), digests=True
    )
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by the terms they hold."""
    docs, items = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_ranking.rank_documents(docs, items, k=50)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of documents with the same text, white space aside, and whether it stays."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, tables_dir, "documents"))
