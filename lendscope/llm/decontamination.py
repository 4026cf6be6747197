"""Finding benchmark items inside training documents, also when they were edited.

Sequences of three words that an item shares with documents are its seeds, without those that are far
more frequent in the documents than the item's others. Documents and items are joined by their seeds, and
the words around a seed are aligned with the item by Smith-Waterman.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shingles import WordHashes, ngram_hashes
from lendscope.llm.tables import map_arrow
from lendscope.plans.reuse import checkpointed

SEED_WORDS = 3
#: A sequence is no seed of an item if this many times more documents hold it than the item's median sequence.
COMMON = 16
MATCH, MISMATCH, GAP = 2, -1, -1
#: Bits of the filter for each sequence, places that a sequence marks in it, and its greatest size (64 MB).
#: A fuller filter lets more documents through to the join, which decides exactly.
FILTER_BITS, FILTER_PLACES, MAX_FILTER_BITS = 64, 4, 1 << 29
#: Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 32768
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without spaces, each is a word.
_UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff"
_WORDS = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+").findall


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of one.

    Returns one row per document id and item with an alignment of at least ``min_score``: ``id_col``,
    ``item_col``, score (1 when all words of the item appear in order without others between) and the
    first and last aligned word of the document; of equal scores the earliest place. Words are runs of letters
    and digits of any script, whatever their case; in scripts without spaces every character is one. A copy is found
    if it keeps three words of the item in a row that aren't far more common than the rest of it. An item of one
    or two words is found in documents that consist of just these. Null and empty texts match nothing; rows that share
    an id, also a null one, count as one document or item.
    """
    patterns = checkpointed(_sequences(items, item_col, item_text_col, None))
    known = patterns.select("row", (F.octet_length("words") / 4).cast("int").alias("size"), F.explode("places").alias("p")).select("row", "size", "p.*")
    held = checkpointed(_sequences(docs, id_col, text_col, _sequence_filter(known.select("sequence").distinct())))

    # Rarity is counted over all documents; sequences that none holds fall away in the join.
    holders = held.select(F.explode(F.array_distinct("places.sequence")).alias("sequence")).groupBy("sequence").agg(F.count("*").alias("holders"))
    usual = F.median("holders").over(Window.partitionBy("row"))
    seeds = known.join(holders, "sequence").withColumn("usual", usual).where(F.col("holders") <= COMMON * (1 + F.col("usual")))

    # An alignment through a seed begins near the place where the item would begin. Such places are taken together by
    # stretches as long as the item, each with room for the words that an alignment can skip.
    room = F.ceil(F.col("size") * (MATCH / -GAP * max(0.0, 1 - min_score))).cast("int")
    begin = F.col("place") - F.col("item_place")
    stretch = (F.floor(begin / F.col("size")) * F.col("size")).cast("int")
    seeds = seeds.select("sequence", F.col("row").alias("item_row"), "size", F.col("place").alias("item_place"))
    hits = held.select("row", F.explode("places").alias("p")).select("row", "p.*").join(seeds, "sequence")
    parts = hits.select("row", "item_row", F.greatest(stretch - room, F.lit(0)).alias("from"), (stretch + 2 * F.col("size") + room).alias("to")).distinct()
    words = F.substring("words", F.col("from") * 4 + 1, (F.col("to") - F.col("from")) * 4)
    parts = parts.join(held.select("row", "id", "words"), "row").select("id", "item_row", "from", words.alias("words"))
    pairs = parts.join(patterns.select(F.col("row").alias("item_row"), F.col("id").alias("item"), F.col("words").alias("pattern")), "item_row")

    aligned = map_arrow(
        pairs.select("id", "item", "from", "words", "pattern"), _Align(min_score), "id long, item long, score double, first long, last long"
    )
    best = aligned.groupBy("id", "item").agg(F.max(F.struct("score", (-F.col("first")).alias("before"), "last")).alias("b"))
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "b.score", (-F.col("b.before")).alias("first_word"), F.col("b.last").alias("last_word")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **parameters) -> DataFrame:
    """Remove documents that hold a benchmark item; rows with a null id are kept."""
    found = benchmark_passages(docs, items, id_col, **parameters).select(F.col(id_col).alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")


def text_words(text: str) -> list[str]:
    """The words of a text in reading order, with case and compatible forms of characters made equal."""
    return _WORDS(unicodedata.normalize("NFKC", text).casefold())


def _sequences(texts: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None) -> DataFrame:
    """Word hashes of each text, with its word sequences that pass the filter; texts without any are left out."""
    rows = texts.where(F.col(text_col).isNotNull())
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_arrow(rows, _Sequences(wanted), "row long, id long, words binary, places array<struct<sequence:long,place:int>>")


def _sequence_filter(sequences: DataFrame) -> np.ndarray:
    """A Bloom filter of the sequences, made in Spark; only its bits come to the driver."""
    bits = min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (FILTER_BITS * sequences.count()).bit_length()))
    low, high = F.col("sequence").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("sequence", 32)
    places = F.array(*((low + i * high).bitwiseAND(F.lit(bits - 1)) + 1 for i in range(FILTER_PLACES)))
    marked = sequences.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    found = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


class _Sequences:
    """Per task: texts to word hashes and the places of their wanted sequences (all, without a filter)."""

    def __init__(self, wanted: np.ndarray | None):
        self.wanted = wanted

    def __call__(self):
        known = WordHashes()

        def work(batch):
            rows = []
            for row, key, text in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "text"))):
                found = text_words(text)
                words = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
                sequences = ngram_hashes(words, SEED_WORDS)
                places = self.passing(sequences)
                if len(places):
                    pairs = [*zip(sequences[places].view(np.int64).tolist(), places.tolist())]
                    rows.append((row, key, words.astype("<u4").tobytes(), [{"sequence": s, "place": p} for s, p in pairs]))
            yield dict(zip(("row", "id", "words", "places"), [*zip(*rows)] or [()] * 4))

        return work

    def passing(self, sequences: np.ndarray) -> np.ndarray:
        places = np.arange(len(sequences))
        if self.wanted is None:
            return places
        mask = np.uint64(8 * len(self.wanted) - 1)
        for i in range(FILTER_PLACES):
            kept = sequences[places]
            bit = ((kept & np.uint64(0xFFFFFFFF)) + np.uint64(i) * (kept >> np.uint64(32))) & mask
            places = places[(self.wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return places


class _Align:
    """Per task: align items with parts of documents."""

    def __init__(self, least: float):
        self.least = least

    def __call__(self):
        def work(batch):
            rows = []
            for doc, item, start, part, pattern in zip(*(c.to_pylist() for c in batch.columns)):
                pattern, part = np.frombuffer(pattern, "<u4"), np.frombuffer(part, "<u4")
                # No alignment matches more words than the part holds.
                if np.isin(pattern, part).sum() < self.least * len(pattern):
                    continue
                score, last = smith_waterman(pattern, part)
                if score >= self.least * MATCH * len(pattern):
                    _, back = smith_waterman(pattern[::-1], part[last::-1])
                    rows.append((doc, item, score / MATCH / len(pattern), start + last - back, start + last))
            yield dict(zip(("id", "item", "score", "first", "last"), [*zip(*rows)] or [()] * 5))

        return work


def smith_waterman(pattern: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the place in ``words`` of its last word.

    A row of the score table is one step for all words: what a gap along the row can reach is the
    running maximum of the scores, each raised by the gaps before it.
    """
    slope = -GAP * np.arange(len(words))
    row = np.zeros(len(words) + 1, np.int64)
    best, last = 0, 0
    for word in pattern:
        reached = np.maximum(row[:-1] + np.where(words == word, MATCH, MISMATCH), row[1:] + GAP)
        row[1:] = np.maximum(np.maximum.accumulate(np.maximum(reached, 0) + slope) - slope, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, last = int(row[top]), top - 1
    return best, last
