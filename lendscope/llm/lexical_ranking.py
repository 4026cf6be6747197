"""Ranking documents for short texts by the terms they share, with one scan and no index of the documents.

An Aho-Corasick automaton of all terms of the items, each guarded by its borders, runs over every document
and counts how often each term occurs. Terms lead to the items that hold them, so a document's
scores for all items come from its counts alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shingles import PLAIN_ASCII
from lendscope.llm.tables import map_arrow
from lendscope.plans.reuse import checkpointed

#: Items share an automaton up to this many bytes of text, which bounds the broadcast to about 100 MB; each further
#: group of items reads the documents again.
GROUP_BYTES = 2 << 20
_BATCH_DOCS = 256


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 50,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_col``, rank, ``id_col``, score.

    Terms are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z in lower case.
    A term counts more the fewer documents hold it, and repeated terms count less and less, sooner in short
    documents; all scores are whole numbers. Ties go to the smaller document id. Rows that share an item
    id are one item; every document row is ranked on its own. Rows without an id and null texts
    take no part.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"{item_col} long, rank int, {id_col} long, score long"
    ranked = spark.createDataFrame([], schema)
    named = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    for group in _groups(named.orderBy("item")):
        terms = _ItemTerms(group)
        if not terms.terms:
            continue
        automaton = spark.sparkContext.broadcast(guarded_automaton(terms.terms))
        counted = checkpointed(map_arrow(texts, _Count(automaton), "id long, size long, terms binary, counts binary"))
        automaton.unpersist()
        holders, total = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
        if not holders:
            continue
        held = counted.select("terms").mapInArrow(_Holders(len(terms.terms)), "term int, docs long").groupBy("term").agg(F.sum("docs"))
        weights = np.zeros(len(terms.terms), np.int64)
        for term, docs_with in held.collect():
            weights[term] = math.floor(1000 * math.log((2 * holders + 2) / (2 * docs_with + 1)))
        best = counted.mapInArrow(_Rank(terms, weights, holders, total, k), "item long, id long, score long")
        order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        ranked = ranked.unionAll(best.withColumn("rank", order).where(F.col("rank") <= k).select("item", "rank", "id", "score"))
    return ranked


def plain_terms(text: bytes | None) -> bytes:
    """A text's terms in UTF-8 with one separator or more around each."""
    return b" " + (text or b"").translate(PLAIN_ASCII) + b" "


def guarded_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the numbers of whole terms in the text that ``plain_terms`` makes."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        # Every byte is one character, so that the automaton works on UTF-8 as it is.
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _groups(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, for groups of items of a bounded size; rows of one item follow each other."""
    group, size = {}, 0
    for item, text in items.toLocalIterator():
        if size >= GROUP_BYTES and item not in group:
            yield group
            group, size = {}, 0
        group.setdefault(item, set()).update(plain_terms(text).split())
        size += len(text or b"")
    yield group


class _ItemTerms:
    """All distinct terms of a group of items, and for each term the items that hold it."""

    def __init__(self, group: dict[int, set[bytes]]):
        holders: dict[bytes, list[int]] = {}
        for place, terms in enumerate(group.values()):
            for term in terms:
                holders.setdefault(term, []).append(place)
        self.items, self.terms = np.array([*group], np.int64), [*holders]
        self.starts = np.cumsum([0, *map(len, holders.values())])
        self.holders = np.array([place for places in holders.values() for place in places], np.int64)


class _Count:
    """Per task: number of terms of each document, and how often it holds each term of the items."""

    def __init__(self, automaton: Broadcast):
        self.automaton = automaton

    def __call__(self):
        automaton = self.automaton.value

        def work(batch):
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                plain = plain_terms(text)
                blank = np.frombuffer(plain, np.uint8) == 32
                sizes.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
                found = Counter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield {"id": batch.column("id"), "size": sizes, "terms": terms, "counts": counts}

        return work


class _Holders:
    """Per task: how many of its documents hold each term."""

    def __init__(self, terms: int):
        self.terms = terms

    def __call__(self, batches):
        total = np.zeros(self.terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=self.terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "docs"])


class _Rank:
    """Per task: its best documents for each item."""

    def __init__(self, terms: _ItemTerms, weights: np.ndarray, holders: int, total: int, k: int):
        self.items, self.starts, self.places = terms.items, terms.starts, terms.holders
        self.weights, self.holders, self.total, self.k = weights, holders, total, k

    def __call__(self, batches):
        best = np.empty((3, 0), np.int64)  # item, document, score
        least = np.ones(len(self.items), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_DOCS):
                part = batch.slice(start, _BATCH_DOCS)
                scores = np.zeros((part.num_rows, len(self.items)), np.int64)
                for row, size, terms, counts in zip(scores, *(part.column(c).to_pylist() for c in ("size", "terms", "counts"))):
                    self.add_scores(row, size, np.frombuffer(terms, np.int32), np.frombuffer(counts, np.int32).astype(np.int64))
                doc, item = np.nonzero(scores >= least)
                ids = np.array(part.column("id"), np.int64)
                best = self.first(np.hstack([best, [item, ids[doc], scores[doc, item]]]), least)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (self.items[best[0]], best[1], best[2])], names=["item", "id", "score"])

    def add_scores(self, row: np.ndarray, size: int, terms: np.ndarray, counts: np.ndarray) -> None:
        length = 50 + 50 * size * self.holders // self.total
        gains = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
        begins, widths = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        places = np.repeat(begins - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        np.add.at(row, self.places[places], np.repeat(gains, widths))

    def first(self, found: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The k best of each item; ``least`` becomes the score that another document needs."""
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        _, begins = np.unique(found[0], return_index=True)
        rank = np.arange(found.shape[1]) - np.repeat(begins, np.diff([*begins, found.shape[1]]))
        last = rank == self.k - 1
        least[found[0, last]] = found[2, last]
        return found[:, rank < self.k]
