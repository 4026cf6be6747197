"""The main text of web pages, by gradient-boosted trees over the elements of a page.

Trees score every element by its text density, names, depth and siblings. A page is then decoded as a
whole: an element can only be kept inside kept ones, and the set with the highest total score is taken.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.dom import Page, features, parse_page
from lendscope.llm.page_examples import MARK, example_page
from lendscope.llm.tables import map_arrow

EXAMPLE_PAGES = 1_500


def extract_main_text(pages: DataFrame, model: TreeEnsemble, html_col: str = "html") -> DataFrame:
    """Add text, the article of each page, to all rows of ``pages``.

    Text blocks are joined by line ends; white space inside a block becomes one space. Null, empty and
    text-free pages give an empty text. A column of ``pages`` named text is replaced.
    """

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(sources), 200):
            parsed = [parse_page(source or "") for source in sources.iloc[start : start + 200]]
            inputs = [features(page) for page in parsed]
            scores = np.split(model.score(np.concatenate(inputs)), np.cumsum([len(i) for i in inputs])[:-1])
            texts += map(main_text, parsed, scores)
        return pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract(F.col(html_col)))


def main_text(page: Page, scores: np.ndarray) -> str:
    kept = decode(page.parents, scores)
    return "\n".join(text for element, text in page.blocks if kept[element])


def decode(parents: list[int], scores: np.ndarray) -> list[bool]:
    """The elements to keep: the best total score with no element kept inside one that isn't."""
    gain = scores.tolist()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = [gain[0] > 0]
    for i in range(1, len(gain)):
        kept.append(kept[parents[i]] and gain[i] > 0)
    return kept


def train_extraction(spark: SparkSession, pages: int = EXAMPLE_PAGES, trees: int = 20, depth: int = 5) -> TreeEnsemble:
    """Fit the trees to made-up pages in which the article is known."""
    seeds = spark.range(pages, numPartitions=8)
    rows = map_arrow(seeds, lambda: _labelled_elements, "features array<float>, label double")
    inputs = rows.select(array_to_vector("features").alias("features"), "label")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(inputs)
    return TreeEnsemble([tree.toDebugString for tree in fitted.trees], fitted.treeWeights)


def _labelled_elements(batch: pa.RecordBatch):
    for seed in batch.column("id").to_pylist():
        page = parse_page(example_page(seed))
        filled, article = [0] * len(page.tags), [0] * len(page.tags)
        for element, text in page.blocks:
            filled[element] += 1
            article[element] += text.startswith(MARK)
        for i in range(len(page.tags) - 1, 0, -1):
            filled[page.parents[i]] += filled[i]
            article[page.parents[i]] += article[i]
        used = np.array(filled) > 0
        page.blocks = [(element, text.removeprefix(MARK)) for element, text in page.blocks]
        yield {"features": [*features(page)[used]], "label": (np.array(article)[used] > 0).astype(float)}


class TreeEnsemble:
    """Boosted trees as arrays, to score many elements at once."""

    def __init__(self, trees: list[str], weights: list[float]):
        self.trees = [_read_tree(text) for text in trees]
        self.weights = list(weights)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Twice the weighted sum of the trees: the log-odds of an element holding article text."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for (column, threshold, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), np.int64)
            while (column[at] >= 0).any():
                inner = column[at] >= 0
                goes_right = rows[every, np.maximum(column[at], 0)] > threshold[at]
                at = np.where(inner, np.where(goes_right, right[at], at + 1), at)
            total += weight * value[at]
        return 2 * total


def _read_tree(text: str) -> tuple[np.ndarray, ...]:
    """Columns, thresholds, right children and values of a tree that MLlib prints in depth-first order."""
    column, threshold, right, value, waiting = [], [], [], [], []
    for line in text.splitlines()[1:]:
        if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            waiting.append(len(column))
            column.append(int(split[1]))
            threshold.append(float(split[2]))
        elif "Else" in line:
            right[waiting.pop()] = len(column)
            continue
        elif leaf := re.search(r"Predict: (\S+)", line):
            column.append(-1)
            threshold.append(0.0)
            value += [0.0] * (len(column) - len(value) - 1) + [float(leaf[1])]
        right += [0] * (len(column) - len(right))
    return np.array(column), np.array(threshold), np.array(right), np.array(value)
