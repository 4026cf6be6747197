"""Toxicity of texts by compression distance.

Two zstandard dictionaries are made, one of ordinary and one of toxic text. A window of text, one word with
its borders, is compressed with each; what the toxic dictionary saves is the window's distance. A
logistic curve over the distances of a whole text, fitted to labelled texts, gives its score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import map_arrow

#: Labelled documents, drawn by a hash of their id, to which the classifier is fitted.
TRAINING_DOCUMENTS = 5_000
COMMON_WORDS = 3_000
#: Standard deviations by which a word's count in toxic text must exceed its share to be typical of it.
TYPICAL = 5.0
#: Bytes written for each byte of text. zstandard spends about four on a reference, so that short words
#: would not show in the length.
SPREAD = 4
LEVELS = (2, 3, 4)
#: Length of a window that is one reference to a dictionary, and the mark of such windows.
ONE_REFERENCE = 16
KNOWN = 1 << 20
REMEMBERED = 500_000
_CODES = np.random.default_rng(7).integers(0, 256, (256, SPREAD), dtype=np.uint8)
_WORDS = re.compile(r"[^\W\d_]+").findall


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add score (0 to 1, the probability that a text is toxic) to all rows of ``docs``.

    ``labels`` has ``id_col`` and toxic (0 or 1); of several labels of a document the highest counts. Null and empty texts are scored like a text without words. Without labels
    of both kinds every score is the share of toxic labels (0 without labels). A column of
    ``docs`` named score is replaced.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("_toxic"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    rows = texts.select("_text", "_toxic").distinct().collect()
    model = ToxicityModel([row["_text"] or "" for row in rows], [int(row["_toxic"]) for row in rows])

    scores = F.pandas_udf(model.score_series, "double")
    return docs.withColumn("score", scores(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **parameters) -> DataFrame:
    """Keep documents that score below ``threshold``, with their own columns."""
    scored = score_toxicity(docs.withColumn("_kept", F.struct(*docs.columns)), labels, **parameters)
    return scored.where(F.col("score") < threshold).select("_kept.*")


class ToxicityModel:
    """Dictionaries and the fitted curve; texts are compared in lower case."""

    def __init__(self, texts: list[str], toxic: list[int]):
        counts = Counter(), Counter()
        for text, label in zip(texts, toxic):
            counts[label].update(self.terms(text))
        share = np.mean(toxic) if toxic else 0.0
        excess = {}
        for term, count in counts[1].items():
            expected = share * (count + counts[0][term])
            excess[term] = (count - expected) / np.sqrt(expected + 0.5)
        typical = sorted((t for t, e in excess.items() if e >= TYPICAL), key=lambda t: (excess[t], t))
        common = [t for t, _ in sorted(counts[0].items(), key=lambda c: (-c[1], c[0])) if t[-1] == " " and excess.get(t, 0) < TYPICAL]
        ordinary = "".join(common[:COMMON_WORDS][::-1])
        self.dictionaries = self.spread(ordinary or " "), self.spread((ordinary + "".join(typical)) or " ")
        self.weights = np.array([np.log((share + 1e-9) / (1 - share + 1e-9)), *[0.0] * (5 + 2 * len(LEVELS))])
        self.prepare()
        if 0 < share < 1:
            self.weights = fit_logistic(np.array([self.features(t) for t in texts]), np.array(toxic))

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "weights": self.weights}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.prepare()

    def prepare(self) -> None:
        kinds = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in self.dictionaries]
        self.compressors = [
            zstandard.ZstdCompressor(level=9, dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False) for d in kinds
        ]
        self.known = _distances(self)

    @staticmethod
    def terms(text: str) -> set[str]:
        """The distinct words of a text with their borders, and the beginnings of longer ones."""
        words = set(_WORDS(text.lower()))
        return {f" {w} " for w in words} | {f" {w[:5]}" for w in words if len(w) > 5}

    @staticmethod
    def spread(text: str) -> bytes:
        return _CODES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].tobytes()

    def distance(self, word: str) -> int:
        """What the toxic dictionary saves on a word; KNOWN more if it holds the word whole."""
        window = self.spread(f" {word} ")
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic + (KNOWN if toxic <= ONE_REFERENCE and ordinary - toxic >= 3 else 0)

    def features(self, text: str) -> np.ndarray:
        words = _WORDS(text.lower())
        saved = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) if words else np.zeros(1)
        whole = saved >= KNOWN // 2
        saved = (saved - KNOWN * whole) / SPREAD
        above = np.array([whole.sum(), *((saved >= level).sum() for level in LEVELS)])
        return np.array([saved.mean(), saved.max(), np.log(len(saved)), *np.log1p(above), *(above / len(saved))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.weights[0] - self.features(text or "") @ self.weights[1:])))

    def score_series(self, texts):
        return texts.map(self.score)


class _Distances(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.model.distance(word)
        return value


_LATEST: dict[tuple[bytes, bytes], _Distances] = {}


def _distances(model: ToxicityModel) -> _Distances:
    """The distances that a worker knows for a model's dictionaries, kept from task to task."""
    if model.dictionaries not in _LATEST:
        _LATEST.clear()
        _LATEST[model.dictionaries] = _Distances(model)
    return _LATEST[model.dictionaries]


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Intercept and weights of a logistic regression, by Newton's method."""
    inputs = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, inputs.T @ (labels - chance) - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights
