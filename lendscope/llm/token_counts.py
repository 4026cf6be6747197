"""Token counts of the parts of documents, from one encoding of the whole text.

Encoding parts on their own changes tokens at their borders. Here a whole text is encoded once, the
characters that each token covers are joined with the sections they fall into, and a token that
crosses a border is given to one of them by a fixed rule, so that counts add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import map_arrow
from lendscope.llm.tokens import text_encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sections_col: str | None = None
) -> DataFrame:
    """One row per section of every document: ``id_col``, section (from 0), start, end and n_tokens.

    ``sections_col`` holds an array of structs (start, end) of character positions, ascending and without
    overlap; by default each line with its line end is a section. A token belongs to the section with most
    of its characters, at a tie to the earlier one. Tokens outside all sections are counted in a row
    whose section, start and end are null. Null and empty texts have one section without tokens.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    columns += [F.col(sections_col).alias("sections")] if sections_col else []
    return map_arrow(docs.select(*columns), _Count(tokenizer, id_col), f"{id_col} long, section int, start long, end long, n_tokens long")


def line_spans(text: str) -> np.ndarray:
    """First character of each line and the one after its line end."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    spans = np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1)
    return spans if len(spans) == 1 or spans[-1, 0] < spans[-1, 1] else spans[:-1]


def attribute(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each token the section with most of its characters, the earlier one at a tie; -1 for none."""
    if not len(spans) or not len(starts):
        return np.full(len(starts), -1)
    section = np.searchsorted(spans[:, 1], starts, "right")
    last = np.searchsorted(spans[:, 0], ends, "left") - 1
    best, chosen = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    open_ = np.flatnonzero(section <= last)
    while len(open_):
        at = section[open_]
        shared = np.minimum(ends[open_], spans[at, 1]) - np.maximum(starts[open_], spans[at, 0])
        better = shared > best[open_]
        best[open_[better]], chosen[open_[better]] = shared[better], at[better]
        section[open_] += 1
        open_ = open_[section[open_] <= last[open_]]
    return chosen


class _Count:
    def __init__(self, tokenizer: str, id_col: str):
        self.tokenizer, self.id_col = tokenizer, id_col

    def __call__(self):
        encoder = text_encoder(self.tokenizer)

        def work(batch: pa.RecordBatch):
            ids, sections, spans_out, counts = [], [], [], []
            given = batch.column("sections").to_pylist() if "sections" in batch.schema.names else None
            for i, (doc, text) in enumerate(zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())):
                text = text or ""
                spans = line_spans(text) if given is None else np.array([[*s.values()] for s in given[i] or []], np.int64).reshape(-1, 2)
                section = attribute(*encoder.spans(text), spans)
                found = np.bincount(section + 1, minlength=len(spans) + 1)
                ids += [doc] * len(spans)
                sections += range(len(spans))
                spans_out += spans.tolist()
                counts += found[1:].tolist()
                if found[0]:
                    ids, sections, spans_out, counts = [*ids, doc], [*sections, None], [*spans_out, (None, None)], [*counts, int(found[0])]
            starts, ends = zip(*spans_out) if spans_out else ((), ())
            yield {self.id_col: ids, "section": sections, "start": starts, "end": ends, "n_tokens": counts}

        return work
