"""Aligned tokens against encoding and decoding every text in one piece."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm import token_alignment
from lendscope.llm.token_alignment import align_tokenizers, byte_ends
from lendscope.llm.tokens import printable_bytes, tokenizer_path

DOCS = "doc_id long, text string, links string"
TEXTS = [
    None, "", " ", "\n", "  ", "plain words, and more words.", " a  b\n\n c   d", "tab\there  x", "don't we'll it's", "x <|endoftext|> </s> <s> y",
    "émoji 👩‍👩‍👧 é é İstanbul", "123 4567 a1b2", "trail   ", "\r\nwin\r\n", "a\x1cb \x85c d", "½ ² «x» ﬁ", "日本語 の 文", "word " * 9_000, "▁ under ▁▁x",
    "a\x00b", "한국어 ​zero", "ΑΣ ΣΑΣ",
]


class Reference:
    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
        self.byte_of = {shown: value for value, shown in printable_bytes().items()}

    def piece_bytes(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text):
        """Pairs of id lists between the places where tokens of both tokenizers end."""
        if not text:
            return []
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        parts_a = [bytes(self.byte_of[c] for c in self.a.id_to_token(i)) for i in a]
        parts_b = [self.piece_bytes(i) for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            return []
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        found, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            found.append((a[i:k], b[j:m]))
            i, j = k, m
        return found


def expected_rows(texts):
    reference = Reference()
    grouped = [(doc, reference.groups(text)) for doc, text in texts]
    count = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = []
    for doc, groups in grouped:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups)
        rows.append((doc, *sizes, text, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("part_pairs", [token_alignment.PART_PAIRS, 50])
def test_rows_equal_aligning_whole_texts(spark, small_dir, monkeypatch, part_pairs):
    monkeypatch.setattr(token_alignment, "PART_PAIRS", part_pairs)
    real = [r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(60 if part_pairs == 50 else 1_000).collect()]
    texts = [*enumerate(TEXTS + real), (None, "no id"), (5, "plain words")]
    docs = spark.createDataFrame([(*t, "x") for t in texts], DOCS).repartition(4)
    found = align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect()), key=str) == expected_rows(texts)


def test_bytes_decide_where_spans_do_not():
    """Two tokens share a character of three bytes; both report its whole span."""
    starts, stops = np.array([[0, 1], [1, 4], [1, 4], [4, 5]]).T
    assert byte_ends(starts, stops, np.array([1, 2, 1, 1])).tolist() == [1, 3, 4, 5]


def test_digests_of_the_groups(spark):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], DOCS)
    whole = {r["doc_id"]: r["groups"] for r in align_tokenizers(docs, *files).collect()}
    for row in align_tokenizers(docs, *files, digests=True).collect():
        text = whole[row["doc_id"]]
        assert row["groups"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).count() == 0
