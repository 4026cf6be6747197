"""Token ids, packed sequences, token files and token counts against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm.packing import MixtureSchedule, pack_documents
from lendscope.llm.token_counts import attribute, count_tokens
from lendscope.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from lendscope.llm.tokens import TextEncoder, tokenizer_path

DOCS = "doc_id long, text string, source string, tokens int"
TEXTS = [
    None, "", " ", "plain words, and more words.", " a  b\n\n c   d", "tab\there  x", "don't we'll it's", "x <|endoftext|> y", "\n\n\n",
    "émoji 👩‍👩‍👧 é é İstanbul", "123 4567 a1b2", "  lead and trail  ", "\r\nwin\r\n", "a\x1cb \x85c d", "ΑΣ ΣΑΣ ½ ² «x»", "word " * 9_000,
]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["a", "b", None, ""][i % 4], i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "b", 0)], DOCS)


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_same_ids_and_spans(spark, small_dir, name):
    encoder, encode = TextEncoder(tokenizer_path(name)), library(name)
    texts = [r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()]
    for text in texts + TEXTS + TEXTS:
        expected = encode(text)
        assert encoder.encode(text).tolist() == expected.ids
        assert list(zip(*(part.tolist() for part in encoder.spans(text)))) == expected.offsets


@pytest.mark.parametrize("proportions", [None, {"a": 0.9, "b": 0.1}])
def test_packed_pieces_hold_every_token_once(docs, proportions):
    encode = library(FILES[0])
    pieces = pack_documents(docs, tokenizer_path(FILES[0]), 1, sequence_length=64, proportions=proportions).collect()
    expected = sorted([*encode(r["text"]).ids, 1] for r in docs.collect())
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        by_doc.setdefault((p["doc_id"], p["start"]), []).append(p)
    assert sum(p["length"] for p in pieces) == sum(map(len, expected))
    place = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    ends = [s * 64 + o + n for s, o, n in place]
    assert [s * 64 + o for s, o, _ in place] == [0, *ends[:-1]]
    joined = {}
    for (doc, _), same in sorted(by_doc.items(), key=lambda item: (str(item[0][0]), item[0][1])):
        joined[doc] = joined.get(doc, []) + np.frombuffer(same[0]["ids"], "<u4").tolist()
    assert joined == {r["doc_id"]: [*encode(r["text"]).ids, 1] for r in docs.collect()}


def test_schedule_places_every_token_once_and_holds_proportions():
    draw = random.Random(1)
    for _ in range(200):
        sizes = [draw.choice([0, 1, 5, 50, 777, 3000]) for _ in range(draw.randint(1, 6))]
        weights = draw.choice([sizes, [draw.randint(0, 5) for _ in sizes]])
        schedule, seen = MixtureSchedule(sizes, weights, draw.choice([1, 7, 100, 1000])), []
        for queue, size in enumerate(sizes):
            at = 0
            while at < size:
                _, place, room = schedule.place(queue, at)
                seen += range(place, place + min(room, size - at))
                at += room
        assert sorted(seen) == list(range(sum(sizes)))
    schedule = MixtureSchedule([10_000, 10_000, 10_000], [5, 3, 2], 100)
    assert [schedule.place(q, p)[0] for q, p in ((0, 4_999), (1, 2_999), (2, 1_999))] == [99, 99, 99]


def test_small_sources_hold_their_shares(spark, monkeypatch):
    monkeypatch.setattr("lendscope.llm.packing.MAX_QUEUES", 2)
    monkeypatch.setattr("lendscope.llm.packing.SLOT_TOKENS", 300, raising=False)
    sizes = {"big": 300, "large": 300} | {f"small{i}": 4 * i + 1 for i in range(20)}
    rows = [(source, "a b c") for source, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([*((i, text, source) for i, (source, text) in enumerate(rows))], "doc_id long, text string, source string").repartition(3)

    def served(proportions, part):
        """Documents of each source that begin in the first part of the stream, and all pieces."""
        pieces = pack_documents(docs, tokenizer_path(FILES[0]), 1, sequence_length=16, proportions=proportions).collect()
        places = sorted((p["sequence_id"] * 16 + p["offset"], p["length"], p["doc_id"], p["start"]) for p in pieces)
        end = places[-1][0] + places[-1][1]
        assert [p[0] for p in places] == [0, *np.cumsum([p[1] for p in places])[:-1]]
        assert sum(start == 0 for *_, start in places) == len(rows)
        counts = dict.fromkeys(sizes, 0)
        for place, _, doc, start in places:
            counts[rows[doc][0]] += start == 0 and place < part * end
        return counts

    half = served(None, 0.5)
    window = 64 * 16 / 4
    assert all(abs(half[s] - n / 2) <= 2 + window * n / len(rows) for s, n in sizes.items())
    # The first window has room for 128 documents of each of the two.
    first = served({"small19": 0.5, "big": 0.5}, (128 + 76.5) / len(rows))
    assert first["small19"] == sizes["small19"] and first["large"] == first["small18"] == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert pack_documents(none, tokenizer_path(FILES[0]), 1).count() == 0
    assert count_tokens(none, tokenizer_path(FILES[0])).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1_000, dtype=np.uint64).astype(np.uint32)
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1_000 // 64) * width * 8
    for start, stop in ((0, 1_000), (63, 65), (640, 641), (999, 1_000), (5, 5)):
        assert (unpack_ids(packed, width, start, stop) == ids[start:stop]).all()


def test_token_files_round_trip(spark, docs, scratch_dir):
    path, encode = os.path.join(scratch_dir, "token-files"), library(FILES[1])
    write_token_files(docs, path, tokenizer_path(FILES[1]), 2)
    start = 0
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    for row, expected in zip(found, rows, strict=True):
        ids = [*encode(expected["text"]).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (expected["doc_id"], start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_counts_of_lines_add_up_to_the_whole_text(docs):
    encode = library(FILES[0])
    totals = {}
    for row in count_tokens(docs.dropDuplicates(["doc_id"]), tokenizer_path(FILES[0])).collect():
        totals[row["doc_id"]] = totals.get(row["doc_id"], 0) + row["n_tokens"]
    assert totals == {r["doc_id"]: len(encode(r["text"]).ids) for r in docs.collect()}


def test_a_crossing_token_goes_to_the_larger_part():
    spans = np.array([[0, 4], [4, 8], [10, 12]])
    starts, ends = np.array([0, 2, 3, 3, 8, 9]), np.array([2, 6, 6, 12, 10, 12])
    assert attribute(starts, ends, spans).tolist() == [0, 0, 1, 1, -1, 2]
