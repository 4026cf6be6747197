"""Alignment of two tokenizers' tokens over the same texts: byte-level BPE and pieces with byte fallback.

The spans that both libraries report give the coarse cuts. Where a span doesn't say which bytes a token has, as
inside a character of several bytes or for tokens of single bytes, the token's own decoded bytes
do. No token crosses from a word into the space behind it, so a text's alignment is that of its words one after the
other, and each distinct word is aligned once while it is remembered.
"""

from __future__ import annotations

import gc
import hashlib
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendscope.llm.tables import map_arrow
from lendscope.llm.tokens import printable_bytes, text_encoder
from lendscope.plans.reuse import checkpointed

#: Distinct id pairs that are sent to the tasks at once (32 MB); each further part reads the links again.
PART_PAIRS = 1 << 21
REMEMBERED = 200_000
#: Words that are encoded in one call, and the bytes of text that a task works on at once.
WORDS_AT_ONCE = 2_000
SLICE_BYTES = 2 << 20
#: Neither tokenizer has a token that goes on from a word into the space or line end behind it.
_CUTS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
#: Other white space can join the spaces around it to one token; such texts are encoded in one piece.
_UNUSUAL = re.compile(r"[^\S \n]|[᠎​-‍⁠﻿]")


def align_tokenizers(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """How the tokens of two tokenizers line up in every text; one row per row of ``docs``.

    A's tokens (``byte_tokenizer``, a file of the tokenizers library) cover a space and the text; so do B's
    (``piece_model``, a sentencepiece file), which adds that space itself. Places where tokens of
    both end cut the text into groups, and the two tokens that end there are linked.

    Columns: ``id_col``, n_a, n_b, n_groups, groups (``a1,a2|b1;a3|b2,b3``), n_links, count_sum (over the text's
    links, how often all texts link the same two ids) and n_best (links whose ids are linked as often as B's id is
    with any). Null and empty texts, and texts that either tokenizer does not keep byte for byte,
    have no tokens. The groups take several times the room of the text; ``digests`` gives their SHA-256 instead
    (empty without tokens).
    """
    pieces = SentencePieceProcessor(model_file=piece_model).get_piece_size()
    kind = "<u4" if text_encoder(byte_tokenizer).tokenizer.get_vocab_size() * pieces < 1 << 32 else "<u8"
    aligned = checkpointed(
        map_arrow(
            docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
            _Align((byte_tokenizer, piece_model, kind), digests),
            "id long, n_a long, n_b long, n_groups long, groups string, links binary",
            SLICE_BYTES,
        )
    )
    pairs = map_arrow(aligned.select("links"), _CountPairs(kind), "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = checkpointed(pairs.withColumn("piece", F.col("pair") % pieces))
    # One row for each id of B that occurs.
    per_piece = pairs.groupBy("piece").agg(F.count("*"), F.max("links")).orderBy("piece").collect()
    most = np.zeros(pieces, np.int64)
    for piece, _, links in per_piece:
        most[piece] = links
    summed = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number, (first, last) in enumerate(_parts([(piece, count) for piece, count, _ in per_piece])):
        if number:
            summed = checkpointed(summed)
        part = pairs.where(F.col("piece").between(first, last)).select("pair", "links").toArrow().sort_by("pair")
        keys, links = (part.column(c).to_numpy() for c in ("pair", "links"))
        table = docs.sparkSession.sparkContext.broadcast((keys.astype(kind), links, links == most[keys % pieces]))
        summed = map_arrow(summed, _AddUp(table, kind), ", ".join(f"{name} {type_}" for name, type_ in summed.dtypes))
    return summed.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum")


def _parts(counts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of B's ids, each with a bounded number of pairs."""
    parts, size = [], 0
    for piece, count in counts:
        if not parts or size + count > PART_PAIRS:
            parts.append((piece, piece))
            size = 0
        parts[-1] = (parts[-1][0], piece)
        size += count
    return parts


def byte_ends(starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from spans in bytes and the tokens' own sizes.

    A span counts if it isn't empty and the next one begins where it ends. The others belong to
    tokens that share a character, and end as many bytes after the token before as they hold.
    """
    clear = (starts < stops) & (stops == np.append(starts[1:], stops[-1:]))
    last_clear = np.maximum.accumulate(np.where(clear, np.arange(len(clear)), -1))
    through = np.cumsum(sizes)
    return through + np.where(last_clear >= 0, stops[last_clear] - through[last_clear], 0)


def byte_places(text: str) -> np.ndarray:
    """The byte at which each character of a text begins in UTF-8, and the number of bytes."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))])


class TokenizerPair:
    """Aligns the tokens of a byte-level and a piece tokenizer; distinct words are remembered."""

    def __init__(self, byte_tokenizer: str, piece_model: str, kind: str):
        encoder = text_encoder(byte_tokenizer)
        self.a, self.b, self.kind = encoder.tokenizer, SentencePieceProcessor(model_file=piece_model), kind
        byte_of = {shown: value for value, shown in printable_bytes().items()}
        self.a_bytes = [b""] * (1 + max(self.a.get_vocab().values()))
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte_of.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.names = [*map(str, range(max(len(self.a_bytes), len(names))))]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, held), np.int64) for held in (self.a_bytes, self.b_bytes))
        by_words = not any("▁" in p.lstrip("▁") or "\n" in p for p in names)
        self.by_words = by_words and encoder.pattern is not None and not encoder.lower
        self.known: dict[str, tuple | None] = {}

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Per text the number of A's and of B's tokens, the groups and the links; all empty for a text without tokens."""
        cut = [self.units(" " + text) if text else [] for text in texts]
        used = {unit for units in cut for unit in units}
        if len(self.known) > REMEMBERED:
            # Words that come again at this moment are likely to come later too.
            self.known = {unit: self.known[unit] for unit in used & self.known.keys()}
        unknown = [*used.difference(self.known)]
        # White space at a text's end would join the next word's.
        apart = [unit for unit in unknown if unit[-1] in " \n"]
        joined = [unit for unit in unknown if unit[-1] not in " \n"]
        found = dict(zip(apart, (self.learn([unit])[0] for unit in apart)))
        for start in range(0, len(joined), WORDS_AT_ONCE):
            part = joined[start : start + WORDS_AT_ONCE]
            found.update(zip(part, self.learn(part)))
        self.known.update(found)
        aligned = [self.joined([*map(self.known.__getitem__, units)]) for units in cut]
        for unit in found:
            if len(unit) > 64:
                del self.known[unit]
        return aligned

    def units(self, text: str) -> list[str]:
        return _CUTS(text) if self.by_words and not _UNUSUAL.search(text) else [text]

    def joined(self, found: list[tuple | None]) -> tuple[int, int, str, bytes]:
        if not found or None in found:
            return 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), ";".join(groups), b"".join(links)

    def learn(self, units: list[str]) -> list[tuple | None]:
        """As ``align``, for parts of texts that begin with white space; None where a tokenizer changes the bytes."""
        text = "".join(units)
        data = text.encode()
        encoded = self.a.encode(text, add_special_tokens=False)
        a = encoded.ids
        # B puts a space before everything: it stands for the one here, or is left out before a line end.
        spaced = text[0] == " "
        pieces = self.b.encode(text[spaced:], return_type="proto").pieces if len(text) > spaced else []
        b = [(p.id, p.begin + spaced, p.end + spaced) for p in pieces][not spaced :] or [(self.b.piece_to_id("▁"), 0, 1)]
        b, b_starts, b_stops = map(np.array, zip(*b))
        whole = b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b.tolist()))
        if not whole:
            middle = len(units) // 2
            return self.learn(units[:middle]) + self.learn(units[middle:]) if middle else [None]
        spans = np.array(encoded.offsets)
        if len(data) > len(text):
            spans = byte_places(text)[spans]
        ends = byte_ends(*spans.T, self.a_sizes[a])
        common, last_a, last_b = np.intersect1d(ends, byte_ends(b_starts, b_stops, self.b_sizes[b]), assume_unique=True, return_indices=True)
        links = (np.array(a)[last_a] * len(self.b_bytes) + b[last_b]).astype(self.kind).tobytes()
        names_a, names_b, groups, i, j = [*map(self.names.__getitem__, a)], [*map(self.names.__getitem__, b.tolist())], [], 0, 0
        to_a, to_b = (last_a + 1).tolist(), (last_b + 1).tolist()
        for next_i, next_j in zip(to_a, to_b):
            from_a = names_a[i] if next_i == i + 1 else ",".join(names_a[i:next_i])
            from_b = names_b[j] if next_j == j + 1 else ",".join(names_b[j:next_j])
            groups.append(f"{from_a}|{from_b}")
            i, j = next_i, next_j
        size, found, first, i, j = np.dtype(self.kind).itemsize, [], 0, 0, 0
        unit_ends = np.cumsum([*map(len, units)])
        if len(data) > len(text):
            unit_ends = byte_places(text)[unit_ends]
        for last in np.searchsorted(common, unit_ends).tolist():
            next_i, next_j = to_a[last], to_b[last]
            found.append((next_i - i, next_j - j, ";".join(groups[first : last + 1]), links[size * first : size * (last + 1)]))
            first, i, j = last + 1, next_i, next_j
        return found


@lru_cache(maxsize=1)
def _tokenizer_pair(byte_tokenizer: str, piece_model: str, kind: str) -> TokenizerPair:
    """Kept with its known words for later tasks of the same worker."""
    return TokenizerPair(byte_tokenizer, piece_model, kind)


class _Align:
    def __init__(self, files: tuple[str, str, str], digests: bool):
        self.files, self.digests = files, digests

    def __call__(self):
        pair, size = _tokenizer_pair(*self.files), np.dtype(self.files[2]).itemsize

        def work(batch):
            # The remembered words hold no cycles, and the collector would search all of them again and again.
            gc.disable()
            try:
                n_a, n_b, groups, links = zip(*pair.align(batch.column("text").to_pylist()))
            finally:
                gc.enable()
            if self.digests:
                groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
            yield {
                "id": batch.column("id"), "n_a": n_a, "n_b": n_b, "n_groups": [len(x) // size for x in links], "groups": groups, "links": links,
            }

        return work


class _CountPairs:
    """Per task: how often each pair of ids is linked, slice by slice."""

    def __init__(self, kind: str):
        self.kind = kind

    def __call__(self):
        def work(batch):
            pairs, counts = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), self.kind), return_counts=True)
            yield {"pair": pairs.astype(np.int64), "links": counts}

        return work


class _AddUp:
    """Per task: add what a part of the pair table says about each text's links."""

    def __init__(self, table, kind: str):
        self.table, self.kind = table, kind

    def __call__(self):
        pairs, counts, best = self.table.value

        def work(batch):
            columns = {name: batch.column(name) for name in batch.schema.names}
            links = columns["links"].to_pylist()
            flat = np.frombuffer(b"".join(links), self.kind)
            place = np.minimum(np.searchsorted(pairs, flat), len(pairs) - 1)
            here = pairs[place] == flat
            ends = np.cumsum([0, *map(len, links)]) // flat.itemsize
            for name, values in (("count_sum", counts[place] * here), ("n_best", best[place] & here)):
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                columns[name] = columns[name].to_numpy() + np.diff(total[ends])
            yield columns

        return work
