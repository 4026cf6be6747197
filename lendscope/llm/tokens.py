"""Token ids of whole texts by the tokenizers library, with repeated words encoded once.

Byte-pair merges never cross the pieces that a tokenizer's split pattern makes, so a word's ids don't
depend on its neighbours. Texts are cut where a word meets a space or a line end, and the ids of
each distinct cut are remembered while they fit.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

REMEMBERED = 600_000
#: White space and joiners other than the space and the line end: such texts are encoded in one piece.
_UNUSUAL = re.compile(r"[^\S \n]|[᠎​-‍⁠﻿]")
_CUTS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
#: Characters on which every version of the Unicode tables agrees.
_COMMON = re.compile(r"[ \n!-~¡-¬®-ſ]+\Z")
_BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept with its known words for later tasks of the same worker."""
    return TextEncoder(path)


def printable_bytes() -> dict[int, str]:
    """The printable character by which byte-level vocabularies spell each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; special tokens are neither added nor recognised in texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        self.pattern = self._split_pattern(layout)
        self.lower = layout.get("normalizer") is not None
        self.bytes = printable_bytes()
        self.known = _Known(self._encode_cut)
        self.known_spans = _Known(self._span_cut)

    def _split_pattern(self, layout: dict):
        """The pattern that cuts a text into pieces, for the two layouts understood; else None."""
        normalizer, cutter = layout.get("normalizer"), layout.get("pre_tokenizer") or {}
        if normalizer is None and cutter.get("type") == "ByteLevel" and not cutter["add_prefix_space"] and cutter["use_regex"]:
            return _BYTE_LEVEL
        steps = [s["type"] for s in (normalizer or {}).get("normalizers", [])]
        parts = cutter.get("pretokenizers", [])
        if steps == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in parts] == ["Split", "ByteLevel"]:
            return regex.compile(parts[0]["pattern"]["Regex"])
        return None

    def _encode_cut(self, cut: str) -> bytes:
        if self.pattern is None or not _COMMON.match(cut):
            return array("I", self.tokenizer.encode(cut, add_special_tokens=False).ids).tobytes()
        word = cut.lower() if self.lower else cut
        if word[word[0] == " " :].isalpha():
            return self._encode_piece(word)
        if word[0] == "\n" and word[1:].isalpha():
            return self.known["\n"] + self.known[word[1:]]
        if word[-1] in ".,;:!?" and word[-2:-1].isalpha():
            return self.known[word[:-1]] + self.known[word[-1]]
        return b"".join(map(self._encode_piece, self.pattern.findall(word)))

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii() or not piece.isalpha():
            piece = piece.encode().decode("latin-1").translate(self.bytes)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return np.empty(0, np.uint32)
        if self.pattern is None or _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.known.__getitem__, self._cuts(text))), np.uint32)

    def _cuts(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ") if self.lower else _CUTS(text)

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """For each token of a whole text, its first character and the one after its last."""
        if not text or self.pattern is None or _UNUSUAL.search(text):
            found = np.array(self.tokenizer.encode(text or "", add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
            return found[:, 0], found[:, 1]
        cuts = self._cuts(text)
        inside = [*map(self.known_spans.__getitem__, cuts)]
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts)) + self.lower
        counts = np.fromiter(map(len, inside), np.int64, len(cuts)) // 8
        found = np.frombuffer(b"".join(inside), np.int32).reshape(-1, 2) + np.repeat(np.cumsum(sizes) - sizes, counts)[:, None]
        return found[:, 0], found[:, 1]

    def _span_cut(self, cut: str) -> bytes:
        offsets = self.tokenizer.encode(cut, add_special_tokens=False).offsets
        return array("i", [place for span in offsets for place in span]).tobytes()


class _Known(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, cut: str) -> bytes:
        ids = self.encode(cut)
        if len(cut) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[cut] = ids
        return ids
