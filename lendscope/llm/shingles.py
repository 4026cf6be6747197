"""Word shingles as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The same, with ASCII punctuation as white space.
PLAIN_ASCII = bytes(32 if c < 128 and not chr(c).isalnum() else LOWER_ASCII[c] for c in range(256))
VOCABULARY = 400_000
_MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hash of each word, remembered while the vocabulary fits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= VOCABULARY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None, known: WordHashes, table: bytes = LOWER_ASCII) -> np.ndarray:
    """Hashes of the words between ASCII white space in reading order; ``table`` replaces bytes, by default A-Z by a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(table).split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one run. Without words: none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_MULTIPLIER) + scramble(words[i : i + count] + np.uint64(i))
    return scramble(total)


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text, ascending."""
    return np.unique(ngram_hashes(word_hashes(text, known), width))
