"""Small text helpers that run inside tasks, and columns shared by the operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
"""What separates words: ASCII white space. ``bytes.split()`` cuts at the same characters."""


class WordHashes(dict):
    """64-bit hashes of words; remembers up to ``limit`` words it has met."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32(key as text) leaves ``fold``; a NULL key is in no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


class PrefixHashes:
    """Hashes of any stretches of a byte array in a few array operations.

    A stretch's hash is a polynomial of its bytes, the difference of two prefix
    sums, shifted to the front by the inverse of its first power.
    """

    ODD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        if len(data) >= len(self.powers):
            size = max(len(data), 1 << 16)
            inverse = np.uint64(pow(int(self.ODD), -1, 1 << 64))
            self.powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, self.ODD))))
            self.inverses = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, inverse))))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * self.inverses[:len(sums)][starts])


GAPS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def word_hashes(texts: list[bytes], hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's begin (and the last one's end)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    borders = np.flatnonzero(np.diff(GAPS[data], prepend=True))
    first = np.searchsorted(borders[::2], np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return hashes(data, borders[::2], borders[1::2]), first


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * PrefixHashes.ODD
    return values ^ (values >> np.uint64(29))
