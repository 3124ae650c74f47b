"""Words of a text and a bounded memo for per-word work.

A word is a run of bytes other than space and the controls 0x09-0x0D. ``bytes.split()``
cuts at exactly those six bytes, and ``bytes.lower()`` folds A-Z alone, so both work on
the UTF-8 bytes of any text without decoding it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Memo(dict):
    """Results of ``make(key)``, forgotten all at once beyond ``most`` entries."""

    def __init__(self, make: Callable, most: int = 400_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text``; none for a null text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


# A random number for each byte, the same for both cases of A-Z and 0 for white space.
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[[0x20, *range(0x09, 0x0E)]] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, dtype=np.uint64)] * 2


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words in order, A-Z folded, without building the words.

    A word is a polynomial over its bytes, modulo 2**64. All are summed at once with the
    powers of their places in the text, which each word's first place takes out again.
    """
    if len(text) > len(_powers[0]):
        length = 2 * len(text)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            powers = np.full(length, base, dtype=np.uint64)
            powers[0] = 1
            _powers[k] = np.cumprod(powers)
    values = _BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]
    letters = values != 0
    starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]])) if len(text) else np.zeros(0, dtype=np.int64)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return np.add.reduceat(values * _powers[0][: len(text)], starts) * _powers[1][starts]
