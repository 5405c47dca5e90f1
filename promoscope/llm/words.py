"""Words and word shingles of whole texts as 64-bit hashes, for numpy work inside tasks."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def hash_words(words: list[bytes]) -> np.ndarray:
    """One hash per word. Hashing anew is faster than remembering the hashes of a large vocabulary."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every bit over the whole word."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def unmix(values: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``: an xor with the upper half undoes itself, and an odd factor has an inverse."""
    undo = np.uint64(pow(int(_MIX), -1, 1 << 64))
    values = (values ^ (values >> _SHIFT)) * undo
    values = (values ^ (values >> _SHIFT)) * undo
    return values ^ (values >> _SHIFT)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    if not len(words):
        return words
    span = min(length, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        out = mix(out ^ words[i:len(words) - span + 1 + i])
    return np.unique(out)


def size_class(size: int, upper: list[int]) -> int:
    """Index of the first class whose upper bound reaches ``size``."""
    return bisect_right(upper, size - 1)
