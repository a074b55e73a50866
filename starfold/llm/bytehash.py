"""Vectorised hashing of byte strings, words and windows of a text with numpy.

A prefix sum of ``table[byte] * base**position`` gives the 64-bit hash of any
slice of a text from two look-ups, so every window of a text is hashed in a few
passes over its bytes, whatever the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
_rng = np.random.Generator(np.random.PCG64(20240229))
_TABLE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_LOWER = _TABLE.copy()
_LOWER[65:91] = _TABLE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, U64)
_inverse = np.ones(1, U64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=U64)


class Hashed:
    """Prefix hashes of one byte string; ``lower`` treats A-Z as a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = len(data)
        _grow(n + 1)
        self.prefix = np.zeros(n + 1, U64)
        np.cumsum((_LOWER if lower else _TABLE)[data] * _powers[:n], out=self.prefix[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every slice of ``width`` bytes, by start."""
        p = self.prefix
        return mix((p[width:] - p[:-width]) * _inverse[:len(p) - width]) if len(p) > width else np.empty(0, U64)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each slice ``[start, end)``; equal slices have equal hashes."""
        return mix((self.prefix[ends] - self.prefix[starts]) * _inverse[starts])


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``is_word[byte]`` holds."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def hashed_words(data: np.ndarray, is_word: np.ndarray, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text with one 64-bit hash each, A-Z read as a-z.

    Long texts are hashed in blocks of about ``block`` bytes, so the tables of
    powers stay small.
    """
    starts, ends = word_bounds(data, is_word)
    if not len(starts):
        return starts, ends, np.empty(0, U64)
    cuts = np.flatnonzero(np.diff(starts // block)) + 1
    out = []
    for s, e in zip(np.split(starts, cuts), np.split(ends, cuts)):
        out.append(Hashed(data[s[0]:e[-1]], lower=True).slices(s - s[0], e - s[0]))
    return starts, ends, np.concatenate(out)


def word_hashes(text: bytes, is_word: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """One 64-bit hash per word of a text, A-Z read as a-z."""
    return hashed_words(np.frombuffer(text, np.uint8), is_word, block)[2]


def joined_texts(texts: list[bytes], block: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts joined by line feeds to pieces of about ``block`` bytes, so that short ones are hashed
    together: the number of a piece's first text, where each text starts in it, and its bytes."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= block or i == len(texts) - 1:
            part = texts[first:i + 1]
            starts = np.cumsum([0, *[len(t) + 1 for t in part[:-1]]])
            yield first, starts, np.frombuffer(b"\n".join(part), np.uint8)
            first, size = i + 1, 0


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text gives its whole sequence as one."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, width, U64)
    for i in range(width):
        out = mix(out * U64(0x9FB21C651E98DF25) + words[i:len(words) - width + 1 + i])
    return out


#: Bytes that separate words: space and the controls from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
