"""Words of many texts at once as NumPy arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on together up to this many bytes; a longer text is worked on alone.
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x100000001B3


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: pa.BinaryArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, byte offset of each row) of successive groups of texts without nulls."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK_BYTES, "right")) - 1)
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def span_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes have equal hashes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    values = (data[np.repeat(start, length) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, first))


def word_hashes(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word among them.

    Words are runs of anything but ASCII white space, or, if ``plain``, runs
    without ASCII punctuation either, with ASCII letters in lower case.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(_BREAK if plain else _SPACE)[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return span_hashes(_LOWER[data] if plain else data, start, end - start), np.searchsorted(start, offsets)


def words_before(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word in its text; 0 before the first. ``first`` holds each text's first word."""
    before = np.concatenate([[np.uint64(0)], words[:-1]])[:len(words)]
    before[first[first < len(words)]] = 0
    return before


def pair_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word with the word before it in its text."""
    return mix(words + words_before(words, first) * np.uint64(_BASE))
