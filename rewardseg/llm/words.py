"""Words and word runs of many texts at once, as NumPy arrays of 64-bit hashes.

A task receives texts in Arrow batches. Looping over words in Python would cost
more than everything done with them, so texts are joined into one byte array,
word limits are found by a byte table, and every word becomes a 64-bit hash.
Equal words have equal hashes; unequal ones share a hash with a probability of
about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts of one batch are handled in portions of about this many bytes. Arrays for them
# take about 50 times as much.
PORTION_BYTES = 1 << 20
# Bytes of words that are hashed at a time; arrays for them fit the processor's cache.
HASHED_BYTES = 1 << 16

_RANDOM = np.random.default_rng(20240229)
_EXACT = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]  # A-Z hash like a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = np.uint64(0xD1342543DE82EF95)

# Bytes that belong to words. A non-ASCII character is part of a word in both.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
ALPHANUMERIC[0x41:0x5B] = True  # A-Z count as a-z


class Words(NamedTuple):
    """Words of a portion of texts, in order.

    ``hashes``: one per word; ``first``: index of each text's first word, with
    the number of words as a last element; ``starts`` and ``ends``: byte limits
    in ``data``; ``data``: the joined texts, each followed by a line feed;
    ``offsets``: where each text starts in it, with the length as a last element.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """How many words its text has from each word on, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits (unsigned)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of a string column; NULL is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes], limit: int = PORTION_BYTES) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``limit`` bytes; a longer text stands alone."""
    begin = size = 0
    for index, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(begin, index)
            begin, size = index, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def word_hashes(texts: Iterable[bytes], word_bytes: np.ndarray, fold: bool) -> Words:
    """Words (longest runs of ``word_bytes``) of the texts; ``fold``: A-Z equal a-z."""
    texts = list(texts)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=offsets[1:])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, ends, data, offsets)
    return Words(span_hashes(data, starts, ends, fold), first, starts, ends, data, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A hash for each byte range; ranges are in order, not empty, and don't overlap."""
    lengths = ends - starts
    totals = np.cumsum(lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    values = _FOLDED if fold else _EXACT
    out = np.empty(len(starts), np.uint64)
    first = done = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(totals, done + HASHED_BYTES, side="right")))
        sizes = lengths[first:last]
        begins = totals[first:last] - sizes - done
        done = int(totals[last - 1])
        place = np.arange(int(begins[-1] + sizes[-1])) - np.repeat(begins, sizes)
        codes = values[data[place + np.repeat(starts[first:last], sizes)]]
        out[first:last] = np.add.reduceat(codes * powers[place], begins)
        first = last
    return mixed(out)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values, by its first; runs ignore text limits."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for shift in range(size):
        out = out * _RUN + hashes[shift : shift + count]
    return mixed(out)
