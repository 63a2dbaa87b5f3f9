"""Word shingles of whole texts as sorted 64-bit hashes, computed per Arrow batch.

A word is a run of bytes other than space and U+0009 to U+000D; A-Z count as
a-z. Every step works on the batch's UTF-8 buffer with numpy, in segments of
bounded length, so a very long text needs memory for its words, not for
several copies of itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 17  # each byte takes some 40 more while its segment is hashed

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers, so that ranges of the result are even."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[_SPACE] = 0
    return values


_BYTES = _byte_values()


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, kept and lengthened as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[bounds[i]:bounds[i+1]]`` in order,
    and per text the number of words before it (one more entry than texts)."""
    hashes, starts = [], []
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(end, at + SEGMENT_BYTES)
        while stop < end and not _SPACE[data[stop - 1]]:  # never cut a word
            gap = np.flatnonzero(_SPACE[data[stop : stop + SEGMENT_BYTES]])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(end, stop + SEGMENT_BYTES)
        part = data[at:stop]
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        first[breaks] = inside[breaks]  # a text's first word starts anew
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = _POWERS.upto(len(part))
            values = _BYTES[part]
            values *= up[: len(part)]
            hashes.append(mix(np.add.reduceat(values, begin) * down[begin]))
            starts.append(begin + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of one text's word hashes.

    A text of fewer words has its whole word sequence as one shingle, a text
    without words has none."""
    if not len(words):
        return words
    width = min(n, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _U(0xD6E8FEB86659FD93) + words[k : k + count]
    return np.unique(mix(total))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of an Arrow string column."""
    data, bounds = utf8_buffer(texts)
    done = 0
    while done < len(texts):
        upto = max(done + 1, int(np.searchsorted(bounds, bounds[done] + 4 * SEGMENT_BYTES)))
        upto = min(upto, len(texts))
        words, at = word_hashes(data, bounds[done : upto + 1])
        for a, b in zip(at[:-1], at[1:]):
            yield shingle_set(words[a:b], n)
        done = upto
