"""Word hashes of whole texts, computed for many texts at once.

A word is a run of bytes other than space and the control characters 9 to 13; the letters A-Z count
as lower case. Each word gets a 64-bit hash from a polynomial over its bytes, so the words of a block
of texts cost a few numpy passes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit hashes over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier modulo 2^64, and of its inverse."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Block:
    """Consecutive texts (rows ``first`` to ``first + n``) with the hashes of their words.

    ``hashes`` holds all words in order; text i of the block has those from ``bounds[i]`` to
    ``bounds[i + 1]``. ``data`` is the lower-cased text, ``starts`` and ``ends`` the words' places."""

    cache: tuple[np.ndarray, np.ndarray] = _powers(2)

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, separators: np.ndarray = _IS_SPACE):
        self.first, self.n = first, len(offsets) - 1
        self.data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        edges = inside[1:] != inside[:-1]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # texts that meet without a space
        self.starts = np.flatnonzero(edges & inside[1:])
        self.ends = np.flatnonzero(edges & inside[:-1])
        if len(cuts):
            self.starts = np.sort(np.concatenate([self.starts, cuts]))
            self.ends = np.sort(np.concatenate([self.ends, cuts]))
        if len(data) > len(Block.cache[0]):
            Block.cache = _powers(max(len(data), BLOCK_BYTES + (BLOCK_BYTES >> 2)))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * Block.cache[0][: len(data)], out=self._sums[1:])
        self.hashes = self._hash(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.empty(0, np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * Block.cache[1][starts] + (ends - starts).astype(np.uint64))

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of the words longer than that, and the words' numbers."""
        long = np.flatnonzero(self.ends - self.starts > size)
        return ~self._hash(self.starts[long], self.starts[long] + size), long

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.ends[i]].tobytes()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task builds from one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; NULL counts as an empty text."""
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, separators: np.ndarray = _IS_SPACE) -> Iterator[Block]:
    """The texts of a string column in blocks of about ``block_bytes`` (one text is never split).

    ``separators`` marks the bytes that end a word; ``NOT_LETTERS`` leaves runs of letters only."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Block(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], first, separators)
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + words[k: k + len(out)]
    return mix(out + np.uint64(size))
