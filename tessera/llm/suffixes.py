"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, so that numbers sort like bytes."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k: k + len(text)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes."""
    return _refined(text, None)[0]


def equal_strings(text: np.ndarray, length: int) -> np.ndarray:
    """A number for each place of ``text``, which places share where the same ``length`` bytes (at least 7) follow.

    They are neighbours in the suffix array, which is only refined as far as ``length`` bytes for this."""
    return _refined(text, length)[1]


def _refined(text: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and the rank of each place. Suffixes that agree in ``most`` bytes share one.

    Larsson and Sadakane's refinement: suffixes are sorted by their first bytes, then every group of equals is
    sorted by the ranks of what follows, which doubles the sorted length. Groups of one are left alone."""
    n = len(text)
    # Seven bytes and how many of them there are, so that a text's end differs from zero bytes.
    first = _words(text) & ~np.uint64(255) | np.minimum(n - np.arange(n), 7).astype(np.uint64)
    order = np.argsort(first, kind="stable")
    head = np.concatenate([[True], np.diff(first[order].view(np.int64)) != 0]) if n else np.empty(0, bool)
    rank, length = np.empty(n + 1, np.int64), 7
    rank[n] = -1
    slots = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    while most is None or length < most:
        alone = head & np.append(head[1:], True)
        slots = slots[~alone]
        if not len(slots):
            break
        own = order[slots]
        step = length if most is None else min(length, most - length)
        key = rank[own] * (n + 1) + rank[np.minimum(own + step, n)] + 1
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[slots] = own
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = np.maximum.accumulate(np.where(head, slots, 0))
        length += step
    return order, rank[:n]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it, up to ``most``.

    Kasai's rule: the next place in the text shares at least one byte less than this one. The text is cut in
    lanes that are followed side by side, so each step is one operation on all lanes."""
    n = len(text)
    before, shared = np.full(n, -1, np.int64), np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    words = np.concatenate([_words(text), np.zeros(most + 8, np.uint64)])
    starts = np.arange(0, n, lane)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(lane, n)):
        at = starts + step
        if at[-1] >= n:
            at, length = at[:-1], length[: len(at) - 1]
            starts = starts[: len(at)]
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        active = np.flatnonzero(other >= 0)
        while len(active):
            a, b = at[active], other[active]
            differ = words[a + length[active]] ^ words[b + length[active]]
            equal = np.full(len(active), 8)
            for k in range(8):
                equal -= differ >= np.uint64(1 << (8 * k))
            length[active] += np.minimum(equal, n - np.maximum(a, b) - length[active])
            active = active[(equal == 8) & (length[active] < most) & (np.maximum(a, b) + length[active] < n)]
        shared[at] = np.minimum(length, most)
    return shared[order]
