"""Finds stretches of words that repeat themselves at once, such as ``a b c a b c a b``, and keeps one period of each.

A run is a stretch in which words one period apart are equal, at least two periods long, that no neighbouring word
extends. The suffixes of everything read so far form a tree, the suffix links of a suffix automaton. Reading the next
word recolours the way from its state to the root with its place; the colours met there say where each suffix occurred
last. A suffix that occurred last at a distance no longer than itself makes a square, and a square belongs to a run.

Two things keep this affordable on every text. The automaton is built before the words are replayed, so the solid paths
on which a link-cut tree keeps its colours are fixed, by size, and each is a plain stack of coloured segments: a word
adds at most a logarithm of them and removes those it covers. And the automaton reads only stretches made of groups of
words that occur again nearby, since every run lies within one of these.
"""

from __future__ import annotations

import itertools
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, small_batches

RUNS = "array<struct<start: long, length: long, period: long>>"
_BLOCK_BYTES = 1 << 22


class SuffixTree:
    """The suffix links of a sequence's automaton. ``prefixes`` has the state of each prefix, ``lengths`` the longest
    suffix of each state. Most states have one way out, which two arrays hold; only branching ones get a dictionary."""

    def __init__(self, words: list[int]):
        self.links, self.lengths, self.prefixes = array("q", [-1]), array("q", [0]), array("q")
        self._word, self._next, self._more = array("q", [-1]), array("q", [-1]), {}
        last = 0
        for word in words:
            last = self._append(last, word)
            self.prefixes.append(last)

    def _add(self, length: int, link: int) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self._word.append(-1)
        self._next.append(-1)
        return len(self.lengths) - 1

    def _after(self, state: int, word: int) -> int:
        if self._word[state] == word:
            return self._next[state]
        more = self._more.get(state)
        return more.get(word, -1) if more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self._word[state] in (word, -1):
            self._word[state], self._next[state] = word, to
        else:
            self._more.setdefault(state, {})[word] = to

    def _append(self, last: int, word: int) -> int:
        state, at = self._add(self.lengths[last] + 1, 0), last
        while at >= 0 and (found := self._after(at, word)) < 0:
            self._lead(at, word, state)
            at = self.links[at]
        if at < 0:
            return state
        if self.lengths[found] > self.lengths[at] + 1:  # split the state: only its shorter suffixes also end here
            copy = self._add(self.lengths[at] + 1, self.links[found])
            self._word[copy], self._next[copy] = self._word[found], self._next[found]
            if found in self._more:
                self._more[copy] = dict(self._more[found])
            self.links[found] = copy
            split = found
            while at >= 0 and self._after(at, word) == split:
                self._lead(at, word, copy)
                at = self.links[at]
            found = copy
        self.links[state] = found
        return state

    def solid_paths(self) -> list[int]:
        """The top state of each state's path; a path goes on to the child with the most states below it."""
        order = np.argsort(np.frombuffer(self.lengths, np.int64), kind="stable").tolist()
        sizes, heavy, links = [1] * len(order), [0] * len(order), self.links
        for state in reversed(order[1:]):
            above = links[state]
            sizes[above] += sizes[state]
            if not heavy[above] or sizes[state] > sizes[heavy[above]]:
                heavy[above] = state
        tops = list(range(len(order)))
        for state in order[1:]:
            if heavy[links[state]] == state:
                tops[state] = tops[links[state]]
        return tops


def runs_of(words: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``shortest`` words."""
    tree = SuffixTree(words)
    links, lengths, tops = tree.links, tree.lengths, tree.solid_paths()
    coloured: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # (longest suffix, last end), the shortest last
    ends: dict[int, int] = {}  # where the last run of each period ends
    for now, state in enumerate(tree.prefixes):
        while state > 0:
            top = tops[state]
            own, length = coloured[top], lengths[state]
            met = []
            while own and own[-1][0] <= length:
                met.append(own.pop())
            if own and (not met or met[-1][0] < length):  # covered in part
                met.append((length, own[-1][1]))
            for common, end in met:
                period = now - end
                if period <= common and now > ends.get(period, -1):
                    last = now
                    while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                        last += 1
                    ends[period] = last
                    start = now - common - period + 1
                    if last - start + 1 >= shortest:
                        yield start, last - start + 1, period
            own.append((length, now))
            state = links[top]


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the stretches that can hold a run. Text i has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    In a run of at least ``shortest`` words, every word belongs to a group of half as many words that occurs again one
    period on. So a run lies in one stretch of such groups, and one of them recurs within half of the stretch."""
    size = (shortest + 1) // 2
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys = owner[:n].astype(np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[k: k + n].astype(np.uint64)
    whole = np.flatnonzero(owner[:n] == owner[size - 1:])
    keys = mix(keys[whole])
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    before, after = whole[order[same]], whole[order[same + 1]]
    marks = np.concatenate([np.zeros(size, np.int64), np.cumsum(np.bincount(np.concatenate([before, after]), minlength=len(words)))])
    covered = marks[size:] > marks[:-size]
    fresh = np.ones(len(words), bool)
    fresh[1:] = ~covered[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(covered & fresh)
    if not len(starts):
        return starts, starts
    lengths = np.add.reduceat(covered, starts)
    nearest = np.full(len(words), len(words))
    nearest[after] = after - before
    kept = (lengths >= shortest) & (2 * np.minimum.reduceat(nearest, starts) <= lengths)
    return starts[kept], (starts + lengths)[kept]


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about four megabytes (one text is never split)."""
    sizes = itertools.accumulate(map(len, texts))
    for _, block in itertools.groupby(zip(texts, sizes, strict=True), key=lambda pair: pair[1] // _BLOCK_BYTES):
        yield [text for text, _ in block]


def collapse(texts: list[bytes], shortest: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Each text's runs and its words, joined by spaces, without those that a run holds after its first period."""
    for block in _blocks(texts):
        split = [text.split() for text in block]
        numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        bounds = np.cumsum([0, *map(len, split)])
        words = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(split)), np.int64, bounds[-1])
        runs: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for start, end in zip(*repeating_stretches(words, bounds, shortest), strict=True):
            text = int(np.searchsorted(bounds, start, "right")) - 1
            shift = int(start - bounds[text])
            runs[text] += [(at + shift, length, period) for at, length, period in runs_of(words[start:end].tolist(), shortest)]
        for i, own in enumerate(split):
            if i in runs:
                keep = bytearray(b"\1") * len(own)
                for start, length, period in runs[i]:
                    keep[start + period: start + length] = bytes(length - period)
                own = itertools.compress(own, keep)
            yield sorted(runs[i], key=lambda run: (run[0], run[2])), b" ".join(own)


def collapse_runs(rows: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row with a ``doc_id`` and a ``text``.

    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and smallest ``period`` of all runs of at least
    ``shortest`` words, by start and period. ``collapsed`` has the text's words joined by single spaces, without the words
    that a run holds after its first period. Words end at spaces and the control characters 9 to 13, and capitals
    count. A NULL or blank text has no runs and an empty ``collapsed``. Repeated rows and those without an id are kept
    as they are, other columns are not read, and an empty table gives an empty result. Texts are read whole; a task
    needs about a hundred bytes of memory for each word of the longest repeating stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, texts = zip(*collapse(batch.column("text").fill_null("").cast(pa.binary()).to_pylist(), shortest), strict=True)
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, fields), pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return rows.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(rows: DataFrame, shortest: int = 12) -> DataFrame:
    """The number of runs of each text, its longest run (the first, then that of the smallest period, of equally long
    ones) with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period))).alias("longest")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = collapse_runs(rows, shortest).select("doc_id", "runs", "collapsed", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
