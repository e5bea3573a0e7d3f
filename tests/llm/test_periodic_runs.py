"""Runs of words, against their definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np

from tessera.llm import periodic_runs


def expected(words: list, shortest: int) -> list[tuple[int, int, int]]:
    runs, known = [], set()
    for period in range(1, len(words) // 2 + 1):  # smaller periods first: a stretch counts with its smallest one
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= 2 * period and (start, length) not in known:
                known.add((start, length))
                if length >= shortest:
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts() -> list[list[str]]:
    rng = np.random.default_rng(6)
    out = [[str(w) for w in rng.integers(0, letters, int(n))] for letters in (1, 2, 3, 5) for n in rng.integers(0, 90, 40)]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    out.append(list(fibonacci[-1]))
    for _ in range(60):  # periods of up to 40 words between other words, some with a changed word
        part = [str(w) for w in rng.integers(0, 1000, int(rng.integers(1, 40)))]
        copies = (part * 9)[: int(rng.integers(1, 9 * len(part)))]
        copies[int(rng.integers(len(copies)))] = rng.choice(["x", copies[0]])
        out.append([*map(str, rng.integers(0, 1000, 30)), *copies, *part[:3], *map(str, rng.integers(0, 1000, 30))])
    return out


def test_runs_match_their_definition():
    for shortest in (2, 7, 12):
        given = texts()
        got = list(periodic_runs.collapse([" ".join(t).encode() for t in given], shortest))
        for words, (runs, collapsed) in zip(given, got, strict=True):
            assert runs == expected(words, shortest)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_with_odd_rows(spark):
    long = "one two " * 100_000
    rows = [(1, None, 0), (2, "", 0), (3, " \x0b\n", 0), (4, "A a " * 6, 0), (4, "A a " * 6, 0), (None, "é \x1c x " * 6 + "é", 0), (5, long, 0),
            (6, "x " * 11, 0), (7, "a b c d e f\n" * 2 + "z " * 12, 0)]
    got = {r.doc_id: tuple(r[1:]) for r in periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, sha(""))
    assert got[1] == got[2] == got[3] == (*nothing, sha(""))
    assert got[4] == (1, 0, 12, 2, 6000, sha("0,12,2\n"), sha("A a"))
    assert got[None] == (1, 0, 13, 2, 6500, sha("0,13,2\n"), sha("é \x1c x"))
    assert got[5] == (1, 0, 200_000, 2, 100_000_000, sha("0,200000,2\n"), sha("one two"))
    assert got[6] == (*nothing, sha(" ".join("x" * 11)))
    assert got[7] == (2, 0, 12, 6, 2000, sha("0,12,6\n12,12,1\n"), sha("a b c d e f z"))
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
