"""Filters in every order, against running them one after another. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import filter_audit


def expected(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    seen, rows = set(), []
    for doc, text, source in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
        rows.append((source or "", doc, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": text in seen,
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}))
        seen.add(text)
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[2][name]], [r for r in left if not r[2][name]]
                failing = [r[2] for r in rows if r[0] == part and r[2][name]]
                shapley[part, name] += len(gone)
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                                          *(sum(labels.get(r[1], (0, 0))[k] == 1 for r in gone) for k in (0, 1)))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_every_order_matches_running_the_filters(spark, tmp_path):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 3))
    docs = [(i, " ".join((word().upper() if rng.random() < i % 3 / 40 else word()) for _ in range(int(n))) + "$ | & #"[: i % 5 // 4],
             f"s{i % 3}") for i, n in enumerate(rng.integers(150, 300, 60))]
    docs += [(100 + i, docs[i % 4][1], [None, "s1", ""][i % 3]) for i in range(40)]  # copies, some in other sources
    docs += [(200, None, "s0"), (201, "", None), (202, " \n\t ", "s1"), (203, "ab AB\x0bab " * 300, "s2"), (204, "É ö\x00 " * 150, "s2")]
    labels = {i: (int(i % 2), int(i % 7 == 0)) for i in range(0, 210, 3)} | {4: (None, 1)}
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected(docs, labels)
    assert len(got) == 4 * 600


def test_odd_rows(spark):
    schema = "part string, fails int, n long, extra string"
    counts = spark.createDataFrame([(None, 0, 2, "x"), (None, 3, None, "x"), ("a", 1, 3, None), ("a", 1, 4, None)], schema)
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(counts, "xy").collect()}
    assert got[None, "xy", 1] == (2, 0, 0, 0, 0)
    assert got["a", "xy", 2] == (0, 7, 0, 7, 14) and got["a", "yx", 2] == (0, 0, 0, 0, 0)
    assert filter_audit.audit(counts.where("false"), "xy").collect() == []
    with pytest.raises(ValueError):
        filter_audit.audit(counts, "abcdefg")


def test_repeated_rows_and_missing_ids_are_copies(spark):
    rows = spark.createDataFrame([(1, b"k", "a", 0, 1), (1, b"k", "a", 0, 1), (None, b"k", "b", 0, 1), (None, b"m", "b", 0, 1)],
                                 "doc_id long, key binary, part string, fails int, n int")
    sums = filter_audit.copies_counted(rows, 1, ["n"]).groupBy("part", "fails").sum("n").collect()
    assert {tuple(r) for r in sums if r[2]} == {("a", 0, 1), ("a", 1, 1), ("b", 0, 1), ("b", 1, 1)}
