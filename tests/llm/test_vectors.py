"""Vector search and near-duplicate vectors, against brute force on made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tessera.llm import inner_products, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, class string"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(8)
    base = rng.normal(size=(30, 24))
    near = [b + rng.normal(scale=0.02, size=24) for b in base[:8] for _ in range(12)]
    rows = [(i, v.astype("f4").tolist(), i % 2, "x") for i, v in enumerate([*base, *near, base[0] * 3, base[0]])]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 5]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    return [*rows, (2000, base[0].tolist(), None, "x"), (None, base[1].tolist(), 1, "x"), rows[4], rows[4]]


@pytest.mark.parametrize("block_rows", [512, 5])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    got = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()

    def unit(row):
        v = np.array([np.nan if x is None else x for x in row[1] or [0.0]], "f4").astype(float)
        return v / np.linalg.norm(v) if row[2] is not None and np.isfinite(v).all() and v.any() else None

    units, links = [unit(r) for r in rows], np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(units):
        for j, b in enumerate(units):
            links[i, j] = (i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2]
                           and a @ b >= 0.98)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(links, group, len(rows)).min(1))
    ids = [r[0] for r in rows]
    smallest = [min((ids[j] for j in np.flatnonzero(group == g) if ids[j] is not None), default=None) for g in group]
    want = [(i, int(n), c, i == c) for i, n, c in zip(ids, links.sum(1), smallest, strict=True)]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


@pytest.mark.parametrize("rows_a_block", [4096, 16])
def test_search_matches_all_scores(spark, rows_a_block):
    rows = [r for r in made_up_vectors() if r[1] != [None] * 24]
    table = spark.createDataFrame(rows, SCHEMA).select("vec_id", F.transform("embedding", lambda x: F.when(
        F.abs(x) < 1e9, F.floor(x.cast("double") * 64))).alias("vector"), "embedding")
    got = inner_products.search(table, F.col("vec_id") % 5 == 0, k=7, rows_a_block=rows_a_block, queries_a_block=8).collect()
    use = [(r[0], np.floor(np.pad(np.array(r[1], "f4").astype(float), (0, 24 - len(r[1]))) * 64)) for r in rows
           if r[0] is not None and r[1] and np.isfinite(r[1]).all()]
    want = []
    for i, q in use:
        if i % 5 == 0:
            best = sorted((-int(q @ v), j) for j, v in use if j != i)[:7]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_only_scores_that_reach_the_least_are_ranked(monkeypatch):
    rng, ranked, best = np.random.default_rng(5), [], inner_products._best
    monkeypatch.setattr(inner_products, "_best", lambda scores, ids, k: ranked.append(len(scores)) or best(scores, ids, k))
    q, c, ids, own = rng.integers(-9, 9, (20, 16)).astype(float), rng.integers(-9, 9, (300, 16)).astype(float), np.arange(20), rng.integers(0, 150, 300)
    exact = np.where(ids[:, None] == own, -np.inf, q @ c.T)  # ids come twice
    least = np.sort(exact, 1)[:, -9]
    least[:2] = -np.inf, exact[1].max() + 1
    found = inner_products._scored(ids, q, own, c, least, inner_products._rotation(c), 5)
    got = {int(at[0]): [*zip(-score, own[other], strict=True)] for at, other, score in found if len(at)}
    assert got == {i: sorted(zip(-exact[i], own, strict=True))[:5] for i in range(20) if i != 1}
    assert sum(ranked) <= (exact >= least[:, None]).sum()


def test_bounds_take_one_matrix_of_scores_at_a_time():
    rng = np.random.default_rng(6)
    q, c = rng.integers(-9, 9, (300, 16)).astype(float), rng.integers(-9, 9, (3000, 16)).astype(float)
    least, rotation = np.sort(q @ c.T, 1)[:, -5], inner_products._rotation(c[:100])
    tracemalloc.start()
    found = inner_products._scored(np.arange(300), q, np.arange(300, 3300), c, least, rotation, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 300 and peak < 2 * 300 * 3000 * 8


def test_search_gathers_no_blocks_in_the_driver(spark, monkeypatch):
    plans, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: plans.append(self._jdf.queryExecution().executedPlan().toString()) or collect(self))
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id"), F.lit(1)).alias("vector"))
    found = inner_products.search(table, F.col("vec_id") % 5 == 0, k=3, rows_a_block=16, queries_a_block=8)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()  # copies of queries are no broadcast
    assert plans and not any("TakeOrdered" in plan for plan in plans)  # which returns a block from every task
    assert found.count() == 180


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.link_vectors(empty).count() == 0
    assert inner_products.search(empty.withColumnRenamed("embedding", "vector"), F.lit(True)).count() == 0
