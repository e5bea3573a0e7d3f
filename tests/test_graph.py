"""Connected components and chain following on hand-made graphs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.operators import graph


def test_a_long_chain_forms_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    stage = graph.stage
    monkeypatch.setattr(graph, "stage", lambda df, path: rounds.append(path) or stage(df, path))
    chain = [*range(2, 301), 1]
    rows = [(v, f"k{i}") for i, v in enumerate(chain)] + [(v, f"k{i + 1}") for i, v in enumerate(chain)]
    out = graph.connected_components(spark.createDataFrame(rows, "item long, key string"))
    got = out.agg(F.count("*"), F.min("component"), F.max("component")).first()
    assert tuple(got) == (300, 1, 1)
    assert sum(bool(re.search(r"round=\d+$", p)) for p in rounds) < 20


def test_separate_groups_repeated_rows_and_empty_input(spark):
    rows = [(5, "a"), (5, "a"), (3, "a"), (9, "b"), (7, "c"), (9, "c")]
    out = graph.connected_components(spark.createDataFrame(rows, "item long, key string"))
    assert sorted(map(tuple, out.collect())) == [(3, 3), (5, 3), (7, 7), (9, 7)]
    assert graph.connected_components(spark.createDataFrame([], "item long, key string")).count() == 0


def test_chains_longer_than_any_fixed_round_limit(spark):
    nodes = spark.range(1, 2001).toDF("node")
    links = spark.range(2, 2001).select(F.col("id").alias("node"), (F.col("id") - 1).alias("next"))
    got = graph.follow_links(nodes, links).agg(F.min("root"), F.max("root"), F.max("depth")).first()
    assert tuple(got) == (1, 1, 1999)
