"""The stages of the corpus pipeline on made-up documents that include odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(9)
    text = lambda n: " ".join("".join(rng.choice(["the", "ing", "er", "wh", "ou"], 3)) for _ in range(n))
    rows = [(i, text(40 + i), "en", f"s{i % 3}", i, None) for i in range(60)]
    rows += [(100, rows[3][1], "en", "s1", 0, "copy"), (101, rows[3][1] + " whother", "en", "s1", 0, "near copy"), rows[5], rows[5]]
    rows += [(7, text(50), None, None, 0, "other text under a used id"), (200, None, "en", "s1", 0, None), (201, "", "en", "s1", 0, None),
             (202, "12 %% 34", "en", "s1", 0, "no letters"), (None, text(60), "en", "s2", 0, "no id"), (203, text(30) + " write to a@b.org", "en", None, 0, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_stages_keep_what_they_should(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    assert known.columns == docs.columns
    assert Counter(r.doc_id for r in docs.collect()) - Counter(r.doc_id for r in known.collect()) == Counter([200, 201, 202])
    single = stages["near duplicates"](spark, known.cache(), "")
    left = single.collect()
    assert single.columns == docs.columns
    assert Counter(r.doc_id for r in left) == Counter([*range(60), 7, None, 203])
    assert len({r.text for r in left if r.doc_id == 7}) == 2
    masked = {r.doc_id: r.text for r in stages["personal data"](spark, single.cache(), "").collect()}
    assert len(masked) == len(left) - 1 and masked[203].endswith("write to [EMAIL]")
    mixed = stages["mixing"](spark, single, "")
    copies = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert mixed.columns == docs.columns and max(copies.values()) <= 2 and set(copies) <= {(r.doc_id, r.text) for r in left}
    packed = stages["packing"](spark, mixed, "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == sum((Counter({d: n}) for (d, _), n in copies.items()), Counter())


def test_documents_without_copies_are_not_shuffled(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), " ".join(f"w{w}" for w in rng.integers(0, 10_000, 30)), "en", "s1", 0, None) for i in rng.permutation(50)]
    docs = spark.createDataFrame([*rows, (99, rows[0][1], "en", "s1", 0, "copy")], SCHEMA).coalesce(1)
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [r[0] for r in rows]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0
