"""Groups of near copies, against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm import bitmap, shingle_join
from tessera.llm.words import blocks, shingle_hashes


def expected(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[i] < group[j] and 100 * len(a & b) >= 75 * len(a | b):
                    group[j], changed = group[i], True
    smallest: dict[int, int] = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            smallest[g] = min(doc, smallest.get(g, doc))
    return sorted(((-1 if d is None else d), len(s), smallest.get(g, -1)) for (d, _), s, g in zip(rows, sets, group, strict=True))


def test_components_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    texts: list[str | None] = [" ".join(word() for _ in range(int(n))) for n in rng.integers(1, 120, 60)]
    chain = [word() for _ in range(100)]
    for _ in range(15):  # neighbours are near copies, the ends of the chain are not
        chain = [*chain[5:], *(word() for _ in range(5))]
        texts.append(" ".join(chain))
    for base in texts[:12]:  # groups of edited copies on both sides of the threshold
        for edits in range(8):
            own = base.split()
            for at in rng.integers(0, len(own), edits):
                own[at] = word()
            texts.append("\t".join(own).upper())
    line = " ".join(word() for _ in range(20))
    texts += [f"{line} {' '.join(word() for _ in range(12))}" for _ in range(25)]
    texts += [None, "", " \n ", "one", "ONE", "one two", texts[0], texts[0], "a " * 500, "a " * 700, "É é", "é é"]
    ids = rng.permutation(len(texts)).tolist()
    rows = [*zip(ids, texts, strict=True), (None, texts[0]), (None, "nothing like it"), (ids[5], texts[5])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string").repartition(4)
    got = shingle_join.link_documents(docs).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], -1 if r[2] is None else r[2]) for r in got) == expected(rows)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(8)
    words = lambda n: [f"w{w}" for w in rng.integers(0, 10_000, int(n))]
    passage, end, rows = words(30), words(5), []
    for i in range(150):  # a passage that all hold, with endings of which some are shared by two or three
        end = words(rng.integers(2, 14)) if i % 3 else end
        rows.append((i, " ".join([*passage[i % 5:], *end, *words(i % 4)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r[0], r[1], r[2]) for r in shingle_join.link_documents(docs).collect())
    assert got == expected(rows) and len({r[2] for r in got}) > 10


def test_the_tree_counts_overlaps_exactly_or_leaves_early():
    rng = np.random.default_rng(4)
    probe = np.unique(rng.integers(0, 400, 200).astype(np.uint64))
    sets = [np.unique(rng.integers(0, 400, int(n)).astype(np.uint64)) for n in rng.integers(1, 300, 80)]
    sets += [np.union1d(sets[0][:50], s[s > sets[0][50]]) for s in sets[1:30] if len(sets[0]) > 50]
    for needed in (0, 60, 100):
        true = [len(np.intersect1d(probe, s)) for s in sets]
        assert shingle_join.overlaps(probe, sets, [needed] * len(sets)) == [n if n >= needed else -1 for n in true]


def test_frequent_ngrams_are_counted_in_all_texts(spark):
    line = "a line that late texts share"
    rows = [(f"text {i} " + " ".join(f"w{i}x{j}" for j in range(8)) + (f" {line}" if i >= 9000 else ""),) for i in range(9010)]
    frequent = shingle_join.frequent_ngrams(spark.createDataFrame(rows, "text string").coalesce(1), 5, lot=4000)
    ngrams = next(blocks(pa.array([line]))).hashes
    assert bitmap.holds(frequent, shingle_hashes(ngrams, 5) >> np.uint64(2)).all()
    assert int(np.bitwise_count(frequent).sum()) == 2


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(6)
    for n in (1, 40, 900, 5000):
        a, b = (np.unique(rng.integers(0, 2 * n, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(2))
        differ = shingle_join._sketches_differ(shingle_join._sketch(a), shingle_join._sketch(b))
        assert 0 < differ <= len(np.setxor1d(a, b))


def test_sketches_of_long_sets_tell_unlike_ones():
    rng = np.random.default_rng(9)
    for n, m in ((3000, 3000), (4000, 4200), (60, 70)):
        a, b = (np.unique(rng.integers(0, 1 << 62, k).astype(np.uint64)) for k in (n, m))
        assert 175 * shingle_join._sketches_differ(shingle_join._sketch(a), shingle_join._sketch(b)) > 25 * (n + m)


def test_the_first_parts_of_linked_sets_share_what_is_asked():
    rng = np.random.default_rng(10)
    for n in (*range(1, 60), 400, 1001):
        for common in {-(-3 * n // 4), n - n // 8, n}:  # the other set has as many more elements as the threshold allows
            extra = 100 * common // 75 - n
            both = rng.permutation(n + extra)
            a, b = np.sort(both[:n]), np.sort(np.concatenate([both[:common], both[n:]]))
            sizes = np.array([len(a), len(b)])
            _, long, needed = shingle_join._first_parts(sizes, 75)
            assert len(np.intersect1d(a[: long[0]], b[: long[1]])) >= needed.max()


def test_a_long_group_of_unlike_texts_with_a_common_passage_gives_few_candidates():
    rng = np.random.default_rng(11)
    passage = rng.integers(0, 1 << 62, 60)
    own = [np.concatenate([passage, rng.integers(0, 1 << 62, 40)]) for _ in range(300)]
    group = pa.table({"class": range(300), "n": [100] * 300, "component": range(300), "part": [0] * 300, "held": [26] * 300, "across": [False] * 300,
                      "keys": [passage[:26].tolist()] * 300, "places": [list(range(1, 27))] * 300,
                      "sketch": [shingle_join._sketch(s.view(np.uint64)).tolist() for s in own]})
    assert len(shingle_join._pairs_of_block(group, 75)) < 300


def test_unlike_candidates_never_reach_the_comparison(spark):
    one, two = np.random.default_rng(7).integers(0, 1 << 62, (2, 300)).astype(np.uint64)
    own = [one, one, two]
    rows = spark.createDataFrame([(i, 300, shingle_join._sketch(s).tolist()) for i, s in enumerate(own)], "class long, n long, sketch array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2)], "class long, other long")
    assert [tuple(r) for r in shingle_join._alike(pairs, rows, 75).collect()] == [(0, 1)]


def test_empty_table(spark):
    assert shingle_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
