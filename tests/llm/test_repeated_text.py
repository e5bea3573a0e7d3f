"""Repeated byte strings, against a search of all strings. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeated_text
from tessera.llm.suffixes import common_prefixes, equal_strings, suffix_array

LENGTH = 60


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i: i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i: i + length]] > 1:
                gone[i: i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(t), int(gone.sum()), spans, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    return out


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeé"), 5))
    passage = " ".join(word() for _ in range(25))
    texts = [" ".join(word() for _ in range(int(n))) for n in rng.integers(1, 90, 60)]
    texts += [f"{a[:100]} {passage} {b[:90]}" for a, b in zip(texts[:30], texts[30:], strict=True)]
    return [*texts, texts[3], texts[3], "ab " * 200, "x" * 300, passage[:LENGTH], None, "", " "]


@pytest.mark.parametrize("shard_contexts", [1024, 4])
def test_every_repeated_string_goes_and_nothing_else(spark, monkeypatch, shard_contexts):
    monkeypatch.setattr(repeated_text, "SHARD_CONTEXTS", shard_contexts)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = repeated_text.remove_repeats(docs, LENGTH, bytes.hex).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes.fromhex(r.kept)) for r in got] == expected(texts, LENGTH)


def test_long_texts_are_read_in_overlapping_segments(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SEGMENT", 500)
    texts = made_up_texts()
    texts = [" ".join(t for t in texts[:40] if t), *texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row: 0 for row in range(len(texts))}
    column = docs.toArrow().column("text").combine_chunks()
    for rows, low, high, *_ in repeated_text.anchors(column, LENGTH):
        for row, a, b in zip(rows.tolist(), low.tolist(), high.tolist(), strict=True):
            found[row] += b - a + 1
    assert found == {i: max(0, len((t or "").encode()) - LENGTH + 1) for i, t in enumerate(texts)}


def test_a_passage_repeated_only_across_segments_of_one_text_goes(spark):
    rng = np.random.default_rng(8)
    passage, between = rng.bytes(50).hex(), rng.bytes(repeated_text.SEGMENT // 2 + 1000).hex()
    texts = [f"<{passage}> {between} ({passage})", between[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeats(docs, LENGTH, bytes.hex).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes.fromhex(r.kept)) for r in got] == expected(texts, LENGTH)
    assert got[0].n_removed == 2 * len(passage)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept int, low int")
    assert repeated_text.remove_repeats(docs, LENGTH).count() == 0
    docs = spark.createDataFrame([(None, "a" * 70, 1), (None, "a" * 70, 2)], "doc_id long, text string, n_bytes int")
    assert {tuple(r) for r in repeated_text.remove_repeats(docs, LENGTH).collect()} == {(None, 70, 70, 1, "")}


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array_and_common_prefixes(letters):
    text = np.random.default_rng(letters).integers(1, letters + 1, 700).astype(np.uint8)
    text[400:600] = text[:200]
    raw, order = text.tobytes(), suffix_array(text)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])

    def shared(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    want = [0, *(min(90, shared(raw[a:], raw[b:])) for a, b in zip(order[:-1], order[1:], strict=True))]
    assert common_prefixes(text, order, 90, lane=32).tolist() == want


def test_texts_that_end_in_zero_bytes(spark):
    texts = ["a" * 70 + "\0\0\0", "b" + "a" * 70 + "\0\0", "\0" * 90, "c" * 61 + "\0" * 62]
    assert suffix_array(np.array([1, 0, 0], np.uint8)).tolist() == [2, 1, 0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeats(docs, LENGTH, bytes.hex).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes.fromhex(r.kept)) for r in got] == expected(texts, LENGTH)


@pytest.mark.parametrize("length", [7, 60, 100])
def test_equal_strings_share_a_number(length):
    text = np.random.default_rng(length).integers(0, 3, 700).astype(np.uint8)
    text[400:600] = text[:200]
    numbers, raw = equal_strings(text, length).tolist(), text.tobytes()
    pairs = {(numbers[i], raw[i: i + length]) for i in range(len(raw) - length + 1)}
    assert len(pairs) == len({n for n, _ in pairs}) == len({b for _, b in pairs})


def test_contexts_without_enough_in_common_are_not_sorted():
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 256, n).astype(np.uint8)
    anchor, before, after = draw(repeated_text.GRAM), draw(14), draw(14)  # half of the other bytes of a string each
    texts = [np.concatenate(parts) for parts in (
        (draw(20), before, anchor, draw(28)), (before, anchor, draw(28)), (draw(28), anchor, after), (draw(9), anchor, after, draw(30)),
        (draw(28), anchor, draw(28)), (draw(19), ~before[:1], before[1:], anchor, after[:13], ~after[13:], draw(8)))]
    may = repeated_text._may_repeat(texts, np.array([34, 14, 28, 9, 28, 33]), LENGTH)
    assert may.tolist() == [True, True, True, True, False, False]
