"""Operators on single texts and sources, on made-up rows that include odd ones."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import language, mixing, packing, personal_data, text_model, toxicity

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(2)
    sounds = {"en": ["the", "ing", "er", "wh"], "de": ["sch", "ung", "ei", "tz"]}
    rows = []
    for i in range(160):
        lang = "en" if i % 3 else "de"
        text = " ".join("".join(rng.choice(sounds[lang], int(k))) for k in rng.integers(1, 4, int(rng.integers(3, 60))))
        rows.append((i, text + (" you vermin go away" if i % 4 == 0 else ""), lang, f"s{i % 4 if i % 2 else 0}"))
    rows += [(900, None, None, None), (901, "", "en", "s1"), (902, " \n\t", None, ""), (None, rows[1][1], "en", "s1"),
             (903, "12 !! %% 7", "en", "s2"), (904, "theing " * 9000, "en", "s3"), rows[5], rows[5],
             (905, "É<|endoftext|>A <|ENDOFTEXT|> can't 42", "en", "s1")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_packing_keeps_every_token(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(docs, path, capacity=64, places=3).toArrow().to_pylist()
    tokenizer, want = Tokenizer.from_file(path), Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[at: at + 64], "<u4")
            want[row.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts[:-1], parts[1:], strict=True))
        assert sum(parts[-1]) <= 64


def test_words_have_the_ids_of_their_texts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["'sfoo 'Sx x's, a's, é, É' ÷, ×, x÷, ≠ ≮ a;; bÅ, x\xa0y, \x85 z \x1c. a\x1cb 1a2b a1 á1 “a”, —, ’s <| <|EndOfText|>",
             "a<|endoftext|>B", "x", None, "", " \n", "e\u0301, a=\u0338 日本, 👍🏽. \x00a, a\x7f."]  # made up for the test
    tokenizer = packing.WordTokenizer(path)
    want = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for kept, block in ((1000, 1 << 20), (3, 20)):
        monkeypatch.setattr(packing, "_CACHED_WORDS", kept)
        monkeypatch.setattr(packing, "_BLOCK_BYTES", block)
        assert [ids.tolist() for ids in tokenizer.ids(pa.array(["y", *texts]).slice(1))] == want


def test_few_words_are_encoded_and_kept(monkeypatch):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = []
    encode = tokenizer._encode
    monkeypatch.setattr(tokenizer, "_encode", lambda words: encoded.extend(words) or encode(words))
    list(tokenizer.ids(pa.array([" word, word. word; Word! word"] * 3)))
    assert len(encoded) == 5  # the word and four marks
    monkeypatch.setattr(packing, "_CACHED_WORDS", 10)
    list(tokenizer.ids(pa.array([" ".join(f"w{i}" for i in range(50))])))
    assert len(tokenizer.known) <= 10


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    targets = {r.source: r.target for r in rows}
    sizes = {r.source: r.source_size for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)


def test_heavier_documents_are_taken_more_often(spark):
    rows = [(i, "word " * (5 + i % 7), f"s{i % 2}", [1.0, 2.0, 8.0, None, -3.0][i % 5]) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, w double")
    for share in (0.5, 1.5):
        got = mixing.mix_sources(docs, weights=(1, 3), share=share, weight=F.col("w")).select("row.w", "row.source", "size", "target", "copies").toPandas()
        for _, own in got.groupby("source"):
            assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 11
            mean = own.groupby(own.w.fillna(-3.0)).copies.mean()
            level = mean[1.0]  # weights that aren't positive count as 1
            assert math.isclose(mean[-3.0], level, abs_tol=0.05)
            assert math.isclose(mean[2.0], min(2, 2 * level), abs_tol=0.1) and math.isclose(mean[8.0], min(2, 8 * level), abs_tol=0.1 + 0.2 * (8 * level < 2))
            assert set(own.copies) <= {0, 1, 2}


def test_patterns_match_plain_regular_expressions():
    rng = np.random.default_rng(6)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    for _ in range(3000):
        text = "".join(rng.choice(list("a.@-+ 12(é"), int(rng.integers(0, 40))))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [(m.start(), 3, m.end()) for m in phone.finditer(text) if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
        assert [s for s in personal_data.pattern_spans(text) if s[1] != 2] == sorted(want)
    assert personal_data.pattern_spans("pay 4111 1111-1111 1111 now") == [(4, 2, 23)]  # a well-known test number
    assert personal_data.pattern_spans("pay 4111 1111-1111 1112 now") == []


def test_the_tagger_learns_and_masks(spark):
    rng = np.random.default_rng(7)
    number = lambda: f"{rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    rows = [(i, f"some words +1 ({number()} and more words, version {i % 9}.0", "en", "s") for i in range(300)]
    tagger = personal_data.train(spark.createDataFrame(rows, DOCS))
    odd = spark.createDataFrame([(1, "some words (321) 555-1234 and more", "en", "s"), (2, None, None, None), (3, "a@b.c", "x", "y")], DOCS)
    assert [r.text for r in personal_data.mask(odd, tagger).orderBy("doc_id").collect()] == [
        "some words [PHONE] and more", None, "[EMAIL]"]


def test_languages_and_rows_without_letters(docs):
    found = language.identify(docs, language.train(docs), F.col("text"), F.col("lang"), F.lit(None), F.col("source"), ["doc_id", "lang"])
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r.doc_id for r in rows if r.language is None} == {900, 901, 902, 903}
    assert all(r.language == r.lang for r in rows if r.doc_id is not None and r.doc_id < 160)


def test_a_rare_language_is_learnt_beside_a_common_one(spark):
    common = [(i, f"the thing there with {i} other things is what the weather brings", "en", "s") for i in range(300)]
    rare = [(1000 + i, f"kaksi yksi kolme nelja viisi kuusi {i} seitseman", "fi", "s") for i in range(3)]
    model = language.train(spark.createDataFrame(common + rare, DOCS), most_texts=20)
    assert model.languages == ["en", "fi", "und"]


def test_toxicity_on_held_out_texts(spark, docs):
    labels = docs.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.where("doc_id < 100"))
    scores = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(scores[i].predicted == (i % 4 == 0) for i in range(100, 160))
    assert 0 < scores[900].score == scores[901].score < 1


def test_base_scores_are_exact(docs):
    rows = docs.select("doc_id", "text", (F.coalesce(F.col("doc_id"), F.lit(0)) % 7 != 2).alias("_train"))
    tokens = lambda t: [*(t or "").lower().encode().split(), None]
    counts = Counter(
        w for r in rows.collect() if r["_train"] for w in tokens(r.text.replace("É", "_") if r.text else None))
    total, kinds = sum(counts.values()), len(counts)
    text = {r.doc_id: r.text for r in rows.collect()}
    got = text_model.score_texts(rows).collect()
    for r in got:
        if r.doc_id != 905:
            own = tokens(text[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)


def test_the_model_beats_single_word_counts_on_held_out_documents(spark, sf001):
    held_out = text_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.95 * held_out[1]


def test_words_in_their_usual_order_score_higher(spark):
    rows = [(i, "the old mill stands by the quiet river", True) for i in range(20)]
    rows += [(100, "the old mill stands by the quiet river", False), (101, "river the by mill quiet old the stands", False)]
    scores = {r.doc_id: r.score for r in text_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, _train boolean")).collect()}
    assert scores[100] > scores[101] + 3


def test_rare_words_keep_their_counts_in_a_large_corpus(spark):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 30_000).alias("text"), F.lit(True).alias("_train"))
    few = [(1000, "a tonal a tonal a toral a", True), (1001, "tonal", False), (1002, "toral", False)]
    scores = text_model.score_texts(rows.unionByName(spark.createDataFrame(few, rows.schema))).where("doc_id > 1000")
    twice, once = (r.score for r in scores.orderBy("doc_id").collect())
    assert math.isclose(twice - once, math.log10(2), abs_tol=0.15)


def test_the_number_of_filter_parts_does_not_change_scores(spark, docs, monkeypatch):
    rows = docs.where("doc_id < 160").select("doc_id", "text", (F.col("doc_id") % 7 != 2).alias("_train"))
    whole = {r.doc_id: r.score for r in text_model.score_texts(rows).collect()}
    monkeypatch.setattr(text_model, "PART_GRAMS", 5000)
    split = {r.doc_id: r.score for r in text_model.score_texts(rows).collect()}
    assert whole.keys() == split.keys() and all(math.isclose(whole[i], split[i], rel_tol=1e-6) for i in whole)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(none).count() == 0
    assert text_model.score_texts(none.select("doc_id", "text", F.lit(True).alias("_train"))).count() == 0
    assert personal_data.detect(none, personal_data.train(none)).count() == 0
    assert toxicity.score(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert language.identify(none, language.train(none), F.col("text"), F.col("lang"), F.lit(None), F.col("source"), ["doc_id"]).count() == 0
