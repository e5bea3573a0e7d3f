"""Scores texts by a language model whose counts live in a log-frequency Bloom filter.

Every word is either one of the model's known words, scored from its exact count, or new. New words are told apart
by how plausibly they are spelled, as runs of three bytes have it, so misspelt or random words cost more than regular
ones. A word's probability after the one or two words before it comes from the counts of word pairs and triples,
smoothed towards its probability with less context.

Counts of pairs and triples are gathered over the whole training corpus and stored on a logarithmic scale: an n-gram is
entered once for every level up to its own, so its count is read back by asking for level after level until one is
missing. N-grams grow in number with the corpus, so the filter is split into as many parts of bounded size as they
need. Chunks of texts send each part their n-grams and get the levels back.

What single words count is sent to the workers that read the texts for the most frequent ones, a bounded number; the
remaining words find theirs by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks, mix, small_batches, text_bytes
from tessera.session import remove_own_folder, run_dir, stage

STEP = 1.5  # from one level of counts to the next
FILTER_BITS, PROBES = 25, 3
MOST_WORDS = 1 << 20  # distinct words whose counts are sent to the workers
CLASSES = 24  # of new words, by how plausible their spelling is
PART_GRAMS = 1 << 20  # occurrences of n-grams for each part of the filter
CHUNK_WORDS = 1 << 18  # tokens of texts that ask for their n-grams together
END = np.uint64(0x9FB21C651E98DF25)  # stands for the end of a text among hashed words
_SALT = np.uint64(0x632BE59BD9B4E019)


class CountFilter(NamedTuple):
    """Counts of hashed n-grams, in levels."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        filled = np.zeros(1 << FILTER_BITS, bool)
        levels, level = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64), 1
        while len(keys):
            for at in places(keys, np.full(len(keys), level)):
                filled[at] = True
            level += 1
            keys, levels = keys[levels >= level], levels[levels >= level]
        return cls(np.packbits(filled, bitorder="little").view(np.uint64))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of distinct n-grams; 0 for those that are not stored."""
        level, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(alive):
            found = np.ones(len(alive), bool)
            for at in places(keys[alive], level[alive] + 1):
                found &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
            alive = alive[found]
            level[alive] += 1
        return level


def least_count(level: np.ndarray) -> np.ndarray:
    """The smallest whole count of each level."""
    return np.where(level > 0, np.ceil(STEP ** (level - 1.0) - 1e-9), 0.0)


def most_count(level: np.ndarray) -> np.ndarray:
    """The largest whole count of each level."""
    return np.ceil(STEP ** level.astype(float) - 1e-9) - 1


def places(keys: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
    """The filter's bits for n-grams at a level."""
    h = mix(keys + level.astype(np.uint64) * _SALT)
    step = (h >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (h + np.uint64(k) * step) & np.uint64((1 << FILTER_BITS) - 1)


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` for every distinct word of ``docs``; ``n`` counts it in rows marked ``_train``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            hashes, n, words = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            _, at, back = np.unique(hashes, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(words[at], pa.binary()), pa.array(np.bincount(back, n, len(at)).astype(np.int64))],
                                              names=["word", "n"])

        for batch in small_batches(batches):
            train = batch.column("_train").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                if not len(block.hashes):
                    continue
                ids, at, back = np.unique(block.hashes, return_index=True, return_inverse=True)
                weight = np.repeat(train[block.first: block.first + block.n], np.diff(block.bounds))
                words = np.empty(len(ids), object)
                words[:] = [block.word(i) for i in at.tolist()]
                held.append((ids, np.bincount(back, weight, len(ids)), words))
            if sum(len(h[0]) for h in held) > 500_000:
                yield merged()
        if held:
            yield merged()

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For words written with two spaces before and one after: how many bytes each one has, the end included, and every
    such byte with the two before it, as a number below 2^24."""
    data, offsets = text_bytes(column)
    own, offsets = data[offsets[0]: offsets[-1]].astype(np.int32), offsets - offsets[0]
    inside = np.ones(len(own), bool)
    inside[np.concatenate([offsets[1:] - 1, offsets[1:] - 2])] = False
    return np.diff(offsets) - 2, (own[2:] + (own[1:-1] << 8) + (own[:-2] << 16))[inside[:-2]]


def spelling_costs(words: DataFrame, weight: float = 2.0) -> np.ndarray:
    """What each byte costs after the two before it, in steps of 1/32 of a power of ten, learned from ``text, n``.

    A byte's share after two bytes is smoothed towards its share after one, by ``weight`` occurrences, and so on. There
    are 2^24 costs of a byte each, however large the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes = spelled(batch.column("text"))
            codes, back = np.unique(codes, return_inverse=True)
            n = np.bincount(back, np.repeat(batch.column("n").to_numpy().astype(float), sizes), len(codes))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(n.astype(np.int64))], names=["code", "n"])

    seen = words.where("n > 0").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << 24, np.float32)
    n[seen["code"].to_numpy()] = seen["n"].to_numpy()
    n = n.reshape(256, 256, 256)
    pairs = n.sum(0, dtype=float)
    p = (pairs.sum(0) + weight / 256) / (pairs.sum() + weight)
    p = (pairs + weight * p) / (pairs.sum(1, keepdims=True) + weight)
    return np.concatenate([np.minimum(-32 * np.log10((own + weight * p) / (own.sum(1, keepdims=True, dtype=float) + weight)), 255)
                           .astype(np.uint8).ravel() for own in n])


def with_spelling(words: DataFrame, costs: np.ndarray) -> DataFrame:
    """``key, n, spelling`` of words (``text, n``): their hash, count and class by the mean cost of their bytes, from the
    most plausible on."""
    shared = words.sparkSession.sparkContext.broadcast(costs)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, codes = spelled(batch.column("text"))
            keys = np.concatenate([block.hashes for block in blocks(batch.column("text"))])
            mean = np.add.reduceat(shared.value[codes].astype(np.int64), sizes.cumsum() - sizes) / sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("n"), pa.array(np.minimum(mean / 4, CLASSES - 1).astype("i4"))],
                names=["key", "n", "spelling"])

    return words.mapInArrow(classify, "key long, n long, spelling int")


class WordScores(NamedTuple):
    """Turns what is stored of a word, its count or for a new one -1 less its class, into log10 probabilities."""

    total: int  # tokens
    distinct: int
    ends: int
    known: float  # share of a known word for each time it came
    new: np.ndarray  # share of each class of new words
    end: float

    def of(self, words: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, scores by counts alone (one added to each), and the model's probabilities without context."""
        is_end = words == END
        n = np.where(is_end, self.ends, np.maximum(stored, 0))
        p = np.where(stored > 0, stored * self.known, self.new[np.where(stored < 0, -1 - stored, 0)])
        return n, np.log10((n + 1) / (self.total + self.distinct + 1)), np.where(is_end, self.end, p)


def score_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text`` and ``_train``, which marks the training rows) scored row by row.

    Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words and one
    end. ``base_score`` sums log10((c + 1) / (N + V + 1)) over them, from a token's count c, their total N and
    the number of distinct ones V in the training rows; ``score`` is the model's log10 probability of the text,
    read as known words, classes of new words and an end, each after the two before it.
    NULL and empty texts are an end alone. Repeated rows are scored again; without training rows every token
    is unknown.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "score_texts")
    stored = stage(vocabulary(docs), f"{work}/words")
    words = stored.select(F.concat(F.lit(b"  "), "word", F.lit(b" ")).cast("string").alias("text"), "n")
    found = stage(with_spelling(words, spelling_costs(words)), f"{work}/found")
    remove_own_folder(spark, f"{work}/words")
    about = found.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first()
    ends = docs.where("_train").count()
    total, distinct = (about[0] or 0) + ends, (about[1] or 0) + (ends > 0)
    # Words seen once stand for the new words to come.
    classes = {r["spelling"]: r["n"] for r in found.where("n = 1").groupBy("spelling").agg(F.sum("n").alias("n")).collect()}
    once = np.array([classes.get(k, 0) for k in range(CLASSES)], float)
    new = (once.sum() + 1) / (total + 2)
    end = (1 - new) * (ends + 0.5) / (total + 1)
    scores = WordScores(total, distinct, ends, (1 - new - end) / (about[0] or 1), (once + 0.1) / (once + 0.1).sum() * new, end)
    return _sum_scores(docs, found.select("key", F.when(F.col("n") > 0, F.col("n")).otherwise(-1 - F.col("spelling")).alias("n")), scores, work)


def _frequent(scored: DataFrame) -> DataFrame:
    """The words above the lowest count that at most ``MOST_WORDS`` words exceed."""
    sizes = scored.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, words = 100_001, 0
    for row in sizes:
        words += row["count"]
        if words > MOST_WORDS:
            break
        least = row["n"]
    return scored.where(F.col("n") >= least)


def with_levels(chunks: DataFrame, parts: int, known: Broadcast) -> DataFrame:
    """``chunks`` of texts with ``levels``, the count levels of their n-grams over all chunks.

    The filter is split by key into ``parts``. Each chunk asks a part once for each of its distinct keys, sent in
    order as differences; ``levels_of`` reads the answers."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            keys, n = word_grams(chunk, known.value[0])
            keys, back = np.unique(_in_parts(keys, parts), return_inverse=True)
            n = np.bincount(back, n, len(keys))
            part = keys >> np.uint64(32)
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=np.uint64(parts))), len(keys)).tolist()
            pieces = list(zip(cuts[:-1], cuts[1:], strict=True))
            keys, n = keys.astype(np.uint32), n.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk["chunk"]] * len(pieces), pa.int64()), pa.array(part[cuts[:-1]].astype(np.int64)),
                 pa.array([_pack(np.diff(keys[a:b], prepend=np.uint32(0))) for a, b in pieces], pa.binary()),
                 pa.array([_pack(n[a:b]) for a, b in pieces], pa.binary())], names=["chunk", "part", "keys", "n"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, asked in groupby(_rows(batches), lambda row: row["part"]):
            chunk, keys, n = zip(*((row["chunk"], np.cumsum(_unpack(row["keys"]), dtype=np.uint32), _unpack(row["n"])) for row in asked), strict=True)
            ends = np.cumsum([len(k) for k in keys]).tolist()
            ids, back = np.unique(np.concatenate(keys), return_inverse=True)
            ids, n = ids.astype(np.uint64), np.bincount(back, np.concatenate(n), len(ids))
            levels = CountFilter.of(ids[n > 0], n[n > 0]).levels(ids).astype(np.uint8)[back]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk), pa.array([part] * len(chunk)),
                 pa.array([_pack(levels[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary())],
                names=["chunk", "part", "levels"])

    answers = (chunks.mapInArrow(ask, "chunk long, part long, keys binary, n binary").repartition("part").sortWithinPartitions("part")
               .mapInArrow(answer, "chunk long, part long, levels binary"))
    return chunks.join(answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "levels"))).alias("levels")), "chunk")


def _in_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that holds each n-gram, followed by the 32 bits that tell n-grams apart there.

    Two of a part's n-grams share these bits about as seldom as the filter errs."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return part << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def levels_of(chunk: dict, keys: np.ndarray, parts: int) -> np.ndarray:
    """The levels of a chunk's n-grams, from the same keys that it asked for."""
    levels = np.concatenate([_unpack(part, np.uint8) for part in chunk["levels"].field("levels").to_pylist()])
    return levels[np.unique(_in_parts(keys, parts), return_inverse=True)[1]].astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, all lowest bytes first, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; lists as Arrow arrays, other values as Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: value.values if isinstance(value, pa.ListScalar) else value.as_py() for name, value in row.items()}


def text_chunks(docs: DataFrame, known: Broadcast) -> DataFrame:
    """Texts in chunks of about ``CHUNK_WORDS`` tokens: their ids, marks and sizes, and their tokens as places in the
    list of the chunk's distinct words. These are first the ``known`` ones, as places among those, then the others."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged() -> pa.RecordBatch:
            ids, train, sizes, tokens = zip(*held, strict=True)
            held.clear()
            words, at, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            keys = known.value[0]
            place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
            rare = keys[place] != words
            order = np.lexsort((-n, rare))  # frequent words get small numbers, which compress well
            common, rare = np.split(order, [len(order) - rare.sum()])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [one(pa.concat_arrays(ids)), one(pa.concat_arrays(train)), pa.array([_pack(np.concatenate(sizes).astype(np.uint32))]),
                 pa.array([_pack(np.argsort(order).astype(np.uint32)[at])]), pa.array([_pack(place[common].astype(np.uint32))]),
                 one(pa.array(words[rare].view(np.int64))), pa.array([len(at)])],
                names=["doc_id", "train", "sizes", "tokens", "known", "rare", "n_tokens"])

        for batch in small_batches(batches):
            for block in blocks(batch.column("text")):
                own = slice(block.first, block.first + block.n)
                held.append((batch.column("doc_id")[own], batch.column("_train")[own], np.diff(block.bounds) + 1,
                             np.insert(block.hashes, block.bounds[1:], END)))
            if sum(len(h[3]) for h in held) > CHUNK_WORDS:
                yield merged()
        if held:
            yield merged()

    return docs.select("doc_id", "_train", "text").mapInArrow(
        cut, "doc_id array<long>, train array<boolean>, sizes binary, tokens binary, known binary, rare array<long>, n_tokens long"
    ).withColumn("chunk", F.monotonically_increasing_id())


def word_grams(chunk: dict, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all word pairs of a chunk's texts, then of all triples, and 1 for each in a training text.

    A text's first word follows the end of a text; no triple reaches further back."""
    words = np.concatenate([known[_unpack(chunk["known"])], chunk["rare"].to_numpy().view(np.uint64)])[_unpack(chunk["tokens"])]
    sizes = _unpack(chunk["sizes"]).astype(np.int64)
    pairs = mix(np.roll(words, 1) * np.uint64(31) + words)
    triples = mix(np.roll(pairs, 1) * np.uint64(37) + words)
    later, train = _later(sizes), np.repeat(chunk["train"].to_numpy(zero_copy_only=False).astype(float), sizes)
    return np.concatenate([pairs, triples[later]]), np.concatenate([train, train[later]])


def _later(sizes: np.ndarray) -> np.ndarray:
    """Places of all tokens but the first of each text."""
    later = np.ones(sizes.sum(), bool)
    later[sizes.cumsum() - sizes] = False
    return np.flatnonzero(later)


def in_context(p: np.ndarray, seen: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Probabilities after a context that came ``total`` times, ``seen`` times with the word, smoothed towards ``p``.

    The weight of ``p`` grows like the number of different words after a context, by a power of its count."""
    weight = 2 * np.maximum(total, 1) ** 0.85
    return np.where(total > 0, (np.minimum(seen, total) + weight * p) / (total + weight), p)


def _sum_scores(docs: DataFrame, stored: DataFrame, scores: WordScores, work: str) -> DataFrame:
    """The scores of all texts, from what is ``stored`` of each word (``key, n``); empties the folder ``work``."""
    spark = docs.sparkSession
    top = _frequent(stored).toArrow()
    keys, values = np.append(top["key"].to_numpy().view(np.uint64), END), np.append(top["n"].to_numpy(), 0)
    order = np.argsort(keys)
    known = spark.sparkContext.broadcast((keys[order], values[order]))
    chunks = stage(text_chunks(docs, known), f"{work}/chunks")
    parts = 1 + 2 * (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_GRAMS
    rare = (chunks.select("chunk", F.explode("rare").alias("key")).join(stored, "key").groupBy("chunk")
            .agg(F.collect_list(F.struct("key", "n")).alias("found")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = known.value
        for chunk in _rows(batches):
            sizes, tokens, common = (_unpack(chunk[name]) for name in ("sizes", "tokens", "known"))
            sizes, rare = sizes.astype(np.int64), chunk["rare"].to_numpy()
            words, of_word = np.concatenate([keys[common], rare.view(np.uint64)]), values[common]
            if len(rare):
                found = [chunk["found"].field(name).to_numpy() for name in ("key", "n")]
                order = np.argsort(found[0])
                of_word = np.append(of_word, found[1][order[np.searchsorted(found[0], rare, sorter=order)]])
            n, base, p = (x[tokens] for x in scores.of(words, of_word))
            levels, later = levels_of(chunk, word_grams(chunk, keys)[0], parts), _later(sizes)
            pairs, triples = levels[: len(n)], levels[len(n):]
            p = in_context(p, least_count(pairs), np.roll(n, 1))
            p[later] = in_context(p[later], least_count(triples), most_count(np.roll(pairs, 1)[later]))
            starts = sizes.cumsum() - sizes
            sums = [np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64), base, np.log10(p))]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["train"], pa.array(sizes), *map(pa.array, sums)],
                                             names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    sums = stage(with_levels(chunks, parts, known).join(rare, "chunk", "left").mapInArrow(
        add_up, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"), f"{work}/sums")
    for used in ("chunks", "found"):
        remove_own_folder(spark, f"{work}/{used}")
    known.unpersist()
    return sums.select("doc_id", "train", "n_tokens", "n_known", F.lit(scores.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark, root: str) -> DataFrame:
    """Every document's score, learned from all but a seventh of them (by checksum of the id)."""
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long"), "text", (~left_out).alias("_train"))
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
