"""Scores texts for toxicity with a factorization machine over hashed terms.

Every term has a weight and a short factor vector; a text's score adds the weights of its terms and the
inner products of all pairs of factor vectors, so a pair such as an insult with a group's name counts for
more than its two terms alone. The sum over pairs costs no more than a sum over terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import NOT_LETTERS, blocks, small_batches

BEGINNINGS = (5, 6, 8)


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def terms_of(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, and where each text's begin.

    Terms are lower-case runs of letters and the beginnings of long ones, which inflected and compound
    forms of a word share."""
    terms, counts = [np.empty(0, np.int64)], []
    for block in blocks(column, separators=NOT_LETTERS):
        owner = np.repeat(np.arange(block.n), np.diff(block.bounds))
        found = [(block.hashes, owner), *((h, owner[of]) for h, of in map(block.beginnings, BEGINNINGS))]
        keys = np.unique(np.concatenate([of << bits | (h >> np.uint64(64 - bits)).astype(np.int64) for h, of in found]))
        terms.append(keys & ((1 << bits) - 1))
        counts.append(np.bincount(keys >> bits, minlength=block.n))
    return np.concatenate(terms), np.concatenate([[0], *counts]).cumsum()


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros_like(values[:1], shape=(1, *values.shape[1:])), values.cumsum(0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def margins(model: Model, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log-odds of each text."""
    v = model.factors[terms].astype(float)
    pairs = (_sums(v, bounds) ** 2 - _sums(v**2, bounds)).sum(1) / 2
    return model.bias + _sums(model.weights[terms].astype(float), bounds) + pairs


def fit(terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray, bits: int, rank: int = 4, epochs: int = 12,
        step: float = 0.1, decay: float = 1e-3, least_texts: int = 3, least_z: float = 3.0, seed: int = 1) -> Model:
    """Fits the machine by adaptive gradient steps on the logistic loss.

    Only terms that stand with one label more often than chance explains take part: those at least
    ``least_z`` standard deviations off the overall share, in at least ``least_texts`` texts. Without
    labels every score is 0.5."""
    rng = np.random.default_rng(seed)
    w, v = np.zeros(1 << bits), rng.normal(0, 0.01, (1 << bits, rank))
    if not len(labels):
        return Model(0.0, w.astype("f4"), np.zeros_like(v, "f4"))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    texts = np.bincount(terms, minlength=1 << bits)
    toxic = np.bincount(terms, np.repeat(labels, np.diff(bounds)), 1 << bits)
    known = (texts >= least_texts) & (np.abs(toxic - texts * share) >= least_z * np.sqrt(texts * share * (1 - share)))
    v[~known] = 0
    bias, gw, gv, gb = float(np.log(share / (1 - share))), np.full(1 << bits, 1e-2), np.full((1 << bits, rank), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            own = [terms[bounds[i]: bounds[i + 1]] for i in batch]
            own = [t[known[t]] for t in own]
            cuts = np.concatenate([[0], [len(t) for t in own]]).cumsum()
            t = np.concatenate(own)
            error = 1 / (1 + np.exp(-margins(Model(bias, w, v), t, cuts))) - labels[batch]
            row = np.repeat(np.arange(len(batch)), np.diff(cuts))
            ids, at = np.unique(t, return_inverse=True)
            e = error[row]
            dw = np.bincount(at, e, len(ids)) / len(batch) + decay * w[ids]
            pull = e[:, None] * (_sums(v[t], cuts)[row] - v[t])
            dv = np.stack([np.bincount(at, pull[:, k], len(ids)) for k in range(rank)], 1) / len(batch) + decay * v[ids]
            gw[ids] += dw**2
            gv[ids] += dv**2
            gb += error.mean() ** 2
            w[ids] -= step * dw / np.sqrt(gw[ids])
            v[ids] -= step * dv / np.sqrt(gv[ids]) / 4
            bias -= step * error.mean() / np.sqrt(gb)
    return Model(float(bias), w.astype("f4"), v.astype("f4"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, chosen by the checksum of the id; a NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, bits: int = 18, most_texts: int = 20_000) -> Model:
    """Fits a model on at most ``most_texts`` labelled texts, those with the smallest hash of their id.

    ``labels`` holds ``doc_id, toxic`` (NULLs are skipped; of several labels the largest counts). Only the
    chosen ids, a bounded list, are sent to the tasks; these return hashed terms, not texts."""
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, bounds = terms_of(batch.column("text"), bits)
            raw = [found[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(raw, pa.binary())],
                                             names=["doc_id", "toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
            .mapInArrow(terms, "doc_id long, toxic int, terms binary").toArrow().to_pandas())
    rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
    sizes = [len(t) // 4 for t in rows.terms]
    return fit(np.frombuffer(b"".join(rows.terms), "<i4").astype(np.int64), np.concatenate([[0], sizes]).cumsum().astype(int),
               rows.toxic.to_numpy(float), bits)


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row; NULL and empty texts score the share of toxic labels."""
    bits = len(model.weights).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            p = 1 / (1 + np.exp(-margins(shared.value, *terms_of(batch.column("text"), bits))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype("i4"))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def toxicity_scores(spark, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
