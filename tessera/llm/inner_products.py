"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are stored in blocks of falling length. A rotation from a singular value decomposition moves most
of the vectors' weight into the first coordinates, so a sum over a few of them, plus the product of the
remaining lengths (Cauchy-Schwarz), bounds a score from above. The longest candidates give every query a
first k-th best score; a block, and then a pair, whose bound stays below it is dropped without its exact
score. Scores that remain are exact integer sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, same_width, usable
from tessera.session import run_dir, stage

_BLOCK = "block long, norm double, width int, ids binary, vectors binary"
_KINDS = {1: np.int8, 2: np.int16, 4: np.int32, 8: np.float64}
MOST_PLACES = 512


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    packed, size = row[prefix + "vectors"], len(ids) * row[prefix + "width"]
    kind = _KINDS[len(packed) // size] if size else np.float64
    return ids, np.frombuffer(packed, kind).reshape(len(ids), row[prefix + "width"]).astype(float)


def _narrow(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as hold them all."""
    for kind in (np.int8, np.int16, np.int32):
        if not vectors.size or (np.iinfo(kind).min <= vectors.min() and vectors.max() <= np.iinfo(kind).max and (vectors % 1 == 0).all()):
            return vectors.astype(kind)
    return vectors


def _pack(rows: int):
    """Rows ``id, vector, part`` to blocks of at most ``rows`` vectors, longest first, numbered by partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector")).astype(float)
            for a in range(0, len(ids), rows):
                part = vectors[a: a + rows]
                number = (int(batch.column("part")[a].as_py()) << 32) + count
                count += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([float(np.sqrt((part**2).sum(1).max()))]), pa.array([part.shape[1]], pa.int32()),
                     pa.array([ids[a: a + rows].tobytes()], pa.binary()), pa.array([_narrow(part).tobytes()], pa.binary())],
                    names=["block", "norm", "width", "ids", "vectors"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _rotation(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.svd(vectors, full_matrices=True)[2].T if len(vectors) else np.eye(1)


def search(vectors: DataFrame, is_query: Column, k: int = 20, rows_a_block: int = 4096, queries_a_block: int = 512,
           sample: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest integer inner products.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers of which products stay exact in
    double precision (sums below 2^53). Ties go to the smaller ``vec_id``; a query does not meet rows of its
    own id. NULL ids and unusable vectors take no part; shorter vectors count as filled up with zeros. A
    repeated row is a candidate and, where it is a query, a query of its own. The rotation is fitted on at most
    ``sample`` vectors; it changes which pairs are computed, never the result.
    """
    spark, work = vectors.sparkSession, run_dir(vectors.sparkSession, "top_inner_products")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = stage(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
                 .select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"),
                         norm.alias("norm"), is_query.alias("is_query"), F.xxhash64("vec_id").alias("tie")), f"{work}/rows")
    total = rows.count()
    parts = max(1, min(MOST_PLACES, -(-total // rows_a_block)))
    # Equal norms are dealt out by a hash, so many copies of one vector do not meet in one partition.
    blocks = stage(rows.repartitionByRange(parts, F.col("norm").desc(), "tie").sortWithinPartitions(F.col("norm").desc(), "tie")
                   .select("id", "vector", F.spark_partition_id().alias("part")).mapInArrow(_pack(rows_a_block), _BLOCK), f"{work}/blocks")
    queries = (rows.where("is_query").repartition(max(1, parts // 8), "tie")
               .select("id", "vector", F.spark_partition_id().alias("part")).mapInArrow(_pack(queries_a_block), _BLOCK))
    # Found by its number first, so that the driver receives one block and not one from each task.
    longest = [_unpack(r.asDict()) for r in blocks.where(F.col("block") == blocks.agg(F.min("block")).first()[0]).collect()]
    rotation = _rotation(longest[0][1][:sample] if longest else np.empty((0, 1)))

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each query's k-th best score among the longest candidates, below which nothing matters."""
        for batch in batches:
            least, needs = [], []
            for row in batch.to_pylist():
                ids, q = _unpack(row)
                own, c = longest[0]
                q, c = same_width(q, c)
                scores = np.where(ids[:, None] == own, -np.inf, q @ c.T)
                worst = np.partition(scores, -k, 1)[:, -k] if len(own) >= k else np.full(len(ids), -np.inf)
                length = np.sqrt((q**2).sum(1))
                least.append(worst.tobytes())
                needs.append(float(np.where(length > 0, worst / np.maximum(length, 1), -np.inf).min()))
            yield batch.append_column("least", pa.array(least, pa.binary())).append_column("need", pa.array(needs))

    asked = queries.mapInArrow(first_scores, f"{_BLOCK}, least binary, need double")
    asked = stage(asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns)), f"{work}/queries")
    # A block of queries visits the places that hold candidates long enough for one of them. Its copies are many times
    # its own size, so they are shuffled and never gathered for a broadcast.
    placed = blocks.withColumn("place", F.shiftright("block", 32).cast("int"))
    reach = placed.groupBy("place").agg(F.max("norm").alias("reach"))
    visits = asked.join(F.broadcast(reach), F.col("reach") * (1 + 1e-9) >= F.col("q_need")).drop("reach")
    pairs = placed.join(visits.hint("merge"), "place").where(F.col("norm") * (1 + 1e-9) >= F.col("q_need")).drop("place")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, q), (own, c), least = _unpack(row, "q_"), _unpack(row), np.frombuffer(row["q_least"], float)
                found = _scored(ids, q, own, c, least, rotation, k)
                if found:
                    at, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["q_block"] * (1 << 12) + at), pa.array(ids[at]), pa.array(own[other]), pa.array(score.astype(np.int64))],
                        names=["query", "query_id", "vec_id", "score"])

    found = pairs.mapInArrow(scores, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scored(ids, q, own, c, least, rotation, k) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of queries and candidates with their exact scores: the k best of the block for each query."""
    q, c = same_width(q, c)
    open_ones = np.ones((len(q), len(c)), bool)
    if rotation.shape[0] == q.shape[1]:
        rq, rc = q @ rotation, c @ rotation
        # With the remaining length as one more coordinate, the product of the first ones is the bound.
        first = lambda rows, width: np.column_stack([rows[:, :width], np.sqrt((rows[:, width:] ** 2).sum(1))])
        for width in (q.shape[1] // 8, q.shape[1] // 2):
            open_ones &= first(rq, width) @ first(rc, width).T >= least[:, None] - 1e-6 * (1 + np.abs(least[:, None]))
    # One product for all queries and candidates that are still open costs less than a copy of its candidates for each query.
    asked, left_over = np.flatnonzero(open_ones.any(1)), np.flatnonzero(open_ones.any(0))
    out, exact, own = [], q[asked] @ c[left_over].T, own[left_over]
    for i, score in zip(asked, exact, strict=True):
        near = np.flatnonzero(score >= least[i])  # a closed pair never gets there
        near = near[own[near] != ids[i]]
        near = near[_best(score[near], own[near], k)]
        if len(near):
            out.append((np.full(len(near), i), left_over[near], score[near]))
    return out


def nearest_by_inner_product(spark, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components scaled to whole
    numbers (64 x, rounded down)."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return search(table.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
