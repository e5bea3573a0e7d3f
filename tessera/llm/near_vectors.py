"""Links vectors of nearly the same direction, by randomised-rotation binary codes.

Vectors are rotated at random; the signs of the result are a vector's code, and one stored factor per vector
makes the product of a code and a rotated vector an unbiased estimate of the cosine with a known spread. Two
vectors become candidates where a run of their code bits agrees; the estimate and its confidence bound then
decide which candidates are computed exactly.

Equal vectors are one class from the start. A group of candidates too large for one task is dealt out in
blocks, and every pair of blocks is compared once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import key_runs, matrix, same_width, usable
from tessera.operators.graph import connected_components
from tessera.session import run_dir, stage

BANDS, BAND_BITS, BLOCK_ROWS = 20, 16, 512


@functools.cache
def rotations(width: int, bits: int, seed: int = 7) -> list[np.ndarray]:
    """Random orthogonal matrices that together have at least ``bits`` columns."""
    rng = np.random.default_rng([seed, width])
    return [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-bits // max(1, width)))]


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's band keys, from the signs after rotation."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        keys = np.zeros((batch.num_rows, BANDS), np.int64)
        for width in np.unique(sizes):
            own = np.flatnonzero(sizes == width)
            x = matrix(batch.column("vector").take(pa.array(own)))
            bits = np.concatenate([x @ r for r in rotations(int(width), BANDS * BAND_BITS)], 1)[:, : BANDS * BAND_BITS] > 0
            keys[own] = bits.reshape(len(own), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
        yield batch.append_column("bands", bands)


def _linked(a: pa.Table, b: pa.Table, band: int, least: float, sure: float) -> np.ndarray:
    """Which rows of a and b reach the cosine and did not meet in an earlier band."""
    x, y = (matrix(t.column("vector").combine_chunks()) for t in (a, b))
    kx, ky = (matrix(t.column("bands").combine_chunks())[:, :band] for t in (a, b))
    x, y = same_width(x, y)
    turn = rotations(x.shape[1], 1)[0]
    rx, ry = x @ turn, y @ turn
    factor = np.abs(rx).sum(1) / np.sqrt(x.shape[1])  # cosine of a rotated vector and its code
    estimate = np.where(rx > 0, 1.0, -1.0) @ ry.T / np.sqrt(x.shape[1]) / factor[:, None]
    spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, x.shape[1] - 1))
    rows, cols = np.nonzero(estimate + sure * spread[:, None] >= least)
    keep = np.zeros(estimate.shape, bool)
    for i in range(0, len(rows), 1 << 16):
        r, c = rows[i: i + (1 << 16)], cols[i: i + (1 << 16)]
        keep[r, c] = ((x[r] * y[c]).sum(1) >= least) & ~(kx[r] == ky[c]).any(1)
    return keep


def link_vectors(vectors: DataFrame, least: float = 0.98, sure: float = 5.0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of one label with a cosine of at least ``least`` are linked; ``n_links`` counts the others a
    vector is linked with, ``component_id`` is the smallest ``vec_id`` reachable by links and ``kept`` tells
    whether that is the row's own. Rows without a label and vectors that are NULL, zero or hold NULL or
    non-finite components link with nothing. Repeated rows link with each other. Vectors of different length
    never link. Two vectors at a cosine of 0.98 miss each other in every band with a probability of about
    0.0002, closer ones less; ``sure`` is the width of the confidence bound in standard deviations.
    """
    spark, work = vectors.sparkSession, run_dir(vectors.sparkSession, "link_vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select("vec_id", "label", F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("length", length).withColumn(
        "class", F.when((F.col("length") > 0) & F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    label = vectors.schema["label"].dataType.simpleString()
    unit = (rows.where(F.col("class").isNotNull()).groupBy("class")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("length").alias("length"),
                 F.first("vector").alias("vector"))
            .select("class", "copies", "label", F.transform("vector", lambda x: x / F.col("length")).alias("vector")))
    classes = stage(unit.mapInArrow(_banded, f"class long, copies long, label {label}, vector array<double>, bands array<long>"),
                    f"{work}/classes")
    keys = classes.select("class", "label", F.size("vector").alias("width"), F.posexplode("bands").alias("band", "key"))
    cell = ["label", "width", "band", "key"]
    sizes = keys.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = (keys.join(sizes, cell).withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("class", "band", "part", (F.col("part") != F.col("other")).alias("across"),
                     F.xxhash64(*cell, F.least("part", "other"), F.greatest("part", "other")).alias("group")))
    members = (dealt.join(classes.select("class", "copies", "vector", "bands"), "class")
               .repartition("group").sortWithinPartitions("group", "part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, "group"):
            part, ids, copies = (group.column(c).to_numpy() for c in ("part", "class", "copies"))
            cut = int(np.searchsorted(part, part[0], "right"))
            links = np.zeros((len(ids), len(ids)), bool)
            band = group.column("band")[0].as_py()
            if not group.column("across")[0].as_py():
                links = _linked(group, group, band, least, sure)
                np.fill_diagonal(links, False)
                links |= links.T
            elif cut < len(ids):
                links[:cut, cut:] = _linked(group.slice(0, cut), group.slice(cut), band, least, sure)
                links |= links.T
            met = np.flatnonzero(links.any(1))
            if not len(met):
                continue
            links = links[np.ix_(met, met)]
            place = np.arange(len(met))
            while True:  # the smallest place that links reach within the group
                new = np.minimum(place, np.where(links, place, len(met)).min(1))
                new = new[new]
                if (new == place).all():
                    break
                place = new
            yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(links @ copies[met]), pa.array(ids[met][place])],
                                             names=["class", "links", "target"])

    found = stage(members.mapInArrow(compare, "class long, links long, target long"), f"{work}/links")
    linked = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class").alias("item"), F.col("target").alias("key")))
    about = (classes.select("class", "copies").join(linked, "class", "left")
             .join(groups.withColumnRenamed("item", "class"), "class", "left")
             .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class").alias("group")))
    placed = stage(rows.where(F.col("class").isNotNull()).select("vec_id", "class").join(about, "class"), f"{work}/placed")
    first = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where(F.col("class").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (placed.join(first, "group").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark, root: str) -> DataFrame:
    """Links and groups of all embeddings, within their labels."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label"))
