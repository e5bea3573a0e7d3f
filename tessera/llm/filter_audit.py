"""What a chain of document filters removes, for every order in which the filters may run.

Each document fails some of the filters. Counts of documents by part and combination of failed filters say all
there is to know about any order, and there are at most 2^k of them a part. They form a tensor with one axis of
length two (pass, fail) for each filter. A step of an order is then a contraction: along every axis it takes those
that pass, those that fail, or both. Documents are read and counted by Spark once, not once for each order.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import small_batches
from tessera.session import run_dir, stage

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MOST_FILTERS = 6  # 720 orders; the result holds a row for each step of each of them


def failed_filters(*fails: Column) -> Column:
    """One number for the filters that a row fails: the first filter is the highest of its binary digits."""
    bits = [F.when(failed, 1 << (len(fails) - 1 - k)).otherwise(0) for k, failed in enumerate(fails)]
    return sum(bits[1:], bits[0])


def _views(orders: np.ndarray) -> np.ndarray:
    """What each step of each order takes from each axis: of shape (views, orders, steps, filters, 2).

    The views are the documents that are left after the step, those that it removes, those that fail its filter
    wherever it stands, and those that fail no other filter."""
    n, k = orders.shape
    place = np.argsort(orders, 1)[:, None, :]  # where each filter stands
    step = np.arange(k)[None, :, None]
    pick = lambda before, own, after: np.where((place < step)[..., None], before, np.where((place == step)[..., None], own, after))
    return np.stack([pick(PASS, PASS, ALL), pick(PASS, FAIL, ALL), pick(ALL, FAIL, ALL), pick(PASS, FAIL, PASS)])


def audit(counts: DataFrame, filters: str, lost: tuple[str, ...] = ()) -> DataFrame:
    """Every step of every order of ``filters``, one letter each, for every part.

    ``counts`` has ``part``, ``fails`` (see ``failed_filters``), ``n``, a number of rows, and for each name in ``lost``
    how many of these rows are worth knowing about when they go. Rows of equal ``part`` and ``fails`` add up, whatever
    their number, and a NULL count is 0. The result has ``part, filter_order, step`` and how many rows the step keeps,
    removes, leaves to earlier steps that removed them too (``redundant``) and alone would remove (``unique_fails``),
    a column for each name in ``lost``, and ``shapley``: what the step's filter removes, added up over all orders.
    An empty table gives an empty result.
    """
    k, measures = len(filters), ["n", *lost]
    if not 1 <= k <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be compared, not {k}")
    orders = np.array(list(itertools.permutations(range(k))))
    views, names = _views(orders), ["".join(filters[f] for f in order) for order in orders]
    columns = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 100):
            cells = batch.column("cells")
            owner = np.repeat(np.arange(batch.num_rows), cells.value_lengths().to_numpy())
            own = cells.flatten()
            tensor = np.zeros((batch.num_rows, len(measures), 1 << k), np.int64)
            for m, name in enumerate(measures):
                tensor[owner, m, own.field("fails").to_numpy()] = own.field(name).to_numpy()
            # Axes: 0 to k-1 the filters, then part, measure, view, order and step.
            taken = [x for f in range(k) for x in (views[:, :, :, f], [k + 2, k + 3, k + 4, f])]
            found = np.einsum(tensor.reshape(tensor.shape[:2] + (2,) * k), [k, k + 1, *range(k)], *taken,
                              [k, k + 1, k + 2, k + 3, k + 4], optimize=True)
            kept, removed, failing, alone = found[:, 0].swapaxes(0, 1)
            by_filter = np.take_along_axis(removed, np.argsort(orders, 1)[None], 2).sum(1)
            values = [kept, removed, failing - removed, alone, *found[:, 1:, 1].swapaxes(0, 1), by_filter[:, orders]]
            steps = pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), batch.num_rows * len(orders)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").take(pa.array(np.repeat(np.arange(batch.num_rows), orders.size))),
                 pa.array(np.repeat(names, k).tolist() * batch.num_rows), steps, *(pa.array(v.ravel()) for v in values)],
                names=["part", "filter_order", "step", *columns])

    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]
    parts = (counts.groupBy("part", F.col("fails").cast("int").alias("fails")).agg(*sums)
             .groupBy("part").agg(F.collect_list(F.struct("fails", *measures)).alias("cells")))
    return parts.mapInArrow(contract, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def text_failures(text: Column) -> list[Column]:
    """Whether a text (NULL counts as empty) has under 200 words, repeats over half of its words, has over 2% capital
    letters, or holds a symbol of code and tables. Words are case-sensitive."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), text.rlike("[#$%&*|]")]


def copies_counted(rows: DataFrame, bit: int, measures: list[str]) -> DataFrame:
    """Counts for ``audit`` in which all rows of equal ``key`` but the one with the smallest ``doc_id`` fail one more filter.

    Every row is counted as a copy first; then each key's first row is moved to those that are none. So copies need no
    join and meet in no task, however many there are. Rows without an id come last, and of rows equal in key and id
    all but one are copies."""
    keep = ["part", "fails", *measures]
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), *keep)).alias("first")
    firsts = rows.groupBy("key").agg(first).select("first.*").select(*keep, F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign"))
    moved = firsts.select("part", F.when(F.col("sign") > 0, F.col("fails")).otherwise(F.col("fails") + bit).alias("fails"),
                          *(F.col(m) * F.col("sign") for m in measures))
    return rows.select("part", (F.col("fails") + bit).alias("fails"), *measures).unionAll(moved.toDF(*keep))


def filter_interactions(spark, root: str) -> DataFrame:
    """How five filters interact on ``documents``, for every source and order: few words (A), repeated words (B), capital
    letters (C), symbols (D) and copies of a text with a smaller id (E).

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels`` calls good or toxic. A NULL source is the
    part ``''``; a document without labels is neither."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good_lost"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic_lost"))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key"),
                       failed_filters(*text_failures(F.col("text")), F.lit(False)).alias("fails"), F.lit(1).alias("n"))
    measures = ["n", "good_lost", "toxic_lost"]
    rows = stage(read.join(known, "doc_id", "left").na.fill(0, measures), f"{run_dir(spark, 'filter_interactions')}/documents")
    return audit(copies_counted(rows, 1, measures), "ABCDE", ("good_lost", "toxic_lost"))
