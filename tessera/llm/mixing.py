"""Mixes the documents of several sources to target weights by Pareto order sampling.

Within a source, each document is expected in the mix a number of times that is in proportion to its weight, up to a
limit. The whole part of that number are certain copies. The rest is the document's own inclusion probability p for one
more copy, drawn as a sample of fixed size (in words) without replacement: every document draws a uniform number u from
its key, its random odds u / (1 - u) are divided by its inclusion odds p / (1 - p), and the smallest quotients are taken
until the source's remaining words are reached. Draws depend on the row alone, so reruns and retried tasks agree.

The cut is found without sorting a source: quotients are counted in fine bins by a grouped sum, and only
the rows of the one bin in which the cut falls are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir, stage

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than space and the control characters 9 to 13; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size`` rows (one per source).

    Sources in code-point order, NULL last, take the ``weights`` in turn and split ``share`` times the
    total size by weight. No target exceeds ``most`` times its source's size; what that leaves is split
    among the others by weight until none is above. In order of size per weight, the sources up to some
    point are full and the others share one level; the level is the first that its own source can hold.
    """
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy("cap", "place").rowsBetween(Window.unboundedPreceding, -1)
    weighted = (sizes
                .withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("place") % len(weights) + 1).cast("int")))
                .withColumn("cap", most * F.col("source_size") / F.col("weight")))
    levels = weighted.withColumn("level", (share * F.sum("source_size").over(everything)
                                           - F.coalesce(F.sum(most * F.col("source_size")).over(by_cap), F.lit(0.0)))
                                 / (F.sum("weight").over(everything)
                                    - F.coalesce(F.sum("weight").over(by_cap), F.lit(0))))
    level = F.min(F.when(F.col("level") <= F.col("cap"),
                         F.struct("cap", "place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce(level, F.max("cap").over(everything)) * F.col("weight")
    ).cast("double").alias("target"))


def expected_copies(classes: DataFrame, most: float) -> DataFrame:
    """Adds ``copies`` to ``source, weight, class_size, target`` rows (one for each weight of a source).

    Copies are in proportion to the weight, at most ``most``, and their words add up to the source's target. The heaviest
    classes may be full; the others share one level, the first that its own class can hold."""
    of_source = Window.partitionBy("source")
    heavier = of_source.orderBy(F.col("weight").desc()).rowsBetween(Window.unboundedPreceding, -1)
    others = of_source.orderBy(F.col("weight").desc()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = most * F.coalesce(F.sum("class_size").over(heavier), F.lit(0))
    levels = classes.withColumn("level", (F.col("target") - full) / F.nullif(F.sum(F.col("weight") * F.col("class_size")).over(others), F.lit(0.0)))
    level = F.max(F.when(F.col("level") * F.col("weight") <= most, F.struct("weight", "level"))).over(of_source)["level"]
    return levels.select("source", "weight", "class_size", "source_size", "target", F.least(
        F.lit(most), F.when(F.col("source_size") > 0, F.coalesce(level * F.col("weight"), F.lit(most))).otherwise(0.0)).alias("expected"))


def length_weight(size: Column) -> Column:
    """Longer documents tell more of a subject at once: from 100 words on they count twice, from 1,000 on three times."""
    return F.when(size < 100, 1).when(size < 1000, 2).otherwise(3)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0, weight: Column | None = None) -> DataFrame:
    """``row`` (the document, all columns as a struct), ``size``, ``source_size``, ``target``, ``copies``.

    ``copies`` is how often the mix takes the document, between 0 and ``most`` rounded up; ``size`` its
    number of words. Each source's words come within about one document of its target. ``weight`` is a document's own
    weight in its source (by default ``length_weight``), a positive number with few different values; others count as 1.
    Documents of a NULL source form a source of their own; NULL and empty texts have size 0 and are taken like others.
    Rows that agree in ``doc_id``, source and size share one draw and are taken or left together. An
    empty table gives an empty result.
    """
    size, work = word_count(F.col("text")), run_dir(docs.sparkSession, "mix_sources")
    own = (length_weight(size) if weight is None else weight).cast("double")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"), size.alias("size"),
                       F.when((own > 0) & (own < float("inf")), own).otherwise(1.0).alias("_weight"),
                       F.xxhash64(F.lit(seed), "doc_id", "source").alias("_draw"))
    # The small columns are stored once: the totals, bins and cuts below read them, not the texts.
    drawn = stage(rows.select("_source", "size", "_weight", "_draw"), f"{work}/sizes")
    classes = stage(drawn.groupBy(F.col("_source").alias("source"), F.col("_weight").alias("weight")).agg(F.sum("size").alias("class_size")), f"{work}/classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), weights, share, most)
    wanted = expected_copies(classes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))), most)
    taken_whole = F.sum(F.col("whole") * F.col("class_size")).over(Window.partitionBy("source"))
    # One row for each weight of a source, stored so that its size is known when the joins below are planned.
    wanted = stage(wanted.withColumn("whole", F.floor("expected")).withColumn("part", F.col("expected") - F.col("whole"))
                   .withColumn("rest", F.col("target") - taken_whole).drop("class_size", "expected"), f"{work}/targets")

    ranked = (_with_class(drawn, wanted).where("part > 0")
              .withColumn("rank", _rank())
              .withColumn("bin", F.floor(F.col("rank") * _BINS)))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    edges = (bins.withColumn("before", so_far - F.col("words"))
             .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
             .select("source", "bin", "before"))
    edge = ranked.join(edges.select(F.col("source").alias("_s"), F.col("bin").alias("_b"), "before"),
                       F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_b")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("rank").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    taken = edge.withColumn("off", F.abs(F.col("before") + upto - F.col("rest")))
    cuts = taken.groupBy("source", "bin", "before", "rest").agg(F.min(F.struct("off", "rank")).alias("best"))
    cuts = cuts.select(F.col("source").alias("_s"), F.when(
        F.abs(F.col("before") - F.col("rest")) <= F.col("best.off"), F.col("bin") / F.lit(float(_BINS)) - 1e-12
    ).otherwise(F.col("best.rank")).alias("cut"))
    final = stage(wanted.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s"), f"{work}/cuts")
    return _with_class(rows, final).select(
        "row", "size", "source_size", "target",
        (F.col("whole") + F.when((F.col("part") > 0) & (_rank() <= F.col("cut")), 1).otherwise(0)).cast("int").alias("copies"))


def _with_class(rows: DataFrame, per_class: DataFrame) -> DataFrame:
    return rows.join(per_class, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_weight") == F.col("weight")))


def _rank() -> Column:
    """The quotient q of random odds and inclusion odds, as q / (1 + q), which keeps the order."""
    u = (F.col("_draw").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    missed, met = u * (1 - F.col("part")), (1 - u) * F.col("part")
    return missed / (missed + met)


def corpus_mix(spark, root: str) -> DataFrame:
    """Every document's part in the mix: ``doc_id, size, source_size, target, taken``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))
