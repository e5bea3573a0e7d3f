"""Joins that stay balanced when one key holds a large share of the rows.

``salted_key_join`` salts only the heavy keys. Keys holding more than ``heavy_fraction`` of the
rows are *heavy*; there are at most ``1 / heavy_fraction`` of them, a bound that does not grow
with the data, so their list is small enough to carry in the plan as literals. A heavy key's
fact rows get a salt in ``[0, salts)`` from a hash of the row (deterministic, so a retried task
recomputes the same salt), and its dimension row is repeated once per salt; every other key has
salt 0. The join on (key, salt) then spreads a key with a third of all rows over ``salts``
partitions, whatever plan surrounds it (adaptive skew splitting does not reach every plan
shape), while the fact side is still read once.

Finding the heavy keys costs one small Spark job over the key column of a source table (the fact
itself, or a cheaper table upstream of it), run before the join is planned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HEAVY_FRACTION = 0.001


def heavy_key_counts(source: DataFrame, key: str, heavy_fraction: float = DEFAULT_HEAVY_FRACTION
                     ) -> tuple[list, int, int]:
    """(heavy keys, their largest row count, the per-key row limit).

    One Spark job returns the total and the ``1 / heavy_fraction`` largest key counts together (a
    union over one partially combined aggregate, ordered and limited per task); only keys above
    the limit can be among them, so the list that reaches the driver is bounded whatever the
    data size."""
    cap = math.ceil(1 / heavy_fraction)
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc()).limit(cap).select(F.lit(False).alias("_total"), key, "_n")
    total = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(True).alias("_total"), F.lit(None).cast(source.schema[key].dataType).alias(key), "_n")
    rows = top.unionByName(total).collect()
    n = next((r["_n"] for r in rows if r["_total"]), 0) or 0
    limit = max(1, int(n * heavy_fraction))
    heavy = [(r[key], r["_n"]) for r in rows if not r["_total"] and r["_n"] > limit]
    return [k for k, _ in heavy], max((c for _, c in heavy), default=0), limit


def salted_key_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                    heavy_fraction: float = DEFAULT_HEAVY_FRACTION, source: DataFrame | None = None
                    ) -> DataFrame:
    """``fact.join(dim, key, how)`` for ``how`` in inner/left, with heavy keys salted.

    ``dim`` must hold at most one row per ``key``. ``source`` is where heavy keys are counted
    (default ``fact``); any table whose key distribution follows the fact's will do."""
    if how not in ("inner", "left"):
        raise ValueError("salted_key_join supports inner and left joins")
    src = source if source is not None else fact
    keys, top, limit = heavy_key_counts(src, key, heavy_fraction)
    if not keys:
        return fact.join(dim, key, how)
    salts = max(2, math.ceil(top / limit))
    hot = F.col(key).isin(keys)
    salted_fact = fact.withColumn(
        "_salt", F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))).otherwise(0)
        .cast("int"))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
