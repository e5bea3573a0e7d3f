"""Keyed upsert of a batch of records into a table.

Semantics: every target row whose key equals a source record's key (plain equality, so a
NULL key never matches) has *all* columns replaced by the record's values, NULLs included;
a target key held by several rows replaces each of them. Records whose key matches no
target row are inserted. Target rows that no record matches are kept as they are, and
nothing is deleted. The source must hold at most one record per non-NULL key.

Plan: rows with a NULL key part never match, so they bypass the joins entirely (a NULL key
held by many rows would otherwise pile into one shuffle partition). Keyed target rows take a
left outer join against the records (keep or replace, one pass over the target), and the new
records are those whose key is absent from the target (a left anti join against the target's
distinct matching keys). There is no full outer join, because adaptive execution can split a
hot key on the left side of left outer, semi and anti joins, but not in a full outer join.

Spark broadcasts the records by itself where their stored size allows it, so a small daily feed
leaves a very large target unshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_keys_present(keys: list[str], prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}{k}").isNotNull()
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The target after applying ``source`` (same columns as ``target``, in its order)."""
    columns = target.columns
    src = source.select(*columns)
    keyed_target, unkeyed_target = target.where(_all_keys_present(keys)), target.where(~_all_keys_present(keys))
    keyed, unkeyed = src.where(_all_keys_present(keys)), src.where(~_all_keys_present(keys))
    renamed = keyed.select(*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s_present"))
    cond = [F.col(k) == F.col(f"_s_{k}") for k in keys]
    merged = keyed_target.join(renamed, cond, "left").select(
        *[F.when(F.col("_s_present"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    present = keyed_target.select(*keys).join(keyed.select(*keys), keys, "left_semi").distinct()
    inserted = keyed.join(present, keys, "left_anti")
    return merged.unionByName(unkeyed_target).unionByName(inserted).unionByName(unkeyed)
