"""Unbroken spells of consecutive numbers (hours, days) per key.

Numbers are first joined into spells within blocks of a fixed length, so a key with a very long history is
worked on by many tasks. Only spells that touch an edge of their block can go on in the next one; these few
are then joined across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def consecutive_spells(df: DataFrame, keys: list[str], number: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``keys, first, last``: the longest runs in which each ``number`` is one more than the one before.

    A number may come several times for a key; a row whose number is NULL belongs to no spell. NULL keys are
    one key. The names ``first`` and ``last`` may not be among the keys."""
    numbers = df.where(F.col(number).isNotNull()).select(*keys, F.col(number).cast("bigint").alias("_n")).distinct()
    of_block = Window.partitionBy(*keys, "_block").orderBy("_n")
    within = (numbers.withColumn("_block", F.floor(F.col("_n") / block))
              .withColumn("_spell", F.col("_n") - F.row_number().over(of_block))
              .groupBy(*keys, "_block", "_spell").agg(F.min("_n").alias("first"), F.max("_n").alias("last")))
    at_edge = (F.col("first") % block == 0) | (F.pmod(F.col("last") + 1, F.lit(block)) == 0)
    of_key = Window.partitionBy(*keys).orderBy("first")
    begins: Column = F.coalesce(F.col("first") != F.lag("last").over(of_key) + 1, F.lit(True))
    joined = (within.where(at_edge).withColumn("_begins", begins.cast("int"))
              .withColumn("_spell", F.sum("_begins").over(of_key))
              .groupBy(*keys, "_spell").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return within.where(~at_edge).select(*keys, "first", "last").unionByName(joined.select(*keys, "first", "last"))
