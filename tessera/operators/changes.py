"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, UPDATED, REMOVED = "add", "update", "remove"


def table_changes(old: DataFrame, new: DataFrame, key: str, action: str = "ACAO") -> DataFrame:
    """Rows of ``new`` that are not in ``old`` or differ there in any column, and rows that only ``old`` has.

    Both tables have the same columns and at most one row for each ``key``; NULL equals NULL, in the key too. ``action``
    says what to do to the old table to get the new one. The versions are stacked and grouped by key, so each is
    shuffled once and a key's two rows meet without a join."""
    columns = new.columns
    versions = old.select(F.lit(False).alias("_new"), F.struct(*columns).alias("_row")).unionByName(
        new.select(F.lit(True).alias("_new"), F.struct(*columns).alias("_row")))
    pairs = versions.groupBy(F.col(f"_row.{key}").alias("_key")).agg(
        F.max(F.when(~F.col("_new"), F.col("_row"))).alias("_before"), F.max(F.when(F.col("_new"), F.col("_row"))).alias("_after"))
    before, after = F.col("_before"), F.col("_after")
    what = F.when(before.isNull(), ADDED).when(after.isNull(), REMOVED).otherwise(UPDATED)
    return (pairs.where(~before.eqNullSafe(after))
            .select(what.alias(action), F.coalesce(after, before).alias("_row")).select(action, "_row.*"))
