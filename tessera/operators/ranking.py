"""Top-k per group, arg-extremes and peak flags.

Arg-extremes use one aggregate with ``min_by`` over an ordering struct instead of a window:
the aggregate is partially combined on the map side, so a group that holds a large share of
the rows never lands whole in one task. Ties are broken by the label itself, which makes the
choice deterministic (the first hit of a sorted scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rn") -> DataFrame:
    """At most ``k`` rows per group in the given order; ties never extend the cut.

    Spark plans the ``rn <= k`` filter as a ``WindowGroupLimit`` below the exchange, so each
    task forwards only its own top ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def arg_extremes(df: DataFrame, keys: list[str], item: str, value: str,
                 max_prefix: str = "max", min_prefix: str = "min") -> DataFrame:
    """Per group, the item with the highest and the one with the lowest value, side by side.

    NULL values are ignored; ties go to the smallest item on both sides. Produces
    ``<item>_<max_prefix>, <value>_<max_prefix>, <item>_<min_prefix>, <value>_<min_prefix>``.
    """
    rows = df.where(F.col(value).isNotNull())
    hi = F.min_by(F.struct(F.col(item), F.col(value)), F.struct(-F.col(value), F.col(item)))
    lo = F.min_by(F.struct(F.col(item), F.col(value)), F.struct(F.col(value), F.col(item)))
    return rows.groupBy(*keys).agg(hi.alias("_hi"), lo.alias("_lo")).select(
        *keys,
        F.col(f"_hi.{item}").alias(f"{item}_{max_prefix}"),
        F.col(f"_hi.{value}").alias(f"{value}_{max_prefix}"),
        F.col(f"_lo.{item}").alias(f"{item}_{min_prefix}"),
        F.col(f"_lo.{value}").alias(f"{value}_{min_prefix}"),
    )


def argmax_per_group(df: DataFrame, keys: list[str], item: str, value: str) -> DataFrame:
    """Per group, the item with the highest non-NULL value (smallest item on ties) and that value."""
    best = F.min_by(F.struct(F.col(item), F.col(value)), F.struct(-F.col(value), F.col(item)))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col(f"_b.{item}").alias(item), F.col(f"_b.{value}").alias(value)))


def flag_peak(df: DataFrame, label: str, value: str, flag: str = "is_peak") -> DataFrame:
    """Adds a flag that is true on exactly one row: the highest non-NULL value, smallest label on
    ties. ``label`` must be unique per row.

    The peak is found by a partially combined aggregate (one row) and joined back by label with
    that single row broadcast, so no task ever holds the whole input."""
    peak = (df.where(F.col(value).isNotNull())
            .agg(F.min_by(F.col(label), F.struct(-F.col(value), F.col(label))).alias("_peak_label"))
            .where(F.col("_peak_label").isNotNull()))
    joined = df.join(F.broadcast(peak), F.col(label) == F.col("_peak_label"), "left")
    return joined.withColumn(flag, F.col("_peak_label").isNotNull()).drop("_peak_label")
