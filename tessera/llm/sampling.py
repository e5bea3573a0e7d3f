"""Bounded samples of texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.session import run_dir, stage


def distinct_texts(docs: DataFrame, most: int, of: str | None = None) -> DataFrame:
    """At most ``most`` rows of ``docs`` with different texts, or as many for each value of the column ``of``: those whose
    text has the smallest hash.

    Only hashes are ordered, and each task passes on no more than the sample can hold. Then only the sample's texts move.
    Rows without a text are left out."""
    keyed = docs.where("text is not null").withColumn("_text_key", F.xxhash64("text"))
    if of is None:
        chosen = keyed.select("_text_key").distinct().orderBy("_text_key").limit(most)
        return keyed.join(F.broadcast(chosen), "_text_key").dropDuplicates(["_text_key"]).drop("_text_key")
    keys = keyed.where(F.col(of).isNotNull()).select(of, "_text_key").distinct()
    # Stored, so that its size is known when the join is planned: few values' hashes go to every task, many are shuffled.
    chosen = stage(top_k_per_group(keys, [of], [F.col("_text_key")], most).drop("rn"), f"{run_dir(docs.sparkSession, 'distinct_texts')}/chosen")
    return keyed.join(chosen, [of, "_text_key"]).dropDuplicates([of, "_text_key"]).drop("_text_key")
