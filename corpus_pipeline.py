"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder of raw tables, and returns a
DataFrame, which ``run`` stores as Parquet and reads again for the next stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bitmap, language, mixing, packing, personal_data, shingle_join
from tessera.session import run_dir, stage


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled texts cover, with ``lang`` set to it.

    The declared ``lang`` and the source's usual languages count as evidence besides the text. Documents without
    letters and those that resemble no known language go."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    found = language.identify(docs.select(others, "text"), language.train(docs), F.col("text"), F.col("row.lang"), F.lit(None),
                              F.col("row.source"), ["row"], keep_text=True)
    own = {"text": F.col("_text").alias("text"), "lang": F.col("language").alias("lang")}
    return (found.where((F.col("language") != language.UNKNOWN) & F.col("language").isNotNull())
            .select(*(own.get(c, F.col(f"row.`{c}`")) for c in docs.columns)))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Rows that agree in id and text are one document. Different texts under one id stay or go
    together. Rows without an id stay, since no id can name the one to keep.

    Most documents have an id of their own and no copy with a smaller one. They stay where they are; only the texts
    of the others, found by a bitmap of their ids, are shuffled to meet the exact list."""
    ids = stage(shingle_join.link_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("n")), f"{run_dir(spark, 'one_of_each')}/ids")
    others = spark.sparkContext.broadcast(bitmap.build(ids.where("n > 1 or not stays").select(F.xxhash64("doc_id").alias("key"))))
    in_doubt = F.arrow_udf(lambda keys: pa.array(bitmap.holds(others.value, keys.to_numpy().view(np.uint64))), "boolean")
    marked = docs.withColumn("_in_doubt", F.col("doc_id").isNotNull() & in_doubt(F.xxhash64(F.col("doc_id").cast("long"))))
    return (marked.where(~F.col("_in_doubt")).select(*docs.columns).unionByName(
        marked.where("_in_doubt").join(ids.where("stays").select("doc_id"), "doc_id").select(*docs.columns)
        .withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")))


def masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets."""
    return personal_data.mask(docs, personal_data.train(docs))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return (mixing.mix_sources(docs).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", masked),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs, work = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, root), f"{work}/stage={number}")
    return docs
