"""Publishing the result of a streaming aggregation after every micro-batch.

Two ways, both idempotent (a batch replayed after a failure rewrites its own folder
``<out>/batch=<id>`` with the same rows) and both resumable (the running state lives in
Spark's state store under the query's checkpoint, so a restart neither loses nor
double-counts input rows):

* ``publish_complete`` - ``complete`` mode: every batch writes the whole current result, and
  readers take the newest folder. Right when consumers need a full snapshot per batch and the
  result is small (games x tokens).
* ``publish_updates`` - ``update`` mode: every batch writes only the keys whose totals changed,
  with their new totals, so the work per batch follows the batch, not the result. Readers take
  the latest row per key across folders (``latest_by_key``), a partially combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_batches(spark: SparkSession, out: str) -> list[int]:
    """Batch ids whose publication finished (its folder holds ``_SUCCESS``)."""
    p, fs = _fs(spark, out)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_published(spark: SparkSession, out: str, schema=None) -> DataFrame | None:
    ids = published_batches(spark, out)
    if not ids:
        return None
    return spark.read.parquet(f"{out.rstrip('/')}/batch={ids[-1]}")


def publish_complete(aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     query_name: str | None = None) -> StreamingQuery:
    """Starts the streaming query; every batch publishes the full current result."""
    base = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def publish_updates(aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the streaming query; every batch writes the changed keys with their new totals."""
    base = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_by_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame | None:
    """The current result from a change log: per key, its row from the newest batch."""
    if not published_batches(spark, out):
        return None
    log = spark.read.parquet(out.rstrip("/"))
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
