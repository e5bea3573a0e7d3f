"""Where jobs keep their intermediate and published tables.

A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``. Jobs that
materialise a table (to cut a long lineage, to publish a result, or to keep a streaming
checkpoint) write below that folder, never to a machine-local temporary directory.
Only when the setting is absent *and* Spark runs in local mode does the library pick a
fresh local folder of its own, so that laptop runs and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, read from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs before running tessera jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once to ``path`` (below the shared folder) and reads it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single time, and the
    stored copy survives the loss of any executor."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this run created itself (never a path from data or arguments)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
