"""Reading the retailer's raw tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet`` (a single file or a
folder of part files). Reads never infer or widen a schema: Catalyst prunes the columns a
job does not use and pushes its filters into the scan (visible as ``PushedFilters`` and
``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as an append-only stream.

    A table stored as a folder is watched directly: every new part file becomes input of a
    later micro-batch. A table stored as a single file is watched through its parent folder
    with a file-name filter, since the file source only watches folders.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
