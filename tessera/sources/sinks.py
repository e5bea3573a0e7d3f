"""Writing result tables.

* ``replace_table``      - overwrite a table with a query result and hand back a DataFrame
                           that reads the stored copy (later steps read what was stored,
                           and the lineage is cut at the write).
* ``replace_partitions`` - overwrite only the partitions present in the result (a rerun of
                           one day replaces that day alone).
* ``VersionedTable``     - a table replaced as a whole by a job that must be restartable:
                           every commit writes a complete new version next to the old one and
                           then records it, together with the job's own bookkeeping rows, in
                           a small commit log. A crash between the two steps leaves the
                           previous version current; the half-written one is ignored and
                           overwritten by the retry. Parquet files cannot be updated in place,
                           so a merge never overwrites the path it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], cluster: bool = True) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    With ``cluster`` the rows are first shuffled by the partition columns, so each partition is
    written by one task as one file instead of one small file per task; meant for results whose
    partitions are small (a report per day), not for partitions of very different sizes."""
    if cluster:
        df = df.repartition(*partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table at ``root`` whose versions live in ``root/v=<n>`` and whose commits are listed
    in ``root/_log`` (one Parquet file per commit, with a ``version`` column).

    The log also carries the committing job's bookkeeping (for the payment load: which staged
    files a version applied or rejected), so "what has been done" and "the table it produced"
    become visible together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _commits(self) -> list[int]:
        """Versions whose ``commit=<n>`` folder of the log finished writing (a listing, no Spark job)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.log_path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        return [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                if st.isDirectory() and st.getPath().getName().startswith("commit=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]

    def log(self) -> DataFrame | None:
        """The rows of all finished commits; an unfinished one has changed nothing."""
        commits = self._commits()
        if not commits:
            return None
        return (self.spark.read.option("basePath", self.log_path)
                .parquet(*(f"{self.log_path}/commit={v}" for v in sorted(commits))))

    def current_version(self) -> int | None:
        return max(self._commits(), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, log_rows: DataFrame, side_tables: dict[str, DataFrame] | None = None) -> int:
        """Write ``df`` as the next version and any ``side_tables`` (to ``_<name>/commit=<n>``),
        then record ``log_rows`` (tagged with the version). Until the log entry is written the
        commit does not exist, and a retry rewrites the same folders."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        for name, side in (side_tables or {}).items():
            side.write.mode("overwrite").parquet(f"{self.root}/_{name}/commit={version}")
        (log_rows.withColumn("version", F.lit(version)).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.log_path}/commit={version}"))
        return version
