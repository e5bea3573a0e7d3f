"""Reading staged JSON Lines files as feed rows ``arquivo, linha, registro``.

Each file is read as one value (``wholetext``) and split into its lines, so a line keeps its
1-based number within its file, and a streaming read hands every file to a micro-batch whole,
never split across two batches. A staged file is one day's or one batch's worth of payments,
small enough for one task; many files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("value"), r"\r\n", "\n")
    # A final line feed ends the last line; it does not start an empty one.
    body = F.regexp_replace(text, r"\n$", "")
    return (files.select(F.col("_metadata.file_name").alias("arquivo"),
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "registro"))
            .select("arquivo", (F.col("pos") + 1).cast("bigint").alias("linha"), "registro"))


def read_staged_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Feed rows from the staged files under ``path`` whose names match ``pattern``."""
    files = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return _lines(files.select("value", "_metadata"))


def read_staged_files_stream(spark: SparkSession, path: str, pattern: str = "*.json",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream: each new staged file arrives whole in one micro-batch."""
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.text(path, wholetext=True).select("value", "_metadata"))
