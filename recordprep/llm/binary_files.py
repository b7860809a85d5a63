"""Plain binary files written and read by Spark, on any file system it reaches.

Spark's text writer copies the bytes of a string column as they are and ends
each row with a separator.  Formats whose readers skip a few fixed bytes between
their parts can therefore be written with the usual commit of Spark jobs: a task that is
repeated leaves nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(df: DataFrame, column: str, path: str, separator: str, folders: list[str] | None = None) -> None:
    """Write the bytes of ``column`` to new files under ``path``, rows in order, ``separator`` after each."""
    bytes_ = F.col(column).cast("string").alias("value")
    df.select(bytes_, *(folders or [])).write.partitionBy(*(folders or [])).option("lineSep", separator).option("compression", "none").text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """One row ``path, content`` for each file under ``path``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
