"""Intermediate tables of the text jobs, written once to the shared folder and read back."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession

from recordprep.sinks.storage import new_work_dir

#: Since Spark 4.1: shuffle files go as soon as the write that needed them has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def freed_shuffles(spark: SparkSession):
    """Within the block, each finished write gives back the disk of its shuffles."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Later steps read the files, so they neither repeat the work nor depend on executors that held its shuffles.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with freed_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove(frames_or_paths: list[DataFrame | str], spark: SparkSession) -> None:
    """Delete folders that this run made with ``staged`` or ``new_work_dir`` once nothing reads them any more."""
    for x in frames_or_paths:
        for file in [x] if isinstance(x, str) else {f.rsplit("/", 1)[0] for f in x.inputFiles()}:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
