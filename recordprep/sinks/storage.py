"""Where jobs write: folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Executors on every node must see what a job writes, so a machine-local
    temporary folder will not do; the session has to name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/recordprep/{prefix}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A unique catalog identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder of the cluster's Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the running job has made itself and needs no more."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """URIs of the files that match ``pattern``; for very many small folders far quicker than a Spark job that lists them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toUri().toString() for s in fs.globStatus(p)]


def replace_file(spark: SparkSession, new: str, old: str) -> None:
    """Put the file ``new`` in the place of ``old`` in one step, both given as URIs: a reader finds the one or the other, whole."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs
    rename = getattr(fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    source, target = (fs.Path(jvm.java.net.URI(p)) for p in (new, old))
    fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, how)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str):
    """Rows under ``path`` with the given schema; none when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
