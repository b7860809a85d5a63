"""Catalog tables: namespaces, day-partitioned targets and their partitions.

Tables are Parquet tables with explicit locations, so their files outlive
the session and a new session can register them again.  Creating a
table that already has files is safe: ``CREATE TABLE IF NOT EXISTS ...
LOCATION`` followed by partition recovery keeps every earlier row.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from recordprep.operators.schema import ddl
from recordprep.sinks.storage import path_exists


def _quote(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def ensure_namespace(spark: SparkSession, database: str, location: str | None = None,
                     comment: str | None = None) -> None:
    """Create the namespace if absent."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if comment:
        sql += f" COMMENT '{_quote(comment)}'"
    if location:
        sql += f" LOCATION '{_quote(location)}'"
    spark.sql(sql)


def ensure_table(spark: SparkSession, table: str, schema: list[tuple[str, str]],
                 partition_cols: list[tuple[str, str]], location: str) -> None:
    """Create a partitioned Parquet table at ``location`` if absent, keeping existing files.

    Partitions already on storage are recovered only when the catalog entry
    is new: listing a large table's partition folders on every load would
    cost more as the table grows.
    """
    if spark.catalog.tableExists(table):
        return
    cols = ddl(schema + partition_cols)
    parts = ", ".join(f"`{n}`" for n, _ in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{_quote(location)}'")
    if partition_cols and path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def _spec(values: dict[str, str]) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = '{_quote(v)}'" for k, v in values.items()) + ")"


def add_partitions(spark: SparkSession, table: str, partitions: list[dict[str, str]]) -> None:
    """Register partitions written to the table's folder outside the catalog."""
    if partitions:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(map(_spec, partitions)))


def drop_partitions(spark: SparkSession, table: str, partitions: list[dict[str, str]]) -> None:
    """Take partitions out of the catalog; the files of these tables stay."""
    if partitions:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(map(_spec, partitions)))


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The partitions that the catalog knows, as column values."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [{k: unquote(v) for k, v in (part.split("=", 1) for part in r["partition"].split("/"))} for r in rows]
