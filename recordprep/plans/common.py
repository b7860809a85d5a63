"""Inputs shared by the jobs: tables of a data folder and the run's settings."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from recordprep.operators.cleansing import cleansed_registrations
from recordprep.operators.routing import active_sources, route_config
from recordprep.plans.warehouse import Warehouse
from recordprep.sinks.storage import path_exists
from recordprep.sources.lines import complete_records, records
from recordprep.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reg_lines")


def sources(spark: SparkSession, data_dir: str) -> list[str]:
    return active_sources(read_table(spark, data_dir, "platform_routes"))


def route_settings(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The routing settings in force: those that ``wh`` has stored, else those delivered with the data."""
    if wh is not None and path_exists(spark, wh.routes_path):
        return spark.read.parquet(wh.routes_path)
    return read_table(spark, data_dir, "platform_routes")


def routes(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> list[tuple[str, str | None]]:
    return route_config(route_settings(spark, data_dir, wh))


def raw_records(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return records(lines(spark, data_dir), keep=keep)


def complete(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Complete raw records (required fields present) of all delivered lines."""
    return complete_records(lines(spark, data_dir), keep=keep)


def cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered lines cleansed as one run."""
    return cleansed_registrations(complete(spark, data_dir), sources(spark, data_dir), complete=True)


def now_ts() -> datetime:
    """Current UTC time in whole seconds, zone-less."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def new_run_id(run_ts: datetime) -> str:
    """A new id on every call, also for runs that share a load time."""
    return f"run-{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
