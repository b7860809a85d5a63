"""Delivered lines as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordprep.sinks.storage import is_folder
from recordprep.sources.tables import table_path

# Schema of a delivered-lines table, and of the announcements of delivered files.
LINES_SCHEMA = "file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz"
FILES_SCHEMA = "file_id bigint, file_name string, exported_at timestamp_ntz, n_bytes bigint, line_ending string"


def line_stream(spark: SparkSession, path: str, name_glob: str | None = None,
                max_files_per_trigger: int | None = None, schema: str = LINES_SCHEMA) -> DataFrame:
    """Stream the Parquet files landing under the folder ``path``, delivered lines by default.

    ``name_glob`` selects files by name inside the folder.  Files are
    picked up oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str = "reg_lines",
                 max_files_per_trigger: int | None = None, schema: str = LINES_SCHEMA) -> DataFrame:
    """Stream one table of a data folder, stored as a folder of part files or as a single file.

    Spark takes only folders as stream paths, so a single file is picked by its name.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return line_stream(spark, path, max_files_per_trigger=max_files_per_trigger, schema=schema)
    return line_stream(spark, data_dir, name_glob=os.path.basename(path),
                       max_files_per_trigger=max_files_per_trigger, schema=schema)
