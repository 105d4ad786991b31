"""Readers for the fleet's stored tables.

Each table lives as Parquet under a folder, ``<folder>/<name>.parquet``.  The
readers return the stored columns untouched; Catalyst prunes columns and
pushes time filters into the scan, so callers should filter on the stored
``ts`` column before anything derived from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensors",
    "readings",
    "feed_points",
    "thresholds",
    "feed_messages",
    "event_types",
    "device_events",
    "heartbeats",
    "service_checks",
    "probe_dumps",
    "device_commands",
    "feed_commands",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def _is_single_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table (new files become new micro-batches).

    A table stored as a folder of files is watched as that folder; a table
    stored as a single file is watched through its parent folder with a
    file-name filter, since the file source watches folders.
    """
    path = table_path(folder, name)
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
