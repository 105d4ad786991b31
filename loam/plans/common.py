"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.session import tune, use_utc
from loam.sources.tables import read_table

# Instant at which the sample reports are evaluated: afternoon of the last
# full day of the sample fleet's two weeks, and the nightly run after it.
REPORT_AS_OF = "2026-03-15 18:30:00"
NIGHTLY_AS_OF = "2026-03-15 00:01:00"


def prepare(spark: SparkSession) -> None:
    use_utc(spark)
    tune(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def sql_not_nan(x: str) -> str:
    """SQL (DuckDB) for ``x`` with NaN as NULL; the text test avoids NaN-unsafe filter pushdown."""
    return f"CASE WHEN CAST({x} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {x} END"


def sql_is_nan(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def utc_wall(sql: str, *cols: str) -> str:
    """Wrap a statement so its named zoned timestamp columns come out as UTC wall-clock time.

    Spark returns TIMESTAMP values as session-zone (UTC) wall-clock time; this
    makes the statement's result read the same in any DuckDB session zone.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in cols)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql}) AS result"
