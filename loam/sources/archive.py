"""The reading archive at rest: it grows by deliveries, each day is replaced on its own, and new fields are welcome.

Files are never changed.  A delivery or a compaction writes its rows by day into
a new part, and then a small manifest that names the parts of every day and the
archive's schema.  The manifest is what counts: readers take the newest finished
one, so they see all of a change or nothing of it, and a day that a change does
not touch keeps its files.

A delivery with a new field adds a column, which older rows read as NULL.  If a
known field comes with another type, the whole delivery goes to the quarantine.
One job writes to an archive at a time.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loam.functions.instants import instant, ts_lit
from loam.sources.views import numbered_folders

READING_COLUMNS = ["sensor_id", "seq", "ts", "value", "moisture", "temperature"]
MANIFEST_SCHEMA = "day date, part string, schema string"
NO_DAY = date(1970, 1, 1)
"""Where rows without a time lie."""
Parts = dict[date, list[str]]


def _newest(spark: SparkSession, path: str) -> tuple[int, Parts, StructType]:
    """Number of the newest manifest (0: none yet), the parts of each day, and the archive's schema."""
    number = max(numbered_folders(spark, f"{path}/manifest", "number"), default=0)
    parts: Parts = {}
    schema = StructType([])
    if number:
        for row in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest/number={number}").collect():  # a row per day and part
            parts.setdefault(row["day"], []).append(row["part"])
            schema = StructType.fromJson(json.loads(row["schema"]))
    return number, parts, schema


def _write(rows: DataFrame, path: str, number: int) -> Parts:
    """Write rows by the day of their ``ts`` into part ``number``; an unfinished earlier attempt is replaced."""
    spark = rows.sparkSession
    day = "archive_day"
    while day in (name.lower() for name in rows.columns):
        day += "_"
    # Rebalancing gives each day few files and still splits a day that holds most rows.
    rows.withColumn(day, F.coalesce(F.to_date("ts"), F.lit(NO_DAY))).hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(f"{path}/data/number={number}")
    days = spark.read.schema(f"{day} date").parquet(f"{path}/data/number={number}").select(day).distinct().collect()
    return {row[0]: [f"data/number={number}/{day}={row[0]}"] for row in days}


def _commit(spark: SparkSession, path: str, number: int, parts: Parts, schema: StructType) -> None:
    rows = [(day, part, schema.json()) for day, own in sorted(parts.items()) for part in own]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest/number={number}")


def changed_types(archived: StructType, delivered: StructType) -> list[tuple[str, str, str]]:
    """Fields whose type differs: name, archived type, delivered type.  Names are compared like Spark's, without case."""
    known = {field.name.lower(): field.dataType.simpleString() for field in archived}
    kinds = ((field.name, known.get(field.name.lower()), field.dataType.simpleString()) for field in delivered)
    return [(name, old, new) for name, old, new in kinds if old not in (None, new)]


def append_delivery(rows: DataFrame, path: str) -> bool:
    """Add a delivery (rows with ``ts`` and any other fields) to the archive at ``path``, or reject it whole.

    A rejected delivery is kept under ``quarantine`` with the first field whose
    type changed and both types, and the archive stays as it was.
    """
    spark = rows.sparkSession
    number, parts, schema = _newest(spark, path)
    changed = changed_types(schema, rows.schema)
    if changed:
        taken = max(numbered_folders(spark, f"{path}/quarantine", "delivery"), default=0)
        reasons = zip(("rejected_field", "archived_type", "delivered_type"), changed[0], strict=True)
        # The delivery lies in one column, so that its fields can have any names.
        rejected = rows.select(*(F.lit(value).alias(name) for name, value in reasons), F.struct("*").alias("row"))
        rejected.write.mode("overwrite").parquet(f"{path}/quarantine/delivery={taken + 1}")
        return False
    known = {field.name.lower() for field in schema}
    schema = StructType([*schema, *(StructField(field.name, field.dataType) for field in rows.schema if field.name.lower() not in known)])
    for day, own in _write(rows, path, number + 1).items():
        parts[day] = parts.get(day, []) + own
    _commit(spark, path, number + 1, parts, schema)
    return True


def read_archive(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """All archived rows, or those of the days from ``first`` to ``last``; only the files of these days are opened."""
    _, parts, schema = _newest(spark, path)
    files = [f"{path}/{part}" for day, own in parts.items() if (first is None or day >= first) and (last is None or day <= last) for part in own]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str, start: str | datetime, end: str | datetime) -> DataFrame:
    """Archived rows over the closed range ``[start, end]``; the times are also checked by the scan of the days in it."""
    lo, hi = instant(start), instant(end)
    return read_archive(spark, path, lo.date(), hi.date()).where(F.col("ts").between(ts_lit(lo), ts_lit(hi)))


def compact(readings: DataFrame) -> DataFrame:
    """Each delivered reading once, all columns unchanged (NaN and NULL included).

    One range shuffle on (ts, sensor_id, seq), in which copies agree, spreads
    every day over many tasks and also serves the de-duplication; rows are then
    sorted by sensor and time, so that filters on either skip row groups.
    """
    spread = readings.repartitionByRange("ts", "sensor_id", "seq")
    return spread.dropDuplicates(["ts", "sensor_id", "seq"]).sortWithinPartitions(F.to_date("ts"), "sensor_id", "ts")


def compact_days(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> None:
    """Rewrite the days from ``first`` to ``last`` (default: all) with each delivered reading once.

    The files of other days stay as they are, and readers see a day's old
    parts until its new one is finished.
    """
    number, parts, schema = _newest(spark, path)
    _commit(spark, path, number + 1, parts | _write(compact(read_archive(spark, path, first, last)), path, number + 1), schema)
