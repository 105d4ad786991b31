"""Broker streams: archive the reading topic, and publish moving averages of feeds."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loam.functions.frames import POINT_SCHEMA_ID, READING_SCHEMA_ID, encode_frames
from loam.functions.scalars import nan_to_null
from loam.operators.feeds import decode_messages

READINGS_TOPIC = "soil_readings"
DERIVED_SUFFIX = "_avg"
DERIVED_KEY = "0"


def classify_readings(messages: DataFrame) -> DataFrame:
    """Reading-topic messages decoded, with ``reason`` NULL for archivable ones."""
    d = decode_messages(messages.where(F.col("topic") == READINGS_TOPIC))
    key_text = F.col("key").cast("string")
    key_ok = F.coalesce(key_text.rlike(r"\A[0-9]+\z"), F.lit(False))
    sensor = F.when(key_ok, key_text.try_cast("bigint"))
    reason = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("schema_id") != READING_SCHEMA_ID, F.lit("wrong_schema"))
        .when(sensor.isNull(), F.lit("bad_key"))
    )
    return d.withColumn("sensor_id", sensor).withColumn("reason", reason)


def archive_rows(classified: DataFrame) -> DataFrame:
    """Archive layout of valid readings, partitioned by the UTC day of the sample."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        "sensor_id",
        F.col("offset").alias("seq"),
        "ts",
        F.to_date("ts").alias("day"),
        "value",
        "moisture",
        "temperature",
        "partition",
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected messages with their reason, partitioned by the UTC day of arrival."""
    day = F.coalesce(F.to_date("timestamp"), F.lit("1970-01-01").cast("date"))
    return classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason", day.alias("day"))


ARCHIVE_COLUMNS = ["sensor_id", "seq", "ts", "day", "value", "moisture", "temperature"]


def merged_archive_schema(existing: StructType, incoming: StructType) -> StructType:
    """Schema after appending ``incoming`` rows to an archive of ``existing`` rows.

    A new field becomes a new nullable column (older rows read NULL); a field
    whose type changes is rejected.
    """
    have = {f.name: f for f in existing.fields}
    fields = list(existing.fields)
    for f in incoming.fields:
        if f.name in have:
            if have[f.name].dataType != f.dataType:
                raise TypeError(f"archive column {f.name} is {have[f.name].dataType.simpleString()}, incoming {f.dataType.simpleString()}")
        else:
            fields.append(f.__class__(f.name, f.dataType, True))
    return StructType(fields)


def check_archive_schema(spark, archive: str, incoming: StructType) -> StructType:
    """Validate appending rows of ``incoming`` to the archive at ``archive`` (if it exists)."""
    try:
        existing = spark.read.option("mergeSchema", "true").parquet(archive).schema
    except AnalysisException:
        return incoming
    return merged_archive_schema(existing, incoming)


AVERAGE_PARTS_SCHEMA = "feed_id string, window_start timestamp, window_end timestamp, total double, n bigint, ts_ms bigint"


def moving_average_parts(messages: DataFrame, size: str = "4 seconds", slide: str = "2 seconds") -> DataFrame:
    """What some messages add to each source feed's arrival-time windows: sum, count and largest body timestamp."""
    d = decode_messages(messages)
    pts = d.where((F.col("verdict") == "ok") & (F.col("schema_id") == POINT_SCHEMA_ID) & ~F.col("topic").endswith(DERIVED_SUFFIX))
    value = nan_to_null("value")
    agg = pts.groupBy("topic", F.window("timestamp", size, slide).alias("w")).agg(F.sum(value).alias("total"), F.count(value).alias("n"), F.max("ts_ms").alias("ts_ms"))
    return agg.select(F.col("topic").alias("feed_id"), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "n", "ts_ms")


def moving_average(parts: DataFrame) -> DataFrame:
    """Per source feed and arrival-time window: mean value (NaN as NULL) and largest body timestamp."""
    merged = parts.groupBy("feed_id", "window_start", "window_end").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("ts_ms").alias("ts_ms"))
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return merged.select("feed_id", "window_start", "window_end", mean.alias("value"), "ts_ms")


def closed_windows(averages: DataFrame) -> DataFrame:
    """Windows that have ended by now."""
    return averages.where(F.col("window_end") <= F.current_timestamp())


def derived_messages(windows: DataFrame) -> DataFrame:
    """Moving-average windows as schema-12 framed messages on ``<feed>_avg`` with key ``0``."""
    staged = windows.withColumn("_v", F.coalesce(F.col("value"), F.lit(float("nan"))))
    framed = encode_frames(staged, POINT_SCHEMA_ID, ["_v"], "ts_ms", "_frame")
    return framed.select(
        F.concat(F.col("feed_id"), F.lit(DERIVED_SUFFIX)).alias("topic"),
        F.lit(DERIVED_KEY).cast("binary").alias("key"),
        F.col("_frame").alias("value"),
        "window_start",
    )
