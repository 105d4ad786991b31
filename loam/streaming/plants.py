"""The monitoring chain: from raw broker messages to the current state of every plant.

One query decodes each message once and feeds four places: the reading archive
by day, a quarantine of unreadable messages with the reason, the state of each
sensor, and the alerts that are raised or cleared.

A sensor's state is its latest message and the extremes of that message's day.
Both are merged from what is known and what arrives, and merging the same row
twice changes nothing.  So the state depends neither on the order of arrival nor
on how the stream is cut, and no micro-batch reads older readings again.
Days before the latest one can't come back, so one row per sensor is enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loam.functions.calibration import low_moisture_message, moisture_percent
from loam.functions.scalars import nan_to_null
from loam.operators.joins import dimension
from loam.sources import views
from loam.sources.daylog import append_once
from loam.streaming import runner
from loam.streaming.feeds import archive_rows, classify_readings, quarantine_rows

LATEST = ["ts", "seq", "partition", "moisture", "temperature"]
STATE_SCHEMA = "sensor_id bigint, day date, ts timestamp, seq bigint, partition int, moisture double, temperature double, day_min double, day_max double, alert boolean"
ALERT_SCHEMA = "sensor_id bigint, ts timestamp, percent int, active boolean, message string"


def merge_states(rows: DataFrame) -> DataFrame:
    """One state per sensor: its latest message, and the least and greatest moisture of that message's day."""
    latest = F.max(F.struct(*LATEST)).alias("latest")
    days = rows.groupBy("sensor_id", "day").agg(latest, F.min("day_min").alias("day_min"), F.max("day_max").alias("day_max"))
    newest = days.groupBy("sensor_id").agg(F.max(F.struct("day", "latest", "day_min", "day_max")).alias("s"))
    return newest.select("sensor_id", "s.day", *(F.col(f"s.latest.{name}") for name in LATEST), "s.day_min", "s.day_max")


def reading_states(readings: DataFrame) -> DataFrame:
    """Each archived reading as the state that it alone would give."""
    moisture = nan_to_null("moisture")
    return readings.select("sensor_id", "day", *LATEST, moisture.alias("day_min"), moisture.alias("day_max"))


def _calibrated(states: DataFrame, sensors: DataFrame, how: str) -> tuple[DataFrame, Column, Column]:
    """States beside their sensor's settings, with the moisture percentage and whether it calls for an alert."""
    settings = dimension(sensors.select("sensor_id", "raw_min", "raw_max", "notify_below", "notify"))
    percent = moisture_percent("moisture", "raw_min", "raw_max")
    return states.join(settings, "sensor_id", how), percent, F.coalesce(F.col("notify") & (percent < F.col("notify_below")), F.lit(False))


def refresh_plants(messages: DataFrame, batch_id: int, run: str, sensors: DataFrame) -> None:
    """Take in one micro-batch of broker messages; repeating it replaces exactly what it wrote."""
    spark = messages.sparkSession
    classified = classify_readings(messages).persist()
    readings = archive_rows(classified)
    append_once(readings, batch_id, f"{run}/archive", ["partition", "seq"])
    append_once(quarantine_rows(classified), batch_id, f"{run}/quarantine", ["partition", "offset"])

    known = views.read_latest(spark, f"{run}/state", ["sensor_id"], STATE_SCHEMA, before=batch_id)
    new = merge_states(reading_states(readings))
    touched = known.join(new.select("sensor_id"), "sensor_id", "left_semi")
    merged = merge_states(touched.drop("alert").unionByName(new))
    states, percent, alert = _calibrated(merged, sensors, "left")
    before = touched.select("sensor_id", F.col("alert").alias("was_active"))
    states = states.select(*merged.columns, percent.alias("percent"), alert.alias("alert")).join(before, "sensor_id", "left").persist()
    views.upsert_batch(states.drop("percent", "was_active"), batch_id, f"{run}/state", ["sensor_id"], STATE_SCHEMA)
    changed = states.where(F.col("alert") != F.coalesce("was_active", F.lit(False)))
    message = F.when(F.col("alert"), low_moisture_message("percent")).alias("message")
    views.upsert_batch(changed.select("sensor_id", "ts", "percent", F.col("alert").alias("active"), message), batch_id, f"{run}/alerts")
    states.unpersist()
    classified.unpersist()


def watch_plants(messages: DataFrame, read_sensors: Callable[[], DataFrame], run: str, once: bool = False) -> StreamingQuery | None:
    """Keep the plants' state in the folder ``run`` current from any stream of broker messages.

    The query runs until it is stopped, or ``once`` over what is there.  Called
    again with the same folder, it goes on where it was.  The sensors' settings
    are read anew for every micro-batch, and a change of them can raise or clear
    an alert with the sensor's next message.
    """
    writer = messages.writeStream.outputMode("append").foreachBatch(lambda df, batch_id: refresh_plants(df, batch_id, run, read_sensors()))
    if once:
        return runner.drain(writer, f"{run}/checkpoint")
    return runner.start(writer, f"{run}/checkpoint")


def plant_states(spark, run: str, sensors: DataFrame) -> DataFrame:
    """The current state of each registered plant that has sent a valid message."""
    known = views.read_latest(spark, f"{run}/state", ["sensor_id"], STATE_SCHEMA)
    states, percent, alert = _calibrated(known.drop("alert"), sensors, "inner")
    return states.select("sensor_id", "ts", nan_to_null("temperature").alias("temperature"), percent.alias("percent"), "day_min", "day_max", alert.alias("alert"))


def plant_alerts(spark, run: str) -> DataFrame:
    """Every alert that was raised (``active``) or cleared, in the order of publication by ``batch_id``."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id bigint").parquet(f"{run}/alerts")
