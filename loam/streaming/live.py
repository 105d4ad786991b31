"""Live aggregates over the reading and feed streams.

The reading aggregates (snapshot, rollups) are computed from the stored rows
of the periods that a micro-batch touches (``loam.streaming.refresh``).  The
feed summary and the alert view are streaming aggregates with one row of
state per feed or sensor; they give the rows that change per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.calibration import low_moisture_message, moisture_percent
from loam.functions.scalars import is_above, nan_to_null, round_even, trunc_int
from loam.functions.timefmt import to_epoch_ms
from loam.operators.dedup import once_per_reading
from loam.operators.joins import dimension


def snapshot_updates(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: the latest reading with the day's min, max and rounded mean moisture."""
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture", "temperature"))
    m = nan_to_null("moisture")
    agg = once.groupBy("sensor_id", F.window("ts", "1 day").alias("w")).agg(
        F.max(F.struct("ts", "seq", "moisture", "temperature")).alias("_l"),
        F.min(m).alias("_min"),
        F.max(m).alias("_max"),
        F.avg(m).alias("_avg"),
    )
    return agg.select(
        "sensor_id",
        F.to_date(F.col("w.start")).alias("day"),
        trunc_int("_l.moisture").alias("moisture"),
        trunc_int("_l.temperature").alias("temperature"),
        to_epoch_ms("_l.ts").alias("ts_ms"),
        trunc_int("_min").alias("day_min"),
        trunc_int("_max").alias("day_max"),
        round_even("_avg").alias("day_avg"),
    )


SNAPSHOT_SCHEMA = "sensor_id bigint, day date, moisture bigint, temperature bigint, ts_ms bigint, day_min bigint, day_max bigint, day_avg bigint"


def rollup_updates(readings: DataFrame, grain: str = "1 hour") -> DataFrame:
    """Per sensor and tumbling window of ``grain``: rows, non-NULL moisture count and sum."""
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture"))
    m = nan_to_null("moisture")
    agg = once.groupBy("sensor_id", F.window("ts", grain).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(m).alias("n"),
        F.sum(m).alias("moisture_sum"),
    )
    return agg.select("sensor_id", F.col("w.start").alias("window_start"), "rows", "n", "moisture_sum")


def hourly_rollup_updates(readings: DataFrame) -> DataFrame:
    r = rollup_updates(readings, "1 hour")
    return r.select("sensor_id", F.col("window_start").alias("hour_start"), "rows", "n", "moisture_sum")


HOURLY_ROLLUP_SCHEMA = "sensor_id bigint, hour_start timestamp, rows bigint, n bigint, moisture_sum double"


def daily_rollup_updates(readings: DataFrame) -> DataFrame:
    r = rollup_updates(readings, "1 day")
    value = F.when(F.col("n") > 0, trunc_int(F.col("moisture_sum") / F.col("n")))
    return r.select("sensor_id", F.to_date("window_start").alias("day"), "rows", "n", "moisture_sum", value.alias("value"))


DAILY_ROLLUP_SCHEMA = "sensor_id bigint, day date, rows bigint, n bigint, moisture_sum double, value bigint"


def feed_summary_updates(points: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per feed: messages received (copies included) and the last arrival's time and alert flag."""
    agg = points.groupBy("feed_id").agg(F.count(F.lit(1)).alias("received"), F.max(F.struct("seq", "ts", "value")).alias("_l"))
    return agg.select("feed_id", "received", F.col("_l.ts").alias("last_ts"), is_above("_l.value", threshold).alias("last_alert"))


FEED_SUMMARY_SCHEMA = "feed_id string, received bigint, last_ts timestamp, last_alert boolean"


def alert_updates(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per registered sensor the current low-moisture alert from its latest reading.

    A stream-static join against the sensor registry (broadcast after a size check), then the
    latest reading per sensor; the alert is raised while the latest reading
    is below the limit and cleared otherwise.
    """
    cal = dimension(sensors.select("sensor_id", "raw_min", "raw_max", "notify_below", "notify"))
    joined = readings.select("sensor_id", "seq", "ts", "moisture").join(cal, "sensor_id")
    latest = joined.groupBy("sensor_id").agg(F.max(F.struct("ts", "seq", "moisture", "raw_min", "raw_max", "notify_below", "notify")).alias("_l"))
    pct = moisture_percent("_l.moisture", "_l.raw_min", "_l.raw_max")
    active = F.coalesce(F.col("_l.notify") & (pct < F.col("_l.notify_below")), F.lit(False))
    return latest.select(
        "sensor_id",
        F.col("_l.ts").alias("ts"),
        pct.alias("percent"),
        active.alias("active"),
        F.when(active, low_moisture_message(pct)).alias("message"),
    )


ALERT_SCHEMA = "sensor_id bigint, ts timestamp, percent int, active boolean, message string"
