"""Alerts: fixed and time-varying feed thresholds, calibrated low-moisture flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.calibration import low_moisture_message, mirror_moisture, moisture_percent
from loam.functions.scalars import alert_value, clamp_threshold, is_above, quantize
from loam.operators.dedup import once_per_point, once_per_reading
from loam.operators.joins import dimension
from loam.operators.ordered import last_in_force, max_before, with_time_buckets


def threshold_alert(points: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Each point flagged when strictly above ``threshold`` (never for NaN); no hysteresis."""
    once = once_per_point(points.select("feed_id", "seq", "ts", "value"))
    return once.select("feed_id", "seq", "ts", is_above("value", threshold).alias("alert"))


def quantize_feed(points: DataFrame) -> DataFrame:
    """Each point on the five-level alert scale, with an alert value for positive points."""
    once = once_per_point(points.select("feed_id", "seq", "ts", "value"))
    return once.select("feed_id", "seq", "ts", quantize("value").alias("level"), alert_value("value").alias("alert_value"))


def feed_summary(points: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per feed: stored messages (copies included) and whether the last to arrive alerts.

    ``max`` over ``(seq, ts, value)`` picks the row with the greatest seq in a
    single partial-then-final aggregate.
    """
    last = F.max(F.struct("seq", "ts", "value"))
    agg = points.groupBy("feed_id").agg(F.count(F.lit(1)).alias("received"), last.alias("_last"))
    return agg.select(
        "feed_id",
        "received",
        F.col("_last.ts").alias("last_ts"),
        is_above(F.col("_last.value"), threshold).alias("last_alert"),
    )


def alerts_asof(points: DataFrame, thresholds: DataFrame, default: float = 0.0, keep_value: bool = False, buckets: int | None = None) -> DataFrame:
    """Judge each point against the threshold in force for its feed at its time.

    The threshold in force is the feed's change with the greatest ``(ts, seq)``
    at or before the point; a change at the same instant applies.  Points and
    changes are put on one timeline per feed ordered by ``(ts, kind, seq)``
    with changes first on ties, and the last change is carried forward with
    a two-level scan over buckets of about equally many rows, so a
    busy feed is spread over many tasks rather than sorted in one.
    """
    pts = once_per_point(points.select("feed_id", "seq", "ts", "value")).select(
        "feed_id", "ts", F.lit(1).alias("kind"), "seq", "value", F.lit(None).cast("double").alias("change")
    )
    chg = thresholds.select(
        "feed_id", "ts", F.lit(0).alias("kind"), "seq", F.lit(None).cast("double").alias("value"), F.col("threshold").alias("change")
    )
    timeline = with_time_buckets(pts.unionByName(chg), ["feed_id"], ["ts", "kind", "seq"], buckets)
    judged = last_in_force(timeline, ["feed_id"], ["ts", "kind", "seq"], F.col("_tb"), "change", "_in_force")
    return judged.where(F.col("kind") == 1).select(
        "feed_id",
        "seq",
        "ts",
        F.coalesce(F.col("_in_force"), F.lit(default)).alias("threshold"),
        is_above("value", F.coalesce(F.col("_in_force"), F.lit(default))).alias("alert"),
        *(["value"] if keep_value else []),
    )


def clamp_thresholds(thresholds: DataFrame, extent: DataFrame) -> DataFrame:
    """Every stored threshold change limited to the chart range and rounded to 2 places.

    ``extent`` is the single-row range from ``global_extent``; its bounds enter
    as scalar subqueries, evaluated once, so no join is needed.
    """
    lo = extent.select("lo").scalar()
    hi = extent.select("hi").scalar()
    return thresholds.select("feed_id", "seq", "ts", clamp_threshold("threshold", lo, hi).alias("clamped"))


def calibrated_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct readings of registered sensors with their calibration and percentage."""
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture"))
    cal = dimension(sensors.select("sensor_id", "raw_min", "raw_max", "notify_below", "notify"))
    joined = once.join(cal, "sensor_id")
    return joined.withColumn("percent", moisture_percent("moisture", "raw_min", "raw_max"))


def moisture_percent_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return calibrated_readings(readings, sensors).select("sensor_id", "seq", "ts", "percent")


def mirror_moisture_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture"))
    cal = dimension(sensors.select("sensor_id", "raw_min", "raw_max"))
    return once.join(cal, "sensor_id").select("sensor_id", "seq", "ts", mirror_moisture("moisture", "raw_min", "raw_max").alias("mirrored"))


def low_moisture_alert(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings whose percentage is strictly below the sensor's limit while notifications are on."""
    cal = calibrated_readings(readings, sensors)
    active = cal.where(F.col("notify") & (F.col("percent") < F.col("notify_below")))
    return active.select("sensor_id", "seq", "ts", "percent", low_moisture_message("percent").alias("message"))


def alert_episodes(judged: DataFrame, buckets: int | None = None) -> DataFrame:
    """Contiguous runs of alerting points per feed, in time order (raised ... cleared).

    ``judged`` has ``feed_id``, ``seq``, ``ts``, ``alert`` and ``value``.  A run
    starts at an alerting point whose predecessor (in (ts, seq) order) does
    not alert; every alerting point belongs to the latest start at or before
    it.  Both lookups are two-level ordered scans over time buckets, so a
    busy feed is not sorted in one task.  One row per run: start and end
    time, number of points and peak value (NaN ignored).
    """
    rows = judged.select("feed_id", "seq", "ts", "value", "alert").withColumn("_key", F.struct("ts", "seq", "alert"))
    rows = with_time_buckets(rows, ["feed_id"], ["ts", "seq"], buckets)
    prev = max_before(rows, ["feed_id"], ["ts", "seq"], F.col("_tb"), "_key", "_prev")
    starts = prev.withColumn("_start", F.when(F.col("alert") & ~F.coalesce(F.col("_prev.alert"), F.lit(False)), F.struct("ts", "seq")))
    owned = last_in_force(starts, ["feed_id"], ["ts", "seq"], F.col("_tb"), "_start", "_run")
    runs = owned.where("alert").groupBy("feed_id", F.col("_run.ts").alias("start_ts"), F.col("_run.seq").alias("start_seq"))
    return runs.agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("points"),
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("peak"),
    )
