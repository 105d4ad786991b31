"""Alert and calibration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import alerts as ops
from loam.operators import series
from loam.plans.common import REPORT_AS_OF, prepare, sql_is_nan, sql_not_nan, table, utc_wall
from loam.plans.reports import PCT_SQL
from loam.plans.series import FEED_EXTENTS_SQL, LIVE_TAIL


def threshold_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed point flagged when strictly above 0."""
    prepare(spark)
    return ops.threshold_alert(table(spark, folder, "feed_points"))


def quantize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed point on the five-level alert scale."""
    prepare(spark)
    return ops.quantize_feed(table(spark, folder, "feed_points"))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed the received count and the last message's alert flag."""
    prepare(spark)
    return ops.feed_summary(table(spark, folder, "feed_points"))


def alerts_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed point judged against the threshold in force at its time."""
    prepare(spark)
    return ops.alerts_asof(table(spark, folder, "feed_points"), table(spark, folder, "thresholds"))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed each contiguous run of points above the threshold in force: start, end, points, peak."""
    prepare(spark)
    judged = ops.alerts_asof(table(spark, folder, "feed_points"), table(spark, folder, "thresholds"), keep_value=True)
    return ops.alert_episodes(judged)


def clamp_thresholds(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Every threshold change clamped to the chart's shared range at ``as_of``."""
    prepare(spark)
    extent = series.global_extent(series.feed_extents(table(spark, folder, "feed_points"), as_of, LIVE_TAIL))
    return ops.clamp_thresholds(table(spark, folder, "thresholds"), extent)


def moisture_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a registered sensor as a calibrated percentage."""
    prepare(spark)
    return ops.moisture_percent_readings(table(spark, folder, "readings"), table(spark, folder, "sensors"))


def mirror_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a registered sensor mirrored so that higher is wetter."""
    prepare(spark)
    return ops.mirror_moisture_readings(table(spark, folder, "readings"), table(spark, folder, "sensors"))


def low_moisture_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings below their sensor's notification limit while notifications are on."""
    prepare(spark)
    return ops.low_moisture_alert(table(spark, folder, "readings"), table(spark, folder, "sensors"))


_POINTS_ONCE = "points_once AS (SELECT DISTINCT ON (feed_id, seq) feed_id, seq, ts, value FROM feed_points)"
_READINGS_ONCE = "readings_once AS (SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, moisture FROM readings)"

THRESHOLD_ALERT_SQL = f"""
WITH {_POINTS_ONCE}
SELECT feed_id, seq, ts, coalesce(value > 0 AND NOT {sql_is_nan('value')}, false) AS alert FROM points_once
"""

QUANTIZE_FEED_SQL = f"""
WITH {_POINTS_ONCE}, v AS (SELECT feed_id, seq, ts, {sql_not_nan('value')} AS v FROM points_once)
SELECT feed_id, seq, ts,
       CASE WHEN v > 0.5 THEN 1.0 WHEN v > 0 THEN 0.5 WHEN v > -0.5 THEN 0.0 WHEN v > -1 THEN -0.5
            WHEN v IS NOT NULL THEN -1.0 END AS level,
       CASE WHEN v > 0.5 THEN 1.0 WHEN v > 0 THEN 0.5 END AS alert_value
FROM v
"""

FEED_SUMMARY_SQL = f"""
WITH l AS (
  SELECT feed_id, count(*) AS received, arg_max(struct_pack(ts := ts, v := value), seq) AS x
  FROM feed_points GROUP BY feed_id
)
SELECT feed_id, received, x.ts AS last_ts, coalesce(x.v > 0 AND NOT {sql_is_nan('x.v')}, false) AS last_alert FROM l
"""

ALERTS_ASOF_SQL = f"""
WITH {_POINTS_ONCE},
j AS (
  SELECT p.feed_id, p.seq, p.ts, p.value,
         (SELECT arg_max(t.threshold, struct_pack(a := t.ts, b := t.seq)) FROM thresholds t
          WHERE t.feed_id = p.feed_id AND t.ts <= p.ts) AS th
  FROM points_once p
)
SELECT feed_id, seq, ts, coalesce(th, 0) AS threshold,
       coalesce(value > coalesce(th, 0) AND NOT {sql_is_nan('value')}, false) AS alert
FROM j
"""

CLAMP_THRESHOLDS_SQL = f"""
WITH e AS ({FEED_EXTENTS_SQL}),
g AS (SELECT least(coalesce(min(lo), -1), -1) AS lo, greatest(coalesce(max(hi), 1), 1) AS hi FROM e)
SELECT feed_id, seq, ts, round(least(g.hi, greatest(g.lo, threshold)), 2) AS clamped FROM thresholds, g
"""

MOISTURE_PERCENT_SQL = f"""
WITH {_READINGS_ONCE}
SELECT r.sensor_id, r.seq, r.ts, {PCT_SQL.format(m=f"trunc({sql_not_nan('r.moisture')})")} AS percent
FROM readings_once r JOIN sensors s USING (sensor_id)
"""

MIRROR_MOISTURE_SQL = f"""
WITH {_READINGS_ONCE}
SELECT r.sensor_id, r.seq, r.ts, CAST(s.raw_min AS DOUBLE) + s.raw_max - {sql_not_nan('r.moisture')} AS mirrored
FROM readings_once r JOIN sensors s USING (sensor_id)
"""

LOW_MOISTURE_ALERT_SQL = f"""
WITH p AS (
  SELECT r.sensor_id, r.seq, r.ts, s.notify, s.notify_below,
         {PCT_SQL.format(m=f"trunc({sql_not_nan('r.moisture')})")} AS percent
  FROM (SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, moisture FROM readings) r JOIN sensors s USING (sensor_id)
)
SELECT sensor_id, seq, ts, percent, 'Moisture low: ' || CAST(percent AS VARCHAR) || '%' AS message
FROM p WHERE notify AND percent < notify_below
"""


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
THRESHOLD_ALERT_SQL = utc_wall(THRESHOLD_ALERT_SQL, "ts")
QUANTIZE_FEED_SQL = utc_wall(QUANTIZE_FEED_SQL, "ts")
FEED_SUMMARY_SQL = utc_wall(FEED_SUMMARY_SQL, "last_ts")
ALERTS_ASOF_SQL = utc_wall(ALERTS_ASOF_SQL, "ts")
CLAMP_THRESHOLDS_SQL = utc_wall(CLAMP_THRESHOLDS_SQL, "ts")
MOISTURE_PERCENT_SQL = utc_wall(MOISTURE_PERCENT_SQL, "ts")
MIRROR_MOISTURE_SQL = utc_wall(MIRROR_MOISTURE_SQL, "ts")
LOW_MOISTURE_ALERT_SQL = utc_wall(LOW_MOISTURE_ALERT_SQL, "ts")


ALERT_EPISODES_SQL = f"""
WITH {_POINTS_ONCE},
j AS (
  SELECT p.feed_id, p.seq, p.ts, p.value,
         (SELECT arg_max(t.threshold, struct_pack(a := t.ts, b := t.seq)) FROM thresholds t
          WHERE t.feed_id = p.feed_id AND t.ts <= p.ts) AS th
  FROM points_once p
),
a AS (
  SELECT feed_id, seq, timezone('UTC', ts) AS ts, value,
         coalesce(value > coalesce(th, 0) AND NOT {sql_is_nan('value')}, false) AS alert
  FROM j
),
m AS (SELECT *, coalesce(lag(alert) OVER (PARTITION BY feed_id ORDER BY ts, seq), false) AS prev_alert FROM a),
s AS (
  SELECT *, sum(CASE WHEN alert AND NOT prev_alert THEN 1 ELSE 0 END) OVER (PARTITION BY feed_id ORDER BY ts, seq) AS run FROM m
)
SELECT feed_id, min(ts) AS start_ts, arg_min(seq, struct_pack(a := ts, b := seq)) AS start_seq, max(ts) AS end_ts,
       count(*) AS points, max({sql_not_nan('value')}) AS peak
FROM s WHERE alert GROUP BY feed_id, run
"""
