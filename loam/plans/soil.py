"""Jobs that look after sensors, valves and plants by their moisture curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import soil as ops
from loam.plans.common import REPORT_AS_OF, prepare, sql_is_nan, table, utc_wall
from loam.plans.logs import admit_waterings


def watering_response(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged watering, how moisture changed around it: valves that deliver no water show no change."""
    prepare(spark)
    return ops.watering_response(table(spark, folder, "device_events"), table(spark, folder, "readings"))


def suggest_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Wet and dry raw limits for each registered sensor from all its readings."""
    prepare(spark)
    return ops.suggest_calibration(table(spark, folder, "sensors"), table(spark, folder, "readings"))


def despike_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """The moisture series without single false measurements."""
    prepare(spark)
    return ops.despike_moisture(table(spark, folder, "readings"))


def reconcile_waterings(spark: SparkSession, folder: str) -> DataFrame:
    """Waterings that ran but were never logged, and logged ones that nobody requested."""
    return ops.reconcile_waterings(admit_waterings(spark, folder), table(spark, folder, "device_events"))


def watering_forecast(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """In how many hours each registered plant will need water."""
    prepare(spark)
    return ops.watering_forecast(table(spark, folder, "sensors"), table(spark, folder, "readings"), table(spark, folder, "device_events"), as_of)


_READINGS_ONCE = f"""
once AS (SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, moisture FROM readings WHERE NOT {sql_is_nan('moisture')}),
measured AS (SELECT * FROM once WHERE moisture NOT IN (0, 65535))"""
_LOGGED = "logged AS (SELECT DISTINCT sensor_id, id, event_type_id, ts, outcome FROM device_events WHERE event_type_id = 1 AND ts IS NOT NULL)"

WATERING_RESPONSE_SQL = f"""
WITH {_READINGS_ONCE}, {_LOGGED},
numbered AS (SELECT *, row_number() OVER () AS k FROM logged),
near AS (
  SELECT k, m.ts < w.ts AS earlier, m.moisture FROM numbered w JOIN measured m
    ON m.sensor_id = w.sensor_id AND m.ts >= w.ts - INTERVAL 1 HOUR AND m.ts < w.ts + INTERVAL 1 HOUR
),
means AS (
  SELECT k, count(*) FILTER (earlier) AS n_before, avg(moisture) FILTER (earlier) AS mean_before,
         count(*) FILTER (NOT earlier) AS n_after, avg(moisture) FILTER (NOT earlier) AS mean_after FROM near GROUP BY k
)
SELECT sensor_id, id, ts, outcome, coalesce(n_before, 0) AS n_before, mean_before, coalesce(n_after, 0) AS n_after, mean_after,
       mean_after - mean_before AS change
FROM numbered LEFT JOIN means USING (k)
"""

SUGGEST_CALIBRATION_SQL = f"""
WITH {_READINGS_ONCE},
ranked AS (
  SELECT sensor_id, moisture, row_number() OVER (PARTITION BY sensor_id ORDER BY moisture) AS upto, count(*) OVER (PARTITION BY sensor_id) AS n FROM measured
),
found AS (
  SELECT s.sensor_id, count(moisture) AS n, min(moisture) FILTER (upto * 100 >= n) AS wet_raw, min(moisture) FILTER (upto * 100 >= n * 99) AS dry_raw,
         count(*) FILTER (moisture < least(raw_min, raw_max) OR moisture > greatest(raw_min, raw_max)) AS beyond
  FROM sensors s LEFT JOIN ranked r ON r.sensor_id = s.sensor_id GROUP BY s.sensor_id
)
SELECT sensor_id, n, wet_raw, dry_raw, CASE WHEN n > 0 THEN beyond / n END AS outside, raw_max > raw_min AS usable
FROM found JOIN sensors USING (sensor_id)
"""

DESPIKE_MOISTURE_SQL = f"""
WITH {_READINGS_ONCE},
m AS (SELECT *, median(moisture) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS median FROM once)
SELECT sensor_id, seq, ts, moisture, median, abs(moisture - median) > 1000 AS spike,
       CASE WHEN abs(moisture - median) > 1000 THEN median ELSE moisture END AS clean
FROM m
"""

WATERING_FORECAST_SQL = f"""
WITH {_READINGS_ONCE},
p AS (SELECT TIMESTAMPTZ '{REPORT_AS_OF}+00' AS as_of),
w AS (SELECT sensor_id, max(ts) AS watered_at FROM device_events, p WHERE event_type_id = 1 AND ts <= as_of GROUP BY sensor_id),
r AS (
  SELECT m.sensor_id, moisture, ts, (epoch_us(ts) - epoch_us(as_of)) / 3600000000 AS h
  FROM measured m CROSS JOIN p LEFT JOIN w ON w.sensor_id = m.sensor_id
  WHERE ts BETWEEN greatest(as_of - INTERVAL 24 HOUR, watered_at) AND as_of
),
l AS (
  SELECT sensor_id, count(*) AS n, CASE WHEN count(*) >= 10 AND min(ts) < max(ts) THEN regr_slope(moisture, h) END AS slope,
         CASE WHEN count(*) >= 10 AND min(ts) < max(ts) THEN regr_intercept(moisture, h) END AS level
  FROM r GROUP BY sensor_id
),
s AS (SELECT *, raw_max - (raw_max - raw_min) * notify_below / 100 AS dry FROM sensors)
SELECT sensor_id, coalesce(n, 0) AS n, level AS moisture, slope AS drying_per_hour,
       CASE WHEN level IS NULL OR raw_max <= raw_min THEN NULL WHEN level >= dry THEN 0.0 WHEN slope >= 1 THEN (dry - level) / slope END AS hours_left
FROM s LEFT JOIN l USING (sensor_id)
"""

# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
WATERING_RESPONSE_SQL = utc_wall(WATERING_RESPONSE_SQL, "ts")
DESPIKE_MOISTURE_SQL = utc_wall(DESPIKE_MOISTURE_SQL, "ts")
