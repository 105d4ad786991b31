"""SQL statements (DuckDB dialect) of the live jobs' final results, used as test oracles."""

from loam.plans.common import sql_is_nan, sql_not_nan, utc_wall

_ONCE = f"""
r AS (
  SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, moisture, temperature, {sql_not_nan('moisture')} AS m
  FROM readings
)"""

LIVE_SNAPSHOT_SQL = f"""
WITH {_ONCE},
d AS (
  SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         arg_max(struct_pack(ts := ts, m := m, t := temperature), struct_pack(a := ts, b := seq)) AS l,
         CAST(trunc(min(m)) AS BIGINT) AS day_min, CAST(trunc(max(m)) AS BIGINT) AS day_max,
         CAST(round_even(avg(m), 0) AS BIGINT) AS day_avg
  FROM r GROUP BY ALL
)
SELECT sensor_id, day, CAST(trunc(l.m) AS BIGINT) AS moisture, CAST(trunc(l.t) AS BIGINT) AS temperature,
       epoch_ms(l.ts) AS ts_ms, day_min, day_max, day_avg
FROM d
"""

LIVE_ROLLUP_SQL = f"""
WITH {_ONCE}
SELECT sensor_id, date_trunc('hour', timezone('UTC', ts)) AS hour_start, count(*) AS rows, count(m) AS n,
       sum(m) AS moisture_sum
FROM r GROUP BY ALL
"""

LIVE_DAILY_ROLLUP_SQL = f"""
WITH {_ONCE}
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows, count(m) AS n, sum(m) AS moisture_sum,
       CAST(trunc(sum(m) / count(m)) AS BIGINT) AS value
FROM r GROUP BY ALL
"""

LIVE_FEED_SUMMARY_SQL = f"""
WITH l AS (
  SELECT feed_id, count(*) AS received, arg_max(struct_pack(ts := ts, v := value), seq) AS x
  FROM feed_points GROUP BY feed_id
)
SELECT feed_id, received, x.ts AS last_ts, coalesce(x.v > 0 AND NOT {sql_is_nan('x.v')}, false) AS last_alert FROM l
"""

LIVE_ALERTS_SQL = f"""
WITH l AS (
  SELECT sensor_id, arg_max(struct_pack(ts := ts, m := {sql_not_nan('moisture')}), struct_pack(a := ts, b := seq)) AS x
  FROM readings GROUP BY sensor_id
),
p AS (
  SELECT l.sensor_id, x.ts AS ts, s.notify, s.notify_below,
         CAST(trunc((1 - CAST(CAST(CAST((trunc(x.m) - raw_min) AS DOUBLE) / NULLIF(raw_max - raw_min, 0) AS FLOAT) AS DOUBLE)) * 100) AS INTEGER) AS percent
  FROM l JOIN sensors s USING (sensor_id)
)
SELECT sensor_id, ts, percent, coalesce(notify AND percent < notify_below, false) AS active,
       CASE WHEN coalesce(notify AND percent < notify_below, false) THEN 'Moisture low: ' || CAST(percent AS VARCHAR) || '%' END AS message
FROM p
"""


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
LIVE_FEED_SUMMARY_SQL = utc_wall(LIVE_FEED_SUMMARY_SQL, "last_ts")
LIVE_ALERTS_SQL = utc_wall(LIVE_ALERTS_SQL, "ts")
