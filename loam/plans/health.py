"""Health jobs: heartbeats, sensor status, feed freshness, services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import health as ops
from loam.operators.status import online_seconds, status_changes
from loam.plans.common import REPORT_AS_OF, prepare, table, utc_wall

SENSOR_TIMEOUT = "10 seconds"
FEED_TIMEOUT = "3 seconds"


def latest_heartbeat(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per sensor the last heartbeat received up to ``as_of``."""
    prepare(spark)
    return ops.latest_heartbeat(table(spark, folder, "heartbeats"), as_of)


def sensor_status(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per registered sensor its status at ``as_of``: fresh status, Offline or Unset."""
    prepare(spark)
    return ops.sensor_status(table(spark, folder, "sensors"), table(spark, folder, "heartbeats"), as_of, SENSOR_TIMEOUT)


def feed_freshness(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per feed whether its newest point is under three seconds old at ``as_of``."""
    prepare(spark)
    return ops.feed_freshness(table(spark, folder, "feed_points"), as_of, FEED_TIMEOUT)


def sensor_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every status change per sensor over the stored heartbeat log, Offline after 10 s of silence."""
    prepare(spark)
    return status_changes(table(spark, folder, "heartbeats"), 10.0)


def sensor_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day the seconds online (heartbeats at most 10 s apart) and heartbeat count."""
    prepare(spark)
    return online_seconds(table(spark, folder, "heartbeats"), 10.0)


def service_status(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per backend service the health decided by its latest check."""
    prepare(spark)
    return ops.service_status(table(spark, folder, "service_checks"), as_of)


_LATEST_HB = """
l AS (
  SELECT sensor_id, arg_max(struct_pack(ts := ts, status := status, f := forwarded_for, r := remote_addr),
                            struct_pack(a := ts, b := seq)) AS h
  FROM heartbeats WHERE ts <= TIMESTAMPTZ '2026-03-15 18:30:00+00' GROUP BY sensor_id
),
hb AS (
  SELECT sensor_id, h.ts AS ts, h.status AS status,
         CASE WHEN h.f IS NOT NULL AND length(h.f) > 0 THEN split_part(h.f, ',', 1) ELSE h.r END AS address
  FROM l
)"""

LATEST_HEARTBEAT_SQL = f"""
WITH {_LATEST_HB}
SELECT sensor_id, ts, status, address FROM hb
"""

SENSOR_STATUS_SQL = f"""
WITH {_LATEST_HB}
SELECT s.sensor_id,
       CASE WHEN hb.ts IS NULL THEN 'Unset'
            WHEN hb.ts > TIMESTAMPTZ '2026-03-15 18:29:50+00' THEN hb.status ELSE 'Offline' END AS status,
       coalesce(hb.address, '0.0.0.0') AS address, hb.ts AS last_seen
FROM sensors s LEFT JOIN hb USING (sensor_id)
"""

FEED_FRESHNESS_SQL = """
SELECT feed_id, max(ts) AS last_ts, max(ts) > TIMESTAMPTZ '2026-03-15 18:29:57+00' AS connected
FROM feed_points WHERE ts <= TIMESTAMPTZ '2026-03-15 18:30:00+00' GROUP BY feed_id
"""

SERVICE_STATUS_SQL = """
WITH l AS (
  SELECT service, arg_max(struct_pack(ts := ts, o := outcome, l := latency_ms), struct_pack(a := ts, b := seq)) AS c
  FROM service_checks WHERE ts <= TIMESTAMPTZ '2026-03-15 18:30:00+00' GROUP BY service
)
SELECT service,
       CASE lower(trim(c.o, E' \\t\\n\\r\\x0B\\x0C')) WHEN 'success' THEN 'OK' WHEN 'timeout' THEN 'DEGRADED' ELSE 'UNAVAILABLE' END AS status,
       c.ts AS checked_at, c.l AS latency_ms
FROM l
"""


SENSOR_UPTIME_SQL = """
WITH h AS (SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, epoch_us(ts) AS s FROM heartbeats),
n AS (SELECT *, lead(s) OVER (PARTITION BY sensor_id ORDER BY s, seq) AS nxt FROM h),
spans AS (SELECT sensor_id, s, s + least(10000000, coalesce(nxt - s, 10000000)) AS e FROM n),
d AS (SELECT *, (CAST(floor(s / 86400000000) AS BIGINT) + 1) * 86400000000 AS midnight FROM spans),
parts AS (
  SELECT sensor_id, CAST(make_timestamp(s) AS DATE) AS day, least(e, midnight) - s AS us, 1 AS hb FROM d
  UNION ALL
  SELECT sensor_id, CAST(make_timestamp(midnight) AS DATE) AS day, e - midnight AS us, 0 AS hb FROM d WHERE e > midnight
)
SELECT sensor_id, day, sum(us) / 1000000.0 AS online_seconds, CAST(sum(hb) AS BIGINT) AS heartbeats FROM parts GROUP BY ALL
"""


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
LATEST_HEARTBEAT_SQL = utc_wall(LATEST_HEARTBEAT_SQL, "ts")
SENSOR_STATUS_SQL = utc_wall(SENSOR_STATUS_SQL, "last_seen")
FEED_FRESHNESS_SQL = utc_wall(FEED_FRESHNESS_SQL, "last_ts")
SERVICE_STATUS_SQL = utc_wall(SERVICE_STATUS_SQL, "checked_at")
