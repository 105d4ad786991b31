"""Chart and replay jobs over feed points and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import series as ops
from loam.plans.common import REPORT_AS_OF, prepare, sql_is_nan, table, utc_wall

# A live chart keeps this much history.
LIVE_TAIL = "45 seconds"
# Replay sample: the busiest feed over six hours of the sample fortnight.
REPLAY_FEED = "canopy_main"
REPLAY_START = "2026-03-10 00:00:00"
REPLAY_END = "2026-03-10 06:00:00"


def select_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as a long (sensor, metric, time, value) table of moisture and temperature."""
    prepare(spark)
    return ops.select_metric(table(spark, folder, "readings"))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds and sensors' moisture series on one timeline, tagged by source."""
    prepare(spark)
    return ops.merge_feeds(table(spark, folder, "feed_points"), table(spark, folder, "readings"))


def live_tail(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Points a live chart shows at ``as_of``."""
    prepare(spark)
    return ops.live_tail(table(spark, folder, "feed_points"), as_of, LIVE_TAIL)


def feed_extents(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per feed the value range of the live tail."""
    prepare(spark)
    return ops.feed_extents(table(spark, folder, "feed_points"), as_of, LIVE_TAIL)


def global_extent(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The chart's shared range across all feeds, at least [-1, 1]."""
    prepare(spark)
    return ops.global_extent(ops.feed_extents(table(spark, folder, "feed_points"), as_of, LIVE_TAIL))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed the receive counter at every stored message."""
    prepare(spark)
    return ops.running_count(table(spark, folder, "feed_points"))


def accept_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed the points newer than every point accepted before them."""
    prepare(spark)
    return ops.accept_monotonic(table(spark, folder, "feed_points"))


def last_n_points(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Per feed the last ``n`` accepted points."""
    prepare(spark)
    return ops.last_n(ops.accept_monotonic(table(spark, folder, "feed_points")), n)


def replay_history(spark: SparkSession, folder: str, feed: str = REPLAY_FEED, start: str = REPLAY_START, end: str = REPLAY_END) -> DataFrame:
    """A stored feed replayed as 11-second pages of printable lines."""
    prepare(spark)
    return ops.replay_pages(table(spark, folder, "feed_points"), feed, start, end)


_POINTS_ONCE = "points_once AS (SELECT DISTINCT ON (feed_id, seq) feed_id, seq, ts, value FROM feed_points)"

SELECT_METRIC_SQL = f"""
WITH r AS (SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, moisture, temperature FROM readings)
SELECT sensor_id, seq, 'moisture' AS metric, ts, moisture AS value FROM r
WHERE moisture IS NOT NULL AND NOT {sql_is_nan('moisture')}
UNION ALL
SELECT sensor_id, seq, 'temperature' AS metric, ts, temperature AS value FROM r
WHERE temperature IS NOT NULL AND NOT {sql_is_nan('temperature')}
"""

MERGE_FEEDS_SQL = """
SELECT feed_id, seq, ts, value, 'feed' AS source FROM feed_points
UNION ALL
SELECT 'sensor_' || CAST(sensor_id AS VARCHAR), seq, ts, moisture, 'sensor' FROM readings
"""

LIVE_TAIL_SQL = f"""
WITH {_POINTS_ONCE}
SELECT feed_id, seq, ts, value FROM points_once WHERE ts > TIMESTAMPTZ '2026-03-15 18:29:15+00'
"""

FEED_EXTENTS_SQL = f"""
WITH {_POINTS_ONCE}
SELECT feed_id, min(value) AS lo, max(value) AS hi FROM points_once
WHERE ts > TIMESTAMPTZ '2026-03-15 18:29:15+00' AND NOT {sql_is_nan('value')}
GROUP BY feed_id
"""

GLOBAL_EXTENT_SQL = f"""
WITH e AS ({FEED_EXTENTS_SQL})
SELECT least(coalesce(min(lo), -1), -1) AS lo, greatest(coalesce(max(hi), 1), 1) AS hi FROM e
"""

RUNNING_COUNT_SQL = """
SELECT feed_id, seq, ts, row_number() OVER (PARTITION BY feed_id ORDER BY seq) AS received FROM feed_points
"""

ACCEPT_MONOTONIC_SQL = f"""
WITH {_POINTS_ONCE},
m AS (
  SELECT *, max(ts) OVER (PARTITION BY feed_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM points_once
)
SELECT feed_id, seq, ts, value FROM m WHERE prev IS NULL OR ts > prev
"""

LAST_N_POINTS_SQL = f"""
WITH a AS ({ACCEPT_MONOTONIC_SQL})
SELECT feed_id, seq, ts, value FROM a
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY seq DESC) <= 100
"""

REPLAY_HISTORY_SQL = f"""
WITH {_POINTS_ONCE},
k AS (
  SELECT *, timezone('UTC', ts) AS lt,
         CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-10 00:00:00+00')) / 11000000) AS BIGINT) AS page
  FROM points_once
  WHERE feed_id = 'canopy_main'
    AND ts BETWEEN TIMESTAMPTZ '2026-03-10 00:00:00+00' AND TIMESTAMPTZ '2026-03-10 06:00:00+00'
)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY ts, seq) AS INTEGER) AS pos, seq, ts,
       CASE WHEN {sql_is_nan('value')} THEN NULL ELSE
         '[' || CASE WHEN epoch_ms(ts) % 1000 <> 0 THEN strftime(lt, '%Y-%m-%dT%H:%M:%S.%g')
                     WHEN second(lt) <> 0 THEN strftime(lt, '%Y-%m-%dT%H:%M:%S')
                     ELSE strftime(lt, '%Y-%m-%dT%H:%M') END
         || '] ' || CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR) END AS line
FROM k
"""


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The reading archive with each delivered message once: every day's files are replaced by compacted ones."""
    from loam.session import run_folder
    from loam.sources import archive

    prepare(spark)
    path = run_folder(spark, "compact_archive")
    archive.append_delivery(table(spark, folder, "readings").select(*archive.READING_COLUMNS), path)
    archive.compact_days(spark, path)
    return archive.read_archive(spark, path)


COMPACT_ARCHIVE_SQL = "SELECT DISTINCT ON (sensor_id, seq) sensor_id, seq, ts, value, moisture, temperature FROM readings"


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
SELECT_METRIC_SQL = utc_wall(SELECT_METRIC_SQL, "ts")
MERGE_FEEDS_SQL = utc_wall(MERGE_FEEDS_SQL, "ts")
LIVE_TAIL_SQL = utc_wall(LIVE_TAIL_SQL, "ts")
RUNNING_COUNT_SQL = utc_wall(RUNNING_COUNT_SQL, "ts")
ACCEPT_MONOTONIC_SQL = utc_wall(ACCEPT_MONOTONIC_SQL, "ts")
LAST_N_POINTS_SQL = utc_wall(LAST_N_POINTS_SQL, "ts")
REPLAY_HISTORY_SQL = utc_wall(REPLAY_HISTORY_SQL, "ts")
COMPACT_ARCHIVE_SQL = utc_wall(COMPACT_ARCHIVE_SQL, "ts")
