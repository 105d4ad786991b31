"""Sliding-window jobs over stored feed points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import windows as ops
from loam.plans.common import prepare, sql_not_nan, table, utc_wall

# Bounded range for the gap-filled moving average: one hour of the sample.
FILL_START = "2026-03-15 00:00:00"
FILL_END = "2026-03-15 01:00:00"
# Feeds joined window by window: the busiest feed and a regular one.
PAIR_A = "canopy_main"
PAIR_B = "ridge_00_000"


def sliding_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed mean value and latest time in 4 s windows sliding by 2 s."""
    prepare(spark)
    return ops.sliding_mean(table(spark, folder, "feed_points"))


def sliding_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed sum of values in 4 s windows sliding by 2 s."""
    prepare(spark)
    return ops.sliding_sum(table(spark, folder, "feed_points"))


def sliding_mean_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed mean value per window, stamped with the last arrival's time."""
    prepare(spark)
    return ops.sliding_mean_last(table(spark, folder, "feed_points"))


def fill_empty_windows(spark: SparkSession, folder: str, start: str = FILL_START, end: str = FILL_END) -> DataFrame:
    """Per feed the moving average over a bounded range with every window present."""
    prepare(spark)
    return ops.fill_empty_windows(table(spark, folder, "feed_points"), start, end)


def windowed_pair_sum(spark: SparkSession, folder: str, a: str = PAIR_A, b: str = PAIR_B) -> DataFrame:
    """Sums of every pair of points of two feeds that share a window."""
    prepare(spark)
    return ops.windowed_pair_sum(table(spark, folder, "feed_points"), a, b)


_WINDOWED = f"""
p AS (SELECT DISTINCT ON (feed_id, seq) feed_id, seq, ts, value, {sql_not_nan('value')} AS v FROM feed_points),
w AS (
  SELECT p.*, make_timestamp(CAST((floor(epoch_us(ts) / 2000000) - o) * 2000000 AS BIGINT)) AS window_start
  FROM p, (VALUES (0), (1)) t(o)
)"""

SLIDING_MEAN_SQL = f"""
WITH {_WINDOWED}
SELECT feed_id, window_start, window_start + INTERVAL 4 SECOND AS window_end, avg(v) AS value, max(ts) AS ts,
       count(*) AS n
FROM w GROUP BY feed_id, window_start
"""

SLIDING_SUM_SQL = f"""
WITH {_WINDOWED}
SELECT feed_id, window_start, window_start + INTERVAL 4 SECOND AS ts, sum(v) AS total
FROM w GROUP BY feed_id, window_start
"""

SLIDING_MEAN_LAST_SQL = f"""
WITH {_WINDOWED}
SELECT feed_id, window_start, window_start + INTERVAL 4 SECOND AS window_end, avg(v) AS value, arg_max(ts, seq) AS ts
FROM w GROUP BY feed_id, window_start
"""

FILL_EMPTY_WINDOWS_SQL = f"""
WITH {_WINDOWED},
s AS (
  SELECT feed_id, window_start, avg(v) AS value, epoch_ms(max(ts)) AS ts_ms, count(*) AS n
  FROM w GROUP BY feed_id, window_start
),
g AS (
  SELECT f.feed_id, TIMESTAMP '2026-03-15 00:00:00' + to_seconds(2 * k) AS window_start
  FROM (SELECT DISTINCT feed_id FROM feed_points) f, range(0, 1800) r(k)
)
SELECT g.feed_id, g.window_start, g.window_start + INTERVAL 4 SECOND AS window_end,
       CASE WHEN s.n IS NULL THEN 0.0 ELSE s.value END AS value,
       coalesce(s.ts_ms, 0) AS ts_ms, coalesce(s.n, 0) AS n
FROM g LEFT JOIN s USING (feed_id, window_start)
"""

WINDOWED_PAIR_SUM_SQL = f"""
WITH {_WINDOWED}
SELECT a.window_start, a.window_start + INTERVAL 4 SECOND AS ts, a.seq AS a_seq, b.seq AS b_seq, a.v + b.v AS value
FROM w a JOIN w b ON a.window_start = b.window_start
WHERE a.feed_id = 'canopy_main' AND b.feed_id = 'ridge_00_000'
"""


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
SLIDING_MEAN_SQL = utc_wall(SLIDING_MEAN_SQL, "ts")
SLIDING_MEAN_LAST_SQL = utc_wall(SLIDING_MEAN_LAST_SQL, "ts")
