"""Series operators for charts and replay: projections, tails, extents, ordering.

A series is a sensor's readings or a dashboard feed's points.  Order-dependent
operators (monotonic acceptance, receive counters) run through
``loam.operators.ordered`` so a busy series spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.instants import instant, seconds, ts_lit
from loam.functions.scalars import floor_div
from loam.functions.timefmt import replay_line
from loam.operators.dedup import once_per_message, once_per_point, once_per_reading
from loam.operators.ordered import SEQ_BUCKET, max_before, row_numbers, seq_bucket

POINT_COLUMNS = ["feed_id", "seq", "ts", "value"]


def shape_readings(samples: DataFrame) -> DataFrame:
    """The reading record as the device publishes it.

    Millisecond sample time, moisture and temperature as doubles, and
    ``value`` defaulting to -1 (most firmware sends no value).
    """
    value = F.coalesce(F.col("value").cast("double"), F.lit(-1.0)) if "value" in samples.columns else F.lit(-1.0)
    return samples.select(
        "sensor_id",
        "seq",
        F.timestamp_millis(F.unix_millis("ts")).alias("ts"),
        value.alias("value"),
        F.col("moisture").cast("double").alias("moisture"),
        F.col("temperature").cast("double").alias("temperature"),
    )


def newest_first(report: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """A report ordered by key, newest bucket first (a final, global sort)."""
    return report.orderBy(*keys, F.col(bucket).desc())


def select_metric(readings: DataFrame, metrics: Sequence[str] = ("moisture", "temperature")) -> DataFrame:
    """Long (sensor, seq, metric, ts, value) rows; NULL and NaN values are left out."""
    metrics = list(metrics)
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", *metrics))
    long = once.unpivot(["sensor_id", "seq", "ts"], metrics, "metric", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).select("sensor_id", "seq", "metric", "ts", "value")


def merge_feeds(points: DataFrame, readings: DataFrame, sensor_prefix: str = "sensor_") -> DataFrame:
    """Dashboard feeds and every sensor's moisture series on one timeline, copies kept."""
    feeds = points.select(*POINT_COLUMNS, F.lit("feed").alias("source"))
    sensors = readings.select(
        F.concat(F.lit(sensor_prefix), F.col("sensor_id").cast("string")).alias("feed_id"),
        "seq",
        "ts",
        F.col("moisture").alias("value"),
        F.lit("sensor").alias("source"),
    )
    return feeds.unionByName(sensors)


def live_tail(points: DataFrame, as_of: str | datetime, length: str | timedelta = "45 seconds", inclusive: bool = False) -> DataFrame:
    """Points a live chart still shows: newer than ``as_of - length``, with no upper bound."""
    lo = ts_lit(instant(as_of) - seconds(length))
    kept = points.where(F.col("ts") >= lo) if inclusive else points.where(F.col("ts") > lo)
    return once_per_point(kept.select(*POINT_COLUMNS))


def feed_extents(points: DataFrame, as_of: str | datetime, length: str | timedelta = "45 seconds") -> DataFrame:
    """Least and greatest non-NaN value per feed over the live tail."""
    tail = live_tail(points, as_of, length).where(~F.isnan("value"))
    return tail.groupBy("feed_id").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def global_extent(extents: DataFrame, floor: float = -1.0, ceiling: float = 1.0) -> DataFrame:
    """One row: the range across all feeds, widened to include ``[floor, ceiling]``."""
    return extents.agg(
        F.least(F.min("lo"), F.lit(floor)).alias("lo"),
        F.greatest(F.max("hi"), F.lit(ceiling)).alias("hi"),
    )


def running_count(points: DataFrame, key: str = "feed_id", seq_width: int = SEQ_BUCKET) -> DataFrame:
    """Receive counter per stored row: its 1-based position among the series' rows by ``seq``.

    Every stored row counts, copies included; two copies get consecutive numbers.
    """
    rows = points.select(key, "seq", "ts")
    return row_numbers(rows, [key], ["seq"], seq_bucket("seq", seq_width), "received").select(key, "seq", "ts", "received")


def accept_monotonic(points: DataFrame, key: str = "feed_id", columns: Sequence[str] | None = None, seq_width: int = SEQ_BUCKET) -> DataFrame:
    """In arrival order keep only rows newer than every row kept before.

    A row is dropped exactly when some earlier row has a ts at or after its
    own: dropped rows never exceed the greatest kept ts, so the greatest ts
    of the kept rows before a row equals the greatest ts of all rows before
    it.  That turns the sequential rule into a running maximum.
    """
    columns = list(columns or [key, "seq", "ts", "value"])
    once = once_per_message(points.select(*columns), (key, "seq"))
    marked = max_before(once, [key], ["seq"], seq_bucket("seq", seq_width), "ts", "_prev_max")
    return marked.where(F.col("_prev_max").isNull() | (F.col("ts") > F.col("_prev_max"))).select(*columns)


def last_n(df: DataFrame, n: int = 100, key: str = "feed_id") -> DataFrame:
    """The ``n`` rows with the greatest seq per series.

    Planned with a per-partition group limit before the shuffle, so a busy
    series ships at most ``n`` rows from each input split.
    """
    w = Window.partitionBy(key).orderBy(F.col("seq").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def replay_pages(points: DataFrame, feed: str, start: str | datetime, end: str | datetime, page: str | timedelta = "11 seconds") -> DataFrame:
    """A stored feed over ``[start, end]`` cut into consecutive pages of printable lines.

    ``page`` numbers pages from ``start``; ``pos`` numbers rows inside a page
    by (ts, seq).  Pages are half-open, so no row falls between two pages.
    """
    start_i, end_i = instant(start), instant(end)
    page_us = int(seconds(page) / timedelta(microseconds=1))
    start_us = int(start_i.timestamp()) * 1_000_000 + start_i.microsecond
    kept = points.where((F.col("feed_id") == feed) & F.col("ts").between(ts_lit(start_i), ts_lit(end_i)))
    once = once_per_point(kept.select(*POINT_COLUMNS))
    paged = once.withColumn("page", floor_div(F.unix_micros("ts") - F.lit(start_us), page_us))
    w = Window.partitionBy("page").orderBy("ts", "seq")
    return paged.select(
        "page",
        F.row_number().over(w).cast("int").alias("pos"),
        "seq",
        "ts",
        replay_line("ts", "value").alias("line"),
    )
