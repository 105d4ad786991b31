"""Sliding-window statistics over feeds, in batch and in Structured Streaming.

Windows are ``[k * slide, k * slide + size)`` counted from the epoch, so each
point falls in ``size / slide`` windows.  ``window()`` expands each row into
its windows inside the scan stage, and the aggregate runs partial-then-final,
so a busy feed is reduced before the shuffle.  The same functions accept a
streaming DataFrame (with a watermark) and a static one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.instants import instant, seconds, ts_lit
from loam.functions.scalars import nan_to_null
from loam.operators.dedup import once_per_point

SIZE = "4 seconds"
SLIDE = "2 seconds"


def _interval(d: str | timedelta) -> str:
    if isinstance(d, timedelta):
        return f"{int(d / timedelta(microseconds=1))} microseconds"
    return d


def windowed(points: DataFrame, size: str = SIZE, slide: str = SLIDE, time_col: str = "ts") -> Column:
    return F.window(F.col(time_col), _interval(size), _interval(slide))


def sliding_mean(points: DataFrame, size: str = SIZE, slide: str = SLIDE, dedup: bool = True) -> DataFrame:
    """Per feed and window: mean value (NaN as NULL), greatest ts and point count."""
    src = once_per_point(points.select("feed_id", "seq", "ts", "value")) if dedup else points
    agg = src.groupBy("feed_id", windowed(src, size, slide).alias("w")).agg(
        F.avg(nan_to_null("value")).alias("value"),
        F.max("ts").alias("ts"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select("feed_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", "ts", "n")


def sliding_sum(points: DataFrame, size: str = SIZE, slide: str = SLIDE, dedup: bool = True) -> DataFrame:
    """Per feed and window: sum of values (NaN as NULL), stamped with the window end."""
    src = once_per_point(points.select("feed_id", "seq", "ts", "value")) if dedup else points
    agg = src.groupBy("feed_id", windowed(src, size, slide).alias("w")).agg(F.sum(nan_to_null("value")).alias("total"))
    return agg.select("feed_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("ts"), "total")


def sliding_mean_last(points: DataFrame, size: str = SIZE, slide: str = SLIDE, dedup: bool = True) -> DataFrame:
    """Per feed and window: mean value, stamped with the ts of the last point to arrive (greatest seq)."""
    src = once_per_point(points.select("feed_id", "seq", "ts", "value")) if dedup else points
    agg = src.groupBy("feed_id", windowed(src, size, slide).alias("w")).agg(
        F.avg(nan_to_null("value")).alias("value"),
        F.max(F.struct("seq", "ts")).alias("_last"),
    )
    return agg.select("feed_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", F.col("_last.ts").alias("ts"))


def fill_empty_windows(points: DataFrame, start: str | datetime, end: str | datetime, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """The moving average over ``[start, end)`` with every window of every feed present.

    Windows start at multiples of ``slide``; the first is the one at or after
    ``start``.  Empty windows emit value 0, ``ts_ms`` 0 and ``n`` 0.  The window grid is
    generated per feed with ``sequence`` (bounded by the range, not by the
    data), then left-joined to the windows that hold points.
    """
    start_i, end_i = instant(start), instant(end)
    size_d, slide_d = seconds(size), seconds(slide)
    slide_us = int(slide_d / timedelta(microseconds=1))
    first_us = -(-round(start_i.timestamp() * 1_000_000) // slide_us) * slide_us
    n_windows = -(-(round(end_i.timestamp() * 1_000_000) - first_us) // slide_us)
    size_us = int(size_d / timedelta(microseconds=1))
    feeds = points.select("feed_id").distinct()
    grid = feeds.select(
        "feed_id",
        F.explode(F.sequence(F.lit(0), F.lit(n_windows - 1)) if n_windows > 0 else F.array().cast("array<int>")).alias("_k"),
    ).select(
        "feed_id",
        F.timestamp_micros(F.lit(first_us) + F.col("_k").cast("bigint") * F.lit(slide_us)).alias("window_start"),
    )
    grid = grid.withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)))
    lo, hi = ts_lit(start_i), ts_lit(end_i + size_d - slide_d)
    near = points.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    stats = sliding_mean(near, size, slide).where((F.col("window_start") >= lo) & (F.col("window_start") < ts_lit(end_i)))
    joined = grid.join(stats.drop("window_end"), ["feed_id", "window_start"], "left")
    filled = F.col("n").isNull()
    return joined.select(
        "feed_id",
        "window_start",
        "window_end",
        F.when(filled, F.lit(0.0)).otherwise(F.col("value")).alias("value"),
        F.when(filled, F.lit(0)).otherwise(F.unix_millis("ts")).cast("bigint").alias("ts_ms"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def windowed_pair_sum(points: DataFrame, a: str, b: str, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Every pair of an ``a`` point and a ``b`` point sharing a window, with the sum of their values.

    Both sides are exploded into their windows and equi-joined on the window
    start; the output is by definition one row per pair and window, so its
    size is the product of the two feeds' points per window.
    """
    src = once_per_point(points.where(F.col("feed_id").isin(a, b)).select("feed_id", "seq", "ts", "value"))
    w = windowed(src, size, slide)
    left = src.where(F.col("feed_id") == a).select(w["start"].alias("window_start"), w["end"].alias("window_end"), F.col("seq").alias("a_seq"), F.col("value").alias("a_value"))
    right = src.where(F.col("feed_id") == b).select(w["start"].alias("window_start"), F.col("seq").alias("b_seq"), F.col("value").alias("b_value"))
    pairs = left.join(right, "window_start")
    return pairs.select(
        "window_start",
        F.col("window_end").alias("ts"),
        "a_seq",
        "b_seq",
        (nan_to_null("a_value") + nan_to_null("b_value")).alias("value"),
    )
