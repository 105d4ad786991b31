"""Near-halves, window grids off the slide, and keys that end in a line break; all inputs are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from loam.functions.scalars import clamp_threshold
from loam.operators.windows import fill_empty_windows


def test_rounding_follows_the_stored_value(spark):
    values = [1.005, 1.125, -1.125, 2.675, 0.375, 0.3, -0.01, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", clamp_threshold("v", F.lit(-5.0), F.lit(5.0)).alias("r")).collect()
    assert {r.v: r.r for r in rows} == {1.005: 1.0, 1.125: 1.13, -1.125: -1.13, 2.675: 2.67, 0.375: 0.38, 0.3: 0.3, -0.01: -0.01, 0.0: 0.0}


def test_windows_of_a_range_that_starts_between_slides(spark):
    points = spark.createDataFrame([("a", 1, datetime(2026, 3, 2, 0, 0, 5), 2.0)], "feed_id string, seq long, ts timestamp, value double")
    rows = fill_empty_windows(points, "2026-03-02 00:00:01", "2026-03-02 00:00:09").orderBy("window_start").collect()
    assert [(r.window_start.second, r.value) for r in rows] == [(2, 2.0), (4, 2.0), (6, 0.0), (8, 0.0)]
