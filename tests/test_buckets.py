"""Two-level ordered scans give the same result however finely the series are cut."""

import pytest
from conftest import norm_rows, spark_rows
from pyspark.sql import functions as F

from loam.operators import alerts, logs, series
from loam.operators.ordered import with_time_buckets
from loam.operators.status import status_changes


def same(a, b):
    assert norm_rows(spark_rows(a)) == norm_rows(spark_rows(b))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ["feed_points", "thresholds", "heartbeats", "device_commands", "feed_commands"]}


def test_seq_buckets(tables):
    pts = tables["feed_points"]
    same(series.running_count(pts, seq_width=1000), series.running_count(pts))
    same(series.accept_monotonic(pts, seq_width=1000), series.accept_monotonic(pts))
    classified = logs.classify_feed_commands(tables["feed_commands"])
    same(logs.feed_replies(classified, seq_width=300), logs.feed_replies(classified))


def test_time_buckets(tables):
    pts, thr = tables["feed_points"], tables["thresholds"]
    fine = alerts.alerts_asof(pts, thr, buckets=150)
    same(fine, alerts.alerts_asof(pts, thr))
    judged = alerts.alerts_asof(pts, thr, keep_value=True)
    same(alerts.alert_episodes(judged, buckets=150), alerts.alert_episodes(judged))
    same(status_changes(tables["heartbeats"], buckets=150), status_changes(tables["heartbeats"]))


def test_waterings_are_decided_alike_in_any_number_of_buckets(tables):
    reqs = logs.watering_requests(tables["device_commands"])
    same(logs.admit_waterings(reqs, buckets=150), logs.admit_waterings(reqs, buckets=1))


def test_stray_rows_and_bursts_leave_buckets_even(spark):
    """One row from 1970, a quiet year and a burst within one instant of the same sensor."""
    quiet = spark.range(10_000).selectExpr("1L as sensor_id", "id as seq", "timestamp_seconds(1772000000 + id * 3000) as ts")
    burst = spark.range(10_000, 30_000).selectExpr("1L as sensor_id", "id as seq", "timestamp_seconds(1773000000) as ts")
    stray = spark.range(1).selectExpr("1L as sensor_id", "-1L as seq", "timestamp_seconds(0) as ts")
    cut = with_time_buckets(quiet.union(burst).union(stray), ["sensor_id"], ["ts", "seq"], buckets=30)
    found = cut.groupBy("_tb").agg(F.count("*").alias("n"), F.min(F.struct("ts", "seq")).alias("low"), F.max(F.struct("ts", "seq")).alias("high")).orderBy("_tb").collect()
    assert sum(row.n for row in found) == 30_001
    assert len(found) >= 25 and max(row.n for row in found) < 2_000
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
