"""A task's share of the rows stays the same when tables grow."""

import pytest
from pyspark.sql import functions as F

from loam.operators import series
from loam.operators.dedup import once_per_reading
from loam.plans.common import prepare

SIZES = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.autoBroadcastJoinThreshold",
)


@pytest.fixture
def readings(spark):
    """Made-up readings, each stored twice, in a session that takes 64 KB for a large share."""
    prepare(spark)
    previous = {name: spark.conf.get(name) for name in SIZES}
    for name in SIZES:
        spark.conf.set(name, "64k")
    rows = spark.range(200_000).select(
        (F.col("id") % 5).alias("sensor_id"),
        F.col("id").alias("seq"),
        F.timestamp_seconds("id").alias("ts"),
        F.rand(1).alias("moisture"),
        F.rand(2).alias("temperature"),
    )
    yield rows.union(rows)
    for name, size in previous.items():
        spark.conf.set(name, size)


def shares(rows):
    """How many result rows each task has."""
    return [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]


def test_readings_without_copies_are_spread_by_size(spark, readings):
    found = shares(once_per_reading(readings))
    assert sum(found) == 200_000
    assert len(found) > 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) and max(found) < 10_000


def test_metrics_are_spread_by_size(spark, readings):
    found = shares(series.select_metric(readings))
    assert sum(found) == 400_000
    assert len(found) > 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) and max(found) < 20_000


def test_monotonic_readings_are_spread_by_size(spark, readings):
    found = shares(series.accept_monotonic(readings, "sensor_id", ["sensor_id", "seq", "ts", "moisture", "temperature"], seq_width=1000))
    assert sum(found) == 200_000
    assert len(found) > 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) and max(found) < 20_000
