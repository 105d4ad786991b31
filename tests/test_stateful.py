"""Stateful live jobs against their batch forms, in one and in several micro-batches."""

import pytest
from conftest import norm_rows, spark_rows
from test_live import split_folder  # noqa: F401  (shared fixture)

from loam.operators import alerts, logs, series
from loam.operators.status import status_changes
from loam.plans import live


def batch_monotonic(spark, folder):
    r = spark.read.parquet(f"{folder}/readings.parquet")
    return series.accept_monotonic(r, "sensor_id", ["sensor_id", "seq", "ts", "moisture", "temperature"])


def batch_admit(spark, folder):
    return logs.admit_waterings(logs.watering_requests(spark.read.parquet(f"{folder}/device_commands.parquet")))


def batch_alerts(spark, folder):
    return alerts.alerts_asof(spark.read.parquet(f"{folder}/feed_points.parquet"), spark.read.parquet(f"{folder}/thresholds.parquet"))


def batch_status(spark, folder):
    return status_changes(spark.read.parquet(f"{folder}/heartbeats.parquet"))


CASES = [
    (live.live_monotonic_readings, batch_monotonic),
    (live.live_admit_waterings, batch_admit),
    (live.live_feed_alerts, batch_alerts),
    (live.live_sensor_status, batch_status),
]


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_live_equals_batch(spark, data_root, job, batch, which):
    folder = f"{data_root}/{which}"
    assert norm_rows(spark_rows(job(spark, folder))) == norm_rows(spark_rows(batch(spark, folder)))


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_equals_batch_over_micro_batches(spark, data_root, split_folder, job, batch):  # noqa: F811
    got = norm_rows(spark_rows(job(spark, split_folder, max_files_per_trigger=1)))
    assert got == norm_rows(spark_rows(batch(spark, f"{data_root}/sf0.01")))
