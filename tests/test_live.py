"""Live jobs: final results against SQL, and parity across micro-batch splits and restarts."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from conftest import duck_rows, norm_rows, spark_rows

from loam.plans import live, live_sql

TABLES = ["readings", "sensors", "feed_points"]

CASES = [
    (live.live_snapshot, live_sql.LIVE_SNAPSHOT_SQL),
    (live.live_rollup, live_sql.LIVE_ROLLUP_SQL),
    (live.live_daily_rollup, live_sql.LIVE_DAILY_ROLLUP_SQL),
    (live.live_feed_summary, live_sql.LIVE_FEED_SUMMARY_SQL),
    (live.live_alerts, live_sql.LIVE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_live_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    got = norm_rows(spark_rows(job(spark, folder)))
    want = norm_rows(duck_rows(sql, folder, TABLES))
    assert got == want


@pytest.fixture(scope="module")
def split_folder(spark, data_root):
    """The sf0.01 tables cut into several files in stored (arrival) order, one micro-batch per file."""
    out = tempfile.mkdtemp(prefix="loam-split-")
    for name in ["readings", "feed_points", "sensors", "feed_messages", "heartbeats", "device_commands", "thresholds"]:
        df = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").coalesce(1)
        n = 1 if name == "sensors" else 4
        ordered = df.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_part", F.ntile(n).over(Window.orderBy("_pos")))
        ordered = ordered.cache()
        for i in range(1, n + 1):
            chunk = ordered.where(F.col("_part") == i).orderBy("_pos").drop("_pos", "_part").coalesce(1)
            chunk.write.mode("append").parquet(os.path.join(out, f"{name}.parquet"))
            time.sleep(1.1)
        ordered.unpersist()
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_job_same_over_several_micro_batches(spark, data_root, split_folder, job, sql):
    got = norm_rows(spark_rows(job(spark, split_folder, max_files_per_trigger=1)))
    want = norm_rows(duck_rows(sql, f"{data_root}/sf0.01", TABLES))
    assert got == want


def test_moving_average_matches_batch_and_publishes_frames(spark, data_root, split_folder):
    from loam.functions.frames import decode_frames
    from loam.streaming import feeds as fs

    folder = f"{data_root}/sf0.01"
    batch = fs.moving_average(fs.moving_average_parts(spark.read.parquet(f"{folder}/feed_messages.parquet")))
    want = norm_rows(spark_rows(batch))
    assert norm_rows(spark_rows(live.moving_average_feed(spark, folder))) == want
    assert norm_rows(spark_rows(live.moving_average_feed(spark, split_folder, max_files_per_trigger=1))) == want
    assert all(not r[0].endswith("_avg") for r in want)
    out = decode_frames(fs.derived_messages(batch), "value", prefix="f_")
    for r in out.limit(50).collect():
        assert r["topic"].endswith("_avg") and bytes(r["key"]) == b"0" and r["f_verdict"] == "ok"


def test_archive_readings_restart_adds_nothing(spark, data_root, tmp_path):
    from test_frames import py_decode

    folder = f"{data_root}/odd"
    archive, quarantine, ckpt = str(tmp_path / "a"), str(tmp_path / "q"), str(tmp_path / "c")
    live.start_archive(spark, folder, archive, quarantine, ckpt)
    first = live.read_archive_rows(spark, archive).count()
    live.start_archive(spark, folder, archive, quarantine, ckpt)
    assert live.read_archive_rows(spark, archive).count() == first
    msgs = spark.read.parquet(f"{folder}/feed_messages.parquet").where("topic = 'soil_readings'").collect()
    want, bad = [], 0
    seen = set()
    for m in msgs:
        if (m["partition"], m["offset"]) in seen:
            continue
        seen.add((m["partition"], m["offset"]))
        v = py_decode(bytes(m["value"]) if m["value"] is not None else None)
        key = bytes(m["key"]).decode("latin-1") if m["key"] is not None else ""
        if v[0] == "ok" and v[1] == 11 and key.isascii() and key.isdigit():
            want.append((int(key), m["offset"], v[5], v[2], v[3], v[4]))
        else:
            bad += 1
    got = live.read_archive_rows(spark, archive).select("sensor_id", "seq", "ts", "value", "moisture", "temperature")
    assert norm_rows(spark_rows(got)) == norm_rows(want)
    assert spark.read.parquet(quarantine).count() == bad


def test_archive_schema_evolution():
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from loam.streaming.feeds import merged_archive_schema

    old = StructType([StructField("sensor_id", LongType()), StructField("value", DoubleType())])
    new = StructType([StructField("sensor_id", LongType()), StructField("value", DoubleType()), StructField("ph", DoubleType(), False)])
    merged = merged_archive_schema(old, new)
    assert merged.fieldNames() == ["sensor_id", "value", "ph"] and merged["ph"].nullable
    with pytest.raises(TypeError):
        merged_archive_schema(old, StructType([StructField("value", StringType())]))


@pytest.mark.parametrize("name", ["sliding_mean", "sliding_sum", "sliding_mean_last"])
def test_sliding_windows_stream_like_batch(spark, data_root, split_folder, name, tmp_path):
    from loam.operators import windows as wops
    from loam.sources import views as v
    from loam.sources.tables import stream_table
    from loam.streaming.runner import drain, upsert_writer

    fn = getattr(wops, name)
    run = str(tmp_path / name)
    updates = fn(stream_table(spark, split_folder, "feed_points", 1))
    drain(upsert_writer(updates, lambda df, b: v.upsert_batch(df, b, f"{run}/view")), f"{run}/checkpoint")
    batch = fn(spark.read.parquet(f"{data_root}/sf0.01/feed_points.parquet"))
    got = v.read_latest(spark, f"{run}/view", ["feed_id", "window_start"])
    assert norm_rows(spark_rows(got.select(*batch.columns))) == norm_rows(spark_rows(batch))


def test_archive_same_over_several_micro_batches(spark, data_root, split_folder):
    whole = live.archive_readings(spark, f"{data_root}/sf0.01")
    parts = live.archive_readings(spark, split_folder, max_files_per_trigger=1)
    assert norm_rows(spark_rows(parts)) == norm_rows(spark_rows(whole))
