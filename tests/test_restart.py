"""Restarting live jobs from their checkpoints: no loss and no double counting."""

import os
import shutil
import tempfile

from conftest import duck_rows, norm_rows, spark_rows
from test_live import split_folder  # noqa: F401  (shared fixture)

from loam.operators import logs
from loam.plans import live, live_sql


def _copy_parts(src_table, dst_table, names):
    os.makedirs(dst_table, exist_ok=True)
    for n in names:
        shutil.copy2(os.path.join(src_table, n), os.path.join(dst_table, n))


def _parts(table):
    files = [f for f in os.listdir(table) if f.endswith(".parquet")]
    return sorted(files, key=lambda f: os.path.getmtime(os.path.join(table, f)))


def test_snapshot_resumes_from_checkpoint(spark, data_root, split_folder):  # noqa: F811
    work = tempfile.mkdtemp(prefix="loam-restart-")
    src = os.path.join(split_folder, "readings.parquet")
    dst = os.path.join(work, "tables", "readings.parquet")
    parts = _parts(src)
    run = os.path.join(work, "run")

    def once():
        return live.live_snapshot(spark, os.path.join(work, "tables"), 1, run)

    _copy_parts(src, dst, parts[:2])
    once()
    _copy_parts(src, dst, parts[2:])
    once()
    got = once()
    want = duck_rows(live_sql.LIVE_SNAPSHOT_SQL, f"{data_root}/sf0.01", ["readings"])
    assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_admission_state_survives_restart(spark, data_root, split_folder):  # noqa: F811
    work = tempfile.mkdtemp(prefix="loam-restart-")
    src = os.path.join(split_folder, "device_commands.parquet")
    dst = os.path.join(work, "tables", "device_commands.parquet")
    parts = _parts(src)
    run = os.path.join(work, "run")

    def once():
        return live.live_admit_waterings(spark, os.path.join(work, "tables"), 1, run)

    _copy_parts(src, dst, parts[:1])
    once()
    _copy_parts(src, dst, parts[1:])
    got = once()
    batch = logs.admit_waterings(logs.watering_requests(spark.read.parquet(f"{data_root}/sf0.01/device_commands.parquet")))
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(batch))


def test_live_job_resumes_in_its_run_folder(spark, data_root, split_folder):  # noqa: F811
    work = tempfile.mkdtemp(prefix="loam-resume-")
    src = os.path.join(split_folder, "feed_points.parquet")
    dst = os.path.join(work, "tables", "feed_points.parquet")
    parts = _parts(src)
    run = os.path.join(work, "run")
    _copy_parts(src, dst, parts[:2])
    first = live.live_feed_summary(spark, os.path.join(work, "tables"), run=run).collect()
    _copy_parts(src, dst, parts[2:])
    final = live.live_feed_summary(spark, os.path.join(work, "tables"), run=run)
    want = duck_rows(live_sql.LIVE_FEED_SUMMARY_SQL, f"{data_root}/sf0.01", ["feed_points"])
    assert norm_rows(spark_rows(final)) == norm_rows(want)
    assert sum(r["received"] for r in first) < sum(r[1] for r in want)
