"""Live jobs on tables whose files arrive out of time order, with a restart between them."""

import math
import os
import shutil

import pytest
from conftest import norm_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from loam.operators import alerts, logs, series
from loam.operators.status import status_changes
from loam.plans import live
from loam.sources import views
from loam.streaming import feeds, live as aggregates

FILES = 5
ORDERS = {"newest first": [5, 4, 3, 2, 1], "mixed": [3, 5, 1, 4, 2]}


def archived(messages):
    rows = feeds.archive_rows(feeds.classify_readings(messages.dropDuplicates(["topic", "partition", "offset"])))
    return rows.select(*feeds.ARCHIVE_COLUMNS)


JOBS = {
    "snapshot": (live.live_snapshot, "readings", "ts", aggregates.snapshot_updates),
    "hourly rollup": (live.live_rollup, "readings", "ts", aggregates.hourly_rollup_updates),
    "daily rollup": (live.live_daily_rollup, "readings", "ts", aggregates.daily_rollup_updates),
    "archive": (live.archive_readings, "feed_messages", "timestamp", archived),
    "moving average": (live.moving_average_feed, "feed_messages", "timestamp", lambda m: feeds.moving_average(feeds.moving_average_parts(m))),
    "sensor status": (live.live_sensor_status, "heartbeats", "ts", status_changes),
    "monotonic readings": (live.live_monotonic_readings, "readings", "ts", lambda r: series.accept_monotonic(r, "sensor_id", ["sensor_id", "seq", "ts", "moisture", "temperature"])),
    "waterings": (live.live_admit_waterings, "device_commands", "ts", lambda c: logs.admit_waterings(logs.watering_requests(c))),
}


@pytest.fixture(scope="module")
def timed_files(spark, data_root, tmp_path_factory):
    """Each table cut by time into files, of which number 1 is the oldest."""
    out = tmp_path_factory.mktemp("timed")
    for name, time in {(job[1], job[2]) for job in JOBS.values()}:
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        cut = table.withColumn("_file", F.ntile(FILES).over(Window.orderBy(time))).persist()
        for number in range(1, FILES + 1):
            cut.where(F.col("_file") == number).drop("_file").coalesce(1).write.parquet(str(out / name / str(number)))
        cut.unpersist()
    return out


def arrive(source, table, numbers, start):
    """Put files in place with rising times of change, which is the order in which a stream takes them."""
    os.makedirs(table, exist_ok=True)
    for place, number in enumerate(numbers, start):
        [part] = (source / str(number)).glob("*.parquet")
        target = os.path.join(table, f"{place}.parquet")
        shutil.copy(part, target)
        os.utime(target, (1_700_000_000 + 10 * place,) * 2)


@pytest.mark.parametrize("order", ORDERS)
@pytest.mark.parametrize("name", JOBS)
def test_no_row_is_too_late(spark, data_root, timed_files, tmp_path, name, order):
    job, table, _, batch = JOBS[name]
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    arrive(timed_files / table, f"{folder}/{table}.parquet", ORDERS[order][:3], 0)
    job(spark, folder, 1, run)
    arrive(timed_files / table, f"{folder}/{table}.parquet", ORDERS[order][3:], 3)
    got = job(spark, folder, 1, run)
    want = batch(spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet"))
    assert norm_rows(spark_rows(got.select(*want.columns))) == norm_rows(spark_rows(want))


@pytest.mark.parametrize("late", ["feed_points", "thresholds"])
def test_points_and_thresholds_may_come_in_any_order(spark, data_root, tmp_path, late):
    folder, run, sample = str(tmp_path / "tables"), str(tmp_path / "run"), f"{data_root}/sf0.001"
    tables = {name: spark.read.parquet(f"{sample}/{name}.parquet") for name in ("feed_points", "thresholds")}
    for after, half in ((True, "ts >= '2026-03-09'"), (False, "ts < '2026-03-09'")):
        for name, table in tables.items():
            if name == late or after:
                (table.where(half) if name == late else table).write.mode("append").parquet(f"{folder}/{name}.parquet")
        found = live.live_feed_alerts(spark, folder, 1, run)
    assert norm_rows(spark_rows(found)) == norm_rows(spark_rows(alerts.alerts_asof(*tables.values())))


def test_published_windows_stay_true_after_late_messages(spark, timed_files, tmp_path):
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    table = f"{folder}/feed_messages.parquet"
    messages = spark.read.parquet(*(str(timed_files / "feed_messages" / str(number)) for number in range(1, FILES + 1)))
    # Made up: a late second message in each window, with the body of the topic's message before it.
    body = F.lag("value").over(Window.partitionBy("topic").orderBy("offset"))
    for sent in (messages, messages.withColumn("value", body).withColumn("offset", F.col("offset") + 1_000_000)):
        sent.write.mode("append").parquet(table)
        averages = live.moving_average_feed(spark, folder, 1, run)
    outbox = spark.read.parquet(f"{run}/outbox")
    keys = ["topic", "window_start"]
    newest = outbox.groupBy(*keys).agg(F.max_by("value", "batch_id").alias("value"))
    expected = feeds.derived_messages(averages)
    assert norm_rows(spark_rows(newest)) == norm_rows(spark_rows(expected.select(*keys, "value")))
    assert outbox.groupBy(*keys).count().where("count > 1").count() > 0
    assert outbox.groupBy(*keys, "value").count().where("count > 1").count() == 0


def test_withdrawn_waterings_leave_the_event_log(spark, tmp_path):
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")

    def request(seq, second):
        rows = spark.sql(f"SELECT 1L AS sensor_id, {seq}L AS seq, timestamp'2026-03-02 00:00:{second}' AS ts, 'qv7RW30' AS raw")
        rows.write.mode("append").parquet(f"{folder}/device_commands.parquet")
        live.live_admit_waterings(spark, folder, run=run)
        return [row.request_seq for row in views.read_view(spark, f"{run}/events").collect()]

    assert request(2, "20") == [2]
    assert request(1, "10") == [1]


def test_status_as_of_leaves_out_what_has_not_happened(spark, tmp_path):
    rows = spark.sql("SELECT 1L AS sensor_id, id AS seq, timestamp'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, 5 * id) AS ts, 'OK' AS status FROM range(4)")
    rows.write.parquet(str(tmp_path / "heartbeats.parquet"))
    job = live.live_sensor_status(spark, str(tmp_path), run=str(tmp_path / "run"), as_of="2026-03-02 00:00:20")
    assert [row["cause"] for row in job.collect()] == ["heartbeat"]
