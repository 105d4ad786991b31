"""Live jobs: streaming queries over the stored tables read as streams.

Each job reads its table with the file stream source, runs its streaming
query until the available input is processed, and returns the published
result read back.  Without ``run`` a job starts fresh in a new folder; with
``run=PATH`` it keeps its checkpoint and views there, so calling it again
resumes where it stopped and processes only what arrived since.
``loam.streaming.runner.start`` runs the same queries continuously with a
2-second trigger.  Checkpoints and outputs live under the shared
checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators import alerts, logs, series
from loam.operators.status import MARKS_SCHEMA, marked_changes
from loam.plans.common import prepare as prepare_batch
from loam.session import run_folder, use_rocksdb_state
from loam.sources import views
from loam.sources.daylog import append_once
from loam.sources.tables import read_table, stream_table
from loam.streaming import feeds as feed_streams
from loam.streaming import live, plants, refresh
from loam.streaming.runner import drain, upsert_writer


# Files taken per micro-batch: bounds each micro-batch.
MAX_FILES_PER_TRIGGER = 64


def prepare(spark: SparkSession) -> None:
    prepare_batch(spark)
    use_rocksdb_state(spark)


def _upsert_run(updates: DataFrame, folder: str, keys: list[str], schema: str) -> DataFrame:
    """Drain changed rows into a view, and return the newest row per key."""
    drain(upsert_writer(updates, lambda df, batch_id: views.upsert_batch(df, batch_id, f"{folder}/view", keys, schema)), f"{folder}/checkpoint")
    return views.read_latest(updates.sparkSession, f"{folder}/view", keys, schema)


def _refresh_run(readings: DataFrame, folder: str, grain: str, compute: Callable[[DataFrame], DataFrame], keys: list[str], schema: str) -> DataFrame:
    """Drain readings into the view of what ``compute`` makes of each sensor's periods, and return the newest row per key."""
    _drain_batches(readings, lambda df, batch_id: refresh.refresh_sensor_periods(df, batch_id, folder, grain, compute, keys, schema), folder)
    return views.read_latest(readings.sparkSession, f"{folder}/view", keys, schema)


def _drain_batches(rows: DataFrame, sink: Callable[[DataFrame, int], None], folder: str) -> None:
    """Hand each micro-batch to ``sink``, computed once however often the sink reads it."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        sink(df, batch_id)
        df.unpersist()

    drain(rows.writeStream.outputMode("append").foreachBatch(write), f"{folder}/checkpoint")


def live_snapshot(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per sensor and UTC day the live snapshot kept current from the reading stream."""
    prepare(spark)
    run = run or run_folder(spark, "live_snapshot")
    return _refresh_run(stream_table(spark, folder, "readings", max_files_per_trigger), run, "day", live.snapshot_updates, ["sensor_id", "day"], live.SNAPSHOT_SCHEMA)


def live_rollup(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per sensor and UTC hour the moisture rollup kept current from the reading stream."""
    prepare(spark)
    run = run or run_folder(spark, "live_rollup")
    return _refresh_run(stream_table(spark, folder, "readings", max_files_per_trigger), run, "hour", live.hourly_rollup_updates, ["sensor_id", "hour_start"], live.HOURLY_ROLLUP_SCHEMA)


def live_daily_rollup(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per sensor and UTC date the moisture rollup kept current from the reading stream."""
    prepare(spark)
    run = run or run_folder(spark, "live_daily_rollup")
    return _refresh_run(stream_table(spark, folder, "readings", max_files_per_trigger), run, "day", live.daily_rollup_updates, ["sensor_id", "day"], live.DAILY_ROLLUP_SCHEMA)


def live_feed_summary(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per feed the received count and last alert flag kept current from the feed stream."""
    prepare(spark)
    run = run or run_folder(spark, "live_feed_summary")
    return _upsert_run(live.feed_summary_updates(stream_table(spark, folder, "feed_points", max_files_per_trigger)), run, ["feed_id"], live.FEED_SUMMARY_SCHEMA)


def live_alerts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per registered sensor the current low-moisture alert from the reading stream."""
    prepare(spark)
    run = run or run_folder(spark, "live_alerts")
    updates = live.alert_updates(stream_table(spark, folder, "readings", max_files_per_trigger), read_table(spark, folder, "sensors"))
    return _upsert_run(updates, run, ["sensor_id"], live.ALERT_SCHEMA)


def moving_average_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per source feed the 4 s / 2 s arrival-time moving average, also published as framed messages.

    Each micro-batch stores what it adds to its windows; readers merge the
    parts, so messages count in whatever order their files arrive.  The
    framed message of a window goes to the outbox when the window has ended,
    and once more if a late message changes it.
    """
    prepare(spark)
    run = run or run_folder(spark, "moving_average_feed")
    messages = stream_table(spark, folder, "feed_messages", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        views.upsert_batch(feed_streams.moving_average_parts(df), batch_id, f"{run}/parts")

    drain(messages.writeStream.outputMode("append").foreachBatch(sink), f"{run}/checkpoint")
    averages = feed_streams.moving_average(_read_batches(spark, f"{run}/parts", feed_streams.AVERAGE_PARTS_SCHEMA))
    publish_windows(averages, f"{run}/outbox")
    return averages


def publish_windows(averages: DataFrame, outbox: str) -> None:
    """Publish the framed messages of ended windows that are new, and again those that late messages have changed.

    Each publication is one ``batch_id`` of the outbox; a window's newest message counts.
    """
    spark = averages.sparkSession
    messages = feed_streams.derived_messages(feed_streams.closed_windows(averages))
    keys, schema = ["topic", "window_start"], "topic string, key binary, value binary, window_start timestamp"
    sent = views.read_latest(spark, outbox, keys, schema)
    changed = messages.join(sent.select(*keys, "value"), [*keys, "value"], "left_anti").select(*messages.columns)
    views.upsert_batch(changed, max(views.numbered_folders(spark, outbox, "batch_id"), default=-1) + 1, outbox, keys, schema)


def archive_readings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """The reading archive built from the broker stream, with bad frames quarantined."""
    prepare(spark)
    run = run or run_folder(spark, "archive_readings")
    archive, quarantine = f"{run}/archive", f"{run}/quarantine"
    start_archive(spark, folder, archive, quarantine, f"{run}/checkpoint", max_files_per_trigger)
    return read_archive_rows(spark, archive)


def read_archive_rows(spark: SparkSession, archive: str) -> DataFrame:
    """The archived readings (``day`` partitions; the micro-batch level is dropped)."""
    return spark.read.option("mergeSchema", "true").parquet(archive).select(*feed_streams.ARCHIVE_COLUMNS)


def start_archive(spark: SparkSession, folder: str, archive: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain the broker table into the day-partitioned archive and the quarantine.

    One query decodes each message once.  Valid rows and rejects go to day
    logs, without those whose (partition, offset) is there already, however
    late a redelivery comes; a micro-batch replayed after a restart replaces
    exactly its own files.  Nothing is lost or repeated.
    """
    classified = feed_streams.classify_readings(stream_table(spark, folder, "feed_messages", max_files_per_trigger))
    feed_streams.check_archive_schema(spark, archive, feed_streams.archive_rows(classified).schema)

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        append_once(feed_streams.archive_rows(df), batch_id, archive, ["partition", "seq"])
        append_once(feed_streams.quarantine_rows(df), batch_id, quarantine, ["partition", "offset"])
        df.unpersist()

    drain(classified.writeStream.outputMode("append").foreachBatch(sink), f"{checkpoint}/archive")


def _append_run(rows: DataFrame, folder: str) -> None:
    """Drain an append-mode stream; each micro-batch lands in its own folder (replays overwrite it)."""
    drain(rows.writeStream.outputMode("append").foreachBatch(lambda df, batch_id: views.upsert_batch(df, batch_id, f"{folder}/out")), f"{folder}/checkpoint")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by the micro-batches of an append-mode job (none yet: empty)."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


PASSED_SCHEMA = "sensor_id bigint, seq bigint, ts timestamp, moisture double, temperature double"


def live_monotonic_readings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Per sensor the readings passed on because they are newer than all passed before.

    A file that comes late can hold readings that were sent early, and these
    decide about later ones.  So the stream only gathers the readings, and
    which of them pass is worked out, in sending order, when the result is read.
    """
    prepare(spark)
    run = run or run_folder(spark, "live_monotonic_readings")
    columns = [column.split()[0] for column in PASSED_SCHEMA.split(", ")]
    _append_run(stream_table(spark, folder, "readings", max_files_per_trigger).select(*columns), run)
    return series.accept_monotonic(_read_batches(spark, f"{run}/out", PASSED_SCHEMA), "sensor_id", columns)


def live_admit_waterings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Valve decisions from the command stream, with the completed waterings published beside them.

    A late request can turn an acceptance into a rejection, so the event log is
    published as a new version, without the waterings that were withdrawn.
    """
    prepare(spark)
    run = run or run_folder(spark, "live_admit_waterings")
    requests = logs.watering_requests(stream_table(spark, folder, "device_commands", max_files_per_trigger))
    _drain_batches(requests, lambda df, batch_id: refresh.refresh_decisions(df, batch_id, run), run)
    decisions = refresh.read_decisions(spark, run)
    views.publish_view(logs.watering_events(decisions), f"{run}/events")
    return decisions


TIMELINE_SCHEMA = "feed_id string, seq bigint, ts timestamp, value double, threshold double"


def live_feed_alerts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Each streamed feed point judged against the threshold in force at its time.

    Points and threshold changes are gathered by one query, whichever comes
    first, and judged when the result is read, so no change is ever too late.
    """
    prepare(spark)
    run = run or run_folder(spark, "live_feed_alerts")
    points, changes = (stream_table(spark, folder, name, max_files_per_trigger) for name in ("feed_points", "thresholds"))
    _append_run(points.select("feed_id", "seq", "ts", "value").unionByName(changes.select("feed_id", "seq", "ts", "threshold"), allowMissingColumns=True), run)
    timeline = _read_batches(spark, f"{run}/out", TIMELINE_SCHEMA)
    is_change = F.col("threshold").isNotNull()
    return alerts.alerts_asof(timeline.where(~is_change), timeline.where(is_change))


def live_sensor_status(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    run: str | None = None,
    timeout_seconds: float = 10.0,
    as_of: str | None = None,
) -> DataFrame:
    """Every status change per sensor from the heartbeat stream, Offline after silence included.

    ``as_of`` leaves out what has not happened by then, such as the Offline of
    a sensor that is still sending; without it the stream counts as ended.
    """
    prepare(spark)
    run = run or run_folder(spark, "live_sensor_status")
    timeout_us = int(timeout_seconds * 1_000_000)
    heartbeats = stream_table(spark, folder, "heartbeats", max_files_per_trigger).select("sensor_id", "seq", "ts", "status")
    _drain_batches(heartbeats, lambda df, batch_id: refresh.refresh_heartbeat_marks(df, batch_id, run, timeout_us), run)
    changes = marked_changes(views.read_latest(spark, f"{run}/marks", ["sensor_id", "seq"], MARKS_SCHEMA), timeout_us)
    return changes if as_of is None else changes.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))


def live_plant_state(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, run: str | None = None) -> DataFrame:
    """Each registered plant's current state from the broker's messages, with archive, quarantine and alerts beside it."""
    prepare(spark)
    run = run or run_folder(spark, "live_plant_state")
    plants.watch_plants(stream_table(spark, folder, "feed_messages", max_files_per_trigger), lambda: read_table(spark, folder, "sensors"), run, once=True)
    return plants.plant_states(spark, run, read_table(spark, folder, "sensors"))
