"""A query that runs on reports a silent sensor as Offline without any new row."""

import time

from conftest import spark_rows

from loam.session import use_rocksdb_state
from loam.sources import views
from loam.streaming.runner import start
from loam.streaming.silence import watch_silence

BEATS = "sensor_id bigint, seq bigint, ts timestamp, status string"


def test_silence_is_reported_by_the_clock(spark, tmp_path):
    use_rocksdb_state(spark)
    source, out = str(tmp_path / "heartbeats"), str(tmp_path / "changes")

    def send(*beats):
        rows = ", ".join(f"({sensor}L, {seq}L, timestamp'2026-03-02 00:00:{second:02}', '{status}')" for sensor, seq, second, status in beats)
        spark.sql(f"SELECT * FROM VALUES {rows} AS t(sensor_id, seq, ts, status)").coalesce(1).write.mode("append").parquet(source)

    def changes():
        return sorted((row.sensor_id, row.seq, row.cause, row.status, row.changed_at.second) for row in spark.read.parquet(out).collect())

    send((1, 1, 0, "OK"), (1, 2, 2, "OK"), (2, 1, 1, "low battery"))
    stream = watch_silence(spark.readStream.schema(BEATS).parquet(source), timeout_seconds=5)
    query = start(stream.writeStream.outputMode("append").foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")), str(tmp_path / "checkpoint"), interval="1 second")
    expected = [(1, 1, "heartbeat", "OK", 0), (1, 2, "timeout", "Offline", 7), (2, 1, "heartbeat", "low battery", 1), (2, 1, "timeout", "Offline", 6)]
    try:
        limit = time.time() + 90
        while time.time() < limit and (query.lastProgress is None or changes() != expected):
            assert query.isActive
            time.sleep(1)
        assert changes() == expected
        send((1, 3, 30, "OK"), (1, 1, 0, "OK"))
        while time.time() < limit and len(changes()) < 5:
            time.sleep(1)
        assert (1, 3, "heartbeat", "OK", 30) in changes()
    finally:
        query.stop()


def test_readers_of_a_long_run_open_few_folders(spark, tmp_path):
    path, schema = str(tmp_path / "view"), "k bigint, v bigint"
    for batch_id in range(12):
        rows = spark.range(batch_id, batch_id + 3).selectExpr("id AS k", f"{batch_id}L AS v")
        views.upsert_batch(rows, batch_id, path, ["k"], schema, fold_every=5)
    latest = views.read_latest(spark, path, ["k"], schema)
    assert {k: v for k, v in spark_rows(latest)} == {k: min(k, 11) for k in range(14)}
    assert len({name.rsplit("/", 2)[-2] for name in latest.inputFiles()}) == 3
    earlier = views.read_latest(spark, path, ["k"], schema, before=7)
    assert {k: v for k, v in spark_rows(earlier)} == {k: min(k, 6) for k in range(9)}
