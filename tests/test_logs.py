"""Log jobs against SQL statements and brute-force replays on hand-made rows."""

import random
from datetime import timedelta

import pytest
from conftest import duck_rows, norm_rows, spark_rows, utc

from loam.operators import logs as ops
from loam.operators.feeds import json_points
from loam.plans import logs
from loam.session import tune

TABLES = ["probe_dumps", "device_commands", "feed_commands", "device_events", "event_types"]

CASES = [
    (logs.probe_temperatures, logs.PROBE_TEMPERATURES_SQL),
    (logs.classify_device_commands, logs.CLASSIFY_DEVICE_COMMANDS_SQL),
    (logs.classify_feed_commands, logs.CLASSIFY_FEED_COMMANDS_SQL),
    (logs.feed_control_states, logs.FEED_CONTROL_STATES_SQL),
    (logs.feed_state_replies, logs.FEED_STATE_REPLIES_SQL),
    (logs.event_validation, logs.EVENT_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    got = norm_rows(spark_rows(job(spark, folder)))
    want = norm_rows(duck_rows(sql, folder, TABLES))
    assert got == want


# Made-up payloads: text after the object, brackets that close the parser's own, and repeated members.
PAYLOADS = [
    ('{"command": "startProducer", "feedId": "a"}', "start"),
    (' {"command": "startProducer", "feedId": "a", "x": 1, "x": 2}\n', "start"),
    ('{"command": "startProducer", "feedId": "a"} {"x": 1}', "invalid"),
    ('{"command": "startProducer", "feedId": "a"}, {"x": 1}', "invalid"),
    ('{"command": "startProducer", "feedId": "a"}] [{"x": 1}', "invalid"),
    ('{"command": "startProducer", "feedId": "a"}} {"x": {"y": 1}', "invalid"),
    ('[{"command": "startProducer", "feedId": "a"}]', "invalid"),
    ("", "invalid"),
    (None, "invalid"),
]


def test_payloads_are_exactly_one_object(spark):
    tune(spark)
    commands = spark.createDataFrame([(k, None, payload) for k, (payload, _) in enumerate(PAYLOADS)], "seq long, ts timestamp, payload string")
    assert [row.kind for row in ops.classify_feed_commands(commands).orderBy("seq").collect()] == [kind for _, kind in PAYLOADS]
    points = [('{"value": 1.5, "timestamp": 7, "x": 1, "x": 2}', 1), ('{"value": 1.5, "timestamp": 7} {}', 0)]
    for text, n in points:
        message = spark.createDataFrame([("f", 0, 0, text.encode())], "topic string, partition int, offset long, value binary")
        assert json_points(message).count() == n


def brute_admit(rows):
    """Reference replay of the valve: one request at a time per sensor."""
    out = []
    by_sensor = {}
    for r in rows:
        by_sensor.setdefault(r[0], []).append(r)
    for sensor, reqs in by_sensor.items():
        busy = None
        for s, seq, ts, secs in sorted(reqs, key=lambda r: (r[2], r[1])):
            if busy is None or ts >= busy:
                busy = ts + timedelta(seconds=secs)
                out.append((s, seq, ts, secs, True, busy))
            else:
                out.append((s, seq, ts, secs, False, None))
    return out


def test_admit_waterings_hand_rows(spark):
    t0 = utc(2018, 7, 10)
    rows = [(1, 1, t0, 5), (1, 2, t0 + timedelta(seconds=3), 10), (1, 3, t0 + timedelta(seconds=5), 2), (1, 4, t0 + timedelta(seconds=6), 1)]
    # Same instant, zero duration, and an out-of-order arrival on a second sensor.
    rows += [(2, 9, t0, 0), (2, 8, t0, 0), (2, 7, t0 + timedelta(seconds=1), 3), (2, 10, t0 + timedelta(seconds=4), 1)]
    df = spark.createDataFrame(rows, "sensor_id bigint, seq bigint, ts timestamp, seconds int")
    got = norm_rows(spark_rows(ops.admit_waterings(df)))
    assert got == norm_rows(brute_admit(rows))
    assert norm_rows(spark_rows(ops.admit_waterings(df, buckets=8))) == got
    first = {r[1]: r[4] for r in got if r[0] == 1}
    assert first == {1: True, 2: False, 3: True, 4: False}


def test_admit_waterings_matches_replay_on_tables(spark, data_root):
    for which in ["sf0.01", "odd"]:
        folder = f"{data_root}/{which}"
        reqs = ops.watering_requests(spark.read.parquet(f"{folder}/device_commands.parquet"))
        rows = [tuple(r) for r in reqs.collect()]
        got = norm_rows(spark_rows(logs.admit_waterings(spark, folder)))
        assert got == norm_rows(brute_admit(rows))
        assert norm_rows(spark_rows(ops.admit_waterings(reqs, buckets=100))) == got


def test_long_overlaps_are_decided_across_small_batches(spark):
    """Requests that keep overlapping form one piece, which reaches the valve's state in many batches."""
    draw = random.Random(3)
    t0 = utc(2018, 7, 10)
    rows = [(sensor, seq, t0 + timedelta(seconds=draw.randrange(900 * sensor)), draw.randrange(40)) for sensor in (1, 2, 9) for seq in range(600)]
    df = spark.createDataFrame(rows, "sensor_id bigint, seq bigint, ts timestamp, seconds int")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        got = norm_rows(spark_rows(ops.admit_waterings(df, buckets=12)))
    finally:
        spark.conf.set(batch, before)
    assert got == norm_rows(brute_admit(rows))


def test_watering_event_ids_are_stable_and_unique(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = logs.watering_event_log(spark, folder)
    rows = a.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    again = {(r["sensor_id"], r["request_seq"]): r["id"] for r in logs.watering_event_log(spark, folder).collect()}
    assert again == {(r["sensor_id"], r["request_seq"]): r["id"] for r in rows}
    assert all(r["event_type_id"] == 1 and r["outcome"] == "OK" for r in rows)


def test_probe_dump_edge_cases(spark):
    # Dumps made up for the test: verdicts, CRLF, missing and bad readings.
    rows = [
        (1, 1, utc(2018, 7, 10), "crc=aa YES\n00 t=23125"),
        (1, 2, utc(2018, 7, 10), "crc=aa NO\n00 t=23125"),
        (1, 3, utc(2018, 7, 10), "crc=aa YES"),
        (1, 4, utc(2018, 7, 10), "crc=aa YES\r\n00 t=-1500\r\n"),
        (1, 5, utc(2018, 7, 10), "crc=aa YES\n00 t=abc"),
        (1, 6, utc(2018, 7, 10), None),
        (1, 7, utc(2018, 7, 10), ""),
    ]
    df = spark.createDataFrame(rows, "sensor_id bigint, seq bigint, ts timestamp, raw string")
    got = {r["seq"]: (r["celsius"], r["status"]) for r in ops.parse_probe_dumps(df).collect()}
    assert got == {1: (23.125, "ok"), 3: (-1.0, "missing"), 4: (-1.5, "ok"), 5: (None, "invalid")}


def test_device_command_edge_cases(spark):
    # Command lines made up for the test.
    rows = [(1, i, utc(2018, 7, 10), raw) for i, raw in enumerate(["qv7RS\r\n", "qv7RW3", "qv7RW", "XW3", "qv7RW-1", "qv7RW 3", "qv7rS", "qv7RW99999999999", "qv7RW3\n\r\n"])]
    df = spark.createDataFrame(rows, "sensor_id bigint, seq bigint, ts timestamp, raw string")
    got = [(r["kind"], r["seconds"]) for r in ops.classify_device_commands(df).orderBy("seq").collect()]
    assert got == [("status", None), ("water", 3), ("invalid", None), ("ignored", None), ("invalid", None), ("invalid", None), ("ignored", None), ("invalid", None), ("water", 3)]


def test_feed_control_start_stop_sequence(spark):
    # Control messages made up for the test, including malformed ones.
    payloads = [
        '{"command": "startProducer", "feedId": "f1"}',
        '{"command": "stopProducer", "feedId": "f1"}',
        '{"command": "startProducer", "feedId": "f1"}',
        '{"command": "stopProducer", "feedId": "f1"}',
        '{"command": "stopProducer", "feedId": "lone"}',
        '{"command": "startProducer", "feedId": "canopy_main"}',
        '{"command": "startProducer", "feedId": 5}',
        '{"command": "startProducer", "feedId": "f2"} trailing',
    ]
    df = spark.createDataFrame([(i, utc(2018, 7, 10), p) for i, p in enumerate(payloads)], "seq bigint, ts timestamp, payload string")
    classified = ops.classify_feed_commands(df)
    assert [r["kind"] for r in classified.orderBy("seq").collect()] == ["start", "stop", "start", "stop", "stop", "start", "invalid", "invalid"]
    states = {r["feed_id"]: (r["state"], r["last_seq"]) for r in ops.feed_states(classified).collect()}
    assert states == {"f1": ("unavailable", 3)}
    replies = [(r["seq"], r["reply"]) for r in ops.feed_replies(classified).orderBy("seq").collect()]
    assert replies == [
        (0, '{"feedId":"f1","status":"available"}'),
        (1, '{"feedId":"f1","status":"unavailable"}'),
        (2, '{"feedId":"f1","status":"available"}'),
        (3, '{"feedId":"f1","status":"unavailable"}'),
    ]
