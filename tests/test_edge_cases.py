"""Hand-worked edge cases: one sensor, default parameters, UTC; times in 2018-07-09/10."""

from datetime import timedelta

from conftest import utc
from pyspark.sql import functions as F

from loam.functions import scalars, timefmt
from loam.operators import alerts, health, logs, series
from loam.operators.status import status_changes

T0 = utc(2018, 7, 10)


def readings(spark):
    rows = [
        (1, 1, utc(2018, 7, 9, 12, 29, 59), -1.0, 26000.0, 18.0),
        (1, 2, utc(2018, 7, 9, 12, 30, 0), -1.0, 21000.0, 18.5),
        (1, 3, utc(2018, 7, 9, 23, 10, 0), -1.0, 22000.0, 19.0),
        (1, 4, utc(2018, 7, 9, 23, 50, 0), -1.0, 22003.0, 19.5),
        (1, 5, utc(2018, 7, 10, 0, 0, 0), -1.0, 24200.0, 20.0),
        (1, 6, utc(2018, 7, 10, 0, 30, 0), -1.0, 24201.0, 21.9),
    ]
    return spark.createDataFrame(rows, "sensor_id bigint, seq bigint, ts timestamp, value double, moisture double, temperature double")


def events(spark):
    rows = [(1, i, 1, t, "OK") for i, t in enumerate([utc(2018, 7, 9, 15), utc(2018, 7, 9, 23, 5), utc(2018, 7, 9, 23, 55)])]
    return spark.createDataFrame(rows, "sensor_id bigint, id bigint, event_type_id int, ts timestamp, outcome string")


def test_quantize_and_alert_value(spark):
    df = spark.createDataFrame([(v,) for v in [0.6, 0.5, 0.0, -0.5, -1.0, float("nan")]], "v double")
    got = [(r[0], r[1]) for r in df.select(scalars.quantize("v"), scalars.alert_value("v")).collect()]
    assert got == [(1.0, 1.0), (0.5, 0.5), (0.0, None), (-0.5, None), (-1.0, None), (None, None)]


def test_client_ip_and_replay_line(spark):
    # Addresses made up for the test, from the documentation ranges.
    df = spark.createDataFrame([("192.0.2.1, 192.0.2.2", "198.51.100.1"), ("", "198.51.100.1"), (None, "198.51.100.1")], "f string, r string")
    assert [r[0] for r in df.select(scalars.client_ip("f", "r")).collect()] == ["192.0.2.1", "198.51.100.1", "198.51.100.1"]
    pts = spark.createDataFrame([(T0, 7.0), (T0 + timedelta(seconds=1.5), 7.9), (T0, float("nan"))], "ts timestamp, v double")
    lines = [r[0] for r in pts.select(timefmt.replay_line("ts", "v")).collect()]
    assert lines == ["[2018-07-10T00:00] 7", "[2018-07-10T00:00:01.500] 7", None]


def test_threshold_alert_and_live_tail(spark):
    pts = spark.createDataFrame(
        [("f", i, T0 - timedelta(seconds=s), v) for i, (s, v) in enumerate([(45, 0.0), (44, 0.01), (10, None), (5, float("nan")), (-5, 2.0)])],
        "feed_id string, seq bigint, ts timestamp, value double",
    )
    flags = {r["seq"]: r["alert"] for r in alerts.threshold_alert(pts).collect()}
    assert flags == {0: False, 1: True, 2: False, 3: False, 4: True}
    tail = sorted(r["seq"] for r in series.live_tail(pts, T0).collect())
    assert tail == [1, 2, 3, 4]


def test_low_moisture_alert_edge(spark):
    sensors = spark.createDataFrame([(1, 20000, 27000, 40, True)], "sensor_id bigint, raw_min int, raw_max int, notify_below int, notify boolean")
    rd = spark.createDataFrame([(1, 1, T0, 24199.0), (1, 2, T0, 24200.0)], "sensor_id bigint, seq bigint, ts timestamp, moisture double")
    got = [(r["seq"], r["message"]) for r in alerts.low_moisture_alert(rd, sensors).collect()]
    assert got == [(2, "Moisture low: 39%")]


def test_alerts_asof_changes_apply_from_their_time(spark):
    pts = spark.createDataFrame([("f", i, T0 + timedelta(seconds=s), 3.0) for i, s in [(1, 1), (2, 2), (3, 3)]], "feed_id string, seq bigint, ts timestamp, value double")
    thr = spark.createDataFrame([("f", 1, T0 + timedelta(seconds=2), 5.0)], "feed_id string, seq bigint, ts timestamp, threshold double")
    got = {r["seq"]: r["alert"] for r in alerts.alerts_asof(pts, thr).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_global_extent(spark):
    ext = spark.createDataFrame([("a", 2.0, 5.0), ("b", 3.0, 9.0)], "feed_id string, lo double, hi double")
    assert tuple(series.global_extent(ext).collect()[0]) == (-1.0, 9.0)
    assert tuple(series.global_extent(ext.where("false")).collect()[0]) == (-1.0, 1.0)


def test_sensor_status_edges(spark):
    # Heartbeats and addresses made up for the test.
    sensors = spark.createDataFrame([(1,), (2,), (3,)], "sensor_id bigint")
    hb = spark.createDataFrame(
        [(1, 1, T0 - timedelta(seconds=9.999), "OK", None, "198.51.100.1"), (2, 1, T0 - timedelta(seconds=10), "OK", "", "198.51.100.2")],
        "sensor_id bigint, seq bigint, ts timestamp, status string, forwarded_for string, remote_addr string",
    )
    got = {r["sensor_id"]: (r["status"], r["address"]) for r in health.sensor_status(sensors, hb, T0).collect()}
    assert got == {1: ("OK", "198.51.100.1"), 2: ("Offline", "198.51.100.2"), 3: ("Unset", "0.0.0.0")}


def test_accept_monotonic_and_replay_pages(spark):
    pts = spark.createDataFrame([("f", i, T0 + timedelta(seconds=s), 1.0) for i, s in enumerate([1, 3, 3, 2, 4])], "feed_id string, seq bigint, ts timestamp, value double")
    kept = sorted(r["ts"].second for r in series.accept_monotonic(pts).collect())
    assert kept == [1, 3, 4]
    rp = spark.createDataFrame([("f", i, T0 + timedelta(seconds=s), 1.0) for i, s in enumerate([0, 10, 10.5, 11])], "feed_id string, seq bigint, ts timestamp, value double")
    pages = [r["page"] for r in series.replay_pages(rp, "f", T0, T0 + timedelta(seconds=20)).orderBy("seq").collect()]
    assert pages == [0, 0, 0, 1]


def test_status_changes_timeline(spark):
    hb = spark.createDataFrame(
        [(1, 1, T0, "OK"), (1, 2, T0 + timedelta(seconds=10), "OK"), (1, 3, T0 + timedelta(seconds=25), "OK"), (1, 4, T0 + timedelta(seconds=27), "Fault")],
        "sensor_id bigint, seq bigint, ts timestamp, status string",
    )
    got = sorted((r["changed_at"], r["cause"], r["status"], r["seq"]) for r in status_changes(hb).collect())
    assert [(c, s, q) for _, c, s, q in got] == [("heartbeat", "OK", 1), ("timeout", "Offline", 2), ("heartbeat", "OK", 3), ("heartbeat", "Fault", 4), ("timeout", "Offline", 4)]


def test_feed_states_lone_stop(spark):
    # A control message made up for the test.
    df = spark.createDataFrame([(0, T0, '{"command": "stopProducer", "feedId": "x"}')], "seq bigint, ts timestamp, payload string")
    assert logs.feed_states(logs.classify_feed_commands(df)).count() == 0


def test_shape_readings_and_json_row(spark):
    df = spark.createDataFrame([(1, 1, T0 + timedelta(microseconds=1500), 20000, 21.5)], "sensor_id bigint, seq bigint, ts timestamp, moisture int, temperature double")
    r = series.shape_readings(df).collect()[0]
    assert r["value"] == -1.0 and r["ts"].microsecond == 1000 and r["moisture"] == 20000.0
    j = df.select(scalars.json_row(F.col("seq").alias("a"), F.lit(None).cast("string").alias("b"))).collect()[0][0]
    assert j == '{"a":1,"b":null}'


def test_hour_buckets_keep_repeated_local_hour_apart(spark):
    # 2018-10-28 01:30 and 02:30 local in Berlin both read 02:xx on the wall clock.
    df = spark.createDataFrame([(utc(2018, 10, 28, 0, 30),), (utc(2018, 10, 28, 1, 30),)], "ts timestamp")
    starts = {r[0] for r in df.select(timefmt.hour_start("ts", "Europe/Berlin")).collect()}
    assert len(starts) == 2
