"""Frame codec against Python's struct module, and message jobs against a Python decoder."""

import json
import math
import random
import struct
from datetime import datetime, timezone

import pytest
from conftest import norm_rows, spark_rows

from loam.functions import frames
from loam.plans import feeds


def zigzag(n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def py_frame(schema, doubles, ms):
    return b"\x00" + struct.pack(">i", schema) + b"".join(struct.pack("<d", d) for d in doubles) + zigzag(ms)


def py_varint(body):
    """(ok, value) for a body that must be exactly one zigzag long."""
    if not 1 <= len(body) <= 10:
        return False, None
    if any(b < 128 for b in body[:-1]) or body[-1] >= 128:
        return False, None
    u = 0
    for i, b in enumerate(body):
        u |= (b & 0x7F) << (7 * i)
    u &= (1 << 64) - 1
    v = (u >> 1) ^ -(u & 1)
    v = ((v + (1 << 63)) % (1 << 64)) - (1 << 63)
    return True, v


def py_decode(raw):
    if raw is None or len(raw) == 0:
        return ("missing", None, None, None, None, None)
    if raw[0] != 0:
        return ("bad_magic", None, None, None, None, None)
    if len(raw) < 5:
        return ("truncated", None, None, None, None, None)
    sid = struct.unpack(">i", raw[1:5])[0]
    if sid not in (11, 12):
        return ("unknown_schema", sid, None, None, None, None)
    k = 3 if sid == 11 else 1
    body = raw[5:]
    if len(body) < 8 * k + 1:
        return ("bad_body", sid, None, None, None, None)
    ok, ms = py_varint(body[8 * k:])
    if not ok:
        return ("bad_body", sid, None, None, None, None)
    ds = [struct.unpack("<d", body[8 * i: 8 * i + 8])[0] for i in range(k)]
    ts = datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
    if sid == 11:
        return ("ok", sid, ds[0], ds[1], ds[2], ts)
    return ("ok", sid, ds[0], None, None, ts)


SPECIAL = [0.0, -0.0, 1.0, -1.0, 0.25, -0.015625, 1e-310, -5e-324, 1.7976931348623157e308, float("inf"), float("-inf"), 2.2250738585072014e-308, 123456.789, -65535.0]


def test_encode_matches_struct_and_round_trips(spark):
    rnd = random.Random(7)
    doubles = SPECIAL + [rnd.uniform(-1e6, 1e6) for _ in range(200)] + [struct.unpack("<d", rnd.getrandbits(64).to_bytes(8, "little"))[0] for _ in range(200)]
    doubles = [d for d in doubles if not math.isnan(d)]
    longs = [0, 1, -1, 63, -64, 64, 1 << 62, -(1 << 63), (1 << 63) - 1] + [rnd.randint(-(1 << 63), (1 << 63) - 1) for _ in range(len(doubles) - 9)]
    rows = list(zip(doubles, longs))
    df = spark.createDataFrame(rows, "d double, n bigint")
    enc = frames.encode_frames(df, 12, ["d"], "n", "frame")
    out = frames.decode_frames(enc, "frame", prefix="f_").collect()
    for r in out:
        assert bytes(r["frame"]) == py_frame(12, [r["d"]], r["n"])
        assert r["f_verdict"] == "ok"
        assert r["f_ts_ms"] == r["n"]
        assert struct.pack("<d", r["f_value"]) == struct.pack("<d", r["d"])


def test_nan_encodes_canonically(spark):
    df = spark.createDataFrame([(float("nan"), 5)], "d double, n bigint")
    r = frames.encode_frames(df, 12, ["d"], "n", "f").collect()[0]
    assert bytes(r["f"]) == b"\x00\x00\x00\x00\x0c" + bytes.fromhex("000000000000F87F") + b"\x0a"


def test_known_frame_bytes(spark):
    # Schema id 1, value 1.0, timestamp 1000 in the public wire format.
    df = spark.createDataFrame([(1.0, 1000)], "d double, n bigint")
    r = frames.encode_frames(df, 1, ["d"], "n", "f").collect()[0]
    assert bytes(r["f"]).hex().upper() == "0000000001000000000000F03FD00F"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_feed_messages_matches_python(spark, data_root, which):
    folder = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet").collect()
    want = []
    for r in raw:
        v = py_decode(bytes(r["value"]) if r["value"] is not None else None)
        want.append((r["topic"], r["partition"], r["offset"], *v))
    got = spark_rows(feeds.decode_feed_messages(spark, folder))
    assert norm_rows(got) == norm_rows(want)
    verdicts = {g[3] for g in got}
    assert "ok" in verdicts and len(verdicts) >= 3


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_relay_json_round_trips(spark, data_root, which):
    folder = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet").collect()
    want = {}
    for r in raw:
        v = py_decode(bytes(r["value"]) if r["value"] is not None else None)
        if v[0] == "ok" and v[1] == 12:
            ms = py_varint(bytes(r["value"])[13:])[1]
            want[(r["topic"], r["partition"], r["offset"])] = (None if math.isnan(v[2]) else v[2], ms)
    got = {}
    for r in feeds.relay_feed_json(spark, folder).collect():
        assert r["point"].startswith('{"value":') and " " not in r["point"]
        obj = json.loads(r["point"])
        assert list(obj) == ["value", "timestamp"]
        got[(r["feed_id"], r["partition"], r["offset"])] = (obj["value"], obj["timestamp"])
    assert got == want


def test_json_feed_points(spark):
    # Message values made up for the test: JSON points among frames and junk.
    rows = [
        ("t", 0, 0, b'{"value": 0.25, "timestamp": 1772841600123}'),
        ("t", 0, 1, b'{"value": 3, "timestamp": 1772841600000, "extra": "x"}'),
        ("t", 0, 2, b'{"value": "3", "timestamp": 1772841600000}'),
        ("t", 0, 3, b'{"value": 1.5, "timestamp": 1.5}'),
        ("t", 0, 4, b"not json"),
        ("t", 0, 5, None),
        ("t", 0, 6, py_frame(12, [1.0], 5)),
        ("t", 0, 7, b"[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    from loam.operators import feeds as ops

    got = {r["offset"]: (r["value"], r["ts"]) for r in ops.json_points(df).collect()}
    assert set(got) == {0, 1}
    assert got[0][0] == 0.25 and got[1][0] == 3.0
