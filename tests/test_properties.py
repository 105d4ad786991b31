"""Properties of order-dependent operators over generated series (Hypothesis)."""

from datetime import timedelta

from conftest import utc
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from loam.operators import logs, series

T0 = utc(2026, 3, 2)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

series_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.floats(-2, 3, allow_nan=False)),
    min_size=1,
    max_size=40,
)


def points_df(spark, rows, seq_step=1 << 19):
    data = [(f, i * seq_step, T0 + timedelta(seconds=s), v) for i, (f, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "feed_id string, seq bigint, ts timestamp, value double")


@SETTINGS
@given(series_rows)
def test_accept_monotonic_is_increasing_idempotent_and_partition_free(spark, rows):
    df = points_df(spark, rows)
    once = series.accept_monotonic(df)
    kept = sorted((r["feed_id"], r["seq"], r["ts"]) for r in once.collect())
    for feed in {k[0] for k in kept}:
        ts = [t for f, _, t in kept if f == feed]
        assert all(a < b for a, b in zip(ts, ts[1:]))
    again = sorted((r["feed_id"], r["seq"], r["ts"]) for r in series.accept_monotonic(once).collect())
    assert again == kept
    spread = sorted((r["feed_id"], r["seq"], r["ts"]) for r in series.accept_monotonic(df.repartition(5)).collect())
    assert spread == kept


@SETTINGS
@given(series_rows)
def test_running_count_numbers_each_feed_from_one(spark, rows):
    df = points_df(spark, rows, seq_step=1 << 18)
    got = series.running_count(df).collect()
    for feed in {r["feed_id"] for r in got}:
        nums = sorted(r["received"] for r in got if r["feed_id"] == feed)
        assert nums == list(range(1, len(nums) + 1))
        by_seq = sorted((r["seq"], r["received"]) for r in got if r["feed_id"] == feed)
        assert [n for _, n in by_seq] == sorted(n for _, n in by_seq)


@SETTINGS
@given(st.lists(st.floats(0, 200, allow_nan=False), min_size=1, max_size=30))
def test_replay_pages_lose_no_row(spark, offsets):
    data = [("f", i, T0 + timedelta(seconds=s), 1.0) for i, s in enumerate(offsets)]
    df = spark.createDataFrame(data, "feed_id string, seq bigint, ts timestamp, value double")
    pages = series.replay_pages(df, "f", T0, T0 + timedelta(seconds=200)).collect()
    assert sorted(r["seq"] for r in pages) == list(range(len(offsets)))
    t0 = T0.replace(tzinfo=None)
    for r in pages:
        start = t0 + timedelta(seconds=11 * r["page"])
        assert start <= r["ts"] < start + timedelta(seconds=11)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 15)), min_size=1, max_size=25))
def test_accepted_waterings_never_overlap(spark, reqs):
    data = [(1, i, T0 + timedelta(seconds=t), d) for i, (t, d) in enumerate(reqs)]
    df = spark.createDataFrame(data, "sensor_id bigint, seq bigint, ts timestamp, seconds int")
    for out in (logs.admit_waterings(df), logs.admit_waterings(df, buckets=10)):
        acc = sorted((r["ts"], r["busy_until"]) for r in out.collect() if r["accepted"])
        assert all(prev_end <= start for (_, prev_end), (start, _) in zip(acc, acc[1:]))
        assert len(acc) >= 1
