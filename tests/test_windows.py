"""Sliding-window jobs against SQL statements and hand-worked windows."""

import pytest
from conftest import duck_rows, norm_rows, spark_rows, utc

from loam.operators import windows as ops
from loam.plans import windows

CASES = [
    (windows.sliding_mean, windows.SLIDING_MEAN_SQL),
    (windows.sliding_sum, windows.SLIDING_SUM_SQL),
    (windows.sliding_mean_last, windows.SLIDING_MEAN_LAST_SQL),
    (windows.fill_empty_windows, windows.FILL_EMPTY_WINDOWS_SQL),
    (windows.windowed_pair_sum, windows.WINDOWED_PAIR_SUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_window_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    got = norm_rows(spark_rows(job(spark, folder)))
    want = norm_rows(duck_rows(sql, folder, ["feed_points"]))
    assert got == want


def points(spark):
    t = lambda s: utc(2018, 7, 10, 0, 0, s)
    rows = [("f", 1, t(1), 3.0), ("f", 2, t(0), 1.0), ("f", 3, t(2), 5.0), ("f", 4, t(9), 7.0)]
    return spark.createDataFrame(rows, "feed_id string, seq bigint, ts timestamp, value double")


def test_sliding_windows_by_hand(spark):
    df = points(spark)
    mean = {r["window_start"].second if r["window_start"].minute == 0 and r["window_start"].hour == 0 else r["window_start"].second - 60: (r["value"], r["ts"].second, r["n"]) for r in ops.sliding_mean(df).collect()}
    assert mean == {-2: (2.0, 1, 2), 0: (3.0, 2, 3), 2: (5.0, 2, 1), 6: (7.0, 9, 1), 8: (7.0, 9, 1)}
    total = sorted(r["total"] for r in ops.sliding_sum(df).collect())
    assert total == [4.0, 5.0, 7.0, 7.0, 9.0]
    last = {r["value"]: r["ts"].second for r in ops.sliding_mean_last(df).collect() if r["value"] in (2.0, 3.0, 5.0)}
    assert last == {2.0: 0, 3.0: 2, 5.0: 2}


def test_fill_empty_windows_by_hand(spark):
    df = points(spark)
    rows = ops.fill_empty_windows(df, "2018-07-10 00:00:00", "2018-07-10 00:00:12").collect()
    by_start = {r["window_start"].second: (r["value"], r["ts_ms"], r["n"]) for r in rows}
    assert len(rows) == 6
    assert by_start[4] == (0.0, 0, 0)
    assert by_start[0][2] == 3


def test_pair_sum_counts_shared_windows_twice(spark):
    rows = [("a", 1, utc(2018, 7, 10, 0, 0, 0), 1.0), ("b", 1, utc(2018, 7, 10, 0, 0, 1), 10.0)]
    df = spark.createDataFrame(rows, "feed_id string, seq bigint, ts timestamp, value double")
    assert sorted(r["value"] for r in ops.windowed_pair_sum(df, "a", "b").collect()) == [11.0, 11.0]
