"""Each job against its SQL statement of the same result, on sample and odd tables."""

import pytest
from conftest import duck_rows, norm_rows, spark_rows

from loam.plans import alerts, health, series

TABLES = ["readings", "device_events", "sensors", "feed_points", "thresholds", "heartbeats", "service_checks"]

CASES = [
    (series.select_metric, series.SELECT_METRIC_SQL),
    (series.merge_feeds, series.MERGE_FEEDS_SQL),
    (series.live_tail, series.LIVE_TAIL_SQL),
    (series.feed_extents, series.FEED_EXTENTS_SQL),
    (series.global_extent, series.GLOBAL_EXTENT_SQL),
    (series.running_count, series.RUNNING_COUNT_SQL),
    (series.accept_monotonic, series.ACCEPT_MONOTONIC_SQL),
    (series.last_n_points, series.LAST_N_POINTS_SQL),
    (series.replay_history, series.REPLAY_HISTORY_SQL),
    (alerts.threshold_alert, alerts.THRESHOLD_ALERT_SQL),
    (alerts.quantize_feed, alerts.QUANTIZE_FEED_SQL),
    (alerts.feed_summary, alerts.FEED_SUMMARY_SQL),
    (alerts.alerts_asof, alerts.ALERTS_ASOF_SQL),
    (alerts.clamp_thresholds, alerts.CLAMP_THRESHOLDS_SQL),
    (alerts.moisture_percent, alerts.MOISTURE_PERCENT_SQL),
    (alerts.mirror_moisture, alerts.MIRROR_MOISTURE_SQL),
    (alerts.low_moisture_alert, alerts.LOW_MOISTURE_ALERT_SQL),
    (health.latest_heartbeat, health.LATEST_HEARTBEAT_SQL),
    (health.sensor_status, health.SENSOR_STATUS_SQL),
    (health.feed_freshness, health.FEED_FRESHNESS_SQL),
    (health.service_status, health.SERVICE_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    got = norm_rows(spark_rows(job(spark, folder)))
    want = norm_rows(duck_rows(sql, folder, TABLES))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_alert_episodes_match_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = norm_rows(spark_rows(alerts.alert_episodes(spark, folder)))
    want = norm_rows(duck_rows(alerts.ALERT_EPISODES_SQL, folder, TABLES))
    assert got == want and len(got) > 0


def test_watering_history_sums_decisions(spark, data_root):
    from loam.plans import logs

    folder = f"{data_root}/sf0.01"
    hist = logs.watering_history(spark, folder).collect()
    dec = logs.admit_waterings(spark, folder).collect()
    assert sum(r["accepted"] for r in hist) == sum(1 for r in dec if r["accepted"])
    assert sum(r["rejected"] for r in hist) == sum(1 for r in dec if not r["accepted"])
    assert sum(r["watering_seconds"] for r in hist) == sum(r["seconds"] for r in dec if r["accepted"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sensor_uptime_matches_sql(spark, data_root, which):
    from loam.operators.status import online_seconds

    folder = f"{data_root}/{which}"
    want = norm_rows(duck_rows(health.SENSOR_UPTIME_SQL, folder, TABLES))
    assert norm_rows(spark_rows(health.sensor_uptime(spark, folder))) == want
    fine = online_seconds(spark.read.parquet(f"{folder}/heartbeats.parquet"), buckets=150)
    assert norm_rows(spark_rows(fine)) == want
