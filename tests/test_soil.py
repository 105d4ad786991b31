"""Moisture jobs against SQL, and the matching of waterings against a brute-force search."""

from datetime import timedelta

import pytest
from conftest import duck_rows, norm_rows, spark_rows

from loam.operators import soil as ops
from loam.plans import logs, soil

TABLES = ["readings", "device_events", "sensors"]
CASES = [
    (soil.watering_response, soil.WATERING_RESPONSE_SQL),
    (soil.suggest_calibration, soil.SUGGEST_CALIBRATION_SQL),
    (soil.despike_moisture, soil.DESPIKE_MOISTURE_SQL),
    (soil.watering_forecast, soil.WATERING_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert norm_rows(spark_rows(job(spark, folder))) == norm_rows(duck_rows(sql, folder, TABLES))


def test_neighbours_are_found_across_stretches(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet").where("sensor_id % 3 = 0")
    assert norm_rows(spark_rows(ops.despike_moisture(readings, stretch_rows=3, buckets=50))) == norm_rows(spark_rows(ops.despike_moisture(readings)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reconciled_waterings_match_brute_force(spark, data_root, which):
    folder = f"{data_root}/{which}"
    accepted = [row for row in logs.admit_waterings(spark, folder).collect() if row.accepted]
    logged = {tuple(row) for row in spark.read.parquet(f"{folder}/device_events.parquet").select(*ops.EVENT_COLUMNS).where("event_type_id = 1 AND ts IS NOT NULL").collect()}
    expected, found = [], set()
    for sensor_id, event_id, _, ts, outcome in logged:
        fitting = [(row.busy_until, row.seq) for row in accepted if row.sensor_id == sensor_id and timedelta() <= ts - row.busy_until <= timedelta(seconds=60)]
        due_at, seq = max(fitting, default=(None, None))
        found.add((sensor_id, seq))
        expected.append((sensor_id, seq, due_at, event_id, ts, outcome, "logged" if fitting else "unrequested"))
    expected += [(row.sensor_id, row.seq, row.busy_until, None, None, None, "unlogged") for row in accepted if (row.sensor_id, row.seq) not in found]
    assert norm_rows(spark_rows(soil.reconcile_waterings(spark, folder))) == norm_rows(expected)
    assert {row[-1] for row in expected} == {"logged", "unlogged", "unrequested"}
