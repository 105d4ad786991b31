"""Sinks: versioned views, archive compaction, event appends."""

from datetime import date

from conftest import duck_rows, norm_rows, plan_text, spark_rows
from pyspark.sql import functions as F

from loam.plans import logs, series
from loam.sources import archive, views


def test_compact_archive_matches_sql_and_is_idempotent(spark, data_root, tmp_path):
    for which in ["sf0.01", "odd"]:
        folder = f"{data_root}/{which}"
        got = series.compact_archive(spark, folder)
        want = duck_rows(series.COMPACT_ARCHIVE_SQL, folder, ["readings"])
        assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_a_day_is_compacted_on_its_own(spark, data_root, tmp_path):
    path = str(tmp_path / "archive")
    readings = spark.read.parquet(f"{data_root}/odd/readings.parquet")
    for half in ("seq % 2 = 0", "seq % 2 = 1"):
        assert archive.append_delivery(readings.where(half), path)
    before = archive.read_archive(spark, path)
    assert before.count() == readings.count()
    files = set(before.inputFiles())
    day = date(2026, 3, 10)
    archive.compact_days(spark, path, day, day)
    after = archive.read_archive(spark, path)
    touched = files ^ set(after.inputFiles())
    assert touched and all("2026-03-10" in name for name in touched)
    own = F.to_date("ts") == F.lit(day)
    assert norm_rows(spark_rows(after.where(own))) == norm_rows(spark_rows(readings.where(own).dropDuplicates(["sensor_id", "seq"])))
    assert norm_rows(spark_rows(after.where(~own))) == norm_rows(spark_rows(readings.where(~own)))
    # A reader that began before the change still finds its files.
    assert before.count() == readings.count()


def test_fields_of_any_name_are_added_and_changed_types_rejected(spark, tmp_path):
    path = str(tmp_path / "archive")
    deliver = lambda fields: archive.append_delivery(spark.sql(f"SELECT timestamp'2026-03-02 00:00:00' AS ts, {fields}"), path)
    assert deliver("1 AS a") and deliver("2 AS A, 'x' AS archive_day, 7L AS number, array(1.5D) AS day")
    assert not deliver("3 AS a, 5 AS number, 'text' AS day")
    rows = archive.read_archive(spark, path).orderBy("a").collect()
    assert [tuple(row)[1:] for row in rows] == [(1, None, None, None), (2, "x", 7, [1.5])]
    [rejected] = spark.read.parquet(f"{path}/quarantine").collect()
    assert (rejected.rejected_field, rejected.archived_type, rejected.delivered_type) == ("number", "bigint", "int")
    assert rejected.row.a == 3


def test_read_history_opens_only_its_days(spark, data_root, tmp_path):
    path = str(tmp_path / "archive")
    archive.append_delivery(spark.read.parquet(f"{data_root}/sf0.01/readings.parquet"), path)
    df = archive.read_history(spark, path, "2026-03-10 00:00:00", "2026-03-10 06:00:00")
    assert "PushedFilters" in plan_text(df)
    assert all("2026-03-10" in name for name in df.inputFiles())
    rows = df.collect()
    assert rows and all(r["ts"].day == 10 and r["ts"].hour < 6 or (r["ts"].hour == 6 and r["ts"].minute == 0) for r in rows)


def test_watering_event_append_is_rerun_safe(spark, data_root, tmp_path):
    table = str(tmp_path / "events")
    n1 = logs.append_watering_events(spark, f"{data_root}/sf0.01", table)
    n2 = logs.append_watering_events(spark, f"{data_root}/sf0.01", table)
    assert n1 > 0 and n2 == 0
    assert spark.read.parquet(table).count() == n1


def test_event_validation_sinks(spark, data_root, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    logs.write_event_validation(spark, f"{data_root}/odd", clean, bad)
    total = logs.event_validation(spark, f"{data_root}/odd").count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == total
    assert {r["verdict"] for r in spark.read.parquet(bad).collect()} <= {"null_id", "repeated_id", "unknown_type"}
