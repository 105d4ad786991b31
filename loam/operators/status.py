"""Sensor status timeline over a stored heartbeat log (the batch form of the live job)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.operators.dedup import once_per_message
from loam.operators.ordered import max_before, with_time_buckets
from loam.operators.reports import latest_per_key

OFFLINE = "Offline"


def status_changes(heartbeats: DataFrame, timeout_seconds: float = 10.0, buckets: int | None = None) -> DataFrame:
    """Every status change per sensor: heartbeat status changes and Offline after silence.

    After a heartbeat at t the sensor goes Offline at ``t + timeout`` unless
    the next heartbeat comes at or before then; a heartbeat after Offline
    always counts as a change.  Each heartbeat only needs its predecessor in
    (ts, seq) order, which is the greatest ``(ts, seq)`` before it: a running
    maximum, computed in two levels over buckets of about equally many rows,
    so that a busy sensor is not sorted in one task.  The Offline after a sensor's last
    heartbeat comes from the sensor's latest heartbeat.
    """
    timeout_us = int(timeout_seconds * 1_000_000)
    hb = heartbeats.select("sensor_id", "seq", "ts", "status").withColumn("_key", F.struct("ts", "seq", "status"))
    hb = with_time_buckets(hb, ["sensor_id"], ["ts", "seq"], buckets)
    t = max_before(hb, ["sensor_id"], ["ts", "seq"], F.col("_tb"), "_key", "_prev")
    gap_before = F.unix_micros("ts") > F.unix_micros("_prev.ts") + F.lit(timeout_us)
    changed = F.col("_prev").isNull() | gap_before | ~F.col("status").eqNullSafe(F.col("_prev.status"))
    beats = t.where(changed).select("sensor_id", "seq", F.lit("heartbeat").alias("cause"), F.col("ts").alias("changed_at"), "status")
    silences = t.where(F.col("_prev").isNotNull() & gap_before).select("sensor_id", F.col("_prev.seq").alias("seq"), F.col("_prev.ts").alias("ts"))
    last = latest_per_key(heartbeats, ["sensor_id"], ["ts", "seq"])
    offs = silences.unionByName(last).select(
        "sensor_id",
        "seq",
        F.lit("timeout").alias("cause"),
        F.timestamp_micros(F.unix_micros("ts") + F.lit(timeout_us)).alias("changed_at"),
        F.lit(OFFLINE).alias("status"),
    )
    return beats.unionByName(offs)


def neighbourhoods(ts: str, timeout_us: int) -> Column:
    """The stretches of time, six timeouts long each, that lie within the timeout of ``ts``."""
    at = F.unix_micros(ts)
    return F.array_distinct(F.array(*[F.floor((at + F.lit(offset)) / F.lit(6 * timeout_us)) for offset in (-timeout_us, 0, timeout_us)]))


MARKS_SCHEMA = "sensor_id bigint, seq bigint, ts timestamp, status string, changed boolean, silent boolean"


def heartbeat_marks(heartbeats: DataFrame, timeout_us: int) -> DataFrame:
    """Whether each heartbeat changes the status, and whether silence follows it.

    ``heartbeats`` come once per neighbourhood (``_near``) that they belong
    to.  A neighbourhood holds every heartbeat within the timeout of its own
    ones, which is all that their marks depend on, so no sensor's history is
    ever sorted as a whole.  Copies of a heartbeat count once.
    """
    once = heartbeats.dropDuplicates(["sensor_id", "_near", "seq"])
    order = Window.partitionBy("sensor_id", "_near").orderBy("ts", "seq")
    t = once.withColumn("_prev", F.lag(F.struct("ts", "status")).over(order)).withColumn("_next", F.lead("ts").over(order))
    at = F.unix_micros("ts")
    changed = F.col("_prev").isNull() | (at > F.unix_micros("_prev.ts") + timeout_us) | ~F.col("status").eqNullSafe(F.col("_prev.status"))
    silent = F.col("_next").isNull() | (F.unix_micros("_next") > at + timeout_us)
    own = t.where(F.col("_near") == F.floor(at / F.lit(6 * timeout_us)))
    return own.select("sensor_id", "seq", "ts", "status", changed.alias("changed"), silent.alias("silent"))


def marked_changes(marks: DataFrame, timeout_us: int) -> DataFrame:
    """The status changes that marked heartbeats stand for."""
    beats = marks.where("changed").select("sensor_id", "seq", F.lit("heartbeat").alias("cause"), F.col("ts").alias("changed_at"), "status")
    offs = marks.where("silent").select(
        "sensor_id",
        "seq",
        F.lit("timeout").alias("cause"),
        F.timestamp_micros(F.unix_micros("ts") + F.lit(timeout_us)).alias("changed_at"),
        F.lit(OFFLINE).alias("status"),
    )
    return beats.unionByName(offs)


def online_seconds(heartbeats: DataFrame, timeout_seconds: float = 10.0, buckets: int | None = None) -> DataFrame:
    """Seconds online per sensor and UTC day, with the number of heartbeats.

    A heartbeat keeps its sensor online until the next heartbeat or for
    ``timeout`` seconds, whichever comes first.  The next heartbeat is the
    least (ts, seq) after it: a running maximum over the reversed order,
    done as a two-level scan.  A stretch that crosses midnight is split
    between the two days.  Copies of a heartbeat count once.
    """
    timeout_us = int(timeout_seconds * 1_000_000)
    hb = once_per_message(heartbeats.select("sensor_id", "seq", "ts"), ("sensor_id", "seq"))
    rev = hb.select("sensor_id", "seq", "ts", (-F.unix_micros("ts")).alias("_rt"), (-F.col("seq")).alias("_rs"))
    rev = rev.withColumn("_neg_next", F.col("_rt"))
    rev = with_time_buckets(rev, ["sensor_id"], ["_rt", "_rs"], buckets)
    marked = max_before(rev, ["sensor_id"], ["_rt", "_rs"], F.col("_tb"), "_neg_next", "_after")
    start = F.unix_micros("ts")
    stay = F.least(F.lit(timeout_us), F.coalesce(-F.col("_after") - start, F.lit(timeout_us)))
    spans = marked.select("sensor_id", start.alias("_s"), (start + stay).alias("_e"))
    midnight = F.unix_micros(F.date_trunc("day", F.timestamp_micros("_s"))) + F.lit(86_400_000_000)
    first = spans.select("sensor_id", F.to_date(F.timestamp_micros("_s")).alias("day"), (F.least("_e", midnight) - F.col("_s")).alias("_us"), F.lit(1).alias("_hb"))
    rest = spans.where(F.col("_e") > midnight).select(
        "sensor_id", F.to_date(F.timestamp_micros(midnight)).alias("day"), (F.col("_e") - midnight).alias("_us"), F.lit(0).alias("_hb")
    )
    per_day = first.unionByName(rest).groupBy("sensor_id", "day")
    return per_day.agg((F.sum("_us") / F.lit(1_000_000.0)).alias("online_seconds"), F.sum("_hb").cast("bigint").alias("heartbeats"))
