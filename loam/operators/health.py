"""Health: latest heartbeats, sensor status, feed freshness and service status."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.instants import instant, seconds, ts_lit
from loam.functions.scalars import client_ip
from loam.operators.reports import latest_per_key

UNSET_STATUS = "Unset"
UNSET_ADDRESS = "0.0.0.0"
OFFLINE = "Offline"


def latest_heartbeat(heartbeats: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per sensor the last heartbeat received up to ``as_of``: time, status and client address."""
    kept = heartbeats.where(F.col("ts") <= ts_lit(as_of))
    latest = latest_per_key(kept, ["sensor_id"], ["ts", "seq", "status", "forwarded_for", "remote_addr"])
    return latest.select("sensor_id", "ts", "status", client_ip("forwarded_for", "remote_addr").alias("address"))


def sensor_status(sensors: DataFrame, heartbeats: DataFrame, as_of: str | datetime, timeout: str | timedelta = "10 seconds") -> DataFrame:
    """Per registered sensor: fresh heartbeat status, ``Offline`` when stale, ``Unset`` when never seen."""
    fresh_after = ts_lit(instant(as_of) - seconds(timeout))
    latest = latest_heartbeat(heartbeats, as_of)
    joined = sensors.select("sensor_id").join(latest, "sensor_id", "left")
    status = (
        F.when(F.col("ts").isNull(), F.lit(UNSET_STATUS))
        .when(F.col("ts") > fresh_after, F.col("status"))
        .otherwise(F.lit(OFFLINE))
    )
    return joined.select(
        "sensor_id",
        status.alias("status"),
        F.coalesce(F.col("address"), F.lit(UNSET_ADDRESS)).alias("address"),
        F.col("ts").alias("last_seen"),
    )


def feed_freshness(points: DataFrame, as_of: str | datetime, timeout: str | timedelta = "3 seconds") -> DataFrame:
    """Per feed: newest point time at ``as_of`` and whether it is under ``timeout`` old."""
    kept = points.where(F.col("ts") <= ts_lit(as_of))
    last = kept.groupBy("feed_id").agg(F.max("ts").alias("last_ts"))
    return last.select("feed_id", "last_ts", (F.col("last_ts") > ts_lit(instant(as_of) - seconds(timeout))).alias("connected"))


def check_outcome_status(outcome: str = "outcome"):
    o = F.lower(F.regexp_replace(F.col(outcome), r"^\s+|\s+$", ""))
    return F.when(o == "success", F.lit("OK")).when(o == "timeout", F.lit("DEGRADED")).otherwise(F.lit("UNAVAILABLE"))


def service_status(checks: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per service the health decided by its latest check at ``as_of``."""
    kept = checks.where(F.col("ts") <= ts_lit(as_of))
    latest = latest_per_key(kept, ["service"], ["ts", "seq", "outcome", "latency_ms"])
    return latest.select("service", check_outcome_status().alias("status"), F.col("ts").alias("checked_at"), "latency_ms")
