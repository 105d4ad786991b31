"""Live results that stay right when rows arrive late or out of order.

Each function takes one micro-batch.  It adds the batch to a day log, finds
what the new rows touch (hours or days of a sensor, heartbeats next to a new
one, decisions after a new request), computes just that from the log again
and upserts it.  There is no watermark, so no row is ever too late, and the
result does not depend on how the stream splits into micro-batches.  All
writes replace their own files when a micro-batch is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.operators.logs import ADMIT_SCHEMA, admit_waterings
from loam.operators.status import MARKS_SCHEMA, heartbeat_marks, neighbourhoods
from loam.sources import views
from loam.sources.daylog import append_day_batch, read_day_log, touched_days


def refresh_sensor_periods(batch: DataFrame, batch_id: int, run: str, grain: str, compute: Callable[[DataFrame], DataFrame], keys: list[str], schema: str) -> None:
    """Compute the periods (``grain``: hour or day) of each sensor that the new readings fall into again."""
    spark = batch.sparkSession
    readings = batch.select("sensor_id", "seq", "ts", "moisture", "temperature", F.to_date("ts").alias("day"))
    append_day_batch(readings, batch_id, f"{run}/rows")
    period = F.date_trunc(grain, "ts").alias("_period")
    touched = batch.select("sensor_id", period).distinct()
    log = read_day_log(spark, f"{run}/rows", readings.schema, touched_days(readings, F.array("day")))
    again = log.select("*", period).join(touched, ["sensor_id", "_period"], "left_semi")
    views.upsert_batch(compute(again), batch_id, f"{run}/view", keys, schema)


def refresh_heartbeat_marks(batch: DataFrame, batch_id: int, run: str, timeout_us: int) -> None:
    """Mark the heartbeats near the new ones again: a heartbeat's marks depend on none further than the timeout."""
    spark = batch.sparkSession
    beats = batch.select("sensor_id", "seq", "ts", "status", F.to_date("ts").alias("day"))
    append_day_batch(beats, batch_id, f"{run}/rows")
    near = neighbourhoods("ts", timeout_us)
    touched = batch.select("sensor_id", F.explode(near).alias("_near")).distinct()
    # A neighbourhood is six timeouts long and takes in one more on either side.
    first, last = (F.to_date(F.timestamp_micros(F.unix_micros("ts") + F.lit(offset))) for offset in (-8 * timeout_us, 8 * timeout_us))
    log = read_day_log(spark, f"{run}/rows", beats.schema, touched_days(beats, F.sequence(first, last)))
    again = log.select("*", F.explode(near).alias("_near")).join(touched, ["sensor_id", "_near"], "left_semi")
    views.upsert_batch(heartbeat_marks(again, timeout_us), batch_id, f"{run}/marks", ["sensor_id", "seq"], MARKS_SCHEMA)


def refresh_decisions(requests: DataFrame, batch_id: int, run: str) -> None:
    """Decide each touched sensor's requests again, from the last acceptance before its earliest new request.

    Nothing before that acceptance can change, and the valve is idle when it
    is made, so the decisions from there on need no older request.
    """
    spark = requests.sparkSession
    views.upsert_batch(requests, batch_id, f"{run}/requests")
    since = requests.groupBy("sensor_id").agg(F.min("ts").alias("_since"))
    known = read_decisions(spark, run, before=batch_id)
    accepted = known.where("accepted").join(since, "sensor_id").where(F.col("ts") < F.col("_since"))
    start = accepted.groupBy("sensor_id").agg(F.max(F.struct("ts", "seq")).alias("_start"))
    start = since.join(start, "sensor_id", "left")
    log = spark.read.schema(requests.schema).parquet(f"{run}/requests").dropDuplicates(["sensor_id", "seq"])
    later = F.col("_start").isNull() | (F.struct("ts", "seq") >= F.col("_start"))
    again = log.join(start, "sensor_id").where(later).select("sensor_id", "seq", "ts", "seconds")
    views.upsert_batch(admit_waterings(again), batch_id, f"{run}/decisions", ["sensor_id", "seq"], ADMIT_SCHEMA)


def read_decisions(spark, run: str, before: int | None = None) -> DataFrame:
    """The decision in force for each request."""
    return views.read_latest(spark, f"{run}/decisions", ["sensor_id", "seq"], ADMIT_SCHEMA, before)
