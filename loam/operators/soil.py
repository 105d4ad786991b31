"""What the moisture curve tells about sensors, valves and plants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.instants import instant, ts_lit
from loam.functions.scalars import floor_div
from loam.operators.dedup import once_per_reading
from loam.operators.logs import WATERING_TYPE
from loam.operators.ordered import row_numbers, with_time_buckets

HOUR_US = 3_600_000_000
# Raw readings that stand for a failed measurement, beside NaN.
FAILED_RAW = (0.0, 65535.0)
EVENT_COLUMNS = ["sensor_id", "id", "event_type_id", "ts", "outcome"]


def measured(readings: DataFrame) -> DataFrame:
    """Each reading once, without failed measurements."""
    worked = ~F.isnan("moisture") & ~F.col("moisture").isin(*FAILED_RAW)
    return once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture").where(worked))


def logged_waterings(events: DataFrame) -> DataFrame:
    """Logged waterings with a time, repeated rows once."""
    return events.select(*EVENT_COLUMNS).where((F.col("event_type_id") == WATERING_TYPE) & F.col("ts").isNotNull()).distinct()


def watering_response(events: DataFrame, readings: DataFrame) -> DataFrame:
    """For every logged watering the mean moisture of the hour before and the hour after.

    An interval join: readings and waterings meet by sensor and clock hour, of
    which a watering's two hours touch three at most.  So a busy sensor is
    spread over its hours.  Higher raw is drier: water makes the change negative.
    """
    at = F.unix_micros("ts")
    waterings = logged_waterings(events).withColumn("hour", F.explode(F.sequence(floor_div(at - HOUR_US, HOUR_US), floor_div(at + HOUR_US - 1, HOUR_US))))
    soil = measured(readings).select(F.col("sensor_id").alias("own"), floor_div(at, HOUR_US).alias("own_hour"), at.alias("read_at"), "moisture")
    since = F.col("read_at") - F.unix_micros("ts")
    near = (F.col("sensor_id") == F.col("own")) & (F.col("hour") == F.col("own_hour")) & (since >= -HOUR_US) & (since < HOUR_US)
    before, after = (F.when(side, F.col("moisture")) for side in (since < 0, since >= 0))
    means = waterings.join(soil, near, "left").groupBy(*EVENT_COLUMNS).agg(
        F.count(before).alias("n_before"), F.avg(before).alias("mean_before"), F.count(after).alias("n_after"), F.avg(after).alias("mean_after")
    )
    return means.drop("event_type_id").withColumn("change", F.col("mean_after") - F.col("mean_before"))


def suggest_calibration(sensors: DataFrame, readings: DataFrame, tail_percent: int = 1) -> DataFrame:
    """Wet and dry raw limits for each registered sensor: the values that cut off ``tail_percent`` of its readings on either side.

    Equal values are counted first, where they lie, so that a busy sensor
    arrives as one row per value that it has ever reported: 65,536 at most for
    a 16-bit count.  Running sums over these give the exact quantiles.
    """
    counts = measured(readings).groupBy("sensor_id", "moisture").agg(F.count(F.lit(1)).alias("times"))
    upto = Window.partitionBy("sensor_id").orderBy("moisture").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("upto", F.sum("times").over(upto)).withColumn("n", F.sum("times").over(Window.partitionBy("sensor_id")))
    limits = sensors.select("sensor_id", "raw_min", "raw_max")
    reaches = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("n") * percent, F.col("moisture")))
    beyond = (F.col("moisture") < F.least("raw_min", "raw_max")) | (F.col("moisture") > F.greatest("raw_min", "raw_max"))
    found = limits.join(counts, "sensor_id", "left").groupBy("sensor_id", "raw_min", "raw_max").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        reaches(tail_percent).alias("wet_raw"),
        reaches(100 - tail_percent).alias("dry_raw"),
        (F.sum(F.when(beyond, F.col("times")).otherwise(0)) / F.max("n")).alias("outside"),
    )
    return found.select("sensor_id", "n", "wet_raw", "dry_raw", "outside", (F.col("raw_max") > F.col("raw_min")).alias("usable"))


def despike_moisture(readings: DataFrame, most: float = 1000.0, reach: int = 2, stretch_rows: int = 1 << 20, buckets: int | None = None) -> DataFrame:
    """Each reading beside the median of itself and ``reach`` neighbours on either side; further than ``most`` off, it is a spike.

    Readings get their place in the sensor's time order first, then every
    stretch of ``stretch_rows`` places is worked on alone, with the few readings
    next to it added, so no sensor is ever sorted in one task.
    """
    once = once_per_reading(readings.select("sensor_id", "seq", "ts", "moisture").where(~F.isnan("moisture")))
    timed = with_time_buckets(once, ["sensor_id"], ["ts", "seq"], buckets)
    placed = row_numbers(timed, ["sensor_id"], ["ts", "seq"], F.col("_tb"), "place")
    stretch = lambda offset: floor_div(F.col("place") + offset, stretch_rows)
    shared = placed.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(-reach), stretch(0), stretch(reach)))))
    near = F.sort_array(F.collect_list("moisture").over(Window.partitionBy("sensor_id", "stretch").orderBy("place").rowsBetween(-reach, reach)))
    judged = shared.withColumn("near", near).where(F.col("stretch") == stretch(0))
    middle = lambda place: F.element_at("near", (place / 2 + 1).cast("int"))
    judged = judged.withColumn("median", (middle(F.size("near") - 1) + middle(F.size("near"))) / 2)
    spike = F.abs(F.col("moisture") - F.col("median")) > most
    return judged.select("sensor_id", "seq", "ts", "moisture", "median", spike.alias("spike"), F.when(spike, F.col("median")).otherwise(F.col("moisture")).alias("clean"))


def reconcile_waterings(decisions: DataFrame, events: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Accepted requests against logged waterings, with what is missing on either side.

    A logged watering belongs to the request that ended last before it, within
    the tolerance.  Both meet by sensor and stretches of time as long as the
    tolerance, so a request is looked for in two stretches only.
    """
    width = tolerance_seconds * 1_000_000
    accepted = decisions.where("accepted").select("sensor_id", F.col("seq").alias("request_seq"), F.col("busy_until").alias("due_at"))
    due = accepted.select(F.col("sensor_id").alias("own"), F.struct("due_at", "request_seq").alias("request"), floor_div(F.unix_micros("due_at"), width).alias("own_stretch"))
    at = F.unix_micros("ts")
    logged = logged_waterings(events).withColumn("stretch", F.explode(F.array(floor_div(at, width), floor_div(at, width) - 1)))
    late = at - F.unix_micros("request.due_at")
    fits = (F.col("sensor_id") == F.col("own")) & (F.col("stretch") == F.col("own_stretch")) & late.between(0, width)
    logged = logged.join(due, fits, "left").groupBy(*EVENT_COLUMNS).agg(F.max("request").alias("request"))
    logged = logged.select(
        "sensor_id", "request.request_seq", "request.due_at", F.col("id").alias("event_id"), F.col("ts").alias("logged_at"), "outcome", F.when(F.col("request").isNull(), "unrequested").otherwise("logged").alias("verdict")
    )
    unlogged = accepted.join(logged.select("sensor_id", "request_seq"), ["sensor_id", "request_seq"], "left_anti").withColumn("verdict", F.lit("unlogged"))
    return logged.unionByName(unlogged, allowMissingColumns=True)


def watering_forecast(sensors: DataFrame, readings: DataFrame, events: DataFrame, as_of: str, hours: int = 24, least: int = 10) -> DataFrame:
    """Hours until each registered plant needs water, if it goes on drying as it has since its last watering.

    The drying is the slope of a least-squares line over the readings of the
    last ``hours``, or since the last watering.  Its sums are taken around the
    means and merged, so they stay exact and need no sensor in one task.
    """
    now = ts_lit(instant(as_of))
    earliest = now - F.make_dt_interval(hours=F.lit(hours))
    watered = events.where((F.col("event_type_id") == WATERING_TYPE) & F.col("ts").between(earliest, now)).groupBy("sensor_id").agg(F.max("ts").alias("watered_at"))
    recent = measured(readings.where(F.col("ts").between(earliest, now))).join(watered, "sensor_id", "left").where(F.col("watered_at").isNull() | (F.col("ts") >= F.col("watered_at")))
    hour = (F.unix_micros("ts") - F.unix_micros(now)) / HOUR_US
    lines = recent.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), (F.min("ts") < F.max("ts")).alias("spread"), F.regr_slope("moisture", hour).alias("slope"), F.regr_intercept("moisture", hour).alias("level")
    )
    usable = (F.col("n") >= least) & F.col("spread")
    known = sensors.select("sensor_id", "raw_min", "raw_max", "notify_below").join(lines, "sensor_id", "left")
    known = known.select("*", F.when(usable, F.col("level")).alias("moisture"), F.when(usable, F.col("slope")).alias("drying_per_hour"))
    return known.select("sensor_id", F.coalesce("n", F.lit(0)).alias("n"), "moisture", "drying_per_hour", hours_left().alias("hours_left"))


def hours_left() -> Column:
    """Until the moisture reaches the limit at which its plant needs water; NULL if the sensor's limits or its drying can't tell."""
    limit = F.col("raw_max") - (F.col("raw_max") - F.col("raw_min")) * F.col("notify_below") / 100
    drying = F.when(F.col("drying_per_hour") >= 1, (limit - F.col("moisture")) / F.col("drying_per_hour"))
    return F.when(F.col("raw_max") > F.col("raw_min"), F.when(F.col("moisture") >= limit, F.lit(0.0)).when(F.col("moisture") < limit, drying))
