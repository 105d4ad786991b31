"""Log jobs: probe dumps, device command lines, the feed-control queue and the event log.

Raw text from devices and queues is parsed with built-in string, regex and
JSON-variant expressions.  Malformed rows are classed, never fatal: every
parse uses ``try_`` casts, and a row that does not fit gets a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.scalars import json_value
from loam.operators.joins import dimension
from loam.operators.ordered import SEQ_BUCKET, last_in_force, max_before, seq_bucket, with_time_buckets

# ---------------------------------------------------------------- probe dumps

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WS_EDGES = r"^\s+|\s+$"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _WS_EDGES, "")


def parse_probe_dumps(dumps: DataFrame) -> DataFrame:
    """Celsius readings from two-line probe dumps whose checksum verdict is YES.

    Line one ends in the verdict; line two holds ``t=<millidegrees>``.  A
    missing ``t=`` gives -1 with status ``missing`` (so it is not mistaken
    for a real -1 degree), a non-numeric one NULL with status ``invalid``.
    """
    lines = F.split(F.col("raw"), "\n", -1)
    staged = dumps.where(F.col("raw").isNotNull()).select(
        "sensor_id",
        "seq",
        "ts",
        F.regexp_replace(F.get(lines, 0), "\r$", "").alias("_first"),
        F.regexp_replace(F.get(lines, 1), "\r$", "").alias("_second"),
    )
    kept = staged.where(_strip_ws(F.col("_first")).endswith("YES"))
    second = F.col("_second")
    has_t = second.isNotNull() & (F.instr(second, "t=") > 0)
    after_t = _strip_ws(F.regexp_extract(second, r"(?s)t=(.*)$", 1))
    number = F.when(after_t.rlike(_NUMBER), after_t.try_cast("double") / F.lit(1000.0))
    return kept.select(
        "sensor_id",
        "seq",
        "ts",
        F.when(~has_t, F.lit(-1.0)).otherwise(number).alias("celsius"),
        F.when(~has_t, F.lit("missing")).when(number.isNull(), F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
    )


# ------------------------------------------------------------ device commands

# Fleet token every command line starts with, and the two verbs.
FLEET_TOKEN = "qv7R"
WATER_VERB = "W"
STATUS_VERB = "S"


def classify_device_commands(commands: DataFrame, token: str = FLEET_TOKEN) -> DataFrame:
    """Class each command line as status, water (with seconds), invalid or ignored.

    Trailing CR/LF are removed; nothing else is trimmed and case matters.  A
    watering needs one or more ASCII digits that fit a 32-bit integer.
    """
    line = F.regexp_replace(F.col("raw"), r"[\r\n]+$", "")
    water_prefix = token + WATER_VERB
    rest = F.substring(line, len(water_prefix) + 1, 1 << 30)
    is_water_prefix = line.startswith(water_prefix)
    secs = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("int"))
    kind = (
        F.when(line == F.lit(token + STATUS_VERB), F.lit("status"))
        .when(is_water_prefix & secs.isNotNull(), F.lit("water"))
        .when(is_water_prefix, F.lit("invalid"))
        .otherwise(F.lit("ignored"))
    )
    return commands.select("sensor_id", "seq", "ts", kind.alias("kind"), F.when(kind == "water", secs).alias("seconds"))


def watering_requests(commands: DataFrame, token: str = FLEET_TOKEN) -> DataFrame:
    """Only the watering requests, with their durations."""
    return classify_device_commands(commands, token).where(F.col("kind") == "water").select("sensor_id", "seq", "ts", "seconds")


ADMIT_SCHEMA = "sensor_id bigint, seq bigint, ts timestamp, seconds int, accepted boolean, busy_until timestamp"


def decide_waterings(at: np.ndarray, ends: np.ndarray, busy_until: int | None) -> tuple[np.ndarray, int | None]:
    """Which requests of one sensor, in order, its valve accepts, and until when it is busy afterwards.

    ``at`` and ``ends`` are microseconds.  Each accepted request jumps straight
    to the first request at or after its end with a binary search, so the loop
    runs once per accepted request.
    """
    accepted = np.zeros(len(at), dtype=bool)
    k = 0 if busy_until is None else int(np.searchsorted(at, busy_until))
    while k < len(at):
        accepted[k] = True
        busy_until = int(ends[k])
        k = max(k + 1, int(np.searchsorted(at, busy_until)))
    return accepted, busy_until


def _decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide requests that come sorted by sensor and time; only the valve's last state is kept between batches."""
    sensor, busy_until = None, None
    for frame in frames:
        sensors, at, ends = (frame[name].to_numpy() for name in ("sensor_id", "_at", "_end"))
        borders = [0, *(np.flatnonzero(np.diff(sensors)) + 1), len(frame)]
        accepted = []
        for first, last in zip(borders, borders[1:]):
            if last > first:
                known = busy_until if sensors[first] == sensor else None
                flags, busy_until = decide_waterings(at[first:last], ends[first:last], known)
                sensor = sensors[first]
                accepted.append(flags)
        yield frame.assign(accepted=np.concatenate(accepted) if accepted else np.zeros(0, dtype=bool))


def admit_waterings(requests: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per sensor, accept a request when the valve is idle or its ts is at or after busy_until.

    Acceptance sets ``busy_until = ts + seconds``; rejected requests change
    nothing.  A request that comes when every earlier one would have ended
    finds the valve idle whatever was decided before, so a sensor's history
    falls into pieces there that are decided apart.  Pieces are kept as large
    as the buckets they begin in.  Requests that overlap without a break are
    decided in order as they stream through one task, which keeps nothing
    but the valve's last state.
    """
    order = ["ts", "seq", "seconds"]
    at = F.unix_micros("ts")
    timed = requests.select("sensor_id", *order, at.alias("_at"), (at + F.col("seconds").cast("bigint") * 1_000_000).alias("_end"))
    cut = with_time_buckets(timed, ["sensor_id"], order, buckets)
    known = max_before(cut, ["sensor_id"], order, F.col("_tb"), "_end", "_latest")
    idle = F.col("_latest").isNull() | (F.col("_at") >= F.col("_latest"))
    pieces = last_in_force(known.withColumn("_idle", F.when(idle, F.col("_tb"))), ["sensor_id"], order, F.col("_tb"), "_idle", "_piece")
    rows = pieces.select("sensor_id", *order, "_at", "_end", "_piece").repartition("sensor_id", "_piece").sortWithinPartitions("sensor_id", *order)
    decided = rows.drop("_piece").mapInPandas(_decide, "sensor_id bigint, seq bigint, ts timestamp, seconds int, _at bigint, _end bigint, accepted boolean")
    return decided.select("sensor_id", "seq", "ts", "seconds", "accepted", F.when(F.col("accepted"), F.timestamp_micros("_end")).alias("busy_until"))


WATERING_TYPE = 1
WATERING_OK = "OK"


def watering_events(decisions: DataFrame) -> DataFrame:
    """Completed watering events for accepted requests: finish time, type 1, outcome OK.

    The event id is a 64-bit hash of ``(sensor_id, request_seq)``: the same
    on every run, so re-appending can be detected by id.
    """
    acc = decisions.where(F.col("accepted"))
    return acc.select(
        "sensor_id",
        F.col("seq").alias("request_seq"),
        F.xxhash64(F.col("sensor_id"), F.col("seq")).alias("id"),
        F.lit(WATERING_TYPE).cast("int").alias("event_type_id"),
        F.col("busy_until").alias("ts"),
        F.lit(WATERING_OK).alias("outcome"),
    )


# ----------------------------------------------------------- feed-control queue

START_COMMAND = "startProducer"
STOP_COMMAND = "stopProducer"
# Feeds produced outside the simulator; their control commands change nothing.
EXTERNAL_FEEDS = ("canopy_main", "soil_readings", "canopy_main_avg")


def classify_feed_commands(commands: DataFrame) -> DataFrame:
    """Class each feed-control payload as start, stop, unknown or invalid.

    Usable payloads are JSON objects whose ``command`` and ``feedId`` members
    are both JSON strings.  Parsing goes through Spark's variant type, which
    keeps the JSON type of each member.
    """
    v = json_value("payload")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cmd_is_str = F.schema_of_variant(F.try_variant_get(v, "$.command", "variant")) == "STRING"
    feed_is_str = F.schema_of_variant(F.try_variant_get(v, "$.feedId", "variant")) == "STRING"
    usable = F.coalesce(is_obj & cmd_is_str & feed_is_str, F.lit(False))
    command = F.try_variant_get(v, "$.command", "string")
    kind = (
        F.when(~usable, F.lit("invalid"))
        .when(command == START_COMMAND, F.lit("start"))
        .when(command == STOP_COMMAND, F.lit("stop"))
        .otherwise(F.lit("unknown"))
    )
    return commands.select("seq", "ts", kind.alias("kind"), F.when(usable, F.try_variant_get(v, "$.feedId", "string")).alias("feed_id"))


def _control_commands(classified: DataFrame, external: Sequence[str]) -> DataFrame:
    return classified.where(F.col("kind").isin("start", "stop") & ~F.col("feed_id").isin(*external))


def feed_states(classified: DataFrame, external: Sequence[str] = EXTERNAL_FEEDS) -> DataFrame:
    """Final availability of every simulated feed that was started at least once.

    Stops before a feed's first start change nothing, so the state is that of
    the feed's last start or stop overall, which always follows its first
    start; one aggregate per feed gives state and ``last_seq``.
    """
    ctl = _control_commands(classified, external)
    agg = ctl.groupBy("feed_id").agg(
        F.max(F.struct("seq", "kind")).alias("_last"),
        F.max(F.col("kind") == "start").alias("_started"),
    )
    return agg.where("_started").select(
        "feed_id",
        F.when(F.col("_last.kind") == "start", F.lit("available")).otherwise(F.lit("unavailable")).alias("state"),
        F.col("_last.seq").alias("last_seq"),
    )


def feed_replies(classified: DataFrame, external: Sequence[str] = EXTERNAL_FEEDS, seq_width: int = SEQ_BUCKET) -> DataFrame:
    """One availability reply per command that starts or stops a feed, in the reply format.

    A start replies when the feed is not available, i.e. its previous start
    or stop was not a start; a stop replies when any earlier start exists.
    Both facts are running maxima over the feed's earlier commands.
    """
    ctl = _control_commands(classified, external).withColumn("_is_start", (F.col("kind") == "start").cast("int"))
    ctl = ctl.withColumn("_prev_key", F.struct("seq", "_is_start"))
    marked = max_before(ctl, ["feed_id"], ["seq"], seq_bucket("seq", seq_width), "_prev_key", "_prev")
    marked = max_before(marked, ["feed_id"], ["seq"], seq_bucket("seq", seq_width), "_is_start", "_started_before")
    prev_start = F.coalesce(F.col("_prev._is_start") == 1, F.lit(False))
    started_before = F.coalesce(F.col("_started_before") == 1, F.lit(False))
    status = F.when((F.col("kind") == "start") & ~prev_start, F.lit("available")).when((F.col("kind") == "stop") & started_before, F.lit("unavailable"))
    replies = marked.select("seq", "feed_id", status.alias("status")).where(F.col("status").isNotNull())
    return replies.select("seq", "feed_id", "status", F.to_json(F.struct(F.col("feed_id").alias("feedId"), "status")).alias("reply"))


# ------------------------------------------------------------------ event log

EVENT_COLUMNS = ["sensor_id", "id", "event_type_id", "ts", "outcome"]


def validate_events(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Distinct event rows with a verdict: null_id, repeated_id, unknown_type or valid.

    Rows with a NULL id are handled apart, so they never pile into one
    shuffle partition; the others are counted per id with a window.
    """
    distinct = events.select(*EVENT_COLUMNS).dropDuplicates()
    known = dimension(event_types.select(F.col("id").alias("event_type_id"), F.lit(True).alias("_known")))
    null_ids = distinct.where(F.col("id").isNull()).select(*EVENT_COLUMNS, F.lit("null_id").alias("verdict"))
    keyed = distinct.where(F.col("id").isNotNull()).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("id")))
    keyed = keyed.join(known, "event_type_id", "left")
    verdict = (
        F.when(F.col("_n") > 1, F.lit("repeated_id"))
        .when(F.col("event_type_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_type"))
        .otherwise(F.lit("valid"))
    )
    return keyed.select(*EVENT_COLUMNS, verdict.alias("verdict")).unionByName(null_ids)


def watering_history(decisions: DataFrame) -> DataFrame:
    """Per sensor and UTC day of request: accepted waterings, total watering seconds, rejected requests."""
    day = decisions.withColumn("day", F.to_date("ts"))
    return day.groupBy("sensor_id", "day").agg(
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("seconds").cast("bigint"))), F.lit(0)).alias("watering_seconds"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
    )
