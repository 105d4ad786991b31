"""Log jobs: probe dumps, device commands, waterings, feed control and event validation."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loam.operators import logs as ops
from loam.plans.common import prepare, table, utc_wall


def probe_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Celsius readings parsed from probe dumps with a YES checksum verdict."""
    prepare(spark)
    return ops.parse_probe_dumps(table(spark, folder, "probe_dumps"))


def classify_device_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Device command lines classed as status, water, invalid or ignored."""
    prepare(spark)
    return ops.classify_device_commands(table(spark, folder, "device_commands"))


def admit_waterings(spark: SparkSession, folder: str) -> DataFrame:
    """The valve's accept or reject decision for every watering request."""
    prepare(spark)
    return ops.admit_waterings(ops.watering_requests(table(spark, folder, "device_commands")))


def watering_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Completed watering events for accepted requests."""
    prepare(spark)
    return ops.watering_events(ops.admit_waterings(ops.watering_requests(table(spark, folder, "device_commands"))))


def watering_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: accepted waterings, total watering seconds and rejected requests."""
    prepare(spark)
    return ops.watering_history(ops.admit_waterings(ops.watering_requests(table(spark, folder, "device_commands"))))


def classify_feed_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-control messages classed as start, stop, unknown or invalid."""
    prepare(spark)
    return ops.classify_feed_commands(table(spark, folder, "feed_commands"))


def feed_control_states(spark: SparkSession, folder: str) -> DataFrame:
    """Final availability of every simulated feed that was ever started."""
    prepare(spark)
    return ops.feed_states(ops.classify_feed_commands(table(spark, folder, "feed_commands")))


def feed_state_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The feed-control service's availability replies."""
    prepare(spark)
    return ops.feed_replies(ops.classify_feed_commands(table(spark, folder, "feed_commands")))


def event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct device events with a validity verdict."""
    prepare(spark)
    return ops.validate_events(table(spark, folder, "device_events"), table(spark, folder, "event_types"))


PROBE_TEMPERATURES_SQL = r"""
WITH l AS (
  SELECT sensor_id, seq, ts,
         regexp_replace(string_split(raw, chr(10))[1], '\r$', '') AS l1,
         CASE WHEN len(string_split(raw, chr(10))) >= 2
              THEN regexp_replace(string_split(raw, chr(10))[2], '\r$', '') END AS l2
  FROM probe_dumps WHERE raw IS NOT NULL
),
k AS (
  SELECT *, l2 IS NOT NULL AND strpos(l2, 't=') > 0 AS has_t,
         trim(substr(l2, strpos(l2, 't=') + 2), E' \t\n\r\x0B\x0C') AS num
  FROM l WHERE ends_with(trim(l1, E' \t\n\r\x0B\x0C'), 'YES')
)
SELECT sensor_id, seq, ts,
       CASE WHEN NOT has_t THEN -1.0
            WHEN regexp_full_match(num, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(num AS DOUBLE) / 1000 END AS celsius,
       CASE WHEN NOT has_t THEN 'missing'
            WHEN regexp_full_match(num, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'ok' ELSE 'invalid' END AS status
FROM k
"""

CLASSIFY_DEVICE_COMMANDS_SQL = r"""
WITH l AS (
  SELECT sensor_id, seq, ts, regexp_replace(raw, '[\r\n]+$', '') AS line FROM device_commands
),
k AS (
  SELECT *, starts_with(line, 'qv7RW') AS wp, substr(line, 6) AS rest FROM l
),
s AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS INTEGER) END AS secs FROM k
)
SELECT sensor_id, seq, ts,
       CASE WHEN line = 'qv7RS' THEN 'status' WHEN wp AND secs IS NOT NULL THEN 'water'
            WHEN wp THEN 'invalid' ELSE 'ignored' END AS kind,
       CASE WHEN line <> 'qv7RS' AND wp THEN secs END AS seconds
FROM s
"""

CLASSIFY_FEED_COMMANDS_SQL = r"""
WITH p AS (
  SELECT seq, ts, payload,
         coalesce(CASE WHEN json_valid(payload) THEN
                    json_type(payload) = 'OBJECT'
                    AND json_type(payload, '$.command') = 'VARCHAR'
                    AND json_type(payload, '$.feedId') = 'VARCHAR' END, false) AS usable
  FROM feed_commands
)
SELECT seq, ts,
       CASE WHEN NOT usable THEN 'invalid'
            WHEN json_extract_string(payload, '$.command') = 'startProducer' THEN 'start'
            WHEN json_extract_string(payload, '$.command') = 'stopProducer' THEN 'stop'
            ELSE 'unknown' END AS kind,
       CASE WHEN usable THEN json_extract_string(payload, '$.feedId') END AS feed_id
FROM p
"""

_CONTROL = f"""
c AS ({CLASSIFY_FEED_COMMANDS_SQL}),
ctl AS (
  SELECT * FROM c WHERE kind IN ('start', 'stop')
    AND feed_id NOT IN ('canopy_main', 'soil_readings', 'canopy_main_avg')
)"""

FEED_CONTROL_STATES_SQL = f"""
WITH {_CONTROL}
SELECT feed_id, CASE WHEN arg_max(kind, seq) = 'start' THEN 'available' ELSE 'unavailable' END AS state,
       max(seq) AS last_seq
FROM ctl GROUP BY feed_id HAVING bool_or(kind = 'start')
"""

FEED_STATE_REPLIES_SQL = f"""
WITH {_CONTROL},
m AS (
  SELECT *, lag(kind) OVER (PARTITION BY feed_id ORDER BY seq) AS prev_kind,
         coalesce(bool_or(kind = 'start') OVER (PARTITION BY feed_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS started_before
  FROM ctl
),
r AS (
  SELECT seq, feed_id,
         CASE WHEN kind = 'start' AND coalesce(prev_kind, '') <> 'start' THEN 'available'
              WHEN kind = 'stop' AND started_before THEN 'unavailable' END AS status
  FROM m
)
SELECT seq, feed_id, status, to_json(struct_pack(feedId := feed_id, status := status))::VARCHAR AS reply
FROM r WHERE status IS NOT NULL
"""

EVENT_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, id, event_type_id, ts, outcome FROM device_events),
n AS (SELECT id, count(*) AS n FROM d WHERE id IS NOT NULL GROUP BY id)
SELECT d.sensor_id, d.id, d.event_type_id, d.ts, d.outcome,
       CASE WHEN d.id IS NULL THEN 'null_id'
            WHEN n.n > 1 THEN 'repeated_id'
            WHEN d.event_type_id IS NOT NULL AND d.event_type_id NOT IN (SELECT id FROM event_types) THEN 'unknown_type'
            ELSE 'valid' END AS verdict
FROM d LEFT JOIN n ON d.id = n.id
"""


def write_event_validation(spark: SparkSession, folder: str, clean_path: str, quarantine_path: str) -> None:
    """Valid events to the clean event table, the others with their verdict to the quarantine."""
    prepare(spark)
    checked = ops.validate_events(table(spark, folder, "device_events"), table(spark, folder, "event_types"))
    checked.where("verdict = 'valid'").drop("verdict").write.mode("overwrite").parquet(clean_path)
    checked.where("verdict <> 'valid'").write.mode("overwrite").parquet(quarantine_path)


def append_watering_events(spark: SparkSession, folder: str, event_table: str) -> int:
    """Append completed waterings to the event table; events already there (same id) are skipped."""
    prepare(spark)
    return append_events(ops.watering_events(ops.admit_waterings(ops.watering_requests(table(spark, folder, "device_commands")))), event_table)


def append_events(events: DataFrame, event_table: str) -> int:
    """Append the events whose id the table does not hold yet, and return their number."""
    try:
        existing = events.sparkSession.read.parquet(event_table).select("id")
        events = events.join(existing, "id", "left_anti")
    except AnalysisException:
        pass  # no event table yet
    events = events.select("sensor_id", "id", "event_type_id", "ts", "outcome", "request_seq").cache()
    n = events.count()
    events.write.mode("append").parquet(event_table)
    events.unpersist()
    return n


# Zoned timestamps of the statements above, read as UTC wall-clock time like Spark's results.
PROBE_TEMPERATURES_SQL = utc_wall(PROBE_TEMPERATURES_SQL, "ts")
CLASSIFY_DEVICE_COMMANDS_SQL = utc_wall(CLASSIFY_DEVICE_COMMANDS_SQL, "ts")
CLASSIFY_FEED_COMMANDS_SQL = utc_wall(CLASSIFY_FEED_COMMANDS_SQL, "ts")
EVENT_VALIDATION_SQL = utc_wall(EVENT_VALIDATION_SQL, "ts")
