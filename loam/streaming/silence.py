"""Live sensor status with a clock: a sensor that falls silent goes Offline without any further message.

``loam.streaming.refresh`` keeps the exact history of status changes, which late
heartbeats may correct.  This query gives the news as it happens instead: it
sets a timer with every heartbeat, and when the timer runs out it reports the
sensor as Offline.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from loam.operators.status import OFFLINE

CHANGES_SCHEMA = "sensor_id bigint, seq bigint, cause string, changed_at timestamp, status string"


class SilenceWatcher(StatefulProcessor):
    """Per sensor: the newest heartbeat, the status last reported, and one running timer."""

    def __init__(self, timeout_seconds: float) -> None:
        self._timeout = timedelta(seconds=timeout_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._newest = handle.getValueState("newest", "seq bigint, ts timestamp, status string")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        beats = pd.concat(list(rows)).sort_values(["ts", "seq"])
        seq, ts, status = self._newest.get() if self._newest.exists() else (None, None, None)
        changes = []
        for beat in beats.itertuples():
            if ts is not None and (beat.ts, beat.seq) <= (pd.Timestamp(ts), seq):
                continue  # older than what was reported
            if beat.status != status:
                changes.append((key[0], beat.seq, "heartbeat", beat.ts, beat.status))
            seq, ts, status = beat.seq, beat.ts, beat.status
        if (seq, ts, status) != (self._newest.get() if self._newest.exists() else None):
            self._newest.update((int(seq), pd.Timestamp(ts).to_pydatetime(), status))
            for timer in list(self._handle.listTimers()):
                self._handle.deleteTimer(timer)
            self._handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + int(self._timeout.total_seconds() * 1000))
        yield self._frame(changes)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        seq, ts, _ = self._newest.get()
        self._newest.update((seq, ts, OFFLINE))
        yield self._frame([(key[0], seq, "timeout", pd.Timestamp(ts) + self._timeout, OFFLINE)])

    def close(self) -> None:
        pass

    @staticmethod
    def _frame(changes: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(changes, columns=["sensor_id", "seq", "cause", "changed_at", "status"])


def watch_silence(heartbeats: DataFrame, timeout_seconds: float = 10.0) -> DataFrame:
    """Status changes of each sensor as they happen, from a stream of heartbeats.

    Start it with a trigger by processing time; the timers need micro-batches
    that run on without new rows, as Spark does by itself.  State has to be kept
    in RocksDB (``loam.session.use_rocksdb_state``).
    """
    beats = heartbeats.select("sensor_id", "seq", "ts", "status")
    return beats.groupBy("sensor_id").transformWithStateInPandas(SilenceWatcher(timeout_seconds), CHANGES_SCHEMA, "Append", "ProcessingTime")
