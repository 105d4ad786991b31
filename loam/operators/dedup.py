"""Redelivery handling.

Ingestion is at-least-once: a message may be stored more than once, and all
copies of a message agree in every column.  A message is identified by its
series key and its arrival offset ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# On a stream, copies are recognised within this delay of event time.
STREAM_COPY_WINDOW = "48 hours"


def once_per_message(df: DataFrame, keys: Sequence[str] = ("sensor_id", "seq"), time_col: str = "ts", window: str = STREAM_COPY_WINDOW) -> DataFrame:
    """Keep one row per message.

    Rows are dealt by message key before copies are looked for.  Copies are few,
    so looking for them in each input split first would hold nearly all of the
    split's rows in memory and hardly shrink the shuffle.  The key includes
    ``seq``, so a busy sensor spreads over all partitions.
    Apply time filters before this so only the needed rows are shuffled.
    On a stream the key state is bounded by an event-time watermark.
    """
    if df.isStreaming:
        return df.withWatermark(time_col, window).dropDuplicatesWithinWatermark(list(keys))
    return df.repartition(*keys).dropDuplicates(list(keys))


def once_per_reading(df: DataFrame) -> DataFrame:
    return once_per_message(df, ("sensor_id", "seq"))


def once_per_point(df: DataFrame) -> DataFrame:
    return once_per_message(df, ("feed_id", "seq"))
