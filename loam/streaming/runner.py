"""Starting streaming queries: continuous micro-batches, or one drain of what is there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch interval of the live jobs.
TRIGGER_INTERVAL = "2 seconds"


def start(writer: DataStreamWriter, checkpoint: str, drain: bool = False, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``drain=True`` processes everything available now (in as many
    micro-batches as the source limits allow) and stops; otherwise the query
    runs continuously every ``interval``.  Restarting with the same
    checkpoint resumes where the previous run committed.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if drain else w.trigger(processingTime=interval)
    return w.start()


_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query until the available input is processed, then stop; errors propagate.

    A drain skips the trailing micro-batch without data that would only move
    the watermark and evict state: the published results are already whole.
    The session setting is restored once the query has started with it.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(_IDLE_BATCHES, None) if spark is not None else None
    if spark is not None:
        spark.conf.set(_IDLE_BATCHES, "false")
    try:
        query = start(writer, checkpoint, drain=True)
    finally:
        if spark is not None:
            if previous is None:
                spark.conf.unset(_IDLE_BATCHES)
            else:
                spark.conf.set(_IDLE_BATCHES, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def upsert_writer(updates: DataFrame, sink: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Update-mode writer handing each micro-batch of changed rows to ``sink``."""
    return updates.writeStream.outputMode("update").foreachBatch(sink)
