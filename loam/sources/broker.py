"""Message broker source and sink (Kafka), with the column layout the jobs expect.

The jobs read broker messages as rows of ``topic``, ``partition``,
``offset``, ``timestamp``, ``key`` and ``value`` — the layout of Spark's
Kafka source — and decode the registry framing themselves.  These helpers
need the Spark Kafka connector on the classpath; without it the same jobs
run on stored message tables (``loam.sources.tables.stream_table``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_broker(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` as a stream of raw messages."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*MESSAGE_COLUMNS)


def write_broker(messages: DataFrame, servers: str) -> DataStreamWriter:
    """A stream writer publishing rows of ``topic``, ``key`` and ``value`` (binary) to the broker."""
    out = messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
    return out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
