"""Small helpers shared by the corpus operators: reading tables, cutting lineage, running Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loam.session import ensure_checkpoint_dir
from loam.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents."""
    return read_table(spark, folder, "documents")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder, so that lost executors cost nothing."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 1,000 rows instead of 10,000, as one text may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after their task, while others need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(frame: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch] | pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``work`` on every Arrow batch of ``frame``; it returns one batch or yields several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                done = work(batch)
                yield from [done] if isinstance(done, pa.RecordBatch) else done
        release_memory()

    return frame.mapInArrow(run, schema)
