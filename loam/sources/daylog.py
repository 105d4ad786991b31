"""Day logs: the rows of a stream kept by UTC day, so that late rows never get lost.

A live job that keeps sums or statuses current has to put them right when a
row arrives late, however late.  Each micro-batch therefore adds its rows to a
day log, and the job computes the results that the new rows touch from the
log again.  Only the touched days are read.

Files lie under ``day=D/batch_id=N``.  A micro-batch that is repeated after a
restart replaces its own files, so it neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_day_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch's rows, which have a ``day`` column, to the log."""
    # Rebalancing gives each day few files and still splits a day that holds most rows.
    out = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "day")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def touched_days(rows: DataFrame, days: Column) -> list:
    """The distinct dates in the array column ``days``: one value per calendar day, however many rows there are."""
    each = rows.select(F.explode(days).alias("day"))
    return [row["day"] for row in each.where(F.col("day").isNotNull()).distinct().collect()]


def read_day_log(spark: SparkSession, path: str, schema: StructType, days: list, before: int | None = None) -> DataFrame:
    """Rows of ``days``, only from micro-batches earlier than ``before`` if given (no log yet: empty)."""
    full = StructType([f for f in schema.fields if f.name not in ("day", "batch_id")]).add("day", "date").add("batch_id", "long")
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], full)
    rows = rows.where(F.col("day").isin(days)) if days else rows.where(F.lit(False))
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.drop("batch_id")


def append_once(rows: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Add the rows whose ``keys`` neither an earlier micro-batch nor an earlier row of this one has brought.

    Copies of a row lie on the same day, so only the touched days are searched.
    """
    earlier = read_day_log(rows.sparkSession, path, rows.schema, touched_days(rows, F.array("day")), before=batch_id)
    append_day_batch(rows.dropDuplicates(keys).join(earlier.select(*keys), keys, "left_anti"), batch_id, path)
