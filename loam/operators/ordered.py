"""Ordered scans within a series, split so that no series sits in one task.

Counters, running maxima and "value in force" lookups depend on the order of
rows within a series (a sensor or a feed).  A plain window partitioned by the
series key would send a busy series to a single task.  These helpers work in
two levels instead:

1. Cut each series into buckets along its order (an arrival-offset range or
   a time range), and summarise each bucket with an associative aggregate
   (count, max, last value).  The summary has one row per bucket.
2. Carry the summaries of all earlier buckets into each bucket with a
   window over the small summary table, then finish inside each bucket with
   an ordinary window partitioned by ``(series, bucket)``.

The join of rows to their bucket's carry and the in-bucket window share the
same hash partitioning on ``(series, bucket)``, so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.scalars import floor_div
from loam.session import ensure_checkpoint_dir

# Arrival offsets per bucket for offset-ordered scans; a bucket holds at most
# this many messages of one series (plus redelivered copies).
SEQ_BUCKET = 1 << 20

_B = "_bucket"


def with_time_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int | None = None, out: str = "_tb") -> DataFrame:
    """Add a bucket number that grows along ``order`` within each series.

    The rows are range-partitioned by series and order, so buckets hold about
    equally many rows however the times are spread: neither a stray row from
    decades ago nor a burst within one instant makes a large bucket, as long as
    ``order`` tells the rows apart.  Spark chooses how many buckets there are
    unless ``buckets`` is given.  The result is checkpointed, which keeps the
    borders fixed and spares later scans from computing ``df`` again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [*keys, *order]
    ranged = df.repartitionByRange(buckets, *by) if buckets else df.repartitionByRange(*by)
    return ranged.withColumn(out, F.spark_partition_id()).checkpoint()


def seq_bucket(seq: str = "seq", width: int = SEQ_BUCKET) -> Column:
    return floor_div(seq, width)


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """1-based position of each row within its series in ``order`` order."""
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    counts = staged.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    return (
        staged.join(offsets, [*keys, _B])
        .withColumn(out, F.col("_off") + F.row_number().over(inside))
        .drop("_off", _B)
    )


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Greatest ``value`` over all earlier rows of the series (NULL for the first row)."""
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    maxima = staged.groupBy(*keys, _B).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*keys, _B, F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(carry, [*keys, _B])
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside)))
        .drop("_carry", _B)
    )


def last_in_force(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str) -> DataFrame:
    """The last non-NULL ``value`` at or before each row in ``order`` (the row itself included).

    ``order`` must be a strict order within the series; the last value of a
    bucket is the non-NULL value whose order tuple is greatest.
    """
    keys = list(keys)
    staged = df.withColumn(_B, bucket)
    order_key = F.struct(*[F.col(c) for c in order])
    lasts = staged.groupBy(*keys, _B).agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_key)).alias("_blast"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(*keys, _B, F.last("_blast", ignorenulls=True).over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        staged.join(carry, [*keys, _B])
        .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("_carry")))
        .drop("_carry", _B)
    )
