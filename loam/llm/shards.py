"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Equal texts form a group that is never split.  Groups sorted by size enter the
shard with the tightest remaining capacity that still holds them; the shards'
remaining capacities stand in a balanced tree, so that each placement takes
logarithmic time.  ``pack`` minimises the number of shards of a fixed capacity;
``assign_shards`` looks for the smallest capacity at which a fixed number of
shards suffices, which makes their sizes nearly equal.

The packed items are few whatever the input: groups above ``1 / PARCELS`` of
all bytes are items of their own (there are at most ``PARCELS`` of them), and
all smaller groups are first gathered by hash into ``PARCELS`` parcels.

Defined results: a null text is treated as an empty one; repeated rows are each
placed; slots follow ``doc_id``, with ties in any order; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.frames import checkpoint, documents

SHARDS = 16
PARCELS = 8192
RUNS = 4096


class CapacityTree:
    """Bins in order of remaining capacity in a treap, a search tree that pseudo-random priorities keep balanced."""

    def __init__(self) -> None:
        self._root = 0
        self._key: list[tuple[int, int]] = [(0, 0)]
        self._left, self._right, self._priority = [0], [0], [0]

    def _split(self, node: int, key: tuple[int, int]) -> tuple[int, int]:
        """The subtrees below ``key`` and from ``key`` on."""
        if not node:
            return 0, 0
        if self._key[node] < key:
            self._right[node], high = self._split(self._right[node], key)
            return node, high
        low, self._left[node] = self._split(self._left[node], key)
        return low, node

    def _merge(self, low: int, high: int) -> int:
        if not low or not high:
            return low or high
        if self._priority[low] > self._priority[high]:
            self._right[low] = self._merge(self._right[low], high)
            return low
        self._left[high] = self._merge(low, self._left[high])
        return high

    def add(self, remaining: int, bin_number: int) -> None:
        self._key.append((remaining, bin_number))
        self._left.append(0)
        self._right.append(0)
        self._priority.append(len(self._key) * 0x9E3779B1 % (1 << 32))
        low, high = self._split(self._root, self._key[-1])
        self._root = self._merge(self._merge(low, len(self._key) - 1), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the tightest remaining capacity of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if not high:
            self._root = low
            return None
        node = high
        while self._left[node]:
            node = self._left[node]
        found = self._key[node]
        _, rest = self._split(high, (found[0], found[1] + 1))
        self._root = self._merge(low, rest)
        return found


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Best-fit-decreasing: the bin of each size and the number of bins.  A size above ``capacity`` gets a bin alone."""
    tree, bins, count = CapacityTree(), [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = tree.take(sizes[k])
        if found is None:
            found = (max(capacity, sizes[k]), count)
            count += 1
        bins[k] = found[1]
        tree.add(found[0] - sizes[k], found[1])
    return bins, count


def balance(sizes: list[int], shards: int) -> list[int]:
    """Pack into ``shards`` bins at the smallest capacity that suffices, found by bisection."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high, best = 2 * low, None
    while best is None:
        bins, count = pack(sizes, high)
        best = bins if count <= shards else None
        high = high if best else 2 * high
    while high - low > max(1, low // 20000):
        middle = (low + high) // 2
        bins, count = pack(sizes, middle)
        if count <= shards:
            high, best = middle, bins
        else:
            low = middle
    return best


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1.  The law is ``bytes``: sizes of
    the shards are near equal, as far as the largest group allows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    spark = docs.sparkSession
    rows = checkpoint(docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")))
    parcel = F.pmod(F.xxhash64("group"), F.lit(PARCELS)).cast("int")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).withColumn("parcel", parcel)
    large = groups.where(F.col("size") * PARCELS > total).toPandas()
    small = groups.where(F.col("size") * PARCELS <= total).groupBy("parcel").agg(F.sum("size").alias("size")).orderBy("parcel").toPandas()
    large = large.sort_values("group")
    bins = balance([*large["size"].tolist(), *small["size"].tolist()], shards)
    items = pd.DataFrame({"group": [*large["group"], *[None] * len(small)], "parcel": [*large["parcel"], *small["parcel"]], "shard": bins})
    own = spark.createDataFrame(items[: len(large)][["group", "shard"]].values.tolist(), "group string, own int")
    shared = spark.createDataFrame(items[len(large) :][["parcel", "shard"]].values.tolist(), "parcel int, shared int")
    placed = rows.withColumn("parcel", parcel).join(F.broadcast(own), "group", "left").join(F.broadcast(shared), "parcel", "left").withColumn("shard", F.coalesce("own", "shared"))
    return number_slots(placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``, without gathering a shard in one task.

    Rows are counted per shard and run (a hash of ``doc_id``); the counts of
    ``RUNS`` runs per shard give each run its first slot.
    """
    runs = placed.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int"))
    counts = runs.groupBy("shard", "run").agg(F.count("*").alias("n")).toPandas().sort_values(["shard", "run"])
    counts["first"] = counts.groupby("shard")["n"].cumsum() - counts["n"]
    first = placed.sparkSession.createDataFrame(counts[["shard", "run", "first"]].astype(np.int64), "shard long, run long, first long")
    order = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id"))
    return runs.withColumn("slot", order - 1).join(F.broadcast(first), ["shard", "run"]).withColumn("slot", F.col("slot") + F.col("first")).drop("run", "first")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in 16 shards of near equal size."""
    return assign_shards(documents(spark, folder))
