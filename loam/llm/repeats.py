"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same or another document.  Matches never cross documents.

Every such string (a window) has one anchor, the ``GRAM``-byte gram with the
smallest hash in it, so equal windows have equal anchors at equal places.  This
aligns all candidates without sorting suffixes:

1. Each anchor gives at most two cores of 116 bytes, of which each window around
   it contains one.  Windows can only be equal if they share a core; cores
   that occur once are dropped.
2. Occurrences of a core whose whole neighbourhood is equal are repeated
   throughout.  However many there are, one of them stands for all.
3. Different neighbourhoods of a core are compared window by window, all of a core
   in one place.  A core with more than ``HOT_ROWS`` places is taken apart into its
   windows first, which are dealt by their content and compared as a stream.

Defined results: a null text is an empty one; texts shorter than ``LENGTH`` lose
nothing; of exact copies every byte goes; rows that share a ``doc_id`` are cleaned
by the union of their matches; a row without ``doc_id`` keeps all its bytes and
makes nothing else repeated; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.frames import documents, map_batches, release_memory

LENGTH = 200
GRAM = 32
STARTS = LENGTH - GRAM + 1
SIDE = (LENGTH - GRAM) // 2
CORE = LENGTH - SIDE
GROUP_ROWS = 20_000
HOT_ROWS = 20_000
SLICE = 17
CORES = "key long, around long, doc_id long, core int, low int, high int"
"""A core's content, its neighbourhood's, its place, and how far before it its windows start."""


def _cores(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns text, key, around, core, low and high of all cores of some texts; places count from the data's start."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    ranges = words.RangeHash(data)
    places = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    order = (ranges(places, places + GRAM) >> bits << bits) | places.astype(np.uint64)
    padded = np.full(-(-len(order) // STARTS) * STARTS, np.iinfo(np.uint64).max)
    padded[: len(order)] = order
    table = padded.reshape(-1, STARTS)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - LENGTH + 1
    anchor = (np.minimum(after[:count], before[STARTS - 1 : STARTS - 1 + count]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    start = np.flatnonzero(np.arange(count) + LENGTH <= offsets[1:][text])
    anchor, text = anchor[start], text[start]
    right = anchor - start <= SIDE
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (right[1:] != right[:-1]) | (text[1:] != text[:-1])])) if len(start) else start
    last = np.append(new[1:], len(start))[: len(new)] - 1
    core = np.where(right[new], anchor[new], anchor[new] - SIDE)
    low, high = core - start[last], core - start[new]
    key = words.mix(ranges(core, core + CORE) + right[new].astype(np.uint64))
    around = words.mix(ranges(start[new], start[last] + LENGTH) + (low * 256 + high).astype(np.uint64))
    return text[new], key.view(np.int64), around.view(np.int64), core, low, high


def _find_cores(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in words.chunks(batch.column("text")):
        text, key, around, core, low, high = _cores(data, offsets)
        ids = batch.column("doc_id").slice(rows.start, rows.stop - rows.start).take(pa.array(text))
        yield pa.record_batch([pa.array(key), pa.array(around), ids, *[pa.array(x.astype(np.int32)) for x in (core - offsets[text], low, high)]], [x.split()[0] for x in CORES.split(", ")])


def _neighbourhoods(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes on both sides of each wanted core, padded at the ends of the text.

    A hot core gives a row without sides for each of its windows instead, whose
    key is the window's content and whose ``low`` and ``high`` are its place.
    """
    keys, ids, cores, lows, highs, knowns, sides = [], [], [], [], [], [], []
    for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
        data = bytes(SIDE) + (text or "").encode() + bytes(SIDE)
        for x in wanted:
            if x["hot"]:
                shifts = range(x["low"], x["high"] + 1)
                own = x["key"].to_bytes(8, "little", signed=True)
                begins = [x["core"] + SIDE - shift for shift in shifts]
                keys += [int.from_bytes(hashlib.blake2b(data[a : a + LENGTH], digest_size=8, key=own + bytes([shift])).digest(), "little", signed=True) for a, shift in zip(begins, shifts, strict=True)]
                lows += shifts
                highs += shifts
                for column, value in ((ids, doc_id), (cores, x["core"]), (knowns, x["known"]), (sides, None)):
                    column += [value] * len(shifts)
                continue
            keys.append(x["key"])
            ids.append(doc_id)
            cores.append(x["core"])
            lows.append(x["low"])
            highs.append(x["high"])
            knowns.append(x["known"])
            sides.append(data[x["core"] : x["core"] + SIDE] + data[x["core"] + SIDE + CORE : x["core"] + 2 * SIDE + CORE])
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())
    yield pa.record_batch([pa.array(x, k) for x, k in zip((keys, ids, cores, lows, highs, knowns, sides), kinds, strict=True)], ["key", "doc_id", "core", "low", "high", "known", "sides"])


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Stretches covered by windows that another row of the same core has too."""
    key, core, low, high = (rows[x].to_numpy() for x in ("key", "core", "low", "high"))
    data = np.frombuffer(b"".join(rows["sides"].to_pylist()), dtype=np.uint8)
    ranges, base = words.RangeHash(data), np.arange(len(key)) * 2 * SIDE
    repeated = np.zeros((len(key), SIDE + 2), dtype=bool)
    for first in range(0, SIDE + 1, SLICE):
        shift = np.arange(first, min(first + SLICE, SIDE + 1))
        row, at = np.nonzero((low[:, None] <= shift) & (shift <= high[:, None]))
        shift = shift[at]
        begin = base[row] + SIDE - shift
        value = words.mix(ranges(begin, begin + SIDE) + words.mix(key[row].view(np.uint64) + shift.astype(np.uint64)))
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        hit = np.zeros(len(value), dtype=bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        repeated[row[hit], shift[hit]] = True
    repeated[rows["known"].to_numpy()] = False
    edge = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    row, first = np.nonzero(edge == 1)
    _, stop = np.nonzero(edge == -1)
    return pa.record_batch([rows["doc_id"].combine_chunks().take(pa.array(row)), pa.array((core[row] - stop + 1).astype(np.int32)), pa.array((core[row] - first + LENGTH).astype(np.int32))], ["doc_id", "start", "stop"])


def _compare_windows(rows: pa.Table) -> pa.RecordBatch:
    """Stretches of single windows whose key the row before or after has too."""
    key = rows["key"].to_numpy()
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    hit = rows.filter(pa.array((same[1:] | same[:-1]) & ~rows["known"].to_numpy())).combine_chunks()
    start = hit["core"].to_numpy() - hit["low"].to_numpy()
    return pa.record_batch([pa.array(hit["doc_id"].to_numpy(), pa.int64()), pa.array(start, pa.int32()), pa.array(start + LENGTH, pa.int32())], ["doc_id", "start", "stop"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows that arrive sorted by key, some thousand at a time.

    Rows with sides never part a key; of single windows only the last one is held.
    """
    held: list[pa.RecordBatch] = []
    last: list[pa.RecordBatch] = []
    for batch in batches:
        single = batch.column("sides").is_null()
        windows, batch = batch.filter(single), batch.filter(pc.invert(single))
        if windows.num_rows:
            yield _compare_windows(pa.Table.from_batches([*last, windows]))
            last = [windows.slice(windows.num_rows - 1)]
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) >= GROUP_ROWS:
            rows = pa.Table.from_batches(held).combine_chunks()
            key = rows["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield _compare(rows.slice(0, cut).combine_chunks())
            held = rows.slice(cut).to_batches()
    if held:
        yield _compare(pa.Table.from_batches(held).combine_chunks())
    held.clear()
    release_memory()


def _candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that are repeated throughout, and the neighbourhoods that are left to compare."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    cores = map_batches(texts, _find_cores, CORES)
    same = Window.partitionBy("key", "around")
    counted = (
        cores.withColumn("copies", F.count("*").over(same))
        .withColumn("number", F.row_number().over(same.orderBy("doc_id", "core")))
        .withColumn("all", F.count("*").over(Window.partitionBy("key")))
        .where(F.col("all") > 1)
    )
    full = counted.where("copies > 1").select("doc_id", (F.col("core") - F.col("high")).alias("start"), (F.col("core") - F.col("low") + LENGTH).alias("stop"))
    wanted = counted.where("all > copies and number = 1").groupBy("doc_id").agg(F.collect_list(F.struct("key", "core", "low", "high", (F.col("copies") > 1).alias("known"), (F.col("all") > HOT_ROWS).alias("hot"))).alias("wanted"))
    return full, map_batches(texts.join(wanted, "doc_id"), _neighbourhoods, "key long, doc_id long, core int, low int, high int, known boolean, sides binary")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs(doc_id, text)`` covered by repeated windows: ``doc_id, start, stop`` in bytes; they may overlap."""
    full, sides = _candidates(docs)
    found = sides.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_groups, "doc_id long, start int, stop int")
    return full.union(found)


def _cut(text: str | None, stretches: list[dict] | None) -> tuple[bytes, int, int, int]:
    """The remaining bytes, all bytes, removed bytes and removed runs."""
    data = (text or "").encode()
    runs: list[list[int]] = []
    for start, stop in sorted((x["start"], min(x["stop"], len(data))) for x in stretches or []):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        elif start < stop:
            runs.append([start, stop])
    edges = [0, *[x for run in runs for x in run], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(data), sum(b - a for a, b in runs), len(runs)


def _with_stretches(docs: DataFrame) -> DataFrame:
    per_document = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))
    return docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(per_document, "doc_id", "left")


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [_cut(*x) for x in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist(), strict=True)]
        numbers = [pa.array([x[k] for x in done], pa.int64()) for k in (1, 2, 3)]
        return pa.record_batch([batch.column("doc_id"), *numbers, pa.array([hashlib.sha256(x[0]).hexdigest() for x in done])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return map_batches(_with_stretches(docs.select("doc_id", "text")), work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated strings, in the same columns; ``n_chars`` follows the text.

    Documents of which nothing but white space is left are dropped.  A character
    that loses some of its bytes goes as a whole.
    """

    def rest(texts: pd.Series, stretches: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else _cut(a, [] if b is None else list(b))[0].decode(errors="ignore") for a, b in zip(texts, stretches, strict=True)], dtype=object)

    rest.__annotations__ = {"texts": pd.Series, "stretches": pd.Series, "return": pd.Series}
    cut = F.when(F.col("stretches").isNull(), F.col("text")).otherwise(F.pandas_udf(rest, "string")("text", "stretches"))
    left = _with_stretches(docs).withColumn("text", cut).where("stretches is null or trim(text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from each stored document."""
    return measure_repeats(documents(spark, folder))
