"""Document fingerprints from spot signatures.

Common words (anchors) are spread over running text but rare in menus, lists and
adverts.  Each anchor starts a chain of the next ``CHAIN`` content words; the set
of these chains is a document's fingerprint.  It stays mostly the same when a
text is edited, reordered by paragraphs or framed by other text.

Two fingerprints are compared by the Jaccard likeness of their sets.  Sets whose
lengths differ too much can't be alike, so ``alike_pairs`` compares only
neighbouring length partitions and prunes with the rarest chains first.

Defined results: a text without anchors uses every word as an anchor; a null or
empty text, or one of white space, has the empty fingerprint; two empty
fingerprints have likeness 1, an empty and another one 0; the document after the
last is the first; rows without ``doc_id`` come before all others and are never
the one after the last; repeated ids follow each other in order of their texts;
other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.frames import documents

CHAIN = 2
PART_ROWS = 4096
MOST_PARTS = 10_000
# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from had has have he in is it not of on or she that the they this to was were which with you
als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht oder sich sie sind um und von war wie wir zu
au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous ou par pas pour que qui se son sur un une vous
al como con de del el ella en es esta este la las lo los más no o para pero por que se su sus un una y
""".split()


def _hashes(spelled: list[str]) -> np.ndarray:
    return words.split(*words.utf8(pa.array([" ".join(spelled)]))).hashes


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct chains, as ascending 32-bit values."""
    common = np.unique(_hashes(ANCHORS))
    result: list[np.ndarray] = []
    for _, data, offsets in words.chunks(texts):
        found = words.split(data, offsets)
        text = found.text_of()
        anchor = common[np.minimum(np.searchsorted(common, found.hashes), len(common) - 1)] == found.hashes
        content = np.flatnonzero(~anchor)
        starts = anchor | ~np.bincount(text[anchor], minlength=len(offsets) - 1).astype(bool)[text]
        at = np.flatnonzero(starts)
        value, following = found.hashes[at].copy(), np.searchsorted(content, at, side="right")
        for step in range(CHAIN):
            place = following + step
            word = content[np.minimum(place, len(content) - 1)] if len(content) else np.zeros(len(at), dtype=np.int64)
            inside = (place < len(content)) & (text[word] == text[at])
            value = words.mix(value) + np.where(inside, found.hashes[word], np.uint64(0))
        first = np.concatenate([[0], np.cumsum(np.bincount(text[at], minlength=len(offsets) - 1))]).astype(np.int64)
        values, first = words.distinct(words.mix(value) >> np.uint64(32), first)
        result += np.split(values.astype("<u4"), first[1:-1])
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard likeness of two fingerprints."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def write_fingerprint(values: np.ndarray) -> str:
    return base64.b64encode(values.tobytes()).decode()


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, text, part, extra`` in partitions sorted so that each document is followed by the next one.

    Parts are ranges of ``doc_id``.  The first document of each part is repeated
    at the end of the part before it, marked ``extra``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    known = rows.agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("low")).first()
    parts = min(MOST_PARTS, max(1, math.ceil(known["n"] / PART_ROWS)))
    bounds = [known["low"] or 0]
    if parts > 1:
        shares = [k / parts for k in range(1, parts)]
        bounds = sorted({*bounds, *rows.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0]})

    def place(ids: pd.Series) -> pd.DataFrame:
        known = ids.fillna(bounds[0]).astype(np.int64).to_numpy()
        part = np.searchsorted(bounds, known, side="right") - 1
        opens = (np.array(bounds)[part] == known) & ids.notna().to_numpy()
        return pd.DataFrame({"part": part, "opens": opens})

    place.__annotations__ = {"ids": pd.Series, "return": pd.DataFrame}
    placed = rows.withColumn("place", F.pandas_udf(place, "part int, opens boolean")("doc_id"))
    own = F.struct(F.col("place.part").alias("part"), F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("place.part") - 1, F.lit(len(bounds))).alias("part"), F.lit(True).alias("extra"))
    dealt = placed.select("doc_id", "text", F.explode(F.when(F.col("place.opens"), F.array(own, before)).otherwise(F.array(own))).alias("to")).select("doc_id", "text", "to.*")
    return dealt.repartition(len(bounds), "part").sortWithinPartitions("part", "extra", "doc_id", "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edited text has its last quarter replaced by the beginning of the next
    document.  Per row of ``docs(doc_id, text)``: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = pa.Table.from_batches([*last, batch.slice(start, 1000)]).combine_chunks()
                last = rows.slice(len(rows) - 1).to_batches()
                own, texts = fingerprints(rows["text"].combine_chunks()), [x or "" for x in rows["text"].to_pylist()]
                part, extra, ids = rows["part"].to_pylist(), rows["extra"].to_pylist(), rows["doc_id"].to_pylist()
                chosen = [k for k in range(len(rows) - 1) if not extra[k] and part[k] == part[k + 1]]
                cuts = [len(texts[k]) // 4 for k in chosen]
                edited = [texts[k][: len(texts[k]) - cut] + texts[k + 1][:cut] for k, cut in zip(chosen, cuts, strict=True)]
                marks = fingerprints(pa.array(edited, pa.string()))
                yield pa.record_batch(
                    [
                        pa.array([ids[k] for k in chosen], pa.int64()),
                        pa.array([len(texts[k]) for k in chosen], pa.int64()),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                        pa.array([write_fingerprint(own[k]) for k in chosen], pa.string()),
                        pa.array([write_fingerprint(x) for x in marks], pa.string()),
                        pa.array([likeness(own[k], x) for k, x in zip(chosen, marks, strict=True)], pa.float64()),
                        pa.array([likeness(own[k], own[k + 1]) for k in chosen], pa.float64()),
                    ],
                    [x.split()[0] for x in schema.split(", ")],
                )

    return _with_successors(docs).mapInArrow(run, schema)


def alike_pairs(marked: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of distinct fingerprints with a likeness of at least ``least``: ``a, b, likeness``.

    ``marked(id, chains)`` has one row per distinct fingerprint, its chains as an
    array.  Partition ``k`` holds sets of ``1 / least ** k`` chains and more, so
    partners are in the same or a neighbouring partition; of each set only the
    rarest chains, one of which two alike sets must share, are joined.
    """
    size = F.size("chains")
    rows = marked.where(size > 0).withColumn("level", F.floor(F.log(size) / F.lit(-math.log(least))).cast("int"))
    posted = rows.select("id", "level", F.size("chains").alias("size"), F.explode("chains").alias("chain"))
    counts = posted.groupBy("chain").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(counts, "chain").groupBy("id", "level", "size").agg(F.sort_array(F.collect_list(F.struct("n", "chain"))).alias("shared"))
    needed = F.ceil(F.col("size") * F.lit(least)).cast("int")
    prefix = shared.where(F.size("shared") >= needed).select("id", "level", "size", F.explode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("post"))
    left = prefix.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "level", "post.chain")
    right = prefix.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.explode(F.array(F.col("level") - 1, F.col("level"), F.col("level") + 1)).alias("level"), "post.chain")
    near = left.join(right, ["level", "chain"]).where("a < b").where(F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b")).select("a", "b").distinct()
    for side in ("a", "b"):
        near = near.join(marked.select(F.col("id").alias(side), F.col("chains").alias(f"chains_{side}")), side)
    both = F.size(F.array_intersect("chains_a", "chains_b"))
    return near.select("a", "b", (both / (F.size("chains_a") + F.size("chains_b") - both)).alias("likeness")).where(F.col("likeness") >= least)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return fingerprint_edits(documents(spark, folder))
