"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Every document has the set of its distinct five-word shingles and a signature
of ``COORDINATES`` minima of that set.  Two documents whose sets are alike
agree in most coordinates.  Documents are posted under each (coordinate,
value); pairs that agree in at least ``MATCHES`` coordinates are confirmed on
the full sets.

* Prefix merging: postings are ordered by frequency.  Two signatures that
  agree in T of K coordinates share one of their K - T + 1 rarest postings, so
  only those generate candidates.  A value that many unlike documents share
  (a common passage) is almost never among them.
* Skip merging: postings with one document are dropped, and with them every
  document that shares fewer than T postings with anyone.

Candidates that are connected form a family, and each family is compared in
one place, or in blocks of bounded size.  At a similarity of 0.85 a pair falls
short of 94 of 128 matches about twice in ten thousand, at 0.9 never.

Defined results: a null or empty text, or one of white space only, has no
shingles and is linked with nothing; a text of one to four words has its whole
word sequence as its one shingle; equal sets are one component whatever the
texts; a row without ``doc_id`` is linked with nothing and has no component;
repeated rows are each returned; columns besides ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.components import connected_components
from loam.llm.frames import checkpoint, documents, map_batches

SHINGLE_WORDS = 5
COORDINATES = 128
MATCHES = 94
SIMILARITY_PERCENT = 85
BLOCK = 4096
FACTORS = words.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of minima per text that has shingles.

    Minima are small numbers, so they are mixed before they are cut to 32 bits;
    otherwise unlike documents would often agree by chance.
    """
    heads = first[:-1][first[:-1] < first[1:]]
    rows = np.empty((len(heads), COORDINATES), dtype=np.int32)
    if len(heads):
        for k, factor in enumerate(FACTORS):
            rows[:, k] = (words.mix(np.minimum.reduceat(values * factor, heads)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return rows


def _set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each text's set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words.mix(values), dtype=np.uint64)])
    return words.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sets(batch: pa.RecordBatch):
    for rows, data, offsets in words.chunks(batch.column("text")):
        values, first = words.distinct(*words.shingles(words.split(data, offsets), SHINGLE_WORDS))
        yield batch.slice(rows.start, rows.stop - rows.start), values, first


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, text_key, n_shingles, set_key, signature``; the last two are null without shingles."""

    def work(batch: pa.RecordBatch):
        for rows, values, first in _sets(batch):
            counts = np.diff(first)
            bare = counts == 0
            signed = _signatures(values, first)
            offsets = np.concatenate([[0], np.cumsum(~bare)]) * COORDINATES
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=np.append(bare, False)), pa.array(signed.ravel()))
            yield pa.record_batch([rows.column("doc_id"), rows.column("text_key"), pa.array(counts, pa.int64()), pa.array(_set_keys(values, first), mask=bare), lists], ["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"), work, "doc_id long, text_key long, n_shingles long, set_key long, signature array<int>")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the ``wanted(doc_id, node)`` documents: ``node, signature, shingles``."""

    def work(batch: pa.RecordBatch):
        for rows, values, first in _sets(batch):
            keep = _set_keys(values, first) == rows.column("node").to_numpy()
            if keep.any():
                data, ends = values.tobytes(), (first * 8).tolist()
                shingles = [data[a:b] for a, b, k in zip(ends[:-1], ends[1:], keep, strict=True) if k]
                signed = _signatures(values, first)[keep[np.diff(first) > 0]]
                signatures = [row.tobytes() for row in signed]
                yield pa.record_batch([rows.column("node").filter(pa.array(keep)), pa.array(signatures, pa.binary()), pa.array(shingles, pa.binary())], ["node", "signature", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("node", "text")
    return map_batches(chosen, work, "node long, signature binary, shingles binary").dropDuplicates(["node"])


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Each node of a group with the first node of the group that it is linked with, directly or through others."""
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    signatures = np.stack([np.frombuffer(x, np.int32) for x in group["signature"]])
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posted = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(counts)
    tokens = np.split(token, np.cumsum(sizes)[:-1])
    root = np.arange(len(sets))
    for i, own in enumerate(tokens):
        collisions = np.count_nonzero(signatures[i] == signatures[:i], axis=1)
        if i and collisions.max() >= MATCHES:
            lengths = counts[own]
            at = np.arange(lengths.sum()) + np.repeat(ends[own] - np.cumsum(lengths), lengths)
            both = np.bincount(posted[at], minlength=len(sets))[:i]
            linked = (collisions >= MATCHES) & (100 * both >= SIMILARITY_PERCENT * (sizes[:i] + sizes[i] - both))
            joined = np.append(np.unique(root[:i][linked]), i)
            root[: i + 1][np.isin(root[: i + 1], joined)] = joined[0]
    return pd.DataFrame({"a": nodes, "b": nodes[root]})


def _candidates(sets: DataFrame) -> DataFrame:
    """Prefix postings ``key, node`` of the nodes that share at least ``MATCHES`` postings."""
    posted = sets.select("node", F.posexplode("signature").alias("coordinate", "value"))
    posted = posted.select("node", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = posted.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared"))
    prefix = F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1})")
    return own.where(F.size("shared") >= MATCHES).select("node", F.explode(prefix).alias("post")).select("post.key", "node")


def _families(candidates: DataFrame) -> DataFrame:
    """Nodes that may be linked, directly or through others, in groups ``family, part`` of bounded size.

    A family of more than ``BLOCK`` nodes is dealt into blocks, and every two
    blocks meet in one group.
    """
    heads = candidates.groupBy("key").agg(F.min("node").alias("head"))
    family = connected_components(candidates.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("label", "family")
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.hash("node"), F.col("blocks"))
    dealt = family.join(blocks, "family").withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or block != other")
    return dealt.select("node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _labelled(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, text_key, n_shingles, label, component_id``; the last two are null for rows that can't be linked."""
    rows = checkpoint(sketches(docs))
    sets = rows.where("set_key is not null and doc_id is not null").groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    families = checkpoint(_families(checkpoint(_candidates(sets))))
    full = _full_sets(docs, sets.select("doc_id", "node").join(families.select("node").distinct(), "node", "left_semi"))
    linked = full.join(families, "node").groupBy("family", "low", "high").applyInPandas(_links, "a long, b long")
    labels = connected_components(linked)
    nodes = sets.select("node", "doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = nodes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = nodes.join(smallest, "label").select(F.col("node").alias("set_key"), "label", "component_id")
    own = lambda name: F.when(F.col("doc_id").isNotNull(), F.col(name)).alias(name)
    return rows.drop("signature").join(found, "set_key", "left").select("doc_id", "text_key", "n_shingles", own("label"), own("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at least 85 % similarity; ``kept`` marks the one document of each
    component that has it.
    """
    return _labelled(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns, and every row that is linked with nothing.

    The row with the smallest ``doc_id`` stays, among several texts of that
    document the one with the smallest hash, and one of its copies.
    """
    texts = _labelled(docs).where("label is not null").groupBy("label", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    chosen = texts.groupBy("label").agg(F.min(F.struct("doc_id", "text_key")).alias("chosen"))
    stays = F.col("chosen") == F.struct("doc_id", "text_key")
    surplus = checkpoint(texts.join(chosen, "label").select(F.col("doc_id").alias("id"), F.col("text_key").alias("hash"), "copies", stays.alias("stays")).where("copies > 1 or not stays"))
    same = (docs["doc_id"].cast("long") == surplus["id"]) & (F.xxhash64(docs["text"]) == surplus["hash"])
    single = docs.join(surplus, same, "left_anti")
    copied = docs.join(surplus.where("stays"), same, "left_semi")
    return single.union(copied.dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(documents(spark, folder))
