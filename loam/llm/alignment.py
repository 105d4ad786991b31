"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers encode the same bytes, so a text falls into groups between the
offsets where a token of each ends.  These shared cuts are found by divide and
conquer: a common end near the middle is located by bisection, then both halves
are treated alike; an interval without a shared cut is a group.

Neither tokenizer joins anything across a space that follows a word, so such
spaces are shared cuts from the start.  Each distinct stretch between them is
encoded and divided once per block of documents.

Two tokens are linked where their bytes overlap.  A link's count tells how many
links of the whole corpus join the same two ids, which ranks the partners of an
id when embeddings are carried over from one vocabulary to the other.  Counting
takes two steps: documents are worked on in blocks of about ``BLOCK_BYTES``, each
block counts its id pairs once, and after the counts are added up over all
blocks, each block gets those of its own pairs back.

Defined results: a null or empty text, and one whose tokens don't spell it, has
no tokens: all numbers are 0 and the hash is empty.  Repeated rows count again;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loam.llm import words
from loam.llm.frames import documents
from loam.session import run_folder

BLOCK_BYTES = 4 << 20
# How the byte-level tokenizer splits a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
# Rows of documents, and one row per block with the codes of its id pairs and how often each is linked.
# A document's `places` point into the codes of its block.
ALIGNED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places array<int>, times array<long>, codes array<long>"
B_IDS = (1 << 32) - 1
"""A pair's code is A's id, shifted by 32 bits, and B's."""


class Tokenizers(NamedTuple):
    """The definitions of a byte-level BPE tokenizer (A), as ranked tokens, and a sentencepiece model (B)."""

    a: bytes
    b: bytes


def read_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.tiktoken", b: str = "piece_bpe_32k.model") -> Tokenizers:
    """Read both from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), "rb") as first, open(os.path.join(folder, b), "rb") as second:
        return Tokenizers(first.read(), second.read())


def shared_cuts(a: np.ndarray, b: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B whether a group ends with it.

    ``a`` and ``b`` are the ascending ends of tokens, ``a_first`` and ``b_first``
    where the tokens of each stretch begin.  All intervals are divided at once:
    each looks for a common end from its middle outwards, until it has one or
    is searched through and so is a group.
    """
    cut_a, cut_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    cut_a[a_first[1:] - 1] = cut_b[b_first[1:] - 1] = True
    low, high = a_first[:-1], a_first[1:] - 1
    while len(low):
        middle, step = (low + high) // 2, 0
        found = np.full(len(low), -1)
        looking = np.flatnonzero(low < high)
        while len(looking):
            for place in (middle[looking] - step, middle[looking] + 1 + step):
                inside = (place >= low[looking]) & (place < high[looking]) & (found[looking] < 0)
                own, place = looking[inside], place[inside]
                at = np.searchsorted(b, a[place])
                common = b[at] == a[place]
                found[own[common]], cut_b[at[common]] = place[common], True
            step += 1
            looking = looking[(found[looking] < 0) & ((middle[looking] - step >= low[looking]) | (middle[looking] + 1 + step < high[looking]))]
        split = found >= 0
        cut_a[found[split]] = True
        low, high = np.concatenate([low[split], found[split] + 1]), np.concatenate([found[split], high[split]])
    return cut_a, cut_b


class Stretches(NamedTuple):
    """Aligned stretches of text: numbers of tokens and groups, the groups in writing, and the codes of the linked ids."""

    spelled: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    codes: np.ndarray


class Vocabulary:
    """The bytes of every token."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.length = np.array([len(x) for x in tokens], dtype=np.int64)
        self._first = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spells(self, ids: np.ndarray, first: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each stretch's ids (from ``first`` on) spell its bytes (from ``offsets`` on)."""
        spelled = np.append(0, np.cumsum(self.length[ids]))[first]
        same = np.diff(spelled) == np.diff(offsets)
        written = self._data[ragged(self._first[ids], self.length[ids])]
        at = ragged(spelled[:-1][same], np.diff(spelled)[same])
        wrong = written[at] != data[ragged(offsets[:-1][same], np.diff(offsets)[same])]
        wrong = np.append(0, np.cumsum(wrong))[np.append(0, np.cumsum(np.diff(offsets)[same]))]
        same[same] = np.diff(wrong) == 0
        return same


class Aligner:
    """Aligns stretches of text between two vocabularies."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizers.a.splitlines())}
        self._a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=tokenizers.b)
        self._spelled_a = Vocabulary(sorted(ranks, key=ranks.__getitem__))
        pieces = (self._b.id_to_piece(k) for k in range(self._b.get_piece_size()))
        self._spelled_b = Vocabulary([bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in pieces])
        most = max(len(self._spelled_a.length), len(self._spelled_b.length))
        self._written = [f"{k}{mark}" for k in range(most) for mark in ",|;"]

    def __call__(self, stretches: list[bytes]) -> Stretches:
        """Align distinct stretches, each of which begins with a space."""
        texts = [x.decode() for x in stretches]
        a, a_first = flat([self._a.encode_ordinary(x) for x in texts])
        b, b_first = flat(self._b.encode([x[1:] for x in texts], num_threads=1))
        data, offsets = np.frombuffer(b"".join(stretches), dtype=np.uint8), np.append(0, np.cumsum([len(x) for x in stretches], dtype=np.int64))
        spelled = self._spelled_a.spells(a, a_first, data, offsets) & self._spelled_b.spells(b, b_first, data, offsets)
        a, b = a[np.repeat(spelled, np.diff(a_first))], b[np.repeat(spelled, np.diff(b_first))]
        n_a, n_b = np.diff(a_first) * spelled, np.diff(b_first) * spelled
        kept_a, kept_b = np.append(0, np.cumsum(n_a[spelled])), np.append(0, np.cumsum(n_b[spelled]))

        ends_a, ends_b = np.cumsum(self._spelled_a.length[a]), np.cumsum(self._spelled_b.length[b])
        cut_a, cut_b = shared_cuts(ends_a, ends_b, kept_a, kept_b)
        # Each end of a token closes one stretch of bytes that a single pair of tokens covers.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)[: len(ends)]]
        codes = (a[np.searchsorted(ends_a, ends)] << 32) + b[np.searchsorted(ends_b, ends)]
        bounds = np.append(0, np.cumsum(np.diff(offsets) * spelled))
        n_links, n_groups = np.diff(np.searchsorted(ends, bounds, side="right")), np.diff(np.searchsorted(ends_a[cut_a], bounds, side="right"))

        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marked = np.concatenate([3 * a + cut_a, 3 * b + 2 * cut_b])[order]
        written = list(map(self._written.__getitem__, marked.tolist()))
        stops = np.append(0, np.cumsum(n_a + n_b)).tolist()
        return Stretches(spelled, n_a, n_b, n_groups, n_links, ["".join(written[i:j]) for i, j in zip(stops[:-1], stops[1:], strict=True)], codes)


_loaded: dict[int, Aligner] = {}


def aligner(tokenizers: Tokenizers) -> Aligner:
    """This worker's aligner, loaded once."""
    key = zlib.crc32(tokenizers.b, zlib.crc32(tokenizers.a))
    if key not in _loaded:
        _loaded[key] = Aligner(tokenizers)
    return _loaded[key]


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches begin: with each text, and at spaces after a word unless they end the text.

    White space beyond ASCII is not told apart from letters here, so one neighbour at least has to be visible ASCII.
    """
    visible = (data > 0x20) & (data < 0x7F)
    starts = np.zeros(len(data), dtype=bool)
    starts[1:-1] = (data[1:-1] == 0x20) & ~words.SPACE[data[:-2]] & (visible[:-2] | visible[2:])
    texts = np.flatnonzero(np.diff(offsets))
    starts[offsets[texts + 1] - 1] = False
    starts[offsets[texts]] = True
    return np.flatnonzero(starts)


def ragged(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``first[k] .. first[k] + lengths[k]`` of all k, end to end."""
    stop = np.cumsum(lengths)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(first - stop + lengths, lengths)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists end to end, and where each begins."""
    first = np.append(0, np.cumsum([len(x) for x in lists], dtype=np.int64))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(first[-1])), first


def align_block(doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray, align: Aligner) -> Iterator[dict[str, pa.Array]]:
    """The columns of ``ALIGNED`` for a group of texts that begin with an added space, then those of its block row."""
    starts = stretch_starts(data, offsets)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, sample, kind = np.unique(words.RangeHash(data)(starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = align([raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)])

    # A text with a stretch that its tokens don't spell has none at all.
    doc = np.repeat(np.arange(len(doc_ids)), np.diff(np.searchsorted(starts, offsets)))
    whole = np.ones(len(doc_ids), dtype=bool)
    whole[doc[~found.spelled[kind]]] = False
    kind, doc = kind[whole[doc]], doc[whole[doc]]
    first = np.searchsorted(doc, np.arange(len(doc_ids) + 1))
    total = lambda values: np.diff(np.append(0, np.cumsum(values[kind]))[first])

    # The block's distinct id pairs, and which of them each text links how often.
    codes, place = np.unique(found.codes, return_inverse=True)
    links = place[ragged((np.cumsum(found.n_links) - found.n_links)[kind], found.n_links[kind])]
    pairs, times = np.unique(np.repeat(doc, found.n_links[kind]) * (len(codes) + 1) + links, return_counts=True)
    bounds = pa.array(np.searchsorted(pairs, np.arange(len(doc_ids) + 1) * (len(codes) + 1)), pa.int32())
    written = ("".join(map(found.groups.__getitem__, kind[a:b].tolist()))[:-1] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
    yield {
        "doc_id": doc_ids,
        "n_a": total(found.n_a),
        "n_b": total(found.n_b),
        "n_groups": total(found.n_groups),
        "n_links": total(found.n_links),
        "groups_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written]),
        "places": pa.ListArray.from_arrays(bounds, pa.array(pairs % (len(codes) + 1), pa.int32())),
        "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
    }
    yield {"times": pa.array([np.bincount(links, minlength=len(codes))], pa.list_(pa.int64())), "codes": pa.array([codes], pa.list_(pa.int64()))}


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: numbers of tokens, groups and links, how common the links are, and a hash of the groups.

    ``n_best`` counts the links whose A id is the most common partner of their
    B id, ties included; ``count_sum`` adds up the links' counts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    layout = to_arrow_schema(StructType.fromDDL(ALIGNED))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in words.chunks(batch["text"], BLOCK_BYTES):
                for columns in align_block(batch["doc_id"].slice(rows.start, rows.stop - rows.start), data, offsets, aligner(shared.value)):
                    n = len(columns["times"])
                    columns["block"] = pa.array(np.full(n, block))
                    yield pa.RecordBatch.from_arrays([columns.get(x.name, pa.nulls(n, x.type)) for x in layout], schema=layout)
                block += 1

    path = run_folder(spark, "alignment")
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    docs.select(F.col("doc_id").cast("long"), spaced).mapInArrow(work, ALIGNED).write.parquet(path)
    return count_links(spark.read.parquet(path))


def count_links(aligned: DataFrame) -> DataFrame:
    """Add up each id pair's links over all blocks, and give every document those of its own."""
    pairs = aligned.where(F.col("codes").isNotNull()).select("block", F.posexplode(F.arrays_zip("codes", "times")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.codes").alias("code"), F.col("pair.times").alias("times"))
    counts = pairs.groupBy("code").agg(F.sum("times").alias("links")).withColumn("b", F.col("code").bitwiseAND(F.lit(B_IDS)))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    counts = counts.join(most, "b").select("code", "links", (F.col("links") == F.col("most")).alias("best"))
    own = pairs.join(counts, "code").select(F.col("block").alias("of_block"), "place", "links", "best")
    texts = aligned.where(F.col("codes").isNull()).drop("codes")

    def work(texts: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        places, times = (texts[name].combine_chunks() for name in ("places", "times"))
        offsets = places.offsets.to_numpy()
        at, times = places.values.to_numpy(), times.values.to_numpy()
        total = lambda values: np.diff(np.append(0, np.cumsum(values[at] * times))[offsets]) if len(at) else np.zeros(len(texts), dtype=np.int64)
        counted = texts.append_column("n_best", pa.array(total(own["best"].to_numpy().astype(np.int64)))).append_column("count_sum", pa.array(total(own["links"].to_numpy())))
        return counted.select([column.split()[0] for column in RESULT.split(", ")])

    return texts.groupBy("block").cogroup(own.groupBy("of_block")).applyInArrow(work, RESULT)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents, aligned between the byte-level and the sentencepiece vocabulary."""
    return align_documents(documents(spark, folder), read_tokenizers())
