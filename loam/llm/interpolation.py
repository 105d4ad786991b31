"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair followed the first word, how often the word occurs at all, and an even
share for every known word and one unknown.  The mixture weights depend on how
often the first word was seen, in buckets of powers of two.  They are learned by
expectation-maximisation on held-out counts: each pair of ``TUNED`` documents is
judged by the counts that remain when it is deleted from them.

Counts cover all training documents.  Texts are dealt into blocks; each block
asks for the counts of its distinct words and pairs, which are added up in
buckets of their hashes and sent back.  So tokens never travel one by one, and
neither a vocabulary nor a count table is ever held in one place.  Pairs are told
apart by about 40 bits of their hash, words by 64.

Defined results: a null or empty text consists of its end alone; repeated rows
are counted and scored each; a row without ``doc_id`` counts as training; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.frames import documents
from loam.session import run_folder

PARTS, HELD_OUT, TUNED = 7, 2, 3
BLOCK_BYTES = 8 << 20
CONTEXTS = 40
ITERATIONS = 60
END, START = np.uint64(1), np.uint64(2)
COUNTS = "bucket int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
REPLIES = "block int, bucket int, word_counts binary, pair_counts binary, tokens long, types long"


class Block:
    """The tokens of a block of texts with their distinct words and pairs in ascending order."""

    def __init__(self, texts: pa.ChunkedArray, bits: int) -> None:
        parts, sizes = [], []
        for _, data, offsets in words.chunks(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
            found = words.split(data, offsets)
            parts.append(np.insert(found.hashes, found.first[1:], END))
            sizes.append(found.counts + 1)
        self.sizes = np.concatenate(sizes)
        token = np.concatenate(parts)
        self.first = np.cumsum(self.sizes) - self.sizes
        before = np.concatenate([[START], token[:-1]])
        before[self.first] = START
        self.words, self.word = np.unique(np.append(token, START), return_inverse=True)
        self.context = np.concatenate([[0], self.word[:-2]])
        self.context[self.first] = self.word[-1]
        self.word = self.word[:-1]
        self.pairs, self.pair = np.unique(words.mix(before * np.uint64(3) + token) >> np.uint64(32 - bits), return_inverse=True)
        self.bounds = [np.searchsorted(x, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(shift)) for x, shift in ((self.words, 64 - bits), (self.pairs, 32))]


def _block(doc_id: Column, blocks: int) -> Column:
    return (F.pmod(F.hash(doc_id), F.lit(blocks)) * PARTS + _part(doc_id)).cast("int")


def _part(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % PARTS, F.lit(0))


def _ask(bits: int):
    """Per block and bucket the distinct words and pairs, with their training counts."""

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        block, number = Block(rows["text"], bits), key[0].as_py()
        learns = number % PARTS != HELD_OUT
        counts = np.bincount(block.word, minlength=len(block.words)) + (block.words == START) * len(block.sizes)
        columns = [block.words, counts * learns, block.pairs, np.bincount(block.pair) * learns]
        pieces = [np.split(x.astype(kind), block.bounds[k // 2]) for k, (x, kind) in enumerate(zip(columns, ("<u8", "<u4", "<u4", "<u4"), strict=True))]
        blobs = [pa.array([x.tobytes() for x in column], pa.binary()) for column in pieces]
        return pa.table([pa.array(np.arange(1 << bits), pa.int32()), pa.array(np.full(1 << bits, number), pa.int32()), *blobs], [x.split()[0] for x in COUNTS.split(", ")])

    return ask


def _answer(key: tuple, rows: pa.Table) -> pa.Table:
    """Add up the counts of one bucket and send each block those it asked for."""
    answers, tokens, types = [], 0, 0
    for name, kind in (("words", "<u8"), ("pairs", "<u4")):
        asked = [np.frombuffer(x, kind) for x in rows[name].to_pylist()]
        given = np.frombuffer(b"".join(rows[f"{name[:-1]}_counts"].to_pylist()), "<u4")
        distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(place, given, len(distinct)).astype("<u4")
        if name == "words":
            real = total[distinct != START]
            tokens, types = int(real.sum(dtype=np.int64)), int(np.count_nonzero(real))
        answers.append([x.tobytes() for x in np.split(total[place], np.cumsum([len(x) for x in asked])[:-1])])
    only_first = [1] + [0] * (len(rows) - 1)
    return pa.table(
        [rows["block"], rows["bucket"], pa.array(answers[0], pa.binary()), pa.array(answers[1], pa.binary()), pa.array([tokens * x for x in only_first]), pa.array([types * x for x in only_first])],
        [x.split()[0] for x in REPLIES.split(", ")],
    )


def _counts(rows: pa.Table, replies: pa.Table, bits: int) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """The block and, for each token, the counts of its pair, of the word before and of itself."""
    block, replies = Block(rows["text"], bits), replies.sort_by("bucket")
    word, pair = (np.frombuffer(b"".join(replies[x].to_pylist()), "<u4").astype(np.int64) for x in ("word_counts", "pair_counts"))
    return block, pair[block.pair], word[block.context], word[block.word]


def _estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int, types: int) -> np.ndarray:
    return np.stack([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (types + 1))])


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)).astype(np.int64), CONTEXTS - 1)


def learn_mixture(cells: np.ndarray) -> np.ndarray:
    """Expectation-maximisation of the weights per context bucket from rows bucket, count and three estimates."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = 0, 0.9, 0.1
    bucket, count, estimates = cells[:, 0].astype(int), cells[:, 1], cells[:, 2:]
    for _ in range(ITERATIONS if len(cells) else 0):
        share = weights[bucket] * estimates
        share *= (count / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], CONTEXTS) for k in range(3)], axis=1) + [0.1, 0.1, 0.1]
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    doc_id = F.col("doc_id")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    blocks = math.ceil(size / BLOCK_BYTES / PARTS)
    bits = min(20, math.ceil(math.log2(blocks * PARTS)))
    rows = docs.select(doc_id.cast("long"), "text").withColumn("block", _block(doc_id, blocks))
    asked = rows.groupBy("block").applyInArrow(_ask(bits), COUNTS)
    # Most counts are small: compressed files take a fraction of a checkpoint's space.
    path = run_folder(docs.sparkSession, "word_counts")
    asked.groupBy("bucket").applyInArrow(_answer, REPLIES).write.option("compression", "zstd").parquet(path)
    replies = docs.sparkSession.read.parquet(path)
    known = replies.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = known["tokens"] or 0, known["types"] or 0

    def tune(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({x: pa.array([], pa.int64()) for x in ("bucket", "pair", "word", "n")})
        _, pair, before, word = _counts(rows, replies, bits)
        found = _estimates(pair - 1, before - 1, word - 1, tokens - 1, types)
        rounded = np.round(4 * np.log2(np.maximum(found[:2], 2.0**-60))).astype(np.int64)
        cells, n = np.unique(np.stack([_bucket(before - 1), *rounded], axis=1), axis=0, return_counts=True)
        return pa.table([*[pa.array(x) for x in cells.T], pa.array(n)], ["bucket", "pair", "word", "n"])

    tuned = rows.where(_part(doc_id) == TUNED).groupBy("block").cogroup(replies.where(F.col("block") % PARTS == TUNED).groupBy("block"))
    cells = tuned.applyInArrow(tune, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy(dtype=float)
    estimates = [np.where(cells[:, k] <= -240, 0, 2 ** (cells[:, k] / 4)) for k in (1, 2)]
    weights = learn_mixture(np.stack([cells[:, 0], cells[:, 3], *estimates, np.full(len(cells), 1 / (types + 1))], axis=1))

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block, pair, before, word = _counts(rows, replies, bits)
        mixed = (weights[_bucket(before)].T * _estimates(pair, before, word, tokens, types)).sum(axis=0)
        sums = [np.add.reduceat(x, block.first) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (tokens + types + 1)), np.log10(mixed))]
        held_out = np.full(len(rows), rows["block"][0].as_py() % PARTS == HELD_OUT)
        columns = [rows["doc_id"], held_out, block.sizes, sums[0], np.full(len(rows), tokens), sums[1], sums[2]]
        return pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all stored documents."""
    return score_documents(documents(spark, folder))
