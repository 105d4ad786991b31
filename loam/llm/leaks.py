"""Benchmark passages in documents, found by embedding edit distance into Hamming distance.

A random walk over a passage (the CGK embedding) writes the current word at
every step and moves on or stays as a random bit of that word and step decides.
Passages a few edits apart have equal embeddings wherever a walk stays within
words that the edits left alone.

Windows begin at every word of a document, and benchmark items are embedded
from each of their words.  Edits of at most ``1 - SIMILARITY`` of an item's
words leave some words in a row intact wherever they fall; how many depends on
the item's length.  The number of independent walks follows from that, so that
one of them stays within those words with a probability of ``RECALL`` or more.
A window is given up as soon as the part of its embedding seen so far occurs in
no item.  Every place that matches is verified, places side by side together:
the passage counts if the item can be turned into it with word edits of at most
``1 - SIMILARITY`` of the item's length.

Words are runs of letters, digits and marks in lower case, so case, punctuation
of any script, special spaces and line breaks do not hide a passage.  In scripts
without spaces every character is a word.  Items of fewer than ``LEAST_WORDS``
words are too short for a walk; hashes of their whole word sequence, and of the
sequences that the allowed edits leave, are looked up at every word.  The items are a query set: they are taken in
blocks of ``BLOCK_ITEMS``, each compared with all documents in one pass without a
shuffle.

Defined results: null and empty texts hold no passage; items without a word match
nothing; an item of one common word is found wherever that word stands; of equal items
each is reported; repeated documents are each reported; an empty table of
documents or items gives no row; other columns are ignored.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.frames import documents, release_memory
from loam.llm.words import mix
from loam.sources.tables import read_table

SIMILARITY = 0.8
LEAST_WORDS = 8
RECALL = 0.99
MOVES = 4
LEAST_ADVANCE = 2
PADDING = 8
HITS = 1_000_000
DIAGONALS = 4
BLOCK_ITEMS = 20_000
CHUNK_CHARS = 2_000_000
FILTER_BITS = 18
GAPS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
# Thai, Lao, Burmese, Khmer, Tai, Javanese, Japanese and Chinese.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
GAP, INVISIBLE, ALONE = 1, 2, 3
FOUND = "array<struct<item_id: long, similarity: double, first_word: int>>"


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into some stretch of ``text``, and where that stretch ends."""
    row = np.zeros(len(text) + 1, dtype=np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        best = np.append(k, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn ``item`` into some stretch of ``text``."""
    return closest(item, text)[0]


def intact_words(size: int) -> int:
    """How many words in a row the allowed edits leave at least, wherever they fall in an item of ``size`` words."""
    changed = math.floor(size * (1 - SIMILARITY) + 1e-9)
    return math.ceil((size - changed) / (changed + 1))


def walks_needed(intact: int) -> int:
    """The number of walks of which, with probability ``RECALL``, one stays within ``intact`` words and moves on far enough."""
    stays = sum(math.comb(MOVES, k) for k in range(LEAST_ADVANCE, min(intact - 1, MOVES) + 1)) / 2**MOVES
    return math.ceil(math.log(1 - RECALL) / math.log(1 - stays))


def _kinds() -> np.ndarray:
    """For each character beyond ASCII whether it stands between words, is invisible within one (soft hyphens), or is a word."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for low, high in UNSPACED:
        kinds[low : high + 1] = ALONE
    for k in (*range(128, 0x10000), *range(0x1F000, 0x20000)):
        category = unicodedata.category(chr(k))
        if category[0] in "PZS" or category == "Cc" or k == 0x200B:
            kinds[k] = GAP
        elif category == "Cf":
            kinds[k] = INVISIBLE
    return kinds


KINDS = _kinds()


def _plain(text: str | None) -> str:
    """The text in lower case, with plain spaces for all gaps beyond ASCII and around characters that are words."""
    text = (text or "").lower()
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    kinds = KINDS[codes]
    codes = np.where(kinds == GAP, np.uint32(32), codes)
    if kinds.max() > GAP:
        copies = np.array([1, 1, 0, 3])[kinds]
        codes, ends = np.repeat(codes, copies), np.cumsum(copies)[kinds == ALONE]
        codes[ends - 1] = codes[ends - 3] = 32
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def _forms(size: int) -> Iterator[tuple[list[int], list[int], int]]:
    """The ways in which a short item may stand in a text: places in the text, places in the item, and edits."""
    whole = list(range(size))
    yield whole, whole, 0
    if 1 - 1 / size >= SIMILARITY:
        for k in whole:
            rest = whole[:k] + whole[k + 1 :]
            yield whole[:-1], rest, 1
            if 0 < k < size - 1:
                yield rest, rest, 1
            if k:
                yield whole[:k] + [x + 1 for x in whole[k:]], whole, 1


def spell(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words begin."""
    found = words.split(*words.utf8(pa.array([_plain(x) for x in texts], pa.string())), GAPS)
    return found.hashes, found.first


def _spaced(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each run of equal values within ``DIAGONALS`` words, so that repeated words don't multiply."""
    keep = np.append(True, (np.diff(values) != 0) | (np.diff(at // DIAGONALS) != 0))[: len(at)]
    return values[keep], at[keep]


class Passages:
    """The embedded items of one block, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        hashed, first = spell([text for _, text in items])
        chosen = np.flatnonzero(np.diff(first) >= LEAST_WORDS)
        self.ids = [items[k][0] for k in chosen]
        self.short_ids = np.array([item_id for item_id, _ in items], dtype=np.int64)
        self.vocabulary = np.unique(hashed)
        self.slots = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.slots[(self.vocabulary >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        self.items = [self._symbols(hashed[first[k] : first[k + 1]]) for k in chosen]
        self._learn_short(hashed, first)
        self.repeats = walks_needed(min((intact_words(len(x)) for x in self.items), default=LEAST_WORDS))
        draw = np.random.default_rng(7)
        self.moves = draw.integers(0, 2, (self.repeats, MOVES, len(self.vocabulary) + 1), dtype=np.uint8)
        padding = np.zeros(PADDING, dtype=np.int64)
        self.stream = np.concatenate([padding, *(part for x in self.items for part in (x, padding))])
        size = np.array([len(x) + PADDING for x in self.items], dtype=np.int64)
        self.item_of = np.append(np.zeros(PADDING, dtype=np.int64), np.repeat(np.arange(len(size)), size))
        self.offset = np.arange(len(self.stream)) - np.append(np.zeros(PADDING, dtype=np.int64), np.repeat(np.cumsum(size) - size + PADDING, size))
        self.filters = [[None] * (MOVES + 1) for _ in range(self.repeats)]
        self.tables = []
        for walk in range(self.repeats):
            at, values = self._walk(self.stream, np.flatnonzero(self.stream), walk, learn=True)
            order = np.argsort(values, kind="stable")
            self.tables.append(_spaced(values[order], at[order]))

    def _learn_short(self, hashed: np.ndarray, first: np.ndarray) -> None:
        """Sequences of the items that are too short for a walk, each form with its sorted hashes and their items."""
        self.in_short = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        self.forms = []
        for size in range(1, LEAST_WORDS):
            owner = np.flatnonzero(np.diff(first) == size)
            if len(owner):
                table = self._symbols(hashed[(first[owner][:, None] + np.arange(size)).ravel()]).reshape(-1, size)
                self.in_short[table] = True
                for text_places, item_places, changed in _forms(size):
                    value = np.zeros(len(owner), dtype=np.uint64)
                    for k in item_places:
                        value = mix(value + table[:, k].astype(np.uint64))
                    order = np.argsort(value)
                    self.forms.append((text_places, 1 - changed / size, value[order], owner[order]))

    def _find_short(self, stream: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """The short items in some texts, each once a text with its best similarity."""
        starts = np.flatnonzero(self.in_short[stream]) if self.forms else []
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for places, likeness, values, owner in self.forms:
            at, value = starts, np.zeros(len(starts), dtype=np.uint64)
            for place in places:
                symbol = stream[at + place - places[0]]
                keep = self.in_short[symbol]
                at, value = at[keep], mix(value[keep] + symbol[keep].astype(np.uint64))
            low = np.searchsorted(values, value, "left")
            hits = np.searchsorted(values, value, "right") - low
            item = owner[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
            at = np.repeat(at, hits)
            text = np.searchsorted(first, at, "right") - 1
            _, once = np.unique(text * len(self.short_ids) + item, return_index=True)
            for key in zip(text[once].tolist(), item[once].tolist(), (at - first[text])[once].tolist(), strict=True):
                if best.get(key[:2], (0.0, 0))[0] < likeness:
                    best[key[:2]] = likeness, key[2]
        for (text, item), (likeness, word) in best.items():
            yield text, int(self.short_ids[item]), likeness, word

    def _symbols(self, hashed: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, from 1, or 0."""
        result = np.zeros(len(hashed), dtype=np.int64)
        at = np.flatnonzero(self.slots[(hashed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashed[at]), len(self.vocabulary) - 1)
        result[at] = np.where(self.vocabulary[place] == hashed[at], place + 1, 0)
        return result

    def _walk(self, stream: np.ndarray, start: np.ndarray, walk: int, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The starts whose embeddings may occur in an item, and the hashed embeddings."""
        place, value = start.copy(), np.zeros(len(start), dtype=np.uint64)
        for step in range(MOVES + 1):
            symbol = stream[place]
            value = mix(value + symbol.astype(np.uint64) + np.uint64(1))
            slot = (value >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            if learn:
                self.filters[walk][step] = np.zeros(1 << FILTER_BITS, dtype=bool)
                self.filters[walk][step][slot[symbol > 0]] = True
            keep = (symbol > 0) & self.filters[walk][step][slot]
            start, place, value, symbol = start[keep], place[keep], value[keep], symbol[keep]
            if step < MOVES:
                place += self.moves[walk, step][symbol]
        far = place - start >= LEAST_ADVANCE
        return start[far], value[far]

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int]]:
        """Verified passages as text number, item id, similarity and first word."""
        hashed, bounds = spell(texts)
        first = bounds + np.arange(len(bounds)) * PADDING
        stream = np.zeros(first[-1], dtype=np.int64)
        stream[np.arange(len(hashed)) + np.repeat(np.arange(len(texts)) * PADDING, np.diff(bounds))] = self._symbols(hashed)
        yield from self._find_short(stream, first)
        known = stream > 0
        starts = np.flatnonzero(known[:-2] & known[1:-1] & known[2:])
        seen = []
        for walk, (values, at) in enumerate(self.tables):
            value, start = _spaced(*reversed(self._walk(stream, starts, walk)))
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            hits = high - low
            for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(np.cumsum(hits) // HITS)) + 1):
                own = hits[part]
                doc_at = np.repeat(start[part], own)
                item_at = at[np.repeat(low[part] - np.cumsum(own) + own, own) + np.arange(own.sum())]
                text = np.searchsorted(first, doc_at, "right") - 1
                band = (doc_at - self.offset[item_at] - first[text]) // DIAGONALS
                seen.append(np.unique((text * len(self.items) + self.item_of[item_at] << 32) + band + (1 << 31)))
        places = np.unique(np.concatenate(seen))
        text, item = np.divmod(places >> 32, max(1, len(self.items)))
        band = (places & 0xFFFFFFFF) - (1 << 31)
        size = np.array([len(x) for x in self.items], dtype=np.int64)[item]
        slack = np.ceil(size * (1 - SIMILARITY)).astype(np.int64) + 2 * DIAGONALS
        low, high = np.maximum(0, band * DIAGONALS - slack), band * DIAGONALS + size + slack
        apart = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (low[1:] > high[:-1]))[: len(text)]
        begin = np.flatnonzero(apart)
        end = (np.append(begin[1:], len(text)) - 1)[: len(begin)]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, low, high in zip(text[begin].tolist(), item[begin].tolist(), low[begin].tolist(), high[end].tolist()):
            own = self.items[item]
            window = stream[first[text] + low : min(first[text + 1] - PADDING, first[text] + high)]
            if best.get((text, item), (0.0, 0))[0] < 1 and np.isin(own, window).mean() >= SIMILARITY:
                changed, last = closest(own, window)
                likeness = 1 - changed / len(own)
                if likeness >= max(SIMILARITY, best.get((text, item), (0.0, 0))[0]):
                    best[text, item] = likeness, low + max(0, last - len(own))
        for (text, item), (likeness, word) in best.items():
            yield text, self.ids[item], likeness, word


def _finder(items: list[tuple[int, str]]) -> Callable[[Column], Column]:
    """A function of a text column that lists the passages of these items."""
    built: list[Passages] = []

    def find(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(Passages(items))
        result: list[list[dict]] = [[] for _ in texts]
        chars = np.cumsum([len(x or "") for x in texts]) // CHUNK_CHARS
        for chunk in np.unique(chars):
            rows = np.flatnonzero(chars == chunk)
            for row, item_id, likeness, word in built[0].find([texts.iloc[k] for k in rows]):
                result[rows[row]].append({"item_id": item_id, "similarity": likeness, "first_word": word})
        release_memory()
        return pd.Series(result)

    find.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(find, FOUND)


def _finders(benchmark: DataFrame) -> Iterator[Callable[[Column], Column]]:
    """One finder for each block of items."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    count = math.ceil(items.count() / BLOCK_ITEMS)
    for block in range(count):
        yield _finder([tuple(x) for x in items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, similarity, first_word``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    """
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, first_word int")
    for find in _finders(benchmark):
        result = result.union(docs.select(F.col("doc_id").cast("long"), F.explode(find("text")).alias("found")).select("doc_id", "found.*"))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    for find in _finders(benchmark):
        docs = docs.where(F.size(find("text")) == 0)
    return docs


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
