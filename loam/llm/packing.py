"""Hierarchical multi-length packing of documents into training sequences.

Windows have one of several lengths.  Every document is encoded whole and ends
with an end id.  Stretches of the longest window are cut off first; the rest is
routed to the shortest window that holds it.  Each length is packed in turn,
longest first: a window opens with a document of its own length, its gap takes
the longest piece of the same or a shorter length that fits, and when nothing
fits, a document is cut to fill it.  Windows are so exactly full; only the last
one of each partition is padded.

Windows of one length form steps of ``STEP_TOKENS`` tokens, so that all steps
carry equal work.

Each partition is packed on its own in one pass with bounded memory; nothing is
shuffled.  Defined results: a null or empty text is just its end id; repeated
rows are packed again; an empty table gives no pieces; other columns are
ignored.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loam.llm.frames import documents, release_memory
from loam.llm.tokens import tokenizer

WINDOWS = (4096, 2048, 1024, 512)
END = 2
STEP_TOKENS = 1 << 16
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step long"
Piece = tuple[int, int, int]
"""Length, the document's place in the batch, and the first id."""


def fill_windows(pieces: list[Piece], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Take pieces out of the sorted list ``pieces`` and yield full windows of them.

    Without ``last``, pieces that can't fill their window stay in the list.
    """
    left = sum(x[0] for x in pieces)
    for window, shorter in zip(WINDOWS, [*WINDOWS[1:], 0], strict=True):
        while pieces and left >= window and (pieces[-1][0] > shorter):
            inside, room = [], window
            while room:
                at = bisect_right(pieces, (room, 1 << 62, 0)) - 1
                if at >= 0:
                    piece = pieces.pop(at)
                else:
                    length, doc, start = pieces.pop(0)
                    piece = (room, doc, start)
                    insort(pieces, (length - room, doc, start + room))
                inside.append(piece)
                room -= piece[0]
            left -= window
            yield window, inside
    if last and pieces:
        yield WINDOWS[0], pieces[::-1]


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Pack ``docs(doc_id, text)`` with the tokenizer of that JSON ``definition``: one row per piece.

    A piece has ``doc_id``, its ``start`` in the document's ids, ``length``, the
    checksum of its ids, the document's number of ids, the sequence it lies in
    and its ``offset`` there; ``window`` is the sequence's length with padding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        base = TaskContext.get().partitionId() << 36
        sequences, tokens = count(base), dict.fromkeys(WINDOWS, 0)
        known: dict[int, tuple[int | None, np.ndarray]] = {}
        pieces: list[Piece] = []
        numbers = count()

        def rows(windows: Iterator[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            out = []
            for window, inside in windows:
                sequence, offset = next(sequences), 0
                step = base + (WINDOWS.index(window) << 32) + tokens[window] // STEP_TOKENS
                tokens[window] += window
                for length, doc, start in inside:
                    doc_id, ids = known[doc]
                    out.append((doc_id, start, length, zlib.crc32(ids[start : start + length].astype("<u4").tobytes()), len(ids), sequence, offset, window, step))
                    offset += length
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            kinds = [pa.int32() if x == "window" else pa.int64() for x in names]
            columns = list(zip(*out, strict=True)) or [[] for _ in names]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for ids, doc_id in zip(encoder.encode(batch.column("text"), END), batch.column("doc_id").to_pylist(), strict=True):
                number = next(numbers)
                known[number] = (doc_id, ids)
                whole = len(ids) - len(ids) % WINDOWS[0]
                pieces += [(WINDOWS[0], number, start) for start in range(0, whole, WINDOWS[0])]
                if whole < len(ids):
                    pieces.append((len(ids) - whole, number, whole))
            pieces.sort()
            yield rows(fill_windows(pieces, last=False))
            known = {x[1]: known[x[1]] for x in pieces}
        yield rows(fill_windows(pieces, last=True))
        encoder.clear()
        known.clear()
        release_memory()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All stored documents in sequences of at most 4096 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    return pack_documents(documents(spark, folder), read_definition(tokenizer_path))


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON, read once by the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
