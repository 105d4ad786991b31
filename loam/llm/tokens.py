"""Token ids of whole texts, with a cache of words per Python worker."""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa

from loam.llm import words

CACHED_WORDS = 400_000


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins anything across white space.

    Each distinct word is encoded once and then looked up by its hash.  The
    cache is emptied when it holds ``CACHED_WORDS`` words.  A text that spells
    out a special token is encoded directly.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._first = np.zeros(0, dtype=np.int64)
        self._length = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        length = np.array([len(x) for x in ids], dtype=np.int64)
        first = len(self._ids) + np.cumsum(length) - length
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(length.sum()))])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._first, self._length = hashes[order], np.concatenate([self._first, first])[order], np.concatenate([self._length, length])[order]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in the cache, or -1."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, at, -1)

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end``."""
        result = []
        for rows, data, offsets in words.chunks(texts):
            found = words.split(data, offsets)
            distinct, sample, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
            if len(self._hashes) + len(distinct) > CACHED_WORDS:
                self.clear()
            new = self._find(distinct) < 0
            if new.any():
                raw = found.data.tobytes()
                self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(found.starts[sample[new]].tolist(), found.ends[sample[new]].tolist(), strict=True)])
            at = self._find(distinct)[inverse]
            length = self._length[at]
            stop = np.cumsum(length)
            ids = self._ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(self._first[at] - stop + length, length)]
            stop = np.concatenate([[0], stop])[found.first]
            raw = data.tobytes()
            spelled_out = [x for x in self._special if x.encode() in raw]
            for k in range(rows.stop - rows.start):
                own = ids[stop[k] : stop[k + 1]]
                if spelled_out and any(x in (texts[rows.start + k].as_py() or "") for x in spelled_out):
                    own = np.array(self._tokenizer.encode(texts[rows.start + k].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
                result.append(np.append(own, np.uint32(end)))
        return result


_loaded: dict[int, WordTokenizer] = {}


def tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer for a definition, loaded once."""
    key = zlib.crc32(definition.encode())
    if key not in _loaded:
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]
