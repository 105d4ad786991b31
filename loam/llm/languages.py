"""Language identification by compression.

Each language has a zstandard raw-content dictionary made of labelled text.  A
text is encoded once with each dictionary; the language whose dictionary gives
the smallest result is the answer, because its words and endings are found in
the dictionary instead of being spelled out.

The dictionaries come from a bounded sample: per language at most
``SAMPLE_ROWS`` labelled documents, spread by a hash of ``doc_id``, with
``EXCERPT_CHARS`` characters from the middle of each.  Every text is then
classified as a whole.

A dictionary saves a bounded number of bytes, so long texts are encoded in
pieces of ``PIECE_BYTES``, all of them, and the sizes are summed.

``score`` is the relative margin between the two smallest encodings, 0 to 1.
A text is rejected if it is null or has no letter (the answer is then ``und``,
with score 0), or if it has at least ``JUDGED_BYTES`` bytes and its margin is
still below ``MIN_MARGIN``.  Shorter texts carry too little evidence to be
rejected by their margin.

Defined results: equal sizes go to the language with more labelled rows, then
to the first by name; without any labelled row every answer is ``und`` and
nothing is rejected for its margin; repeated rows get equal answers; a row
without ``doc_id`` never teaches; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.frames import documents, release_memory

SAMPLE_ROWS = 500
EXCERPT_CHARS = 240
LEVEL = 5
PIECE_BYTES = 20_000
JUDGED_BYTES = 256
MIN_MARGIN = 0.002
UNKNOWN = "und"
# Letters, and numerals such as fractions, which str.isalpha tells apart.
LETTER = re.compile(r"[^\W\d_]")
HELD_OUT_OF, HELD_OUT = 4, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT, F.lit(False))


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content per language from ``labelled(doc_id, text, lang)``, the most frequent language first."""
    rows = labelled.select("doc_id", "text", "lang").where("doc_id is not null and lang is not null").withColumn("spot", F.xxhash64("doc_id"))
    chosen = rows.groupBy("lang", F.pmod("spot", F.lit(SAMPLE_ROWS)).alias("slot")).agg(F.min("spot").alias("spot"), F.count("*").alias("n"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2)).cast("int")
    excerpts = rows.join(F.broadcast(chosen), ["lang", "spot"]).where("text is not null").select("lang", "slot", "n", F.substring("text", middle, F.lit(EXCERPT_CHARS)).alias("part"))
    found = excerpts.toPandas().drop_duplicates(["lang", "slot"])
    order = found.groupby("lang")["n"].sum().reset_index().sort_values(["n", "lang"], ascending=[False, True])["lang"]
    parts = found.sort_values("slot").groupby("lang")["part"]
    return {lang: "\n".join(dict.fromkeys(parts.get_group(lang))).lower().encode() for lang in order}


def identify(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A function of a text column that gives ``lang_pred``, ``score`` and ``rejected`` as a struct."""
    loaded: dict[str, zstandard.ZstdCompressor] = {}

    def compressors() -> dict[str, zstandard.ZstdCompressor]:
        for lang, content in dictionaries.items():
            if lang not in loaded:
                data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=LEVEL)
                loaded[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False)
        return loaded

    def classify(text: str | None) -> tuple[str, float, bool]:
        if text is None or not any(x.group().isalpha() for x in LETTER.finditer(text)):
            return UNKNOWN, 0.0, True
        data = text.lower().encode()
        pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(x)) for x in pieces), k, lang) for k, (lang, c) in enumerate(compressors().items()))
        if not sizes:
            return UNKNOWN, 0.0, False
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][2], margin, len(data) >= JUDGED_BYTES and margin < MIN_MARGIN

    def answers(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([classify(x) for x in texts], columns=["lang_pred", "score", "rejected"])
        release_memory()
        return found

    answers.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(answers, "lang_pred string, score double, rejected boolean")


def predict_languages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text, lang)``: ``doc_id, held_out, lang_pred, score, rejected``."""
    answer = identify(learn_dictionaries(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), answer("text").alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns."""
    answer = identify(learn_dictionaries(docs.where(~held_out(F.col("doc_id")))))
    return docs.where(~answer("text")["rejected"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document."""
    return predict_languages(documents(spark, folder))
