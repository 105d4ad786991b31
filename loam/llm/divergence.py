"""Audit of sources: which of a language's sources use other words than the rest.

Every term of every whole text counts.  Texts are first shortened to lists of
terms that stand for many texts of a source, and a ``CountVectorizer`` per
language finds the kept terms and turns the lists into sparse vectors.  A term
is kept if at least ``MIN_DOCS`` of the language's documents have it, and the
number of kept terms has no other limit.  The vectors are summed per source,
and pairs of sources are compared on these sums alone.

A group (one source of a language, or the whole language) gives each kept term
the smoothed probability ``p = 1 + floor(1e9 * (count + 2) / (N + 2V))``, where
``N`` counts the group's terms and ``V`` the kept ones.  Two probabilities
differ by ``floor((p - q)^2 / (p + q))``.  Everything is computed in integers.

A pair's value sums this over all kept terms, most of which one or both sources
lack.  Such terms have a probability that depends on their count alone, so they
are summed by distinct count, and only terms that both sources use are joined.

Defined results: null text, language and source count as empty strings; a group
without terms is compared like any other; repeated rows count again; a language
without kept terms gives pairs of value 0; an empty table gives an empty
result; other columns are ignored.  The vocabulary of one language passes
through the driver, as ``CountVectorizer`` works so; it grows far slower than
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm import words
from loam.llm.frames import checkpoint, documents, map_batches
from loam.session import run_folder

MIN_DOCS = 10
MOST_TERMS = (1 << 31) - 1
TOP_TERMS = 10
# Texts are shortened in stretches of about this size.
STRETCH_BYTES = (1 << 21) - 1
# Lists are much shorter than the texts, so a task takes those of several files: terms they share are then sent once.
FILES_PER_TASK = 4
# A term is a run of ASCII letters and bytes of characters beyond ASCII.
GAPS = np.ones(256, dtype=bool)
GAPS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
# A mark that is always kept, so that a vocabulary is never empty. No term holds a space.
MARK = " "
COUNTS = "lang string, source string, term string, n long"


def split_terms(docs: DataFrame, langs: list[str], min_docs: int) -> DataFrame:
    """The terms of the texts of ``langs``, stored by language, so that each is read alone.

    Texts of one source that lie close together share their lists.  Lists with a
    ``weight`` of 1, 2, 4 and so on count the terms: one that occurs five times is
    in the lists of 4 and 1.  Lists of weight 0 tell how many documents have a
    term.  As only ``min_docs`` matter, a term is in so many of them at most.
    """
    spark = docs.sparkSession

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        numbers = batch["number"].to_numpy()
        sources = batch["source"].dictionary_encode()
        codes = sources.indices.to_numpy()
        order = np.lexsort((codes, numbers))
        numbers, codes = numbers[order], codes[order]
        for rows, data, offsets in words.chunks(batch["text"].take(pa.array(order)), STRETCH_BYTES):
            found = words.split(data, offsets, GAPS)
            letters = pa.py_buffer(np.ascontiguousarray(found.data[~GAPS[found.data]]))
            ends = np.append(0, np.cumsum(found.ends - found.starts)).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), letters)
            number, code, text_of = numbers[rows], codes[rows], found.text_of()
            heads = np.flatnonzero(np.append(True, (np.diff(number) != 0) | (np.diff(code) != 0)))
            for first, last in zip(heads, np.append(heads[1:], len(number)), strict=True):
                own = slice(found.first[first], found.first[last])
                lists = [*deal_terms(found.hashes[own], text_of[own], min(min_docs, last - first))]
                places = pa.array(own.start + np.concatenate([places for _, places in lists]))
                borders = np.append(0, np.cumsum([len(places) for _, places in lists]))
                yield pa.RecordBatch.from_pydict({
                    "number": pa.array([number[first]] * len(lists), pa.int32()),
                    "source": pa.array([sources.dictionary[code[first]].as_py()] * len(lists), pa.string()),
                    "weight": pa.array([weight for weight, _ in lists], pa.int64()),
                    "terms": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), terms.take(places)),
                })

    path = run_folder(spark, "source_terms")
    number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int") - 1
    split = map_batches(docs.select(number.alias("number"), "source", "text").where("number >= 0"), work, "number int, source string, weight long, terms array<string>")
    # Lists are long, so few of them make a block that is read at once.
    split.write.partitionBy("number").option("parquet.block.size", 8 << 20).parquet(path)
    return spark.read.schema("source string, weight long, terms array<string>, number int").parquet(path)


def deal_terms(hashes: np.ndarray, text_of: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Weights and places of terms of the lists for a stretch of texts; ``most`` lists have weight 0."""
    order = np.argsort(hashes, kind="stable")
    hashes, text_of = hashes[order], text_of[order]
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(order)])
    times = np.diff(np.append(heads, len(order)))
    for bit in range(int(times.max(initial=0)).bit_length()):
        yield 1 << bit, order[heads[times >> bit & 1 == 1]]
    # Each term once per text, and how many texts before had it.
    once = np.append(True, text_of[1:] != text_of[:-1])[: len(order)]
    once[heads] = True
    before = np.cumsum(once) - 1
    before -= np.repeat(before[heads], times)
    for rank in range(most):
        yield 0, order[once & (before == rank)]


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each source of one language has each kept term."""
    files = docs.rdd.getNumPartitions()
    docs = docs.coalesce(max(files // FILES_PER_TASK, min(files, docs.sparkSession.sparkContext.defaultParallelism), 1))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=MOST_TERMS)
    marks = docs.sparkSession.range(0, min_docs, 1, 1).select(F.array(F.lit(MARK)).alias("terms"))
    model = vectorizer.fit(docs.where("weight = 0").select("terms").union(marks))
    counts = F.unwrap_udt("counts")
    entries = F.explode(F.arrays_zip(counts["indices"].alias("place"), counts["values"].alias("n")))
    listed = model.transform(docs.where("weight > 0")).select("source", "weight", entries.alias("entry"))
    sums = listed.groupBy("source", "entry.place").agg(F.sum(F.col("entry.n").cast("long") * F.col("weight")).alias("n"))
    vocabulary = docs.sparkSession.createDataFrame(pa.table({"place": range(len(model.vocabulary)), "term": model.vocabulary}))
    return sums.join(vocabulary.where(F.col("term") != MARK), "place").select("source", "term", "n")


def probability(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(1e9 * (count + 2) / (total + 2 * kept))`` without rounding."""
    share = F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"), (total + 2 * kept).cast("decimal(20,0)"))
    return 1 + share


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows of ``lang, source, part, item, value, rank``.

    Part ``pair``: every other source of the language with the value of the
    pair.  Part ``term``: the terms that the source uses more than its language
    does, the ``top_terms`` strongest.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    sizes = docs.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"))
    langs = [row["lang"] for row in sizes.groupBy("lang").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).orderBy("lang").collect()]
    split = split_terms(docs, langs, min_docs) if langs else None
    by_lang = [count_terms(split.where(F.col("number") == number), min_docs).withColumn("lang", F.lit(lang)) for number, lang in enumerate(langs)]
    counts = checkpoint(reduce(DataFrame.unionByName, by_lang, spark.createDataFrame([], COUNTS)))

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    groups = sizes.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "used", "lang_total", "kept"])
    absent = F.when(F.col("kept") > 0, probability(F.lit(0), F.col("total"), F.col("kept")))
    groups = checkpoint(groups.select("lang", "source", "total", "used", "lang_total", "kept", absent.alias("absent")))
    used = counts.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("kept")))
    return rank_pairs(groups, used).unionByName(rank_terms(whole, used, top_terms))


def rank_pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Every pair of a language's sources, summed over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("used").alias("item_used"), F.col("absent").alias("item_absent"))
    # Terms of the source by probability, as if the other source lacked them all.
    levels = used.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    alone = levels.join(other, "lang").where(F.col("source") != F.col("item"))
    alone = alone.groupBy("lang", "source", "item").agg(F.sum(F.col("times") * difference(F.col("p"), F.col("item_absent"))).alias("value"))
    mirrored = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    neither = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    neither = neither.select("lang", "source", "item", F.coalesce((F.col("kept") - F.col("used") - F.col("item_used")) * difference(F.col("absent"), F.col("item_absent")), F.lit(0)).alias("value"))
    # Terms of both were counted on both sides and taken off the rest: put each right.
    p, q, p0, q0 = (F.col(name) for name in ("p", "item_p", "absent", "item_absent"))
    partner = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("absent").alias("item_absent"))
    both = used.select("lang", "term", "source", "p", "absent").join(partner, ["lang", "term"]).where(F.col("source") < F.col("item"))
    both = both.groupBy("lang", "source", "item").agg(F.sum(difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)).alias("value"))
    both = both.select("lang", "value", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"))
    parts = [alone, mirrored, neither, both.select("lang", "pair.source", "pair.item", "value")]
    pairs = reduce(DataFrame.unionByName, parts).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs, "pair")


def rank_terms(whole: DataFrame, used: DataFrame, top_terms: int) -> DataFrame:
    """The terms of each source that stand out most from its language."""
    q = probability(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    found = used.join(whole.withColumnRenamed("n", "lang_n"), ["lang", "term"]).withColumn("q", q).where("p > q")
    found = found.select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    return ranked(found, "term").where(F.col("rank") <= top_terms)


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return compare_sources(documents(spark, folder))
