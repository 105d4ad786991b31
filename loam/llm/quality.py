"""Document quality by hierarchical empirical Bayes.

Two faults are judged, low quality and toxic language.  For each, a document
has evidence of its own: the log-likelihood ratio of the features (words, runs
of symbols, marks of shouting and repetition) that labelled documents show to
matter.  Sites add a prior: the expected faulty share of all documents of a
host, and of a path below it.  A level with few documents, or one whose
differences from its parent are no larger than chance, is drawn towards its
parent and in the end towards the global share.  The strength of this shrinkage
is estimated from the data by the method of moments.

The classifier is fitted on a sample of about ``SAMPLE_ROWS`` labelled
documents, chosen by a hash of ``doc_id``; everything else covers all documents.

Defined results: a null or empty text has no evidence, so its site decides; a
null host or path is a site of its own; rows without label, with a null label
or without ``doc_id`` do not teach; of repeated labels of a document the largest
counts; repeated documents each count and are each returned; without labels
every fault has the probability 0 and all documents are kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.frames import checkpoint, documents
from loam.sources.tables import read_table

SAMPLE_ROWS = 20_000
MOST_FEATURES = 2_000
LEAST_DOCUMENTS = 5
SURPRISE = 30.0
CAUTION = 1.64
FAULTS = ("low_quality", "toxic")
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def features(text: str | None) -> set[str]:
    """What a text shows: its lower-case words, its runs of symbols, and marks of its style."""
    if not text:
        return set()
    tokens = TOKEN.findall(text)
    found = {x.lower() for x in tokens}
    if tokens:
        capitals = sum(x.isupper() and len(x) > 1 for x in tokens) / len(tokens)
        repeats = sum(map(str.__eq__, tokens, tokens[1:])) / len(tokens)
        found |= {f"<capitals {math.ceil(capitals * 4)}>", f"<repeats {math.ceil(repeats * 4)}>", f"<variety {math.ceil(len(found) / len(tokens) * 4)}>"}
    return found


def learn_weights(labelled: DataFrame) -> dict[str, tuple[float, dict[str, float]]]:
    """Per fault the share of faulty documents and each telling feature's log-likelihood ratio.

    ``labelled`` has ``doc_id``, ``text`` and one 0/1 column per fault.  Copies
    would make the rare words of one document look telling, so of texts with the
    same longest or second-longest feature only the first by ``doc_id`` teaches.
    """
    split = F.udf(lambda text: sorted(features(text), key=lambda x: (x[0] == "<", -len(x), x)), "array<string>")
    rows = labelled.select("doc_id", split("text").alias("found"), *FAULTS)
    for rank in (1, 2):
        one = F.min_by(F.struct(*rows.columns), "doc_id").alias("row")
        rows = checkpoint(rows.groupBy(F.coalesce(F.try_element_at("found", F.lit(rank)), F.lit("")).alias("mark")).agg(one).select("row.*"))
    sums = [F.sum(x).alias(x) for x in FAULTS]
    total = rows.agg(F.count("*").alias("n"), *sums).first()
    learned = {}
    for fault in FAULTS:
        bad, good = total[fault] or 0, total["n"] - (total[fault] or 0)
        if not bad or not good:
            learned[fault] = (float(bool(bad)), {})
            continue
        a, b, c, d = (F.col(fault) + 0.5, F.col("n") - F.col(fault) + 0.5, bad - F.col(fault) + 0.5, good - F.col("n") + F.col(fault) + 0.5)
        counts = rows.select(F.explode("found").alias("feature"), *FAULTS).groupBy("feature").agg(F.count("*").alias("n"), *sums).where(F.col("n") >= LEAST_DOCUMENTS)
        every = a + b + c + d
        surprise = 2 * sum(x * F.log(x * every / (row * column)) for x, row, column in ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)))
        weight = F.log(a / (bad + 1)) - F.log(b / (good + 1))
        weight = F.signum(weight) * F.greatest(F.lit(0.0), F.abs(weight) - CAUTION * F.sqrt(1 / a + 1 / b))
        telling = counts.select("feature", weight.alias("weight"), surprise.alias("surprise")).where(F.col("surprise") >= SURPRISE)
        learned[fault] = (bad / total["n"], {r.feature: r.weight for r in telling.orderBy(F.desc("surprise"), "feature").limit(MOST_FEATURES).collect()})
    return learned


def _evidence(learned: dict[str, tuple[float, dict[str, float]]]) -> Column:
    """A struct with each fault's log-likelihood ratio for the text; related features count by the strongest of either sign."""

    def ratio(found: Iterable[str], weights: dict[str, float]) -> float:
        hits = [weights[x] for x in found if x in weights]
        return max([0.0, *hits]) + min([0.0, *hits])

    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [features(x) for x in texts]
        return pd.DataFrame({fault: [ratio(x, learned[fault][1]) for x in found] for fault in FAULTS}, dtype=float)

    judge.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(judge, ", ".join(f"{x} double" for x in FAULTS))("text")


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _sites(rows: DataFrame, keys: list[str], fault: str, parent: DataFrame | None, share: float) -> DataFrame:
    """The expected faulty share of each site named by ``keys``, shrunk towards its parent's."""
    sites = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(fault).alias("bad"))
    if parent is None:
        sites = sites.withColumn("above", F.lit(share))
    else:
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys[:-1]]
        sites = sites.alias("s").join(parent.alias("p"), same).select("s.*", F.col("p.share").alias("above"))
    chance = F.col("above") * (1 - F.col("above"))
    spread = sites.agg(F.sum(F.pow(F.col("bad") - F.col("n") * F.col("above"), 2) - F.col("n") * chance).alias("over"), F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("scale")).first()
    alike = min(1.0, max(1e-6, (spread["over"] or 0.0) / spread["scale"])) if spread["scale"] else 1e-6
    strength = 1 / alike - 1
    return sites.select(*keys, ((F.col("bad") + strength * F.col("above")) / (F.col("n") + strength)).alias("share"))


def score_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the probability of each fault, each site's share, and ``kept``.

    ``levels`` names the columns that hold host and path, from the outside in.
    ``labels`` has ``doc_id, quality, toxic`` with values 0 and 1.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg((1 - F.max("quality")).alias("low_quality"), F.max("toxic").alias("toxic"))
    part = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < math.ceil(part * (1 << 20)))
    learned = learn_weights(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    rows = checkpoint(docs.select("doc_id", *levels, _evidence(learned).alias("evidence")))
    for fault in FAULTS:
        share = learned[fault][0]
        own = rows.withColumn(fault, 1 / (1 + F.exp(-(F.col(f"evidence.{fault}") + _logit(F.lit(share))))))
        sites = None
        for depth in range(1, len(levels) + 1):
            sites = _sites(own, list(levels[:depth]), fault, sites, share)
        same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in levels]
        rows = rows.alias("r").join(sites.alias("s"), same, "left").select("r.*", F.col("s.share").alias(f"site_{fault}"))
        rows = rows.withColumn(fault, 1 / (1 + F.exp(-(F.col(f"evidence.{fault}") + _logit(F.col(f"site_{fault}"))))))
    return rows.select("doc_id", *FAULTS, *[f"site_{x}" for x in FAULTS], *[(F.col(x) >= 0.5).alias(f"is_{x}") for x in FAULTS]).withColumn("kept", ~F.col("is_low_quality") & ~F.col("is_toxic"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every stored document."""
    return score_quality(documents(spark, folder), read_table(spark, folder, "labels"))
