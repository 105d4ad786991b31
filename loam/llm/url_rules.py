"""URL filter: site rules and patterns, found by their rarest literal word.

A rule is written as the start of a host and path, such as ``example.com/en/``.
It fits the host and all its subdomains, if the page's path begins like the
rule's.  ``*`` stands for any text, a rule that begins with ``*`` fits anywhere,
and a final ``$`` asks for the end of the path.

Every rule becomes a regular expression, but few of them ever run.  A rule whose
text holds a whole word can only fit URLs with that word.  So each rule is
listed under the one of its words that the fewest URLs have, and a URL tries
only the rules under its own words, and those without a whole word.

Of the site rules that fit, the longest decides.  Where none fits, the longest
fitting pattern does, and pages that nothing fits are allowed.

Defined results: a null URL, or one without ``://``, has an empty host and path,
which no site rule fits; repeated rows are each judged; an empty table gives an
empty result; other columns are ignored.  The rules are held by every task, so
their list has to fit in memory; the URLs are never gathered or shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.tables import read_table

# Words are runs of ASCII letters and digits and characters beyond ASCII.
WORD = r"[0-9A-Za-z\u0080-\U0010FFFF]+"
JAVA_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
JUDGED = "rule string, pattern string, verdict string"


class Rule(NamedTuple):
    text: str
    verdict: str


SITE_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)
# Hosts that name what they sell, files that are no text, and pages without any.
PATTERNS = tuple(
    Rule(text, "block")
    for text in ("*-pills.*", "*.adult-*", "*casino.*", "*spam-*", "*.exe$", "*.zip$", "*.jpg$", "*.png$", "*.mp4$", "*/login$", "*/login/*", "*/cart/*")
)


def rule_regex(rule: str) -> str:
    """The regular expression of a rule, to be matched from the start of host and path."""
    body = re.escape(rule.removesuffix("$")).replace(r"\*", ".*")
    return ("" if rule.startswith("*") else r"(?:[^/]*\.)?") + body + (r"\Z" if rule.endswith("$") else "")


def whole_words(rule: str) -> set[str]:
    """Words that every URL fitting the rule has: those that the rule itself ends on both sides."""
    return {x.group() for x in re.finditer(WORD, rule) if rule[x.start() - 1 : x.start()] != "*" and rule[x.end() : x.end() + 1] not in ("", "*")}


class RuleIndex:
    """Rules by the word that the fewest URLs have."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]) -> None:
        self._by_word: dict[str | None, list[tuple[Rule, re.Pattern[str]]]] = defaultdict(list)
        for rule in rules:
            word = min(whole_words(rule.text), key=lambda word: (frequency.get(word, 0), word), default=None)
            self._by_word[word].append((rule, re.compile(rule_regex(rule.text), re.DOTALL)))

    def candidates(self, url: str) -> list[tuple[Rule, re.Pattern[str]]]:
        return [entry for word in (None, *set(re.findall(WORD, url))) for entry in self._by_word.get(word, ())]

    def longest(self, url: str) -> Rule | None:
        """The longest rule that fits, of equally long ones the last in order of characters."""
        fitting = (rule for rule, regex in self.candidates(url) if regex.match(url))
        return max(fitting, key=lambda rule: (len(rule.text), rule.text), default=None)


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, and from there up to ``?`` or ``#``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def word_frequency(urls: DataFrame, words: set[str]) -> dict[str, int]:
    """How many of all URLs have each of ``words``."""
    listed = urls.sparkSession.createDataFrame([(word,) for word in sorted(words)], "word string")
    own = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(JAVA_WORD), F.lit(0)))).alias("word"))
    return {row["word"]: row["n"] for row in own.join(F.broadcast(listed), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, patterns: Sequence[Rule] = PATTERNS) -> DataFrame:
    """Per row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict, pattern``."""
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    frequency = word_frequency(urls, set().union(*(whole_words(rule.text) for rule in (*rules, *patterns))))
    sites, general = RuleIndex(rules, frequency), RuleIndex(patterns, frequency)

    @F.pandas_udf(JUDGED)
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            rule = sites.longest(url)
            pattern = None if rule else general.longest(url)
            rows.append((rule and rule.text, pattern and pattern.text, (rule or pattern or Rule("", "allow")).verdict))
        return pd.DataFrame(rows, columns=["rule", "pattern", "verdict"], dtype=object)

    judged = urls.withColumn("judged", judge(F.concat("host", "path")))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict", "judged.pattern")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the stored pages may be used, judged by their URLs."""
    return judge_urls(read_table(spark, folder, "pages"))
