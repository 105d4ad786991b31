"""Main text of web pages from structure and a suffix array per host.

A page is read into blocks of text.  Blocks inside an article (``article`` or
``main``) are its content; menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments are dropped by their tags, roles and
whole class names, and hidden elements by the ``hidden`` attribute or
``display: none``.

What remains outside an article can't be told by structure.  There the host
decides: the token streams of all its pages form one array of suffixes, keyed by
host and the next ``RUN_TOKENS`` tokens.  Suffixes of distinct pages with equal
keys are neighbours and mark a repeated run; longer repeats are unions of such
runs.  Blocks mostly covered by repeated runs are boilerplate, the unique ones
are kept.  Hot hosts need no task of their own, because neighbours are found by
aggregation and not by gathering a host.

Defined results: a null or empty page, or one without content, gives an empty
text; a null URL is a host of its own; repeated pages are each returned and do
not make each other boilerplate when they share ``page_id``; unclosed and broken
tags are tolerated; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.tables import read_table

RUN_TOKENS = 8
COVERED = 0.5
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)", re.S | re.I)
SPACE = re.compile(r"\s+")
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
# Elements that never hold a page's main text.
DROPPED = {"nav", "footer", "aside", "form", "header", "head", "title", "button", "menu", "dialog"}
# Whole class names, ids and roles of menus, adverts, notices, sidebars and comments, with words for their place or shape around them.
AROUND = r"(?:site|global|main|primary|secondary|top|bottom|left|right|mobile|sticky|fixed|cookies?|email|user|post|page|blog|social|wp|js|block|widget|footer|nav\w*|search|comments?)"
AFTER = r"(?:bar|box|wrapper|wrap|container|inner|outer|content|area|section|block|panel|list|links?|items?|buttons?|icons?|form|menu|top|bottom|left|right|primary|secondary|main|body|text|message|posts?|articles?|stories|\d+)"
KINDS = r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|aside|complementary|contentinfo|search|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommend\w*|widget|comments?|commentlist|disqus|replies|reply|respond)"
BOILERPLATE = re.compile(rf"(?:{AROUND}[_-]+)*{KINDS}(?:[_-]+{AFTER})*", re.I)
# The same for the head of a page; in an article they hold its title.
HEADS = re.compile(r"(?:(?:site|global|main|top|mobile|sticky|fixed)[_-]+)*(?:header|masthead)(?:[_-]+(?:bar|wrapper|wrap|container|inner|top|main|\d+))*", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements within a line; every other tag ends the block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label", "img"}
# Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CONTENT = {"article", "main"}


@lru_cache(maxsize=20_000)
def _kind(name: str, written: str) -> tuple[bool, bool, bool]:
    """For a tag with its attributes as written: whether it holds an article, and whether it is dropped outside and inside of one."""
    attributes = {key.lower(): a or b or c for key, a, b, c in reversed(ATTRIBUTES.findall(written))}
    if name in CONTENT or "main" in (attributes.get("role", "").strip().lower(), attributes.get("id", "").strip().lower()):
        return True, False, False
    hidden = "hidden" in attributes and attributes["hidden"].lower() not in ("false", "until-found") or bool(NO_DISPLAY.search(attributes.get("style", "")))
    # The id of a heading repeats its words and says nothing about its purpose.
    named = [x for key in ("class", "id", "role") if key != "id" or name not in HEADINGS for x in attributes.get(key, "").split()]
    inside = hidden or name in DROPPED - {"header"} or any(BOILERPLATE.fullmatch(x) for x in named)
    return False, name != "body" and (inside or name == "header" or any(HEADS.fullmatch(x) for x in named)), name != "body" and inside


def _scan(page: str, kept: frozenset[int]) -> tuple[list[tuple[bool, str]], frozenset[int], bool]:
    """The blocks outside dropped elements, the places of dropped elements around an article, and whether one is around ``main``.

    Elements that begin at a place in ``kept`` are not dropped.
    """
    found: list[tuple[bool, str]] = []
    line: list[str] = []
    open_tags: list[tuple[str, bool, bool, int]] = []
    around: set[int] = set()
    dropped = inside = 0
    main = False

    def end_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            found.append((inside > 0, text))

    at = 0
    for tag in MARKUP.finditer(page):
        if not dropped:
            line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            line.append(" ")
        elif name not in INLINE:
            end_block()
        if tag[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    for _, drops, content, _ in open_tags[depth:]:
                        dropped -= drops
                        inside -= content
                    del open_tags[depth:]
                    break
        elif name not in EMPTY and not tag[4].rstrip().endswith("/"):
            # Very long attributes are not worth remembering.
            content, outer, inner = (_kind if len(tag[4]) < 500 else _kind.__wrapped__)(name, tag[4])
            drops = (inner if inside else outer) and tag.start() not in kept
            if content and dropped and not inside:
                around.update(place for _, hides, _, place in open_tags if hides)
                main |= name != "article"
            open_tags.append((name, drops, content, tag.start()))
            if drops and name in INLINE:
                line.append(" ")
            dropped += drops
            inside += content
    if not dropped:
        line.append(page[at:])
    end_block()
    return found, frozenset(around), main


def blocks(page: str | None) -> list[tuple[bool, str]]:
    """The blocks of text outside dropped elements, in order, each with whether it lies in an article.

    No element is dropped that holds ``main`` or all articles of the page.
    Where articles are only found in such elements, they may be teasers or
    comments, so they count like text outside an article.
    """
    found, around, main = _scan(page or "", frozenset())
    if around and (main or not any(content for content, _ in found)):
        found, _, _ = _scan(page or "", around)
        if not main:
            found = [(False, text) for _, text in found]
    return found


def _read(pages: pd.Series) -> pd.DataFrame:
    """Article text if there is an article, otherwise the blocks that the host has to judge."""
    texts, open_blocks = [], []
    for page in pages:
        found = blocks(page)
        article = [text for content, text in found if content]
        texts.append("\n\n".join(article) if article else None)
        open_blocks.append([text for content, text in found if not content])
    return pd.DataFrame({"article": pd.Series(texts, dtype=object), "blocks": open_blocks})


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``."""
    _read.__annotations__ = {"pages": pd.Series, "return": pd.DataFrame}
    read = F.pandas_udf(_read, "article string, blocks array<string>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("row"), read("html").alias("read")).select("page_id", "url", "host", "row", "read.*")
    words = F.split(F.col("block"), " ")
    suffixes = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (RUN_TOKENS - 1))), lambda at: F.xxhash64(F.slice(words, at, RUN_TOKENS)))
    array = rows.select("page_id", "host", "row", "article", F.posexplode("blocks").alias("place", "block")).select("page_id", "host", "row", "place", F.col("article").isNull().alias("open"), F.posexplode(suffixes).alias("at", "run"))
    repeated = array.groupBy("host", "run").agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.max("open").alias("open")).where("low != high and open").select("host", "run")
    runs = array.where("open").join(repeated, ["host", "run"]).groupBy("row", "place").agg(F.count("*").alias("covered"))
    covered = runs.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("place", "covered"))).alias("covered"))
    unique = F.filter("blocks", lambda block, place: F.coalesce(F.try_element_at("covered", place), F.lit(0)) < COVERED * F.greatest(F.lit(1), F.size(F.split(block, " ")) - (RUN_TOKENS - 1)))
    text = F.coalesce("article", F.array_join(unique, "\n\n"))
    return rows.join(covered, "row", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, folder, "pages"))
