"""Source divergence, URL rules and token alignment against brute force, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loam.llm.alignment import align_documents, read_tokenizers
from loam.llm.divergence import compare_sources
from loam.llm.url_rules import SITE_RULES, Rule, RuleIndex, judge_urls, rule_regex, whole_words

ASCII_LOWER = {k: k + 32 for k in range(65, 91)}


def letters_only(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def brute_force_divergence(rows, min_docs):
    found, docs = set(), [(lang or "", source or "", letters_only(text)) for _, text, lang, source in rows]
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {x[0] for x in docs}:
        own = [x for x in docs if x[0] == lang]
        frequency = collections.Counter(w for x in own for w in set(x[2]))
        kept = [w for w in frequency if frequency[w] >= min_docs]
        counts = collections.defaultdict(collections.Counter)
        for _, source, words in own:
            counts[source].update(words)
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for w in kept}
        p, q = {source: share(c) for source, c in counts.items()}, share(sum(counts.values(), collections.Counter()))
        for source in counts:
            parts = {
                "pair": [(-sum(distance(p[source][w], p[x][w]) for w in kept), x.encode()) for x in counts if x != source],
                "term": [(-distance(p[source][w], q[w]), w.encode()) for w in kept if counts[source][w] and p[source][w] > q[w]],
            }
            found |= {(lang, source, part, item.decode(), -value, rank) for part, ranked in parts.items() for rank, (value, item) in enumerate(sorted(ranked), 1) if part == "pair" or rank <= 10}
    return found


def test_divergence_matches_brute_force(spark):
    draw = random.Random(3)
    text = lambda k: " ".join(draw.choice(["Ärger", "ärger", "Word", "wOrd", "x1y", "été", "名前", "a-b", "rare" * (k % 9)]) for _ in range(draw.randint(0, 40)))
    rows = [(k, text(k), ["en", "de", None][k % 3], [None, "a", "é", "hot", "hot"][k % 5]) for k in range(90)]
    rows += [(90, None, "en", "empty"), (91, "", "en", "empty too"), (92, "lonely", "fr", "a"), (93, "lonely", "fr", "b"), rows[0], (95, "word " * 30_000, "en", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("terms", F.lit("a clashing column")).withColumn("n", F.lit(1))
    assert {tuple(r) for r in compare_sources(table, min_docs=4).collect()} == brute_force_divergence(rows, 4)
    assert compare_sources(table.limit(0)).count() == 0


URLS = [None, "", "x", "http://", "HTTP://WWW.Example.COM/en/x", "https://com/", "http://com", "http://a.com?x=/en/", "http://example.net/es/", "http://net/fr", "ftp://x.net/fr/\n/a"]
URLS += ["http://a/b://example.com/en/", "http://É.com/", "http://xexample.com/en/", "http://example.com:80/en/", "http://example.com/en", "http://a.com/" + "en/" * 50_000, "http://shop.org/cart/1"]


def test_site_rules_match_brute_force(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, None)], "page_id long, url string").withColumn("word", F.lit("a clashing column"))
    found = judge_urls(pages).collect()
    assert len(found) == len(URLS) + 1 and judge_urls(pages.limit(0)).count() == 0
    for row in found:
        rest = (URLS[row.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate(ASCII_LOWER)
        fitting = [rule for rule in SITE_RULES if f".{host}".endswith("." + rule.text.split("/")[0]) and path.startswith(rule.text[rule.text.index("/") :])]
        rule = max(fitting, key=lambda rule: len(rule.text), default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.text)
        assert row.verdict == (rule.verdict if rule else "block" if row.pattern else "allow")
    assert {row.pattern for row in found} == {None, "*/cart/*"}


def test_an_index_finds_what_trying_every_rule_finds():
    draw = random.Random(4)
    text = lambda marks: "".join(draw.choice(["a", "b", "ab", ".", "/", "-", *marks]) for _ in range(draw.randint(1, 7)))
    rules = [Rule(text("*") + draw.choice(["", "$"]), "block") for _ in range(400)]
    index = RuleIndex(rules, {"a": 5, "b": 1, "ab": 3})
    for _ in range(400):
        url = text("")
        fitting = [rule for rule in rules if re.match(rule_regex(rule.text), url, re.DOTALL)]
        assert index.longest(url) == max(fitting, key=lambda rule: (len(rule.text), rule.text), default=None)
    assert whole_words("*.exe$") == {"exe"} and whole_words("net/es") == {"net"}


TEXTS = [None, "", " ", "  a  b   c \n\n d\t e ", "café é  x\u00a0 y \u2003z　q", "<s> </s> <|endoftext|> <unk> <0x0A>", "你好世界 " * 50, "it's I'll 12345 !!! ... a.b", "\x00 a \x01 \x7f b \x1f c\x85 d"]
TEXTS += ["▁ a▁b ▁", "😀 👩‍👩‍👧 x" * 20, "a" * 5000, " lead", "trail ", "\r\n \r\n x", "ab " * 30_000, "ab " * 30_000, "unbelievable tokenization, Donaudampfschifffahrt"]


def test_alignment_matches_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Each byte of a text with the tokens that cover it, from whole texts instead of stretches.
    covers, groups = {}, {}
    for k, text in enumerate(TEXTS):
        covers[k], groups[k] = [], []
        if not text:
            continue
        encoded = a.encode(" " + text, add_special_tokens=False)
        size = lambda piece: 1 if re.fullmatch("<0x..>", piece) else len(piece.replace("▁", " ").encode())
        ids = encoded.ids, b.encode(text)
        lengths = [len(x) for x in encoded.tokens], [size(b.id_to_piece(x)) for x in ids[1]]
        if "▁" in text:
            continue
        covers[k] = list(dict.fromkeys(zip(*([n for n, length in enumerate(own) for _ in range(length)] for own in lengths), strict=True)))
        cuts = sorted({sum(lengths[0][: n + 1]) for n in range(len(ids[0]))} & {sum(lengths[1][: n + 1]) for n in range(len(ids[1]))}) if len(text) < 9000 else None
        if cuts:
            ends = [{n: sum(own[: n + 1]) for n in range(len(own))} for own in lengths]
            part = lambda side, low, high: ",".join(str(ids[side][n]) for n, end in ends[side].items() if low < end <= high)
            groups[k] = [f"{part(0, low, high)}|{part(1, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False)]
        covers[k] = [(ids[0][i], ids[1][j]) for i, j in covers[k]]
    counts = collections.Counter(pair for own in covers.values() for pair in own)
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(most.get(second, 0), n)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").withColumn("block", F.lit("a clashing column"))
    found = {r.doc_id: r for r in align_documents(docs, read_tokenizers()).collect()}
    assert len(found) == len(TEXTS)
    for k, own in covers.items():
        assert (found[k].n_links, found[k].n_best, found[k].count_sum) == (len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own))
        if len(TEXTS[k] or "") < 9000:
            assert (found[k].n_groups, found[k].groups_sha256) == (len(groups[k]), hashlib.sha256(";".join(groups[k]).encode()).hexdigest() if groups[k] else "")
    assert align_documents(docs.limit(0), read_tokenizers()).count() == 0


@pytest.mark.parametrize("word", ["Donaudampfschifffahrt", "你好世界", "aaaaaaaaaaaaaaaaaaaa"])
def test_tokens_do_not_depend_on_neighbours(spark, word):
    docs = spark.createDataFrame([(1, word), (2, f"{word} {word}")], "doc_id long, text string")
    one, two = align_documents(docs, read_tokenizers()).orderBy("doc_id").collect()
    assert (2 * one.n_a, 2 * one.n_b, 2 * one.n_groups) == (two.n_a, two.n_b, two.n_groups)
