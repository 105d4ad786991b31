"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loam.llm import repeats
from loam.llm.components import connected_components
from loam.llm.interpolation import score_documents
from loam.llm.languages import keep_identified, predict_languages
from loam.llm.leaks import Passages, drop_leaks, edits, find_leaks
from loam.llm.near_duplicates import _signatures, drop_near_duplicates, near_duplicates
from loam.llm.packing import pack_documents, read_definition
from loam.llm.pages import blocks, extract_text
from loam.llm.quality import score_quality
from loam.llm.repeats import measure_repeats, remove_repeats
from loam.llm.shards import assign_shards, pack
from loam.llm.spots import alike_pairs, fingerprint_edits

ENDINGS = {"en": ["ing", "the", "tion", "wh"], "de": ["ung", "der", "keit", "sch"]}


def made_up_documents() -> list[tuple]:
    """Invented words in two languages with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    text = lambda lang, n: " ".join("".join(draw.choice(ENDINGS[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n))
    rows = [(k, text(("en", "de")[k % 2], draw.randint(3, 300)), ("en", "de")[k % 2], "site", 0) for k in range(60)]
    shared = text("en", 60)
    rows += [(100 + k, rows[3][1], "de", "site", 0) for k in range(5)]
    rows += [(110 + k, f"{text('en', 40)} {shared} {text('en', 30)}", "en", "other", 0) for k in range(4)]
    words = text("en", 200).split()
    rows += [(120 + k, " ".join([*words[: 40 * k], "edited", *words[40 * k + 1 :]]), "en", "other", 0) for k in range(4)]
    return [*rows, (130, None, None, None, None), (131, "", "en", None, 0), (132, " \t ", None, "site", 3), (133, "123 456", "en", "site", 7), (134, "é" * 5000, "de", "site", 5000), (None, "no id here", "en", "site", 10)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long")
    return rows.withColumn("key", F.lit("a clashing column")).withColumn("n", F.lit(1))


def tokens(text):
    return (text or "").encode().lower().split()


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 51)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {*((k, 0) for k in range(31)), (50, 50), (51, 50)}


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for doc_id, text, *_ in made_up_documents():
        own = tokens(text)
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a is not None and b is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: (r.component_id, r.n_shingles) for k, r in found.items()} == {k: (root[k], len(sets[k])) for k in sets}
    assert len({root[k] for k in range(120, 124)}) == 1


def test_one_row_of_each_component_stays(spark):
    draw = random.Random(8)
    a, b, c = (" ".join("".join(draw.choice(ENDINGS["en"]) for _ in range(3)) for _ in range(80)) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (3, b + " end"), (3, c), (4, a), (5, ""), (None, a)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(tuple(r) for r in left) == collections.Counter([(1, a), (2, b), (3, c), (5, ""), (None, a)])


def test_pipeline_keeps_a_repeated_row_once(spark, tmp_path):
    rows = [r for r in made_up_documents()[:60] if len(r[1]) > 300]
    spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).where(F.col("doc_id") == rows[0][0]).agg(F.sum("length")).first()[0]
    assert packed == len(encoder.encode(rows[0][1], add_special_tokens=False).ids) + 1


@pytest.mark.parametrize("hot_rows", [repeats.HOT_ROWS, 2])
def test_repeats_match_brute_force(docs, monkeypatch, hot_rows):
    monkeypatch.setattr(repeats, "HOT_ROWS", hot_rows)
    data = {r[0]: (r[1] or "").encode() for r in made_up_documents()}
    windows = collections.Counter(x[k : k + 200] for i, x in data.items() if i is not None for k in range(len(x) - 199))
    for row in measure_repeats(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own) + 1, dtype=int)
        for k in range(len(own) - 199):
            if windows[own[k : k + 200]] > 1:
                gone[k : k + 200] = 1
        kept = bytes(b for b, g in zip(own, gone, strict=False) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(own), gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), hashlib.sha256(kept).hexdigest())
    assert remove_repeats(docs).columns == docs.columns


def test_neighbourhoods_of_a_common_core_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_ROWS", 10)
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(230)
    docs = spark.createDataFrame([(k, text(300) + passage + text(300)) for k in range(40)], "doc_id long, text string")
    _, sides = repeats._candidates(docs)
    assert sides.where("sides is not null").groupBy("key").count().where("count > 10").count() == 0
    assert {(r.n_removed >= 230, r.n_spans) for r in measure_repeats(docs).collect()} == {(True, 1)}


def test_packing_round_trip(docs):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = sorted(pack_documents(docs, read_definition()).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids = {r[0]: np.array([*encoder.encode(r[1] or "", add_special_tokens=False).ids, 2], dtype="<u4") for r in made_up_documents()}
    filled, covered = collections.Counter(), collections.Counter()
    for r in pieces:
        assert r.offset == filled[r.sequence_id]
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        filled[r.sequence_id] += r.length
        covered[r.doc_id] += r.length
    assert max(filled.values()) <= 4096
    assert covered == {k: len(x) for k, x in ids.items()}


def test_best_fit_decreasing():
    assert pack([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    assert pack([], 10) == ([], 0)


def test_shards_keep_groups_and_number_rows(docs):
    rows = assign_shards(docs, 4).toPandas()
    assert rows.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard").slot)
    assert len(rows) == len(made_up_documents())


def test_languages(docs):
    found = {r.doc_id: r for r in predict_languages(docs).collect()}
    truth = {r[0]: r[2] for r in made_up_documents() if r[0] is not None and r[0] < 60 and len(r[1]) > 100}
    assert sum(found[k].lang_pred == lang for k, lang in truth.items()) >= 0.95 * len(truth)
    assert all(found[k].lang_pred == "und" and found[k].rejected for k in (130, 131, 132, 133))
    assert keep_identified(docs).columns == docs.columns


def test_long_texts_are_not_rejected_for_their_length(spark):
    draw = random.Random(4)
    known = {lang: ["".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(1500)] for lang, letters in (("en", "abcdefghijklm"), ("de", "hijklmnopqrst"))}
    text = lambda lang, n: " ".join(draw.choices(known[lang], k=n))
    rows = [(k, text(lang, 60), lang) for k in range(200) for lang in [("en", "de")[k % 2]]] + [(1000, text("de", 700_000), None)]
    found = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id = 1000").first()
    assert (found.lang_pred, found.rejected) == ("de", False)


def test_leaks_survive_edits(spark, docs):
    source = max(made_up_documents()[:60], key=lambda r: len(r[1]))
    items = spark.createDataFrame([(7, source[1][:300]), (8, "too short"), (9, None), (None, "x")], "item_id long, text string")
    words = source[1][:300].upper().split()
    words[4] = "changed"
    edited = spark.createDataFrame([(1, "Before: " + "!! ".join(words) + " after"), (2, "clean words only")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(edited, items).collect()] == [(1, 7)]
    assert [r.doc_id for r in drop_leaks(edited, items).collect()] == [2]
    assert {r.doc_id for r in find_leaks(docs, items).collect()} == {source[0]}


@pytest.mark.parametrize("gap", ["\u00a0", "\u2014", "\u201d \u201c", "\u2019", "\u2026\u3000", "\u00ad \u200b"])
def test_typography_does_not_hide_leaks(spark, gap):
    words = "seven grey herons waited by the frozen canal until somebody opened the old lock gate".split()
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    copy = spark.createDataFrame([(1, "Before: \u201c" + gap.join(words) + "\u201d after")], "doc_id long, text string")
    assert [(r.item_id, r.similarity) for r in find_leaks(copy, items).collect()] == [(7, 1.0)]


def test_short_items_match_brute_force():
    draw = random.Random(9)
    line = lambda n: draw.choices("abcdef", k=n)
    items = [(k, " ".join(line(1 + k % 7))) for k in range(70)]
    texts = [" ".join(line(draw.randint(0, 25))) for _ in range(60)]
    found = {(text, item): likeness for text, item, likeness, _ in Passages(items).find(texts)}
    symbols = lambda x: np.array([ord(c) for c in x.split()], dtype=np.int64)
    expected = {(t, k): 1 - edits(symbols(item), symbols(text)) / len(item.split()) for t, text in enumerate(texts) for k, item in items}
    assert found == {pair: pytest.approx(likeness) for pair, likeness in expected.items() if likeness >= 0.8}


@pytest.mark.parametrize("size", [8, 10, 11, 12, 15, 20, 35, 60])
@pytest.mark.parametrize("spread", ["anywhere", "evenly"])
def test_items_with_all_allowed_edits_are_found(size, spread):
    """Made-up items whose words are replaced, left out or added to as often as is allowed."""
    draw = random.Random(size)
    line = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items, texts, changed = [line(size) for _ in range(200)], [], size // 5
    for item in items:
        places = draw.sample(range(size), changed) if spread == "anywhere" else [(k + 1) * size // (changed + 1) for k in range(changed)]
        edit = {k: draw.choice([["new"], [], [item[k], "new"]]) for k in places}
        texts.append(" ".join([*line(40), *(word for k, own in enumerate(item) for word in edit.get(k, [own])), *line(40)]))
    found = {(text, item): (likeness, word) for text, item, likeness, word in Passages([(k, " ".join(x)) for k, x in enumerate(items)]).find(texts)}
    own = [found[k, k] for k in range(200) if (k, k) in found]
    assert len(own) >= 0.98 * 200
    assert all(likeness >= 0.8 and abs(word - 40) <= changed for likeness, word in own)


def test_one_word_repeated_at_length_is_compared_once():
    """A long text of one word, which items repeat too."""
    items = [(k, " ".join(["so"] * 10 + [f"w{k}"] * (k % 4))) for k in range(40)]
    found = {item: likeness for _, item, likeness, _ in Passages(items).find(["so " * 50_000])}
    assert found == {k: pytest.approx(10 / (10 + k % 4)) for k in range(40) if k % 4 < 3}


def test_items_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f"), (2, "\u5929\u7a7a"), (3, "?!")], "item_id long, text string")
    copy = spark.createDataFrame([(1, "\u8bf7\u95ee\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\u5462"), (2, "\u84dd\u5929\u7a7a\u6c14"), (3, "?!")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(copy, items).collect()} == {(1, 1), (2, 2)}


def test_unlike_documents_share_no_coordinates():
    """Two thousand made-up sets of a thousand shingles each have 256 million chances to agree."""
    values = np.random.default_rng(4).integers(0, 2**64, 2_000_000, dtype=np.uint64)
    signed = _signatures(values, np.arange(0, 2_000_001, 1000))
    assert sum(len(column) - len(np.unique(column)) for column in signed.T) <= 2


def test_scores_match_counted_words(docs):
    texts = [(r[0], [*tokens(r[1]), 0]) for r in made_up_documents()]
    held_out = lambda k: k is not None and zlib.crc32(str(k).encode()) % 7 == 2
    counts = collections.Counter(w for k, own in texts if not held_out(k) for w in own)
    total, kinds = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(docs).collect()}
    for k, own in texts:
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens, found[k].held_out) == (len(own), sum(w in counts for w in own), total, held_out(k))
        assert found[k].base_score == pytest.approx(base)
        assert found[k].score < 0


def test_fingerprints_follow_edits(spark, docs):
    rows = sorted((r[0], r[1] or "") for r in made_up_documents() if r[0] is not None)
    found = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    for k, (doc_id, text) in enumerate(rows):
        cut, following = len(text) // 4, rows[(k + 1) % len(rows)][1]
        edited = text[: len(text) - cut] + following[:cut]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[100].fingerprint == found[101].fingerprint and found[100].near_next == 1
    sets = spark.createDataFrame([(1, list(range(20))), (2, list(range(1, 20))), (3, list(range(10, 40))), (4, [])], "id long, chains array<int>")
    assert [(r.a, r.b) for r in alike_pairs(sets).collect()] == [(1, 2)]


def test_numerals_have_no_language(spark, docs):
    odd = spark.createDataFrame([(900, "½ ² ①", "en"), (901, "½ Liter der Zeitung", "de")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs.select("doc_id", "text", "lang").union(odd)).collect()}
    assert found[900] == "und" and found[901] != "und"


def test_pages(spark):
    foot = "<div><p>All rights of this made up site are reserved by its owner</p></div>"
    pages = [(k, f"http://site.example/{k}", f"<body><div class='menu'>Menu</div><div>Only page {k} says {k} things like this</div>{foot}") for k in range(3)]
    pages += [(10, None, "<nav>x</nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<script>no</script><div id=comments>c</div></article><footer>f"), (11, "u", None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"Only page {k} says {k} things like this" for k in range(3)}, 10: "A & B\n\none two three", 11: ""}


@pytest.mark.parametrize("wrapper", ['div class="overflow-hidden"', 'div style="overflow:hidden"', 'div class="has-sidebar no-header"', 'div class="sidebar"', "form", 'div style="display: none"', 'div data-state="hidden"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_keep_their_article(wrapper, inner):
    page = f'<body><{wrapper}><{inner}><header class="entry-header"><h1>Title</h1></header><h2 id="related-work">Related work</h2><p>Text</p></{inner}></{wrapper.split()[0]}>'
    whole = inner != "div" or any(x in wrapper for x in ("overflow", "has-", "data-"))
    expected = ["Title", "Related work", "Text"] if inner != "div" else ["Related work", "Text"]
    assert [text for _, text in blocks(page)][-len(expected) :] == (expected if whole else [])


@pytest.mark.parametrize("element", ["div hidden", 'div style="color:red;display:none"', 'div class="cookie-banner"', 'ul class="x social-links"', 'div id="comments"', 'nav class="menu"'])
def test_boilerplate_in_articles_is_dropped(element):
    page = f"<article><p>Text</p><{element}>more</{element.split()[0]}></article>"
    assert blocks(page) == [(True, "Text")]


def test_quality_learns_from_labels(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(7))
    rows = [(k, " ".join([*(word() for _ in range(20)), *["nasty"] * (k % 5 == 0)]) + " %%%" * (k % 4 == 0), f"s{k % 3}", "en") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 5 == 0)) for k in range(300)] + [(None, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all((found[k].is_low_quality, found[k].is_toxic) == (k % 4 == 0, k % 5 == 0) for k in range(300, 400))
    assert found[900].kept
    assert all(r.kept for r in score_quality(docs, labels.limit(0)).collect())


@pytest.mark.parametrize("work", [near_duplicates, measure_repeats, assign_shards, predict_languages, score_documents, fingerprint_edits])
def test_empty_tables(spark, work):
    assert work(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
