"""Language identification, decontamination and page texts."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_languages
from postpulse.llm.decontamination import align, leaks
from postpulse.llm.html_text import extract, main_text
from postpulse.llm.language import codewords, identify, train
from tests.llm.conftest import prose


def test_held_out_languages_are_recognised(odd_documents):
    model = train(odd_documents.filter("doc_id % 4 != 0"), per_language=10)
    found = {r["doc_id"]: r for r in identify(odd_documents, model).collect()}
    held = [r for d, r in found.items() if d < 60 and d % 4 == 0]
    assert len(found) == odd_documents.count()
    assert all(r["language"]["lang_pred"] == r["lang"] and 0 <= r["language"]["score"] <= 1 for r in held)
    assert {found[d]["language"]["lang_pred"] for d in (200, 201, 202, 203)} == {"und"}


def test_nothing_to_learn_from(odd_documents, no_documents):
    assert {r["language"]["lang_pred"] for r in identify(odd_documents, train(no_documents)).collect()} == {"und"}


def test_texts_without_letters_are_dropped_without_labels_too(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 % 34", None), (4, "你好", None), (5, "3 é", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in known_languages(spark, docs, "").collect()) == [4, 5]


@pytest.mark.parametrize("languages", [1, 2, 4, 9, 30])
def test_codewords_differ(languages):
    assert len({tuple(row) for row in codewords(languages).tolist()}) == languages


def test_verbatim_and_edited_passages_are_found(spark):
    items = {i: prose(1000 + i, 40) for i in range(8)}
    edited = items[2].split()
    edited[5], edited[17], edited[30] = "changed", "words", "here"
    del edited[24]
    texts = {1: f"{prose(1, 300)} {items[0].upper()}! {prose(2, 200)}", 2: " ".join(edited), 3: prose(3, 3000), 4: " ".join(items[4].split()[:12]), 5: None, 6: ""}
    texts |= {100 + i: f"{items[7]} {prose(i, 9)}" for i in range(300)}  # a passage that most documents have
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "of the")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 0), (2, 2)} | {(100 + i, 7) for i in range(300)}
    assert found[1, 0] == 1 and 0.7 < found[2, 2] < 1
    assert leaks(docs.limit(0), benchmark).collect() == [] and leaks(docs, benchmark.limit(0)).collect() == []


def test_an_edited_copy_is_found_by_common_words_alone(spark):
    item = prose(2000, 40).split()
    edited = [f"new{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    # Made up so that the n-grams which the edited copy kept are in many documents, and the others in none.
    kept = [" ".join(item[i : i + 5]) for i in range(0, 40, 6)]
    texts = [" ".join(edited)] + [f"{prose(i, 9)} {part} {prose(50 + i, 9)}" for i in range(5) for part in kept]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = leaks(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 1)] and 0.7 < found[0]["score"] < 0.8


def test_every_random_edit_above_the_limit_is_found(spark):
    rng = random.Random(4)
    common = [f"w{int(rng.paretovariate(0.9)) % 400}" for _ in range(5000)]  # a few words are in every text
    items = [[*rng.choices(common, k=rng.randint(3, 60))] for _ in range(40)] + [list("河边的房子很旧据说住在里面的人是从海上来的")]

    def edited(item):
        share, out = rng.random() * 0.5, []
        for word in item:
            draw = rng.random()
            out += [] if draw < share / 3 else [rng.choice(common)] if draw < 2 * share / 3 else [word, rng.choice(common)] if draw < share else [word]
        return [*rng.choices(common, k=30), *out, *rng.choices(common, k=30)]

    docs = [edited(rng.choice(items)) for _ in range(400)]
    number = {w: i for i, w in enumerate(sorted({w for text in items + docs for w in text}))}
    ids = [np.array([number[w] for w in text]) for text in docs]
    expected = {}
    for k, item in enumerate(items):
        for d, score in enumerate(align(np.array([number[w] for w in item]), ids).tolist()):
            if score >= 0.6:
                expected[d, k] = score
    rows = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, ("" if k == 40 else " ").join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks(rows, benchmark, least=0.6).collect()}
    assert len(expected) > 150 and found == expected


LONG = "The house by the river was old, and it is said that the man who lived in it had come from the sea with a ship full of letters for us."

CHINESE = "河边的房子很旧，据说住在里面的人是从海上来的，他的船上装满了写给我们的信。"
TURKISH = "Nehir kıyısındaki ev çok eskiydi ve içinde yaşayan adamın denizden, bize yazılmış mektuplarla dolu bir gemiyle geldiği söylenir."


@pytest.mark.parametrize(("html", "text"), [
    (f"<nav><a href=/>Home</a></nav><article><h1>Old &amp; new</h1><p><b>{LONG}<br>Next.<p>Short.</article><footer>(c) {LONG}</footer>", f"Old & new\n{LONG} Next.\nShort."),
    (f"<div class='cookie-notice'>{LONG}</div><main><p>{LONG}</p><div id=comments><p>{LONG}</p></div></main>", LONG),
    (f"<script>var a = '<p>{LONG}</p>';</script><div><p>Hello</p><p>{LONG}</p></div><!-- <p>no</p> --><form><p>{LONG}</p></form>", f"Hello\n{LONG}"),
    (f"<ul><li><a href=a>{LONG}</a></ul><p>a &lt; b &am", ""),
    (f"<div class='layout has-sidebar'><p>{LONG}</p><main><div class='content no-sidebar'><article><p>{LONG}</p></article></div></main></div>", f"{LONG}\n{LONG}"),
    (f"<main><article><p>{LONG}</p></article><div id=comments><article class=comment><p>{LONG}</p></article></div></main>", LONG),
    (f"<nav><main>{LONG}</main></nav><div class=sidebar><p>{LONG}</p></div>", ""),
    ("<article><p>See the <a href=r>annual report</a>.</p><p>Short.</p></article>", "See the annual report.\nShort."),
    (f"<div><p>{CHINESE}</p><p><a href=a>{CHINESE}</a></p></div>", CHINESE),
    (f"<div><p>{TURKISH}</p><p>{TURKISH}</p></div>", f"{TURKISH}\n{TURKISH}"),
    (f"<article><h1>Title</h1><p>{LONG}<svg class=icon /></p><p>{LONG}<svg viewBox='0 0 > 1'><path d='M0'/></svg></p></article>", f"Title\n{LONG}\n{LONG}"),
    (f"<article><p title=\"5\" tall\">{LONG}</p><p data-a = 'x > y'>It's {LONG}</p></article>", f"{LONG}\nIt's {LONG}"),
    (f"<article><p class=share-price>{LONG}</p><div class=share><p>{LONG}</p></div></article>", LONG),
    ("", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_many_short_blocks_take_little_time():
    start = time.process_time()
    assert main_text("<article>" + "<p>Short.</p>" * 80_000 + "</article>").count("\n") == 79_999
    assert time.process_time() - start < 20


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 3), (1, "u", f"<p>{LONG}</p>", 4), (2, "v", "<p>", 5)], "page_id long, url string, html string, text int")
    assert sorted((r["page_id"], r["url"] or "", r["text"]) for r in extract(pages).collect()) == [(1, "", ""), (1, "u", LONG), (2, "v", "")]
    assert extract(pages.filter(F.lit(False))).collect() == []
