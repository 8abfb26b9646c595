"""Cases in which part of a result could get lost.  All texts and credentials are made up for these tests."""

from __future__ import annotations

from harvestpanel.llm import credentials, page_text, quality, repeats
from tests.llm.test_text_operations import prose


def test_a_first_line_behind_a_line_end_counts(spark):
    texts = ["\nx\nx", "x\n\n\nx\n", "\n\n", "x", "\nx\ny\nx\ny", "x\nx"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string").coalesce(1)
    found = {row.doc_id: row.n_dup_lines for row in quality.quality_report(docs).collect()}
    assert found == {0: 1, 1: 1, 2: 0, 3: 0, 4: 2, 5: 1}


def test_long_keys_are_linked_wherever_their_first_digit_is(spark):
    key = "AbCdEfGhIj" * 7 + "1"
    docs = spark.createDataFrame([(1, f"login: bob {key}"), (2, f"nothing else {key}"), (3, "login: bob " + "AbCdEfGhIj" * 7)], "doc_id long, text string")
    found = {row.doc_id: row.n_linked for row in credentials.secret_spans(docs).collect()}
    assert found == {1: 2, 2: 0, 3: 0}


def test_rows_without_an_id_keep_what_they_alone_say(spark):
    shared = prose(1, 60)
    rows = [(5, shared), (None, f"{prose(2, 40)} {shared}"), (None, prose(3, 80)), (None, f"{shared} {prose(4, 20)}")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in found.collect()) == [(0, 80, 0), (0, 80, 60), (0, 100, 60), (5, 60, 0)]


def test_headings_that_many_articles_share_stay(spark):
    notice = "<div><h3>Notice</h3><p>We value your privacy.</p></div>"
    pages = [(i, f"https://cook.example/{i}", f"<article><h2>Ingredients</h2><p>{prose(i, 30)}</p>{notice}</article>") for i in range(12)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in found.collect()} == {i: f"Ingredients\n{prose(i, 30)}" for i in range(12)}
