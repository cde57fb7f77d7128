"""Scoring, search and extraction on small made-up rows; odd rows have defined results."""

from __future__ import annotations

import math
import time
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rollcall.llm import language_model, neighbours, toxicity, web_text

DOCUMENTS = "doc_id long, text string"


def test_likelihoods_match_counts_and_the_model_beats_single_words(spark):
    rows = [(i, "the cat sat on the mat and the dog sat on the rug " * (i % 5 + 1)) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "Unseen words only"), (None, "the cat"), (93, "The cat"), (93, "The cat")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))).collect()
    assert len(found) == len(rows)
    tokens = {doc_id: [*(text or "").lower().split(), " end"] for doc_id, text in rows}
    counts = Counter(word for doc_id, text in rows if doc_id is None or doc_id % 5 != 2
                     for word in [*(text or "").lower().split(), " end"])
    total, types = sum(counts.values()), len(counts)
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (types + 1))) for word in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[word] > 0 for word in own), total)
        assert math.isclose(row.base_score, base) and math.isfinite(row.score) and row.score < 0
    long = [row for row in found if row.held_out and row.n_tokens > 10]
    assert long and all(row.score > row.base_score for row in long)
    assert language_model.score_texts(docs.where("false"), F.lit(False)).count() == 0
    assert all(math.isfinite(row.score) for row in language_model.score_texts(docs, F.lit(True)).collect())


def test_counts_may_pass_32_bits():
    keys = [np.array(own, "<u8").tobytes() for own in ([5, 7], [7, 9])]
    counts = [language_model.squeeze(np.array(own)) for own in ([1, 3_000_000_000], [4_000_000_000, 0])]
    frame = pd.DataFrame({"block": ["a", "b"], "kind": 0, "group": 2, "keys": keys, "counts": counts})
    found = language_model.merge_counts(frame)
    assert [language_model.unsqueeze(row).tolist() for row in found["totals"][:2]] == [[1, 7_000_000_000], [7_000_000_000, 0]]
    assert found["types"].tolist() == [0, 0, 2]


def test_neighbours_reach_nine_in_ten_of_the_true_ones(spark):
    vectors = np.random.default_rng(3).standard_normal((600, 24))
    vectors[50:80] = vectors[50]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [None] * 24), (1003, [math.nan] * 24), (1004, [math.inf] * 24), (1005, []),
           (None, [1.0] * 24), (1006, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), query_block=20).collect()
    scores = vectors @ vectors.T
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 21))
        assert np.allclose([row.score for row in own], [scores[query, row.vec_id] for row in own])
        true = sorted((-scores[query, i], i) for i in range(600) if i != query)[:20]
        hits += len({i for _, i in true} & {row.vec_id for row in own})
    assert hits >= 0.9 * 600 and {row.query_id for row in found} == set(range(0, 600, 20))


def test_small_tables_give_all_the_neighbours_they_have():
    for size in (2, 15, 21, 25, 60):
        vectors = np.random.default_rng(size).standard_normal((size, 8))
        vectors[size // 2:size // 2 + 5] = vectors[0]
        found = neighbours.Forest(np.arange(size), vectors).search(np.arange(size), vectors, 20, neighbours.SHARE)
        assert [len(ids) for ids, _ in found] == [min(20, size - 1)] * size


def test_insults_are_found_with_gaps_and_new_endings(spark):
    # Labelled sentences made up for the test; "grumbold" is the insult.
    clean = "we met at the station and walked home along the river in the rain".split()
    rows = [(i, " ".join(clean[i % 5:]) + (" you grumbold" if i % 4 == 0 else "")) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(500, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(spark.createDataFrame(rows, DOCUMENTS), labels)
    tests = [(1, "what a Grumbold!"), (2, "grum*bold at the river"), (3, "g r u m b o l d"), (4, "such grumboldery"),
             (5, "a walk along the river"), (6, None), (7, ""), (8, "rain " * 5000)]
    found = {row.doc_id: row.score for row in toxicity.score_texts(spark.createDataFrame(tests, DOCUMENTS), model).collect()}
    assert all(found[i] >= 0.5 for i in (1, 2, 3, 4)) and all(0 <= found[i] < 0.5 for i in (5, 6, 7, 8)), found
    empty = toxicity.fit(spark.createDataFrame(rows, DOCUMENTS), labels.where("false"))
    assert all(0 <= row.score <= 1 for row in toxicity.score_texts(spark.createDataFrame(tests, DOCUMENTS), empty).collect())


def test_a_word_that_is_harmless_once_marks_a_text_when_it_comes_often(spark):
    # Labelled sentences made up for the test.
    clean = "we met at the station and walked home along the river in the rain".split()
    text = lambda i, times: " ".join(clean[i % 5:] + ["wobblefish"] * times)
    rows = [(i, text(i, 4 if i % 4 == 0 else i % 2)) for i in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    model = toxicity.fit(spark.createDataFrame(rows, DOCUMENTS), labels)
    tests = spark.createDataFrame([(n, text(3, n)) for n in (0, 1, 4, 5)], DOCUMENTS)
    assert {row.doc_id: row.score >= 0.5 for row in toxicity.score_texts(tests, model).collect()} == {
        0: False, 1: False, 4: True, 5: True}


def test_articles_in_wrappers_that_look_like_something_else():
    article = "<article><p>Story</p><div class='share'>Share it</div></article>"
    text = lambda page: web_text.Page(page).main_text()
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<form action='/'>", "</form>"),
                       ("<form><div id='page-with-nav'>", "</div></form>")):
        assert text(f"<body><p>Top</p>{start}<div class='menu'>Menu</div>{article}"
                    f"<div id='comments'><article>First comment!</article></div>{end}</body>") == "Story"
    # Teasers in a side column are not the article.
    teaser = "<div class='sidebar'><article>Teaser</article></div><aside><article>A much longer other teaser</article></aside>"
    assert text(teaser + article) == "Story" and text(teaser + "<div>A story without article</div>") == "A story without article"


def test_malformed_pages_take_linear_time():
    # Pages made up to be slow for a parser that tries again from every tag.
    for page in ("<a" * 500_000, "<a<a<!" * 200_000 + ">", "<a x='" * 200_000, "<a x=\"'" * 100_000 + ">", "</b>" * 100_000,
                 "<div>" * 100_000 + "x" + "</b>" * 100_000, "<div>x" * 50_000 + "</div>" * 50_000, "<!--" * 300_000,
                 "<p>" * 100_000, "<script>" * 100_000, "<![" * 300_000):
        # CPU time, so that other work on the machine does not count.
        start = time.process_time()
        web_text.Page(page).main_text([1])
        assert time.process_time() - start < 2, page[:20]


def test_odd_markup():
    text = lambda page: web_text.Page(page).main_text()
    assert text("<p title=\"a > b\">One</p><p title=don't>it's</p> 1 < 2 <b") == "One\nit's\n1 < 2 <b"
    assert text("One<!-- > two") == "One" and text("One<!-- two") == "One" and text("<p>One</p><!-- > --> two") == "One\ntwo"
    assert text("One<script>two > three") == "One" and text("") == ""


def test_adverts_that_vary_are_found_by_their_slot(spark):
    # Made-up pages that name nothing: an advert from a pool of six, a menu of varying length, and stories of one structure.
    rows = [(i, f"http://c.example/{i}", f"<body><ul>{'<li>Go</li>' * (i % 3 + 1)}</ul><div>Buy number {i % 6}</div>"
             f"<div><h2>Story {i}</h2><p>What happened on day {i} was this.</p></div><div>Only {i}</div></body>") for i in range(18)]
    # Copies of one page do not make its parts a template.
    copied = "<body><div><p>A copied story, told in full</p></div><div>Its end</div></body>"
    rows += [(100 + i, "http://d.example/", copied) for i in range(30)]
    found = {row.page_id: row.text for row in web_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[100] == "A copied story, told in full\nIts end"
    for i in range(18):
        assert found[i].startswith(f"Story {i}\nWhat happened on day {i} was this.") and "Buy" not in found[i]


def test_page_text_without_templates_and_other_parts(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
        <div class="ad">Buy &amp; go</div><article><h1>Head &amp;  line</h1><p><b>One<br>two<p>Three &lt;3&#33;<aside>See also</aside>
        <p>Licensed alike</article><div id="comments"><p>First!</p></div><footer>&copy;</footer></body></html>"""
    rows = [(0, "http://a.example/x", page), (1, "http://a.example/y", None), (2, None, ""), (3, "http://a.example/z", "plain > text")]
    # Pages without an article: what they share is the site's, also if nothing names it so.
    rows += [(10 + i, f"http://b.example/{i}", f"<div><p>Welcome to our shop</p></div><div><p>Story {i}</p><p>ends</p></div>")
             for i in range(12)]
    found = {row.page_id: row.text for row in web_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Head & line\nOne two\nThree <3!\nLicensed alike"
    assert (found[1], found[2], found[3]) == ("", "", "plain > text")
    assert all(found[10 + i].startswith(f"Story {i}") for i in range(12))
    assert web_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
