"""Classifiers on held-out documents, neighbour search against brute force, page
texts, URL rules and the pipeline, over small made-up rows."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labelaudit.llm.neighbours import nearest_neighbours
from labelaudit.llm.page_text import extract_text, main_text, read_page
from labelaudit.llm.quality import document_quality, score_quality
from labelaudit.llm.toxicity import document_toxicity, score_toxicity, train_toxicity
from labelaudit.llm.training import WEIGHTS
from labelaudit.llm.url_filter import held_out_accuracy, judge_urls
from table_checks import data_root


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_quality_on_held_out_documents(spark):
    labels = spark.read.parquet(_folder() + "/labels.parquet")
    judged = document_quality(spark, _folder()).where("held_out").join(labels, "doc_id").toPandas()
    assert (judged.predicted == judged.quality).mean() > 0.95


def test_toxic_sentences_are_located(spark):
    # Made-up texts: a mild insult marks the toxic ones.
    random = np.random.default_rng(5)
    sentence = lambda: " ".join(f"w{x}" for x in random.integers(0, 300, 8)) + ". "
    texts = ["".join(sentence() for _ in range(6)) + ("you silly goose! " if i % 5 == 0 else "") + sentence() for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    new = [(1, sentence() + "What a silly goose. " + sentence()), (2, sentence() * 50), (3, ""), (4, None)]
    new.append((5, "".join(sentence() for _ in range(20000))))  # long, but clean
    rows = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), weights).collect()}
    assert rows[1]["offending"] == ["What a silly goose."] and rows[1]["score"] >= 0.3
    assert all(rows[i]["score"] < 0.3 and rows[i]["offending"] == [] for i in (2, 3, 4, 5))


def test_toxicity_of_the_sample(spark):
    labels = spark.read.parquet(_folder() + "/labels.parquet")
    judged = document_toxicity(spark, _folder()).where("held_out").join(labels, "doc_id").toPandas()
    assert judged.score[judged.toxic == 1].mean() > 3 * judged.score[judged.toxic == 0].mean()


def test_scores_of_empty_texts_and_tables(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert [r["score"] for r in score_quality(rows, np.zeros(WEIGHTS + 1)).collect()] == [0.5] * 3
    assert score_quality(rows.limit(0), np.zeros(WEIGHTS + 1)).count() == 0


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(600, 24)) * random.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]
    vectors = vectors.astype(np.float32)
    odd = [(None, [1.0] * 24), (701, None), (702, [0.0] * 24), (703, [float("nan")] * 24), (704, [1.0] * 3), (705, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(docs, F.col("vec_id") % 20 == 0, 10).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, exact[query, rows.vec_id])
        exact[query, query] = -np.inf
        hits += len(set(rows.vec_id) & set(np.lexsort((np.arange(600), -exact[query]))[:10]))
    assert hits / len(found) >= 0.9 and found.query_id.nunique() == 30
    assert nearest_neighbours(docs.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages of one host, a damaged one among them.
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy</div><article class='post-{0}'><h1>Head {0}</h1><p>First &amp; <b>bold</b>\n text.<br>"
        "More</p><p>Second {0}" + " word" * 40 + "<div class='comments'><p>Nice!</p></div></article><footer>&copy;</footer>"
    )
    text = "Head {0}\nFirst & bold text. More\nSecond {0}" + " word" * 40
    rows = [(i, "http://a.b/", page.replace("{0}", str(i))) for i in range(5)] + [(7, "http://a.b/x", "<p>alone"), (8, None, None), (9, "u", "")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: text.replace("{0}", str(i)) for i in range(5)} | {7: "alone", 8: "", 9: ""}
    assert {r["page_id"]: r["text"] for r in found} == expected


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_nested_articles_are_whole(spark, tag):
    # Made-up pages of one host; the last has most of its text beside the body.
    page = (
        "<body><div><a href='/'>Home</a></div><{0}><h1>Head</h1><p>Lead</p><div class='body'><p>Text" + " word" * 90 + "</p>"
        "<ul><li>Item</li></ul></div><table><tr><td>Cell</td></tr></table></{0}><div>Imprint</div>"
    ).replace("{0}", tag)
    text = "Head\nLead\nText" + " word" * 90 + "\nItem\nCell"
    swap = lambda s: s.replace(" word" * 90, " few").replace("Cell", "Cell" + " more" * 90)
    rows = [(i, "http://a.b/", page) for i in range(9)] + [(9, "http://a.b/", swap(page))]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: text for i in range(9)} | {9: swap(text)}


@pytest.mark.parametrize(
    "opening",
    ["<main class='content has-sidebar'>", "<article class='post no-comments'>", "<article class='related'>", "<div id='social-security'>"],
)
def test_names_that_only_mention_boilerplate_hide_nothing(opening):
    # A made-up page.
    page = f"<body>{opening}<h1>Head</h1><p>Text</p><div class='wide cookie-banner'>Accept</div><div id='site-footer'>Us</div>"
    assert main_text(read_page(page), None) == "Head\nText"


@pytest.mark.parametrize(
    "name",
    "comments comments-section comment-thread user-comments ad-slot ad-container top-banner left-sidebar main-nav "
    "share-buttons advert cookie_notice related-articles".split(),
)
@pytest.mark.parametrize("tag", ["div", "p", "section", "ul", "li"])
def test_boilerplate_inside_an_article_is_left_out(tag, name):
    # A made-up page.
    page = f"<body><article><h1>Head</h1><p>One</p><{tag} class='{name}'>Buy <b>this</b></{tag}><p>Two</article>"
    assert main_text(read_page(page), None) == "Head\nOne\nTwo"


def test_forms_around_pages_and_inside_them():
    # Made-up pages: one wrapped in a form, one with a form of its own.
    body = "<nav>Home</nav><div><h1>Head</h1><p>Text of the article.</p></div><footer>Us</footer>"
    assert main_text(read_page(f"<body><form id=f action='/'>{body}</form>"), None) == "Head\nText of the article."
    assert main_text(read_page(f"<body>{body}<form>Your name<input></form>"), None) == "Head\nText of the article."


def test_damaged_and_unusual_markup():
    page = "<p title=John's>One</p><p title='a>b'>Two <i>and</i></p><p>3 < 4 & 5<li class=ad>Buy<li>Three<script>'<p>'</script >"
    assert main_text(read_page(page), None) == "One\nTwo and\n3 < 4 & 5\nThree"
    assert main_text(read_page("<p>One</p><a href='x"), None) == "One\n<a href='x"


@pytest.mark.parametrize(
    "part",
    ["<a ", "<a x='", '<a x="<b y=\'>', "<div>x", "<tr><td>x", "<script ", "<!", "</div>", "<div></section>", "<ul><li>x", "<p class=ad>x", "<"],
)
def test_long_damaged_pages_take_no_longer_by_length(part):
    page = part * (1_000_000 // len(part))
    begin = time.process_time()
    main_text(read_page(page), None)
    assert time.process_time() - begin < 20


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("http://WWW.Example.com/en/1?x#y", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("http://m.example.com/en/1", ("m.example.com", "/en/1", "example.com/en/", "block")),
        ("http://notexample.com/en/1", ("notexample.com", "/en/1", "com/", "allow")),
        ("x://a.net/es/?q=://b.com/", ("a.net", "/es/", "net/es/", "block")),
        ("http://a.com?b", ("a.com", "", None, "allow")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules(spark, url, expected):
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert tuple(row[c] for c in ("host", "path", "rule", "verdict")) == expected


def test_trees_judge_urls_by_what_they_look_like(spark):
    # Made-up URLs: trackers have long numbers and many parameters, on hosts of any length. All of the suffix
    # "bad" that a rule decides are blocked, which must not decide its other pages.
    random = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        track = bool(random.random() < 0.5)
        tail = f"{random.integers(10**12)}?a={i}&b=1&c=2" if track else "-".join(random.choice(["tea", "garden", "news"], 2)) + f"-{i % 100}"
        host = ["blocked.example", "allowed.example", "blocked.bad", "other.bad"][i % 4]
        host = ("blocked" if track else "allowed") + ".example" if i % 4 < 2 else host
        rows.append((i, f"http://{'w' * random.integers(1, 30)}.{host}/p/{tail}", track))
    urls = spark.createDataFrame([*rows, (None, None, None), rows[0]], "page_id long, url string, rule boolean")
    rules = (("blocked.example", "/", "block"), ("allowed.example", "/", "allow"), ("blocked.bad", "/", "block"))
    judged = judge_urls(urls, rules)
    assert judged.columns == judge_urls(urls.limit(0), rules).columns == judge_urls(urls, ()).columns
    scores = {r["verdict"]: r["correct"] / r["urls"] for r in held_out_accuracy(judged.where("host like '%.example'")).collect()}
    assert scores.keys() == {"allow", "block"} and min(scores.values()) > 0.9
    track = {r[0]: r[2] for r in rows}
    others = judged.where("host like '%.other.bad'").collect()
    assert {r["verdict"] for r in others} == {"allow", "block"}
    right = [(r["verdict"] == "block") == track[r["page_id"]] for r in others]
    assert np.mean(right) > 0.8
    assert judged.count() == len(rows) + 2


def test_pipeline_keeps_clean_documents_once(spark):
    packed = corpus_pipeline.run(spark, _folder())
    kept = packed.select("doc_id").distinct()
    labels = spark.read.parquet(_folder() + "/labels.parquet")
    assert kept.join(labels.where("quality = 0"), "doc_id").count() == 0
    assert kept.count() > 600
    texts = spark.read.parquet(_folder() + "/documents.parquet").join(kept, "doc_id")
    assert texts.select("text").distinct().count() == texts.count()
