"""Trained operators by held-out accuracy, searches against brute force, and
archives by an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import timeit

import numpy as np
import pytest

from topicflow.llm import language_id, quality_classifier
from topicflow.llm.labelled_pages import labelled_pages
from topicflow.llm.main_text import BlockModel, extract_main_texts
from topicflow.llm.nearest_neighbours import CentroidGraph, _lists_to_join, balanced_centroids, cheapest_distances, nearest
from topicflow.llm.page_tree import parse
from topicflow.llm.queries import document_languages, document_quality
from topicflow.llm.web_archives import assemble_captures, read_archives, write_archives


@pytest.fixture(scope="module")
def block_model() -> BlockModel:
    return BlockModel().train(labelled_pages(200))


def test_main_text_without_menus_comments_and_scripts(spark, block_model):
    html = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
        "<div class=cookie-notice><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>One  two\n three<p>Four <b>five<br>six"
        "<script>var t='</p>';</script><div class='ad'>Buy now.</div></article>"
        "<div class=comments><div class=comment><p>Nice read!</p></div></div><footer>&copy; 2026</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (3, "u", "")], "page_id BIGINT, url STRING, html STRING")
    texts = sorted((r["page_id"], r["text"]) for r in extract_main_texts(pages, block_model).collect())
    assert texts == [(1, "A & B\nOne two three\nFour five six"), (2, ""), (3, ""), (3, "")]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ('<article title="The hidden cost of rain"><p>Rain.</p></article>', ["Rain."]),
        ('<div class="nav hidden md:block" data-note="display: none"><p>Shown.</p></div>', ["Shown."]),
        ("<div><p hidden>Gone.<p>One.</p><p>Two.</p></div><p>Three.</p>", ["One.", "Two.", "Three."]),
        ("<ul><li style='color:red; display:none'>Gone.<ul><li>Gone too.</ul><li>One.<li>Two.</ul>", ["One.", "Two."]),
        ("<p>Text <span hidden=''>gone <b>too</b></span>goes on.</p>", ["Text goes on."]),
        ("<div HIDDEN><div>Gone.</div>Gone.</div>One.", ["One."]),
        (
            "<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds.</p>",
            ["So x=2 holds."],
        ),
    ],
)
def test_only_hidden_elements_are_left_out(html, texts):
    assert [text for _, text in parse(html)[1]] == texts


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(3000, 16)), np.repeat(rng.normal(size=(1, 16)), 800, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<DOUBLE>")
    queries = table.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest(table, queries).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(vectors), 50):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        best = np.argsort(-cosines, kind="stable")[:5].tolist()
        got = [found[query, rank] for rank in range(1, 6)]
        hits += len(set(best) & set(got))
        assert query < 3000 or got == best  # equal vectors: the smaller ids
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 50))
    assert max(query for query, _ in found) < 5000


@pytest.mark.parametrize("spread, most", [(0.3, 0.3), (1000.0, 1.0)])
def test_a_search_compares_fewer_vectors_than_the_table_has(spread, most):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 32))[rng.integers(0, 200, 16_000)] + spread * rng.normal(size=(16_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = CentroidGraph(balanced_centroids(vectors[:8000:2], 16))
    border, reach = cheapest_distances(graph.centroids, vectors[1:8000:2], 5)
    rows, lists = _lists_to_join(graph, vectors, border)
    holds = np.zeros((len(vectors), len(graph.centroids)), bool)
    holds[rows, lists] = True
    asked = np.arange(0, len(vectors), 80)
    searched = np.isfinite(graph.within(vectors[asked], reach))
    cosines = vectors[asked] @ vectors.T
    cosines[np.arange(len(asked)), asked] = -2
    best = np.argsort(-cosines, axis=1)[:, :5]
    assert (holds[best] & searched[:, None, :]).any(axis=2).mean() >= 0.9
    assert (searched @ holds.sum(axis=0)).mean() < most * len(vectors)


def test_all_lists_within_reach_are_searched():
    rng = np.random.default_rng(2)
    centroids, vectors = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (rng.normal(size=(600, 32)), rng.normal(size=(100, 32))))
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    expected = distances <= 1.25 * distances.min(axis=1, keepdims=True)
    found = np.isfinite(CentroidGraph(centroids).within(vectors, 1.25))
    assert expected.sum(axis=1).max() > 64
    assert (found & expected).sum() >= 0.99 * expected.sum() and not (found & ~expected).any()


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/x?y", "same"), (2, "http://b.example", "same"), (3, None, None), (4, "http://c.example/", "é\r\n\r\nWARC/1.1\r\n" * 50)]
    write_archives(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"), f"{scratch}/warc", "2026-01-01T00:00:00Z")
    records = read_archives(spark, f"{scratch}/warc")
    assert records.count() == 12
    captures = {r["response"]["declared_digest"] + r["response"]["record_type"]: r for r in assemble_captures(records).collect()}
    for page_id, url, html in pages:
        kind = "revisit" if page_id == 1 else "response"
        capture = captures[base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() + kind]
        assert capture["response"]["target_uri"] == url
        assert bytes(capture["response"]["payload"]) == (b"" if kind == "revisit" else (html or "").encode())
        assert f"page-id: {page_id}\r\n".encode() in bytes(capture["metadata"]["payload"])
        assert capture["request"]["concurrent_to"] == capture["response"]["record_id"]
    stray = records.where("record_type != 'response'")
    assert assemble_captures(stray).count() == 7  # one revisit, and the six parts whose response is missing


def test_language_and_quality_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang IS NOT NULL AND text != ''").select("doc_id", "lang")
    languages = document_languages(spark, tables).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in languages]) > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    quality = document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in quality if r["quality"] == label] for label in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95


def test_texts_without_letters_and_models_without_rows(spark):
    rows = [(1, None, "en"), (2, "12 %", "en"), (3, "the cat", "en"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    model = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id BIGINT, label INT")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert len(scores) == 4 and {r["score"] for r in scores} == {0.5}


def test_words_are_runs_of_letters_and_quick_to_find():
    assert language_id.words_of("m² ½cup a²b don't x_y ٣ año 東京") == ["m", "cup", "a", "b", "don", "t", "x", "y", "año", "東京"]
    text = "the quick année über москва " * 5_000
    plain = min(timeit.repeat(lambda: re.findall(r"[^\W\d_]+", text), number=1, repeat=5))
    assert min(timeit.repeat(lambda: language_id.words_of(text), number=1, repeat=5)) < 4 * plain


def test_unknown_words_fall_back_to_shorter_grams():
    model = language_id.LanguageModel(["a", "b"], {"word": [9, 1]}, {"^xy": [1, 9], "z": [9, 1]})
    assert model.word_scores("word").argmax() == 0
    assert model.word_scores("xyz").argmax() == 1
    assert model.word_scores("qz").argmax() == 0
    assert not model.word_scores("".join(random.Random(1).choices("jk", k=5))).any()


def test_numbers_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["10²", "½ ① Ⅷ 7", "a²"])], "doc_id BIGINT, text STRING")
    model = language_id.LanguageModel(["en"], {}, {"a": [5]})
    assert [r["lang_pred"] for r in language_id.identify(docs, model).orderBy("doc_id").collect()] == ["und", "und", "en"]


def test_a_closed_drawing_hides_nothing():
    _, runs = parse('<p>one<svg class="i"/> two</p><svg><g><svg/></g><text>x</text></svg><p>three</p>')
    assert [text for _, text in runs] == ["one two", "three"]


def test_quality_weights_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["good", "fine", "text"] if i % 2 else ["bad", "junk", "text"], k=20)), i % 2) for i in range(200)]
    found = []
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "doc_id BIGINT, text STRING, label INT").repartition(3 + len(found))
        found.append(quality_classifier.train(table.select("doc_id", "text"), table.select("doc_id", "label")))
    assert np.allclose(*found, rtol=0, atol=1e-12) and found[0].any()
