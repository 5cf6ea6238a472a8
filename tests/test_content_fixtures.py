"""The text model on a four-item catalog whose weights and cosines are worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import content as C

ENGLISH_STOPS = ["the", "a", "and"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [("p1", "Game A", "action adventure shooter"), ("p2", "Game B", "action adventure puzzle"),
            ("p3", "Game C", "sports racing"), ("p4", "Movie D", "action adventure movie")]
    catalog = spark.createDataFrame(rows, "item_id string, title string, combined_text string")
    return C.fit_content_model(catalog, ENGLISH_STOPS, C.TextSettings(min_df=1, max_df=1.0, max_features=100,
                                                                      ngram_max=1))


def test_idf_and_weights(model):
    vocab = {r.term: r for r in model.vocabulary.collect()}
    assert len(vocab) == 7
    assert abs(vocab["action"].idf - (math.log(5 / 4) + 1)) < 1e-9
    assert abs(vocab["shooter"].idf - (math.log(5 / 2) + 1)) < 1e-9
    assert [t for t, _ in sorted(vocab.items(), key=lambda kv: kv[1].term_idx)] == sorted(vocab)
    p1 = {r.term: r.weight for r in model.weights.filter("item_id = 'p1'").collect()}
    assert abs(p1["action"] - 0.473804) < 1e-6 and abs(p1["shooter"] - 0.742306) < 1e-6


def test_similar_items_with_zero_fill_and_explanations(spark, model):
    queries = spark.createDataFrame([("p1",), ("unknown",)], "query_id string")
    top = C.similar_items(queries, model, 3)
    rows = [(r.rank, r.item_id, round(r.score, 6)) for r in top.orderBy("rank").collect()]
    assert rows == [(1, "p2", 0.448981), (2, "p4", 0.448981), (3, "p3", 0.0)]
    explained = {r.item_id: r.explanation_terms for r in C.explain_pairs(top, model, 3).collect()}
    assert explained == {"p2": ["action", "adventure"], "p4": ["action", "adventure"], "p3": []}


def test_profile_recommendation(spark, model):
    history = spark.createDataFrame([("u", "p1"), ("u", "p2"), ("cold", "nowhere")], "user_id string, item_id string")
    users = spark.createDataFrame([("u",), ("cold",)], "user_id string")
    out = [(r.item_id, round(r.score, 6)) for r in C.recommend_for_users(users, history, model, 10).orderBy(
        "rank").collect()]
    assert out == [("p4", 0.527487), ("p3", 0.0)]


def test_tokens_keep_unicode_and_repeats(spark):
    # made-up text for the test
    df = spark.createDataFrame([("x", "Café CAFE café a_b 日本語 x 12 the the")], "item_id string, combined_text string")
    toks = C.tokenize(df, ["the"]).first().tokens
    assert toks == ["café", "cafe", "café", "a_b", "日本語", "12"]
    counts = {r.term: r.n for r in C.term_counts(C.tokenize(df, ["the"])).collect()}
    assert counts["café"] == 2 and counts["café cafe"] == 1 and counts["a_b 日本語"] == 1


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([("x", "a b c"), ("y", "d e")], "item_id string, combined_text string")
    with pytest.raises(ValueError, match="empty vocabulary"):
        C.fit_content_model(df, [])


def test_nearest_history_item_in_any_number_of_slices(spark, model, monkeypatch):
    pairs = spark.createDataFrame([("u", "p4"), ("u", "p3"), ("v", "p2"), ("w", "p1")], "user_id string, item_id string")
    history = spark.createDataFrame([("u", "p1"), ("u", "p2"), ("u", "p2"), ("v", "p3"), ("v", "unknown"), ("x", "p4")],
                                    "user_id string, item_id string")
    for size in (4096, 1):
        monkeypatch.setattr(C, "HISTORY_SLICE", size)
        rows = C.nearest_in_history(pairs, history, model).collect()
        assert [(r.user_id, r.item_id, r.because_item_id, round(r.score, 6)) for r in rows] == [("u", "p4", "p1", 0.448981)]


def test_audience_of_a_new_item(spark, model):
    weights = model.weights.select("item_id", "term", "term_idx", "weight")
    profiles = weights.filter("item_id <> 'p4'").select(F.col("item_id").alias("user_id"), "term_idx", (F.col("weight") * 3).alias("weight"))
    known = spark.createDataFrame([("p2", "p1")], "user_id string, item_id string")
    rows = C.text_audience(weights.filter("item_id = 'p1'"), profiles, known).collect()
    assert [(r.item_id, r.rank, r.user_id, round(r.score, 9)) for r in rows] == [("p1", 1, "p1", 1.0)]
