"""Hand-derived cases for validation, cleaning, k-core and statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import prepare as P
from shelfwise.operators import stats as S
from shelfwise.sources.tables import validate_tables

INTERACTIONS = "user_id string, parent_asin string, rating long, timestamp long"


def test_validation_names_missing_columns(spark):
    reviews = spark.createDataFrame([("u1", "i1", 5, 12345), ("u2", "i2", 4, 12346)], INTERACTIONS)
    catalog = spark.createDataFrame([("i1", "Item 1"), ("i2", "Item 2")], "parent_asin string, title string")
    assert validate_tables(reviews, catalog) == (reviews, catalog)
    with pytest.raises(ValueError, match="rating"):
        validate_tables(reviews.drop("rating"), catalog)
    with pytest.raises(ValueError, match="title"):
        validate_tables(reviews, catalog.drop("title"))
    with pytest.raises(ValueError, match="reviews"):
        validate_tables(reviews.drop("user_id"), catalog.drop("title"))


def _f2(spark):
    rows = [("u1", "i1", 5.0, 1), ("u1", "i2", 4.0, 2), ("u2", "i1", 3.0, 3), ("u2", "i2", 2.0, 4),
            ("u3", "i3", 5.0, 5), ("u4", "i1", 1.0, 6), ("u1", "i1", 5.0, 7), (None, "i1", 5.0, 8)]
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")


def test_cleaning_and_two_core(spark):
    clean = P.dedupe_interactions(P.drop_missing_interactions(_f2(spark)))
    assert clean.count() == 6
    core = P.k_core(clean, 2, 2)
    rows = sorted((r.user_id, r.item_id) for r in core.core.collect())
    assert rows == [("u1", "i1"), ("u1", "i2"), ("u2", "i1"), ("u2", "i2")]
    normalized = {(r.user_id, r.item_id): r.rating_normalized for r in P.normalize_ratings(core.core).collect()}
    assert normalized[("u1", "i1")] == 1.0
    assert normalized[("u2", "i2")] == 0.0
    assert abs(normalized[("u1", "i2")] - 2 / 3) < 1e-12
    again = P.k_core(core.core, 2, 2)
    assert again.rounds == 1 and again.core.count() == 4
    stats = S.dataset_stats(core.core).first().asDict()
    assert stats["total_interactions"] == 4 and stats["unique_users"] == 2 and stats["unique_products"] == 2
    assert stats["average_rating"] == 3.5 and stats["dataset_sparsity"] == 0.0 and stats["dataset_density"] == 1.0


def test_dedupe_keeps_earliest_then_smaller_rating(spark):
    rows = [("u", "i", 4.0, 10), ("u", "i", 2.0, 10), ("u", "i", 1.0, 11), ("u", " i", 5.0, 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    out = sorted((r.item_id, r.rating, r.ts) for r in P.dedupe_interactions(df).collect())
    assert out == [(" i", 5.0, 1), ("i", 2.0, 10)]


def test_missing_ratings_include_nan(spark):
    rows = [("u", "i", float("nan"), 1), ("u", "j", None, 1), ("u", "k", 3.0, None), ("", "l", 1.0, 2)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    kept = sorted(r.item_id for r in P.drop_missing_interactions(df).collect())
    assert kept == ["k", "l"]


def test_empty_core_and_empty_stats(spark):
    df = _f2(spark).filter(F.col("ts") > 100)
    core = P.k_core(df, 5, 5)
    assert core.core.count() == 0
    stats = S.dataset_stats(core.core).first().asDict()
    assert stats["total_interactions"] == 0 and stats["dataset_density"] == 1.0 and stats["average_rating"] is None
    assert S.activity_histogram(core.core, "user_id").count() == 0


def test_dense_index_is_first_appearance_order(spark):
    rows = [("b", "x", 1.0, 5), ("a", "y", 1.0, 5), ("c", "x", 1.0, 1), ("a", "x", 1.0, 9)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    users, items = P.id_dictionary(df.repartition(3))
    assert {r.id: r.idx for r in users.collect()} == {"c": 0, "b": 1, "a": 2}
    assert {r.id: r.idx for r in items.collect()} == {"x": 0, "y": 1}


def test_histogram_bins_and_constant_counts(spark):
    rows = [(f"u{i}", f"i{j}", 1.0, 0) for i in range(3) for j in range(i + 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    hist = {r.bin: r for r in S.activity_histogram(df, "user_id", bins=50).collect()}
    assert len(hist) == 50 and hist[1].n == 1 and hist[26].n == 1 and hist[50].n == 1
    assert sum(r.n for r in hist.values()) == 3
    flat = S.activity_histogram(df.filter("user_id = 'u0'"), "user_id").collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in flat] == [(1, 1.0, 1.0, 1)]


def test_flatten_and_combine_text(spark):
    rows = [("i1", "Title", ["a", None, "", "b"], None), ("i2", "", [], ["  "]), ("i3", None, None, None)]
    df = spark.createDataFrame(rows, "item_id string, title string, categories array<string>, description array<string>")
    flat = {(r.item_id, r.field): r.text for r in P.flatten_text(df).collect()}
    assert flat[("i1", "categories")] == "a  b" and flat[("i1", "brand")] == "" and flat[("i1", "description")] == ""
    combined = {r.item_id: r.combined_text for r in P.flatten_catalog(df).collect()}
    assert combined == {"i1": "Title a  b", "i2": "  ", "i3": ""}


def test_equal_bounds_and_constant_ratings(spark):
    from shelfwise.operators.factors import normalize

    df = spark.createDataFrame([(0.5,), (None,), (3.0,)], "score double")
    flat = [r.v for r in df.select(normalize(F.col("score"), 1.0, 1.0).alias("v")).collect()]
    assert flat == [0.0, None, 0.0]
    clipped = sorted((r.v is None, r.v) for r in df.select(normalize(F.col("score"), 0.0, 2.0).alias("v")).collect())
    assert clipped == [(False, 0.25), (False, 1.0), (True, None)]
    same = spark.createDataFrame([("u", "i", 3.0, 1), ("v", "j", 3.0, 2)], "user_id string, item_id string, rating double, ts long")
    assert {r.rating_normalized for r in P.normalize_ratings(same).collect()} == {1.0}


def test_text_of_only_stop_words_has_no_tokens(spark):
    from shelfwise.operators import content as C

    df = spark.createDataFrame([("x", "the a THE"), ("y", None)], "item_id string, combined_text string")
    assert {r.item_id: r.tokens for r in C.tokenize(df, ["the"]).collect()} == {"x": [], "y": []}
    assert C.term_counts(C.tokenize(df, ["the"])).count() == 0
