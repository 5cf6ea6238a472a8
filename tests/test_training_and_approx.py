"""Trainers beat popularity on planted clusters; approximate profiles stay within
their error bounds against exact brute-force answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import approx as A
from shelfwise.operators import evaluate as E
from shelfwise.operators import factors as M
from shelfwise.plans.blending import popularity_predictions
from shelfwise.plans.preparation import cleaned_interactions, _complete
from shelfwise.sources.tables import read_table


def _planted(spark, seed=5):
    """200 users and 100 items in four groups; a user has an item with probability
    0.5 inside its group and 0.02 outside. Popularity alone cannot tell groups apart."""
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(200):
        for i in range(100):
            p = 0.5 if u % 4 == i % 4 else 0.02
            if rng.random() < p:
                rows.append((f"u{u:03d}", f"i{i:03d}", 1.0, int(rng.integers(0, 10_000)), u, i))
    return spark.createDataFrame(rows, "user_id string, item_id string, rating_normalized double, ts long, "
                                       "user_idx int, item_idx int")


def test_als_beats_popularity_on_planted_groups(spark):
    data = _planted(spark)
    split = E.random_split(data, seed=11)
    train = data.join(split.filter(F.col("split") == "train").select("user_id", "item_id"), ["user_id", "item_id"])
    test = split.filter(F.col("split") == "test").select("user_id", "item_id")
    model = M.train_als(train, rank=16, max_iter=10, seed=3)
    users = test.select("user_id").distinct()
    seen = train.select("user_id", "item_id")
    als = E.ranking_metrics(users, test, M.recommend(users, model, seen, 10), 10).first().ndcg
    pop = E.ranking_metrics(users, test, popularity_predictions(users, seen, train, 10), 10).first().ndcg
    assert als > pop + 0.05, (als, pop)


def test_distinct_counts_within_five_percent(spark, data_root):
    rows = _complete(spark, os.path.join(data_root, "sf0.01"))
    est = A.distinct_counts(rows).first()
    exact = rows.agg(F.countDistinct("user_id"), F.countDistinct("item_id")).first()
    assert est.n_rows == rows.count()
    assert abs(est.approx_users - exact[0]) <= 0.05 * exact[0]
    assert abs(est.approx_items - exact[1]) <= 0.05 * exact[1]


def test_quantiles_within_rank_error(spark, data_root):
    rows = cleaned_interactions(spark, os.path.join(data_root, "sf0.01"))
    counts = sorted(r.c for r in rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect())
    n = len(counts)
    for r in A.activity_quantiles(rows).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        target = int(np.ceil(r.p * n))
        assert any(abs(k - target) <= 0.01 * n for k in ranks), (r.p, r.value)


def test_heavy_items_exact_threshold(spark, data_root):
    rows = _complete(spark, os.path.join(data_root, "odd"))
    n = rows.count()
    got = {r.item_id: r.est_count for r in A.heavy_items(rows).collect()}
    exact = {r.item_id: r.c for r in rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert set(got) == {i for i, c in exact.items() if c >= 0.01 * n}
    assert all(abs(got[i] - exact[i]) <= 0.001 * n for i in got)


def test_hashed_neighbours_recall(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    items = read_table(spark, data_dir, "item_vectors")
    queries = items.select(F.col("item_id").alias("query_id"))
    approx = A.lsh_similar(queries, items, "item_id", 10)
    exact = M.similar(queries, items, "item_id", 10)
    a = {}
    for r in approx.collect():
        a.setdefault(r.query_id, set()).add(r.item_id)
    e = {}
    for r in exact.collect():
        e.setdefault(r.query_id, set()).add(r.item_id)
    recall = np.mean([len(a.get(q, set()) & s) / len(s) for q, s in e.items()])
    assert recall >= 0.9, recall
    assert all(len(a.get(q, ())) == 10 for q in e)
    assert all(q not in s for q, s in a.items())


def test_split_buckets_give_the_same_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(f"i{j:03d}", v.tolist()) for j, v in enumerate(rng.standard_normal((300, 6)))]
    vectors = spark.createDataFrame(rows, "item_id string, features array<float>").selectExpr("*", "0D AS bias")
    queries = vectors.filter("item_id < 'i040'").selectExpr("item_id AS query_id")
    whole = A.lsh_similar(queries, vectors, "item_id", 5, tables=4, bits=2).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(A, "BUCKET_ROWS", 50)
    split = A.lsh_similar(queries, vectors, "item_id", 5, tables=4, bits=2).orderBy("query_id", "rank").collect()
    assert len(whole) == 200 and [r[:3] for r in split] == [r[:3] for r in whole]
