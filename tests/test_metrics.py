"""Ranking metrics on five hand-worked users at k = 3, and the holdout and random splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import evaluate as E


def test_metrics_match_hand_values(spark):
    truth = {"a": [1, 2, 3], "b": [4], "c": [], "d": [5, 6], "e": [1, 2, 3, 4, 5]}
    preds = {"a": [1, 9, 2], "b": [8, 4], "c": [1], "d": [], "e": [1, 2, 3, 9]}
    users = spark.createDataFrame([(u,) for u in truth], "user_id string")
    t = spark.createDataFrame([(u, str(i)) for u, l in truth.items() for i in l], "user_id string, item_id string")
    p = spark.createDataFrame([(u, r + 1, str(i)) for u, l in preds.items() for r, i in enumerate(l)],
                              "user_id string, rank int, item_id string")
    m = E.ranking_metrics(users, t, p, k=3).first()
    assert abs(m.precision - 0.4) < 1e-6
    assert abs(m.recall - 0.453333) < 1e-6
    assert abs(m.map - 0.411111) < 1e-6
    assert abs(m.ndcg - 0.466970) < 1e-6
    assert m.n_users == 5


def test_no_users_gives_zero(spark):
    empty = spark.createDataFrame([], "user_id string")
    m = E.ranking_metrics(empty, spark.createDataFrame([], "user_id string, item_id string"),
                          spark.createDataFrame([], "user_id string, rank int, item_id string"), 10).first()
    assert (m.precision, m.recall, m.map, m.ndcg, m.n_users) == (0.0, 0.0, 0.0, 0.0, 0)


def test_holdout_split_positions(spark):
    rows = [("u", f"i{j}", 1.0, j) for j in range(5)] + [("short", "x", 1.0, 0), ("short", "y", 1.0, 1)]
    prepared = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    split = E.holdout_split(E.sample_users(prepared, 200), prepared)
    parts = {r.item_id: r.part for r in split.collect()}
    assert parts == {"i0": "history", "i1": "history", "i2": "history", "i3": "history", "i4": "truth"}


def test_random_split_is_exact_and_stable(spark):
    rows = [(f"u{i % 37}", f"i{i}", 1.0, i) for i in range(1001)]
    prepared = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    a = E.random_split(prepared, seed=3)
    b = E.random_split(prepared.repartition(7), seed=3)
    assert a.filter(F.col("split") == "train").count() == 800
    assert a.count() == 1001
    assert sorted(a.collect()) == sorted(b.collect())
    c = E.random_split(prepared, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_group_numbering_splits_a_hot_group(spark):
    from shelfwise.functions.ranking import index_within_groups

    rows = [("hot", f"i{j:04d}", j % 97) for j in range(1200)] + [(f"u{u}", f"i{j}", j) for u in range(20)
                                                                 for j in range(u % 4 + 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, ts long")
    got = {(r.user_id, r.item_id): r.position
           for r in index_within_groups(df, "user_id", ["ts", "item_id"], num_partitions=9).collect()}
    want = {}
    for user in {u for u, _, _ in rows}:
        mine = sorted((ts, item) for u, item, ts in rows if u == user)
        want.update({(user, item): i + 1 for i, (_, item) in enumerate(mine)})
    assert got == want


def test_report_names_every_cut_off(spark):
    users = spark.createDataFrame([("a",)], "user_id string")
    truth = spark.createDataFrame([("a", "1"), ("a", "2")], "user_id string, item_id string")
    preds = spark.createDataFrame([("a", 1, "1"), ("a", 2, "9"), ("a", 3, "2")], "user_id string, rank int, item_id string")
    rows = {r.metric: r.value for r in E.ranking_report(users, truth, preds, (1, 3)).collect()}
    assert set(rows) == {f"{m}@{k}" for m in ("Precision", "Recall", "MAP", "NDCG") for k in (1, 3)}
    assert rows["Precision@1"] == 1.0 and abs(rows["Precision@3"] - 2 / 3) < 1e-12 and rows["Recall@3"] == 1.0
