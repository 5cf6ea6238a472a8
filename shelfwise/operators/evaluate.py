"""Offline ranking evaluation: validation users, holdout and random splits,
precision / recall / MAP / NDCG at k, and per-user AUC.

Metrics are plain means over **all** evaluated users: a user with empty truth
or no predictions scores 0, so users are always passed as their own table and
left-joined, never inferred from the predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_index, index_within_groups, seeded_hash


def sample_users(prepared: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` smallest user ids (binary order) of the prepared interactions."""
    return prepared.select("user_id").distinct().orderBy("user_id").limit(n)


def holdout_split(users: DataFrame, prepared: DataFrame, min_rows: int = 3, history_share: float = 0.8) -> DataFrame:
    """``(user_id, item_id, part, position)``: each sampled user's rows ordered by
    (ts, item_id); the first floor(0.8 n) are 'history', the rest 'truth'.
    Users with fewer than ``min_rows`` rows are skipped."""
    rows = prepared.join(users.select("user_id"), "user_id").select("user_id", "item_id", "ts")
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = index_within_groups(rows, "user_id", ["ts", "item_id"]).join(counts, "user_id")
    cut = F.floor(F.col("n") * F.lit(history_share))
    return ranked.filter(F.col("n") >= min_rows).select(
        "user_id", "item_id",
        F.when(F.col("position") <= cut, F.lit("history")).otherwise(F.lit("truth")).alias("part"),
        F.col("position").cast("int").alias("position"))


def random_split(prepared: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """``(user_id, item_id, split)``: exactly floor((1 - test_share) n) rows are
    'train', chosen uniformly at random by a seeded hash of the pair; the same
    seed and input always give the same split, whatever the partitioning."""
    keyed = prepared.select("user_id", "item_id").withColumn("_h", seeded_hash(seed, "user_id", "item_id"))
    n = keyed.count()
    n_train = math.floor(n * Fraction(str(round(1.0 - test_share, 12))))
    ranked = global_index(keyed, ["_h", "user_id", "item_id"], "_pos")
    return ranked.select("user_id", "item_id",
                         F.when(F.col("_pos") < n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _ideal_dcg(n_truth: F.Column, k: int) -> F.Column:
    m = F.least(n_truth, F.lit(k))
    return F.when(m > 0, F.aggregate(
        F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, r: acc + F.lit(1.0) / F.log2(r + F.lit(1))
    )).otherwise(F.lit(0.0))


def ranking_metrics(users: DataFrame, truth: DataFrame, predictions: DataFrame, k: int = 10,
                    alphas: Sequence[float] | None = None) -> DataFrame:
    """Mean precision, recall, MAP and NDCG at ``k``.

    ``users (user_id)``, ``truth (user_id, item_id)`` and ``predictions
    (user_id, rank, item_id [, alpha])``. With ``alphas`` the predictions carry
    a blend weight and the means are per weight, over the same users. Returns
    ``[alpha,] precision, recall, map, ndcg, n_users``.
    """
    group = ["alpha"] if alphas is not None else []
    users = users.select("user_id").distinct()
    truth = truth.select("user_id", "item_id").distinct()
    n_truth = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("a"))
    preds = predictions.filter(F.col("rank") <= k).select("user_id", "rank", "item_id", *group)
    hits = preds.join(truth.withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left").withColumn(
        "_hit", F.coalesce("_hit", F.lit(0)))
    w = Window.partitionBy("user_id", *group).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("_cum", F.sum("_hit").over(w))
    per_user = hits.groupBy("user_id", *group).agg(
        F.count(F.lit(1)).alias("_np"),
        F.countDistinct(F.when(F.col("_hit") == 1, F.col("item_id"))).alias("_distinct_hits"),
        F.sum(F.when(F.col("_hit") == 1, F.col("_cum") / F.col("rank")).otherwise(0.0)).alias("_ap"),
        F.sum(F.when(F.col("_hit") == 1, F.lit(1.0) / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("_dcg"))
    if group:
        frame = users.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    else:
        frame = users
    scored = frame.join(per_user, ["user_id", *group], "left").join(n_truth, "user_id", "left").fillna(
        0, subset=["_np", "_distinct_hits", "_ap", "_dcg", "a"])
    ok = (F.col("a") > 0) & (F.col("_np") > 0)
    per = scored.select(
        *group,
        F.when(ok, F.col("_distinct_hits") / F.lit(float(k))).otherwise(0.0).alias("precision"),
        F.when(ok, F.col("_distinct_hits") / F.col("a")).otherwise(0.0).alias("recall"),
        F.when(ok, F.col("_ap") / F.least(F.col("a"), F.lit(k))).otherwise(0.0).alias("map"),
        F.when(ok, F.col("_dcg") / _ideal_dcg(F.col("a"), k)).otherwise(0.0).alias("ndcg"))
    agg = [F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in ("precision", "recall", "map", "ndcg")]
    agg.append(F.count(F.lit(1)).alias("n_users"))
    if group:
        return per.groupBy(*group).agg(*agg)
    return per.agg(*agg)


METRIC_LABELS = (("Precision", "precision"), ("Recall", "recall"), ("MAP", "map"), ("NDCG", "ndcg"))


def ranking_report(users: DataFrame, truth: DataFrame, predictions: DataFrame, ks: Sequence[int] = (10,)) -> DataFrame:
    """``(metric, value)``: the four metrics for every cut-off in ``ks``, named
    like ``NDCG@10``. Predictions must reach the largest cut-off."""
    out = None
    for k in ks:
        m = ranking_metrics(users, truth, predictions, k)
        rows = m.select(F.explode(F.array(
            *[F.struct(F.lit(f"{label}@{k}").alias("metric"), F.col(col).alias("value")) for label, col in METRIC_LABELS]
        )).alias("m")).select("m.metric", "m.value")
        out = rows if out is None else out.unionByName(rows)
    return out
