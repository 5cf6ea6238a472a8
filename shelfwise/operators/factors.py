"""Latent-factor model: factor tables, scoring, similarity, bounds and training.

A factor model is two tables, ``user_vectors (user_id, features, bias)`` and
``item_vectors (item_id, features, bias)``; features are float arrays of one
fixed width and are widened to double before any product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import SCORE_DECIMALS
from .blocks import Scorer, blocked_top_k


@dataclass
class FactorModel:
    """User and item factor tables."""

    users: DataFrame
    items: DataFrame


def as_queries(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).alias("qid"), F.col("features").alias("vec"), "bias")


def as_candidates(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).alias("cid"), F.col("features").alias("vec"), "bias")


def dot(a: str | Column, b: str | Column) -> Column:
    """Double-precision dot product of two float arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + v)


def is_zero_vector(features: str | Column) -> Column:
    f = F.col(features) if isinstance(features, str) else features
    return F.forall(f, lambda x: x == 0)


def warm_users(user_ids: DataFrame, model: FactorModel) -> DataFrame:
    """The requested users (``user_id``) that have a factor row, with their vectors."""
    return model.users.join(user_ids.select("user_id").distinct(), "user_id")


def scores(user_ids: DataFrame, model: FactorModel, seen: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_id, score)`` for every requested warm user and every item:
    dot product plus both biases; pairs in ``seen (user_id, item_id)`` are left out."""
    q = as_queries(warm_users(user_ids, model), "user_id")
    exclude = None if seen is None else seen.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    out = blocked_top_k(q, as_candidates(model.items, "item_id"), None, Scorer("dot"), exclude=exclude)
    return out.select(F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "score")


def recommend(user_ids: DataFrame, model: FactorModel, seen: DataFrame | None, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, score)``: the ``k`` best unseen items per warm user."""
    q = as_queries(warm_users(user_ids, model), "user_id")
    exclude = None if seen is None else seen.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    out = blocked_top_k(q, as_candidates(model.items, "item_id"), k, Scorer("dot"), exclude=exclude)
    return out.select(F.col("qid").alias("user_id"), F.col("rank").cast("int"), F.col("cid").alias("item_id"), "score")


def similar(query_ids: DataFrame, vectors: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query id with a vector, the ``k``
    other rows of ``vectors`` with the highest cosine (biases ignored)."""
    q = vectors.join(query_ids.select(F.col("query_id").alias(id_col)).distinct(), id_col)
    out = blocked_top_k(as_queries(q, id_col), as_candidates(vectors, id_col), k,
                        Scorer("cosine", exclude_self=True))
    return out.select(F.col("qid").alias("query_id"), F.col("rank").cast("int"), F.col("cid").alias(id_col), "score")


def score_bounds(model: FactorModel, sample: int = 500) -> tuple[float, float]:
    """Smallest and largest user-item dot product (no biases) over the ``sample``
    smallest user ids and item ids; (0, 0) when either table is empty."""
    users = model.users.orderBy("user_id").limit(sample).select(
        F.col("user_id").alias("qid"), F.col("features").alias("vec"), F.lit(0.0).alias("bias"))
    items = model.items.orderBy("item_id").limit(sample).select(
        F.col("item_id").alias("cid"), F.col("features").alias("vec"), F.lit(0.0).alias("bias"))
    pairs = blocked_top_k(users, items, None, Scorer("dot"))
    lo, hi = pairs.agg(F.min("score"), F.max("score")).first()
    if lo is None:
        return 0.0, 0.0
    return float(lo), float(hi)


def normalize(score: Column, lo: float, hi: float) -> Column:
    """(score - lo) / (hi - lo) clipped to [0, 1]; 0 when hi = lo; null stays null."""
    if hi > lo:
        scaled = (score - F.lit(lo)) / F.lit(hi - lo)
        return F.when(score.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))
    return F.when(score.isNull(), F.lit(None)).otherwise(F.lit(0.0))


def pair_keys(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """``(user_id, item_id, key)``: dot plus biases for given pairs, rounded as ranking rounds."""
    u = model.users.select("user_id", F.col("features").alias("uf"), F.col("bias").alias("ub"))
    i = model.items.select("item_id", F.col("features").alias("if_"), F.col("bias").alias("ib"))
    return pairs.join(u, "user_id").join(i, "item_id").select(
        "user_id", "item_id", F.round(dot("uf", "if_") + F.col("ub") + F.col("ib"), SCORE_DECIMALS).alias("key"))


def model_table(model: FactorModel) -> DataFrame:
    """Both factor tables as one ``(entity, id, features, bias)`` table."""
    return model.users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "features", "bias").unionByName(
        model.items.select(F.lit("item").alias("entity"), F.col("item_id").alias("id"), "features", "bias"))


def train_als(prepared: DataFrame, rank: int = 64, max_iter: int = 20, reg: float = 1.0, alpha: float = 1.0,
              seed: int = 42) -> FactorModel:
    """Implicit-feedback alternating least squares (Hu, Koren and Volinsky).

    Positives are rows with ``rating_normalized > 0``, each with value 1; every
    user and item with a positive gets factors; biases are 0. Uses the dense
    ``user_idx`` / ``item_idx`` of the prepared table as ALS ids. Spark's ALS
    partitions both factor sides into blocks and checkpoints them, so it scales
    with the cluster. The default regularisation of 1.0 keeps 64 factors from
    overfitting sparse histories; with 0.01 held-out NDCG@10 fell below the
    popularity baseline on review data dominated by one very popular item.
    """
    from pyspark.ml.recommendation import ALS

    value = "rating_normalized" if "rating_normalized" in prepared.columns else "rating"
    positives = prepared.filter(F.col(value) > 0).select("user_id", "item_id", "user_idx", "item_idx",
                                                         F.lit(1.0).alias("value"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="user_idx", itemCol="item_idx", ratingCol="value", nonnegative=False,
              checkpointInterval=5, coldStartStrategy="drop")
    # One block of users and items per task that the cluster runs at once.
    fitted = als.setNumBlocks(max(10, prepared.sparkSession.sparkContext.defaultParallelism)).fit(positives)
    user_ids = positives.select("user_id", "user_idx").distinct()
    item_ids = positives.select("item_id", "item_idx").distinct()
    users = fitted.userFactors.join(user_ids, F.col("id") == F.col("user_idx")).select(
        "user_id", F.col("features").cast("array<float>").alias("features"), F.lit(0.0).alias("bias"))
    items = fitted.itemFactors.join(item_ids, F.col("id") == F.col("item_idx")).select(
        "item_id", F.col("features").cast("array<float>").alias("features"), F.lit(0.0).alias("bias"))
    return FactorModel(users, items)
