"""Blending factor and text scores, cold-start fallback and result shaping.

A blend is alpha * cf + (1 - alpha) * cb: cf is the factor score (dot product
plus biases) scaled by global bounds and clipped to [0, 1], cb the cosine of the
user's text profile and the item's text vector, clipped to [0, 1]. Items are
matched by id. Scores for every (user, item) pair are computed block by block
(see ``blocks``) and never materialised as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import Scorer, blocked_top_k
from .content import ContentModel, sparse_vectors, user_profiles
from .factors import FactorModel

ALPHA_GRID = [round(0.1 * i, 1) for i in range(1, 10)]
HYBRID = "Hybrid"
FALLBACK = "Fallback (Popular)"
CONTENT_BASED = "Content-Based"
COLLABORATIVE = "Collaborative"


@dataclass
class BlendParams:
    alpha: float
    cf_min: float
    cf_max: float
    cb_min: float = 0.0
    cb_max: float = 1.0


def factor_width(model: FactorModel) -> int:
    row = model.items.select(F.size("features")).first()
    if row is None:
        row = model.users.select(F.size("features")).first()
    return int(row[0]) if row is not None else 0


def blend_queries(users: DataFrame, factors: FactorModel, content: ContentModel, history: DataFrame) -> DataFrame:
    """Query rows for blended scoring: each user's factors (zeros and
    ``has_vec`` false without a factor row) and text profile from ``history``."""
    width = factor_width(factors)
    users = users.select("user_id").distinct()
    hist = history.select("user_id", "item_id").join(users, "user_id")
    profiles = sparse_vectors(user_profiles(hist, content), "user_id")
    vec = factors.users.select("user_id", F.col("features").alias("vec"), "bias")
    return users.join(vec, "user_id", "left").join(profiles, "user_id", "left").select(
        F.col("user_id").alias("qid"),
        F.coalesce("vec", F.array_repeat(F.lit(0.0).cast("float"), width)).alias("vec"),
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
        F.col("vec").isNotNull().alias("has_vec"),
        F.coalesce("t_idx", F.array().cast("array<int>")).alias("t_idx"),
        F.coalesce("t_w", F.array().cast("array<double>")).alias("t_w"),
        F.coalesce("q_norm", F.lit(0.0)).alias("q_norm"))


def blend_candidates(factors: FactorModel, content: ContentModel) -> DataFrame:
    """Every factor item with its factors and text vector (empty without one)."""
    text = sparse_vectors(content.weights, "item_id").select("item_id", "t_idx", "t_w")
    return factors.items.join(text, "item_id", "left").select(
        F.col("item_id").alias("cid"), F.col("features").alias("vec"), "bias",
        F.coalesce("t_idx", F.array().cast("array<int>")).alias("t_idx"),
        F.coalesce("t_w", F.array().cast("array<double>")).alias("t_w"))


def blended(users: DataFrame, factors: FactorModel, content: ContentModel, history: DataFrame,
            params: BlendParams, alphas: Sequence[float] | None = None, k: int | None = 10,
            seen: DataFrame | None = None, effort_path: str | None = None) -> DataFrame:
    """``(user_id, [rank,] item_id, score, cf_contribution, cb_contribution, alpha)``.

    Profiles come from ``history``; ``seen (user_id, item_id)`` pairs are never
    returned. With ``k`` None every unseen pair is returned. ``effort_path`` gets
    the numbers of scored and of all pairs.
    """
    alphas = list(alphas) if alphas is not None else [params.alpha]
    queries = blend_queries(users, factors, content, history)
    exclude = None if seen is None else seen.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    out = blocked_top_k(queries, blend_candidates(factors, content), k,
                        Scorer("blend", alphas=alphas, lo=params.cf_min, hi=params.cf_max), exclude=exclude,
                        materialize=True, effort_path=effort_path)
    cols = [F.col("qid").alias("user_id")] + ([F.col("rank").cast("int")] if k is not None else []) + [
        F.col("cid").alias("item_id"), "score", "cf_contribution", "cb_contribution", "alpha"]
    return out.select(*cols)


def popular_rows(popular: DataFrame, k: int, titles: DataFrame) -> DataFrame:
    """The first ``k`` popular items as results: rank, item_id, title ('' when
    missing), score 1.0 and the fallback source."""
    return popular.filter(F.col("rank") <= k).join(titles, "item_id", "left").select(
        "rank", "item_id", F.coalesce("title", F.lit("")).alias("title"), F.lit(1.0).alias("score"),
        F.lit(FALLBACK).alias("source"))


def fallback_for(users: DataFrame, popular_results: DataFrame) -> DataFrame:
    """The popular results for every user of ``users (user_id)``.

    The popular list is bounded (its length is a parameter), so it is collected
    and attached to each user as a literal array instead of joining every user
    with every list row.
    """
    rows = popular_results.orderBy("rank").collect()
    entries = F.array(*[F.struct(F.lit(r["rank"]).cast("int").alias("rank"), F.lit(r["item_id"]).alias("item_id"),
                                 F.lit(r["title"]).alias("title")) for r in rows])
    if not rows:
        return users.select("user_id").limit(0).select(
            "user_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("item_id"),
            F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("score"),
            F.lit(None).cast("double").alias("cf_contribution"), F.lit(None).cast("double").alias("cb_contribution"),
            F.lit(None).cast("string").alias("source"))
    return users.select("user_id", F.inline(entries)).select(
        "user_id", "rank", "item_id", "title", F.lit(1.0).alias("score"),
        F.lit(None).cast("double").alias("cf_contribution"), F.lit(None).cast("double").alias("cb_contribution"),
        F.lit(FALLBACK).alias("source"))


def nest_results(flat: DataFrame, keys: Sequence[str] = ("query_type", "query_id")) -> DataFrame:
    """One row per query with its results as an array of structs in rank order.

    Each query's list is at most k rows long, so collecting it per key is
    bounded; sorting the structs by their leading ``rank`` field restores order.
    """
    keys = list(keys)
    fields = [c for c in flat.columns if c not in keys]
    ordered = ["rank"] + [c for c in fields if c != "rank"]
    return flat.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*ordered))).alias("results"))
