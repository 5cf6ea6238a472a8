"""Tuning the blend weight, storing the blend model and comparing models.

``fit_blend`` scores every validation user against every factor item once,
evaluates all candidate weights from those scores in the same pass, picks the
best weight by NDCG@10 and stores it with the score bounds and the popular
list. Query functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blend as B
from ..operators import content as C
from ..operators import evaluate as E
from ..operators import factors as M
from ..operators import stats as S
from ..session import fresh_dir, job_dir
from ..sources.tables import table_path
from .content import content_model, load_content_model
from .factors import K, holdout, load_factor_model, save_factor_model, stored_model
from .preparation import _exists, prepared_tables

POPULAR_LENGTH = 20


def alpha_grid_of(split: DataFrame, factors: M.FactorModel, content: C.ContentModel, params: B.BlendParams,
                  alphas=B.ALPHA_GRID, k: int = K) -> DataFrame:
    """``(alpha, precision, recall, map, ndcg)`` of the blended ranking per weight.

    Profiles use 'history' items only, history items are excluded, and every
    weight reuses the same block scores.
    """
    users = split.select("user_id").distinct()
    history = split.filter(F.col("part") == "history").select("user_id", "item_id")
    truth = split.filter(F.col("part") == "truth").select("user_id", "item_id")
    preds = B.blended(users, factors, content, history, params, alphas=alphas, k=k, seen=history)
    metrics = E.ranking_metrics(users, truth, preds.select("user_id", "rank", "item_id", "alpha"), k, alphas=alphas)
    return metrics.select("alpha", "precision", "recall", "map", "ndcg")


def best_alpha_of(grid: DataFrame) -> tuple[float, float]:
    """The weight with the largest NDCG; values within 1e-12 tie and the first
    weight in grid order wins. The grid is a handful of rows."""
    rows = sorted(grid.select("alpha", "ndcg").collect(), key=lambda r: r["alpha"])
    if not rows:
        return B.ALPHA_GRID[0], 0.0
    top = max(r["ndcg"] for r in rows)
    best = next(r for r in rows if r["ndcg"] >= top - 1e-12)
    return float(best["alpha"]), float(best["ndcg"])


def fit_blend_with(spark: SparkSession, prepared: DataFrame, factors: M.FactorModel, content: C.ContentModel,
                   path: str, tuning_factors: M.FactorModel | None = None) -> dict:
    """Tune alpha on the validation users of ``prepared`` and store the blend
    model under ``path``: parameters as JSON and the popular list as a table.

    ``tuning_factors``, when given, is a factor model trained without the
    held-out truth rows; alpha is tuned with it so that the truth was never
    trained on, while the stored bounds come from ``factors``, the model that
    will serve.
    """
    lo, hi = M.score_bounds(factors)
    split = E.holdout_split(E.sample_users(prepared, 200), prepared)
    tuner = tuning_factors or factors
    t_lo, t_hi = (lo, hi) if tuning_factors is None else M.score_bounds(tuning_factors)
    grid = alpha_grid_of(split, tuner, content, B.BlendParams(B.ALPHA_GRID[0], t_lo, t_hi))
    alpha, ndcg = best_alpha_of(grid)
    out = {"alpha": alpha, "cf_min": lo, "cf_max": hi, "cb_min": 0.0, "cb_max": 1.0, "best_ndcg": ndcg}
    # The parameters mark the model as complete, so they come last.
    S.item_popularity(prepared, POPULAR_LENGTH).write.mode("overwrite").parquet(f"{path}/popular")
    save_blend_params(spark, out, path)
    return out


def fit_blend(spark: SparkSession, data_dir: str, path: str) -> dict:
    """Tune alpha for the stored factor tables and text model of ``data_dir``."""
    return fit_blend_with(spark, prepared_tables(spark, data_dir).interactions, stored_model(spark, data_dir),
                          content_model(spark, data_dir), path)


def save_blend_params(spark: SparkSession, params: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(params),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/params")


def load_blend_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/params").first()[0])


def load_popular(spark: SparkSession, path: str) -> DataFrame:
    """The stored popular list; an empty list when it is missing."""
    if _exists(spark, f"{path}/popular/_SUCCESS"):
        return spark.read.parquet(f"{path}/popular")
    return spark.createDataFrame([], "rank int, item_id string, n bigint")


def blend_inputs(data_dir: str) -> list[str]:
    """The table files the blend model depends on."""
    return [table_path(data_dir, t) for t in ("reviews", "item_meta", "stop_words", "user_vectors", "item_vectors")]


def blend_model(spark: SparkSession, data_dir: str) -> tuple[B.BlendParams, DataFrame]:
    """The stored blend parameters and popular list, fitted on first use."""
    path = job_dir(spark, "blend_model", data_dir, blend_inputs(data_dir))
    if not _exists(spark, f"{path}/params/_SUCCESS"):
        fit_blend(spark, data_dir, path)
    return load_blend(spark, path)


def load_blend(spark: SparkSession, path: str) -> tuple[B.BlendParams, DataFrame]:
    """The blend parameters and popular list stored under ``path``."""
    p = load_blend_params(spark, path)
    return B.BlendParams(p["alpha"], p["cf_min"], p["cf_max"], p["cb_min"], p["cb_max"]), load_popular(spark, path)


# ---------------------------------------------------------------- queries

def fit_blend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and store the blend model where the serving queries read it."""
    path = job_dir(spark, "blend_model", data_dir, blend_inputs(data_dir))
    out = fit_blend(spark, data_dir, path)
    return spark.createDataFrame(
        [(out["alpha"], out["cf_min"], out["cf_max"], out["cb_min"], out["cb_max"], out["best_ndcg"])],
        "alpha double, cf_min double, cf_max double, cb_min double, cb_max double, best_ndcg double")


def alpha_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = stored_model(spark, data_dir)
    lo, hi = M.score_bounds(factors)
    return alpha_grid_of(holdout(spark, data_dir), factors, content_model(spark, data_dir),
                         B.BlendParams(B.ALPHA_GRID[0], lo, hi))


def best_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    alpha, ndcg = best_alpha_of(alpha_grid(spark, data_dir))
    return spark.createDataFrame([(alpha, ndcg)], "alpha double, ndcg double")


def blend_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the blend model with both sub-models, load it back as one row."""
    params, popular = blend_model(spark, data_dir)
    path = fresh_dir(spark, "blend_model_io")
    save_blend_params(spark, {"alpha": params.alpha, "cf_min": params.cf_min, "cf_max": params.cf_max,
                              "cb_min": params.cb_min, "cb_max": params.cb_max}, path)
    popular.write.mode("overwrite").parquet(f"{path}/popular")
    save_factor_model(stored_model(spark, data_dir), f"{path}/factors")
    content = content_model(spark, data_dir)
    from .content import save_content_model
    save_content_model(content, f"{path}/content")
    return load_blend_model(spark, path)


def load_blend_model(spark: SparkSession, path: str) -> DataFrame:
    """One row: alpha, bounds and the popular ids in rank order. Both sub-models
    are loaded too; a missing sub-model is an error."""
    for sub in ("factors/user_factors", "factors/item_factors", "content/corpus"):
        if not _exists(spark, f"{path}/{sub}/_SUCCESS"):
            raise FileNotFoundError(f"blend model at {path} lacks its sub-model {sub}")
    load_factor_model(spark, f"{path}/factors")
    load_content_model(spark, f"{path}/content")
    p = load_blend_params(spark, path)
    ids = load_popular(spark, path).agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("l")).select(
        F.coalesce(F.col("l.item_id"), F.array().cast("array<string>")).alias("popular_items"))
    return ids.select(F.lit(p["alpha"]).cast("double").alias("alpha"), F.lit(p["cf_min"]).cast("double").alias("cf_min"),
                      F.lit(p["cf_max"]).cast("double").alias("cf_max"), F.lit(p["cb_min"]).cast("double").alias("cb_min"),
                      F.lit(p["cb_max"]).cast("double").alias("cb_max"), "popular_items")


def content_metrics_of(split: DataFrame, content: C.ContentModel) -> DataFrame:
    """Metrics at 10 of the text model alone: profiles from 'history' items."""
    users = split.select("user_id").distinct()
    history = split.filter(F.col("part") == "history").select("user_id", "item_id")
    preds = C.recommend_for_users(users, history, content, K)
    return E.ranking_metrics(users, split.filter(F.col("part") == "truth"), preds, K).select(
        "precision", "recall", "map", "ndcg")


def evaluate_content_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_metrics_of(holdout(spark, data_dir), content_model(spark, data_dir))


def popularity_predictions(users: DataFrame, history: DataFrame, prepared: DataFrame, k: int = K) -> DataFrame:
    """The popularity order (count desc, id) without each user's history, first k.

    A user can only lose as many leading items as they have history rows, so
    each user needs just the first k + h items of the global order: those are
    generated per user and equi-joined to the ranked items, never a full
    user-by-item product.
    """
    ranked = S.item_popularity(prepared, None).select("rank", "item_id")
    h = users.join(history.groupBy("user_id").agg(F.count(F.lit(1)).alias("h")), "user_id", "left").fillna(0, ["h"])
    wanted = h.select("user_id", F.explode(F.sequence(F.lit(1), F.col("h") + F.lit(k))).alias("rank"))
    cands = wanted.join(ranked, "rank").join(history, ["user_id", "item_id"], "left_anti")
    from ..functions.ranking import top_k_per_key
    return top_k_per_key(cands.withColumnRenamed("rank", "g"), ["user_id"], [F.col("g").asc()], k).select(
        "user_id", "rank", "item_id")


def popularity_metrics_of(split: DataFrame, prepared: DataFrame) -> DataFrame:
    users = split.select("user_id").distinct()
    history = split.filter(F.col("part") == "history").select("user_id", "item_id")
    preds = popularity_predictions(users, history, prepared)
    return E.ranking_metrics(users, split.filter(F.col("part") == "truth"), preds, K).select(
        "precision", "recall", "map", "ndcg")


def evaluate_popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_metrics_of(holdout(spark, data_dir), prepared_tables(spark, data_dir).interactions)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, factor, blended and popularity rankings on the same held-out users.

    The holdout split is materialised once and shared by all four evaluations.
    """
    from ..session import cut_lineage
    from .factors import holdout_predictions
    split = cut_lineage(holdout(spark, data_dir))
    factors = stored_model(spark, data_dir)
    content = content_model(spark, data_dir)
    lo, hi = M.score_bounds(factors)
    grid = alpha_grid_of(split, factors, content, B.BlendParams(B.ALPHA_GRID[0], lo, hi))
    alpha, _ = best_alpha_of(grid)
    users = split.select("user_id")
    truth = split.filter(F.col("part") == "truth")
    collaborative = E.ranking_metrics(users, truth, holdout_predictions(split, factors), K)
    none = F.lit(None).cast("double").alias("alpha")
    rows = [
        content_metrics_of(split, content).select(F.lit("content").alias("model"), none, "*"),
        collaborative.select(F.lit("collaborative").alias("model"), none, "precision", "recall", "map", "ndcg"),
        grid.filter(F.col("alpha") == F.lit(alpha)).select(F.lit("hybrid").alias("model"), "alpha", "precision",
                                                           "recall", "map", "ndcg"),
        popularity_metrics_of(split, prepared_tables(spark, data_dir).interactions).select(
            F.lit("popularity").alias("model"), none, "*"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- SQL statements of the same results

def _evaluation_sql() -> tuple[str, str, str]:
    from .content import PROCESSED_DOCS_SQL
    from .factors import HOLDOUT_CTES_SQL, metrics_sql
    return PROCESSED_DOCS_SQL, HOLDOUT_CTES_SQL, metrics_sql


_DOCS, _HOLDOUT, _metrics_sql = _evaluation_sql()

EVALUATE_POPULARITY_BASELINE_SQL = _DOCS + _HOLDOUT + """,
pop_rank AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS g FROM prepared GROUP BY item_id),
pop_preds AS (
  SELECT user_id, item_id, rank FROM (
    SELECT u.user_id, p.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.g) AS rank
    FROM h_users u, pop_rank p
    WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = p.item_id))
  WHERE rank <= 10
)""" + _metrics_sql("pop_preds") + "\nSELECT precision, recall, map, ndcg FROM metrics"

_HISTORY_PROFILE_CTES = """,
h_covered AS (SELECT DISTINCT h.user_id, h.item_id FROM h_history h JOIN docs d USING (item_id)),
h_covered_n AS (SELECT user_id, count(*) AS m FROM h_covered GROUP BY user_id),
h_profiles AS MATERIALIZED (
  SELECT c.user_id, w.term, sum(w.weight) / any_value(n.m) AS weight
  FROM h_covered c JOIN weights w USING (item_id) JOIN h_covered_n n USING (user_id)
  GROUP BY c.user_id, w.term
),
h_norm AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM h_profiles GROUP BY user_id),
h_dots AS (
  SELECT p.user_id, w.item_id, sum(p.weight * w.weight) AS s FROM h_profiles p JOIN weights w USING (term) GROUP BY ALL
)"""

EVALUATE_CONTENT_MODEL_SQL = _DOCS + _HOLDOUT + _HISTORY_PROFILE_CTES + """,
cb_scored AS (
  SELECT u.user_id, d.item_id,
         CASE WHEN coalesce(n.norm, 0) > 0 THEN coalesce(s.s, 0) / n.norm ELSE 0 END AS score
  FROM h_covered_n u JOIN docs d ON true
  LEFT JOIN h_dots s ON s.user_id = u.user_id AND s.item_id = d.item_id
  LEFT JOIN h_norm n ON n.user_id = u.user_id
  WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = d.item_id)
),
cb_preds AS (
  SELECT * FROM (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM cb_scored) WHERE rank <= 10
)""" + _metrics_sql("cb_preds") + "\nSELECT precision, recall, map, ndcg FROM metrics"

ALPHA_GRID_CTES_SQL = _DOCS + _HOLDOUT + _HISTORY_PROFILE_CTES + """,
uv AS (SELECT user_id, CAST(features AS DOUBLE[]) AS f, bias FROM user_vectors),
iv AS (SELECT item_id, CAST(features AS DOUBLE[]) AS f, bias FROM item_vectors),
su AS (SELECT f FROM uv ORDER BY user_id LIMIT 500),
si AS (SELECT f FROM iv ORDER BY item_id LIMIT 500),
bounds AS (SELECT coalesce(min(list_dot_product(su.f, si.f)), 0) AS lo,
                  coalesce(max(list_dot_product(su.f, si.f)), 0) AS hi FROM su, si),
pair AS MATERIALIZED (
  SELECT h.user_id, i.item_id,
         CASE WHEN u.user_id IS NULL OR b.hi <= b.lo THEN 0.0
              ELSE greatest(0.0, least(1.0, (list_dot_product(u.f, i.f) + u.bias + i.bias - b.lo) / (b.hi - b.lo)))
         END AS cf,
         greatest(0.0, least(1.0, CASE WHEN coalesce(n.norm, 0) > 0 THEN coalesce(s.s, 0) / n.norm ELSE 0 END)) AS cb
  FROM h_users h CROSS JOIN iv i CROSS JOIN bounds b
  LEFT JOIN uv u ON u.user_id = h.user_id
  LEFT JOIN h_dots s ON s.user_id = h.user_id AND s.item_id = i.item_id
  LEFT JOIN h_norm n ON n.user_id = h.user_id
  WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = h.user_id AND x.item_id = i.item_id)
),
alphas AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS alpha),
blend_preds AS (
  SELECT * FROM (
    SELECT a.alpha, p.user_id, p.item_id,
           row_number() OVER (PARTITION BY a.alpha, p.user_id
                              ORDER BY round(a.alpha * p.cf + (1 - a.alpha) * p.cb, 9) DESC, p.item_id) AS rank
    FROM alphas a, pair p) WHERE rank <= 10
)""" + _metrics_sql("blend_preds", "alpha")

ALPHA_GRID_SQL = ALPHA_GRID_CTES_SQL + "\nSELECT alpha, precision, recall, map, ndcg FROM metrics"

BEST_ALPHA_SQL = ALPHA_GRID_CTES_SQL + """
SELECT alpha, ndcg FROM metrics WHERE ndcg >= (SELECT max(ndcg) FROM metrics) - 1e-12 ORDER BY alpha LIMIT 1"""

FIT_BLEND_MODEL_SQL = ALPHA_GRID_CTES_SQL + """
SELECT m.alpha, b.lo AS cf_min, b.hi AS cf_max, 0.0 AS cb_min, 1.0 AS cb_max, m.ndcg AS best_ndcg
FROM metrics m, bounds b WHERE m.ndcg >= (SELECT max(ndcg) FROM metrics) - 1e-12 ORDER BY m.alpha LIMIT 1"""

POPULAR_RECOMMEND_SQL = _DOCS + """,
counts AS (SELECT item_id, count(*) AS n FROM prepared GROUP BY item_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id FROM counts)
SELECT r.rank, r.item_id, coalesce(d.title, '') AS title, 1.0 AS score, 'Fallback (Popular)' AS source
FROM ranked r LEFT JOIN docs d USING (item_id) WHERE r.rank <= 10"""

def _serving_blend_ctes(warm_users: str, k: int = 10) -> str:
    """Blended top k (``hybrid_rows``) for the users selected by ``warm_users``."""
    return ALPHA_GRID_CTES_SQL + _SERVING_BLEND_TAIL.replace("{warm}", warm_users).replace("{k}", str(k))


_SERVING_BLEND_TAIL = """,
chosen AS (SELECT alpha FROM metrics WHERE ndcg >= (SELECT max(ndcg) FROM metrics) - 1e-12 ORDER BY alpha LIMIT 1),
rq AS (SELECT DISTINCT query_id AS user_id FROM requests WHERE endpoint = 'user' AND query_id IS NOT NULL),
warm AS ({warm}),
f_covered AS (
  SELECT DISTINCT p.user_id, p.item_id FROM prepared p JOIN docs d USING (item_id)
  WHERE p.user_id IN (SELECT user_id FROM warm)
),
f_n AS (SELECT user_id, count(*) AS m FROM f_covered GROUP BY user_id),
f_profiles AS MATERIALIZED (
  SELECT c.user_id, w.term, sum(w.weight) / any_value(n.m) AS weight
  FROM f_covered c JOIN weights w USING (item_id) JOIN f_n n USING (user_id) GROUP BY c.user_id, w.term
),
f_norm AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM f_profiles GROUP BY user_id),
f_dots AS (
  SELECT p.user_id, w.item_id, sum(p.weight * w.weight) AS s FROM f_profiles p JOIN weights w USING (term) GROUP BY ALL
),
served AS MATERIALIZED (
  SELECT w.user_id, i.item_id,
         c.alpha * CASE WHEN b.hi <= b.lo THEN 0.0
              ELSE greatest(0.0, least(1.0, (list_dot_product(w.f, i.f) + w.bias + i.bias - b.lo) / (b.hi - b.lo)))
         END AS cf_contribution,
         (1 - c.alpha) * greatest(0.0, least(1.0,
              CASE WHEN coalesce(n.norm, 0) > 0 THEN coalesce(s.s, 0) / n.norm ELSE 0 END)) AS cb_contribution
  FROM warm w CROSS JOIN iv i CROSS JOIN bounds b CROSS JOIN chosen c
  LEFT JOIN f_dots s ON s.user_id = w.user_id AND s.item_id = i.item_id
  LEFT JOIN f_norm n ON n.user_id = w.user_id
),
served_top AS (
  SELECT * FROM (
    SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id
                ORDER BY round(s.cf_contribution + s.cb_contribution, 9) DESC, s.item_id) AS INTEGER) AS rank,
           s.item_id, s.cf_contribution + s.cb_contribution AS score, s.cf_contribution, s.cb_contribution
    FROM served s ANTI JOIN prepared p USING (user_id, item_id)) WHERE rank <= {k}
),
hybrid_rows AS (
  SELECT t.user_id, t.rank, t.item_id, coalesce(d.title, '') AS title, t.score, t.cf_contribution,
         t.cb_contribution, 'Hybrid' AS source
  FROM served_top t LEFT JOIN docs d USING (item_id)
)"""

_SERVING_BLEND_CTES = _serving_blend_ctes("SELECT * FROM uv WHERE user_id IN (SELECT user_id FROM rq)")

BLEND_SCORES_SQL = _SERVING_BLEND_CTES + """
SELECT user_id, item_id, cf_contribution, cb_contribution, cf_contribution + cb_contribution AS score FROM served"""

BLENDED_RECOMMEND_SQL = _SERVING_BLEND_CTES + "\nSELECT * FROM hybrid_rows"

COLD_START_ROUTING_SQL = _SERVING_BLEND_CTES + """,
pop_counts AS (SELECT item_id, count(*) AS n FROM prepared GROUP BY item_id),
pop AS (
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id
                 FROM pop_counts) WHERE rank <= 10
)
SELECT * FROM hybrid_rows
UNION ALL
SELECT r.user_id, p.rank, p.item_id, coalesce(d.title, '') AS title, 1.0 AS score, CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), 'Fallback (Popular)'
FROM rq r CROSS JOIN pop p LEFT JOIN docs d USING (item_id)
WHERE r.user_id NOT IN (SELECT user_id FROM uv)"""

RECOMMEND_ALL_USERS_SQL = _serving_blend_ctes("SELECT * FROM uv") + """
SELECT user_id, rank, item_id, title, score, cf_contribution, cb_contribution FROM hybrid_rows"""

EXPLAIN_USER_RECOMMENDATIONS_SQL = _serving_blend_ctes("SELECT * FROM uv") + """,
common_terms AS (
  SELECT r.user_id, r.item_id, w.term, round(p.weight * w.weight, 9) AS product
  FROM hybrid_rows r JOIN weights w ON w.item_id = r.item_id JOIN f_profiles p ON p.user_id = r.user_id AND p.term = w.term
  WHERE p.weight > 0 AND w.weight > 0
),
best_terms AS (
  SELECT user_id, item_id, list(term ORDER BY product DESC, term)[1:3] AS explanation_terms FROM common_terms GROUP BY ALL
),
history_cosines AS (
  SELECT r.user_id, r.item_id, h.item_id AS because_item_id, round(sum(a.weight * b.weight), 9) AS cosine
  FROM hybrid_rows r JOIN prepared h ON h.user_id = r.user_id JOIN weights a ON a.item_id = r.item_id
  JOIN weights b ON b.item_id = h.item_id AND b.term = a.term GROUP BY ALL
),
nearest AS (
  SELECT * FROM history_cosines WHERE cosine > 0
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY cosine DESC, because_item_id) = 1
)
SELECT r.user_id, r.rank, r.item_id, coalesce(t.explanation_terms, []) AS explanation_terms, n.because_item_id,
       d.title AS because_title
FROM hybrid_rows r LEFT JOIN best_terms t ON t.user_id = r.user_id AND t.item_id = r.item_id
LEFT JOIN nearest n ON n.user_id = r.user_id AND n.item_id = r.item_id LEFT JOIN docs d ON d.item_id = n.because_item_id"""

BLEND_MODEL_IO_SQL = ALPHA_GRID_CTES_SQL + """,
chosen AS (SELECT alpha FROM metrics WHERE ndcg >= (SELECT max(ndcg) FROM metrics) - 1e-12 ORDER BY alpha LIMIT 1),
pop_counts AS (SELECT item_id, count(*) AS n FROM prepared GROUP BY item_id),
pop AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS rank FROM pop_counts)
SELECT c.alpha, b.lo AS cf_min, b.hi AS cf_max, 0.0 AS cb_min, 1.0 AS cb_max,
       (SELECT list(item_id ORDER BY rank) FROM pop WHERE rank <= 20) AS popular_items
FROM chosen c, bounds b"""

COMPARE_MODELS_SQL = ALPHA_GRID_CTES_SQL + """,
chosen AS (SELECT alpha FROM metrics WHERE ndcg >= (SELECT max(ndcg) FROM metrics) - 1e-12 ORDER BY alpha LIMIT 1),
cb_scored AS (
  SELECT u.user_id, d.item_id,
         CASE WHEN coalesce(n.norm, 0) > 0 THEN coalesce(s.s, 0) / n.norm ELSE 0 END AS score
  FROM h_covered_n u JOIN docs d ON true
  LEFT JOIN h_dots s ON s.user_id = u.user_id AND s.item_id = d.item_id
  LEFT JOIN h_norm n ON n.user_id = u.user_id
  WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = d.item_id)
),
cb_preds AS (
  SELECT * FROM (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM cb_scored) WHERE rank <= 10
),
f_scores AS (
  SELECT u.user_id, i.item_id, list_dot_product(u.f, i.f) + u.bias + i.bias AS score
  FROM uv u JOIN h_users h USING (user_id), iv i
  WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = i.item_id)
),
f_preds AS (
  SELECT * FROM (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM f_scores) WHERE rank <= 10
),
pop_rank AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS g FROM prepared GROUP BY item_id),
pop_preds AS (
  SELECT user_id, item_id, rank FROM (
    SELECT u.user_id, p.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.g) AS rank
    FROM h_users u, pop_rank p
    WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = p.item_id))
  WHERE rank <= 10
)""" + _metrics_sql("cb_preds", prefix="c_") + _metrics_sql("f_preds", prefix="f_") + \
    _metrics_sql("pop_preds", prefix="p_") + """
SELECT 'content' AS model, CAST(NULL AS DOUBLE) AS alpha, precision, recall, map, ndcg FROM c_metrics
UNION ALL SELECT 'collaborative', NULL, precision, recall, map, ndcg FROM f_metrics
UNION ALL SELECT 'hybrid', m.alpha, m.precision, m.recall, m.map, m.ndcg FROM metrics m JOIN chosen USING (alpha)
UNION ALL SELECT 'popularity', NULL, precision, recall, map, ndcg FROM p_metrics"""
