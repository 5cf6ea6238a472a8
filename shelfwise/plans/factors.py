"""Factor-model jobs: scoring, similarity and evaluation with the stored factor
tables, and training new ones.

Query functions take ``(spark, data_dir)``; the stored model is the pair of
tables ``user_vectors`` and ``item_vectors`` in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as E
from ..operators import factors as M
from ..operators.blocks import blocked_auc
from ..operators.warp import WarpSettings, train_warp
from ..session import fresh_dir
from ..sources.tables import read_table
from .content import requested_ids
from .preparation import PREPARED_CTES_SQL, prepared_tables

K = 10
SEED = 42


def stored_model(spark: SparkSession, data_dir: str) -> M.FactorModel:
    return M.FactorModel(read_table(spark, data_dir, "user_vectors"), read_table(spark, data_dir, "item_vectors"))


def requested_users(spark: SparkSession, data_dir: str, endpoint: str = "user") -> DataFrame:
    return requested_ids(spark, data_dir, endpoint).withColumnRenamed("query_id", "user_id")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir).catalog.select("item_id", "title")


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the title of ``catalog (item_id, title)`` by exact id; '' when the item has none."""
    return df.join(catalog, "item_id", "left").withColumn("title", F.coalesce("title", F.lit("")))


def save_factor_model(model: M.FactorModel | None, path: str) -> None:
    """Write the two factor tables. Saving a model never fitted is an error and writes nothing."""
    if model is None or model.users is None or model.items is None:
        raise ValueError("the factor model has not been fitted")
    model.users.write.mode("overwrite").parquet(f"{path}/user_factors")
    model.items.write.mode("overwrite").parquet(f"{path}/item_factors")


def load_factor_model(spark: SparkSession, path: str) -> M.FactorModel:
    return M.FactorModel(spark.read.parquet(f"{path}/user_factors"), spark.read.parquet(f"{path}/item_factors"))


# ---------------------------------------------------------------- serving-side queries

def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.scores(requested_users(spark, data_dir), stored_model(spark, data_dir))


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = prepared_tables(spark, data_dir).interactions.select("user_id", "item_id")
    return M.scores(requested_users(spark, data_dir), stored_model(spark, data_dir), seen)


def factor_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = prepared_tables(spark, data_dir).interactions.select("user_id", "item_id")
    top = M.recommend(requested_users(spark, data_dir), stored_model(spark, data_dir), seen, K)
    return with_titles(top, titles(spark, data_dir)).select("user_id", "rank", "item_id", "title", "score")


def factor_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    top = M.similar(requested_ids(spark, data_dir, "item_cf"), stored_model(spark, data_dir).items, "item_id", K)
    return with_titles(top, titles(spark, data_dir)).select("query_id", "rank", "item_id", "title", "score")


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    top = M.similar(requested_ids(spark, data_dir, "similar_users"), stored_model(spark, data_dir).users,
                    "user_id", K)
    return top.select(F.col("query_id").alias("user_id"), "rank", F.col("user_id").alias("similar_user_id"),
                      F.col("score").alias("similarity_score"))


def factor_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "factor_model")
    save_factor_model(stored_model(spark, data_dir), path)
    return M.model_table(load_factor_model(spark, path))


def score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = M.score_bounds(stored_model(spark, data_dir))
    return spark.createDataFrame([(lo, hi, 0.0, 1.0)], "cf_min double, cf_max double, cb_min double, cb_max double")


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stored_model(spark, data_dir)
    lo, hi = M.score_bounds(model)
    return M.scores(requested_users(spark, data_dir), model).select(
        "user_id", "item_id", M.normalize(F.col("score"), lo, hi).alias("cf_norm"))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    items = stored_model(spark, data_dir).items.select("item_id")
    return with_titles(items, titles(spark, data_dir)).select("item_id", "title")


# ---------------------------------------------------------------- evaluation against held-out truth

def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_tables(spark, data_dir).interactions
    return E.holdout_split(E.sample_users(prepared, 200), prepared)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sample_users(prepared_tables(spark, data_dir).interactions, 200)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout(spark, data_dir)


def holdout_predictions(split: DataFrame, model: M.FactorModel, k: int = K) -> DataFrame:
    """Top-k item_vectors items per holdout user with a vector, history excluded."""
    users = split.select("user_id").distinct()
    history = split.filter(F.col("part") == "history").select("user_id", "item_id")
    return M.recommend(users, model, history, k)


def factor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    split = holdout(spark, data_dir)
    preds = holdout_predictions(split, stored_model(spark, data_dir))
    truth = split.filter(F.col("part") == "truth")
    return E.ranking_metrics(split.select("user_id"), truth, preds, K)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_metrics(spark, data_dir).select(F.lit(K).alias("k"), "precision", "n_users")


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_metrics(spark, data_dir).select(F.lit(K).alias("k"), "recall", "n_users")


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_metrics(spark, data_dir).select(F.lit(K).alias("k"), "map", "n_users")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_metrics(spark, data_dir).select(F.lit(K).alias("k"), "ndcg", "n_users")


def ranking_report(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (K,)) -> DataFrame:
    """Precision, recall, MAP and NDCG of the stored factor model for each cut-off in ``ks``."""
    split = holdout(spark, data_dir)
    preds = holdout_predictions(split, stored_model(spark, data_dir), max(ks))
    return E.ranking_report(split.select("user_id"), split.filter(F.col("part") == "truth"), preds, ks)


def written_split(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The seeded 80/20 split of the prepared interactions, written and read back."""
    path = fresh_dir(spark, job)
    E.random_split(prepared_tables(spark, data_dir).interactions, SEED).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.random_split(prepared_tables(spark, data_dir).interactions, SEED)


def split_precision_recall(split: DataFrame, model: M.FactorModel, k: int = K) -> DataFrame:
    """Precision and recall at k on the train rows (nothing excluded) and on the
    test rows (train items excluded), over users with rows in that split and a vector."""
    train = split.filter(F.col("split") == "train").select("user_id", "item_id")
    test = split.filter(F.col("split") == "test").select("user_id", "item_id")
    out = []
    for name, truth, seen in (("train", train, None), ("test", test, train)):
        users = truth.select("user_id").distinct().join(model.users.select("user_id"), "user_id")
        preds = M.recommend(users, model, seen, k)
        m = E.ranking_metrics(users, truth.join(users, "user_id"), preds, k)
        out.append(m.select(F.lit(name).alias("split"), "precision", "recall", "n_users"))
    return out[0].unionByName(out[1])


def factor_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    split = written_split(spark, data_dir, "factor_split")
    return split_precision_recall(split, stored_model(spark, data_dir))


def split_auc(split: DataFrame, model: M.FactorModel) -> DataFrame:
    """Mean per-user AUC on the train and the test rows; test negatives leave out
    the user's train items. Users without a positive or a negative are skipped."""
    train = split.filter(F.col("split") == "train").select("user_id", "item_id")
    test = split.filter(F.col("split") == "test").select("user_id", "item_id")
    items = model.items.select("item_id")
    out = []
    for name, part, also in (("train", train, None), ("test", test, train)):
        users = part.select("user_id").distinct().join(model.users.select("user_id"), "user_id")
        pos = part.join(users, "user_id").join(items, "item_id")
        excluded = pos if also is None else pos.unionByName(also.join(users, "user_id"))
        keys = M.pair_keys(pos, model)
        per_user = blocked_auc(
            M.as_queries(model.users.join(users, "user_id"), "user_id"), M.as_candidates(model.items, "item_id"),
            keys.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"), "key"),
            excluded.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid")))
        out.append(per_user.agg(F.coalesce(F.avg("auc"), F.lit(0.0)).alias("auc"),
                                F.count(F.lit(1)).alias("n_users")).select(F.lit(name).alias("split"), "auc",
                                                                           "n_users"))
    return out[0].unionByName(out[1])


def factor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    split = written_split(spark, data_dir, "auc_split")
    return split_auc(split, stored_model(spark, data_dir))


# ---------------------------------------------------------------- training

def train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on all prepared rows; one factor row per user and item with a positive."""
    return M.model_table(M.train_als(prepared_tables(spark, data_dir).interactions, seed=SEED))


def train_ranking_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors and item biases under the WARP ranking loss: 64 factors, learning
    rate 0.05, 20 epochs, up to 10 sampled negatives per positive."""
    return M.model_table(fit_factors(prepared_tables(spark, data_dir).interactions, "ranking"))


def fit_factors(prepared: DataFrame, loss: str = "squares") -> M.FactorModel:
    """Factors under the squared loss of implicit ALS or the ``ranking`` loss (WARP)."""
    if loss not in ("squares", "ranking"):
        raise ValueError(f"unknown loss {loss!r}: use 'squares' or 'ranking'")
    return M.train_als(prepared, seed=SEED) if loss == "squares" else train_warp(prepared, WarpSettings(seed=SEED))


def train_factor_model(spark: SparkSession, data_dir: str, loss: str = "squares") -> DataFrame:
    """Split 80/20 for the reported metrics, fit on all rows, store both tables.

    The metrics of the model fitted on the train split (precision and recall at
    10 and AUC on train and test) are written next to the model as a report.
    """
    prepared = prepared_tables(spark, data_dir).interactions
    path = fresh_dir(spark, "factor_model")
    split = E.random_split(prepared, SEED)
    split.write.mode("overwrite").parquet(f"{path}/split")
    split = spark.read.parquet(f"{path}/split")
    train_rows = prepared.join(split.filter(F.col("split") == "train").select("user_id", "item_id"),
                               ["user_id", "item_id"])
    trial = fit_factors(train_rows, loss)
    report = split_precision_recall(split, trial).join(split_auc(split, trial).drop("n_users"), "split")
    report.write.mode("overwrite").parquet(f"{path}/report")
    save_factor_model(fit_factors(prepared, loss), path)
    return M.model_table(load_factor_model(spark, path))


# ---------------------------------------------------------------- SQL statements of the same results

_VECTOR_CTES = """,
uv AS (SELECT user_id, CAST(features AS DOUBLE[]) AS f, bias FROM user_vectors),
iv AS (SELECT item_id, CAST(features AS DOUBLE[]) AS f, bias FROM item_vectors),
titles AS (SELECT item_id, f_title AS title FROM restricted),
user_queries AS (
  SELECT DISTINCT query_id AS user_id FROM requests WHERE endpoint = 'user' AND query_id IS NOT NULL
),
warm AS (SELECT uv.* FROM uv WHERE user_id IN (SELECT user_id FROM user_queries)),
all_scores AS MATERIALIZED (
  SELECT w.user_id, i.item_id, list_dot_product(w.f, i.f) + w.bias + i.bias AS score FROM warm w, iv i
)"""

FACTOR_SCORES_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + "\nSELECT user_id, item_id, score FROM all_scores"

EXCLUDE_SEEN_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + """
SELECT s.* FROM all_scores s ANTI JOIN prepared p USING (user_id, item_id)"""

FACTOR_RECOMMEND_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + """,
unseen AS (SELECT s.* FROM all_scores s ANTI JOIN prepared p USING (user_id, item_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank
  FROM unseen
)
SELECT r.user_id, r.rank, r.item_id, coalesce(t.title, '') AS title, r.score
FROM ranked r LEFT JOIN titles t USING (item_id) WHERE r.rank <= 10"""


def _similar_sql(table: str, id_col: str, endpoint: str, prefix: str = "") -> str:
    return f""",
{prefix}q AS (
  SELECT * FROM {table} WHERE {id_col} IN (
    SELECT query_id FROM requests WHERE endpoint = '{endpoint}' AND query_id IS NOT NULL)
),
{prefix}pairs AS (
  SELECT q.{id_col} AS query_id, c.{id_col} AS other_id,
         list_dot_product(q.f, c.f) / (sqrt(list_dot_product(q.f, q.f)) * sqrt(list_dot_product(c.f, c.f)) + 1e-9)
           AS score
  FROM {prefix}q q JOIN {table} c ON c.{id_col} <> q.{id_col}
),
{prefix}ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, other_id) AS INTEGER)
         AS rank
  FROM {prefix}pairs
)"""


FACTOR_SIMILAR_ITEMS_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + _similar_sql("iv", "item_id", "item_cf") + """
SELECT r.query_id, r.rank, r.other_id AS item_id, coalesce(t.title, '') AS title, r.score
FROM ranked r LEFT JOIN titles t ON t.item_id = r.other_id WHERE r.rank <= 10"""

SIMILAR_USERS_SQL = "WITH uv AS (SELECT user_id, CAST(features AS DOUBLE[]) AS f, bias FROM user_vectors)" + \
    _similar_sql("uv", "user_id", "similar_users") + """
SELECT query_id AS user_id, rank, other_id AS similar_user_id, score AS similarity_score
FROM ranked WHERE rank <= 10"""

FACTOR_MODEL_IO_SQL = """
SELECT 'user' AS entity, user_id AS id, features, bias FROM user_vectors
UNION ALL SELECT 'item', item_id, features, bias FROM item_vectors"""

_BOUNDS_CTES = """,
su AS (SELECT user_id, CAST(features AS DOUBLE[]) AS f FROM user_vectors ORDER BY user_id LIMIT 500),
si AS (SELECT item_id, CAST(features AS DOUBLE[]) AS f FROM item_vectors ORDER BY item_id LIMIT 500),
bounds AS (
  SELECT coalesce(min(list_dot_product(su.f, si.f)), 0) AS lo, coalesce(max(list_dot_product(su.f, si.f)), 0) AS hi
  FROM su, si
)"""

SCORE_BOUNDS_SQL = "WITH " + _BOUNDS_CTES.lstrip(",\n") + """
SELECT lo AS cf_min, hi AS cf_max, 0.0 AS cb_min, 1.0 AS cb_max FROM bounds"""

NORMALIZE_SCORES_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + _BOUNDS_CTES + """
SELECT user_id, item_id,
       CASE WHEN hi > lo THEN greatest(0.0, least(1.0, (score - lo) / (hi - lo))) ELSE 0.0 END AS cf_norm
FROM all_scores, bounds"""

ATTACH_TITLES_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + """
SELECT i.item_id, coalesce(t.title, '') AS title FROM iv i LEFT JOIN titles t USING (item_id)"""

HOLDOUT_CTES_SQL = """,
sampled AS (SELECT DISTINCT user_id FROM prepared ORDER BY user_id LIMIT 200),
positioned AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS position,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM prepared WHERE user_id IN (SELECT user_id FROM sampled)
),
holdout AS MATERIALIZED (
  SELECT user_id, item_id, CASE WHEN position <= floor(0.8 * n) THEN 'history' ELSE 'truth' END AS part,
         CAST(position AS INTEGER) AS position
  FROM positioned WHERE n >= 3
),
h_users AS (SELECT DISTINCT user_id FROM holdout),
h_truth AS (SELECT user_id, item_id FROM holdout WHERE part = 'truth'),
h_history AS (SELECT user_id, item_id FROM holdout WHERE part = 'history')"""

SAMPLE_USERS_SQL = PREPARED_CTES_SQL + HOLDOUT_CTES_SQL + "\nSELECT user_id FROM sampled"
HOLDOUT_SPLIT_SQL = PREPARED_CTES_SQL + HOLDOUT_CTES_SQL + "\nSELECT * FROM holdout"


def metrics_sql(predictions: str, group: str = "", prefix: str = "") -> str:
    """Metrics at 10 from a ``predictions (user_id, rank, item_id [, group])`` CTE
    over the ``h_users`` / ``h_truth`` CTEs, ending in a ``{prefix}metrics`` CTE."""
    return _metrics_template(predictions, group).replace("@", prefix)


def _metrics_template(predictions: str, group: str) -> str:
    g = f"{group}, " if group else ""
    frame = f"(SELECT u.user_id, g.{group} FROM h_users u, (SELECT DISTINCT {group} FROM {predictions}) g)" \
        if group else "h_users"
    join_g = f" AND f.{group} = p.{group}" if group else ""
    return f""",
@truth_n AS (SELECT user_id, count(*) AS a FROM h_truth GROUP BY user_id),
@hits AS (
  SELECT p.*, CASE WHEN t.item_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM {predictions} p LEFT JOIN h_truth t USING (user_id, item_id) WHERE p.rank <= 10
),
@cum AS (SELECT *, sum(hit) OVER (PARTITION BY user_id{', ' + group if group else ''} ORDER BY rank) AS c FROM @hits),
@per_pred AS (
  SELECT user_id, {g}count(*) AS np, count(DISTINCT CASE WHEN hit = 1 THEN item_id END) AS dh,
         sum(CASE WHEN hit = 1 THEN c / rank ELSE 0 END) AS ap,
         sum(CASE WHEN hit = 1 THEN 1 / log2(rank + 1) ELSE 0 END) AS dcg
  FROM @cum GROUP BY ALL
),
@per_user AS (
  SELECT f.*, coalesce(p.np, 0) AS np, coalesce(p.dh, 0) AS dh, coalesce(p.ap, 0) AS ap, coalesce(p.dcg, 0) AS dcg,
         coalesce(t.a, 0) AS a,
         (SELECT sum(1 / log2(r + 1)) FROM range(1, least(coalesce(t.a, 0), 10) + 1) AS s(r)) AS idcg
  FROM {frame} f LEFT JOIN @per_pred p ON p.user_id = f.user_id{join_g} LEFT JOIN @truth_n t ON t.user_id = f.user_id
),
@metrics AS (
  SELECT {g}
    coalesce(avg(CASE WHEN a > 0 AND np > 0 THEN dh / 10 ELSE 0 END), 0) AS precision,
    coalesce(avg(CASE WHEN a > 0 AND np > 0 THEN dh / a ELSE 0 END), 0) AS recall,
    coalesce(avg(CASE WHEN a > 0 AND np > 0 THEN ap / least(a, 10) ELSE 0 END), 0) AS map,
    coalesce(avg(CASE WHEN a > 0 AND np > 0 THEN dcg / idcg ELSE 0 END), 0) AS ndcg,
    count(*) AS n_users
  FROM @per_user {'GROUP BY ' + group if group else ''}
)"""


FACTOR_PREDICTIONS_SQL = PREPARED_CTES_SQL + _VECTOR_CTES + HOLDOUT_CTES_SQL + """,
h_scores AS (
  SELECT u.user_id, i.item_id, list_dot_product(u.f, i.f) + u.bias + i.bias AS score
  FROM uv u JOIN h_users h USING (user_id), iv i
  WHERE NOT EXISTS (SELECT 1 FROM h_history x WHERE x.user_id = u.user_id AND x.item_id = i.item_id)
),
factor_preds AS (
  SELECT * FROM (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
    FROM h_scores) WHERE rank <= 10
)""" + metrics_sql("factor_preds")

PRECISION_AT_K_SQL = FACTOR_PREDICTIONS_SQL + "\nSELECT 10 AS k, precision, n_users FROM metrics"
RECALL_AT_K_SQL = FACTOR_PREDICTIONS_SQL + "\nSELECT 10 AS k, recall, n_users FROM metrics"
MAP_AT_K_SQL = FACTOR_PREDICTIONS_SQL + "\nSELECT 10 AS k, map, n_users FROM metrics"
NDCG_AT_K_SQL = FACTOR_PREDICTIONS_SQL + "\nSELECT 10 AS k, ndcg, n_users FROM metrics"
RANKING_REPORT_SQL = FACTOR_PREDICTIONS_SQL + """
SELECT 'Precision@10' AS metric, precision AS value FROM metrics
UNION ALL SELECT 'Recall@10', recall FROM metrics
UNION ALL SELECT 'MAP@10', map FROM metrics
UNION ALL SELECT 'NDCG@10', ndcg FROM metrics"""

RANDOM_SPLIT_SQL = PREPARED_CTES_SQL + """,
hashed AS (
  SELECT user_id, item_id,
         CAST(('0x' || substr(md5('42' || chr(31) || user_id || chr(31) || item_id), 1, 8)) AS BIGINT) AS h
  FROM prepared
),
ordered AS (SELECT *, row_number() OVER (ORDER BY h, user_id, item_id) AS pos, count(*) OVER () AS n FROM hashed)
SELECT user_id, item_id, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ordered"""

_SPLIT_CTES = """,
split_hashed AS (
  SELECT user_id, item_id,
         CAST(('0x' || substr(md5('42' || chr(31) || user_id || chr(31) || item_id), 1, 8)) AS BIGINT) AS h
  FROM prepared
),
split_ordered AS (
  SELECT *, row_number() OVER (ORDER BY h, user_id, item_id) AS pos, count(*) OVER () AS n FROM split_hashed
),
split AS MATERIALIZED (
  SELECT user_id, item_id, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM split_ordered
),
train AS (SELECT user_id, item_id FROM split WHERE split = 'train'),
test AS (SELECT user_id, item_id FROM split WHERE split = 'test'),
uv AS (SELECT user_id, CAST(features AS DOUBLE[]) AS f, bias FROM user_vectors),
iv AS (SELECT item_id, CAST(features AS DOUBLE[]) AS f, bias FROM item_vectors),
split_scores AS MATERIALIZED (
  SELECT u.user_id, i.item_id, list_dot_product(u.f, i.f) + u.bias + i.bias AS score
  FROM uv u, iv i WHERE u.user_id IN (SELECT user_id FROM split)
)"""

FACTOR_PRECISION_RECALL_SQL = PREPARED_CTES_SQL + _SPLIT_CTES + """,
part_users AS (
  SELECT DISTINCT 'train' AS part, user_id FROM train WHERE user_id IN (SELECT user_id FROM uv)
  UNION ALL SELECT DISTINCT 'test', user_id FROM test WHERE user_id IN (SELECT user_id FROM uv)
),
ranked AS (
  SELECT p.part, s.user_id, s.item_id,
         row_number() OVER (PARTITION BY p.part, s.user_id ORDER BY round(s.score, 9) DESC, s.item_id) AS rank
  FROM part_users p JOIN split_scores s USING (user_id)
  WHERE p.part = 'train' OR NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.item_id = s.item_id)
),
truth AS (SELECT 'train' AS part, * FROM train UNION ALL SELECT 'test', * FROM test),
per_user AS (
  SELECT p.part, p.user_id,
         (SELECT count(*) FROM ranked r JOIN truth t ON t.part = r.part AND t.user_id = r.user_id AND t.item_id = r.item_id
          WHERE r.part = p.part AND r.user_id = p.user_id AND r.rank <= 10) AS hits,
         (SELECT count(*) FROM truth t WHERE t.part = p.part AND t.user_id = p.user_id) AS a
  FROM part_users p
)
SELECT part AS split, avg(hits / 10) AS precision, avg(hits / a) AS recall, count(*) AS n_users
FROM per_user GROUP BY part"""

FACTOR_AUC_SQL = PREPARED_CTES_SQL + _SPLIT_CTES + """,
part_users AS (
  SELECT DISTINCT 'train' AS part, user_id FROM train WHERE user_id IN (SELECT user_id FROM uv)
  UNION ALL SELECT DISTINCT 'test', user_id FROM test WHERE user_id IN (SELECT user_id FROM uv)
),
labelled AS (
  SELECT p.part, s.user_id, s.item_id, s.score,
         EXISTS (SELECT 1 FROM split x WHERE x.split = p.part AND x.user_id = s.user_id AND x.item_id = s.item_id) AS pos,
         p.part = 'test' AND EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.item_id = s.item_id)
           AS skip
  FROM part_users p JOIN split_scores s USING (user_id)
),
per_user AS (
  SELECT a.part, a.user_id,
         sum(CASE WHEN a.score > b.score THEN 1 ELSE 0 END) AS wins,
         count(DISTINCT a.item_id) AS np, count(DISTINCT b.item_id) AS nn
  FROM labelled a JOIN labelled b ON a.part = b.part AND a.user_id = b.user_id
  WHERE a.pos AND NOT b.pos AND NOT b.skip
  GROUP BY a.part, a.user_id
)
SELECT part AS split, avg(wins / (np * nn)) AS auc, count(*) AS n_users FROM per_user GROUP BY part"""
