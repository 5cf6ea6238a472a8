"""Text-model jobs: fitting and storing the model, and the content-based queries.

The model is fitted on the processed catalog (core items only) and stored as
three tables: vocabulary, item vectors and the covered items. Query functions
take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import index_within_groups
from ..operators import content as C
from ..session import fresh_dir, job_dir
from ..sources.tables import read_table, table_path
from .preparation import CATALOG_CTES_SQL, PREPARED_CTES_SQL, _exists, cleaned_catalog, cleaned_interactions, prepared_tables
from ..operators.prepare import flatten_catalog


def stop_words(spark: SparkSession, data_dir: str) -> list[str] | DataFrame:
    return C.stop_word_list(read_table(spark, data_dir, "stop_words"))


def requested_ids(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Distinct non-null query ids of logged requests to ``endpoint``."""
    req = read_table(spark, data_dir, "requests")
    return req.filter((F.col("endpoint") == endpoint) & F.col("query_id").isNotNull()).select(
        "query_id").distinct()


def save_content_model(model: C.ContentModel | None, path: str) -> None:
    """Write vocabulary, item vectors and covered items under ``path``.
    Saving a model that was never fitted is an error and writes nothing."""
    if model is None or model.vocabulary is None:
        raise ValueError("the content model has not been fitted")
    model.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    model.weights.write.mode("overwrite").parquet(f"{path}/item_vectors")
    model.items.write.mode("overwrite").parquet(f"{path}/items")
    model.items.sparkSession.createDataFrame([(model.n_docs,)], "n_docs long").write.mode("overwrite").parquet(
        f"{path}/corpus")


def load_content_model(spark: SparkSession, path: str) -> C.ContentModel:
    n_docs = spark.read.parquet(f"{path}/corpus").first()[0]
    return C.ContentModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/item_vectors"),
                          spark.read.parquet(f"{path}/items"), int(n_docs))


def fit_on_processed_catalog(spark: SparkSession, data_dir: str) -> C.ContentModel:
    catalog = prepared_tables(spark, data_dir).catalog.select("item_id", "title", "combined_text")
    return C.fit_content_model(catalog, stop_words(spark, data_dir))


def content_inputs(data_dir: str) -> list[str]:
    """The table files the text model depends on."""
    return [table_path(data_dir, t) for t in ("reviews", "item_meta", "stop_words")]


def content_model(spark: SparkSession, data_dir: str) -> C.ContentModel:
    """The stored text model for ``data_dir``, fitted and saved on first use."""
    path = job_dir(spark, "content_model", data_dir, content_inputs(data_dir))
    if not _exists(spark, f"{path}/corpus/_SUCCESS"):
        save_content_model(fit_on_processed_catalog(spark, data_dir), path)
    return load_content_model(spark, path)


def model_rows(model: C.ContentModel) -> DataFrame:
    return model.weights.select("item_id", "term", "df", "idf", "weight")


# ---------------------------------------------------------------- queries over the whole catalog text

def _catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_catalog(cleaned_catalog(spark, data_dir)).select("item_id", "combined_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tokenize(_catalog_text(spark, data_dir), stop_words(spark, data_dir))


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.term_counts(tokenize(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _catalog_text(spark, data_dir)
    return C.vocabulary(C.term_counts(C.tokenize(texts, stop_words(spark, data_dir))), texts.count())


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _catalog_text(spark, data_dir)
    counts = C.term_counts(C.tokenize(texts, stop_words(spark, data_dir)))
    return C.tfidf(counts, C.vocabulary(counts, texts.count())).select("item_id", "term", "weight")


# ---------------------------------------------------------------- model jobs and content queries

def train_content_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the processed catalog, store vocabulary and item vectors where the
    content queries read them, return the stored vectors."""
    path = job_dir(spark, "content_model", data_dir, content_inputs(data_dir))
    save_content_model(fit_on_processed_catalog(spark, data_dir), path)
    return model_rows(load_content_model(spark, path))


def content_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model and load it back."""
    model = fit_on_processed_catalog(spark, data_dir)
    path = fresh_dir(spark, "content_model_io")
    save_content_model(model, path)
    return model_rows(load_content_model(spark, path))


def content_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 text-similar items per requested item, score rounded to 4 places, with titles."""
    model = content_model(spark, data_dir)
    top = C.similar_items(requested_ids(spark, data_dir, "item_cb"), model, 10)
    titles = prepared_tables(spark, data_dir).catalog.select("item_id", "title")
    return top.join(titles, "item_id", "left").select(
        "query_id", "rank", "item_id", "title", F.round("score", 4).alias("score"))


def explain_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    model = content_model(spark, data_dir)
    pairs = C.similar_items(requested_ids(spark, data_dir, "item_cb"), model, 10)
    return C.explain_pairs(pairs, model, 3)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of each requested user, numbered by (ts, item_id) from 1."""
    users = requested_ids(spark, data_dir, "user").withColumnRenamed("query_id", "user_id")
    rows = prepared_tables(spark, data_dir).interactions.join(users, "user_id").select(
        "user_id", "item_id", "rating", "ts")
    return index_within_groups(rows, "user_id", ["ts", "item_id"]).select(
        "user_id", "position", "item_id", "rating", "ts")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    model = content_model(spark, data_dir)
    history = prepared_tables(spark, data_dir).interactions
    return C.user_profiles(history, model).select("user_id", "term", "weight")


def content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    model = content_model(spark, data_dir)
    users = requested_ids(spark, data_dir, "user").withColumnRenamed("query_id", "user_id")
    history = prepared_tables(spark, data_dir).interactions
    return C.recommend_for_users(users, history, model, 10)


def cold_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog item without factors, the 10 users whose text profile it fits best.

    The factor model can't recommend such items, so nobody would ever see them. Their
    terms are weighed with the stored model's vocabulary; users who reviewed the item are left out.
    """
    model = content_model(spark, data_dir)
    new = _catalog_text(spark, data_dir).join(read_table(spark, data_dir, "item_vectors").select("item_id"), "item_id", "left_anti")
    terms = C.tfidf(C.term_counts(C.tokenize(new, stop_words(spark, data_dir))), model.vocabulary)
    profiles = C.user_profiles(prepared_tables(spark, data_dir).interactions, model)
    known = cleaned_interactions(spark, data_dir).select("user_id", "item_id").join(new.select("item_id"), "item_id", "left_semi")
    titles = cleaned_catalog(spark, data_dir).select("item_id", "title")
    return C.text_audience(terms, profiles, known).join(titles, "item_id").select("item_id", "rank", "user_id", "title", "score")


# ---------------------------------------------------------------- SQL statements of the same results

def _text_model_ctes(docs: str) -> str:
    """CTEs from a ``docs (item_id, combined_text)`` CTE to tokens, term counts,
    vocabulary and unit-length weights."""
    return f""",
stop_list AS (SELECT list(word) AS words FROM stop_words),
doc_tokens AS MATERIALIZED (
  SELECT item_id, list_filter(regexp_extract_all(lower(coalesce(combined_text, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                              lambda x: NOT list_contains(stop_list.words, x)) AS tokens
  FROM {docs}, stop_list
),
doc_terms AS MATERIALIZED (
  SELECT item_id, term, count(*) AS n FROM (
    SELECT item_id, unnest(list_concat(tokens, list_transform(range(1, len(tokens)),
                                       lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term
    FROM doc_tokens) GROUP BY item_id, term
),
n_docs AS (SELECT count(*) AS n FROM {docs}),
term_stats AS (SELECT term, count(*) AS df, sum(n) AS cf FROM doc_terms GROUP BY term),
kept_terms AS (
  SELECT t.* FROM term_stats t, n_docs WHERE t.df >= 2 AND t.df <= 0.95 * n_docs.n
  ORDER BY cf DESC, term LIMIT 10000
),
vocab AS MATERIALIZED (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_idx, df, CAST(cf AS BIGINT) AS cf,
         ln((1 + n_docs.n) / (1 + df)) + 1 AS idf
  FROM kept_terms, n_docs
),
raw_weights AS (SELECT d.item_id, d.term, v.term_idx, v.df, v.idf, d.n * v.idf AS raw FROM doc_terms d JOIN vocab v USING (term)),
weights AS MATERIALIZED (
  SELECT item_id, term, term_idx, df, idf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight
  FROM raw_weights
)"""


CATALOG_DOCS_SQL = CATALOG_CTES_SQL + ",\ndocs AS (SELECT item_id, combined_text FROM catalog)" + _text_model_ctes("docs")

TOKENIZE_SQL = "WITH " + CATALOG_DOCS_SQL + "\nSELECT item_id, tokens FROM doc_tokens"
NGRAMS_SQL = "WITH " + CATALOG_DOCS_SQL + "\nSELECT item_id, term, n FROM doc_terms"
VOCABULARY_SQL = "WITH " + CATALOG_DOCS_SQL + "\nSELECT term, term_idx, df, cf, idf FROM vocab"
TFIDF_SQL = "WITH " + CATALOG_DOCS_SQL + "\nSELECT item_id, term, weight FROM weights WHERE weight > 0"

PROCESSED_DOCS_SQL = PREPARED_CTES_SQL + """,
docs AS (SELECT item_id, f_title AS title, combined_text FROM restricted)""" + _text_model_ctes("docs")

TRAIN_CONTENT_MODEL_SQL = PROCESSED_DOCS_SQL + "\nSELECT item_id, term, df, idf, weight FROM weights WHERE weight > 0"
CONTENT_MODEL_IO_SQL = TRAIN_CONTENT_MODEL_SQL

def _item_similarity_ctes(k: int = 10) -> str:
    return _ITEM_SIMILARITY_TEMPLATE.replace("{k}", str(k))


_ITEM_SIMILARITY_TEMPLATE = """,
cb_queries AS (
  SELECT DISTINCT query_id FROM requests
  WHERE endpoint = 'item_cb' AND query_id IS NOT NULL AND query_id IN (SELECT item_id FROM docs)
),
cb_dots AS (
  SELECT a.item_id AS query_id, b.item_id, sum(a.weight * b.weight) AS s
  FROM weights a JOIN weights b USING (term)
  WHERE a.item_id IN (SELECT query_id FROM cb_queries) GROUP BY ALL
),
cb_scored AS (
  SELECT q.query_id, d.item_id, d.title, coalesce(s.s, 0) AS score
  FROM cb_queries q JOIN docs d ON d.item_id <> q.query_id
  LEFT JOIN cb_dots s ON s.query_id = q.query_id AND s.item_id = d.item_id
),
cb_top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank
    FROM cb_scored) WHERE rank <= {k}
)"""

_ITEM_SIMILARITY_CTES = _item_similarity_ctes(10)

CONTENT_SIMILAR_ITEMS_SQL = PROCESSED_DOCS_SQL + _ITEM_SIMILARITY_CTES + """
SELECT query_id, rank, item_id, title, round(score, 4) AS score FROM cb_top"""

EXPLAIN_SIMILARITY_SQL = PROCESSED_DOCS_SQL + _ITEM_SIMILARITY_CTES + """,
shared AS (
  SELECT t.query_id, t.item_id, a.term, a.weight * b.weight AS p
  FROM cb_top t JOIN weights a ON a.item_id = t.query_id JOIN weights b ON b.item_id = t.item_id AND b.term = a.term
),
firsts AS (
  SELECT query_id, item_id, list(term ORDER BY p DESC, term) AS terms FROM shared GROUP BY ALL
)
SELECT t.query_id, t.item_id, coalesce(f.terms[1:3], []) AS explanation_terms
FROM cb_top t LEFT JOIN firsts f USING (query_id, item_id)"""

_USER_QUERIES_CTE = """,
user_queries AS (
  SELECT DISTINCT query_id AS user_id FROM requests WHERE endpoint = 'user' AND query_id IS NOT NULL
)"""

USER_HISTORY_SQL = PREPARED_CTES_SQL + _USER_QUERIES_CTE + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS INTEGER) AS position,
       item_id, rating, ts
FROM prepared WHERE user_id IN (SELECT user_id FROM user_queries)"""

_PROFILE_CTES = """,
covered AS (SELECT DISTINCT p.user_id, p.item_id FROM prepared p JOIN docs d USING (item_id)),
covered_n AS (SELECT user_id, count(*) AS m FROM covered GROUP BY user_id),
profiles AS MATERIALIZED (
  SELECT c.user_id, w.term, sum(w.weight) / any_value(n.m) AS weight
  FROM covered c JOIN weights w USING (item_id) JOIN covered_n n USING (user_id)
  GROUP BY c.user_id, w.term
)"""

COLD_ITEM_AUDIENCE_SQL = PROCESSED_DOCS_SQL + _PROFILE_CTES + """,
new_tokens AS (
  SELECT item_id, list_filter(regexp_extract_all(lower(coalesce(combined_text, '')), '[\\p{L}\\p{N}_]{2,}'),
                              lambda x: NOT list_contains(stop_list.words, x)) AS tokens
  FROM catalog, stop_list WHERE item_id NOT IN (SELECT item_id FROM item_vectors)
),
new_terms AS (
  SELECT item_id, term, count(*) AS n FROM (
    SELECT item_id, unnest(list_concat(tokens, list_transform(range(1, len(tokens)),
                                       lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term
    FROM new_tokens) GROUP BY item_id, term
),
new_raw AS (SELECT t.item_id, t.term, t.n * v.idf AS raw FROM new_terms t JOIN vocab v USING (term)),
new_norm AS (SELECT item_id, sqrt(sum(raw * raw)) AS norm FROM new_raw GROUP BY item_id),
p_norm AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM profiles GROUP BY user_id),
fits AS (
  SELECT r.item_id, p.user_id, sum(r.raw * p.weight) / any_value(n.norm) / any_value(u.norm) AS score
  FROM new_raw r JOIN profiles p USING (term) JOIN new_norm n ON n.item_id = r.item_id JOIN p_norm u ON u.user_id = p.user_id
  GROUP BY r.item_id, p.user_id
)
SELECT item_id, rank, user_id, title, score FROM (
  SELECT f.*, CAST(row_number() OVER (PARTITION BY f.item_id ORDER BY round(score, 9) DESC, f.user_id) AS INTEGER) AS rank
  FROM fits f ANTI JOIN deduped d ON d.item_id = f.item_id AND d.user_id = f.user_id WHERE round(score, 9) > 0)
JOIN catalog USING (item_id) WHERE rank <= 10"""

USER_PROFILES_SQL = PROCESSED_DOCS_SQL + _PROFILE_CTES + "\nSELECT user_id, term, weight FROM profiles WHERE weight > 0"

CONTENT_RECOMMEND_SQL = PROCESSED_DOCS_SQL + _PROFILE_CTES + _USER_QUERIES_CTE + """,
q_users AS (SELECT user_id FROM covered_n WHERE user_id IN (SELECT user_id FROM user_queries)),
p_norm AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM profiles GROUP BY user_id),
dots AS (
  SELECT p.user_id, w.item_id, sum(p.weight * w.weight) AS s
  FROM profiles p JOIN weights w USING (term) WHERE p.user_id IN (SELECT user_id FROM q_users) GROUP BY ALL
),
scored AS (
  SELECT u.user_id, d.item_id,
         CASE WHEN coalesce(n.norm, 0) > 0 THEN coalesce(s.s, 0) / n.norm ELSE 0 END AS score
  FROM q_users u JOIN docs d ON true
  LEFT JOIN dots s ON s.user_id = u.user_id AND s.item_id = d.item_id
  LEFT JOIN p_norm n ON n.user_id = u.user_id
  WHERE NOT EXISTS (SELECT 1 FROM prepared x WHERE x.user_id = u.user_id AND x.item_id = d.item_id)
)
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER)
         AS rank, item_id, score
  FROM scored) WHERE rank <= 10"""
