"""Change-feed, snapshot, data-quality and approximate-profile jobs.

Query functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as A
from ..operators import factors as M
from ..operators import feed as FD
from ..operators import prepare as P
from ..session import job_dir
from ..sources.tables import ITEM_META_SCHEMA, REVIEWS_SCHEMA, read_table, table_path
from ..streaming import feed_streams as ST
from .factors import stored_model
from .preparation import (COMPLETE_REVIEWS_SQL, MIN_ITEM, MIN_USER, PREPARED_CTES_SQL, _complete, _core_rounds_sql, reported_core,
                          _exists, cleaned_interactions, prepared_tables)


def feed_source(data_dir: str) -> str:
    """The feed table as a stream source path (a one-file glob, which the file
    stream source accepts where a bare file path is refused)."""
    path = table_path(data_dir, "review_feed")
    return path[:-1] + "[" + path[-1] + "]"


# ---------------------------------------------------------------- snapshot of the raw tables

def land_snapshot(spark: SparkSession, reviews_path: str, item_meta_path: str, out_dir: str) -> DataFrame:
    """Snapshot both raw tables under ``out_dir`` once.

    Both are read with their declared schemas. When complete snapshots of both
    exist nothing is written; otherwise both are written in full, replacing any
    partial one (a snapshot counts as complete once its commit marker exists).
    Returns the reviews snapshot.
    """
    done = [_exists(spark, f"{out_dir}/{name}/_SUCCESS") for name in ("reviews", "item_meta")]
    if not all(done):
        spark.read.schema(REVIEWS_SCHEMA).parquet(reviews_path).write.mode("overwrite").parquet(f"{out_dir}/reviews")
        spark.read.schema(ITEM_META_SCHEMA).parquet(item_meta_path).write.mode("overwrite").parquet(
            f"{out_dir}/item_meta")
    return spark.read.parquet(f"{out_dir}/reviews")


def land_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_snapshot(spark, table_path(data_dir, "reviews"), table_path(data_dir, "item_meta"),
                         job_dir(spark, "raw_snapshot", data_dir))


# ---------------------------------------------------------------- change feed

def dedupe_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.dedupe_deliveries(read_table(spark, data_dir, "review_feed").select(*FD.FEED_KEY_COLUMNS))


def merged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated review table with the whole feed applied, through the
    resumable merge whose state lives in this session's job folder."""
    # The applied-feed state belongs to one base review table: a changed base
    # starts a new state, while new feed rows resume the existing one.
    state = job_dir(spark, "merge_review_feed", data_dir, [table_path(data_dir, "reviews")])
    return FD.apply_feed(spark, cleaned_interactions(spark, data_dir), read_table(spark, data_dir, "review_feed"),
                         state)


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_reviews(spark, data_dir)


def core_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core of the merged reviews; rows removed per round go to the job's ``core_rounds`` table."""
    merged = merged_reviews(spark, data_dir).select("user_id", "item_id", "rating", "ts")
    return reported_core(spark, P.k_core(merged, MIN_USER, MIN_ITEM), job_dir(spark, "core_after_feed", data_dir))


def retrain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and items of the refreshed core that the stored factor model lacks."""
    core = core_after_feed(spark, data_dir)
    model = stored_model(spark, data_dir)
    users = core.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(
        model.users.select("user_id"), "user_id", "left_anti").select(
        F.lit("user").alias("entity"), F.col("user_id").alias("id"), "n")
    items = core.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).join(
        model.items.select("item_id"), "item_id", "left_anti").select(
        F.lit("item").alias("entity"), F.col("item_id").alias("id"), "n")
    return users.unionByName(items)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of coverage gaps between the prepared core, the processed catalog
    and the stored factors, computed in one aggregation per side."""
    prepared = prepared_tables(spark, data_dir)
    model = stored_model(spark, data_dir)
    core_items = prepared.interactions.select("item_id").distinct()
    core_users = prepared.interactions.select("user_id").distinct()
    cat = prepared.catalog.select("item_id").withColumn("_cat", F.lit(1))
    iv = model.items.select("item_id", M.is_zero_vector("features").alias("_zero")).withColumn("_vec", F.lit(1))
    uv = model.users.select("user_id", M.is_zero_vector("features").alias("_zero")).withColumn("_vec", F.lit(1))
    items = core_items.withColumn("_core", F.lit(1)).join(cat, "item_id", "left").join(iv, "item_id", "full_outer")
    users = core_users.withColumn("_core", F.lit(1)).join(uv, "user_id", "full_outer")
    i = items.agg(
        F.sum(F.when(F.col("_core").isNotNull() & F.col("_cat").isNull(), 1).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("_core").isNotNull() & F.col("_vec").isNull(), 1).otherwise(0)).alias("b"),
        F.sum(F.when(F.col("_vec").isNotNull() & F.col("_core").isNull(), 1).otherwise(0)).alias("c"),
        F.sum(F.when(F.col("_zero"), 1).otherwise(0)).alias("d"))
    u = users.agg(
        F.sum(F.when(F.col("_core").isNotNull() & F.col("_vec").isNull(), 1).otherwise(0)).alias("e"),
        F.sum(F.when(F.col("_vec").isNotNull() & F.col("_core").isNull(), 1).otherwise(0)).alias("f"),
        F.sum(F.when(F.col("_zero"), 1).otherwise(0)).alias("g"))
    checks = [("core_items_without_catalog", i, "a"), ("core_items_without_vector", i, "b"),
              ("core_users_without_vector", u, "e"), ("vector_items_outside_core", i, "c"),
              ("vector_users_outside_core", u, "f"), ("zero_item_vectors", i, "d"), ("zero_user_vectors", u, "g")]
    out = None
    for name, df, col in checks:
        part = df.select(F.lit(name).alias("check"), F.coalesce(F.col(col), F.lit(0)).cast("long").alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- approximate profiles

def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_counts(_complete(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity_quantiles(cleaned_interactions(spark, data_dir), "user_id")


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_items(_complete(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    from .content import requested_ids
    items = stored_model(spark, data_dir).items
    return A.lsh_similar(requested_ids(spark, data_dir, "item_cf"), items, "item_id", 10).select(
        "query_id", "rank", "item_id", "score")


# ---------------------------------------------------------------- streams

def _ingest_dir(spark: SparkSession, data_dir: str) -> str:
    # A stable folder: the next run goes on where this one ends. A replaced feed starts anew.
    out = job_dir(spark, "feed_stream", data_dir, [feed_source(data_dir)])
    ST.ingest(spark, feed_source(data_dir), out)
    return out


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _ingest_dir(spark, data_dir)
    return ST.ingested(spark, out)


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.item_popularity(spark, _ingest_dir(spark, data_dir))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.late_arrivals(spark, _ingest_dir(spark, data_dir))


def stream_new_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.new_user_activity(spark, _ingest_dir(spark, data_dir), read_table(spark, data_dir, "user_vectors"))


# ---------------------------------------------------------------- SQL statements of the same results

_FEED_CTES = """
feed_first AS MATERIALIZED (
  SELECT * FROM review_feed
  QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY arrived_at, op NULLS FIRST, user_id NULLS FIRST,
          parent_asin NULLS FIRST, rating NULLS FIRST, "timestamp" NULLS FIRST) = 1
),
feed_valid AS MATERIALIZED (
  SELECT * FROM feed_first
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND op IN ('upsert', 'delete')
    AND (op = 'delete' OR (rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5))
)"""

DEDUPE_FEED_DELIVERIES_SQL = "WITH " + _FEED_CTES + """
SELECT feed_seq, arrived_at, op, user_id, parent_asin, rating, "timestamp" FROM feed_first"""

_MERGED_CTES = _FEED_CTES + """,
feed_last AS (
  SELECT user_id, parent_asin AS item_id, op, rating, "timestamp" AS ts, feed_seq FROM feed_valid
  QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY feed_seq DESC) = 1
),
merged AS MATERIALIZED (
  SELECT coalesce(l.user_id, d.user_id) AS user_id, coalesce(l.item_id, d.item_id) AS item_id,
         CASE WHEN l.feed_seq IS NULL THEN d.rating ELSE l.rating END AS rating,
         CASE WHEN l.feed_seq IS NULL THEN d.ts ELSE l.ts END AS ts,
         l.feed_seq AS last_feed_seq
  FROM deduped d FULL OUTER JOIN feed_last l ON d.user_id = l.user_id AND d.item_id = l.item_id
  WHERE l.feed_seq IS NULL OR l.op = 'upsert'
)"""

MERGE_REVIEW_FEED_SQL = "WITH " + COMPLETE_REVIEWS_SQL + ",\n" + _MERGED_CTES + "\nSELECT * FROM merged"

_CORE_AFTER_FEED_CTES = "WITH " + COMPLETE_REVIEWS_SQL + ",\n" + _MERGED_CTES + """,
merged_rows AS MATERIALIZED (SELECT user_id, item_id, rating, ts FROM merged),
""" + _core_rounds_sql("merged_rows").lstrip(",\n")

CORE_AFTER_FEED_SQL = _CORE_AFTER_FEED_CTES + "\nSELECT * FROM core"

RETRAIN_CANDIDATES_SQL = _CORE_AFTER_FEED_CTES + """
SELECT 'user' AS entity, user_id AS id, count(*) AS n FROM core
WHERE user_id NOT IN (SELECT user_id FROM user_vectors) GROUP BY user_id
UNION ALL
SELECT 'item', item_id, count(*) FROM core WHERE item_id NOT IN (SELECT item_id FROM item_vectors) GROUP BY item_id"""

MODEL_COVERAGE_SQL = PREPARED_CTES_SQL + """,
core_items AS (SELECT DISTINCT item_id FROM prepared),
core_users AS (SELECT DISTINCT user_id FROM prepared)
SELECT 'core_items_without_catalog' AS "check",
       (SELECT count(*) FROM core_items WHERE item_id NOT IN (SELECT item_id FROM restricted)) AS n
UNION ALL SELECT 'core_items_without_vector',
       (SELECT count(*) FROM core_items WHERE item_id NOT IN (SELECT item_id FROM item_vectors))
UNION ALL SELECT 'core_users_without_vector',
       (SELECT count(*) FROM core_users WHERE user_id NOT IN (SELECT user_id FROM user_vectors))
UNION ALL SELECT 'vector_items_outside_core',
       (SELECT count(*) FROM item_vectors WHERE item_id NOT IN (SELECT item_id FROM core_items))
UNION ALL SELECT 'vector_users_outside_core',
       (SELECT count(*) FROM user_vectors WHERE user_id NOT IN (SELECT user_id FROM core_users))
UNION ALL SELECT 'zero_item_vectors',
       (SELECT count(*) FROM item_vectors WHERE list_bool_and(list_transform(features, lambda x: x = 0)))
UNION ALL SELECT 'zero_user_vectors',
       (SELECT count(*) FROM user_vectors WHERE list_bool_and(list_transform(features, lambda x: x = 0)))"""

STREAM_REVIEW_INGEST_SQL = "WITH " + _FEED_CTES + """
SELECT feed_seq, arrived_at, op, user_id, parent_asin, rating, title, text, "timestamp", helpful_vote,
       verified_purchase
FROM feed_valid"""

STREAM_ITEM_POPULARITY_SQL = "WITH " + _FEED_CTES + """
SELECT parent_asin, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS n
FROM feed_valid
WHERE op = 'upsert' AND epoch_us(arrived_at) <= "timestamp" * 1000 + CAST(14 AS BIGINT) * 86400 * 1000000
GROUP BY ALL"""

STREAM_LATE_ARRIVALS_SQL = "WITH " + _FEED_CTES + """
SELECT CAST(arrived_at AS DATE) AS arrival_day, count(*) AS n_rows,
       sum(CASE WHEN (epoch_us(arrived_at) - "timestamp" * 1000) / 1e6 > 86400 THEN 1 ELSE 0 END) AS n_late,
       max((epoch_us(arrived_at) - "timestamp" * 1000) / 1e6) AS max_delay_seconds
FROM feed_first GROUP BY ALL"""

STREAM_NEW_USER_ACTIVITY_SQL = "WITH " + _FEED_CTES + """
SELECT user_id, count(DISTINCT parent_asin) AS n_items, min(arrived_at) AS first_arrived_at
FROM feed_valid
WHERE op = 'upsert' AND user_id NOT IN (SELECT user_id FROM user_vectors)
GROUP BY user_id"""

LAND_RAW_SNAPSHOT_SQL = """
SELECT rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase
FROM reviews"""
