"""Reports on ids, the catalog crawl, item reception and the published models.

Each query function takes ``(spark, data_dir)``. The ``*_SQL`` constants state the
same results in plain SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import index_within_groups
from ..operators import prepare as P
from ..sources.tables import read_catalog, read_table
from .feed import _CORE_AFTER_FEED_CTES, _MERGED_CTES, core_after_feed, merged_reviews
from .preparation import COMPLETE_REVIEWS_SQL, MIN_ITEM, cleaned_interactions
from .serving import request_checks

# ---------------------------------------------------------------- spellings of ids

WHITE_SPACE = " \t\n\r"
VARIANT_KINDS = ("padding", "case", "both")
ID_SOURCES = (("reviews", "user"), ("reviews", "item"), ("item_meta", "item"), ("requests", "user"), ("requests", "item"))


def _spellings(name: str) -> Column:
    """The id as it is, trimmed, lower-cased, and both, each with its place in that list."""
    plain = F.col(name)
    trimmed = F.btrim(plain, F.lit(WHITE_SPACE))
    forms = [plain, trimmed, *[F.translate(c, ascii_uppercase, ascii_lowercase) for c in (plain, trimmed)]]
    return F.inline(F.array(*[F.struct(F.lit(i).alias("step"), form.alias("form")) for i, form in enumerate(forms)]))


def count_id_variants(ids: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``ids (source, entity, id)`` that match an id of ``known (entity, id)``
    only after trimming or case folding, by source, entity and kind.

    Repeats are counted before the join, so a frequent id costs no more than a rare one.
    """
    counted = ids.filter(F.col("id").isNotNull()).groupBy("source", "entity", "id").agg(F.count(F.lit(1)).alias("n"))
    forms = known.filter(F.col("id").isNotNull()).select("entity", _spellings("id")).distinct()
    matched = counted.select("*", _spellings("id")).join(forms, ["entity", "step", "form"]).groupBy("source", "entity", "id").agg(
        F.min("step").alias("step"), F.first("n").alias("n"))
    found = matched.groupBy("source", "entity", "step").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"))
    grid = ids.sparkSession.createDataFrame(
        [(*pair, step + 1, kind) for pair in ID_SOURCES for step, kind in enumerate(VARIANT_KINDS)],
        "source string, entity string, step int, kind string")
    return grid.join(found, ["source", "entity", "step"], "left").select(
        "source", "entity", "kind", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_ids")])


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows carry a padded or differently cased spelling of a known id."""
    def ids(table: str, entity: Column, column: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(F.lit(table).alias("source"), entity.alias("entity"), F.col(column).alias("id"))

    asked = F.when(F.col("endpoint").isin("user", "similar_users"), "user").when(F.col("endpoint").isin("item_cb", "item_cf"), "item")
    seen = ids("reviews", F.lit("user"), "user_id").unionByName(ids("reviews", F.lit("item"), "parent_asin")).unionByName(
        ids("item_meta", F.lit("item"), "parent_asin")).unionByName(ids("requests", asked, "query_id"))
    known = ids("user_vectors", F.lit("user"), "user_id").unionByName(ids("item_vectors", F.lit("item"), "item_id"))
    return count_id_variants(seen, known)


# ---------------------------------------------------------------- repeated crawls

def compare_crawls(catalog: DataFrame) -> DataFrame:
    """Every row of items with several rows, in the order in which cleaning prefers
    them, with the kept row's figures minus its own."""
    repeated = catalog.filter(F.col("item_id").isNotNull()).groupBy("item_id").count().filter("count > 1")
    keys = {f"_k{i}": key for i, key in enumerate([F.col("title").isNull(), *P.preference_keys(catalog)])}
    rows = catalog.join(repeated.select("item_id"), "item_id", "left_semi").select(
        "item_id", "price", "rating_number", "average_rating", F.col("title").isNotNull().alias("_titled"),
        *[key.alias(name) for name, key in keys.items()])
    numbered = index_within_groups(rows, "item_id", list(keys), "crawl").withColumn("kept", F.col("_titled") & (F.col("crawl") == 1))
    figures = ("price", "rating_number", "average_rating")
    kept = numbered.filter("kept").select("item_id", *[F.col(c).alias(f"_kept_{c}") for c in figures])
    return numbered.join(kept, "item_id", "left").select(
        "item_id", "crawl", "kept", *figures, *[(F.col(f"_kept_{c}") - F.col(c)).alias(f"{c}_change") for c in figures])


def catalog_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawl of an item the catalog cleaning keeps, and how the others differ."""
    return compare_crawls(read_catalog(read_table(spark, data_dir, "item_meta")))


# ---------------------------------------------------------------- reception of items

def monthly_drift(merged: DataFrame, trained: DataFrame, least_change: float = 0.5, least_new: int = MIN_ITEM) -> DataFrame:
    """Monthly reviews and mean rating of each item, flagged where at least
    ``least_new`` new reviews came and the mean moved by ``least_change``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / F.lit(86_400_000)).cast("int"))
    months = merged.groupBy("item_id", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"), F.count("last_feed_seq").alias("n_new"))
    means = trained.groupBy("item_id").agg(F.avg("rating").alias("trained_mean"))
    moved = F.abs(F.round(F.col("mean_rating") - F.col("trained_mean"), 9)) >= least_change
    return months.join(means, "item_id", "left").select(
        "*", F.coalesce((F.col("n_new") >= least_new) & moved, F.lit(False)).alias("changed"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose ratings changed since the models were trained, month by month."""
    return monthly_drift(merged_reviews(spark, data_dir), cleaned_interactions(spark, data_dir))


# ---------------------------------------------------------------- published models

def _live_days(versions: DataFrame, last_day: date | None) -> DataFrame:
    """``(version_id, published_at, until, day)``: each day on which a version is live, up to ``last_day``.

    There is one row for each published version, few enough to order in one task.
    """
    live = versions.filter(F.col("published_at").isNotNull()).groupBy("published_at").agg(F.max("version_id").alias("version_id"))
    spans = live.withColumn("until", F.lead("published_at").over(Window.orderBy("published_at")))
    first = F.to_date("published_at")
    end = F.greatest(F.coalesce(F.to_date("until"), F.lit(last_day).cast("date")), first)
    return spans.select("*", F.explode(F.sequence(first, end)).alias("day"))


def version_freshness(versions: DataFrame, known: DataFrame, core: DataFrame, requests: DataFrame) -> DataFrame:
    """What each published version lacks of ``core``, and the user requests it could
    not answer from factors while it was live.

    Requests meet versions by day, then by the exact time; repeats of a user are
    counted before the ids are looked up.
    """
    known = known.select("version_id", "entity", "id").distinct()
    core_ids = core.select(F.lit("user").alias("entity"), F.col("user_id").alias("id")).unionByName(
        core.select(F.lit("item").alias("entity"), F.col("item_id").alias("id"))).distinct()
    of_user = F.col("entity") == "user"
    total = core_ids.agg(F.count_if(of_user).alias("_users"), F.count_if(~of_user).alias("_items"))
    covered = known.join(core_ids, ["entity", "id"]).groupBy("version_id").agg(
        F.count_if(of_user).alias("_users_known"), F.count_if(~of_user).alias("_items_known"))

    last_day = requests.agg(F.max(F.to_date("requested_at"))).first()[0]
    asked = requests.withColumn("day", F.to_date("requested_at")).join(_live_days(versions, last_day), "day").filter(
        (F.col("requested_at") >= F.col("published_at")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until"))))
    users = asked.groupBy("version_id", "published_at", F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    users = users.join(known.filter(of_user).select("version_id", "id", F.lit(True).alias("_known")), ["version_id", "id"], "left").join(
        core_ids.filter(of_user).select("id", F.lit(True).alias("_core")), "id", "left")
    cold = F.col("_known").isNull()
    answered = users.groupBy("version_id", "published_at").agg(
        F.sum("n").alias("user_requests"), F.sum(F.when(cold, F.col("n"))).alias("fallback_requests"),
        F.sum(F.when(cold & F.col("_core"), F.col("n"))).alias("stale_fallbacks"))

    def count(value: Column, name: str) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long").alias(name)

    # ``total`` is a single row.
    return versions.join(covered, "version_id", "left").join(answered, ["version_id", "published_at"], "left").crossJoin(F.broadcast(total)).select(
        "version_id", "published_at",
        count(F.col("_users") - F.coalesce("_users_known", F.lit(0)), "users_lacking"),
        count(F.col("_items") - F.coalesce("_items_known", F.lit(0)), "items_lacking"),
        *[count(F.col(c), c) for c in ("user_requests", "fallback_requests", "stale_fallbacks")])


def serving_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each published model lags behind the refreshed reviews, and what that cost users."""
    requests = read_table(spark, data_dir, "requests")
    valid = request_checks(requests, keep=("endpoint", "query_id", "requested_at")).filter(F.col("valid") & (F.col("endpoint") == "user"))
    return version_freshness(read_table(spark, data_dir, "serving_versions"), read_table(spark, data_dir, "serving_ids"),
                             core_after_feed(spark, data_dir), valid)


# ---------------------------------------------------------------- SQL statements of the same results

ID_VARIANTS_SQL = """
WITH seen AS (
  SELECT 'reviews' AS source, 'user' AS entity, user_id AS id FROM reviews
  UNION ALL SELECT 'reviews', 'item', parent_asin FROM reviews
  UNION ALL SELECT 'item_meta', 'item', parent_asin FROM item_meta
  UNION ALL SELECT 'requests', 'user', query_id FROM requests WHERE endpoint IN ('user', 'similar_users')
  UNION ALL SELECT 'requests', 'item', query_id FROM requests WHERE endpoint IN ('item_cb', 'item_cf')
),
known AS (SELECT 'user' AS entity, user_id AS id FROM user_vectors UNION ALL SELECT 'item', item_id FROM item_vectors),
forms AS MATERIALIZED (
  SELECT *, trim(id, e' \\t\\n\\r') AS t,
         translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS c,
         translate(trim(id, e' \\t\\n\\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
  FROM (SELECT *, true AS is_known, '' AS source FROM known UNION ALL BY NAME SELECT *, false AS is_known FROM seen)
  WHERE id IS NOT NULL
),
kinds AS (
  SELECT source, entity, id, CASE
    WHEN (entity, id) IN (SELECT (entity, id) FROM forms WHERE is_known) THEN NULL
    WHEN (entity, t) IN (SELECT (entity, t) FROM forms WHERE is_known) THEN 'padding'
    WHEN (entity, c) IN (SELECT (entity, c) FROM forms WHERE is_known) THEN 'case'
    WHEN (entity, b) IN (SELECT (entity, b) FROM forms WHERE is_known) THEN 'both' END AS kind
  FROM forms WHERE NOT is_known
)
SELECT g.source, g.entity, k.kind, count(i.id) AS n_rows, count(DISTINCT i.id) AS n_ids
FROM (VALUES ('reviews', 'user'), ('reviews', 'item'), ('item_meta', 'item'), ('requests', 'user'), ('requests', 'item')) g(source, entity)
CROSS JOIN (VALUES ('padding'), ('case'), ('both')) k(kind)
LEFT JOIN kinds i ON i.source = g.source AND i.entity = g.entity AND i.kind = k.kind
GROUP BY ALL"""

CATALOG_CRAWL_CHANGES_SQL = """
WITH flat AS (
  SELECT parent_asin AS item_id, title, price, rating_number, average_rating,
         concat_ws(' ', nullif(title, ''), nullif(array_to_string(categories, ' '), ''), nullif(array_to_string(description, ' '), '')) AS text
  FROM item_meta WHERE parent_asin IS NOT NULL
),
numbered AS MATERIALIZED (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY title IS NULL, rating_number DESC NULLS LAST, title,
           average_rating DESC NULLS LAST, price DESC NULLS LAST, text) AS INTEGER) AS crawl
  FROM flat QUALIFY count(*) OVER (PARTITION BY item_id) > 1
)
SELECT n.item_id, n.crawl, k.item_id IS NOT NULL AND n.crawl = 1 AS kept, n.price, n.rating_number, n.average_rating,
       k.price - n.price AS price_change, k.rating_number - n.rating_number AS rating_number_change,
       k.average_rating - n.average_rating AS average_rating_change
FROM numbered n LEFT JOIN numbered k ON k.item_id = n.item_id AND k.crawl = 1 AND k.title IS NOT NULL"""

RATING_DRIFT_SQL = "WITH " + COMPLETE_REVIEWS_SQL + ",\n" + _MERGED_CTES + """,
trained AS (SELECT item_id, avg(rating) AS trained_mean FROM deduped GROUP BY item_id),
months AS (
  SELECT item_id, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, count(*) AS n,
         avg(rating) AS mean_rating, count(last_feed_seq) AS n_new
  FROM merged GROUP BY ALL
)
SELECT m.*, t.trained_mean,
       coalesce(n_new >= 5 AND abs(round(mean_rating - trained_mean, 9)) >= 0.5, false) AS changed
FROM months m LEFT JOIN trained t USING (item_id)"""

SERVING_FRESHNESS_SQL = _CORE_AFTER_FEED_CTES + """,
core_users AS MATERIALIZED (SELECT DISTINCT user_id AS id FROM core),
core_items AS MATERIALIZED (SELECT DISTINCT item_id AS id FROM core),
live AS (
  SELECT version_id, published_at, lead(published_at) OVER (ORDER BY published_at) AS until
  FROM (SELECT published_at, max(version_id) AS version_id FROM serving_versions GROUP BY published_at)
),
asked AS (
  SELECT l.version_id, r.query_id,
         NOT EXISTS (SELECT 1 FROM serving_ids s WHERE s.version_id = l.version_id AND s.entity = 'user' AND s.id = r.query_id) AS fallback,
         r.query_id IN (SELECT id FROM core_users) AS in_core
  FROM requests r JOIN live l ON r.requested_at >= l.published_at AND (l.until IS NULL OR r.requested_at < l.until)
  WHERE r.endpoint = 'user' AND r.query_id IS NOT NULL AND (r.top_k IS NULL OR r.top_k BETWEEN 1 AND 50)
)
SELECT v.version_id, v.published_at,
  (SELECT count(*) FROM core_users c WHERE NOT EXISTS (
     SELECT 1 FROM serving_ids s WHERE s.version_id = v.version_id AND s.entity = 'user' AND s.id = c.id)) AS users_lacking,
  (SELECT count(*) FROM core_items c WHERE NOT EXISTS (
     SELECT 1 FROM serving_ids s WHERE s.version_id = v.version_id AND s.entity = 'item' AND s.id = c.id)) AS items_lacking,
  (SELECT count(*) FROM asked a WHERE a.version_id = v.version_id) AS user_requests,
  (SELECT count(*) FROM asked a WHERE a.version_id = v.version_id AND fallback) AS fallback_requests,
  (SELECT count(*) FROM asked a WHERE a.version_id = v.version_id AND fallback AND in_core) AS stale_fallbacks
FROM serving_versions v"""
