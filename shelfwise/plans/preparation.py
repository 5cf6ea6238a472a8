"""The preparation job: raw reviews and catalog to the prepared tables.

``run_preparation`` validates, cleans, filters to the (5, 5) core, normalises
ratings, numbers ids and builds the processed catalog, writing every stage as
a table under one output folder. Downstream jobs read those tables through
``prepared_tables``, which runs the job once per input folder and session.

Each query function here takes ``(spark, data_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare as P
from ..operators import stats as S
from ..session import cut_lineage, job_dir, path_exists
from ..sources.tables import read_catalog, read_interactions, read_table, table_path, table_sizes, validate_tables

MIN_USER = 5
MIN_ITEM = 5


@dataclass
class PreparedTables:
    """Read-back outputs of one preparation run."""

    root: str
    interactions: DataFrame
    catalog: DataFrame
    dictionary: DataFrame
    matrix: DataFrame
    stage_counts: DataFrame
    interim_interactions: DataFrame
    interim_catalog: DataFrame

    def users(self) -> DataFrame:
        return self.dictionary.filter(F.col("entity") == "user").select("id", "idx")

    def items(self) -> DataFrame:
        return self.dictionary.filter(F.col("entity") == "item").select("id", "idx")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_missing_interactions(
        read_interactions(read_table(spark, data_dir, "reviews")).select(*P.INTERACTION_COLUMNS))


def cleaned_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews reduced to one interaction per (user, item)."""
    return P.dedupe_interactions(_complete(spark, data_dir))


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog reduced to one row per item."""
    return P.dedupe_catalog(read_catalog(read_table(spark, data_dir, "item_meta")))


def core_of(spark: SparkSession, data_dir: str) -> P.CoreResult:
    return P.k_core(cleaned_interactions(spark, data_dir), MIN_USER, MIN_ITEM)


def reported_core(spark: SparkSession, result: P.CoreResult, out_dir: str) -> DataFrame:
    """The core, after writing the rows that each round removed to ``out_dir/core_rounds``."""
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(result.removed_per_round())], "round int, rows_removed bigint").coalesce(
        1).write.mode("overwrite").parquet(f"{out_dir}/core_rounds")
    return result.core


def checked_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reviews and catalog under their declared schemas.

    The files' own columns are checked first, since a declared schema would fill
    a missing column with nulls.
    """
    validate_tables(read_table(spark, data_dir, "reviews", declared=False), read_table(spark, data_dir, "item_meta", declared=False))
    return read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "item_meta")


def run_preparation(spark: SparkSession, reviews: DataFrame, item_meta: DataFrame, out_dir: str,
                    min_user: int = MIN_USER, min_item: int = MIN_ITEM, normalize: bool = True) -> PreparedTables:
    """Run the whole preparation and write every stage under ``out_dir``.

    Every table is written with overwrite, so a rerun replaces rather than
    appends. Writes: interim interactions and catalog, processed interactions
    and catalog, user and item dictionaries, the interaction matrix, the
    statistics (JSON) and the stage counts.
    """
    reviews, item_meta = validate_tables(reviews, item_meta)
    raw = reviews.select("user_id", F.col("parent_asin").alias("item_id"), "rating", F.col("timestamp").alias("ts"))
    complete = P.drop_missing_interactions(raw)
    # One scan of the reviews: the deduplicated table carries each pair's row
    # count, so the complete-review count is a sum over the materialised pairs.
    counted = cut_lineage(P.dedupe_interactions(complete, with_counts=True))
    n_complete = counted.agg(F.coalesce(F.sum("n_reviews"), F.lit(0))).first()[0]
    deduped = counted.drop("n_reviews")
    core = P.k_core(deduped, min_user, min_item, materialized=True)
    interim = P.normalize_ratings(core.core) if normalize else core.core
    catalog = P.restrict_catalog(P.dedupe_catalog(read_catalog(item_meta)), core.core)

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    interim = write(interim, "interim/interactions")
    catalog = write(catalog, "interim/catalog")
    users, items = P.id_dictionary(interim)
    users = write(users, "features/user_dictionary")
    items = write(items, "features/item_dictionary")
    processed = write(P.encode_ids(interim, users, items).select(
        "user_id", "item_id", "rating", "ts",
        *(["rating_normalized"] if normalize else []), "user_idx", "item_idx"), "processed/interactions")
    pcatalog = write(P.processed_catalog(catalog, items), "processed/catalog")
    matrix = write(P.interaction_matrix(processed), "features/matrix")
    S.dataset_stats(processed).coalesce(1).write.mode("overwrite").json(f"{out_dir}/features/stats")
    sizes = {
        "raw_reviews": reviews.count(),
        "raw_catalog": item_meta.count(),
        "complete_reviews": int(n_complete),
    }
    n_deduped = core.rows_before
    core_stats = processed.agg(F.count(F.lit(1)), F.countDistinct("user_id"), F.countDistinct("item_id")).first()
    sizes.update({
        "duplicates_removed": sizes["complete_reviews"] - n_deduped,
        "core_reviews": core_stats[0],
        "core_users": core_stats[1],
        "core_items": core_stats[2],
        "core_rounds": core.rounds,
        "catalog_items": catalog.count(),
    })
    counts = write(spark.createDataFrame(list(sizes.items()), "stage string, n bigint"), "reports/stage_counts")
    reported_core(spark, core, f"{out_dir}/reports")
    dictionary = P.dictionary_table(users, items)
    return PreparedTables(out_dir, processed, pcatalog, dictionary, matrix, counts, interim, catalog)


def load_prepared(spark: SparkSession, out_dir: str) -> PreparedTables:
    """Read the tables of an earlier preparation run."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")
    users, items = read("features/user_dictionary"), read("features/item_dictionary")
    return PreparedTables(out_dir, read("processed/interactions"), read("processed/catalog"),
                          P.dictionary_table(users, items), read("features/matrix"),
                          read("reports/stage_counts"), read("interim/interactions"), read("interim/catalog"))


def preparation_inputs(data_dir: str) -> list[str]:
    """The table files the preparation reads."""
    return [table_path(data_dir, "reviews"), table_path(data_dir, "item_meta")]


def _complete_runs(spark: SparkSession, out: str) -> int:
    """How many preparations under ``out`` ran to their end."""
    if not path_exists(spark, f"{out}/complete/_SUCCESS"):
        return 0
    return spark.read.parquet(f"{out}/complete").agg(F.max("run")).first()[0]


def _run_folder(out: str, run: int) -> str:
    return f"{out}/{'even' if run % 2 == 0 else 'odd'}"


def renew_prepared_tables(spark: SparkSession, data_dir: str) -> PreparedTables:
    """Prepare ``data_dir`` anew. Runs take turns between two folders, and readers
    change over when a run is complete, so a stopped one leaves the last tables whole."""
    out = job_dir(spark, "prepare", data_dir, preparation_inputs(data_dir))
    run = _complete_runs(spark, out) + 1
    tables = run_preparation(spark, *checked_inputs(spark, data_dir), _run_folder(out, run))
    spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{out}/complete")
    return tables


def prepared_tables(spark: SparkSession, data_dir: str) -> PreparedTables:
    """The prepared tables for ``data_dir``: those of the last complete run over the
    same files, otherwise prepared now."""
    out = job_dir(spark, "prepare", data_dir, preparation_inputs(data_dir))
    run = _complete_runs(spark, out)
    return load_prepared(spark, _run_folder(out, run)) if run else renew_prepared_tables(spark, data_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


# ---------------------------------------------------------------- queries

def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job, replacing the stage tables that later jobs
    read; return the processed interactions."""
    return renew_prepared_tables(spark, data_dir).interactions


def read_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews in the interaction shape; the catalog with its key renamed goes to the job's ``catalog`` table."""
    read_catalog(read_table(spark, data_dir, "item_meta")).write.mode("overwrite").parquet(
        f"{job_dir(spark, 'read_tables', data_dir)}/catalog")
    return read_interactions(read_table(spark, data_dir, "reviews"))


def validate_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of both tables after the column check."""
    reviews, meta = validate_tables(read_table(spark, data_dir, "reviews", declared=False),
                                    read_table(spark, data_dir, "item_meta", declared=False))
    return table_sizes(spark, {"reviews": reviews, "item_meta": meta})


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete reviews: user, item and a real rating present. Complete catalog rows go to the job's ``catalog`` table."""
    P.drop_missing_catalog(read_catalog(read_table(spark, data_dir, "item_meta"))).write.mode("overwrite").parquet(
        f"{job_dir(spark, 'drop_missing', data_dir)}/catalog")
    return _complete(spark, data_dir)


def dedupe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per user and item; the number of reviews removed goes to the job's ``removed`` table."""
    out = job_dir(spark, "dedupe_interactions", data_dir)
    P.dedupe_interactions(_complete(spark, data_dir), with_counts=True).write.mode("overwrite").parquet(f"{out}/interactions")
    rows = spark.read.parquet(f"{out}/interactions")
    rows.agg(F.coalesce(F.sum(F.col("n_reviews") - 1), F.lit(0)).alias("duplicates_removed")).write.mode("overwrite").parquet(f"{out}/removed")
    return rows.drop("n_reviews")


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_catalog(spark, data_dir)


def min_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.min_activity(cleaned_interactions(spark, data_dir), MIN_USER, MIN_ITEM)


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core; rows removed per round go to the job's ``core_rounds`` table."""
    return reported_core(spark, core_of(spark, data_dir), job_dir(spark, "k_core", data_dir))


def restrict_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.restrict_catalog(cleaned_catalog(spark, data_dir), core_of(spark, data_dir).core)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalize_ratings(core_of(spark, data_dir).core)


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_text(cleaned_catalog(spark, data_dir))


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_catalog(cleaned_catalog(spark, data_dir)).select("item_id", "combined_text")


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dictionaries, written as the job's ``users`` and ``items`` tables and read back."""
    out = job_dir(spark, "id_dictionary", data_dir)
    tables = []
    for name, table in zip(("users", "items"), P.id_dictionary(core_of(spark, data_dir).core)):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        tables.append(spark.read.parquet(f"{out}/{name}"))
    return P.dictionary_table(*tables)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    core = core_of(spark, data_dir).core
    users, items = P.id_dictionary(core)
    return P.encode_ids(core, users, items).select(
        "user_id", "item_id", "rating", "ts", "user_idx", "item_idx")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.interaction_matrix(prepared_tables(spark, data_dir).interactions)


def processed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir).catalog


def write_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stage to the job's own folder, where a rerun replaces the earlier
    tables, and return the processed interactions read back."""
    return run_preparation(spark, *checked_inputs(spark, data_dir), job_dir(spark, "stages", data_dir)).interactions


def feature_tables_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries as stored by the preparation job, reloaded from storage."""
    tables = prepared_tables(spark, data_dir)
    return load_prepared(spark, tables.root).dictionary


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir).stage_counts


# ---------------------------------------------------------------- SQL statements of the same results

def _core_rounds_sql(source: str, rounds: int = 12, min_user: int = MIN_USER, min_item: int = MIN_ITEM) -> str:
    parts, prev = [], source
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i}u AS MATERIALIZED (SELECT * FROM {prev} WHERE user_id IN "
            f"(SELECT user_id FROM {prev} GROUP BY user_id HAVING count(*) >= {min_user})),\n"
            f"r{i} AS MATERIALIZED (SELECT * FROM r{i}u WHERE item_id IN "
            f"(SELECT item_id FROM r{i}u GROUP BY item_id HAVING count(*) >= {min_item}))")
        prev = f"r{i}"
    return ",\n".join(parts) + f",\ncore AS MATERIALIZED (SELECT * FROM r{rounds})"


COMPLETE_REVIEWS_SQL = """
complete AS (
  SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts
  FROM reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
),
deduped AS MATERIALIZED (
  SELECT user_id, item_id, rating, ts FROM complete
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, rating) = 1
)"""

CORE_CTES_SQL = "WITH " + COMPLETE_REVIEWS_SQL + ",\n" + _core_rounds_sql("deduped")

CATALOG_CTES_SQL = """
catalog_flat AS (
  SELECT parent_asin AS item_id, title, rating_number, average_rating, price, categories, description,
         coalesce(title, '') AS f_title, '' AS f_brand,
         coalesce(array_to_string(categories, ' '), '') AS f_categories,
         coalesce(array_to_string(description, ' '), '') AS f_description
  FROM item_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
),
catalog_text AS (
  SELECT *, concat_ws(' ', nullif(f_title, ''), nullif(f_brand, ''), nullif(f_categories, ''),
                      nullif(f_description, '')) AS combined_text
  FROM catalog_flat
),
catalog AS MATERIALIZED (
  SELECT * FROM catalog_text
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rating_number DESC NULLS LAST, title,
          average_rating DESC NULLS LAST, price DESC NULLS LAST, combined_text) = 1
)"""

DICTIONARY_CTES_SQL = """
normalized AS MATERIALIZED (
  SELECT core.*, CASE WHEN b.hi > b.lo THEN (rating - b.lo) / (b.hi - b.lo) ELSE 1.0 END AS rating_normalized
  FROM core, (SELECT min(rating) AS lo, max(rating) AS hi FROM core) b
),
user_firsts AS (
  SELECT user_id, arg_min(item_id, (ts, item_id)) AS fi, min(ts) AS ft FROM core GROUP BY user_id
),
item_firsts AS (
  SELECT item_id, arg_min(user_id, (ts, user_id)) AS fu, min(ts) AS ft FROM core GROUP BY item_id
),
user_dict AS MATERIALIZED (
  SELECT user_id AS id, CAST(row_number() OVER (ORDER BY ft, fi, user_id) - 1 AS INTEGER) AS idx FROM user_firsts
),
item_dict AS MATERIALIZED (
  SELECT item_id AS id, CAST(row_number() OVER (ORDER BY ft, fu, item_id) - 1 AS INTEGER) AS idx FROM item_firsts
),
prepared AS MATERIALIZED (
  SELECT n.user_id, n.item_id, n.rating, n.ts, n.rating_normalized, u.idx AS user_idx, i.idx AS item_idx
  FROM normalized n JOIN user_dict u ON n.user_id = u.id JOIN item_dict i ON n.item_id = i.id
),
restricted AS MATERIALIZED (
  SELECT * FROM catalog WHERE item_id IN (SELECT item_id FROM core)
)"""

PREPARED_CTES_SQL = CORE_CTES_SQL + ",\n" + CATALOG_CTES_SQL + ",\n" + DICTIONARY_CTES_SQL

READ_TABLES_SQL = """
SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts, title, text, asin, helpful_vote, verified_purchase
FROM reviews"""

VALIDATE_TABLES_SQL = """
SELECT 'reviews' AS "table", count(*) AS n_rows, 10 AS n_columns FROM reviews
UNION ALL
SELECT 'item_meta', count(*), 12 FROM item_meta"""

DROP_MISSING_SQL = "WITH " + COMPLETE_REVIEWS_SQL + "\nSELECT * FROM complete"

DEDUPE_INTERACTIONS_SQL = "WITH " + COMPLETE_REVIEWS_SQL + "\nSELECT * FROM deduped"

DEDUPE_CATALOG_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT item_id, title, rating_number, average_rating, price, categories, description FROM catalog"""

MIN_ACTIVITY_SQL = "WITH " + COMPLETE_REVIEWS_SQL + ",\n" + _core_rounds_sql("deduped", rounds=1) + """
SELECT * FROM r1"""

K_CORE_SQL = CORE_CTES_SQL + "\nSELECT * FROM core"

RESTRICT_CATALOG_SQL = CORE_CTES_SQL + ",\n" + CATALOG_CTES_SQL + """
SELECT item_id, title, rating_number, average_rating, price, categories, description
FROM catalog WHERE item_id IN (SELECT item_id FROM core)"""

NORMALIZE_RATINGS_SQL = PREPARED_CTES_SQL + "\nSELECT user_id, item_id, rating, ts, rating_normalized FROM normalized"

FLATTEN_TEXT_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT item_id, 'title' AS field, f_title AS text FROM catalog
UNION ALL SELECT item_id, 'brand', f_brand FROM catalog
UNION ALL SELECT item_id, 'categories', f_categories FROM catalog
UNION ALL SELECT item_id, 'description', f_description FROM catalog"""

COMBINE_TEXT_SQL = "WITH " + CATALOG_CTES_SQL + "\nSELECT item_id, combined_text FROM catalog"

ID_DICTIONARY_SQL = PREPARED_CTES_SQL + """
SELECT 'user' AS entity, id, idx FROM user_dict UNION ALL SELECT 'item', id, idx FROM item_dict"""

ENCODE_IDS_SQL = PREPARED_CTES_SQL + "\nSELECT user_id, item_id, rating, ts, user_idx, item_idx FROM prepared"

PREPARE_DATASET_SQL = PREPARED_CTES_SQL + "\nSELECT * FROM prepared"

INTERACTION_MATRIX_SQL = PREPARED_CTES_SQL + """
SELECT user_idx, item_idx, sum(rating_normalized) AS value FROM prepared GROUP BY user_idx, item_idx"""

PROCESSED_CATALOG_SQL = PREPARED_CTES_SQL + """
SELECT r.item_id, d.idx AS item_idx, r.f_title AS title, r.f_brand AS brand, r.f_categories AS categories,
       r.f_description AS description, r.combined_text
FROM restricted r LEFT JOIN item_dict d ON r.item_id = d.id"""

STAGE_COUNTS_SQL = PREPARED_CTES_SQL + """,
round_sizes AS (
  SELECT 0 AS i, (SELECT count(*) FROM deduped) AS n
""" + "".join(f"  UNION ALL SELECT {i}, (SELECT count(*) FROM r{i})\n" for i in range(1, 13)) + """),
rounds AS (
  SELECT min(b.i) AS n FROM round_sizes a JOIN round_sizes b ON b.i = a.i + 1 WHERE a.n = b.n
)
SELECT 'raw_reviews' AS stage, (SELECT count(*) FROM reviews) AS n
UNION ALL SELECT 'raw_catalog', (SELECT count(*) FROM item_meta)
UNION ALL SELECT 'complete_reviews', (SELECT count(*) FROM complete)
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM complete) - (SELECT count(*) FROM deduped)
UNION ALL SELECT 'core_reviews', (SELECT count(*) FROM core)
UNION ALL SELECT 'core_users', (SELECT count(DISTINCT user_id) FROM core)
UNION ALL SELECT 'core_items', (SELECT count(DISTINCT item_id) FROM core)
UNION ALL SELECT 'core_rounds', (SELECT n FROM rounds)
UNION ALL SELECT 'catalog_items', (SELECT count(*) FROM restricted)"""
