"""Profiling queries over the prepared interactions.

Each query function takes ``(spark, data_dir)``; the ``*_SQL`` constants state
the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stats as S
from ..session import fresh_dir
from .preparation import PREPARED_CTES_SQL, prepared_tables


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_tables(spark, data_dir).interactions


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dataset_stats(_prepared(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rating_distribution(_prepared(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activity_histogram(_prepared(spark, data_dir), "user_id")


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activity_histogram(_prepared(spark, data_dir), "item_id")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_popularity(_prepared(spark, data_dir), 20)


def eda_report(prepared: DataFrame) -> DataFrame:
    """One report table ``(section, label, value)`` of statistics, rating
    distribution and both activity histograms. Counts are doubles."""
    stats = S.dataset_stats(prepared)
    stat_rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("label"), F.col(name).cast("double").alias("value")) for name in S.STAT_NAMES
    ])).alias("s")).select(F.lit("stats").alias("section"), "s.label", "s.value")
    ratings = S.rating_distribution(prepared).select(
        F.lit("rating").alias("section"), F.format_string("%.1f", F.col("rating")).alias("label"),
        F.col("n").cast("double").alias("value"))
    parts = [stat_rows, ratings]
    for section, key in (("user_activity", "user_id"), ("item_activity", "item_id")):
        parts.append(S.activity_histogram(prepared, key).select(
            F.lit(section).alias("section"), F.col("bin").cast("string").alias("label"),
            F.col("n").cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile report table and return it read back."""
    path = fresh_dir(spark, "eda_profile")
    eda_report(_prepared(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DATASET_STATS_SQL = PREPARED_CTES_SQL + """
SELECT count(*) AS total_interactions, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT item_id) AS unique_products,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) ELSE 0 END
         AS average_interactions_per_user,
       CASE WHEN count(DISTINCT item_id) > 0 THEN count(*) / count(DISTINCT item_id) ELSE 0 END
         AS average_interactions_per_item,
       avg(rating) AS average_rating,
       CASE WHEN count(*) > 0 THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) ELSE 0 END
         AS dataset_sparsity,
       CASE WHEN count(*) > 0 THEN count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) ELSE 1 END
         AS dataset_density
FROM prepared"""

RATING_DISTRIBUTION_SQL = PREPARED_CTES_SQL + "\nSELECT rating, count(*) AS n FROM prepared GROUP BY rating"


def _histogram_sql(key: str) -> str:
    return PREPARED_CTES_SQL + f""",
counts AS (SELECT {key}, count(*) AS c FROM prepared GROUP BY {key}),
b AS (SELECT min(c) AS lo, max(c) AS hi FROM counts),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(50, (50 * (c - lo)) // (hi - lo) + 1) END AS bin, count(*) AS n
  FROM counts, b GROUP BY ALL
),
frame AS (
  SELECT unnest(range(1, CASE WHEN hi = lo THEN 2 ELSE 51 END)) AS bin, lo, hi FROM b WHERE lo IS NOT NULL
)
SELECT CAST(f.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (f.bin - 1) * (hi - lo) / 50 END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + f.bin * (hi - lo) / 50 END AS upper,
       coalesce(n, 0) AS n
FROM frame f LEFT JOIN binned USING (bin)"""


USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id")
ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("item_id")

ITEM_POPULARITY_SQL = PREPARED_CTES_SQL + """,
item_counts AS (SELECT item_id, count(*) AS n FROM prepared GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM item_counts ORDER BY n DESC, item_id LIMIT 20"""


def _histogram_rows_sql(key: str, section: str) -> str:
    return f"""
SELECT '{section}' AS section, CAST(bin AS VARCHAR) AS label, CAST(n AS DOUBLE) AS value FROM (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(50, (50 * (c - lo)) // (hi - lo) + 1) END AS bin, count(*) AS n
  FROM (SELECT {key}, count(*) AS c FROM prepared GROUP BY {key}),
       (SELECT min(c) AS lo, max(c) AS hi FROM (SELECT {key}, count(*) AS c FROM prepared GROUP BY {key}))
  GROUP BY ALL
  UNION ALL
  SELECT unnest(range(1, CASE WHEN hi = lo THEN 2 ELSE 51 END)) AS bin, 0 AS n
  FROM (SELECT min(c) AS lo, max(c) AS hi FROM (SELECT {key}, count(*) AS c FROM prepared GROUP BY {key}))
  WHERE lo IS NOT NULL
)"""


EDA_PROFILE_SQL = PREPARED_CTES_SQL + """,
stats AS (
  SELECT count(*) AS total_interactions, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT item_id) AS unique_products,
         CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) ELSE 0 END
           AS average_interactions_per_user,
         CASE WHEN count(DISTINCT item_id) > 0 THEN count(*) / count(DISTINCT item_id) ELSE 0 END
           AS average_interactions_per_item,
         avg(rating) AS average_rating,
         CASE WHEN count(*) > 0 THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) ELSE 0 END
           AS dataset_sparsity,
         CASE WHEN count(*) > 0 THEN count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) ELSE 1 END
           AS dataset_density
  FROM prepared
),
user_bins AS (""" + _histogram_rows_sql("user_id", "user_activity") + """),
item_bins AS (""" + _histogram_rows_sql("item_id", "item_activity") + """)
SELECT 'stats' AS section, name AS label, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT (SELECT CAST(total_interactions AS DOUBLE) AS total_interactions, CAST(unique_users AS DOUBLE) AS unique_users,
                  CAST(unique_products AS DOUBLE) AS unique_products,
                  CAST(average_interactions_per_user AS DOUBLE) AS average_interactions_per_user,
                  CAST(average_interactions_per_item AS DOUBLE) AS average_interactions_per_item,
                  CAST(average_rating AS DOUBLE) AS average_rating, CAST(dataset_sparsity AS DOUBLE) AS dataset_sparsity,
                  CAST(dataset_density AS DOUBLE) AS dataset_density FROM stats)
  ON COLUMNS(*) INTO NAME name VALUE value)
UNION ALL
SELECT 'rating', printf('%.1f', rating), CAST(count(*) AS DOUBLE) FROM prepared GROUP BY rating
UNION ALL
SELECT section, label, sum(value) FROM user_bins GROUP BY section, label
UNION ALL
SELECT section, label, sum(value) FROM item_bins GROUP BY section, label"""
