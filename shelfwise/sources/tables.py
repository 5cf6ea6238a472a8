"""Declared schemas of the shop's tables and readers for them.

Reading with a declared schema (rather than whatever a file happens to carry)
keeps every job on one schema: a file with a missing or retyped column fails
at read time instead of producing silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_IMAGE = T.StructType([
    T.StructField("attachment_type", T.StringType()),
    T.StructField("large_image_url", T.StringType()),
    T.StructField("medium_image_url", T.StringType()),
    T.StructField("small_image_url", T.StringType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(REVIEW_IMAGE)),
    T.StructField("asin", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

CATALOG_IMAGE = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("large", T.StringType()),
    T.StructField("thumb", T.StringType()),
    T.StructField("hi_res", T.StringType()),
])

ITEM_META_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("price", T.DoubleType()),
    T.StructField("images", T.ArrayType(CATALOG_IMAGE)),
    T.StructField("store", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("details", T.StringType()),
])

REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("top_k", T.LongType()),
])


def vectors_schema(id_col: str) -> T.StructType:
    """Schema of a saved factor table keyed by ``id_col``."""
    return T.StructType([
        T.StructField(id_col, T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.DoubleType()),
    ])


STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "item_meta": ITEM_META_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "item_vectors": vectors_schema("item_id"),
    "user_vectors": vectors_schema("user_id"),
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table of ``data_dir``; with ``declared``, under its declared schema."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_interactions(reviews: DataFrame) -> DataFrame:
    """Raw reviews in the interaction shape.

    ``parent_asin`` becomes ``item_id`` and ``timestamp`` becomes ``ts``; the
    other review columns pass through unchanged. Rows are not filtered.
    """
    return reviews.select(
        "user_id",
        F.col("parent_asin").alias("item_id"),
        "rating",
        F.col("timestamp").alias("ts"),
        "title",
        "text",
        "asin",
        "helpful_vote",
        "verified_purchase",
    )


def read_catalog(item_meta: DataFrame) -> DataFrame:
    """The raw catalog with its key renamed to ``item_id``."""
    return item_meta.withColumnRenamed("parent_asin", "item_id")


REQUIRED_REVIEW_COLUMNS = ("user_id", "parent_asin", "rating", "timestamp")
REQUIRED_CATALOG_COLUMNS = ("parent_asin", "title")


def validate_tables(reviews: DataFrame, item_meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check that both tables carry the columns the jobs need.

    Only names are checked, reviews first. Raises ``ValueError`` naming the
    missing columns; otherwise returns both tables unchanged.
    """
    for name, df, required in (("reviews", reviews, REQUIRED_REVIEW_COLUMNS),
                               ("item_meta", item_meta, REQUIRED_CATALOG_COLUMNS)):
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"{name} is missing required columns: {', '.join(missing)}")
    return reviews, item_meta


def table_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count (repeats and nulls included) and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
