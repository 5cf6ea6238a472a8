"""Profiles of the prepared interactions: headline statistics, distributions,
activity histograms and the popularity ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_index

STAT_NAMES = (
    "total_interactions", "unique_users", "unique_products", "average_interactions_per_user",
    "average_interactions_per_item", "average_rating", "dataset_sparsity", "dataset_density",
)


def dataset_stats(prepared: DataFrame) -> DataFrame:
    """One row of headline statistics.

    Sparsity is 1 - n / (users * items) and density its complement. With no
    rows the counts and averages are 0, sparsity 0, density 1 and the mean
    rating null.
    """
    base = prepared.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("u"),
        F.countDistinct("item_id").alias("i"),
        F.avg("rating").alias("r"),
    )
    n, u, i = F.col("n").cast("double"), F.col("u").cast("double"), F.col("i").cast("double")
    sparsity = F.when((u > 0) & (i > 0), F.lit(1.0) - n / (u * i)).otherwise(F.lit(0.0))
    return base.select(
        F.col("n").cast("long").alias("total_interactions"),
        F.col("u").cast("long").alias("unique_users"),
        F.col("i").cast("long").alias("unique_products"),
        F.when(u > 0, n / u).otherwise(F.lit(0.0)).alias("average_interactions_per_user"),
        F.when(i > 0, n / i).otherwise(F.lit(0.0)).alias("average_interactions_per_item"),
        F.col("r").cast("double").alias("average_rating"),
        sparsity.alias("dataset_sparsity"),
        (F.lit(1.0) - sparsity).alias("dataset_density"),
    )


def rating_distribution(prepared: DataFrame) -> DataFrame:
    """Rows per distinct rating value."""
    return prepared.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def activity_histogram(prepared: DataFrame, key: str, bins: int = 50) -> DataFrame:
    """Histogram of rows per ``key`` in ``bins`` equal-width bins, empty bins included.

    A key with count c falls in bin min(bins, floor(bins * (c - lo) / (hi - lo)) + 1),
    computed in exact integer arithmetic. All counts equal gives one bin with
    lower = upper = lo; no rows give no bins. Only the two bounds reach the
    driver; the bin frame is a tiny generated table joined to the bin counts.
    """
    spark = prepared.sparkSession
    counts = prepared.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    lo, hi = counts.agg(F.min("c"), F.max("c")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    span = hi - lo
    if span == 0:
        return counts.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(lo)).alias("upper"), "n")
    binned = counts.select(
        F.least(F.lit(bins).cast("long"), F.expr(f"((c - {int(lo)}) * {int(bins)}) div {int(span)}") + 1)
        .cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(binned, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(span)) / F.lit(float(bins))).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(float(span)) / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def item_popularity(prepared: DataFrame, n: int | None = 20) -> DataFrame:
    """Items by row count descending, ties by id; the first ``n`` with rank 1..n.

    With ``n`` set, a global top-n (partial top-n per task, then one merge of
    n rows per task). With ``n`` None, every item is ranked, numbered without a
    single-task window.
    """
    counts = prepared.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    if n is not None:
        top = counts.orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(n)
        return top.select(
            F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("item_id").asc())).cast("int").alias("rank"),
            "item_id", "n")
    ranked = global_index(counts.withColumn("_neg", -F.col("n")), ["_neg", "item_id"], "_i")
    return ranked.select((F.col("_i") + 1).cast("int").alias("rank"), "item_id", "n")
