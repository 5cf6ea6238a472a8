"""Structured Streaming jobs over the review change feed.

``ingest`` reads the feed as a stream under its declared schema and writes valid
rows and quarantined rows (with their reason) to two tables. Deliveries that an
earlier batch wrote are dropped however late they repeat, and a row is kept
however late it arrives. Every batch writes under its own number, so a stopped
and restarted ingest neither loses nor doubles a row. The downstream monitors read the ingested tables as streams:

* ``item_popularity``: daily counts per item by event time, with a 14-day
  lateness bound on the state.
* ``late_arrivals``: rows, late rows and the largest delay per arrival day.
* ``new_user_activity``: reviewing activity of users the factor model lacks.

Aggregating monitors run in update mode; each micro-batch's updated rows are
written under their batch id (a replayed batch overwrites its own folder), and
the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.feed import with_reason
from ..session import cut_lineage, path_exists
from ..sources.tables import REVIEW_FEED_SCHEMA

LATENESS_DAYS = 14


def utc_day_of_millis(millis: Column) -> Column:
    """The UTC calendar day of a time in milliseconds since 1970, whatever the
    session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every file available under ``source`` into ``out_dir/reviews`` and
    ``out_dir/quarantine``; resumes from ``out_dir/_checkpoints``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"/batch_id={batch_id}/"
        new = batch.dropDuplicates(["feed_seq"])
        for table in ("reviews", "quarantine"):
            if path_exists(spark, f"{out_dir}/{table}"):
                # A batch that runs again after a stop replaces its own rows, so these do not count as written.
                written = _written(spark, out_dir, table).filter(~F.col("_metadata.file_path").contains(own))
                new = new.join(written.select("feed_seq"), new["feed_seq"].eqNullSafe(written["feed_seq"]), "left_anti")
        checked = cut_lineage(with_reason(new))
        checked.filter("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/reviews{own}")
        checked.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/quarantine{own}")

    _run(feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest").trigger(availableNow=True).start())


def _schema(table: str) -> T.StructType:
    reason = [T.StructField("reason", T.StringType())] if table == "quarantine" else []
    return T.StructType(REVIEW_FEED_SCHEMA.fields + reason)


def _written(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.schema(_schema(table)).option("recursiveFileLookup", "true").parquet(f"{out_dir}/{table}")


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All valid rows so far; none before the first batch."""
    if not path_exists(spark, f"{out_dir}/reviews"):
        return spark.createDataFrame([], REVIEW_FEED_SCHEMA)
    return _written(spark, out_dir, "reviews")


def _ingested_stream(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.readStream.schema(_schema(table)).option("recursiveFileLookup", "true").parquet(f"{out_dir}/{table}")


def _log_updates(updates: DataFrame, log_dir: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    _run(updates.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest(spark: SparkSession, log_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of each key: its row from the latest batch that updated it."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(log_dir)
    cols = [c.split()[0] for c in schema.split(", ")]
    values = [c for c in cols if c not in keys]
    return log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def item_popularity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily counts of valid upserts per item by event time; rows arriving more
    than 14 days after their event are not counted."""
    rows = _ingested_stream(spark, out_dir, "reviews").filter(F.col("op") == "upsert")
    event = F.timestamp_millis(F.col("timestamp"))
    counted = (
        rows.withColumn("event_time", event)
        .filter(F.col("arrived_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS"))
        .withWatermark("event_time", f"{LATENESS_DAYS} days")
        .groupBy("parent_asin", utc_day_of_millis(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _log_updates(counted, f"{out_dir}/item_popularity", f"{out_dir}/_checkpoints/item_popularity")
    return latest(spark, f"{out_dir}/item_popularity", ["parent_asin", "day"], "parent_asin string, day date, n bigint")


def late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per UTC arrival day: rows received (valid or not, each feed_seq once),
    rows more than a day late, and the largest delay in seconds."""
    cols = ["feed_seq", "arrived_at", "timestamp"]
    rows = _ingested_stream(spark, out_dir, "reviews").select(*cols).unionByName(
        _ingested_stream(spark, out_dir, "quarantine").select(*cols))
    delay = (F.unix_micros(F.col("arrived_at")) - F.col("timestamp") * 1000) / F.lit(1_000_000.0)
    per_day = (
        rows.withColumn("delay", delay)
        .withWatermark("arrived_at", "1 day")
        .groupBy(utc_day_of_timestamp(F.col("arrived_at")).alias("arrival_day"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.sum(F.when(F.col("delay") > 86_400, 1).otherwise(0)).cast("long").alias("n_late"),
             F.max("delay").alias("max_delay_seconds"))
    )
    _log_updates(per_day, f"{out_dir}/late_arrivals", f"{out_dir}/_checkpoints/late_arrivals")
    return latest(spark, f"{out_dir}/late_arrivals", ["arrival_day"],
                  "arrival_day date, n_rows bigint, n_late bigint, max_delay_seconds double")


def new_user_activity(spark: SparkSession, out_dir: str, known_users: DataFrame) -> DataFrame:
    """Users without factors, with the number of distinct items they reviewed
    (valid upserts) and their first arrival.

    Each micro-batch appends its (user, item, first arrival) rows for unknown
    users, joined against the static table of known users; the totals are one
    aggregation over that log.
    """
    rows = _ingested_stream(spark, out_dir, "reviews").filter(F.col("op") == "upsert")
    unknown = rows.join(known_users.select("user_id"), "user_id", "left_anti")
    firsts = unknown.select("user_id", "parent_asin", "arrived_at")
    log_dir = f"{out_dir}/new_user_activity"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("user_id", "parent_asin").agg(F.min("arrived_at").alias("arrived_at")).write.mode(
            "overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    _run(firsts.writeStream.outputMode("append").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/new_user_activity").trigger(availableNow=True).start())
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], "user_id string, n_items bigint, first_arrived_at timestamp")
    log = spark.read.parquet(log_dir)
    return log.groupBy("user_id").agg(F.countDistinct("parent_asin").alias("n_items"),
                                      F.min("arrived_at").alias("first_arrived_at"))
