"""Ranking, numbering, sampling and membership building blocks.

All of them stay inside the DataFrame API so that Catalyst can prune columns,
push filters and keep the work in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Scores are compared after rounding to this many decimal places, so that
# products summed in a different order by another engine rank the same way.
SCORE_DECIMALS = 9

# Largest key set that is shipped to every task instead of shuffling the big
# side. The size is checked with a count before the broadcast is chosen.
BROADCAST_KEY_ROWS = 2_000_000

# Number of salt buckets used to spread one hot key of a shuffled join.
JOIN_SALT_BUCKETS = 16


def score_key(score: str | Column) -> Column:
    """The rounded score that ranking sorts on."""
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, SCORE_DECIMALS)


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each key group, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle (WindowGroupLimit), so a hot key sends at most ``k`` rows per map
    task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 32-bit pseudo-random value fixed by ``seed`` and the row's key columns.

    The first 8 hex digits of an MD5 over the seed and the keys: independent of
    partitioning and row order, and reproducible outside Spark.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")).cast("string")
                                 for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("\u001f", *parts)), 1, 8), 16, 10).cast("long")


def global_index(df: DataFrame, order: Sequence[str], index_col: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """Number all rows 0..n-1 in ``order`` without funnelling them through one task.

    ``order`` must make rows unique. Rows are range-partitioned on the order
    columns and sorted within partitions; the sorted table is checkpointed so
    that the per-partition row counts and the rows themselves come from one and
    the same materialisation. Each row's index is its partition's offset (a
    running sum over the, at most a few thousand, partition counts) plus its
    position inside the partition.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + local)
        .drop("_pid", "_mid", "_off")
    )


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str] | str, how: str = "left_semi",
                  max_keys: int | None = None) -> DataFrame:
    """``df`` rows whose key is (``left_semi``) or is not (``left_anti``) in ``keys``.

    When the key set is small (checked by counting it) it is broadcast and the
    big side is never shuffled. Otherwise both sides are shuffled on the key
    plus a salt: each row of ``df`` gets one of ``JOIN_SALT_BUCKETS`` salts and
    every key row is repeated once per salt, so a key holding a third of all
    rows is spread over many tasks instead of one. A caller that knows an upper
    bound on the number of keys passes it as ``max_keys`` and saves the count.
    """
    on = [on] if isinstance(on, str) else list(on)
    columns = df.columns
    keys = keys.select(*on).distinct()
    bound = max_keys if max_keys is not None and max_keys <= BROADCAST_KEY_ROWS else keys.count()
    if bound <= BROADCAST_KEY_ROWS:
        return df.join(F.broadcast(keys), on, how).select(*columns)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(JOIN_SALT_BUCKETS))
    salted_keys = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(JOIN_SALT_BUCKETS - 1).cast("long"))))
    return df.withColumn("_salt", salt).join(salted_keys, on + ["_salt"], how).select(*columns)


def index_within_groups(df: DataFrame, group: str, order: Sequence[str], index_col: str = "position",
                        num_partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` 1..n in ``order``, splitting big groups.

    A window per group would sort a group holding a third of all rows in one
    task. Here rows are range-partitioned on ``(group, order...)``, so a big
    group spans several partitions; each row's position inside its partition
    comes from the sorted partition, and each (partition, group) piece gets the
    count of the group's rows in earlier partitions as its offset (a running sum
    over one row per piece). ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ordered = cut_lineage(
        df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))
    pieces = ordered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = pieces.select(
        "_pid", group, "_first",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ordered.join(offsets, ["_pid", group]).withColumn(
        index_col, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_mid", "_first", "_off")
