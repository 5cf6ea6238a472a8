"""Approximate profiles for very large review tables: distinct counts, activity
quantiles, heavy items and nearest items in factor space."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import score_key, top_k_per_key
from .blocks import EPS, PAIRS_AT_ONCE, Scorer, blocked_top_k, top_rows
from .factors import as_candidates, as_queries

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy parameter of the percentile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Vectors of one bucket that a task compares; with more vectors than this, buckets are split.
BUCKET_ROWS = 1 << 16


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct users and items."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_users"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).cast("double").alias("approx_items"),
    )


def activity_quantiles(rows: DataFrame, key: str = "user_id", ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """``(p, value)``: approximate quantiles of rows per ``key`` from a
    mergeable percentile sketch; no rows give no rows."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    q = counts.agg(F.percentile_approx("c", list(ps), QUANTILE_ACCURACY).alias("q"), F.count(F.lit(1)).alias("n"))
    return q.filter(F.col("n") > 0).select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))


def heavy_items(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    Counting is one map-side combined aggregation: each task ships at most one
    partial count per item it saw, so even an item holding a third of all rows
    costs a single row per task in the shuffle. The counts are exact, which is
    within any error bound.
    """
    n = rows.count()
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    return counts.filter(F.col("c") >= F.lit(share * n)).select("item_id", F.col("c").cast("double").alias("est_count"))


def _hyperplanes(width: int, tables: int, bits: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((tables, bits, width))


def _signature_function(id_col: str, planes: np.ndarray):
    """Per Arrow batch: one projection of all vectors on all hyperplanes, then
    one ``bits``-bit signature per table and vector."""
    tables, bits, _ = planes.shape
    flat = planes.reshape(tables * bits, -1).T
    weights = (1 << np.arange(bits)).astype(np.int64)

    def sign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
            above = (vecs @ flat > 0).reshape(len(pdf), tables, bits)
            sigs = (above * weights).sum(axis=2)
            n = len(pdf)
            yield pd.DataFrame({
                id_col: np.repeat(pdf[id_col].to_numpy(object), tables),
                "features": np.repeat(pdf["features"].to_numpy(object), tables),
                "t": np.tile(np.arange(tables, dtype=np.int32), n),
                "s": sigs.reshape(-1).astype(np.int32)})
    return sign


def _bucket_function(id_col: str, k: int):
    """The ``k`` nearest other vectors of each query among those of one bucket."""
    def nearest(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, object), np.zeros(0, object), np.zeros(0))]
        if len(asked) and len(others):
            others = others.sort_values(id_col, kind="stable")
            ids = others[id_col].to_numpy(object)
            vecs = np.vstack(others["features"]).astype(np.float64)
            lengths = np.linalg.norm(vecs, axis=1)
            step = max(1, PAIRS_AT_ONCE // len(ids))
            for at in range(0, len(asked), step):
                some = asked.iloc[at:at + step]
                names, qv = some["query_id"].to_numpy(object), np.vstack(some["features"]).astype(np.float64)
                scores = qv @ vecs.T / (np.linalg.norm(qv, axis=1)[:, None] * lengths + EPS)
                rows, cols, _ = top_rows(scores, names[:, None] == ids, k)
                found.append((names[rows], ids[cols], scores[rows, cols]))
        queries, near, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({"query_id": pd.Series(queries, dtype=object), id_col: pd.Series(near, dtype=object), "score": scores})
    return nearest


def lsh_similar(query_ids: DataFrame, vectors: DataFrame, id_col: str, k: int = 10, tables: int = 12,
                bits: int = 6, seed: int = 7) -> DataFrame:
    """Approximate cosine neighbours by random-hyperplane hashing.

    Every vector gets one ``bits``-bit signature per table (signs of its
    projections on random hyperplanes); candidates of a query are the vectors
    sharing a signature with it in any table, scored exactly, best ``k`` kept.
    Vectors travel once for each table and are compared inside their bucket,
    which gives out ``k`` rows a query and never its pairs. Queries left with fewer than ``k`` candidates are answered by
    the exact blocked search, so every query with enough rows returns ``k``.
    Returns ``(query_id, rank, id, score)``.
    """
    first = vectors.select(F.size("features")).first()
    width = int(first[0]) if first else 0
    planes = _hyperplanes(width, tables, bits, seed)
    hashed = vectors.select(id_col, "features").mapInPandas(
        _signature_function(id_col, planes), f"{id_col} string, features array<float>, t int, s int")
    parts = -(-vectors.count() // BUCKET_ROWS) or 1
    queries = hashed.join(query_ids.select(F.col("query_id").alias(id_col)).distinct(), id_col).select(
        F.col(id_col).alias("query_id"), "features", "t", "s")
    asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Both sides take columns from the same table, so that each needs its own names for them.
    others = hashed.select(*(F.col(c).alias(c) for c in hashed.columns),
                           F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("part"))
    keys = ("t", "s", "part")
    scored = asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(
        _bucket_function(id_col, k), f"query_id string, {id_col} string, score double")
    # A pair that meets in several tables has one score, up to the order of its sums.
    scored = scored.groupBy("query_id", id_col).agg(F.max("score").alias("score"))
    top = top_k_per_key(scored, ["query_id"], [score_key("score").desc(), F.col(id_col).asc()], k)
    enough = top.groupBy("query_id").agg(F.count(F.lit(1)).alias("m")).filter(F.col("m") >= k).select("query_id")
    short = queries.select("query_id").distinct().join(enough, "query_id", "left_anti")
    exact_q = vectors.join(short.select(F.col("query_id").alias(id_col)), id_col)
    exact = blocked_top_k(as_queries(exact_q, id_col), as_candidates(vectors, id_col), k,
                          Scorer("cosine", exclude_self=True)).select(
        F.col("qid").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("cid").alias(id_col), "score")
    return top.join(enough, "query_id").select("query_id", F.col("rank").cast("int"), id_col, "score").unionByName(
        exact)
