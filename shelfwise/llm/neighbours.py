"""Nearest neighbours by learned partitions.

On a bounded sample, a graph joins each vector with its neighbours and is cut
into parts of equal size that keep neighbours together. A small classifier then
learns to tell from a vector alone in which parts its neighbours lie. It places
every vector in its most probable part, and sends each query to as many parts as
the sample shows to be needed. There all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# Vectors in the sample on which the partition is learned: at most 4096.
SAMPLE = 4096

# Share of the sample's true neighbours that the searched parts must hold.
TARGET_RECALL = 0.97

# Vectors and queries that one task compares at once.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


@dataclass
class Router:
    """Softmax classifier over parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights + self.bias


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product with each row, itself left out."""
    near = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), 512):
        products = vectors[start:start + 512] @ vectors.T
        products[np.arange(len(products)), np.arange(start, start + len(products))] = -np.inf
        near[start:start + 512] = np.argpartition(-products, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(near: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size.

    Each cut is spectral: values are averaged over neighbours until only the
    slowest difference is left, and the median splits them.
    """
    labels = np.zeros(len(near), np.int64)
    random = np.random.default_rng(0)
    while labels.max() + 1 < parts:
        values = random.standard_normal(len(near))
        same = labels[near] == labels[:, None]
        count = np.maximum(same.sum(axis=1), 1)
        sizes = np.bincount(labels)
        for _ in range(40):
            spread = np.where(same, values[near], 0).sum(axis=1) / count
            back = np.bincount(near[same], np.repeat(values, same.sum(axis=1)), len(near)) / np.maximum(np.bincount(near[same], minlength=len(near)), 1)
            values = values + spread + back
            values -= (np.bincount(labels, values) / sizes)[labels]
            values /= np.sqrt(np.bincount(labels, values**2) / sizes + 1e-300)[labels]
        order = np.lexsort((values, labels))
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        place = np.empty(len(near), np.int64)
        place[order] = np.arange(len(near))
        labels = 2 * labels + (place - first[labels] >= sizes[labels] // 2)
    return labels


def learn_router(vectors: np.ndarray, parts: int, k: int, recall: float = TARGET_RECALL) -> Router:
    """Fit the classifier on where each vector's neighbours lie, then choose the number of visits."""
    n, width = vectors.shape
    k = min(k, n - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((width, 1)), np.zeros(1), 1)
    near = neighbour_graph(vectors, k)
    labels = balanced_parts(near, parts)
    wanted = np.zeros((n, parts))
    np.add.at(wanted, (np.repeat(np.arange(n), k), labels[near].ravel()), 1 / (k + 1))
    wanted[np.arange(n), labels] += 1 / (k + 1)
    scale = np.sqrt((vectors**2).sum(axis=1).mean()) or 1.0
    unit = vectors / scale
    weights, bias, speed, drift = np.zeros((width, parts)), np.zeros(parts), np.zeros((width, parts)), np.zeros(parts)
    for _ in range(300):
        logits = unit @ weights + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        off = (chance / chance.sum(axis=1, keepdims=True) - wanted) / n
        speed, drift = 0.9 * speed + unit.T @ off + 1e-6 * weights, 0.9 * drift + off.sum(axis=0)
        weights, bias = weights - 10 * speed, bias - 10 * drift
    router = Router(weights / scale, bias, parts)
    scores = router.scores(vectors)
    home = scores.argmax(axis=1)
    visit = np.argsort(np.argsort(-scores, axis=1), axis=1)  # when a query comes to each part
    found = np.cumsum(np.bincount(np.take_along_axis(visit, home[near], axis=1).ravel(), minlength=parts)) / near.size
    router.probes = int(np.searchsorted(found, recall) + 1)
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def nearest_neighbours(df: DataFrame, k: int = 20, query_every: int = 20, part_rows: int = 2048, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Queries are the rows whose id is divisible by ``query_every``; candidates are
    all rows but the query's own. Nearness is the inner product in double
    precision; ties go to the smaller id. Vectors that are null, all zero or
    hold a null or non-finite number take no part, nor do those of another length
    than most or without an id. Of repeated ids, the smallest vector counts.
    A query always visits parts with at least ``k`` other vectors if there are
    so many; an empty table gives no rows.
    """
    spark = df.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(df.filter(F.col(id_col).isNotNull() & fit).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.filter(F.size("vector") == lengths["width"]), lengths["count"]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    parts = 1 << max(0, min(total // part_rows, SAMPLE // 32).bit_length() - 1)
    router = learn_router(_matrix(sample), parts, k)
    sent = spark.sparkContext.broadcast(router)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = sent.value.scores(_matrix(batch.column(1))).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32))], ["id", "vector", "part"])

    placed = stored(rows.mapInArrow(place, "id long, vector array<double>, part int"), "placed-vectors")
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for part, n in placed.groupBy("part").count().collect():  # one row a part
        sizes[part] = n
    blocks = -(-sizes // BLOCK_VECTORS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-sent.value.scores(_matrix(batch.column(1))), axis=1, kind="stable")
            enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
            visits = [o[:max(n, sent.value.probes)].tolist() for o, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))], ["id", "vector", "parts"])

    def compare(_: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, names = vectors["id"].to_numpy(), queries["id"].to_numpy()
        if not len(ids) or not len(names):
            return found_schema.empty_table()
        wanted, held = (_matrix(t["vector"].combine_chunks()) for t in (queries, vectors))
        out_ids, out_scores = [], []
        for start in range(0, len(names), 128):
            products = wanted[start:start + 128] @ held.T
            products[names[start:start + 128, None] == ids] = -np.inf
            top = min(k, len(ids))
            least = -np.partition(-products, top - 1, axis=1)[:, top - 1]
            for row, query, floor in zip(products, wanted[start:], least):
                # The product of matrices may round equal vectors differently; sums of each row do not.
                near = np.flatnonzero((row >= floor - 1e-9 * (1 + abs(floor))) & (row > -np.inf)) if floor > -np.inf else np.flatnonzero(row > -np.inf)
                exact = (held[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                out_ids.append(ids[near][best])
                out_scores.append(exact[best])
        ends = pa.array(np.cumsum([0, *map(len, out_ids)]).astype(np.int32))
        near = pa.StructArray.from_arrays([pa.array(-np.concatenate(out_scores)), pa.array(np.concatenate(out_ids))], ["less", "id"])
        return pa.table([pa.array(names), pa.ListArray.from_arrays(ends, near)], schema=found_schema)

    found_schema = pa.schema([("query_id", pa.int64()), ("near", pa.list_(pa.struct([("less", pa.float64()), ("id", pa.int64())])))])
    # A part with many vectors is compared in blocks; so are many queries.
    query_blocks = max(1, total // query_every // BLOCK_QUERIES)
    some = F.sequence(F.lit(0), F.lit(query_blocks - 1))
    per_part = F.array(*[F.lit(int(max(b, 1))) for b in blocks])
    own_blocks = F.element_at(per_part, F.col("part") + 1)
    queries = (placed.filter(F.col("id") % query_every == 0).select("id", "vector").mapInArrow(route, "id long, vector array<double>, parts array<int>")
               .select("id", "vector", F.explode("parts").alias("part"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("q"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), own_blocks - 1))))
    vectors = placed.withColumn("block", F.pmod(F.xxhash64("id"), own_blocks).cast("int")).withColumn("q", F.explode(some))
    keys = ("part", "block", "q")
    found = queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(compare, "query_id long, near array<struct<less:double,id:long>>")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return best.select("query_id", F.posexplode("near").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.less")).alias("score"))
