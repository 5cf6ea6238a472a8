"""Document fingerprints from closed syncmers.

A stretch of ``K`` characters is chosen if the smallest hash of the ``S``-character
strings inside it lies at its beginning or end. That depends on the stretch
alone, so equal passages give equal anchors whatever stands around them, and at
least one anchor begins in any ``K - S`` characters. A fingerprint also covers
the stretches that reach over the text's ends, so that texts too short to share
a whole stretch still share the anchors of a common beginning or end. Two
fingerprints are compared by the longest run of anchors that both hold in the
same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

K = 12
S = 4

# Anchors of one text that are compared at once with all of the other.
BLOCK_ANCHORS = 1 << 13

_ODD = 0x9E3779B97F4A7C15


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _strings(codes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every string of ``size`` characters, by halves."""
    if size == 1:
        return codes
    half = size // 2
    parts = _strings(codes, half)
    whole = parts[:-half] * np.uint64(pow(_ODD, half, 1 << 64)) + parts[half:]
    return whole[:-1] * np.uint64(_ODD) + codes[size - 1:] if size % 2 else whole


def syncmers(text: str, k: int = K, s: int = S, beyond: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers of ``text``.

    Stretches may reach ``beyond`` characters over either end. What lies there
    has the smallest hash, so that stretches with ``s`` of it are all chosen. A
    text shorter than ``k`` has else one anchor, its whole; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    if beyond:
        edge = np.zeros(beyond, np.uint64)
        codes = np.concatenate([edge, codes, edge])
    if len(codes) < k:
        return np.zeros(1, np.int64), (_spread(_strings(codes, len(codes))) >> np.uint64(32)).astype(np.uint32)
    inner = _spread(_strings(codes, s))
    window, low, have = k - s + 1, inner, 1
    while have < window:  # smallest inner hash of each stretch
        step = min(have, window - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    at = np.flatnonzero((inner[:len(low)] == low) | (inner[window - 1:] == low))
    if not len(at):
        at = np.zeros(1, np.int64)
    return at - beyond, (_spread(_strings(codes, k)[at]) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """The anchors' hashes in text order, eight hexadecimal digits each."""
    return syncmers(text, beyond=K - 1)[1].astype(">u4").tobytes().hex()


def _common(one: list[int], other: list[int]) -> int:
    """Length of the longest sequence that both lists hold in order.

    Works on a column of the usual table at a time, one bit for each entry of a
    block of ``other``; carries take the result from block to block.
    """
    carries, length = [0] * len(one), 0
    for start in range(0, len(other), BLOCK_ANCHORS):
        block = other[start:start + BLOCK_ANCHORS]
        places: dict[int, int] = {}
        for i, anchor in enumerate(block):
            places[anchor] = places.get(anchor, 0) | 1 << i
        free = full = (1 << len(block)) - 1
        for i, anchor in enumerate(one):
            met = free & places.get(anchor, 0)
            moved = free + met + carries[i]
            carries[i] = moved >> len(block)
            free = (moved | (free - met)) & full
        length += len(block) - free.bit_count()
    return length


def _same(one: np.ndarray, other: np.ndarray) -> int:
    """How many entries are equal before the first that differs."""
    size = min(len(one), len(other))
    differ = one[:size] != other[:size]
    return int(differ.argmax()) if differ.any() else size


def likeness(one: str, other: str) -> float:
    """Share of the anchors (0 to 1) in the longest sequence common to both in order."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4").astype(np.uint32) for x in (one, other))
    total = len(a) + len(b)
    # Equal beginnings and ends belong to a longest sequence; anchors of one text alone to none.
    first = _same(a, b)
    a, b = a[first:], b[first:]
    last = _same(a[::-1], b[::-1])
    rest, others = a[:len(a) - last].tolist(), b[:len(b) - last].tolist()
    both = set(rest).intersection(others)
    middle = _common([x for x in rest if x in both], [x for x in others if x in both]) if both else 0
    return 2 * (first + last + middle) / total


def with_next(df: DataFrame, compute: Callable[[str, str], dict], fields: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``id_col`` and ``compute(text, next text)`` for every row, in descending ``id_col`` order.

    ``fields`` declares what ``compute`` returns. The row after the last is the
    first. Null texts count as empty; null ids come last; equal ids are ordered
    by text. An empty table gives no rows; a single row is its own neighbour.

    Texts are shuffled once, into ranges of ids. The first row of each range is
    also sent to the range before it, so that no row lacks its neighbour.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted({int(c) for c in rows.approxQuantile("id", shares, 0.1 / parts)}) if shares else []
    above = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut > F.col("id")))
    rows = rows.withColumn("part", F.when(F.col("id").isNull(), len(cuts)).otherwise(above))
    heads = sorted((r.part, r.head) for r in rows.groupBy("part").agg(F.max("id").alias("head")).collect())
    # One row a range: where its first row goes besides.
    also = spark.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "head long, before int")
    places = F.array(F.struct("part", F.lit(False).alias("guest")))
    guest = F.array(F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))
    placed = (rows.join(F.broadcast(also), F.col("id").eqNullSafe(F.col("head")), "left")
              .select("id", "text", F.explode(F.when(F.col("before").isNull(), places).otherwise(F.concat(places, guest))).alias("at"))
              .select("id", "text", "at.part", "at.guest")
              .repartitionById(len(cuts) + 1, F.col("part").cast("int"))
              .sortWithinPartitions("guest", F.col("id").desc_nulls_last(), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some, out = batch.slice(start, 256), []
                for name, text, is_guest in zip(*(some.column(c).to_pylist() for c in ("id", "text", "guest"))):
                    if held:
                        out.append({id_col: held[0], **compute(held[1], text)})
                    held = None if is_guest else (name, text)
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    declared = f"`{id_col}` long, {fields}"
    schema = to_arrow_schema(spark.createDataFrame([], declared).schema)
    return placed.mapInArrow(run, declared)
