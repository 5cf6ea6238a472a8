"""Vector compression: each part of a vector becomes the number of its codebook's nearest entry.

Codebooks are learned by rounds of assigning all parts and averaging them. Comparing
every part with every entry each time is avoided by metric trees, built once: a ball of
parts stores their sum and count. Going down a tree, a ball takes over the list of
entries that may be nearest somewhere in the ball above and strikes out more. When one
entry is left, it owns the ball whole, and the stored sum and count are all that is
needed. Results equal those of comparing everything.

Trees are built from the middle: anchors gather the parts around them, then anchors
merge upwards into larger balls and are divided downwards into smaller ones. Each tree
covers one block of vectors, so that tasks stay small and trees spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

BLOCK_ROWS = 4096

# Balls of so many parts or fewer aren't divided.
LEAF_SIZE = 24

_TREES = pa.list_(pa.struct([("places", pa.binary()), ("points", pa.binary()), ("balls", pa.binary())]))


class Compressed(NamedTuple):
    """``codes``: the kept columns, ``code`` and ``error`` by vector; ``codebooks`` by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray


def _ball_type(width: int) -> np.dtype:
    """A ball holds the parts from ``low`` to ``high``; ``left`` and ``right`` are the balls below, -1 if none."""
    return np.dtype([("low", "i4"), ("high", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"),
                     ("middle", "f8", (width,)), ("total", "i8", (width,))])


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about the square root of their number of anchors.

    The point furthest from its anchor becomes the next one. It takes over the
    points nearer to it; those less than half as far from their anchor as the new
    one is can't be, and aren't looked at.
    """
    anchors = [points[0]]
    owner = np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) ** 2 < len(points) and distance.max() > 0:
        new = points[distance.argmax()]
        apart = np.linalg.norm(np.array(anchors) - new, axis=1)
        open_ = np.flatnonzero(distance >= apart[owner] / 2)
        to_new = np.linalg.norm(points[open_] - new, axis=1)
        nearer = to_new < distance[open_]
        owner[open_[nearer]] = len(anchors)
        distance[open_[nearer]] = to_new[nearer]
        anchors.append(new)
    return [np.flatnonzero(owner == a) for a in range(len(anchors))]


def _divide(points: np.ndarray, members: np.ndarray):
    """A tree of ``members``: an array of them, or a pair of trees."""
    if len(members) <= LEAF_SIZE:
        return members
    groups = [members[g] for g in _anchors(points[members]) if len(g)]
    if len(groups) == 1:
        return members
    middles = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.linalg.norm(points[g] - m, axis=1).max() for g, m in zip(groups, middles)])
    counts = np.array([len(g) for g in groups])
    trees = [_divide(points, g) for g in groups]
    # Merge the two balls that fit in the smallest common one, until one is left.
    size = (np.linalg.norm(middles[:, None] - middles[None], axis=2) + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(size, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(size.argmin()), len(groups))
        trees[a], trees[b] = (trees[a], trees[b]), None
        radii[a], share = size[a, b], counts[b] / (counts[a] + counts[b])
        middles[a] += (middles[b] - middles[a]) * share
        counts[a] += counts[b]
        gone = np.isinf(size[a]) | (np.arange(len(groups)) == b)
        size[a] = size[:, a] = np.where(gone, np.inf, (np.linalg.norm(middles - middles[a], axis=1) + radii + radii[a]) / 2)
        size[b] = size[:, b] = np.inf
    return trees[a]


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points in which every ball is a run, and the balls, the whole one first."""
    order, balls = [], []
    stack = [(_divide(points.astype(np.float64), np.arange(len(points))), -1, "")]
    low = 0
    links = []
    while stack:
        tree, above, side = stack.pop()
        here = len(balls)
        if above >= 0:
            links.append((above, side, here))
        if isinstance(tree, tuple):
            balls.append([low, -1])
            stack += [(tree[1], here, "right"), (tree[0], here, "left")]
        else:
            order.append(tree)
            low += len(tree)
            balls.append([low - len(tree), low])
    order = np.concatenate(order)
    table = np.zeros(len(balls), _ball_type(points.shape[1]))
    table["left"] = table["right"] = -1
    table["low"], table["high"] = np.array(balls).T
    for above, side, here in links:
        table[side][above] = here
    for at in range(len(table) - 1, -1, -1):  # the balls below come later
        ball = table[at]
        if ball["left"] >= 0:
            ball["high"] = table["high"][ball["right"]]
        inside = points[order[ball["low"]:ball["high"]]]
        ball["total"] = inside.sum(axis=0, dtype=np.int64)
        ball["middle"] = ball["total"] / len(inside)
        ball["radius"] = np.linalg.norm(inside - ball["middle"], axis=1).max()
    return order.astype(np.int32), table


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between points and entries; exact for whole numbers below the limit."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)


def settle(balls: np.ndarray, points: np.ndarray, book: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int, int]]:
    """Nearest entries of all points: ``(low, high, entries, ball)`` for runs of points.

    ``entries`` is one number and ``ball`` the ball's place if one entry owns it
    whole, else ``entries`` has one for each point. Ties go to the lower entry.
    """
    book = book.astype(np.float64)
    apart = np.sqrt(np.maximum(_squared(book, book), 0))
    lists = np.zeros((1, len(book)), bool)
    lists[0, np.unique(book, axis=0, return_index=True)[1]] = True  # of equal entries only the first can win
    at = np.zeros(1, np.int64)
    while len(at):
        some = balls[at]
        near = np.where(lists, _squared(some["middle"], book), np.inf)
        best = near.argmin(axis=1)
        rows = np.arange(len(at))
        least = near[rows, best][:, None]
        # How much further than another entry the best one can be, in squares, at any place of the ball.
        lead = least - near + 2 * some["radius"][:, None] * apart[best]
        lists = lists & (lead >= -1e-9 * (1 + least + some["radius"][:, None] ** 2 + apart.max() ** 2))
        lists[rows, best] = True
        owned = lists.sum(axis=1) == 1
        for ball, entry in zip(at[owned].tolist(), best[owned].tolist()):
            yield int(balls["low"][ball]), int(balls["high"][ball]), entry, ball
        leaf = some["left"] < 0
        for row in np.flatnonzero(~owned & leaf):
            low, high, open_ = some["low"][row], some["high"][row], np.flatnonzero(lists[row])
            yield int(low), int(high), open_[_squared(points[low:high], book[open_]).argmin(axis=1)], -1
        inner = ~owned & ~leaf
        at = np.concatenate([some["left"][inner], some["right"][inner]])
        lists = np.concatenate([lists[inner]] * 2)


def _plant(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """A table of blocks of vectors with a tree for each part.

    ``vectors`` has the kept columns as ``row`` and whole numbers as ``numbers``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                numbers = some.column(1).flatten().to_numpy().reshape(some.num_rows, parts, width)
                trees = []
                for part in range(parts):
                    order, balls = metric_tree(numbers[:, part])
                    trees.append({"places": order.tobytes(), "points": numbers[order, part].astype(np.int32).tobytes(),
                                  "balls": balls.tobytes()})
                rows = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column(0))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], _TREES)], ["rows", "trees"])

    row = vectors.schema["row"].dataType.simpleString()
    return stored(vectors.select("row", "numbers").mapInArrow(
        run, f"rows array<{row}>, trees array<struct<places: binary, points: binary, balls: binary>>"), "vector-trees")


def _read_trees(block: list[dict], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in the block, points in tree order and balls of each part."""
    for tree in block:
        yield (np.frombuffer(tree["places"], np.int32), np.frombuffer(tree["points"], np.int32).reshape(-1, width).astype(np.float64),
               np.frombuffer(tree["balls"], _ball_type(width)))


def _averages(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; what comes to the driver is one row for each entry."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for block in batch.column(0):
                for part, (_, points, balls) in enumerate(_read_trees(block.as_py(), width)):
                    for low, high, entry, ball in settle(balls, points, codebooks[part]):
                        if ball >= 0:
                            counts[part, entry] += high - low
                            totals[part, entry] += balls["total"][ball]
                        else:
                            np.add.at(counts[part], entry, 1)
                            np.add.at(totals[part], entry, points[low:high].astype(np.int64))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"])

    sums = trees.select("trees").mapInArrow(run, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    moved = codebooks.copy()
    for part, entry, n, total in sums.collect():
        moved[part, entry] = np.array(total) // n
    return moved


def _encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The kept columns, code and error of every vector."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column(0), batch.column(1)):
                n = len(rows)
                codes, errors = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for part, (places, points, balls) in enumerate(_read_trees(block.as_py(), width)):
                    for low, high, entry, _ in settle(balls, points, codebooks[part]):
                        codes[places[low:high], part] = entry
                        errors[places[low:high]] += ((points[low:high] - codebooks[part][entry]) ** 2).sum(axis=1).astype(np.int64)
                digits = codes.tobytes().hex()
                code = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                kept = rows.values
                yield pa.RecordBatch.from_arrays([*kept.flatten(), pa.array(code), pa.array(errors)],
                                                 [*[f.name for f in kept.type], "code", "error"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in trees.schema["rows"].dataType.elementType]
    return trees.mapInArrow(run, ", ".join([*kept, "code string", "error long"]))


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Compressed:
    """Learn a codebook for each part of the vectors and encode every vector.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the
    parts of the ``entries`` vectors (256 at most) with the smallest ids. In each of
    ``rounds`` rounds every part goes to the nearest entry, at equal distance to the
    lower one, and each entry becomes the average of its parts, rounded down; entries
    without parts stay. ``code`` has two hex digits for each part, ``error`` is the sum
    of its squared distances.

    Vectors that are null, empty or hold null or non-finite components are left out, as
    are those of another length than the one with the smallest id. Repeated rows and ids
    are all encoded. Without vectors, codes and codebooks are empty. A length that the
    parts don't divide and scaled components from about 10 million on, whose distances
    wouldn't be exact, are refused.
    """
    sound = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    vectors = df.filter(sound & (F.size(vector_col) > 0)).select(
        F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys((id_col, *keep))]).alias("row"), numbers.alias("numbers"))
    first = vectors.orderBy(F.col("row")[id_col], "numbers").limit(1).collect()
    size = len(first[0]["numbers"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    width = size // parts
    limit = int((2 ** 51 / width) ** 0.5)
    fits = F.forall("numbers", lambda x: F.abs(x) < limit)
    vectors = vectors.filter(F.size("numbers") == size).withColumn(
        "numbers", F.when(fits, F.col("numbers")).otherwise(F.raise_error(F.lit(f"scaled components must be below {limit}"))))
    start = vectors.orderBy(F.col("row")[id_col], "numbers").limit(entries).collect()
    codebooks = np.array([r["numbers"] for r in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    trees = _plant(vectors, parts, width)
    for _ in range(rounds if start else 0):
        codebooks = _averages(trees, codebooks)
    return Compressed(_encode(trees, codebooks), codebooks)
