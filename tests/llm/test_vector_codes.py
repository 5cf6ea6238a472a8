"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm.vector_codes import compress_vectors, metric_tree, settle

VECTORS = "vec_id long, embedding array<float>, code string, label int"


def plain_codes(numbers: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cut = numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for step in range(rounds + 1):
        distances = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in set(nearest[part].tolist()):
                    members = cut[part][nearest[part] == entry]
                    books[part, entry] = members.sum(axis=0) // len(members)
    return nearest.T, distances.min(axis=2).sum(axis=0), books


@pytest.mark.parametrize("kind", ["random", "clustered", "few values"])
def test_codes_equal_plain_comparison(spark, kind):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(900, 16))
    if kind == "clustered":
        vectors = random.normal(size=(12, 16))[random.integers(0, 12, 900)] * 5 + vectors / 20
    if kind == "few values":
        vectors = random.integers(-1, 2, (900, 16)) / 1024  # many ties and equal entries
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), "x", i % 3) for i, v in enumerate(vectors)]
    found = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), keep=("label",), entries=40)
    codes, errors, books = plain_codes(np.floor(vectors.astype(np.float64) * 1024).astype(np.int64), 4, 40, 4)
    assert found.codes.columns == ["vec_id", "label", "code", "error"]
    assert sorted(found.codes.collect()) == [(i, i % 3, c.astype(np.uint8).tobytes().hex(), e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))]
    assert np.array_equal(found.codebooks, books)


def test_balls_hold_their_points_and_are_owned_whole():
    random = np.random.default_rng(8)
    points = (random.normal(size=(6, 4))[random.integers(0, 6, 3000)] * 900 + random.normal(size=(3000, 4)) * 9).astype(np.int64)
    order, balls = metric_tree(points)
    assert sorted(order.tolist()) == list(range(3000)) and (balls["low"][0], balls["high"][0]) == (0, 3000)
    for ball in balls:
        inside = points[order[ball["low"]:ball["high"]]]
        assert np.array_equal(ball["total"], inside.sum(axis=0))
        assert np.linalg.norm(inside - ball["middle"], axis=1).max() <= ball["radius"] * (1 + 1e-9)
    runs = list(settle(balls, points[order].astype(float), points[:6]))
    assert sum(high - low for low, high, _, _ in runs) == 3000
    assert sum(high - low for low, high, _, ball in runs if ball >= 0) > 1500  # most points are never compared


def test_odd_vectors(spark):
    rows = [(5, [1.0, -0.0001, 0.0, 2.0], None, None), (5, [1.0, -0.0001, 0.0, 2.0], None, 1), (None, [0.0] * 4, None, None), (2, None, None, 1),
            (3, [1.0, None, 0.0, 2.0], None, 1), (4, [1.0, float("nan"), 0.0, 2.0], None, 1), (6, [float("inf")] * 4, None, 1),
            (7, [], None, 1), (8, [1.0], None, 1)]
    df = spark.createDataFrame(rows, VECTORS)
    found = compress_vectors(df)
    assert sorted(found.codes.collect(), key=str) == [(5, "01010001", 0), (5, "01010001", 0), (None, "00000000", 0)]
    assert found.codebooks[:, 1].flatten().tolist() == [1024, -1, 0, 2048]
    assert compress_vectors(df.limit(0)).codes.count() == 0
    with pytest.raises(ValueError):
        compress_vectors(df, parts=3)
