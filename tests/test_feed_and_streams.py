"""Change-feed merging, delivery deduplication and the streaming jobs, including
a stop and restart of the stream."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from shelfwise.sources.tables import REVIEW_FEED_SCHEMA
from shelfwise.streaming import feed_streams as ST

T0 = dt.datetime(2023, 10, 2, tzinfo=dt.timezone.utc)


def _feed_rows():
    ms = int(T0.timestamp() * 1000)
    day = 86_400_000
    return [
        (1, T0, "upsert", "u1", "i1", 4.0, "t", "x", ms, 0, True),
        (1, T0, "upsert", "u1", "i1", 4.0, "t", "x", ms, 0, True),          # repeated delivery
        (2, T0 + dt.timedelta(hours=1), "upsert", "u2", "i9", 5.0, None, None, ms, 0, False),
        (3, T0 + dt.timedelta(hours=2), "delete", "u1", "i2", None, None, None, ms, None, None),
        (4, T0 + dt.timedelta(hours=3), "upsert", None, "i1", 3.0, None, None, ms, 0, True),   # no user
        (5, T0 + dt.timedelta(hours=4), "upsert", "u3", "i1", 7.0, None, None, ms, 0, True),   # out of range
        (6, T0 + dt.timedelta(days=20), "upsert", "u4", "i1", 2.0, None, None, ms, 0, True),   # 20 days late
        (7, T0 + dt.timedelta(days=3), "upsert", "u1", "i1", 1.0, None, None, ms + 2 * day, 0, True),
        (8, T0 + dt.timedelta(days=3), "delete", "u9", "i9", None, None, None, ms, None, None),  # absent pair
    ]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, REVIEW_FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_stream_restart_equals_uninterrupted_run(spark):
    rows = _feed_rows()
    src_a, src_b = tempfile.mkdtemp(prefix="feed-a-"), tempfile.mkdtemp(prefix="feed-b-")
    out_a, out_b = tempfile.mkdtemp(prefix="ingest-a-"), tempfile.mkdtemp(prefix="ingest-b-")
    _write(spark, rows[:4], src_a, "part1")
    _write(spark, rows[4:], src_a, "part2")
    ST.ingest(spark, f"{src_a}/*", out_a)
    # Same deliveries, but the stream stops after the first file and restarts later.
    _write(spark, rows[:4], src_b, "part1")
    ST.ingest(spark, f"{src_b}/*", out_b)
    _write(spark, rows[4:], src_b, "part2")
    ST.ingest(spark, f"{src_b}/*", out_b)
    a, b = ST.ingested(spark, out_a), ST.ingested(spark, out_b)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r.feed_seq for r in a.collect()) == [1, 2, 3, 6, 7, 8]
    bad = spark.read.parquet(os.path.join(out_b, "quarantine"))
    assert sorted(r.feed_seq for r in bad.collect()) == [4, 5]

    pop = {(r.parent_asin, str(r.day)): r.n for r in ST.item_popularity(spark, out_b).collect()}
    assert pop == {("i1", "2023-10-02"): 1, ("i9", "2023-10-02"): 1, ("i1", "2023-10-04"): 1}
    late = {str(r.arrival_day): (r.n_rows, r.n_late) for r in ST.late_arrivals(spark, out_b).collect()}
    assert late["2023-10-02"] == (5, 0) and late["2023-10-22"] == (1, 1) and late["2023-10-05"] == (2, 1)
    known = spark.createDataFrame([("u1",)], "user_id string")
    users = {r.user_id: r.n_items for r in ST.new_user_activity(spark, out_b, known).collect()}
    assert users == {"u2": 1, "u4": 1}
