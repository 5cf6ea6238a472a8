"""Reports worked out by hand, and a preparation that stops midway."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans import monitoring, preparation


def test_each_spelling_counts_under_the_first_kind_that_matches(spark):
    known = spark.createDataFrame([("user", "Ann"), ("user", " Bob"), ("item", "X1")], "entity string, id string")
    seen = [("reviews", "user", i) for i in ("Ann", "Ann ", "Ann ", "aNN", "\tann", "Bob", "X1 ", "zed", None)]
    got = monitoring.count_id_variants(spark.createDataFrame(seen, "source string, entity string, id string"), known).collect()
    assert len(got) == 15
    assert {r.kind: (r.n_rows, r.n_ids) for r in got if r.n_rows} == {"padding": (3, 2), "case": (1, 1), "both": (1, 1)}


def test_the_crawl_with_most_ratings_is_kept_and_untitled_ones_come_last(spark):
    rows = [("a", "t", 5, 4.0, 10.0), ("a", "t", 9, 4.5, None), ("a", None, 99, 1.0, 1.0), ("b", "t", 1, 1.0, 1.0), ("c", None, 1, 1.0, 1.0),
            ("c", None, 2, 1.0, 1.0), (None, "t", 1, 1.0, 1.0), (None, "t", 1, 1.0, 1.0)]
    catalog = spark.createDataFrame(rows, "item_id string, title string, rating_number long, average_rating double, price double")
    got = {(r.item_id, r.crawl): (r.kept, r.rating_number, r.rating_number_change, r.price_change) for r in monitoring.compare_crawls(catalog).collect()}
    assert got == {("a", 1): (True, 9, 0, None), ("a", 2): (False, 5, 4, None), ("a", 3): (False, 99, -90, None),
                   ("c", 1): (False, 2, None, None), ("c", 2): (False, 1, None, None)}


def test_a_version_answers_for_the_time_it_was_live(spark):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2023, 10, day, 12, tzinfo=dt.timezone.utc)

    versions = spark.createDataFrame([(1, at(1)), (2, at(5)), (3, at(5))], "version_id long, published_at timestamp")
    known = spark.createDataFrame([(1, "user", "u1"), (1, "user", "u1"), (3, "user", "u2"), (3, "item", "i")], "version_id long, entity string, id string")
    core = spark.createDataFrame([("u1", "i"), ("u2", "i")], "user_id string, item_id string")
    requests = spark.createDataFrame([("u1", at(1)), ("u2", at(4)), ("u2", at(5)), ("u1", at(20)), ("new", at(20)), ("u1", None)],
                                     "query_id string, requested_at timestamp")
    got = {r.version_id: tuple(r)[2:] for r in monitoring.version_freshness(versions, known, core, requests).collect()}
    assert got == {1: (1, 1, 2, 1, 1), 2: (2, 1, 0, 0, 0), 3: (1, 0, 3, 2, 1)}


def test_a_stopped_preparation_leaves_the_last_tables_in_use(spark, sf0001, monkeypatch):
    before = preparation.renew_prepared_tables(spark, sf0001)
    rows = before.interactions.count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(preparation, "reported_core", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            preparation.prepare_dataset(spark, sf0001)
    after = preparation.prepared_tables(spark, sf0001)
    assert after.root == before.root and after.interactions.count() == rows > 0
    assert preparation.renew_prepared_tables(spark, sf0001).root != before.root
