"""Late rows, late repeats, long chains and missing columns: nothing is lost or hidden."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import word_ngrams
from shelfwise.operators.prepare import k_core
from shelfwise.plans import preparation
from shelfwise.sources.tables import REVIEW_FEED_SCHEMA
from shelfwise.streaming import feed_streams as ST

DAY = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def test_stream_keeps_late_rows_and_drops_late_repeats(spark, tmp_path):
    def arrive(name: str, *changes: tuple[int, int]) -> None:
        rows = [(seq, DAY + dt.timedelta(days=days), "upsert", f"u{seq}", "i", 4.0, None, None, 1_698_000_000_000, 0, True)
                for seq, days in changes]
        spark.createDataFrame(rows, REVIEW_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        ST.ingest(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")

    arrive("a", (1, 0), (2, 0))
    arrive("b", (3, -9), (2, 0))
    arrive("c", (1, 30), (4, 31))
    assert sorted(r.feed_seq for r in ST.ingested(spark, f"{tmp_path}/out").collect()) == [1, 2, 3, 4]
    assert {r.n for r in ST.item_popularity(spark, f"{tmp_path}/out").collect()} <= {1, 2, 3, 4}


def test_core_goes_on_until_nothing_changes(spark):
    # Each user shares an item with the next; the loose end unravels the whole chain.
    rows = [(f"u{i:02}", f"i{i + d:02}", 1.0, i) for i in range(12) for d in (0, 1)]
    result = k_core(spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long"), 2, 2)
    assert result.core.count() == 0
    assert sum(result.removed_per_round()) == len(rows) and result.rounds > 5


@pytest.mark.parametrize("table, column", [("reviews", "rating"), ("item_meta", "title")])
def test_preparation_names_a_missing_column(spark, sf0001, tmp_path, table, column):
    for name in ("reviews", "item_meta"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (df.drop(column) if name == table else df).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match=column):
        preparation.prepare_dataset(spark, str(tmp_path))


def test_terms_of_up_to_three_words(spark):
    row = spark.createDataFrame([(["a", "b", "c"],)], "t array<string>").select(word_ngrams(F.col("t"), 3)).first()
    assert row[0] == ["a", "b", "c", "a b", "b c", "a b c"]
