"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain, filterfalse

from pyspark.sql import DataFrame

from ..session import fresh_dir

# White space as Unicode's White_Space property defines it (Python's \s also
# takes the control characters 0x1c to 0x1f).
NOT_SPACE = re.compile(r"(?:\S|[\x1c-\x1f])+")

# Words longer than this are computed each time instead of being remembered.
LONGEST_REMEMBERED = 64


class Remembered:
    """Results by word, so that a worker computes each frequent word once.

    ``compute`` takes a list of words and gives their results in order. When
    ``limit`` words are held they become the older generation, and words found
    there move over. So frequent words stay and a worker's memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.seen: dict = {}
        self.older: dict = {}

    def of(self, texts: list[list[str]]) -> list[list]:
        """The results of every word of every text."""
        if len(self.seen) > self.limit:
            self.seen, self.older = {}, self.seen
        seen, older, new = self.seen, self.older, []
        for word in set(filterfalse(seen.__contains__, chain.from_iterable(texts))):
            if word in older:
                seen[word] = older[word]
            else:
                new.append(word)
        seen.update(zip(new, self.compute(new), strict=True))
        results = [list(map(seen.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del seen[word]
        return results


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage with a table that survives lost executors, and tells
    Spark the true size of the data, so that only small tables are broadcast.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
