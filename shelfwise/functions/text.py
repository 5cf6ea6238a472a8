"""Column expressions for catalog text: flattening, combining, tokens and n-grams.

Everything is a built-in expression (string and higher-order array functions),
so text preparation runs in the JVM without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog fields that make up an item's text, in order.
TEXT_FIELDS = ("title", "brand", "categories", "description")

# A token is a maximal run of two or more Unicode letters, Unicode digits or
# underscores, taken from lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def flatten_field(df: DataFrame, name: str) -> Column:
    """One string for a text field, whatever its type.

    A string stays as is; a list becomes its non-null elements joined by one
    space (empty elements kept); null, an empty list or an absent column give ''.
    """
    if name not in df.columns:
        return F.lit("")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.array_join(F.col(name).cast("array<string>"), " "), F.lit(""))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def combine_fields(texts: Sequence[Column]) -> Column:
    """Non-empty field texts joined by one space; '' when all are empty."""
    return F.concat_ws(" ", *[F.when(t != F.lit(""), t) for t in texts])


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Lower-case word tokens of ``text`` in order, repeats kept, stop words removed."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return found
    return F.filter(found, lambda t: ~t.isin(sorted(set(stop_words))))


def word_ngrams(toks: Column, longest: int) -> Column:
    """Each run of one to ``longest`` consecutive tokens, joined by one space."""
    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(toks) - size + 1)
        return F.when(F.size(toks) >= size, F.transform(starts, lambda i: F.array_join(F.slice(toks, i, size), " "))).otherwise(
            F.array().cast("array<string>"))

    return F.concat(toks, *[runs(size) for size in range(2, longest + 1)])
