"""Cleaning and feature preparation of reviews and catalog.

Interactions carry ``user_id, item_id, rating, ts``; the catalog is keyed by
``item_id``. Each step is a DataFrame-in, DataFrame-out function; only the
k-core loop and the dense numbering run actions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_index, keep_matching
from ..functions.text import TEXT_FIELDS, combine_fields, flatten_field
from ..session import cut_lineage

INTERACTION_COLUMNS = ("user_id", "item_id", "rating", "ts")


def drop_missing_interactions(interactions: DataFrame) -> DataFrame:
    """Drop rows without user, item or rating (null or NaN). Empty strings and null times stay."""
    return interactions.filter(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull() & ~F.isnan("rating")
    )


def drop_missing_catalog(catalog: DataFrame) -> DataFrame:
    """Drop catalog rows without item id or title (empty titles stay)."""
    return catalog.filter(F.col("item_id").isNotNull() & F.col("title").isNotNull())


def dedupe_interactions(interactions: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per (user, item): the earliest review, ties by the smaller rating.

    A grouped minimum over ``(ts, rating)`` rather than a window, so that map-side
    partial aggregation collapses repeats before the shuffle. ``with_counts``
    adds ``n_reviews``, the number of input rows of the pair, so that callers
    can count the input without scanning it again.
    """
    aggs = [F.min(F.struct("ts", "rating")).alias("_first")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_reviews"))
    return (
        interactions.groupBy("user_id", "item_id").agg(*aggs)
        .select("user_id", "item_id", F.col("_first.rating").alias("rating"), F.col("_first.ts").alias("ts"),
                *(["n_reviews"] if with_counts else []))
    )


def _descending_key(col: str) -> list[Column]:
    """Ascending sort keys equal to ``col`` descending, NaN first, nulls last."""
    c = F.col(col)
    return [c.isNull().cast("int"), F.when(c.isNull(), 1).when(F.isnan(c), 0).otherwise(1), -c]


def preference_keys(catalog: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS) -> list[Column]:
    """Sort keys, all ascending, that put the preferred crawl of an item first."""
    rn = F.col("rating_number")
    return [rn.isNull().cast("int"), -rn, F.col("title"), *_descending_key("average_rating"), *_descending_key("price"),
            combine_fields([flatten_field(catalog, f) for f in text_fields])]


def dedupe_catalog(catalog: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """One row per item: the crawl with the most ratings.

    Ties go to the smallest title, then the largest average rating, then the
    largest price (null lowest), then the smallest combined text. Values are
    copied unchanged from the chosen row. The choice is a grouped minimum over
    a struct of sort keys and values, so repeated crawls collapse in the
    map-side partial aggregation however many copies one item has.
    """
    clean = drop_missing_catalog(catalog)
    keep = [c for c in ("title", "rating_number", "average_rating", "price", "categories", "description", "brand")
            if c in clean.columns]
    fields = [k.alias(f"_k{i}") for i, k in enumerate(preference_keys(clean, text_fields))] + [F.col(c).alias(c) for c in keep]
    picked = clean.groupBy("item_id").agg(F.min(F.struct(*fields)).alias("_p"))
    return picked.select("item_id", *[F.col(f"_p.{c}").alias(c) for c in keep])


def min_activity(interactions: DataFrame, min_user: int = 5, min_item: int = 5,
                 rows: int | None = None) -> DataFrame:
    """One filtering pass: rows of users with at least ``min_user`` rows, then,
    among those, rows of items with at least ``min_item`` rows. ``rows``, the
    input row count when known, bounds both key sets."""
    users = interactions.groupBy("user_id").count().filter(F.col("count") >= min_user)
    kept = keep_matching(interactions, users, "user_id", max_keys=rows)
    items = kept.groupBy("item_id").count().filter(F.col("count") >= min_item)
    return keep_matching(kept, items, "item_id", max_keys=rows)


@dataclass
class CoreResult:
    """The k-core and how it was reached: rows left after each pass."""

    core: DataFrame
    rows_before: int
    rows_after_round: list[int] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        """Passes run, counting the last one that removed nothing."""
        return len(self.rows_after_round)

    def removed_per_round(self) -> list[int]:
        before = [self.rows_before] + self.rows_after_round[:-1]
        return [b - a for b, a in zip(before, self.rows_after_round)]


def k_core(interactions: DataFrame, min_user: int = 5, min_item: int = 5,
           materialized: bool = False) -> CoreResult:
    """The largest sub-table where every user has ``min_user`` rows and every
    item ``min_item`` rows, by repeating ``min_activity`` until nothing changes.

    Each pass is materialised in the shared checkpoint folder, which keeps the
    plan of the next pass short and makes a lost executor cost one pass at most.
    One count per pass decides whether to go on. ``materialized`` says the
    input is already a checkpoint or a written table and need not be copied.
    """
    current = interactions if materialized else cut_lineage(interactions)
    before = current.count()
    result = CoreResult(core=current, rows_before=before)
    n = before
    while True:
        nxt = cut_lineage(min_activity(current, min_user, min_item, rows=n))
        m = nxt.count()
        result.rows_after_round.append(m)
        current = nxt
        if m == n:
            break
        n = m
    result.core = current
    return result


def restrict_catalog(catalog: DataFrame, core: DataFrame) -> DataFrame:
    """Catalog rows whose item survived in the core. Interactions are not restricted."""
    return keep_matching(catalog, core.select("item_id"), "item_id")


def normalize_ratings(core: DataFrame) -> DataFrame:
    """Add ``rating_normalized`` = (rating - lo) / (hi - lo) with global bounds of
    ``core``; 1.0 for every row when all ratings are equal."""
    lo, hi = core.agg(F.min("rating"), F.max("rating")).first()
    if lo is None or hi is None or hi <= lo:
        norm = F.lit(1.0)
    else:
        norm = (F.col("rating") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return core.withColumn("rating_normalized", norm.cast("double"))


def first_appearance_index(core: DataFrame, id_col: str, other_col: str) -> DataFrame:
    """Dense 0-based index of ``id_col`` values by their earliest ``(ts, other_col)``
    row, ties by the id itself. Returns ``(id, idx)``."""
    firsts = core.groupBy(id_col).agg(F.min(F.struct("ts", other_col)).alias("_f")).select(
        F.col(id_col).alias("id"), F.col("_f.ts").alias("_ts"), F.col(f"_f.{other_col}").alias("_other"))
    return global_index(firsts, ["_ts", "_other", "id"], "idx").select("id", F.col("idx").cast("int").alias("idx"))


def id_dictionary(core: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and item dictionaries ``(id, idx)``, numbered in order of first appearance."""
    users = first_appearance_index(core, "user_id", "item_id")
    items = first_appearance_index(core, "item_id", "user_id")
    return users, items


def dictionary_table(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both dictionaries as one table ``(entity, id, idx)``."""
    return users.select(F.lit("user").alias("entity"), "id", "idx").unionByName(
        items.select(F.lit("item").alias("entity"), "id", "idx"))


def encode_ids(core: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``user_idx`` and ``item_idx`` by exact id."""
    return (
        core.join(users.withColumnRenamed("id", "user_id").withColumnRenamed("idx", "user_idx"), "user_id")
        .join(items.withColumnRenamed("id", "item_id").withColumnRenamed("idx", "item_idx"), "item_id")
    )


def decode_ids(indexed: DataFrame, dictionary: DataFrame, idx_col: str, id_col: str) -> DataFrame:
    """Map an index column back to ids through its dictionary ``(id, idx)``."""
    return indexed.join(dictionary.select(F.col("idx").alias(idx_col), F.col("id").alias(id_col)), idx_col)


def interaction_matrix(prepared: DataFrame) -> DataFrame:
    """Edge table ``(user_idx, item_idx, value)``: the normalised rating (or the
    rating when normalisation is off), summed per pair. Zero values stay."""
    value = "rating_normalized" if "rating_normalized" in prepared.columns else "rating"
    return prepared.groupBy("user_idx", "item_idx").agg(F.sum(value).cast("double").alias("value"))


def flatten_catalog(catalog: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """The catalog with every text field as one string, plus ``combined_text``."""
    texts = {f: flatten_field(catalog, f) for f in text_fields}
    return catalog.select(
        "item_id",
        *[texts[f].alias(f"_{f}") for f in text_fields],
        combine_fields(list(texts.values())).alias("combined_text"),
    )


def flatten_text(catalog: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Long form of the flattened text: one row per ``(item_id, field, text)``."""
    flat = flatten_catalog(catalog, text_fields)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_{f}").alias("text")) for f in text_fields])
    return flat.select("item_id", F.inline(pairs))


def processed_catalog(restricted: DataFrame, items: DataFrame,
                      text_fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """The seven processed columns: item id, its dense index, the four flattened
    text fields and the combined text."""
    flat = flatten_catalog(restricted, text_fields)
    idx = items.select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    return flat.join(idx, "item_id", "left").select(
        "item_id", "item_idx",
        *[F.col(f"_{f}").alias(f) for f in text_fields],
        "combined_text",
    )
