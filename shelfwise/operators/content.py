"""The text model: tokens, n-grams, vocabulary, TF-IDF vectors, profiles and
content-based rankings.

Vectors are long tables ``(item_id, term, weight)``; the vocabulary is bounded
by ``max_features``, so it is the one side that may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import SCORE_DECIMALS, global_index, score_key, top_k_per_key
from ..functions.text import tokens, word_ngrams
from .blocks import Scorer, blocked_top_k
from .search import TextVectors, first_k

# Largest stop-word list that is inlined into the token expression; longer ones are joined.
INLINE_STOP_WORDS = 10_000


@dataclass
class TextSettings:
    """Vocabulary limits. An int limit is a document count, a float a share of documents."""

    min_df: float | int = 2
    max_df: float | int = 0.95
    max_features: int | None = 10_000
    ngram_max: int = 2


def stop_word_list(stop_words: DataFrame) -> list[str] | DataFrame:
    """The distinct stop words: a list if it is short enough to inline, else a table ``(word)``."""
    words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
    some = words.limit(INLINE_STOP_WORDS + 1).collect()
    return [r[0] for r in some] if len(some) <= INLINE_STOP_WORDS else words


def tokenize(texts: DataFrame, stop_words: Sequence[str] | DataFrame, text_col: str = "combined_text") -> DataFrame:
    """``(item_id, tokens)``: lower-case word tokens in order, stop words removed.

    ``texts`` has one row per item. Stop words given as a table are removed by a join.
    """
    if not isinstance(stop_words, DataFrame):
        return texts.select("item_id", tokens(F.col(text_col), stop_words).alias("tokens"))
    placed = texts.select("item_id", F.posexplode_outer(tokens(F.col(text_col), [])).alias("at", "word"))
    kept = placed.join(stop_words, "word", "left_anti").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("at", "word")))).alias("_kept"))
    return texts.select("item_id").join(kept, "item_id", "left").select(
        "item_id", F.coalesce("_kept.word", F.array().cast("array<string>")).alias("tokens"))


def term_counts(tokenized: DataFrame, ngram_max: int = 2) -> DataFrame:
    """``(item_id, term, n)``: occurrences of each term of one to ``ngram_max``
    words per item."""
    terms = word_ngrams(F.col("tokens"), ngram_max)
    return (
        tokenized.select("item_id", F.explode(terms).alias("term"))
        .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n"))
    )


def _limit(value: float | int, n_docs: int) -> float:
    return float(value) if isinstance(value, int) and not isinstance(value, bool) else float(value) * n_docs


def vocabulary(counts: DataFrame, n_docs: int, settings: TextSettings = TextSettings()) -> DataFrame:
    """``(term, term_idx, df, cf, idf)`` of the kept terms.

    Keeps terms with min_df <= df <= max_df, then the ``max_features`` with the
    largest corpus frequency (ties by term), numbered in term order.
    idf = ln((1 + N) / (1 + df)) + 1. An empty vocabulary raises ``ValueError``.
    """
    lo, hi = _limit(settings.min_df, n_docs), _limit(settings.max_df, n_docs)
    terms = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf")).filter(
        (F.col("df") >= F.lit(lo)) & (F.col("df") <= F.lit(hi)))
    if settings.max_features is not None:
        kept = terms.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(settings.max_features)
        # At most max_features rows remain, so numbering them in one task is bounded.
        indexed = kept.withColumn("term_idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    else:
        indexed = global_index(terms, ["term"], "term_idx")
    vocab = indexed.select(
        "term", F.col("term_idx").cast("int").alias("term_idx"), F.col("df").cast("long").alias("df"), F.col("cf").cast("long").alias("cf"),
        (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )
    if vocab.limit(1).count() == 0:
        raise ValueError("empty vocabulary: no term passes the document-frequency limits")
    return vocab


def tfidf(counts: DataFrame, vocab: DataFrame, bounded_vocabulary: bool = True) -> DataFrame:
    """``(item_id, term, term_idx, df, idf, weight)``: n * idf scaled to unit length per item."""
    v = F.broadcast(vocab) if bounded_vocabulary else vocab
    raw = counts.join(v.select("term", "term_idx", "df", "idf"), "term").withColumn("raw", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term", "term_idx", "df", "idf", (F.col("raw") / norm).alias("weight")).filter(
        F.col("weight") > 0)


@dataclass
class ContentModel:
    """A fitted text model: vocabulary, item vectors and the items it covers."""

    vocabulary: DataFrame
    weights: DataFrame
    items: DataFrame
    n_docs: int


def fit_content_model(catalog: DataFrame, stop_words: Sequence[str] | DataFrame,
                      settings: TextSettings = TextSettings()) -> ContentModel:
    """Fit on ``catalog`` (``item_id, combined_text``): one document per row,
    empty texts included in N."""
    items = catalog.select("item_id", *(["title"] if "title" in catalog.columns else []))
    n_docs = catalog.count()
    counts = term_counts(tokenize(catalog, stop_words), settings.ngram_max)
    vocab = vocabulary(counts, n_docs, settings)
    weights = tfidf(counts, vocab, settings.max_features is not None)
    return ContentModel(vocab, weights, items, n_docs)


def sparse_vectors(weights: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with its terms as parallel arrays ``t_idx``, ``t_w``
    (sorted by term index) and its norm. Rows are bounded by the vocabulary size."""
    return weights.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term_idx", "weight"))).alias("_t")).select(
        key, F.col("_t.term_idx").alias("t_idx"), F.col("_t.weight").alias("t_w"),
        F.sqrt(F.aggregate(F.col("_t.weight"), F.lit(0.0), lambda acc, w: acc + w * w)).alias("q_norm"))


def user_profiles(history: DataFrame, model: ContentModel) -> DataFrame:
    """``(user_id, term, term_idx, weight)``: the plain mean of the vectors of each
    user's history items that the model covers; items without terms count as zeros."""
    covered = history.select("user_id", "item_id").distinct().join(model.items.select("item_id"), "item_id")
    m = covered.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    sums = covered.join(model.weights.select("item_id", "term", "term_idx", "weight"), "item_id").groupBy(
        "user_id", "term", "term_idx").agg(F.sum("weight").alias("s"))
    return sums.join(m, "user_id").select("user_id", "term", "term_idx", (F.col("s") / F.col("m")).alias("weight")
                                          ).filter(F.col("weight") > 0)


def covered_users(history: DataFrame, model: ContentModel) -> DataFrame:
    """Users with at least one history item the model covers."""
    return history.select("user_id", "item_id").join(model.items.select("item_id"), "item_id").select(
        "user_id").distinct()


def item_candidates(model: ContentModel) -> DataFrame:
    """Every covered item as a scoring candidate (empty term arrays for zero vectors)."""
    vecs = sparse_vectors(model.weights, "item_id")
    return model.items.select("item_id").join(vecs, "item_id", "left").select(
        F.col("item_id").alias("cid"),
        F.coalesce("t_idx", F.array().cast("array<int>")).alias("t_idx"),
        F.coalesce("t_w", F.array().cast("array<double>")).alias("t_w"))


def similar_items(query_ids: DataFrame, model: ContentModel, k: int = 10) -> DataFrame:
    """``(query_id, rank, item_id, score)``: for each query item the model covers,
    the ``k`` most similar other covered items by cosine, zero scores filling."""
    q = query_ids.select(F.col("query_id").alias("item_id")).distinct().join(model.items.select("item_id"), "item_id")
    vecs = sparse_vectors(model.weights, "item_id")
    queries = q.join(vecs, "item_id", "left").select(
        F.col("item_id").alias("qid"),
        F.coalesce("t_idx", F.array().cast("array<int>")).alias("t_idx"),
        F.coalesce("t_w", F.array().cast("array<double>")).alias("t_w"),
        F.when(F.col("q_norm") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("q_norm"))
    top = blocked_top_k(queries, item_candidates(model), k, Scorer("text", exclude_self=True), materialize=True)
    return top.select(F.col("qid").alias("query_id"), F.col("rank").cast("int"), F.col("cid").alias("item_id"), "score")


def explain_pairs(pairs: DataFrame, model: ContentModel, n_terms: int = 3) -> DataFrame:
    """``(query_id, item_id, explanation_terms)``: the terms both items share,
    by product of weights descending then term, first ``n_terms``; [] if none."""
    return shared_terms(pairs, model.weights.withColumnRenamed("item_id", "query_id"), model, n_terms)


def shared_terms(pairs: DataFrame, queries: DataFrame, model: ContentModel, n_terms: int = 3,
                 rounded: bool = False) -> DataFrame:
    """``explain_pairs`` for any ``queries (query_id, term, weight)``. With ``rounded``,
    products tie if they round alike, as scores do."""
    pairs = pairs.select("query_id", "item_id").distinct()
    shared = (
        pairs.join(model.weights.select("item_id", "term", F.col("weight").alias("wi")), "item_id")
        .join(queries.select("query_id", "term", F.col("weight").alias("wq")), ["query_id", "term"])
        .withColumn("p", score_key(F.col("wq") * F.col("wi")) if rounded else F.col("wq") * F.col("wi"))
    )
    ranked = top_k_per_key(shared, ["query_id", "item_id"], [F.col("p").desc(), F.col("term").asc()], n_terms)
    terms = ranked.groupBy("query_id", "item_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t")).select(
        "query_id", "item_id", F.col("_t.term").alias("explanation_terms"))
    return pairs.join(terms, ["query_id", "item_id"], "left").select(
        "query_id", "item_id", F.coalesce("explanation_terms", F.array().cast("array<string>")).alias(
            "explanation_terms"))


# Items of one user's history that one task compares at once, and history rows of a task.
HISTORY_SLICE = 4096
HISTORY_ROWS = 65536


def nearest_in_history(pairs: DataFrame, history: DataFrame, model: ContentModel) -> DataFrame:
    """``(user_id, item_id, because_item_id, score)``: for each pair, the item of the user's
    ``history (user_id, item_id)`` whose text is closest to the pair's item.

    Ranked by cosine rounded as for lists, then ``because_item_id``; pairs whose
    best rounded cosine is 0 give no row. Each user's vectors travel once, in slices if the
    history is long, and the user's pairs go to every slice.
    """
    vectors = sparse_vectors(model.weights, "item_id").select("item_id", "t_idx", "t_w")
    asked = pairs.select("user_id", "item_id").distinct()
    seen = history.select("user_id", "item_id").distinct().join(asked.select("user_id").distinct(), "user_id", "left_semi")
    slices = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / HISTORY_SLICE).cast("int").alias("slices"))
    groups = max(seen.sparkSession.sparkContext.defaultParallelism, -(-seen.count() // HISTORY_ROWS))
    group = F.pmod(F.xxhash64("user_id", "slice"), F.lit(groups)).alias("group")
    # Both sides take columns from the same tables, so that each needs its own names for them.
    columns = [F.col(c).alias(c) for c in ("user_id", "slice", "item_id", "t_idx", "t_w")]
    kept = seen.join(slices, "user_id").join(vectors, "item_id").withColumn(
        "slice", F.pmod(F.xxhash64("item_id"), F.col("slices")).cast("int")).select(group, *columns)
    wanted = asked.join(slices, "user_id").join(vectors, "item_id").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(group, *columns)
    nearest = wanted.groupBy("group").cogroup(kept.groupBy("group")).applyInPandas(
        _nearest_by_user, "user_id string, item_id string, because_item_id string, score double")
    return top_k_per_key(nearest, ["user_id", "item_id"], [score_key("score").desc(), F.col("because_item_id").asc()], 1).drop("rank")


def _nearest_by_user(wanted: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
    kept = kept.sort_values("item_id", kind="stable").reset_index(drop=True)
    vectors = TextVectors(kept["t_idx"], kept["t_w"])
    rows_of = kept.groupby(["user_id", "slice"]).indices
    ids, found = kept["item_id"].to_numpy(object), []
    for user, part, item, terms, weights in zip(*(wanted[c] for c in ("user_id", "slice", "item_id", "t_idx", "t_w"))):
        rows = rows_of.get((user, part))
        if rows is not None:
            scores = vectors.products(*vectors.local(terms, weights), rows)
            best = int(first_k(scores, 1)[0])
            if round(scores[best], SCORE_DECIMALS) > 0:
                found.append((user, item, ids[rows[best]], scores[best]))
    return pd.DataFrame(found, columns=["user_id", "item_id", "because_item_id", "score"])


def text_audience(items: DataFrame, profiles: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, user_id, score)``: the ``k`` users whose profile is closest to each item's text.

    ``items (item_id, term_idx, weight)`` are unit vectors, ``profiles (user_id, term_idx, weight)``
    of any length; ``known (user_id, item_id)`` pairs are left out, and so are users without a common term.
    """
    queries = sparse_vectors(items, "item_id").select(F.col("item_id").alias("qid"), "t_idx", "t_w", F.lit(1.0).alias("q_norm"))
    users = sparse_vectors(profiles, "user_id").select(
        F.col("user_id").alias("cid"), "t_idx", F.transform("t_w", lambda w: w / F.col("q_norm")).alias("t_w"))
    top = blocked_top_k(queries, users, k, Scorer("text"), materialize=True,
                        exclude=known.select(F.col("item_id").alias("qid"), F.col("user_id").alias("cid")))
    return top.filter(score_key("score") > 0).select(
        F.col("qid").alias("item_id"), F.col("rank").cast("int"), F.col("cid").alias("user_id"), "score")


def recommend_for_users(user_ids: DataFrame, history: DataFrame, model: ContentModel, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, score)``: for each requested user with a profile,
    the ``k`` covered items they have not seen, closest to the profile."""
    users = user_ids.select("user_id").distinct()
    hist = history.join(users, "user_id")
    profiles = sparse_vectors(user_profiles(hist, model), "user_id")
    seen = hist.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    queries = covered_users(hist, model).join(profiles, "user_id", "left").select(
        F.col("user_id").alias("qid"),
        F.coalesce("t_idx", F.array().cast("array<int>")).alias("t_idx"),
        F.coalesce("t_w", F.array().cast("array<double>")).alias("t_w"),
        F.coalesce("q_norm", F.lit(0.0)).alias("q_norm"))
    top = blocked_top_k(queries, item_candidates(model), k, Scorer("text"), exclude=seen, materialize=True)
    return top.select(F.col("qid").alias("user_id"), F.col("rank").cast("int"), F.col("cid").alias("item_id"), "score")
