"""From raw documents to token ids: one run through the corpus operators.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as
Parquet and read again as the next stage's documents; all but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.language import UNKNOWN, learn_languages, predict_languages
from shelfwise.llm.mixing import mix_sources, repeat_documents
from shelfwise.llm.near_duplicates import drop_duplicates
from shelfwise.llm.queries import label_weights, tokenizer_path
from shelfwise.llm.word_bpe import encode_words


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which less than a quarter is in known languages; a mix of these stays.

    The model learns from all documents that name their language; if none does,
    only documents without a letter go.
    """
    model = learn_languages(docs, tell_unknown=True)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # All columns travel as one, so that none clashes with the names of the labels.
    named = predict_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    length = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    unknown = F.aggregate("spans", F.lit(0), lambda n, span: n + F.when(span["lang"] == UNKNOWN, span["end"] - span["start"]).otherwise(0))
    return named.filter((length > 0) & (4 * unknown <= 3 * length)).select("document.*")


def without_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources meet their target shares."""
    return repeat_documents(docs, mix_sources(docs, label_weights(spark, data_dir)))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return encode_words(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("without_duplicates", without_duplicates),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
