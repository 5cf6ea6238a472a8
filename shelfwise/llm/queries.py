"""The corpus operators over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers the whole table it names.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import learn_languages, predict_languages
from .mixing import mix_sources
from .neighbours import nearest_neighbours
from .page_text import extract_pages
from .piece_counts import count_pieces
from .sentence_pieces import encode_pieces
from .token_files import read_token_files, write_token_files
from .vector_codes import compress_vectors
from .word_bpe import encode_words
from .word_model import learn_words, score_words


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight by ``doc_id`` from the quality labels: good documents 2, poor ones 0.5."""
    return _table(spark, data_dir, "labels").filter("quality is not null").select(
        "doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_pieces(_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from the token files written for all."""
    files = write_token_files(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(files)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_pages(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(5) == 0).alias("held_out"))
    model = learn_languages(docs.filter(~F.col("held_out")))
    return predict_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(_table(spark, data_dir, "documents"), label_weights(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_words(docs, tokenizer_path("word_bpe_49k.json"), decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors with their errors, also summed by label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.flatten().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    model = learn_words(docs.filter(~F.col("held_out")))
    return score_words(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
