"""Reviews and catalog delivered as JSON lines, the raw form of a dataset download.

Every line is parsed once under the table's declared schema. A line that isn't
exactly one object of that schema (cut off, run into the next one, a word where a
number belongs) gives no row, not even a partly null one, and is set aside with its
full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from ..session import path_exists
from .tables import ITEM_META_SCHEMA, REVIEWS_SCHEMA


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, then ``broken``: the line's text if it is broken, else null.

    ``lines`` has one line of text in ``value``. Blank lines are skipped, absent
    fields are null, fields that the schema lacks are ignored.
    """
    # Inside another object, text behind the end of the line's object is an error too.
    wrapped = F.concat(F.lit('{"row":'), F.col("value"), F.lit("}"))
    parsed = F.from_json(wrapped, StructType([StructField("row", schema), StructField("error", StringType())]),
                         {"columnNameOfCorruptRecord": "error"})
    rows = lines.filter(F.col("value").rlike(r"\S")).select("value", parsed.alias("_line"))
    sound = F.col("_line.error").isNull() & F.col("_line.row").isNotNull()
    return rows.select(*[F.when(sound, F.col(f"_line.row.{f.name}")).alias(f.name) for f in schema],
                       F.when(~sound, F.col("value")).alias("broken"))


def land_json_lines(spark: SparkSession, source: str, schema: StructType, out_dir: str) -> None:
    """Write the rows of ``source`` to ``out_dir``, broken lines in a partition of their own."""
    lines = spark.read.option("lineSep", "\n").text(source)
    parse_lines(lines, schema).withColumn("is_broken", F.col("broken").isNotNull()).write.mode("overwrite").partitionBy(
        "is_broken").parquet(out_dir)


def landed_rows(spark: SparkSession, schema: StructType, out_dir: str) -> DataFrame:
    """The sound rows of a landed table."""
    return _landed(spark, schema, out_dir).filter("not is_broken").select(*schema.names)


def broken_lines(spark: SparkSession, schema: StructType, out_dir: str) -> DataFrame:
    """The lines that were set aside, as ``broken``."""
    return _landed(spark, schema, out_dir).filter("is_broken").select("broken")


def _landed(spark: SparkSession, schema: StructType, out_dir: str) -> DataFrame:
    # Declared in full, so that a table without any rows can be read too.
    return spark.read.schema(StructType([*schema.fields]).add("broken", "string").add("is_broken", "boolean")).parquet(out_dir)


def land_json_tables(spark: SparkSession, reviews_source: str, item_meta_source: str, out_dir: str) -> DataFrame:
    """Land both exports under ``out_dir`` once and return the reviews.

    Complete snapshots of both are kept; if either is missing or was left
    half-written, both are written anew.
    """
    tables = {"reviews": (reviews_source, REVIEWS_SCHEMA), "item_meta": (item_meta_source, ITEM_META_SCHEMA)}
    if not all(path_exists(spark, f"{out_dir}/{name}/_SUCCESS") for name in tables):
        for name, (source, schema) in tables.items():
            land_json_lines(spark, source, schema, f"{out_dir}/{name}")
    return landed_rows(spark, REVIEWS_SCHEMA, f"{out_dir}/reviews")
