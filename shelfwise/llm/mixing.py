"""Mix sources to target weights by weighted random order.

Every source gets a target number of words. A source whose target exceeds its
size is repeated: whole epochs come first, and the rest of the target is filled
with documents in Efraimidis-Spirakis order, in which a document's random key is
exponential with its quality weight as rate, so better documents tend to come
first. Everything runs as DataFrame expressions; texts are read once and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# A word is a run of characters other than the space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# Equal slices of the key range in which running sums are taken separately, so
# that a source holding most documents is summed by many tasks.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Add ``place`` and ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``budget`` times all words. No target passes ``most_epochs`` times the
    source; what is cut off goes to the others by weight until none is above.
    That end state is one water level: a target is the level times the weight,
    or the source's cap where that is lower. With the caps in order of the level
    at which they are met, running sums give the level directly.
    """
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    placed = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("_w", F.element_at(turn, (F.col("place") - 1) % len(weights) + 1))
              .withColumn("_cap", F.lit(float(most_epochs)) * F.col("source_size"))
              .withColumn("_met", F.col("_cap") / F.col("_w")))
    by_level = Window.orderBy("_met", "place")
    full = F.coalesce(F.sum("_cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything) * F.lit(float(budget))
    level = F.max(F.when(F.col("_level") <= F.col("_met"), F.col("_level"))).over(everything)
    return (placed.withColumn("_level", (words - full) / open_weight)
            .withColumn("target", F.coalesce(F.least("_cap", level * F.col("_w")), F.col("_cap")))
            .select("source", "source_size", "place", "target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1),
                budget: float = 1.5, most_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How many words of each row the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quality`` optionally gives a
    positive ``weight`` by ``doc_id`` (1 where it has none; the largest where it
    has several). Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its
    source's), ``taken``, ``copies`` (how often the mix repeats the row) and
    ``text_key`` (tells rows apart that share an id). Documents are taken whole. After
    the last one that fits a source's target, the one whose size comes nearest
    to what is still missing is added if that brings the total closer.

    Null texts and texts without a word have size 0 and are never taken; rows
    without a source form a source of their own; repeated rows count as often
    as they occur; an empty table gives an empty mix. Equal input gives equal
    output, because keys are hashes of the row and not draws.
    """
    spread = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    uniform = (F.shiftrightunsigned(spread, 11) + F.lit(0.5)) / F.lit(float(2**53))
    rows = docs.select(
        F.col("doc_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "mix-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget,
                                    most_epochs), "mix-targets")
    weighed = rows.withColumn("_weight", F.lit(1.0))
    if quality is not None:
        known = quality.groupBy(F.col("doc_id").alias("_id")).agg(F.max("weight").cast("double").alias("_known"))
        weighed = rows.join(known, F.col("doc_id") == F.col("_id"), "left").withColumn(
            "_weight", F.when(F.col("_known") > 0, F.col("_known")).otherwise(1.0)).drop("_id", "_known")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    keyed = (weighed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_epochs", epochs)
             .withColumn("_left", F.col("target") - F.col("_epochs") * F.col("source_size"))
             .withColumn("_key", -F.log(uniform) / F.col("_weight"))
             .withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES))
             .drop("_source", "source", "_weight"))
    in_slice = Window.partitionBy("place", "_slice").orderBy("_key", "doc_id", "text_key", "_row")
    running = stored(keyed.withColumn("_sum", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))), "mix-order")
    slices = running.groupBy("place", "_slice").agg(F.sum("size").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("place").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    ordered = running.join(slices, ["place", "_slice"]).withColumn("_fits", F.col("_sum") + F.col("_before") <= F.col("_left"))
    missing = stored(ordered.groupBy("place").agg(
        (F.max("_left") - F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0))).alias("_missing")), "mix-missing")
    off = F.abs(F.col("size") - F.col("_missing"))
    last = stored(ordered.join(missing, "place").filter(~F.col("_fits") & (off < F.col("_missing")))
                  .groupBy("place").agg(F.min(F.struct(off, "_key", "_row")).getField("_row").alias("_last")), "mix-last")
    copies: Column = F.col("_epochs") + (F.col("_fits") | F.coalesce(F.col("_row") == F.col("_last"), F.lit(False))).cast("int")
    return (ordered.join(last, "place", "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "text_key"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with every row as often as ``mix`` repeats it, in the same columns."""
    wanted = mix.filter("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.max("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return (docs.join(wanted, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
