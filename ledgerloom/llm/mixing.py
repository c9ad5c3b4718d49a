"""Mixes sources to target weights.

A source's size is the words of its documents. The mix gives each source a share by its
weight, but no source more than a number of epochs: what that leaves goes to the
others by weight, until none is over its cap. A source then repeats whole as often as
its target allows, and once more those of its documents that come first in a seeded
random order, up to the target. A document is only ever taken whole.

Nulls and texts without words have size 0 and are repeated like the rest. A null source is a
source of its own. Rows with the same doc_id and text are repeated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

#: Weights of the sources in order of name, over and over.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
EPOCHS = 2.0
#: The random order is cut into 2**12 even ranges, so no window holds a whole source.
RANGE_BITS = 12
PLACE_BITS = 63
#: Sources up to which their targets are sent to every task.
BROADCAST_SOURCES = 100_000


def text_size(text: Column) -> Column:
    """Words of a text, which ASCII white space separates."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(seed: int) -> Column:
    """A document's place in the random order. The text sets documents without a doc_id, or with the same one, apart."""
    return F.shiftright(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from rows of (source, size)."""
    weights = F.array(*map(F.lit, WEIGHTS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = total.select("source", "source_size", (EPOCHS * F.col("source_size")).alias("cap"),
                           weights[(F.row_number().over(by_name) - 1) % len(WEIGHTS)].alias("weight"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources reach their caps in the order of cap over weight. One is capped if the level that
    # the sources before it leave is at least that high.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), none)
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none))
    filled = sources.select("*", level.alias("level"), (F.col("cap") <= level * F.col("weight")).alias("capped"))
    last = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(last["level"] * F.col("weight")).alias("target"))


def repetitions(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, cutoff) from rows of (source, size, place): documents of the
    source are taken ``whole`` times, and once more if their place is at most ``cutoff``."""
    targets = source_targets(sizes).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size"))
    part = F.shiftright("place", PLACE_BITS - RANGE_BITS)
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("part"))
    parts = (sizes.groupBy(F.col("source").alias("of"), part.alias("part")).agg(F.sum("size").alias("size"))
             .select("of", "part", (upto - F.col("size")).alias("begin"), upto.alias("end")))
    # In one range of each source lies the place up to which its documents are repeated once more.
    split = (parts.join(targets, F.col("of").eqNullSafe(F.col("source")))
             .where((F.col("begin") <= F.col("more")) & (F.col("more") < F.col("end"))).select("of", "part", "begin", "more"))
    within = Window.partitionBy("of", "part").orderBy("place")
    reached = F.col("begin") + F.sum("size").over(within) - F.col("size") / 2
    rows = sizes.select("source", "place", "size", part.alias("own"))
    cutoffs = (rows.join(split, F.col("source").eqNullSafe(F.col("of")) & (F.col("own") == F.col("part")))
               .select("of", "part", "place", "more", reached.alias("reached")).groupBy("of")
               .agg(F.coalesce(F.max(F.when(F.col("reached") <= F.col("more"), F.col("place"))), F.min("place") - 1).alias("cutoff")))
    return (targets.join(cutoffs, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", "cutoff"))


def _with_repetitions(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` with source_size, target and copies."""
    found = cut_lineage(repetitions(sizes).withColumnRenamed("source", "of"))
    found = F.broadcast(found) if found.count() <= BROADCAST_SOURCES else found
    extra = F.when(F.col("place") <= F.col("cutoff"), 1).otherwise(0)
    return (rows.join(found, rows["source"].eqNullSafe(F.col("of")))
            .withColumn("copies", (F.col("whole") + extra).cast("int")).drop("of", "whole", "cutoff"))


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of ``docs`` (doc_id, source, text):
    ``taken`` is the words that the mix takes of it, repetitions counted."""
    sizes = cut_lineage(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), place(seed).alias("place")))
    return _with_repetitions(sizes, sizes).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken."""
    sizes = cut_lineage(docs.select("source", text_size(F.col("text")).alias("size"), place(seed).alias("place")))
    whole = docs.select(F.struct(*docs.columns).alias("row"), "source", place(seed).alias("place"))
    return (_with_repetitions(whole, sizes).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mixing_plan(spark.read.parquet(f"{folder}/documents.parquet"))
