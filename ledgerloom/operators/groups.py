"""Groups of things that links connect, however long the chain between two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import Rounds


def shared_value_links(keyed: DataFrame) -> DataFrame:
    """(a, b): links from rows (id, value) that connect all ids with an equal value.

    Each id is linked to the value's lowest one, so a value that most ids share
    gives one link for each of them and not one for each pair.
    """
    lowest = keyed.groupBy("value").agg(F.min("id").alias("b"))
    return keyed.join(lowest, "value").where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (a, b) connect to another; the root is its group's lowest node.

    Nodes hang on lower ones. In each round a node hands all nodes that hang on it to the lowest
    node it knows, then hangs on the lowest that it was handed to. Chains shrink by half or
    more, so their number of rounds grows with the logarithm of their length.
    Null nodes are linked to nothing.
    """
    rounds = Rounds(links.sparkSession)
    hung = rounds.hand_on(_hung(links.where("a IS NOT NULL AND b IS NOT NULL"), F.col("a"), F.col("b")))
    before = _state(hung)
    while True:
        known = hung.unionByName(hung.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = known.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        handed = _hung(known.where("root > node").join(lowest.hint("merge"), "node"), F.col("root"), F.col("low"))
        handed = rounds.hand_on(handed)
        lowest = handed.groupBy("node").agg(F.min("root").alias("low"))
        others = handed.join(lowest.hint("merge"), "node").where("root != low")
        hung = rounds.hand_on(_hung(others, F.col("root"), F.col("low")).unionByName(lowest.withColumnRenamed("low", "root")).distinct())
        after = _state(hung)
        if after == before:
            return hung
        before = after


def _hung(pairs: DataFrame, one: Column, other: Column) -> DataFrame:
    """Each pair once, the higher node on the lower one."""
    return pairs.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).where("node != root").distinct()


def _state(hung: DataFrame) -> tuple:
    """Equal for equal sets of rows, and hardly ever for others."""
    return tuple(hung.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
