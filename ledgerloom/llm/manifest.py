"""A Merkle manifest: one digest for a dataset, and for each document a proof that it belongs to it.

A document's leaf is the SHA-256 of its fields. The leaves of a group (say, a language),
in order of doc_id, are the bottom of a tree: each ``FANOUT`` neighbours become the
digest of their digests, until one is left, the group's top. The groups' tops form a tree of
the same kind, and its top is the root. A document's proof holds, level by level, the digests
beside its own; with them anyone can recompute the root from the document alone.

Trees are folded several levels at a time. One aggregation spreads what lies below a
node over columns, one for each place. The columns together give the digests above
them, and all columns but a node's own are its siblings. On the way back down each node
hands its siblings to the nodes below it. No step gathers a group, and work is spread evenly.

Null fields are written as ``-``, and documents with a null group are a group of their own,
the first. Rows with the same doc_id are leaves of their own, ordered by their digests. An
empty table has no rows. Columns that aren't asked for play no part, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import join_back
from ledgerloom.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
#: Nodes that one aggregation spreads over columns, at most.
WIDTH = 8


def field_text(value: Column) -> Column:
    """``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: list[Column]) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def proof_digest(steps: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with the size of their ``tree`` and their place in it, from 0 on by ``order``."""
    ranged = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return join_back(ranged, parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def levels_at_once(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= WIDTH:
        levels += 1
    return levels


def fold(nodes: DataFrame, fanout: int) -> DataFrame:
    """The nodes some levels above ``nodes`` (tree, size, place, digest, row), in the same columns.

    ``slot_k`` is the k-th of the nodes below, ``size_i`` the tree's size i levels up, and
    ``at_i_k`` the k-th digest there.
    """
    levels = levels_at_once(fanout)
    width = fanout**levels
    slot = F.col("place") % width
    folded = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("place")).agg(
        F.max("size").alias("size_0"), *[F.max(F.when(slot == k, F.struct("digest", "row"))).alias(f"slot_{k}") for k in range(width)])
    folded = folded.withColumns({f"at_0_{k}": F.col(f"slot_{k}.digest") for k in range(width)})
    for level in range(levels):
        size, above = F.col(f"size_{level}"), {}
        for k in range(width // fanout ** (level + 1)):
            run = [F.col(f"at_{level}_{n}") for n in range(k * fanout, (k + 1) * fanout)]
            # The top of a tree stays as it is.
            digest = F.when(size > 1, F.sha2(F.concat_ws("", *run), 256)).otherwise(run[0])
            above[f"at_{level + 1}_{k}"] = F.when(run[0].isNotNull(), digest)
        folded = folded.withColumns({f"size_{level + 1}": F.floor((size + fanout - 1) / fanout), **above})
    return folded.withColumns({"size": F.col(f"size_{levels}"), "digest": F.col(f"at_{levels}_0"), "row": F.lit(None).cast("int")})


def grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """What ``fold`` gives from the leaves up to the tops of all trees."""
    most = leaves.agg(F.max("size")).first()[0] or 1
    storeys = [cut_lineage(fold(leaves, fanout))]
    while (most := -(-most // fanout ** levels_at_once(fanout))) > 1:
        storeys.append(cut_lineage(fold(storeys[-1].select("tree", "size", "place", "digest", "row"), fanout)))
    return storeys


def siblings(slot: int, fanout: int) -> Column:
    """What stands before and after a node and the nodes above it in their runs, level by level."""
    steps = []
    for level in range(levels_at_once(fanout)):
        own = slot // fanout**level
        first = own - own % fanout
        before, after = (F.concat_ws("", F.lit(""), *[F.col(f"at_{level}_{k}") for k in places])
                         for places in (range(first, own), range(own + 1, first + fanout)))
        steps.append(F.when(F.col(f"size_{level}") > 1, F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


def descend(storeys: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, digest, row, steps, top) of each leaf, from the ``steps`` and ``top`` that ``tops`` has for each tree."""
    width = fanout ** levels_at_once(fanout)
    paths = tops.select("tree", F.lit(0).cast("long").alias("place"), "steps", "top")
    for storey in reversed(storeys):
        below = F.array(*[F.when(F.col(f"slot_{k}").isNotNull(), F.struct(
            (F.col("place") * width + k).alias("place"), f"slot_{k}.digest", f"slot_{k}.row",
            F.concat(siblings(k, fanout), F.col("steps")).alias("steps"))) for k in range(width)])
        paths = join_back(storey, paths, ["tree", "place"]).select("tree", "top", F.explode(F.array_compact(below)).alias("node")).select("tree", "top", "node.*")
    return paths


def prove(docs: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] = FIELDS, group: str = "lang", fanout: int = FANOUT) -> DataFrame:
    """(doc_id, leaf, subroot, root, steps) for each row of ``docs``, and the columns in ``keep``.

    ``steps`` is the proof: before and after each digest on the way from the leaf to the root, the digests of its siblings.
    """
    leaves = cut_lineage(docs.select(F.col(group).alias("tree"), leaf_digest([F.col(f) for f in fields]).alias("digest"),
                                     F.struct("doc_id", F.struct(F.lit(0).alias("_"), *keep).alias("kept")).alias("row"), F.col("doc_id").alias("id")))
    groups = grow(numbered(leaves, ["id", "digest"]).drop("id"), fanout)
    subroots = groups[-1].select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("row"), F.col("tree").alias("group"))
    whole = grow(numbered(subroots, ["group"]).drop("group"), fanout)
    root = whole[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("steps"), F.col("digest").alias("top"))
    tops = descend(whole, root, fanout).select("row.group", "steps", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return (descend(groups, tops.withColumnRenamed("group", "tree"), fanout)
            .select("row.doc_id", F.col("digest").alias("leaf"), "top.subroot", "top.root", "steps", *[F.col(f"row.kept.{c}").alias(c) for c in keep]))
