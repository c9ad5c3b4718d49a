"""A trie of conversation prefixes: what many conversations begin with is there once.

A node is a distinct sequence of first turns, its members the conversations that begin with it.
It is named by its smallest member and its depth, which no two nodes share. For each node the
trie gives its members, its children, the childless nodes below it, and the bytes of
text that are saved below it when shared turns are kept only once.

Sums over subtrees come from an Euler tour. Each node has an arc that enters it and one that
leaves it; each arc knows the next one of the tour. List ranking then sums the values on all
arcs from each one to the tour's end: again and again, an arc adds the sum of the arc that it
points to and takes over its pointer. A node's sum is the difference between its two arcs. To save
work, arcs first point no further than to the next of a few arcs drawn at random, and only
those are ranked over the whole tour.

A prefix is known by a sum of 128 bits over its turns and their places. The turns of a
conversation, the children of a node and the members of a prefix are worked on in blocks, so none of these groups must fit a task.

Null roles and texts count as empty. Turns with a null number come first; those with the same number
are ordered by role and text. Rows without a conv_id are one conversation, which
``conv_id`` names only where it is the sole member. An empty table gives an empty trie. Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import join_back, positions
from ledgerloom.session import cut_lineage

#: Turns of a conversation that a window holds at most.
BLOCK_TURNS = 4096
#: Blocks of a node's children, and of conversation numbers, by their hashes or ranges.
CHILD_BLOCKS = 4096
ID_RANGE = 65_536
#: One of so many arcs is ranked over the whole tour.
SPARSE = 32

PARTS = [f"part_{k}" for k in range(4)]


def _digest(place: Column, parts: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", place, *parts)))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, role, text, place): the turns of each conversation in order, from 1 on, nulls as empty texts."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = rows.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    return positions(blocks, ["conv_id"], ["turn", "role", "text"], ["block"], out="place").select("conv_id", "role", "text", "place")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, bytes): the prefix that ends with each of ``turns`` (conv_id, role, text, place)."""
    one, two = F.xxhash64("place", "role", "text"), F.xxhash64(F.lit(1), "text", "role", "place")
    low = F.lit(2**32 - 1)
    halves = [F.shiftrightunsigned(one, 32), one.bitwiseAND(low), F.shiftrightunsigned(two, 32), two.bitwiseAND(low)]
    rows = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"), F.floor(F.col("place") / BLOCK_TURNS).alias("block"),
                        *[half.alias(name) for half, name in zip(halves, PARTS, strict=True)])
    conversation = Window.partitionBy("conv_id").orderBy("block")
    before = rows.groupBy("conv_id", "block").agg(*[F.sum(p).alias(p) for p in PARTS]).select(
        "conv_id", "block", *[(F.sum(p).over(conversation) - F.col(p)).alias(f"before_{p}") for p in PARTS])
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    rows = join_back(rows.withColumns({f"upto_{p}": F.sum(p).over(inside) for p in PARTS}), before, ["conv_id", "block"])
    upto = [F.col(f"upto_{p}") + F.col(f"before_{p}") for p in PARTS]
    return rows.select("conv_id", F.col("place").cast("long").alias("depth"), _digest(F.col("place"), upto).alias("node"),
                       _digest(F.col("place") - 1, [u - F.col(p) for u, p in zip(upto, PARTS, strict=True)]).alias("parent"), "bytes")


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (conv_id, node): the SHA-256 of the numbers of the conversations that end at a node,
    ascending and with commas between them."""
    ranges = ends.where("conv_id IS NOT NULL").groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_joined_digests, "node binary, ends_sha256 string")


def with_family(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the conversations that name their parent, first child and next sibling, each in a struct
    that is null where there is none, and their number of children."""
    block = F.pmod(F.xxhash64("node"), F.lit(CHILD_BLOCKS))
    name = F.struct("conv_id")
    children = nodes.where("parent IS NOT NULL").select("conv_id", "node", "parent", block.alias("block"))
    family = Window.partitionBy("parent")
    blocks = children.groupBy("parent", "block").agg(F.min(F.struct("node", name.alias("name")))["name"].alias("first"), F.count("*").alias("n"))
    blocks = blocks.select("parent", "block", "first", F.lead("first").over(family.orderBy("block")).alias("next_first"),
                           F.row_number().over(family.orderBy("block")).alias("nth"), F.sum("n").over(family).alias("n_children"))
    parents = blocks.where("nth = 1").select(F.col("parent").alias("node"), F.col("first").alias("child"), "n_children")
    blocks = blocks.join(nodes.select(F.col("node").alias("parent"), name.alias("parent_name")), "parent")
    siblings = children.withColumn("sibling", F.lead(name).over(Window.partitionBy("parent", "block").orderBy("node")))
    siblings = siblings.join(blocks, ["parent", "block"]).select("node", "parent_name", F.coalesce("sibling", "next_first").alias("sibling"))
    return nodes.join(parents, "node", "left").join(siblings, "node", "left").fillna(0, ["n_children"])


def euler_tour(nodes: DataFrame) -> DataFrame:
    """(arc, next, leaves, saved): the tour's arcs and what they add. The last arc has no next one."""
    def arc(name: Column, depth: Column, leaves: bool) -> Column:
        return F.struct(name["conv_id"].alias("conv_id"), depth.alias("depth"), F.lit(leaves).alias("leaves"))

    own, depth = F.struct("conv_id"), F.col("depth")
    enter = F.struct(arc(own, depth, False).alias("arc"),
                     F.when(F.col("child").isNotNull(), arc(F.col("child"), depth + 1, False)).otherwise(arc(own, depth, True)).alias("next"),
                     (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    leave = F.struct(arc(own, depth, True).alias("arc"),
                     F.when(F.col("sibling").isNotNull(), arc(F.col("sibling"), depth, False))
                     .when(F.col("parent_name").isNotNull(), arc(F.col("parent_name"), depth - 1, True)).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return nodes.select(F.explode(F.array(enter, leave)).alias("a")).select("a.*")


def jumped(arcs: DataFrame) -> DataFrame:
    """(arc, stop, sum): ``arcs`` (arc, next, leaves, saved, stop) summed up to where they may point. No arc points past
    one that is a ``stop``; ``sum`` is what lies before the arc in ``sum.next``, or before the tour's end."""
    ends = arcs.where("stop").select(F.col("arc").alias("next"), F.lit(True).alias("at_stop"))
    done = F.col("next").isNull() | F.col("at_stop").isNotNull()
    arcs = cut_lineage(arcs.join(ends, "next", "left").select("arc", "stop", F.struct("next", "leaves", "saved", done.alias("done")).alias("sum")))
    state = F.struct("arc", "stop", "sum")
    nothing = F.when(F.lit(False), state)
    further = F.struct(F.col("own.sum.next").alias("next"), *[(F.col(f"asks.sum.{c}") + F.col(f"own.sum.{c}")).alias(c) for c in ("leaves", "saved")], F.col("own.sum.done").alias("done"))
    while not arcs.where("NOT sum.done").isEmpty():
        # No two unfinished arcs point to the same one, so an arc meets one other at most.
        posts = F.array(F.struct(F.col("arc").alias("at"), state.alias("own"), nothing.alias("asks")),
                        F.when(~F.col("sum.done"), F.struct(F.col("sum.next").alias("at"), nothing.alias("own"), state.alias("asks"))))
        met = arcs.select(F.explode(F.array_compact(posts)).alias("p")).groupBy("p.at").agg(F.max("p.own").alias("own"), F.max("p.asks").alias("asks"))
        after = F.array(F.when(F.col("own.sum.done"), F.col("own")), F.when(F.col("asks").isNotNull(), F.struct("asks.arc", "asks.stop", further.alias("sum"))))
        arcs = cut_lineage(met.select(F.explode(F.array_compact(after)).alias("a")).select("a.*"))
    return arcs


def ranked(tour: DataFrame) -> DataFrame:
    """(arc, leaves, saved): the sums from each arc to the end of the tour."""
    near = jumped(tour.withColumn("stop", F.pmod(F.xxhash64("arc"), F.lit(SPARSE)) == 0))
    far = jumped(near.where("stop").select("arc", "sum.next", "sum.leaves", "sum.saved", F.lit(False).alias("stop")))
    rest = far.select(F.col("arc").alias("at"), F.col("sum").alias("rest"))
    return near.join(rest, near["sum.next"] == rest["at"], "left").select(
        "arc", *[(F.col(f"sum.{c}") + F.coalesce(F.col(f"rest.{c}"), F.lit(0))).alias(c) for c in ("leaves", "saved")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names all conversations, if some have no turns. Columns: conv_id,
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256, the
    digest of the conversations that end there.
    """
    rows = cut_lineage(prefixes(numbered_turns(turns)))
    everyone = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.select("conv_id"))
    lengths = join_back(everyone.distinct(), rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("last")), ["conv_id"])
    root = _digest(F.lit(0), [F.lit(0)] * len(PARTS))
    lengths = cut_lineage(lengths.select("conv_id", F.coalesce("last", root).alias("node")))
    top = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = rows.groupBy("node", "depth").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    nodes = cut_lineage(with_family(cut_lineage(nodes.unionByName(top))))
    sums = ranked(euler_tour(nodes))
    sign = F.when(F.col("arc.leaves"), -1).otherwise(1)
    below = sums.groupBy("arc.conv_id", "arc.depth").agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    nodes = join_back(nodes, below, ["conv_id", "depth"]).join(end_digests(lengths), "node", "left")
    return nodes.select("conv_id", "depth", F.col("parent_name.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
