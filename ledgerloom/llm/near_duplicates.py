"""Near duplicates by ordered MinHash.

A text is the sequence of its five-word runs, the n-th copy of a run labelled n.
Each of several random orders of all runs picks a text's smallest runs; these, in
the order in which the text has them, make one key. Texts that are a few edits
apart share keys; texts with the same runs in another order do not. Each text with
a key is first compared with two texts of that key, its centre and its first, which joins
most groups. Texts that share a key and are still in different groups are then all compared.

A comparison aligns both sequences within the band of offsets that the required
similarity leaves open. Similarity is matched runs over all runs of both texts.
Linked texts form groups, and a group takes its smallest doc_id.

Nulls and texts without a word are like nothing else and form groups of their own.
Equal texts are one text to all of this; a doc_id that several texts share is
handled as several documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words
from ledgerloom.llm.workers import tidy
from ledgerloom.session import cut_lineage

RUN_WORDS = 5
SIMILARITY = 0.8
#: Random orders, and smallest runs taken from each: texts of similarity s share a key with probability
#: 1 - (1 - s**PICKS)**ORDERS, which is 0.9999 at 0.8. With few runs to pick from it is lower.
ORDERS = 32
PICKS = 6
#: Texts of up to so many runs also have keys by which all their near duplicates of such a length are found.
SHORT = 14
#: Texts of a key that are compared with each other at a time.
BLOCK = 512

SEEDS = words.mix(np.arange(1, ORDERS + 1, dtype=np.uint64) * np.uint64(words.BASE)) | np.uint64(1)


def sequence(text: bytes) -> np.ndarray:
    """The labelled word runs of a text, in order."""
    return words.label_repeats(words.runs(words.word_hashes(text), RUN_WORDS))


def sketch(runs: np.ndarray) -> np.ndarray:
    """A key for each random order: its smallest runs, as the text orders them. Short texts have more."""
    if len(runs) < PICKS:
        return short_keys(runs)
    picks = PICKS
    keys = np.empty(ORDERS, np.uint64)
    block = max(1, 2**20 // len(runs))
    for k in range(0, ORDERS, block):
        seeds = SEEDS[k : k + block, None]
        ranks = (runs ^ (seeds >> np.uint64(7))) * seeds
        places = np.argpartition(ranks, picks - 1, axis=1)[:, :picks] if picks < len(runs) else np.tile(np.arange(picks), (len(seeds), 1))
        chosen = runs[np.sort(places, axis=1)]
        total = seeds[:, 0].copy()
        for p in range(picks):
            total = words.mix(total * np.uint64(words.BASE) + chosen[:, p])
        keys[k : k + block] = total
    return np.concatenate([keys, short_keys(runs)]) if len(runs) <= SHORT else keys


def short_keys(runs: np.ndarray) -> np.ndarray:
    """A key for each choice of runs that a near duplicate may lack: what is left of the text."""
    most = int(len(runs) * (1 - SIMILARITY) + 1e-9)
    return np.concatenate([words.runs(np.delete(runs, gone), len(runs)) for n in range(most + 1) for gone in combinations(range(len(runs)), n)])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched runs of the best banded alignment over all runs of both; 0 when below ``least``.

    No value repeats within a sequence, so the alignment is the longest chain of
    matches that rises in both. An alignment that reaches ``least`` leaves at most
    (1 - least) / (1 + least) of all runs unmatched, which bounds the offset of its matches.
    """
    total = len(a) + len(b)
    needed = total * least / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[at]
    match = b[places] == a
    band = total - 2 * needed + 1e-9
    match &= np.abs(places - np.arange(len(a))) <= band
    rising = places[match]
    if len(rising) < needed - 1e-9:
        return 0.0
    chain = len(rising) if (np.diff(rising) > 0).all() else _longest_rise(rising)
    return chain / (total - chain) if chain >= needed - 1e-9 else 0.0


def _longest_rise(values: np.ndarray) -> int:
    from bisect import bisect_left

    ends: list[int] = []
    for v in values.tolist():
        k = bisect_left(ends, v)
        ends[k : k + 1] = [v]
    return len(ends)


@tidy
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [sequence(t.as_buffer()) if t.is_valid else np.zeros(0, np.uint64) for t in batch["text"].cast(pa.large_binary())]
        keys = [sketch(runs).view(np.int64) for runs in made]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["class"], pa.array([len(r) for r in made], pa.int64()),
            pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate([*keys, np.zeros(0, np.int64)]))],
            ["doc_id", "class", "n_runs", "keys"])


@tidy
def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, np.ndarray] = {}
    for batch in batches:
        left, right = batch["a"].to_pylist(), batch["b"].to_pylist()
        texts = zip(batch["a_text"].cast(pa.large_binary()), batch["b_text"].cast(pa.large_binary()), strict=True)
        near = []
        for a, b, (a_text, b_text) in zip(left, right, texts, strict=True):
            if a not in known:
                known = {a: sequence(a_text.as_buffer())}
            near.append(similarity(known[a], sequence(b_text.as_buffer())) > 0)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))


def text_class(text: Column) -> Column:
    """Equal texts have equal classes."""
    return F.unhex(F.md5(text))


def shared_keys(texts: DataFrame) -> DataFrame:
    """(class, n_runs, doc_id, ties, key): a row for each key that a text shares with others."""
    keyed = texts.select("class", "n_runs", "doc_id", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(keyed.join(sizes, "key").groupBy("class", "n_runs", "doc_id")
                         .agg(F.sum("size").alias("ties"), F.collect_list("key").alias("keys")))
    return shared.withColumn("key", F.explode("keys")).drop("keys")


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes, a < b, that share a key: each with the centre and the first class of the key.

    The centre is the text that shares its keys with most others. In a family of edited copies
    that is the original, to which copies are linked that are too far from each other.
    """
    member = F.struct("class", "n_runs")
    ends = shared.groupBy("key").agg(F.max_by(member, F.struct("ties", "class")).alias("centre"), F.min(member).alias("first"))
    pairs = shared.join(ends, "key").select(member.alias("one"), F.explode(F.array("centre", "first")).alias("other"))
    return (pairs.where("one.class != other.class")
            .where(F.least("one.n_runs", "other.n_runs") >= F.lit(SIMILARITY) * F.greatest("one.n_runs", "other.n_runs"))
            .select(F.least("one.class", "other.class").alias("a"), F.greatest("one.class", "other.class").alias("b")).distinct())


def class_texts(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(class, text) of every class in ``shared``, once."""
    wanted = shared.select("class", F.col("doc_id").alias("wanted_doc")).distinct().withColumnRenamed("class", "wanted")
    texts = docs.select("doc_id", "text", text_class(F.col("text")).alias("class"))
    return cut_lineage(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_doc")) & (F.col("class") == F.col("wanted")), "left_semi")
                       .select("class", "text").dropDuplicates(["class"]))


def linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are near duplicates."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("class").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(_compared, "a binary, b binary")


def _open_links(block: pa.Table) -> pa.Table:
    """Links between texts of one pair of blocks that join two groups."""
    classes, sides = block["class"].to_pylist(), block["side"].to_numpy()
    made = [sequence(t.as_buffer()) for t in block["text"].cast(pa.large_binary())]
    sizes = np.array([len(runs) for runs in made])
    near = shared_runs(made) >= (sizes[:, None] + sizes) * SIMILARITY / (1 + SIMILARITY) - 1e-9
    if sides.min() != sides.max():  # pairs within a block have a row of their own
        near &= sides[:, None] != sides
    group = np.unique(np.array(block["root"].to_pylist(), object), return_inverse=True)[1]
    links = []
    for a, b in np.argwhere(np.triu(near, 1)).tolist():
        if group[a] != group[b] and similarity(made[a], made[b]) > 0:
            group[group == group[b]] = group[a]
            links.append(sorted((classes[a], classes[b])))
    return pa.table({side: pa.array([link[k] for link in links], pa.binary()) for k, side in enumerate("ab")})


def shared_runs(made: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sequences share."""
    owners = np.repeat(np.arange(len(made)), [len(runs) for runs in made])
    _, column, copies = np.unique(np.concatenate(made), return_inverse=True, return_counts=True)
    column, owners = (np.cumsum(copies > 1) - 1)[column[copies[column] > 1]], owners[copies[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    total = np.zeros((len(made), len(made)), np.float32)
    for start in range(0, int((copies > 1).sum()), 2**14):
        at = slice(*np.searchsorted(column, [start, start + 2**14]))
        has = np.zeros((len(made), 2**14), np.float32)
        has[owners[at], column[at] - start] = 1
        total += has @ has.T
    return total


def open_links(texts: DataFrame, shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between texts that share a key and are in different groups of ``roots``.

    The texts of a key are dealt into blocks, and each two blocks are compared by themselves,
    so that a large key is the work of many tasks. Keys within one group have no open pair.
    """
    placed = (shared.select("class", "key").join(roots.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("root", F.coalesce("root", "class")))
    keys = (placed.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("size > 2 AND low != high").select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    dealt = (placed.join(keys, "key").withColumn("side", F.pmod(F.hash("class"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "root", "key", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    return dealt.join(texts, "class").groupBy("key", "low", "high").applyInArrow(_open_links, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; the root is the smallest node that links reach.

    Each pass hangs the neighbours of a node on their smallest one, first those above
    the node and then those below it, until every node hangs on its root.
    """
    links = cut_lineage(links.select(F.col("b").alias("node"), F.col("a").alias("root")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(least, "node")
        links = cut_lineage(down.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                            .unionByName(least.select("node", F.col("low").alias("root"))).distinct())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            return links
        before = after


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` between their groups."""
    for side in ("a", "b"):
        links = (links.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side, "left")
                 .withColumn(side, F.coalesce(f"{side}_root", side)).drop(f"{side}_root"))
    links = cut_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if links.isEmpty():
        return roots
    tops = components(links)
    moved = roots.join(tops.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
    return (moved.select("node", F.coalesce("top", "root").alias("root"))
            .unionByName(tops.join(roots, "node", "left_anti")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, class, root): one row for each row of ``docs`` (doc_id, text).

    Groups differ in ``root``; ``group_id`` may be null or shared where doc_ids are.
    """
    rows = cut_lineage(docs.select("doc_id", "text", text_class(F.col("text")).alias("class"))
                       .mapInArrow(_sketches, "doc_id long, class binary, n_runs long, keys array<long>"))
    shared = shared_keys(rows.where("n_runs > 0").dropDuplicates(["class"]))
    texts = class_texts(docs, shared)
    roots = components(linked(texts, candidates(shared)))
    roots = joined(roots, open_links(texts, shared, roots))
    placed = (rows.select("doc_id", F.when(F.col("n_runs") > 0, F.col("class")).alias("class"))
              .join(roots.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("root", F.coalesce("root", "class")))
    lowest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return (placed.join(lowest, "root", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), "class", "root"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id."""
    groups = near_duplicate_groups(docs)
    kept = (groups.where("class IS NOT NULL").groupBy("root").agg(F.min(F.struct("doc_id", "class")).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_doc"), F.col("kept.class").alias("kept_class")))
    own = text_class(docs["text"])
    worded = docs["text"].rlike(r"[^\x20\x09-\x0D]")
    first = (docs.where(worded).join(kept, docs["doc_id"].eqNullSafe(F.col("kept_doc")) & (own == F.col("kept_class")))
             .drop("kept_doc", "kept_class").dropDuplicates(["doc_id", "text"]))
    return first.unionByName(docs.where(~F.coalesce(worded, F.lit(False))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "group_id")
