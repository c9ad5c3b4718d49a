"""Lookups that turn codes and names typed in sheets into master ids.

The central operator is :func:`resolve`: ordered tiers of equality or substring
tests, where the first tier with any match wins and, inside it, the lowest id
wins.  Work is done once per distinct key, never per row, and substring tiers
only see keys that the equality tiers left unresolved.

Substring tests (``master contains cell``) would be a nested loop if written
naively.  :func:`contains_pairs` blocks them instead: each cell picks the eight
characters of it that start with its rarest 3-gram, or that 3-gram if it is shorter, and only master rows
holding them are tested, in parts where they are many.  A cell can only be inside a master value that
contains all of its characters in a row, so no match is lost.  Cells of one or two
characters are matched exactly against the 1- and 2-grams of master values.

Spark sizes a join side by the files behind it.  Values cut into grams or gathered from several columns
are many times larger, so the hints keep Spark from sending them whole to the driver and all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

#: Master values that one task tests for a 3-gram; more are split up by id.
GRAM_ROWS = 10_000
#: Characters in a row by which longer cells find master values: of 3-grams alone, each is in more values the more there are.
WINDOW = 8
#: The most frequent 3-grams, which every task knows.
COMMON_GRAMS = 1_000
#: Up to so many distinct keys go to every task; with more, rows and keys are shuffled.
FEW_KEYS = 20_000


@dataclass(frozen=True)
class Tier:
    """One step of a prioritised lookup.

    ``cell`` is computed on the input rows and ``master`` on the master rows
    (a list of master expressions means "any of them");
    both should already be normalised (trimmed, case-folded) the same way.
    ``op`` is ``eq`` (equal) or ``contains`` (the master key contains the cell
    key, as literal text).  ``where`` restricts the master rows of this tier.
    """

    name: str
    cell: Column
    master: Column | list
    op: str = "eq"
    where: Column | None = None


def _grams(c: str, n: int) -> Column:
    return F.array_distinct(F.expr(
        f"transform(sequence(1, greatest(length({c}) - {n} + 1, 1)), i -> substring({c}, i, {n}))"))


def _found_parts(needles: DataFrame, hay: DataFrame, t: list[str]) -> DataFrame:
    """``(*t, v, id)`` for needles of three or more characters; a pair may come twice."""
    freq = hay.select(*t, F.explode(_grams("h", 3)).alias("g")).groupBy(*t, "g").agg(F.count(F.lit(1)).alias("n"))
    # All other 3-grams are in less than a thousandth of the postings.
    common = F.broadcast(freq.where(F.col("n") > GRAM_ROWS).orderBy(F.col("n").desc(), *t, "g").limit(COMMON_GRAMS)
                         .select(*t, "g", F.ceil(F.col("n") / F.lit(GRAM_ROWS)).cast("int").alias("_parts")))
    size = F.when(F.length("v") < WINDOW, F.lit(3)).otherwise(F.lit(WINDOW))
    windows = F.transform(F.sequence(F.lit(1), F.length("v") - size + 1), lambda i: F.substring(F.col("v"), i, size))
    picked = (needles.where(F.length("v") >= 3).select(*t, "v", F.explode(windows).alias("w")).withColumn("g", F.substring("w", 1, 3))
              .join(freq.hint("merge"), [*t, "g"], "left").fillna(0, ["n"])
              .groupBy(*t, "v").agg(F.min(F.struct("n", "g", "w")).alias("_rarest")).select(*t, "v", "_rarest.g", "_rarest.w"))
    parts = F.coalesce("_parts", F.lit(1))
    picked = picked.join(common, [*t, "g"], "left").select(
        *t, "v", "w", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    postings = hay.select(*t, "id", F.explode(F.array_distinct(F.concat(_grams("h", 3), _grams("h", WINDOW)))).alias("w"))
    postings = postings.withColumn("g", F.substring("w", 1, 3)).join(common, [*t, "g"], "left").select(
        *t, "id", "w", F.pmod(F.xxhash64("id"), parts).cast("int").alias("_part"))
    near = picked.join(postings.hint("merge"), [*t, "w", "_part"]).select(*t, "v", "id")
    return near.join(hay.hint("merge"), [*t, "id"]).where(F.instr(F.col("h"), F.col("v")) > 0).select(*t, "v", "id")


def _short_parts(needles: DataFrame, hay: DataFrame, t: list[str]) -> DataFrame:
    """``(*t, v, id)`` for needles of one or two characters, of which an alphabet makes few; a pair may come twice."""
    parts = hay.select(*t, "id", F.explode(F.array_distinct(F.concat(_grams("h", 1), _grams("h", 2)))).alias("v"))
    return parts.join(F.broadcast(needles.where(F.length("v") < 3)), [*t, "v"]).select(*t, "v", "id")


def contains_pairs(needles: DataFrame, hay: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """All ``(*tags, v, id)`` where ``hay.h`` contains ``needles.v`` as literal text.

    ``needles`` has a string column ``v``; ``hay`` has ``id`` and ``h``.  Rows
    only meet rows with equal ``tags`` columns (e.g. a tier number), so several
    independent substring lookups share one pass.  Where only the lowest id and
    the number of matches count, :func:`contains_lowest` gives no pairs.
    """
    t = list(tags)
    needles = needles.select(*t, "v").where(F.length("v") > 0).distinct()
    hay = hay.select(*t, "id", "h").where(F.col("h").isNotNull())
    return _found_parts(needles, hay, t).unionByName(_short_parts(needles, hay, t)).distinct()


def contains_lowest(needles: DataFrame, hay: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """``(*tags, v, low, n)``: the lowest id in ``hay`` whose ``h`` contains ``v``, and how many do; no row where none does.

    Columns as for :func:`contains_pairs`.
    """
    t = list(tags)
    needles = needles.select(*t, "v").where(F.length("v") > 0).distinct()
    hay = hay.select(*t, "id", "h").where(F.col("h").isNotNull())
    found = _found_parts(needles, hay, t).unionByName(_short_parts(needles, hay, t))
    return found.groupBy(*t, "v").agg(F.min("id").alias("low"), F.countDistinct("id").alias("n"))


def _master_keys(master: DataFrame, tiers: list[tuple[int, Tier]], id_col: str) -> DataFrame:
    """``(_t, id, h)``: every tier's master key values, from one scan of the
    master (an array of tagged keys exploded per row)."""
    keys = []
    for i, tier in tiers:
        for k in (tier.master if isinstance(tier.master, (list, tuple)) else [tier.master]):
            value = k if tier.where is None else F.when(tier.where, k)
            keys.append(F.struct(F.lit(i).alias("_t"), value.alias("h")))
    out = master.select(F.col(id_col).alias("id"), F.explode(F.array(*keys)).alias("_k"))
    return out.select("_k._t", "id", "_k.h").where(F.col("h").isNotNull())


@dataclass(frozen=True)
class Lookup:
    """One of several lookups over the same rows: see :func:`resolve_all`."""

    master: DataFrame
    tiers: list[Tier]
    prefix: str
    id_col: str = "id"


def resolve(df: DataFrame, master: DataFrame, tiers: list[Tier], prefix: str,
            id_col: str = "id") -> DataFrame:
    """Adds ``<prefix>_id``, ``<prefix>_tier`` and ``<prefix>_candidates``.

    Tiers are tried in order; the first with any match wins, the lowest id
    inside it, and ``candidates`` counts that tier's matches.  Null keys never
    match; unmatched rows get a null id, tier ``none`` and 0 candidates.  The
    row count of ``df`` is kept.
    """
    return resolve_all(df, [Lookup(master, tiers, prefix, id_col)])


def resolve_all(df: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """:func:`resolve` for several lookups, none of which needs the result of another.

    One pass over ``df`` gathers the distinct keys of all lookups and checkpoints
    them; a second one attaches what was found.  So the input is read twice
    however many lookups there are, and nothing stays in the executors' memory.
    How the results are attached depends on the number of keys, as the size that
    Spark expects them to have is that of the files behind them.
    """
    keys = [f"_key{n}" for n in range(len(lookups))]
    d = df.withColumns({k: F.struct(*[t.cell.alias(f"_k{i}") for i, t in enumerate(lookup.tiers)])
                        for k, lookup in zip(keys, lookups)})
    asked = F.array(*[F.struct(F.lit(n).alias("_n"), *[
        (F.col(k) if k == own else F.when(F.lit(False), F.col(k))).alias(k) for k in keys]) for n, own in enumerate(keys)])
    distinct = cut_lineage(d.select(F.explode(asked).alias("_a")).select("_a.*").distinct())
    counts = {r["_n"]: r["count"] for r in distinct.groupBy("_n").count().collect()}
    # Rows without any cell to look up find nothing; where they are many, no single task gets them all.
    row = F.xxhash64(*(["_source", "_row"] if {"_source", "_row"} <= {*df.columns} else [c for c, kind in df.dtypes if "map<" not in kind]))
    for n, (key, lookup) in enumerate(zip(keys, lookups)):
        few = counts.get(n, 0) <= FEW_KEYS
        best = _best_matches(distinct.where(F.col("_n") == n).select(F.col(key).alias("_key")), lookup, few)
        if few:
            d = d.join(F.broadcast(best), d[key].eqNullSafe(best["_key"]), "left")
        else:
            best = best.withColumn("_spread", F.xxhash64("_key"))
            blank = reduce(and_, [F.col(key)[f"_k{i}"].isNull() for i in range(len(lookup.tiers))])
            d = d.withColumn("_at", F.when(blank, row).otherwise(F.xxhash64(key)))
            d = d.join(best.hint("merge"), (d["_at"] == best["_spread"]) & d[key].eqNullSafe(best["_key"]), "left").drop("_at", "_spread")
        d = d.withColumns({f"{lookup.prefix}_id": F.col("_id"),
                           f"{lookup.prefix}_tier": F.coalesce(F.col("_tier"), F.lit("none")),
                           f"{lookup.prefix}_candidates": F.coalesce(F.col("_hits"), F.lit(0)).cast("long")})
        d = d.drop("_id", "_tier", "_hits", "_key", key)
    return d


def _best_matches(keys: DataFrame, lookup: Lookup, few: bool = False) -> DataFrame:
    """``(_key, _id, _tier, _hits)`` for each distinct key that matches.

    All equality tiers run as one join on ``(tier, key)``; all substring tiers run as one
    gram-blocked join, each only for keys that no equality tier ranked before it resolved.
    ``few`` keys (see :data:`FEW_KEYS`) pick the master keys that are gathered at all.
    """
    tiers = lookup.tiers
    exploded = keys.select("_key", F.posexplode(F.array(*[F.col("_key")[f"_k{i}"] for i in range(len(tiers))]))
                           .alias("_t", "v")).where(F.col("v").isNotNull())
    eq = [(i, t) for i, t in enumerate(tiers) if t.op == "eq"]
    contains = [(i, t) for i, t in enumerate(tiers) if t.op == "contains"]
    unknown = [t.op for t in tiers if t.op not in ("eq", "contains")]
    if unknown:
        raise ValueError(f"unknown tier op {unknown[0]!r}")
    hits = None
    if eq:
        masters = _master_keys(lookup.master, eq, lookup.id_col)
        if few:
            masters = masters.join(F.broadcast(exploded.select("_t", F.col("v").alias("h")).distinct()), ["_t", "h"], "left_semi")
        grouped = (masters.groupBy("_t", "h")
                   .agg(F.min("id").alias("_hid"), F.countDistinct("id").alias("_hn")))
        hits = exploded.join(grouped.hint("merge"), (exploded["_t"] == grouped["_t"]) & (exploded["v"] == grouped["h"])
                             ).select("_key", exploded["_t"], "_hid", "_hn")
    if contains:
        # A key that an equality tier settled skips the substring tiers ranked after it.
        pending = exploded.where(F.col("_t").isin([i for i, _ in contains]))
        if hits is not None:
            settled = hits.groupBy("_key").agg(F.min("_t").alias("_by"))
            pending = pending.join(settled.hint("merge"), "_key", "left").where("_by IS NULL OR _t < _by").drop("_by")
        needles = pending.select("_t", "v")
        lowest = contains_lowest(needles, _master_keys(lookup.master, contains, lookup.id_col), tags=("_t",))
        found = pending.join(lowest.hint("merge"), ["_t", "v"]).select("_key", "_t", F.col("low").alias("_hid"), F.col("n").alias("_hn"))
        hits = found if hits is None else hits.unionByName(found)
    best = hits.groupBy("_key").agg(F.min(F.struct("_t", "_hid", "_hn")).alias("_b"))
    names = F.element_at(F.array(*[F.lit(t.name) for t in tiers]), F.col("_b._t") + 1)
    return best.select("_key", F.col("_b._hid").alias("_id"), names.alias("_tier"), F.col("_b._hn").alias("_hits"))


def lookup(df: DataFrame, master: DataFrame, cell: Column, master_key: Column, prefix: str,
           where: Column | None = None, id_col: str = "id",
           scope: tuple[Column, Column] | None = None) -> DataFrame:
    """Left equi-join to the lowest-id master row with an equal key; one row out
    per row in.  ``scope`` (row column, master column) restricts matches to
    master rows of the same scope, e.g. a packaging name within its product."""
    if scope is not None:
        cell = F.when(scope[0].isNotNull() & cell.isNotNull(), F.struct(scope[0].alias("s"), cell.alias("k")))
        master_key = F.when(scope[1].isNotNull() & master_key.isNotNull(),
                            F.struct(scope[1].alias("s"), master_key.alias("k")))
    return resolve(df, master, [Tier("eq", cell, master_key, "eq", where)], prefix, id_col)


def match_unique(keys: DataFrame, master: DataFrame, key: str, master_key: Column,
                 id_col: str = "id") -> DataFrame:
    """Accepts a match only when exactly one master row has the key:
    ``status`` found, ambiguous or missing, with ``matches``."""
    grouped = (master.select(F.col(id_col).alias("_mid"), master_key.alias("_mk"))
               .where(F.col("_mk").isNotNull())
               .groupBy("_mk").agg(F.countDistinct("_mid").alias("matches"),
                                   F.min("_mid").alias("_first")))
    out = keys.join(grouped, keys[key] == grouped["_mk"], "left").drop("_mk")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return (out.withColumn("matches", matches)
            .withColumn("status", F.when(matches == 1, "found")
                        .when(matches > 1, "ambiguous").otherwise("missing"))
            .withColumn("partner_id", F.when(matches == 1, F.col("_first")))
            .drop("_first"))


def match_band(df: DataFrame, value: Column, master: DataFrame, master_value: Column,
               tolerance: float, prefix: str, id_col: str = "id") -> DataFrame:
    """Band join: master rows whose value lies strictly within ``tolerance`` of
    the input value.  Both sides are bucketed by ``floor(value / tolerance)``
    and matched on the same and neighbouring buckets, then tested exactly, so
    the join stays an equi-join."""
    d = df.withColumn("_bv", value)
    vals = d.select("_bv").where(F.col("_bv").isNotNull()).distinct()
    m = master.select(F.col(id_col).alias("_mid"), master_value.alias("_mv")).where(
        F.col("_mv").isNotNull())
    m = m.withColumn("_b", F.explode(F.array(*[
        (F.floor(F.col("_mv") / F.lit(tolerance)) + F.lit(k)).cast("long") for k in (-1, 0, 1)])))
    vals = vals.withColumn("_b", F.floor(F.col("_bv") / F.lit(tolerance)).cast("long"))
    hits = (vals.join(m, "_b").where(F.abs(F.col("_mv") - F.col("_bv")) < F.lit(tolerance))
            .groupBy("_bv").agg(F.min("_mid").alias(f"{prefix}_id"),
                                F.countDistinct("_mid").alias(f"{prefix}_candidates")))
    out = d.join(hits, "_bv", "left").drop("_bv")
    return out.withColumn(f"{prefix}_candidates",
                          F.coalesce(F.col(f"{prefix}_candidates"), F.lit(0)).cast("long"))
