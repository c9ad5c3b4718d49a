"""Order-aware operators over sheet rows: de-duplication, fill-down, segmenting,
numbering, splitting and renaming.

Row order carries meaning in a sheet, but a window over a whole file would put
one large file in one task.  These operators therefore cut each file into
blocks of ``BLOCK_ROWS`` spreadsheet rows, work inside a block with a window,
and carry what crosses block boundaries (the last value, a running count)
through a small per-block summary that is joined back.  The summary has one
row per block, so it stays small whatever the size of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.cells import address, cell
from ledgerloom.operators.groups import connected_groups
from ledgerloom.session import cut_lineage

BLOCK_ROWS = 1 << 16
SHEET_KEYS = ["_source", "_row"]


def with_blocks(df: DataFrame, order: str = "_row", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``_blk``, the block of ``block_rows`` spreadsheet rows a row falls in."""
    return df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)).cast("long"))


def distinct_rows(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Keeps one copy of rows delivered more than once (same ``_source`` and ``_row``).

    The result is hash partitioned by ``(_source, _blk)``, which every later
    block window reuses without another shuffle.
    """
    if "_blk" not in df.columns:
        df = with_blocks(df, block_rows=block_rows)
    return df.repartition("_source", "_blk").dropDuplicates(["_source", "_blk", "_row"])


def join_back(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Joins on ``keys`` with null-safe equality, keeping the left key columns."""
    r = right.select(*[F.col(k).alias(f"_jk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_jk_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_jk_{k}" for k in keys])


def fill_down(df: DataFrame, values: dict[str, Column], within: tuple[str, ...] = ("_source",),
              order: str = "_row") -> DataFrame:
    """Carries the last non-null value of each expression down the rows of each
    ``within`` group ordered by ``order``; leading nulls stay null.

    ``values`` maps output column names to already-cleaned expressions (blank
    cells as null).  ``df`` must carry ``_blk`` (see :func:`distinct_rows`).
    """
    names = list(values)
    d = df.withColumns({f"_v_{c}": v for c, v in values.items()})
    inside = (Window.partitionBy(*within, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    block_last = d.groupBy(*within, "_blk").agg(*[
        F.max(F.when(F.col(f"_v_{c}").isNotNull(),
                     F.struct(F.col(order).alias("o"), F.col(f"_v_{c}").alias("v"))))
        .getField("v").alias(f"_b_{c}") for c in names])
    before = Window.partitionBy(*within).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(*within, "_blk", *[
        F.last(f"_b_{c}", ignorenulls=True).over(before).alias(f"_c_{c}") for c in names])
    out = d.withColumns({f"_l_{c}": F.last(f"_v_{c}", ignorenulls=True).over(inside) for c in names})
    out = out.join(carry, [*within, "_blk"], "left")
    out = out.withColumns({c: F.coalesce(f"_l_{c}", f"_c_{c}") for c in names})
    return out.drop(*[f"_{p}_{c}" for p in "vlc" for c in names])


def original_rows(picked: DataFrame, sheet: DataFrame, columns: list[str]) -> DataFrame:
    """The cells of the sheet rows in ``picked`` (``_source``, ``_row``, ``reject_reason``) as they came,
    with the reason, each row once.  ``sheet`` may hold copies: they are dropped among the picked rows,
    so that whole rows are shuffled only once."""
    found = sheet.select(*columns).join(picked.select(*SHEET_KEYS, "reject_reason").hint("merge"), SHEET_KEYS)
    return found.dropDuplicates(SHEET_KEYS).select(*columns, "reject_reason")


def fill_down_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """De-duplicates sheet rows and fills the named cells down within each file."""
    return fill_down(distinct_rows(df), {c: cell(c) for c in cols})


def segment_rows(df: DataFrame, value: Column | None = None, mode: str = "on_change", size: int = 5,
                 out: str = "group_id", within: tuple[str, ...] = ("_source",), order: str = "_row") -> DataFrame:
    """Group numbers from 1 within each file.  ``on_change``: a new group on
    every value change and every null (see :func:`segment_on_change`);
    ``on_marker``: a new group at each row whose value is not null (rows
    before the first marker form group 0); ``fixed``: blocks of ``size``
    rows in order.  ``df`` must carry ``_blk``."""
    if mode == "on_change":
        return segment_on_change(df, value, out, within, order)
    if mode == "on_marker":
        counted = running_count(df, value.isNotNull(), "_marks", within, order)
        return counted.withColumnRenamed("_marks", out)
    if mode == "fixed":
        numbered = positions(df, list(within), [order], ["_blk"], out="_pos")
        return numbered.withColumn(out, F.ceil(F.col("_pos") / F.lit(size)).cast("long")).drop("_pos")
    raise ValueError(f"unknown mode {mode!r}")


def running_count(df: DataFrame, flag: Column, out: str, within: tuple[str, ...] = ("_source",),
                  order: str = "_row") -> DataFrame:
    """Running count of rows where ``flag`` holds, up to and including each
    row, within each file; counted inside row blocks and carried across them
    through one row per block.  ``df`` must carry ``_blk``."""
    d = df.withColumn("_f", F.coalesce(flag, F.lit(False)).cast("long"))
    inside = Window.partitionBy(*within, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    totals = d.groupBy(*within, "_blk").agg(F.sum("_f").alias("_n"))
    offsets = totals.select(*within, "_blk", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*within).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    d = d.withColumn("_in", F.sum("_f").over(inside)).join(offsets, [*within, "_blk"], "left")
    return d.withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop("_f", "_in", "_off")


def dedupe_rows(df: DataFrame, key: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """One row per ``key``: the first or last by ``order``.  One partial
    aggregation (no window), so a key holding most rows is combined map-side."""
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols])
    pick = F.min(packed) if keep == "first" else F.max(packed)
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be first or last, not {keep!r}")
    return df.groupBy(*key).agg(pick.alias("_p")).select(*key, *[F.col(f"_p.{c}").alias(c) for c in cols])


def segment_on_change(df: DataFrame, value: Column, out: str = "group_id",
                      within: tuple[str, ...] = ("_source",), order: str = "_row") -> DataFrame:
    """Numbers groups of consecutive rows from 1 within each file: a new group
    starts on every row whose value differs from the previous row's, and on
    every null (so each blank row is a group of its own)."""
    w = Window.partitionBy(*within, "_blk").orderBy(order)
    d = df.withColumn("_sv", value)
    block_last = d.groupBy(*within, "_blk").agg(
        F.max(F.struct(F.col(order).alias("o"), F.col("_sv").alias("v"))).alias("_last"))
    prev_block = block_last.select(
        *within, "_blk",
        F.lag("_last").over(Window.partitionBy(*within).orderBy("_blk")).alias("_pb"))
    d = (d.withColumn("_prev", F.lag("_sv").over(w))
         .withColumn("_first", F.row_number().over(w) == 1)
         .join(prev_block, [*within, "_blk"], "left"))
    prev_val = F.when(F.col("_first"), F.col("_pb").getField("v")).otherwise(F.col("_prev"))
    has_prev = F.when(F.col("_first"), F.col("_pb").isNotNull()).otherwise(F.lit(True))
    change = has_prev & (F.col("_sv").isNull() | prev_val.isNull() | (F.col("_sv") != prev_val))
    d = d.withColumn("_chg", change.cast("long"))
    d = d.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)))
    totals = d.groupBy(*within, "_blk").agg(F.sum("_chg").alias("_n"))
    offsets = totals.select(*within, "_blk", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*within).orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    d = d.join(offsets, [*within, "_blk"], "left")
    d = d.withColumn(out, (F.lit(1) + F.col("_off") + F.col("_run")).cast("long"))
    return d.drop("_sv", "_prev", "_first", "_pb", "_chg", "_run", "_off")


def positions(df: DataFrame, keys: list[str], order: list, buckets: list[str],
              out: str = "position") -> DataFrame:
    """1-based position of each row within ``keys`` ordered by ``order``.

    ``buckets`` must be monotone in ``order`` (rows of an earlier bucket sort
    first), e.g. ``["_source", "_blk"]`` for sheet order.  Rows are numbered
    inside each bucket, and each bucket is offset by the sizes of the earlier
    buckets of its key, so no key is ever gathered into a single task.
    """
    wb = Window.partitionBy(*keys, *buckets).orderBy(*order)
    d = df.withColumn("_rn", F.row_number().over(wb))
    sizes = df.groupBy(*keys, *buckets).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, *buckets,
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    d = join_back(d, offsets, [*keys, *buckets])
    return d.withColumn(out, (F.col("_off") + F.col("_rn")).cast("int")).drop("_rn", "_off")


def fill_from_group(df: DataFrame, group: str, cols: dict[str, Column],
                    order: tuple[str, ...] = ("_source", "_row")) -> DataFrame:
    """Fills nulls with the first non-null value of the same group by ``order``,
    even when that value sits on a later row.  One partial aggregation per
    group, joined back."""
    firsts = df.groupBy(group).agg(*[
        F.min(F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order], v.alias("v"))))
        .getField("v").alias(f"_g_{c}") for c, v in cols.items()])
    d = df.withColumns({f"_o_{c}": v for c, v in cols.items()})
    d = join_back(d, firsts, [group])
    d = d.withColumns({c: F.coalesce(f"_o_{c}", f"_g_{c}") for c in cols})
    return d.drop(*[f"_o_{c}" for c in cols], *[f"_g_{c}" for c in cols])


def split_documents(lines: DataFrame, key: str, max_lines: int, position: str = "position",
                    out: str = "part_name") -> DataFrame:
    """Names the parts of documents over ``max_lines`` lines ``name-1``, ``name-2``
    in line order; smaller documents keep their name.  ``position`` is the
    1-based line position within the document."""
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    d = join_back(lines, counts, [key])
    part = F.ceil(F.col(position) / F.lit(max_lines)).cast("long")
    return d.withColumn(out, F.when(F.col("_lines") > max_lines,
                                    F.concat(F.col(key), F.lit("-"), part.cast("string")))
                        .otherwise(F.col(key))).drop("_lines")


def sheet_runs(df: DataFrame, name: Column) -> DataFrame:
    """Runs of consecutive rows sharing one (already filled-down) name within a
    file: ``_source``, ``first_row``, ``name``, ``group_id``; blank names dropped."""
    seg = segment_on_change(df, name, out="_grp")
    return (seg.withColumn("_name", name).where(F.col("_name").isNotNull())
            .groupBy("_source", "_grp")
            .agg(F.min("_row").alias("first_row"), F.first("_name").alias("name"))
            .withColumnRenamed("_grp", "group_id"))


_UNIQ_SCHEMA = T.StructType([T.StructField("_source", T.StringType()),
                             T.StructField("first_row", T.LongType()),
                             T.StructField("name", T.StringType()),
                             T.StructField("unique_name", T.StringType())])


def _uniquify_group(pdf):
    """Sequential naming inside one group of names that clash."""
    import pandas as pd

    pdf = pdf.sort_values(["_source", "first_row"])
    used: set[str] = set()
    out = []
    for src, first, name in zip(pdf["_source"], pdf["first_row"], pdf["name"]):
        new = name
        if name in used:
            k = 1
            while f"{name}-{k}" in used:
                k += 1
            new = f"{name}-{k}"
        used.add(new)
        out.append((src, int(first), name, new))
    return pd.DataFrame(out, columns=["_source", "first_row", "name", "unique_name"])


def clashing_names(names: DataFrame) -> DataFrame:
    """(name, group): names whose unique forms depend on each other, from ``names`` (name, runs).

    A name with several runs takes the free ones among ``name-1``, ``name-2``... so it only
    clashes with names ``name-k`` that exist and have fewer free numbers below ``k`` than it needs
    suffixes. A name that may be taken away needs one more itself, which may reach further names.
    """
    suffix = r"^(.*)-([1-9][0-9]*)$"
    numbered = (names.where(F.col("name").rlike(suffix))
                .select(F.regexp_extract("name", suffix, 1).alias("base"), "name", F.regexp_extract("name", suffix, 2).try_cast("long").alias("k"))
                .where("k IS NOT NULL").withColumn("_blk", F.floor(F.col("k") / BLOCK_ROWS)))
    bases = names.select(F.col("name").alias("base"), F.col("runs").alias("base_runs"))
    numbered = cut_lineage(positions(numbered.join(bases, "base"), ["base"], ["k"], ["_blk"], out="_nth"))
    taken, before = numbered.limit(0).select("name"), 0
    while True:
        needed = F.col("base_runs") - 1 + F.col("_taken").isNotNull().cast("int")
        reached = (numbered.join(taken.select(F.col("name").alias("base"), F.lit(True).alias("_taken")), "base", "left")
                   .where(F.col("k") - F.col("_nth") < needed).select("base", "name"))
        reached = cut_lineage(reached)
        after = reached.count()
        if after == before:
            break
        taken, before = reached.select("name"), after
    if not before:
        return reached.select("name", F.col("base").alias("group"))
    groups = connected_groups(reached.select(F.col("base").alias("a"), F.col("name").alias("b")))
    return groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).withColumnsRenamed({"node": "name", "root": "group"})


def uniquify_names(runs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Gives colliding names the lowest free suffix ``-k`` (k >= 1), taking runs in
    ``(_source, first_row)`` order against the set of names used so far.

    Names that really clash (see :func:`clashing_names`) are replayed in order, one
    group of them at a time.  Every other name simply gets ``-1``, ``-2``... on its
    second, third... run, numbered with :func:`positions`.  The runs (one row
    per run) are checkpointed first, since every branch reads them.
    """
    runs = cut_lineage(runs)
    clashing = clashing_names(runs.groupBy("name").agg(F.count(F.lit(1)).alias("runs")))
    simple = with_blocks(runs.join(clashing, "name", "left_anti"), order="first_row", block_rows=block_rows)
    simple = positions(simple, ["name"], ["_source", "first_row"], ["_source", "_blk"], out="_occ")
    simple = simple.select("_source", "first_row", "name", F.when(
        F.col("_occ") == 1, F.col("name")).otherwise(
        F.concat(F.col("name"), F.lit("-"), (F.col("_occ") - 1).cast("string"))).alias("unique_name"))
    replayed = (runs.join(clashing, "name").select("group", "_source", "first_row", "name")
                .groupBy("group").applyInPandas(_uniquify_group, _UNIQ_SCHEMA))
    return simple.unionByName(replayed)


def take_ordered(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank 1..n (a per-partition
    top-n before one small final sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sheet_address(df: DataFrame) -> Column:
    return address(F.col("_source"), F.col("_row"))
