"""Merges and bulk changes expressed as plans: upserts, patches, document
merges by stored state, child-line merge policies and id allocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import join_back
from ledgerloom.session import cut_lineage


def allocate_ids(df: DataFrame, key: list[str], base: Column | int, out: str = "new_id") -> DataFrame:
    """Deterministic new ids ``base + rank of key`` for distinct keys.

    Keys are range partitioned and sorted inside each partition; a key's rank is
    its index in its partition plus the sizes of the partitions before it.  The
    ranged keys are checkpointed, since sampled ranges may differ when computed
    again.  Only the per-partition counts travel to every task.
    """
    keys = df.select(*key).distinct()
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(keys.repartitionByRange(parts, *key).sortWithinPartitions(*key)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    ranked = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (base_col + F.col("_off") + local + F.lit(1)).cast("long"))
    return ranked.drop("_pid", "_mid", "_off")


def state_action(state: Column, rules: dict[str, str], missing: str, other: str) -> Column:
    """Action for a stored document's state: ``rules`` maps states to actions,
    ``missing`` applies when there is no stored document, ``other`` otherwise."""
    out = F.when(state.isNull(), F.lit(missing))
    for s, a in rules.items():
        out = out.when(state == s, F.lit(a))
    return out.otherwise(F.lit(other))


def first_by_key(df: DataFrame, key: str, order: str = "id") -> DataFrame:
    """The row with the lowest ``order`` for every ``key`` (one partial aggregation)."""
    cols = [c for c in df.columns if c != key]
    first = df.groupBy(key).agg(F.min(F.struct(order, *[c for c in cols if c != order])).alias("_f"))
    return first.select(key, "_f.*")


def stored_lines(orders: DataFrame, id_col: str = "order_id") -> DataFrame:
    """Stored child lines of each order, numbered 1.. by sequence (then line id).

    The lines of one order live in one row, so sorting them is bounded by that row.
    """
    ordered = F.array_sort(F.transform("lines", lambda x: F.struct(
        x["sequence"].alias("sequence"), x["line_id"].alias("line_id"),
        x["product_id"].alias("product_id"), x["quantity"].alias("quantity"),
        x["price_unit"].alias("price_unit"), x["tax_ids"].alias("tax_ids"),
        x["source_row"].alias("source_row"))))
    return orders.select(F.col("id").alias(id_col), F.posexplode(ordered).alias("_p", "l")).select(
        id_col, (F.col("_p") + 1).cast("int").alias("stored_pos"), "l.*")


def patch(target: DataFrame, source: DataFrame, key: str, cols: dict[str, Column]) -> DataFrame:
    """Update-only plan: ``update`` where a new value differs (null-safe),
    ``unchanged`` where none does and ``missing`` where the key is not stored."""
    joined = join_back(source.withColumns({f"_new_{c}": v for c, v in cols.items()}), target, [key])
    differs = None
    for c in cols:
        d = ~F.col(f"_new_{c}").eqNullSafe(F.col(c))
        differs = d if differs is None else differs | d
    return joined.withColumn("_differs", differs)


def delete_by_key(docs: DataFrame, names: DataFrame, name_col: str = "name") -> DataFrame:
    """Documents whose name is listed (with their line count), and listed names not found."""
    listed = names.select(F.col(name_col).alias("name")).distinct()
    hit = docs.join(listed, docs[name_col] == listed["name"]).select(
        listed["name"], F.col("id").alias("order_id"), F.lit("deleted").alias("status"),
        F.size("lines").cast("int").alias("lines_deleted"))
    missing = listed.join(docs.select(F.col(name_col).alias("name")), "name", "left_anti").select(
        "name", F.lit(None).cast("long").alias("order_id"), F.lit("missing").alias("status"),
        F.lit(0).cast("int").alias("lines_deleted"))
    return hit.unionByName(missing)


def apply_plan(target: DataFrame, plan: DataFrame, key: str, dry_run: bool = False) -> DataFrame:
    """The next snapshot of ``target`` after a change plan, or the plan itself
    on a dry run.

    ``plan`` has ``key`` (each key at most once), ``_action`` (create, update
    or delete) and any of the target's columns.  A delete drops the key; an
    update sets the plan's non-null values on the stored row (an update of a
    key that is not stored does nothing); a create inserts the plan row, or
    overwrites the stored row when the key already exists, so applying the same
    plan again changes nothing.  Plan columns the target lacks are added.  One
    full outer join on the key; nothing is collected.
    """
    if dry_run:
        return plan
    values = [c for c in plan.columns if c not in (key, "_action")]
    cols = list(dict.fromkeys([*target.columns, *values]))
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in plan.schema.fields if f.name not in types})
    t = target.withColumn("_stored", F.lit(True))
    p = plan.select(key, "_action", *[F.col(c).alias(f"_n_{c}") for c in values])
    d = t.join(p, key, "full_outer")
    act = F.col("_action")
    keep = (F.coalesce(F.col("_stored"), F.lit(False)) & ~F.coalesce(act == "delete", F.lit(False))) | (
        act == "create")
    d = d.where(keep)

    def value(c: str) -> Column:
        old = F.col(c) if c in target.columns else F.lit(None)
        if c not in values:
            return F.when(act == "create", F.lit(None)).otherwise(old).cast(types[c])
        new = F.col(f"_n_{c}")
        return (F.when(act == "create", new).when(act == "update", F.coalesce(new, old))
                .otherwise(old).cast(types[c]))

    return d.select(*[F.col(key) if c == key else value(c).alias(c) for c in cols])


def upserted(target: DataFrame, plan: DataFrame, key: list[str], id_col: str, values: dict[str, Column]) -> DataFrame:
    """The next snapshot of ``target`` after the creates and updates of an upsert plan.

    ``id_col`` holds the stored id of an update. Each distinct ``key`` that is created gets
    one new id above the stored maximum. ``values`` are the fields that the plan sets; of
    several rows for one id the smallest counts, and null leaves a stored field as it is.
    """
    plan = plan.where(F.col("action").isin("create", "update"))
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    new = with_scalars(allocate_ids(plan.where(F.col("action") == "create"), key, 0), top)
    changes = join_back(plan, new, key).select(
        F.when(F.col("action") == "create", F.col("_base") + F.col("new_id")).otherwise(F.col(id_col)).alias("id"),
        F.struct(F.col("action").alias("_action"), *[v.alias(c) for c, v in values.items()]).alias("_v"))
    return apply_plan(target, changes.groupBy("id").agg(F.min("_v").alias("_v")).select("id", "_v.*"), "id")


def verify_plan(snapshot: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """What a snapshot lacks of the plan that produced it: one row per sent
    (key, field) whose stored value differs, both values as text, and one row
    per deleted key that is still stored (field ``_deleted``)."""
    values = [c for c in plan.columns if c not in (key, "_action")]
    sent = plan.where(F.col("_action") != "delete").select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("sent")) for c in values]))
        .alias("s")).select(key, "s.*").where(F.col("sent").isNotNull())
    stored = snapshot.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("stored"))
        for c in values if c in snapshot.columns])).alias("s")).select(key, "s.*")
    fields = sent.join(stored, [key, "field"], "left").where(
        ~F.col("sent").eqNullSafe(F.col("stored")))
    deleted = plan.where(F.col("_action") == "delete").select(key).join(
        snapshot.select(key), key, "left_semi").select(
        key, F.lit("_deleted").alias("field"), F.lit("true").alias("sent"), F.lit("false").alias("stored"))
    return fields.unionByName(deleted)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame (a global aggregate such as the
    highest stored id) to every row of ``df`` as literals.  The aggregate runs
    once as its own small job; its single row is all that reaches the driver,
    so the plan needs no join at all."""
    rows = one_row.take(2)
    if len(rows) > 1:
        raise ValueError("with_scalars needs a frame of at most one row")
    values = rows[0].asDict() if rows else {f.name: None for f in one_row.schema.fields}
    return df.withColumns({f.name: F.lit(values[f.name]).cast(f.dataType) for f in one_row.schema.fields})


def get_or_create(keys: DataFrame, target: DataFrame, key: list[str], target_key: list[Column],
                  id_col: str = "id") -> DataFrame:
    """The id of each distinct ``key`` in ``keys``: the lowest stored id whose
    ``target_key`` columns equal it, else a new id above the stored maximum
    (one per distinct key, in key order); ``created`` tells which."""
    wanted = keys.select(*key).where(F.coalesce(*[F.col(k).isNotNull() for k in key])).distinct()
    stored = (target.select(*[c.alias(k) for c, k in zip(target_key, key)], F.col(id_col).alias("_sid"))
              .groupBy(*key).agg(F.min("_sid").alias("_sid")))
    d = join_back(wanted, stored, key)
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base"))
    new = with_scalars(allocate_ids(d.where(F.col("_sid").isNull()).select(*key), key, 0), top)
    new = new.select(*key, (F.col("_base") + F.col("new_id")).alias("_new"))
    d = join_back(d, new, key)
    return d.select(*key, F.coalesce("_sid", "_new").cast("long").alias("id"),
                    F.col("_sid").isNull().alias("created"))
