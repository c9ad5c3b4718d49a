"""Bills of materials and routings from sheets.

A BOM sheet names the finished product on the first row of each bill and its
components on that row and the rows below; a routing sheet lists operations
per bill.  Both fill the parent down within each file and are planned
against the product master without any per-row lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, resolve
from ledgerloom.operators.merge import allocate_ids, with_scalars

# BOM type words in sheets and the type they mean; anything else is a normal BOM.
BOM_TYPES = {"kit": "phantom", "kits": "phantom", "subcontract": "subcontract", "phantom": "phantom", "ชุด": "phantom", "normal": "normal",
             "manufacture": "normal", "ผลิต": "normal"}
# Routing operations are numbered 10, 20, 30... within each bill.
SEQUENCE_STEP = 10


@dataclass
class BomPlan:
    boms: DataFrame        # one row per bill: parent product, type, line counts
    lines: DataFrame       # one row per component line with its quantity
    new_products: DataFrame  # placeholder products created for unknown codes


def bom_type(c) -> Column:
    t = F.lower(C.cell(c))
    out = F.lit("normal")
    for word, kind in reversed(list(BOM_TYPES.items())):
        out = F.when(t == word, F.lit(kind)).otherwise(out)
    return out


def product_tiers(code: Column) -> list[Tier]:
    """BOM products: current code, else old code."""
    return [Tier("code", code, F.col("default_code")), Tier("old_code", code, F.col("old_product_code"))]


def plan_boms(rows: DataFrame, products: DataFrame, unknown: str = "create") -> BomPlan:
    """Bills from BOM sheet rows (``parent_code``, ``component_code``,
    ``bom_type``, ``product_qty``).

    The parent code, and the type given on its row, fill down within each
    file.  A quantity that is blank,
    not a number or not positive becomes 1.  Parent and components resolve by
    code, else old code.  An unknown component is created once per distinct
    code as a placeholder product (``unknown="create"``) or its line is
    skipped (``unknown="skip"``); a bill whose parent is unknown is rejected.
    """
    if unknown not in ("create", "skip"):
        raise ValueError(f"unknown policy {unknown!r}")
    # The type belongs to the bill's header row: a new parent without a type
    # must not inherit the previous bill's, so header rows carry "" at least.
    header_type = F.when(C.cell("parent_code").isNotNull(), F.coalesce(C.cell("bom_type"), F.lit("")))
    d = O.fill_down(O.distinct_rows(rows), {"parent": C.code("parent_code"), "_type": header_type})
    d = d.where(F.col("parent").isNotNull()).withColumn("component", C.code("component_code"))
    d = d.where(F.col("component").isNotNull())
    qty = C.parse_number("product_qty")
    d = d.withColumn("quantity", F.when(qty > 0, qty).otherwise(F.lit(1).cast("decimal(18,4)")))
    d = resolve(d, products, product_tiers(F.col("parent")), "parent")
    d = resolve(d, products, product_tiers(F.col("component")), "component")
    missing = d.where(F.col("component_id").isNull()).select(F.col("component").alias("code")).distinct()
    top = products.agg(F.max("id").alias("_base"))
    new = with_scalars(allocate_ids(missing, ["code"], 0), top).select(
        "code", (F.col("_base") + F.col("new_id")).cast("long").alias("product_id"),
        F.col("code").alias("name"), F.lit("product").alias("product_type"))
    if unknown == "create":
        d = d.join(new.select(F.col("code").alias("component"), F.col("product_id").alias("_new")),
                   "component", "left")
        d = d.withColumn("created", F.col("component_id").isNull()).withColumn(
            "component_id", F.coalesce("component_id", "_new")).drop("_new")
    else:
        d = d.withColumn("created", F.lit(False))
    d = d.withColumn("skipped", F.col("component_id").isNull())
    d = d.withColumn("bom_type", bom_type("_type"))
    boms = d.groupBy("parent", "bom_type").agg(
        F.first("parent_id", ignorenulls=True).alias("product_id"),
        F.count_if(~F.col("skipped")).cast("int").alias("line_count"),
        F.count_if(F.col("created")).cast("int").alias("created_components"),
        F.count_if(F.col("skipped")).cast("int").alias("skipped_lines"),
        F.min(F.struct("_source", "_row")).alias("_first"))
    boms = boms.select(F.col("parent").alias("parent_code"), "bom_type", "product_id", "line_count",
                       "created_components", "skipped_lines",
                       F.when(F.col("product_id").isNull(), F.lit("reject"))
                       .when(F.col("line_count") == 0, F.lit("reject"))
                       .otherwise(F.lit("create_or_replace")).alias("action"),
                       C.address("_first._source", "_first._row").alias("first_row"))
    lines = d.where(~F.col("skipped") & F.col("parent_id").isNotNull()).select(
        F.col("parent").alias("parent_code"), "bom_type", F.col("parent_id").alias("product_id"),
        "component_id", "quantity", "_source", "_row")
    return BomPlan(boms=boms, lines=lines, new_products=new if unknown == "create" else new.where(F.lit(False)))


def plan_routings(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Routing operations from sheet rows (``parent_code``, ``operation``,
    ``workcenter``, ``duration``).  The parent fills down within each file and
    resolves by code, else old code.  An operation is keyed by (bill, name,
    work centre): a repeated key keeps its first position and its last
    duration.  Operations are numbered 10, 20, 30 in sheet order within each
    bill.  Durations are minutes; a blank or bad one is 0."""
    d = O.fill_down(O.distinct_rows(rows), {"parent": C.code("parent_code")})
    d = d.where(F.col("parent").isNotNull() & C.cell("operation").isNotNull())
    d = d.withColumn("_op", C.clean_text("operation")).withColumn("_wc", C.clean_text("workcenter"))
    dur = C.parse_number("duration")
    d = d.withColumn("_dur", F.coalesce(F.when(dur >= 0, dur), F.lit(0).cast("decimal(18,4)")))
    ops = d.groupBy("parent", "_op", "_wc").agg(
        F.min(F.struct("_source", "_row")).alias("_first"),
        F.max_by("_dur", F.struct("_source", "_row")).alias("duration"),
        F.count(F.lit(1)).alias("sheet_rows"))
    ops = ops.select("parent", "_op", "_wc", "duration", "sheet_rows", F.col("_first._source").alias("_source"),
                     F.col("_first._row").alias("_row"))
    ops = O.positions(O.with_blocks(ops), ["parent"], ["_source", "_row"], ["_source", "_blk"], out="_pos")
    ops = resolve(ops, products, product_tiers(F.col("parent")), "product")
    return ops.select(F.col("parent").alias("parent_code"), "product_id", F.col("_op").alias("operation"),
                      F.col("_wc").alias("workcenter"),
                      (F.col("_pos") * SEQUENCE_STEP).cast("int").alias("sequence"), "duration", "sheet_rows",
                      F.when(F.col("product_id").isNull(), F.lit("reject")).otherwise(F.lit("create"))
                      .alias("action"))
