"""Lines of sales orders with everything that an order needs, and orders compared with what was stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, resolve
from ledgerloom.plans import resolution as R
from ledgerloom.plans import sqltext as Q
from ledgerloom.plans.orders import SALES_PLAN_CELLS, plan_sales_orders
from ledgerloom.sources.sinks import RunFolder
from ledgerloom.sources.tables import Tables

#: The team of orders that name none.
USUAL_TEAM = "sales"
#: Sums closer than this are equal.
TOLERANCE = 0.01


def discount_percent(c: str) -> Column:
    """``15%``, ``15`` and ``0.15`` give 15; blank and unreadable cells 0."""
    text = C.cell(c)
    value = C.parse_number(F.regexp_replace(text, r"(?U)\s*%$", ""), dtype="double")
    share = ~text.endswith("%") & (value > 0) & (value < 1)
    return F.coalesce(F.when(share, value * 100).otherwise(value), F.lit(0.0))


def load_sales_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line of the sales orders that are created or get new lines.

    Warehouse, pricelist, team and tags are those of the order's first row.  Writes the lines, and the
    dropped ones with their cells and reasons.  Tables of rows are joined by shuffles: Spark goes by the size of
    compressed files and would broadcast them.
    """
    t = Tables(spark, tables_dir)
    sheet = t.order_sheet_rows
    cells = sheet.select(*SALES_PLAN_CELLS, "pricelist_id", "team_id", "price_unit", "discount", "discount_fixed")
    plan = plan_sales_orders(cells, t.partner_master, t.product_master, t.existing_orders)
    heads = plan.lines.groupBy("order_name").agg(F.min(F.struct(
        "_source", "_row", F.col("h_warehouse_id").alias("warehouse"), C.cell("pricelist_id").alias("pricelist"), C.cell("team_id").alias("team"))).alias("f"))
    heads = heads.join(plan.orders.where(F.col("action").isin("create", "replace_lines")), "order_name", "left_semi").select("order_name", "f.*")
    teams = t.setup_codes.where("kind = 'team' AND active")
    team = F.lower(F.coalesce("team", F.lit(USUAL_TEAM)))
    heads = resolve(heads, teams, [Tier("name", team, F.lower("name")), Tier("part", team, F.lower("name"), "contains")], "team")
    warehouses = R.resolve_warehouses(spark, tables_dir).select(F.col("cell").alias("warehouse"), "warehouse_id")
    pricelists = R.resolve_pricelists(spark, tables_dir).select(F.col("cell").alias("pricelist"), "pricelist_id")
    tags = R.resolve_order_tags(spark, tables_dir).select("_source", "_row", "tag_ids")
    heads = O.join_back(heads.join(warehouses, "warehouse", "left"), pricelists, ["pricelist"]).join(tags.hint("merge"), ["_source", "_row"], "left")
    none = F.array().cast("array<bigint>")
    heads = heads.select("order_name", "warehouse_id", "pricelist_id", "team_id", F.coalesce("tag_ids", none).alias("tag_ids"))
    accepted = plan.lines.where("line_ok").select("order_name", "_source", "_row", "_blk", "product_id", "quantity", C.amount("price_unit")[0].alias("price_unit"),
                                                  discount_percent("discount").alias("discount"), C.amount("discount_fixed")[0].alias("discount_fixed"))
    lines = O.positions(accepted.join(heads.hint("merge"), "order_name"), ["order_name"], ["_source", "_row"], ["_source", "_blk"], out="sequence")
    lines = lines.join(R.resolve_taxes_sales(spark, tables_dir).select("_source", "_row", "tax_ids").hint("merge"), ["_source", "_row"], "left")
    run = RunFolder(spark, out_dir)
    run.write("dropped", O.original_rows(plan.rejects, sheet, sheet.columns))
    return run.write("lines", lines.select("order_name", "sequence", "product_id", "quantity", "price_unit", "discount", "discount_fixed",
                                           F.coalesce("tax_ids", none).alias("tax_ids"), "warehouse_id", "pricelist_id", "team_id", "tag_ids"))


def compare_totals(left: DataFrame, right: DataFrame, key: str, measures: list[str], sides: tuple[str, str], only: tuple[str, str],
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Sums of the same things on two sides, a row for each ``key`` on either one.

    ``measures`` are columns of both frames and come back as ``<side>_<measure>``, null where that side
    lacks the key.  ``status`` is one of ``only``, equal when all measures differ by less than
    ``tolerance``, else differs.
    """
    frames = [df.groupBy(key).agg(*[F.sum(m).alias(f"{side}_{m}") for m in measures], F.lit(True).alias(f"_{side}")) for df, side in zip((left, right), sides)]
    both = frames[0].join(frames[1], key, "full_outer")
    near = F.lit(True)
    for m in measures:
        near &= F.abs(F.col(f"{sides[0]}_{m}") - F.col(f"{sides[1]}_{m}")) < tolerance
    status = (F.when(F.col(f"_{sides[1]}").isNull(), only[0]).when(F.col(f"_{sides[0]}").isNull(), only[1])
              .when(near, "equal").otherwise("differs"))
    return both.select(key, *[f"{side}_{m}" for m in measures for side in sides], status.alias("status"))


def reconcile_loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and value of each sales order in the sheets and as stored, cancelled orders left out."""
    t = Tables(spark, tables_dir)
    rows = O.fill_down(O.distinct_rows(t.order_sheet_rows), {"order_name": C.cell("ref_name")}).where("order_name IS NOT NULL")
    quantity, price = (C.amount(c)[0].cast("double") for c in ("product_uom_qty", "price_unit"))
    sheets = rows.select("order_name", quantity.alias("quantity"), (quantity * price).alias("amount"))
    lines = t.existing_orders.where("kind = 'sale' AND state != 'cancel'").select(C.strip_space("name").alias("order_name"), F.explode_outer("lines").alias("l"))
    quantity = F.coalesce("l.quantity", F.lit(0.0))
    stored = lines.select("order_name", quantity.alias("quantity"), (quantity * F.coalesce("l.price_unit", F.lit(0.0))).alias("amount"))
    return compare_totals(sheets, stored, "order_name", ["quantity", "amount"], ("sheet", "stored"), ("only_in_sheets", "only_in_target"))


# --- reference SQL (DuckDB) -----------------------------------------------

ORDER_RECONCILIATION_SQL = f"""
WITH r AS (SELECT {Q.filled('ref_name')} AS order_name, CAST(coalesce({Q.amount('product_uom_qty')}, 0) AS DOUBLE) AS q, CAST(coalesce({Q.amount('price_unit')}, 0) AS DOUBLE) AS p
           FROM {Q.distinct_rows('order_sheet_rows')}),
a AS (SELECT order_name, sum(q) AS q, sum(q * p) AS v FROM r WHERE order_name IS NOT NULL GROUP BY 1),
l AS (SELECT {Q.trim('name')} AS order_name, unnest(CASE WHEN len(lines) = 0 THEN [NULL] ELSE lines END) AS l FROM existing_orders WHERE kind = 'sale' AND state <> 'cancel'),
b AS (SELECT order_name, coalesce(sum(l.quantity), 0) AS q, coalesce(sum(l.quantity * l.price_unit), 0) AS v FROM l GROUP BY 1)
SELECT order_name, a.q AS sheet_quantity, b.q AS stored_quantity, a.v AS sheet_amount, b.v AS stored_amount,
       CASE WHEN b.q IS NULL THEN 'only_in_sheets' WHEN a.q IS NULL THEN 'only_in_target' WHEN abs(a.q - b.q) < 0.01 AND abs(a.v - b.v) < 0.01 THEN 'equal' ELSE 'differs' END AS status
FROM a FULL JOIN b USING (order_name)
"""
