"""The order book: planning sales-order loads from sheet rows, merging incoming
orders and lines into stored ones, run summaries, and order repairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, resolve
from ledgerloom.operators.merge import (allocate_ids, first_by_key, state_action,
                                        stored_lines, with_scalars)
from ledgerloom.plans import sqltext as Q
from ledgerloom.session import cut_lineage
from ledgerloom.sources.sinks import RunFolder, write_plan
from ledgerloom.sources.tables import SHEET_SCHEMAS, Tables

# Header cells of a sales-order sheet that carry down over a document's later rows.
SALES_HEADER_CELLS = ("ref_name", "date_order", "partner_code", "old_code_partner", "partner_id",
                      "warehouse_id")
# All that a sales-order plan reads of a sheet.
SALES_PLAN_CELLS = ("_source", "_row", *SALES_HEADER_CELLS, "product_id", "product_uom_qty")


@dataclass
class SalesOrderPlan:
    """Outputs of a sales-order load plan."""

    orders: DataFrame    # one row per order: action, partner, line counts, reason
    lines: DataFrame     # one row per sheet row with its order, product and line verdict
    rejects: DataFrame   # rejected sheet rows with the cells given to the plan and the reason


def order_sheet(rows: DataFrame, header_cells=SALES_HEADER_CELLS) -> DataFrame:
    """Distinct sheet rows with header cells filled down within each file.
    ``order_name`` is the filled order number, or ``UNNAMED_<file>:<row>``."""
    filled = O.fill_down(O.distinct_rows(rows), {f"h_{c}": C.cell(c) for c in header_cells})
    return filled.withColumn("order_name", F.coalesce(
        F.col("h_ref_name"), F.concat(F.lit("UNNAMED_"), C.address("_source", "_row"))))


def plan_sales_orders(rows: DataFrame, partners: DataFrame, products: DataFrame,
                      existing: DataFrame, materialize: bool = True) -> SalesOrderPlan:
    """Which orders of the sheet would be created, updated or rejected, and why.

    Partner: code, else old code (case-insensitive, lowest id); none creates a
    partner from the name, or rejects the order when the name is blank too.  A
    blank warehouse rejects.  Lines with an unknown product (by code or old
    code) or a non-positive quantity are dropped; an order left without lines
    rejects.  A stored draft order has its lines replaced, a sent one its
    header updated, any other state is locked.
    """
    return plan_filled_orders(order_sheet(rows), partners, products, existing, materialize)


def plan_filled_orders(sheet: DataFrame, partners: DataFrame, products: DataFrame,
                       existing: DataFrame, materialize: bool = True) -> SalesOrderPlan:
    """:func:`plan_sales_orders` over rows already keyed by :func:`order_sheet`.

    With ``materialize`` (the default) the row-level verdicts are checkpointed
    first: the headers, the verdicts, the rejects and the summaries all read
    them.  They hold every cell of the sheets, so they are kept as a table, which
    takes a fraction of a checkpoint's room and of which a reader takes only its columns."""
    sheet = sheet.withColumnRenamed("product_id", "product_cell")
    code = C.code("product_cell")
    lines = resolve(sheet.withColumn("_code", code), products,
                    [Tier("code", F.col("_code"), F.col("default_code")),
                     Tier("old_code", F.col("_code"), F.col("old_product_code"))], "product")
    qty = C.parse_number("product_uom_qty")
    lines = (lines.withColumn("quantity", qty)
             .withColumn("line_reason", F.when(F.col("product_id").isNull(), F.lit("bad_product"))
                         .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("bad_quantity")))
             .withColumn("line_ok", F.col("line_reason").isNull()))
    if materialize:
        lines = RunFolder(lines.sparkSession).write("rows", lines)
    heads = lines.groupBy("order_name").agg(
        F.min(F.struct("_source", "_row", "h_partner_code", "h_old_code_partner", "h_partner_id",
                       "h_warehouse_id", "h_date_order")).alias("first"),
        F.count_if(F.col("line_ok")).cast("int").alias("line_count"),
        F.count_if(~F.col("line_ok")).cast("int").alias("dropped_lines"))
    heads = heads.select("order_name", "line_count", "dropped_lines", "first.*")
    heads = resolve(heads, partners,
                    [Tier("code", F.lower("h_partner_code"), F.lower(C.strip_space("partner_code"))),
                     Tier("old_code", F.lower("h_old_code_partner"),
                          F.lower(C.strip_space("old_code_partner")))], "partner")
    stored = first_by_key(existing.where(F.col("kind") == "sale").select("name", "id", "state"), "name")
    heads = heads.join(stored.select(F.col("name").alias("order_name"),
                                     F.col("id").alias("stored_id"), "state"), "order_name", "left")
    no_partner = F.col("partner_id").isNull() & F.col("h_partner_id").isNull()
    reason = (F.when(no_partner, F.lit("no_partner"))
              .when(F.col("h_warehouse_id").isNull(), F.lit("no_warehouse"))
              .when(F.col("line_count") == 0, F.lit("no_lines"))
              .when(F.col("state").isNotNull() & ~F.col("state").isin("draft", "sent"), F.lit("locked")))
    heads = heads.withColumn("reason", reason)
    action = F.when(F.col("reason").isNotNull(), F.lit("reject")).otherwise(
        state_action(F.col("state"), {"draft": "replace_lines", "sent": "update_header"},
                     "create", "reject"))
    orders = heads.select(
        "order_name", action.alias("action"), "partner_id",
        (F.col("partner_id").isNull() & F.col("h_partner_id").isNotNull()).alias("partner_created"),
        "line_count", "dropped_lines", "reason", "stored_id", "h_partner_id", "h_warehouse_id",
        "h_date_order")
    if materialize:
        orders = cut_lineage(orders)
    # A few columns of a compressed table look small to Spark, which would broadcast the rows.
    verdict = lines.join(orders.select("order_name", "action", F.col("reason").alias("order_reason")).hint("merge"),
                         "order_name")
    row_reason = F.when(F.col("action") == "reject", F.col("order_reason")).otherwise(
        F.col("line_reason"))
    verdict = verdict.withColumn("reject_reason", row_reason)
    rejects = verdict.where(F.col("reject_reason").isNotNull())
    return SalesOrderPlan(orders=orders, lines=verdict, rejects=rejects)


def _sales_plan(spark: SparkSession, tables_dir: str, materialize: bool = True) -> SalesOrderPlan:
    t = Tables(spark, tables_dir)
    return plan_sales_orders(t.order_sheet_rows, t.partner_master, t.product_master,
                             t.existing_orders, materialize)


SALES_ORDER_COLUMNS = ["order_name", "action", "partner_id", "partner_created", "line_count",
                       "dropped_lines", "reason"]
SALES_ORDER_SCHEMA = ("order_name string, action string, partner_id bigint, partner_created boolean, "
                      "line_count int, dropped_lines int, reason string")


def load_sales_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales-order load plan: one row per order with its action and reason.

    Writes the order plan, the line plan, the rejected rows and the summary to ``out_dir``."""
    return write_sales_order_plan(_sales_plan(spark, tables_dir), out_dir).select(*SALES_ORDER_COLUMNS)


def write_sales_order_plan(plan: SalesOrderPlan, out_dir: str | None = None) -> DataFrame:
    """Writes the order header plan, the accepted line plan, rejected rows with
    their original cells and reasons, and the run summary.  Returns the orders as written."""
    run = RunFolder(plan.orders.sparkSession, out_dir)
    orders = run.write("orders", plan.orders)
    accepted = plan.lines.where(F.col("reject_reason").isNull())
    numbered = O.positions(O.with_blocks(accepted), ["order_name"], ["_source", "_row"],
                           ["_source", "_blk"], out="sequence")
    run.write("lines", numbered.select("order_name", "sequence", "product_id", "quantity", "_source", "_row"))
    cells = [c for c in SHEET_SCHEMAS["order_sheet_rows"].names if c in plan.rejects.columns]
    run.write("rejects", plan.rejects.select(*[F.col("product_cell" if c == "product_id" else c).alias(c) for c in cells], "reject_reason"))
    run.write("summary", summarize_orders(orders))
    return orders


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Documents and sheet rows per action plus an ``all`` row, with the document
    success rate and the accepted-row rate reported separately (on every row).

    One ``rollup`` of the order plan gives the per-action rows and the total; the
    rates are then spread over those few aggregated rows."""
    loaded = F.col("reason").isNull()
    agg = orders.rollup("action").agg(
        F.grouping("action").alias("_total"), F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("line_count") + F.col("dropped_lines")).alias("rows"),
        F.count_if(loaded).alias("_ok_docs"),
        F.sum(F.when(loaded, F.col("line_count")).otherwise(0)).alias("_ok_rows"))
    everything = Window.partitionBy(F.lit(1))

    def total(c: str) -> Column:
        return F.max(F.when(F.col("_total") == 1, F.col(c))).over(everything)

    return agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("action")).alias("action"),
        F.col("documents").cast("long"), F.col("rows").cast("long"),
        (total("_ok_docs") / total("documents")).alias("doc_rate"),
        (total("_ok_rows") / total("rows")).alias("row_rate"))


def summarize_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of the sales-order load with document and row success rates."""
    return summarize_orders(_sales_plan(spark, tables_dir, materialize=False).orders)


def summarize_errors(rejects: DataFrame, examples: int = 3) -> DataFrame:
    """Rejected rows per category: count, distinct orders and product cells, and
    the first ``examples`` rows as ``source:row``."""
    counts = rejects.groupBy(F.col("reject_reason").alias("category")).agg(
        F.count(F.lit(1)).alias("error_rows"), F.countDistinct("order_name").alias("orders"),
        F.countDistinct("product_cell").alias("products"))
    # First the earliest rows per category within each row block (bounded
    # windows), then the earliest of those per category: a category holding
    # most rows never sorts them all in one task.
    blocked = O.with_blocks(rejects.select("reject_reason", "_source", "_row"))
    local = blocked.withColumn("_r", F.row_number().over(
        Window.partitionBy("reject_reason", "_source", "_blk").orderBy("_row"))).where(F.col("_r") <= examples)
    ranked = local.withColumn("_r", F.row_number().over(
        Window.partitionBy("reject_reason").orderBy("_source", "_row"))).where(F.col("_r") <= examples)
    firsts = ranked.groupBy(F.col("reject_reason").alias("category")).agg(
        F.array_sort(F.collect_list(F.struct("_r", C.address("_source", "_row").alias("a")))).alias("_e"))
    return counts.join(firsts, "category").select(
        "category", F.col("error_rows").cast("long"), F.col("orders").cast("long"),
        F.col("products").cast("long"), F.transform("_e", lambda x: x["a"]).alias("examples"))


def summarize_import_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and dropped sales-order rows grouped by reason."""
    t = Tables(spark, tables_dir)
    plan = plan_sales_orders(t.order_sheet_rows.select(*SALES_PLAN_CELLS), t.partner_master, t.product_master, t.existing_orders)
    return summarize_errors(plan.rejects)


# --- merging into stored orders --------------------------------------------

def merge_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, full update, header update, skip or reject per incoming order name."""
    t = Tables(spark, tables_dir)
    sheet = O.fill_down(O.distinct_rows(t.order_sheet_rows.select("_source", "_row", "ref_name")),
                        {"order_name": C.cell("ref_name")})
    names = sheet.select("order_name").where(F.col("order_name").isNotNull()).distinct()
    stored = first_by_key(t.existing_orders.where(F.col("kind") == "sale")
                          .select("name", "id", "state"), "name")
    out = names.join(stored.select(F.col("name").alias("order_name"), F.col("id").alias("order_id"),
                                   "state"), "order_name", "left")
    action = state_action(F.col("state"), {"draft": "full_update", "sent": "header_update",
                                           "cancel": "skip", "sale": "reject", "done": "reject"},
                          "create", "reject")
    return out.select("order_name", "order_id", "state", action.alias("action"))


def incoming_draft_lines(t: Tables, resolve_products: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sheet rows of orders already stored as draft sales orders (lowest id per
    name), with the product resolved by code, null where no product has it.
    Columns: order_id, _source, _row, product_id, plus ``extra`` cells.  The
    rows are checkpointed: every merge policy reads them several times."""
    sheet = O.fill_down(O.distinct_rows(t.order_sheet_rows.select(
        "_source", "_row", "ref_name", "product_id", *extra)), {"order_name": C.cell("ref_name")})
    drafts = first_by_key(t.existing_orders.where((F.col("kind") == "sale") & (F.col("state") == "draft"))
                          .select("name", "id"), "name")
    rows = sheet.join(drafts.select(F.col("name").alias("order_name"), F.col("id").alias("order_id")),
                      "order_name")
    if not resolve_products:
        return cut_lineage(rows.withColumnRenamed("product_id", "product_cell"))
    products = (t.product_master.where(F.col("default_code").isNotNull())
                .groupBy(F.col("default_code").alias("_code")).agg(F.min("id").alias("_pid")))
    rows = rows.withColumn("_cell", C.code("product_id")).join(
        products, F.col("_cell") == F.col("_code"), "left")
    return cut_lineage(rows.drop("product_id", "_cell", "_code").withColumnRenamed("_pid", "product_id"))


def _stored_of(t: Tables, order_ids: DataFrame) -> DataFrame:
    orders = t.existing_orders.join(order_ids.select(F.col("order_id").alias("id")).distinct(), "id",
                                    "left_semi")
    return stored_lines(orders)


def _number_incoming(incoming: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Positions of incoming lines per order in sheet order, after ``start`` stored lines."""
    numbered = O.positions(O.with_blocks(incoming), ["order_id"], ["_source", "_row"],
                           ["_source", "_blk"], out="_ipos")
    if start is None:
        return numbered.withColumn("position", F.col("_ipos"))
    numbered = numbered.join(start, "order_id", "left")
    return numbered.withColumn("position", (F.coalesce(F.col("_kept"), F.lit(0)) + F.col("_ipos"))
                               .cast("int"))


_LINE_COLUMNS = ["order_id", "position", "product_id", "line_id", "origin"]


def _stored_part(stored: DataFrame, keep: Column | None = None) -> tuple[DataFrame, DataFrame]:
    kept = stored if keep is None else stored.where(keep)
    kept = kept.withColumn("position", F.col("stored_pos"))
    if keep is not None:
        kept = kept.withColumn("position", F.row_number().over(
            Window.partitionBy("order_id").orderBy("stored_pos")).cast("int"))
    counts = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_kept"))
    part = kept.select("order_id", F.col("position").cast("int"), "product_id", "line_id",
                       F.lit("stored").alias("origin"))
    return part, counts


def _new_part(numbered: DataFrame) -> DataFrame:
    return numbered.select("order_id", "position", "product_id",
                           F.lit(None).cast("long").alias("line_id"), F.lit("new").alias("origin"))


def merge_order_lines_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines of matched draft orders replaced by the incoming lines."""
    incoming = incoming_draft_lines(Tables(spark, tables_dir)).where(F.col("product_id").isNotNull())
    return _new_part(_number_incoming(incoming)).select(*_LINE_COLUMNS)


def merge_order_lines_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines kept and incoming lines appended, except sheet rows already loaded."""
    t = Tables(spark, tables_dir)
    matched = incoming_draft_lines(t)
    incoming = matched.where(F.col("product_id").isNotNull())
    stored = _stored_of(t, matched)
    part, counts = _stored_part(stored)
    loaded = stored.select("order_id", F.col("source_row").alias("_addr")).where(
        F.col("_addr").isNotNull())
    fresh = incoming.withColumn("_addr", C.address("_source", "_row")).join(
        loaded, ["order_id", "_addr"], "left_anti")
    return part.unionByName(_new_part(_number_incoming(fresh, counts))).select(*_LINE_COLUMNS)


def merge_order_lines_add_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines kept; incoming lines added only for products the order lacks."""
    t = Tables(spark, tables_dir)
    matched = incoming_draft_lines(t)
    incoming = matched.where(F.col("product_id").isNotNull())
    stored = _stored_of(t, matched)
    part, counts = _stored_part(stored)
    missing = incoming.join(stored.select("order_id", "product_id").distinct(),
                            ["order_id", "product_id"], "left_anti")
    return part.unionByName(_new_part(_number_incoming(missing, counts))).select(*_LINE_COLUMNS)


def merge_order_lines_replace_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines sharing a product with incoming lines dropped, then incoming lines added."""
    t = Tables(spark, tables_dir)
    matched = incoming_draft_lines(t)
    incoming = matched.where(F.col("product_id").isNotNull())
    stored = _stored_of(t, matched)
    untouched = stored.join(incoming.select("order_id", "product_id").distinct(),
                            ["order_id", "product_id"], "left_anti")
    part, counts = _stored_part(untouched, F.lit(True))
    return part.unionByName(_new_part(_number_incoming(incoming, counts))).select(*_LINE_COLUMNS)


def merge_order_lines_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines updated by product with the last incoming quantity; new products added."""
    t = Tables(spark, tables_dir)
    matched = incoming_draft_lines(t, extra=("product_uom_qty",))
    incoming = matched.where(F.col("product_id").isNotNull()).withColumn("_q", C.parse_number("product_uom_qty", thai_digits=False, dtype="double")).where(
        F.col("_q").isNotNull())
    last = incoming.groupBy("order_id", "product_id").agg(
        F.max_by("_q", F.struct("_source", "_row")).alias("new_qty"))
    stored = _stored_of(t, matched)
    first_line = stored.groupBy("order_id", "product_id").agg(
        F.min(F.struct("sequence", "line_id")).getField("line_id").alias("_target"))
    s = stored.join(first_line, ["order_id", "product_id"], "left").join(
        last, ["order_id", "product_id"], "left")
    hit = (F.col("line_id") == F.col("_target")) & F.col("new_qty").isNotNull()
    stored_out = s.select("order_id", "product_id", "line_id",
                          F.when(hit, F.col("new_qty")).otherwise(F.col("quantity")).alias("quantity"),
                          F.when(hit, F.lit("updated")).otherwise(F.lit("stored")).alias("origin"))
    new = last.join(stored.select("order_id", "product_id").distinct(), ["order_id", "product_id"],
                    "left_anti").select("order_id", "product_id", F.lit(None).cast("long").alias("line_id"),
                                        F.col("new_qty").alias("quantity"), F.lit("new").alias("origin"))
    return stored_out.unionByName(new)


def merge_order_lines_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The i-th incoming line sets only the taxes of the i-th stored line."""
    t = Tables(spark, tables_dir)
    incoming = incoming_draft_lines(t, resolve_products=False, extra=("tax_id",))
    numbered = O.positions(O.with_blocks(incoming), ["order_id"], ["_source", "_row"],
                           ["_source", "_blk"], out="stored_pos")
    toks = numbered.select("order_id", "stored_pos", "tax_id", F.explode_outer(F.filter(
        F.transform(F.split(C.cell("tax_id"), ","), lambda x: F.lower(C.strip_space(x))),
        lambda x: x != "")).alias("tok"))
    taxes = (t.setup_codes.where((F.col("kind") == "tax") & F.col("active") & (F.col("scope") == "sale"))
             .select(F.lower("name").alias("tok"), F.col("id").alias("tax"))).distinct()
    matched = toks.join(taxes, "tok", "left").groupBy("order_id", "stored_pos").agg(
        F.array_sort(F.array_distinct(F.collect_list("tax"))).alias("new_taxes"))
    stored = _stored_of(t, incoming)
    out = stored.join(matched, ["order_id", "stored_pos"], "left")
    has_new = F.col("new_taxes").isNotNull()
    tax_ids = F.when(has_new, F.col("new_taxes")).otherwise(F.col("tax_ids"))
    changed = has_new & ~F.coalesce(F.array_sort(F.col("tax_ids")) == F.col("new_taxes"), F.lit(False))
    return out.select("order_id", "line_id", tax_ids.alias("tax_ids"), changed.alias("changed"))


# --- partners created by the load -----------------------------------------

def plan_new_partners(rows: DataFrame, partners: DataFrame) -> DataFrame:
    """One placeholder partner per distinct unresolved name, from its first row,
    with new ids above every stored partner id."""
    d = rows.select("_source", "_row", C.key("partner_code").alias("_c"),
                    C.key("old_code_partner").alias("_o"), C.cell("partner_id").alias("name"),
                    C.cell("partner_code").alias("code"))
    d = d.where(F.col("name").isNotNull())
    codes = partners.select(F.lower("partner_code").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    olds = partners.select(F.lower("old_code_partner").alias("_o")).where(F.col("_o").isNotNull()).distinct()
    names = partners.select(F.col("name")).distinct()
    d = d.join(codes, "_c", "left_anti").join(olds, "_o", "left_anti").join(names, "name", "left_anti")
    firsts = d.groupBy("name").agg(F.min(F.struct("_source", "_row", "code")).alias("f"))
    firsts = firsts.select("name", C.address("f._source", "f._row").alias("first_row"), "f.code")
    top = partners.agg(F.max("id").alias("_base"))
    ranked = allocate_ids(firsts, ["name"], 0)
    out = with_scalars(firsts.join(ranked, "name"), top)
    return out.select("name", "first_row", "code",
                      (F.col("_base") + F.col("new_id")).cast("long").alias("new_id"))


def get_or_create_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder partners for order partner names that match no stored partner."""
    t = Tables(spark, tables_dir)
    return plan_new_partners(t.order_sheet_rows, t.partner_master)


# --- repairs ---------------------------------------------------------------

def cancel_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancellation plan for purchase orders: skip cancelled ones, return done
    quantities per product, cancel the rest.  Writes the plan and the skipped orders."""
    t = Tables(spark, tables_dir)
    po = t.existing_orders.where((F.col("kind") == "purchase") & (F.col("state") != "draft"))
    done = po.where(F.col("state") == "done")
    done_lines = done.select(F.col("id").alias("order_id"), F.col("name").alias("order_name"),
                             F.explode("lines").alias("l")).select(
        "order_id", "order_name", "l.product_id", "l.quantity")
    returns = done_lines.groupBy("order_id", "order_name", "product_id").agg(
        F.sum("quantity").alias("return_qty")).withColumn("action", F.lit("return"))
    empty_done = done.where(F.size("lines") == 0).select(
        F.col("id").alias("order_id"), F.col("name").alias("order_name"),
        F.lit(None).cast("long").alias("product_id"), F.lit("return").alias("action"),
        F.lit(0.0).alias("return_qty"))
    others = po.where(F.col("state") != "done").select(
        F.col("id").alias("order_id"), F.col("name").alias("order_name"),
        F.lit(None).cast("long").alias("product_id"),
        F.when(F.col("state") == "cancel", "skip").otherwise("cancel").alias("action"),
        F.lit(0.0).alias("return_qty"))
    cols = ["order_id", "order_name", "product_id", "action", "return_qty"]
    plan = returns.select(*cols).unionByName(empty_done.select(*cols)).unionByName(others.select(*cols))
    return write_plan(plan, out_dir, skipped=F.col("action") == "skip")


def correct_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-dates stored orders named in the sheet and reassigns the partner only
    where the name is held by exactly one stored order.  Writes the patches, and
    apart from them the names that are missing or ambiguous."""
    t = Tables(spark, tables_dir)
    sheet = order_sheet(t.order_sheet_rows.select("_source", "_row", *SALES_HEADER_CELLS))
    sheet = sheet.where(F.col("h_ref_name").isNotNull())
    heads = sheet.groupBy("order_name").agg(
        F.min(F.struct("_source", "_row", "h_date_order", "h_partner_code")).alias("f"))
    heads = heads.select("order_name", C.parse_date("f.h_date_order", ("dmy",)).alias("new_date"),
                         F.lower(F.col("f.h_partner_code")).alias("_pc"))
    heads = heads.where(F.col("new_date").isNotNull())
    partners = (t.partner_master.where(F.col("partner_code").isNotNull())
                .groupBy(F.lower(C.strip_space("partner_code")).alias("_pc"))
                .agg(F.min("id").alias("new_partner_id")))
    heads = heads.join(partners, "_pc")
    stored = t.existing_orders.groupBy(F.col("name").alias("order_name")).agg(
        F.min("id").alias("order_id"), F.count(F.lit(1)).alias("_n"))
    out = heads.join(stored, "order_name", "left")
    reason = (F.when(F.col("_n").isNull(), F.lit("missing"))
              .when(F.col("_n") > 1, F.lit("ambiguous")))
    plan = out.select("order_name", "order_id", "new_date",
                      F.when(F.col("_n") == 1, F.col("new_partner_id")).alias("new_partner_id"),
                      reason.alias("reason"))
    return write_plan(plan, out_dir, not_patched=F.col("reason").isNotNull())


# --- purchase and blanket orders -------------------------------------------

def plan_purchase_orders(rows: DataFrame, partners: DataFrame, products: DataFrame,
                         existing: DataFrame) -> DataFrame:
    """Purchase orders from purchase sheet rows keyed by the order number cell
    (``ref_name``, filled down within each file).  The partner of the order's first
    row is matched by old code, else code (trimmed, case-insensitive, lowest
    id); a line's product by code, else old code.  A blank quantity means 1.
    An unknown partner, or any line with an unknown product or a quantity that
    is not positive, rejects the whole order.  A stored purchase order in state
    purchase or done is locked; another stored one gets the lines whose product
    it lacks (``add_missing``); a new name is created."""
    d = O.fill_down(O.distinct_rows(rows), {"_ref": C.cell("ref_name")})
    d = cut_lineage(d.where(F.col("_ref").isNotNull()).select(
        F.col("_ref").alias("order_name"), "_source", "_row", "old_code_partner", "partner_code",
        F.col("product_id").alias("product_cell"), "product_uom_qty"))
    code = C.code("product_cell")
    d = resolve(d, products, [Tier("code", code, F.col("default_code")),
                              Tier("old_code", code, F.col("old_product_code"))], "product")
    qty = F.when(C.cell("product_uom_qty").isNull(), F.lit(1).cast("decimal(18,4)")).otherwise(
        C.parse_number("product_uom_qty"))
    d = cut_lineage(d.select("order_name", "_source", "_row", "old_code_partner", "partner_code", "product_id",
                             qty.alias("qty")))
    heads = d.groupBy("order_name").agg(
        F.min(F.struct("_source", "_row", C.key("old_code_partner").alias("o"),
                       C.key("partner_code").alias("c"))).alias("f"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.count_if(F.col("product_id").isNull()).alias("_bad_products"),
        F.count_if(F.coalesce(F.col("qty") <= 0, F.lit(True))).alias("_bad_qty"))
    heads = heads.select("order_name", "line_count", "_bad_products", "_bad_qty",
                         F.col("f.o").alias("_o"), F.col("f.c").alias("_c"))
    heads = resolve(heads, partners, [
        Tier("old_code", F.col("_o"), F.lower(C.strip_space("old_code_partner"))),
        Tier("code", F.col("_c"), F.lower(C.strip_space("partner_code")))], "partner")
    stored = first_by_key(existing.where(F.col("kind") == "purchase").select("name", "id", "state"),
                          "name").select(F.col("name").alias("order_name"),
                                         F.col("id").alias("stored_id"), "state")
    heads = heads.join(stored, "order_name", "left")
    held = (existing.join(stored.select(F.col("stored_id").alias("id")), "id", "left_semi")
            .select(F.col("id").alias("stored_id"), F.explode("lines").alias("l"))
            .select("stored_id", F.col("l.product_id").alias("product_id")).distinct())
    incoming = d.select("order_name", "product_id").join(
        stored.select("order_name", "stored_id"), "order_name")
    missing = incoming.join(held, ["stored_id", "product_id"], "left_anti").groupBy("order_name").agg(
        F.count(F.lit(1)).alias("_missing"))
    heads = heads.join(missing, "order_name", "left")
    reason = (F.when(F.col("partner_id").isNull(), F.lit("unknown_partner"))
              .when(F.col("_bad_products") > 0, F.lit("unknown_product"))
              .when(F.col("_bad_qty") > 0, F.lit("bad_quantity"))
              .when(F.col("state").isin("purchase", "done"), F.lit("locked")))
    action = (F.when(reason.isNotNull(), F.lit("reject"))
              .when(F.col("stored_id").isNotNull(), F.lit("add_missing"))
              .otherwise(F.lit("create")))
    added = (F.when(reason.isNotNull(), F.lit(0))
             .when(F.col("stored_id").isNotNull(), F.coalesce(F.col("_missing"), F.lit(0)))
             .otherwise(F.col("line_count")))
    return heads.select("order_name", action.alias("action"), "partner_id", "line_count",
                        added.cast("int").alias("added_lines"), reason.alias("reason"))


def plan_blanket_orders(rows: DataFrame, products: DataFrame, partners: DataFrame) -> DataFrame:
    """Blanket purchase agreements from order sheet rows.

    Lines resolve their product by code, else old code, else the old-code cell
    against current codes.  The vendor is the first seller of the product of
    the agreement's first resolved line, and must be a known supplier.  An
    agreement is loaded by replacing all its lines; one without a vendor or
    without resolved lines is rejected.
    """
    d = O.fill_down(O.distinct_rows(rows), {"_ref": C.cell("ref_name")}).where(F.col("_ref").isNotNull())
    d = d.withColumnRenamed("_ref", "agreement")
    d = d.withColumnRenamed("product_id", "product_cell")
    d = resolve(d, products, [Tier("code", C.code("product_cell"), F.col("default_code")),
                              Tier("old_code", C.code("product_cell"), F.col("old_product_code")),
                              Tier("old_as_code", C.code("old_product_code"), F.col("default_code"))],
                "product")
    d = d.withColumn("qty", F.coalesce(C.parse_number("product_uom_qty"), F.lit(1).cast("decimal(18,4)")))
    ok = F.col("product_id").isNotNull() & (F.col("qty") > 0)
    heads = d.groupBy("agreement").agg(
        F.min(F.when(F.col("product_id").isNotNull(), F.struct("_source", "_row", "product_id")))
        .getField("product_id").alias("first_product_id"),
        F.count_if(ok).cast("int").alias("line_count"),
        F.count_if(~ok).cast("int").alias("rejected_lines"))
    sellers = products.select(F.col("id").alias("first_product_id"), "seller_partner_id")
    suppliers = partners.where(F.col("supplier_rank") > 0).select(F.col("id").alias("seller_partner_id"))
    heads = heads.join(sellers, "first_product_id", "left").join(
        suppliers.withColumn("_supplier", F.lit(True)), "seller_partner_id", "left")
    vendor = F.when(F.col("_supplier"), F.col("seller_partner_id"))
    reason = (F.when(F.col("line_count") == 0, F.lit("no_lines"))
              .when(vendor.isNull(), F.lit("no_vendor")))
    return heads.select("agreement", vendor.alias("vendor_id"), "first_product_id", "line_count",
                        "rejected_lines",
                        F.when(reason.isNull(), F.lit("replace_lines")).otherwise(F.lit("reject"))
                        .alias("action"), reason.alias("reason"))


def load_blanket_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blanket agreements with their vendor from the first line's product seller."""
    t = Tables(spark, tables_dir)
    return plan_blanket_orders(t.order_sheet_rows, t.product_master, t.partner_master)


# --- reference SQL (DuckDB) -----------------------------------------------

_SALES_PLAN = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS h_ref, {Q.filled('partner_code')} AS h_pc,
                  {Q.filled('old_code_partner')} AS h_oc, {Q.filled('partner_id')} AS h_pn,
                  {Q.filled('warehouse_id')} AS h_wh
           FROM {Q.distinct_rows('order_sheet_rows')}),
o AS (SELECT *, coalesce(h_ref, 'UNNAMED_' || _source || ':' || _row) AS order_name FROM k),
pc AS {Q.lowest_id('product_master', 'default_code')},
po AS {Q.lowest_id('product_master', 'old_product_code')},
l AS (SELECT o.*, coalesce(pc.id, po.id) AS pid, {Q.number('o.product_uom_qty')} AS q
      FROM o LEFT JOIN pc ON pc.k = {Q.code('o.product_id')} LEFT JOIN po ON po.k = {Q.code('o.product_id')}),
h AS (SELECT order_name, arg_min_null(h_pc, (_source, _row)) AS pcode, arg_min_null(h_oc, (_source, _row)) AS ocode,
             arg_min_null(h_pn, (_source, _row)) AS pname, arg_min_null(h_wh, (_source, _row)) AS wh,
             count(*) FILTER (WHERE pid IS NOT NULL AND coalesce(q > 0, FALSE)) AS line_count,
             count(*) FILTER (WHERE NOT (pid IS NOT NULL AND coalesce(q > 0, FALSE))) AS dropped
      FROM l GROUP BY order_name),
ppc AS {Q.lowest_id('partner_master', f"lower({Q.trim('partner_code')})")},
ppo AS {Q.lowest_id('partner_master', f"lower({Q.trim('old_code_partner')})")},
hp AS (SELECT h.*, coalesce(ppc.id, ppo.id) AS partner_id FROM h
       LEFT JOIN ppc ON ppc.k = lower(h.pcode) LEFT JOIN ppo ON ppo.k = lower(h.ocode)),
st AS (SELECT name, arg_min(state, id) AS state FROM existing_orders WHERE kind = 'sale' GROUP BY name),
r AS (SELECT hp.*, st.state,
             CASE WHEN partner_id IS NULL AND pname IS NULL THEN 'no_partner' WHEN wh IS NULL THEN 'no_warehouse'
                  WHEN line_count = 0 THEN 'no_lines'
                  WHEN st.state IS NOT NULL AND st.state NOT IN ('draft', 'sent') THEN 'locked' END AS reason
      FROM hp LEFT JOIN st ON st.name = hp.order_name),
plan AS (SELECT order_name,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN state IS NULL THEN 'create'
            WHEN state = 'draft' THEN 'replace_lines' WHEN state = 'sent' THEN 'update_header' ELSE 'reject' END AS action,
       partner_id, partner_id IS NULL AND pname IS NOT NULL AS partner_created,
       CAST(line_count AS INT) AS line_count, CAST(dropped AS INT) AS dropped_lines, reason
FROM r)
"""

SALES_ORDER_PLAN_SQL = _SALES_PLAN + "SELECT * FROM plan"

RUN_SUMMARY_SQL = _SALES_PLAN + """
, v AS (SELECT l.order_name, p.action, l.pid IS NOT NULL AND coalesce(l.q > 0, FALSE) AS ok FROM l JOIN plan p USING (order_name)),
a AS (SELECT action, count(DISTINCT order_name) AS documents, count(*) AS rows FROM v GROUP BY action
      UNION ALL SELECT 'all', count(DISTINCT order_name), count(*) FROM v),
t AS (SELECT count(DISTINCT order_name) FILTER (WHERE action <> 'reject') / count(DISTINCT order_name) AS doc_rate,
             count(*) FILTER (WHERE action <> 'reject' AND ok) / count(*) AS row_rate FROM v)
SELECT action, CAST(documents AS BIGINT) AS documents, CAST(rows AS BIGINT) AS rows,
       (SELECT doc_rate FROM t) AS doc_rate, (SELECT row_rate FROM t) AS row_rate
FROM a
"""

IMPORT_ERRORS_SQL = _SALES_PLAN + """
, e AS (SELECT l._source, l._row, l.order_name, l.product_id,
               CASE WHEN p.action = 'reject' THEN p.reason WHEN l.pid IS NULL THEN 'bad_product'
                    WHEN NOT coalesce(l.q > 0, FALSE) THEN 'bad_quantity' END AS category
        FROM l JOIN plan p USING (order_name))
SELECT category, CAST(count(*) AS BIGINT) AS error_rows, CAST(count(DISTINCT order_name) AS BIGINT) AS orders,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       list(_source || ':' || _row ORDER BY _source, _row)[1:3] AS examples
FROM e WHERE category IS NOT NULL GROUP BY category
"""

_DRAFT_LINES = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {Q.distinct_rows('order_sheet_rows')}),
d AS (SELECT name, min(id) AS order_id FROM existing_orders WHERE kind = 'sale' AND state = 'draft' GROUP BY name),
inc AS (SELECT d.order_id, k._source, k._row, p.id AS product_id
        FROM k JOIN d ON d.name = k.order_name
        JOIN {Q.lowest_id('product_master', 'default_code')} p ON p.k = {Q.code('k.product_id')}),
st AS (SELECT order_id, l.line_id, l.product_id, l.source_row,
              CAST(row_number() OVER (PARTITION BY order_id ORDER BY l.sequence, l.line_id) AS INT) AS spos
       FROM (SELECT id AS order_id, unnest(lines) AS l FROM existing_orders
             WHERE id IN (SELECT d.order_id FROM d JOIN k ON k.order_name = d.name)))
"""

LINES_REPLACED_SQL = _DRAFT_LINES + """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY _source, _row) AS INT) AS position,
       product_id, CAST(NULL AS BIGINT) AS line_id, 'new' AS origin FROM inc
"""

LINES_APPENDED_SQL = _DRAFT_LINES + """
, n AS (SELECT * FROM inc WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.order_id = inc.order_id
                                             AND st.source_row = inc._source || ':' || inc._row))
SELECT order_id, spos AS position, product_id, line_id, 'stored' AS origin FROM st
UNION ALL
SELECT n.order_id, CAST(coalesce(c.k, 0) + row_number() OVER (PARTITION BY n.order_id ORDER BY _source, _row) AS INT),
       n.product_id, NULL, 'new'
FROM n LEFT JOIN (SELECT order_id, count(*) AS k FROM st GROUP BY 1) c USING (order_id)
"""

LINES_ADDED_MISSING_SQL = _DRAFT_LINES + """
, n AS (SELECT * FROM inc WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.order_id = inc.order_id
                                             AND st.product_id = inc.product_id))
SELECT order_id, spos AS position, product_id, line_id, 'stored' AS origin FROM st
UNION ALL
SELECT n.order_id, CAST(coalesce(c.k, 0) + row_number() OVER (PARTITION BY n.order_id ORDER BY _source, _row) AS INT),
       n.product_id, NULL, 'new'
FROM n LEFT JOIN (SELECT order_id, count(*) AS k FROM st GROUP BY 1) c USING (order_id)
"""

LINES_REPLACED_MATCHING_SQL = _DRAFT_LINES + """
, kept AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY spos) AS INT) AS pos FROM st
           WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.order_id = st.order_id AND inc.product_id = st.product_id))
SELECT order_id, pos AS position, product_id, line_id, 'stored' AS origin FROM kept
UNION ALL
SELECT inc.order_id, CAST(coalesce(c.k, 0) + row_number() OVER (PARTITION BY inc.order_id ORDER BY _source, _row) AS INT),
       inc.product_id, NULL, 'new'
FROM inc LEFT JOIN (SELECT order_id, count(*) AS k FROM kept GROUP BY 1) c USING (order_id)
"""

ORDER_MERGE_ACTIONS_SQL = f"""
WITH n AS (SELECT DISTINCT order_name FROM (SELECT {Q.filled('ref_name')} AS order_name
           FROM {Q.distinct_rows('order_sheet_rows')}) WHERE order_name IS NOT NULL),
s AS (SELECT name, min(id) AS order_id, arg_min(state, id) AS state FROM existing_orders WHERE kind = 'sale' GROUP BY name)
SELECT n.order_name, s.order_id, s.state,
       CASE WHEN s.state IS NULL THEN 'create' WHEN s.state = 'draft' THEN 'full_update'
            WHEN s.state = 'sent' THEN 'header_update' WHEN s.state = 'cancel' THEN 'skip'
            ELSE 'reject' END AS action
FROM n LEFT JOIN s ON s.name = n.order_name
"""

PURCHASE_CANCELLATIONS_SQL = """
WITH po AS (SELECT * FROM existing_orders WHERE kind = 'purchase' AND state <> 'draft')
SELECT id AS order_id, name AS order_name, l.product_id, 'return' AS action, sum(l.quantity) AS return_qty
FROM (SELECT id, name, unnest(lines) AS l FROM po WHERE state = 'done') GROUP BY id, name, l.product_id
UNION ALL
SELECT id, name, NULL, 'return', 0.0 FROM po WHERE state = 'done' AND len(lines) = 0
UNION ALL
SELECT id, name, NULL, CASE WHEN state = 'cancel' THEN 'skip' ELSE 'cancel' END, 0.0 FROM po WHERE state <> 'done'
"""

DOCUMENT_CORRECTIONS_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS ref, {Q.filled('date_order')} AS d, {Q.filled('partner_code')} AS pc
           FROM {Q.distinct_rows('order_sheet_rows')}),
h AS (SELECT ref AS order_name, {Q.date('arg_min_null(d, (_source, _row))', ('dmy',))} AS new_date,
             lower(arg_min_null(pc, (_source, _row))) AS pc FROM k WHERE ref IS NOT NULL GROUP BY ref),
p AS {Q.lowest_id('partner_master', f"lower({Q.trim('partner_code')})")},
h2 AS (SELECT h.*, p.id AS partner FROM h JOIN p ON p.k = h.pc WHERE new_date IS NOT NULL),
s AS (SELECT name, min(id) AS oid, count(*) AS n FROM existing_orders GROUP BY name)
SELECT order_name, s.oid AS order_id, new_date, CASE WHEN n = 1 THEN partner END AS new_partner_id,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'ambiguous' END AS reason
FROM h2 LEFT JOIN s ON s.name = h2.order_name
"""

LINES_UPSERTED_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {Q.distinct_rows('order_sheet_rows')}),
d AS (SELECT name, min(id) AS order_id FROM existing_orders WHERE kind = 'sale' AND state = 'draft' GROUP BY name),
inc AS (SELECT d.order_id, k._source, k._row, p.id AS product_id, {Q.number('k.product_uom_qty', 'DOUBLE', thai=False)} AS q
        FROM k JOIN d ON d.name = k.order_name
        JOIN {Q.lowest_id('product_master', 'default_code')} p ON p.k = {Q.code('k.product_id')}),
last AS (SELECT order_id, product_id, arg_max(q, (_source, _row)) AS new_qty FROM inc WHERE q IS NOT NULL GROUP BY ALL),
st AS (SELECT order_id, l.line_id, l.product_id, l.quantity, l.sequence
       FROM (SELECT id AS order_id, unnest(lines) AS l FROM existing_orders
             WHERE id IN (SELECT d.order_id FROM d JOIN k ON k.order_name = d.name))),
tgt AS (SELECT order_id, product_id, arg_min(line_id, (sequence, line_id)) AS line_id FROM st GROUP BY ALL)
SELECT st.order_id, st.product_id, st.line_id,
       CASE WHEN tgt.line_id = st.line_id AND last.new_qty IS NOT NULL THEN last.new_qty ELSE st.quantity END AS quantity,
       CASE WHEN tgt.line_id = st.line_id AND last.new_qty IS NOT NULL THEN 'updated' ELSE 'stored' END AS origin
FROM st LEFT JOIN tgt ON tgt.order_id = st.order_id AND tgt.product_id IS NOT DISTINCT FROM st.product_id
        LEFT JOIN last ON last.order_id = st.order_id AND last.product_id IS NOT DISTINCT FROM st.product_id
UNION ALL
SELECT order_id, product_id, NULL, new_qty, 'new' FROM last
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.order_id = last.order_id AND st.product_id = last.product_id)
"""

LINE_TAXES_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {Q.distinct_rows('order_sheet_rows')}),
d AS (SELECT name, min(id) AS order_id FROM existing_orders WHERE kind = 'sale' AND state = 'draft' GROUP BY name),
inc AS (SELECT d.order_id, k.tax_id, row_number() OVER (PARTITION BY d.order_id ORDER BY k._source, k._row) AS pos
        FROM k JOIN d ON d.name = k.order_name),
tok AS (SELECT order_id, pos, lower({Q.trim('t')}) AS tok
        FROM (SELECT order_id, pos, unnest(string_split({Q.cell('tax_id')}, ',')) AS t FROM inc)),
tx AS (SELECT lower(name) AS tok, id FROM setup_codes WHERE kind = 'tax' AND active AND scope = 'sale'),
new AS (SELECT inc.order_id, inc.pos,
               coalesce(list_sort(list_distinct(list(tx.id) FILTER (WHERE tx.id IS NOT NULL))), []) AS new_taxes
        FROM inc LEFT JOIN tok ON tok.order_id = inc.order_id AND tok.pos = inc.pos AND tok.tok <> ''
        LEFT JOIN tx ON tx.tok = tok.tok GROUP BY inc.order_id, inc.pos),
st AS (SELECT order_id, l.line_id, l.tax_ids,
              row_number() OVER (PARTITION BY order_id ORDER BY l.sequence, l.line_id) AS pos
       FROM (SELECT id AS order_id, unnest(lines) AS l FROM existing_orders WHERE id IN (SELECT d.order_id FROM d JOIN k ON k.order_name = d.name)))
SELECT st.order_id, st.line_id, CASE WHEN new.order_id IS NOT NULL THEN new.new_taxes ELSE st.tax_ids END AS tax_ids,
       new.order_id IS NOT NULL AND list_sort(st.tax_ids) IS DISTINCT FROM new.new_taxes AS changed
FROM st LEFT JOIN new ON new.order_id = st.order_id AND new.pos = st.pos
"""

NEW_PARTNERS_SQL = f"""
WITH r AS (SELECT _source, _row, lower({Q.cell('partner_code')}) AS c, lower({Q.cell('old_code_partner')}) AS o,
                  {Q.cell('partner_id')} AS name, {Q.cell('partner_code')} AS code FROM order_sheet_rows),
u AS (SELECT * FROM r WHERE name IS NOT NULL
      AND (c IS NULL OR c NOT IN (SELECT lower(partner_code) FROM partner_master WHERE partner_code IS NOT NULL))
      AND (o IS NULL OR o NOT IN (SELECT lower(old_code_partner) FROM partner_master WHERE old_code_partner IS NOT NULL))
      AND name NOT IN (SELECT name FROM partner_master)),
f AS (SELECT name, arg_min(_source || ':' || _row, (_source, _row)) AS first_row,
             arg_min_null(code, (_source, _row)) AS code FROM u GROUP BY name)
SELECT name, first_row, code,
       CAST((SELECT max(id) FROM partner_master) + row_number() OVER (ORDER BY name) AS BIGINT) AS new_id
FROM f
"""
