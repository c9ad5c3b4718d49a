"""Entity resolution jobs: sheet cells (codes, old codes, names, rates, tags,
paths) matched to master ids through the prioritised lookups of
:mod:`ledgerloom.operators.matching`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, contains_lowest, contains_pairs, match_band, match_unique, resolve
from ledgerloom.operators.merge import allocate_ids, with_scalars
from ledgerloom.plans import sqltext as Q
from ledgerloom.sources.sinks import write_plan
from ledgerloom.sources.tables import Tables


def _lc(c) -> Column:
    return F.lower(C.as_col(c))


def _rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return O.distinct_rows(df.select("_source", "_row", *cols)).drop("_blk")


# --- partners -------------------------------------------------------------

def partner_sales_tiers(code: Column, old_code: Column, name: Column) -> list[Tier]:
    """Sales tier order: code, code substring, old code, old code substring,
    name, name substring, then the first 20 characters of a long name."""
    prefix = F.when(F.length(name) > 10, F.substring(name, 1, 20))
    return [
        Tier("code", code, _lc("partner_code")),
        Tier("code_contains", code, _lc("partner_code"), "contains"),
        Tier("old_code", old_code, _lc("old_code_partner")),
        Tier("old_code_contains", old_code, _lc("old_code_partner"), "contains"),
        Tier("name", name, _lc("name")),
        Tier("name_contains", name, _lc("name"), "contains"),
        Tier("name_prefix", prefix, _lc("name"), "contains"),
    ]


def resolve_partner_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner of each order row through the sales tiers (cells not filled down)."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["partner_code", "old_code_partner", "partner_id"])
    tiers = partner_sales_tiers(C.key("partner_code"), C.key("old_code_partner"), C.key("partner_id"))
    out = resolve(rows, t.partner_master, tiers, "partner")
    return out.select("_source", "_row", "partner_id", "partner_tier", "partner_candidates")


def resolve_partner_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner of each invoice row: code, then old code, then exact name."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.invoice_sheet_rows, ["partner_code", "old_partner_code", "partner_id"])
    rows = rows.withColumnRenamed("partner_id", "_name")
    tiers = [Tier("code", C.key("partner_code"), _lc("partner_code")),
             Tier("old_code", C.key("old_partner_code"), _lc("old_code_partner")),
             Tier("name", C.key("_name"), _lc("name"))]
    out = resolve(rows, t.partner_master, tiers, "partner")
    return out.select("_source", "_row", "partner_id", "partner_tier", "partner_candidates")


def resolve_partner_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner of each journal row: code, old code, old code against current code,
    exact name, name substring."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.journal_sheet_rows, ["partner_code", "old_partner_code", "partner_name"])
    rows = rows.where(F.coalesce(C.cell("partner_code"), C.cell("old_partner_code"),
                                 C.cell("partner_name")).isNotNull())
    tiers = [Tier("code", C.key("partner_code"), _lc("partner_code")),
             Tier("old_code", C.key("old_partner_code"), _lc("old_code_partner")),
             Tier("old_as_code", C.key("old_partner_code"), _lc("partner_code")),
             Tier("name", C.key("partner_name"), _lc("name")),
             Tier("name_contains", C.key("partner_name"), _lc("name"), "contains")]
    out = resolve(rows, t.partner_master, tiers, "partner")
    return out.select("_source", "_row", "partner_id", "partner_tier", "partner_candidates")


def lookup_partner_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journal row (copies kept) with the lowest partner id of exactly its code."""
    t = Tables(spark, tables_dir)
    rows = t.journal_sheet_rows.select("_source", "_row", "partner_code")
    firsts = (t.partner_master.where(F.col("partner_code").isNotNull())
              .groupBy(F.col("partner_code").alias("_pc")).agg(F.min("id").alias("partner_id")))
    d = rows.withColumn("_k", C.cell("partner_code"))
    return (d.join(firsts, d["_k"] == firsts["_pc"], "left")
            .select("_source", "_row", "partner_code", "partner_id"))


def match_partner_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order partner codes accepted only when exactly one partner holds them."""
    t = Tables(spark, tables_dir)
    codes = (t.order_sheet_rows.select(F.upper(C.cell("partner_code")).alias("code"))
             .where(F.col("code").isNotNull()).distinct())
    out = match_unique(codes, t.partner_master, "code", F.upper(C.strip_space("partner_code")))
    return out.select("code", "partner_id", "status", "matches")


def partner_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys (code, old code, ref) held by more than one partner."""
    p = Tables(spark, tables_dir).partner_master
    kinds = {"code": "partner_code", "old_code": "old_code_partner", "ref": "ref"}
    keyed = p.select("id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), C.compare_form(c).alias("key_value"))
        for k, c in kinds.items()])).alias("k")).select("id", "k.kind", "k.key_value")
    keyed = keyed.where(F.col("key_value").isNotNull() & (F.col("key_value") != ""))
    grouped = keyed.groupBy("kind", "key_value").agg(
        F.countDistinct("id").alias("partners"), F.array_sort(F.collect_set("id")).alias("ids"))
    return grouped.where(F.col("partners") > 1)


def suggest_partner_matches(spark: SparkSession, tables_dir: str, k: int = 3,
                            prefix_len: int = 5) -> DataFrame:
    """Up to ``k`` partners whose name contains the first characters of an
    unresolved name, closest in length first.

    Names sharing a prefix and a length share their suggestions, so ranking is
    done per ``(prefix, length)`` over at most ``k`` partners per candidate
    length, never over all pairs of names and partners.
    """
    t = Tables(spark, tables_dir)
    partners = t.partner_master.select("id", "name")
    names = t.order_sheet_rows.select(C.cell("partner_id").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    known = partners.select(F.lower("name").alias("_ln")).distinct()
    names = names.join(known.hint("merge"), F.lower(names["name"]) == known["_ln"], "left_anti")
    names = names.withColumn("p", F.lower(F.substring("name", 1, prefix_len))).withColumn(
        "L", F.length("name"))
    pairs = contains_pairs(names.select(F.col("p").alias("v")),
                           partners.select("id", F.lower("name").alias("h")))
    cands = pairs.join(partners.select("id", F.length("name").alias("plen")).hint("merge"), "id")
    # The k lowest ids per (prefix, length): first within blocks of ids, then
    # over the few survivors, so a prefix shared by most partners never
    # lands whole in one task.
    cands = cands.withColumn("_blk", F.floor(F.col("id") / F.lit(O.BLOCK_ROWS)))
    local = cands.withColumn("_r", F.row_number().over(
        Window.partitionBy("v", "plen", "_blk").orderBy("id"))).where(F.col("_r") <= k)
    per_len = local.withColumn("_r", F.row_number().over(
        Window.partitionBy("v", "plen").orderBy("id"))).where(F.col("_r") <= k)
    needs = names.select("p", "L").distinct()
    ranked = needs.join(per_len.hint("merge"), needs["p"] == per_len["v"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("p", "L").orderBy(
            F.abs(F.col("plen") - F.col("L")), F.col("id"))).cast("int")).where(F.col("rank") <= k)
    out = names.join(ranked.select("p", "L", "rank", "id").hint("merge"), ["p", "L"])
    return out.join(partners.withColumnRenamed("name", "partner_name").hint("merge"), "id").select(
        "name", "rank", F.col("id").alias("partner_id"), "partner_name")


def partner_tiers(preset: str, code: Column | None = None, old_code: Column | None = None,
                  name: Column | None = None, ref: Column | None = None) -> list[Tier]:
    """Tier orders of the partner lookups, by preset; cells are expected
    trimmed and lower-cased, master keys are compared the same way.

    ``purchase``: old code, then code.  ``invoice``: code, old code, name.
    ``credit``: ref, old code, name, name substring.  ``blanket`` (suppliers
    only): the old-code cell against ref, ref, name substring.  ``tax_id``:
    the code cell against ref, code or old code, then old code.  ``rename``
    (suppliers only): code, then ref.  ``sales`` and ``journal`` have their
    own jobs (see :func:`partner_sales_tiers`)."""
    m = {"code": _lc(C.strip_space("partner_code")), "old": _lc(C.strip_space("old_code_partner")),
         "name": _lc(C.strip_space("name")), "ref": _lc(C.strip_space("ref"))}
    supplier = F.col("supplier_rank") > 0
    presets = {
        "purchase": [Tier("old_code", old_code, m["old"]), Tier("code", code, m["code"])],
        "invoice": [Tier("code", code, m["code"]), Tier("old_code", old_code, m["old"]),
                    Tier("name", name, m["name"])],
        "credit": [Tier("ref", ref, m["ref"]), Tier("old_code", old_code, m["old"]),
                   Tier("name", name, m["name"]), Tier("name_contains", name, m["name"], "contains")],
        "blanket": [Tier("old_as_ref", old_code, m["ref"], where=supplier),
                    Tier("ref", ref, m["ref"], where=supplier),
                    Tier("name_contains", name, m["name"], "contains", where=supplier)],
        "tax_id": [Tier("code_any", code, [m["ref"], m["code"], m["old"]]), Tier("old_code", old_code, m["old"])],
        "rename": [Tier("code", code, m["code"], where=supplier), Tier("ref", ref, m["ref"], where=supplier)],
    }
    if preset not in presets:
        raise ValueError(f"unknown partner preset {preset!r}")
    return [t for t in presets[preset] if t.cell is not None]


def resolve_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-team cells of the order sheets: a team whose name contains the
    cell (any case, lowest id); a blank cell picks the first active team."""
    t = Tables(spark, tables_dir)
    cells = t.order_sheet_rows.select(C.cell("team_id").alias("cell")).distinct()
    teams = _setup(t, "team").where(F.col("active"))
    out = resolve(cells, teams, [Tier("name_contains", F.lower("cell"), F.lower("name"), "contains")], "team")
    default = _one_row(teams, F.min("id"))
    blank = out.where(F.col("cell").isNull())
    filled = out.where(F.col("cell").isNotNull())
    blank = _attach_default(blank, default, "team_id", "team_tier")
    return filled.unionByName(blank).select("cell", "team_id", F.col("team_tier").alias("tier"))


def resolve_partner_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner of each order row as purchase orders find it: old code, then code."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["partner_code", "old_code_partner"])
    tiers = partner_tiers("purchase", C.key("partner_code"), C.key("old_code_partner"))
    out = resolve(rows, t.partner_master, tiers, "partner")
    return out.select("_source", "_row", "partner_id", "partner_tier", "partner_candidates")


def verify_partner_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Partner codes used in any sheet: found as an old code, else as a code, or missing,
    with the number of rows that name them.  Writes the report, and the missing codes apart."""
    t = Tables(spark, tables_dir)
    sheets = {"order_sheet_rows": ["partner_code", "old_code_partner"], "invoice_sheet_rows": ["partner_code", "old_partner_code"],
              "journal_sheet_rows": ["partner_code", "old_partner_code"], "bill_sheet_rows": ["partner_code"]}
    named = None
    for sheet, cells in sheets.items():
        part = t.read(sheet).select("_source", "_row", F.explode(F.array(*[F.upper(C.cell(c)) for c in cells])).alias("code"))
        named = part if named is None else named.unionByName(part)
    codes = named.where(F.col("code").isNotNull()).distinct().groupBy("code").agg(F.count(F.lit(1)).alias("row_count"))
    code = F.lower("code")
    out = resolve(codes, t.partner_master, partner_tiers("purchase", code, code), "partner")
    found_by = F.when(F.col("partner_tier") == "none", F.lit("missing")).otherwise(F.col("partner_tier"))
    return write_plan(out.select("code", found_by.alias("found_by"), "partner_id", "row_count"), out_dir,
                      missing=F.col("found_by") == "missing")


# --- products -------------------------------------------------------------

def resolve_product_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of each order row as purchase orders find it: the old-code cell as an old code,
    then as a code or barcode, then the product cell as a code, then as a barcode."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["product_id", "old_product_code"]).withColumnsRenamed(
        {"product_id": "_cell", "old_product_code": "_old_cell"})
    code, old = F.lower(C.code("_cell")), F.lower(C.code("_old_cell"))
    tiers = [Tier("old_code", old, _lc("old_product_code")),
             Tier("old_as_new", old, [_lc("default_code"), _lc("barcode")]),
             Tier("code", code, _lc("default_code")), Tier("barcode", code, _lc("barcode"))]
    out = resolve(rows, t.product_master, tiers, "product")
    return out.select("_source", "_row", "product_id", "product_tier", "product_candidates")


def _stock_cells(t: Tables, cell: Column) -> DataFrame:
    return t.stock_sheet_rows.select(cell.alias("cell")).where(F.col("cell").isNotNull()).distinct()


def resolve_product_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock product cells as opening balances find them: exact codes, then parts of codes.

    A cell starting with ``BG-`` is also tried without it, and one containing ``MAC`` without its spaces."""
    t = Tables(spark, tables_dir)
    cell = F.lower("cell")
    code, old = _lc("default_code"), _lc("old_product_code")
    rest = F.when(cell.startswith("bg-") & (F.length(cell) > 3), F.substring(cell, 4, 1 << 30))
    tiers = [Tier("code", cell, code), Tier("old_code", cell, old),
             Tier("code_part", cell, code, "contains"), Tier("old_code_part", cell, old, "contains"),
             Tier("prefix", rest, [code, old], "contains"),
             Tier("spaces", F.when(cell.contains("mac"), F.replace(cell, F.lit(" "), F.lit(""))), [code, old], "contains")]
    out = resolve(_stock_cells(t, C.code("product_id")), t.product_master, tiers, "product")
    return out.select("cell", "product_id", "product_tier", "product_candidates")


def delivery_product_cell(c: str) -> Column:
    """A product cell (blank as null) with single spaces and none just inside brackets."""
    return C.cell(C.clean_text(c))


def product_delivery_tiers(cell_text: str) -> list[Tier]:
    """Code, part of a code, barcode, part of a name, then a code embedded in the text, which
    must belong to an active product."""
    cell = F.lower(cell_text)
    embedded = F.regexp_extract(cell_text, r"[A-Z0-9]{2,}[0-9]{2,}[A-Z0-9]*", 0)
    return [Tier("code", cell, _lc("default_code")), Tier("code_part", cell, _lc("default_code"), "contains"),
             Tier("barcode", cell, _lc("barcode")), Tier("name_part", cell, _lc("name"), "contains"),
             Tier("embedded", F.when(embedded != "", F.lower(embedded)), _lc("default_code"), "contains", where=F.col("active"))]


def resolve_product_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock product cells as deliveries find them (see :func:`product_delivery_tiers`)."""
    t = Tables(spark, tables_dir)
    out = resolve(_stock_cells(t, delivery_product_cell("product_id")), t.product_master, product_delivery_tiers("cell"), "product")
    return out.select("cell", "product_id", "product_tier", "product_candidates")


def resolve_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of each order row: code, old code cell against current code, exact name."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["product_id", "old_product_code", "product_name"])
    tiers = [Tier("code", F.lower(C.code("product_id")), _lc("default_code")),
             Tier("old_as_code", F.lower(C.code("old_product_code")), _lc("default_code")),
             Tier("name", C.key("product_name"), _lc("name"))]
    out = resolve(rows, t.product_master, tiers, "product")
    return out.select("_source", "_row", "product_id", "product_tier", "product_candidates")


def stock_product_cell(c) -> Column:
    """A stock sheet product cell (blank as null): white space collapsed, trimmed, the code
    inside a leading ``[...]`` taken, and ``.0`` dropped from digits."""
    s = C.strip_space(F.regexp_replace(C.cell(c), r"(?U)\s+", " "))
    inner = F.regexp_extract(s, r"^\[([^\]]*)\]", 1)
    s = F.when(s.rlike(r"^\[[^\]]*\]"), C.strip_space(inner)).otherwise(s)
    s = F.regexp_replace(s, r"^([0-9]+)\.0$", "$1")
    return F.when(s != "", s)


def resolve_product_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of each stock row: code, code substring, old code, old code substring,
    name substring."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.stock_sheet_rows, ["product_id"]).withColumnRenamed("product_id", "_cell")
    cell = F.lower(stock_product_cell("_cell"))
    tiers = [Tier("code", cell, _lc("default_code")),
             Tier("code_contains", cell, _lc("default_code"), "contains"),
             Tier("old_code", cell, _lc("old_product_code")),
             Tier("old_code_contains", cell, _lc("old_product_code"), "contains"),
             Tier("name_contains", cell, _lc("name"), "contains")]
    out = resolve(rows, t.product_master, tiers, "product")
    return out.select("_source", "_row", "product_id", "product_tier", "product_candidates")


def match_products_any_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of each order row by code or barcode, with no priority between them."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["product_id"]).withColumnRenamed("product_id", "_cell")
    tiers = [Tier("any", C.code("_cell"), [F.col("default_code"), F.col("barcode")])]
    out = resolve(rows, t.product_master, tiers, "product")
    return out.select("_source", "_row", "product_id", "product_candidates")


def resolve_product_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor of each order row's product through the product's first seller."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["product_id"]).withColumnRenamed("product_id", "_cell")
    found = resolve(rows, t.product_master, [Tier("code", C.code("_cell"), F.col("default_code"))],
                    "product").where(F.col("product_id").isNotNull())
    sellers = t.product_master.select(F.col("id").alias("product_id"), "seller_partner_id")
    vendors = t.partner_master.select(F.col("id").alias("vendor_id"),
                                      F.col("partner_code").alias("vendor_code"))
    out = found.join(sellers, "product_id", "left").join(
        vendors, F.col("seller_partner_id") == F.col("vendor_id"), "left")
    return out.select("_source", "_row", "product_id", "vendor_id", "vendor_code")


def verify_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used in any sheet: found by code, old code or barcode, or missing."""
    t = Tables(spark, tables_dir)
    codes = (t.order_sheet_rows.select(C.code("product_id").alias("code"))
             .unionByName(t.stock_sheet_rows.select(C.code("product_id").alias("code")))
             .unionByName(t.invoice_sheet_rows.select(C.code("product_code").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    tiers = [Tier("code", F.col("code"), F.col("default_code")),
             Tier("old_code", F.col("code"), F.col("old_product_code")),
             Tier("barcode", F.col("code"), F.col("barcode"))]
    out = resolve(codes, t.product_master, tiers, "product")
    return out.select("code", F.when(F.col("product_tier") == "none", "missing")
                      .otherwise(F.col("product_tier")).alias("found_by"), "product_id")


def match_product_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock product cells that are not a code, retried with rewritten keys:
    bracketed code, spaces removed, embedded digits, then each token."""
    t = Tables(spark, tables_dir)
    products = t.product_master
    cells = (t.stock_sheet_rows.select(C.strip_space("product_id").alias("cell"))
             .where(F.col("cell").isNotNull() & (F.col("cell") != "")).distinct())
    cells = cells.join(products.select(F.col("default_code").alias("cell")).hint("merge"), "cell", "left_anti")
    tokens = F.filter(F.split(F.col("cell"), r"(?U)\s+"), lambda x: F.length(x) >= 3)
    variants = F.concat(
        F.array(F.struct(F.lit("bracket").alias("variant"),
                         F.when(F.col("cell").rlike(r"^\["),
                                F.regexp_extract("cell", r"^\[([^\]]*)\]", 1)).alias("value")),
                F.struct(F.lit("nospace").alias("variant"),
                         F.regexp_replace("cell", r"(?U)\s+", "").alias("value")),
                F.struct(F.lit("digits").alias("variant"),
                         F.regexp_extract("cell", r"([0-9]{6,})", 1).alias("value"))),
        F.transform(tokens, lambda x: F.struct(F.lit("token").alias("variant"), x.alias("value"))))
    tried = cells.select("cell", F.posexplode(variants).alias("pos", "v")).select(
        "cell", "pos", "v.variant", F.lower("v.value").alias("value"))
    tried = tried.where(F.col("value").isNotNull() & (F.col("value") != ""))
    by_code = (products.where(F.col("default_code").isNotNull())
               .groupBy(F.lower("default_code").alias("value")).agg(F.min("id").alias("pid")))
    # Each cell has several variants, so neither side is as small as the files behind it.
    hits = tried.join(by_code.hint("merge"), "value").groupBy("cell").agg(
        F.min(F.struct("pos", "pid", "variant")).alias("best"))
    out = cells.join(hits.hint("merge"), "cell", "left")
    return out.select("cell", F.col("best.pid").alias("product_id"),
                      F.coalesce(F.col("best.variant"), F.lit("none")).alias("variant"))


# --- taxes, tags, setup codes ---------------------------------------------

def _setup(t: Tables, kind: str) -> DataFrame:
    return t.setup_codes.where(F.col("kind") == kind)


def match_tax_rate(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Tax cells holding one number mapped to active sales taxes within ``tolerance`` percent."""
    t = Tables(spark, tables_dir)
    cells = t.order_sheet_rows.select(C.strip_space("tax_id").alias("cell")).where(
        F.col("cell").isNotNull() & (F.col("cell") != "")).distinct()
    nums = F.regexp_extract_all(F.col("cell"), F.lit(r"([0-9]+(?:\.[0-9]+)?)"), 1)
    cells = cells.withColumn("_nums", nums).where(F.size("_nums") == 1)
    x = F.col("_nums")[0].cast("double")
    pct = F.col("cell").rlike(r"[0-9]+(\.[0-9]+)?(?U)\s*%")
    cells = cells.withColumn("rate", F.when(pct | (x > 1), x).otherwise(x * 100))
    taxes = _setup(t, "tax").where(F.col("active") & (F.col("scope") == "sale"))
    out = match_band(cells, F.col("rate"), taxes, F.col("amount"), tolerance, "tax")
    return out.select("cell", "rate", "tax_id", "tax_candidates").withColumnRenamed(
        "tax_candidates", "candidates")


def _tokens(c) -> Column:
    return F.filter(F.transform(F.split(C.as_col(c), ","), lambda x: C.strip_space(x)),
                    lambda x: x != "")


def resolve_taxes_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active sales tax whose name contains each comma-separated token."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["tax_id"])
    toks = rows.select("_source", "_row", F.posexplode(_tokens(C.cell("tax_id"))).alias("pos", "tok"))
    taxes = _setup(t, "tax").where(F.col("active") & F.col("scope").isin("sale", "none"))
    pairs = contains_pairs(toks.select(F.lower("tok").alias("v")),
                           taxes.select("id", F.lower("name").alias("h")))
    hits = toks.join(pairs, F.lower(toks["tok"]) == pairs["v"], "left")
    per_row = hits.groupBy("_source", "_row").agg(
        F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("pos", "id")))).alias("_ids"),
        F.array_sort(F.collect_list(F.when(F.col("id").isNull(), F.struct("pos", "tok")))).alias("_un"))
    out = rows.select("_source", "_row").join(per_row, ["_source", "_row"], "left")
    return out.select(
        "_source", "_row",
        F.coalesce(F.array_distinct(F.transform("_ids", lambda s: s["id"])),
                   F.array().cast("array<bigint>")).alias("tax_ids"),
        F.coalesce(F.transform("_un", lambda s: s["tok"]),
                   F.array().cast("array<string>")).alias("unmatched"))


def resolve_order_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-separated tags as tag ids (equal name, else substring) and tags to create."""
    t = Tables(spark, tables_dir)
    rows = _rows(t.order_sheet_rows, ["tags"]).where(C.cell("tags").isNotNull())
    toks = rows.select("_source", "_row", F.posexplode(_tokens(C.cell("tags"))).alias("pos", "tok"))
    tags = _setup(t, "tag")
    tiers = [Tier("name", F.lower("tok"), _lc("name")),
             Tier("name_contains", F.lower("tok"), _lc("name"), "contains")]
    hits = resolve(toks, tags, tiers, "tag")
    per_row = hits.groupBy("_source", "_row").agg(
        F.array_sort(F.collect_list(F.when(F.col("tag_id").isNotNull(),
                                           F.struct("pos", "tag_id")))).alias("_ids"),
        F.array_sort(F.collect_list(F.when(F.col("tag_id").isNull(),
                                           F.struct("pos", "tok")))).alias("_new"))
    out = rows.select("_source", "_row").join(per_row, ["_source", "_row"], "left")
    new_tags = F.aggregate(
        F.coalesce(F.transform("_new", lambda s: s["tok"]), F.array().cast("array<string>")),
        F.array().cast("array<string>"),
        lambda acc, x: F.when(F.array_contains(F.transform(acc, lambda a: F.lower(a)), F.lower(x)),
                              acc).otherwise(F.concat(acc, F.array(x))))
    return out.select(
        "_source", "_row",
        F.coalesce(F.array_distinct(F.transform("_ids", lambda s: s["tag_id"])),
                   F.array().cast("array<bigint>")).alias("tag_ids"),
        new_tags.alias("new_tags"))


def _distinct_cells(df: DataFrame, col: str) -> DataFrame:
    return df.select(C.cell(col).alias("cell")).where(F.col("cell").isNotNull()).distinct()


def resolve_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal cells of journal and invoice sheets: code, name, code substring, name substring."""
    t = Tables(spark, tables_dir)
    cells = _distinct_cells(t.journal_sheet_rows, "journal").unionByName(
        _distinct_cells(t.invoice_sheet_rows, "journal")).distinct()
    key = F.lower("cell")
    tiers = [Tier("code", key, _lc("code")), Tier("name", key, _lc("name")),
             Tier("code_contains", key, _lc("code"), "contains"),
             Tier("name_contains", key, _lc("name"), "contains")]
    out = resolve(cells, _setup(t, "journal"), tiers, "journal")
    return out.select("cell", "journal_id", F.col("journal_tier").alias("tier"),
                      F.col("journal_candidates").alias("candidates"))


def _one_row(df: DataFrame, value: Column) -> DataFrame:
    """A single-row frame holding ``value`` aggregated over ``df`` (null when empty)."""
    return df.agg(value.alias("_default"))


def resolve_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse cells: exact name, name substring, else the lowest-id active warehouse."""
    t = Tables(spark, tables_dir)
    cells = _distinct_cells(t.order_sheet_rows, "warehouse_id")
    wh = _setup(t, "warehouse")
    tiers = [Tier("name", F.lower("cell"), _lc("name")),
             Tier("name_contains", F.lower("cell"), _lc("name"), "contains")]
    out = resolve(cells, wh, tiers, "warehouse")
    default = _one_row(wh.where(F.col("active")), F.min("id"))
    out = _attach_default(out, default, "warehouse_id", "warehouse_tier")
    return out.select("cell", "warehouse_id", F.col("warehouse_tier").alias("tier"))


def _attach_default(resolved: DataFrame, default: DataFrame, id_col: str, tier_col: str) -> DataFrame:
    """Fills unresolved rows from a one-row default frame (a broadcast of one value)."""
    d = with_scalars(resolved, default)
    miss = F.col(id_col).isNull() & F.col("_default").isNotNull()
    return (d.withColumn(tier_col, F.when(miss, F.lit("default")).otherwise(F.col(tier_col)))
            .withColumn(id_col, F.coalesce(F.col(id_col), F.col("_default"))).drop("_default"))


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination cells among active internal locations: name or full path, path
    substring, name substring, then the Stock location."""
    t = Tables(spark, tables_dir)
    cells = _distinct_cells(t.stock_sheet_rows, "location_dest_id")
    locs = t.stock_locations.where(F.col("active") & (F.col("usage") == "internal"))
    key = F.lower("cell")
    tiers = [Tier("exact", key, [_lc("name"), _lc("complete_name")]),
             Tier("path_contains", key, _lc("complete_name"), "contains"),
             Tier("name_contains", key, _lc("name"), "contains")]
    out = resolve(cells, locs, tiers, "location")
    default = _one_row(locs.where(F.lower("name") == "stock"), F.min("id"))
    out = _attach_default(out, default, "location_id", "location_tier")
    return out.select("cell", "location_id", F.col("location_tier").alias("tier"))


def resolve_pricelists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pricelist cells written ``Name (CUR)``: whole-text or base-name-and-currency
    candidates, preferring an equal name, then the currency; blank picks a THB list."""
    t = Tables(spark, tables_dir)
    cells = t.order_sheet_rows.select(C.cell("pricelist_id").alias("cell")).distinct()
    pattern = r"^(.*?)(?U)\s*\(([A-Za-z]{3})\)$"
    cells = cells.withColumn("_base", F.when(F.col("cell").rlike(pattern),
                                             F.lower(F.regexp_extract("cell", pattern, 1))))
    cells = cells.withColumn("_cur", F.when(F.col("cell").rlike(pattern),
                                            F.lower(F.regexp_extract("cell", pattern, 2))))
    lists = _setup(t, "pricelist").select("id", F.lower("name").alias("h"))
    whole = contains_pairs(cells.select(F.lower("cell").alias("v")), lists)
    whole = cells.join(whole, F.lower(cells["cell"]) == whole["v"]).select("cell", "id")
    base = contains_pairs(cells.select(F.col("_base").alias("v")).where(F.col("v").isNotNull()), lists)
    base = (cells.join(base, cells["_base"] == base["v"]).join(lists, "id")
            .where(F.col("h").endswith(F.concat(F.lit("("), F.col("_cur"), F.lit(")"))))
            .select("cell", "id"))
    cands = whole.unionByName(base).distinct().join(lists, "id").join(
        cells.select("cell", "_cur"), "cell")
    score = F.struct((F.col("h") != F.lower("cell")).alias("a"),
                     (~F.coalesce(F.col("h").endswith(F.concat(F.lit("("), F.col("_cur"), F.lit(")"))),
                                  F.lit(False))).alias("b"), F.col("id").alias("id"))
    best = cands.groupBy("cell").agg(F.min(score)["id"].alias("pricelist_id"),
                                     F.countDistinct("id").alias("candidates"))
    out = cells.join(best, "cell", "left")
    thb = lists.where(F.col("h").endswith("(thb)")).agg(
        F.min("id").alias("_thb"), F.count(F.lit(1)).alias("_thbn"))
    out = with_scalars(out, thb)
    blank = F.col("cell").isNull()
    return out.select(
        "cell", F.when(blank, F.col("_thb")).otherwise(F.col("pricelist_id")).alias("pricelist_id"),
        F.when(blank, F.col("_thbn")).otherwise(F.coalesce(F.col("candidates"), F.lit(0)))
        .cast("long").alias("candidates"))


def resolve_accounts(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Invoice account cells: leading digits as the code, else the exact name, among
    the company's accounts that are not deprecated."""
    t = Tables(spark, tables_dir)
    cells = _distinct_cells(t.invoice_sheet_rows, "account_id")
    accounts = t.account_chart.where((F.col("company_id") == company_id) & ~F.col("deprecated"))
    digits = F.regexp_extract(F.regexp_replace("cell", r"^([0-9]+)\.0$", "$1"), r"^([0-9]+)", 1)
    tiers = [Tier("code", F.when(digits != "", digits), F.col("code")),
             Tier("name", F.lower("cell"), _lc("name"))]
    out = resolve(cells, accounts, tiers, "account")
    return out.select("cell", "account_id", F.col("account_tier").alias("tier"))


def _rate_key(x: Column) -> Column:
    """A rate as comparable text (six decimals)."""
    return F.format_string("%.6f", x.cast("double"))


def resolve_purchase_tax_tokens(tokens: DataFrame, taxes: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Tax of each ``tok`` (one comma-separated part of a tax cell) in the
    purchase order: a whole number without ``%`` is a tax id; else the rate
    (``7%`` and ``7`` are 7 percent, ``0.07`` is 7 percent) equal to an active
    purchase tax, then within ``tolerance`` of one (as fractions), then the
    number equal to a purchase tax's percent, then equal to a tax of any use;
    then an equal name, then a name containing the token."""
    t = C.strip_space("tok")
    is_id = t.rlike(r"^[0-9]+$") & (t.try_cast("long") > 0)
    num = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?(?U)\s*%?$"),
                 F.regexp_replace(t, r"(?U)\s*%$", "").try_cast("double"))
    frac = F.when(t.endswith("%") | (num > 1), num / 100).otherwise(num)
    d = tokens.withColumn("_frac", F.when(~is_id, frac)).withColumn("_num", F.when(~is_id, num))
    purchase = taxes.where(F.col("active") & (F.col("scope") == "purchase"))
    first = resolve(d, taxes, [Tier("id", F.when(is_id, t), F.col("id").cast("string")),
                               Tier("fraction", _rate_key(F.col("_frac")), _rate_key(F.col("amount") / 100),
                                    where=F.col("active") & (F.col("scope") == "purchase"))], "tax")
    done = first.where(F.col("tax_id").isNotNull())
    rest = first.where(F.col("tax_id").isNull()).drop("tax_id", "tax_tier", "tax_candidates")
    banded = match_band(rest, F.col("_frac"), purchase, F.col("amount") / 100, tolerance, "tax")
    near = banded.where(F.col("tax_id").isNotNull()).withColumn("tax_tier", F.lit("close"))
    rest = banded.where(F.col("tax_id").isNull()).drop("tax_id", "tax_candidates")
    last = resolve(rest, taxes, [
        Tier("percent", _rate_key(F.col("_num")), _rate_key(F.col("amount")),
             where=F.col("active") & (F.col("scope") == "purchase")),
        Tier("any_use", _rate_key(F.col("_frac")), _rate_key(F.col("amount") / 100)),
        Tier("name", F.lower(t), F.lower("name")),
        Tier("name_contains", F.lower(t), F.lower("name"), "contains")], "tax")
    cols = [*tokens.columns, "tax_id", "tax_tier", "tax_candidates"]
    return done.select(*cols).unionByName(near.select(*cols)).unionByName(last.select(*cols))


def resolve_taxes_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comma-separated token of the order sheets' tax cells resolved as a
    purchase tax (one row per distinct token)."""
    t = Tables(spark, tables_dir)
    toks = (t.order_sheet_rows.select(F.explode(_tokens(C.cell("tax_id"))).alias("tok")).distinct())
    out = resolve_purchase_tax_tokens(toks, _setup(t, "tax"))
    return out.select("tok", "tax_id", F.col("tax_tier").alias("tier"), F.col("tax_candidates").alias("candidates"))


# --- currencies, units, payment terms, operation types, addresses ----------

def resolve_currency_cells(cells: DataFrame, currencies: DataFrame, default_code: str = "THB") -> DataFrame:
    """Currency of each ``cell``: a whole number is an id, else the ISO code
    (case-insensitive), else the symbol, else the currency ``default_code``
    (tier ``default``).  Only active currencies are candidates."""
    active = currencies.where(F.col("active"))
    cell = C.strip_space("cell")
    tiers = [Tier("id", F.when(cell.rlike(r"^[0-9]+$"), cell), F.col("id").cast("string")),
             Tier("code", F.upper(cell), F.upper("code")),
             Tier("symbol", cell, F.col("scope"))]
    out = resolve(cells, active, tiers, "currency")
    default = _one_row(active.where(F.upper("code") == default_code.upper()), F.min("id"))
    return _attach_default(out, default, "currency_id", "currency_tier")


def resolve_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency cells of the order sheets (the ``(CUR)`` of pricelist cells and
    the leading symbol of price cells) resolved to currencies."""
    t = Tables(spark, tables_dir)
    rows = t.order_sheet_rows
    from_lists = rows.select(F.regexp_extract(C.cell("pricelist_id"), r"\(([^)]*)\)\s*$", 1).alias("cell"))
    from_prices = rows.select(F.regexp_extract(C.cell("price_unit"), r"^(\p{Sc}+)", 1).alias("cell"))
    cells = from_lists.unionByName(from_prices).where(F.col("cell") != "").distinct()
    out = resolve_currency_cells(cells, _setup(t, "currency"))
    return out.select("cell", "currency_id", F.col("currency_tier").alias("tier"))


# Unit synonym groups: a canonical Thai unit name and the names that mean it,
# tried in this order (a name may sit in several groups; the first wins).
UNIT_SYNONYMS = [
    ("ชิ้น", ["piece", "pieces", "ชิ้น", "pcs", "pc"]),
    ("กล่อง", ["box", "boxes", "กล่อง"]),
    ("แพ็ค", ["pack", "packs", "แพ็ค", "แพค"]),
    ("เซต", ["set", "sets", "เซต"]),
    ("ชุด", ["ชุด", "set", "sets"]),
    ("อัน", ["อัน", "piece", "pieces"]),
    ("คู่", ["pair", "pairs", "คู่"]),
    ("ม้วน", ["roll", "rolls", "ม้วน"]),
    ("แกลลอน", ["gallon", "gallons", "แกลลอน"]),
    ("ถุง", ["bag", "bags", "ถุง"]),
    ("กิโลกรัม", ["kg", "kgs", "kilogram", "kilograms", "กิโลกรัม"]),
    ("เมตร", ["meter", "meters", "m", "เมตร"]),
    ("ลิตร", ["liter", "liters", "l", "ลิตร"]),
]


def _synonym_needles(spark: SparkSession) -> DataFrame:
    """(variant, rank, needle): for a cell equal to ``variant``, the names to
    look for in rank order, the group's canonical name first, then its variants."""
    rows = []
    for g, (canonical, variants) in enumerate(UNIT_SYNONYMS):
        needles = [canonical, *variants]
        for v in variants:
            rows.extend((v, g * 100 + i, n) for i, n in enumerate(needles))
    return spark.createDataFrame(rows, "variant string, rank int, needle string")


def resolve_unit_cells(cells: DataFrame, units: DataFrame) -> DataFrame:
    """Unit of each ``cell`` (compared trimmed and lower-cased): an equal name;
    else, for a cell in a synonym group, the first unit whose name contains the
    group's canonical name, then each variant in turn; else a unit whose name
    contains the cell.  Lowest id within a step."""
    d = cells.withColumn("_k", F.lower(C.strip_space("cell")))
    names = units.select("id", F.lower("name").alias("h"))
    equal = d.join(names, d["_k"] == names["h"]).groupBy("_k").agg(F.min("id").alias("_id")).select(
        "_k", F.struct(F.lit(0).alias("r"), F.col("_id").alias("id"), F.lit("name").alias("t")).alias("b"))
    needles = _synonym_needles(cells.sparkSession)
    wanted = d.select("_k").distinct().join(F.broadcast(needles), F.col("_k") == F.col("variant"))
    pairs = contains_pairs(wanted.select(F.col("needle").alias("v")), names)
    syn = wanted.join(pairs, wanted["needle"] == pairs["v"]).groupBy("_k").agg(
        F.min(F.struct((F.lit(1) + F.col("rank")).alias("r"), F.col("id").alias("id"),
                       F.lit("synonym").alias("t"))).alias("b"))
    part = contains_pairs(d.select(F.col("_k").alias("v")), names).groupBy("v").agg(
        F.min("id").alias("_id")).select(F.col("v").alias("_k"), F.struct(
            F.lit(1 << 20).alias("r"), F.col("_id").alias("id"), F.lit("name_contains").alias("t")).alias("b"))
    best = equal.unionByName(syn).unionByName(part).groupBy("_k").agg(F.min("b").alias("b"))
    out = d.join(best, "_k", "left")
    return out.select(*cells.columns, F.col("b.id").alias("unit_id"),
                      F.coalesce(F.col("b.t"), F.lit("none")).alias("unit_tier"))


def resolve_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit names of the product master resolved to units of measure."""
    t = Tables(spark, tables_dir)
    cells = t.product_master.select(F.col("uom_name").alias("cell")).where(
        F.col("cell").isNotNull()).distinct()
    return resolve_unit_cells(cells, _setup(t, "uom")).select("cell", "unit_id", F.col("unit_tier").alias("tier"))


def resolve_payment_term_cells(cells: DataFrame, terms: DataFrame, default_days: int = 30) -> DataFrame:
    """Payment term of each ``cell``: an equal code or name (case-insensitive);
    for a cell that is a number N, the first of ``N Days``, ``N Day``,
    ``Net N``, ``N`` (and ``Immediate...`` for 0) naming a term; a whole
    number equal to a term id; a term whose name contains the cell; a term of
    the day count found in the cell; else the term of ``default_days`` days
    (tier ``default``)."""
    cell = F.lower(C.strip_space("cell"))
    n = F.when(cell.rlike(r"^[0-9]+$"), cell.try_cast("int"))
    days = F.regexp_extract(cell, r"([0-9]+)", 1)
    patterns = [F.concat(n.cast("string"), F.lit(" days")), F.concat(n.cast("string"), F.lit(" day")),
                F.concat(F.lit("net "), n.cast("string")), n.cast("string")]
    tiers = [Tier("code", cell, F.lower("code")),
             Tier("name", cell, F.lower("name"))]
    tiers += [Tier(f"days_{i}", p, F.lower("name")) for i, p in enumerate(patterns)]
    tiers += [Tier("immediate", F.when(n == 0, F.lit("immediate")), F.lower("name"), "contains"),
              Tier("id", F.when(cell.rlike(r"^[0-9]+$"), cell), F.col("id").cast("string")),
              Tier("name_contains", cell, F.lower("name"), "contains"),
              Tier("day_count", F.when(days != "", days.cast("int").cast("string")),
                   F.col("amount").cast("int").cast("string"))]
    out = resolve(cells, terms, tiers, "term")
    out = out.withColumn("term_tier", F.regexp_replace("term_tier", r"^days_[0-9]+$", "days"))
    default = _one_row(terms.where(F.col("amount") == default_days), F.min("id"))
    return _attach_default(out, default, "term_id", "term_tier")


def warehouse_operation_types(warehouses: DataFrame) -> DataFrame:
    """The standard operation types every warehouse gets: receipts (incoming),
    delivery orders (outgoing) and internal transfers (internal), with ids
    ``warehouse id * 10 + 1..3`` and names such as ``WH: Receipts``."""
    kinds = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(name).alias("type_name"), F.lit(code).alias("code"))
                      for i, (name, code) in enumerate([("Receipts", "incoming"), ("Delivery Orders", "outgoing"),
                                                        ("Internal Transfers", "internal")], start=1)])
    d = warehouses.select(F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse_code"),
                          F.col("name").alias("warehouse_name"), F.explode(kinds).alias("t"))
    return d.select((F.col("warehouse_id") * 10 + F.col("t.k")).alias("id"), "warehouse_id",
                    "warehouse_code", "warehouse_name", F.col("t.type_name").alias("name"),
                    F.concat_ws(": ", "warehouse_code", "t.type_name").alias("full_name"),
                    F.col("t.code").alias("code"))


def resolve_operation_type_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Operation type of each ``cell``: a whole number is an id; a warehouse
    code or name gives its incoming type; ``WH: Name`` or an equal name gives
    the type of that name (first warehouse by id); else an equal code."""
    cell = F.lower(C.strip_space("cell"))
    tiers = [Tier("id", F.when(cell.rlike(r"^[0-9]+$"), cell), F.col("id").cast("string")),
             Tier("warehouse", cell, [F.lower("warehouse_code"), F.lower("warehouse_name")],
                  where=F.col("code") == "incoming"),
             Tier("full_name", cell, F.lower("full_name")),
             Tier("name", cell, F.lower("name")),
             Tier("code", cell, F.lower("code"))]
    return resolve(cells, types, tiers, "operation_type")


def resolve_operation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation type cells of the stock sheets resolved against the standard
    types of the active warehouses."""
    t = Tables(spark, tables_dir)
    cells = _distinct_cells(t.stock_sheet_rows, "picking_type_id")
    types = warehouse_operation_types(_setup(t, "warehouse").where(F.col("active")))
    out = resolve_operation_type_cells(cells, types)
    return out.select("cell", "operation_type_id", F.col("operation_type_tier").alias("tier"))


def resolve_delivery_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery address of each (order partner, shipping cell): the order's own
    partner when its name contains the cell, else the lowest-id partner whose
    name contains it, else one new address per distinct pair (tier
    ``create``, with new ids above the stored maximum)."""
    t = Tables(spark, tables_dir)
    rows = O.fill_down(O.distinct_rows(t.order_sheet_rows.select(
        "_source", "_row", "ref_name", "partner_code", "partner_shipping_id")),
        {"_ref": C.cell("ref_name"), "_pc": C.key("partner_code")})
    rows = rows.where(C.cell("partner_shipping_id").isNotNull())
    rows = resolve(rows, t.partner_master, [Tier("code", F.col("_pc"), F.lower(C.strip_space("partner_code")))],
                   "parent")
    pairs = rows.select(F.col("parent_id"), C.cell("partner_shipping_id").alias("cell")).distinct()
    best = delivery_addresses(pairs, t.partner_master)
    new = _new_address_ids(best.where(F.col("tier") == "create").select("parent_id", "cell"), t.partner_master)
    out = best.withColumn("_pk", F.coalesce("parent_id", F.lit(-1))).join(new, ["_pk", "cell"], "left")
    return out.select("parent_id", "cell", F.coalesce("address_id", "_new").cast("long").alias("address_id"),
                      "tier")


def delivery_addresses(pairs: DataFrame, partners: DataFrame) -> DataFrame:
    """``address_id`` and ``tier`` of each distinct (parent_id, cell): the parent if its name contains
    the cell, else the lowest partner whose name does, else none (tier ``create``)."""
    names = partners.select("id", F.lower("name").alias("h"))
    lowest = contains_lowest(pairs.select(F.lower("cell").alias("v")), names)
    d = pairs.withColumn("v", F.lower("cell")).join(lowest, "v", "left").join(
        names.hint("merge"), F.col("parent_id") == F.col("id"), "left")
    own = F.coalesce(F.instr(F.col("h"), F.col("v")) > 0, F.lit(False))
    return d.select("parent_id", "cell", F.when(own, F.col("parent_id")).otherwise(F.col("low")).alias("address_id"),
                    F.when(own, "parent").when(F.col("low").isNotNull(), "any_partner").otherwise("create").alias("tier"))


def _new_address_ids(keys: DataFrame, master: DataFrame) -> DataFrame:
    """Ids above the stored maximum for new (parent, name) addresses; ``_pk`` is the parent, or -1 for none."""
    ranked = allocate_ids(keys.withColumn("_pk", F.coalesce(F.col("parent_id"), F.lit(-1))),
                          ["_pk", "cell"], 0)
    top = master.agg(F.max("id").alias("_base"))
    return with_scalars(ranked, top).select(
        "_pk", "cell", (F.col("_base") + F.col("new_id")).alias("_new"))


# --- reference SQL (DuckDB) -----------------------------------------------




def _tier_sql(rows: str, tiers: list[tuple[str, str, str]], cols: str = "_source, _row") -> str:
    """Reference SQL for a tier cascade: ``tiers`` holds ``(name, condition, master)``
    where the condition relates row ``r`` and master row ``m``."""
    hits = " UNION ALL ".join(
        f"SELECT {cols}, {i} AS t, '{name}' AS tier, m.id FROM {rows} r JOIN {master} m ON {cond}"
        for i, (name, cond, master) in enumerate(tiers))
    return f"""
WITH h AS ({hits}),
b AS (SELECT {cols}, min(t) AS t FROM h GROUP BY ALL),
w AS (SELECT h.{cols.replace(', ', ', h.')}, any_value(tier) AS tier, min(id) AS id, count(DISTINCT id) AS n
      FROM h JOIN b USING ({cols}) WHERE h.t = b.t GROUP BY ALL)
SELECT {', '.join('r.' + c.strip() for c in cols.split(','))}, w.id, coalesce(w.tier, 'none'), coalesce(w.n, 0)
FROM {rows} r LEFT JOIN w USING ({cols})
"""


_O = Q.distinct_rows("order_sheet_rows")

PARTNER_SALES_TIERS_SQL = _tier_sql(f"(SELECT _source, _row, lower({Q.cell('partner_code')}) AS c, lower({Q.cell('old_code_partner')}) AS o, lower({Q.cell('partner_id')}) AS nm FROM {_O})", [
    ("code", "r.c = lower(m.partner_code)", "partner_master"),
    ("code_contains", "contains(lower(m.partner_code), r.c)", "partner_master"),
    ("old_code", "r.o = lower(m.old_code_partner)", "partner_master"),
    ("old_code_contains", "contains(lower(m.old_code_partner), r.o)", "partner_master"),
    ("name", "r.nm = lower(m.name)", "partner_master"),
    ("name_contains", "contains(lower(m.name), r.nm)", "partner_master"),
    ("name_prefix", "length(r.nm) > 10 AND contains(lower(m.name), r.nm[1:20])", "partner_master"),
]).replace("coalesce(w.tier, 'none'), coalesce(w.n, 0)",
           "coalesce(w.tier, 'none') AS partner_tier, coalesce(w.n, 0) AS partner_candidates").replace(
    "w.id,", "w.id AS partner_id,")

PRODUCT_SALES_TIERS_SQL = _tier_sql(f"(SELECT _source, _row, lower({Q.code('product_id')}) AS c, lower({Q.code('old_product_code')}) AS o, lower({Q.cell('product_name')}) AS nm FROM {_O})", [
    ("code", "r.c = lower(m.default_code)", "product_master"),
    ("old_as_code", "r.o = lower(m.default_code)", "product_master"),
    ("name", "r.nm = lower(m.name)", "product_master"),
]).replace("coalesce(w.tier, 'none'), coalesce(w.n, 0)",
           "coalesce(w.tier, 'none') AS product_tier, coalesce(w.n, 0) AS product_candidates").replace(
    "w.id,", "w.id AS product_id,")

JOURNAL_TIERS_SQL = _tier_sql(f"""(SELECT DISTINCT cell FROM (SELECT {Q.cell('journal')} AS cell FROM journal_sheet_rows
    UNION ALL SELECT {Q.cell('journal')} FROM invoice_sheet_rows) WHERE cell IS NOT NULL)""", [
    ("code", "lower(r.cell) = lower(m.code)", "(SELECT * FROM setup_codes WHERE kind = 'journal')"),
    ("name", "lower(r.cell) = lower(m.name)", "(SELECT * FROM setup_codes WHERE kind = 'journal')"),
    ("code_contains", "contains(lower(m.code), lower(r.cell))", "(SELECT * FROM setup_codes WHERE kind = 'journal')"),
    ("name_contains", "contains(lower(m.name), lower(r.cell))", "(SELECT * FROM setup_codes WHERE kind = 'journal')"),
], cols="cell").replace("coalesce(w.tier, 'none'), coalesce(w.n, 0)",
                        "coalesce(w.tier, 'none') AS tier, coalesce(w.n, 0) AS candidates").replace(
    "w.id,", "w.id AS journal_id,")


def _named(sql: str, prefix: str, tier_col: str = None, cand_col: str = None) -> str:
    tier_col = tier_col or f"{prefix}_tier"
    cand_col = cand_col or f"{prefix}_candidates"
    return (sql.replace("coalesce(w.tier, 'none'), coalesce(w.n, 0)",
                        f"coalesce(w.tier, 'none') AS {tier_col}, coalesce(w.n, 0) AS {cand_col}")
            .replace("w.id,", f"w.id AS {prefix}_id,"))


_INV = Q.distinct_rows("invoice_sheet_rows")
_JRN = Q.distinct_rows("journal_sheet_rows")
_STK = Q.distinct_rows("stock_sheet_rows")

PARTNER_INVOICE_TIERS_SQL = _named(_tier_sql(
    f"(SELECT _source, _row, lower({Q.cell('partner_code')}) AS c, lower({Q.cell('old_partner_code')}) AS o, "
    f"lower({Q.cell('partner_id')}) AS nm FROM {_INV})", [
        ("code", "r.c = lower(m.partner_code)", "partner_master"),
        ("old_code", "r.o = lower(m.old_code_partner)", "partner_master"),
        ("name", "r.nm = lower(m.name)", "partner_master")]), "partner")

PARTNER_JOURNAL_TIERS_SQL = _named(_tier_sql(
    f"(SELECT _source, _row, lower({Q.cell('partner_code')}) AS c, lower({Q.cell('old_partner_code')}) AS o, "
    f"lower({Q.cell('partner_name')}) AS nm FROM {_JRN} WHERE coalesce({Q.cell('partner_code')}, "
    f"{Q.cell('old_partner_code')}, {Q.cell('partner_name')}) IS NOT NULL)", [
        ("code", "r.c = lower(m.partner_code)", "partner_master"),
        ("old_code", "r.o = lower(m.old_code_partner)", "partner_master"),
        ("old_as_code", "r.o = lower(m.partner_code)", "partner_master"),
        ("name", "r.nm = lower(m.name)", "partner_master"),
        ("name_contains", "contains(lower(m.name), r.nm)", "partner_master")]), "partner")

def _stock_cell_sql(x: str) -> str:
    """SQL of :func:`stock_product_cell`: blank as null, white space collapsed
    and trimmed, a leading ``[code]`` taken, ``.0`` dropped from digits."""
    y = Q.trim(Q.collapse_space(Q.cell(x)))
    inner = Q.trim("regexp_extract(" + y + r", '^\[([^\]]*)\]', 1)")
    picked = "CASE WHEN regexp_matches(" + y + r", '^\[[^\]]*\]') THEN " + inner + " ELSE " + y + " END"
    return "nullif(regexp_replace(" + picked + r", '^([0-9]+)\.0$', '\1'), '')"


PRODUCT_STOCK_TIERS_SQL = _named(_tier_sql(
    f"(SELECT _source, _row, lower({_stock_cell_sql('product_id')}) AS c FROM {_STK})", [
        ("code", "r.c = lower(m.default_code)", "product_master"),
        ("code_contains", "contains(lower(m.default_code), r.c)", "product_master"),
        ("old_code", "r.c = lower(m.old_product_code)", "product_master"),
        ("old_code_contains", "contains(lower(m.old_product_code), r.c)", "product_master"),
        ("name_contains", "contains(lower(m.name), r.c)", "product_master")]), "product")

PARTNER_BY_CODE_SQL = f"""
SELECT j._source, j._row, j.partner_code, p.id AS partner_id
FROM journal_sheet_rows j LEFT JOIN {Q.lowest_id('partner_master', 'partner_code')} p ON p.k = {Q.cell('j.partner_code')}
"""

UNIQUE_PARTNER_CODES_SQL = f"""
WITH c AS (SELECT DISTINCT upper({Q.cell('partner_code')}) AS code FROM order_sheet_rows WHERE {Q.cell('partner_code')} IS NOT NULL),
m AS (SELECT upper({Q.trim('partner_code')}) AS code, count(DISTINCT id) AS n, min(id) AS id FROM partner_master
      WHERE partner_code IS NOT NULL GROUP BY 1)
SELECT c.code, CASE WHEN m.n = 1 THEN m.id END AS partner_id,
       CASE WHEN m.n = 1 THEN 'found' WHEN m.n > 1 THEN 'ambiguous' ELSE 'missing' END AS status,
       coalesce(m.n, 0) AS matches
FROM c LEFT JOIN m USING (code)
"""

PRODUCTS_ANY_KEY_SQL = f"""
WITH k AS (SELECT _source, _row, {Q.code('product_id')} AS c FROM {_O}),
m AS (SELECT h, min(id) AS id, count(DISTINCT id) AS n FROM (SELECT default_code AS h, id FROM product_master
      UNION ALL SELECT barcode, id FROM product_master) WHERE h IS NOT NULL GROUP BY h)
SELECT _source, _row, m.id AS product_id, coalesce(m.n, 0) AS product_candidates FROM k LEFT JOIN m ON m.h = k.c
"""

PRODUCT_CODES_FOUND_SQL = f"""
WITH c AS (SELECT DISTINCT code FROM (SELECT {Q.code('product_id')} AS code FROM order_sheet_rows
           UNION ALL SELECT {Q.code('product_id')} FROM stock_sheet_rows
           UNION ALL SELECT {Q.code('product_code')} FROM invoice_sheet_rows) WHERE code IS NOT NULL)
SELECT c.code, CASE WHEN d.id IS NOT NULL THEN 'code' WHEN o.id IS NOT NULL THEN 'old_code'
                    WHEN b.id IS NOT NULL THEN 'barcode' ELSE 'missing' END AS found_by,
       coalesce(d.id, o.id, b.id) AS product_id
FROM c LEFT JOIN {Q.lowest_id('product_master', 'default_code')} d ON d.k = c.code
       LEFT JOIN {Q.lowest_id('product_master', 'old_product_code')} o ON o.k = c.code
       LEFT JOIN {Q.lowest_id('product_master', 'barcode')} b ON b.k = c.code
"""

KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT id, 'code' AS kind, upper({Q.nospace('partner_code')}) AS key_value FROM partner_master
           UNION ALL SELECT id, 'old_code', upper({Q.nospace('old_code_partner')}) FROM partner_master
           UNION ALL SELECT id, 'ref', upper({Q.nospace('ref')}) FROM partner_master)
SELECT kind, key_value, count(DISTINCT id) AS partners, list(DISTINCT id ORDER BY id) AS ids
FROM k WHERE key_value IS NOT NULL AND key_value <> '' GROUP BY kind, key_value HAVING count(DISTINCT id) > 1
"""

TAX_RATE_MATCHES_SQL = f"""
WITH c AS (SELECT DISTINCT {Q.trim('tax_id')} AS cell FROM order_sheet_rows),
n AS (SELECT cell, regexp_extract_all(cell, '([0-9]+(?:\\.[0-9]+)?)', 1) AS nums FROM c WHERE cell IS NOT NULL AND cell <> ''),
r AS (SELECT cell, CASE WHEN regexp_matches(cell, '[0-9]+(\\.[0-9]+)?{Q.WS}*%') OR CAST(nums[1] AS DOUBLE) > 1
                        THEN CAST(nums[1] AS DOUBLE) ELSE CAST(nums[1] AS DOUBLE) * 100 END AS rate
      FROM n WHERE len(nums) = 1),
t AS (SELECT id, amount FROM setup_codes WHERE kind = 'tax' AND active AND scope = 'sale')
SELECT cell, rate, min(t.id) AS tax_id, count(DISTINCT t.id) AS candidates
FROM r LEFT JOIN t ON abs(t.amount - r.rate) < 0.01 GROUP BY cell, rate
"""

PRODUCT_SELLERS_SQL = f"""
WITH k AS (SELECT _source, _row, {Q.code('product_id')} AS c FROM {_O})
SELECT k._source, k._row, p.id AS product_id, v.id AS vendor_id, v.partner_code AS vendor_code
FROM k JOIN {Q.lowest_id('product_master', 'default_code')} p ON p.k = k.c
JOIN product_master pm ON pm.id = p.id LEFT JOIN partner_master v ON v.id = pm.seller_partner_id
"""

ACCOUNT_CELLS_SQL = _named(_tier_sql(
    f"""(SELECT DISTINCT cell, nullif(regexp_extract(regexp_replace(cell, '^([0-9]+)\\.0$', '\\1'), '^([0-9]+)', 1), '') AS d
         FROM (SELECT {Q.cell('account_id')} AS cell FROM invoice_sheet_rows) WHERE cell IS NOT NULL)""", [
        ("code", "r.d = m.code", "(SELECT * FROM account_chart WHERE company_id = 1 AND NOT deprecated)"),
        ("name", "lower(r.cell) = lower(m.name)", "(SELECT * FROM account_chart WHERE company_id = 1 AND NOT deprecated)")],
    cols="cell"), "account", tier_col="tier", cand_col="_n")
ACCOUNT_CELLS_SQL = f"SELECT cell, account_id, tier FROM ({ACCOUNT_CELLS_SQL})"

WAREHOUSE_CELLS_SQL = f"""
SELECT cell, coalesce(warehouse_id, (SELECT min(id) FROM setup_codes WHERE kind = 'warehouse' AND active)) AS warehouse_id,
       CASE WHEN warehouse_id IS NULL AND (SELECT min(id) FROM setup_codes WHERE kind = 'warehouse' AND active) IS NOT NULL
            THEN 'default' ELSE tier END AS tier
FROM ({_named(_tier_sql(
    f"(SELECT DISTINCT {Q.cell('warehouse_id')} AS cell FROM order_sheet_rows WHERE {Q.cell('warehouse_id')} IS NOT NULL)", [
        ("name", "lower(r.cell) = lower(m.name)", "(SELECT * FROM setup_codes WHERE kind = 'warehouse')"),
        ("name_contains", "contains(lower(m.name), lower(r.cell))", "(SELECT * FROM setup_codes WHERE kind = 'warehouse')")],
    cols="cell"), "warehouse", tier_col="tier", cand_col="_n")})
"""

_INTERNAL = "(SELECT * FROM stock_locations WHERE active AND usage = 'internal')"

LOCATION_CELLS_SQL = f"""
WITH d AS (SELECT min(id) AS id FROM {_INTERNAL} WHERE lower(name) = 'stock')
SELECT cell, coalesce(location_id, (SELECT id FROM d)) AS location_id,
       CASE WHEN location_id IS NULL AND (SELECT id FROM d) IS NOT NULL THEN 'default' ELSE tier END AS tier
FROM ({_named(_tier_sql(
    f"(SELECT DISTINCT {Q.cell('location_dest_id')} AS cell FROM stock_sheet_rows WHERE {Q.cell('location_dest_id')} IS NOT NULL)", [
        ("exact", "lower(r.cell) = lower(m.name) OR lower(r.cell) = lower(m.complete_name)", _INTERNAL),
        ("path_contains", "contains(lower(m.complete_name), lower(r.cell))", _INTERNAL),
        ("name_contains", "contains(lower(m.name), lower(r.cell))", _INTERNAL)],
    cols="cell"), "location", tier_col="tier", cand_col="_n")})
"""

_TOKENS = f"list_filter(list_transform(string_split({Q.cell('{c}')}, ','), lambda x: {Q.trim('x')}), lambda x: x <> '')"



SALES_TAXES_SQL = f"""
WITH r AS (SELECT _source, _row, {_TOKENS.replace('{c}', 'tax_id')} AS ts FROM {_O}),
tk AS (SELECT _source, _row, ts[i] AS tok, i AS pos FROM (SELECT *, unnest(range(1, len(ts) + 1)) AS i FROM r)),
tx AS (SELECT id, lower(name) AS n FROM setup_codes WHERE kind = 'tax' AND active AND scope IN ('sale', 'none')),
h AS (SELECT tk.*, tx.id FROM tk LEFT JOIN tx ON contains(tx.n, lower(tk.tok))),
ids AS (SELECT _source, _row, list(id ORDER BY fpos, id) AS tax_ids FROM
        (SELECT _source, _row, id, min(pos) AS fpos FROM h WHERE id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
un AS (SELECT _source, _row, list(tok ORDER BY pos) AS unmatched FROM
       (SELECT DISTINCT _source, _row, tok, pos FROM h WHERE id IS NULL) GROUP BY ALL)
SELECT r._source, r._row, coalesce(ids.tax_ids, []) AS tax_ids, coalesce(un.unmatched, []) AS unmatched
FROM r LEFT JOIN ids USING (_source, _row) LEFT JOIN un USING (_source, _row)
"""

ORDER_TAGS_SQL = f"""
WITH r AS (SELECT _source, _row, {_TOKENS.replace('{c}', 'tags')} AS ts FROM {_O} WHERE {Q.cell('tags')} IS NOT NULL),
tk AS (SELECT _source, _row, ts[i] AS tok, i AS pos FROM (SELECT *, unnest(range(1, len(ts) + 1)) AS i FROM r)),
tg AS (SELECT id, lower(name) AS n FROM setup_codes WHERE kind = 'tag'),
eq AS (SELECT tk._source, tk._row, tk.pos, min(tg.id) AS id FROM tk JOIN tg ON tg.n = lower(tk.tok) GROUP BY ALL),
ct AS (SELECT tk._source, tk._row, tk.pos, min(tg.id) AS id FROM tk JOIN tg ON contains(tg.n, lower(tk.tok)) GROUP BY ALL),
m AS (SELECT tk.*, coalesce(eq.id, ct.id) AS id FROM tk LEFT JOIN eq USING (_source, _row, pos)
      LEFT JOIN ct USING (_source, _row, pos)),
ids AS (SELECT _source, _row, list(id ORDER BY fpos) AS tag_ids FROM
        (SELECT _source, _row, id, min(pos) AS fpos FROM m WHERE id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
nw AS (SELECT _source, _row, list(tok ORDER BY fpos) AS new_tags FROM
       (SELECT _source, _row, lower(tok) AS k, arg_min(tok, pos) AS tok, min(pos) AS fpos FROM m WHERE id IS NULL
        GROUP BY _source, _row, lower(tok)) GROUP BY ALL)
SELECT r._source, r._row, coalesce(ids.tag_ids, []) AS tag_ids, coalesce(nw.new_tags, []) AS new_tags
FROM r LEFT JOIN ids USING (_source, _row) LEFT JOIN nw USING (_source, _row)
"""

PRODUCT_VARIANTS_SQL = rf"""
WITH c AS (SELECT DISTINCT {Q.trim('product_id')} AS cell FROM stock_sheet_rows),
c2 AS (SELECT cell FROM c WHERE cell IS NOT NULL AND cell <> ''
       AND cell NOT IN (SELECT default_code FROM product_master WHERE default_code IS NOT NULL)),
tk AS (SELECT cell, list_filter(regexp_split_to_array(cell, '{Q.WS}+'), lambda t: length(t) >= 3) AS ts FROM c2),
v AS (SELECT cell, 0 AS pos, 'bracket' AS variant,
             CASE WHEN starts_with(cell, '[') THEN regexp_extract(cell, '^\[([^\]]*)\]', 1) END AS value FROM c2
      UNION ALL SELECT cell, 1, 'nospace', {Q.nospace('cell')} FROM c2
      UNION ALL SELECT cell, 2, 'digits', regexp_extract(cell, '([0-9]{{6,}})', 1) FROM c2
      UNION ALL SELECT cell, 2 + i, 'token', ts[i] FROM (SELECT cell, ts, unnest(range(1, len(ts) + 1)) AS i FROM tk)),
m AS (SELECT lower(default_code) AS k, min(id) AS id FROM product_master WHERE default_code IS NOT NULL GROUP BY 1),
h AS (SELECT v.cell, arg_min(m.id, (v.pos, m.id)) AS product_id, arg_min(v.variant, (v.pos, m.id)) AS variant
      FROM v JOIN m ON m.k = lower(v.value) WHERE v.value IS NOT NULL AND v.value <> '' GROUP BY v.cell)
SELECT c2.cell, h.product_id, coalesce(h.variant, 'none') AS variant FROM c2 LEFT JOIN h USING (cell)
"""

PRICELIST_CELLS_SQL = rf"""
WITH c AS (SELECT DISTINCT {Q.cell('pricelist_id')} AS cell FROM order_sheet_rows),
p AS (SELECT cell,
             CASE WHEN regexp_full_match(cell, '(.*?){Q.WS}*\(([A-Za-z]{{3}})\)') THEN lower(regexp_extract(cell, '^(.*?){Q.WS}*\(([A-Za-z]{{3}})\)$', 1)) END AS base,
             CASE WHEN regexp_full_match(cell, '(.*?){Q.WS}*\(([A-Za-z]{{3}})\)') THEN lower(regexp_extract(cell, '^(.*?){Q.WS}*\(([A-Za-z]{{3}})\)$', 2)) END AS cur
      FROM c),
l AS (SELECT id, lower(name) AS h FROM setup_codes WHERE kind = 'pricelist'),
cand AS (SELECT DISTINCT p.cell, p.cur, l.id, l.h FROM p JOIN l ON contains(l.h, lower(p.cell))
         UNION SELECT p.cell, p.cur, l.id, l.h FROM p JOIN l ON p.base <> '' AND contains(l.h, p.base)
                                                         AND ends_with(l.h, '(' || p.cur || ')')),
best AS (SELECT cell, arg_min(id, (h <> lower(cell), NOT coalesce(ends_with(h, '(' || cur || ')'), FALSE), id)) AS id,
                count(DISTINCT id) AS n FROM cand GROUP BY cell),
thb AS (SELECT min(id) AS id, count(*) AS n FROM l WHERE ends_with(h, '(thb)'))
SELECT p.cell, CASE WHEN p.cell IS NULL THEN (SELECT id FROM thb) ELSE best.id END AS pricelist_id,
       CAST(CASE WHEN p.cell IS NULL THEN (SELECT n FROM thb) ELSE coalesce(best.n, 0) END AS BIGINT) AS candidates
FROM p LEFT JOIN best ON best.cell = p.cell
"""

PARTNER_SUGGESTIONS_SQL = f"""
WITH n AS (SELECT DISTINCT {Q.cell('partner_id')} AS name FROM order_sheet_rows),
u AS (SELECT name FROM n WHERE name IS NOT NULL AND lower(name) NOT IN (SELECT lower(name) FROM partner_master)),
c AS (SELECT u.name, p.id, p.name AS partner_name,
             row_number() OVER (PARTITION BY u.name ORDER BY abs(length(p.name) - length(u.name)), p.id) AS rank
      FROM u JOIN partner_master p ON contains(lower(p.name), lower(substring(u.name, 1, 5))))
SELECT name, CAST(rank AS INT) AS rank, id AS partner_id, partner_name FROM c WHERE rank <= 3
"""

PARTNER_PURCHASE_TIERS_SQL = _named(_tier_sql(
    f"(SELECT _source, _row, lower({Q.cell('partner_code')}) AS c, lower({Q.cell('old_code_partner')}) AS o FROM {_O})", [
        ("old_code", "r.o = lower(m.old_code_partner)", "partner_master"),
        ("code", "r.c = lower(m.partner_code)", "partner_master")]), "partner")

PRODUCT_PURCHASE_TIERS_SQL = _named(_tier_sql(
    f"(SELECT _source, _row, lower({Q.code('product_id')}) AS c, lower({Q.code('old_product_code')}) AS o FROM {_O})", [
        ("old_code", "r.o = lower(m.old_product_code)", "product_master"),
        ("old_as_new", "(r.o = lower(m.default_code) OR r.o = lower(m.barcode))", "product_master"),
        ("code", "r.c = lower(m.default_code)", "product_master"),
        ("barcode", "r.c = lower(m.barcode)", "product_master")]), "product")

_EITHER_CODE = "(contains(lower(m.default_code), {0}) OR contains(lower(m.old_product_code), {0}))"

PRODUCT_OPENING_TIERS_SQL = _named(_tier_sql(
    f"(SELECT DISTINCT {Q.code('product_id')} AS cell FROM stock_sheet_rows WHERE {Q.code('product_id')} IS NOT NULL)", [
        ("code", "lower(r.cell) = lower(m.default_code)", "product_master"),
        ("old_code", "lower(r.cell) = lower(m.old_product_code)", "product_master"),
        ("code_part", "contains(lower(m.default_code), lower(r.cell))", "product_master"),
        ("old_code_part", "contains(lower(m.old_product_code), lower(r.cell))", "product_master"),
        ("prefix", "lower(r.cell) LIKE 'bg-_%' AND " + _EITHER_CODE.format("lower(r.cell)[4:]"), "product_master"),
        ("spaces", "contains(lower(r.cell), 'mac') AND " + _EITHER_CODE.format("replace(lower(r.cell), ' ', '')"),
         "product_master")], cols="cell"), "product")

PARTNER_CODES_FOUND_SQL = f"""
WITH named AS (
    SELECT _source, _row, {Q.cell('partner_code')} AS c FROM order_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('old_code_partner')} FROM order_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('partner_code')} FROM invoice_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('old_partner_code')} FROM invoice_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('partner_code')} FROM journal_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('old_partner_code')} FROM journal_sheet_rows
    UNION ALL SELECT _source, _row, {Q.cell('partner_code')} FROM bill_sheet_rows),
codes AS (SELECT upper(c) AS code, count(DISTINCT (_source, _row)) AS row_count FROM named WHERE c IS NOT NULL GROUP BY 1),
old AS (SELECT upper(old_code_partner) AS code, min(id) AS id FROM partner_master GROUP BY 1),
cur AS (SELECT upper(partner_code) AS code, min(id) AS id FROM partner_master GROUP BY 1)
SELECT c.code, CASE WHEN old.id IS NOT NULL THEN 'old_code' WHEN cur.id IS NOT NULL THEN 'code' ELSE 'missing' END AS found_by,
       coalesce(old.id, cur.id) AS partner_id, row_count
FROM codes c LEFT JOIN old ON old.code = c.code LEFT JOIN cur ON cur.code = c.code
"""
