"""Price rules from price sheets: list names carried down, minimum quantity
defaulting to 1, and one rule per (list, product, minimum quantity)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, resolve
from ledgerloom.session import cut_lineage
from ledgerloom.sources.sinks import RunFolder

# Price rule scope labels and values; blank or unknown is the whole catalogue.
APPLIED_ON = {
    "Products": "1_product",
    "Product Category": "2_product_category",
    "Product Variant": "0_product_variant",
    "Global": "3_global",
    "All Products": "3_global",
    "1_product": "1_product",
    "2_product_category": "2_product_category",
    "0_product_variant": "0_product_variant",
    "3_global": "3_global",
}
APPLIED_ON_DEFAULT = "3_global"
# Price computation labels and values; blank or unknown is a fixed price.
COMPUTE_PRICE = {
    "Fixed Price": "fixed",
    "Percentage": "percentage",
    "Formula": "formula",
    "fixed": "fixed",
    "percentage": "percentage",
    "formula": "formula",
}
COMPUTE_PRICE_DEFAULT = "fixed"
# Price base labels and values; blank or unknown is the public (list) price.
PRICE_BASE = {
    "Public Price": "list_price",
    "Cost": "standard_price",
    "Other Pricelist": "pricelist",
    "list_price": "list_price",
    "standard_price": "standard_price",
    "pricelist": "pricelist",
}
PRICE_BASE_DEFAULT = "list_price"


def write_price_rules(rows: DataFrame, pricelists: DataFrame, products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Writes the rules of price sheet rows, and the rejected rows with their cells and reasons.  Returns the rules."""
    d = cut_lineage(price_verdicts(rows, pricelists, products))
    run = RunFolder(rows.sparkSession, out_dir)
    run.write("rejects", O.original_rows(d.where("reject_reason IS NOT NULL"), rows, rows.columns))
    return run.write("rules", _rules(d, rows.columns))


def plan_price_rules(rows: DataFrame, pricelists: DataFrame, products: DataFrame) -> DataFrame:
    """Rules from price sheet rows (``pricelist``, ``product_code``,
    ``min_quantity``, ``fixed_price``).

    The list name fills down within each file and resolves to a list whose
    name equals it, else contains it (case-insensitive, lowest id).  The
    product resolves by code.  A blank or bad minimum quantity is 1.  A rule
    applies to its product, or to everything (``3_global``) when no product
    is given.  Rows naming the same (list, product, minimum) update one rule:
    the last row's price wins.  Optional ``applied_on``, ``compute_price``
    and ``base`` cells are read through their label vocabularies (defaults:
    the scope follows whether a product is given, a fixed price on the public
    price).  Rows with an unknown list or product, or a price that is not a
    number, are rejected.
    """
    return _rules(price_verdicts(rows, pricelists, products), rows.columns)


def price_verdicts(rows: DataFrame, pricelists: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct rows with the list and product they name, their numbers, and why they are rejected, if so."""
    d = O.fill_down(O.distinct_rows(rows), {"list_name": C.cell("pricelist")})
    d = resolve(d, pricelists, [Tier("name", F.lower("list_name"), F.lower("name")),
                                Tier("name_contains", F.lower("list_name"), F.lower("name"), "contains")],
                "pricelist")
    d = resolve(d.withColumn("_code", C.code("product_code")), products,
                [Tier("code", F.col("_code"), F.col("default_code"))], "product")
    mq = C.parse_number("min_quantity")
    d = d.withColumn("min_quantity", F.when(mq > 0, mq).otherwise(F.lit(1).cast("decimal(18,4)")))
    d = d.withColumn("fixed_price", C.parse_number("fixed_price"))
    reason = (F.when(F.col("pricelist_id").isNull(), F.lit("unknown_pricelist"))
              .when(F.col("_code").isNotNull() & F.col("product_id").isNull(), F.lit("unknown_product"))
              .when(F.col("fixed_price").isNull(), F.lit("bad_price")))
    return d.withColumn("reject_reason", reason)


def _rules(d: DataFrame, given_columns: list[str]) -> DataFrame:
    ok = d.where(F.col("reject_reason").isNull())
    derived = F.when(F.col("product_id").isNull(), F.lit("3_global")).otherwise(F.lit("1_product"))
    given = {"applied_on": C.vocabulary("applied_on", APPLIED_ON, APPLIED_ON_DEFAULT),
             "compute_price": C.vocabulary("compute_price", COMPUTE_PRICE, COMPUTE_PRICE_DEFAULT),
             "base": C.vocabulary("base", PRICE_BASE, PRICE_BASE_DEFAULT)}
    ok = ok.withColumns({
        "_applied_on": given["applied_on"] if "applied_on" in given_columns else derived,
        "_compute": given["compute_price"] if "compute_price" in given_columns else F.lit(COMPUTE_PRICE_DEFAULT),
        "_base": given["base"] if "base" in given_columns else F.lit(PRICE_BASE_DEFAULT)})
    rules = ok.groupBy("pricelist_id", "product_id", "min_quantity").agg(
        F.max_by(F.struct("fixed_price", "_applied_on", "_compute", "_base"), F.struct("_source", "_row")).alias("_l"),
        F.count(F.lit(1)).alias("sheet_rows"),
        F.min(F.struct("_source", "_row")).alias("_first"))
    return rules.select(
        "pricelist_id", "product_id", "min_quantity", F.col("_l.fixed_price").alias("fixed_price"),
        F.col("_l._applied_on").alias("applied_on"), F.col("_l._compute").alias("compute_price"),
        F.col("_l._base").alias("base"),
        F.col("sheet_rows").cast("long"), C.address("_first._source", "_first._row").alias("first_row"))

