"""What the target still lacks before sheets can be loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.plans import sqltext as Q
from ledgerloom.plans.accounting import account_code_digits
from ledgerloom.session import cut_lineage
from ledgerloom.sources.tables import Tables


def code_key(cell: Column | str) -> Column:
    """The form in which codes of sheets and target are compared."""
    return F.regexp_replace(C.compare_form(C.cell(cell)), r"(?<=[0-9])\.0$", "")


def named_codes(rows: DataFrame, table: str, number: Column, codes: dict[str, Column]) -> DataFrame:
    """(table, document, kind, code) for each filled code cell of a row with a document number."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), code_key(cell).alias("code")) for kind, cell in codes.items()])
    return rows.select(F.lit(table).alias("table"), number.alias("document"), F.inline(pairs)).where("document IS NOT NULL AND code IS NOT NULL")


def count_missing(named: DataFrame, known: DataFrame) -> DataFrame:
    """Codes in ``named`` (table, document, kind, code) that ``known`` (kind, code) lacks: how many documents
    name each, and how many of these lack nothing else."""
    missing = cut_lineage(named.distinct().join(known, ["kind", "code"], "left_anti"))
    waiting = missing.groupBy("kind", "code").agg(F.count("*").alias("documents"))
    only = (missing.groupBy("table", "document").agg(F.count("*").alias("n"), F.min(F.struct("kind", "code")).alias("one"))
            .where("n = 1").groupBy("one").agg(F.count("*").alias("sole")).select("one.kind", "one.code", "sole"))
    return waiting.join(only, ["kind", "code"], "left").select("kind", "code", "documents", F.coalesce("sole", F.lit(0)).cast("long").alias("sole_documents"))


def list_missing_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner, product and account codes of order, invoice and bill sheets that no stored record has, active or not."""
    t = Tables(spark, tables_dir)
    orders = O.fill_down(O.distinct_rows(t.order_sheet_rows), {"document": C.cell("ref_name")})
    invoices = O.fill_down(O.distinct_rows(t.invoice_sheet_rows), {"document": C.cell("name")})
    named = [named_codes(orders, "orders", F.col("document"), {"partner": F.col("partner_code"), "product": F.col("product_id")}),
             named_codes(invoices, "invoices", F.col("document"), {
                 "partner": F.col("partner_code"), "product": F.col("product_code"), "account": account_code_digits("account_id")}),
             named_codes(t.bill_sheet_rows, "bills", C.cell("name"), {
                 "partner": F.col("partner_code"), "product": F.col("product_code"), "account": account_code_digits("account_code")})]
    held = {"partner": (t.partner_master, ("partner_code", "old_code_partner")),
            "product": (t.product_master, ("default_code", "old_product_code", "barcode")),
            "account": (t.account_chart.where("company_id = 1"), ("code",))}
    known = [master.select(F.lit(kind).alias("kind"), F.explode(F.array(*map(code_key, columns))).alias("code")).where("code IS NOT NULL")
             for kind, (master, columns) in held.items()]
    return count_missing(reduce(DataFrame.unionByName, named), reduce(DataFrame.unionByName, known))


# --- reference SQL (DuckDB) -----------------------------------------------

def _key(x: str) -> str:
    return f"regexp_replace({Q.nospace(f'upper({Q.cell(x)})')}, '([0-9])\\.0$', '\\1')"


def _digits(x: str) -> str:
    return f"nullif(regexp_extract({Q.cell(x)}, '^([0-9]+)', 1), '')"


MISSING_MASTERS_SQL = f"""
WITH o AS (SELECT *, {Q.filled('ref_name')} AS doc FROM {Q.distinct_rows('order_sheet_rows')}),
i AS (SELECT *, {Q.filled('name')} AS doc FROM {Q.distinct_rows('invoice_sheet_rows')}),
n AS (SELECT 'o' AS t, doc, 'partner' AS kind, {_key('partner_code')} AS code FROM o UNION SELECT 'o', doc, 'product', {_key('product_id')} FROM o
      UNION SELECT 'i', doc, 'partner', {_key('partner_code')} FROM i UNION SELECT 'i', doc, 'product', {_key('product_code')} FROM i
      UNION SELECT 'i', doc, 'account', {_digits('account_id')} FROM i
      UNION SELECT 'b', {Q.cell('name')}, 'partner', {_key('partner_code')} FROM bill_sheet_rows UNION SELECT 'b', {Q.cell('name')}, 'product', {_key('product_code')} FROM bill_sheet_rows
      UNION SELECT 'b', {Q.cell('name')}, 'account', {_digits('account_code')} FROM bill_sheet_rows),
k AS (SELECT 'partner' AS kind, {_key('partner_code')} AS code FROM partner_master UNION SELECT 'partner', {_key('old_code_partner')} FROM partner_master
      UNION SELECT 'product', {_key('default_code')} FROM product_master UNION SELECT 'product', {_key('old_product_code')} FROM product_master
      UNION SELECT 'product', {_key('barcode')} FROM product_master UNION SELECT 'account', {_key('code')} FROM account_chart WHERE company_id = 1),
m AS (SELECT *, count(*) OVER (PARTITION BY t, doc) AS lacking FROM n ANTI JOIN k USING (kind, code) WHERE doc IS NOT NULL AND code IS NOT NULL)
SELECT kind, code, count(*) AS documents, count(*) FILTER (WHERE lacking = 1) AS sole_documents FROM m GROUP BY kind, code
"""
