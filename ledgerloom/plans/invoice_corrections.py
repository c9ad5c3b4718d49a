"""Corrections of stored invoices, bills and credit notes from invoice sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Tier, resolve
from ledgerloom.plans import sqltext as Q
from ledgerloom.sources.sinks import RunFolder
from ledgerloom.sources.tables import Tables


def first_cell(name: str) -> Column:
    """The first filled cell of a column in sheet order, as an aggregate."""
    value = C.cell(name)
    return F.min(F.when(value.isNotNull(), F.struct("_source", "_row", value.alias("v")))).getField("v")


def plan_invoice_corrections(rows: DataFrame, invoices: DataFrame, partners: DataFrame) -> DataFrame:
    """The date and partner of every stored invoice that the sheet names, and the names that no invoice has.

    Several invoices with one name are all corrected.  A date that can't be read and a
    partner that can't be found leave what is stored.
    """
    named = O.fill_down(O.distinct_rows(rows), {"document": C.cell("name")}).where("document IS NOT NULL")
    asked = named.groupBy("document").agg(first_cell("invoice_date").alias("day"), F.lower(first_cell("partner_code")).alias("code"),
                                          F.lower(first_cell("partner_id")).alias("partner_name"))
    by_name = F.when(F.col("code").isNull(), F.col("partner_name"))
    found = resolve(asked, partners, [Tier("code", F.col("code"), F.lower("partner_code")), Tier("name", by_name, F.lower("name")),
                                      Tier("name_contains", F.col("partner_name"), F.lower("name"), "contains")], "found")
    found = found.select("document", C.parse_date("day", ("mdy", "dmy")).alias("day"), "found_id")
    stored = invoices.select(F.col("id").alias("invoice_id"), F.col("name").alias("document"), "invoice_date", "partner_id")
    new_date, new_partner = F.coalesce("day", "invoice_date"), F.coalesce("found_id", "partner_id")
    same = new_date.eqNullSafe(F.col("invoice_date")) & new_partner.eqNullSafe(F.col("partner_id"))
    is_stored = F.col("invoice_id").isNotNull()
    return found.join(stored, "document", "left").select(
        F.col("document").alias("name"), "invoice_id", F.when(is_stored, new_date).alias("new_date"), F.when(is_stored, new_partner).alias("new_partner_id"),
        F.when(~is_stored, "missing").when(same, "unchanged").otherwise("update").alias("action"))


def correct_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dates and partners that the invoice sheets give stored invoices.  Writes the plan, the changed invoices as
    they are afterwards, and the names that no stored invoice has."""
    t = Tables(spark, tables_dir)
    run = RunFolder(spark, out_dir)
    plan = run.write("plan", plan_invoice_corrections(t.invoice_sheet_rows, t.existing_invoices, t.partner_master))
    changes = plan.where("action = 'update'").select(F.col("invoice_id").alias("id"), "new_date", "new_partner_id").distinct()
    changed = t.existing_invoices.join(changes, "id").withColumns({"invoice_date": F.col("new_date"), "partner_id": F.col("new_partner_id")})
    run.write("invoices", changed.select(*t.existing_invoices.columns))
    run.write("missing", plan.where("action = 'missing'").select("name"))
    return plan


# --- reference SQL (DuckDB) -----------------------------------------------

INVOICE_CORRECTIONS_SQL = f"""
WITH f AS (SELECT *, {Q.filled('name')} AS doc FROM {Q.distinct_rows('invoice_sheet_rows')}),
c AS (SELECT doc, arg_min({Q.cell('invoice_date')}, (_source, _row)) AS day, lower(arg_min({Q.cell('partner_code')}, (_source, _row))) AS code,
             lower(arg_min({Q.cell('partner_id')}, (_source, _row))) AS pname FROM f WHERE doc IS NOT NULL GROUP BY doc),
k AS (SELECT code, pname, coalesce((SELECT min(id) FROM partner_master m WHERE lower(m.partner_code) = code),
                                   (SELECT min(id) FROM partner_master m WHERE code IS NULL AND lower(m.name) = pname),
                                   (SELECT min(id) FROM partner_master m WHERE contains(lower(m.name), pname))) AS found
      FROM (SELECT DISTINCT code, pname FROM c)),
r AS (SELECT doc, {Q.date('day', ('mdy', 'dmy'))} AS d, found FROM c JOIN k ON k.code IS NOT DISTINCT FROM c.code AND k.pname IS NOT DISTINCT FROM c.pname)
SELECT doc AS name, id AS invoice_id, CASE WHEN id IS NOT NULL THEN coalesce(d, invoice_date) END AS new_date,
       CASE WHEN id IS NOT NULL THEN coalesce(found, partner_id) END AS new_partner_id,
       CASE WHEN id IS NULL THEN 'missing' WHEN coalesce(d, invoice_date) IS NOT DISTINCT FROM invoice_date
                 AND coalesce(found, partner_id) IS NOT DISTINCT FROM partner_id THEN 'unchanged' ELSE 'update' END AS action
FROM r LEFT JOIN existing_invoices e ON e.name = r.doc
"""
