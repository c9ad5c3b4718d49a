"""Accounting documents: invoices, bills, credit notes and refunds from invoice
sheets, balanced journal entries from paired debit/credit rows, and the
reclassification of receivable and payable lines.

Every job keeps one row per document in its main output; rejected sheet rows
keep their original cells and a reason so that they can be fixed and loaded
again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Lookup, Tier, resolve, resolve_all
from ledgerloom.operators.merge import state_action, with_scalars
from ledgerloom.plans import sqltext as Q
from ledgerloom.session import cut_lineage
from ledgerloom.sources.sinks import RunFolder
from ledgerloom.sources.tables import Tables

# Sheet tab name and the document type it holds.
MOVE_TYPES = {
    "Invoice": "out_invoice",
    "Credit Note": "out_refund",
    "Vendor Bill": "in_invoice",
    "Refund": "in_refund",
}


@dataclass
class DocumentPlan:
    """Outputs of a document load: one row per document, one audit row per
    sheet row, and the rejected rows with their cells and reason."""

    documents: DataFrame
    rows: DataFrame
    rejects: DataFrame


def move_type(sheet_name: Column) -> Column:
    out = None
    for tab, kind in MOVE_TYPES.items():
        out = F.when(sheet_name == tab, F.lit(kind)) if out is None else out.when(
            sheet_name == tab, F.lit(kind))
    return out


def company_accounts(accounts: DataFrame, company_id: int) -> DataFrame:
    return accounts.where(F.col("company_id") == company_id)


def account_code_digits(c) -> Column:
    """The leading run of digits of an account cell (``1101 - Cash`` gives
    ``1101``), or null when the trimmed cell does not start with a digit."""
    d = F.regexp_extract(C.cell(c), r"^([0-9]+)", 1)
    return F.when(d != "", d)


_CELL_RENAMES = {"partner_id": "partner_cell", "account_id": "account_cell"}


def plan_invoices(rows: DataFrame, partners: DataFrame, accounts: DataFrame, journals: DataFrame,
                  existing: DataFrame, company_id: int = 1) -> DocumentPlan:
    """Invoices, bills, credit notes and refunds from invoice sheet rows.

    The document number fills down within each file; a row left without one
    is rejected.  A document is a (number, type) pair; its date comes from its
    first row, read month first, then day first, then as a serial day, and its
    partner from the last row with any partner cell filled, resolved by code,
    old code, then exact name (null when that row's cells match no partner).  Lines need a
    quantity and price that parse or are blank; their account is the company account whose code is
    the cell's leading digits.  A stored draft of that name and type gets the lines appended, any other stored one is
    locked; a new document takes the journal whose name contains its first row's cell, else the first of its kind.
    """
    d = O.fill_down(O.distinct_rows(rows), {"doc_name": C.cell("name")})
    d = d.withColumn("move_type", move_type(F.col("sheet_name")))
    d = d.withColumnRenamed("partner_id", "partner_cell").withColumnRenamed("account_id", "account_cell")
    d = resolve_all(d, [
        Lookup(partners, [Tier("code", C.key("partner_code"), F.lower(C.strip_space("partner_code"))),
                          Tier("old_code", C.key("old_partner_code"), F.lower(C.strip_space("old_code_partner"))),
                          Tier("name", C.key("partner_cell"), F.lower(C.strip_space("name")))], "partner"),
        Lookup(company_accounts(accounts, company_id), [Tier("code", account_code_digits("account_cell"), F.col("code"))], "account"),
        Lookup(journals, [Tier("name", C.key("journal"), F.lower("name"), "contains")], "journal")])
    qty, bad_qty = C.amount("quantity")
    price, bad_price = C.amount("price_unit")
    d = d.withColumns({"qty": qty, "price": price})
    reason = (F.when(F.col("doc_name").isNull(), F.lit("missing_name"))
              .when(F.col("move_type").isNull(), F.lit("unknown_sheet"))
              .when(bad_qty, F.lit("bad_quantity"))
              .when(bad_price, F.lit("bad_price")))
    d = cut_lineage(d.withColumn("reject_reason", reason))
    keyed = d.where(F.col("doc_name").isNotNull() & F.col("move_type").isNotNull())
    ok = F.col("reject_reason").isNull()
    docs = keyed.groupBy("doc_name", "move_type").agg(
        F.min(F.struct("_source", "_row", "invoice_date", "journal_id")).alias("_first"),
        F.max(F.when(F.coalesce(C.cell("partner_code"), C.cell("old_partner_code"),
                                C.cell("partner_cell")).isNotNull(),
                     F.struct("_source", "_row", F.col("partner_id").alias("p"))))
        .getField("p").alias("partner_id"),
        F.max(F.when(C.cell("ref").isNotNull(), F.struct("_source", "_row", C.cell("ref").alias("r"))))
        .getField("r").alias("ref"),
        F.count_if(ok).cast("int").alias("line_count"),
        F.count_if(ok & F.col("account_id").isNull()).cast("int").alias("lines_without_account"),
        F.count_if(~ok).cast("int").alias("rejected_lines"),
        F.sum(F.when(ok, F.col("qty") * F.col("price"))).alias("_amount"))
    docs = docs.withColumn("_date", C.parse_date(F.col("_first.invoice_date"), ("mdy", "dmy")))
    stored = existing.groupBy(F.col("name").alias("doc_name"), "move_type").agg(F.min(F.struct("id", "state"))["state"].alias("_state"))
    docs = with_scalars(docs.join(stored, ["doc_name", "move_type"], "left"), journals.agg(
        *[F.min(F.when(F.col("scope") == scope, F.col("id"))).alias(f"_{scope}") for scope in ("sale", "purchase")]))
    action = state_action(F.col("_state"), {"draft": "append"}, "create", "reject")
    usual = F.when(F.col("move_type").startswith("in_"), F.col("_purchase")).otherwise(F.col("_sale"))
    docs = docs.select(
        F.col("doc_name").alias("name"), "move_type", action.alias("action"), F.col("_date").alias("invoice_date"), "partner_id", "ref",
        F.when(action == "create", F.coalesce("_first.journal_id", usual)).alias("journal_id"),
        "line_count", "lines_without_account", "rejected_lines",
        F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(22,4)").alias("amount_untaxed"),
        F.when(action == "reject", "locked").when(F.col("_date").isNull(), "bad_date").alias("reason"))
    audit = d.select("_source", "_row", F.col("doc_name").alias("name"), "move_type",
                     "partner_id", "account_id", "qty", "price",
                     F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                     "reject_reason")
    rejects = d.where(~ok).select(*[F.col(_CELL_RENAMES.get(c, c)).alias(c) for c in rows.columns],
                                  "reject_reason")
    return DocumentPlan(documents=docs, rows=audit, rejects=rejects)


INVOICE_COLUMNS = ["name", "move_type", "action", "invoice_date", "partner_id", "journal_id", "line_count",
                   "lines_without_account", "rejected_lines", "amount_untaxed", "reason"]


def _invoice_plan(spark: SparkSession, tables_dir: str) -> DocumentPlan:
    t = Tables(spark, tables_dir)
    return plan_invoices(t.invoice_sheet_rows, t.partner_master, t.account_chart,
                         t.setup_codes.where(F.col("kind") == "journal"), t.existing_invoices)


def load_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (document number, type) with its action, date, partner, journal, line counts
    and untaxed amount.  Writes the documents, one JSON audit record per sheet row
    and the rejected rows with their original cells."""
    plan = _invoice_plan(spark, tables_dir)
    run = RunFolder(spark, out_dir)
    run.audit(plan.rows)
    run.write("rejects", plan.rejects)
    return run.write("documents", plan.documents).select(*INVOICE_COLUMNS)


# --- journal entries -------------------------------------------------------

def account_tiers(cell: str) -> list[Tier]:
    """Account of an account cell: the code equal to its leading digits, else
    the name equal to the trimmed cell."""
    return [Tier("code", account_code_digits(cell), F.col("code")),
            Tier("name", C.cell(cell), F.col("name"))]


def plan_journal_entries(rows: DataFrame, accounts: DataFrame, journals: DataFrame,
                         company_id: int = 1) -> DocumentPlan:
    """Balanced entries from paired rows.  Each row carries one amount: the
    debit when it parses positive, else the credit.  It becomes a debit line on
    its debit account and a credit line on its credit account.  Rows with an
    unresolved account or an amount that is blank or not positive are rejected."""
    sheet = cut_lineage(O.fill_down(O.distinct_rows(rows), {"doc": C.cell("document_number"), "_journal": C.cell("journal")}))
    d = sheet.select("_source", "_row", "doc", "_journal", "account_debit", "account_credit", "debit", "credit")
    comp = company_accounts(accounts, company_id)
    d = resolve_all(d, [Lookup(comp, account_tiers("account_debit"), "debit_account"),
                        Lookup(comp, account_tiers("account_credit"), "credit_account"),
                        Lookup(journals, [Tier("code", F.lower("_journal"), F.lower("code")),
                                          Tier("name", F.lower("_journal"), F.lower("name"))], "journal")])
    debit = C.parse_number("debit")
    credit = C.parse_number("credit")
    d = d.withColumn("amount", F.when(debit > 0, debit).otherwise(credit))
    reason = (F.when(F.col("doc").isNull(), F.lit("missing_number"))
              .when(F.col("amount").isNull(), F.lit("missing_amount"))
              .when(F.col("amount") <= 0, F.lit("bad_amount"))
              .when(F.col("debit_account_id").isNull(), F.lit("unknown_debit_account"))
              .when(F.col("credit_account_id").isNull(), F.lit("unknown_credit_account")))
    d = cut_lineage(d.select("_source", "_row", "doc", "journal_id", "debit_account_id", "credit_account_id", "amount",
                             reason.alias("reject_reason")))
    ok = F.col("reject_reason").isNull()
    keyed = d.where(F.col("doc").isNotNull())
    per_doc = keyed.groupBy("doc").agg(
        F.min(F.when(ok, F.struct("_source", "_row", F.col("journal_id").alias("j"))))
        .getField("j").alias("journal_id"),
        F.count_if(ok).alias("_ok"),
        F.sum(F.when(ok, F.col("amount"))).alias("_total"),
        F.count_if(~ok).cast("int").alias("rejected_rows"))
    docs = per_doc.where(F.col("_ok") > 0).select(
        F.col("doc").alias("document_number"), "journal_id",
        (F.col("_ok") * 2).cast("int").alias("line_count"),
        F.col("_total").cast("decimal(22,4)").alias("total_debit"),
        F.col("_total").cast("decimal(22,4)").alias("total_credit"), "rejected_rows")
    accepted = d.where(ok)
    lines = accepted.select("_source", "_row", F.col("doc").alias("document_number"), F.explode(F.array(
        F.struct(F.lit("debit").alias("side"), F.col("debit_account_id").alias("account_id"),
                 F.col("amount").alias("debit"), F.lit(0).cast("decimal(18,4)").alias("credit")),
        F.struct(F.lit("credit").alias("side"), F.col("credit_account_id").alias("account_id"),
                 F.lit(0).cast("decimal(18,4)").alias("debit"), F.col("amount").alias("credit")))
    ).alias("l")).select("_source", "_row", "document_number", "l.*")
    return DocumentPlan(documents=docs, rows=lines, rejects=O.original_rows(d.where(~ok), sheet, rows.columns))


def load_journal_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per journal document with accepted lines: journal, line count,
    debit and credit totals and the number of rejected rows.  Writes the entries,
    their lines and the rejected rows with reasons."""
    t = Tables(spark, tables_dir)
    plan = plan_journal_entries(t.journal_sheet_rows, t.account_chart,
                                t.setup_codes.where(F.col("kind") == "journal"))
    run = RunFolder(spark, out_dir)
    run.write("lines", plan.rows)
    run.write("rejects", plan.rejects)
    return run.write("documents", plan.documents)


# --- reclassification ------------------------------------------------------

def reclassify_lines(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Counterpart line of each document: a bill's or refund's first credit
    (payable) line or an invoice's or credit note's first debit (receivable)
    line, i.e. the document's first sheet row, gets the account of that row's
    cell and the maturity date (the accounting date cell, else the invoice
    date, read month first)."""
    t = Tables(spark, tables_dir)
    d = O.fill_down(O.distinct_rows(t.invoice_sheet_rows), {"doc_name": C.cell("name")})
    d = d.withColumn("move_type", move_type(F.col("sheet_name"))).where(
        F.col("doc_name").isNotNull() & F.col("move_type").isNotNull())
    first = d.groupBy("doc_name", "move_type").agg(F.min(F.struct(
        "_source", "_row", "account_id", "date", "invoice_date")).alias("f"))
    first = first.select("doc_name", "move_type", "f.*")
    first = resolve(first.withColumnRenamed("account_id", "account_cell")
                    .withColumn("_acc", account_code_digits("account_cell")),
                    company_accounts(t.account_chart, company_id),
                    [Tier("code", F.col("_acc"), F.col("code"))], "account")
    side = F.when(F.col("move_type").isin("in_invoice", "in_refund"), F.lit("credit")).otherwise(
        F.lit("debit"))
    maturity = F.coalesce(C.parse_date("date", ("mdy", "dmy")), C.parse_date("invoice_date", ("mdy", "dmy")))
    return first.select(F.col("doc_name").alias("name"), "move_type", side.alias("line_side"),
                        C.address("_source", "_row").alias("line_row"),
                        "account_id", maturity.alias("date_maturity"))


# --- reference SQL (DuckDB) -----------------------------------------------


_INVOICE_ROWS = f"""
WITH k AS (SELECT *, {Q.filled('name')} AS doc,
                  CASE sheet_name WHEN 'Invoice' THEN 'out_invoice' WHEN 'Credit Note' THEN 'out_refund'
                       WHEN 'Vendor Bill' THEN 'in_invoice' WHEN 'Refund' THEN 'in_refund' END AS move_type
           FROM {Q.distinct_rows('invoice_sheet_rows')}),
pc AS {Q.lowest_id('partner_master', f"lower({Q.trim('partner_code')})")},
po AS {Q.lowest_id('partner_master', f"lower({Q.trim('old_code_partner')})")},
pn AS {Q.lowest_id('partner_master', f"lower({Q.trim('name')})")},
acc AS {Q.lowest_id('account_chart', 'code', 'company_id = 1')},
r AS (SELECT k.*, coalesce(pc.id, po.id, pn.id) AS pid, acc.id AS acc_id,
             {Q.amount('quantity')} AS q, {Q.amount('price_unit')} AS p,
             (SELECT min(id) FROM setup_codes s WHERE kind = 'journal' AND contains(lower(s.name), lower({Q.cell('k.journal')}))) AS jid
      FROM k LEFT JOIN pc ON pc.k = lower({Q.cell('k.partner_code')})
             LEFT JOIN po ON po.k = lower({Q.cell('k.old_partner_code')})
             LEFT JOIN pn ON pn.k = lower({Q.cell('k.partner_id')})
             LEFT JOIN acc ON acc.k = nullif(regexp_extract({Q.cell('k.account_id')}, '^([0-9]+)', 1), '')),
v AS (SELECT *, doc IS NOT NULL AND move_type IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL AS ok FROM r)
"""

INVOICE_DOCUMENTS_SQL = _INVOICE_ROWS + f"""
SELECT d.name, d.move_type, CASE WHEN state IS NULL THEN 'create' WHEN state = 'draft' THEN 'append' ELSE 'reject' END AS action,
       invoice_date, partner_id,
       CASE WHEN state IS NULL THEN coalesce(jid, (SELECT min(id) FROM setup_codes WHERE kind = 'journal' AND scope = CASE WHEN d.move_type LIKE 'in%' THEN 'purchase' ELSE 'sale' END)) END AS journal_id,
       line_count, lines_without_account, rejected_lines,
       amount_untaxed, CASE WHEN state <> 'draft' THEN 'locked' WHEN invoice_date IS NULL THEN 'bad_date' END AS reason
FROM (SELECT doc AS name, move_type, arg_min_null(jid, (_source, _row)) AS jid,
             {Q.date('arg_min_null(invoice_date, (_source, _row))', ('mdy', 'dmy'))} AS invoice_date,
             arg_max_null(pid, (_source, _row)) FILTER (WHERE coalesce({Q.cell('partner_code')}, {Q.cell('old_partner_code')},
                                                               {Q.cell('partner_id')}) IS NOT NULL) AS partner_id,
             CAST(count(*) FILTER (WHERE ok) AS INT) AS line_count,
             CAST(count(*) FILTER (WHERE ok AND acc_id IS NULL) AS INT) AS lines_without_account,
             CAST(count(*) FILTER (WHERE NOT ok) AS INT) AS rejected_lines,
             CAST(coalesce(sum(q * p) FILTER (WHERE ok), 0) AS DECIMAL(22,4)) AS amount_untaxed
      FROM v WHERE doc IS NOT NULL AND move_type IS NOT NULL GROUP BY doc, move_type) d
LEFT JOIN (SELECT name, move_type, arg_min(state, id) AS state FROM existing_invoices GROUP BY ALL) s ON s.name = d.name AND s.move_type = d.move_type
"""

JOURNAL_ENTRIES_SQL = f"""
WITH k AS (SELECT *, {Q.filled('document_number')} AS doc, {Q.filled('journal')} AS jr
           FROM {Q.distinct_rows('journal_sheet_rows')}),
ac AS {Q.lowest_id('account_chart', 'code', 'company_id = 1')},
an AS {Q.lowest_id('account_chart', 'name', 'company_id = 1')},
jc AS {Q.lowest_id('setup_codes', 'lower(code)', "kind = 'journal'")},
jn AS {Q.lowest_id('setup_codes', 'lower(name)', "kind = 'journal'")},
r AS (SELECT k.*, coalesce(dc.id, dn.id) AS debit_acc, coalesce(cc.id, cn.id) AS credit_acc,
             coalesce(jc.id, jn.id) AS journal_id,
             CASE WHEN {Q.number('debit')} > 0 THEN {Q.number('debit')} ELSE {Q.number('credit')} END AS amount
      FROM k
      LEFT JOIN ac dc ON dc.k = nullif(regexp_extract({Q.cell('k.account_debit')}, '^([0-9]+)', 1), '')
      LEFT JOIN an dn ON dn.k = {Q.cell('k.account_debit')}
      LEFT JOIN ac cc ON cc.k = nullif(regexp_extract({Q.cell('k.account_credit')}, '^([0-9]+)', 1), '')
      LEFT JOIN an cn ON cn.k = {Q.cell('k.account_credit')}
      LEFT JOIN jc ON jc.k = lower(k.jr) LEFT JOIN jn ON jn.k = lower(k.jr)),
v AS (SELECT *, amount > 0 AND debit_acc IS NOT NULL AND credit_acc IS NOT NULL AS ok FROM r WHERE doc IS NOT NULL)
SELECT doc AS document_number, arg_min_null(journal_id, (_source, _row)) FILTER (WHERE ok) AS journal_id,
       CAST(2 * count(*) FILTER (WHERE ok) AS INT) AS line_count,
       CAST(sum(amount) FILTER (WHERE ok) AS DECIMAL(22,4)) AS total_debit,
       CAST(sum(amount) FILTER (WHERE ok) AS DECIMAL(22,4)) AS total_credit,
       CAST(count(*) FILTER (WHERE NOT coalesce(ok, FALSE)) AS INT) AS rejected_rows
FROM v GROUP BY doc HAVING count(*) FILTER (WHERE ok) > 0
"""
