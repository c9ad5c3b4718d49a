"""Journal sheets with one account or one amount on each row, and the balances they lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.matching import Lookup, Tier, resolve_all
from ledgerloom.plans import sqltext as Q
from ledgerloom.plans.accounting import account_code_digits
from ledgerloom.session import cut_lineage
from ledgerloom.sources.sinks import RunFolder
from ledgerloom.sources.tables import Tables


def journal_tiers(cell: Column) -> list[Tier]:
    """Code, name, part of a code, then part of a name."""
    cell = F.lower(cell)
    return [Tier("code", cell, F.lower("code")), Tier("name", cell, F.lower("name")),
            Tier("code_contains", cell, F.lower("code"), "contains"), Tier("name_contains", cell, F.lower("name"), "contains")]


def partner_tiers(code: Column, name: Column) -> list[Tier]:
    """Code, name, then part of a name; a row without a code has no partner."""
    name = F.when(code.isNotNull(), name)
    return [Tier("code", code, F.lower("partner_code")), Tier("name", name, F.lower("name")), Tier("name_contains", name, F.lower("name"), "contains")]


def journal_rows(rows: DataFrame, accounts: DataFrame, journals: DataFrame, partners: DataFrame, account_cells: tuple[str, ...]) -> DataFrame:
    """Distinct sheet rows with their filled-down document, date and journal, and the ids of what they name."""
    d = O.fill_down(O.distinct_rows(rows), {"doc": C.cell("document_number"), "day": C.cell("date"), "journal_cell": C.cell("journal")})
    d = cut_lineage(d.select("_source", "_row", "_blk", "doc", C.parse_date("day", ("dmy", "mdy")).alias("entry_date"), "journal_cell", *account_cells,
                             C.key("partner_code").alias("partner_code"), C.key("partner_name").alias("partner_name"), C.cell("label").alias("label"),
                             *[C.amount(c)[0].alias(c) for c in ("debit", "credit")]))
    company = accounts.where("company_id = 1")
    return resolve_all(d, [*(Lookup(company, [Tier("code", account_code_digits(c), F.col("code"))], c) for c in account_cells),
                           Lookup(journals, journal_tiers(F.col("journal_cell")), "journal"),
                           Lookup(partners, partner_tiers(F.col("partner_code"), F.col("partner_name")), "partner")])


def plan_general_journal(rows: DataFrame, accounts: DataFrame, journals: DataFrame, partners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) of sheets on which each row is one debit or credit line on the account in ``account_debit``.

    Date and journal are those of the document's first row.  Without a journal the whole document is rejected;
    a row whose account is unknown is left out.
    """
    d = cut_lineage(journal_rows(rows, accounts, journals, partners, ("account_debit",)))
    known = F.col("account_debit_id").isNotNull()
    heads = d.where("doc IS NOT NULL").groupBy("doc").agg(
        F.min(F.struct("_source", "_row", "journal_id", "entry_date")).alias("first"),
        F.coalesce(F.sum(F.when(known, F.col("debit") - F.col("credit"))) == 0, F.lit(True)).alias("balanced"))
    d = d.drop("journal_id", "entry_date").join(heads.select("doc", "first.journal_id", "first.entry_date", "balanced"), "doc", "left")
    reason = F.when(F.col("doc").isNull(), "missing_number").when(F.col("journal_id").isNull(), "unknown_journal").when(~known, "unknown_account")
    d = cut_lineage(d.withColumn("reject_reason", reason))
    lines = O.positions(d.where("reject_reason IS NULL"), ["doc"], ["_source", "_row"], ["_source", "_blk"], out="line_no")
    lines = lines.select(F.col("doc").alias("document_number"), "line_no", "journal_id", "entry_date", F.col("account_debit_id").alias("account_id"),
                         "partner_id", F.coalesce("label", "doc").alias("label"), "debit", "credit", "balanced")
    return lines, O.original_rows(d.where("reject_reason IS NOT NULL"), rows, rows.columns)


def _inputs(t: Tables) -> tuple[DataFrame, ...]:
    return t.journal_sheet_rows, t.account_chart, t.setup_codes.where("kind = 'journal'"), t.partner_master


def load_general_journal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Journal lines of sheets with one account a row.  Writes the entries, their lines, and rejected documents and rows with reasons."""
    lines, rejects = plan_general_journal(*_inputs(Tables(spark, tables_dir)))
    run = RunFolder(spark, out_dir)
    lines = run.write("lines", lines)
    run.write("entries", lines.groupBy("document_number", "journal_id", "entry_date", "balanced").agg(
        F.count("*").alias("line_count"), F.sum("debit").alias("total_debit"), F.sum("credit").alias("total_credit")))
    run.write("rejects", rejects)
    return lines


def plan_accruals(rows: DataFrame, accounts: DataFrame, journals: DataFrame, partners: DataFrame) -> DataFrame:
    """A verdict for each row of sheets on which a row has one amount, a debit account and a credit account."""
    d = journal_rows(rows, accounts, journals, partners, ("account_debit", "account_credit"))
    amount = F.abs(F.when(F.col("debit") != 0, F.col("debit")).otherwise(F.col("credit")))
    reason = (F.when(F.col("doc").isNull(), "no_number").when(F.col("entry_date").isNull(), "no_date").when(amount == 0, "no_amount")
              .when(F.col("journal_id").isNull(), "no_journal").when(F.col("account_debit_id").isNull(), "no_debit_account")
              .when(F.col("account_credit_id").isNull(), "no_credit_account")
              .when(F.col("partner_code").isNotNull() & F.col("partner_id").isNull(), "no_partner"))
    return d.select("_source", "_row", F.col("doc").alias("document_number"), "entry_date", "journal_id", F.col("account_debit_id").alias("debit_account_id"),
                    F.col("account_credit_id").alias("credit_account_id"), "partner_id", amount.alias("amount"), reason.alias("reason"))


def load_accrual_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accruals, each posted to two accounts.  Writes draft entries with both lines, and the rejected rows with reasons."""
    t = Tables(spark, tables_dir)
    run = RunFolder(spark, out_dir)
    plan = run.write("plan", plan_accruals(*_inputs(t)))
    none = F.lit(0).cast("decimal(18,4)")
    both = F.array(F.struct(F.col("debit_account_id").alias("account_id"), F.col("amount").alias("debit"), none.alias("credit")),
                   F.struct(F.col("credit_account_id").alias("account_id"), none.alias("debit"), F.col("amount").alias("credit")))
    run.write("lines", plan.where("reason IS NULL").select("document_number", "_source", "_row", "entry_date", "journal_id", "partner_id", F.lit("draft").alias("state"),
                                                           F.inline(both)))
    run.write("rejects", O.original_rows(plan.where("reason IS NOT NULL").withColumnRenamed("reason", "reject_reason"), t.journal_sheet_rows, t.journal_sheet_rows.columns))
    return plan


def account_tiers(cell: str) -> list[Tier]:
    """The code that a cell starts with, then the name."""
    return [Tier("code", account_code_digits(cell), F.col("code")), Tier("name", C.cell(cell), F.col("name"))]


def plan_postings(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The date, amount and both accounts of each sheet row, or the reason why it can't be posted.

    A document has the date of its first row with a readable one.
    """
    numbered = O.fill_down(O.distinct_rows(rows), {"doc": C.cell("document_number")})
    debit, credit = C.amount("debit")[0], C.amount("credit")[0]
    d = cut_lineage(numbered.select("_source", "_row", "doc", C.parse_date("date", ("dmy", "mdy")).alias("day"), F.when(debit > 0, debit).otherwise(credit).alias("amount"),
                                    "account_debit", "account_credit"))
    days = d.where("doc IS NOT NULL AND day IS NOT NULL").groupBy("doc").agg(F.min(F.struct("_source", "_row", "day")).getField("day").alias("entry_date"))
    company = accounts.where("company_id = 1")
    found = resolve_all(d.drop("day").join(days, "doc", "left"), [Lookup(company, account_tiers(c), c) for c in ("account_debit", "account_credit")])
    reason = (F.when(F.col("doc").isNull(), "missing_number").when(F.col("entry_date").isNull(), "missing_date").when(F.col("amount") <= 0, "missing_amount")
              .when(F.col("account_debit_id").isNull() | F.col("account_credit_id").isNull(), "unknown_account"))
    return found.select("_source", "_row", "entry_date", "amount", "account_debit_id", "account_credit_id", reason.alias("reject_reason"))


def trial_balance(postings: DataFrame) -> DataFrame:
    """Balance of each account in each month with postings (entry_date, amount, account_debit_id, account_credit_id)."""
    wide, none = "decimal(28,4)", F.lit(0).cast("decimal(18,4)")
    both = F.array(F.struct(F.col("account_debit_id").alias("account_id"), F.col("amount").alias("debit"), none.alias("credit")),
                   F.struct(F.col("account_credit_id").alias("account_id"), none.alias("debit"), F.col("amount").alias("credit")))
    months = (postings.select(F.trunc("entry_date", "month").alias("month"), F.inline(both)).groupBy("account_id", "month")
              .agg(F.sum("debit").cast(wide).alias("debit"), F.sum("credit").cast(wide).alias("credit")))
    closing = F.sum(F.col("debit") - F.col("credit")).over(Window.partitionBy("account_id").orderBy("month"))
    months = months.withColumn("closing", closing.cast(wide))
    return months.select("account_id", "month", (F.col("closing") - F.col("debit") + F.col("credit")).cast(wide).alias("opening"), "debit", "credit", "closing")


def build_trial_balance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly account balances of the journal sheets, to hold against those of the system they come from.
    Writes the balances, and the rows that can't be posted with reasons."""
    t = Tables(spark, tables_dir)
    run = RunFolder(spark, out_dir)
    postings = run.write("postings", plan_postings(t.journal_sheet_rows, t.account_chart))
    run.write("rejects", O.original_rows(postings.where("reject_reason IS NOT NULL"), t.journal_sheet_rows, t.journal_sheet_rows.columns))
    return run.write("balances", trial_balance(postings.where("reject_reason IS NULL")))


# --- reference SQL (DuckDB) -----------------------------------------------

_JOURNAL_ROWS = f"""
WITH f AS (SELECT *, {Q.filled('document_number')} AS doc, {Q.filled('date')} AS day, {Q.filled('journal')} AS jr FROM {Q.distinct_rows('journal_sheet_rows')}),
j AS (SELECT jr AS k, coalesce({', '.join(f"(SELECT min(id) FROM setup_codes WHERE kind = 'journal' AND {test})" for test in (
    'lower(code) = lower(jr)', 'lower(name) = lower(jr)', 'contains(lower(code), lower(jr))', 'contains(lower(name), lower(jr))'))}) AS id FROM (SELECT DISTINCT jr FROM f)),
p AS (SELECT code, name, coalesce((SELECT min(id) FROM partner_master m WHERE lower(m.partner_code) = code), (SELECT min(id) FROM partner_master m WHERE lower(m.name) = p.name),
                                  (SELECT min(id) FROM partner_master m WHERE contains(lower(m.name), p.name))) AS id
      FROM (SELECT DISTINCT lower({Q.cell('partner_code')}) AS code, lower({Q.cell('partner_name')}) AS name FROM f) p WHERE code IS NOT NULL),
a AS {Q.lowest_id('account_chart', 'code', 'company_id = 1')},
r AS (SELECT _source, _row, doc, {Q.date('day', ('dmy', 'mdy'))} AS entry_date, j.id AS journal_id, d.id AS debit_account_id, c.id AS credit_account_id, p.id AS partner_id,
             {Q.cell('partner_code')} AS partner_code, {Q.cell('label')} AS label, coalesce({Q.amount('debit')}, 0) AS debit, coalesce({Q.amount('credit')}, 0) AS credit
      FROM f LEFT JOIN j ON j.k = jr
             LEFT JOIN p ON p.code = lower({Q.cell('f.partner_code')}) AND p.name IS NOT DISTINCT FROM lower({Q.cell('f.partner_name')})
             LEFT JOIN a d ON d.k = nullif(regexp_extract({Q.cell('account_debit')}, '^([0-9]+)', 1), '')
             LEFT JOIN a c ON c.k = nullif(regexp_extract({Q.cell('account_credit')}, '^([0-9]+)', 1), ''))
"""

GENERAL_JOURNAL_SQL = _JOURNAL_ROWS + """,
h AS (SELECT doc, arg_min_null(journal_id, (_source, _row)) AS journal_id, arg_min_null(entry_date, (_source, _row)) AS entry_date,
             coalesce(sum(debit - credit) FILTER (WHERE debit_account_id IS NOT NULL), 0) = 0 AS balanced FROM r GROUP BY doc)
SELECT doc AS document_number, CAST(row_number() OVER (PARTITION BY doc ORDER BY _source, _row) AS INT) AS line_no, h.journal_id, h.entry_date,
       debit_account_id AS account_id, partner_id, coalesce(label, doc) AS label, debit, credit, balanced
FROM r JOIN h USING (doc) WHERE h.journal_id IS NOT NULL AND debit_account_id IS NOT NULL
"""

ACCRUAL_ENTRIES_SQL = _JOURNAL_ROWS + """,
m AS (SELECT *, abs(CASE WHEN debit <> 0 THEN debit ELSE credit END) AS amount FROM r)
SELECT _source, _row, doc AS document_number, entry_date, journal_id, debit_account_id, credit_account_id, partner_id, amount,
       CASE WHEN doc IS NULL THEN 'no_number' WHEN entry_date IS NULL THEN 'no_date' WHEN amount = 0 THEN 'no_amount' WHEN journal_id IS NULL THEN 'no_journal'
            WHEN debit_account_id IS NULL THEN 'no_debit_account' WHEN credit_account_id IS NULL THEN 'no_credit_account'
            WHEN partner_code IS NOT NULL AND partner_id IS NULL THEN 'no_partner' END AS reason
FROM m
"""

TRIAL_BALANCE_SQL = f"""
WITH f AS (SELECT *, {Q.filled('document_number')} AS doc, {Q.date('date', ('dmy', 'mdy'))} AS day, coalesce({Q.amount('debit')}, 0) AS dr, coalesce({Q.amount('credit')}, 0) AS cr
           FROM {Q.distinct_rows('journal_sheet_rows')}),
h AS (SELECT doc, arg_min(day, (_source, _row)) AS day FROM f WHERE doc IS NOT NULL GROUP BY doc),
c AS {Q.lowest_id('account_chart', 'code', 'company_id = 1')},
n AS {Q.lowest_id('account_chart', 'name', 'company_id = 1')},
r AS (SELECT date_trunc('month', h.day) AS month, CASE WHEN dr > 0 THEN dr ELSE cr END AS amount, coalesce(dc.id, dn.id) AS debit_id, coalesce(cc.id, cn.id) AS credit_id
      FROM f JOIN h USING (doc) LEFT JOIN c dc ON dc.k = regexp_extract({Q.cell('account_debit')}, '^([0-9]+)', 1) LEFT JOIN n dn ON dn.k = {Q.cell('account_debit')}
             LEFT JOIN c cc ON cc.k = regexp_extract({Q.cell('account_credit')}, '^([0-9]+)', 1) LEFT JOIN n cn ON cn.k = {Q.cell('account_credit')}),
v AS (SELECT * FROM r WHERE month IS NOT NULL AND amount > 0 AND debit_id IS NOT NULL AND credit_id IS NOT NULL),
m AS (SELECT account_id, month, sum(debit) AS debit, sum(credit) AS credit
      FROM (SELECT debit_id AS account_id, month, amount AS debit, 0 AS credit FROM v UNION ALL SELECT credit_id, month, 0, amount FROM v) GROUP BY ALL),
b AS (SELECT *, sum(debit - credit) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM m)
SELECT account_id, CAST(month AS DATE) AS month, closing - debit + credit AS opening, debit, credit, closing FROM b
"""
