import random

import pytest
from ledgerloom.plans import invoice_corrections as I
from ledgerloom.plans import ledger as L
from ledgerloom.plans import readiness as R
from tests.compare import assert_same

CASES = [(I.correct_invoices, I.INVOICE_CORRECTIONS_SQL), (R.list_missing_masters, R.MISSING_MASTERS_SQL), (L.build_trial_balance, L.TRIAL_BALANCE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_each_month_balances_and_openings_carry_on(spark, tables_dir, tmp_path):
    rows = L.build_trial_balance(spark, tables_dir, str(tmp_path)).orderBy("account_id", "month").collect()
    months = {}
    for before, r in zip([None, *rows], rows, strict=False):
        assert r.opening == (before.closing if before and before.account_id == r.account_id else 0)
        assert r.closing == r.opening + r.debit - r.credit
        months[r.month] = months.get(r.month, 0) + r.debit - r.credit
    assert rows and not any(months.values())
    assert spark.read.parquet(f"{tmp_path}/rejects").where("reject_reason IS NULL").count() == 0


def test_corrections_take_the_first_filled_cells(spark):
    sheet = [("f", 1, " A ", "nan", "c1", "x"), ("f", 2, None, "3/4/2024", "c2", None), ("f", 3, "B", "no date", None, "ACME"), ("f", 4, "C", None, "zz", "cm"), ("f", 5, "D", None, None, None)]
    sheet = spark.createDataFrame([*sheet, sheet[0]], "_source string, _row long, name string, invoice_date string, partner_code string, partner_id string")
    invoices = spark.createDataFrame([(1, "A", None, 5), (2, "A", None, 7), (3, "B", None, 8), (4, "C", None, 8)], "id long, name string, invoice_date date, partner_id long")
    partners = spark.createDataFrame([(7, "C1", "Big Acme"), (8, None, "acme"), (9, "C2", "x")], "id long, partner_code string, name string")
    found = {(r.name, r.invoice_id): (str(r.new_date), r.new_partner_id, r.action) for r in I.plan_invoice_corrections(sheet, invoices, partners).collect()}
    assert found == {("A", 1): ("2024-03-04", 7, "update"), ("A", 2): ("2024-03-04", 7, "update"), ("B", 3): ("None", 8, "unchanged"),
                     ("C", 4): ("None", 7, "update"), ("D", None): ("None", None, "missing")}


def plain_lines(parents):
    """Walks up from each node by itself."""
    out, below = {}, dict.fromkeys(parents, 0)
    for node in parents:
        seen, at = [node], parents.get(node)
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at]
        for other in seen[1:]:
            below[other] += 1
        looped = at in parents
        out[node] = ("loop" if at == node else "below_loop" if looped else "ok", None if looped else seen[-1], None if looped else len(seen) - 1)
    return {node: (*line, below[node]) for node, line in out.items()}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
