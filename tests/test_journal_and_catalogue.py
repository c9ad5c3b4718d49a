import pytest
from ledgerloom.plans import ledger as L


def test_each_accrual_balances(spark, tables_dir, tmp_path):
    plan = L.load_accrual_entries(spark, tables_dir, str(tmp_path))
    lines = spark.read.parquet(f"{tmp_path}/lines")
    accepted = plan.where("reason IS NULL").count()
    assert accepted and lines.count() == 2 * accepted
    assert lines.groupBy("_source", "_row").agg({"debit": "sum", "credit": "sum"}).where("`sum(debit)` != `sum(credit)`").count() == 0
