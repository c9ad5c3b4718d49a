import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans import order_lines as L
from ledgerloom.plans import orders
from tests.compare import assert_same


def test_orders_reconcile_like_reference_sql(spark, tables_dir):
    assert_same(L.reconcile_loaded_orders(spark, tables_dir), tables_dir, L.ORDER_RECONCILIATION_SQL)


def test_totals_on_either_side_alone_are_reported(spark):
    left = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", 1.0)], "k string, n double")
    right = spark.createDataFrame([("a", 3.005), ("c", 1.01), ("d", 0.0)], "k string, n double")
    found = L.compare_totals(left, right, "k", ["n"], ("here", "there"), ("here", "there"))
    assert {r.k: r.status for r in found.collect()} == {"a": "equal", "b": "here", "c": "differs", "d": "there"}


def test_discounts(spark):
    cells = ["15%", "0.15", "15", "5 %", "1", "0.5%", "", None, "x", "nan", "0"]
    rows = spark.createDataFrame([(c,) for c in cells], "d string").select(L.discount_percent("d").alias("p")).collect()
    assert [round(r.p, 6) for r in rows] == [15, 15, 15, 5, 1, 0.5, 0, 0, 0, 0, 0]


def test_order_lines_agree_with_the_order_plan(spark, tables_dir, tmp_path):
    lines = L.load_sales_order_lines(spark, tables_dir, str(tmp_path))
    plan = orders.load_sales_orders(spark, tables_dir).where(F.col("action").isin("create", "replace_lines"))
    counts = {r.order_name: (r.n, r.last) for r in lines.groupBy("order_name").agg(F.count("*").alias("n"), F.max("sequence").alias("last")).collect()}
    assert counts == {r.order_name: (r.line_count, r.line_count) for r in plan.collect()}
    assert lines.groupBy("order_name").agg(F.countDistinct("warehouse_id", "pricelist_id", F.coalesce("team_id", F.lit(0)), "tag_ids").alias("n")).where("n > 1").count() == 0
    assert lines.where("warehouse_id IS NULL OR price_unit IS NULL OR tax_ids IS NULL").count() == 0
    assert lines.where("team_id IS NOT NULL").count() and lines.where("size(tag_ids) > 0").count()
