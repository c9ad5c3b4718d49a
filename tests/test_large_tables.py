"""What goes to every task, and what a job reads again, when tables are large."""
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import matching as M
from ledgerloom.operators import ordering as O
from ledgerloom.plans import order_lines, orders
from ledgerloom.sources.tables import Tables


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


@pytest.fixture
def sizes_unknown(spark):
    """Without sizes to go by, Spark broadcasts only what the code asks for."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def lookup_rows(spark):
    rows = spark.range(60).select("id", F.when(F.col("id") % 3 > 0, F.format_string("C%s", "id")).alias("code"), F.when(F.col("id") % 4 > 0, F.format_string("shop %s", "id")).alias("name"))
    master = spark.range(40).select("id", F.format_string("C%s", "id").alias("m_code"), F.format_string("the shop %s", "id").alias("m_name"))
    return rows, master, [M.Tier("code", F.col("code"), F.col("m_code")), M.Tier("name", F.col("name"), F.col("m_name"), "contains")]


def test_many_keys_are_shuffled_and_find_the_same(spark, monkeypatch):
    rows, master, tiers = lookup_rows(spark)
    few = sorted(map(str, M.resolve(rows, master, tiers, "found").collect()))
    monkeypatch.setattr(M, "FEW_KEYS", 0)
    many = M.resolve(rows, master, tiers, "found")
    assert broadcasts(many) <= 3  # short needles, and the common 3-grams on both sides
    assert sorted(map(str, many.collect())) == few


def test_rows_without_a_key_are_spread(spark, monkeypatch, sizes_unknown):
    monkeypatch.setattr(M, "FEW_KEYS", 0)
    _, master, _ = lookup_rows(spark)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 10, F.format_string("C%s", "id")).alias("code"))
    found = M.resolve(rows, master, [M.Tier("code", F.col("code"), F.col("m_code"))], "found")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 1000 and max(sizes) < 500


def test_exact_matches_skip_the_substring_tiers_after_them(spark, monkeypatch):
    asked = []
    search = M.contains_lowest
    monkeypatch.setattr(M, "contains_lowest", lambda needles, *rest, **more: asked.extend(map(tuple, needles.collect())) or search(needles, *rest, **more))
    rows, master, _ = lookup_rows(spark)
    name = F.concat(F.lit("the "), "name")
    tiers = [M.Tier("part", F.col("code"), F.col("m_code"), "contains"), M.Tier("name", name, F.col("m_name")), M.Tier("name_part", name, F.col("m_name"), "contains")]
    M.resolve(rows.where("id IN (5, 50)"), master, tiers, "found").collect()
    assert sorted(asked) == [(0, "C5"), (0, "C50"), (2, "the shop 50")]


def test_rejected_rows_are_not_broadcast(spark):
    sheet = spark.range(20).select(F.lit("a").alias("_source"), F.col("id").alias("_row"), F.lit("x").alias("cell"))
    picked = sheet.where("_row > 9").withColumn("reject_reason", F.lit("bad"))
    found = O.original_rows(picked, sheet, sheet.columns)
    assert broadcasts(found) == 0 and found.count() == 10


def test_order_rows_are_kept_as_a_table(spark, tables_dir):
    t = Tables(spark, tables_dir)
    plan = orders.plan_sales_orders(t.order_sheet_rows, t.partner_master, t.product_master, t.existing_orders)
    assert any(name.endswith(".parquet") for name in plan.lines.inputFiles())


def test_error_counts_keep_only_the_cells_they_need(spark, tables_dir, monkeypatch):
    kept = []
    write = orders.RunFolder.write
    monkeypatch.setattr(orders.RunFolder, "write", lambda self, name, df: kept.extend(df.columns) or write(self, name, df))
    assert orders.summarize_import_errors(spark, tables_dir).count()
    assert "product_cell" in kept and not {"note", "tags", "price_unit"} & {*kept}


def test_copies_of_rejected_rows_are_dropped_without_another_shuffle(spark, sizes_unknown):
    sheet = spark.range(20).select(F.lit("a").alias("_source"), F.col("id").alias("_row"), F.lit("x").alias("cell"))
    picked = sheet.where("_row > 9").withColumn("reject_reason", F.lit("bad"))
    found = O.original_rows(picked, sheet.unionByName(sheet), sheet.columns)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert found.count() == 10


def test_order_lines_are_not_broadcast(spark, tables_dir, monkeypatch):
    plans = []
    write = order_lines.RunFolder.write
    monkeypatch.setattr(order_lines.RunFolder, "write", lambda self, name, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, name, df))
    order_lines.load_sales_order_lines(spark, tables_dir)
    assert re.search(r"SortMergeJoin \[order_name#\d+\], \[order_name#\d+\], Inner", plans[-1])
    assert len(re.findall(r"SortMergeJoin \[_source#\d+, _row#\d+L\], \[_source#\d+, _row#\d+L\], LeftOuter", plans[-1])) >= 2
