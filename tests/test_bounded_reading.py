"""Readers and the incremental load keep to what they need: rows, headers and buckets."""
import datetime as dt
import os
import tracemalloc

from ledgerloom.plans import pricing


def test_rejected_price_rows_are_written(spark, tmp_path):
    rows = [("p", 1, "List", "A", None, "5"), ("p", 2, None, "Z", "2", "6"), ("p", 3, None, "A", "2", "x"), ("q", 1, None, "A", "1", "1")]
    sheet = spark.createDataFrame(rows, "_source string, _row long, pricelist string, product_code string, min_quantity string, fixed_price string")
    lists, products = spark.createDataFrame([(1, "List (THB)")], "id long, name string"), spark.createDataFrame([(2, "A")], "id long, default_code string")
    assert pricing.write_price_rules(sheet, lists, products, str(tmp_path)).count() == 1
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert {(r._source, r._row): (r.product_code, r.fixed_price, r.reject_reason) for r in rejects.collect()} == {
        ("p", 2): ("Z", "6", "unknown_product"), ("p", 3): ("A", "x", "bad_price"), ("q", 1): ("A", "1", "unknown_pricelist")}
