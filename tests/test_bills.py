import pytest


def test_numbers_too_large_are_errors(spark):
    from ledgerloom.functions import cells
    value, error = cells.amount("raw")
    rows = spark.createDataFrame([("100000000000000",), ("99999999999999.5",), ("-",), (None,), ("x",)], "raw string").select(value.alias("v"), error.alias("e"))
    assert [(float(r.v), r.e) for r in rows.collect()] == [(0, True), (99999999999999.5, False), (0, False), (0, False), (0, True)]
