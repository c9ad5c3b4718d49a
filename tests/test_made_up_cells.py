"""Lookups and cell readers on small sheets made up for these tests."""

import pytest
from ledgerloom.plans.resolution import resolve_product_delivery
from ledgerloom.sources.tables import SHEET_SCHEMAS


@pytest.fixture
def sheet(spark, tmp_path):
    """Writes a sheet table whose ``column`` holds ``cells``."""

    def write(name, column, cells):
        schema = SHEET_SCHEMAS.get(name, f"_source string, _row long, {column} string")
        names = schema.names if name in SHEET_SCHEMAS else ["_source", "_row", column]
        rows = [tuple({"_source": "s", "_row": i, column: c}.get(n) for n in names) for i, c in enumerate(cells)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_delivery_products(spark, sheet, tmp_path):
    products = [(1, "AB1234", "885001", "Steel bolt (M8)", True), (2, "ZX77", None, "Old part", False), (3, "QQ55X", None, None, True)]
    spark.createDataFrame(products, "id long, default_code string, barcode string, name string, active boolean").write.parquet(
        f"{tmp_path}/product_master.parquet")
    folder = sheet("stock_sheet_rows", "product_id", [
        "ab1234", "B12", "885001", "bolt ( M8 )", "spare no. QQ55X, new", "see ZX77 here", " none ", None, "50%", "bolt\ufffd  (M8)"])
    found = {r.cell: (r.product_id, r.product_tier, r.product_candidates) for r in resolve_product_delivery(spark, folder).collect()}
    assert found == {
        "ab1234": (1, "code", 1), "B12": (1, "code_part", 1), "885001": (1, "barcode", 1), "bolt (M8)": (1, "name_part", 1),
        "spare no. QQ55X, new": (3, "embedded", 1), "see ZX77 here": (None, "none", 0), "50%": (None, "none", 0)}
