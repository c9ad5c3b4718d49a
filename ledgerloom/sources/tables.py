"""Reading master snapshots and raw sheet tables from a folder of Parquet files.

Sheet tables are read with a declared all-text schema so that codes such as
``00123`` never pass through number inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_KEYS = ("_source", "_row")

_ADDRESS = [
    T.StructField("_source", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
]


def _text(*names: str) -> T.StructType:
    return T.StructType(_ADDRESS + [T.StructField(n, T.StringType()) for n in names])


# Declared layouts of the raw sheet tables: every business cell is text.
SHEET_SCHEMAS: dict[str, T.StructType] = {
    "order_sheet_rows": _text(
        "ref_name", "date_order", "commitment_date", "client_order_ref", "old_code_partner",
        "partner_code", "partner_id", "partner_shipping_id", "pricelist_id", "warehouse_id",
        "old_product_code", "product_id", "product_name", "product_uom_qty", "price_unit",
        "tax_id", "user_id", "team_id", "discount_fixed", "discount", "note", "tags"),
    "invoice_sheet_rows": _text(
        "sheet_name", "name", "invoice_date", "date", "partner_code", "old_partner_code",
        "journal", "partner_id", "ref", "label", "account_id", "product_code", "quantity",
        "price_unit", "tax_ids", "payment_reference", "note"),
    "journal_sheet_rows": _text(
        "document_number", "date", "journal", "reference", "account_debit", "account_credit",
        "partner_code", "old_partner_code", "partner_name", "label", "debit", "credit"),
    "stock_sheet_rows": _text(
        "name", "sequence", "scheduled_date", "picking_type_id", "location_dest_id",
        "partner_id", "origin", "product_id", "product_uom_qty", "price_unit"),
    "bill_sheet_rows": _text(
        "name", "invoice_date", "partner_code", "vendor_name", "product_code", "label", "account_code",
        "analytic_distribution", "quantity", "price_unit", "tax_id"),
    "master_sheet_rows": _text(
        "sheet_name", "partner_code", "old_code_partner", "name", "vat", "street", "zip", "state", "country",
        "payment_term", "bank_name", "acc_number", "currency", "account_receivable", "account_payable",
        "code", "account_type", "reconcile", "default_code", "product_name", "product_category",
        "product_type", "sale_ok", "volume", "expense_account"),
}


def business_columns(sheet: DataFrame) -> list[str]:
    """Columns of a sheet that hold cells, as opposed to its file address."""
    return [c for c in sheet.columns if c not in ("_source", "_row", "received_at")]


class Tables:
    """Named access to the tables of one snapshot folder (``<base>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SHEET_SCHEMAS:
            reader = reader.schema(SHEET_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def read_master(spark: SparkSession, path: str, where=None, columns=None) -> DataFrame:
    """Filtered, projected scan of a master snapshot; both reach the Parquet reader."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
