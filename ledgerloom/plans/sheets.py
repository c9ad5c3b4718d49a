"""Jobs over raw sheet rows: fill-down, documents, line policies, numbering,
splitting, renaming, validation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators.documents import (assemble_documents, balance_entries, consolidate_lines,
                                             gate_documents, profile_columns, validate_rows)
from ledgerloom.plans import sqltext as Q
from ledgerloom.sources.tables import SHEET_SCHEMAS, Tables, business_columns


def fill_down_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order number, date and partner code carried down each file."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select(
        "_source", "_row", "ref_name", "date_order", "partner_code")
    out = O.fill_down_cells(rows, ["ref_name", "date_order", "partner_code"])
    return out.select("_source", "_row", "ref_name", "date_order", "partner_code")


def order_keys(rows: DataFrame, key: str = "ref_name", extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order rows with the document key (and ``extra`` cells) filled
    down within each file; the key column is ``order_name``."""
    out = O.fill_down(O.distinct_rows(rows), {"order_name": C.cell(key),
                                               **{f"_f_{c}": C.cell(c) for c in extra}})
    return out


def assemble_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per order: header cells from its first row, product cells in sheet order."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select(
        "_source", "_row", "ref_name", "date_order", "partner_code", "warehouse_id", "product_id")
    keyed = order_keys(rows)
    keyed = keyed.withColumn("order_name", F.coalesce(
        F.col("order_name"), F.concat(F.lit("UNNAMED_"), C.address("_source", "_row"))))
    docs = assemble_documents(keyed, "order_name", ["date_order", "partner_code", "warehouse_id"],
                              ["product_id"])
    return docs.select("order_name", "date_order", "partner_code", "warehouse_id",
                       F.transform("lines", lambda x: x["product_id"]).alias("lines"), "sources")


def _order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Tables(spark, tables_dir).order_sheet_rows.select(
        "_source", "_row", "ref_name", "product_id", "product_uom_qty")
    keyed = order_keys(rows).where(F.col("order_name").isNotNull())
    qty = C.parse_number("product_uom_qty")
    return keyed.withColumn("_bad", C.cell("product_id").isNull() | F.coalesce(qty <= 0, F.lit(True)))


def gate_order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both line policies side by side: drop bad lines, or reject the whole order."""
    lines = _order_lines(spark, tables_dir)
    return gate_documents(lines, "order_name", F.col("_bad")).select(
        "order_name", "good_lines", "bad_lines", "drop_line_status", "reject_document_status")


def number_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence 1, 2, 3 over each order's lines that have a product, in sheet order."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select("_source", "_row", "ref_name", "product_id")
    keyed = order_keys(rows).where(F.col("order_name").isNotNull() & C.cell("product_id").isNotNull())
    numbered = O.positions(keyed, ["order_name"], ["_source", "_row"], ["_source", "_blk"],
                           out="sequence")
    return numbered.select("order_name", "_source", "_row", "sequence")


def split_large_documents(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """Orders over ``limit`` lines split into ``name-1``, ``name-2``... of ``limit`` lines each."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select("_source", "_row", "ref_name")
    keyed = order_keys(rows).where(F.col("order_name").isNotNull())
    numbered = O.positions(keyed, ["order_name"], ["_source", "_row"], ["_source", "_blk"])
    return O.split_documents(numbered, "order_name", limit).select(
        "_source", "_row", "order_name", "part_name")


def dedupe_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sheet address with the number of copies delivered."""
    rows = Tables(spark, tables_dir).order_sheet_rows
    return rows.groupBy("_source", "_row").agg(
        F.first("ref_name").alias("ref_name"), F.first("product_id").alias("product_id"),
        F.count(F.lit(1)).alias("copies"))


def normalize_blank_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells trimmed, blank tokens as null, rows with no value left dropped."""
    rows = Tables(spark, tables_dir).order_sheet_rows
    cols = business_columns(rows)
    cleaned = rows.select("_source", "_row", *[C.cell(c).alias(c) for c in cols])
    cleaned = cleaned.where(F.coalesce(*[F.col(c) for c in cols]).isNotNull())
    return cleaned.select("_source", "_row", "ref_name", "partner_code", "product_id",
                          "product_uom_qty", "note")


def _warehouse_names(tables: Tables) -> DataFrame:
    return (tables.setup_codes.where(F.col("kind") == "warehouse")
            .select(F.lower(C.strip_space("name")).alias("_wh")).distinct())


def validate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per sheet row, in a fixed order, without dropping any row."""
    t = Tables(spark, tables_dir)
    return _validated(t).select("_source", "_row", "errors")


def _validated(t: Tables) -> DataFrame:
    rows = t.order_sheet_rows.select("_source", "_row", "ref_name", "date_order",
                                     "product_uom_qty", "warehouse_id")
    filled = O.fill_down(O.distinct_rows(rows), {"_ref": C.cell("ref_name"),
                                                  "_date": C.cell("date_order")})
    wh = F.lower(C.cell("warehouse_id"))
    checked = filled.withColumn("_whk", wh).join(
        _warehouse_names(t).withColumn("_known", F.lit(True)),
        F.col("_whk") == F.col("_wh"), "left")
    qty = C.parse_number("product_uom_qty", thai_digits=False)
    return validate_rows(checked, [
        ("missing_key", F.col("_ref").isNull()),
        ("bad_date", C.parse_date(F.col("_date"), ("dmy",)).isNull()),
        ("bad_quantity", F.coalesce(qty <= 0, F.lit(True))),
        ("unknown_warehouse", F.col("_whk").isNotNull() & F.col("_known").isNull())])


def top_error_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the most validation errors."""
    checked = _validated(Tables(spark, tables_dir)).where(F.col("_ref").isNotNull())
    per_order = checked.groupBy(F.col("_ref").alias("order_name")).agg(
        F.sum(F.size("errors")).cast("long").alias("errors"))
    order = [F.col("errors").desc(), F.col("order_name").asc()]
    return O.take_ordered(per_order, order, k).select("rank", "order_name", "errors")


def choose_key_column(spark: SparkSession, tables_dir: str,
                      candidates=("ref_name", "client_order_ref", "partner_code")) -> DataFrame:
    """Per file, the candidate key column with the most non-blank cells (earliest wins ties)."""
    rows = Tables(spark, tables_dir).order_sheet_rows
    counts = rows.groupBy("_source").agg(*[
        F.count_if(C.cell(c).isNotNull()).alias(c) for c in candidates])
    scored = F.array(*[F.struct(F.col(c).alias("n"), F.lit(-i).alias("p"), F.lit(c).alias("c"))
                       for i, c in enumerate(candidates)])
    best = F.array_max(scored)
    return counts.select(
        "_source",
        F.when(best["n"] > 0, best["c"]).otherwise(F.lit("generated")).alias("key_column"),
        best["n"].cast("long").alias("filled"))


def profile_sheet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, sign, type, distinct and duplicate counts and numeric range per column."""
    rows = Tables(spark, tables_dir).order_sheet_rows
    return profile_columns(rows, business_columns(rows))


def price_profile_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max unit price per product code."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select("_source", "_row", "product_id",
                                                             "price_unit")
    d = O.distinct_rows(rows).select(C.code("product_id").alias("product"),
                                     C.parse_number("price_unit", thai_digits=False, dtype="double").alias("p"))
    d = d.where(F.col("product").isNotNull() & F.col("p").isNotNull())
    return d.groupBy("product").agg(
        F.count(F.lit(1)).alias("price_count"), F.avg("p").alias("mean_price"),
        F.min("p").alias("min_price"), F.max("p").alias("max_price"))


def late_sheet_files(spark: SparkSession, tables_dir: str, max_lag_days: int = 14) -> DataFrame:
    """Files whose earliest ISO order date is more than ``max_lag_days`` before arrival."""
    rows = Tables(spark, tables_dir).order_sheet_rows.select("_source", "received_at", "date_order")
    per_file = rows.groupBy("_source").agg(
        F.max("received_at").alias("received_at"),
        F.min(C.iso_date("date_order")).alias("earliest_date"))
    lag = F.datediff(F.to_date("received_at"), F.col("earliest_date"))
    return (per_file.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days)
            .select("_source", "received_at", "earliest_date", "lag_days"))


# --- stock sheets --------------------------------------------------------


def segment_stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group numbers that change with the transfer name cell, each blank its own group."""
    rows = Tables(spark, tables_dir).stock_sheet_rows.select("_source", "_row", "name")
    seg = O.segment_on_change(O.distinct_rows(rows), C.cell("name"))
    return seg.select("_source", "_row", "group_id")


def _stock_named(t: Tables, cols: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    rows = t.stock_sheet_rows.select("_source", "_row", "name", *cols)
    return O.fill_down(O.distinct_rows(rows), {"transfer_name": C.cell("name"),
                                                **{f"_f_{c}": C.cell(c) for c in extra}})


def fill_transfer_from_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank destination and operation type taken from the first non-blank row of the transfer."""
    named = _stock_named(Tables(spark, tables_dir), ["location_dest_id", "picking_type_id"])
    named = named.where(F.col("transfer_name").isNotNull())
    filled = O.fill_from_group(named, "transfer_name", {
        "location_dest_id": C.cell("location_dest_id"),
        "picking_type_id": C.cell("picking_type_id")})
    return filled.select("_source", "_row", "transfer_name", "location_dest_id", "picking_type_id")


def consolidate_stock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sums with weighted and mean price per transfer and product."""
    named = _stock_named(Tables(spark, tables_dir), ["product_id", "product_uom_qty", "price_unit"])
    d = named.select("transfer_name", C.cell("product_id").alias("product"), "_source", "_row",
                     C.parse_number("product_uom_qty", thai_digits=False).alias("qty"),
                     C.parse_number("price_unit", thai_digits=False).alias("price"))
    d = d.where(F.col("transfer_name").isNotNull() & F.col("product").isNotNull()
                & F.col("qty").isNotNull())
    out = consolidate_lines(d, ["transfer_name", "product"], "qty", "price")
    return out.select("transfer_name", "product", "qty", "weighted_price", "mean_price", "first_row")


def uniquify_transfer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of rows under one transfer name, renamed ``name-k`` when the name is taken."""
    named = _stock_named(Tables(spark, tables_dir), [])
    runs = O.sheet_runs(named, F.col("transfer_name"))
    return O.uniquify_names(runs).select("_source", "first_row", "name", "unique_name")


def take_ordered_trial(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` stock lines by name, date text and sequence for a trial run."""
    named = _stock_named(Tables(spark, tables_dir), ["scheduled_date", "sequence"])
    seq = F.when(C.cell("sequence").rlike(r"^[+-]?[0-9]+$"), C.cell("sequence").try_cast("int"))
    named = named.withColumn("_seq", seq)
    order = [F.col("transfer_name").asc_nulls_last(), F.col("scheduled_date").asc_nulls_last(),
             F.col("_seq").asc_nulls_last(), F.col("_source").asc(), F.col("_row").asc()]
    return O.take_ordered(named, order, n).select(
        "rank", "_source", "_row", F.col("transfer_name").alias("name"))


# --- journal and invoice sheets -------------------------------------------


def balance_journal_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit totals per journal document and whether they balance."""
    rows = Tables(spark, tables_dir).journal_sheet_rows.select(
        "_source", "_row", "document_number", "debit", "credit")
    d = O.fill_down(O.distinct_rows(rows), {"document_number": C.cell("document_number")})
    d = d.where(F.col("document_number").isNotNull())
    debit = F.coalesce(C.parse_number("debit", thai_digits=False), F.lit(0))
    credit = F.coalesce(C.parse_number("credit", thai_digits=False), F.lit(0))
    return balance_entries(d.withColumn("_d", debit).withColumn("_c", credit),
                           "document_number", "_d", "_c")


# --- reference SQL (DuckDB, tables registered as views under their names) ---

_ORDERS = Q.distinct_rows("order_sheet_rows")
_STOCK = Q.distinct_rows("stock_sheet_rows")

FILL_DOWN_HEADERS_SQL = f"""
SELECT _source, _row, {Q.filled('ref_name')} AS ref_name, {Q.filled('date_order')} AS date_order,
       {Q.filled('partner_code')} AS partner_code
FROM {_ORDERS}
"""

ORDER_LINE_GATES_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {_ORDERS}),
b AS (SELECT order_name, ({Q.cell('product_id')} IS NULL OR coalesce({Q.number('product_uom_qty')} <= 0, TRUE)) AS bad
      FROM k WHERE order_name IS NOT NULL)
SELECT order_name, CAST(count(*) FILTER (WHERE NOT bad) AS INT) AS good_lines,
       CAST(count(*) FILTER (WHERE bad) AS INT) AS bad_lines,
       CASE WHEN count(*) FILTER (WHERE NOT bad) > 0 THEN 'keep' ELSE 'reject' END AS drop_line_status,
       CASE WHEN count(*) FILTER (WHERE bad) > 0 THEN 'reject' ELSE 'keep' END AS reject_document_status
FROM b GROUP BY order_name
"""

ORDER_DOCUMENTS_SQL = f"""
WITH k AS (SELECT *, coalesce({Q.filled('ref_name')}, 'UNNAMED_' || _source || ':' || _row) AS order_name
           FROM {_ORDERS})
SELECT order_name,
       arg_min_null(date_order, (_source, _row)) AS date_order,
       arg_min_null(partner_code, (_source, _row)) AS partner_code,
       arg_min_null(warehouse_id, (_source, _row)) AS warehouse_id,
       list(product_id ORDER BY _source, _row) AS lines,
       list(DISTINCT _source ORDER BY _source) AS sources
FROM k GROUP BY order_name
"""

ORDER_LINE_NUMBERS_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {_ORDERS})
SELECT order_name, _source, _row,
       CAST(row_number() OVER (PARTITION BY order_name ORDER BY _source, _row) AS INT) AS sequence
FROM k WHERE order_name IS NOT NULL AND {Q.cell('product_id')} IS NOT NULL
"""

ORDER_PARTS_SQL = f"""
WITH k AS (SELECT *, {Q.filled('ref_name')} AS order_name FROM {_ORDERS}),
p AS (SELECT _source, _row, order_name,
             row_number() OVER (PARTITION BY order_name ORDER BY _source, _row) AS pos,
             count(*) OVER (PARTITION BY order_name) AS n
      FROM k WHERE order_name IS NOT NULL)
SELECT _source, _row, order_name,
       CASE WHEN n > 500 THEN order_name || '-' || CAST(CAST(ceil(pos / 500.0) AS BIGINT) AS VARCHAR)
            ELSE order_name END AS part_name
FROM p
"""

SHEET_ROW_COPIES_SQL = """
SELECT _source, _row, any_value(ref_name) AS ref_name, any_value(product_id) AS product_id,
       count(*) AS copies
FROM order_sheet_rows GROUP BY _source, _row
"""

BLANK_CELLS_SQL = f"""
SELECT _source, _row, {Q.cell('ref_name')} AS ref_name, {Q.cell('partner_code')} AS partner_code,
       {Q.cell('product_id')} AS product_id, {Q.cell('product_uom_qty')} AS product_uom_qty,
       {Q.cell('note')} AS note
FROM order_sheet_rows
WHERE coalesce({', '.join(Q.cell(c) for c in ('ref_name', 'date_order', 'commitment_date',
    'client_order_ref', 'old_code_partner', 'partner_code', 'partner_id', 'partner_shipping_id',
    'pricelist_id', 'warehouse_id', 'old_product_code', 'product_id', 'product_name',
    'product_uom_qty', 'price_unit', 'tax_id', 'user_id', 'team_id', 'discount_fixed', 'discount',
    'note', 'tags'))}) IS NOT NULL
"""

_VALIDATED = f"""
WITH f AS (SELECT *, {Q.filled('ref_name')} AS ref, {Q.filled('date_order')} AS d FROM {_ORDERS}),
wh AS (SELECT DISTINCT lower({Q.trim('name')}) AS w FROM setup_codes WHERE kind = 'warehouse'),
v AS (SELECT f.*, list_filter([
          CASE WHEN ref IS NULL THEN 'missing_key' END,
          CASE WHEN {Q.date('d', ('dmy',))} IS NULL THEN 'bad_date' END,
          CASE WHEN coalesce({Q.number('product_uom_qty', thai=False)} <= 0, TRUE) THEN 'bad_quantity' END,
          CASE WHEN {Q.cell('warehouse_id')} IS NOT NULL AND lower({Q.cell('warehouse_id')}) NOT IN (SELECT w FROM wh)
               THEN 'unknown_warehouse' END], lambda x: x IS NOT NULL) AS errors
      FROM f)
"""

ORDER_ROW_ERRORS_SQL = _VALIDATED + "SELECT _source, _row, errors FROM v"

TOP_ERROR_ORDERS_SQL = _VALIDATED + """
SELECT CAST(row_number() OVER (ORDER BY errors DESC, order_name) AS INT) AS rank, order_name, errors FROM (
  SELECT ref AS order_name, CAST(sum(len(errors)) AS BIGINT) AS errors FROM v
  WHERE ref IS NOT NULL GROUP BY ref) ORDER BY errors DESC, order_name LIMIT 10
"""

KEY_COLUMN_SQL = f"""
WITH c AS (SELECT _source, count({Q.cell('ref_name')}) AS a, count({Q.cell('client_order_ref')}) AS b,
                  count({Q.cell('partner_code')}) AS p
           FROM order_sheet_rows GROUP BY _source)
SELECT _source,
       CASE WHEN greatest(a, b, p) = 0 THEN 'generated' WHEN a >= b AND a >= p THEN 'ref_name'
            WHEN b >= p THEN 'client_order_ref' ELSE 'partner_code' END AS key_column,
       CAST(greatest(a, b, p) AS BIGINT) AS filled
FROM c
"""

PRICE_PROFILE_SQL = f"""
WITH d AS (SELECT {Q.code('product_id')} AS product, {Q.number('price_unit', 'DOUBLE', thai=False)} AS p FROM {_ORDERS})
SELECT product, count(*) AS price_count, avg(p) AS mean_price, min(p) AS min_price, max(p) AS max_price
FROM d WHERE product IS NOT NULL AND p IS NOT NULL GROUP BY product
"""

LATE_FILES_SQL = f"""
SELECT _source, received_at, earliest_date, lag_days FROM (
  SELECT _source, max(received_at) AS received_at, min({Q.iso_date('date_order')}) AS earliest_date,
         CAST(CAST(max(received_at) AS DATE) - min({Q.iso_date('date_order')}) AS INT) AS lag_days
  FROM order_sheet_rows GROUP BY _source) WHERE lag_days > 14
"""

STOCK_SEGMENTS_SQL = f"""
WITH s AS (SELECT _source, _row, {Q.cell('name')} AS n,
                  lag({Q.cell('name')}) OVER (PARTITION BY _source ORDER BY _row) AS p,
                  row_number() OVER (PARTITION BY _source ORDER BY _row) AS rn
           FROM {_STOCK})
SELECT _source, _row, CAST(1 + sum(CASE WHEN rn > 1 AND (n IS NULL OR p IS NULL OR n <> p) THEN 1 ELSE 0 END)
       OVER (PARTITION BY _source ORDER BY _row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS group_id
FROM s
"""

TRANSFER_GROUP_FILL_SQL = f"""
WITH k AS (SELECT *, {Q.filled('name')} AS transfer_name FROM {_STOCK}),
g AS (SELECT transfer_name,
             arg_min({Q.cell('location_dest_id')}, (_source, _row)) FILTER (WHERE {Q.cell('location_dest_id')} IS NOT NULL) AS l,
             arg_min({Q.cell('picking_type_id')}, (_source, _row)) FILTER (WHERE {Q.cell('picking_type_id')} IS NOT NULL) AS t
      FROM k WHERE transfer_name IS NOT NULL GROUP BY transfer_name)
SELECT _source, _row, k.transfer_name, coalesce({Q.cell('location_dest_id')}, g.l) AS location_dest_id,
       coalesce({Q.cell('picking_type_id')}, g.t) AS picking_type_id
FROM k JOIN g USING (transfer_name)
"""

STOCK_CONSOLIDATION_SQL = f"""
WITH k AS (SELECT *, {Q.filled('name')} AS transfer_name FROM {_STOCK}),
d AS (SELECT transfer_name, {Q.cell('product_id')} AS product, _source, _row,
             {Q.number('product_uom_qty', thai=False)} AS q, {Q.number('price_unit', thai=False)} AS p FROM k)
SELECT transfer_name, product, CAST(sum(q) AS DECIMAL(22,4)) AS qty,
       CASE WHEN sum(q) <> 0 THEN CAST(sum(q * coalesce(p, 0)) / sum(q) AS DOUBLE) END AS weighted_price,
       avg(CAST(p AS DOUBLE)) AS mean_price,
       arg_min(_source || ':' || _row, (_source, _row)) AS first_row
FROM d WHERE transfer_name IS NOT NULL AND product IS NOT NULL AND q IS NOT NULL
GROUP BY transfer_name, product
"""

TRIAL_LINES_SQL = f"""
WITH k AS (SELECT *, {Q.filled('name')} AS tn FROM {_STOCK})
SELECT CAST(row_number() OVER (ORDER BY tn COLLATE "C" NULLS LAST, scheduled_date COLLATE "C" NULLS LAST,
         CASE WHEN regexp_full_match({Q.cell('sequence')}, '[+-]?[0-9]+') THEN TRY_CAST({Q.cell('sequence')} AS INT) END NULLS LAST,
         _source, _row) AS INT) AS rank, _source, _row, tn AS name
FROM k ORDER BY rank LIMIT 100
"""

JOURNAL_BALANCES_SQL = f"""
WITH k AS (SELECT *, {Q.filled('document_number', within='_source')} AS doc FROM {Q.distinct_rows('journal_sheet_rows')})
SELECT doc AS document_number, CAST(sum(coalesce({Q.number('debit', thai=False)}, 0)) AS DECIMAL(22,4)) AS total_debit,
       CAST(sum(coalesce({Q.number('credit', thai=False)}, 0)) AS DECIMAL(22,4)) AS total_credit,
       round(sum(coalesce({Q.number('debit', thai=False)}, 0)) - sum(coalesce({Q.number('credit', thai=False)}, 0)), 2) = 0 AS balanced
FROM k WHERE doc IS NOT NULL GROUP BY doc
"""

_ORDER_CELLS = [f.name for f in SHEET_SCHEMAS["order_sheet_rows"].fields
                if f.name not in ("_source", "_row", "received_at")]

COLUMN_PROFILE_SQL = f"""
WITH s AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {Q.cell(c)} AS v FROM order_sheet_rows" for c in _ORDER_CELLS)}),
x AS (SELECT column_name, v, {Q.number('v', 'DOUBLE', thai=False)} AS x FROM s)
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE x = 0) AS zeros,
       count(*) FILTER (WHERE x < 0) AS negatives, count(*) FILTER (WHERE x > 0) AS positives,
       count(*) FILTER (WHERE v IS NOT NULL AND x IS NULL) AS non_numeric, count(DISTINCT v) AS distinct_values,
       count(v) - count(DISTINCT v) AS duplicates, min(x) AS min_value, max(x) AS max_value
FROM x GROUP BY column_name
"""
