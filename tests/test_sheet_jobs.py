import pytest

from ledgerloom.plans import sheets as S
from tests.compare import assert_same

CASES = [
    (S.fill_down_headers, S.FILL_DOWN_HEADERS_SQL),
    (S.gate_order_documents, S.ORDER_LINE_GATES_SQL),
    (S.assemble_order_documents, S.ORDER_DOCUMENTS_SQL),
    (S.number_order_lines, S.ORDER_LINE_NUMBERS_SQL),
    (S.split_large_documents, S.ORDER_PARTS_SQL),
    (S.dedupe_sheet_rows, S.SHEET_ROW_COPIES_SQL),
    (S.normalize_blank_cells, S.BLANK_CELLS_SQL),
    (S.validate_order_rows, S.ORDER_ROW_ERRORS_SQL),
    (S.top_error_documents, S.TOP_ERROR_ORDERS_SQL),
    (S.choose_key_column, S.KEY_COLUMN_SQL),
    (S.price_profile_by_product, S.PRICE_PROFILE_SQL),
    (S.late_sheet_files, S.LATE_FILES_SQL),
    (S.segment_stock_rows, S.STOCK_SEGMENTS_SQL),
    (S.fill_transfer_from_group, S.TRANSFER_GROUP_FILL_SQL),
    (S.consolidate_stock_lines, S.STOCK_CONSOLIDATION_SQL),
    (S.take_ordered_trial, S.TRIAL_LINES_SQL),
    (S.balance_journal_entries, S.JOURNAL_BALANCES_SQL),
    (S.profile_sheet_columns, S.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)
