import pytest

from ledgerloom.plans import resolution as R
from tests.compare import assert_same

CASES = [
    (R.resolve_partner_sales, R.PARTNER_SALES_TIERS_SQL),
    (R.resolve_product_sales, R.PRODUCT_SALES_TIERS_SQL),
    (R.resolve_journals, R.JOURNAL_TIERS_SQL),
    (R.resolve_partner_purchase, R.PARTNER_PURCHASE_TIERS_SQL),
    (R.resolve_product_purchase, R.PRODUCT_PURCHASE_TIERS_SQL),
    (R.resolve_product_opening, R.PRODUCT_OPENING_TIERS_SQL),
    (R.verify_partner_codes, R.PARTNER_CODES_FOUND_SQL),
    (R.resolve_partner_invoice, R.PARTNER_INVOICE_TIERS_SQL),
    (R.resolve_partner_journal, R.PARTNER_JOURNAL_TIERS_SQL),
    (R.resolve_product_stock, R.PRODUCT_STOCK_TIERS_SQL),
    (R.lookup_partner_by_code, R.PARTNER_BY_CODE_SQL),
    (R.match_partner_unique, R.UNIQUE_PARTNER_CODES_SQL),
    (R.match_products_any_key, R.PRODUCTS_ANY_KEY_SQL),
    (R.verify_product_codes, R.PRODUCT_CODES_FOUND_SQL),
    (R.partner_key_collisions, R.KEY_COLLISIONS_SQL),
    (R.match_tax_rate, R.TAX_RATE_MATCHES_SQL),
    (R.resolve_product_seller, R.PRODUCT_SELLERS_SQL),
    (R.resolve_accounts, R.ACCOUNT_CELLS_SQL),
    (R.resolve_warehouses, R.WAREHOUSE_CELLS_SQL),
    (R.resolve_locations, R.LOCATION_CELLS_SQL),
    (R.resolve_taxes_sales, R.SALES_TAXES_SQL),
    (R.resolve_order_tags, R.ORDER_TAGS_SQL),
    (R.match_product_variants, R.PRODUCT_VARIANTS_SQL),
    (R.resolve_pricelists, R.PRICELIST_CELLS_SQL),
    (R.suggest_partner_matches, R.PARTNER_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)
