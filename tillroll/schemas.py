"""Column lists and types shared by the operators.

Money is ``DECIMAL(18,2)`` (pounds and pence, exact), counts are ``BIGINT``, order ids
are ``BIGINT`` once cleaned, and dates are ``DATE``.  Every schema is declared; nothing
is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

# Warehouse identity, status and date columns: the ones a refund row may carry.
WAREHOUSE_IDENTITY = [
    "mp_order_id",
    "gp_order_id",
    "gp_order_id_obfuscated",
    "location_name",
    "order_vendor",
    "vendor_group",
    "order_completed",
]
WAREHOUSE_DATES = [
    "created_at_day",
    "created_at_week",
    "created_at_month",
    "delivered_at_day",
    "delivered_at_week",
    "delivered_at_month",
    "ops_date_day",
    "ops_date_week",
    "ops_date_month",
]

# The 26 order measures, in report order.  Counts are whole numbers; the rest is money.
WAREHOUSE_MONEY_MEASURES_HEAD = [
    "post_promo_sales_inc_vat",
    "delivery_fee_inc_vat",
    "priority_fee_inc_vat",
    "small_order_fee_inc_vat",
    "mp_bag_fee_inc_vat",
    "total_payment_inc_vat",
    "tips_amount",
    "total_payment_with_tips_inc_vat",
    "post_promo_sales_exc_vat",
    "delivery_fee_exc_vat",
    "priority_fee_exc_vat",
    "small_order_fee_exc_vat",
    "mp_bag_fee_exc_vat",
    "total_revenue_exc_vat",
    "cost_of_goods_inc_vat",
    "cost_of_goods_exc_vat",
]
WAREHOUSE_COUNT_MEASURES = [
    "total_products",
    "item_quantity_count_0",
    "item_quantity_count_5",
    "item_quantity_count_20",
]
WAREHOUSE_MONEY_MEASURES_TAIL = [
    "total_price_exc_vat_0",
    "total_price_exc_vat_5",
    "total_price_exc_vat_20",
    "total_price_inc_vat_0",
    "total_price_inc_vat_5",
    "total_price_inc_vat_20",
]
WAREHOUSE_MEASURES = (
    WAREHOUSE_MONEY_MEASURES_HEAD + WAREHOUSE_COUNT_MEASURES + WAREHOUSE_MONEY_MEASURES_TAIL
)
WAREHOUSE_MONEY = WAREHOUSE_MONEY_MEASURES_HEAD + WAREHOUSE_MONEY_MEASURES_TAIL

# Columns of the raw monthly exports; older files lack some.
WAREHOUSE_EXPORT_COLUMNS = [
    "order_id",
    "id_obfuscated",
    "mp_order_id",
    "location_name",
    "order_vendor",
    "vendor_group",
    "order_completed",
    *WAREHOUSE_DATES,
    *WAREHOUSE_MEASURES,
    "ops_day",
    "total_inc_tips_local",
    "total",
    "dbt_updated_at",
    "mfc_name",
]

# The 42 warehouse columns reconciliation needs, in load order.
WAREHOUSE_COLUMNS = WAREHOUSE_IDENTITY + WAREHOUSE_DATES + WAREHOUSE_MEASURES

WAREHOUSE_TYPES: dict[str, str] = {
    "mp_order_id": "bigint",
    "gp_order_id": "bigint",
    "gp_order_id_obfuscated": "string",
    "location_name": "string",
    "order_vendor": "string",
    "vendor_group": "string",
    "order_completed": "int",
    **{c: "date" for c in WAREHOUSE_DATES},
    **{c: MONEY_SQL for c in WAREHOUSE_MONEY},
    **{c: "bigint" for c in WAREHOUSE_COUNT_MEASURES},
}

# The ledger ("order level detail"): one row per order line, refunded order or fee kind.
LEDGER_COLUMNS = [
    "je_order_id",
    "je_date",
    "order_type",
    "je_total",
    "je_refund",
    "transaction_type",
    "source_file",
    "statement_start",
    "statement_end",
    "payment_date",
]
LEDGER_SCHEMA = (
    "je_order_id bigint, je_date date, order_type string, je_total decimal(18,2), "
    "je_refund decimal(18,2), transaction_type string, source_file string, "
    "statement_start date, statement_end date, payment_date date"
)

# Transaction types of ledger rows.
ORDER = "Order"
REFUND = "Refund"
COMMISSION = "Commission"
MARKETING = "Marketing"

# Report categories and amount labels.
MATCHED = "Matched"
NOT_MATCHED = "Not Matched"
IGNORE = "Ignore"
MISSING_IN_STATEMENT = "Missing in Statement"
ACCRUAL = "Accrual (Post-Statement)"

# Report identity columns, then the 26 measures: 43 columns in report order.
REPORT_IDENTITY = [
    "gp_order_id",
    "gp_order_id_obfuscated",
    "mp_order_id",
    "statement_start",
    "transaction_type",
    "order_category",
    "matched_amount",
    "amount_variance",
    "je_total",
    "je_refund",
    "location_name",
    "order_vendor",
    "vendor_group",
    "order_completed",
    "created_at_day",
    "created_at_week",
    "created_at_month",
]
REPORT_COLUMNS = REPORT_IDENTITY + WAREHOUSE_MEASURES

# The combined warehouse table (all text), in the order the exports carry the columns.
COMBINED_WAREHOUSE_COLUMNS = (
    ["gp_order_id", "gp_order_id_obfuscated", "mp_order_id", "location_name", "order_vendor",
     "vendor_group", "order_completed"]
    + WAREHOUSE_DATES
    + WAREHOUSE_MEASURES
    + ["gp_date", "total_excl_bag_fee", "total_incl_bag_fee", "dbt_updated_at", "export_file"]
)
