"""Jobs against their DuckDB reference SQL on the small and the odd-rows tables."""

from __future__ import annotations

import pytest

from tests.reference_sql import bag, duckdb_rows
from tillroll.operators import adjustments, balances, fees, settlement, stores
from tillroll.operators import periods as P
from tillroll.operators import reconcile as R
from tillroll.operators import statements as S
from tillroll.operators import validation as V
from tillroll.operators import warehouse as W
from tillroll.plans import jobs

CASES = {
    "select_statement_files": (jobs.select_statement_files, P.STATEMENT_FILES_SQL),
    "filter_overlapping": (jobs.filter_overlapping, P.FILTER_OVERLAPPING_SQL),
    "statement_coverage": (jobs.statement_coverage, P.STATEMENT_COVERAGE_SQL),
    "align_statement_period": (jobs.align_statement_period, P.ALIGN_STATEMENT_PERIOD_SQL),
    "accrual_period": (jobs.accrual_period, P.ACCRUAL_PERIOD_SQL),
    "default_accounting_period": (jobs.default_accounting_period, P.DEFAULT_ACCOUNTING_PERIOD_SQL),
    "ledger_coverage": (jobs.ledger_coverage, P.LEDGER_COVERAGE_SQL),
    "statement_week_gaps": (jobs.statement_week_gaps, P.STATEMENT_WEEK_GAPS_SQL),
    "cast_order_ids": (jobs.cast_order_ids, W.CAST_ORDER_IDS_SQL),
    "normalize_dates": (jobs.normalize_dates, W.NORMALIZE_DATES_SQL),
    "combine_warehouse_exports": (jobs.combine_warehouse_exports, W.COMBINE_WAREHOUSE_EXPORTS_SQL),
    "adjustment_segments": (jobs.adjustment_segments, S.ADJUSTMENT_SEGMENTS_SQL),
    "statement_headers": (jobs.statement_headers, S.STATEMENT_HEADERS_SQL),
    "statement_periods": (jobs.statement_periods, S.STATEMENT_PERIODS_SQL),
    "order_lines": (jobs.order_lines, S.ORDER_LINES_SQL),
    "adjustment_amounts": (jobs.adjustment_amounts, S.ADJUSTMENT_AMOUNTS_SQL),
    "adjustment_descriptions": (jobs.adjustment_descriptions, S.ADJUSTMENT_DESCRIPTIONS_SQL),
    "adjustment_reasons": (jobs.adjustment_reasons, S.ADJUSTMENT_REASONS_SQL),
    "adjustment_lines": (jobs.adjustment_lines, S.ADJUSTMENT_LINES_SQL),
    "commission_totals": (jobs.commission_totals, S.COMMISSION_TOTALS_SQL),
    "marketing_totals": (jobs.marketing_totals, S.MARKETING_TOTALS_SQL),
    "fee_rows": (jobs.fee_rows, S.FEE_ROWS_SQL),
    "refunds_by_order": (jobs.refunds_by_order, S.REFUNDS_BY_ORDER_SQL),
    "refund_rows": (jobs.refund_rows, S.REFUND_ROWS_SQL),
    "validate_order_totals": (jobs.validate_order_totals, V.VALIDATE_ORDER_TOTALS_SQL),
    "validate_refunds": (jobs.validate_refunds, V.VALIDATE_REFUNDS_SQL),
    "validate_payout": (jobs.validate_payout, V.VALIDATE_PAYOUT_SQL),
    "validate_statements": (jobs.validate_statements, V.VALIDATE_STATEMENTS_SQL),
    "duplicate_statements": (jobs.duplicate_statements, V.DUPLICATE_STATEMENTS_SQL),
    "payout_schedule": (jobs.payout_schedule, V.PAYOUT_SCHEDULE_SQL),
    "parse_statements": (jobs.parse_statements, S.PARSE_STATEMENTS_SQL),
    "late_statements": (jobs.late_statements, jobs.LATE_STATEMENTS_SQL),
    "sort_ledger": (jobs.sort_ledger, jobs.SORT_LEDGER_SQL),
    "load_ledger": (jobs.load_ledger, jobs.LOAD_LEDGER_SQL),
    "run_counts": (jobs.run_counts, jobs.RUN_COUNTS_SQL),
    "top_variances": (jobs.top_variances, jobs.TOP_VARIANCES_SQL),
    "upsert_ledger": (jobs.upsert_ledger, jobs.UPSERT_LEDGER_SQL),
    "orders_not_in_warehouse": (jobs.orders_not_in_warehouse, jobs.ORDERS_NOT_IN_WAREHOUSE_SQL),
    "missing_by_location": (jobs.missing_by_location, jobs.MISSING_BY_LOCATION_SQL),
    "accrual_totals": (jobs.accrual_totals, jobs.ACCRUAL_TOTALS_SQL),
    "variance_by_statement": (jobs.variance_by_statement, jobs.VARIANCE_BY_STATEMENT_SQL),
    "refund_reasons": (jobs.refund_reasons, jobs.REFUND_REASONS_SQL),
    "commission_rate_by_statement": (jobs.commission_rate_by_statement, jobs.COMMISSION_RATE_BY_STATEMENT_SQL),
    "weekly_sales_comparison": (jobs.weekly_sales_comparison, jobs.WEEKLY_SALES_COMPARISON_SQL),
    "ledger_summary": (jobs.ledger_summary, jobs.LEDGER_SUMMARY_SQL),
    "quarantine_statements": (jobs.quarantine_statements, jobs.QUARANTINE_STATEMENTS_SQL),
    "duplicate_warehouse_orders": (jobs.duplicate_warehouse_orders, W.DUPLICATE_WAREHOUSE_ORDERS_SQL),
    "sort_warehouse": (jobs.sort_warehouse, W.SORT_WAREHOUSE_SQL),
    "normalize_column_names": (jobs.normalize_column_names, W.NORMALIZE_COLUMN_NAMES_SQL),
    "completed_in_window": (jobs.completed_in_window, R.COMPLETED_IN_WINDOW_SQL),
    "match_orders": (jobs.match_orders, R.MATCH_ORDERS_SQL),
    "match_refunds": (jobs.match_refunds, R.MATCH_REFUNDS_SQL),
    "categorize_ledger": (jobs.categorize_ledger, R.CATEGORIZE_LEDGER_SQL),
    "missing_in_statement": (jobs.missing_in_statement, R.MISSING_IN_STATEMENT_SQL),
    "accrual_orders": (jobs.accrual_orders, R.ACCRUAL_ORDERS_SQL),
    "amount_variance": (jobs.amount_variance, R.AMOUNT_VARIANCE_SQL),
    "reconcile_periods": (jobs.reconcile_periods, R.RECONCILE_PERIODS_SQL),
    "reconcile": (jobs.reconcile, R.RECONCILE_SQL),
    "sort_report": (jobs.sort_report, R.SORT_REPORT_SQL),
    "month_end_close": (jobs.month_end_close, R.MONTH_END_CLOSE_SQL),
    "allocate_fees": (jobs.allocate_fees, fees.ALLOCATE_FEES_SQL),
    "restate_ledger_weeks": (jobs.restate_ledger_weeks, jobs.RESTATE_LEDGER_WEEKS_SQL),
    "close_restatement": (jobs.close_restatement, settlement.CLOSE_RESTATEMENT_SQL),
    "open_item_settlement": (jobs.open_item_settlement, settlement.OPEN_ITEM_SETTLEMENT_SQL),
    "recover_order_ids": (jobs.recover_order_ids, stores.RECOVER_ORDER_IDS_SQL),
    "store_profit": (jobs.store_profit, stores.STORE_PROFIT_SQL),
    "accrual_provision": (jobs.accrual_provision, stores.ACCRUAL_PROVISION_SQL),
    "order_balances": (jobs.order_balances, balances.ORDER_BALANCES_SQL),
    "order_changes_after_close": (jobs.order_changes_after_close, balances.ORDER_CHANGES_AFTER_CLOSE_SQL),
    "explain_payout_variance": (jobs.explain_payout_variance, adjustments.EXPLAIN_PAYOUT_VARIANCE_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, small_dir, odd_dir, which, name):
    folder = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    got = bag(job(spark, folder).collect())
    want = bag(duckdb_rows(folder, sql))
    assert got == want, (sum((got - want).values()), sum((want - got).values()), list((got - want).items())[:3], list((want - got).items())[:3])
