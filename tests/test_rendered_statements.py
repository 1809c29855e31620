"""Statements rendered from known records, with the rows they must give written by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from tests import rendered
from tillroll.operators import reconcile, statements, validation
from tillroll.operators.warehouse import load_warehouse
from tillroll.plans import jobs
from tillroll.plans.ledger_store import merge_into_store, read_store
from tillroll.schemas import COMBINED_WAREHOUSE_COLUMNS

WEEK = dt.date(2024, 9, 23)
FIRST, SECOND = "acct_1/24.09.23 - JE Statement.pdf", "acct_1/24.09.30 - JE Statement.pdf"


def rows(ledger):
    return Counter((r.source_file, r.transaction_type, r.je_order_id, r.je_total, r.je_refund) for r in ledger.collect())


def test_ledger_rows(spark):
    text = rendered.statement(WEEK, [(6001, "9.98"), (6002, "40.70")], [
        (rendered.refund(6001), "2.50"), (rendered.refund(5999), "3.84"), (rendered.refund(6001), "1.25"), ("Sponsored placement\nfee", "25.00"),
    ])
    got = rows(jobs.build_ledger_of(rendered.docs(spark, {FIRST: text})))
    zero = D("0.00")
    assert got == Counter([
        (FIRST, "Order", 6001, D("9.98"), zero), (FIRST, "Order", 6002, D("40.70"), zero),
        (FIRST, "Refund", 6001, zero, D("-3.75")), (FIRST, "Refund", 5999, zero, D("-3.84")),
        (FIRST, "Commission", None, D("-12.00"), zero), (FIRST, "Marketing", None, D("-30.00"), zero),
    ])


def test_statement_with_thousands_of_refunds(spark):
    charges = [(rendered.refund(7000 + i % 2500), "1.00") for i in range(5000)]
    parsed = statements.parse_statements_text(rendered.docs(spark, {FIRST: rendered.statement(WEEK, [], charges)}))
    found = statements.refunds_by_order(parsed).collect()
    assert len(found) == 2500 and {(r.refund_sum, r.n_lines) for r in found} == {(D("2.00"), 2)}


def test_duplicates_and_payouts(spark):
    text = rendered.statement(WEEK, [(1, "1.00")], [], payout="7.25")
    docs = rendered.docs(spark, {FIRST: text, FIRST.replace(".pdf", " (1).pdf"): text, "acct_2/24.09.23 - JE Statement.pdf": text})
    parsed = statements.parse_statements_text(docs)
    assert [r[2] for r in validation.duplicate_statements(docs, parsed).collect()] == [2]
    due = {r.account: (r.n_statements, r.payout_due) for r in validation.payout_schedule(parsed).collect()}
    assert due == {"acct_1": (2, D("14.50")), "acct_2": (1, D("7.25"))}


def test_merge_replaces_whole_files(spark, out_dir):
    one = lambda monday, number: rendered.statement(monday, [(number, "5.00")], [])
    ledger = lambda files: jobs.build_ledger_of(rendered.docs(spark, files))
    path, later = f"{out_dir}/ledger", WEEK + dt.timedelta(days=7)
    merge_into_store(spark, ledger({FIRST: one(WEEK, 1), SECOND: one(later, 2)}), path)
    moved = {FIRST: one(later, 3)}
    merge_into_store(spark, ledger(moved), path)
    assert rows(read_store(spark, path)) == rows(ledger({**moved, SECOND: one(later, 2)}))
    emptied = rendered.docs(spark, {SECOND: ""})
    merge_into_store(spark, jobs.build_ledger_of(emptied), path, emptied)
    assert rows(read_store(spark, path)) == rows(ledger(moved))


def test_changed_inputs_and_date_range(spark, out_dir):
    both = {FIRST: rendered.statement(WEEK, [(1, "5.00")], []), SECOND: rendered.statement(WEEK + dt.timedelta(days=7), [(2, "6.00")], [])}
    for table in ("order_exports", "periods"):
        spark.range(1).write.parquet(f"{out_dir}/{table}.parquet")
    for files in (both, {SECOND: both[SECOND]}, both):
        rendered.docs(spark, files).write.mode("overwrite").parquet(f"{out_dir}/statement_docs.parquet")
        assert rows(jobs.parse_statements(spark, out_dir)) == rows(jobs.build_ledger_of(rendered.docs(spark, files)))
    for lo, hi, kept in (("2024-09-30", None, {SECOND}), (None, "2024-09-29", {FIRST}), ("2024-09-29", "2024-09-30", {FIRST, SECOND})):
        assert {r.source_file for r in jobs.parse_statements(spark, out_dir, lo, hi).collect()} == kept


def test_name_week_and_printed_period_must_both_be_in_range(spark):
    early = dt.date(2024, 9, 2)
    # The last file is named for a week three weeks after the one it prints.
    files = {FIRST: rendered.statement(WEEK, [(1, "5.00")], []), SECOND: rendered.statement(early, [(2, "6.00")], [])}
    docs = rendered.docs(spark, files)
    assert {r.source_file for r in jobs.build_ledger_of(docs, "2024-09-30", None).collect()} == set()
    assert {r.source_file for r in jobs.build_ledger_of(docs, "2024-09-01", "2024-09-29").collect()} == {FIRST}
    ledger = jobs.build_ledger_of(docs)
    periods = spark.createDataFrame([("p", early, WEEK, early, WEEK, WEEK + dt.timedelta(days=6))], "period_id string, acc_start date, acc_end date, stmt_start date, stmt_end date, stmt_auto_end date")
    orders = [(str(100 + i), str(i), "1", "2024-09-03", "5.00") for i in (1, 2, 3)]
    named = dict(zip(("gp_order_id", "mp_order_id", "order_completed", "created_at_day", "total_payment_with_tips_inc_vat"), range(5)))
    rows = [[order[named[c]] if c in named else None for c in COMBINED_WAREHOUSE_COLUMNS] for order in orders]
    warehouse = load_warehouse(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMBINED_WAREHOUSE_COLUMNS)))
    report = reconcile.reconcile_periods(ledger, warehouse, periods).where("transaction_type = 'Order'")
    assert {(r.mp_order_id, r.order_category) for r in report.collect()} == {(1, "Matched"), (2, "Missing in Statement"), (3, "Missing in Statement")}
    # On its own, the list of missing orders counts every statement of the period's weeks.
    assert [r.mp_order_id for r in reconcile.missing_in_statement(ledger, warehouse, periods).collect()] == [3]
