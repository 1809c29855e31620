"""A hand-worked close: one invented statement and nine warehouse rows, text to report.

The statement text and warehouse rows are made up for this test.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tillroll.operators import reconcile as R
from tillroll.operators import statements as S
from tillroll.operators import warehouse as W
from tillroll.operators import validation as V
from tillroll.schemas import COMBINED_WAREHOUSE_COLUMNS

STATEMENT = """20 Oct 2025 - 26 Oct 2025
Number of orders 4
Total sales £1,265.50
You will receive £1,113.00
This will be paid on 29 Oct 2025
1 20/10/25 1001 Delivery £18.00 £20.00
2 21/10/25 1002 Delivery £1,200.00
3 22/10/25 1003 Collection £15.50
4 26/10/25 1004 Delivery £30.00
Commission to Just Eat
£100.00
Customer compensation for Missing Item query 1001
(Outside the scope of VAT)
£5.00
Order ID: 1001 - Partner Compensation Recook (Outside the scope of VAT)
£2.50
Restaurant Comp – Cancelled Order – 1005 (Outside the scope of VAT)
–
£11.00
Sponsored placement
fee
£30.00
Subtotal £126.50
"""

# gp_order_id, raw mp_order_id, created_at_day, order_completed, total with tips
WAREHOUSE = [
    ("1", "1001.0", "2025-10-20", "1", "20.00"),
    ("2", " 1002 ", "2025-10-21", "1", "1199.99"),
    ("4", "JE-1004", "2025-10-26", "0", "30.00"),
    ("5", "1005", "2025-10-23", "1", "11.00"),
    ("6", "1006", "2025-10-26", "1", "12.00"),
    ("7", "1007", "2025-10-27", "1", "9.00"),
    ("8", "1008", "2025-10-28", "0", "8.00"),
    ("9", "1009", "2025-11-01", "1", "7.00"),
    ("10", None, "2025-10-24", "1", "6.00"),
]

EXPECTED = {
    # (gp_order_id, mp_order_id, type, category, matched_amount, variance, je_total, je_refund)
    (1, 1001, "Order", "Matched", "Matched", "0.00", "20.00", "0.00"),
    (1, 1001, "Refund", "Matched", "Ignore", "0.00", "0.00", "-7.50"),
    (2, 1002, "Order", "Matched", "Not Matched", "0.01", "1200.00", "0.00"),
    (4, 1004, "Order", "Matched", "Matched", "0.00", "30.00", "0.00"),
    (5, 1005, "Refund", "Matched", "Ignore", "0.00", "0.00", "11.00"),
    (6, 1006, "Order", "Missing in Statement", "Matched", "0.00", "12.00", "0.00"),
    (7, 1007, "Order", "Accrual (Post-Statement)", "Matched", "0.00", "9.00", "0.00"),
    (10, None, "Order", "Missing in Statement", "Matched", "0.00", "6.00", "0.00"),
    (None, 1003, "Order", "Matched", "Not Matched", "15.50", "15.50", "0.00"),
    (None, None, "Commission", "Commission", "Ignore", "0.00", "-120.00", "0.00"),
    (None, None, "Marketing", "Marketing", "Ignore", "0.00", "-36.00", "0.00"),
}


def _docs(spark):
    return spark.createDataFrame(
        [("25.10.20 - JE Statement.pdf", [STATEMENT], STATEMENT, None)],
        "source_file string, pages array<string>, flow_text string, received_at timestamp",
    )


def _combined(spark, rows):
    data = []
    for gp, mp, day, done, total in rows:
        values = dict.fromkeys(COMBINED_WAREHOUSE_COLUMNS)
        values.update(
            gp_order_id=gp,
            mp_order_id=mp,
            created_at_day=day,
            order_completed=done,
            total_payment_with_tips_inc_vat=total,
            export_file="dwh_orders_2025_10.csv",
        )
        data.append(tuple(values[c] for c in COMBINED_WAREHOUSE_COLUMNS))
    schema = ", ".join(f"{c} string" for c in COMBINED_WAREHOUSE_COLUMNS)
    return W.combine_warehouse_exports(spark.createDataFrame(data, schema))


def _periods(spark):
    return spark.createDataFrame(
        [("2025-10", date(2025, 10, 1), date(2025, 10, 31), date(2025, 10, 20), date(2025, 10, 20), date(2025, 10, 26))],
        "period_id string, acc_start date, acc_end date, stmt_start date, stmt_end date, stmt_auto_end date",
    )


def _report(spark, warehouse_rows):
    parsed = S.parse_statements_text(_docs(spark))
    ledger = S.build_ledger(parsed)
    warehouse = W.load_warehouse(_combined(spark, warehouse_rows))
    return R.reconcile(ledger, warehouse, _periods(spark), "2025-10")


def _key(row):
    return (
        row["gp_order_id"],
        row["mp_order_id"],
        row["transaction_type"],
        row["order_category"],
        row["matched_amount"],
        str(row["amount_variance"]),
        str(row["je_total"]),
        str(row["je_refund"]),
    )


def test_golden_report(spark):
    rows = _report(spark, WAREHOUSE).collect()
    assert len(rows) == 11
    assert {_key(r) for r in rows} == EXPECTED


def test_golden_validation_is_clean(spark):
    parsed = S.parse_statements_text(_docs(spark))
    [check] = V.validate_statements(parsed).collect()
    assert check["order_count_variance"] == 0
    assert check["sales_variance"] == Decimal("0.00")
    assert check["unassigned_refunds"] == Decimal("0.00")
    assert check["payout_variance"] == Decimal("0.00")
    assert (check["n_descriptions"], check["n_amounts"]) == (5, 5)


def test_golden_adjustments(spark):
    parsed = S.parse_statements_text(_docs(spark))
    lines = S.adjustment_lines(parsed).orderBy("position").collect()
    assert [str(r["amount"]) for r in lines] == ["100.00", "5.00", "2.50", "-11.00", "30.00"]
    assert lines[3]["description"].endswith("(Outside the scope of VAT) –")
    assert [(r["reason"], r["order_number"]) for r in lines] == [
        ("", ""),
        ("Missing Item", "1001"),
        ("Partner Compensation Recook", "1001"),
        ("Restaurant Comp - Cancelled Order", "1005"),
        ("", ""),
    ]


@pytest.mark.parametrize("removed", ["6", "7", "10"])
def test_removing_a_missing_or_accrued_row_removes_one_report_row(spark, removed):
    kept = [r for r in WAREHOUSE if r[0] != removed]
    assert _report(spark, kept).count() == 10
