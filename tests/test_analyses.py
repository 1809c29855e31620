"""Analysis jobs against brute-force recomputation from the rows they summarise.

Each analysis is a grouping over the output of a job that has its own independent test
(the statement model, the reconciliation model or reference SQL).  Here the grouping is
redone in plain pandas over those rows, on the small and on the odd-rows tables.
"""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tests.reference_sql import bag
from tillroll.operators.periods import STATEMENT_FILES_SQL
from tillroll.plans import jobs

CENT = Decimal("0.01")


def _dec(value) -> Decimal:
    return Decimal("0") if value is None or pd.isna(value) else Decimal(value)


def _sum(values) -> str:
    return str(sum((_dec(v) for v in values), Decimal("0")).quantize(CENT))


def _frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_missing_by_location(spark, folder):
    missing = _frame(jobs.missing_in_statement(spark, folder))
    want = [
        (pid, loc, len(g), _sum(g["je_total"]))
        for (pid, loc), g in missing.groupby(["period_id", "location_name"], dropna=False)
    ]
    want = [(p, None if pd.isna(loc) else loc, n, v) for p, loc, n, v in want]
    assert bag(_rows(jobs.missing_by_location(spark, folder))) == bag(want)


def test_accrual_totals(spark, folder):
    accrued = _frame(jobs.accrual_orders(spark, folder))
    ranges = {r["period_id"]: r for r in jobs.accrual_period(spark, folder).collect()}
    want = []
    for pid, r in ranges.items():
        rows = accrued[accrued["period_id"] == pid]
        want.append((pid, r["accrual_start"], r["accrual_end"], len(rows), _sum(rows["je_total"])))
    assert bag(_rows(jobs.accrual_totals(spark, folder))) == bag(want)


def test_variance_by_statement(spark, folder):
    report = _frame(jobs.reconcile_periods(spark, folder))
    orders = report[(report["transaction_type"] == "Order") & (report["order_category"] == "Matched")]
    want = [
        (
            pid,
            week,
            len(g),
            int((g["matched_amount"] == "Not Matched").sum()),
            _sum(g["amount_variance"]),
            _sum(abs(_dec(v)) for v in g["amount_variance"]),
        )
        for (pid, week), g in orders.groupby(["period_id", "statement_start"])
    ]
    assert bag(_rows(jobs.variance_by_statement(spark, folder))) == bag(want)


def test_top_variances_are_the_largest(spark, folder):
    report = _frame(jobs.reconcile_periods(spark, folder))
    bad = report[report["matched_amount"] == "Not Matched"]
    top = _frame(jobs.top_variances(spark, folder))
    for pid, g in bad.groupby("period_id"):
        got = top[top["period_id"] == pid].sort_values("rank")
        sizes = sorted((abs(_dec(v)) for v in g["amount_variance"]), reverse=True)
        assert list(got["rank"]) == list(range(1, min(100, len(g)) + 1))
        assert [abs(_dec(v)) for v in got["amount_variance"]] == sizes[: len(got)]
    assert set(top["period_id"]) == set(bad["period_id"])


def test_refund_reasons(spark, folder):
    lines = _frame(jobs.adjustment_lines(spark, folder))
    lines = lines[lines["statement_start"].notna()].copy()  # statements with a printed period
    lines["reason_key"] = [("" if r is None else str(r)).strip().lower() for r in lines["reason"]]
    want = []
    for reason, g in lines.groupby("reason_key"):
        numbers = {n for n in g["order_number"] if n is not None and not pd.isna(n) and str(n) != ""}
        want.append((reason, len(g), _sum(g["amount"]), len(numbers)))
    assert bag(_rows(jobs.refund_reasons(spark, folder))) == bag(want)


def test_commission_rate_by_statement(spark, folder):
    sales = {r["source_file"]: r["parsed_sales"] for r in jobs.validate_order_totals(spark, folder).collect()}
    commission = {r["source_file"]: r["commission"] for r in jobs.commission_totals(spark, folder).collect()}
    got = {r["source_file"]: r for r in jobs.commission_rate_by_statement(spark, folder).collect()}
    assert set(got) == set(commission)
    for name, row in got.items():
        assert row["sales"] == sales[name] and row["commission"] == commission[name]
        if sales[name] == 0:
            assert row["rate"] is None
        else:
            assert row["rate"] == pytest.approx(float(commission[name] / sales[name]))


def test_weekly_sales_comparison(spark, folder):
    ledger = _frame(jobs.parse_statements(spark, folder))
    orders = ledger[ledger["transaction_type"] == "Order"]
    statement = {w: _sum(g["je_total"]) for w, g in orders.groupby("statement_start")}
    wh = _frame(jobs.load_warehouse(spark, folder))
    done = wh[(wh["order_completed"] == 1) & wh["created_at_day"].notna()].copy()
    done["week"] = [d - pd.Timedelta(days=d.weekday()) for d in done["created_at_day"]]
    done["week"] = [w.date() if hasattr(w, "date") else w for w in done["week"]]
    warehouse = {w: _sum(g["total_payment_with_tips_inc_vat"]) for w, g in done.groupby("week")}
    want = []
    for week in set(statement) | set(warehouse):
        s, w = Decimal(statement.get(week, "0")), Decimal(warehouse.get(week, "0"))
        want.append((week, str(s), str(w), str(s - w)))
    assert bag(_rows(jobs.weekly_sales_comparison(spark, folder))) == bag(want)


def test_variance_quantiles_by_location(spark, folder):
    report = _frame(jobs.reconcile_periods(spark, folder))
    bad = report[(report["matched_amount"] == "Not Matched") & report["location_name"].notna()]
    got = {r["location_name"]: r for r in jobs.variance_quantiles_by_location(spark, folder).collect()}
    assert set(got) == set(bad["location_name"])
    for loc, g in bad.groupby("location_name"):
        values = sorted(float(v) for v in g["amount_variance"])
        n = len(values)
        assert got[loc]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            value = got[loc][col]
            # Rank of the returned value lies within 1% of n of the exact rank.
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (loc, col, value)


def test_orders_not_in_warehouse(spark, folder):
    matched = _frame(jobs.match_orders(spark, folder))
    missing = matched[~matched["in_warehouse"].astype(bool)]
    want = list(missing[["source_file", "je_order_id", "je_date", "je_total"]].itertuples(index=False, name=None))
    want = [(s, None if pd.isna(i) else i, d, t) for s, i, d, t in want]
    assert bag(_rows(jobs.orders_not_in_warehouse(spark, folder))) == bag(want)


def test_ledger_summary(spark, folder):
    ledger = _frame(jobs.parse_statements(spark, folder))
    # Statement files kept by name, by the same rule as the inbox listing.
    con = duckdb.connect()
    docs = os.path.join(folder, "statement_docs.parquet")
    con.execute(f"CREATE VIEW inbox_files AS SELECT source_file AS path FROM read_parquet('{docs}')")
    kept = len(con.execute(STATEMENT_FILES_SQL).fetchall())
    net, refund = _sum(ledger["je_total"]), _sum(ledger["je_refund"])
    want = [(
        kept,
        int((ledger["transaction_type"] == "Order").sum()),
        int((ledger["transaction_type"] == "Refund").sum()),
        net,
        refund,
        str((Decimal(net) + Decimal(refund)).quantize(CENT)),
    )]
    assert bag(_rows(jobs.ledger_summary(spark, folder))) == bag(want)
