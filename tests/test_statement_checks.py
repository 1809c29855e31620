"""Per-statement totals, fee and refund rows, and checks against printed figures, each
recomputed in plain Python from the parsed lines and headers they are built from.

The parsed lines and headers have their own test against an independent model of the
statement grammar; here only the arithmetic and grouping on top of them is restated.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tests.reference_sql import bag
from tillroll.operators.periods import STATEMENT_FILES_SQL
from tillroll.plans import jobs

ZERO = Decimal("0.00")


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _with_period(spark, folder) -> dict:
    """source_file -> (statement_start, statement_end, payment_date) of statements with a period."""
    return {
        r["source_file"]: (r["statement_start"], r["statement_end"], r["payment_date"])
        for r in jobs.statement_headers(spark, folder).collect()
        if r["statement_start"] is not None
    }


def _lines(spark, folder, files) -> list:
    return [r for r in jobs.adjustment_lines(spark, folder).collect() if r["source_file"] in files]


def _totals(spark, folder):
    files = _with_period(spark, folder)
    commission = {f: ZERO for f in files}
    marketing = {f: ZERO for f in files}
    for r in _lines(spark, folder, files):
        wording = "commission" in (r["description"] or "").lower()
        if wording:
            commission[r["source_file"]] += r["amount"]
        if not wording and r["reason"] == "":
            marketing[r["source_file"]] += r["amount"]
    return files, commission, marketing


def _refund_groups(spark, folder):
    files = _with_period(spark, folder)
    groups = defaultdict(lambda: [ZERO, 0])
    for r in _lines(spark, folder, files):
        if r["outside_scope"] and r["order_number"]:
            g = groups[(r["source_file"], r["order_number"])]
            g[0] += r["amount"]
            g[1] += 1
    return files, groups


def test_commission_and_marketing_totals(spark, folder):
    _, commission, marketing = _totals(spark, folder)
    assert bag(_rows(jobs.commission_totals(spark, folder))) == bag(commission.items())
    assert bag(_rows(jobs.marketing_totals(spark, folder))) == bag(marketing.items())


def test_fee_rows(spark, folder):
    files, commission, marketing = _totals(spark, folder)
    want = []
    for kind, totals in (("Commission", commission), ("Marketing", marketing)):
        for name, total in totals.items():
            if total != 0:
                start, end, paid = files[name]
                fee = (-Decimal("1.20") * total).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                want.append((name, kind, None, start, kind, fee, ZERO, start, end, paid))
    assert bag(_rows(jobs.fee_rows(spark, folder))) == bag(want)


def test_refunds_by_order_and_refund_rows(spark, folder):
    files, groups = _refund_groups(spark, folder)
    want = [(f, n, s, c) for (f, n), (s, c) in groups.items()]
    assert bag(_rows(jobs.refunds_by_order(spark, folder))) == bag(want)
    rows = []
    for (name, number), (total, _) in groups.items():
        start, end, paid = files[name]
        rows.append((name, int(number), start, "Refund", ZERO, -total, "Refund", start, end, paid))
    assert bag(_rows(jobs.refund_rows(spark, folder))) == bag(rows)


def test_validate_order_totals(spark, folder):
    files = _with_period(spark, folder)
    headers = {r["source_file"]: r for r in jobs.statement_headers(spark, folder).collect()}
    counts = defaultdict(int)
    sales = defaultdict(lambda: ZERO)
    for r in jobs.order_lines(spark, folder).collect():
        counts[r["source_file"]] += 1
        sales[r["source_file"]] += r["je_total"] or ZERO
    want = []
    for name in files:
        h = headers[name]
        n, s = counts[name], sales[name]
        want.append((
            name,
            n,
            s,
            None if h["reported_order_count"] is None else n - h["reported_order_count"],
            None if h["reported_total_sales"] is None else s - h["reported_total_sales"],
        ))
    assert bag(_rows(jobs.validate_order_totals(spark, folder))) == bag(want)


def test_validate_refunds(spark, folder):
    files, groups = _refund_groups(spark, folder)
    outside = {f: ZERO for f in files}
    for r in _lines(spark, folder, files):
        if r["outside_scope"]:
            outside[r["source_file"]] += r["amount"]
    assigned = {f: ZERO for f in files}
    for (name, _), (total, _) in groups.items():
        assigned[name] += total
    want = [(f, outside[f], assigned[f], outside[f] - assigned[f]) for f in files]
    assert bag(_rows(jobs.validate_refunds(spark, folder))) == bag(want)


def test_validate_payout(spark, folder):
    files = _with_period(spark, folder)
    headers = {r["source_file"]: r for r in jobs.statement_headers(spark, folder).collect()}
    charges = {f: ZERO for f in files}
    for r in jobs.refund_rows(spark, folder).collect():
        charges[r["source_file"]] += r["je_refund"]
    for r in jobs.fee_rows(spark, folder).collect():
        charges[r["source_file"]] += r["je_total"]
    want = []
    for name in files:
        sales, receive = headers[name]["reported_total_sales"], headers[name]["reported_you_receive"]
        derived = None if sales is None else sales + charges[name]
        variance = None if derived is None or receive is None else derived - receive
        want.append((name, derived, receive, variance))
    assert bag(_rows(jobs.validate_payout(spark, folder))) == bag(want)


def test_late_statements(spark, folder):
    files = _with_period(spark, folder)
    days = 7
    want = []
    docs = spark.read.parquet(os.path.join(folder, "statement_docs.parquet"))
    for r in docs.select("source_file", "received_at").collect():
        if r["source_file"] not in files:
            continue
        end = files[r["source_file"]][1]
        due = dt.datetime.combine(end + dt.timedelta(days=1 + days), dt.time())
        if r["received_at"] > due:
            want.append((r["source_file"], end, r["received_at"], (r["received_at"].date() - end).days))
    assert bag(_rows(jobs.late_statements(spark, folder, days))) == bag(want)


def test_quarantine_statements(spark, folder):
    con = duckdb.connect()
    docs_path = os.path.join(folder, "statement_docs.parquet")
    con.execute(f"CREATE VIEW inbox_files AS SELECT source_file AS path FROM read_parquet('{docs_path}')")
    dated = {r[0] for r in con.execute(STATEMENT_FILES_SQL).fetchall()}
    periods = {r["source_file"] for r in jobs.statement_periods(spark, folder).collect()}
    with_orders = {r["source_file"] for r in jobs.order_lines(spark, folder).collect()}
    segments = {r["source_file"]: r["segment"] for r in jobs.adjustment_segments(spark, folder).collect()}
    headers = {r["source_file"]: r for r in jobs.statement_headers(spark, folder).collect()}
    want = []
    for r in spark.read.parquet(docs_path).collect():
        name, h = r["source_file"], headers[r["source_file"]]
        texts = list(r["pages"] or []) + [r["flow_text"] or ""]
        checks = [
            ("no date in name", name not in dated),
            ("no text", all(t.strip() == "" for t in texts)),
            ("no period", name not in periods),
            ("no order lines", name not in with_orders),
            ("no adjustments", segments[name] == ""),
            ("missing header figure", any(
                h[c] is None for c in ("reported_order_count", "reported_total_sales", "reported_you_receive")
            )),
        ]
        reason = next((why for why, failed in checks if failed), None)
        if reason:
            want.append((name, reason))
    assert bag(_rows(jobs.quarantine_statements(spark, folder))) == bag(want)


def test_load_ledger_window_and_failure(spark, small_dir):
    ledger = jobs.parse_statements(spark, small_dir)
    period = spark.read.parquet(os.path.join(small_dir, "periods.parquet")).where("period_id = '2025-10'").first()
    got = bag(_rows(jobs.load_ledger(spark, small_dir, "2025-10")))
    want = bag(_rows(ledger.where(
        (ledger.statement_start >= period["stmt_start"]) & (ledger.statement_start <= period["stmt_end"])
    )))
    assert got == want
    # A made-up period far past the data: its weeks are absent, so loading must fail and
    # name the weeks that exist.
    folder = tempfile.mkdtemp(prefix="tillroll-periods-")
    for name in ("statement_docs", "order_exports"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame(
        [("2031-01", dt.date(2031, 1, 1), dt.date(2031, 1, 31), dt.date(2030, 12, 30),
          dt.date(2031, 1, 27), dt.date(2031, 2, 2), dt.date(2031, 2, 3))],
        "period_id string, acc_start date, acc_end date, stmt_start date, stmt_end date, "
        "stmt_auto_end date, requested_on date",
    ).write.parquet(os.path.join(folder, "periods.parquet"))
    with pytest.raises(ValueError, match="available weeks run from"):
        jobs.load_ledger(spark, folder, "2031-01")


def test_run_counts(spark, folder):
    wh = jobs.load_warehouse(spark, folder)
    loaded, dated = wh.count(), wh.where("created_at_day IS NOT NULL").count()
    ledger_weeks = [r[0] for r in jobs.parse_statements(spark, folder).select("statement_start").collect()]

    def per_period(df):
        counts = defaultdict(int)
        for r in df.select("period_id").collect():
            counts[r[0]] += 1
        return counts

    window = per_period(jobs.completed_in_window(spark, folder))
    missing = per_period(jobs.missing_in_statement(spark, folder))
    accrued = per_period(jobs.accrual_orders(spark, folder))
    report = per_period(jobs.reconcile_periods(spark, folder))
    want = []
    for p in spark.read.parquet(os.path.join(folder, "periods.parquet")).collect():
        pid = p["period_id"]
        in_weeks = sum(1 for w in ledger_weeks if p["stmt_start"] <= w <= p["stmt_end"])
        want.append((pid, loaded, in_weeks, window[pid], missing[pid], accrued[pid], report[pid], dated))
    assert bag(_rows(jobs.run_counts(spark, folder))) == bag(want)
