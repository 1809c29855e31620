"""Reconciliation against an independent statement of its rules.

The ledger is the parsed one, which has tests of its own, the warehouse is typed by the
reference SQL, and DuckDB reconciles them following the rules literally (accrued orders
are those in neither the period's ledger nor its missing list).
"""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from tests.reference_sql import bag, duckdb_rows
from tillroll.operators import warehouse as W
from tillroll.plans import jobs

RECONCILE_SQL = """
WITH px AS (
  SELECT *, CASE WHEN stmt_auto_end < acc_end THEN stmt_auto_end + 1 END AS a_s,
            CASE WHEN stmt_auto_end < acc_end THEN acc_end END AS a_e
  FROM periods
),
L AS (SELECT p.period_id, l.* FROM ledger l JOIN periods p ON l.statement_start BETWEEN p.stmt_start AND p.stmt_end),
ids AS (SELECT DISTINCT period_id, je_order_id AS id FROM L
        WHERE transaction_type IN ('Order', 'Refund') AND je_order_id IS NOT NULL),
cat AS (
  SELECT L.period_id, w.gp_order_id, coalesce(w.mp_order_id, L.je_order_id) AS mp_order_id,
         L.statement_start, L.transaction_type, 'Matched' AS order_category, L.je_total, L.je_refund,
         w.location_name, w.created_at_day,
         CASE WHEN L.transaction_type = 'Order' THEN w.total_payment_with_tips_inc_vat END AS wh_total
  FROM L LEFT JOIN wh w ON w.mp_order_id = L.je_order_id
  WHERE L.transaction_type IN ('Order', 'Refund')
  UNION ALL
  SELECT period_id, NULL, NULL, statement_start, transaction_type, transaction_type, je_total, je_refund,
         NULL, NULL, NULL
  FROM L WHERE transaction_type IN ('Commission', 'Marketing')
),
win AS (SELECT p.period_id, w.* FROM wh w JOIN periods p
        ON w.order_completed = 1 AND w.created_at_day BETWEEN p.stmt_start AND p.stmt_auto_end),
missing AS (SELECT * FROM win WHERE mp_order_id IS NULL OR NOT EXISTS
            (SELECT 1 FROM ids WHERE ids.period_id = win.period_id AND ids.id = win.mp_order_id)),
acc AS (SELECT p.period_id, w.* FROM wh w JOIN px p
        ON w.order_completed = 1 AND w.created_at_day BETWEEN p.a_s AND p.a_e),
accrued AS (SELECT * FROM acc WHERE mp_order_id IS NULL OR (
              NOT EXISTS (SELECT 1 FROM ids WHERE ids.period_id = acc.period_id AND ids.id = acc.mp_order_id)
              AND NOT EXISTS (SELECT 1 FROM missing m WHERE m.period_id = acc.period_id AND m.mp_order_id = acc.mp_order_id))),
rows AS (
  SELECT * FROM cat
  UNION ALL
  SELECT period_id, gp_order_id, mp_order_id, NULL, 'Order', 'Missing in Statement',
         total_payment_with_tips_inc_vat, 0, location_name, created_at_day, total_payment_with_tips_inc_vat
  FROM missing
  UNION ALL
  SELECT period_id, gp_order_id, mp_order_id, NULL, 'Order', 'Accrual (Post-Statement)',
         total_payment_with_tips_inc_vat, 0, location_name, created_at_day, total_payment_with_tips_inc_vat
  FROM accrued
)
SELECT period_id, gp_order_id, mp_order_id, statement_start, transaction_type, order_category,
       CASE WHEN transaction_type <> 'Order' THEN 'Ignore'
            WHEN round(coalesce(je_total, 0), 2) = round(coalesce(wh_total, 0), 2) THEN 'Matched'
            ELSE 'Not Matched' END AS matched_amount,
       CASE WHEN transaction_type = 'Order' AND round(coalesce(je_total, 0), 2) <> round(coalesce(wh_total, 0), 2)
            THEN round(coalesce(je_total, 0), 2) - round(coalesce(wh_total, 0), 2) ELSE 0 END AS amount_variance,
       je_total, je_refund, location_name, created_at_day
FROM rows
"""

@pytest.mark.parametrize("which", ["small", "odd"])
def test_reconcile_periods_matches_model(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    con = duckdb.connect()
    for name in ("order_exports", "periods"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    ledger = pd.DataFrame([r.asDict() for r in jobs.parse_statements(spark, folder).collect()])
    ledger["je_order_id"] = ledger["je_order_id"].astype("Int64")
    con.register("ledger_raw", ledger.astype({"je_total": str, "je_refund": str}))
    con.execute(
        "CREATE TABLE ledger AS SELECT je_order_id, je_date, order_type, CAST(je_total AS DECIMAL(18,2)) je_total, "
        "CAST(je_refund AS DECIMAL(18,2)) je_refund, transaction_type, source_file, statement_start, statement_end, "
        "payment_date FROM ledger_raw"
    )
    con.execute(f"CREATE TABLE wh AS {W.LOAD_WAREHOUSE_SQL}")
    want = bag(con.execute(RECONCILE_SQL).fetchall())
    got = bag(
        jobs.reconcile_periods(spark, folder)
        .select("period_id", "gp_order_id", "mp_order_id", "statement_start", "transaction_type",
                "order_category", "matched_amount", "amount_variance", "je_total", "je_refund",
                "location_name", "created_at_day")
        .collect()
    )
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_warehouse_equals_reference_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert bag(jobs.load_warehouse(spark, folder).collect()) == bag(duckdb_rows(folder, W.LOAD_WAREHOUSE_SQL))
