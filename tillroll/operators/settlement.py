"""What later statements do to a finished close: restated reports and settled open items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small, split_null_keys
from tillroll.operators.reconcile import RECONCILE_PERIODS_SQL, reconcile_rows, reconciled_sql
from tillroll.operators.statements import PARSE_STATEMENTS_SQL
from tillroll.schemas import ACCRUAL, MISSING_IN_STATEMENT, MONEY_SQL, ORDER

_GROUP = ["period_id", "order_category", "transaction_type"]


def _totals(report: DataFrame, when: str) -> DataFrame:
    """Rows and money of each group of a report."""
    money = F.coalesce("je_total", F.lit(0)) + F.coalesce("je_refund", F.lit(0))
    return report.groupBy(*_GROUP).agg(F.count("*").alias(f"rows_{when}"), F.sum(money).cast(MONEY_SQL).alias(f"total_{when}"))


def close_restatement(report: DataFrame, ledger: DataFrame, warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """How statements that arrived after a period was closed change its report.

    ``report`` is the report over all statements.  The one at the close sees only ledger rows received
    (``received_at``) before the end of the day the close was requested on.  One row per period, category
    and type found in either; unchanged ones stay in.
    """
    closed = periods.withColumn("known_until", F.date_add("requested_on", 1).cast("timestamp_ntz"))
    at_close = _totals(reconcile_rows(ledger, warehouse, closed), "at_close")
    both = at_close.join(_totals(report, "now"), _GROUP, "full_outer").fillna(0)
    columns = ["rows_at_close", "rows_now", "total_at_close", "total_now"]
    return both.select(*_GROUP, *columns, (F.col("total_now") - F.col("total_at_close")).cast(MONEY_SQL).alias("total_change"))


def open_item_settlement(report: DataFrame, ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Every order a report lists as missing or accrued, with what later statements paid for it.

    An item is settled by ``Order`` rows of its marketplace id in statement weeks after the period's last
    one; refunds settle nothing.  Ledger rows are added up per id and week before they meet the items, so
    an id with many rows costs no more than one with few.
    """
    items = report.where(F.col("order_category").isin(MISSING_IN_STATEMENT, ACCRUAL))
    items = items.select("period_id", "order_category", "gp_order_id", "mp_order_id", F.col("je_total").alias("expected_total"))
    known, unknown = split_null_keys(items, "mp_order_id")
    orders = ledger.where((F.col("transaction_type") == ORDER) & F.col("je_order_id").isNotNull())
    weeks = orders.groupBy(F.col("je_order_id").alias("mp_order_id"), "statement_start").agg(
        F.count("*").alias("n"), F.sum("je_total").alias("paid")
    )
    ends = broadcast_if_small(periods.select("period_id", "stmt_end"))
    later = known.select("period_id", "mp_order_id").distinct().join(ends, "period_id").join(weeks, "mp_order_id")
    settled = later.where("statement_start > stmt_end").groupBy("period_id", "mp_order_id").agg(
        F.sum("n").alias("n_lines"), F.sum("paid").cast(MONEY_SQL).alias("settled_total"), F.min("statement_start").alias("first_week")
    )
    found = known.join(settled, ["period_id", "mp_order_id"], "left").unionByName(unknown, allowMissingColumns=True)
    return found.select(
        "period_id", "order_category", "gp_order_id", "mp_order_id", "expected_total", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "settled_total", "first_week", (F.col("settled_total") - F.col("expected_total")).cast(MONEY_SQL).alias("difference"),
    )


# ------------------------------------------------------------------- reference SQL

_TOTALS_SQL = """SELECT period_id, order_category, transaction_type, count(*) AS n,
    sum(coalesce(je_total, 0) + coalesce(je_refund, 0)) AS total"""

# Each ledger row may only be paired with periods whose close came after its statement.
_KNOWN_AT_CLOSE = """ AND {row}.source_file IN (
    SELECT source_file FROM statement_docs d WHERE d.received_at < p.requested_on + INTERVAL 1 DAY)"""

CLOSE_RESTATEMENT_SQL = f"""
WITH now AS ({_TOTALS_SQL} FROM ({RECONCILE_PERIODS_SQL}) GROUP BY ALL),
closed AS ({_TOTALS_SQL} FROM ({reconciled_sql(PARSE_STATEMENTS_SQL, _KNOWN_AT_CLOSE)}) GROUP BY ALL)
SELECT period_id, order_category, transaction_type, coalesce(c.n, 0) AS rows_at_close, coalesce(n.n, 0) AS rows_now,
       CAST(coalesce(c.total, 0) AS DECIMAL(18,2)) AS total_at_close, CAST(coalesce(n.total, 0) AS DECIMAL(18,2)) AS total_now,
       CAST(coalesce(n.total, 0) - coalesce(c.total, 0) AS DECIMAL(18,2)) AS total_change
FROM closed c FULL JOIN now n USING (period_id, order_category, transaction_type)
"""

OPEN_ITEM_SETTLEMENT_SQL = f"""
WITH items AS (
  SELECT r.*, p.stmt_end, row_number() OVER () AS i FROM ({RECONCILE_PERIODS_SQL}) r JOIN periods p USING (period_id)
  WHERE order_category IN ('Missing in Statement', 'Accrual (Post-Statement)')
),
l AS (SELECT je_order_id, je_total AS paid, statement_start AS week FROM ({PARSE_STATEMENTS_SQL}) WHERE transaction_type = 'Order')
SELECT period_id, order_category, gp_order_id, mp_order_id, any_value(je_total) AS expected_total, count(l.week) AS n_lines,
       CAST(sum(l.paid) AS DECIMAL(18,2)) AS settled_total, min(l.week) AS first_week,
       CAST(sum(l.paid) - any_value(je_total) AS DECIMAL(18,2)) AS difference
FROM items LEFT JOIN l ON l.je_order_id = items.mp_order_id AND l.week > items.stmt_end
GROUP BY i, period_id, order_category, gp_order_id, mp_order_id
"""
