"""Orders across all statements and exports: what is still owed, and what changed after a close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_join_on_day, broadcast_if_small
from tillroll.operators.periods import accrual_period
from tillroll.operators.reconcile import completed_orders
from tillroll.operators.statements import PARSE_STATEMENTS_SQL, zero
from tillroll.operators.stores import RECOVER_ORDER_IDS_SQL, account_of
from tillroll.operators.warehouse import LATEST_WAREHOUSE_ORDERS_SQL, LOAD_WAREHOUSE_SQL, load_warehouse, version_order
from tillroll.schemas import MONEY_SQL, ORDER, REFUND


def distinct_statements(docs: DataFrame) -> DataFrame:
    """One file name for all files of an account with the same text."""
    text = F.struct("flow_text", "pages")
    return docs.groupBy(account_of(F.col("source_file")), F.sha2(F.to_json(text), 256)).agg(F.min("source_file").alias("source_file")).select("source_file")


def order_balances(latest: DataFrame, recovered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per marketplace order: what the warehouse expected, what statements paid and took back, what is owed.

    ``recovered`` gives ids to warehouse orders that lost theirs; those still without one are a row each.
    Both sides are added up per id before they meet.
    """
    found = recovered.select("gp_order_id", F.col("je_order_id").alias("found_id"))
    orders = latest.join(found, "gp_order_id", "left").withColumn("id", F.coalesce("mp_order_id", "found_id"))
    value = F.when(F.col("order_completed") == 1, F.col("total_payment_with_tips_inc_vat"))
    sums = [F.count("*").alias("n_orders"), F.coalesce(F.sum(value), zero()).alias("expected_total")]
    expected = orders.where("id is not null").groupBy("id").agg(*sums)
    alone = orders.where("id is null").select("id", F.lit(1).cast("long").alias("n_orders"), F.coalesce(value, zero()).alias("expected_total"))
    is_order = F.col("transaction_type") == ORDER
    paid = ledger.where(F.col("transaction_type").isin(ORDER, REFUND) & F.col("je_order_id").isNotNull()).groupBy(F.col("je_order_id").alias("id")).agg(
        F.sum("je_total").alias("paid_total"), F.sum("je_refund").alias("refund_total"), F.count_distinct(F.when(is_order, F.col("statement_start"))).alias("n_weeks")
    )
    rows = expected.join(paid, "id", "full_outer").unionByName(alone, allowMissingColumns=True)
    money = {c: F.coalesce(c, zero()).cast(MONEY_SQL) for c in ("expected_total", "paid_total", "refund_total")}
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_orders", "n_weeks")}
    return rows.withColumns({**money, **count}).select(
        F.col("id").alias("mp_order_id"), "n_orders", "expected_total", "paid_total", "refund_total", "n_weeks",
        (F.col("expected_total") - F.col("paid_total")).cast(MONEY_SQL).alias("owed"),
    )


def order_changes_after_close(combined: DataFrame, periods: DataFrame) -> DataFrame:
    """Warehouse orders whose value in a period differs between its close and now.

    At the close only versions updated before the end of the day ``requested_on`` are seen; those without a
    readable update time count as seen.  An order is worth its total if it is completed and was created
    between the first statement day and the end of the report, else nothing.  Only orders with a version
    that is worth something in a period are compared there.
    """
    rows = load_warehouse(combined, keep=("export_file", "dbt_updated_at")).where("gp_order_id is not null")
    ranges = periods.join(broadcast_if_small(accrual_period(periods)), "period_id")
    ranges = ranges.select("period_id", "stmt_start", "report_end", F.date_add("requested_on", 1).cast("timestamp").alias("closed"))
    worth = bounded_join_on_day(completed_orders(rows).select("gp_order_id", "created_at_day"), "created_at_day", ranges, "stmt_start", "report_end", ["period_id"])
    near = worth.select("period_id", "gp_order_id").distinct().join(broadcast_if_small(ranges), "period_id")
    updated = F.try_to_timestamp("dbt_updated_at", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    versions = rows.select("gp_order_id", version_order().alias("v"), updated.alias("updated")).distinct()
    seen = F.col("updated").isNull() | (F.col("updated") < F.col("closed"))
    states = near.join(versions, "gp_order_id").groupBy("period_id", "gp_order_id", "stmt_start", "report_end").agg(
        F.max(F.when(seen, F.col("v"))).alias("then"), F.max("v").alias("now")
    )

    def value(state: str) -> F.Column:
        counts = (F.col(f"{state}.order_completed") == 1) & F.col(f"{state}.created_at_day").between(F.col("stmt_start"), F.col("report_end"))
        return F.coalesce(F.when(counts, F.col(f"{state}.total_payment_with_tips_inc_vat")), zero())

    found = states.select(
        "period_id", "gp_order_id", "now.mp_order_id", F.col("then").isNotNull().alias("known_at_close"),
        value("then").alias("value_at_close"), value("now").alias("value_now"),
    )
    change = (F.col("value_now") - F.col("value_at_close")).cast(MONEY_SQL)
    return found.withColumn("change", change).where("change <> 0")


# ------------------------------------------------------------------- reference SQL

ORDER_BALANCES_SQL = f"""
WITH o AS (
  SELECT coalesce(mp_order_id, je_order_id) AS id, gp_order_id,
         CASE WHEN order_completed = 1 THEN coalesce(total_payment_with_tips_inc_vat, 0) ELSE 0 END AS v
  FROM ({LATEST_WAREHOUSE_ORDERS_SQL}) LEFT JOIN (SELECT gp_order_id, je_order_id FROM ({RECOVER_ORDER_IDS_SQL})) USING (gp_order_id)
),
w AS (SELECT id, count(*) AS n, sum(v) AS v FROM o GROUP BY id, CASE WHEN id IS NULL THEN gp_order_id END),
files AS (
  SELECT min(source_file) AS source_file FROM statement_docs WHERE source_file IN (SELECT source_file FROM ({PARSE_STATEMENTS_SQL}))
  GROUP BY regexp_extract(source_file, '^(.*)/[^/]*$', 1), pages, flow_text
),
l AS (
  SELECT je_order_id AS id, sum(je_total) AS paid, sum(je_refund) AS refunds, count(DISTINCT statement_start) FILTER (WHERE transaction_type = 'Order') AS weeks
  FROM ({PARSE_STATEMENTS_SQL}) JOIN files USING (source_file)
  WHERE transaction_type IN ('Order', 'Refund') AND je_order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(w.id, l.id) AS mp_order_id, coalesce(n, 0) AS n_orders, CAST(coalesce(v, 0) AS DECIMAL(18,2)) AS expected_total,
       CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid_total, CAST(coalesce(refunds, 0) AS DECIMAL(18,2)) AS refund_total,
       coalesce(weeks, 0) AS n_weeks, CAST(coalesce(v, 0) - coalesce(paid, 0) AS DECIMAL(18,2)) AS owed
FROM w FULL JOIN l ON w.id = l.id
"""

_VERSIONS_SQL = f"""
SELECT w.*, e.export_file, e.dbt_updated_at, try_strptime(e.dbt_updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated
FROM (SELECT *, row_number() OVER () AS i FROM ({LOAD_WAREHOUSE_SQL})) w
JOIN (SELECT export_file, dbt_updated_at, row_number() OVER () AS i FROM order_exports) e USING (i) WHERE w.gp_order_id IS NOT NULL
"""


def _state_sql(seen: str) -> str:
    """Each order's latest version per period among those ``seen``, with its value there."""
    return f"""
  SELECT period_id, gp_order_id, mp_order_id,
         CASE WHEN order_completed = 1 AND created_at_day BETWEEN stmt_start AND greatest(stmt_auto_end, acc_end)
              THEN coalesce(total_payment_with_tips_inc_vat, 0) ELSE 0 END AS v
  FROM versions, periods WHERE {seen}
  QUALIFY row_number() OVER (PARTITION BY period_id, gp_order_id ORDER BY updated DESC NULLS LAST, export_file DESC NULLS LAST,
    dbt_updated_at DESC NULLS LAST, mp_order_id DESC NULLS LAST, location_name DESC NULLS LAST, order_completed DESC NULLS LAST,
    created_at_day DESC NULLS LAST, total_payment_with_tips_inc_vat DESC NULLS LAST) = 1"""


ORDER_CHANGES_AFTER_CLOSE_SQL = f"""
WITH versions AS MATERIALIZED ({_VERSIONS_SQL}),
now AS ({_state_sql("true")}),
closed AS ({_state_sql("updated IS NULL OR updated < requested_on + INTERVAL 1 DAY")})
SELECT period_id, gp_order_id, now.mp_order_id, closed.period_id IS NOT NULL AS known_at_close,
       CAST(coalesce(closed.v, 0) AS DECIMAL(18,2)) AS value_at_close, CAST(now.v AS DECIMAL(18,2)) AS value_now,
       CAST(now.v - coalesce(closed.v, 0) AS DECIMAL(18,2)) AS change
FROM now LEFT JOIN closed USING (period_id, gp_order_id) WHERE now.v <> coalesce(closed.v, 0)
"""
