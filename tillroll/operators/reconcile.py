"""Reconciliation: ledger against warehouse, per accounting period.

Plan, per period table (many periods in one job):

1. Categorise the whole ledger once: ``Order`` and ``Refund`` rows are joined to the
   warehouse on marketplace order id, fee rows pass through.  The join is an inner join
   plus an anti join against the *distinct* warehouse ids rather than one left outer
   join, so that adaptive skew handling may split a hot id on either side; null ids
   never reach a shuffle.
2. Attach each categorised row to every period whose statement weeks hold its
   ``statement_start`` (an equi-join on the day against a small, size-checked period-day
   table).
3. Completed warehouse orders are attached the same way to the days of each period's
   statement window and accrual range; anti joins of ``(period_id, order id)`` against
   the period's ledger ids (and window ids) tell the missing and accrued orders, whose
   warehouse rows are then joined by order id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.operators.joins import bounded_join_on_day, split_null_keys
from tillroll.operators.periods import with_accrual_range
from tillroll.operators.statements import PARSE_STATEMENTS_SQL, statement_files_sql, with_name_week
from tillroll.operators.warehouse import LOAD_WAREHOUSE_SQL
from tillroll.schemas import (
    ACCRUAL,
    COMMISSION,
    IGNORE,
    LEDGER_COLUMNS,
    MARKETING,
    MATCHED,
    MISSING_IN_STATEMENT,
    MONEY_SQL,
    NOT_MATCHED,
    ORDER,
    REFUND,
    REPORT_COLUMNS,
    REPORT_IDENTITY,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_DATES,
    WAREHOUSE_IDENTITY,
    WAREHOUSE_MEASURES,
    WAREHOUSE_TYPES,
)

REFUND_WAREHOUSE_COLUMNS = WAREHOUSE_IDENTITY + WAREHOUSE_DATES
_LEDGER_TYPES = {
    "je_order_id": "bigint",
    "je_date": "date",
    "order_type": "string",
    "je_total": MONEY_SQL,
    "je_refund": MONEY_SQL,
    "transaction_type": "string",
    "source_file": "string",
    "statement_start": "date",
    "statement_end": "date",
    "payment_date": "date",
}


def _null_columns(columns: list[str], types: dict[str, str]) -> list[Column]:
    return [F.lit(None).cast(types[c]).alias(c) for c in columns]


def _ledger_columns(ledger: DataFrame) -> list[str]:
    """The ledger's columns; the week its file name gives and the time its statement arrived are
    carried where they are given."""
    return LEDGER_COLUMNS + [c for c in ("week_start", "week_end", "received_at") if c in ledger.columns]


def _match(ledger_rows: DataFrame, warehouse: DataFrame, wh_columns: list[str]) -> DataFrame:
    """Ledger rows × warehouse rows sharing the order id, plus unmatched ledger rows
    (warehouse columns null).  Output: ledger columns, ``wh_columns``, ``in_warehouse``."""
    columns = _ledger_columns(ledger_rows)
    keyed, unkeyed = split_null_keys(ledger_rows, "je_order_id")
    wh = warehouse.select(*wh_columns).where(F.col("mp_order_id").isNotNull())
    matched = keyed.join(wh, keyed["je_order_id"] == wh["mp_order_id"], "inner").select(
        *columns, *wh_columns, F.lit(True).alias("in_warehouse")
    )
    known_ids = wh.select(F.col("mp_order_id").alias("__id")).distinct()
    unmatched = (
        keyed.join(known_ids, keyed["je_order_id"] == known_ids["__id"], "left_anti")
        .unionByName(unkeyed)
        .select(*columns, *_null_columns(wh_columns, WAREHOUSE_TYPES), F.lit(False).alias("in_warehouse"))
    )
    return matched.unionByName(unmatched)


def match_orders(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every ``Order`` ledger row joined to all warehouse rows of its id (no date or
    completion filter); category ``Matched`` whether or not a partner exists."""
    orders = ledger.where(F.col("transaction_type") == ORDER)
    return _match(orders, warehouse, WAREHOUSE_COLUMNS).select(
        *LEDGER_COLUMNS, *WAREHOUSE_COLUMNS, F.lit(MATCHED).alias("order_category"), "in_warehouse"
    )


def match_refunds(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every ``Refund`` ledger row joined to warehouse identity, status and date columns
    only, so revenue measures are never counted twice."""
    refunds = ledger.where(F.col("transaction_type") == REFUND)
    return _match(refunds, warehouse, REFUND_WAREHOUSE_COLUMNS).select(
        *LEDGER_COLUMNS, *REFUND_WAREHOUSE_COLUMNS, F.lit(MATCHED).alias("order_category"), "in_warehouse"
    )


def categorize_ledger(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Matched orders, matched refunds and unjoined fee rows; other types are dropped.

    Orders and refunds share one join (refund rows have the 26 measures nulled after
    it), so the warehouse is shuffled once.
    """
    joinable = ledger.where(F.col("transaction_type").isin(ORDER, REFUND))
    joined = _match(joinable, warehouse, WAREHOUSE_COLUMNS)
    is_refund = F.col("transaction_type") == REFUND
    columns = _ledger_columns(ledger)
    joined = joined.select(
        *columns,
        *WAREHOUSE_IDENTITY,
        *WAREHOUSE_DATES,
        *[
            F.when(~is_refund, F.col(c)).cast(WAREHOUSE_TYPES[c]).alias(c)
            for c in WAREHOUSE_MEASURES
        ],
        F.lit(MATCHED).alias("order_category"),
        "in_warehouse",
    )
    fees = ledger.where(F.col("transaction_type").isin(COMMISSION, MARKETING)).select(
        *columns,
        *_null_columns(WAREHOUSE_COLUMNS, WAREHOUSE_TYPES),
        F.col("transaction_type").alias("order_category"),
        F.lit(False).alias("in_warehouse"),
    )
    return joined.unionByName(fees)


def completed_orders(warehouse: DataFrame) -> DataFrame:
    return warehouse.where((F.col("order_completed") == 1) & F.col("created_at_day").isNotNull())


def completed_in_window(warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, completed orders created in ``[stmt_start, stmt_auto_end]``."""
    return bounded_join_on_day(
        completed_orders(warehouse), "created_at_day", periods, "stmt_start", "stmt_auto_end", ["period_id"]
    ).select("period_id", *WAREHOUSE_COLUMNS)


def period_ledger(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Ledger rows (any shape holding ``statement_start``) paired with every period whose
    ``[stmt_start, stmt_end]`` holds their ``statement_start``.  Only weeks inside the
    periods' overall span are read, which prunes a ledger stored by statement week."""
    return bounded_join_on_day(ledger, "statement_start", periods, "stmt_start", "stmt_end", ["period_id"])


def reported_ledger(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """``period_ledger`` as a reconciliation report reads it.

    A statement whose file name gives a week outside the period's range is left out, whatever
    its printed period.  Where ``periods`` have ``known_until``, so is a statement that was received
    (``received_at``) at that time or later.  A ledger that holds the weeks of its file names
    (``week_start``, ``week_end``) is taken as it is.  Otherwise the names are read before the rows
    meet the periods, so a row in many periods costs no more than one in a single period.
    """
    limits = periods.withColumns({"__lo": F.col("stmt_start"), "__hi": F.col("stmt_end")})
    keep = ["period_id", "__lo", "__hi"] + [c for c in ("known_until",) if c in periods.columns]
    named = ledger if "week_start" in ledger.columns else with_name_week(ledger, "source_file")
    rows = bounded_join_on_day(named, "statement_start", limits, "stmt_start", "stmt_end", keep)
    rows = rows.where("week_start <= __hi and week_end >= __lo")
    if "known_until" in keep:
        rows = rows.where(F.col("received_at") < F.col("known_until"))
    return rows.drop("week_start", "week_end", "received_at", *keep[1:])


def _ledger_ids(rows: DataFrame) -> DataFrame:
    """Distinct ``(period_id, id)`` of order and refund rows paired with periods."""
    named = rows.where(F.col("transaction_type").isin(ORDER, REFUND) & F.col("je_order_id").isNotNull())
    return named.select("period_id", F.col("je_order_id").alias("__id")).distinct()


def _as_report_rows(rows: DataFrame, category: Column) -> DataFrame:
    """Warehouse rows shaped as ledger ``Order`` rows of the given category."""
    return rows.select(
        "period_id",
        *WAREHOUSE_COLUMNS,
        F.col("mp_order_id").alias("je_order_id"),
        F.lit(None).cast("date").alias("je_date"),
        F.lit(None).cast("string").alias("order_type"),
        F.col("total_payment_with_tips_inc_vat").alias("je_total"),
        F.lit(0).cast(MONEY_SQL).alias("je_refund"),
        F.lit(ORDER).alias("transaction_type"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("date").alias("statement_start"),
        F.lit(None).cast("date").alias("statement_end"),
        F.lit(None).cast("date").alias("payment_date"),
        category.alias("order_category"),
    )


def _order_ranges(periods: DataFrame) -> DataFrame:
    """Each period's statement window and accrual range (the two never overlap), by the category
    that its open orders get."""
    window = F.struct(F.col("stmt_start").alias("s"), F.col("stmt_auto_end").alias("e"), F.lit(MISSING_IN_STATEMENT).alias("kind"))
    accrual = F.struct(F.col("accrual_start").alias("s"), F.col("accrual_end").alias("e"), F.lit(ACCRUAL).alias("kind"))
    return with_accrual_range(periods).select("period_id", F.inline(F.array(window, accrual)))


def open_orders(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame, pair: Callable = period_ledger) -> DataFrame:
    """Missing and accrued orders of every period, against the ledger rows that ``pair`` gives the period.

    An accrued order is in neither the period's ledger nor its missing list; since the missing ids are
    the window ids not in the ledger, that is: in neither the ledger nor the window.  Orders are compared
    by period and id alone, so their many other columns are shuffled once and not for every period.
    """
    ranges = _order_ranges(periods)

    def by_period(rows: DataFrame) -> DataFrame:
        return bounded_join_on_day(rows, "created_at_day", ranges, "s", "e", ["period_id", "kind"])

    key = ["period_id", "__id"]
    keyed, unkeyed = split_null_keys(completed_orders(warehouse).select(*WAREHOUSE_COLUMNS), "mp_order_id")
    ids = by_period(keyed.select("created_at_day", F.col("mp_order_id").alias("__id")))
    window, accrual = (ids.where(F.col("kind") == kind).select(*key).distinct() for kind in (MISSING_IN_STATEMENT, ACCRUAL))
    billed = _ledger_ids(pair(ledger, periods))
    missing = window.join(billed, key, "left_anti").withColumn("__kind", F.lit(MISSING_IN_STATEMENT))
    accrued = accrual.join(billed, key, "left_anti").join(window, key, "left_anti").withColumn("__kind", F.lit(ACCRUAL))
    found = missing.unionByName(accrued).withColumnRenamed("period_id", "__pid")
    # Of several rows with one id, only those whose own day lies in the range are open there.
    rows = by_period(keyed.join(found, F.col("mp_order_id") == F.col("__id"))).where(
        F.col("period_id").eqNullSafe(F.col("__pid")) & (F.col("kind") == F.col("__kind"))
    )
    return _as_report_rows(rows.drop("__pid", "__id", "__kind").unionByName(by_period(unkeyed)), F.col("kind"))


def missing_in_statement(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    return open_orders(ledger, warehouse, periods).where(F.col("order_category") == MISSING_IN_STATEMENT)


def accrual_orders(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    return open_orders(ledger, warehouse, periods).where(F.col("order_category") == ACCRUAL)


def amount_variance(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Label rows ``Matched`` / ``Not Matched`` / ``Ignore`` and add the variance.

    For ``Order`` rows both totals are rounded to pence with nulls as 0; they match when
    they differ by no more than ``tolerance`` (0: to the penny).  The variance is
    statement minus warehouse.  Other rows are ``Ignore`` with variance 0.
    """
    statement = round_money(F.coalesce(F.col("je_total"), F.lit(0)))
    warehouse = round_money(F.coalesce(F.col("total_payment_with_tips_inc_vat"), F.lit(0)))
    difference = (statement - warehouse).cast(MONEY_SQL)
    is_order = F.col("transaction_type") == ORDER
    matched = F.abs(difference) <= F.lit(str(tolerance)).cast("decimal(20,4)")
    return df.withColumns(
        {
            "matched_amount": F.when(~is_order, F.lit(IGNORE))
            .when(matched, F.lit(MATCHED))
            .otherwise(F.lit(NOT_MATCHED)),
            "amount_variance": F.when(is_order & ~matched, difference).otherwise(F.lit(0).cast(MONEY_SQL)),
        }
    )


def reconcile_rows(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """Wide reconciled rows of every period (before the report projection): categorised
    ledger rows of the period's weeks, then missing, then accrued orders, with
    ``mp_order_id`` back-filled from ``je_order_id`` and amounts compared."""
    categorised = reported_ledger(categorize_ledger(ledger, warehouse), periods).drop("in_warehouse")
    rows = categorised.unionByName(open_orders(ledger, warehouse, periods, reported_ledger))
    rows = rows.withColumn("mp_order_id", F.coalesce("mp_order_id", "je_order_id"))
    return amount_variance(rows)


def reconcile_periods(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """The reconciliation report of every period: ``period_id`` and the 43 report columns."""
    return reconcile_rows(ledger, warehouse, periods).select("period_id", *REPORT_COLUMNS)


def reconcile(ledger: DataFrame, warehouse: DataFrame, periods: DataFrame, period_id: str) -> DataFrame:
    """The report of one period, without ``period_id``."""
    one = periods.where(F.col("period_id") == period_id)
    return reconcile_periods(ledger, warehouse, one).drop("period_id")


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the jobs above return; the tests compare each job with its statement.

COMPLETED_IN_WINDOW_SQL = f"""
WITH wh AS ({LOAD_WAREHOUSE_SQL})
SELECT p.period_id, wh.*
FROM wh JOIN periods p
  ON wh.order_completed = 1 AND wh.created_at_day BETWEEN p.stmt_start AND p.stmt_auto_end
"""


def _sql_cols(prefix: str, columns: list[str]) -> str:
    return ", ".join(f"{prefix}.{c}" for c in columns)


def _sql_nulls(columns: list[str]) -> str:
    return ", ".join(f"CAST(NULL AS {WAREHOUSE_TYPES[c]}) AS {c}" for c in columns)


# Bodies below read the relations ``ledger`` (parsed statements), ``wh`` (typed warehouse)
# and ``periods``; the constants wrap them with the inputs of the named query.
_INPUTS_SQL = f"ledger AS ({PARSE_STATEMENTS_SQL}), wh AS ({LOAD_WAREHOUSE_SQL})"

_MATCH_ORDERS_BODY = f"""
SELECT {_sql_cols("l", LEDGER_COLUMNS)}, {_sql_cols("w", WAREHOUSE_COLUMNS)},
       'Matched' AS order_category, w.mp_order_id IS NOT NULL AS in_warehouse
FROM ledger l LEFT JOIN wh w ON w.mp_order_id = l.je_order_id
WHERE l.transaction_type = 'Order'
"""

_MATCH_REFUNDS_BODY = f"""
SELECT {_sql_cols("l", LEDGER_COLUMNS)}, {_sql_cols("w", REFUND_WAREHOUSE_COLUMNS)},
       'Matched' AS order_category, w.mp_order_id IS NOT NULL AS in_warehouse
FROM ledger l LEFT JOIN wh w ON w.mp_order_id = l.je_order_id
WHERE l.transaction_type = 'Refund'
"""

_CATEGORIZE_BODY = f"""
SELECT * FROM ({_MATCH_ORDERS_BODY})
UNION ALL
SELECT {", ".join(LEDGER_COLUMNS + REFUND_WAREHOUSE_COLUMNS)}, {_sql_nulls(WAREHOUSE_MEASURES)},
       order_category, in_warehouse
FROM ({_MATCH_REFUNDS_BODY})
UNION ALL
SELECT {_sql_cols("l", LEDGER_COLUMNS)}, {_sql_nulls(WAREHOUSE_COLUMNS)},
       l.transaction_type AS order_category, false AS in_warehouse
FROM ledger l WHERE l.transaction_type IN ('Commission', 'Marketing')
"""

MATCH_ORDERS_SQL = f"WITH {_INPUTS_SQL} {_MATCH_ORDERS_BODY}"
MATCH_REFUNDS_SQL = f"WITH {_INPUTS_SQL} {_MATCH_REFUNDS_BODY}"
CATEGORIZE_LEDGER_SQL = f"WITH {_INPUTS_SQL} {_CATEGORIZE_BODY}"


def _report_rows_sql(source: str, category: str) -> str:
    """Warehouse rows of ``source`` shaped as ledger Order rows of ``category``."""
    return (
        f"SELECT period_id, {', '.join(WAREHOUSE_COLUMNS)}, mp_order_id AS je_order_id, "
        "CAST(NULL AS DATE) AS je_date, CAST(NULL AS VARCHAR) AS order_type, "
        "total_payment_with_tips_inc_vat AS je_total, CAST(0 AS DECIMAL(18,2)) AS je_refund, "
        "'Order' AS transaction_type, CAST(NULL AS VARCHAR) AS source_file, "
        "CAST(NULL AS DATE) AS statement_start, CAST(NULL AS DATE) AS statement_end, "
        f"CAST(NULL AS DATE) AS payment_date, '{category}' AS order_category FROM {source}"
    )


# Per-period ledger ids, window rows, missing rows and accrued rows (following ``ledger`` and ``wh``).
# ``in_period`` pairs a ledger row with a period.
_IN_WEEKS = "{row}.statement_start BETWEEN p.stmt_start AND p.stmt_end"
# A report leaves out statements whose file name gives a week outside the range.
_AS_REPORTED = _IN_WEEKS + """ AND {row}.source_file IN (
    SELECT path FROM named WHERE named.week_start <= p.stmt_end AND named.week_end >= p.stmt_start)"""
_NAMED_SQL = f"""named AS ({statement_files_sql("(SELECT source_file AS path FROM statement_docs)")})"""


def _period_ctes(in_period: str = _IN_WEEKS) -> str:
    return _PERIOD_CTES.replace("{in_period}", in_period.format(row="l"))


_PERIOD_CTES = """
p AS (
  SELECT *, CASE WHEN stmt_auto_end < acc_end THEN stmt_auto_end + 1 END AS accrual_start,
            CASE WHEN stmt_auto_end < acc_end THEN acc_end END AS accrual_end
  FROM periods
),
ids AS (
  SELECT DISTINCT p.period_id, l.je_order_id AS id
  FROM ledger l JOIN p ON {in_period}
  WHERE l.transaction_type IN ('Order', 'Refund') AND l.je_order_id IS NOT NULL
),
win AS (
  SELECT p.period_id, w.* FROM wh w JOIN p
    ON w.order_completed = 1 AND w.created_at_day BETWEEN p.stmt_start AND p.stmt_auto_end
),
missing AS (
  SELECT * FROM win WHERE mp_order_id IS NULL OR NOT EXISTS
    (SELECT 1 FROM ids WHERE ids.period_id = win.period_id AND ids.id = win.mp_order_id)
),
acc AS (
  SELECT p.period_id, w.* FROM wh w JOIN p
    ON w.order_completed = 1 AND w.created_at_day BETWEEN p.accrual_start AND p.accrual_end
),
accrued AS (
  SELECT * FROM acc WHERE mp_order_id IS NULL OR (
    NOT EXISTS (SELECT 1 FROM ids WHERE ids.period_id = acc.period_id AND ids.id = acc.mp_order_id)
    AND NOT EXISTS (SELECT 1 FROM missing m WHERE m.period_id = acc.period_id AND m.mp_order_id = acc.mp_order_id))
)
"""

MISSING_IN_STATEMENT_SQL = f"WITH {_INPUTS_SQL}, {_period_ctes()} {_report_rows_sql('missing', MISSING_IN_STATEMENT)}"

ACCRUAL_ORDERS_SQL = f"WITH {_INPUTS_SQL}, {_period_ctes()} {_report_rows_sql('accrued', ACCRUAL)}"


def reconciled_sql(ledger_sql: str, known: str = "") -> str:
    """Wide reconciled rows of every period, labelled, for a given ledger.  ``known`` narrows which
    ledger rows (``{row}``) a period (``p``) sees."""
    reported = _AS_REPORTED + known
    return f"""
WITH ledger AS ({ledger_sql}), wh AS ({LOAD_WAREHOUSE_SQL}), {_NAMED_SQL}, {_period_ctes(reported)},
cat AS ({_CATEGORIZE_BODY}),
rows AS (
  SELECT p.period_id, {_sql_cols("c", WAREHOUSE_COLUMNS)}, {_sql_cols("c", LEDGER_COLUMNS)}, c.order_category
  FROM cat c JOIN p ON {reported.format(row='c')}
  UNION ALL
  {_report_rows_sql('missing', MISSING_IN_STATEMENT)}
  UNION ALL
  {_report_rows_sql('accrued', ACCRUAL)}
),
filled AS (
  SELECT * REPLACE (coalesce(mp_order_id, je_order_id) AS mp_order_id),
         round(coalesce(je_total, 0), 2) - round(coalesce(total_payment_with_tips_inc_vat, 0), 2) AS diff
  FROM rows
)
SELECT *,
       CASE WHEN transaction_type <> 'Order' THEN 'Ignore'
            WHEN diff = 0 THEN 'Matched' ELSE 'Not Matched' END AS matched_amount,
       CAST(CASE WHEN transaction_type = 'Order' AND diff <> 0 THEN diff ELSE 0 END AS DECIMAL(18,2)) AS amount_variance
FROM filled
"""


_RECONCILED_SQL = reconciled_sql(PARSE_STATEMENTS_SQL)

RECONCILE_PERIODS_SQL = f"SELECT period_id, {', '.join(REPORT_COLUMNS)} FROM ({_RECONCILED_SQL})"

AMOUNT_VARIANCE_SQL = f"SELECT period_id, {', '.join(REPORT_IDENTITY)} FROM ({_RECONCILED_SQL})"

# The flagship's default period.
RECONCILE_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({_RECONCILED_SQL}) WHERE period_id = '2025-10'"

SORT_REPORT_SQL = f"{RECONCILE_PERIODS_SQL} ORDER BY period_id, gp_order_id NULLS LAST"

# The close parses only statements whose file-name week and printed period both overlap
# the span of all periods' statement ranges.
_CLOSE_LEDGER_SQL = f"""
SELECT l.* FROM ({PARSE_STATEMENTS_SQL}) l
JOIN ({statement_files_sql("(SELECT source_file AS path FROM statement_docs)")}) f ON f.path = l.source_file,
     (SELECT min(stmt_start) AS lo, max(stmt_auto_end) AS hi FROM periods) r
WHERE f.week_end >= r.lo AND f.week_start <= r.hi AND l.statement_end >= r.lo AND l.statement_start <= r.hi
"""

MONTH_END_CLOSE_SQL = f"""
SELECT period_id, gp_order_id, mp_order_id, statement_start, transaction_type, order_category,
       matched_amount, amount_variance, je_total, je_refund
FROM ({reconciled_sql(_CLOSE_LEDGER_SQL)})
"""
