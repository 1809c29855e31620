"""Stores: lost marketplace ids found again, and what each store earns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_join_on_day, broadcast_if_small, split_null_keys
from tillroll.operators.periods import accrual_period
from tillroll.operators.fees import ALLOCATE_FEES_SQL
from tillroll.operators.reconcile import ACCRUAL_ORDERS_SQL, MATCH_ORDERS_SQL
from tillroll.operators.statements import PARSE_STATEMENTS_SQL
from tillroll.operators.warehouse import LATEST_WAREHOUSE_ORDERS_SQL, store_name, store_sql
from tillroll.schemas import MONEY_SQL, REFUND


def account_of(source_file: Column) -> Column:
    """The marketplace account of a statement: the folder its file lies in."""
    return F.regexp_extract(source_file, r"^(.*)/[^/]*$", 1)


def account_stores(matched: DataFrame) -> DataFrame:
    """The store each account's matched orders name most often; of equals, the first by code point."""
    named = matched.select(account_of(F.col("source_file")).alias("account"), store_name(F.col("location_name")).alias("store"))
    votes = named.where("store is not null").groupBy("account", "store").agg((-F.count("*")).alias("votes"))
    return votes.groupBy("account").agg(F.min(F.struct("votes", "store"))["store"].alias("store"))


def recover_order_ids(latest: DataFrame, matches: DataFrame) -> DataFrame:
    """Marketplace ids for warehouse orders that never had one.

    ``latest`` are the current warehouse orders and ``matches`` the ledger's orders joined to the warehouse.
    An order takes the id of a statement line without a warehouse order when store, day and amount are equal
    and single out one order on either side; anything ambiguous is left alone.
    """
    place = ["store", "order_day", "total"]

    def single(rows: DataFrame, order: str) -> DataFrame:
        found = rows.groupBy(*place).agg(F.min(order).alias(order), F.max(order).alias("last"))
        return found.where(F.col(order) == F.col("last")).drop("last")

    lost = latest.where("any_mp_order_id is null").select(
        "gp_order_id", store_name(F.col("location_name")).alias("store"), F.col("created_at_day").alias("order_day"),
        F.col("total_payment_with_tips_inc_vat").alias("total"),
    )
    stores = broadcast_if_small(account_stores(matches.where("in_warehouse")))
    unmatched = matches.where("not in_warehouse").select(
        account_of(F.col("source_file")).alias("account"), "je_order_id", F.col("je_date").alias("order_day"), F.col("je_total").alias("total")
    )
    pairs = single(lost, "gp_order_id").join(single(unmatched.join(stores, "account"), "je_order_id"), place)
    return pairs.select("gp_order_id", "je_order_id", *place)


def store_profit(orders: DataFrame, ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Earnings per store and statement week after refunds, fees and cost of goods.

    ``orders`` are order lines with their shares of the fees.  Lines without a warehouse order, or with one
    that names no store, form a store of their own (null).  Lines are added up per order and week before they
    meet the warehouse, of whose orders with one marketplace id only that with the greatest number counts.
    """
    zero = F.lit(0).cast(MONEY_SQL)
    fees = F.coalesce("commission_share", zero) + F.coalesce("marketing_share", zero)
    lines = orders.select("je_order_id", "statement_start", F.lit(1).alias("n"), F.coalesce("je_total", zero).alias("sales"), zero.alias("refunds"), fees.alias("fees"))
    refunds = ledger.where(F.col("transaction_type") == REFUND).select(
        "je_order_id", "statement_start", F.lit(0).alias("n"), F.coalesce("je_total", zero).alias("sales"), F.coalesce("je_refund", zero).alias("refunds"), zero.alias("fees")
    )
    sums = [F.sum(c).alias(c) for c in ("n", "sales", "refunds", "fees")]
    per_order = lines.unionByName(refunds).groupBy("je_order_id", "statement_start").agg(*sums)
    newest = F.max(F.struct("gp_order_id", store_name(F.col("location_name")).alias("store"), F.coalesce("cost_of_goods_inc_vat", zero).alias("cost")))
    partners = latest.where("mp_order_id is not null").groupBy(F.col("mp_order_id").alias("je_order_id")).agg(newest.alias("w"))
    known, unknown = split_null_keys(per_order, "je_order_id")
    placed = known.join(partners, "je_order_id", "left").unionByName(unknown, allowMissingColumns=True)
    cost = F.coalesce(F.sum(F.col("w.cost") * F.col("n")), zero).cast(MONEY_SQL)
    found = placed.groupBy(F.col("w.store").alias("store"), "statement_start").agg(*sums, cost.alias("cost"))
    profit = F.col("sales") + F.col("refunds") + F.col("fees") - F.col("cost")
    return found.select(
        "store", "statement_start", F.col("n").alias("n_orders"), *(F.col(c).cast(MONEY_SQL).alias(c) for c in ("sales", "refunds", "fees")),
        "cost", profit.cast(MONEY_SQL).alias("profit"),
    )


def accrual_provision(accrued: DataFrame, profit: DataFrame, periods: DataFrame, weeks: int = 8) -> DataFrame:
    """Per period and store, what accrued orders will pay out after the usual refunds and fees.

    The usual share is that of the store's sales in the ``weeks`` weeks before the accrued days; a store
    without sales there takes that of all stores together, and without any the expectation is null.
    """
    value = F.coalesce(F.sum("je_total"), F.lit(0)).cast(MONEY_SQL)
    open_totals = accrued.groupBy("period_id", store_name(F.col("location_name")).alias("store")).agg(value.alias("accrued_total"))
    before = accrual_period(periods).where("accrual_start is not null").select(
        "period_id", F.date_sub("accrual_start", 7 * weeks).alias("first"), F.date_sub("accrual_start", 1).alias("last")
    )
    near = bounded_join_on_day(profit, "statement_start", before, "first", "last", ["period_id"])
    sums = [F.sum(-100 * (F.col("refunds") + F.col("fees"))).cast("decimal(19,0)").alias("taken"), F.sum(100 * F.col("sales")).cast("decimal(19,0)").alias("sold")]
    own = near.groupBy("period_id", F.col("store").alias("of")).agg(*sums).where("sold <> 0")
    every = near.groupBy("period_id").agg(*[s.alias(f"all_{n}") for s, n in zip(sums, ("taken", "sold"))]).where("all_sold <> 0")
    rows = open_totals.alias("o").join(own.alias("s"), (F.col("o.period_id") == F.col("s.period_id")) & F.col("store").eqNullSafe(F.col("of")), "left")
    rows = rows.select("o.period_id", "store", "accrued_total", "taken", "sold").join(every, "period_id", "left")
    rows = rows.withColumns({"taken": F.when(F.col("sold").isNull(), F.col("all_taken")).otherwise(F.col("taken")), "sold": F.coalesce("sold", "all_sold")})
    # Whole pence, so that the exact product is rounded once; half a penny goes away from zero.
    exact = (F.col("accrued_total") * 100).cast("decimal(18,0)") * F.col("taken")
    pence = F.call_function("div", 2 * F.abs(exact) + F.abs("sold"), 2 * F.abs("sold")) * F.signum(exact).cast("long") * F.signum("sold").cast("long")
    deducted = (pence.cast("decimal(20,0)") / 100).cast(MONEY_SQL)
    return rows.select(
        "period_id", "store", "accrued_total", (F.col("taken").cast("double") / F.col("sold").cast("double")).alias("deduction_rate"),
        deducted.alias("expected_deductions"), (F.col("accrued_total") - deducted).cast(MONEY_SQL).alias("expected_payout"),
    )


# ------------------------------------------------------------------- reference SQL

RECOVER_ORDER_IDS_SQL = f"""
WITH m AS (
  SELECT *, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS account, {store_sql("location_name")} AS named FROM ({MATCH_ORDERS_SQL})
),
stores AS (
  SELECT account, named AS store FROM (
    SELECT account, named, row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, named) AS place
    FROM m WHERE in_warehouse AND named IS NOT NULL GROUP BY account, named
  ) WHERE place = 1
),
lost AS (
  SELECT {store_sql("location_name")} AS store, created_at_day AS order_day, total_payment_with_tips_inc_vat AS total,
         any_value(gp_order_id) AS gp_order_id
  FROM ({LATEST_WAREHOUSE_ORDERS_SQL}) WHERE any_mp_order_id IS NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT gp_order_id) = 1
),
unmatched AS (
  SELECT store, je_date AS order_day, je_total AS total, max(je_order_id) AS je_order_id
  FROM m JOIN stores USING (account) WHERE NOT in_warehouse GROUP BY 1, 2, 3 HAVING count(DISTINCT je_order_id) = 1
)
SELECT gp_order_id, je_order_id, store, order_day, total FROM lost JOIN unmatched USING (store, order_day, total)
"""

STORE_PROFIT_SQL = f"""
WITH lines AS (
  SELECT je_order_id, f.statement_start, 1 AS n, je_total AS sales, 0 AS refunds, coalesce(commission_share, 0) + coalesce(marketing_share, 0) AS fees
  FROM ({ALLOCATE_FEES_SQL}) a JOIN (SELECT DISTINCT source_file, statement_start FROM ({PARSE_STATEMENTS_SQL})) f USING (source_file)
  UNION ALL
  SELECT je_order_id, statement_start, 0, je_total, je_refund, 0 FROM ({PARSE_STATEMENTS_SQL}) WHERE transaction_type = 'Refund'
),
w AS (
  SELECT * FROM ({LATEST_WAREHOUSE_ORDERS_SQL}) WHERE mp_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mp_order_id ORDER BY gp_order_id DESC) = 1
),
summed AS (
  SELECT {store_sql("location_name")} AS store, statement_start, sum(n) AS n_orders, sum(sales) AS sales, sum(refunds) AS refunds, sum(fees) AS fees,
         sum(CASE WHEN n = 1 THEN coalesce(cost_of_goods_inc_vat, 0) ELSE 0 END) AS cost
  FROM lines LEFT JOIN w ON w.mp_order_id = lines.je_order_id GROUP BY 1, 2
)
SELECT store, statement_start, CAST(n_orders AS BIGINT) AS n_orders, CAST(sales AS DECIMAL(18,2)) AS sales, CAST(refunds AS DECIMAL(18,2)) AS refunds,
       CAST(fees AS DECIMAL(18,2)) AS fees, CAST(cost AS DECIMAL(18,2)) AS cost, CAST(sales + refunds + fees - cost AS DECIMAL(18,2)) AS profit
FROM summed
"""

ACCRUAL_PROVISION_SQL = f"""
WITH a AS (SELECT period_id, {store_sql("location_name")} AS store, coalesce(sum(je_total), 0) AS v FROM ({ACCRUAL_ORDERS_SQL}) GROUP BY 1, 2),
near AS (
  SELECT p.period_id, s.* FROM ({STORE_PROFIT_SQL}) s JOIN periods p
    ON p.stmt_auto_end < p.acc_end AND s.statement_start BETWEEN p.stmt_auto_end + 1 - 56 AND p.stmt_auto_end
),
own AS (SELECT period_id, store, CAST(-100 * sum(refunds + fees) AS HUGEINT) AS t, CAST(100 * sum(sales) AS HUGEINT) AS s FROM near GROUP BY 1, 2),
every AS (SELECT period_id, CAST(-100 * sum(refunds + fees) AS HUGEINT) AS t, CAST(100 * sum(sales) AS HUGEINT) AS s FROM near GROUP BY 1),
r AS (
  SELECT a.*, CASE WHEN o.s <> 0 THEN o.t WHEN e.s <> 0 THEN e.t END AS t, CASE WHEN o.s <> 0 THEN o.s WHEN e.s <> 0 THEN e.s END AS s
  FROM a LEFT JOIN own o ON o.period_id = a.period_id AND o.store IS NOT DISTINCT FROM a.store LEFT JOIN every e ON e.period_id = a.period_id
),
d AS (SELECT *, sign(v) * sign(t) * ((2 * CAST(100 * abs(v) AS HUGEINT) * abs(t) + s) // (2 * s)) / 100.0 AS deducted FROM r)
SELECT period_id, store, CAST(v AS DECIMAL(18,2)) AS accrued_total, CAST(t AS DOUBLE) / CAST(s AS DOUBLE) AS deduction_rate,
       CAST(deducted AS DECIMAL(18,2)) AS expected_deductions, CAST(v - CAST(deducted AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS expected_payout
FROM d
"""
