"""Statement fees spread over the orders that bore them, to the penny.

A statement's orders are one array of its row, so its fees are apportioned inside the row:
no shuffle, and near-linear time however many orders it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.statements import PARSE_STATEMENTS_SQL, fee_with_vat
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.schemas import COMMISSION, MARKETING, MONEY_SQL

_PENCE = "decimal(18,0)"


def _pence(amount: Column) -> Column:
    return (amount * 100).cast(_PENCE)


def _cut_shares(orders: Column, fee: Column, total: Column) -> Column:
    """Each order's share in whole pence, cut towards zero, headed by what was cut off.

    In ascending order come the largest cut first, then by order number, day and amount; the place in
    the statement comes last, so equal rows are served in one order for every fee."""

    def cut(order: Column, place: Column) -> Column:
        exact = fee * _pence(order["je_total"])
        return F.struct(
            (-F.abs(exact % total)).alias("cut"), order["je_order_id"], order["je_date"], order["je_total"],
            place.alias("place"), F.call_function("div", exact, total).alias("pence"),
        )

    return F.array_sort(F.transform(orders, cut))


def _with_leftovers(shares: Column, fee: Column) -> Column:
    """Shares in statement order, the pence left over given one each to the first."""
    shared = F.aggregate(shares, F.lit(0).cast("long"), lambda total, s: total + s["pence"])
    one = F.signum(fee).cast("long")

    def serve(left: Column) -> Column:
        return F.transform(shares, lambda s, i: F.struct(s["place"], (s["pence"] + F.when(i < left, one).otherwise(0)).alias("pence")))

    # The pence left over are an element here, so they are counted once and not again for every order.
    served = F.transform(F.array(F.abs(fee - shared)), serve)[0]
    return F.transform(F.array_sort(served), lambda s: (s["pence"].cast("decimal(20,0)") / 100).cast(MONEY_SQL))


def allocate_fees(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """One row per order line with its shares of the statement's commission and marketing.

    Shares are in proportion to ``je_total`` and add up exactly to the fee; without a fee they
    are 0, and null when the statement's orders total 0.  ``net_total`` is what is left of the order.
    """
    total = F.aggregate("orders", F.lit(0).cast("decimal(28,0)"), lambda t, o: (t + _pence(o["je_total"])).cast("decimal(28,0)"))
    rows = parsed.select(
        "source_file", "statement_start", "orders", F.nullif(total, F.lit(0).cast("decimal(28,0)")).alias("total"),
        *(_pence(fee_with_vat(F.col(fee), fmt)).alias(fee) for fee in ("commission", "marketing")),
    )
    for fee in ("commission", "marketing"):
        rows = rows.withColumn(f"{fee}_cut", _cut_shares(F.col("orders"), F.col(fee), F.col("total")))
        rows = rows.withColumn(f"{fee}_share", _with_leftovers(F.col(f"{fee}_cut"), F.col(fee)))
    lines = rows.select("source_file", "statement_start", F.explode(F.arrays_zip("orders", "commission_share", "marketing_share")).alias("l"))
    lines = lines.select("source_file", "l.orders.je_order_id", "l.orders.je_date", "l.orders.je_total", "l.commission_share", "l.marketing_share", "statement_start")
    return lines.withColumn("net_total", (F.col("je_total") + F.col("commission_share") + F.col("marketing_share")).cast(MONEY_SQL))


def unallocated_fees(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Fees of statements without order sales, which no order can bear."""
    no_sales = F.aggregate("orders", F.lit(0).cast(MONEY_SQL), lambda t, o: (t + o["je_total"]).cast(MONEY_SQL)) == 0
    fees = F.array(*(
        F.struct(F.lit(kind).alias("transaction_type"), fee_with_vat(F.col(net), fmt).alias("je_total"))
        for kind, net in ((COMMISSION, "commission"), (MARKETING, "marketing"))
    ))
    return parsed.where(no_sales).select("source_file", "statement_start", F.inline(fees)).where("je_total <> 0")


# ------------------------------------------------------------------- reference SQL


def _share_sql(kind: str) -> str:
    """Rows of ``o`` with their share of one fee, by row ``i``."""
    return f"""
  SELECT i, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(fee) * (cut + CASE WHEN
           row_number() OVER (PARTITION BY source_file ORDER BY rest DESC, je_order_id NULLS FIRST, je_date, je_total, i)
           <= abs(fee) - sum(cut) OVER (PARTITION BY source_file) THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) END AS share
  FROM (
    SELECT o.*, fee, CASE WHEN total = 0 THEN 0 ELSE abs(fee) * pence // total END AS cut,
           CASE WHEN total = 0 THEN 0 ELSE abs(fee) * pence % total END AS rest
    FROM o JOIN (SELECT source_file, CAST(100 * coalesce(sum(je_total) FILTER (WHERE transaction_type = '{kind}'), 0) AS HUGEINT) AS fee
                 FROM l GROUP BY source_file) f USING (source_file)
  )"""


ALLOCATE_FEES_SQL = f"""
WITH l AS MATERIALIZED ({PARSE_STATEMENTS_SQL}),
o AS MATERIALIZED (
  SELECT *, CAST(100 * je_total AS HUGEINT) AS pence, row_number() OVER () AS i,
         CAST(sum(100 * je_total) OVER (PARTITION BY source_file) AS HUGEINT) AS total
  FROM l WHERE transaction_type = 'Order'
)
SELECT source_file, je_order_id, je_date, je_total, c.share AS commission_share, m.share AS marketing_share,
       CAST(je_total + c.share + m.share AS DECIMAL(18,2)) AS net_total
FROM o JOIN ({_share_sql("Commission")}) c USING (i) JOIN ({_share_sql("Marketing")}) m USING (i)
"""
