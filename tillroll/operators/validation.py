"""Per-statement cross-checks against the printed totals, run summary and quarantine.

All figures are computed from one parsed statement row (no shuffle), except the run
summary, which is one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import statements as S
from tillroll.operators.statements import (
    zero,
    _fee_entries,
    _refund_entries,
    _sum_amounts,
    with_period,
)
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.schemas import MONEY_SQL, ORDER, REFUND


def _money(c: Column) -> Column:
    return c.cast(MONEY_SQL)


def _parsed_sales() -> Column:
    return _sum_amounts(F.col("orders"), "je_total")


def sales_variance() -> Column:
    """Parsed sales minus the printed total."""
    return _money(_parsed_sales() - F.col("reported_total_sales"))


def payout_variance(fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    """The payout that a statement's own figures give minus the printed one."""
    return _money(_derived_payout(fmt) - F.col("reported_you_receive"))


def validate_order_totals(parsed: DataFrame) -> DataFrame:
    """Parsed order count and sales against the printed figures (null when not printed)."""
    return with_period(parsed).select(
        "source_file",
        F.size("orders").cast("bigint").alias("parsed_orders"),
        _parsed_sales().alias("parsed_sales"),
        (F.size("orders") - F.col("reported_order_count")).cast("bigint").alias("order_count_variance"),
        sales_variance().alias("sales_variance"),
    )


def sales_and_commission(parsed: DataFrame) -> DataFrame:
    """Parsed sales and the commission charged, per statement."""
    return with_period(parsed).select("source_file", _parsed_sales().alias("sales"), "commission")


def validate_refunds(parsed: DataFrame) -> DataFrame:
    """Outside-VAT-scope money tied to no order number."""
    outside = _sum_amounts(F.col("lines"), "amount", lambda x: x["outside_scope"])
    assigned = _sum_amounts(F.col("refunds"), "refund_sum")
    return with_period(parsed).select(
        "source_file",
        outside.alias("outside_total"),
        assigned.alias("assigned"),
        _money(outside - assigned).alias("unassigned_refunds"),
    )


def _derived_payout(fmt: StatementFormat) -> Column:
    refunds = _sum_amounts(_refund_entries(F.col("refunds")), "je_refund")
    fees = _sum_amounts(_fee_entries(F.col("commission"), F.col("marketing"), fmt), "je_total")
    return _money(F.col("reported_total_sales") + refunds + fees)


def validate_payout(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Payout derived from printed sales and ledger charges against the printed payout."""
    return with_period(parsed).select(
        "source_file",
        _derived_payout(fmt).alias("derived_payout"),
        "reported_you_receive",
        payout_variance(fmt).alias("payout_variance"),
    )


def kept_by_name_and_period(parsed: DataFrame) -> DataFrame:
    """Statements the ledger job keeps when no date range is given."""
    return with_period(parsed).where(F.col("week_start").isNotNull())


def validate_statements(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """All per-statement checks side by side, for every statement the ledger keeps.

    ``n_descriptions`` and ``n_amounts`` differ when positional pairing truncated."""
    outside = _sum_amounts(F.col("lines"), "amount", lambda x: x["outside_scope"])
    assigned = _sum_amounts(F.col("refunds"), "refund_sum")
    return kept_by_name_and_period(parsed).select(
        "source_file",
        (F.size("orders") - F.col("reported_order_count")).cast("bigint").alias("order_count_variance"),
        sales_variance().alias("sales_variance"),
        _money(outside - assigned).alias("unassigned_refunds"),
        payout_variance(fmt).alias("payout_variance"),
        F.size("descriptions").cast("int").alias("n_descriptions"),
        F.size("amounts").cast("int").alias("n_amounts"),
    )


def ledger_summary(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: statements selected by name, order and refund rows, money totals."""
    files = parsed.agg(F.count_if(F.col("week_start").isNotNull()).alias("files_selected"))
    totals = ledger.agg(
        F.count_if(F.col("transaction_type") == ORDER).alias("order_rows"),
        F.count_if(F.col("transaction_type") == REFUND).alias("refund_rows"),
        F.coalesce(F.sum("je_total"), zero()).cast(MONEY_SQL).alias("net_total"),
        F.coalesce(F.sum("je_refund"), zero()).cast(MONEY_SQL).alias("refund_total"),
    )
    total = {c: totals.select(c).scalar() for c in totals.columns}
    return files.select(
        "files_selected",
        *(total[c].alias(c) for c in totals.columns),
        (total["net_total"] + total["refund_total"]).cast(MONEY_SQL).alias("grand_total"),
    )


def quarantine_statements(parsed: DataFrame) -> DataFrame:
    """Every statement with a problem and the first reason that applies."""
    missing_figure = (
        F.col("reported_order_count").isNull()
        | F.col("reported_total_sales").isNull()
        | F.col("reported_you_receive").isNull()
    )
    reason = (
        F.when(F.col("week_start").isNull(), F.lit("no date in name"))
        .when(~F.col("has_text"), F.lit("no text"))
        .when(F.col("statement_start").isNull(), F.lit("no period"))
        .when(F.size("orders") == 0, F.lit("no order lines"))
        .when(F.col("segment") == "", F.lit("no adjustments"))
        .when(missing_figure, F.lit("missing header figure"))
    )
    return parsed.select("source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_statements(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Statement files that repeat another file of the same account and week word for
    word (e.g. a second download saved as ``... (1).pdf``).  The ledger keeps both, so
    their rows are counted twice; this lists them for review.

    Files are compared by a SHA-256 digest of their text; grouping is partial-then-final,
    and each group reports its size and first and last file name rather than collecting
    its members.
    """
    digests = docs.select(
        "source_file",
        F.sha2(F.concat_ws("\f", F.coalesce("flow_text", F.lit("")), F.array_join("pages", "\f")), 256).alias("digest"),
    )
    weeks = parsed.where(F.col("week_start").isNotNull()).select(
        "source_file",
        F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("account"),
        "week_start",
    )
    return (
        weeks.join(digests, "source_file")
        .groupBy("account", "week_start", "digest")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("n_files") > 1)
        .drop("digest")
    )


def payout_schedule(parsed: DataFrame) -> DataFrame:
    """Cash the marketplace has promised: per payment day and account, the statements
    due and the sum of their printed payouts (statements without a payment date or
    payout are counted apart so the schedule's gaps are visible)."""
    kept = kept_by_name_and_period(parsed).select(
        "payment_date",
        F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("account"),
        "reported_you_receive",
    )
    return kept.groupBy("payment_date", "account").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_if(F.col("reported_you_receive").isNull()).alias("n_without_payout"),
        F.coalesce(F.sum("reported_you_receive"), zero()).cast(MONEY_SQL).alias("payout_due"),
    )


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the jobs above return; the tests compare each job with its statement.

VALIDATE_ORDER_TOTALS_SQL = f"""
WITH h AS ({S.STATEMENT_HEADERS_SQL}),
o AS (SELECT source_file, count(*) AS n, sum(je_total) AS sales FROM ({S.ORDER_LINES_SQL}) GROUP BY source_file)
SELECT h.source_file, coalesce(o.n, 0) AS parsed_orders,
       CAST(coalesce(o.sales, 0) AS DECIMAL(18,2)) AS parsed_sales,
       coalesce(o.n, 0) - h.reported_order_count AS order_count_variance,
       CAST(coalesce(o.sales, 0) - h.reported_total_sales AS DECIMAL(18,2)) AS sales_variance
FROM h LEFT JOIN o USING (source_file)
WHERE h.statement_start IS NOT NULL
"""

VALIDATE_REFUNDS_SQL = f"""
WITH p AS ({S.STATEMENT_PERIODS_SQL}),
l AS (SELECT * FROM ({S.ADJUSTMENT_LINES_SQL}) WHERE statement_start IS NOT NULL),
outside AS (SELECT source_file, sum(amount) FILTER (WHERE outside_scope) AS total FROM l GROUP BY source_file),
assigned AS (SELECT source_file, sum(refund_sum) AS total FROM ({S.REFUNDS_BY_ORDER_SQL}) GROUP BY source_file)
SELECT p.source_file,
       CAST(coalesce(o.total, 0) AS DECIMAL(18,2)) AS outside_total,
       CAST(coalesce(a.total, 0) AS DECIMAL(18,2)) AS assigned,
       CAST(coalesce(o.total, 0) - coalesce(a.total, 0) AS DECIMAL(18,2)) AS unassigned_refunds
FROM p LEFT JOIN outside o USING (source_file) LEFT JOIN assigned a USING (source_file)
"""

VALIDATE_PAYOUT_SQL = f"""
WITH h AS ({S.STATEMENT_HEADERS_SQL}),
charges AS (
  SELECT source_file, sum(x) AS total FROM (
    SELECT source_file, je_refund AS x FROM ({S.REFUND_ROWS_SQL})
    UNION ALL
    SELECT source_file, je_total FROM ({S.FEE_ROWS_SQL})
  ) GROUP BY source_file
)
SELECT h.source_file,
       CAST(h.reported_total_sales + coalesce(c.total, 0) AS DECIMAL(18,2)) AS derived_payout,
       h.reported_you_receive,
       CAST(h.reported_total_sales + coalesce(c.total, 0) - h.reported_you_receive AS DECIMAL(18,2)) AS payout_variance
FROM h LEFT JOIN charges c USING (source_file)
WHERE h.statement_start IS NOT NULL
"""

VALIDATE_STATEMENTS_SQL = f"""
WITH kept AS ({S.KEPT_STATEMENTS_SQL})
SELECT k.source_file, o.order_count_variance, o.sales_variance, r.unassigned_refunds, p.payout_variance,
       CAST(len(d.descriptions) AS INTEGER) AS n_descriptions, CAST(len(a.amounts) AS INTEGER) AS n_amounts
FROM kept k
JOIN ({VALIDATE_ORDER_TOTALS_SQL}) o USING (source_file)
JOIN ({VALIDATE_REFUNDS_SQL}) r USING (source_file)
JOIN ({VALIDATE_PAYOUT_SQL}) p USING (source_file)
JOIN ({S.ADJUSTMENT_DESCRIPTIONS_SQL}) d USING (source_file)
JOIN ({S.ADJUSTMENT_AMOUNTS_SQL}) a USING (source_file)
"""

DUPLICATE_STATEMENTS_SQL = f"""
WITH named AS ({S.statement_files_sql("(SELECT source_file AS path FROM statement_docs)")}),
d AS (
  SELECT s.source_file, regexp_extract(s.source_file, '^(.*)/[^/]*$', 1) AS account, n.week_start,
         s.flow_text, s.pages
  FROM statement_docs s JOIN named n ON n.path = s.source_file
)
SELECT account, week_start, count(*) AS n_files, min(source_file) AS first_file, max(source_file) AS last_file
FROM d
GROUP BY account, week_start, flow_text, pages
HAVING count(*) > 1
"""

PAYOUT_SCHEDULE_SQL = f"""
WITH k AS ({S.KEPT_STATEMENTS_SQL}), h AS ({S.STATEMENT_HEADERS_SQL})
SELECT h.payment_date, regexp_extract(h.source_file, '^(.*)/[^/]*$', 1) AS account, count(*) AS n_statements,
       count(*) FILTER (WHERE h.reported_you_receive IS NULL) AS n_without_payout,
       CAST(coalesce(sum(h.reported_you_receive), 0) AS DECIMAL(18,2)) AS payout_due
FROM h JOIN k USING (source_file)
GROUP BY 1, 2
"""
