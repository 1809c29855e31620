"""Jobs over a data folder: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``order_exports``, ``statement_docs``,
``inbox_files``, ``periods``, ``export_listing``).  Jobs that the close writes
(combined warehouse, ledger, report) run the restartable stages of
``tillroll.plans.close`` in a stable work folder under the session's checkpoint folder
and return the stored table read back, so analyses over the report reuse one finished
close instead of recomputing it.  Everything else is a lazy DataFrame plan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import adjustments as A
from tillroll.operators import balances, fees, settlement, stores
from tillroll.operators import periods as P
from tillroll.operators import reconcile as R
from tillroll.operators import statements as S
from tillroll.operators import validation as V
from tillroll.operators import warehouse as W
from tillroll.operators.partitioning import spread
from tillroll.plans import close as C
from tillroll.plans.ledger_store import merge_into_store, read_store, replace_weeks, write_store
from tillroll.schemas import (
    COMBINED_WAREHOUSE_COLUMNS,
    LEDGER_COLUMNS,
    MATCHED,
    MONEY_SQL,
    NOT_MATCHED,
    ORDER,
    REPORT_IDENTITY,
    WAREHOUSE_COLUMNS,
)
from tillroll.session import work_dir
from tillroll.sinks.files import export_csv, fingerprint, write_table
from tillroll.sources.plain_pdf import plain_pdf_text
from tillroll.sources.statement_files import extract_statement_text
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.warehouse_csv import export_rows, parse_exports, skipped_exports

DEFAULT_PERIOD = "2025-10"
DEFAULT_LATE_DAYS = 7
DEFAULT_UPSERT_CUTOFF = "2025-07-01 00:00:00"
TOP_VARIANCES = 100


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_statements_text(spread(_t(spark, data_dir, "statement_docs")))


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_statement_files(_t(spark, data_dir, "inbox_files"))


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SQL)


# -------------------------------------------------------------------- stored stages


_CLOSE_INPUTS = ("order_exports", "statement_docs", "periods")


def _stage(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...], run: Callable[[str], dict | None]) -> str:
    """Folder of a stage's result for its own inputs as they are now, run or resumed.

    Changed inputs get a folder of their own, so results read earlier stay readable and a
    change in one table redoes only the stages that read it."""
    digest = fingerprint(spark, [table_path(data_dir, n) for n in inputs], C.LIBRARY_VERSION)
    path = os.path.join(work_dir(spark, name, data_dir), digest[:16])
    C.run_stage(spark, path, digest, lambda: run(path))
    return path


def _warehouse_stage(spark: SparkSession, data_dir: str) -> str:
    """The combined and typed warehouse over every export."""
    return _stage(
        spark, data_dir, "warehouse", ("order_exports",),
        lambda path: C.combine_warehouse_job(spark, _t(spark, data_dir, "order_exports"), path),
    )


def _statement_stage(spark: SparkSession, data_dir: str) -> str:
    """The ledger and statement checks over every statement (no date range)."""
    return _stage(
        spark, data_dir, "statements", ("statement_docs",),
        lambda path: C.parse_statements_job(spark, _t(spark, data_dir, "statement_docs"), path),
    )


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(_warehouse_stage(spark, data_dir), "combined_warehouse"))


def _warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(_warehouse_stage(spark, data_dir), "warehouse"))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of current warehouse orders."""

    def merge(path: str) -> None:
        exports = W.combine_warehouse_exports(_t(spark, data_dir, "order_exports"))
        write_table(W.latest_warehouse_orders(exports), os.path.join(path, "orders"))

    return spark.read.parquet(os.path.join(_stage(spark, data_dir, "latest_orders", ("order_exports",), merge), "orders"))


def _ledger(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return C.read_ledger(spark, _statement_stage(spark, data_dir), keep)


def _stored_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed statement, as stored by the statement stage."""
    return spark.read.parquet(os.path.join(_statement_stage(spark, data_dir), "parsed_statements"))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation report over every statement."""
    path = _stage(
        spark, data_dir, "report", _CLOSE_INPUTS,
        lambda path: C.write_report(
            spark, _ledger(spark, data_dir, C.NAME_WEEK), _warehouse(spark, data_dir), _t(spark, data_dir, "periods"), path
        ),
    )
    return C.read_report(spark, path)


def _exported_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, once its CSV exports are written too."""
    report = _report(spark, data_dir)
    _stage(
        spark, data_dir, "report_exports", _CLOSE_INPUTS,
        lambda path: C.export_reports(report, _t(spark, data_dir, "periods"), os.path.join(path, "exports")),
    )
    return report


# ------------------------------------------------------------------------- warehouse


def combine_warehouse_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined warehouse table (written once, read back)."""
    combined = _combined(spark, data_dir)
    return combined.select(*[c for c in COMBINED_WAREHOUSE_COLUMNS if c in combined.columns])


def scan_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the raw CSV exports in ``warehouse_csv_files``; skipped files are listed
    with their reason in a table beside them."""
    out = os.path.join(work_dir(spark, "csv_exports", data_dir), uuid.uuid4().hex)
    write_table(parse_exports(_t(spark, data_dir, "warehouse_csv_files")), os.path.join(out, "parsed"))
    parsed = spark.read.parquet(os.path.join(out, "parsed"))
    write_table(skipped_exports(parsed), os.path.join(out, "skipped"))
    return export_rows(parsed)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.normalize_dates(W.combine_warehouse_exports(_t(spark, data_dir, "order_exports")))


def cast_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.cast_order_ids(W.combine_warehouse_exports(_t(spark, data_dir, "order_exports")))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.column_name_map(_t(spark, data_dir, "order_exports"))


def sort_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table sorted for export; the sorted CSV is written too."""
    rows = C.export_warehouse_csv(_combined(spark, data_dir), work_dir(spark, "warehouse_export", data_dir))
    return rows.select("gp_order_id", "mp_order_id", "export_file")


def duplicate_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.duplicate_warehouse_orders(W.combine_warehouse_exports(_t(spark, data_dir, "order_exports")))


def latest_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per warehouse order, written as a table and read back."""
    return _latest(spark, data_dir).drop("any_mp_order_id")


# -------------------------------------------------------------------------- statements


def select_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statements(spark, data_dir)


def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_periods(_parsed(spark, data_dir))


def statement_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_headers(_parsed(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.order_lines(_parsed(spark, data_dir))


def adjustment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjustment_segments(_parsed(spark, data_dir))


def adjustment_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjustment_descriptions(_parsed(spark, data_dir))


def adjustment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjustment_amounts(_parsed(spark, data_dir))


def adjustment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjustment_reasons(_parsed(spark, data_dir))


def adjustment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjustment_lines(_parsed(spark, data_dir))


def commission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.commission_totals(_parsed(spark, data_dir))


def marketing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.marketing_totals(_parsed(spark, data_dir))


def fee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fee_rows(_parsed(spark, data_dir))


def refunds_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.refunds_by_order(_parsed(spark, data_dir))


def refund_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.refund_rows(_parsed(spark, data_dir))


def validate_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_order_totals(_parsed(spark, data_dir))


def validate_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_refunds(_parsed(spark, data_dir))


def validate_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_payout(_parsed(spark, data_dir))


def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-statement checks (the close writes the same table beside the ledger)."""
    return spark.read.parquet(os.path.join(_statement_stage(spark, data_dir), "statement_validation"))


def quarantine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(_statement_stage(spark, data_dir), "quarantine"))


def parse_statements(spark: SparkSession, data_dir: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """The ledger of every statement, as written by the statement stage, or of those whose
    file-name week and printed period both overlap the days ``lo`` to ``hi``."""
    if lo is None and hi is None:
        return _ledger(spark, data_dir)
    return build_ledger_of(_t(spark, data_dir, "statement_docs"), lo, hi)


def decode_statement_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page texts and flowing text of every raw statement file in ``statement_pdfs``.

    ``page_text`` joins the pages by line breaks.  A file that can't be read has no pages, an empty
    text and the reason in ``decode_error``; files that are no statements by their names are left out."""
    files = S.with_name_week(_t(spark, data_dir, "statement_pdfs"), "source_file").where("week_start is not null")
    files = files.select(F.col("source_file").alias("path"), F.col("received_at").cast("timestamp").alias("modificationTime"), "content")
    return extract_statement_text(spread(files), plain_pdf_text).withColumn("page_text", F.array_join("pages", "\n"))


def parse_statement_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of the raw statement files in ``statement_pdfs``.

    Beside it are written the audit and checks of the statement stage and ``skipped_files``, which
    lists every file without ledger rows and why."""

    def parse(path: str) -> dict:
        write_table(decode_statement_pdfs(spark, data_dir).drop("page_text"), os.path.join(path, "texts"))
        texts = spark.read.parquet(os.path.join(path, "texts"))
        counts = C.parse_statements_job(spark, texts.drop("decode_error"), path)
        reasons = texts.select("source_file", "decode_error").join(spark.read.parquet(os.path.join(path, "quarantine")), "source_file", "left")
        skipped = reasons.join(C.read_ledger(spark, path), "source_file", "left_anti")
        write_table(skipped.select("source_file", F.coalesce("decode_error", "reason").alias("reason")), os.path.join(path, "skipped_files"))
        return counts

    return C.read_ledger(spark, _stage(spark, data_dir, "statement_pdfs", ("statement_pdfs",), parse))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.ledger_summary(_stored_statements(spark, data_dir), _ledger(spark, data_dir))


def sort_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger in export order; the export is written under its derived name."""
    return C.export_ledger_csv(_ledger(spark, data_dir), work_dir(spark, "ledger_export", data_dir))


def load_ledger(spark: SparkSession, data_dir: str, period_id: str = DEFAULT_PERIOD) -> DataFrame:
    """Ledger rows of one period's statement weeks; fails when its first or last week is
    absent, naming the weeks available."""
    ledger = _ledger(spark, data_dir)
    period = _t(spark, data_dir, "periods").where(F.col("period_id") == period_id)
    bounds = period.select("stmt_start", "stmt_end").first()
    if bounds is None:
        raise ValueError(f"no period {period_id!r}")
    lo, hi = bounds
    found = ledger.agg(
        F.count_if(F.col("statement_start") == F.lit(lo)).alias("first"),
        F.count_if(F.col("statement_start") == F.lit(hi)).alias("last"),
        F.min("statement_start").alias("earliest"),
        F.max("statement_start").alias("latest"),
    ).first()
    if not found["first"] or not found["last"]:
        raise ValueError(
            f"ledger lacks week {lo if not found['first'] else hi}; "
            f"available weeks run from {found['earliest']} to {found['latest']}"
        )
    return ledger.where(F.col("statement_start").between(F.lit(lo), F.lit(hi)))


def late_statements(spark: SparkSession, data_dir: str, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Statements received more than ``days`` days after their week ended."""
    parsed = S.with_period(_parsed(spark, data_dir))
    due = F.date_add("statement_end", 1 + days).cast("timestamp_ntz")
    return parsed.where(F.col("received_at") > due).select(
        "source_file",
        "statement_end",
        # The wall-clock arrival time as stored, typed as a session timestamp.
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.datediff(F.col("received_at").cast("date"), F.col("statement_end")).cast("int").alias("days_late"),
    )


# DuckDB reference SQL for ``late_statements`` with the default allowance: arrivals after
# the start of day ``statement_end + 1 + 7``.
LATE_STATEMENTS_SQL = f"""
SELECT d.source_file, p.statement_end, d.received_at,
       CAST(datediff('day', p.statement_end, CAST(d.received_at AS DATE)) AS INTEGER) AS days_late
FROM statement_docs d JOIN ({S.STATEMENT_PERIODS_SQL}) p USING (source_file)
WHERE d.received_at > CAST(p.statement_end + INTERVAL {1 + DEFAULT_LATE_DAYS} DAY AS TIMESTAMP)
"""


def refund_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment lines and money per compensation reason across all statements."""
    lines = S.adjustment_lines(S.with_period(_parsed(spark, data_dir)))
    return lines.groupBy(F.lower(F.trim("reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _money_sum("amount").alias("total"),
        F.count_distinct(F.when(F.col("order_number") != "", F.col("order_number"))).alias("n_orders"),
    )


def commission_rate_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission charged as a share of parsed sales; null without sales."""
    totals = V.sales_and_commission(_parsed(spark, data_dir))
    rate = F.when(F.col("sales") != 0, F.col("commission").cast("double") / F.col("sales").cast("double"))
    return totals.withColumn("rate", rate)


# ---------------------------------------------------------------------------- periods


def filter_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.filter_overlapping(_statements(spark, data_dir), _t(spark, data_dir, "periods"))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.statement_coverage(_statements(spark, data_dir), _t(spark, data_dir, "periods"))


def ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ledger_coverage(_t(spark, data_dir, "export_listing"))


def default_accounting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_accounting_period(_t(spark, data_dir, "periods"))


def align_statement_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.align_statement_period(_t(spark, data_dir, "periods"), _statements(spark, data_dir))


def accrual_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.accrual_period(_t(spark, data_dir, "periods"))


def statement_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.statement_week_gaps(_statements(spark, data_dir))


# ---------------------------------------------------------------------- reconciliation


def match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_orders(_ledger(spark, data_dir), _warehouse(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_refunds(_ledger(spark, data_dir), _warehouse(spark, data_dir))


def categorize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.categorize_ledger(_ledger(spark, data_dir), _warehouse(spark, data_dir))


def completed_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.completed_in_window(_warehouse(spark, data_dir), _t(spark, data_dir, "periods"))


def _missing_columns() -> list[str]:
    return ["period_id", *WAREHOUSE_COLUMNS, *LEDGER_COLUMNS, "order_category"]


def missing_in_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_in_statement(
        _ledger(spark, data_dir), _warehouse(spark, data_dir), _t(spark, data_dir, "periods")
    ).select(*_missing_columns())


def accrual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.accrual_orders(
        _ledger(spark, data_dir), _warehouse(spark, data_dir), _t(spark, data_dir, "periods")
    ).select(*_missing_columns())


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every period, written partitioned by period, with its exports and run counts."""
    run_counts(spark, data_dir)
    return _exported_report(spark, data_dir)


def amount_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("period_id", *REPORT_IDENTITY)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report in export order (the close writes one sorted CSV per period)."""
    return C.sort_report(_exported_report(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts of each period's reconciliation, stored beside its report."""
    report = _report(spark, data_dir)

    def count(path: str) -> None:
        C.write_run_counts(report, _ledger(spark, data_dir), _warehouse(spark, data_dir), _t(spark, data_dir, "periods"), path)

    return spark.read.parquet(os.path.join(_stage(spark, data_dir, "run_counts", _CLOSE_INPUTS, count), "run_counts"))


def reconcile(spark: SparkSession, data_dir: str, period_id: str = DEFAULT_PERIOD) -> DataFrame:
    """One period's report, written as ``<stmt_start> - <stmt_end> - JE Reconciliation.csv``."""
    periods = _t(spark, data_dir, "periods").where(F.col("period_id") == period_id)
    warehouse = _warehouse(spark, data_dir)
    report = R.reconcile(_ledger(spark, data_dir, C.NAME_WEEK), warehouse, periods, period_id)
    named = periods.select(C.report_export_name()).first()
    if named is None:
        raise ValueError(f"no period {period_id!r}")
    # Every call has its own folder, so earlier results stay readable.
    folder = os.path.join(work_dir(spark, "reconcile", data_dir), f"{period_id}-{uuid.uuid4().hex}")
    stored = os.path.join(folder, "report")
    write_table(report, stored, joined_rows=warehouse.count())
    report = spark.read.parquet(stored)
    export_csv(C.sort_report(report.withColumn("period_id", F.lit(period_id))).drop("period_id"), os.path.join(folder, named[0]))
    return report


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole close into its own work folder, resumable; returns the report rows."""
    out = C.run_close(spark, data_dir, work_dir(spark, "month_end_close", data_dir))
    return C.read_report(spark, out.reconciliation).select(
        "period_id",
        "gp_order_id",
        "mp_order_id",
        "statement_start",
        "transaction_type",
        "order_category",
        "matched_amount",
        "amount_variance",
        "je_total",
        "je_refund",
    )


# ------------------------------------------------------------------ after the close


def close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What statements received after each close change in its report."""
    received = S.build_ledger(C.kept_statements(_stored_statements(spark, data_dir)), keep=(*C.NAME_WEEK, "received_at"))
    return settlement.close_restatement(
        _report(spark, data_dir), received, _warehouse(spark, data_dir), _t(spark, data_dir, "periods")
    )


def open_item_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and accrued orders followed into later statements."""
    return settlement.open_item_settlement(_report(spark, data_dir), _ledger(spark, data_dir), _t(spark, data_dir, "periods"))


def restate_ledger_weeks(
    spark: SparkSession, data_dir: str, lo: str = "2025-11-03", hi: str = "2025-11-30", stored_at: str = "2025-12-03 00:00:00"
) -> DataFrame:
    """Store the ledger as it was at ``stored_at``, then parse the days ``lo`` to ``hi`` again and replace
    exactly those weeks.  Second downloads of a statement were deleted from the inbox in between."""
    docs = _t(spark, data_dir, "statement_docs")
    path = os.path.join(work_dir(spark, "restated_ledger", data_dir), uuid.uuid4().hex)
    write_store(build_ledger_of(docs.where(F.col("received_at") < F.lit(stored_at).cast("timestamp_ntz"))), path)
    inbox = docs.where(~F.col("source_file").endswith(" (1).pdf"))
    replace_weeks(spark, build_ledger_of(inbox, lo, hi), path, lo, hi)
    return read_store(spark, path)


# ------------------------------------------------------------------- fees and stores


def _allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their shares of the fees, as stored."""

    def spread_fees(path: str) -> None:
        kept = C.kept_statements(_stored_statements(spark, data_dir))
        write_table(fees.allocate_fees(kept), os.path.join(path, "orders"))
        write_table(fees.unallocated_fees(kept), os.path.join(path, "unallocated"))

    path = _stage(spark, data_dir, "allocated_fees", ("statement_docs",), spread_fees)
    return spark.read.parquet(os.path.join(path, "orders"))


def allocate_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its share of the statement's fees; fees that no order can bear are listed
    in a table beside it."""
    return _allocated(spark, data_dir).drop("statement_start")


def store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What marketplace orders earn per store and statement week."""
    return stores.store_profit(_allocated(spark, data_dir), _ledger(spark, data_dir), _latest(spark, data_dir))


def recover_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace ids of warehouse orders that lost theirs."""
    return stores.recover_order_ids(_latest(spark, data_dir), match_orders(spark, data_dir))


def realign_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustments of every statement, each with the amount printed beside it."""
    return A.realign_adjustments(spread(_t(spark, data_dir, "statement_docs")))


def explain_payout_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accounts for every payout that doesn't add up."""
    return A.explain_payout_variance(_stored_statements(spark, data_dir))


def accrual_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accrued orders will pay out after the usual refunds and fees, per period and store."""
    return stores.accrual_provision(accrual_orders(spark, data_dir), store_profit(spark, data_dir), _t(spark, data_dir, "periods"))


def order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every marketplace order was expected to pay, paid, and still owes."""
    kept = C.kept_statements(_stored_statements(spark, data_dir)).select("source_file")
    counted = balances.distinct_statements(_t(spark, data_dir, "statement_docs").join(kept, "source_file", "left_semi"))
    ledger = _ledger(spark, data_dir).join(counted, "source_file", "left_semi")
    return balances.order_balances(_latest(spark, data_dir), recover_order_ids(spark, data_dir), ledger)


def order_changes_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse orders that appeared or changed in value after a period was closed."""
    return balances.order_changes_after_close(_combined(spark, data_dir), _t(spark, data_dir, "periods"))


# --------------------------------------------------------------------------- analyses


def variance_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _report(spark, data_dir).where(
        (F.col("transaction_type") == ORDER) & (F.col("order_category") == MATCHED)
    )
    return rows.groupBy("period_id", "statement_start").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("matched_amount") == NOT_MATCHED).alias("n_not_matched"),
        _money_sum("amount_variance").alias("total_variance"),
        F.coalesce(F.sum(F.abs("amount_variance")), F.lit(0)).cast(MONEY_SQL).alias("abs_variance"),
    )


def orders_not_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        R.match_orders(_ledger(spark, data_dir), _warehouse(spark, data_dir))
        .where(~F.col("in_warehouse"))
        .select("source_file", "je_order_id", "je_date", "je_total")
    )


def missing_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = missing_in_statement(spark, data_dir)
    return rows.groupBy("period_id", "location_name").agg(
        F.count(F.lit(1)).alias("n_missing"), _money_sum("je_total").alias("missing_value")
    )


def accrual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    accrued = (
        accrual_orders(spark, data_dir)
        .groupBy("period_id")
        .agg(F.count(F.lit(1)).alias("n_accrued"), _money_sum("je_total").alias("accrued_value"))
    )
    ranges = P.accrual_period(_t(spark, data_dir, "periods"))
    return ranges.join(accrued, "period_id", "left").select(
        "period_id",
        "accrual_start",
        "accrual_end",
        F.coalesce("n_accrued", F.lit(0)).cast("bigint").alias("n_accrued"),
        F.coalesce("accrued_value", F.lit(0)).cast(MONEY_SQL).alias("accrued_value"),
    )


def top_variances(spark: SparkSession, data_dir: str, k: int = TOP_VARIANCES) -> DataFrame:
    """Per period, the ``k`` largest absolute variances.

    ``row_number() <= k`` lets Spark keep only the top ``k`` of each period in every
    task before the shuffle (a window group limit), so no period is sorted whole.
    """
    rows = _report(spark, data_dir).where(F.col("matched_amount") == NOT_MATCHED)
    order = Window.partitionBy("period_id").orderBy(
        F.abs("amount_variance").desc(),
        F.col("mp_order_id").asc_nulls_last(),
        F.col("gp_order_id").asc_nulls_last(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("period_id", F.col("rank").cast("int"), "mp_order_id", "gp_order_id", "je_total", "amount_variance")
    )


def variance_quantiles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of non-zero variances per store (mergeable sketches, so a
    large store is aggregated partially on every task before the shuffle)."""
    rows = _report(spark, data_dir).where(
        (F.col("matched_amount") == NOT_MATCHED) & F.col("location_name").isNotNull()
    )
    q = F.percentile_approx(F.col("amount_variance").cast("double"), [0.25, 0.5, 0.75], 10000)
    return rows.groupBy("location_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "location_name", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def weekly_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    statement = (
        _ledger(spark, data_dir)
        .where(F.col("transaction_type") == ORDER)
        .groupBy(F.col("statement_start").alias("week_start"))
        .agg(_money_sum("je_total").alias("statement_sales"))
    )
    warehouse = (
        R.completed_orders(_warehouse(spark, data_dir))
        .groupBy(F.trunc("created_at_day", "week").alias("week_start"))
        .agg(_money_sum("total_payment_with_tips_inc_vat").alias("warehouse_sales"))
    )
    both = statement.join(warehouse, "week_start", "full_outer")
    s = F.coalesce("statement_sales", F.lit(0)).cast(MONEY_SQL)
    w = F.coalesce("warehouse_sales", F.lit(0)).cast(MONEY_SQL)
    return both.select(
        "week_start", s.alias("statement_sales"), w.alias("warehouse_sales"), (s - w).cast(MONEY_SQL).alias("difference")
    )


def upsert_ledger(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_UPSERT_CUTOFF) -> DataFrame:
    """Store the ledger of statements received before ``cutoff``, then merge in a batch
    re-parsing every statement; each batch file's stored rows are replaced."""
    docs = _t(spark, data_dir, "statement_docs")
    store = os.path.join(work_dir(spark, "upsert_ledger", data_dir), "ledger")
    before = docs.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    write_store(build_ledger_of(before), store)
    merge_into_store(spark, build_ledger_of(docs), store, docs.select("source_file"))
    return read_store(spark, store)


def build_ledger_of(docs: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """The ledger of the given statements, or of those in the days ``lo`` to ``hi``."""
    named = C.select_for_range(S.with_name_week(docs, "source_file"), lo, hi).drop("week_start", "week_end")
    return S.build_ledger(C.kept_statements(S.parse_statements_text(named), lo, hi))


def duplicate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement files repeating another file of the same account and week word for word."""
    docs = _t(spark, data_dir, "statement_docs")
    return V.duplicate_statements(docs, _parsed(spark, data_dir))


def payout_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed payouts due per payment day and account."""
    return V.payout_schedule(_parsed(spark, data_dir))


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the analysis jobs above return; the tests compare each job with its statement.

# The merged ledger equals the ledger of all statements, whatever the cutoff.
UPSERT_LEDGER_SQL = S.PARSE_STATEMENTS_SQL

_IN_RANGE_SQL = "statement_start BETWEEN DATE '2025-11-03' AND DATE '2025-11-30'"

RESTATE_LEDGER_WEEKS_SQL = f"""
WITH l AS ({S.PARSE_STATEMENTS_SQL}),
named AS ({P.statement_files_sql("(SELECT source_file AS path FROM statement_docs)")})
SELECT l.* FROM l JOIN statement_docs d USING (source_file)
WHERE NOT ({_IN_RANGE_SQL}) AND d.received_at < TIMESTAMP '2025-12-03 00:00:00'
UNION ALL
SELECT l.* FROM l JOIN named ON named.path = l.source_file
WHERE {_IN_RANGE_SQL} AND NOT suffix(source_file, ' (1).pdf') AND named.week_end >= DATE '2025-11-03' AND named.week_start <= DATE '2025-11-30'
"""

ORDERS_NOT_IN_WAREHOUSE_SQL = f"""
SELECT source_file, je_order_id, je_date, je_total FROM ({R.MATCH_ORDERS_SQL}) WHERE NOT in_warehouse
"""

MISSING_BY_LOCATION_SQL = f"""
SELECT period_id, location_name, count(*) AS n_missing,
       CAST(coalesce(sum(je_total), 0) AS DECIMAL(18,2)) AS missing_value
FROM ({R.MISSING_IN_STATEMENT_SQL})
GROUP BY period_id, location_name
"""

ACCRUAL_TOTALS_SQL = f"""
WITH a AS ({R.ACCRUAL_ORDERS_SQL}),
t AS (SELECT period_id, count(*) AS n, sum(je_total) AS v FROM a GROUP BY period_id)
SELECT p.period_id,
       CASE WHEN p.stmt_auto_end < p.acc_end THEN p.stmt_auto_end + 1 END AS accrual_start,
       CASE WHEN p.stmt_auto_end < p.acc_end THEN p.acc_end END AS accrual_end,
       coalesce(t.n, 0) AS n_accrued, CAST(coalesce(t.v, 0) AS DECIMAL(18,2)) AS accrued_value
FROM periods p LEFT JOIN t USING (period_id)
"""

VARIANCE_BY_STATEMENT_SQL = f"""
SELECT period_id, statement_start, count(*) AS n_orders,
       count(*) FILTER (WHERE matched_amount = 'Not Matched') AS n_not_matched,
       CAST(sum(amount_variance) AS DECIMAL(18,2)) AS total_variance,
       CAST(sum(abs(amount_variance)) AS DECIMAL(18,2)) AS abs_variance
FROM ({R.RECONCILE_PERIODS_SQL})
WHERE transaction_type = 'Order' AND order_category = 'Matched'
GROUP BY period_id, statement_start
"""

REFUND_REASONS_SQL = f"""
SELECT lower(trim(reason)) AS reason, count(*) AS n_lines, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       count(DISTINCT CASE WHEN order_number <> '' THEN order_number END) AS n_orders
FROM ({S.ADJUSTMENT_LINES_SQL})
WHERE statement_start IS NOT NULL
GROUP BY lower(trim(reason))
"""

COMMISSION_RATE_BY_STATEMENT_SQL = f"""
SELECT o.source_file, o.parsed_sales AS sales, c.commission,
       CASE WHEN o.parsed_sales = 0 THEN NULL ELSE CAST(c.commission AS DOUBLE) / CAST(o.parsed_sales AS DOUBLE) END
         AS rate
FROM ({V.VALIDATE_ORDER_TOTALS_SQL}) o JOIN ({S.COMMISSION_TOTALS_SQL}) c USING (source_file)
"""

WEEKLY_SALES_COMPARISON_SQL = f"""
WITH s AS (
  SELECT statement_start AS week_start, sum(je_total) AS v
  FROM ({S.PARSE_STATEMENTS_SQL}) WHERE transaction_type = 'Order' GROUP BY statement_start
),
w AS (
  SELECT CAST(date_trunc('week', created_at_day) AS DATE) AS week_start, sum(total_payment_with_tips_inc_vat) AS v
  FROM ({W.LOAD_WAREHOUSE_SQL}) WHERE order_completed = 1 AND created_at_day IS NOT NULL
  GROUP BY 1
)
SELECT week_start, CAST(coalesce(s.v, 0) AS DECIMAL(18,2)) AS statement_sales,
       CAST(coalesce(w.v, 0) AS DECIMAL(18,2)) AS warehouse_sales,
       CAST(coalesce(s.v, 0) - coalesce(w.v, 0) AS DECIMAL(18,2)) AS difference
FROM s FULL OUTER JOIN w USING (week_start)
"""

LEDGER_SUMMARY_SQL = f"""
WITH l AS ({S.PARSE_STATEMENTS_SQL})
SELECT (SELECT count(*) FROM ({P.statement_files_sql("(SELECT source_file AS path FROM statement_docs)")}))
         AS files_selected,
       count(*) FILTER (WHERE transaction_type = 'Order') AS order_rows,
       count(*) FILTER (WHERE transaction_type = 'Refund') AS refund_rows,
       CAST(coalesce(sum(je_total), 0) AS DECIMAL(18,2)) AS net_total,
       CAST(coalesce(sum(je_refund), 0) AS DECIMAL(18,2)) AS refund_total,
       CAST(coalesce(sum(je_total), 0) + coalesce(sum(je_refund), 0) AS DECIMAL(18,2)) AS grand_total
FROM l
"""

QUARANTINE_STATEMENTS_SQL = f"""
WITH named AS ({P.statement_files_sql("(SELECT source_file AS path FROM statement_docs)")}),
h AS ({S.STATEMENT_HEADERS_SQL}),
o AS (SELECT DISTINCT source_file FROM ({S.ORDER_LINES_SQL})),
seg AS ({S.ADJUSTMENT_SEGMENTS_SQL}),
r AS (
  SELECT d.source_file,
         CASE WHEN n.path IS NULL THEN 'no date in name'
              WHEN trim(regexp_replace(d.flow_text, '\\s', '', 'g')) = ''
                   AND len(list_filter(d.pages, lambda x: regexp_replace(x, '\\s', '', 'g') <> '')) = 0
                THEN 'no text'
              WHEN h.statement_start IS NULL THEN 'no period'
              WHEN o.source_file IS NULL THEN 'no order lines'
              WHEN seg.segment = '' THEN 'no adjustments'
              WHEN h.reported_order_count IS NULL OR h.reported_total_sales IS NULL
                   OR h.reported_you_receive IS NULL THEN 'missing header figure'
         END AS reason
  FROM statement_docs d
  LEFT JOIN named n ON n.path = d.source_file
  JOIN h ON h.source_file = d.source_file
  LEFT JOIN o ON o.source_file = d.source_file
  JOIN seg ON seg.source_file = d.source_file
)
SELECT source_file, reason FROM r WHERE reason IS NOT NULL
"""

SORT_LEDGER_SQL = f"""
SELECT * FROM ({S.PARSE_STATEMENTS_SQL})
ORDER BY statement_start, CAST(je_order_id AS VARCHAR) NULLS FIRST, transaction_type
"""

LOAD_LEDGER_SQL = f"""
SELECT l.* FROM ({S.PARSE_STATEMENTS_SQL}) l, periods p
WHERE p.period_id = '{DEFAULT_PERIOD}' AND l.statement_start BETWEEN p.stmt_start AND p.stmt_end
"""

RUN_COUNTS_SQL = f"""
WITH wh AS ({W.LOAD_WAREHOUSE_SQL}),
l AS ({S.PARSE_STATEMENTS_SQL}),
lr AS (SELECT p.period_id, count(*) AS n FROM l JOIN periods p
       ON l.statement_start BETWEEN p.stmt_start AND p.stmt_end GROUP BY p.period_id),
win AS (SELECT period_id, count(*) AS n FROM ({R.COMPLETED_IN_WINDOW_SQL}) GROUP BY period_id),
rep AS (SELECT period_id, count(*) AS n,
               count(*) FILTER (WHERE order_category = 'Missing in Statement') AS missing,
               count(*) FILTER (WHERE order_category = 'Accrual (Post-Statement)') AS accrued
        FROM ({R.RECONCILE_PERIODS_SQL}) GROUP BY period_id)
SELECT p.period_id, (SELECT count(*) FROM wh) AS rows_loaded, coalesce(lr.n, 0) AS ledger_rows,
       coalesce(win.n, 0) AS completed_in_window, coalesce(rep.missing, 0) AS missing,
       coalesce(rep.accrued, 0) AS accrued, coalesce(rep.n, 0) AS report_rows,
       (SELECT count(created_at_day) FROM wh) AS valid_created_dates
FROM periods p LEFT JOIN lr USING (period_id) LEFT JOIN win USING (period_id) LEFT JOIN rep USING (period_id)
"""

TOP_VARIANCES_SQL = f"""
SELECT period_id, CAST(rank AS INTEGER) AS rank, mp_order_id, gp_order_id, je_total, amount_variance
FROM (
  SELECT *, row_number() OVER (PARTITION BY period_id
           ORDER BY abs(amount_variance) DESC, mp_order_id ASC NULLS LAST, gp_order_id ASC NULLS LAST) AS rank
  FROM ({R.RECONCILE_PERIODS_SQL}) WHERE matched_amount = 'Not Matched'
)
WHERE rank <= {TOP_VARIANCES}
"""
