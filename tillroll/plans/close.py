"""The month-end close as three restartable jobs over shared storage.

1. ``combine_warehouse_job``: warehouse exports → combined (text) warehouse table.
2. ``parse_statements_job``: statement texts → parsed statements, ledger (partitioned by
   statement week), adjustment audit, validation and quarantine tables.
3. ``reconcile_periods_job``: ledger + warehouse + period table → report partitioned by
   period, one CSV export per period, run counts per period.

Each stage writes its table, then a marker holding a fingerprint of its inputs (file
metadata plus the library version).  ``run_close`` skips a stage whose marker matches,
so a run stopped part way resumes after its last finished stage, and a rerun on
unchanged inputs reproduces the same outputs.  Reading a stage's output back from
storage also cuts the lineage between stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import __version__
from tillroll.operators.joins import bounded_join_on_day, broadcast_if_small
from tillroll.operators.partitioning import spread
from tillroll.operators.reconcile import completed_orders, open_orders, period_ledger, reconcile_periods
from tillroll.operators.statements import (
    adjustment_lines,
    build_ledger,
    parse_statements_text,
    with_name_week,
)
from tillroll.operators.validation import kept_by_name_and_period, quarantine_statements, validate_statements
from tillroll.operators.warehouse import combine_warehouse_exports, load_warehouse
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.schemas import ACCRUAL, LEDGER_COLUMNS, MISSING_IN_STATEMENT, REPORT_COLUMNS
from tillroll.sinks.files import (
    export_csv,
    export_csv_by,
    fingerprint,
    overwrite_partitions,
    stage_done,
    write_stage_marker,
    write_table,
)
from tillroll.sources.tables import read_table, table_path


# Part of every stage's fingerprint: results of another version are not reused.
LIBRARY_VERSION = __version__

# The week a statement's file name gives, stored with its ledger rows so that reports needn't read the names again.
NAME_WEEK = ("week_start", "week_end")


# ------------------------------------------------------------------------------ stage 1


def combine_warehouse_job(spark: SparkSession, exports: DataFrame, out_dir: str) -> dict:
    """Write the combined warehouse table (text, as exported) and, beside it, the same
    rows typed for reconciliation, so later jobs never re-parse the text.  Returns the
    files and rows combined."""
    path = os.path.join(out_dir, "combined_warehouse")
    seen = Observation("combined_rows")
    combined = combine_warehouse_exports(spread(exports)).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_table(combined, path)
    rows = int(seen.get["rows"])
    stored = spark.read.parquet(path)
    # Each file is written in order-day order, so its row groups cover narrow day ranges and
    # period scans skip the rest.  Days are first dealt over tasks of bounded size: a task that
    # sorted all it reads would hold more rows the larger the table is.
    typed = load_warehouse(stored).hint("rebalance", "created_at_day").sortWithinPartitions("created_at_day")
    write_table(typed, os.path.join(out_dir, "warehouse"))
    files = stored.agg(F.count_distinct("export_file")).first()[0]
    return {"files": int(files), "rows": rows}


def _sorted(df: DataFrame, *keys: F.Column | str) -> DataFrame:
    """``df`` ordered by ``keys``, then by a hash of the row.

    The hash spreads rows with equal sort keys (say, a third of the rows with no order number) over
    several range partitions instead of one task.  It is a column while the rows are sorted, as Spark
    takes far longer over a sort key that it has to work out from every column."""
    return df.withColumn("__tie", F.xxhash64(*df.columns)).orderBy(*keys, "__tie").drop("__tie")


def sort_warehouse(combined: DataFrame) -> DataFrame:
    """Order by warehouse order number compared as text, descending, nulls last."""
    return _sorted(combined, F.col("gp_order_id").desc_nulls_last())


def export_warehouse_csv(combined: DataFrame, out_dir: str, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Write the combined table as one sorted, headed CSV export and return the sorted rows.

    The rows are checkpointed once sorted, so the export and later readers share one sort."""
    rows = sort_warehouse(combined).checkpoint()
    export_csv(rows, os.path.join(out_dir, fmt.warehouse_export_name))
    return rows


# ------------------------------------------------------------------------------ stage 2


def select_for_range(parsed_names: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Statements whose file-name week overlaps ``[lo, hi]`` (all when no range)."""
    if lo is None and hi is None:
        return parsed_names
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("week_end") >= F.lit(lo).cast("date"))
    if hi is not None:
        cond = cond & (F.col("week_start") <= F.lit(hi).cast("date"))
    return parsed_names.where(cond)


def kept_statements(parsed: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Statements the ledger keeps: a dated statement name, a printed period, and (when a
    range is given) both the name week and the printed period overlapping it."""
    kept = kept_by_name_and_period(parsed)
    kept = select_for_range(kept, lo, hi)
    if lo is not None:
        kept = kept.where(F.col("statement_end") >= F.lit(lo).cast("date"))
    if hi is not None:
        kept = kept.where(F.col("statement_start") <= F.lit(hi).cast("date"))
    return kept


def parse_statements_job(
    spark: SparkSession,
    docs: DataFrame,
    out_dir: str,
    lo: str | None = None,
    hi: str | None = None,
    fmt: StatementFormat = DEFAULT_FORMAT,
    keep_other_weeks: bool = True,
) -> dict:
    """Parse statements once and write every table derived from them.

    Statements whose file-name week misses the range are dropped before any text is
    parsed.  The ledger and the audit are written partitioned by statement week.  With
    ``keep_other_weeks``, weeks already stored there stay unless this run has rows for them;
    without, the tables hold this run alone.
    """
    parsed_path = os.path.join(out_dir, "parsed_statements")
    selected = docs
    if lo is not None or hi is not None:
        selected = select_for_range(with_name_week(docs, "source_file", fmt), lo, hi).drop(
            "week_start", "week_end"
        )
    # Counts come from the writes themselves (observed metrics), not from re-scans; the
    # validation table has exactly one row per kept statement.
    parsed_seen, kept_seen = Observation("parsed_statements"), Observation("kept_statements")
    parsed_rows = parse_statements_text(spread(selected), fmt).observe(parsed_seen, F.count(F.lit(1)).alias("n"))
    write_table(parsed_rows, parsed_path)
    parsed = spark.read.parquet(parsed_path)
    kept = kept_statements(parsed, lo, hi)

    write_weeks = overwrite_partitions if keep_other_weeks else write_table
    write_weeks(build_ledger(kept, fmt, NAME_WEEK), os.path.join(out_dir, "ledger"), ["statement_start"])
    write_weeks(adjustment_lines(kept), os.path.join(out_dir, "adjustment_audit"), ["statement_start"])
    validation = validate_statements(kept, fmt).observe(kept_seen, F.count(F.lit(1)).alias("n"))
    write_table(validation, os.path.join(out_dir, "statement_validation"))
    write_table(quarantine_statements(parsed), os.path.join(out_dir, "quarantine"))
    return {"statements": int(parsed_seen.get["n"]), "kept": int(kept_seen.get["n"])}


def read_ledger(spark: SparkSession, out_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored ledger, followed by the columns in ``keep`` (``NAME_WEEK``: as a report reads it)."""
    return spark.read.parquet(os.path.join(out_dir, "ledger")).select(*LEDGER_COLUMNS, *keep)


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """Statement week, then order id compared as text (nulls, i.e. fees, first), then type."""
    return _sorted(
        ledger,
        F.col("statement_start").asc(),
        F.col("je_order_id").cast("string").asc_nulls_first(),
        F.col("transaction_type").asc(),
    )


def ledger_export_name(ledger: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> str:
    """``<first week> - <last week> - <suffix>`` with dates as ``yy.MM.dd``."""
    first, last = ledger.agg(
        F.date_format(F.min("statement_start"), "yy.MM.dd"),
        F.date_format(F.max("statement_start"), "yy.MM.dd"),
    ).first()
    return f"{first} - {last} - {fmt.ledger_export_suffix}"


def export_ledger_csv(ledger: DataFrame, out_dir: str, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Write the sorted ledger export under its derived name and return the sorted rows."""
    rows = sort_ledger(ledger).checkpoint()
    export_csv(rows, os.path.join(out_dir, ledger_export_name(ledger, fmt)))
    return rows


# ------------------------------------------------------------------------------ stage 3


def report_export_name(fmt: StatementFormat = DEFAULT_FORMAT):
    """Column: ``<stmt_start> - <stmt_end> - <report suffix>`` of each period, dates as ``yy.MM.dd``."""
    return F.concat_ws(
        " - ",
        F.date_format("stmt_start", "yy.MM.dd"),
        F.date_format("stmt_end", "yy.MM.dd"),
        F.lit(fmt.report_export_suffix),
    )


def sort_report(report: DataFrame, *leading: str) -> DataFrame:
    """By period, then warehouse order number ascending with nulls last; remaining ties
    broken by marketplace id, type and a row hash so exports are repeatable.

    Columns in ``leading`` come first in the order.  A writer that partitions by them then finds
    its rows already grouped and adds no sort of its own, which could reorder rows inside an
    export when it spills.
    """
    return _sorted(
        report,
        *leading,
        F.col("period_id").asc(),
        F.col("gp_order_id").asc_nulls_last(),
        F.col("mp_order_id").asc_nulls_last(),
        F.col("transaction_type").asc(),
    )


def run_counts(
    report: DataFrame, ledger: DataFrame, warehouse: DataFrame, periods: DataFrame
) -> DataFrame:
    """Per period: the audit counts of one reconciliation run."""
    loaded = warehouse.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count("created_at_day").alias("valid_created_dates"),
    )

    window = (
        bounded_join_on_day(
            completed_orders(warehouse).select("created_at_day"),
            "created_at_day",
            periods,
            "stmt_start",
            "stmt_auto_end",
            ["period_id"],
        )
        .groupBy("period_id")
        .agg(F.count(F.lit(1)).alias("completed_in_window"))
    )
    ledger_rows = (
        period_ledger(ledger.select("statement_start"), periods)
        .groupBy("period_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    report_rows = report.groupBy("period_id").agg(F.count(F.lit(1)).alias("report_rows"))
    # Counted against every ledger row of the weeks; the report leaves some statements out.
    still_open = open_orders(ledger, warehouse, periods).groupBy("period_id").agg(
        F.count_if(F.col("order_category") == MISSING_IN_STATEMENT).alias("missing"),
        F.count_if(F.col("order_category") == ACCRUAL).alias("accrued"),
    )
    out = periods.select("period_id")
    for part in (ledger_rows, window, still_open, report_rows):
        out = out.join(part, "period_id", "left")
    # Whole-warehouse counts are one-row aggregates: scalar subqueries, evaluated once.
    return out.select(
        "period_id",
        loaded.select("rows_loaded").scalar().alias("rows_loaded"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce("completed_in_window", F.lit(0)).cast("bigint").alias("completed_in_window"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("accrued", F.lit(0)).cast("bigint").alias("accrued"),
        F.coalesce("report_rows", F.lit(0)).cast("bigint").alias("report_rows"),
        loaded.select("valid_created_dates").scalar().alias("valid_created_dates"),
    )


def write_run_counts(report: DataFrame, ledger: DataFrame, warehouse: DataFrame, periods: DataFrame, out_dir: str) -> None:
    counts = run_counts(report, ledger, warehouse, periods)
    write_table(counts, os.path.join(out_dir, "run_counts"), joined_rows=warehouse.count())


def write_report(spark: SparkSession, ledger: DataFrame, warehouse: DataFrame, periods: DataFrame, out_dir: str) -> None:
    """Write the report of every period, partitioned by period.

    ``warehouse`` is the typed warehouse (``load_warehouse`` output)."""
    report = reconcile_periods(ledger, warehouse, periods)
    write_table(report, os.path.join(out_dir, "report"), ["period_id"], joined_rows=warehouse.count())


def export_reports(report: DataFrame, periods: DataFrame, path: str, fmt: StatementFormat = DEFAULT_FORMAT) -> None:
    """One sorted, headed CSV per period: ``<path>/period=<period_id>/<start> - <end> - <suffix>``."""
    names = periods.select("period_id", F.col("period_id").alias("period"), report_export_name(fmt).alias("export_name"))
    named = report.join(broadcast_if_small(names), "period_id")
    export_csv_by(sort_report(named, "period", "export_name"), path, "period", "export_name")


def reconcile_periods_job(
    spark: SparkSession,
    ledger: DataFrame,
    warehouse: DataFrame,
    periods: DataFrame,
    out_dir: str,
    fmt: StatementFormat = DEFAULT_FORMAT,
) -> None:
    """Write the report, one sorted CSV export per period and the run counts."""
    write_report(spark, ledger, warehouse, periods, out_dir)
    report = read_report(spark, out_dir)
    export_reports(report, periods, os.path.join(out_dir, "report_exports"), fmt)
    write_run_counts(report, ledger, warehouse, periods, out_dir)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "report")).select("period_id", *REPORT_COLUMNS)


# -------------------------------------------------------------------------- whole close


@dataclass(frozen=True)
class CloseOutputs:
    """Where a close over one input folder keeps its stages."""

    root: str

    @property
    def combined(self) -> str:
        return os.path.join(self.root, "warehouse", "combined_warehouse")

    @property
    def warehouse(self) -> str:
        """The typed warehouse written beside the combined table."""
        return os.path.join(self.root, "warehouse", "warehouse")

    @property
    def statements(self) -> str:
        return os.path.join(self.root, "statements")

    @property
    def reconciliation(self) -> str:
        return os.path.join(self.root, "reconciliation")


def run_stage(spark: SparkSession, path: str, digest: str, run: Callable[[], dict | None]) -> None:
    """Run a stage unless ``path`` holds its finished result for inputs with this fingerprint.

    The old marker is voided first, so a stopped run is never taken for a finished one."""
    if stage_done(spark, path, digest):
        return
    write_stage_marker(spark, path, "unfinished")
    write_stage_marker(spark, path, digest, run())


def run_close(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    stages: tuple[str, ...] = ("warehouse", "statements", "reconciliation"),
    fmt: StatementFormat = DEFAULT_FORMAT,
) -> CloseOutputs:
    """Run (or resume) the close over the tables of ``data_dir``.

    The ledger covers the union of all periods' statement ranges (all statements when
    periods are open-ended).  Finished stages whose own inputs are unchanged are skipped.
    """
    out = CloseOutputs(out_root)

    def digest(*names: str, extra: str = "") -> str:
        return fingerprint(spark, [table_path(data_dir, n) for n in names], LIBRARY_VERSION + extra)

    def combine() -> dict:
        return combine_warehouse_job(spark, read_table(spark, data_dir, "order_exports"), os.path.dirname(out.combined))

    if "warehouse" in stages:
        run_stage(spark, os.path.dirname(out.combined), digest("order_exports"), combine)

    periods = read_table(spark, data_dir, "periods")
    lo, hi = (d and d.isoformat() for d in periods.agg(F.min("stmt_start"), F.max("stmt_auto_end")).first())

    def parse() -> dict:
        docs = read_table(spark, data_dir, "statement_docs")
        return parse_statements_job(spark, docs, out.statements, lo, hi, fmt, keep_other_weeks=False)

    if "statements" in stages:
        run_stage(spark, out.statements, digest("statement_docs", extra=f"{lo} {hi}"), parse)

    def reconcile() -> None:
        ledger, warehouse = read_ledger(spark, out.statements, NAME_WEEK), spark.read.parquet(out.warehouse)
        reconcile_periods_job(spark, ledger, warehouse, periods, out.reconciliation, fmt)

    if "reconciliation" in stages:
        run_stage(spark, out.reconciliation, digest("order_exports", "statement_docs", "periods"), reconcile)
    return out
