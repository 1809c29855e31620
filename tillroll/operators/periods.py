"""Accounting periods: statement coverage, default and aligned dates, accrual ranges.

A close is described by a *period table* (``period_id, acc_start, acc_end, stmt_start,
stmt_end, stmt_auto_end``), so one job can close many months at once.  All ranges
include both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    first_day_of_previous_month,
    last_day_of_previous_month,
    monday_on_or_before,
)
from tillroll.operators.joins import broadcast_if_small, overlap_join
from tillroll.operators.statements import file_name, statement_files_sql
from tillroll.profile import DEFAULT_FORMAT, StatementFormat


def filter_overlapping(
    statements: DataFrame,
    periods: DataFrame,
    lo: str = "stmt_start",
    hi: str = "stmt_auto_end",
) -> DataFrame:
    """Pair every statement week ``[week_start, week_end]`` with each period range
    ``[lo, hi]`` it overlaps (touching counts).  A range whose end precedes its start
    pairs with nothing."""
    return overlap_join(
        statements, "week_start", "week_end", periods, lo, hi, keep=["period_id"]
    ).select("period_id", "path", "week_start", "week_end")


def statement_coverage(statements: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, first and last statement week start among statements whose week
    overlaps the accounting month; nulls when none do."""
    pairs = filter_overlapping(statements, periods, "acc_start", "acc_end")
    spans = pairs.groupBy("period_id").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    return periods.select("period_id").join(spans, "period_id", "left")


def ledger_coverage(listing: DataFrame, name_col: str = "file_name", fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Earliest start and latest end over ledger exports named
    ``yy.MM.dd - yy.MM.dd - <ledger suffix>`` (any case, optionally inside a folder).
    Gaps between exports are not detected."""
    suffix = fmt.ledger_export_suffix.replace(".", r"\.")
    pattern = (
        r"(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*" + suffix + "$"
    )
    name = file_name(F.col(name_col))

    def day(i: int) -> F.Column:
        parts = [F.regexp_extract(name, pattern, i + k) for k in range(3)]
        return F.try_to_date(
            F.concat(F.lit("20"), parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]), "yyyy-MM-dd"
        )

    spans = listing.select(day(1).alias("start"), day(4).alias("end")).where(
        F.col("start").isNotNull() & F.col("end").isNotNull()
    )
    return spans.agg(
        F.min("start").alias("coverage_start"),
        F.max("end").alias("coverage_end"),
        F.count(F.lit(1)).alias("n_files"),
    )


def default_accounting_period(periods: DataFrame, as_of: str = "requested_on") -> DataFrame:
    """The calendar month before each request's month."""
    d = F.col(as_of)
    return periods.select(
        "period_id",
        first_day_of_previous_month(d).alias("acc_start_default"),
        last_day_of_previous_month(d).alias("acc_end_default"),
    )


def align_statement_period(periods: DataFrame, statements: DataFrame) -> DataFrame:
    """Statement dates from accounting dates and the latest available statement week.

    ``stmt_start`` is the Monday on or before ``acc_start``; ``stmt_end`` the earlier of
    the latest statement Monday and the Monday on or before ``acc_end`` (a missing
    coverage is ignored); ``stmt_auto_end`` is ``stmt_end`` + 6.  Stale coverage can put
    ``stmt_end`` before ``stmt_start``; that is kept.
    """
    latest_week = statements.agg(F.max("week_start")).scalar()
    aligned = periods.select(
        "period_id",
        monday_on_or_before(F.col("acc_start")).alias("stmt_start"),
        F.least(latest_week, monday_on_or_before(F.col("acc_end"))).alias("stmt_end"),
    )
    return aligned.withColumn("stmt_auto_end", F.date_add("stmt_end", 6))


def accrual_period(periods: DataFrame) -> DataFrame:
    """Days after the last statement week up to the period end, which must be accrued."""
    needs = F.col("stmt_auto_end") < F.col("acc_end")
    return periods.select(
        "period_id",
        F.when(needs, F.date_add("stmt_auto_end", 1)).alias("accrual_start"),
        F.when(needs, F.col("acc_end")).alias("accrual_end"),
        F.greatest("stmt_auto_end", "acc_end").alias("report_end"),
    )


def with_accrual_range(periods: DataFrame) -> DataFrame:
    """The period table plus ``accrual_start`` / ``accrual_end`` (null when none)."""
    ranges = accrual_period(periods).drop("report_end")
    return periods.join(broadcast_if_small(ranges), "period_id", "left")


def statement_week_gaps(statements: DataFrame) -> DataFrame:
    """Per account folder, week starts missing between its first and last statement.

    The candidate weeks come from the calendar (one per 7 days between an account's
    first and last statement), so their number is bounded by time, not by data.
    """
    weeks = statements.select(
        F.regexp_extract("path", r"^([^/]*)/", 1).alias("account"), "week_start"
    ).where(F.col("path").contains("/"))
    present = weeks.distinct()
    spans = weeks.groupBy("account").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    candidates = spans.select(
        "account",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("missing_week"),
    )
    return candidates.join(
        present.withColumnRenamed("week_start", "missing_week"), ["account", "missing_week"], "left_anti"
    )


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the jobs above return; the tests compare each job with its statement.

STATEMENT_FILES_SQL = statement_files_sql()

FILTER_OVERLAPPING_SQL = f"""
WITH s AS ({STATEMENT_FILES_SQL})
SELECT p.period_id, s.path, s.week_start, s.week_end
FROM s JOIN periods p
  ON s.week_end >= p.stmt_start AND s.week_start <= p.stmt_auto_end
WHERE p.stmt_auto_end >= p.stmt_start
"""

STATEMENT_COVERAGE_SQL = f"""
WITH s AS ({STATEMENT_FILES_SQL}),
pairs AS (
  SELECT p.period_id, s.week_start
  FROM s JOIN periods p ON s.week_end >= p.acc_start AND s.week_start <= p.acc_end
)
SELECT p.period_id, min(pairs.week_start) AS first_week, max(pairs.week_start) AS last_week
FROM periods p LEFT JOIN pairs ON pairs.period_id = p.period_id
GROUP BY p.period_id
"""

ALIGN_STATEMENT_PERIOD_SQL = f"""
WITH s AS ({STATEMENT_FILES_SQL}),
c AS (SELECT max(week_start) AS latest FROM s),
a AS (
  SELECT period_id,
         CAST(date_trunc('week', acc_start) AS DATE) AS stmt_start,
         CASE WHEN c.latest IS NULL THEN CAST(date_trunc('week', acc_end) AS DATE)
              WHEN c.latest < CAST(date_trunc('week', acc_end) AS DATE) THEN c.latest
              ELSE CAST(date_trunc('week', acc_end) AS DATE) END AS stmt_end
  FROM periods, c
)
SELECT period_id, stmt_start, stmt_end, stmt_end + 6 AS stmt_auto_end FROM a
"""

ACCRUAL_PERIOD_SQL = r"""
SELECT period_id,
       CASE WHEN stmt_auto_end < acc_end THEN stmt_auto_end + 1 END AS accrual_start,
       CASE WHEN stmt_auto_end < acc_end THEN acc_end END AS accrual_end,
       greatest(stmt_auto_end, acc_end) AS report_end
FROM periods
"""

DEFAULT_ACCOUNTING_PERIOD_SQL = r"""
SELECT period_id,
       CAST(date_trunc('month', requested_on) - INTERVAL 1 MONTH AS DATE) AS acc_start_default,
       CAST(date_trunc('month', requested_on) - INTERVAL 1 DAY AS DATE) AS acc_end_default
FROM periods
"""

LEDGER_COVERAGE_SQL = r"""
WITH n AS (
  SELECT regexp_extract(file_name, '([^/]*)$', 1) AS name FROM export_listing
),
g AS (
  SELECT
    CAST(try_strptime('20' || regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 1) || '-' ||
                      regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 2) || '-' ||
                      regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 3), '%Y-%m-%d') AS DATE) AS s,
    CAST(try_strptime('20' || regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 4) || '-' ||
                      regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 5) || '-' ||
                      regexp_extract(name, '(?i)^(\d{2})\.(\d{2})\.(\d{2})\s*-\s*(\d{2})\.(\d{2})\.(\d{2})\s*-\s*JE Order Level Detail\.csv$', 6), '%Y-%m-%d') AS DATE) AS e
  FROM n
)
SELECT min(s) AS coverage_start, max(e) AS coverage_end, count(*) AS n_files
FROM g WHERE s IS NOT NULL AND e IS NOT NULL
"""

STATEMENT_WEEK_GAPS_SQL = f"""
WITH s AS ({STATEMENT_FILES_SQL}),
w AS (SELECT regexp_extract(path, '^([^/]*)/', 1) AS account, week_start FROM s WHERE contains(path, '/')),
span AS (SELECT account, min(week_start) AS lo, max(week_start) AS hi FROM w GROUP BY account),
cand AS (
  SELECT account, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS missing_week
  FROM span
)
SELECT account, missing_week FROM cand
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.account = cand.account AND w.week_start = cand.missing_week)
"""
