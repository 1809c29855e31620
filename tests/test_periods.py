"""Period rules on small tables the tests build."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import periods as P
from tillroll.operators import statements as S

D = dt.date


def _periods(spark, rows):
    return spark.createDataFrame(
        rows,
        "period_id string, acc_start date, acc_end date, stmt_start date, stmt_end date, "
        "stmt_auto_end date, requested_on date",
    )


def _listing(spark, paths):
    return S.select_statement_files(spark.createDataFrame([(p,) for p in paths], "path string"))


JUNE = ("2025-06", D(2025, 6, 1), D(2025, 6, 30), D(2025, 5, 26), D(2025, 6, 23), D(2025, 6, 29), D(2025, 7, 3))


def test_week_overlapping_a_month(spark):
    statements = _listing(spark, ["a/25.06.02 - JE Statement.pdf", "a/25.07.07 - JE Statement.pdf"])
    pairs = P.filter_overlapping(statements, _periods(spark, [JUNE]), "acc_start", "acc_end").collect()
    assert [r["path"] for r in pairs] == ["a/25.06.02 - JE Statement.pdf"]


def test_coverage_of_june(spark):
    weeks = [D(2025, 5, 19) + dt.timedelta(days=7 * i) for i in range(6)]  # 05-19 .. 06-23
    paths = [f"a/{w:%y.%m.%d} - JE Statement.pdf" for w in weeks]
    got = P.statement_coverage(_listing(spark, paths), _periods(spark, [JUNE])).first()
    assert (got["first_week"], got["last_week"]) == (D(2025, 5, 26), D(2025, 6, 23))


def test_statement_names(spark):
    paths = [
        "a/25.10.20 - JE Statement.pdf",
        "a/2025-10-27 - JE Statement.pdf",
        "a/25.11.03 - je statement.PDF",
        "a/25.11.10 - JE Statement (1).pdf",
        "a/25.02.30 - JE Statement.pdf",
        "a/JE Statement.pdf",
        "a/25.11.17 - JE Statement.pdf.crdownload",
        "a/25.11.24 - Invoice.pdf",
    ]
    got = {r["path"]: r["week_start"] for r in _listing(spark, paths).collect()}
    assert got == {
        "a/25.10.20 - JE Statement.pdf": D(2025, 10, 20),
        "a/2025-10-27 - JE Statement.pdf": D(2025, 10, 27),
        "a/25.11.03 - je statement.PDF": D(2025, 11, 3),
        "a/25.11.10 - JE Statement (1).pdf": D(2025, 11, 10),
    }


def test_accrual_range(spark):
    october = ("2025-10", D(2025, 10, 1), D(2025, 10, 31), D(2025, 9, 29), D(2025, 10, 20), D(2025, 10, 26), D(2025, 11, 4))
    covered = ("2025-11", D(2025, 11, 1), D(2025, 11, 30), D(2025, 10, 27), D(2025, 11, 24), D(2025, 11, 30), D(2025, 12, 5))
    got = {r["period_id"]: tuple(r)[1:] for r in P.accrual_period(_periods(spark, [october, covered])).collect()}
    assert got["2025-10"] == (D(2025, 10, 27), D(2025, 10, 31), D(2025, 10, 31))
    assert got["2025-11"] == (None, None, D(2025, 11, 30))


def test_default_period_is_previous_month(spark):
    row = ("p", D(2024, 3, 1), D(2024, 3, 31), D(2024, 2, 26), D(2024, 3, 25), D(2024, 3, 31), D(2024, 3, 5))
    got = P.default_accounting_period(_periods(spark, [row])).first()
    assert (got["acc_start_default"], got["acc_end_default"]) == (D(2024, 2, 1), D(2024, 2, 29))


def test_align_with_stale_coverage(spark):
    december = ("2025-12", D(2025, 12, 1), D(2025, 12, 31), None, None, None, D(2026, 1, 2))
    statements = _listing(spark, ["a/25.11.24 - JE Statement.pdf"])
    got = P.align_statement_period(_periods(spark, [december]), statements).first()
    assert (got["stmt_start"], got["stmt_end"], got["stmt_auto_end"]) == (D(2025, 12, 1), D(2025, 11, 24), D(2025, 11, 30))


def test_week_gaps(spark):
    paths = ["a/25.01.06 - JE Statement.pdf", "a/25.01.27 - JE Statement.pdf", "b/25.01.06 - JE Statement.pdf"]
    got = sorted((r["account"], r["missing_week"]) for r in P.statement_week_gaps(_listing(spark, paths)).collect())
    assert got == [("a", D(2025, 1, 13)), ("a", D(2025, 1, 20))]
