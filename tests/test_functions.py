"""Column functions: order ids, dates, amounts and reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first_date, parse_export_date, parse_warehouse_date
from tillroll.functions.ids import cast_order_id, clean_order_id
from tillroll.operators import statements as S


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_clean_order_id_examples(spark):
    raw = [" 1002 ", "1001.0", "JE-1004", None, "\t6000024426", "6000.0 ", "12.00"]
    assert _one_column(spark, raw, clean_order_id) == ["1002", "1001", "1004", "", "6000024426", "6000", "1200"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n.0123456789JE-x", max_size=12), min_size=50, max_size=50))
def test_cleaning_twice_equals_once(spark, texts):
    once = _one_column(spark, texts, clean_order_id)
    twice = _one_column(spark, once, clean_order_id)
    assert once == twice


def test_cast_order_id_keeps_the_number(spark):
    texts = ["0001234", "", "12a", "99999999999999999999", "7"]
    got = _one_column(spark, texts, cast_order_id)
    assert got == [1234, None, None, None, 7]


def test_day_first_dates(spark):
    texts = ["20 Oct 2025", "20 october 2025", "4 Sept 2024", "20/10/2025", "20/10/25", "1/2/345", "31/02/2024", "20  Oct   2025"]
    got = _one_column(spark, texts, parse_day_first_date)
    assert got == [
        dt.date(2025, 10, 20), dt.date(2025, 10, 20), None, dt.date(2025, 10, 20),
        dt.date(2025, 10, 20), None, None, dt.date(2025, 10, 20),
    ]


def test_warehouse_dates(spark):
    texts = ["2025-10-20", "20/10/25", "2025-10-20 10:11:12", "2025-1-5", "NULL", "NA", "", None,
             "2025-10-20T10:11:12Z", "2025-02-30", " 2025-10-20"]
    got = _one_column(spark, texts, parse_warehouse_date)
    d = dt.date(2025, 10, 20)
    assert got == [d, d, d, dt.date(2025, 1, 5), None, None, None, None, d, None, None]


def test_export_dates_have_three_forms(spark):
    read = ["20/10/25", "2025-10-20", "2025-10-20 10:11:12"]
    unread = ["1/10/25", "01/10/25 12:30", "20/10/2025", "2025-1-5", "2025-10-20T10:11:12Z", "2025-10-20 10:11", "2025-10-20 25:00:00", "2025-02-30", "NULL", "NA", "", " 2025-10-20", None]
    assert _one_column(spark, read + unread, parse_export_date) == [dt.date(2025, 10, 20)] * 3 + [None] * len(unread)


def _segment_rows(spark, segment):
    docs = spark.createDataFrame(
        [("x/25.10.20 - JE Statement.pdf", [""], segment, None)],
        "source_file string, pages array<string>, flow_text string, received_at timestamp",
    )
    return S.parse_statements_text(docs).first()


def test_amounts_sign_split_by_a_line_break(spark):
    row = _segment_rows(spark, "Commission to Just Eat\n- \n£12.34\nFee - £5.00\n£1234.56\n£1,234.56\nSubtotal")
    assert list(row["amounts"]) == [Decimal("-12.34"), Decimal("-5.00"), Decimal("1234.56")]


def test_reasons(spark):
    df = spark.createDataFrame(
        [
            ("Customer compensation for Missing Item query 123456",),
            ("Restaurant Comp – Cancelled Order – 123456",),
            ("Order ID: 123456 - Partner Compensation Recook (Outside the scope of VAT)",),
            ("Sponsored placement fee",),
        ],
        "d string",
    )
    got = [tuple(r[0]) for r in df.select(S.classify_reason(F.col("d"))).collect()]
    assert got == [
        ("Missing Item", "123456"),
        ("Restaurant Comp - Cancelled Order", "123456"),
        ("Partner Compensation Recook", "123456"),
        ("", ""),
    ]


def test_descriptions_join_wrapped_lines(spark):
    row = _segment_rows(
        spark,
        "Commission to Just Eat\r\n£1.00\r\nSponsored placement\r\nfee\r\n£2.00\r\n(note)\r\n– \r\n\r\nSubtotal",
    )
    assert list(row["descriptions"]) == ["Commission to Just Eat", "Sponsored placement fee (note) –"]
