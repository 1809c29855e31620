"""Column-expression helpers: every function here returns a Spark ``Column``.

They are built only from Spark's native functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from tillroll.functions.dates import (
    first_day_of_previous_month,
    last_day_of_previous_month,
    monday_on_or_before,
    parse_day_first_date,
    parse_name_date,
    parse_warehouse_date,
)
from tillroll.functions.ids import cast_order_id, clean_order_id, parse_warehouse_order_number
from tillroll.functions.money import parse_money, parse_count, round_money

__all__ = [
    "cast_order_id",
    "clean_order_id",
    "first_day_of_previous_month",
    "last_day_of_previous_month",
    "monday_on_or_before",
    "parse_count",
    "parse_day_first_date",
    "parse_money",
    "parse_name_date",
    "parse_warehouse_date",
    "parse_warehouse_order_number",
    "round_money",
]
