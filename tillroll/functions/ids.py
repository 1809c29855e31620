"""Order-number cleaning and typing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, line breaks, Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_order_id(c: Column) -> Column:
    """Clean a marketplace order number as the warehouse stores it.

    Null becomes ``""``; surrounding white space goes; one trailing ``.0`` (a float
    artefact of spreadsheet exports) goes; then every character that is not an ASCII
    digit goes.  ``' 1002 '`` → ``'1002'``, ``'1001.0'`` → ``'1001'``, ``'JE-1004'`` →
    ``'1004'``.  Cleaning twice equals cleaning once.
    """
    stripped = F.regexp_replace(F.coalesce(c, F.lit("")), _EDGE_SPACE, "")
    no_float_tail = F.regexp_replace(stripped, r"\.0$", "")
    return F.regexp_replace(no_float_tail, r"[^0-9]", "")


def cast_order_id(cleaned: Column) -> Column:
    """Cleaned order-number text → nullable BIGINT; blank or non-numeric → null."""
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("bigint"))


def parse_warehouse_order_number(text: Column) -> Column:
    """Warehouse order number text → BIGINT when it is digits, optionally with ``.0``."""
    return F.when(
        text.rlike(r"^[0-9]+(\.0)?$"),
        F.regexp_replace(text, r"\.0$", "").try_cast("bigint"),
    )
