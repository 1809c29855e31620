"""Money and count parsing.  Money is exact ``DECIMAL(18,2)``, never binary float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_SQL

# Texts a spreadsheet or dataframe export writes for "no value".
_MISSING_TOKENS = ["", "NA", "NULL", "nan", "NaN", "N/A", "None", "null", "<NA>"]


def _blank_to_null(text: Column) -> Column:
    return F.when(~F.trim(text).isin(_MISSING_TOKENS), text)


def parse_money(text: Column) -> Column:
    """Money text (``'1234.56'``) → DECIMAL(18,2); missing-value tokens or unreadable → null."""
    return _blank_to_null(text).try_cast(MONEY_SQL)


def parse_count(text: Column) -> Column:
    """Whole-number text → BIGINT; missing-value tokens or unreadable → null."""
    return _blank_to_null(text).try_cast("bigint")


def round_money(amount: Column) -> Column:
    """Round to pence, half away from zero, as DECIMAL(18,2)."""
    return F.round(amount, 2).cast(MONEY_SQL)
