"""Aggregates beside their rows, for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this part of the rows, so fewer than so many keys are hot.
HOT_KEYS = 1000


def with_totals(rows: DataFrame, key: str, *totals: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key``; rows without a key are left out.

    Totals of hot keys are broadcast, fewer than ``HOT_KEYS`` rows at any size, so the rows of such
    a key stay where they are instead of meeting in one task.  ``rows`` is read several times and
    should be a stored table.
    """
    size = rows.count()
    per_key = rows.groupBy(key).agg(F.count("*").alias("__n"), *totals).where(F.col(key).isNotNull())
    is_hot = F.col("__n") * HOT_KEYS > size
    hot, others = per_key.where(is_hot).drop("__n"), per_key.where(~is_hot).drop("__n")
    spread = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(others, key)
    return rows.join(F.broadcast(hot), key).unionByName(spread)
