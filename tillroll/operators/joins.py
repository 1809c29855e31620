"""Join building blocks: size-checked broadcasts, date-range joins, null-safe key joins.

Date-range joins (a date inside a period, a week overlapping a period) are turned into
equi-joins on a calendar day, by expanding the *interval* side into its days.  Periods
are short (weeks to months), so the expansion is small and bounded by the calendar, not
by the data; the large side keeps one row per input row.  The expanded side is broadcast
only when a row count proves it small; otherwise the join is an ordinary shuffled
equi-join, which scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.  Expanded period tables are a few
# thousand rows; anything near this bound is better shuffled.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven under ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def day_sequence(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when ``end`` precedes ``start``
    or either is null."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (end >= start), F.sequence(start, end)
    ).otherwise(F.array().cast("array<date>"))


def expand_days(df: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """One row per day of each row's ``[start, end]`` interval; empty intervals vanish."""
    return df.withColumn(day, F.explode(day_sequence(F.col(start), F.col(end))))


def join_on_day(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    start: str,
    end: str,
    keep: list[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Pair each ``points`` row with every interval holding its ``point_col`` date.

    Inclusive at both ends; a null date pairs with nothing.  ``keep`` names the interval
    columns carried onto the result.
    """
    days = expand_days(intervals.select(start, end, *keep), start, end, "__day")
    return _join_days(points, point_col, intervals, start, end, keep, broadcast=has_at_most(days, max_rows))


def _join_days(
    points: DataFrame, point_col: str, intervals: DataFrame, start: str, end: str, keep: list[str], broadcast: bool
) -> DataFrame:
    days = expand_days(intervals.select(start, end, *keep), start, end, "__day").select("__day", *keep)
    days = F.broadcast(days) if broadcast else days
    return points.join(days, points[point_col] == days["__day"], "inner").drop("__day")


def overlap_join(
    items: DataFrame,
    item_start: str,
    item_end: str,
    intervals: DataFrame,
    start: str,
    end: str,
    keep: list[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Pair each ``items`` row with every interval its ``[item_start, item_end]`` overlaps.

    Both sides are expanded into days and joined on the day; each overlapping pair is
    kept exactly once, on the first day of the overlap, so no de-duplication (and no
    shuffle of the result) is needed.  Touching intervals overlap.
    """
    item_days = expand_days(items, item_start, item_end, "__day")
    interval_days = expand_days(
        intervals.select(F.col(start).alias("__s"), F.col(end).alias("__e"), *keep),
        "__s",
        "__e",
        "__day",
    ).select("__s", "__day", *keep)
    interval_days = broadcast_if_small(interval_days, max_rows)
    joined = item_days.join(interval_days, "__day", "inner")
    first_shared_day = F.greatest(F.col(item_start), F.col("__s"))
    return joined.where(F.col("__day") == first_shared_day).drop("__day", "__s")


def bounded_join_on_day(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    start: str,
    end: str,
    keep: list[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``join_on_day``, with the points first cut to the intervals' overall span.

    One aggregate over the (small, calendar-bounded) interval table gives the earliest
    start, the latest end and the number of interval days.  The span is applied to the
    points as literal bounds, so it reaches the Parquet scan: partitions of a table
    partitioned by ``point_col`` are pruned and row groups outside the span skipped.
    The day count is exactly the size of the expanded day table, so it decides the
    broadcast without a second job.  With no interval day at all, nothing can join and
    nothing is read.
    """
    s, e = F.col(start), F.col(end)
    lo, hi, n_days = intervals.agg(
        F.min(s), F.max(e), F.sum(F.when(e >= s, F.datediff(e, s) + 1).otherwise(0))
    ).first()
    if lo is None or hi is None or not n_days:
        return _join_days(points.where(F.lit(False)), point_col, intervals, start, end, keep, broadcast=True)
    near = points.where(F.col(point_col).between(F.lit(lo), F.lit(hi)))
    return _join_days(near, point_col, intervals, start, end, keep, broadcast=n_days <= max_rows)


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a non-null ``key`` and rows without one.

    Null keys never join, yet a shuffle would send them all to one task; keeping them
    out of the join avoids that hot partition.
    """
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())
