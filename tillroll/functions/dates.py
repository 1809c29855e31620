"""Date parsing for statement text, file names and warehouse exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first forms a statement prints: "20 Oct 2025", "20 October 2025", "20/10/2025",
# "20/10/25".  Month names in any case; two-digit years are 20yy.
_DAY_FIRST_WORD_FORMATS = ["d MMM yyyy", "d MMMM yyyy"]


def parse_day_first_date(text: Column) -> Column:
    """Parse a printed statement date; null when no form reads it.

    White-space runs count as one space.  Month abbreviations follow English usage
    (``Sep``); ``Sept`` is not read.
    """
    t = F.trim(F.regexp_replace(text, r"\s+", " "))
    numeric = F.regexp_extract(t, r"^(\d{1,2})/(\d{1,2})/(\d+)$", 3)
    # Month-name forms cannot read an all-numeric date, so they are not tried on one.
    return F.coalesce(
        *[F.when(numeric == "", F.try_to_date(t, fmt)) for fmt in _DAY_FIRST_WORD_FORMATS],
        F.when(F.length(numeric) == 4, F.try_to_date(t, "d/M/yyyy")),
        F.when(F.length(numeric) == 2, F.try_to_date(t, "d/M/yy")),
    )


def parse_name_date(year: Column, month: Column, day: Column) -> Column:
    """A file-name date from its year (2 or 4 digits; 2 digits are 20yy), month and day texts."""
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).when(
        F.length(year) == 4, year
    )
    return F.try_to_date(F.concat_ws("-", full_year, month, day), "yyyy-MM-dd")


def parse_warehouse_date(text: Column) -> Column:
    """A warehouse date text → DATE.

    Reads ``dd/MM/yy`` (20yy) first, then ``yyyy-MM-dd`` (one- or two-digit month and
    day); a time of day after the date is ignored.  Anything else, including ``NULL`` or
    ``NA`` texts, is null; no other form is guessed.  The common forms go through the
    date parser directly; only texts holding a time of another shape reach the regex.
    """
    # Each form is tried only on texts that can hold it (slashes, dashes, a time), so the
    # common ISO dates never pay for a failed day-first parse.
    slash, colon = text.contains("/"), text.contains(":")
    fast = (
        F.when(slash & ~colon, F.try_to_date(text, "d/M/yy"))
        .when(~slash & ~colon, F.try_to_date(text, "yyyy-M-d"))
        .when(~slash & colon, F.try_to_date(text, "yyyy-M-d H:m:s"))
    )
    return F.coalesce(fast, F.when(colon, _parse_warehouse_date_slow(text)))


def parse_export_date(text: Column) -> Column:
    """A date in one of the three forms the exports use → DATE: ``dd/MM/yy`` (20yy), ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss``; any other text is null."""
    return F.when(text.contains("/"), F.try_to_date(text, "dd/MM/yy")).otherwise(
        F.when(text.contains(":"), F.try_to_date(text, "yyyy-MM-dd HH:mm:ss")).otherwise(F.try_to_date(text, "yyyy-MM-dd"))
    )


def _parse_warehouse_date_slow(text: Column) -> Column:
    time_tail = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?Z?)?"
    dmy = r"^(\d{1,2})/(\d{1,2})/(\d{2})" + time_tail + "$"
    ymd = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + time_tail + "$"
    from_dmy = F.try_to_date(
        F.concat_ws(
            "-",
            F.concat(F.lit("20"), F.regexp_extract(text, dmy, 3)),
            F.regexp_extract(text, dmy, 2),
            F.regexp_extract(text, dmy, 1),
        ),
        "yyyy-M-d",
    )
    from_ymd = F.try_to_date(
        F.concat_ws(
            "-",
            F.regexp_extract(text, ymd, 1),
            F.regexp_extract(text, ymd, 2),
            F.regexp_extract(text, ymd, 3),
        ),
        "yyyy-M-d",
    )
    return F.when(text.rlike(dmy), from_dmy).when(text.rlike(ymd), from_ymd)


def monday_on_or_before(d: Column) -> Column:
    """The Monday of the week holding ``d`` (weeks start Monday)."""
    return F.trunc(d, "week")


def first_day_of_previous_month(d: Column) -> Column:
    return F.trunc(F.add_months(d, -1), "month")


def last_day_of_previous_month(d: Column) -> Column:
    return F.last_day(F.add_months(d, -1))
