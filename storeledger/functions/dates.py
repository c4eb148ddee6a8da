"""Calendar-date parsing for delivered date cells.

A date cell is read from the text before its first space or 'T', so times
and UTC offsets never shift the calendar day. That text must be
year-month-day with '-' or '/' separators, or month/day/year, with one- or
two-digit month and day parts, and it must name a real calendar date.

Each layout is recognised by one pattern and rewritten to year-month-day;
Spark's string-to-date cast then rejects impossible dates such as
2023-02-29, without per-row exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_YMD = r"^[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}$"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def date_part_text(col: Column) -> Column:
    """The text before the first space or 'T'."""
    return F.substring_index(F.substring_index(col, " ", 1), "T", 1)


def parse_calendar_date(col: Column) -> Column:
    """The calendar date of a non-NULL cell, or NULL when it is not a valid
    date."""
    part = date_part_text(col)
    iso = F.when(part.rlike(_YMD), F.translate(part, "/", "-")).when(
        part.rlike(_MDY), F.regexp_replace(part, _MDY, "$3-$1-$2")
    )
    # Nearly all cells are plain ISO dates, which need one pattern only.
    return F.when(col.rlike(_ISO), col.try_cast("date")).otherwise(iso.try_cast("date"))


def bad_date(col: Column, parsed: Column | None = None) -> Column:
    """True where a non-NULL cell fails the date rule (such a cell makes a
    strict loader refuse the whole load). Pass the already ``parsed`` date
    to avoid parsing twice."""
    parsed = parse_calendar_date(col) if parsed is None else parsed
    return col.isNotNull() & parsed.isNull()
