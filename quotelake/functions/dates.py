"""Date and time parsing and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.text import strip_ws

# Report times are month first with optional zero padding, e.g. 3/7/1999 4:05 or 03/07/1999 04:05.
DATETIME_PATTERN = "M/d/yyyy H:mm"
# Fund dates such as 03-Jan-20 or 3-Jan-20: day, English month abbreviation, two-digit year.
SHORT_DATE_PATTERN = "d-MMM-yy"
# Two-digit years from this value up to 99 belong to the 1900s; lower ones to the 2000s.
CENTURY_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c, pattern: str = DATETIME_PATTERN) -> Column:
    """Parse report text as a UTC timestamp; NULL when it does not parse.

    The zone is fixed in the text, so the result does not depend on the session zone.
    """
    return F.try_to_timestamp(F.concat(strip_ws(_col(c)), F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_short_date(c) -> Column:
    """Parse ``d-MMM-yy`` text as a date, reading years 69 to 99 as 19xx; NULL when it does not parse."""
    d = F.try_to_date(strip_ws(_col(c)), SHORT_DATE_PATTERN)
    return F.when(F.year(d) >= 2000 + CENTURY_PIVOT, F.add_months(d, -1200)).otherwise(d)


def year_range(c, lo: int | None = None, hi: int | None = None) -> Column:
    """Inclusive range of calendar years as a range on the column itself.

    Written as bounds on the date or timestamp (not as ``year(c)``) so that the
    predicate reaches the Parquet scan and prunes row groups. Either end may be open.
    """
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(dt.date(lo, 1, 1)))
    if hi is not None:
        cond = cond & (c < F.lit(dt.date(hi + 1, 1, 1)))
    return cond


def date_parts(c) -> dict[str, Column]:
    """Year, month, weekday (Monday is 0), ``yyyy-MM`` and ISO date text of a date."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "weekday": F.weekday(c),
        "year_month": F.date_format(c, "yyyy-MM"),
        "iso_date": F.date_format(c, "yyyy-MM-dd"),
    }


def utc_date(c) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
