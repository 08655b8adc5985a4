"""Calendar columns and time-zone-free date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Calendar year, month and ISO-8601 week number of a date.

    The week number is paired with the calendar year, as in the clean panel:
    1-3 January can carry week 52 or 53 of the previous ISO year.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "iso_week": F.weekofyear(d).cast("int"),
    }


def iso_week_year(date_col: str) -> Column:
    """ISO week-numbering year, so a week never splits at New Year."""
    return F.expr(f"extract(YEAROFWEEK FROM {date_col})").cast("int")


def utc_date(ts_col: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start_micros(date_col: str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(F.col(date_col)).cast("long") * F.lit(_MICROS_PER_DAY)
