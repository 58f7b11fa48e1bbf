"""Calendar parts of a timestamp: full English month and weekday names, year, season."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .values import col_of

# Full English month names in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Meteorological seasons by month number; December stays in its own year.
SEASON_MONTHS = {
    "djf": (12, 1, 2),
    "mam": (3, 4, 5),
    "jja": (6, 7, 8),
    "son": (9, 10, 11),
}


def month_name(month_no: str | Column) -> Column:
    """Month number 1-12 to its full English name; anything else gives NULL."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), col_of(month_no).cast("int"))


def calendar_parts(ts: str | Column = "timestamp") -> dict[str, Column]:
    """month, year and day_of_week of a zone-less timestamp."""
    t = col_of(ts)
    return {
        "month": F.date_format(t, "MMMM"),
        "year": F.year(t).cast("int"),
        "day_of_week": F.date_format(t, "EEEE"),
    }
