"""Lenient parsing of timestamp text as landed in CSV files."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .values import col_of

# ISO date, optionally followed by a space- or T-separated time to minutes, seconds or fractions.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def parse_iso_timestamp(text: str | Column) -> Column:
    """Zone-less timestamp of ISO text; any other text (or an impossible date) gives NULL."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_bool_text(text: str | Column) -> Column:
    """'True'/'False' in any case to a boolean; other text gives NULL."""
    t = F.lower(F.trim(col_of(text)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_double_text(text: str | Column) -> Column:
    """Decimal text to a double; a trailing type letter, as in '12d', is not a number."""
    t = F.trim(col_of(text))
    return F.when(~t.rlike(r"(?i)[\d.][df]$"), t.try_cast("double"))


def parse_int_text(text: str | Column) -> Column:
    """Integers, also when written as '2025.0'."""
    return parse_double_text(text).try_cast("int")
