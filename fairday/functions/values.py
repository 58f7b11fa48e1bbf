"""Value cleaning and small lookups, all as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..schemas import MEASURES

# WMO weather codes the archive maps to a condition label; any other code has none.
WEATHER_CODE_LABELS = {
    0: "Clear",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    51: "Light drizzle",
    53: "Moderate drizzle",
    61: "Light rain",
    71: "Light snow",
    73: "Moderate snow",
}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it as pandas does."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def require_measure(name: str, allowed=MEASURES) -> str:
    """Validate a measure name before any work is planned."""
    if name not in allowed:
        raise ValueError(f"unknown measure column {name!r}; expected one of {list(allowed)}")
    return name


def weather_label(code: str | Column) -> Column:
    """Condition label of a WMO code, NULL for unmapped or NULL codes."""
    pairs = []
    for k, v in WEATHER_CODE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(code).cast("int"))


def city_from_timezone(tz: str | Column) -> Column:
    """Last path segment of a zone name with underscores as spaces: 'Asia/Ho_Chi_Minh' -> 'Ho Chi Minh'."""
    return F.translate(F.substring_index(col_of(tz), "/", -1), "_", " ")


def round_coordinate(c: str | Column, places: int = 4) -> Column:
    """Round to ``places`` decimals, a decimal half going to the even digit."""
    return F.bround(col_of(c), places)


def epoch_seconds_to_ntz(c: str | Column) -> Column:
    """Epoch seconds to a zone-less wall-clock timestamp in UTC."""
    return F.timestamp_add("SECOND", col_of(c).cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, fractions kept; zone-less, so daylight saving never shifts it."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)
