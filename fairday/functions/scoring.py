"""Travel-comfort scoring.

A day is judged on four flags: temperature in [22, 28] °C, no rain, wind below 5 m/s and
humidity in [30, 70] %.  The score is a weighted sum of the flags in tenths.  Three
profiles exist because live rows, the archive and the legacy archive mapping weigh the
flags differently; they are kept side by side so that each table is scored as it always
was.  Scores are built from integer tenths divided once, so a perfect day is exactly 1.0
and means over many rows do not depend on how rows are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from .calendar import calendar_parts
from .values import col_of

# Comfort thresholds: ideal temperature and humidity bands (inclusive), wind limit (exclusive).
IDEAL_TEMP_C = (22.0, 28.0)
IDEAL_HUMIDITY = (30.0, 70.0)
LOW_WIND_BELOW = 5.0


@dataclass(frozen=True)
class ScoreProfile:
    """Points per flag (in tenths) and how the ideal-day flag is decided."""

    name: str
    temp_points: int
    rain_points: int
    wind_points: int
    humidity_points: int
    humidity_flag: bool | None = None  # None: judged from humidity; else fixed
    ideal_min_tenths: int | None = None  # None: temperature, rain and wind flags all hold


LIVE = ScoreProfile("live", 4, 3, 2, 1)
ARCHIVE = ScoreProfile("archive", 4, 3, 3, 0, humidity_flag=True, ideal_min_tenths=8)
LEGACY = ScoreProfile("legacy", 4, 3, 2, 0, humidity_flag=False)
PROFILES = {p.name: p for p in (LIVE, ARCHIVE, LEGACY)}


def comfort_flags(temp="temp_C", rain="rain_1d", wind="wind_speed", humidity="humidity",
                  profile: ScoreProfile = LIVE) -> dict[str, Column]:
    """The four flags; a missing value compares false, so flags are never NULL."""
    t, r, w, h = col_of(temp), col_of(rain), col_of(wind), col_of(humidity)
    flags = {
        "is_ideal_temp": F.coalesce(t.between(*IDEAL_TEMP_C), F.lit(False)),
        "is_low_rain": F.coalesce(r == 0, F.lit(False)),
        "is_low_wind": F.coalesce(w < LOW_WIND_BELOW, F.lit(False)),
    }
    if profile.humidity_flag is None:
        flags["is_ideal_humidity"] = F.coalesce(h.between(*IDEAL_HUMIDITY), F.lit(False))
    else:
        flags["is_ideal_humidity"] = F.lit(profile.humidity_flag)
    return flags


def comfort_tenths(profile: ScoreProfile = LIVE, prefix: str = "") -> Column:
    """Integer score in tenths from flag columns already on the frame."""
    def pts(flag: str, n: int) -> Column:
        return F.col(prefix + flag).cast("int") * F.lit(n)

    return (pts("is_ideal_temp", profile.temp_points) + pts("is_low_rain", profile.rain_points)
            + pts("is_low_wind", profile.wind_points)
            + pts("is_ideal_humidity", profile.humidity_points))


def tenths_from_score(score: str | Column) -> Column:
    """Recover integer tenths from a stored score."""
    return F.round(col_of(score) * 10).cast("int")


def ideal_day(profile: ScoreProfile = LIVE) -> Column:
    if profile.ideal_min_tenths is None:
        return F.col("is_ideal_temp") & F.col("is_low_rain") & F.col("is_low_wind")
    return comfort_tenths(profile) >= profile.ideal_min_tenths


def with_scores(df: DataFrame, profile: ScoreProfile = LIVE, ts: str = "timestamp",
                calendar: bool = True) -> DataFrame:
    """Append the nine scored columns (flags, score, ideal flag, calendar parts)."""
    out = df.withColumns(comfort_flags(profile=profile))
    out = out.withColumns({
        "comfort_score": comfort_tenths(profile) / F.lit(10.0),
        "is_ideal_day": ideal_day(profile),
    })
    if calendar:
        out = out.withColumns(calendar_parts(ts))
    return out
