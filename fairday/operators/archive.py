"""Archive export to scored history.

Two mappings exist.  The current one looks cities up by archive location id, decodes WMO
weather codes, fills the measures the archive lacks with placeholder zeros and scores with
the archive profile.  The legacy one names the city after the location's time zone,
leaves unset columns NULL and scores with the legacy profile.  Both keep every archive
row, repeats included, and join the location table on its unique id, so the join never
multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.scoring import ARCHIVE, LEGACY, comfort_tenths, with_scores
from ..functions.values import city_from_timezone, null_if_nan, weather_label
from ..schemas import SCORED_COLUMNS

# Archive columns and the daily columns they become.
ARCHIVE_MEASURES = {
    "temp_C": "temperature_2m_mean",
    "temp_min_C": "temperature_2m_min",
    "temp_max_C": "temperature_2m_max",
    "feels_like_C": "apparent_temperature_mean",
    "wind_speed": "wind_speed_10m_max",
    "wind_gust": "wind_gusts_10m_max",
    "wind_deg": "wind_direction_10m_dominant",
    "rain_1d": "rain_sum",
}
# Measures the archive does not carry; the current mapping fills them with 0.
PLACEHOLDER_MEASURES = ["pressure", "humidity", "cloudiness", "precipitation_prob"]

# Default time stamped on history rows as their extraction time: the day after the archive ends.
DEFAULT_EXPORT_TS = dt.datetime(2025, 7, 1)


def _measures() -> dict:
    return {daily: null_if_nan(src) for daily, src in ARCHIVE_MEASURES.items()}


def harmonize_archive(archive: DataFrame, places: DataFrame, run_ts: dt.datetime = DEFAULT_EXPORT_TS) -> DataFrame:
    cities = places.select("location_id", F.col("name").alias("city"))
    return score_archive(archive.join(cities, "location_id", "left"), F.lit(run_ts)).select(*SCORED_COLUMNS)


def score_archive(rows: DataFrame, extracted_at: Column, *carry: str) -> DataFrame:
    """Archive rows with their ``city`` in the scored layout, after the ``carry`` columns."""
    label = weather_label("weather_code")
    out = rows.select(
        *carry, "city", F.col("time").cast("timestamp_ntz").alias("timestamp"), "sunrise", "sunset",
        *[c.alias(n) for n, c in _measures().items()],
        *[F.lit(0.0).alias(n) for n in PLACEHOLDER_MEASURES],
        label.alias("weather_main"), F.lower(label).alias("weather_description"),
        F.lit(None).cast("string").alias("summary"), extracted_at.cast("timestamp_ntz").alias("extracted_at"))
    return with_scores(out, ARCHIVE)


def harmonize_legacy_archive(archive: DataFrame, places: DataFrame) -> DataFrame:
    loc = places.select("location_id", city_from_timezone("timezone").alias("city"))
    rows = archive.join(loc, "location_id", "inner")
    nulls = {n: F.lit(None).cast("double") for n in PLACEHOLDER_MEASURES}
    out = rows.select(
        "city", F.col("time").cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("sunrise"), F.lit(None).cast("timestamp_ntz").alias("sunset"),
        *[c.alias(n) for n, c in _measures().items()], *[c.alias(n) for n, c in nulls.items()],
        *[F.lit(None).cast("string").alias(n) for n in ("weather_main", "weather_description", "summary")],
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"))
    return with_scores(out, LEGACY).select(*SCORED_COLUMNS)


def archive_scoring_base(history: DataFrame) -> DataFrame:
    """History rows with a city, in the shape the monthly analytics expect."""
    return history.where(F.col("city").isNotNull()).select(
        "city", "timestamp", "temp_C", "rain_1d", "is_ideal_day",
        comfort_tenths(ARCHIVE).alias("tenths"), F.month("timestamp").cast("int").alias("month_no"))


def archive_sunshine_series(archive: DataFrame, places: DataFrame) -> DataFrame:
    cities = places.select("location_id", F.col("name").alias("city"))
    rows = archive.join(cities, "location_id", "inner")
    return rows.groupBy("city", "time").agg(
        (F.avg(null_if_nan("sunshine_duration")) / F.lit(3600.0)).alias("sunshine_hours"),
        F.count(F.lit(1)).alias("rows"))
