"""Column layouts of the daily tables.

The raw daily table has 20 columns; scoring adds 9 more.  History, the merged "ready"
table and staging all share the 29 scored columns in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 numeric measures of a daily row, in table order.
MEASURES = [
    "temp_C", "temp_min_C", "temp_max_C", "feels_like_C", "pressure", "humidity",
    "wind_speed", "wind_deg", "wind_gust", "cloudiness", "precipitation_prob", "rain_1d",
]

# Measures a row must carry to be scored.
SCORING_INPUTS = ["temp_C", "rain_1d", "wind_speed", "humidity"]

RAW_FIELDS: list[tuple[str, T.DataType]] = (
    [("city", T.StringType()), ("timestamp", T.TimestampNTZType()),
     ("sunrise", T.TimestampNTZType()), ("sunset", T.TimestampNTZType())]
    + [(m, T.DoubleType()) for m in MEASURES]
    + [("weather_main", T.StringType()), ("weather_description", T.StringType()),
       ("summary", T.StringType()), ("extracted_at", T.TimestampNTZType())]
)

SCORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("is_ideal_temp", T.BooleanType()), ("is_low_rain", T.BooleanType()),
    ("is_low_wind", T.BooleanType()), ("is_ideal_humidity", T.BooleanType()),
    ("comfort_score", T.DoubleType()), ("is_ideal_day", T.BooleanType()),
    ("month", T.StringType()), ("year", T.IntegerType()), ("day_of_week", T.StringType()),
]

SCORED_FIELDS = RAW_FIELDS + SCORE_FIELDS

RAW_COLUMNS = [n for n, _ in RAW_FIELDS]
SCORED_COLUMNS = [n for n, _ in SCORED_FIELDS]
FIELD_TYPES = dict(SCORED_FIELDS)

RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS])
SCORED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SCORED_FIELDS])

# Star schema: fact measures are scored columns 3-16 and 19-26.
FACT_MEASURES = SCORED_COLUMNS[2:16] + SCORED_COLUMNS[18:26]
