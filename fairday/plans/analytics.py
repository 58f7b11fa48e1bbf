"""Comfort analytics jobs over the raw daily table.

Each job builds the scoring base from ``daily_readings`` and hands it to an operator.
The SQL constants state the same answers in plain SQL over the same tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comfort_map as maps, dashboard, monthly, observations, nearby
from ..operators.base import in_year, scoring_base
from ..sources.tables import read_table


def _base(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return scoring_base(in_year(read_table(spark, root, "daily_readings"), year))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_readings")


def best_month_per_city(spark, root):
    """Each city's single best calendar month by mean comfort score; tied tops give no row."""
    return monthly.best_month_per_city(monthly.monthly_comfort_stats(_base(spark, root))).select(
        "city", "month", "avg_comfort_score", "ideal_day_pct", "total_days", "score_rank")


def monthly_comfort_stats(spark, root):
    return monthly.monthly_comfort_stats(_base(spark, root)).select(
        "city", "month", "avg_comfort_score", "ideal_day_pct", "total_days")


def best_city_nearby(spark, root, neighbours: int = 3):
    """For every city and month, the most comfortable among the city and its nearest neighbours."""
    return nearby.best_city_nearby(monthly_comfort_stats(spark, root), read_table(spark, root, "places"), neighbours)


def comfort_map(spark, root, zooms: int = 6):
    """Comfort of each part of the world per month, from the whole globe down to small areas."""
    return maps.comfort_map(_base(spark, root), read_table(spark, root, "places"), zooms)


def rank_months(spark, root):
    return monthly.rank_months(monthly.monthly_comfort_stats(_base(spark, root))).select(
        "city", "month", "avg_comfort_score", "ideal_day_pct", "total_days", "score_rank")


def city_recommendation(spark, root):
    return monthly.city_recommendation(_base(spark, root))


def monthly_ideal_ratio(spark, root):
    return monthly.monthly_ideal_ratio(_base(spark, root))


def monthly_comfort_profile(spark, root):
    return monthly.monthly_comfort_profile(_base(spark, root))


def monthly_climate_means(spark, root):
    return monthly.monthly_climate_means(_base(spark, root))


def monthly_ideal_days(spark, root):
    return monthly.monthly_ideal_days(_base(spark, root))


def city_month_report(spark, root):
    return monthly.city_month_report(_base(spark, root))


def city_weather_conditions(spark, root):
    """What the weather is like: share of days per city and month by dominant condition."""
    return monthly.city_weather_conditions(_base(spark, root))


def rainy_days_per_city(spark, root):
    return observations.rainy_days_per_city(_daily(spark, root))


def temperature_category_counts(spark, root, city: str | None = None):
    return observations.temperature_category_counts(_daily(spark, root), city)


def top_city_annual_comfort(spark, root):
    return dashboard.top_city_annual_comfort(_base(spark, root))


def total_ideal_days(spark, root):
    return dashboard.total_ideal_days(_base(spark, root))


def best_cities_overall(spark, root, k: int = 10):
    return dashboard.best_cities_overall(_base(spark, root), k)


def best_months_overall(spark, root):
    return dashboard.best_months_overall(_base(spark, root))


def seasonal_comfort(spark, root):
    return dashboard.seasonal_comfort(_base(spark, root))


def city_most_ideal_month(spark, root, city=None, year=None):
    return dashboard.city_most_ideal_month(_base(spark, root, year), city)


def city_ideal_days_in_year(spark, root, city=None, year=None):
    return dashboard.city_ideal_days_in_year(_base(spark, root, year), city)


def city_ideal_share(spark, root, city=None, year=None):
    return dashboard.city_ideal_share(_base(spark, root, year), city)


def city_comfort_by_year(spark, root, city=None):
    return dashboard.city_comfort_by_year(_base(spark, root), city)


def city_ideal_days_by_month(spark, root, city=None, year=None):
    return dashboard.city_ideal_days_by_month(_base(spark, root, year), city)


def city_comfort_trend(spark, root, city=None):
    return dashboard.city_comfort_trend(_base(spark, root), city)


def compare_cities_in_month(spark, root, month: str = "July"):
    return dashboard.compare_cities_in_month(_base(spark, root), month)


def rolling_ideal_days(spark, root):
    return observations.rolling_ideal_days(_base(spark, root))


def impute_city_median(spark, root):
    return observations.impute_city_median(_daily(spark, root))


def list_cities(spark, root):
    return observations.list_cities(_daily(spark, root))


def preview_rows(spark, root):
    return observations.preview_rows(_daily(spark, root))


def slice_observations(spark, root, city=None, month=None, year=None):
    return observations.slice_observations(_daily(spark, root), city, month, year)


def daylight_vs_rain(spark, root):
    return observations.daylight_vs_rain(_daily(spark, root))


def negative_values(spark, root, column: str = "wind_speed"):
    return observations.negative_values(_daily(spark, root), column)


def extreme_temperature_days(spark, root):
    return observations.extreme_temperature_days(_daily(spark, root))


def daily_metric_series(spark, root, column: str = "temp_C"):
    return observations.daily_metric_series(_daily(spark, root), column)


# ---------------------------------------------------------------------------
# The same answers in SQL over the stored tables.

SCORED_BASE_SQL = """
WITH base AS (
  SELECT DISTINCT * FROM daily_readings
  WHERE temp_C IS NOT NULL AND NOT isnan(temp_C) AND rain_1d IS NOT NULL AND NOT isnan(rain_1d)
    AND wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND humidity IS NOT NULL AND NOT isnan(humidity)
), scored AS (
  SELECT *,
    (CASE WHEN temp_C BETWEEN 22 AND 28 THEN 4 ELSE 0 END + CASE WHEN rain_1d = 0 THEN 3 ELSE 0 END
     + CASE WHEN wind_speed < 5 THEN 2 ELSE 0 END + CASE WHEN humidity BETWEEN 30 AND 70 THEN 1 ELSE 0 END) AS tenths,
    (temp_C BETWEEN 22 AND 28 AND rain_1d = 0 AND wind_speed < 5) AS ideal,
    strftime(timestamp, '%B') AS month, CAST(month(timestamp) AS INTEGER) AS month_no,
    CAST(year(timestamp) AS INTEGER) AS yr
  FROM base
)"""

MONTHLY_COMFORT_STATS_SQL = SCORED_BASE_SQL + """
SELECT city, month, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score,
       count(*) FILTER (WHERE ideal) / count(*)::DOUBLE AS ideal_day_pct, count(*) AS total_days
FROM scored GROUP BY city, month"""

RANK_MONTHS_SQL = """
WITH stats AS (""" + MONTHLY_COMFORT_STATS_SQL + """)
SELECT *, rank() OVER (PARTITION BY city ORDER BY avg_comfort_score DESC)
          + (count(*) OVER (PARTITION BY city, avg_comfort_score) - 1) / 2 AS score_rank
FROM stats"""

BEST_MONTH_PER_CITY_SQL = "SELECT * FROM (" + RANK_MONTHS_SQL + ") WHERE score_rank = 1"

MONTHLY_CLIMATE_MEANS_SQL = SCORED_BASE_SQL + """
SELECT city, month, avg(temp_C) AS avg_temp_c, avg(rain_1d) AS avg_rain_1d FROM scored GROUP BY city, month"""

MONTHLY_IDEAL_DAYS_SQL = SCORED_BASE_SQL + """
SELECT city, month, count(*) AS ideal_days FROM scored WHERE ideal GROUP BY city, month"""

CITY_MONTH_GRID_SQL = SCORED_BASE_SQL + """,
grid AS (SELECT c.city, m.month_no FROM (SELECT DISTINCT city FROM scored) c,
         (SELECT unnest(range(1, 13))::INTEGER AS month_no) m),
agg AS (SELECT city, month_no, sum(tenths) AS t, count(*) FILTER (WHERE ideal) AS i, count(*) AS n
        FROM scored GROUP BY city, month_no)
SELECT g.city, strftime(make_date(2000, g.month_no, 1), '%B') AS month, g.month_no, agg.t, agg.i, agg.n
FROM grid g LEFT JOIN agg USING (city, month_no)"""

MONTHLY_IDEAL_RATIO_SQL = ("SELECT city, month, month_no, i / n::DOUBLE AS ideal_day_ratio FROM ("
                           + CITY_MONTH_GRID_SQL + ")")
MONTHLY_COMFORT_PROFILE_SQL = ("SELECT city, month, month_no, t::DOUBLE / (10 * n) AS avg_comfort_score FROM ("
                               + CITY_MONTH_GRID_SQL + ")")

CITY_RECOMMENDATION_SQL = """
WITH stats AS (""" + MONTHLY_COMFORT_STATS_SQL.replace("SELECT city, month,", "SELECT city, month, min(month_no) AS month_no,") + """)
SELECT city,
  arg_max(month, (ideal_day_pct, -month_no)) AS best_ratio_month, max(ideal_day_pct) AS best_ideal_ratio,
  arg_max(month, (avg_comfort_score, -month_no)) AS best_score_month, max(avg_comfort_score) AS best_avg_score
FROM stats GROUP BY city"""

CITY_MONTH_REPORT_SQL = SCORED_BASE_SQL + """,
stats AS (
  SELECT city, month, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score,
         count(*) FILTER (WHERE ideal) / count(*)::DOUBLE AS ideal_day_pct, count(*) AS total_days,
         count(*) FILTER (WHERE ideal) AS ideal_days, avg(temp_C) AS avg_temp_c, avg(rain_1d) AS avg_rain_1d
  FROM scored GROUP BY city, month)
SELECT *, rank() OVER (PARTITION BY city ORDER BY avg_comfort_score DESC)
          + (count(*) OVER (PARTITION BY city, avg_comfort_score) - 1) / 2 AS score_rank
FROM stats"""

CITY_WEATHER_CONDITIONS_SQL = SCORED_BASE_SQL + """
SELECT city, month, weather_main, count(*) AS days,
       count(*) / (sum(count(*)) OVER (PARTITION BY city, month))::DOUBLE AS share
FROM scored GROUP BY city, month, weather_main"""

RAINY_DAYS_PER_CITY_SQL = """
SELECT city, count(*) AS rainy_days FROM (SELECT DISTINCT * FROM daily_readings)
WHERE rain_1d > 0 AND NOT isnan(rain_1d) GROUP BY city"""

TEMPERATURE_CATEGORY_COUNTS_SQL = """
SELECT strftime(timestamp, '%B') AS month,
  CASE WHEN temp_C <= 18 THEN 'Too Cold' WHEN temp_C <= 30 THEN 'Comfortable' ELSE 'Too Hot' END AS temp_category,
  count(*) AS days
FROM (SELECT DISTINCT * FROM daily_readings) WHERE temp_C IS NOT NULL AND NOT isnan(temp_C) GROUP BY 1, 2"""

TOP_CITY_ANNUAL_COMFORT_SQL = SCORED_BASE_SQL + """,
per AS (SELECT yr, city, sum(tenths)::DOUBLE / (10 * count(*)) AS a FROM scored GROUP BY yr, city)
SELECT yr AS year, arg_min(city, (-a, city)) AS city, max(a) AS avg_comfort_score FROM per GROUP BY yr"""

TOTAL_IDEAL_DAYS_SQL = SCORED_BASE_SQL + """
SELECT count(*) FILTER (WHERE ideal) AS ideal_days, count(*) AS total_days FROM scored"""

BEST_CITIES_OVERALL_SQL = SCORED_BASE_SQL + """,
per AS (SELECT city, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score,
               count(*) FILTER (WHERE ideal) AS ideal_days FROM scored GROUP BY city),
pos AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_comfort_score DESC, city) AS INTEGER) AS position FROM per)
SELECT position, city, avg_comfort_score, ideal_days FROM pos WHERE position <= 10"""

BEST_MONTHS_OVERALL_SQL = SCORED_BASE_SQL + """,
per AS (SELECT month_no, min(month) AS month, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score
        FROM scored GROUP BY month_no)
SELECT month, avg_comfort_score,
       CAST(row_number() OVER (ORDER BY avg_comfort_score DESC, month_no) AS INTEGER) AS position FROM per"""

SEASONAL_COMFORT_SQL = SCORED_BASE_SQL + """
SELECT city,
  sum(tenths) FILTER (WHERE month_no IN (12, 1, 2)) ::DOUBLE / (10 * count(*) FILTER (WHERE month_no IN (12, 1, 2))) AS djf,
  sum(tenths) FILTER (WHERE month_no IN (3, 4, 5)) ::DOUBLE / (10 * count(*) FILTER (WHERE month_no IN (3, 4, 5))) AS mam,
  sum(tenths) FILTER (WHERE month_no IN (6, 7, 8)) ::DOUBLE / (10 * count(*) FILTER (WHERE month_no IN (6, 7, 8))) AS jja,
  sum(tenths) FILTER (WHERE month_no IN (9, 10, 11)) ::DOUBLE / (10 * count(*) FILTER (WHERE month_no IN (9, 10, 11))) AS son
FROM scored GROUP BY city"""

CITY_MOST_IDEAL_MONTH_SQL = SCORED_BASE_SQL + """,
per AS (SELECT city, yr, month_no, min(month) AS month, count(*) FILTER (WHERE ideal) AS n FROM scored
        GROUP BY city, yr, month_no)
SELECT city, yr AS year, CASE WHEN max(n) > 0 THEN arg_max(month, (n, -month_no)) END AS month,
       max(n) AS ideal_days FROM per GROUP BY city, yr"""

CITY_IDEAL_DAYS_IN_YEAR_SQL = SCORED_BASE_SQL + """
SELECT city, yr AS year, count(*) FILTER (WHERE ideal) AS ideal_days, count(*) AS total_days
FROM scored GROUP BY city, yr"""

CITY_IDEAL_SHARE_SQL = SCORED_BASE_SQL + """
SELECT city, yr AS year, count(*) FILTER (WHERE ideal) / count(*)::DOUBLE AS ideal_share,
       1 - count(*) FILTER (WHERE ideal) / count(*)::DOUBLE AS non_ideal_share
FROM scored GROUP BY city, yr"""

CITY_COMFORT_BY_YEAR_SQL = SCORED_BASE_SQL + """
SELECT city, yr AS year, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score FROM scored GROUP BY city, yr"""

CITY_IDEAL_DAYS_BY_MONTH_SQL = SCORED_BASE_SQL + """,
cy AS (SELECT DISTINCT city, yr FROM scored),
grid AS (SELECT city, yr, unnest(range(1, 13))::INTEGER AS month_no FROM cy),
cnt AS (SELECT city, yr, month_no, count(*) FILTER (WHERE ideal) AS n FROM scored GROUP BY city, yr, month_no),
full_grid AS (SELECT g.city, g.yr, g.month_no, coalesce(cnt.n, 0) AS ideal_days
              FROM grid g LEFT JOIN cnt USING (city, yr, month_no))
SELECT city, yr AS year, strftime(make_date(2000, month_no, 1), '%B') AS month, month_no, ideal_days,
       ideal_days - lag(ideal_days) OVER (PARTITION BY city, yr ORDER BY month_no) AS change
FROM full_grid"""

CITY_COMFORT_TREND_SQL = SCORED_BASE_SQL + """,
per AS (SELECT city, yr, sum(tenths)::DOUBLE / (10 * count(*)) AS a FROM scored GROUP BY city, yr)
SELECT city, regr_slope(a, yr) AS slope,
  CASE WHEN abs(regr_slope(a, yr)) < 1e-9 THEN 'flat' WHEN regr_slope(a, yr) > 0 THEN 'rising'
       WHEN regr_slope(a, yr) < 0 THEN 'falling' END AS direction,
  count(*) AS years
FROM per GROUP BY city"""

COMPARE_CITIES_IN_MONTH_SQL = SCORED_BASE_SQL + """,
per AS (SELECT city, sum(tenths)::DOUBLE / (10 * count(*)) AS avg_comfort_score FROM scored WHERE month_no = 7
        GROUP BY city)
SELECT city, avg_comfort_score,
       CAST(row_number() OVER (ORDER BY avg_comfort_score DESC, city) AS INTEGER) AS position FROM per"""

ROLLING_IDEAL_DAYS_SQL = SCORED_BASE_SQL + """
SELECT city, timestamp, extracted_at, ideal AS is_ideal_day,
  CAST(sum(CAST(ideal AS INTEGER)) OVER (PARTITION BY city ORDER BY timestamp, extracted_at
       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS ideal_rolling_7
FROM scored"""

LIST_CITIES_SQL = """
SELECT city, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position
FROM (SELECT DISTINCT city FROM daily_readings)"""

SLICE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM daily_readings"

DAYLIGHT_VS_RAIN_SQL = """
SELECT city, timestamp, epoch_us(sunset - sunrise) / 1e6 AS daylight_seconds, rain_1d
FROM (SELECT DISTINCT * FROM daily_readings) WHERE sunrise IS NOT NULL AND sunset IS NOT NULL"""

NEGATIVE_VALUES_SQL = "SELECT * FROM daily_readings WHERE wind_speed < 0 AND NOT isnan(wind_speed)"

EXTREME_TEMPERATURE_DAYS_SQL = """
SELECT * FROM daily_readings WHERE (temp_C > 30 OR temp_C < 0) AND NOT isnan(temp_C)"""

DAILY_METRIC_SERIES_SQL = """
SELECT city, timestamp, avg(CASE WHEN isnan(temp_C) THEN NULL ELSE temp_C END) AS value, count(*) AS rows
FROM daily_readings GROUP BY city, timestamp"""

IMPUTE_CITY_MEDIAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_readings),
m AS (SELECT city,
  median(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END) AS mp,
  median(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS mh,
  median(CASE WHEN isnan(cloudiness) THEN NULL ELSE cloudiness END) AS mc,
  median(CASE WHEN isnan(precipitation_prob) THEN NULL ELSE precipitation_prob END) AS mr
  FROM d GROUP BY city)
SELECT city, timestamp, sunrise, sunset, temp_C, temp_min_C, temp_max_C, feels_like_C,
  coalesce(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END, mp, 0) AS pressure,
  coalesce(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END, mh, 0) AS humidity,
  wind_speed, wind_deg, wind_gust,
  coalesce(CASE WHEN isnan(cloudiness) THEN NULL ELSE cloudiness END, mc, 0) AS cloudiness,
  coalesce(CASE WHEN isnan(precipitation_prob) THEN NULL ELSE precipitation_prob END, mr, 0) AS precipitation_prob,
  rain_1d, weather_main, weather_description, summary, extracted_at
FROM d LEFT JOIN m USING (city)"""


# Compares every pair of cities, which the job itself avoids.
BEST_CITY_NEARBY_SQL = f"""
WITH scores AS ({MONTHLY_COMFORT_STATS_SQL}),
placed AS (
  SELECT name AS city, arg_min(lat, location_id) AS lat, arg_min(lon, location_id) AS lon
  FROM places WHERE NOT isnan(lat) AND NOT isnan(lon) AND name IN (SELECT city FROM scores) GROUP BY name),
pairs AS (
  SELECT a.city, b.city AS other, 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
  FROM placed a JOIN placed b ON a.city <> b.city),
reach AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city ORDER BY km, other) <= 3
  UNION ALL SELECT city, city, 0.0 FROM placed)
SELECT r.city, s.month, own.avg_comfort_score AS own_score, r.other AS best_city,
  s.avg_comfort_score AS best_score, r.km AS distance_km
FROM reach r JOIN scores s ON s.city = r.other JOIN scores own ON own.city = r.city AND own.month = s.month
QUALIFY row_number() OVER (PARTITION BY r.city, s.month
                           ORDER BY s.avg_comfort_score DESC, r.other <> r.city, r.km, r.other) = 1"""

COMFORT_MAP_SQL = f"""
WITH scores AS ({MONTHLY_COMFORT_STATS_SQL}),
placed AS (
  SELECT name AS city, arg_min(lat, location_id) AS lat, arg_min(lon, location_id) AS lon
  FROM places WHERE NOT isnan(lat) AND NOT isnan(lon) GROUP BY name),
cells AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, s.*,
    CAST(least(floor((lon + 180) / (180 / 2 ** zoom)), 2 * 2 ** zoom - 1) AS INTEGER) AS x,
    CAST(least(floor((lat + 90) / (180 / 2 ** zoom)), 2 ** zoom - 1) AS INTEGER) AS y
  FROM scores s JOIN placed USING (city), range(6) z(zoom)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT zoom, x, y, month, count(*) AS cities, CAST(sum(total_days) AS BIGINT) AS total_days,
  sum(avg_comfort_score * total_days) / sum(total_days) AS avg_comfort_score,
  sum(ideal_day_pct * total_days) / sum(total_days) AS ideal_day_pct,
  first(city ORDER BY avg_comfort_score DESC, city) AS best_city
FROM cells GROUP BY zoom, x, y, month"""
