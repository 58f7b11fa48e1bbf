"""Data-quality and distribution jobs over the raw daily table and the archive."""

from __future__ import annotations

from ..operators import profiling as P
from ..schemas import MEASURES
from ..sources.tables import read_table


def _daily(spark, root):
    return read_table(spark, root, "daily_readings")


def describe_columns(spark, root):
    return P.describe_columns(_daily(spark, root))


def all_null_columns(spark, root, table: str | None = None):
    names = [table] if table else ["daily_readings", "archive_days"]
    out = None
    for name in names:
        part = P.all_null_columns(read_table(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def zscore_outliers(spark, root, column: str = "temp_C", threshold: float = 4.0):
    return P.zscore_outliers(_daily(spark, root), column, threshold)


def histogram(spark, root, column: str = "temp_C", bins: int = 50, city: str | None = None):
    return P.histogram(_daily(spark, root), column, bins, city)


def density_curve(spark, root, column: str = "temp_C"):
    return P.density_curve(_daily(spark, root), column)


def box_statistics(spark, root):
    return P.box_statistics(_daily(spark, root))


def wind_distribution(spark, root):
    return P.wind_distribution(_daily(spark, root))


def data_quality_profile(spark, root):
    return P.data_quality_profile(_daily(spark, root))


def approx_column_quartiles(spark, root):
    return P.approx_column_quartiles(_daily(spark, root))


def approx_city_medians(spark, root):
    return P.approx_city_medians(_daily(spark, root))


# ---------------------------------------------------------------------------
# The same answers in SQL over the stored tables.

_LONG_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS value FROM daily_readings"
    for c in MEASURES)

DESCRIBE_COLUMNS_SQL = f"""
WITH long AS ({_LONG_MEASURES_SQL})
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM long GROUP BY column_name"""

ZSCORE_OUTLIERS_SQL = """
WITH v AS (SELECT city, timestamp, extracted_at, CASE WHEN isnan(temp_C) THEN NULL ELSE temp_C END AS value
           FROM daily_readings),
s AS (SELECT avg(value) AS m, stddev_pop(value) AS sd FROM v)
SELECT city, timestamp, extracted_at, value, (value - m) / sd AS z FROM v, s
WHERE sd > 0 AND (value - m) / sd > 4"""

HISTOGRAM_SQL = """
WITH v AS (SELECT temp_C AS x FROM daily_readings WHERE temp_C IS NOT NULL AND NOT isnan(temp_C)),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
b AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) AS bin FROM v, s),
bins AS (SELECT unnest(range(1, 51))::INTEGER AS bin)
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper, count(b.bin) AS count
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lo, w"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT temp_C AS x FROM daily_readings WHERE temp_C IS NOT NULL AND NOT isnan(temp_C)),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT unnest(range(0, 200))::INTEGER AS grid_index),
gx AS (SELECT grid_index, lo - 3 * h + grid_index * (hi - lo + 6 * h) / 199 AS x, n, h FROM g, s)
SELECT grid_index, gx.x, sum(exp(-0.5 * ((gx.x - v.x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density
FROM gx, v GROUP BY grid_index, gx.x, n, h"""

BOX_STATISTICS_SQL = """
WITH base AS (
  SELECT DISTINCT * FROM daily_readings
  WHERE temp_C IS NOT NULL AND NOT isnan(temp_C) AND rain_1d IS NOT NULL AND NOT isnan(rain_1d)
    AND wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND humidity IS NOT NULL AND NOT isnan(humidity)),
long AS (
  SELECT city, 'rain_1d' AS metric, rain_1d AS value FROM base
  UNION ALL
  SELECT city, 'comfort_score', (CASE WHEN temp_C BETWEEN 22 AND 28 THEN 4 ELSE 0 END
     + CASE WHEN rain_1d = 0 THEN 3 ELSE 0 END + CASE WHEN wind_speed < 5 THEN 2 ELSE 0 END
     + CASE WHEN humidity BETWEEN 30 AND 70 THEN 1 ELSE 0 END) / 10 FROM base),
q AS (SELECT city, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY city, metric)
SELECT q.city, q.metric, n, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) - 1e-9 AND value <= q3 + 1.5 * (q3 - q1) + 1e-9) AS whisker_low,
  max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) - 1e-9 AND value <= q3 + 1.5 * (q3 - q1) + 1e-9) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9) AS outliers
FROM q JOIN long USING (city, metric) GROUP BY q.city, q.metric, n, q1, median, q3"""

WIND_DISTRIBUTION_SQL = """
WITH v AS (SELECT city, wind_speed AS x FROM (SELECT DISTINCT * FROM daily_readings)
           WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed)),
s AS (SELECT city, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY city HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT city, unnest(range(0, 100))::INTEGER AS grid_index FROM s),
gx AS (SELECT g.city, grid_index, n, sd * pow(n, -0.2) AS h, q1, median, q3,
              lo - 2 * sd * pow(n, -0.2) + grid_index * (hi - lo + 4 * sd * pow(n, -0.2)) / 99 AS x
       FROM g JOIN s USING (city))
SELECT gx.city, grid_index, gx.x, sum(exp(-0.5 * ((gx.x - v.x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density,
       q1, median, q3
FROM gx JOIN v USING (city) GROUP BY gx.city, grid_index, gx.x, n, h, q1, median, q3"""

_DQ_PARTS = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS null_count,
  count(*) FILTER (WHERE {c} < 0) AS negative_count,
  count(*) FILTER (WHERE sd > 0 AND ({c} - m) / sd > 4 AND NOT isnan({c})) AS outlier_count,
  min(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS min, max(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS max,
  count(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) = 0 AS all_null
FROM daily_readings, (SELECT avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS m,
                             stddev_pop(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS sd FROM daily_readings)"""
                      for c in MEASURES)
DATA_QUALITY_PROFILE_SQL = _DQ_PARTS

ALL_NULL_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT 'daily_readings' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
     + (f" OR isnan({c})" if c in MEASURES else "") + f") AS null_count, "
     f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in MEASURES else "")
     + ") = count(*) AS all_null FROM daily_readings"
     for c in ["city", "timestamp", "sunrise", "sunset"] + MEASURES
     + ["weather_main", "weather_description", "summary", "extracted_at"]]
    + [f"SELECT 'archive_days', '{c}', count(*) FILTER (WHERE {c} IS NULL"
       + (f" OR isnan({c})" if c not in ("location_id", "time", "weather_code", "sunrise", "sunset") else "")
       + f"), count(*) FILTER (WHERE {c} IS NULL"
       + (f" OR isnan({c})" if c not in ("location_id", "time", "weather_code", "sunrise", "sunset") else "")
       + ") = count(*) FROM archive_days"
       for c in ["location_id", "time", "weather_code", "temperature_2m_mean", "temperature_2m_max",
                 "temperature_2m_min", "apparent_temperature_mean", "sunrise", "sunset", "sunshine_duration",
                 "rain_sum", "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant"]])
