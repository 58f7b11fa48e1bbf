"""Every comfort analysis equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fairday.plans import analytics as A

from .conftest import assert_same_rows, data_dir, duck

CASES = [
    (A.monthly_comfort_stats, A.MONTHLY_COMFORT_STATS_SQL),
    (A.rank_months, A.RANK_MONTHS_SQL),
    (A.best_month_per_city, A.BEST_MONTH_PER_CITY_SQL),
    (A.comfort_map, A.COMFORT_MAP_SQL),
    (A.monthly_climate_means, A.MONTHLY_CLIMATE_MEANS_SQL),
    (A.monthly_ideal_days, A.MONTHLY_IDEAL_DAYS_SQL),
    (A.monthly_ideal_ratio, A.MONTHLY_IDEAL_RATIO_SQL),
    (A.monthly_comfort_profile, A.MONTHLY_COMFORT_PROFILE_SQL),
    (A.city_recommendation, A.CITY_RECOMMENDATION_SQL),
    (A.city_month_report, A.CITY_MONTH_REPORT_SQL),
    (A.rainy_days_per_city, A.RAINY_DAYS_PER_CITY_SQL),
    (A.city_weather_conditions, A.CITY_WEATHER_CONDITIONS_SQL),
    (A.temperature_category_counts, A.TEMPERATURE_CATEGORY_COUNTS_SQL),
    (A.top_city_annual_comfort, A.TOP_CITY_ANNUAL_COMFORT_SQL),
    (A.total_ideal_days, A.TOTAL_IDEAL_DAYS_SQL),
    (A.best_cities_overall, A.BEST_CITIES_OVERALL_SQL),
    (A.best_months_overall, A.BEST_MONTHS_OVERALL_SQL),
    (A.seasonal_comfort, A.SEASONAL_COMFORT_SQL),
    (A.city_most_ideal_month, A.CITY_MOST_IDEAL_MONTH_SQL),
    (A.city_ideal_days_in_year, A.CITY_IDEAL_DAYS_IN_YEAR_SQL),
    (A.city_ideal_share, A.CITY_IDEAL_SHARE_SQL),
    (A.city_comfort_by_year, A.CITY_COMFORT_BY_YEAR_SQL),
    (A.city_ideal_days_by_month, A.CITY_IDEAL_DAYS_BY_MONTH_SQL),
    (A.city_comfort_trend, A.CITY_COMFORT_TREND_SQL),
    (A.compare_cities_in_month, A.COMPARE_CITIES_IN_MONTH_SQL),
    (A.rolling_ideal_days, A.ROLLING_IDEAL_DAYS_SQL),
    (A.list_cities, A.LIST_CITIES_SQL),
    (A.slice_observations, A.SLICE_OBSERVATIONS_SQL),
    (A.daylight_vs_rain, A.DAYLIGHT_VS_RAIN_SQL),
    (A.negative_values, A.NEGATIVE_VALUES_SQL),
    (A.extreme_temperature_days, A.EXTREME_TEMPERATURE_DAYS_SQL),
    (A.daily_metric_series, A.DAILY_METRIC_SERIES_SQL),
    (A.impute_city_median, A.IMPUTE_CITY_MEDIAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = data_dir(scale) if scale != "odd" else data_dir("odd")
    got = job(spark, root)
    want = duck(scale).sql(sql)
    assert got.columns == [c for c in want.columns], (got.columns, want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())
