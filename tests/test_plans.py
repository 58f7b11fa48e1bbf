"""Physical plans: filters reach the scan, no Python runs in the hot paths, no global window over rows."""

from __future__ import annotations

import re

import pytest

from fairday.plans import analytics as A, ingest as I, profiling as P

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [A.best_month_per_city, A.rolling_ideal_days, A.city_month_report,
                                 A.impute_city_median, I.parse_forecast_slots, I.reject_bad_payloads,
                                 P.describe_columns, P.box_statistics])
def test_no_python_evaluation(spark, job):
    text = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PYTHON_NODES), text[:2000]


def test_scoring_inputs_filter_reaches_scan(spark):
    text = plan_of(A.best_month_per_city(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[IsNotNull\(temp_C\), IsNotNull\(rain_1d\)", text), text[:3000]


def test_range_filters_reach_scan(spark):
    text = plan_of(A.extreme_temperature_days(spark, data_dir("sf0.001")))
    assert "Or(GreaterThan(temp_C,30.0),LessThan(temp_C,0.0))" in text
    text = plan_of(A.slice_observations(spark, data_dir("sf0.001"), year=2024))
    assert "GreaterThanOrEqual(timestamp" in text


def test_only_needed_columns_are_read(spark):
    text = plan_of(A.daily_metric_series(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"city", "timestamp", "temp_C"}


def test_rolling_count_has_no_window_over_all_rows_of_a_city(spark):
    text = optimized_of(A.rolling_ideal_days(spark, data_dir("sf0.001")))
    # Windows run over the small table of per-partition blocks, never over a city's rows in time order.
    assert "windowspecdefinition" in text
    assert not re.search(r"windowspecdefinition\(city#\d+, timestamp#\d+", text)
    assert all("_pid" in m for m in re.findall(r"windowspecdefinition\(([^)]*)", text))


@pytest.mark.parametrize("job", [A.city_most_ideal_month, A.city_ideal_days_in_year, A.city_ideal_share,
                                 A.city_ideal_days_by_month])
def test_year_reaches_scan(spark, job):
    assert "GreaterThanOrEqual(timestamp" in plan_of(job(spark, data_dir("sf0.001"), year=2024))


def test_no_payload_text_is_shuffled(spark):
    text = plan_of(I.parse_forecast_slots(spark, data_dir("sf0.001")))
    below = text[text.index("Exchange hashpartitioning(fetch_id"):]
    assert "payload" not in below.splitlines()[1]
