"""City names with several spellings, and daily series with gaps, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
import pytest

from fairday.operators import city_names
from fairday.operators.outlook import fill_missing_days
from fairday.plans import ingest
from fairday.schemas import RAW_SCHEMA

from .conftest import assert_same_rows, data_dir, duck

PAYLOADS = "fetch_id long, city string, run_ts timestamp_ntz, payload string, error string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unified_names_match_sql(spark, scratch_dir, scale):
    got = ingest.unify_city_names(spark, data_dir(scale), f"{scratch_dir}/out")
    want = duck(scale).sql(ingest.UNIFY_CITY_NAMES_SQL)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.fetchall())
    config = spark.read.json(f"{scratch_dir}/out/config")
    assert config.count() == config.select(city_names.city_key("name")).distinct().count() > 0


def test_spellings_of_one_city_share_its_name(spark):
    places = spark.createDataFrame(
        [(3, "OSLO", 1.0, 2.0), (2, " Oslo\t", float("nan"), 2.0), (5, "Iı", 1.0, None), (6, "São  Paulo", 3.0, 4.0)],
        "location_id long, name string, lat double, lon double")
    at = dt.datetime(2025, 6, 1)
    reading = lambda city: tuple({"city": city, "timestamp": at, "extracted_at": at}.get(f.name) for f in RAW_SCHEMA)
    daily = spark.createDataFrame([reading(c) for c in ("oslo", "oslo", "Oslo\n", "rome", "Rome ", "São Paulo", None)], RAW_SCHEMA)
    payloads = spark.createDataFrame([(1, "ıI"), (1, "ıI"), (2, "oslo")], "fetch_id long, city string")
    names = city_names.unify_city_names(places, payloads, daily)
    assert {r["name"]: tuple(r)[1:] for r in names.collect()} == {
        "OSLO": (" Oslo\t", 2, 1.0, 2.0, 0, 0), " Oslo\t": (" Oslo\t", 2, 1.0, 2.0, 0, 0),
        "oslo": (" Oslo\t", 2, 1.0, 2.0, 1, 1), "Oslo\n": (" Oslo\t", 2, 1.0, 2.0, 0, 1),
        "Iı": ("Iı", 5, None, None, 0, 0), "ıI": ("Iı", 5, None, None, 1, 0),
        "São  Paulo": ("São  Paulo", 6, 3.0, 4.0, 0, 0), "São Paulo": (None, None, None, None, 0, 1),
        "rome": (None, None, None, None, 0, 1), "Rome ": (None, None, None, None, 0, 1)}
    unified = city_names.with_unified_cities(daily, names)
    assert sorted((r["city"] for r in unified.collect()), key=str) == [" Oslo\t", None, "Rome ", "São Paulo"]


def _fetch(fetch_id: int, run: str, temps: dict[int, float | None], whole: bool = True) -> tuple:
    """A made-up fetch; one that is not whole lacks the sun times, so it stores no day."""
    slots = [{"dt_txt": f"2025-06-{day:02d} 09:00:00",
              "main": {"temp": t, "temp_min": t, "temp_max": t, "feels_like": t, "pressure": 1, "humidity": 50},
              "wind": {"speed": 2, "deg": 1}, "clouds": {"all": 1}, "weather": [{"main": "Clear", "description": "clear"}]}
             for day, t in temps.items()]
    doc = {"list": slots} | ({"city": {"sunrise": 1, "sunset": 2}} if whole else {})
    return fetch_id, "Oslo", dt.datetime.fromisoformat(run), json.dumps(doc), None


def test_gaps_are_filled_from_the_latest_earlier_forecast(spark):
    rows = [
        _fetch(1, "2025-06-01T06:00", {1: 25.0, 2: 10.0, 3: 11.0}),
        _fetch(2, "2025-06-01T18:00", {1: 23.0, 2: 12.0}),
        _fetch(3, "2025-06-02T06:00", {2: 13.0, 3: 22.0}, whole=False),  # rejected, but a forecast all the same
        (4, "Oslo", dt.datetime(2025, 6, 3, 6), None, "timeout"),
        _fetch(5, "2025-06-06T06:00", {5: 1.0, 6: 14.0, 7: 15.0}),  # a past date is no forecast
        _fetch(6, "2025-06-06T18:00", {6: None, 7: 16.0}),  # no temperature, so the earlier run stays
    ]
    got = fill_missing_days(spark.createDataFrame(rows + rows[:2], PAYLOADS))
    day = lambda n: dt.date(2025, 6, n)
    assert [tuple(r) for r in got.orderBy("date").select("date", "source", "fetch_id", "lead_days", "temp_C",
                                                         "comfort_score", "is_ideal_day").collect()] == [
        (day(1), "stored", 2, 0, 23.0, 1.0, True), (day(2), "forecast", 3, 0, 13.0, 0.6, False),
        (day(3), "forecast", 3, 1, 22.0, 1.0, True), (day(4), "missing", None, None, None, None, None),
        (day(5), "missing", None, None, None, None, None), (day(6), "stored", 5, 0, 14.0, 0.6, False)]


def test_stored_days_are_those_of_the_extraction(spark):
    got = ingest.fill_missing_days(spark, data_dir("sf0.01"))
    raw = ingest.extract_daily_forecasts(spark, data_dir("sf0.01"))
    complete = raw.where("temp_C is not null and rain_1d is not null and wind_speed is not null and humidity is not null")
    last = complete.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.max_by(F.struct("fetch_id", "temp_C", "rain_1d", "wind_speed", "humidity"), F.struct("timestamp", "fetch_id")).alias("r"))
    assert_same_rows(got.where("source = 'stored'").select("city", "date", "fetch_id", "temp_C", "rain_1d", "wind_speed",
                                                           "humidity").collect(),
                     last.select("city", "date", "r.*").collect())
    assert got.count() == got.select("city", "date").distinct().count()
