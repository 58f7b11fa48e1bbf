"""Forecast outlook and accuracy, archive agreement, nearby cities and the raw store, against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fairday.operators import agreement, nearby, outlook
from fairday.plans import analytics, ingest, warehouse
from fairday.schemas import RAW_SCHEMA, SCORED_COLUMNS
from fairday.functions.scoring import with_scores

from .conftest import assert_same_rows, data_dir, duck

PAYLOADS = "fetch_id long, city string, run_ts timestamp_ntz, payload string, error string, landed_at timestamp_ntz"


@pytest.mark.parametrize("plan, sql", [
    (analytics.best_city_nearby, analytics.BEST_CITY_NEARBY_SQL),
    (warehouse.archive_live_agreement, warehouse.ARCHIVE_LIVE_AGREEMENT_SQL)], ids=["nearby", "agreement"])
def test_equals_sql_over_all_pairs(spark, plan, sql):
    got = plan(spark, data_dir("sf0.01"))
    want = duck("sf0.01").sql(sql)
    rows = want.select(*[f'"{c}"' for c in got.columns]).fetchall()
    assert rows and len(rows) == got.count()
    assert_same_rows(got.collect(), rows)


def slot(day: str, temp=20.0, rain=0.0, wind=2.0, humidity=50):
    """A made-up forecast slot; None leaves a measure out."""
    out = {"dt_txt": f"{day} 09:00:00", "main": {"temp": temp, "humidity": humidity}, "wind": {"speed": wind}}
    if rain is not None:
        out["rain"] = {"3h": rain}
    return out


def fetch(fetch_id, city, run, slots, text=None):
    stamp = dt.datetime.fromisoformat(run)
    return fetch_id, city, stamp, text or json.dumps({"list": slots}), None, stamp


def test_outlook_takes_the_latest_usable_forecast(spark):
    rows = [
        fetch(1, "Oslo", "2025-06-01T06:00", [slot("2025-06-01", 1.0)]),
        fetch(2, "Oslo", "2025-06-02T06:00", [
            slot("2025-06-02", 21.9), slot("2025-06-02", 22.1, rain=None), slot("2025-06-02", None, 0.0, 2.0, None),
            {**slot("2025-06-03", 21.99), "rain": {}}, {"dt_txt": None, "main": {"temp": 99}}, {"main": {"temp": 99}},
            slot("2025-06-04", None), {**slot("2025-06-05", 25.0), "rain": None}]),
        fetch(3, "Oslo", "2025-06-03T06:00", [], "{cut off"), fetch(4, "Oslo", "2025-06-03T07:00", []),
        fetch(5, "Rome", "2025-06-02T06:00", [slot("2025-06-04", 25.0, 1.5)]),
        fetch(6, "Rome", "2025-06-02T06:00", [slot("2025-06-04", 25.0, 0.1), slot("2025-06-04", 25.0, 0.2)])]
    got = outlook.forecast_outlook(spark.createDataFrame(rows + rows[1:2], PAYLOADS)).collect()
    day = lambda n: dt.date(2025, 6, n)
    assert {tuple(r) for r in got} == {
        ("Oslo", day(2), 2, 0, 3, 22.0, 0.0, 2.0, 50.0, 1.0, True),
        ("Oslo", day(3), 2, 1, 1, 21.99, 0.0, 2.0, 50.0, 0.6, False),
        ("Rome", day(4), 6, 2, 2, 25.0, 0.15, 2.0, 50.0, 0.7, False)}


def test_accuracy_pairs_forecasts_with_later_readings(spark):
    payloads = [fetch(1, "Oslo", "2025-06-01T06:00", [slot("2025-06-01", 23.0), slot("2025-06-02", 20.0)]),
                fetch(2, "Oslo", "2025-06-02T06:00", [slot("2025-06-02", 26.0), slot("2025-06-09", 20.0)]),
                fetch(3, "Oslo", "2025-06-01T18:00", [slot("2025-06-02", 25.0)])]
    reading = lambda stamp, temp, humidity=50.0: {
        "city": "Oslo", "timestamp": dt.datetime.fromisoformat(stamp), "temp_C": temp, "rain_1d": 0.0, "wind_speed": 1.0,
        "humidity": humidity}
    daily = [reading("2025-06-01T06:00", 23.0), reading("2025-06-02T06:00", 22.0), reading("2025-06-02T18:00", 24.0),
             reading("2025-06-02T19:00", 90.0, float("nan")), reading("2025-06-02T19:00", 90.0, None)]
    pad = [{f.name: r.get(f.name) for f in RAW_SCHEMA} for r in daily]
    got = outlook.forecast_accuracy(spark.createDataFrame(payloads + payloads[:1], PAYLOADS),
                                    spark.createDataFrame(pad + pad[:2], RAW_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("Oslo", 0, 2, 1.5, 1.5, 1.0), ("Oslo", 1, 2, -0.5, 2.5, 0.5)}


def test_agreement_equals_all_pairs_with_gaps_that_cancel(spark):
    r = random.Random(3)

    def side(n, nan):
        values = [0.0, 5.5, 23.0, 25.25, None, nan]
        rows = [{"city": r.choice("ab"), "timestamp": dt.datetime(2025, r.randint(1, 2), r.randint(1, 2), r.randint(0, 23)),
                 "temp_C": r.choice(values), "rain_1d": r.choice(values), "wind_speed": r.choice(values), "humidity": 50.0}
                for _ in range(n)]
        return with_scores(spark.createDataFrame([{f.name: x.get(f.name) for f in RAW_SCHEMA} for x in rows + rows[:9]],
                                                 RAW_SCHEMA)).select(*SCORED_COLUMNS)

    archive, live = side(60, float("nan")), side(80, None)
    plain = lambda x: {c: None if v != v else v for c, v in x.asDict().items()}  # NaN counts as null
    a, b = ({tuple(x.values()): x for x in map(plain, s.collect())}.values() for s in (archive, live))
    want = defaultdict(list)
    for x in a:
        for y in b:
            if (x["city"], x["timestamp"].date()) == (y["city"], y["timestamp"].date()):
                want[x["city"], x["month"]].append((x, y))
    got = {(g["city"], g["month"]): g for g in agreement.archive_live_agreement(archive, live).collect()}
    assert set(got) == set(want)
    for key, pairs in want.items():
        assert got[key]["pairs"] == len(pairs)
        assert got[key]["ideal_agreement"] == pytest.approx(sum(x["is_ideal_day"] == y["is_ideal_day"] for x, y in pairs) / len(pairs))
        scores = [Fraction(round(10 * y["comfort_score"]) - round(10 * x["comfort_score"]), 10) for x, y in pairs]
        assert got[key]["score_gap"] == float(sum(scores) / len(pairs))
        temps = [y["temp_C"] - x["temp_C"] for x, y in pairs if None not in (x["temp_C"], y["temp_C"])]
        assert got[key]["temp_gap"] == pytest.approx(sum(temps) / len(temps))


@pytest.mark.parametrize("n", [0, 1, 3, 4, 200])
def test_nearest_cities_equal_all_pairs(spark, n):
    """Poles, the date line, crowded spots and shared positions."""
    r = random.Random(n)
    spots = [(90.0, 0.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0), (10.001, 179.999), (50.0, 8.0), (50.0, 8.0), (50.0001, 8.0)]
    places = (spots + [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(60)]
              + [(48 + r.random() / 10, 2 + r.random() / 10) for _ in range(200)])[:n]
    rows = spark.createDataFrame([(f"c{i:03}", *p) for i, p in enumerate(places)], "city string, lat double, lon double")
    distance = nearby.great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    want = defaultdict(list)
    for a, b, km in rows.alias("a").join(rows.alias("b"), F.expr("a.city != b.city")).select("a.city", "b.city", distance).collect():
        want[a].append((km, b))
    got = defaultdict(list)
    for a, b, km in nearby.nearest_cities(rows).collect():
        got[a].append((km, b))
    assert {a: sorted(x) for a, x in got.items()} == {a: sorted(x)[:3] for a, x in want.items()}


def test_raw_store_keeps_the_last_run_of_each_day(spark, scratch_dir):
    root, store = data_dir("sf0.001"), f"{scratch_dir}/store"
    stored = ingest.rebuild_raw_store(spark, root, store).collect()
    raw = ingest.FC.extract_daily_forecasts(ingest.read_table(spark, root, "forecast_payloads")).collect()
    last, runs = {}, defaultdict(int)
    for row in sorted(raw, key=lambda x: (x["timestamp"], x["fetch_id"])):
        key = row["city"], row["timestamp"].date()
        last[key] = row["fetch_id"], row["temp_C"], row["wind_gust"]
        runs[key] += 1
    assert {(r["city"], r["run_date"]): (r["fetch_id"], r["temp_C"], r["wind_gust"]) for r in stored} == last
    assert {(r["city"], r["run_date"]): r["runs"] for r in stored} == runs and len(stored) == len(last)
    # A rerun of one city with other data changes its row alone.
    city, day = max(last, key=lambda k: (sum(d == k[1] for _, d in last), k))
    payloads = ingest.read_table(spark, root, "forecast_payloads")
    first = payloads.where((F.col("city") == city) & (F.to_date("run_ts") == F.lit(day))).where("payload is not null").orderBy("run_ts")
    ingest.replay_runs(first.withColumn("fetch_id", F.col("fetch_id") + 10_000_000), store, city, day)
    after = ingest.read_day_partitions(spark, store, ingest.RAW_STORE_SCHEMA).collect()
    changed = {(r["city"], r["run_date"]) for r in after if r["fetch_id"] != last[r["city"], r["run_date"]][0]}
    assert changed == {(city, day)} and len(after) == len(stored)
