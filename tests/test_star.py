"""Star schema loading laws: stable ids, idempotent reloads, incremental equals full."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fairday.operators import star as S
from fairday.plans import warehouse as W

from .conftest import data_dir

NATURAL = ["city", "date_value", "weather_main", "weather_description", "sunrise", "sunset", "temp_C", "rain_1d",
           "extracted_at", "comfort_score", "is_ideal_day"]


def _facts(df):
    return sorted((tuple(r[c] for c in NATURAL) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_full_load_and_reload(spark, scratch_dir):
    rows = W.merged_rows(spark, data_dir("sf0.01")).persist()
    store = W.StarStore(spark, scratch_dir)
    first = store.load(rows, "first")
    facts1 = S.facts_with_keys(first)
    assert facts1.count() == rows.count()
    second = store.load(rows, "again")
    assert second.facts.count() == first.facts.count()
    assert sorted(map(tuple, S.facts_with_keys(second).collect()), key=str) == sorted(map(tuple, facts1.collect()), key=str)
    for dim, key in ((first.dim_city, "city_id"), (first.dim_date, "date_id"), (first.dim_weather, "weather_id"),
                     (first.facts, "fact_id")):
        assert dim.select(key).distinct().count() == dim.count()
        assert dim.where(F.col(key) <= 0).count() == 0
    assert first.dim_weather.where(F.col("weather_main").isNull() & F.col("weather_description").isNull()).count() <= 1
    assert S.blocking_violations(S.integrity_violations(first)).count() == 0
    nulls = facts1.where(F.col("weather_main").isNull() | F.col("weather_description").isNull())
    assert nulls.where(F.col("weather_id").isNotNull()).count() == 0
    rows.unpersist()


def test_incremental_equals_full_and_keeps_ids(spark, scratch_dir):
    rows = W.merged_rows(spark, data_dir("sf0.01")).persist()
    store = W.StarStore(spark, scratch_dir + "/inc")
    early = store.load(rows.where(F.col("timestamp") < F.lit(dt.datetime(2024, 1, 1))), "early")
    early_ids = {(r["city_name"], r["city_id"]) for r in early.dim_city.collect()}
    early_facts = {r["fact_id"] for r in early.facts.collect()}
    final = store.load(rows, "all")
    assert early_ids <= {(r["city_name"], r["city_id"]) for r in final.dim_city.collect()}
    assert early_facts <= {r["fact_id"] for r in final.facts.collect()}
    full = W.StarStore(spark, scratch_dir + "/full").load(rows, "full")
    assert _facts(S.facts_with_keys(final)) == _facts(S.facts_with_keys(full))
    rows.unpersist()


def test_backfill_publishes_every_date_and_resumes(spark, scratch_dir, monkeypatch):
    rows = W.merged_rows(spark, data_dir("sf0.001")).persist()
    whole = W.StarStore(spark, scratch_dir + "/whole")
    star = W.backfill_star(whole, rows, dates_per_load=5000)
    facts = sorted(map(tuple, S.facts_with_keys(star).collect()), key=str)
    dates = sorted({r[0] for r in rows.select(F.to_date("timestamp")).distinct().collect()})
    full = W.StarStore(spark, scratch_dir + "/full").load(rows, "full")
    assert _facts(S.facts_with_keys(star)) == _facts(S.facts_with_keys(full))

    # A version holds the dates up to its own, with the dimension rows they need and no others.
    assert whole.versions.latest()["version"] == len(dates)
    middle = len(dates) // 2
    then, marker = whole.current(middle)
    assert marker["label"] == f"through {dates[middle - 1]}"
    early = rows.where(F.to_date("timestamp") <= F.lit(dates[middle - 1]))
    assert then.facts.count() == early.count()
    assert {r[0] for r in then.dim_city.select("city_name").collect()} == {
        r[0] for r in early.select("city").distinct().collect()}
    assert then.dim_weather.count() == early.select("weather_main", "weather_description").distinct().count()

    # By default, too, a stop leaves the versions of earlier loads.
    default = W.StarStore(spark, scratch_dir + "/default")
    load_once = default.load
    monkeypatch.setattr(default, "load", lambda *a, **k: load_once(*a, **k) if not default.versions.latest() else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        W.backfill_star(default, rows)
    assert 0 < default.versions.latest()["version"] < len(dates)

    # Stopped in its third load, then started again.
    stopped = W.StarStore(spark, scratch_dir + "/stopped")
    load, calls = stopped.load, []

    def failing_load(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return load(*args, **kwargs)

    monkeypatch.setattr(stopped, "load", failing_load)
    span = (dates[-1] - dates[0]).days // 4 + 1
    with pytest.raises(RuntimeError, match="stopped"):
        W.backfill_star(stopped, rows, dates_per_load=span)
    done = stopped.versions.latest()["version"]
    assert 0 < done < len(dates)
    W.backfill_star(stopped, rows, dates_per_load=span)
    assert sorted(map(tuple, S.facts_with_keys(stopped.current()[0]).collect()), key=str) == facts
    assert stopped.versions.latest()["version"] == len(dates)
    rows.unpersist()


def test_a_broken_star_is_not_published(spark, scratch_dir, monkeypatch):
    rows = W.merged_rows(spark, data_dir("sf0.001"))
    store = W.StarStore(spark, scratch_dir)
    grow = S.grow_dimensions

    def doubled_cities(*args):
        city, date, weather = grow(*args)
        return city.unionByName(city), date, weather

    monkeypatch.setattr(S, "grow_dimensions", doubled_cities)
    with pytest.raises(W.StarIntegrityError, match="duplicate_id"):
        store.load(rows, "broken")
    assert store.versions.latest() is None


def test_integrity_finds_broken_keys(spark):
    star = S.Star(
        spark.createDataFrame([(1, "A"), (1, "B")], S.DIM_CITY_SCHEMA),
        spark.createDataFrame([(1, dt.date(2024, 1, 1), 2024, "January", "Monday")], S.DIM_DATE_SCHEMA),
        spark.createDataFrame([(1, None, None), (2, None, None)], S.DIM_WEATHER_SCHEMA),
        S.Star.empty(spark).facts.unionByName(
            S.Star.empty(spark).facts.sparkSession.createDataFrame(
                [(1, 9, 1, None)], "fact_id bigint, city_id bigint, date_id bigint, weather_id bigint"),
            allowMissingColumns=True))
    kinds = {(r["table_name"], r["kind"]) for r in S.integrity_violations(star).collect()}
    assert ("dim_city", "duplicate_id") in kinds
    assert ("dim_weather", "duplicate_natural_key") in kinds
    assert ("weather_facts", "missing_reference") in kinds


def test_merge_rejects_mismatched_schemas(spark):
    from fairday.operators.merge import merge_history
    a = spark.createDataFrame([("x", dt.datetime(2024, 1, 1))], "city string, timestamp timestamp_ntz")
    b = spark.createDataFrame([(dt.datetime(2024, 1, 1), "x")], "timestamp timestamp_ntz, city string")
    with pytest.raises(ValueError):
        merge_history(a, b)


def test_daily_run_twice_is_stable(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = W.daily_run(spark, root, out=scratch_dir)
    a = sorted(map(tuple, first.collect()), key=str)
    second = W.daily_run(spark, root, out=scratch_dir)
    assert sorted(map(tuple, second.collect()), key=str) == a


def test_history_store_rewrites_only_touched_years(spark, scratch_dir):
    root = data_dir("sf0.01")
    store = W.HistoryStore(spark, scratch_dir + "/history")
    archive = W.archive_history(spark, root)
    store.bootstrap(archive)
    before = store.versions.latest()["tables"]["history"]
    new = W.scored_daily(spark, root).where(F.col("year") == 2024)
    touched = store.merge(new)
    after = store.versions.latest()["tables"]["history"]
    assert touched == {2024}
    assert [p for p in before if W.HistoryStore.year_of(p) != 2024] == \
        [p for p in after if W.HistoryStore.year_of(p) != 2024]
    from fairday.operators.merge import merge_history
    want = merge_history(archive, new, with_seq=False)
    got = store.current()[0]
    key = lambda r: (r["city"] or "", r["timestamp"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    published = store.versions.latest()
    assert store.merge(new) == {2024} and store.versions.latest() == published  # it holds them already
    later = new.limit(1).withColumns({"extracted_at": F.col("extracted_at") + F.expr("interval 1 day"),
                                      "summary": F.lit("corrected")})
    store.merge(later)
    assert store.versions.latest()["version"] == published["version"] + 1
    assert store.current()[0].where("summary = 'corrected'").count() == 1


def test_read_csv_files_by_known_header(spark, scratch_dir):
    from fairday.schemas import RAW_FIELDS
    from fairday.sources.landed import read_csv_files
    path = scratch_dir + "/big.csv"
    # Made-up rows for the test, with columns in another order and one column missing.
    with open(path, "w") as f:
        f.write("timestamp,city,temp_C\n2025-01-01 06:00,Oslo,-3.5\n2025-01-02T06:00:00,Oslo,\n")
    rows = read_csv_files(spark, path, RAW_FIELDS).collect()
    assert [(r["city"], r["timestamp"], r["temp_C"], r["humidity"]) for r in rows] == [
        ("Oslo", dt.datetime(2025, 1, 1, 6, 0), -3.5, None), ("Oslo", dt.datetime(2025, 1, 2, 6, 0), None, None)]
