"""Dashboard answers served from the star schema equal those computed from the scored rows."""

from __future__ import annotations

from fairday.functions.scoring import with_scores
from fairday.operators import dashboard as D, star as S
from fairday.operators.base import scoring_base
from fairday.plans.warehouse import StarStore
from fairday.schemas import RAW_COLUMNS, SCORED_COLUMNS

from .conftest import assert_same_rows, data_dir


def test_dashboard_from_star_equals_base(spark, scratch_dir):
    daily = spark.read.parquet(f"{data_dir('sf0.01')}/daily_readings.parquet")
    base = scoring_base(daily)
    scored = with_scores(base.select(*RAW_COLUMNS)).select(*SCORED_COLUMNS)
    star = StarStore(spark, scratch_dir).load(scored, "dashboard")
    served = S.facts_for_reporting(star)
    for fn in (D.top_city_annual_comfort, D.total_ideal_days, D.best_cities_overall, D.best_months_overall,
               D.seasonal_comfort, D.city_most_ideal_month, D.city_ideal_days_in_year, D.city_ideal_share,
               D.city_comfort_by_year, D.city_ideal_days_by_month, D.city_comfort_trend):
        assert_same_rows([tuple(r) for r in fn(served).collect()], [tuple(r) for r in fn(base).collect()])


def test_histogram_by_city_shares_edges(spark):
    from fairday.operators.profiling import histogram, histogram_by_city
    daily = spark.read.parquet(f"{data_dir('sf0.01')}/daily_readings.parquet")
    per_city = histogram_by_city(daily, "temp_C", 30).collect()
    overall = {r["bin"]: r["count"] for r in histogram(daily, "temp_C", 30).collect()}
    sums = {}
    for r in per_city:
        sums[r["bin"]] = sums.get(r["bin"], 0) + r["count"]
    assert sums == {b: c for b, c in overall.items() if c}


def test_files_from_folder_reads_like_landed(spark, scratch_dir):
    import os
    from fairday.operators.merge import consolidate_live
    from fairday.sources.landed import files_from_folder
    os.makedirs(os.path.join(scratch_dir, "processed", "2025-01-01"))
    # Made-up scored file for the test, with a city name that needs escaping in paths.
    with open(os.path.join(scratch_dir, "processed", "2025-01-01", "Saint Éloi.csv"), "w") as f:
        f.write("city,timestamp,temp_C,comfort_score\r\nSaint Éloi,2025-01-01 06:00,24,1.0\r\n")
    rows = consolidate_live(files_from_folder(spark, scratch_dir, "*.csv")).collect()
    assert [(r["city"], r["temp_C"], r["comfort_score"]) for r in rows] == [("Saint Éloi", 24.0, 1.0)]
    assert files_from_folder(spark, os.path.join(scratch_dir, "missing")).count() == 0
