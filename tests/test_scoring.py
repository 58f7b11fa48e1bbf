"""Comfort scoring examples, score profiles, temperature bands and ranking ties."""

from __future__ import annotations

import datetime as dt


from fairday.functions.scoring import ARCHIVE, LEGACY, LIVE, with_scores
from fairday.operators import monthly
from fairday.operators.base import scoring_base
from fairday.operators.observations import rolling_ideal_days, temperature_category
from fairday.schemas import RAW_SCHEMA

from .conftest import assert_same_rows


def _daily(spark, measures, start=dt.datetime(2024, 7, 1, 6)):
    rows = []
    for i, m in enumerate(measures):
        t, r, w, h = (None if x is None else float(x) for x in m)
        ts = start + dt.timedelta(days=i)
        rows.append(("Testville", ts, None, None, t, None, None, None, None, h, w, None, None, None, None, r,
                     None, None, None, ts))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _scores(spark, measures, profile):
    df = with_scores(_daily(spark, measures), profile)
    return [(r["comfort_score"], r["is_ideal_day"]) for r in df.orderBy("timestamp").collect()]


def test_live_profile_examples(spark):
    got = _scores(spark, [(24, 0, 3, 50), (26, 0, 2, 50), (10, 5, 12, 90), (22, 0, 4.9, 30), (28, 0, 4.9, 70),
                          (25, 0, 5, 50), (25, 0, 3, 80)], LIVE)
    assert got == [(1.0, True), (1.0, True), (0.0, False), (1.0, True), (1.0, True), (0.8, False), (0.9, True)]


def test_archive_and_legacy_profiles(spark):
    assert _scores(spark, [(25, 0, 5, 50), (25, 0, 3, 80)], ARCHIVE) == [(0.7, False), (1.0, True)]
    assert _scores(spark, [(25, 0, 5, 50), (25, 0, 3, 80)], LEGACY) == [(0.7, False), (0.9, True)]


def test_missing_values_compare_false(spark):
    df = with_scores(_daily(spark, [(None, None, None, None)]), ARCHIVE).first()
    assert (df["is_ideal_temp"], df["is_low_rain"], df["is_low_wind"], df["comfort_score"]) == (False, False, False, 0.0)


def test_calendar_parts_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        r = with_scores(_daily(spark, [(24, 0, 3, 50)], dt.datetime(2024, 3, 31, 23, 30))).first()
        assert (r["month"], r["day_of_week"], r["year"]) == ("March", "Sunday", 2024)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_temperature_bands(spark):
    df = spark.createDataFrame([(18.0,), (30.0,), (30.1,), (None,), (float("nan"),)], "temp_C double")
    assert [r[0] for r in df.select(temperature_category()).collect()] == [
        "Too Cold", "Comfortable", "Too Hot", None, None]


def test_tied_top_months_share_rank(spark):
    # Monthly means 0.9, 0.9 and 0.5 for one city.
    stats = spark.createDataFrame([("A", 1, "January", 0.9), ("A", 2, "February", 0.9), ("A", 3, "March", 0.5)],
                                  "city string, month_no int, month string, avg_comfort_score double")
    ranks = {r["month"]: r["score_rank"] for r in monthly.rank_months(stats).collect()}
    assert ranks == {"January": 1.5, "February": 1.5, "March": 3.0}
    assert monthly.best_month_per_city(stats).count() == 0


def test_recommendation_picks_earlier_month_on_ties(spark):
    base = scoring_base(_daily(spark, [(24, 0, 3, 50)] + [(10, 5, 12, 90)] * 30 + [(24, 0, 3, 50)],
                               dt.datetime(2024, 1, 31, 6)))
    r = monthly.city_recommendation(base).first()
    assert r["best_score_month"] == "January" and r["best_avg_score"] == 1.0


def test_rolling_counts_partial_frames(spark):
    base = scoring_base(_daily(spark, [(24, 0, 3, 50)] * 8))
    got = [r["ideal_rolling_7"] for r in rolling_ideal_days(base).orderBy("timestamp").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 7]


def test_monthly_grid_has_twelve_months(spark):
    base = scoring_base(_daily(spark, [(24, 0, 3, 50)]))
    rows = monthly.monthly_comfort_profile(base).collect()
    assert len(rows) == 12 and sum(r["avg_comfort_score"] is not None for r in rows) == 1


def test_results_do_not_depend_on_partitioning(spark):
    import os
    from pyspark.sql import functions as F
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    daily = spark.read.parquet(f"{root}/daily_readings.parquet")
    shuffled = daily.repartition(7, F.rand(seed=3)).union(daily.limit(0))
    for make in (lambda d: monthly.rank_months(monthly.monthly_comfort_stats(scoring_base(d))),
                 lambda d: rolling_ideal_days(scoring_base(d))):
        # Comfort means are exact; plain means of measures may differ in the last bit.
        assert_same_rows([tuple(r) for r in make(daily).collect()], [tuple(r) for r in make(shuffled).collect()])
