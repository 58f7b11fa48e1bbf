"""Archive mappings, scoring, merging, staging and location jobs equal their SQL statements."""

from __future__ import annotations

import pytest

from fairday.plans import ingest as I, warehouse as W

from .conftest import assert_same_rows, data_dir, duck

CASES = [
    (W.harmonize_archive, W.HARMONIZE_ARCHIVE_SQL),
    (W.harmonize_legacy_archive, W.HARMONIZE_LEGACY_ARCHIVE_SQL),
    (W.archive_sunshine_series, W.ARCHIVE_SUNSHINE_SERIES_SQL),
    (W.archive_best_month_per_city, W.ARCHIVE_BEST_MONTH_PER_CITY_SQL),
    (W.merge_history, W.MERGE_HISTORY_SQL),
    (W.load_staging, W.LOAD_STAGING_SQL),
    (I.score_daily_readings, I.SCORE_DAILY_READINGS_SQL),
    (I.locate_cities, I.LOCATE_CITIES_SQL),
    (I.read_locations, I.READ_LOCATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    got = job(spark, data_dir(scale))
    want = duck(scale).sql(sql)
    assert got.columns == list(want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())
