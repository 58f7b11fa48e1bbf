"""Profiling statistics equal their SQL statements; approximate ones respect their rank bounds."""

from __future__ import annotations

import math

import pytest

from fairday.plans import profiling as P

from .conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL),
    (P.zscore_outliers, P.ZSCORE_OUTLIERS_SQL),
    (P.histogram, P.HISTOGRAM_SQL),
    (P.density_curve, P.DENSITY_CURVE_SQL),
    (P.box_statistics, P.BOX_STATISTICS_SQL),
    (P.wind_distribution, P.WIND_DISTRIBUTION_SQL),
    (P.data_quality_profile, P.DATA_QUALITY_PROFILE_SQL),
    (P.all_null_columns, P.ALL_NULL_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    got = job(spark, data_dir(scale))
    want = duck(scale).sql(sql)
    assert got.columns == list(want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, scale):
    got = {r["column_name"]: r for r in P.approx_column_quartiles(spark, data_dir(scale)).collect()}
    con = duck(scale)
    for name, row in got.items():
        vals = sorted(v for (v,) in con.sql(f"SELECT {name} FROM daily_readings").fetchall()
                      if v is not None and not math.isnan(v))
        n = len(vals)
        assert row["n"] == n
        if n == 0:
            assert row["p25"] is None
            continue
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[key]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_city_medians_within_rank_bound(spark):
    got = P.approx_city_medians(spark, data_dir("sf0.01")).collect()
    con = duck("sf0.01")
    assert got
    for row in got:
        c = row["column_name"]
        vals = sorted(v for (v,) in con.sql(
            f"SELECT {c} FROM (SELECT DISTINCT * FROM daily_readings) WHERE city = ?", params=[row["city"]]).fetchall()
            if v is not None and not math.isnan(v))
        assert row["n"] == len(vals)
        target = math.ceil(len(vals) / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["median"]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals))
