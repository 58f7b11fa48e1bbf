"""Distributed positions and exact quantiles against plain Python, with one very hot key."""

from __future__ import annotations

import random

import numpy as np

from fairday.operators.ordering import running_position
from fairday.operators.stats import exact_quantiles, value_counts


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"c{i % 11}", rnd.randint(0, 500), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "k string, v int, id int").repartition(5)


def test_running_position_matches_sorted_ranks(spark):
    rows, df = _skewed(spark)
    got = {r["id"]: r["pos"] for r in running_position(df, order=["v", "id"], groups=["k"], out="pos").collect()}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_running_weighted_sum(spark):
    rows, df = _skewed(spark)
    got = {r["id"]: r["acc"] for r in running_position(df, order=["id"], out="acc", weight="v").collect()}
    acc = 0
    for r in sorted(rows, key=lambda r: r[2]):
        acc += r[1]
        assert got[r[2]] == acc


def test_exact_quantiles_match_numpy(spark):
    rows, df = _skewed(spark)
    q = exact_quantiles(value_counts(df, ["k"], "v"), ["k"], {"p25": 0.25, "p50": 0.5, "p90": 0.9})
    for r in q.collect():
        vals = [x[1] for x in rows if x[0] == r["k"]]
        assert r["n"] == len(vals)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            assert abs(r[name] - float(np.quantile(vals, p))) < 1e-9
