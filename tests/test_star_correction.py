"""Corrections reach a star whose city-days keep what their first run gave."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fairday.operators import merge as M, star as S
from fairday.plans import warehouse as W

from .conftest import data_dir


def test_changed_city_days_equal_a_replay_of_all_runs(spark, scratch_dir):
    root = data_dir("sf0.01")
    got = {(r["city"], r["date_value"]): (r["facts"], r["added"], r["replaced"])
           for r in W.correct_loaded_star(spark, root, scratch_dir).collect()}
    scored = W.scored_daily(spark, root)
    runs = defaultdict(lambda: defaultdict(dict))
    merged = defaultdict(dict)
    for city, at, extracted in scored.select("city", "timestamp", "extracted_at").collect():
        day = (city, at.date())
        for versions in (runs[extracted.date()][day], merged[day]):
            versions[at] = max(extracted, versions.get(at, extracted))
    star = {}
    for run in sorted(runs):
        for day, facts in runs[run].items():
            star.setdefault(day, facts)
    want = {}
    for day, facts in merged.items():
        added = sum(at not in star[day] for at in facts)
        replaced = sum(at in star[day] and star[day][at] < extracted for at, extracted in facts.items())
        if added + replaced:
            want[day] = (len(facts), added, replaced)
    assert want and got == want and {sum(w[i] for w in want.values()) > 0 for i in (1, 2)} == {True}

    store = W.StarStore(spark, scratch_dir)
    (first, _), (last, marker) = store.current(1), store.current()
    for dim in ("dim_city", "dim_date", "dim_weather"):  # ids stay
        assert set(getattr(first, dim).collect()) <= set(getattr(last, dim).collect())
    rows = M.merge_history(scored.limit(0), scored, with_seq=False)
    held = last.facts.join(last.dim_city, "city_id").select("city_name", "_timestamp", "extracted_at").collect()
    assert Counter(map(tuple, held)) == Counter(map(tuple, rows.select("city", "timestamp", "extracted_at").collect()))
    before, after = ({r["fact_id"]: r for r in s.facts.collect()} for s in (first, last))
    gone = len(before.keys() - after.keys())
    assert gone == sum(w[2] for w in want.values()) and all(after[i] == before[i] for i in before.keys() & after.keys())
    assert S.blocking_violations(S.integrity_violations(last)).count() == 0

    assert store.correct(rows).count() == 0
    assert store.current()[1]["version"] == marker["version"]


def test_years_without_a_correction_keep_their_files(spark, scratch_dir):
    rows = W.scored_daily(spark, data_dir("sf0.001"))
    merged = M.merge_history(rows.limit(0), rows, with_seq=False).persist()
    store = W.StarStore(spark, scratch_dir)
    store.load(merged)
    year = merged.agg(F.max("year")).first()[0]
    later = F.when(F.col("year") == year, F.expr("extracted_at + interval 1 day")).otherwise(F.col("extracted_at"))
    changed = store.correct(merged.withColumn("extracted_at", later))
    assert {r["date_value"].year for r in changed.collect()} == {year}
    paths = store.current()[1]["tables"]["weather_facts"]
    assert {p.split("_segment=")[1][:9] for p in paths} == {"v00000001", "v00000002"}
    assert store.current()[0].facts.count() == merged.count()
    merged.unpersist()
