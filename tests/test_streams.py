"""Streams over files that land one after another, with restarts, late rows and repeats."""

from __future__ import annotations

import datetime as dt
import json
import random

from fairday.operators.outlook import scored_forecast_days
from fairday.plans.analytics import monthly_comfort_stats
from fairday.sources.sinks import read_if_written
from fairday.sources.tables import read_table
from fairday.streaming import ingest, monthly, outlook
from fairday.streaming.common import STATE_STORE, read_landed

from .conftest import assert_same_rows, data_dir

PAYLOADS = "fetch_id long, city string, run_ts timestamp_ntz, payload string, error string, landed_at timestamp_ntz"


def _forecast(fetch_id: int, city: str, run: dt.datetime, landed: dt.datetime, temps: dict[int, float]) -> tuple:
    """A made-up fetch with one slot for each day of June 2025 in ``temps``."""
    slots = [{"dt_txt": f"2025-06-{day:02d} 09:00:00", "main": {"temp": t, "humidity": 50}, "wind": {"speed": 2}}
             for day, t in temps.items()]
    return fetch_id, city, run, json.dumps({"list": slots}), None, landed


def _plain_changes(rows: list[tuple], temps: dict[int, dict[int, float]]) -> list[tuple]:
    known, found = {}, []
    for fetch_id, city, run, _, _, landed in sorted(rows, key=lambda r: (r[5], r[0])):
        for day, t in temps[fetch_id].items():
            ideal = 22 <= t <= 28
            score, date = 1.0 if ideal else 0.6, dt.date(2025, 6, day)
            if date < landed.date() or (run, fetch_id) <= known.get((city, day), (dt.datetime.min, 0, 0))[:2]:
                continue
            if (city, day) in known and known[city, day][2] != score:
                found.append((city, date, fetch_id, landed, known[city, day][2], score, ideal))
            known[city, day] = run, fetch_id, score
    return found


def test_outlook_changes_do_not_depend_on_batches(spark, scratch_dir):
    r = random.Random(5)
    temps, rows = {}, []
    for i in range(1, 61):
        run = dt.datetime(2025, 6, r.randint(1, 6), r.choice([6, 18]))
        landed = run + dt.timedelta(hours=r.choice([0, 1, 30]), microseconds=r.choice([0, 5]))  # some land late
        temps[i] = {run.day + d: r.choice([10.0, 22.0, 25.0]) for d in range(5)}
        rows.append(_forecast(i, r.choice(["Oslo", "Rome"]), run, landed, temps[i]))
    rows += [(*row[:5], row[5] + dt.timedelta(hours=r.randint(0, 40))) for row in rows[::7]]  # delivered twice
    rows.sort(key=lambda row: (row[5], row[0]))
    want = _plain_changes(rows, temps)
    assert len(want) > 10
    for name, cuts in (("two", [0, 30, len(rows)]), ("many", [0, 5, 17, 18, 50, len(rows)])):
        out = f"{scratch_dir}/{name}"
        for a, b in zip(cuts, cuts[1:]):  # every batch is a restart
            part = r.sample(rows[a:b], b - a)
            spark.createDataFrame(part, PAYLOADS).coalesce(1).write.mode("append").parquet(f"{out}/landing")
            outlook.run_changes(read_landed(spark, f"{out}/landing", spark.createDataFrame([], PAYLOADS).schema),
                                f"{out}/changes", f"{out}/checkpoint")
        got = [tuple(x) for x in outlook.changes(spark, f"{out}/changes").collect()]
        assert sorted(got) == sorted(want), name


def test_outlook_changes_cross_the_turn_of_a_year_and_take_payloads_apart_once(spark, scratch_dir, capsys):
    payloads = []
    for i, temp in enumerate([10.0, 25.0, 10.0], 1):  # made-up fetches, each a batch
        run = dt.datetime(2025, 12, 28 + i, 6)
        slots = [{"dt_txt": f"{day} 09:00:00", "main": {"temp": temp, "humidity": 50}, "wind": {"speed": 2}}
                 for day in ("2025-12-31", "2026-01-01")]
        payloads.append((i, "Oslo", run, json.dumps({"list": slots}), None, run))
        spark.createDataFrame(payloads[-1:], PAYLOADS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        outlook.run_changes(read_landed(spark, f"{scratch_dir}/landing", spark.createDataFrame([], PAYLOADS).schema),
                            f"{scratch_dir}/changes", f"{scratch_dir}/checkpoint")
    got = {(r.forecast_date, r.fetch_id, r.old_score, r.new_score) for r in outlook.changes(spark, f"{scratch_dir}/changes").collect()}
    days = dt.date(2025, 12, 31), dt.date(2026, 1, 1)
    assert got == {(day, *change) for day in days for change in ((2, 0.6, 1.0), (3, 1.0, 0.6))}

    spark.createDataFrame(payloads, PAYLOADS).write.parquet(f"{scratch_dir}/stored")
    scored = scored_forecast_days(spark.read.parquet(f"{scratch_dir}/stored"))
    capsys.readouterr()
    scored.explain()
    plan = capsys.readouterr().out
    assert plan.count("dt_txt") == 1  # slots are taken apart once, not again for a filter


def test_a_late_repeat_counts_once_and_batches_read_no_earlier_output(spark, scratch_dir):
    daily = read_table(spark, data_dir("sf0.001"), "daily_readings")
    landing, out, before = f"{scratch_dir}/landing", f"{scratch_dir}/out", spark.conf.get(STATE_STORE, None)
    for part in (daily, daily.limit(20), daily):  # later batches bring nothing but repeats
        part.coalesce(1).write.mode("append").parquet(landing)
        monthly.run_monthly(read_landed(spark, landing, daily.schema), out, f"{scratch_dir}/checkpoint")
    got = monthly.current(spark, out)
    assert_same_rows(got.collect(), monthly_comfort_stats(spark, data_dir("sf0.001")).select(*got.columns).collect())
    repeats = read_if_written(lambda: spark.read.schema("total_days long").parquet(f"{out}/sums/epoch=000000000002"))
    assert repeats.count() == 0
    assert spark.conf.get(STATE_STORE, None) == before


def test_rejected_fetches_are_quarantined_once(spark, scratch_dir):
    at = dt.datetime(2025, 6, 1, 6)
    rows = [(1, "Oslo", at, None, "timeout", at), (2, "Oslo", at, "{cut off", None, at)]
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for part in (rows, rows[:1]):
        spark.createDataFrame(part, PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
        ingest.run_ingest(read_landed(spark, landing, spark.createDataFrame([], PAYLOADS).schema), out,
                          f"{scratch_dir}/checkpoint")
    held = spark.read.option("basePath", f"{out}/quarantine").parquet(f"{out}/quarantine")
    assert sorted((r["fetch_id"], r["reason"]) for r in held.collect()) == [(1, "fetch_error"), (2, "invalid_json")]
    assert ingest.scored_rows(spark, out).count() == 0
