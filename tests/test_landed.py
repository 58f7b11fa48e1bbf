"""Landed CSV, archive and config files against plain-Python parsing with the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fairday.operators import merge as M
from fairday.plans import ingest as I
from fairday.schemas import RAW_FIELDS, SCORED_FIELDS

from .conftest import data_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$")


def parse_ts(text):
    if text is None:
        return None
    t = text.strip()
    if not ISO.match(t):
        return None
    t = t.replace("T", " ")
    if "." in t:
        head, frac = t.split(".")
        t = head + "." + (frac + "000000")[:6]
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            continue
    return None


def typed(value, dtype):
    if value is None or value == "":
        return None
    name = dtype.typeName()
    try:
        if name == "double":
            return float(value.strip())
        if name == "integer":
            return int(float(value.strip()))
    except ValueError:
        return None
    if name == "boolean":
        return {"true": True, "false": False}.get(value.strip().lower())
    if name == "timestamp_ntz":
        return parse_ts(value)
    return value


def csv_records(content):
    lines = re.split(r"\r?\n", content)
    header = [h.strip() for h in next(csv.reader([lines[0].lstrip("﻿")]))] if lines[0] else []
    rows = [next(csv.reader([line])) for line in lines[1:] if line.strip()]
    return header, rows


def expected_live(landed: pd.DataFrame):
    files = landed[landed.path.str.contains("/processed/") & landed.path.str.endswith(".csv")]
    counts = {"files": len(files), "read": 0, "with_keys": 0}
    seen = set()
    for content in files.content:
        header, rows = csv_records(content)
        if "city" not in header or "timestamp" not in header:
            continue
        counts["read"] += len(rows)
        for r in rows:
            def get(name):
                return r[header.index(name)] if name in header and header.index(name) < len(r) else None
            rec = {n: typed(get(n), t) for n, t in SCORED_FIELDS if n != "timestamp"}
            ts_text = get("timestamp")
            ts_text = None if ts_text == "" else ts_text
            if not rec["city"] or not ts_text or not ts_text.strip():
                continue
            counts["with_keys"] += 1
            key = tuple(("nan" if isinstance(v, float) and math.isnan(v) else v) for v in rec.values()) + (ts_text,)
            if key not in seen:
                seen.add(key)
    out = []
    for key in seen:
        names = [n for n, _ in SCORED_FIELDS if n != "timestamp"]
        rec = dict(zip(names, key[:-1]))
        rec["timestamp"] = parse_ts(key[-1])
        out.append(rec)
    counts["distinct"] = len(out)
    return out, counts


def _canon(rec, names):
    return tuple(("nan" if isinstance(rec[n], float) and math.isnan(rec[n]) else rec[n]) for n in names)


def _sortable(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consolidate_live_and_audit(spark, scale):
    landed = pd.read_parquet(f"{data_dir(scale)}/landed_files.parquet")
    want, counts = expected_live(landed)
    got_df = M.consolidate_live(spark.read.parquet(f"{data_dir(scale)}/landed_files.parquet"))
    got = [r.asDict() for r in got_df.collect()]
    names = [n for n, _ in SCORED_FIELDS]
    assert sorted((_canon(r, names) for r in got), key=_sortable) == sorted((_canon(r, names) for r in want), key=_sortable)
    order = sorted(got, key=lambda r: r["seq"])
    assert [r["seq"] for r in order] == list(range(1, len(got) + 1))
    keys = [(r["city"], r["timestamp"] is None, r["timestamp"] or dt.datetime.min) for r in order]
    assert keys == sorted(keys)
    audit = {r["stage"]: r["rows"] for r in I.merge_audit_counts(spark, data_dir(scale)).collect()}
    assert audit == counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_day_partition(spark, scale):
    landed = pd.read_parquet(f"{data_dir(scale)}/landed_files.parquet")
    day = "2025-12-31"
    files = landed[landed.path.str.contains(f"/raw/{day}/") & landed.path.str.endswith(".csv")]
    want = []
    for path, content in zip(files.path, files.content):
        header, rows = csv_records(content)
        if "city" not in header:
            continue
        for r in rows:
            want.append((path,) + tuple(typed(r[header.index(n)] if n in header and header.index(n) < len(r) else None, t)
                                        for n, t in RAW_FIELDS))
    got = [tuple(r) for r in I.scan_day_partition(spark, data_dir(scale), day).collect()]
    canon = lambda rows: sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=_sortable)
    assert canon(got) == canon(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_archive_export(spark, scale):
    landed = pd.read_parquet(f"{data_dir(scale)}/landed_files.parquet")
    files = landed[landed.path.str.contains("/archive/")]
    want = []
    for path, content in zip(files.path, files.content):
        lines = re.split(r"\r?\n", content)
        idx = next((i for i, l in enumerate(lines) if l.startswith("location_id,time")), None)
        if idx is None:
            continue
        names = [re.sub(r"\s*\([^)]*\)\s*$", "", h).strip() for h in lines[idx].split(",")]
        for line in lines[idx + 1:]:
            vals = line.split(",")
            if len(vals) != len(names):
                continue
            rec = dict(zip(names, [v.strip() or None for v in vals]))

            def num(n, kind=float):
                try:
                    return kind(rec[n]) if rec.get(n) is not None else None
                except ValueError:
                    return None
            want.append((path, num("location_id", int),
                         dt.date.fromisoformat(rec["time"]) if rec.get("time") else None, num("weather_code", int),
                         *[num(n) for n in ("temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
                                            "apparent_temperature_mean")],
                         parse_ts(rec.get("sunrise")), parse_ts(rec.get("sunset")),
                         *[num(n) for n in ("sunshine_duration", "rain_sum", "wind_speed_10m_max",
                                            "wind_gusts_10m_max", "wind_direction_10m_dominant")]))
    got = [tuple(r) for r in I.scan_archive_export(spark, data_dir(scale)).collect()]
    assert sorted(got, key=_sortable) == sorted(want, key=_sortable)
    assert len(got) > 0 or scale == "odd"


def test_read_locations_layouts(spark):
    # Made-up config files for the test: an array, JSON Lines with a blank line, and an empty array.
    files = spark.createDataFrame([
        ("n/config/a.json", '[{"name": "Oslo", "lat": 59.9, "lon": 10.7}, {"name": "Åre", "lat": null}]'),
        ("n/config/b.jsonl", '{"name": "Kyiv", "lat": 50.4, "lon": 30.5}\n\n{"name": "Nowhere"}\n'),
        ("n/config/c.json", "[]"),
        ("n/raw/x.csv", "city\nOslo\n"),
    ], "path string, content string").withColumn("modified_at", F.current_timestamp().cast("timestamp_ntz"))
    from fairday.sources.landed import location_rows, select_files
    got = sorted(tuple(r) for r in location_rows(select_files(files, "config", (".json", ".jsonl"))).collect())
    assert got == sorted([("n/config/a.json", "Oslo", 59.9, 10.7), ("n/config/a.json", "Åre", None, None),
                          ("n/config/b.jsonl", "Kyiv", 50.4, 30.5), ("n/config/b.jsonl", "Nowhere", None, None)])


def test_fields_with_very_many_quotes_parse(spark):
    """A made-up field of 100,000 doubled quotes is one value, and the fields after it keep their places."""
    from fairday.schemas import RAW_FIELDS
    from fairday.sources.landed import csv_rows
    text = 'city,summary,temp_C,weather_main\r\n"A, ""b""","' + 'x""' * 100_000 + '",21.5,\r\n,"",1,"two\nlines"\n'
    files = spark.createDataFrame([("n/raw/2025-12-21/a.csv", text)], "path string, content string")
    rows = csv_rows(files, RAW_FIELDS).select("city", "summary", "temp_C", "weather_main").collect()
    assert [tuple(r) for r in rows] == [('A, "b"', 'x"' * 100_000, 21.5, None), (None, None, 1.0, "two\nlines")]
