"""Reruns, rounding and unusual files: small cases with made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fairday.functions.timestamps import parse_double_text
from fairday.operators.observations import preview_rows
from fairday.plans.ingest import extract_and_land, read_quarantine, score_landed_raw_files
from fairday.plans.warehouse import HistoryStore, merge_report
from fairday.schemas import RAW_COLUMNS, RAW_SCHEMA, SCORED_COLUMNS, SCORED_SCHEMA
from fairday.sources.landed import csv_fields, csv_records
from fairday.sources.sinks import write_day_partitions
from fairday.streaming.common import row_digest
from fairday.streaming.latest import current, latest_batch


def test_a_rerun_keeps_the_other_cities_of_its_day(spark, scratch_dir):
    day = dt.date(2025, 6, 1)
    schema = "city string, temp double, run_date date"
    path = f"{scratch_dir}/raw"
    write_day_partitions(spark.createDataFrame([("Oslo", 1.0, day), ("Rome", 2.0, day)], schema), path)
    write_day_partitions(spark.createDataFrame([("Oslo", 3.0, day)], schema), path)
    rows = spark.read.schema(schema).parquet(path).collect()
    assert sorted((r["city"], r["temp"]) for r in rows) == [("Oslo", 3.0), ("Rome", 2.0)]


def test_rows_a_microsecond_apart_have_their_own_digests(spark):
    at = dt.datetime(2025, 6, 1, 12, 0, 0, 100)
    rows = spark.createDataFrame([(at,), (at + dt.timedelta(microseconds=1),)], "t timestamp_ntz")
    assert rows.select(row_digest(["t"])).distinct().count() == 2


def test_a_quoted_line_break_stays_in_its_record(spark):
    text = 'city,summary\r\nOslo,"two\nlines, and ""more"""\r\n\r\nRome,x\n'
    records = spark.createDataFrame([(text,)], "t string").select(F.explode(csv_records(F.col("t"))).alias("r"))
    fields = [tuple(r[0]) for r in records.select(csv_fields(F.col("r"))).collect()]
    assert fields == [("city", "summary"), ("Oslo", 'two\nlines, and "more"'), ("Rome", "x")]


def test_a_type_letter_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12d",), ("12.5",), ("1e3",), ("x",)], "t string")
    assert [r[0] for r in rows.select(parse_double_text("t")).collect()] == [None, 12.5, 1000.0, None]


def test_promoting_the_current_history_publishes_nothing(spark, scratch_dir):
    store = HistoryStore(spark, f"{scratch_dir}/history")
    row = {c: None for c in SCORED_COLUMNS} | {"city": "Oslo", "timestamp": dt.datetime(2025, 6, 1), "year": 2025}
    store.bootstrap(spark.createDataFrame([tuple(row[c] for c in SCORED_COLUMNS)], SCORED_SCHEMA))
    first = store.versions.latest()
    assert store.promote(first["tables"]["history"]) == first["version"]
    assert store.versions.latest()["published_at"] == first["published_at"]


def test_equal_yearly_means_but_for_rounding_are_flat(spark):
    from fairday.operators.dashboard import FLAT_SLOPE
    years = spark.createDataFrame([(2020.0, 0.7), (2021.0, 0.6), (2022.0, 0.7)], "year double, mean double")
    assert abs(years.select(F.regr_slope("mean", "year")).first()[0]) < FLAT_SLOPE


def _reading(city, at, temp, extracted_at):
    row = dict.fromkeys(RAW_COLUMNS) | {"city": city, "timestamp": at, "temp_C": temp, "extracted_at": extracted_at}
    return tuple(row[c] for c in RAW_COLUMNS)


def test_latest_readings_are_updated_by_key(spark, scratch_dir):
    june, july = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    batches = [[_reading("Oslo", june, 1.0, june), _reading("Oslo", july, 2.0, july)],
               [_reading("Oslo", june, 3.0, july), _reading("Rome", june, 4.0, june)],
               [_reading("Oslo", june, 5.0, june)]]  # older than what is held
    process = latest_batch(scratch_dir)
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # the second time is a replay
            process(spark.createDataFrame(rows, RAW_SCHEMA), epoch)
    assert sorted((r["city"], r["timestamp"], r["temp_C"]) for r in current(spark, scratch_dir).collect()) == [
        ("Oslo", june, 3.0), ("Oslo", july, 2.0), ("Rome", june, 4.0)]


def test_merge_report_tells_why_rows_went(spark):
    at, schema = dt.datetime(2025, 6, 1), "city string, timestamp timestamp_ntz"
    history = spark.createDataFrame([("Oslo", at), ("Oslo", at), ("Rome", at), ("Rome", None)], schema)
    new = spark.createDataFrame([("Oslo", at), ("Oslo", at), ("Lima", at)], schema)
    assert merge_report(history, new).first().asDict() == {
        "history_rows": 4, "new_rows": 3, "kept": 3, "replaced": 2, "repeated": 1, "without_key": 1}


def test_a_rerun_clears_rejects_that_are_now_fine(spark, scratch_dir):
    # Made-up payloads: the first fetch failed, and a later run has its document.
    schema = "fetch_id bigint, city string, run_ts timestamp_ntz, payload string, error string"
    at = dt.datetime(2024, 5, 1, 6)
    fine = ('{"list": [{"dt_txt": "2024-05-01 09:00:00", "main": {"temp": 1, "temp_min": 1, "temp_max": 1, '
            '"feels_like": 1, "pressure": 1, "humidity": 1}, "wind": {"speed": 1, "deg": 1}, "clouds": {"all": 1}, '
            '"weather": [{"main": "Clear"}]}], "city": {"sunrise": 1, "sunset": 2}}')
    extract_and_land(spark.createDataFrame([(1, "Oslo", at, None, "timeout")], schema), scratch_dir)
    assert [tuple(r)[:5] for r in read_quarantine(spark, scratch_dir).collect()] == [
        (1, at, "fetch_error", None, "timeout")]
    extract_and_land(spark.createDataFrame([(1, "Oslo", at, fine, None)], schema), scratch_dir)
    assert read_quarantine(spark, scratch_dir).count() == 0


def test_preview_is_in_key_order(spark):
    june, july = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    rows = [_reading("Rome", june, 1.0, june), _reading("Oslo", july, 2.0, july), _reading("Oslo", june, 3.0, june)]
    top = preview_rows(spark.createDataFrame(rows, RAW_SCHEMA), 2).orderBy("position").collect()
    assert [(r["position"], r["temp_C"]) for r in top] == [(1, 3.0), (2, 2.0)]


def test_scoring_a_date_again_drops_cities_without_a_file(spark, scratch_dir):
    header = "city,timestamp,temp_C,rain_1d,wind_speed,humidity\n"
    at = dt.datetime(2025, 6, 1)
    files = [(f"landing/raw/2025-06-0{day}/{city}.csv", f"{header}{city},2025-06-0{day}T06:00:00,20,0,1,50\n", at)
             for day, city in ((1, "oslo"), (1, "rome"), (2, "rome"))]
    for i, landed in enumerate((files, files[:1])):  # the second time, one city's file is gone
        root = f"{scratch_dir}/tables{i}"
        spark.createDataFrame(landed, "path string, content string, modified_at timestamp_ntz").write.parquet(
            f"{root}/landed_files.parquet")
        score_landed_raw_files(spark, root, out=f"{scratch_dir}/scored")
    held = spark.read.parquet(f"{scratch_dir}/scored")
    assert sorted((r["city"], str(r["run_date"])) for r in held.collect()) == [("oslo", "2025-06-01"), ("rome", "2025-06-02")]
