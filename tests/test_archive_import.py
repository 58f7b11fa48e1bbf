"""Archive exports named by position, and the ready table rebuilt from landed files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fairday.operators import archive_import, merge as M
from fairday.plans import ingest, warehouse
from fairday.schemas import SCORED_COLUMNS, SCORED_FIELDS, SCORED_SCHEMA
from fairday.sources.landed import archive_locations, read_csv_files
from fairday.sources.sinks import write_csv

from .conftest import assert_same_rows, data_dir


def km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in pair) for pair in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_each_location_takes_the_nearest_place(spark):
    root = data_dir("sf0.1")
    places = archive_import.place_positions(spark.read.parquet(f"{root}/places.parquet"),
                                            spark.read.parquet(f"{root}/gazetteer.parquet")).collect()
    files = {r["path"]: r for r in spark.read.parquet(f"{root}/landed_files.parquet").where("path like '%/archive/%'").collect()}
    want = {}
    for path, file in files.items():
        for line in file["content"].split("\n\n")[0].splitlines()[1:]:
            number, lat, lon = line.split(",")[:3]
            near = min((km((float(lat), float(lon)), (p["lat"], p["lon"])), p["place_id"], p["city"]) for p in places)
            want.setdefault((path, int(number)), (near[2], round(near[0], 1)) if near[0] <= 25 else (None, None))
    got = warehouse.import_archive_exports(spark, root)
    assert got.columns == ["path", "location_id", "distance_km", *SCORED_COLUMNS]
    rows = got.collect()
    assert len(rows) == ingest.scan_archive_export(spark, root).count() > 0
    for r in rows:
        city, distance = want.get((r["path"], r["location_id"]), (None, None))
        assert r["city"] == city and r["extracted_at"] == files[r["path"]]["modified_at"]
        assert distance is None and r["distance_km"] is None or abs(r["distance_km"] - distance) < 0.11
    assert any(r["city"] for r in rows)


def test_near_means_within_the_distance_also_at_poles_and_date_line(spark):
    places = spark.createDataFrame(
        [(5, "Line", 0.0, 179.95), (4, "Line too", 0.0, 179.95), (7, "Pole", 89.95, 10.0), (8, "Far", 10.0, 10.0)],
        "place_id long, city string, lat double, lon double")
    points = [(0.0, -179.95), (89.95, -170.0), (10.0, 10.3), (10.2, 10.0), (None, 1.0)]
    got = archive_import.nearest_place(spark.createDataFrame(points, "lat double, lon double"), places, 25.0)
    assert {(r["lat"], r["lon"]): r["city"] for r in got.collect()} == {
        (0.0, -179.95): "Line too", (89.95, -170.0): "Pole", (10.2, 10.0): "Far"}


def test_location_block_ends_before_the_data(spark):
    head = "location_id,latitude,longitude,elevation\n"
    texts = {"a": head + "1,5.0,6.0,1\n1,7.0,8.0,1\nx,1,2\n2,north,8.0\n\n3,1.0,1.0,1\n",
             "b": head + "1,5.5,NaN\r\nlocation_id,time,rain_sum\r\n9,2020-01-01,1.0", "c": "", "d": "location_id,time\n1,2"}
    files = spark.createDataFrame(list(texts.items()), "path string, content string")
    assert sorted(map(tuple, archive_locations(files).collect())) == [("a", 1, 5.0, 6.0), ("a", 2, None, 8.0), ("b", 1, 5.5, None)]


def test_csv_keeps_every_value_but_empty_text(spark, scratch_dir):
    stamp = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    # Made-up texts that a CSV file easily damages.
    texts = [' outer "spaces" ', "a,b\r\nc\n", "\\", '\\"', '"', "é ø\t", "#x", "NULL", None, "'", "\r", "a\\,b"]
    rows = []
    for i, text in enumerate(texts):
        row = {f.name: None for f in SCORED_SCHEMA} | {"city": f"c{i}", "timestamp": stamp, "summary": text}
        row |= {"weather_main": text, "temp_C": 0.1 + 0.2, "rain_1d": 1e-300, "wind_gust": -1.5e17, "is_ideal_day": i % 2 == 0, "year": 2025}
        rows.append(tuple(row[c] for c in SCORED_COLUMNS))
    write_csv(spark.createDataFrame(rows, SCORED_SCHEMA), f"{scratch_dir}/t", rows_per_file=2)
    back = read_csv_files(spark, f"{scratch_dir}/t", SCORED_FIELDS, line_breaks=True)
    assert back.schema == SCORED_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    write_csv(spark.createDataFrame([], SCORED_SCHEMA), f"{scratch_dir}/none")
    assert read_csv_files(spark, f"{scratch_dir}/none", SCORED_FIELDS, line_breaks=True).count() == 0


def test_ready_table_merges_all_landed_rows(spark):
    root = data_dir("sf0.01")
    got = warehouse.rebuild_ready_table(spark, root)
    history = warehouse.import_archive_exports(spark, root).select(*SCORED_COLUMNS).collect()
    new = (ingest.consolidate_live(spark, root).select(*SCORED_COLUMNS).collect()
           + ingest.score_landed_raw_files(spark, root).collect())
    best = {}
    for side, rows in enumerate((history, new)):
        for r in rows:
            if r["city"] and r["timestamp"]:
                rank = (side, r["extracted_at"] or dt.datetime.min)
                known = best.setdefault((r["city"], r["timestamp"]), (rank, []))
                if rank > known[0]:
                    best[r["city"], r["timestamp"]] = known = (rank, [])
                if rank == known[0]:
                    known[1].append(tuple(r))
    rows = got.collect()
    assert len(rows) == len(best) > 0
    assert all(tuple(r) in best[r["city"], r["timestamp"]][1] for r in rows)
    assert_same_rows(warehouse.rebuild_ready_table(spark, root).collect(), rows)
