"""Collections from recorded fetches, fetch outcomes, yearly history and the audit of landed files."""

from __future__ import annotations

from collections import Counter

from fairday.operators.audit import audit_landed_files
from fairday.plans import warehouse
from fairday.schemas import RAW_COLUMNS
from fairday.sources.tables import read_table

from .conftest import data_dir


def test_yearly_history_ends_like_one_merge(spark, scratch_dir):
    root = data_dir("sf0.001")
    rows = warehouse.promote_yearly_history(spark, root, f"{scratch_dir}/h").orderBy("version").collect()
    assert [r["version"] for r in rows] == list(range(len(rows))) and len(rows) > 2
    assert all(b["rows"] == a["rows"] + b["added"] for a, b in zip(rows, rows[1:]))
    store = warehouse.HistoryStore(spark, f"{scratch_dir}/h")
    final, marker = store.current()
    merged = warehouse.merge_history(spark, root)
    keys = lambda frame: Counter(map(tuple, frame.select("city", "timestamp").collect()))
    assert keys(final) == keys(merged) and rows[-1]["rows"] == merged.count()
    first = store.read(store.versions.latest(at=1)["tables"]["history"])
    assert first.count() == rows[0]["rows"]  # the first version is still there
    assert store.promote(marker["tables"]["history"]) == marker["version"]  # onto itself: no new version


def test_landed_files_are_accounted_for(spark):
    raw = ",".join(RAW_COLUMNS)
    row = 'Oslo,2025-12-21 06:00:00' + "," * (len(RAW_COLUMNS) - 2)
    files = {  # made up for the test
        "n/raw/2025-12-21/a.csv": (raw + "\r\n" + row + "\r\n\r\n" + row.replace("Oslo", '"Os\nlo"') + "\r\n", ("raw", 2, 2, None, 1)),
        "n/raw/2025-12-21/a (1).csv": (None, ("raw", 2, 2, None, 1)),
        "n/raw/2025-12-21/b.csv": ("\n\n", ("raw", 0, 0, "empty", 0)),
        "n/raw/2025-12-21/c.csv": ("\n" + raw + "\n", ("raw", 0, 0, "header_only", 0)),
        "n/raw/2025-12-21/d.csv": ("a,timestamp\n1,2\n", ("raw", 1, 0, "no_city", 0)),
        "n/raw/2025-12-21/e.csv": (raw + "\n" + row.replace("Oslo", ""), ("raw", 1, 0, "no_usable_record", 0)),
        "n/raw/2025-12-21/f.csv": ("timestamp,city\n2025-12-21, \n,x\n", ("raw", 2, 1, "missing_columns", 0)),
        "n/processed/2025-12-20/a.csv": (raw + "\n" + row, ("processed", 1, 1, "missing_columns", 0)),
        "n/config/a.json": ('[{"name": "Oslo", "lat": 1, "lon": 2}, {"name": "Rome"}]', ("config", 2, 2, None, 0)),
        "n/config/b.json": ("[]", ("config", 0, 0, None, 0)),
        "n/archive/x.csv": ("location_id,latitude\n1,2\n\nlocation_id,time,weather_code\n1,2020-01-01,3\n", ("archive", 1, 1, None, 0)),
        "n/logs/x.txt": ("hello", ("other", None, None, None, 0))}
    same = files["n/raw/2025-12-21/a.csv"][0]
    rows = spark.createDataFrame([(p, text or same) for p, (text, _) in files.items()], "path string, content string")
    assert {r[0]: tuple(r)[1:] for r in audit_landed_files(rows).collect()} == {p: want for p, (_, want) in files.items()}
