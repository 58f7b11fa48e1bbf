"""The forecast fetcher lands one row per location, payload or error, with an injected transport."""

from __future__ import annotations

import datetime as dt
import json

from fairday.sources.fetch import fetch_forecasts


def fake_transport(name: str, lat: float, lon: float) -> str:
    # Made-up service responses for the test; one location fails on purpose.
    if name == "Brokenville":
        raise TimeoutError("service did not answer")
    return json.dumps({"cod": "200", "list": [], "city": {"name": name, "coord": {"lat": lat, "lon": lon}}})


def test_each_location_lands_once(spark):
    places = spark.createDataFrame(
        [("Oslo", 59.91, 10.75), ("Brokenville", 1.0, 2.0), ("Nowhere", None, None)],
        "name string, lat double, lon double")
    stamp = dt.datetime(2025, 6, 1, 6, 0)
    rows = {r["city"]: r for r in fetch_forecasts(places, fake_transport, stamp, sessions=2).collect()}
    assert set(rows) == {"Oslo", "Brokenville", "Nowhere"}
    assert json.loads(rows["Oslo"]["payload"])["city"]["coord"]["lat"] == 59.91 and rows["Oslo"]["error"] is None
    assert rows["Brokenville"]["payload"] is None and "TimeoutError" in rows["Brokenville"]["error"]
    assert rows["Nowhere"]["error"] == "location has no coordinates"
    assert all(r["run_ts"] == stamp for r in rows.values())
