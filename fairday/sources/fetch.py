"""Fetching 5-day forecasts for every configured location from the outside weather service.

The location table is spread over a fixed number of partitions and each partition opens
one HTTP session and fetches its locations one after another, so the request rate is
bounded by the partition count, not by the size of the table.  A failed request becomes
a row with its error text; it never stops the other locations.  Fetched payloads must be
written out before they are read twice, because recomputing this step fetches again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..functions.values import null_if_nan

REQUEST_TIMEOUT_S = 10
PAYLOAD_SCHEMA = ("fetch_id long, city string, run_ts timestamp_ntz, payload string, error string, "
                  "landed_at timestamp_ntz")

NO_COORDINATES = "location has no coordinates"
NO_ANSWER = "no recorded fetch"

Transport = Callable[[str, float, float], str]


def http_transport(api_key: str | None, base_url: str | None, units: str = "metric") -> Transport:
    """A transport that asks the service at ``base_url`` for one location's forecast, in metric units."""
    def fetch(name: str, lat: float, lon: float) -> str:
        if not api_key or not base_url:
            raise RuntimeError("no weather service URL or API key configured")
        query = urllib.parse.urlencode({"lat": lat, "lon": lon, "appid": api_key, "units": units})
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=REQUEST_TIMEOUT_S) as resp:
            body = resp.read().decode("utf-8")
        json.loads(body)
        return body
    return fetch


def fetch_number(name: str, lat: float, lon: float, run_ts: dt.datetime) -> int:
    """The same positive number for each fetch of one location and run."""
    text = f"{name}|{lat}|{lon}|{run_ts.isoformat()}"
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8]) >> 1


def _fetch_partitions(transport: Transport, run_ts: dt.datetime) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, lat, lon in zip(batch["name"], batch["lat"], batch["lon"]):
                payload, error = None, None
                if pd.isna(lat) or pd.isna(lon):
                    error = NO_COORDINATES
                else:
                    try:
                        payload = transport(name, float(lat), float(lon))
                    except Exception as exc:  # each failure is recorded as data for its location
                        error = f"{type(exc).__name__}: {exc}"
                landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((fetch_number(name, lat, lon, run_ts), name, run_ts, payload, error, landed))
            yield pd.DataFrame(out, columns=["fetch_id", "city", "run_ts", "payload", "error", "landed_at"])
    return run


def fetch_forecasts(locations: DataFrame, transport: Transport, run_ts: dt.datetime,
                    sessions: int = 4) -> DataFrame:
    """One landed row per location: ``fetch_id, city, run_ts, payload, error, landed_at``."""
    spread = locations.select("name", "lat", "lon").repartition(sessions)
    return spread.mapInPandas(_fetch_partitions(transport, run_ts), PAYLOAD_SCHEMA)


def replay_fetches(places: DataFrame, recorded: DataFrame) -> DataFrame:
    """A collection answered from recorded fetches instead of the service, for dry runs and backfills.

    Each place gets the latest recorded fetch of its exact name, failed ones included, at the time
    of that fetch.  Returns landed rows like :func:`fetch_forecasts`, one for each place, with its
    ``location_id`` as ``fetch_id``; a place without coordinates or answer lands with an error.
    """
    latest = recorded.groupBy("city").agg(F.max(F.struct("run_ts", "fetch_id")).alias("last"))
    latest = latest.select(F.col("last.fetch_id").alias("fetch_id"))  # so that only these payloads are moved
    answers = recorded.join(latest, "fetch_id", "left_semi").dropDuplicates(["fetch_id"]).select(
        F.col("city").alias("name"), "run_ts", "payload", F.col("error").alias("_error"), F.lit(True).alias("_answered"))
    asked = places.select("location_id", "name", (null_if_nan("lat") + null_if_nan("lon")).isNotNull().alias("_placed"))
    now = F.localtimestamp()
    return asked.join(answers, "name", "left").select(
        F.col("location_id").alias("fetch_id"), F.col("name").alias("city"), F.coalesce("run_ts", now).alias("run_ts"),
        F.when(F.col("_placed"), F.col("payload")).alias("payload"),
        F.when(~F.col("_placed"), NO_COORDINATES).when(F.col("_answered").isNull(), NO_ANSWER).otherwise(F.col("_error")).alias("error"),
        now.alias("landed_at"))
