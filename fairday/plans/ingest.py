"""Ingest jobs: forecast payloads, landed CSV and JSON files, and location config.

Jobs that must leave tables behind write them under ``out`` (default: a new folder under
the session's shared checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.scoring import with_scores
from ..operators import audit, city_names, forecast as FC, merge as M, outlook as O
from ..operators.base import has_scoring_inputs
from ..operators.locations import geocode
from ..schemas import RAW_COLUMNS, RAW_FIELDS, SCORED_COLUMNS
from ..session import fresh_dir, shared_root
from ..sources import landed as L
from ..sources.payloads import parse_payloads, slot_rows
from ..sources.sinks import read_day_partitions, write_day_partitions, write_snapshot
from ..sources.tables import read_table


LOG = logging.getLogger("fairday")


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else fresh_dir(spark, label)


RAW_TABLE_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())]
                                + [T.StructField(n, t) for n, t in RAW_FIELDS]
                                + [T.StructField("run_date", T.DateType())])


OUTCOME_SCHEMA = ("fetch_id bigint, run_ts timestamp_ntz, reason string, payload string, error string, "
                  "city string, run_date date")


def extract_and_land(payloads: DataFrame, out: str) -> DataFrame:
    """Write raw daily rows and the outcome of every fetch as day partitions under ``out``.

    ``outcomes`` has a row for usable fetches too (without a reason), so that a rerun clears
    the rejects of a city whose fetches are now fine; see :func:`read_quarantine`.
    Whole run dates are recomputed from the landed payloads, so a rerun replaces a date's
    partition with every city landed for it; other dates are kept.  Returns the raw rows
    (fetch_id plus 20 columns), checkpointed so that callers do not parse payloads again.
    """
    shared_root(payloads.sparkSession)
    classified = FC.classify_fetches(payloads).persist()
    try:
        raw = FC.daily_rows(classified).checkpoint(eager=True)
        write_day_partitions(raw.withColumn("run_date", F.to_date("timestamp")), f"{out}/raw")
        outcomes = classified.select("fetch_id", "run_ts", F.col("reject_reason").alias("reason"), "payload", "error",
                                     F.to_date("run_ts").alias("run_date"), "city")
        write_day_partitions(outcomes, f"{out}/outcomes")
    finally:
        classified.unpersist()
    return raw


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected fetches with their reason, payload and error."""
    return read_day_partitions(spark, f"{out}/outcomes", OUTCOME_SCHEMA).where(F.col("reason").isNotNull())


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return read_day_partitions(spark, path, RAW_TABLE_SCHEMA).select("fetch_id", *RAW_COLUMNS)


def extract_daily_forecasts(spark, root, out: str | None = None):
    """Each landed fetch reduced to one raw daily row for its run date (slot means, voted condition)."""
    target = _out(spark, out, "forecast-extract")
    return extract_and_land(read_table(spark, root, "forecast_payloads"), target)


def last_run_per_day(raw: DataFrame) -> DataFrame:
    """The row that each city and run date keeps when all runs are replayed in order.

    A later run replaces the whole row, nulls included.  ``runs`` counts the runs that gave a row.
    """
    dated = raw.withColumn("run_date", F.to_date("timestamp"))
    columns = ["fetch_id", *[c for c in RAW_COLUMNS if c != "city"]]
    last = dated.groupBy("city", "run_date").agg(
        F.max_by(F.struct(*columns), F.struct("timestamp", "fetch_id")).alias("_last"), F.count(F.lit(1)).alias("runs"))
    return last.select("city", "run_date", *[F.col(f"_last.{c}").alias(c) for c in columns], "runs")


RAW_STORE_SCHEMA = T.StructType([f for f in RAW_TABLE_SCHEMA if f.name != "run_date"]
                                + [T.StructField("runs", T.LongType()), T.StructField("run_date", T.DateType())])


def replay_runs(payloads: DataFrame, store: str, city: str | None = None, day: dt.date | None = None) -> None:
    """Replay landed fetches into the raw store, optionally only those of one city and run date.

    What is replayed replaces the stored rows of the same cities and dates; all others stay.
    """
    if city is not None:
        payloads = payloads.where(F.col("city") == city)
    if day is not None:
        payloads = payloads.where(F.to_date("run_ts") == F.lit(day))
    columns = [f.name for f in RAW_STORE_SCHEMA]
    write_day_partitions(last_run_per_day(FC.extract_daily_forecasts(payloads)).select(*columns), store)


def rebuild_raw_store(spark, root, out: str | None = None):
    """Stored raw days rebuilt by replaying all fetches in run order, in a new store.

    Afterwards the last city and date are replayed once more, as an operator would rerun a
    single collection; this leaves the store as it was.
    """
    store = _out(spark, out, "raw-store")
    payloads = read_table(spark, root, "forecast_payloads")
    replay_runs(payloads, store)
    days = read_day_partitions(spark, store, RAW_STORE_SCHEMA)
    last = days.agg(F.max(F.struct("run_date", "city")).alias("last")).first()["last"]
    if last:
        replay_runs(payloads, store, last["city"], last["run_date"])
    return read_day_partitions(spark, store, RAW_STORE_SCHEMA).select("city", "run_date", "fetch_id", *RAW_COLUMNS[1:], "runs")


def forecast_outlook(spark, root):
    """Every day of each city's latest usable forecast, scored for travel comfort."""
    return O.forecast_outlook(read_table(spark, root, "forecast_payloads"))


def forecast_accuracy(spark, root):
    """Error of forecasts against later daily readings, per city and days ahead."""
    return O.forecast_accuracy(read_table(spark, root, "forecast_payloads"), read_table(spark, root, "daily_readings"))


def fill_missing_days(spark, root):
    """Each city's daily series, days without a stored row filled from the latest earlier forecast."""
    return O.fill_missing_days(read_table(spark, root, "forecast_payloads"))


def unify_city_names(spark, root, out: str | None = None):
    """Every spelling of a city with the one name it goes by.

    Also writes the location config with one entry per city (``config``, JSON) and the daily rows
    under the unified names (``daily``).
    """
    target = _out(spark, out, "unified-cities")
    places, daily = read_table(spark, root, "places"), read_table(spark, root, "daily_readings")
    city_names.unify_city_names(places, read_table(spark, root, "forecast_payloads"), daily).write.parquet(f"{target}/names")
    names = spark.read.parquet(f"{target}/names")
    config = city_names.configured_cities(places).select(F.col("city").alias("name"), "lat", "lon")
    config.write.option("ignoreNullFields", False).json(f"{target}/config")
    city_names.with_unified_cities(daily, names).write.parquet(f"{target}/daily")
    return names


def reject_bad_payloads(spark, root):
    """Every fetch that yields no daily row, with the first reason it fails."""
    return FC.rejected_fetches(FC.classify_fetches(read_table(spark, root, "forecast_payloads")))


def parse_forecast_slots(spark, root):
    """One row per 3-hour slot of every valid payload, absent and null kept apart."""
    return slot_rows(parse_payloads(read_table(spark, root, "forecast_payloads")))


def score_daily_readings(spark, root, out: str | None = None):
    """Score every complete raw daily row; written as day partitions."""
    target = _out(spark, out, "scored")
    daily = read_table(spark, root, "daily_readings")
    scored = with_scores(daily.where(has_scoring_inputs()), ts="timestamp").select(*SCORED_COLUMNS)
    write_day_partitions(scored.withColumn("run_date", F.to_date("timestamp")), target)
    return scored


def consolidate_live(spark, root, out: str | None = None):
    """All landed scored files in one clean, deduplicated table sorted by city and time."""
    target = _out(spark, out, "live")
    landed = read_table(spark, root, "landed_files")
    live = M.consolidate_live(landed).persist()
    try:
        wrote = write_snapshot(live, target, skip_empty=True)
    finally:
        live.unpersist()
    counts = M.consolidation_counts(landed)
    LOG.info("consolidation: %s", counts)
    spark.createDataFrame(counts, "stage string, seq int, rows bigint").write.json(f"{target}_audit")
    if not wrote:
        return spark.createDataFrame([], live.schema)
    return spark.read.parquet(target)


def merge_audit_counts(spark, root):
    """Row counts at each consolidation stage: files, rows read, rows with keys, distinct rows."""
    counts = M.consolidation_counts(read_table(spark, root, "landed_files"))
    return spark.createDataFrame(counts, "stage string, seq int, rows bigint")


def raw_files_of(landed: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Landed raw CSV files, with the run date of their folder, optionally within [first, last]."""
    files = L.select_files(landed, "raw", (".csv",)).withColumn(
        "run_date", F.regexp_extract("path", r"/raw/(\d{4}-\d{2}-\d{2})/[^/]*$", 1).try_cast("date"))
    files = files.where(F.col("run_date").isNotNull())
    if first is not None:
        files = files.where(F.col("run_date") >= F.lit(first))
    if last is not None:
        files = files.where(F.col("run_date") <= F.lit(last))
    return files


def _raw_rows(files: DataFrame) -> DataFrame:
    rows = L.csv_rows(files, RAW_FIELDS)
    return rows.where(F.col("_has_city")).select("path", *RAW_COLUMNS)


def scan_day_partition(spark, root, run_date: str = "2025-12-31"):
    """One run date's landed raw CSV files as typed 20-column rows with their path."""
    day = dt.date.fromisoformat(run_date)
    files = raw_files_of(read_table(spark, root, "landed_files"), day, day)
    LOG.info("raw files skipped for %s: %d", run_date, skipped_raw_files(files).count())
    return _raw_rows(files)


def skipped_raw_files(files: DataFrame) -> DataFrame:
    """Files that add no rows: empty, header only, or without a city column."""
    s = L.csv_file_summary(files)
    return s.where((F.col("data_lines") == 0) | ~F.col("has_city")).select("path", "data_lines", "has_city")


def scored_raw_rows(files: DataFrame) -> DataFrame:
    """Complete rows of landed raw files, scored, with the run date of their folder."""
    rows = L.csv_rows(files, RAW_FIELDS, carry=("run_date",)).where(F.col("_has_city"))
    return with_scores(rows.where(has_scoring_inputs()), ts="timestamp").select(*SCORED_COLUMNS, "run_date")


def score_landed_raw_files(spark, root, first: str | None = None, last: str | None = None,
                           out: str | None = None):
    """Score landed raw files of a date range, catching up dates that were never scored."""
    target = _out(spark, out, "scored-landed")
    files = raw_files_of(read_table(spark, root, "landed_files"),
                         dt.date.fromisoformat(first) if first else None,
                         dt.date.fromisoformat(last) if last else None)
    scored = scored_raw_rows(files)
    write_day_partitions(scored, target, key=None)  # files may be gone since the last run
    return scored.select(*SCORED_COLUMNS)


def scan_archive_export(spark, root, out: str | None = None):
    """Daily rows of landed archive exports, location preamble skipped whatever its length.

    The skipped preamble lines and malformed lines of every file are written to ``out``.
    """
    files = L.select_files(read_table(spark, root, "landed_files"), "archive", ("",))
    L.archive_line_audit(files).write.parquet(_out(spark, out, "archive-audit"))
    return L.archive_rows(files)


def read_locations(spark, root):
    """Landed location config files (JSON arrays or JSON Lines) as one table."""
    files = L.select_files(read_table(spark, root, "landed_files"), "config", (".json", ".jsonl"))
    return L.location_rows(files)


def locate_cities(spark, root, out: str | None = None):
    """Every configured name resolved through the gazetteer; the config is written as JSON."""
    target = _out(spark, out, "locations")
    located = geocode(read_table(spark, root, "places"), read_table(spark, root, "gazetteer"))
    located.write.option("ignoreNullFields", False).json(target)
    return spark.read.schema("name string, lat double, lon double, resolved boolean").json(target)


def fetch_forecasts(spark, root, api_key: str | None = None, service_url: str | None = None,
                    run_ts: dt.datetime | None = None, out: str | None = None):
    """Fetch a forecast for every configured location and land payloads and errors.

    Without a service URL and API key every location lands with an error and no request is made.
    """
    from ..sources.fetch import fetch_forecasts as fetch, http_transport
    target = _out(spark, out, "landed-payloads")
    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    places = read_table(spark, root, "places")
    fetch(places, http_transport(api_key, service_url), stamp).write.parquet(target)
    return spark.read.parquet(target)


def collect_forecasts(spark, root, out: str | None = None):
    """One collection for every configured place, answered from recorded fetches.

    Every answer or error is landed first; the daily rows are made from what landed.
    """
    from ..sources import fetch
    target = _out(spark, out, "collected-payloads")
    places = read_table(spark, root, "places")
    fetch.replay_fetches(places, read_table(spark, root, "forecast_payloads")).write.parquet(target)
    fetches = FC.classify_fetches(spark.read.parquet(target))
    outcome = (F.when(F.col("error") == fetch.NO_COORDINATES, "no_coordinates").when(F.col("error") == fetch.NO_ANSWER, "no_answer")
               .otherwise(F.coalesce("reject_reason", F.lit("ok"))))
    outcomes = fetches.select("fetch_id", "city", outcome.alias("outcome"))
    return outcomes.join(FC.daily_rows(fetches).drop("city"), "fetch_id", "left").select(
        F.col("fetch_id").alias("location_id"), "city", "outcome", *RAW_COLUMNS[1:])


def fetch_success_rate(spark, root):
    """Per city and day, how many fetches landed, were accepted, were rejected and why, and came late."""
    return FC.fetch_success_rate(read_table(spark, root, "forecast_payloads"))


def audit_landed_files(spark, root):
    """Kind, records, usable records, issue and copies of every landed file."""
    return audit.audit_landed_files(read_table(spark, root, "landed_files"))


# ---------------------------------------------------------------------------
# The same answers in SQL over the stored tables.

SCORE_DAILY_READINGS_SQL = """
WITH f AS (
  SELECT *, coalesce(temp_C BETWEEN 22 AND 28, false) AS is_ideal_temp, coalesce(rain_1d = 0, false) AS is_low_rain,
    coalesce(wind_speed < 5, false) AS is_low_wind, coalesce(humidity BETWEEN 30 AND 70, false) AS is_ideal_humidity
  FROM daily_readings
  WHERE temp_C IS NOT NULL AND rain_1d IS NOT NULL AND wind_speed IS NOT NULL AND humidity IS NOT NULL)
SELECT *, (4 * is_ideal_temp::INTEGER + 3 * is_low_rain::INTEGER + 2 * is_low_wind::INTEGER
           + is_ideal_humidity::INTEGER) / 10 AS comfort_score,
  is_ideal_temp AND is_low_rain AND is_low_wind AS is_ideal_day,
  strftime(timestamp, '%B') AS month, CAST(year(timestamp) AS INTEGER) AS year, strftime(timestamp, '%A') AS day_of_week
FROM f"""

UNIFY_CITY_NAMES_SQL = r"""
WITH named AS (
  SELECT name, 0 AS f, 0 AS r FROM places
  UNION ALL SELECT city, count(DISTINCT fetch_id), 0 FROM forecast_payloads GROUP BY city
  UNION ALL SELECT city, 0, count(*) FROM (SELECT DISTINCT * FROM daily_readings) GROUP BY city),
keyed AS (SELECT *, upper(trim(name, E' \t\r\n')) AS key FROM places)
SELECT n.name, arg_min(k.name, k.location_id) AS city, min(k.location_id) AS location_id,
  arg_min(k.lat, k.location_id) FILTER (WHERE k.lat IS NOT NULL AND k.lon IS NOT NULL AND NOT isnan(k.lat) AND NOT isnan(k.lon)) AS lat,
  arg_min(k.lon, k.location_id) FILTER (WHERE k.lat IS NOT NULL AND k.lon IS NOT NULL AND NOT isnan(k.lat) AND NOT isnan(k.lon)) AS lon,
  any_value(n.fetches) AS fetches, any_value(n.readings) AS readings
FROM (SELECT name, CAST(sum(f) AS BIGINT) AS fetches, CAST(sum(r) AS BIGINT) AS readings FROM named
      WHERE name IS NOT NULL GROUP BY name) n
LEFT JOIN keyed k ON k.key = upper(trim(n.name, E' \t\r\n')) GROUP BY n.name"""

LOCATE_CITIES_SQL = """
WITH best AS (
  SELECT name, arg_max(lat, (importance, -gazetteer_id)) AS lat, arg_max(lon, (importance, -gazetteer_id)) AS lon
  FROM gazetteer GROUP BY name)
SELECT n.name, round_even(best.lat, 4) AS lat, round_even(best.lon, 4) AS lon, best.name IS NOT NULL AS resolved
FROM (SELECT DISTINCT name FROM places) n LEFT JOIN best USING (name)"""

READ_LOCATIONS_SQL = """
WITH f AS (SELECT path, content FROM landed_files
           WHERE path LIKE '%/config/%' AND (path LIKE '%.json' OR path LIKE '%.jsonl')),
arr AS (SELECT path, unnest(from_json(content, '[{"name":"VARCHAR","lat":"DOUBLE","lon":"DOUBLE"}]')) AS o
        FROM f WHERE ltrim(content) LIKE '[%'),
lines AS (SELECT path, unnest(string_split(replace(content, chr(13), ''), chr(10))) AS line
          FROM f WHERE NOT ltrim(content) LIKE '[%'),
obj AS (SELECT path, from_json(line, '{"name":"VARCHAR","lat":"DOUBLE","lon":"DOUBLE"}') AS o
        FROM lines WHERE trim(line) <> '')
SELECT path, o.name AS name, o.lat AS lat, o.lon AS lon FROM arr
UNION ALL
SELECT path, o.name, o.lat, o.lon FROM obj"""
