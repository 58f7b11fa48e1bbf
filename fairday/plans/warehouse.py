"""Warehouse jobs: scored history, merging, promotion, staging and the star schema.

Stores are versioned folders (see :class:`fairday.sources.sinks.VersionedTables`): a job
writes new folders, checks them, and only then appends a marker that makes them current.
Readers always see a complete version, and a failed job leaves the previous one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.scoring import with_scores
from ..operators import agreement, archive as AR, archive_import, merge as M, monthly, star as S
from ..operators.base import has_scoring_inputs
from ..schemas import MEASURES, SCORED_COLUMNS, SCORED_FIELDS, SCORED_SCHEMA
from ..session import fresh_dir
from ..sources.landed import read_csv_files, select_files
from ..sources.sinks import VersionedTables, write_csv, write_day_partitions
from ..sources.tables import read_table
from .ingest import SCORE_DAILY_READINGS_SQL, extract_and_land, raw_files_of, scored_raw_rows


class StarIntegrityError(RuntimeError):
    """Raised instead of publishing a star that breaks a key or reference rule."""


# ---------------------------------------------------------------------------
# Scored history

def archive_history(spark: SparkSession, root: str, run_ts: dt.datetime = AR.DEFAULT_EXPORT_TS) -> DataFrame:
    return AR.harmonize_archive(read_table(spark, root, "archive_days"), read_table(spark, root, "places"), run_ts)


def scored_daily(spark: SparkSession, root: str) -> DataFrame:
    daily = read_table(spark, root, "daily_readings")
    return with_scores(daily.where(has_scoring_inputs())).select(*SCORED_COLUMNS)


def archive_live_agreement(spark, root):
    """How far archive and live rows of the same city and day differ, per city and month."""
    return agreement.archive_live_agreement(archive_history(spark, root), scored_daily(spark, root))


def harmonize_archive(spark, root, run_ts: dt.datetime = AR.DEFAULT_EXPORT_TS, out: str | None = None):
    """Archive export as 29-column scored history, written partitioned by year."""
    target = out or fresh_dir(spark, "history")
    hist = archive_history(spark, root, run_ts)
    hist.write.mode("errorifexists").partitionBy("year").parquet(target)
    return spark.read.parquet(target).select(*SCORED_COLUMNS)


def imported_archive(spark: SparkSession, root: str, max_km: float = 25.0) -> DataFrame:
    files = select_files(read_table(spark, root, "landed_files"), "archive", ("",))
    return archive_import.import_archive_exports(
        files, read_table(spark, root, "places"), read_table(spark, root, "gazetteer"), max_km)


def import_archive_exports(spark, root, max_km: float = 25.0, out: str | None = None):
    """Landed archive exports as scored history, locations named by the nearest place within ``max_km``."""
    target = out or fresh_dir(spark, "imported-history")
    rows = imported_archive(spark, root, max_km)
    rows.write.mode("errorifexists").partitionBy("year").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def rebuild_ready_table(spark, root, out: str | None = None):
    """The merged table made anew from the landed files alone, handed on as CSV and read back from it.

    Archive exports are the history; scored files and raw files that were never scored are the new rows.
    """
    target = out or fresh_dir(spark, "ready")
    landed = read_table(spark, root, "landed_files")
    scored = M.with_keys(M.landed_scored_rows(landed)).select(*SCORED_COLUMNS)
    new = scored.unionByName(scored_raw_rows(raw_files_of(landed)).select(*SCORED_COLUMNS))
    history = imported_archive(spark, root).select(*SCORED_COLUMNS)
    named = F.col("city") != ""
    write_csv(M.merge_history(history.where(named), new.where(named), with_seq=False), target)
    return read_csv_files(spark, target, SCORED_FIELDS, line_breaks=True)


def harmonize_legacy_archive(spark, root):
    return AR.harmonize_legacy_archive(read_table(spark, root, "archive_days"), read_table(spark, root, "places"))


def archive_sunshine_series(spark, root):
    return AR.archive_sunshine_series(read_table(spark, root, "archive_days"), read_table(spark, root, "places"))


def archive_best_month_per_city(spark, root):
    base = AR.archive_scoring_base(archive_history(spark, root))
    return monthly.best_month_per_city(monthly.monthly_comfort_stats(base)).select(
        "city", "month", "avg_comfort_score", "ideal_day_pct", "total_days", "score_rank")


class HistoryStore:
    """The scored history as versioned per-year folders; older versions stay as backups.

    A version lists one folder per year.  Merging new rows rewrites only the years those
    rows touch and reuses the other years' folders, so a daily run reads and writes a
    year of history, not all of it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTables(spark, root)

    def current(self) -> tuple[DataFrame | None, dict | None]:
        marker = self.versions.latest()
        if not marker:
            return None, None
        return self.read(marker["tables"]["history"]), marker

    def read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], SCORED_SCHEMA)
        return self.spark.read.schema(SCORED_SCHEMA).parquet(*paths).select(*SCORED_COLUMNS)

    def write_years(self, rows: DataFrame, version: int) -> dict[int, str]:
        """Write ``rows`` as one folder per year under a new version folder."""
        folder = self.versions.new_folder(version, "history")
        years = sorted(r[0] for r in rows.select("year").distinct().collect() if r[0] is not None)
        rows.withColumn("_year", F.col("year")).write.mode("errorifexists").partitionBy("_year").parquet(folder)
        return {y: f"{folder}/_year={y}" for y in years}

    @staticmethod
    def year_of(path: str) -> int:
        return int(path.rsplit("_year=", 1)[1].strip("/"))

    def bootstrap(self, rows: DataFrame, label: str = "bootstrap") -> int:
        """Start the history from ``rows``, cleaned like a merge: keyed rows only, one per key."""
        marker = self.versions.latest()
        version = (marker["version"] + 1) if marker else 1
        rows = rows.select(*SCORED_COLUMNS)
        paths = self.write_years(M.merge_history(rows, rows.limit(0), with_seq=False), version)
        self.versions.publish(version, {"history": sorted(paths.values())}, label)
        return version

    def merge(self, new_rows: DataFrame, label: str = "") -> set[int]:
        """Upsert ``new_rows`` into the history and return the years they lie in.

        Only years in which a row is new or differs are written.  If there is none, the history
        already holds all rows and no version is published.
        """
        marker = self.versions.latest()
        if marker is None:
            raise RuntimeError("history store is empty; bootstrap it first")
        new_rows = new_rows.select(*SCORED_COLUMNS).persist()
        try:
            touched = {r[0] for r in new_rows.select("year").distinct().collect() if r[0] is not None}
            if not touched:
                return touched
            old = marker["tables"]["history"]
            current = self.read([p for p in old if self.year_of(p) in touched])
            changed = {r[0] for r in M.changed_rows(current, new_rows).select("year").distinct().collect()
                       if r[0] is not None}
            if not changed:
                return touched
            keep = [p for p in old if self.year_of(p) not in changed]
            current = self.read([p for p in old if self.year_of(p) in changed])
            merged = M.merge_history(current, new_rows.where(F.col("year").isin(*changed)), with_seq=False)
            written = self.write_years(merged, marker["version"] + 1)
            self.promote(keep + list(written.values()), label)
            return touched
        finally:
            new_rows.unpersist()

    def promote(self, paths: list[str], label: str = "") -> int:
        """Make the given year folders the current history; a no-op when they already are."""
        marker = self.versions.latest()
        if marker and sorted(marker["tables"]["history"]) == sorted(paths):
            return marker["version"]
        version = (marker["version"] + 1) if marker else 1
        self.versions.publish(version, {"history": sorted(paths)}, label)
        return version


def merge_report(history: DataFrame, new: DataFrame) -> DataFrame:
    """One row: rows read from each side, rows kept, and why the others were not.

    ``replaced`` history rows have a new row under their key, ``repeated`` rows lost to another
    row of their own side, and ``without_key`` rows lack a city or timestamp.
    """
    keys = ["city", "timestamp"]
    both = history.select(*keys, F.lit(0).alias("new")).unionByName(new.select(*keys, F.lit(1).alias("new")))
    per_key = both.groupBy(*keys).agg(F.count_if(F.col("new") == 0).alias("h"), F.count_if(F.col("new") == 1).alias("n"))
    keyed = F.col("city").isNotNull() & F.col("timestamp").isNotNull()
    own = F.when(F.col("n") > 0, F.col("n")).otherwise(F.col("h"))

    def total(rows, when=F.lit(True)):
        return F.coalesce(F.sum(F.when(when, rows)), F.lit(0))

    return per_key.agg(
        total(F.col("h")).alias("history_rows"), total(F.col("n")).alias("new_rows"),
        F.count_if(keyed).alias("kept"), total(F.col("h"), keyed & (F.col("n") > 0)).alias("replaced"),
        total(own - 1, keyed).alias("repeated"), total(F.col("h") + F.col("n"), ~keyed).alias("without_key"))


def merge_history(spark, root, out: str | None = None):
    """Upsert the scored daily rows into the archive history; written as a new snapshot."""
    target = out or fresh_dir(spark, "merged")
    history, new = archive_history(spark, root), scored_daily(spark, root)
    merged = M.merge_history(history, new)
    merged.write.mode("errorifexists").partitionBy("year").parquet(target)
    merge_report(history, new).write.json(f"{target}_report")
    return spark.read.parquet(target).select(*SCORED_COLUMNS, "seq")


def promote_history(spark, root, out: str | None = None):
    """Bootstrap history from the archive, merge the daily rows into the years they touch and
    make that the current history; the previous version stays readable as a backup."""
    store = HistoryStore(spark, out or fresh_dir(spark, "history-store"))
    if store.current()[0] is None:
        store.bootstrap(archive_history(spark, root), "bootstrap from archive")
    store.merge(scored_daily(spark, root), "merged daily readings")
    return store.current()[0]


def promote_yearly_history(spark, root, out: str | None = None):
    """Grow the history by one year of extractions at a time, each promoted as a version of its own.

    Reports each version with the keys that its year added and those that it replaced.  A year
    that changes nothing adds no version.  Earlier versions stay readable as backups.
    """
    store = HistoryStore(spark, out or fresh_dir(spark, "yearly-history"))
    store.bootstrap(archive_history(spark, root), "archive")
    rows = store.current()[0].count()
    report = [(0, None, rows, rows, 0)]
    daily = scored_daily(spark, root).withColumn("_extracted", F.year("extracted_at"))
    years = sorted(r[0] for r in daily.select("_extracted").distinct().collect() if r[0] is not None)
    for year in years:
        new = daily.where(F.col("_extracted") == year).drop("_extracted")
        keys = new.select("city", "timestamp").where("city is not null and timestamp is not null").distinct()
        history, before = store.current()
        held = history.select("city", "timestamp", F.lit(True).alias("held"))
        n = keys.join(held, ["city", "timestamp"], "left").agg(
            F.count_if(F.col("held").isNull()).alias("added"), F.count("held").alias("replaced")).first()
        store.merge(new, f"extracted in {year}")
        if store.versions.latest()["version"] != before["version"]:
            rows += n["added"]
            report.append((len(report), year, rows, n["added"], n["replaced"]))
    return spark.createDataFrame(report, "version int, year int, rows bigint, added bigint, replaced bigint")


# ---------------------------------------------------------------------------
# Staging

FLOAT_COLUMNS = [*MEASURES, "comfort_score"]


def staging_rows(merged: DataFrame) -> DataFrame:
    """Merged rows with the 13 double columns narrowed to 32-bit floats."""
    return merged.select(*[F.col(c).cast("float").alias(c) if c in FLOAT_COLUMNS else F.col(c)
                           for c in SCORED_COLUMNS])


def load_staging(spark, root, out: str | None = None, jdbc_url: str | None = None, table: str = "staging_weather",
                 jdbc_properties: dict | None = None):
    """Replace the staging table with the merged rows (Parquet, or a JDBC table when a URL is given).

    A JDBC export truncates and reloads the table; it commits per partition, so unlike the
    Parquet table it is not replaced atomically.
    """
    rows = staging_rows(M.merge_history(archive_history(spark, root), scored_daily(spark, root), with_seq=False))
    if jdbc_url:
        (rows.write.mode("overwrite").option("truncate", True)
         .jdbc(jdbc_url, table, properties=jdbc_properties or {}))
        return spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
    target = out or fresh_dir(spark, "staging")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Star schema

class StarStore:
    """Versioned star schema: dimensions rewritten per version, facts appended as segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTables(spark, root)

    def current(self, version: int | None = None) -> tuple[S.Star, dict | None]:
        """The newest star (or that of ``version``) and its marker."""
        marker = self.versions.latest(version)
        if marker is None:
            return S.Star.empty(self.spark), None
        dims = [self.versions.read(t, marker, S.TABLE_SCHEMAS[t]) for t in ("dim_city", "dim_date", "dim_weather")]
        tables = dict(zip(("city_id", "date_id", "weather_id", "fact_id"),
                          (*dims, self.read_facts(marker["tables"]["weather_facts"]))))
        for key, last in (marker["upto"] or {}).items():
            tables[key] = tables[key].where(F.col(key) <= last)
        return S.Star(*tables.values()), marker

    @property
    def facts_root(self) -> str:
        return f"{self.versions.root}/weather_facts"

    def read_facts(self, segments: list[str]) -> DataFrame:
        """Published fact segments; they share one root, so year partitions are discovered under it."""
        if not segments:
            return S.Star.empty(self.spark).facts
        df = (self.spark.read.schema(S.TABLE_SCHEMAS["weather_facts"]).option("basePath", self.facts_root)
              .parquet(*segments))
        return df.drop("_segment") if "_segment" in df.columns else df

    def load(self, rows: DataFrame, label: str = "", each_date: bool = False) -> S.Star:
        """Load ``rows``, audit the result and publish it as the next version.

        With ``each_date`` every date of the new facts gets a version of its own, in date order.
        """
        star, marker = self.current()
        version = (marker["version"] + 1) if marker else 1
        rows = rows.persist()
        try:
            return self._load(rows, star, marker, version, label, each_date)
        finally:
            rows.unpersist()

    def _load(self, rows: DataFrame, star: S.Star, marker: dict | None, version: int, label: str,
              each_date: bool) -> S.Star:
        paths: dict[str, list[str]] = {}
        dims = dict(zip(("dim_city", "dim_date", "dim_weather"), S.grow_dimensions(rows, star)))
        for name, df in dims.items():
            paths[name] = [self.versions.new_folder(version, name)]
            df.write.parquet(paths[name][0])
        written = {n: self.spark.read.schema(S.TABLE_SCHEMAS[n]).parquet(p[0]) for n, p in paths.items()}
        facts = S.new_fact_rows(rows, written["dim_city"], written["dim_date"], written["dim_weather"], star.facts)
        # A segment of an unpublished attempt at this version is ours to replace.
        segment = f"{self.facts_root}/_segment=v{version:08d}"
        facts.write.mode("overwrite").partitionBy("_year").parquet(segment)
        paths["weather_facts"] = (marker["tables"]["weather_facts"] if marker else []) + [segment]
        loaded = S.Star(written["dim_city"], written["dim_date"], written["dim_weather"],
                        self.read_facts(paths["weather_facts"]))
        segment_facts = self.read_facts([segment])
        blocking = S.blocking_violations(S.integrity_violations(
            S.Star(loaded.dim_city, loaded.dim_date, loaded.dim_weather, segment_facts)))
        floor = S._max_id(star.facts, "fact_id")
        if segment_facts.where(F.col("fact_id") <= floor).limit(1).count():
            raise StarIntegrityError(f"star version {version} not published: new fact ids overlap old ones")
        if not blocking.isEmpty():
            raise StarIntegrityError(f"star version {version} not published: "
                                     f"{[tuple(r) for r in blocking.limit(20).collect()]}")
        if not each_date:
            self.versions.publish(version, paths, label)
            return loaded
        held = dict.fromkeys(S.FACT_KEYS, 0)
        if marker:
            held = marker["upto"] or {
                "fact_id": floor, "city_id": S._max_id(star.dim_city, "city_id"),
                "date_id": S._max_id(star.dim_date, "date_id"), "weather_id": S._max_id(star.dim_weather, "weather_id")}
        markers = []
        new = S.Star(loaded.dim_city, loaded.dim_date, loaded.dim_weather, segment_facts)
        for ends in S.ids_by_date(rows, new).collect():  # one row per calendar day
            held = {key: max(last, ends[key] or 0) for key, last in held.items()}
            markers.append((version + len(markers), f"through {ends['day']}", paths, held))
        if markers:
            self.versions.publish_all(markers)
        return loaded


    def correct(self, merged: DataFrame, label: str = "correction") -> DataFrame:
        """Bring the facts up to ``merged`` (one row per city and timestamp) and report what changed.

        Returns ``city, date_value, facts, added, replaced`` per changed city-day.  Ids of cities,
        dates and conditions stay, as do all facts that ``merged`` does not change.  Years without a
        change keep their files.  The corrected star is published whole, or not at all if its audit
        fails; without a change no version is published.
        """
        star, marker = self.current()
        version = (marker["version"] + 1) if marker else 1
        if not star.facts.where(F.col("_timestamp").isNull()).isEmpty():
            raise ValueError("facts loaded without their timestamp can't be corrected; load the star anew")
        fix_path = self.versions.new_folder(version, "corrections")
        S.corrections(star, merged).write.parquet(fix_path)
        fixes = self.spark.read.parquet(fix_path)
        years = [r[0] for r in fixes.select(F.year("date_value")).distinct().collect()]
        days = fixes.groupBy("city", "date_value").agg(
            F.count_if(F.col("fact_id").isNull()).alias("added"), F.count("fact_id").alias("replaced"))
        if years:
            paths: dict[str, list[str]] = {}
            for name, df in zip(("dim_city", "dim_date", "dim_weather"), S.grow_dimensions(fixes, star)):
                paths[name] = [self.versions.new_folder(version, name)]
                df.write.parquet(paths[name][0])
            dims = [self.spark.read.schema(S.TABLE_SCHEMAS[n]).parquet(p[0]) for n, p in paths.items()]
            facts = S.number_facts(S.with_fact_keys(fixes.drop("fact_id"), *dims), S._max_id(star.facts, "fact_id"))
            kept = star.facts.where(F.col("_year").isin(years)).join(fixes.select("fact_id"), "fact_id", "left_anti")
            segment = f"{self.facts_root}/_segment=v{version:08d}"
            kept.unionByName(facts).write.mode("overwrite").partitionBy("_year").parquet(segment)
            corrected = S.Star(*dims, self.read_facts([segment]))
            blocking = S.blocking_violations(S.integrity_violations(corrected)).limit(20).collect()
            if blocking:
                raise StarIntegrityError(f"star version {version} not published: {[tuple(r) for r in blocking]}")
            old = self.year_folders(marker["tables"]["weather_facts"]) if marker else {}
            paths["weather_facts"] = [p for p, year in old.items() if year not in years] + [segment]
            self.versions.publish(version, paths, label)
            star = S.Star(*dims, self.read_facts(paths["weather_facts"]))
        counts = (star.facts.where(F.col("_year").isin(years)).groupBy("city_id", "date_id").agg(F.count(F.lit(1)).alias("facts"))
                  .join(star.dim_city.withColumnRenamed("city_name", "city"), "city_id")
                  .join(star.dim_date.select("date_id", "date_value"), "date_id"))
        return days.join(counts, ["city", "date_value"]).select("city", "date_value", "facts", "added", "replaced")

    def year_folders(self, segments: list[str]) -> dict[str, int]:
        """The year folders of fact ``segments``, which may be such folders themselves."""
        files = self.read_facts(segments).select("_year", F.regexp_extract(
            "_metadata.file_path", r"/(_segment=[^/]+/_year=[^/]+)/[^/]+$", 1).alias("folder"))
        return {f"{self.facts_root}/{r['folder']}": r["_year"] for r in files.distinct().collect()}


def correct_loaded_star(spark, root, out: str | None = None):
    """City-days whose facts change when corrections and reruns reach a star loaded by daily runs.

    Daily runs give a city-day the facts of its first extraction day and never change them.
    """
    store = StarStore(spark, out or fresh_dir(spark, "star"))
    rows = scored_daily(spark, root).persist()
    try:
        nothing = rows.limit(0)
        store.load(M.merge_history(nothing, S.first_run_rows(rows), with_seq=False), "daily runs")
        return store.correct(M.merge_history(nothing, rows, with_seq=False))
    finally:
        rows.unpersist()


def merged_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.merge_history(archive_history(spark, root), scored_daily(spark, root), with_seq=False)


def load_star_schema(spark, root, out: str | None = None):
    """Merged rows loaded into an empty star; facts returned with their natural keys."""
    star = StarStore(spark, out or fresh_dir(spark, "star")).load(merged_rows(spark, root), "full load")
    return S.facts_with_keys(star)


def check_star_integrity(spark, root, out: str | None = None):
    """Key and reference audit of a freshly loaded star (warnings only when the load is sound)."""
    star = StarStore(spark, out or fresh_dir(spark, "star")).load(merged_rows(spark, root), "full load")
    return S.integrity_violations(star)


def incremental_star_load(spark, root, split: str = "2024-01-01", out: str | None = None):
    """Load rows before ``split``, then all rows: later loads add only unseen keys and city-days."""
    store = StarStore(spark, out or fresh_dir(spark, "star"))
    rows = merged_rows(spark, root).persist()
    try:
        store.load(rows.where(F.col("timestamp") < F.lit(split).cast("timestamp_ntz")), f"rows before {split}")
        star = store.load(rows, "all rows")
    finally:
        rows.unpersist()
    return S.facts_with_keys(star)


def backfill_star(store: StarStore, rows: DataFrame, dates_per_load: int = 3 * 366) -> S.Star:
    """Load ``rows`` in date order and publish a version for every date.

    Keys are numbered by the first date that needs them, and facts by date.  So one load of many
    dates gives the ids that loading them one by one would give; each date's version is then the
    rows up to its highest ids.  A load takes ``dates_per_load`` calendar days and publishes their
    versions before the next one starts, so a stop costs no more than one load.  A restart goes on
    after the last published date.
    """
    star, marker = store.current()
    dated = rows.withColumn("_date", F.to_date("timestamp"))
    if marker and (marker["label"] or "").startswith("through "):
        done = dt.date.fromisoformat(marker["label"].removeprefix("through "))
        dated = dated.where(F.col("_date") > F.lit(done))
    bounds = dated.agg(F.min("_date").alias("lo"), F.max("_date").alias("hi")).first()
    start = bounds["lo"]
    while start is not None and start <= bounds["hi"]:
        end = start + dt.timedelta(days=dates_per_load)
        star = store.load(dated.where((F.col("_date") >= F.lit(start)) & (F.col("_date") < F.lit(end))).drop("_date"),
                          each_date=True)
        start = end
    return star


def backfill_star_by_date(spark, root, dates_per_load: int = 3 * 366, out: str | None = None):
    """The star as daily runs would have built it, with a version for every date."""
    store = StarStore(spark, out or fresh_dir(spark, "star"))
    rows = merged_rows(spark, root).persist()
    try:
        star = backfill_star(store, rows, dates_per_load)
    finally:
        rows.unpersist()
    return S.facts_with_keys(star)


# ---------------------------------------------------------------------------
# The whole daily job

def daily_run(spark, root, first: str | None = None, last: str | None = None, out: str | None = None):
    """Payloads of run dates [first, last] to raw and scored rows, merged history and a star version."""
    base = (out or fresh_dir(spark, "daily-run")).rstrip("/")
    payloads = read_table(spark, root, "forecast_payloads")
    run_date = F.to_date("run_ts")
    if first:
        payloads = payloads.where(run_date >= F.lit(dt.date.fromisoformat(first)))
    if last:
        payloads = payloads.where(run_date <= F.lit(dt.date.fromisoformat(last)))
    raw = extract_and_land(payloads, f"{base}/landing")
    scored = with_scores(raw.where(has_scoring_inputs())).select(*SCORED_COLUMNS).persist()
    write_day_partitions(scored.withColumn("run_date", F.to_date("timestamp")), f"{base}/scored")

    history = HistoryStore(spark, f"{base}/history")
    if history.current()[0] is None:
        history.bootstrap(archive_history(spark, root), "bootstrap from archive")
    touched = history.merge(scored, f"run {first or 'all'}..{last or 'all'}")

    # An empty star takes the whole history; afterwards only the years this run touched can
    # hold city-days without a fact.
    stars = StarStore(spark, f"{base}/star")
    paths = history.versions.latest()["tables"]["history"]
    if stars.versions.latest() is not None:
        paths = [p for p in paths if history.year_of(p) in touched]
    star = stars.load(history.read(paths), "daily run")
    scored.unpersist()
    return S.facts_with_keys(star)


# ---------------------------------------------------------------------------
# The same answers in SQL over the stored tables.

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_WEATHER_LABEL_SQL = ("CASE weather_code WHEN 0 THEN 'Clear' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' "
                      "WHEN 3 THEN 'Overcast' WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' "
                      "WHEN 61 THEN 'Light rain' WHEN 71 THEN 'Light snow' WHEN 73 THEN 'Moderate snow' END")

_ARCHIVE_MEASURES_SQL = f"""
    {_nan_null('temperature_2m_mean')} AS temp_C, {_nan_null('temperature_2m_min')} AS temp_min_C,
    {_nan_null('temperature_2m_max')} AS temp_max_C, {_nan_null('apparent_temperature_mean')} AS feels_like_C"""

_CALENDAR_SQL = """strftime(timestamp, '%B') AS month, CAST(year(timestamp) AS INTEGER) AS year,
    strftime(timestamp, '%A') AS day_of_week"""

ARCHIVE_HISTORY_SQL = f"""
WITH m AS (
  SELECT p.name AS city, CAST(a.time AS TIMESTAMP) AS timestamp, a.sunrise, a.sunset,{_ARCHIVE_MEASURES_SQL},
    0.0::DOUBLE AS pressure, 0.0::DOUBLE AS humidity,
    {_nan_null('wind_speed_10m_max')} AS wind_speed, {_nan_null('wind_direction_10m_dominant')} AS wind_deg,
    {_nan_null('wind_gusts_10m_max')} AS wind_gust, 0.0::DOUBLE AS cloudiness, 0.0::DOUBLE AS precipitation_prob,
    {_nan_null('rain_sum')} AS rain_1d, {_WEATHER_LABEL_SQL} AS weather_main, lower({_WEATHER_LABEL_SQL}) AS weather_description,
    CAST(NULL AS VARCHAR) AS summary, TIMESTAMP '2025-07-01 00:00:00' AS extracted_at
  FROM archive_days a LEFT JOIN places p USING (location_id)),
f AS (
  SELECT *, coalesce(temp_C BETWEEN 22 AND 28, false) AS is_ideal_temp, coalesce(rain_1d = 0, false) AS is_low_rain,
    coalesce(wind_speed < 5, false) AS is_low_wind, true AS is_ideal_humidity FROM m)
SELECT *, (4 * is_ideal_temp::INTEGER + 3 * is_low_rain::INTEGER + 3 * is_low_wind::INTEGER) / 10 AS comfort_score,
  (4 * is_ideal_temp::INTEGER + 3 * is_low_rain::INTEGER + 3 * is_low_wind::INTEGER) >= 8 AS is_ideal_day,
  {_CALENDAR_SQL}
FROM f"""

HARMONIZE_ARCHIVE_SQL = ARCHIVE_HISTORY_SQL

HARMONIZE_LEGACY_ARCHIVE_SQL = f"""
WITH m AS (
  SELECT replace(string_split(p.timezone, '/')[-1], '_', ' ') AS city, CAST(a.time AS TIMESTAMP) AS timestamp,
    CAST(NULL AS TIMESTAMP) AS sunrise, CAST(NULL AS TIMESTAMP) AS sunset,{_ARCHIVE_MEASURES_SQL},
    CAST(NULL AS DOUBLE) AS pressure, CAST(NULL AS DOUBLE) AS humidity,
    {_nan_null('wind_speed_10m_max')} AS wind_speed, {_nan_null('wind_direction_10m_dominant')} AS wind_deg,
    {_nan_null('wind_gusts_10m_max')} AS wind_gust, CAST(NULL AS DOUBLE) AS cloudiness,
    CAST(NULL AS DOUBLE) AS precipitation_prob, {_nan_null('rain_sum')} AS rain_1d,
    CAST(NULL AS VARCHAR) AS weather_main, CAST(NULL AS VARCHAR) AS weather_description,
    CAST(NULL AS VARCHAR) AS summary, CAST(NULL AS TIMESTAMP) AS extracted_at
  FROM archive_days a JOIN places p USING (location_id)),
f AS (
  SELECT *, coalesce(temp_C BETWEEN 22 AND 28, false) AS is_ideal_temp, coalesce(rain_1d = 0, false) AS is_low_rain,
    coalesce(wind_speed < 5, false) AS is_low_wind, false AS is_ideal_humidity FROM m)
SELECT *, (4 * is_ideal_temp::INTEGER + 3 * is_low_rain::INTEGER + 2 * is_low_wind::INTEGER) / 10 AS comfort_score,
  is_ideal_temp AND is_low_rain AND is_low_wind AS is_ideal_day, {_CALENDAR_SQL}
FROM f"""

ARCHIVE_SUNSHINE_SERIES_SQL = f"""
SELECT p.name AS city, a.time, avg({_nan_null('sunshine_duration')}) / 3600 AS sunshine_hours, count(*) AS rows
FROM archive_days a JOIN places p USING (location_id) GROUP BY p.name, a.time"""

ARCHIVE_BEST_MONTH_PER_CITY_SQL = f"""
WITH h AS ({ARCHIVE_HISTORY_SQL}),
s AS (SELECT city, month, sum(round(comfort_score * 10))::DOUBLE / (10 * count(*)) AS avg_comfort_score,
        count(*) FILTER (WHERE is_ideal_day) / count(*)::DOUBLE AS ideal_day_pct, count(*) AS total_days
      FROM h WHERE city IS NOT NULL GROUP BY city, month),
r AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY avg_comfort_score DESC)
        + (count(*) OVER (PARTITION BY city, avg_comfort_score) - 1) / 2 AS score_rank FROM s)
SELECT * FROM r WHERE score_rank = 1"""

SCORED_DAILY_SQL = f"""
WITH f AS (
  SELECT *, coalesce(temp_C BETWEEN 22 AND 28, false) AS is_ideal_temp, coalesce(rain_1d = 0, false) AS is_low_rain,
    coalesce(wind_speed < 5, false) AS is_low_wind, coalesce(humidity BETWEEN 30 AND 70, false) AS is_ideal_humidity
  FROM daily_readings
  WHERE temp_C IS NOT NULL AND rain_1d IS NOT NULL AND wind_speed IS NOT NULL AND humidity IS NOT NULL)
SELECT *, (4 * is_ideal_temp::INTEGER + 3 * is_low_rain::INTEGER + 2 * is_low_wind::INTEGER
           + is_ideal_humidity::INTEGER) / 10 AS comfort_score,
  is_ideal_temp AND is_low_rain AND is_low_wind AS is_ideal_day, {_CALENDAR_SQL}
FROM f"""

_SCORED_COLS_SQL = ", ".join(SCORED_COLUMNS)

MERGE_HISTORY_SQL = f"""
WITH u AS (SELECT *, 0 AS src FROM ({ARCHIVE_HISTORY_SQL}) UNION ALL BY NAME SELECT *, 1 AS src FROM ({SCORED_DAILY_SQL})),
k AS (SELECT * FROM u WHERE city IS NOT NULL AND timestamp IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY src DESC, extracted_at DESC NULLS LAST,
        """ + ", ".join(f"{c} DESC NULLS LAST" for c in SCORED_COLUMNS if c not in ("city", "timestamp", "extracted_at")) + f""") = 1)
SELECT {_SCORED_COLS_SQL}, row_number() OVER (ORDER BY city, timestamp) AS seq FROM k"""

LOAD_STAGING_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS FLOAT) AS {c}" if c in FLOAT_COLUMNS else c for c in SCORED_COLUMNS
) + f" FROM ({MERGE_HISTORY_SQL})"


# Forms every pair of rows, which the job itself avoids.
ARCHIVE_LIVE_AGREEMENT_SQL = f"""
WITH archive AS (
  SELECT DISTINCT * REPLACE (CAST(timestamp AS DATE) AS timestamp) FROM ({HARMONIZE_ARCHIVE_SQL}) WHERE city IS NOT NULL),
live AS (
  SELECT DISTINCT * FROM ({SCORE_DAILY_READINGS_SQL})
  WHERE NOT (isnan(temp_C) OR isnan(rain_1d) OR isnan(wind_speed) OR isnan(humidity)))
SELECT a.city, a.month, count(*) AS pairs,
  avg(l.temp_C - a.temp_C) AS temp_gap, avg(l.rain_1d - a.rain_1d) AS rain_gap, avg(l.wind_speed - a.wind_speed) AS wind_gap,
  sum(CAST(round(10 * l.comfort_score) AS BIGINT) - CAST(round(10 * a.comfort_score) AS BIGINT)) / (10.0 * count(*)) AS score_gap,
  avg(CAST(l.is_ideal_day = a.is_ideal_day AS INTEGER)) AS ideal_agreement
FROM archive a JOIN live l ON a.city = l.city AND CAST(l.timestamp AS DATE) = a.timestamp
GROUP BY a.city, a.month"""
