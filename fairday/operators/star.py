"""Star schema loading: city, date and weather dimensions around a fact table.

A load adds only what is new: unseen cities, dates and (condition, description) pairs get
fresh ids above the current maximum, existing ids never change, and a fact is added only
for a (city, date) that has none yet.  Two rows of one load on the same city-day both
load (the integrity audit reports them as a warning).  New ids are positions in natural
key order computed by :func:`running_position`, so no table passes through one task.
Whether a dimension is broadcast to a join is left to adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..functions.scoring import tenths_from_score
from ..schemas import FACT_MEASURES, FIELD_TYPES
from .ordering import row_hash, running_position

DIM_CITY_SCHEMA = "city_id bigint, city_name string"
DIM_DATE_SCHEMA = "date_id bigint, date_value date, year int, month string, day_of_week string"
DIM_WEATHER_SCHEMA = "weather_id bigint, weather_main string, weather_description string"
FACT_KEYS = ["fact_id", "city_id", "date_id", "weather_id"]
FACT_SCHEMA = ", ".join([f"{k} bigint" for k in FACT_KEYS]
                        + [f"{c} {FIELD_TYPES[c].simpleString()}" for c in FACT_MEASURES] + ["_timestamp timestamp_ntz", "_year int"])
TABLE_SCHEMAS = {"dim_city": DIM_CITY_SCHEMA, "dim_date": DIM_DATE_SCHEMA, "dim_weather": DIM_WEATHER_SCHEMA,
                 "weather_facts": FACT_SCHEMA}


@dataclass
class Star:
    dim_city: DataFrame
    dim_date: DataFrame
    dim_weather: DataFrame
    facts: DataFrame  # fact_id, city_id, date_id, weather_id, the measures, _timestamp and _year (partition of the date)

    @staticmethod
    def empty(spark) -> "Star":
        return Star(spark.createDataFrame([], DIM_CITY_SCHEMA), spark.createDataFrame([], DIM_DATE_SCHEMA),
                    spark.createDataFrame([], DIM_WEATHER_SCHEMA), spark.createDataFrame([], FACT_SCHEMA))


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


def _new_ids(candidates: DataFrame, order: list, id_col: str, start: int) -> DataFrame:
    pos = running_position(candidates, order=order, out="_pos")
    return pos.withColumn(id_col, F.col("_pos") + F.lit(start)).drop("_pos")


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_value", F.to_date("timestamp")).where(
        F.col("city").isNotNull() & F.col("date_value").isNotNull())


def grow_dimensions(rows: DataFrame, star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dimensions with the unseen keys of ``rows`` appended; existing ids are kept.

    New keys are numbered by the first date they appear on, then by natural key, so that
    loading many dates at once numbers them exactly as loading the dates one by one would.
    """
    r = _dated(rows)
    first_seen = r.groupBy(F.col("city").alias("city_name")).agg(F.min("date_value").alias("_d"))
    new_city = first_seen.join(star.dim_city, "city_name", "left_anti")
    new_city = _new_ids(new_city, ["_d", "city_name"], "city_id", _max_id(star.dim_city, "city_id"))
    dim_city = star.dim_city.unionByName(new_city.select("city_id", "city_name"))

    dates = r.select("date_value").distinct().select(
        "date_value", F.year("date_value").cast("int").alias("year"),
        F.date_format("date_value", "MMMM").alias("month"), F.date_format("date_value", "EEEE").alias("day_of_week"))
    new_date = dates.join(star.dim_date.select("date_value"), "date_value", "left_anti")
    new_date = _new_ids(new_date, ["date_value"], "date_id", _max_id(star.dim_date, "date_id"))
    dim_date = star.dim_date.unionByName(new_date.select("date_id", "date_value", "year", "month", "day_of_week"))

    pairs = r.groupBy("weather_main", "weather_description").agg(F.min("date_value").alias("_d"))
    known = star.dim_weather.select(F.col("weather_main").alias("_m"), F.col("weather_description").alias("_s"))
    new_pair = pairs.join(known, F.col("weather_main").eqNullSafe(F.col("_m"))
                          & F.col("weather_description").eqNullSafe(F.col("_s")), "left_anti")
    new_pair = _new_ids(new_pair, [F.col("_d"), F.col("weather_main").asc_nulls_first(),
                                   F.col("weather_description").asc_nulls_first()],
                        "weather_id", _max_id(star.dim_weather, "weather_id"))
    dim_weather = star.dim_weather.unionByName(new_pair.select("weather_id", "weather_main", "weather_description"))
    return dim_city, dim_date, dim_weather


def with_fact_keys(rows: DataFrame, dim_city: DataFrame, dim_date: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Rows with the ids of their city, date and condition.

    The weather id is joined with plain equality, so a row with a NULL label gets none.
    """
    r = _dated(rows).withColumn("_year", F.year("date_value").cast("int"))
    cities = dim_city.select(F.col("city_name").alias("city"), "city_id")
    days = dim_date.select("date_value", "date_id")
    return (r.join(cities, "city").join(days, "date_value")
            .join(dim_weather, ["weather_main", "weather_description"], "left"))


def number_facts(keyed: DataFrame, last_id: int) -> DataFrame:
    """Facts of rows with their ids, numbered above ``last_id`` by date, city and timestamp."""
    hashed = keyed.withColumn("_h", row_hash(keyed, ["city", "timestamp", *FACT_MEASURES, "weather_main",
                                                     "weather_description"]))
    numbered = _new_ids(hashed, ["date_value", "city", "timestamp", "_h"], "fact_id", last_id)
    return numbered.select(*FACT_KEYS, *FACT_MEASURES, F.col("timestamp").alias("_timestamp"), "_year")


def new_fact_rows(rows: DataFrame, dim_city: DataFrame, dim_date: DataFrame, dim_weather: DataFrame,
                  facts: DataFrame) -> DataFrame:
    """Facts for rows whose (city, date) has none yet, numbered by date, city and timestamp."""
    keyed = with_fact_keys(rows, dim_city, dim_date, dim_weather)
    r = _dated(rows).withColumn("_year", F.year("date_value").cast("int"))
    # Only fact segments of the years being loaded can hold these city-days (partition pruning).
    years = [row[0] for row in r.select("_year").distinct().collect()]
    loaded = facts.where(F.col("_year").isin(years)).select("city_id", "date_id").distinct()
    fresh = keyed.join(loaded, ["city_id", "date_id"], "left_anti")
    return number_facts(fresh, _max_id(facts, "fact_id"))


def first_run_rows(rows: DataFrame) -> DataFrame:
    """Of each city and date, the rows extracted on the day that first brought any.

    Loading them at once gives the facts that loading every extraction day in turn would give,
    since a city-day that has facts takes no more.
    """
    r = _dated(rows).withColumn("_run", F.to_date("extracted_at"))
    first = r.groupBy("city", "date_value").agg(F.min("_run").alias("_run"))
    return r.join(first, ["city", "date_value", "_run"], "left_semi").select(*rows.columns)


def corrections(star: Star, merged: DataFrame) -> DataFrame:
    """Rows of ``merged`` that the facts lack or hold in an earlier version, with the ``fact_id`` they replace.

    ``merged`` has one row per city and timestamp.
    """
    held = star.facts.join(star.dim_city, "city_id").select(
        F.col("city_name").alias("city"), F.col("_timestamp").alias("timestamp"), "fact_id",
        F.col("extracted_at").alias("_held"))
    late = F.col("fact_id").isNull() | (F.coalesce(F.col("_held") < F.col("extracted_at"), F.col("extracted_at").isNotNull()))
    return _dated(merged).join(held, ["city", "timestamp"], "left").where(late).drop("_held")


def ids_by_date(rows: DataFrame, star: Star) -> DataFrame:
    """Per date of ``star``'s facts, the highest id of each table that was first needed on that date."""
    r = _dated(rows)
    first = F.min("date_value").alias("day")
    cities = r.groupBy(F.col("city").alias("city_name")).agg(first).join(star.dim_city, "city_name")
    pairs = r.groupBy(F.col("weather_main").alias("_m"), F.col("weather_description").alias("_s")).agg(first)
    pairs = pairs.join(star.dim_weather, F.col("weather_main").eqNullSafe(F.col("_m"))
                       & F.col("weather_description").eqNullSafe(F.col("_s")))
    facts = star.facts.join(star.dim_date.withColumnRenamed("date_value", "day"), "date_id")
    parts = facts.select("day", "fact_id", "date_id").unionByName(
        cities.select("day", "city_id"), allowMissingColumns=True).unionByName(
        pairs.select("day", "weather_id"), allowMissingColumns=True)
    return parts.groupBy("day").agg(*[F.max(c).alias(c) for c in FACT_KEYS]).orderBy("day")


def facts_with_keys(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Facts with city, date and labels beside their ids."""
    f = star.facts if facts is None else facts
    return (f.join(star.dim_city, "city_id", "left").join(star.dim_date.select("date_id", "date_value"),
                                                          "date_id", "left")
            .join(star.dim_weather, "weather_id", "left")
            .select(*FACT_KEYS, F.col("city_name").alias("city"), "date_value", "weather_main",
                    "weather_description", *FACT_MEASURES))


def facts_for_reporting(star: Star) -> DataFrame:
    """Facts in the shape the dashboard operators read (city, year, month_no, tenths, is_ideal_day)."""
    f = facts_with_keys(star)
    return f.select("city", F.year("date_value").cast("int").alias("year"),
                    F.month("date_value").cast("int").alias("month_no"),
                    tenths_from_score("comfort_score").alias("tenths"), "is_ideal_day")


def integrity_violations(star: Star) -> DataFrame:
    """One row per violation: table_name, kind, key, rows.  Only 'repeated_city_day' is a warning."""
    def dup(df, table, kind, cols, display):
        return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), display.alias("key"), "rows"))

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    parts = [
        dup(star.dim_city, "dim_city", "duplicate_id", ["city_id"], txt("city_id")),
        dup(star.dim_date, "dim_date", "duplicate_id", ["date_id"], txt("date_id")),
        dup(star.dim_weather, "dim_weather", "duplicate_id", ["weather_id"], txt("weather_id")),
        dup(star.facts, "weather_facts", "duplicate_id", ["fact_id"], txt("fact_id")),
        dup(star.dim_city, "dim_city", "duplicate_natural_key", ["city_name"], txt("city_name")),
        dup(star.dim_date, "dim_date", "duplicate_natural_key", ["date_value"], txt("date_value")),
        dup(star.dim_weather, "dim_weather", "duplicate_natural_key", ["weather_main", "weather_description"],
            F.concat_ws("|", txt("weather_main"), txt("weather_description"))),
        dup(star.facts, "weather_facts", "repeated_city_day", ["city_id", "date_id"],
            F.concat_ws("|", txt("city_id"), txt("date_id"))),
    ]
    for fk, dim in (("city_id", star.dim_city), ("date_id", star.dim_date), ("weather_id", star.dim_weather)):
        missing = (star.facts.where(F.col(fk).isNotNull()).join(dim.select(fk), fk, "left_anti")
                   .groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit("weather_facts").alias("table_name"), F.lit("missing_reference").alias("kind"),
                           txt(fk).alias("key"), "rows"))
        parts.append(missing)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WARNING_KINDS = ("repeated_city_day",)


def blocking_violations(violations: DataFrame) -> DataFrame:
    return violations.where(~F.col("kind").isin(*WARNING_KINDS))
