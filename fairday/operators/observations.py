"""Row-level views of the daily table: slices, previews, series, filters and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.calendar import MONTH_NAMES
from ..functions.values import null_if_nan, require_measure, seconds_between
from ..schemas import RAW_COLUMNS
from ..session import fresh_dir
from .base import in_year
from .ordering import row_hash, running_position
from .stats import exact_quantiles, value_counts

# Temperature bands: Too Cold up to and including 18 °C, Comfortable up to and including 30 °C.
COLD_UP_TO_C = 18.0
COMFORTABLE_UP_TO_C = 30.0

IMPUTED_COLUMNS = ["pressure", "humidity", "cloudiness", "precipitation_prob"]


def temperature_category(temp="temp_C"):
    t = null_if_nan(temp)
    return (F.when(t <= COLD_UP_TO_C, "Too Cold").when(t <= COMFORTABLE_UP_TO_C, "Comfortable")
            .when(t > COMFORTABLE_UP_TO_C, "Too Hot"))


def temperature_category_counts(daily: DataFrame, city: str | None = None) -> DataFrame:
    rows = daily.where(F.col("temp_C").isNotNull() & ~F.isnan("temp_C"))
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    rows = rows.dropDuplicates()
    return (rows.groupBy(F.month("timestamp").alias("m"), temperature_category().alias("temp_category"))
            .agg(F.count(F.lit(1)).alias("days"))
            .select(F.try_element_at(F.array(*map(F.lit, MONTH_NAMES)), F.col("m")).alias("month"),
                    "temp_category", "days"))


def rainy_days_per_city(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("rain_1d") > 0).where(~F.isnan("rain_1d")).dropDuplicates()
            .groupBy("city").agg(F.count(F.lit(1)).alias("rainy_days")))


def rolling_ideal_days(base: DataFrame, rows: int = 7) -> DataFrame:
    """Ideal days among each row and the ``rows - 1`` rows before it, per city in time order.

    Row positions per city come from :func:`running_position`, so a city holding much of
    the data is still spread over many tasks.  Each ideal row then counts towards the
    ``rows`` positions it falls in, and the counts join back on (city, position).
    """
    slim = base.select("city", "timestamp", "extracted_at", "is_ideal_day",
                       row_hash(base, RAW_COLUMNS).alias("_h"))
    seq = running_position(slim, order=["timestamp", "extracted_at", "_h"], groups=["city"], out="_r")
    hits = (seq.where("is_ideal_day")
            .select("city", F.explode(F.sequence(F.col("_r"), F.col("_r") + (rows - 1))).alias("_r"))
            .groupBy("city", "_r").agg(F.count(F.lit(1)).alias("n")))
    return (seq.join(hits, ["city", "_r"], "left")
            .select("city", "timestamp", "extracted_at", "is_ideal_day",
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("ideal_rolling_7")))


def city_medians(rows: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """Exact per-city medians (mean of the two middle values) in long form: city, column_name, n, median."""
    long = rows.select("city", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), null_if_nan(c).alias("v")) for c in columns])).alias("p"))
    long = long.select("city", "p.column_name", "p.v")
    vc = value_counts(long, ["city", "column_name"], "v")
    return exact_quantiles(vc, ["city", "column_name"], {"median": 0.5})


def impute_city_median(daily: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """Fill NULL/NaN in ``columns`` with the city's median, else 0; other values unchanged.

    The medians, one row per city, are written first.  Their size is then known, so they are
    broadcast if they are small and joined by city if they are not.
    """
    spark = daily.sparkSession
    rows = daily.dropDuplicates()
    med = city_medians(rows, columns)
    wide = med.groupBy("city").pivot("column_name", list(columns)).agg(F.first("median"))
    place = fresh_dir(spark, "city-medians")
    wide.select("city", *[F.col(c).alias(f"_med_{c}") for c in columns]).write.parquet(place)
    wide = spark.read.parquet(place)
    filled = rows.join(wide, "city", "left").withColumns({
        c: F.coalesce(null_if_nan(c), F.col(f"_med_{c}"), F.lit(0.0)) for c in columns})
    return filled.select(*RAW_COLUMNS)


def list_cities(daily: DataFrame) -> DataFrame:
    """Distinct city names with their code-point rank."""
    ranked = running_position(daily.select("city").distinct(), order=["city"], out="position")
    return ranked.select("city", F.col("position").cast("int"))


def preview_rows(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order; a top-k, so only ``n`` rows per task reach the merge."""
    order = [F.col("city"), F.col("timestamp"), F.col("extracted_at")]
    top = daily.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def slice_observations(daily: DataFrame, city: str | None = None, month: str | None = None,
                       year: int | None = None) -> DataFrame:
    rows = daily
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    if month is not None:
        if month not in MONTH_NAMES:
            raise ValueError(f"unknown month {month!r}")
        rows = rows.where(F.month("timestamp") == MONTH_NAMES.index(month) + 1)
    return in_year(rows, year).dropDuplicates().select(*RAW_COLUMNS)


def daylight_vs_rain(daily: DataFrame) -> DataFrame:
    rows = daily.where(F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()).dropDuplicates()
    return rows.select("city", "timestamp", seconds_between("sunrise", "sunset").alias("daylight_seconds"),
                       "rain_1d")


def negative_values(daily: DataFrame, column: str = "wind_speed") -> DataFrame:
    require_measure(column)
    return daily.where(F.col(column) < 0).select(*RAW_COLUMNS)


def extreme_temperature_days(daily: DataFrame, low: float = 0.0, high: float = 30.0) -> DataFrame:
    # Plain comparisons push into the scan; NaN (greater than any number in Spark) is excluded.
    t = F.col("temp_C")
    return daily.where((t > high) | (t < low)).where(~F.isnan(t)).select(*RAW_COLUMNS)


def daily_metric_series(daily: DataFrame, column: str = "temp_C") -> DataFrame:
    require_measure(column)
    return daily.groupBy("city", "timestamp").agg(
        F.avg(null_if_nan(column)).alias("value"), F.count(F.lit(1)).alias("rows"))
