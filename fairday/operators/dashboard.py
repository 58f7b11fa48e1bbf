"""Dashboard answers over scored rows.

Each function takes scored rows with ``city``, ``year``, ``month_no``, ``tenths`` and
``is_ideal_day`` - either the scoring base or facts read back from the star schema with
:func:`fairday.operators.star.facts_for_reporting` - so the dashboard and the analyses
agree by construction.  Ties go to the first city in code-point order or the earliest
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.calendar import SEASON_MONTHS, month_name
from .base import mean_score, ratio
from .ordering import running_position


def _filter(rows: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(int(year)))
    return rows


def _per(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("tenths").alias("tenths_sum"), F.count_if("is_ideal_day").alias("ideal_days"),
        F.count(F.lit(1)).alias("total_days"))


def top_city_annual_comfort(rows: DataFrame) -> DataFrame:
    per = _per(rows, "year", "city").withColumn("avg", mean_score("tenths_sum", "total_days"))
    best = per.groupBy("year").agg(F.min(F.struct((-F.col("avg")).alias("k"), "city", "avg")).alias("b"))
    return best.select(F.col("year").cast("int"), F.col("b.city").alias("city"),
                       F.col("b.avg").alias("avg_comfort_score"))


def total_ideal_days(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_if("is_ideal_day").alias("ideal_days"), F.count(F.lit(1)).alias("total_days"))


def _positions(df: DataFrame, order) -> DataFrame:
    """Positions over a few rows: the window has no partition key, so it runs in one task."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_cities_overall(rows: DataFrame, k: int = 10) -> DataFrame:
    per = _per(rows, "city").withColumn("avg_comfort_score", mean_score("tenths_sum", "total_days"))
    order = [F.col("avg_comfort_score").desc(), F.col("city")]
    return _positions(per.orderBy(*order).limit(k), order).select(
        "position", "city", "avg_comfort_score", "ideal_days")


def best_months_overall(rows: DataFrame) -> DataFrame:
    per = _per(rows, "month_no").withColumn("avg_comfort_score", mean_score("tenths_sum", "total_days"))
    ranked = _positions(per, [F.col("avg_comfort_score").desc(), F.col("month_no")])
    return ranked.select(month_name("month_no").alias("month"), "avg_comfort_score", "position")


def seasonal_comfort(rows: DataFrame) -> DataFrame:
    aggs = []
    for season, months in SEASON_MONTHS.items():
        inside = F.col("month_no").isin(*months)
        aggs.append(F.try_divide(F.sum(F.when(inside, F.col("tenths"))).cast("double"),
                                 F.count_if(inside) * F.lit(10.0)).alias(season))
    return rows.groupBy("city").agg(*aggs)


def city_most_ideal_month(rows: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    per = _per(_filter(rows, city, year), "city", "year", "month_no")
    best = per.groupBy("city", "year").agg(
        F.max(F.struct("ideal_days", (-F.col("month_no")).alias("neg"), "month_no")).alias("b"))
    return best.select(
        "city", F.col("year").cast("int"),
        F.when(F.col("b.ideal_days") > 0, month_name("b.month_no")).alias("month"),
        F.col("b.ideal_days").alias("ideal_days"))


def city_ideal_days_in_year(rows: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    return _per(_filter(rows, city, year), "city", "year").select(
        "city", F.col("year").cast("int"), "ideal_days", "total_days")


def city_ideal_share(rows: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    per = _per(_filter(rows, city, year), "city", "year").withColumn("s", ratio("ideal_days", "total_days"))
    return per.select("city", F.col("year").cast("int"), F.col("s").alias("ideal_share"),
                      (F.lit(1.0) - F.col("s")).alias("non_ideal_share"))


def city_comfort_by_year(rows: DataFrame, city: str | None = None) -> DataFrame:
    per = _per(_filter(rows, city), "city", "year")
    return per.select("city", F.col("year").cast("int"),
                      mean_score("tenths_sum", "total_days").alias("avg_comfort_score"))


def city_ideal_days_by_month(rows: DataFrame, city: str | None = None, year: int | None = None) -> DataFrame:
    """Twelve months per city and year with ideal days and the change from the month before."""
    counts = [F.count_if((F.col("month_no") == m) & F.col("is_ideal_day")).alias(f"i{m}") for m in range(1, 13)]
    per = _filter(rows, city, year).groupBy("city", "year").agg(*counts)
    slots = F.array(*[F.struct(
        F.lit(m).alias("month_no"), F.col(f"i{m}").alias("ideal_days"),
        (F.col(f"i{m}") - F.col(f"i{m - 1}") if m > 1 else F.lit(None).cast("long")).alias("change"))
        for m in range(1, 13)])
    return per.select("city", F.col("year").cast("int"), F.inline(slots)).select(
        "city", "year", month_name("month_no").alias("month"), F.col("month_no").cast("int"),
        "ideal_days", "change")


#: Yearly means are sums of tenths; smaller slopes than this come from rounding alone.
FLAT_SLOPE = 1e-9


def city_comfort_trend(rows: DataFrame, city: str | None = None) -> DataFrame:
    """Least-squares slope of yearly mean score on year; NULL with a single year."""
    yearly = city_comfort_by_year(rows, city)
    trend = yearly.groupBy("city").agg(
        F.regr_slope(F.col("avg_comfort_score"), F.col("year").cast("double")).alias("slope"),
        F.count(F.lit(1)).alias("years"))
    direction = (F.when(F.abs("slope") < FLAT_SLOPE, "flat").when(F.col("slope") > 0, "rising")
                 .when(F.col("slope") < 0, "falling"))
    return trend.select("city", "slope", direction.alias("direction"), "years")


def compare_cities_in_month(rows: DataFrame, month: str = "July") -> DataFrame:
    from ..functions.calendar import MONTH_NAMES
    if month not in MONTH_NAMES:
        raise ValueError(f"unknown month {month!r}")
    per = _per(rows.where(F.col("month_no") == MONTH_NAMES.index(month) + 1), "city")
    per = per.withColumn("avg_comfort_score", mean_score("tenths_sum", "total_days"))
    ranked = running_position(per, order=[F.col("avg_comfort_score").desc(), F.col("city")], out="position")
    return ranked.select("city", "avg_comfort_score", F.col("position").cast("int"))
