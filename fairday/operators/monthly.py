"""Monthly comfort analytics per city, years pooled.

All of them reduce the scoring base to per-(city, month) sums in one aggregation with
map-side combining; ranks and picks then run on at most 12 rows per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.calendar import month_name
from .base import mean_score, ratio


def _monthly_sums(base: DataFrame) -> DataFrame:
    return base.groupBy("city", "month_no").agg(
        F.sum("tenths").alias("tenths_sum"),
        F.count_if("is_ideal_day").alias("ideal_days"),
        F.count(F.lit(1)).alias("total_days"),
        F.avg("temp_C").alias("avg_temp_c"),
        F.avg("rain_1d").alias("avg_rain_1d"),
    )


def monthly_comfort_stats(base: DataFrame) -> DataFrame:
    """city, month_no, month, avg_comfort_score, ideal_day_pct (0-1), total_days and helpers."""
    s = _monthly_sums(base)
    return s.select(
        "city", "month_no", month_name("month_no").alias("month"),
        mean_score("tenths_sum", "total_days").alias("avg_comfort_score"),
        ratio("ideal_days", "total_days").alias("ideal_day_pct"),
        "total_days", "ideal_days", "avg_temp_c", "avg_rain_1d")


def with_average_rank(df: DataFrame, by: str, groups=("city",), out: str = "score_rank") -> DataFrame:
    """Rank within ``groups`` by ``by`` descending; equal values share their mean position."""
    w = Window.partitionBy(*groups).orderBy(F.col(by).desc())
    peers = Window.partitionBy(*groups, by)
    return df.withColumn(out, F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / F.lit(2.0))


def rank_months(stats: DataFrame) -> DataFrame:
    return with_average_rank(stats, "avg_comfort_score")


def best_month_per_city(stats: DataFrame) -> DataFrame:
    """Each city's single top month; a city whose top months tie has none."""
    return rank_months(stats).where(F.col("score_rank") == 1.0)


def monthly_grid(base: DataFrame) -> DataFrame:
    """All 12 months for every city with base rows, empty months carrying zero rows.

    One aggregation per city with a conditional sum per month, then the 12 slots are
    unpacked; no join with a month table is needed.
    """
    aggs = []
    for m in range(1, 13):
        in_m = F.col("month_no") == m
        aggs += [F.sum(F.when(in_m, F.col("tenths"))).alias(f"t{m}"),
                 F.count_if(in_m & F.col("is_ideal_day")).alias(f"i{m}"),
                 F.count_if(in_m).alias(f"n{m}")]
    per_city = base.groupBy("city").agg(*aggs)
    slots = F.array(*[F.struct(F.lit(m).alias("month_no"), F.col(f"t{m}").alias("tenths_sum"),
                               F.col(f"i{m}").alias("ideal_days"), F.col(f"n{m}").alias("total_days"))
                      for m in range(1, 13)])
    return (per_city.select("city", F.inline(slots))
            .withColumn("month", month_name("month_no")))


def monthly_ideal_ratio(base: DataFrame) -> DataFrame:
    g = monthly_grid(base)
    return g.select("city", "month", F.col("month_no").cast("int").alias("month_no"),
                    ratio("ideal_days", "total_days").alias("ideal_day_ratio"))


def monthly_comfort_profile(base: DataFrame) -> DataFrame:
    g = monthly_grid(base)
    return g.select("city", "month", F.col("month_no").cast("int").alias("month_no"),
                    mean_score("tenths_sum", "total_days").alias("avg_comfort_score"))


def city_recommendation(base: DataFrame) -> DataFrame:
    """Per city: month with the best ideal-day share and month with the best mean score.

    Months without rows are skipped; ties go to the earlier calendar month.
    """
    s = monthly_comfort_stats(base)
    best = s.groupBy("city").agg(
        F.max(F.struct(F.col("ideal_day_pct"), (-F.col("month_no")).alias("neg"), "month")).alias("r"),
        F.max(F.struct(F.col("avg_comfort_score"), (-F.col("month_no")).alias("neg"), "month")).alias("s"))
    return best.select(
        "city",
        F.col("r.month").alias("best_ratio_month"), F.col("r.ideal_day_pct").alias("best_ideal_ratio"),
        F.col("s.month").alias("best_score_month"), F.col("s.avg_comfort_score").alias("best_avg_score"))


def monthly_climate_means(base: DataFrame) -> DataFrame:
    return monthly_comfort_stats(base).select("city", "month", "avg_temp_c", "avg_rain_1d")


def monthly_ideal_days(base: DataFrame) -> DataFrame:
    return (base.where("is_ideal_day").groupBy("city", "month_no")
            .agg(F.count(F.lit(1)).alias("ideal_days"))
            .select("city", month_name("month_no").alias("month"), "ideal_days"))


def city_month_report(base: DataFrame) -> DataFrame:
    """Comfort, ideal days, climate means and rank per city and month in one table."""
    ranked = rank_months(monthly_comfort_stats(base))
    return ranked.select("city", "month", "avg_comfort_score", "ideal_day_pct", "total_days",
                         "ideal_days", "avg_temp_c", "avg_rain_1d", "score_rank")


def city_weather_conditions(base: DataFrame) -> DataFrame:
    """Days and share of days per city, month and dominant condition (NULL condition kept as its own group)."""
    per = base.groupBy("city", "month_no", "weather_main").agg(F.count(F.lit(1)).alias("days"))
    totals = base.groupBy("city", "month_no").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(totals, ["city", "month_no"]).select(
        "city", month_name("month_no").alias("month"), "weather_main", "days",
        ratio("days", "_n").alias("share"))
