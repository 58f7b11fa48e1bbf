"""Comfort of every part of the world, at several zoom levels.

Days are summed per city and month before positions are joined, so only these few sums are
repeated for each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.calendar import month_name
from .base import mean_score, ratio
from .nearby import city_positions


def comfort_map(base: DataFrame, places: DataFrame, zooms: int = 6) -> DataFrame:
    """One row per cell and month with days, for zoom 0 to ``zooms`` - 1.

    Cells are squares of 180 / 2^zoom degrees, counted from longitude -180 and latitude -90; the
    last ones include longitude 180 and latitude 90.  Means are over days, not over cities.  Of
    cities with equal means the first by name is the best.  Cities without a valid position are
    left out.
    """
    placed = city_positions(places).where("lat between -90 and 90 and lon between -180 and 180")
    scores = base.groupBy("city", "month_no").agg(
        F.sum("tenths").alias("tenths"), F.count_if("is_ideal_day").alias("ideal"), F.count(F.lit(1)).alias("days"))
    cells = scores.join(placed, "city").withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms - 1))))
    rows = F.pow(F.lit(2.0), F.col("zoom"))

    def cell(degrees: str, low: int, count: Column) -> Column:
        return F.least(F.floor((F.col(degrees) - low) / (F.lit(180) / rows)), count - 1).cast("int")

    per_cell = cells.withColumns({"x": cell("lon", -180, 2 * rows), "y": cell("lat", -90, rows)}).groupBy(
        "zoom", "x", "y", "month_no").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("days").alias("total_days"), F.sum("tenths").alias("_tenths"),
        F.sum("ideal").alias("_ideal"), F.min(F.struct(-mean_score("tenths", "days"), "city")).alias("_best"))
    return per_cell.select(
        "zoom", "x", "y", month_name("month_no").alias("month"), "cities", "total_days",
        mean_score("_tenths", "total_days").alias("avg_comfort_score"), ratio("_ideal", "total_days").alias("ideal_day_pct"),
        F.col("_best.city").alias("best_city"))
