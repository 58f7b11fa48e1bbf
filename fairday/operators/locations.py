"""Resolving configured city names to coordinates through a gazetteer join."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.values import round_coordinate


def geocode(names: DataFrame, gazetteer: DataFrame, places: int = 4) -> DataFrame:
    """One row per distinct name: the most important exact-name match (ties to the lowest id).

    Names are matched exactly as written.  The gazetteer is first cut to one row per name
    with a map-side-combined ``max_by``, so the join is one-to-one; names without a match
    keep NULL coordinates and ``resolved`` false.
    """
    best = gazetteer.groupBy("name").agg(F.max_by(
        F.struct("lat", "lon"), F.struct(F.col("importance"), (-F.col("gazetteer_id")).alias("_id"))).alias("_b"))
    wanted = names.select("name").distinct()
    return wanted.join(best, "name", "left").select(
        "name", round_coordinate("_b.lat", places).alias("lat"), round_coordinate("_b.lon", places).alias("lon"),
        F.col("_b").isNotNull().alias("resolved"))
