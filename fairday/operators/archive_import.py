"""Landed archive exports to scored history, each location named by where it lies.

Every export numbers its locations in its own way and lists their coordinates ahead of the daily
rows.  A location takes the name of the nearest configured place, if one is near enough, so a new
city needs no entry in a hand-written id table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from ..functions.values import null_if_nan
from ..schemas import SCORED_COLUMNS
from ..sources.landed import archive_locations, archive_rows
from .archive import score_archive
from .locations import geocode
from .nearby import EARTH_RADIUS_KM, great_circle_km


def place_positions(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``place_id, city, lat, lon``: places without own coordinates take those of their name in the gazetteer."""
    own = places.select(F.col("location_id").alias("place_id"), F.col("name").alias("city"),
                        null_if_nan("lat").alias("lat"), null_if_nan("lon").alias("lon"))
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    missing = own.where(~known).select("place_id", F.col("city").alias("name"))
    found = missing.join(geocode(missing, gazetteer), "name").select("place_id", F.col("name").alias("city"), "lat", "lon")
    return own.where(known).unionByName(found.where(known))


def nearest_place(points: DataFrame, positions: DataFrame, max_km: float) -> DataFrame:
    """``lat, lon, city, distance_km`` of each distinct point with a place at most ``max_km`` away.

    Equal distances go to the lowest place id.  Places and points meet in cubes around the unit
    sphere.  Their side is the straight line that spans ``max_km``, so a point's own cube and those
    around it hold every place near enough; larger distances mean fewer cubes with more places.
    """
    side = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-9
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = {"cx": F.floor(F.cos(lat) * F.cos(lon) / side), "cy": F.floor(F.cos(lat) * F.sin(lon) / side),
            "cz": F.floor(F.sin(lat) / side)}
    at = positions.groupBy("lat", "lon").agg(F.min(F.struct("place_id", "city")).alias("place"))
    at = at.withColumns(cube).withColumnsRenamed({"lat": "place_lat", "lon": "place_lon"})
    search = points.select("lat", "lon").where("lat is not null and lon is not null").distinct().withColumns(cube)
    for c in cube:
        search = search.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    met = search.join(at, list(cube)).withColumn(
        "distance_km", great_circle_km(*map(F.col, ("lat", "lon", "place_lat", "place_lon"))))
    best = met.where(F.col("distance_km") <= max_km).groupBy("lat", "lon").agg(
        F.min(F.struct("distance_km", "place")).alias("best"))
    return best.select("lat", "lon", "best.place.city", "best.distance_km")


def import_archive_exports(files: DataFrame, places: DataFrame, gazetteer: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Every daily row of the export ``files`` as scored history, with its file, location and distance.

    Repeated rows are kept.  City and distance are null for a location without coordinates or
    without a place near enough.  The file's time of change counts as time of extraction.
    """
    points = archive_locations(files)
    named = points.join(nearest_place(points, place_positions(places, gazetteer), max_km), ["lat", "lon"]).select(
        "path", "location_id", "city", F.round("distance_km", 1).alias("distance_km"))
    rows = archive_rows(files, carry=("modified_at",)).join(named, ["path", "location_id"], "left")
    return score_archive(rows, F.col("modified_at"), "path", "location_id", "distance_km").select(
        "path", "location_id", "distance_km", *SCORED_COLUMNS)
