"""The most comfortable city among a city and its nearest neighbours.

Neighbours are found with cells, not by comparing all cities.  Cities are points on the unit
sphere, in cubes whose sides double from level to level.  The finest level at which a city's own
cube holds enough others bounds how far its neighbours can be; cubes of twice that side, its own and
the 26 around it, then hold them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.values import null_if_nan

EARTH_RADIUS_KM = 6371.0
#: Sides of 4 / 2^level; level 0 is one cube for the whole sphere, level 13 about 3 km.
LEVELS = 14


def city_positions(places: DataFrame) -> DataFrame:
    """``city, lat, lon``: of places with one name, the lowest id with both coordinates."""
    placed = places.select("location_id", F.col("name").alias("city"), null_if_nan("lat").alias("lat"), null_if_nan("lon").alias("lon"))
    best = placed.where("lat is not null and lon is not null").groupBy("city").agg(
        F.min(F.struct("location_id", "lat", "lon")).alias("p"))
    return best.select("city", "p.lat", "p.lon")


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = (F.pow(F.sin((b - a) / 2), F.lit(2))
         + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_cities(positions: DataFrame, k: int = 3) -> DataFrame:
    """``city, other, distance_km``: the ``k`` nearest others of each city, equal distances by name."""
    lat, lon = F.radians("lat"), F.radians("lon")
    points = positions.withColumns({"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1})
    cells = points.select("city", "lat", "lon", "x", "y", "z", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    cells = cells.withColumns({f"c{a}": F.floor(F.col(a) * F.pow(F.lit(2.0), F.col("level")) / 4) for a in "xyz"})
    cube = ["level", "cx", "cy", "cz"]
    full = cells.groupBy(*cube).count().where(F.col("count") > k).select(*cube)
    # Where not even the whole sphere holds enough cities, level 0 has them all.
    finest = cells.join(full, cube).groupBy("city").agg(F.max("level").alias("finest"))
    search = points.join(finest, "city", "left").withColumn("level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))
    for a in "xyz":
        own = F.floor(F.col(a) * F.pow(F.lit(2.0), F.col("level")) / 4)
        search = search.withColumn(f"c{a}", F.explode(F.sequence(own - 1, own + 1)))
    other = cells.select(*cube, F.col("city").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    met = search.select(*cube, "city", "lat", "lon").join(other, cube).where("city != other").select(
        "city", "other", great_circle_km(*map(F.col, ("lat", "lon", "other_lat", "other_lon"))).alias("distance_km"))
    order = Window.partitionBy("city").orderBy("distance_km", "other")
    return met.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def best_city_nearby(stats: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """For each row of monthly comfort ``stats``, the best of the city and its ``k`` nearest.

    Equal scores go to the city itself, then to the nearer one, then to the first name.  Cities
    without a position are left out.
    """
    scores = stats.select("city", "month", "avg_comfort_score")
    positions = city_positions(places).join(scores.select("city").distinct(), "city", "left_semi")
    own = positions.select("city", F.col("city").alias("other"), F.lit(0.0).alias("distance_km"))
    reach = own.unionByName(nearest_cities(positions, k))
    offers = reach.join(scores.withColumnRenamed("city", "other"), "other")
    best = offers.groupBy("city", "month").agg(
        F.min(F.struct((-F.col("avg_comfort_score")).alias("less"), (F.col("city") != F.col("other")).alias("away"),
                       "distance_km", "other")).alias("b"))
    return scores.join(best, ["city", "month"]).select(
        "city", "month", F.col("avg_comfort_score").alias("own_score"), F.col("b.other").alias("best_city"),
        (-F.col("b.less")).alias("best_score"), "b.distance_km")
