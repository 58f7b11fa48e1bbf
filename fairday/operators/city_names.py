"""One name for every city, whatever its case and outer spaces.

Names are first reduced to one row each, so spellings are matched over the few names and not over
the rows that carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.values import null_if_nan


def city_key(name: str) -> Column:
    """Equal for names that differ only in case and in spaces, tabs and line breaks around them."""
    return F.upper(F.trim(name, F.lit(" \t\r\n")))


def configured_cities(places: DataFrame) -> DataFrame:
    """``key, city, location_id, lat, lon``: one entry per configured city.

    Name and id come from the lowest id, the position from the lowest id that has one.
    """
    lat, lon = null_if_nan("lat"), null_if_nan("lon")
    own = places.where("name is not null").groupBy(city_key("name").alias("key")).agg(
        F.min(F.struct("location_id", F.col("name").alias("city"))).alias("first"),
        F.min(F.when(lat.isNotNull() & lon.isNotNull(), F.struct("location_id", lat.alias("lat"), lon.alias("lon")))).alias("at"))
    return own.select("key", "first.city", "first.location_id", "at.lat", "at.lon")


def unify_city_names(places: DataFrame, payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """Every stored name with its configured city and its numbers of fetches and readings."""
    none = F.lit(0).cast("long")
    fetches = payloads.select("fetch_id", "city").dropDuplicates(["fetch_id"]).groupBy(F.col("city").alias("name")).agg(
        F.count(F.lit(1)).alias("fetches"), none.alias("readings"))
    readings = daily.dropDuplicates().groupBy(F.col("city").alias("name")).agg(
        none.alias("fetches"), F.count(F.lit(1)).alias("readings"))
    names = places.select("name", none.alias("fetches"), none.alias("readings")).unionByName(fetches).unionByName(readings)
    counts = names.where("name is not null").groupBy("name").agg(F.sum("fetches").alias("fetches"), F.sum("readings").alias("readings"))
    return counts.withColumn("key", city_key("name")).join(configured_cities(places), "key", "left").select(
        "name", "city", "location_id", "lat", "lon", "fetches", "readings")


def with_unified_cities(daily: DataFrame, names: DataFrame) -> DataFrame:
    """Daily rows under one name per city; rows that thereby become equal are kept once.

    A city that is not configured goes by the first of its spellings.
    """
    spellings = names.groupBy(city_key("name").alias("key")).agg(F.coalesce(F.min("city"), F.min("name")).alias("_city"))
    keyed = daily.withColumn("key", city_key("city")).join(spellings, "key", "left")
    return keyed.withColumn("city", F.coalesce("_city", "city")).select(*daily.columns).dropDuplicates()
