"""Nearest neighbours on the globe, exact, through a grid that grows only where it must."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.numbers import NUMBER_PATTERN
from salesloom.session import materialize, release

EARTH_KM = 6371.0


def postcode_centres(areas: DataFrame) -> DataFrame:
    """Mean position of each postcode over its distinct rows with valid coordinates."""

    def degrees(name: str, most: int) -> Column:
        value = F.when(F.col(name).rlike(NUMBER_PATTERN), F.col(name).try_cast("decimal(28,16)"))
        return F.when(value.between(-most, most), value)

    rows = areas.distinct().select("postcode", degrees("Lat_precise", 90).alias("lat"), degrees("Long_precise", 180).alias("lon"))
    rows = rows.dropna()
    mean = [(F.sum(c).cast("double") / F.count(c)).alias(c) for c in ("lat", "lon")]  # exact sums: the same in any order
    return rows.groupBy("postcode").agg(*mean)


def _distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    half += F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest(points: DataFrame, name: str, count: int = 5, first_km: float = 16.0, growth: float = 4.0) -> DataFrame:
    """The ``count`` nearest other points of each of ``points`` (``name``, ``lat``, ``lon``); ties by name.

    Points are filed in cubes as wide as the search radius, so all within the
    radius lie in the 27 cubes around a point. Points that find enough there
    are done; the others search again, ``growth`` times as far, until the
    radius spans the globe.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    position = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    points = materialize(points.select(name, "lat", "lon", *[p.alias(a) for p, a in zip(position, "xyz")]), "points")
    waiting, found, km = points, None, first_km
    while True:
        everywhere = km >= math.pi * EARTH_KM
        width = 3.0 if everywhere else km / EARTH_KM  # a chord is never longer than its arc
        cube = [F.floor(F.col(a) / width) for a in "xyz"]
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in cube]
        asking = waiting.select(F.col(name).alias("_from"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "x", "y", "z")
        for a, cubes in zip("xyz", around):
            asking = asking.withColumn(f"c{a}", cubes)
        filed = points.select(name, "lat", "lon", *[c.alias(f"c{a}") for a, c in zip("xyz", cube)])
        near = asking.join(filed, ["cx", "cy", "cz"]).where(F.col(name) != F.col("_from"))
        near = near.select("_from", name, _distance(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")).alias("distance_km"))
        if not everywhere:
            near = near.where(F.col("distance_km") <= km * (1 - 1e-9))
        place = F.row_number().over(Window.partitionBy("_from").orderBy("distance_km", name))
        ranked = materialize(near.withColumn("rank", place).where(F.col("rank") <= count), "nearest")
        if everywhere:
            return ranked if found is None else found.unionByName(ranked)
        done = ranked.where(F.col("rank") == count).select(F.col("_from").alias("_done"))
        part = ranked.join(done, F.col("_from") == F.col("_done"), "left_semi")
        found = part if found is None else found.unionByName(part)
        rest = materialize(waiting.join(done, F.col(name) == F.col("_done"), "left_anti"), "points")
        if waiting is not points:
            release(waiting)
        waiting = rest
        if waiting.isEmpty():
            return found
        km *= growth


def postcode_neighbours(areas: DataFrame, count: int = 5) -> DataFrame:
    """The nearest other postcodes of every postcode, by great-circle distance between centres."""
    near = nearest(postcode_centres(areas), "postcode", count)
    return near.select(F.col("_from").alias("postcode"), "rank", F.col("postcode").alias("neighbour"), "distance_km")


# Reference SQL (DuckDB): every pair of postcodes compared.
POSTCODE_NEIGHBOURS_SQL = r"""WITH rows AS (
  SELECT postcode, TRY_CAST(Lat_precise AS DECIMAL(28,16)) AS lat, TRY_CAST(Long_precise AS DECIMAL(28,16)) AS lon
  FROM (SELECT DISTINCT * FROM postcode_areas) WHERE postcode IS NOT NULL
),
centres AS (
  SELECT postcode, CAST(sum(lat) AS DOUBLE) / count(*) AS lat, CAST(sum(lon) AS DOUBLE) / count(*) AS lon
  FROM rows WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY postcode
),
pairs AS (
  SELECT a.postcode, b.postcode AS neighbour, 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
  ))) AS distance_km
  FROM centres a JOIN centres b ON a.postcode <> b.postcode
)
SELECT postcode, CAST(row_number() OVER (PARTITION BY postcode ORDER BY distance_km, neighbour) AS INTEGER) AS rank,
  neighbour, distance_km
FROM pairs QUALIFY rank <= 5"""
