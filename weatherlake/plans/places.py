"""The nearest known city of any place on earth, without comparing all places with all cities.

Places are points on a unit sphere in space, so neither the poles nor the 180th
meridian are special.  Space is divided into cubes at many levels, each level's
half as wide as those of the one above.  A place takes the finest level at
which its own cube holds a city: some city then lies within the cube's
diagonal, less than two widths away, and the nearest one within the 27 cubes
around the place one level up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.functions.readings import is_finite
from weatherlake.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
#: Cities this much farther than the nearest one count as equally near.
TIE_KM = 0.001
#: The single cube of level 0 is 4 wide and holds the sphere; those of the last one cover about 400 m.
LEVELS = 16
AXES = ("x", "y", "z")


def valid_places(table: DataFrame) -> DataFrame:
    """Rows whose ``latitude`` and ``longitude`` are degrees on earth."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return table.where(is_finite(lat) & lat.between(-90, 90) & is_finite(lon) & lon.between(-180, 180))


def _with_point(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(axis: str, level: Column) -> Column:
    """Number of the cube that a coordinate lies in."""
    return F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level) / 4)


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two points, exact to the last digits for near and for opposite ones."""
    apart = sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in AXES)
    together = sum((F.col(f"{a}.{c}") + F.col(f"{b}.{c}")) ** 2 for c in AXES)
    return F.atan2(F.sqrt(apart), F.sqrt(together)) * (2 * EARTH_RADIUS_KM)


def nearest_cities(places: DataFrame, city_dim: DataFrame) -> DataFrame:
    """``latitude`` and ``longitude`` of each distinct place with its nearest city's ``city_id`` and ``distance_km``.

    Among cities at most a metre farther than the nearest, the smallest
    ``city_id`` is taken.  Places at the same coordinates are searched once,
    and of cities at the same coordinates only the first takes part.
    """
    places = _with_point(valid_places(places).select("latitude", "longitude").distinct())
    cities = _with_point(valid_places(city_dim).groupBy("latitude", "longitude").agg(F.min("city_id").alias("city_id")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cubes = [_cube(c, F.col("level")).alias(f"{c}_cube") for c in AXES]
    key = ["level", *[f"{c}_cube" for c in AXES]]

    city_cubes = cities.select("city_id", F.struct(*AXES).alias("city"), *AXES, levels).select("city_id", "city", "level", *cubes)
    occupied = city_cubes.select(*key).distinct()
    own = places.select("latitude", "longitude", *AXES, levels).select("*", *cubes).join(occupied, key, "left_semi")
    searched = own.groupBy("latitude", "longitude", *AXES).agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level"))
    for c in AXES:
        around = F.sequence(_cube(c, F.col("level")) - 1, _cube(c, F.col("level")) + 1)
        searched = searched.withColumn(f"{c}_cube", F.explode(around))
    pairs = searched.withColumn("place", F.struct(*AXES)).join(city_cubes, key).select(
        "latitude", "longitude", "city_id", _distance_km("place", "city").alias("km")
    )
    least = F.min("km").over(Window.partitionBy("latitude", "longitude"))
    near = pairs.withColumn("distance_km", least).where(F.col("km") <= F.col("distance_km") + TIE_KM)
    return near.groupBy("latitude", "longitude").agg(F.min("city_id").alias("city_id"), F.min("distance_km").alias("distance_km"))


def nearest_known_city(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest city of the dimension for every listed location, to spot places known under another spelling."""
    listed, city_dim = read_table(spark, folder, "location_list"), read_table(spark, folder, "city_dim")
    names = city_dim.select("city_id", F.col("city_name").alias("nearest_city_name"))
    found = nearest_cities(listed, city_dim).join(names, "city_id")
    return listed.join(found, ["latitude", "longitude"]).select(
        "list_seq", "location_name", F.col("city_id").alias("nearest_city_id"), "nearest_city_name", "distance_km"
    )


NEAREST_KNOWN_CITY_SQL = """
WITH pairs AS (
  SELECT l.list_seq, l.location_name, c.city_id, c.city_name,
         2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(c.latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - l.longitude) / 2), 2)))) AS km
  FROM location_list l, city_dim c
  WHERE l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
    AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180),
near AS (SELECT *, min(km) OVER (PARTITION BY list_seq) AS distance_km FROM pairs)
SELECT list_seq, location_name, min(city_id) AS nearest_city_id, min_by(city_name, city_id) AS nearest_city_name,
       min(distance_km) AS distance_km
FROM near WHERE km <= distance_km + 0.001 GROUP BY list_seq, location_name
"""
