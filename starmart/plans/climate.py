"""The nearest weather place of every airport, found through grids over the globe.

Positions become points on a unit sphere in space, where neither the 180th
meridian nor a pole is a border.  Space is cut into cubes; a place closer than
a cube's edge lies in the airport's cube or one next to it.  Airports without
one so near are looked up again in a coarser grid, until all are served.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import coordinate_pair, hemisphere_degrees
from starmart.sources.sinks import materialize
from starmart.sources.tables import read_table

EARTH_KM = 6371.0
# Edge of the first grid's cubes, about 127 km; each further grid is GROWTH times as coarse.
FIRST_EDGE = 0.02
GROWTH = 4
PLACE = ["city", "country", "latitude", "longitude"]


def _position(lat: Column, lon: Column) -> list[Column]:
    """Latitude and longitude in radians and the point on the unit sphere; all NULL beyond 90 or 180 degrees."""
    valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    phi, lam = F.radians(F.when(valid, lat)), F.radians(F.when(valid, lon))
    return [phi.alias("phi"), lam.alias("lam"), (F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z")]


def distance_km(phi1: Column, lam1: Column, phi2: Column, lam2: Column) -> Column:
    """Great-circle distance of two positions in radians."""
    half = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def weather_places(weather: DataFrame) -> DataFrame:
    """Each place with a position and the mean of its different rows' temperatures (NULL and NaN left out)."""
    temperature = F.when(~F.isnan("averagetemperature"), F.col("averagetemperature").cast("double"))
    means = weather.distinct().groupBy(*PLACE).agg(F.avg(temperature).alias("avg_temperature"))
    return means.select(*PLACE, "avg_temperature", *_position(hemisphere_degrees("latitude"), hemisphere_degrees("longitude"))).where("x IS NOT NULL")


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest of ``places`` for each of ``points`` (different ``phi``, ``lam``, ``x``, ``y``, ``z``).

    Equal distances go to the first place in order of its city, country and position text.
    """
    def cube(axis: str, edge: float) -> Column:
        return F.floor(F.col(axis) / edge)

    best = F.min(F.struct("distance_km", *PLACE, "avg_temperature")).alias("best")
    found, left, edge = None, points, FIRST_EDGE
    while not left.isEmpty():
        around = left
        for axis in "xyz":
            around = around.withColumn(f"c{axis}", F.explode(F.array(*[cube(axis, edge) + step for step in (-1, 0, 1)])))
        cubes = places.select(*PLACE, "avg_temperature", F.col("phi").alias("phi2"), F.col("lam").alias("lam2"),
                              *[cube(axis, edge).alias(f"c{axis}") for axis in "xyz"])
        near = (around.join(cubes, ["cx", "cy", "cz"]).withColumn("distance_km", distance_km(F.col("phi"), F.col("lam"), F.col("phi2"), F.col("lam2")))
                .groupBy("phi", "lam").agg(best))
        # The straight line is shorter than the arc: what is this near by arc cannot be beaten from farther cubes.
        sure = near if edge > 2 else near.where(F.col("best.distance_km") < EARTH_KM * edge)
        sure = materialize(sure.select("phi", "lam", "best.*"), "nearest_places")
        found = sure if found is None else found.unionByName(sure)
        left = materialize(left.join(sure.select("phi", "lam"), ["phi", "lam"], "left_anti"), "airports_left") if edge <= 2 else left.limit(0)
        edge *= GROWTH
    return found


def airport_climate_of(airports: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per airport: its nearest weather place, the distance and that place's long-run temperature.

    Airports without a position, and all if there are no places, have NULL beside their ``ident``.
    """
    lon, lat = coordinate_pair("coordinates")
    placed = materialize(airports.select("ident", *_position(lat, lon)), "airport_positions")
    points = placed.where("x IS NOT NULL").drop("ident").dropDuplicates(["phi", "lam"])
    nearest = nearest_places(points, materialize(weather_places(weather), "weather_places"))
    columns = ["ident", "city", "country", "distance_km", "avg_temperature"]
    if nearest is None:
        return placed.select("ident", *[F.lit(None).cast("string" if c in PLACE else "double").alias(c) for c in columns[1:]])
    return placed.join(nearest, ["phi", "lam"], "left").select(*columns)


def airport_climate(spark: SparkSession, root: str) -> DataFrame:
    """Every airport with its nearest weather place and that place's long-run temperature."""
    return airport_climate_of(read_table(spark, root, "airports"), read_table(spark, root, "weather_obs"))
