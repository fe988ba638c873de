"""Nearest neighbours on the globe, exact, by a search in growing cells.

Positions are points on the unit sphere, sorted into cubic cells. A position
whose nearest neighbour is no farther away than half a cell is wide has found it in
the 8 cells that are closest to it. The others are alone at that distance, so few are left
where many positions lie close together, and go on with larger cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.session import stored

EARTH_RADIUS_KM = 6371.0088
FIRST_CELL_KM = 0.01
CELL_GROWTH = 4
AXES = ("x", "y", "z")


def id_positions(silver: DataFrame) -> DataFrame:
    """Per batch and id: the smallest usable latitude, then longitude."""
    located = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)  # false for NaN
    first = silver.where(located).groupBy("batch", "id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return first.select("batch", "id", "p.latitude", "p.longitude")


def cells_near(points: DataFrame, cell_km: float) -> DataFrame:
    """``points`` once for each of the 8 cells that reach within half a cell of them."""
    width, near = cell_km / EARTH_RADIUS_KM, points
    for axis in AXES:
        low, high = (F.floor(F.col(axis) / width + side) for side in (-0.5, 0.5))
        near = near.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    # One number stands for a cell. Cells that share it by chance only bring more candidates.
    return near.select("point", "batch", *AXES, F.xxhash64(*[f"c{a}" for a in AXES]).alias("cell"))


def _closest(open_points: DataFrame, points: DataFrame, cell_km: float) -> DataFrame:
    """Each open point's nearest other point in the cells near it."""
    width = cell_km / EARTH_RADIUS_KM
    others = points.select(
        "batch", F.col("point").alias("other"), F.col("id").alias("nearest_id"), *[F.col(a).alias(f"o{a}") for a in AXES],
        F.xxhash64(*[F.floor(F.col(a) / width) for a in AXES]).alias("cell"),
    )
    pairs = cells_near(open_points, cell_km).join(others, ["batch", "cell"]).where(F.col("point") != F.col("other"))
    apart = sum(F.pow(F.col(a) - F.col(f"o{a}"), 2) for a in AXES)
    along = sum(F.pow(F.col(a) + F.col(f"o{a}"), 2) for a in AXES)
    # This form of the angle stays exact for neighbours and for antipodes.
    km = 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(apart), F.sqrt(along))
    best = pairs.groupBy("point").agg(F.min(F.struct(km.alias("distance_km"), "nearest_id")).alias("best"))
    return best.select("point", "best.nearest_id", "best.distance_km")


def nearest_neighbours(silver: DataFrame) -> DataFrame:
    """Per batch and located id: ``nearest_id`` and ``distance_km`` of the nearest other id.

    Both are NULL where a batch has no other located id. Ids that share a
    position are at distance 0 and stand in the search as one point.
    """
    ids = stored(id_positions(silver), "positions")
    place = ["batch", "latitude", "longitude"]
    places = ids.groupBy(*place).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    shared = F.col("first_id") != F.col("last_id")
    together = ids.join(places.where(shared), place).select(
        "batch", "id",
        F.when(F.col("id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("nearest_id"),
        F.lit(0.0).alias("distance_km"),
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = stored(places.select(
        F.monotonically_increasing_id().alias("point"), "batch", F.col("first_id").alias("id"), shared.alias("shared"),
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    ), "points")
    pending = points.where(~F.col("shared")).drop("shared")
    found, cell_km = together, FIRST_CELL_KM
    while not pending.isEmpty():
        reach_km = cell_km / 2
        everywhere = reach_km >= 2 * EARTH_RADIUS_KM
        best = _closest(pending, points, cell_km)
        if not everywhere:
            best = best.where(F.col("distance_km") <= 0.999 * reach_km)
        tried = stored(pending.join(best, "point", "left"), "neighbours")
        settled = tried if everywhere else tried.where(F.col("nearest_id").isNotNull())
        found = found.unionByName(settled.select("batch", "id", "nearest_id", "distance_km"))
        if everywhere:
            break
        pending = tried.where(F.col("nearest_id").isNull()).select("point", "batch", "id", *AXES)
        cell_km *= CELL_GROWTH
    return found


# Reference SQL (DuckDB dialect) for tests: every pair of positioned ids by the haversine formula.

NEAREST_SQL = """
WITH p AS (
  SELECT batch, id, min({'lat': latitude, 'lon': longitude}) AS p FROM silver_breweries
  WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  GROUP BY batch, id)
SELECT a.batch, a.id,
       min(2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.p.lat - a.p.lat) / 2), 2)
           + cos(radians(a.p.lat)) * cos(radians(b.p.lat)) * pow(sin(radians(b.p.lon - a.p.lon) / 2), 2))))) AS distance_km
FROM p a LEFT JOIN p b ON a.batch = b.batch AND a.id <> b.id
GROUP BY a.batch, a.id
"""
