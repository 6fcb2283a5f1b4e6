"""Distance joins between located facilities on a grid in space.

Points on the sphere are placed in cubes whose side is the search radius, so
points within it lie in the same or in neighbouring cubes, at the poles and the
date line as anywhere.  Each point is joined, by equality on the cube, against
copies of the others in all neighbouring cubes; a crowded cube is an ordinary
skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.values import EARTH_RADIUS_KM, haversine_km


def within_distance_pairs(points: DataFrame, id_col: str, km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs (id_a < id_b) of points at most ``km`` apart, with distance_km.

    ``points`` holds id_col, latitude and longitude in degrees; rows with a null
    coordinate are ignored.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    side = km * (1 + 1e-9)  # rounding must not push a point two cubes away
    home = points.where("latitude is not null and longitude is not null").select(
        F.col(id_col).alias("id"), "latitude", "longitude",
        *[F.floor(p * radius_km / side).alias(axis) for p, axis in zip(place, "xyz")])
    around = F.array(*[F.struct(*[(F.col(axis) + step).alias(axis) for step, axis in zip(steps, "xyz")])
                       for steps in product((-1, 0, 1), repeat=3)])
    copies = home.select(F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
                         F.explode(around).alias("cube")).select("id_b", "lat_b", "lon_b", "cube.*")
    near = home.join(copies, ["x", "y", "z"]).where("id < id_b")
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"), radius_km)
    return near.select(F.col("id").alias("id_a"), "id_b", dist.alias("distance_km")).where(F.col("distance_km") <= km)


def nearby_facility_pairs(locations: DataFrame, km: float = 5.0) -> DataFrame:
    """Located facilities within ``km`` of each other: facility_id_a < facility_id_b, distance_km."""
    pairs = within_distance_pairs(locations, "facility_id", km)
    return pairs.select(F.col("id_a").cast("long").alias("facility_id_a"),
                        F.col("id_b").cast("long").alias("facility_id_b"), "distance_km")
