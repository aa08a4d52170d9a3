"""Great-circle distance and a multi-level grid for radius joins.

A radius search joins points to query circles.  A bare distance predicate
would be a nested-loop join, so both sides are mapped to grid cells: each
point once per grid level, each circle to the few cells of the one level
whose cells are about the size of its bounding box.  The equi-join on
(level, cell) yields a superset that the exact distance filter trims.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8

# Cell sizes in degrees of the grid levels, finest first.
GRID_LEVELS = (0.01, 0.1, 1.0, 10.0, 180.0)
_MAX_CELLS = 64


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_miles_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, math.sqrt(a)))


def _cols_per_ring(size: float) -> int:
    return int(round(360.0 / size))


def point_cells(points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Points with one row per grid level: ``level, cell_lat, cell_lon``."""
    levels = F.array(*[F.lit(i) for i in range(len(GRID_LEVELS))])
    sizes = F.array(*[F.lit(s) for s in GRID_LEVELS])
    out = points.withColumn("level", F.explode(levels))
    size = F.element_at(sizes, F.col("level") + 1)
    ncols = F.round(F.lit(360.0) / size).cast("int")
    return (out.withColumn("cell_lat", F.floor((F.col(lat) + 90.0) / size).cast("int"))
               .withColumn("cell_lon", F.pmod(F.floor((F.col(lon) + 180.0) / size).cast("int"), ncols)))


def circle_cells(circles: DataFrame, lat: str, lon: str, miles: str) -> DataFrame:
    """Circles with one row per grid cell their bounding box touches.

    The level is the finest whose cell count for the box stays small; near a
    pole or for huge radii the box spans every longitude.  Box edges are
    projected as columns first so each later expression reads them by name.
    """
    dlat = F.degrees(F.col(miles) / F.lit(EARTH_RADIUS_MILES))
    out = (circles.withColumn("_dlat", dlat)
           .withColumn("_lat_lo", F.greatest(F.lit(-90.0), F.col(lat) - F.col("_dlat")))
           .withColumn("_lat_hi", F.least(F.lit(90.0), F.col(lat) + F.col("_dlat"))))
    polar_cos = F.cos(F.radians(F.greatest(F.abs("_lat_lo"), F.abs("_lat_hi"))))
    out = out.withColumn("_dlon", F.when(polar_cos > 1e-9, F.col("_dlat") / polar_cos))
    out = out.withColumn("_ring", F.col("_dlon").isNull() | (F.col("_dlon") >= 180.0))
    counts = []
    for size in GRID_LEVELS:
        nlat = F.floor((F.col("_lat_hi") + 90.0) / size) - F.floor((F.col("_lat_lo") + 90.0) / size) + 1
        nlon = F.when(F.col("_ring"), F.lit(_cols_per_ring(size))).otherwise(
            F.least(F.lit(_cols_per_ring(size)), F.floor((F.col(lon) + F.col("_dlon") + 180.0) / size)
                    - F.floor((F.col(lon) - F.col("_dlon") + 180.0) / size) + 1))
        counts.append(nlat * nlon)
    out = out.withColumn("_counts", F.array(*counts))
    choice = F.array_position(F.transform("_counts", lambda c: c <= _MAX_CELLS), True) - 1
    out = out.withColumn("level", choice.cast("int"))
    sizes = F.array(*[F.lit(s) for s in GRID_LEVELS])
    out = out.withColumn("_size", F.element_at(sizes, F.col("level") + 1))
    size = F.col("_size")
    ncols = F.round(F.lit(360.0) / size).cast("int")
    lat_cells = F.sequence(F.floor((F.col("_lat_lo") + 90.0) / size).cast("int"),
                           F.floor((F.col("_lat_hi") + 90.0) / size).cast("int"))
    lon_first = F.floor((F.col(lon) - F.col("_dlon") + 180.0) / size).cast("int")
    lon_last = F.floor((F.col(lon) + F.col("_dlon") + 180.0) / size).cast("int")
    lon_cells = F.when(F.col("_ring") | (lon_last - lon_first + 1 >= ncols), F.sequence(F.lit(0), ncols - 1)) \
        .otherwise(F.transform(F.sequence(lon_first, lon_last), lambda c: F.pmod(c, ncols)))
    return (out.withColumn("cell_lat", F.explode(lat_cells))
               .withColumn("cell_lon", F.explode(lon_cells))
               .drop("_dlat", "_lat_lo", "_lat_hi", "_dlon", "_ring", "_counts", "_size"))


def points_within(points: DataFrame, circles: DataFrame, *, point_lat: str = "latitude",
                  point_lon: str = "longitude", circle_lat: str = "near_lat",
                  circle_lon: str = "near_lon", miles: str = "miles",
                  broadcast_circles: bool = False) -> DataFrame:
    """Pairs (circle row, point row) with the point within ``miles`` of the center.

    Adds ``distance_miles``.  Points with a NULL coordinate never match.
    ``broadcast_circles`` ships the circle cells to every task, for circle
    sets bounded by configuration (the zip fields of the spec table), so
    the growing point side is never shuffled.
    """
    pts = point_cells(points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()),
                      point_lat, point_lon)
    cir = circle_cells(circles.where(F.col(circle_lat).isNotNull() & F.col(circle_lon).isNotNull()
                                     & F.col(miles).isNotNull()), circle_lat, circle_lon, miles)
    if broadcast_circles:
        cir = F.broadcast(cir)
    joined = cir.join(pts, ["level", "cell_lat", "cell_lon"]).drop("level", "cell_lat", "cell_lon")
    d = haversine_miles(F.col(circle_lat), F.col(circle_lon), F.col(point_lat), F.col(point_lon))
    return joined.withColumn("distance_miles", d).where(F.col("distance_miles") <= F.col(miles))
