"""Exact nearest-neighbour search between positions on the globe.

Positions become points on the unit sphere, which lies in a grid of cubes; cubes
know neither poles nor the 180th meridian. Grids of 22 widths, each half the one
before, are laid over each other. A position searches in the finest cube that
holds enough points, and in those around it: a sparse area is searched in ever
wider cubes, a crowded one in small ones, and nothing nearer can lie outside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import written

EARTH_RADIUS_M = 6_371_000
# Cube width is 2 ** -level of the Earth's radius: from one cube around the whole sphere down to
# 12 m. Twice the finest width exceeds its diagonal by more than the metre lost in rounding.
COARSEST, FINEST = -2, 19
PLACE = ("latitude", "longitude")


def valid_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in whole metres (haversine)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    up = F.sin((b - a) / 2)
    half = F.sqrt(F.least(up * up + F.cos(a) * F.cos(b) * across * across, F.lit(1.0)))
    return F.round(2 * EARTH_RADIUS_M * F.asin(half)).cast("bigint")


def _cube(level: Column, offsets: Sequence[Column | int] = (0, 0, 0)) -> Column:
    """Number of the cube that holds a position, moved by ``offsets`` cubes along the three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    number = F.lit(0).cast("bigint")
    for axis, offset in zip(axes, offsets):
        # One is added so that cubes beside the sphere stay positive; an axis takes 21 bits.
        along = F.floor((axis + 1) * F.pow(F.lit(2.0), level)).cast("bigint") + offset + 1
        number = number * (1 << 21) + along
    return number


def nearest_points(positions: DataFrame, points: DataFrame, k: int, group: str = "group") -> DataFrame:
    """The ``k`` nearest ``points`` of the same group for each distinct position.

    ``positions`` has (group, latitude, longitude), ``points`` also an ``id``; all positions must be
    valid. Result: group, latitude, longitude and ``nearest``, an array of (distance_m, id) ordered by
    both; it is shorter where a group has fewer points, and positions without any are left out.

    Of points at one place only the ``k`` smallest ids can matter, so neither a crowded building nor
    repeated rows multiply the work. Levels are chosen from counts per cube.
    """
    here = [group, *PLACE]
    ranked = Window.partitionBy(*here).orderBy("id")
    points = (points.select("id", *here).withColumn("_rank", F.row_number().over(ranked))
              .where(F.col("_rank") <= k).drop("_rank"))
    levels = F.explode(F.array(*map(F.lit, range(COARSEST, FINEST + 1))))
    full = (points.withColumn("level", levels).groupBy(group, "level", _cube(F.col("level")).alias("cube"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k))
    # Spark takes rows for as few as they were before ``explode`` and would broadcast them: all joins here are merged.
    places = positions.select(*here).distinct().withColumn("level", levels).withColumn("cube", _cube(F.col("level")))
    found = (places.join(full.hint("merge"), [group, "level", "cube"], "left").groupBy(*here)
             .agg(F.max(F.when(F.col("n").isNotNull(), F.col("level"))).alias("level")))
    # The k points of the cube lie within its diagonal, so cubes twice as wide reach far enough.
    # A group with fewer points is searched as a whole.
    asked = written(found.select(
        F.monotonically_increasing_id().alias("place"), *here,
        F.greatest(F.coalesce("level", F.lit(COARSEST)) - 1, F.lit(COARSEST)).alias("level")), "search-levels")
    used = [row[0] for row in asked.select("level").distinct().collect()]
    if not used:
        used = [COARSEST]

    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = asked
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.when(F.col("level") > COARSEST, steps).otherwise(F.array(F.lit(0)))))
    around = around.select("place", *here, "level", _cube(F.col("level"), [F.col(axis) for axis in "xyz"]).alias("cube"))
    there = (points.withColumn("level", F.explode(F.array(*map(F.lit, used))))
             .select("id", F.col(group), "level", _cube(F.col("level")).alias("cube"),
                     F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")))
    # Nothing beyond the diagonal of the cube with k points is needed; two metres allow for rounding.
    diagonal = F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), -F.col("level") - 1)
    reach = F.when(F.col("level") > COARSEST, 2 * EARTH_RADIUS_M * F.asin(diagonal / 2) + 2)
    pairs = (around.join(there.hint("merge"), [group, "level", "cube"])
             .select("place", "id", distance_m("latitude", "longitude", "_lat", "_lon").alias("distance_m"),
                     reach.alias("reach"))
             .where(F.col("reach").isNull() | (F.col("distance_m") <= F.col("reach"))))
    by_distance = Window.partitionBy("place").orderBy("distance_m", "id")
    nearest = (pairs.withColumn("_rank", F.row_number().over(by_distance)).where(F.col("_rank") <= k)
               .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("distance_m", "id"))).alias("nearest")))
    return nearest.join(asked.select("place", *here).hint("merge"), "place").select(*here, "nearest")


def comparable_listings(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other listings of the same ``group`` for each scored listing.

    ``scored`` has id, group, latitude, longitude, price, occupancy_rate and
    estimated_monthly_revenue, one row per id. Listings without a valid position take no part.
    """
    figures = ["price", "occupancy_rate", "estimated_monthly_revenue"]
    placed = written(scored.where(valid_position()).select("id", "group", *PLACE, *figures), "placed-listings")
    here = ["group", *PLACE]
    # One more than asked for: a listing finds itself as well.
    near = nearest_points(placed, placed, k + 1).withColumn("near", F.explode("nearest"))
    # Figures are attached per place, before the listings of crowded places are.
    known = near.select(*here, "near.*").join(placed.select("id", *figures).hint("merge"), "id")
    per_place = known.groupBy(*here).agg(F.sort_array(F.collect_list(
        F.struct("distance_m", "id", *figures))).alias("nearest"))
    others = placed.select("id", *here).join(per_place.hint("merge"), here).select(
        "id", F.filter("nearest", lambda other: other["id"] != F.col("id")).alias("others"))
    ranked = others.select("id", F.posexplode(F.slice("others", 1, k)).alias("at", "other"))
    return ranked.select("id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("comparable_id"),
                         "other.distance_m", *[f"other.{name}" for name in figures])
