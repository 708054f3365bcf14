"""The nearest place of another table on the globe, exactly and without comparing all pairs.

Places are points on the unit sphere, which has neither poles nor a date line
to treat apart. Space is cut into cubes, and every cube into 64 smaller ones.
The search goes down level by level: of the cubes that hold places, a row keeps
only those that may hold its nearest one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.sources.lake import kept

EARTH_KM = 6371.0
#: Cubes are cut up until none holds more different places than this.
LEAF = 64
#: Edge of the smallest cubes: 2 / 4 ** 9, about 50 metres.
DEEPEST = 9
#: Distances are rounded to metres; places that could tie after rounding stay.
SLACK = 1e-6
AXES = ("_x", "_y", "_z")


def is_located(lat="lat", lon="lon") -> Column:
    """Whether both coordinates are known and possible."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    a = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a))), 3)


def _on_sphere(rows: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube of a point, unique within its level."""
    along = [F.least(F.floor((F.col(c) + 1) / 2 * 4**level), F.lit(4**level - 1)) for c in AXES]
    return F.shiftleft(along[0], 40) + F.shiftleft(along[1], 20) + along[2]


def _depth(spots: DataFrame) -> int:
    """The first level at which no cube holds more than ``LEAF`` different places."""
    levels = F.array(*[F.struct(F.lit(n).alias("level"), _cube(n).alias("cube")) for n in range(DEEPEST + 1)])
    cubes = spots.select("lat", "lon", *AXES).distinct().select(F.inline(levels)).groupBy("level", "cube").count()
    full = cubes.where(F.col("count") > LEAF).agg(F.max("level")).first()[0]
    return 0 if full is None else min(full + 1, DEEPEST)


def _closest_cubes(found: DataFrame, spots: DataFrame, level: int, key: list[str], group: str) -> DataFrame:
    """One level down: the cubes that may hold the nearest place of a row.

    A cube is left out if even its nearest corner lies farther away than the
    farthest corner of another one. Corners are those of the places in a cube."""
    corners = [end(c).alias(name + c) for c in AXES for name, end in (("_min", F.min), ("_max", F.max))]
    boxes = spots.groupBy(group, _cube(level - 1).alias("_cube"), _cube(level).alias("_inner")).agg(*corners)
    below, above = [F.col("_min" + c) - F.col(c) for c in AXES], [F.col(c) - F.col("_max" + c) for c in AXES]
    length = lambda parts: F.sqrt(sum((p * p for p in parts), F.lit(0.0)))
    at_least = length([F.greatest(b, a, F.lit(0.0)) for b, a in zip(below, above)])
    at_most = length([F.greatest(F.abs(b), F.abs(a)) for b, a in zip(below, above)])
    bounded = found.join(boxes, [group, "_cube"]).withColumns({"_near": at_least, "_far": at_most})
    best = F.min("_far").over(Window.partitionBy(*key))
    bounded = bounded.withColumn("_best", best).where(F.col("_near") <= F.col("_best") + SLACK)
    return bounded.select(*dict.fromkeys([*key, group, "lat", "lon", *AXES]), F.col("_inner").alias("_cube"))


def nearest(rows: DataFrame, places: DataFrame, key: list[str], group: str) -> DataFrame:
    """For each of ``rows`` the nearest of ``places`` with the same ``group``.

    Both have ``lat`` and ``lon``, all of them located; ``places`` also have a
    ``place_id``, and the smaller one wins ties. ``key`` identifies a row.
    Returns ``key`` with ``place_id`` and ``distance_km``; rows whose group has
    no place are left out.
    """
    # Places at one spot differ only by id, so one of them is enough.
    spots = kept(_on_sphere(places.groupBy(group, "lat", "lon").agg(F.min("place_id").alias("place_id"))), "places")
    depth = _depth(spots)
    found = _on_sphere(rows.select(*dict.fromkeys([*key, group, "lat", "lon"]))).withColumn("_cube", _cube(0))
    for level in range(1, depth + 1):
        found = _closest_cubes(found, spots, level, key, group)
    ends = spots.select(group, _cube(depth).alias("_cube"), "place_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    pairs = found.join(ends, [group, "_cube"]).select(*key, F.struct(apart.alias("distance_km"), "place_id").alias("_pair"))
    return pairs.groupBy(*key).agg(F.min("_pair").alias("_pair")).select(*key, "_pair.place_id", "_pair.distance_km")
