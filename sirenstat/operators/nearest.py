"""Nearest point by great-circle distance.

The points (stations, depots) are a short list beside the rows, so each row is
compared with all of them in one pass, without a shuffle. A list longer than a
block is taken block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.functions.positions import great_circle_km, usable_position

BLOCK_POINTS = 2000


def with_nearest(df: DataFrame, points: DataFrame, name: str, nearest: str = "nearest", distance: str = "distance_km",
                 block_points: int = BLOCK_POINTS) -> DataFrame:
    """Add the ``name`` of the nearest of ``points`` and its distance.

    Both sides have ``longitude`` and ``latitude``. Points without a usable
    position take no part; a row without one, or without any point, gets NULLs.
    Of equally distant points the one with the smallest name is taken."""
    usable = points.where(usable_position()).select(name, "longitude", "latitude").distinct()
    blocks = -(-usable.count() // block_points)
    kind = f"struct<km: double, name: {usable.schema[name].dataType.simpleString()}>"
    df = df.withColumn("__best", F.lit(None).cast(kind))
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64(name, "longitude", "latitude"), F.lit(blocks)) == block)
        df = df.withColumn("__points", part.agg(F.collect_list(F.struct(*usable.columns))).scalar())
        reach = F.transform("__points", lambda p: F.struct(
            great_circle_km(F.col("longitude"), F.col("latitude"), p["longitude"], p["latitude"]).alias("km"), p[name].alias("name")))
        df = df.withColumn("__best", F.when(usable_position(), F.array_min(F.array_compact(F.array("__best", F.array_min(reach))))))
    return df.withColumns({nearest: F.col("__best.name"), distance: F.col("__best.km")}).drop("__best", "__points")
