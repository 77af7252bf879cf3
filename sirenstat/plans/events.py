"""San Francisco records that report the same event.

Records are linked by id, by incident number, and by being close in time and
place; an event is whatever such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.functions import parse_wallclock
from sirenstat.functions.positions import earth_axes, great_circle_km, usable_position
from sirenstat.operators.components import connected_components
from sirenstat.plans.incidents import sf_raw
from sirenstat.profiles import SAN_FRANCISCO
from sirenstat.sources.storage import checkpointed

CELL_REACHES = 4  # width of a grid cell in link distances


def links_nearby(points: DataFrame, gap_s: int, km: float) -> DataFrame:
    """Links (a, b) that connect all ids at most ``gap_s`` apart in ``second``
    and ``km`` apart in place.

    Ids at one position within one slice of ``gap_s`` are all linked, so they
    count as one spot from its first to its last second: a crowded address gives
    one row per slice. Spots are compared within cells of a grid; one side is
    copied to the cells that its surroundings touch."""
    place = ["longitude", "latitude", "slice"]
    points = points.withColumn("slice", F.floor(F.col("second") / gap_s))
    spots = checkpointed(points.groupBy(*place).agg(F.min("id").alias("spot"), F.min("second").alias("first"), F.max("second").alias("last")))
    within = points.join(spots, place).select(F.col("id").alias("a"), F.col("spot").alias("b"))
    width = km * CELL_REACHES
    axes = dict(zip("xyz", earth_axes()))
    home = spots.select("*", *[F.floor(v / width).alias(c) for c, v in axes.items()])
    near = spots.select(*[F.col(c).alias(f"{c}_b") for c in spots.columns], *[v.alias(c) for c, v in axes.items()])
    for c in "xyz":
        near = near.withColumn(c, F.explode(F.sequence(F.floor((F.col(c) - km) / width), F.floor((F.col(c) + km) / width))))
    near = near.withColumn("slice", F.explode(F.array(F.col("slice_b"), F.col("slice_b") - 1)))
    apart = great_circle_km(*[F.col(c) for c in ("longitude", "latitude", "longitude_b", "latitude_b")])
    met = home.join(near, ["x", "y", "z", "slice"]).where((F.col("first_b") - F.col("last") <= gap_s) & (apart <= km))
    return within.union(met.select(F.col("spot").alias("a"), F.col("spot_b").alias("b"))).where("a <> b")


def sf_same_event_calls(spark: SparkSession, root: str, gap_s: int = 900, km: float = 0.3) -> DataFrame:
    """Per record id, the smallest id of its event and how many records and
    incident numbers the event has, so that one fire isn't counted as several
    incidents."""
    rows = sf_raw(spark, root)
    numbers = rows.select("id", "incident_number").distinct()
    same_number = numbers.groupBy("incident_number").agg(F.min("id").alias("b"))
    alarm = F.unix_timestamp(parse_wallclock(SAN_FRANCISCO.alarm, SAN_FRANCISCO.time_pattern)).alias("second")
    points = rows.where(usable_position()).select("id", alarm, "longitude", "latitude").where("second is not null").distinct()
    links = numbers.join(same_number, "incident_number").select(F.col("id").alias("a"), "b").where("a <> b").union(links_nearby(points, gap_s, km))
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("event"))
    member = checkpointed(numbers.join(found, "id", "left").withColumn("event_id", F.coalesce("event", "id")))
    sizes = member.groupBy("event_id").agg(F.count_distinct("id").alias("event_records"), F.count_distinct("incident_number").alias("event_incidents"))
    return member.select("id", "event_id").distinct().join(sizes, "event_id").select("id", "event_id", "event_records", "event_incidents")
