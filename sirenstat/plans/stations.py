"""How far fire stations are from where they are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.functions.positions import usable_position
from sirenstat.operators.joins import union_aligned
from sirenstat.operators.nearest import with_nearest
from sirenstat.plans.incidents import sf_raw, sf_trimmed
from sirenstat.sources.tables import read_raw


def sf_nearest_station_response(spark: SparkSession, root: str) -> DataFrame:
    """Per San Francisco station: the trimmed incidents it is nearest to, their
    mean distance, and their mean response when the station's own area serves
    them and when another one does (no area counts as another)."""
    stations = read_raw(spark, root, "sf_station_sites").where(usable_position())
    incidents = sf_trimmed(sf_raw(spark, root)).where(usable_position()).select("station_area", "response_s", "longitude", "latitude")
    served = with_nearest(incidents, stations, "fire_station", nearest="fire_station")
    own = F.coalesce(F.col("station_area") == F.col("fire_station"), F.lit(False))
    stats = served.groupBy("fire_station").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("distance_km").alias("mean_distance_km"), F.count_if(own).alias("own_incidents"),
        F.avg(F.when(own, F.col("response_s"))).alias("own_mean_response_s"),
        F.avg(F.when(~own, F.col("response_s"))).alias("other_mean_response_s"))
    return (stations.select("fire_station").distinct().join(stats, "fire_station", "left")
            .na.fill(0, ["incidents", "own_incidents"]))


def cross_city_zip_distance_to_station(spark: SparkSession, root: str) -> DataFrame:
    """Per ZIP of both cities, the station of the same city nearest to the ZIP's
    centre and its distance, to find areas far from any station."""
    areas = read_raw(spark, root, "zip_areas").dropDuplicates(["zip_code"])
    stations = {
        "New York": read_raw(spark, root, "ny_firehouses").withColumnRenamed("facility_name", "station"),
        "San Francisco": read_raw(spark, root, "sf_station_sites").withColumn("station", F.col("fire_station").cast("string")),
    }
    return union_aligned([
        with_nearest(areas.where(F.col("city") == city), points, "station", nearest="nearest_station")
        .select("city", "zip_code", "nearest_station", "distance_km") for city, points in stations.items()])
