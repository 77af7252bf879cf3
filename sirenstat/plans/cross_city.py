"""Both cities side by side: the stacked ZIP table for mapping, its map
marker layer, and a yearly comparison under each city's own policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.operators.cubes import cube_quantile, trim_cube, value_cube, weighted_mean_stddev
from sirenstat.operators.filters import drop_missing, fill_missing
from sirenstat.operators.joins import union_aligned
from sirenstat.plans.incidents import ny_pretrim, ny_raw, sf_raw, trimmed_cube, with_times
from sirenstat.plans.zips import ZIP_COLUMNS, ny_zip_stats, sf_zip_stats
from sirenstat.profiles import SAN_FRANCISCO, TUKEY_K
from sirenstat.sources.storage import checkpointed

CROSS_CITY_COLUMNS = ["city", *ZIP_COLUMNS, "longitude", "latitude"]


def stack_cities(ny: DataFrame, sf: DataFrame) -> DataFrame:
    """New York ZIP rows on top of San Francisco's, with a ``city`` column."""
    named = (table.withColumn("city", F.lit(city)).select(*CROSS_CITY_COLUMNS) for table, city in ((ny, "New York"), (sf, "San Francisco")))
    return union_aligned(list(named))


def cross_city_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Both cities' ZIP rows: New York's under the untrimmed policy with the mean
    position of its firehouses, San Francisco's under the trimmed policy with
    that of its trimmed incidents; nothing dropped yet."""
    return stack_cities(ny_zip_stats(spark, root, with_coordinates=True), sf_zip_stats(spark, root, with_coordinates=True))


def mappable(stacked: DataFrame) -> DataFrame:
    """ZIP rows with a position, a mean response and an incident count."""
    return drop_missing(stacked, ["longitude", "latitude", "mean_response_s", "incident_count"])


def cross_city_zip_table(spark: SparkSession, root: str) -> DataFrame:
    """Mappable ZIPs of both cities."""
    return mappable(cross_city_stacked(spark, root))


def cross_city_table_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every stacked ZIP row, with missing numbers replaced by zero."""
    df = cross_city_stacked(spark, root)
    df = fill_missing(df, 0.0, [c for c in CROSS_CITY_COLUMNS if c.endswith("_s") or c in ("longitude", "latitude")])
    return fill_missing(df, 0, ["incident_count", "station_count"])


def marker_layer(table: DataFrame, size_max: float = 50.0) -> DataFrame:
    """One marker per row: size ``size_max * sqrt(count / max count)`` and a
    colour value that min-max scales mean response (0.5 when all equal).
    The three table-wide extremes come from one merged scalar subquery."""
    ext = table.agg(
        F.max("incident_count").alias("max_count"),
        F.min("mean_response_s").alias("lo"),
        F.max("mean_response_s").alias("hi"),
    )
    max_count = ext.select("max_count").scalar()
    lo, hi = ext.select("lo").scalar(), ext.select("hi").scalar()
    color = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("mean_response_s") - lo) / (hi - lo))
    return table.select(
        "city", "zip_code", "longitude", "latitude", "mean_response_s", "mean_handling_s",
        "incident_count", "station_count",
        (F.lit(size_max) * F.sqrt(F.col("incident_count") / max_count)).alias("marker_size"),
        color.alias("color_fraction"),
    )


def map_marker_layer(spark: SparkSession, root: str) -> DataFrame:
    """Map markers for the cross-city ZIP table. The table (one row per ZIP,
    so small whatever the incident volume) is checkpointed first, so its
    table-wide extremes and the markers read it once instead of
    recomputing both cities' trims."""
    return marker_layer(checkpointed(cross_city_zip_table(spark, root)))


def cross_city_yearly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per city and alarm year: incidents, mean, deviation and exact median
    response under each city's own cleaning policy.

    Both populations are reduced to (city, year, response, rows) cubes - New
    York's after one trim, San Francisco's after two, each from one scan - and the statistics are weighted sums and
    per-group cumulative counts over the cubes."""
    ny = trim_cube(checkpointed(value_cube(ny_pretrim(ny_raw(spark, root)), ["year"], "response_s")),
                   "response_s", TUKEY_K).withColumn("city", F.lit("New York"))
    sf = trimmed_cube(with_times(sf_raw(spark, root), SAN_FRANCISCO), ["year"]).withColumn(
        "city", F.lit("San Francisco"))
    cube = ny.select("city", "year", "response_s", "n").unionByName(sf.select("city", "year", "response_s", "n"))
    stats = cube.groupBy("city", "year").agg(
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s", count_name="incidents")
    )
    median = cube_quantile(cube, ["city", "year"], "response_s", 0.5, "p50_response_s")
    return stats.join(median, ["city", "year"]).select(
        "city", "year", "incidents", "mean_response_s", "stddev_response_s",
        F.col("p50_response_s").cast("bigint"),
    )


def cross_city_hourly_response_profile(spark: SparkSession, root: str) -> DataFrame:
    """Response by hour of the alarm's local wall-clock time for both cities,
    each under its own cleaning policy (New York: cleaned and trimmed
    borough population; San Francisco: positive durations and both trims):
    incidents, mean and exact median per (city, hour), from (city, hour,
    response, rows) cubes built in one scan of each city's incidents."""
    ny_pre = ny_pretrim(ny_raw(spark, root)).withColumn("hour", F.hour("alarm_ts"))
    ny = trim_cube(checkpointed(value_cube(ny_pre, ["hour"], "response_s")), "response_s", TUKEY_K)
    sf = trimmed_cube(with_times(sf_raw(spark, root), SAN_FRANCISCO).withColumn("hour", F.hour("alarm_ts")), ["hour"])
    cube = ny.select(F.lit("New York").alias("city"), "hour", "response_s", "n").unionByName(
        sf.select(F.lit("San Francisco").alias("city"), "hour", "response_s", "n"))
    stats = cube.groupBy("city", "hour").agg(
        F.sum("n").alias("incidents"),
        (F.sum(F.col("n") * F.col("response_s")) / F.sum("n")).alias("mean_response_s"),
    )
    median = cube_quantile(cube, ["city", "hour"], "response_s", 0.5, "p50_s")
    return stats.join(median, ["city", "hour"]).select(
        "city", "hour", "incidents", "mean_response_s", F.col("p50_s").cast("bigint")
    )
