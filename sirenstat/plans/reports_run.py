"""Runs that bring several reports up to date together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.operators.joins import union_aligned
from sirenstat.plans.borough import ny_borough_response_report
from sirenstat.plans.cross_city import mappable, marker_layer, stack_cities
from sirenstat.plans.reports import publish_csv
from sirenstat.plans.zips import ny_zip_response_untrimmed, ny_zip_stats, sf_zip_response_trimmed, sf_zip_stats
from sirenstat.sources.storage import checkpointed

FIGURES = {"mean_response_s": "double", "stddev_response_s": "double", "mean_handling_s": "double", "stddev_handling_s": "double",
           "incident_count": "bigint", "station_count": "bigint"}

# Column -> heading in the two files that the map is drawn from.
NY_MAP_HEADINGS = {
    "zip_code": "ZIP_CODE", "mean_response_s": "avg (Response Time)", "stddev_response_s": "stddev (Response Time)",
    "mean_handling_s": "avg (Handling Time)", "stddev_handling_s": "stddev (Handling Time)", "incident_count": "Incident Count",
    "station_count": "Number of Stations", "longitude": "Longitude", "latitude": "Latitude",
}
SF_MAP_HEADINGS = {
    "zip_code": "zipcode", "mean_response_s": "avg(Response Time)", "stddev_response_s": "stddev_samp(Response Time)",
    "mean_handling_s": "avg(Handling Time)", "stddev_handling_s": "stddev_samp(Handling Time)", "incident_count": "Incident Count",
    "longitude": "avg(longitude)", "latitude": "avg(latitude)", "station_count": "Number of Stations",
}


def long_table(reports: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Reports below each other, with the name of each and its area column;
    figures that a report lacks are NULL."""
    return union_aligned([
        df.select(F.lit(report).alias("report"), F.col(area).alias("area"),
                  *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in FIGURES.items()])
        for report, (df, area) in reports.items()])


def city_reports(spark: SparkSession, root: str) -> DataFrame:
    """The borough report and both cities' ZIP reports in one long table, from
    Parquet tables or from the cities' CSV files under ``root``."""
    return long_table({"ny_borough": (ny_borough_response_report(spark, root), "borough"),
                       "ny_zip": (ny_zip_response_untrimmed(spark, root), "zip_code"),
                       "sf_zip": (sf_zip_response_trimmed(spark, root), "zip_code")})


def zip_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Write both cities' ZIP tables with coordinates and the marker table drawn
    from them, and return the rows, incidents and stations in each folder.

    The two ZIP tables are computed once; the markers come from them."""
    ny, sf = (checkpointed(stats(spark, root, with_coordinates=True)) for stats in (ny_zip_stats, sf_zip_stats))
    written = {"map_markers": (marker_layer(mappable(stack_cities(ny, sf))), "incident_count", "station_count")}
    for report, table, headings in (("new_york_zips", ny, NY_MAP_HEADINGS), ("san_francisco_zips", sf, SF_MAP_HEADINGS)):
        named = table.select(*[F.col(c).alias(heading) for c, heading in headings.items()])
        written[report] = named, headings["incident_count"], headings["station_count"]
    total = lambda column: F.coalesce(F.sum(f"`{column}`"), F.lit(0)).cast("bigint")
    return union_aligned([
        publish_csv(spark, root, df, report).agg(F.count(F.lit(1)).alias("row_count"), total(incidents).alias("incident_total"),
                                                 total(stations).alias("station_total")).select(F.lit(report).alias("report"), "*")
        for report, (df, incidents, stations) in written.items()])
