"""Reports kept up to date from deliveries, without reading any of them twice.

Every delivery is reduced once to counts per area and duration, in a folder of
its own. Counts of several deliveries add up, and so the reports, outlier fences
included, follow from all folders as if from all rows. A folder counts only once
its write has finished: a run that was stopped is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.operators.cubes import mark_sequential_trim, trim_cube, value_cube, weighted_mean_stddev
from sirenstat.operators.filters import min_support_filter, require_complete
from sirenstat.operators.joins import full_coverage_join
from sirenstat.plans.borough import borough_response_stats_from_cube
from sirenstat.plans.incidents import TRIMMED_TIMES, ny_pretrim, positive_times, with_times
from sirenstat.plans.reports_run import long_table
from sirenstat.plans.zips import ny_station_side, sf_station_side, trimmed_cube_stats
from sirenstat.sources.storage import checkpointed, output_path, path_exists, source_tag, subfolders
from sirenstat.sources.tables import csv_path, read_raw, table_path


def _borough_counts(raw: DataFrame) -> DataFrame:
    return value_cube(ny_pretrim(raw), ["borough"], "response_s")


def _ny_zip_counts(raw: DataFrame) -> DataFrame:
    rows = require_complete(with_times(raw, profiles.NEW_YORK), ["zip_code", *TRIMMED_TIMES])
    return value_cube(rows, ["zip_code", "handling_s"], "response_s", [F.count("im_incident_key").alias("counted")])


def _sf_zip_counts(raw: DataFrame) -> DataFrame:
    rows = positive_times(with_times(raw, profiles.SAN_FRANCISCO)).withColumnRenamed("zipcode", "zip_code")
    return value_cube(rows, ["zip_code", "handling_s"], "response_s")


# Report -> delivered table, and how a delivery of it is counted.
COUNTED = {
    "ny_borough": ("ny_fire_incidents", _borough_counts),
    "ny_zip": ("ny_fire_incidents", _ny_zip_counts),
    "sf_zip": ("sf_fire_calls", _sf_zip_counts),
}


def _take_in(spark: SparkSession, inbox: str, state: str) -> None:
    """Count the deliveries that have no finished counts yet."""
    for delivery in subfolders(spark, inbox):
        source = f"{inbox}/{delivery}"
        for report, (table, count) in COUNTED.items():
            target = f"{state}/{report}/{delivery}"
            delivered = path_exists(spark, table_path(source, table)) or path_exists(spark, csv_path(source, table))
            if delivered and not path_exists(spark, f"{target}/_SUCCESS"):
                count(read_raw(spark, source, table)).write.mode("overwrite").parquet(target)


def _counts(spark: SparkSession, state: str, report: str) -> DataFrame:
    """Counts of all deliveries so far, one row per cell."""
    finished = [f"{state}/{report}/{d}" for d in subfolders(spark, f"{state}/{report}") if path_exists(spark, f"{state}/{report}/{d}/_SUCCESS")]
    if not finished:
        raise ValueError(f"nothing was delivered for report {report}")
    cells = spark.read.parquet(*finished)
    sums = [c for c in cells.columns if c in ("n", "counted")]
    return checkpointed(cells.groupBy(*[c for c in cells.columns if c not in sums]).agg(*[F.sum(c).alias(c) for c in sums]))


def refresh_city_reports(spark: SparkSession, inbox: str, lists: str) -> DataFrame:
    """Take in the new deliveries under ``inbox`` and return the borough report
    and both cities' ZIP reports over everything delivered so far.

    Each subfolder of ``inbox`` is a delivery and holds any of the incident
    tables; it must be complete when it appears and not change afterwards.
    ``lists`` is the folder with the current station lists."""
    state = output_path(spark, "deliveries", source_tag(inbox))
    _take_in(spark, inbox.rstrip("/"), state)
    boroughs = borough_response_stats_from_cube(trim_cube(_counts(spark, state, "ny_borough"), "response_s", profiles.TUKEY_K),
                                                read_raw(spark, lists, "ny_firehouses"))
    ny = _counts(spark, state, "ny_zip").groupBy("zip_code").agg(
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
        *weighted_mean_stddev("handling_s", "mean_handling_s", "stddev_handling_s"), F.sum("counted").alias("incident_count"))
    ny = min_support_filter(ny, "incident_count", profiles.MIN_ZIP_INCIDENTS)
    sf = trimmed_cube_stats(mark_sequential_trim(_counts(spark, state, "sf_zip"), TRIMMED_TIMES, profiles.TUKEY_K).where("kept"))
    return long_table({"ny_borough": (boroughs, "borough"),
                       "ny_zip": (full_coverage_join(ny, ny_station_side(spark, lists), "zip_code"), "zip_code"),
                       "sf_zip": (full_coverage_join(sf, sf_station_side(spark, lists), "zip_code"), "zip_code")})
