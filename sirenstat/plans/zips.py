"""Per-ZIP response and handling statistics under the two cleaning policies,
station coverage, and ZIP-level rankings and percentiles.

Policies (either can be applied to either city):

* untrimmed - every row with a ZIP, response and handling time; ZIPs with
  at least 1000 counted incidents (the New York default);
* trimmed - strictly positive durations, sequential response-then-handling
  Tukey trims over all rows, ZIPs with more than 1000 surviving rows (the
  San Francisco default).

Either result is fully joined with station counts, so ZIPs with statistics
only, stations only, or both all appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import normalize_zip, strip_code_prefix
from sirenstat.operators.aggregates import area_centroid, group_duration_stats, station_counts, summary_of_groups
from sirenstat.operators.cubes import weighted_mean_stddev
from sirenstat.operators.filters import min_support_filter, require_complete
from sirenstat.operators.joins import full_coverage_join, ordered_head
from sirenstat.operators.quantiles import grouped_quantiles
from sirenstat.plans.incidents import (
    ny_raw,
    sf_positive,
    sf_raw,
    trimmed_cube,
    with_times,
)
from sirenstat.plans.reports import publish_csv, publish_parquet
from sirenstat.profiles import NEW_YORK, SAN_FRANCISCO
from sirenstat.sources.tables import RAW_SCHEMAS, read_raw

PLACEHOLDER_ZIP = "99999"  # ZIP keyed in when the real one is unknown

ZIP_COLUMNS = [
    "zip_code", "mean_response_s", "stddev_response_s", "mean_handling_s", "stddev_handling_s",
    "incident_count", "station_count",
]


# ---------------------------------------------------------------- stations
def ny_station_side(spark: SparkSession, root: str, with_coordinates: bool = False) -> DataFrame:
    """Firehouses per postcode text; the count skips NULL postcodes, so the
    NULL group has 0. Optionally the mean firehouse position."""
    extra = area_centroid() if with_coordinates else ()
    return station_counts(read_raw(spark, root, "ny_firehouses"), "postcode", counted="postcode",
                          out_key="zip_code", extra=extra)


def sf_station_side(spark: SparkSession, root: str) -> DataFrame:
    """Station rows per ZIP (integer ZIP as decimal text), repeats counted."""
    st = read_raw(spark, root, "sf_fire_stations").withColumn("zip_code", F.col("zipcode").cast("string"))
    return station_counts(st, "zip_code")


# ---------------------------------------------------------------- policies
def untrimmed_zip_stats(df: DataFrame, counted: str, min_incidents: int = profiles.MIN_ZIP_INCIDENTS,
                        extra=()) -> DataFrame:
    """Untrimmed policy over canonical rows (``zip_code``, ``response_s``,
    ``handling_s``): ZIPs with at least ``min_incidents`` non-null
    ``counted`` values."""
    df = require_complete(df, ["zip_code", "response_s", "handling_s"])
    stats = group_duration_stats(df, "zip_code", counted=counted, extra=extra)
    return min_support_filter(stats, "incident_count", min_incidents, inclusive=True)


def position_sums() -> list[Column]:
    """Aggregates from which ``mean_position`` of coarser groups follows."""
    return [agg(c).alias(f"{c}_{name}") for c in ("longitude", "latitude") for name, agg in (("sum", F.sum), ("rows", F.count))]


def mean_position() -> list[Column]:
    """Aggregates over cells with ``position_sums``: the mean position."""
    return [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_rows")).alias(c) for c in ("longitude", "latitude")]


def trimmed_zip_stats(df: DataFrame, min_incidents: int = profiles.MIN_ZIP_INCIDENTS, with_coordinates: bool = False) -> DataFrame:
    """Trimmed policy over canonical rows: statistics of the surviving rows per
    non-null ZIP with more than ``min_incidents`` of them, and optionally their
    mean position."""
    return trimmed_cube_stats(trimmed_cube(df, ["zip_code"], position_sums() if with_coordinates else ()), min_incidents, with_coordinates)


def trimmed_cube_stats(cube: DataFrame, min_incidents: int = profiles.MIN_ZIP_INCIDENTS, with_coordinates: bool = False) -> DataFrame:
    """``trimmed_zip_stats`` from rows already trimmed and counted."""
    stats = cube.groupBy("zip_code").agg(
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
        *weighted_mean_stddev("handling_s", "mean_handling_s", "stddev_handling_s", count_name="incident_count"),
        *(mean_position() if with_coordinates else ()))
    return min_support_filter(stats, "incident_count", min_incidents, inclusive=False, key="zip_code")


def _ny_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_times(ny_raw(spark, root), NEW_YORK)


def _sf_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_times(sf_raw(spark, root), SAN_FRANCISCO).withColumnRenamed("zipcode", "zip_code")


# ---------------------------------------------------------------- reports
def ny_zip_stats(spark: SparkSession, root: str, min_incidents: int = profiles.MIN_ZIP_INCIDENTS,
                 with_coordinates: bool = False) -> DataFrame:
    stats = untrimmed_zip_stats(_ny_rows(spark, root), "im_incident_key", min_incidents)
    return full_coverage_join(stats, ny_station_side(spark, root, with_coordinates), "zip_code")


def ny_zip_response_untrimmed(spark: SparkSession, root: str) -> DataFrame:
    """New York per-ZIP statistics, untrimmed policy, with firehouse counts."""
    return ny_zip_stats(spark, root).select(*ZIP_COLUMNS)


def sf_zip_stats(spark: SparkSession, root: str, min_incidents: int = profiles.MIN_ZIP_INCIDENTS,
                 with_coordinates: bool = False) -> DataFrame:
    stats = trimmed_zip_stats(_sf_rows(spark, root), min_incidents, with_coordinates)
    return full_coverage_join(stats, sf_station_side(spark, root), "zip_code")


def sf_zip_response_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """San Francisco per-ZIP statistics, trimmed policy, with station counts."""
    return sf_zip_stats(spark, root).select(*ZIP_COLUMNS)


def ny_zip_response_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """The trimmed (San Francisco) policy applied to New York."""
    stats = trimmed_zip_stats(_ny_rows(spark, root))
    return full_coverage_join(stats, ny_station_side(spark, root), "zip_code").select(*ZIP_COLUMNS)


def sf_zip_response_untrimmed(spark: SparkSession, root: str) -> DataFrame:
    """The untrimmed (New York) policy applied to San Francisco."""
    stats = untrimmed_zip_stats(_sf_rows(spark, root), "id")
    return full_coverage_join(stats, sf_station_side(spark, root), "zip_code").select(*ZIP_COLUMNS)


def sf_cross_zip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted centre and spread of mean response across the trimmed
    San Francisco ZIPs (station-only rows ignored)."""
    return summary_of_groups(sf_zip_response_trimmed(spark, root), "mean_response_s",
                             "mean_of_zip_means_s", "stddev_of_zip_means_s")


def ny_zip_preview_head(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the New York per-ZIP table in ZIP order."""
    return ordered_head(ny_zip_response_untrimmed(spark, root), [F.col("zip_code").asc_nulls_first()], n)


def zip_stats_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the New York per-ZIP table as headered CSV and read it back
    with declared types (ZIP text, leading zeros and NULLs preserved)."""
    return publish_csv(spark, root, ny_zip_response_untrimmed(spark, root), "ny_zip_stats")


def slowest_zips_top10(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` qualifying New York ZIPs with the highest mean response."""
    cand = ny_zip_response_untrimmed(spark, root).filter(F.col("mean_response_s").isNotNull())
    order = [F.col("mean_response_s").desc(), F.col("zip_code").asc()]
    top = cand.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "zip_code", "mean_response_s", "incident_count", "station_count",
    )


def ny_zip_incidents_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per firehouse for ZIPs with both incidents and firehouses."""
    rows = _ny_rows(spark, root).filter(F.col("zip_code").isNotNull() & F.col("alarm_ts").isNotNull())
    inc = rows.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("response_s").alias("mean_response_s")
    )
    st = ny_station_side(spark, root).filter(F.col("zip_code").isNotNull())
    out = inc.join(st, "zip_code", "inner")
    return out.select(
        "zip_code", "incidents", "station_count",
        (F.col("incidents") / F.col("station_count")).alias("incidents_per_station"), "mean_response_s",
    )


def ny_zip_response_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of response per ZIP."""
    rows = _ny_rows(spark, root).filter(F.col("zip_code").isNotNull() & F.col("response_s").isNotNull())
    return grouped_quantiles(rows, ["zip_code"], "response_s", [0.5, 0.9, 0.99], ["p50_s", "p90_s", "p99_s"])


def ny_zip_year_response_anomalies(spark: SparkSession, root: str, min_rows: int = 30,
                                   z_limit: float = 3.0) -> DataFrame:
    """ZIP-years whose mean response is more than ``z_limit`` sample
    deviations from the mean of the same ZIP's other years.

    Rows are first reduced to one per ZIP and year; each ZIP's yearly means
    (at most one per calendar year) are gathered in a window and the
    leave-one-out baseline is computed with array functions, never pairing
    rows."""
    rows = _ny_rows(spark, root).filter(F.col("zip_code").isNotNull() & F.col("response_s").isNotNull())
    yearly = rows.groupBy("zip_code", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("response_s").alias("mean_response_s")
    ).filter(F.col("n") >= min_rows)
    w = Window.partitionBy("zip_code")
    all_years = F.collect_list(F.struct(F.col("year").alias("y"), F.col("mean_response_s").alias("m"))).over(w)
    df = yearly.withColumn("others", F.filter(all_years, lambda s: ~s["y"].eqNullSafe(F.col("year"))))
    df = df.withColumn("other_years", F.size("others").cast("bigint"))
    df = df.withColumn(
        "other_mean_s",
        F.aggregate("others", F.lit(0.0), lambda acc, s: acc + s["m"]) / F.col("other_years"),
    )
    ss = F.aggregate("others", F.lit(0.0), lambda acc, s: acc + (s["m"] - F.col("other_mean_s")) ** 2)
    df = df.withColumn("other_stddev_s", F.when(F.col("other_years") >= 2, F.sqrt(ss / (F.col("other_years") - 1))))
    df = df.filter((F.col("other_years") >= 3) & (F.col("other_stddev_s") != 0))
    df = df.withColumn("z", (F.col("mean_response_s") - F.col("other_mean_s")) / F.col("other_stddev_s"))
    return df.filter(F.abs("z") > z_limit).select(
        "zip_code", "year", "n", "mean_response_s", "other_years", "other_mean_s", "other_stddev_s", "z"
    )


def ny_station_counts_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Firehouse rows per borough name exactly as listed."""
    return station_counts(read_raw(spark, root, "ny_firehouses"), "borough")


def ny_station_counts_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Firehouses per postcode (NULL postcodes form a group counted as 0),
    with the mean firehouse position."""
    return ny_station_side(spark, root, with_coordinates=True).select(
        "zip_code", "station_count", "longitude", "latitude"
    )


def sf_station_counts_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Station rows and distinct stations per San Francisco ZIP."""
    st = read_raw(spark, root, "sf_fire_stations")
    return st.groupBy(F.col("zipcode").cast("string").alias("zip_code")).agg(
        F.count(F.lit(1)).alias("station_count"), F.count_distinct("fire_station").alias("distinct_stations")
    )


def sf_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean incident position per ZIP over the trimmed San Francisco rows."""
    located = F.count_if(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    cube = trimmed_cube(_sf_rows(spark, root), ["zip_code"], [*position_sums(), located.alias("located")])
    return cube.where("zip_code is not null").groupBy("zip_code").agg(*mean_position(), F.sum("located").alias("located"))


def ny_zip_response_normalized(spark: SparkSession, root: str,
                               min_incidents: int = profiles.MIN_ZIP_INCIDENTS) -> DataFrame:
    """New York per-ZIP statistics on normalised five-digit ZIPs.

    Like the untrimmed per-ZIP table, but ZIP+4 and ``.0`` forms are merged
    into their five-digit ZIP on both the incident and the firehouse side,
    and the placeholder ``99999`` and unreadable ZIP text are left out, so
    each real ZIP appears once with all of its incidents and firehouses."""
    def real_zip(col: str):
        z = normalize_zip(col)
        return F.when(z != F.lit(PLACEHOLDER_ZIP), z)

    rows = _ny_rows(spark, root).withColumn("zip_code", real_zip("zip_code"))
    stats = untrimmed_zip_stats(rows, "im_incident_key", min_incidents)
    houses = read_raw(spark, root, "ny_firehouses").withColumn("zip_code", real_zip("postcode"))
    stations = houses.filter(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("station_count")
    )
    return full_coverage_join(stats, stations, "zip_code").select(*ZIP_COLUMNS)


def ny_station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Normalised New York ZIPs with incidents but no firehouse listed,
    busiest first: where the station list (or the ZIP coding) leaves
    incidents without a local firehouse."""
    rows = _ny_rows(spark, root).filter(F.col("alarm_ts").isNotNull()).withColumn(
        "zip_code", normalize_zip("zip_code")
    ).filter(F.col("zip_code").isNotNull() & (F.col("zip_code") != F.lit(PLACEHOLDER_ZIP)))
    inc = rows.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("response_s").alias("mean_response_s")
    )
    listed = read_raw(spark, root, "ny_firehouses").select(normalize_zip("postcode").alias("zip_code")).filter(
        F.col("zip_code").isNotNull()
    )
    gaps = inc.join(listed, "zip_code", "left_anti")
    order = [F.col("incidents").desc(), F.col("zip_code").asc()]
    return gaps.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "zip_code", "incidents", "mean_response_s")


def sf_zip_response_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of San Francisco
    response per ZIP over strictly positive response and handling times,
    untrimmed (the tail the trimmed table removes stays visible here)."""
    rows = sf_positive(sf_raw(spark, root)).filter(F.col("zipcode").isNotNull())
    return grouped_quantiles(rows.withColumnRenamed("zipcode", "zip_code"), ["zip_code"], "response_s",
                             [0.5, 0.9, 0.99], ["p50_s", "p90_s", "p99_s"])


def ny_zip_from_alarm_box(spark: SparkSession, root: str) -> DataFrame:
    """New York incidents per ZIP when those filed without a real ZIP take that
    of their alarm box, and how response changes with them.

    A box is an alarm box number within a borough, and its ZIP the most frequent
    real one among its rows (the lowest on ties). All rows are also written with
    the ZIP taken and whether it is their own, their box's or missing."""
    own = normalize_zip("zip_code")
    named = F.when(F.col("fire_box").isNotNull(), strip_code_prefix(F.trim("borough_desc")))
    rows = _ny_rows(spark, root).withColumns({"own_zip": F.when(own != PLACEHOLDER_ZIP, own), "box_borough": named})
    box = ["fire_box", "box_borough"]
    counted = rows.where("own_zip is not null and box_borough is not null").groupBy(*box, "own_zip").agg(F.count(F.lit(1)).alias("rows"))
    # the most rows, then the lowest ZIP
    best = counted.groupBy(*box).agg(F.min(F.struct(-F.col("rows"), "own_zip")).alias("best")).select(*box, F.col("best.own_zip").alias("box_zip"))
    taken = rows.join(best, box, "left").withColumns({
        "zip_taken": F.coalesce("own_zip", "box_zip"),
        "zip_source": F.when(F.col("own_zip").isNotNull(), "own").when(F.col("box_zip").isNotNull(), "box").otherwise("missing")})
    raw = [c for c in RAW_SCHEMAS["ny_fire_incidents"].names if c in taken.columns]
    table = publish_parquet(spark, root, taken.select(*raw, "response_s", "zip_taken", "zip_source"), "ny_incidents_with_zip")
    return table.groupBy(F.col("zip_taken").alias("zip_code")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("zip_source") == "box").alias("filled"),
        F.avg("response_s").alias("mean_response_s"), F.avg(F.when(F.col("zip_source") == "own", F.col("response_s"))).alias("own_mean_response_s"))
