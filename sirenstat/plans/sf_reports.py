"""San Francisco reports: battalion and station-area service, the two
trim stages, load latency, exposures and the curated latest-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import parse_wallclock
from sirenstat.operators.aggregates import mean_stddev
from sirenstat.operators.cubes import cube_quantile, value_cube, weighted_mean_stddev
from sirenstat.operators.dedup import upsert_latest
from sirenstat.operators.outliers import trim_stages
from sirenstat.operators.quantiles import percentile_disc
from sirenstat.plans.incidents import marked_cube, sf_positive, sf_raw, with_times
from sirenstat.sources.storage import checkpointed, output_path, source_tag, table_versions
from sirenstat.profiles import SAN_FRANCISCO
from sirenstat.sources.tables import read_raw

LATE_LOAD_S = 30 * 86400

# Latest version of a call record: newest load, then the latest close text.
LATEST_ORDER = ("data_loaded_at", "close_dttm")


def sf_battalion_response_stats(spark: SparkSession, root: str) -> DataFrame:
    """Response and handling per battalion and year over positive durations."""
    df = sf_positive(sf_raw(spark, root))
    return df.groupBy("battalion", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        *mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
        *mean_stddev("handling_s", "mean_handling_s", "stddev_handling_s"),
        percentile_disc("response_s", 0.9).cast("bigint").alias("p90_response_s"),
    )


def sf_battalion_trimmed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Response and handling per battalion and year after both city-wide outlier
    trims, beside how many rows the trims removed."""
    keys = ["battalion", "year"]
    cube = marked_cube(with_times(sf_raw(spark, root), SAN_FRANCISCO), keys)
    kept = F.col("kept")
    # each response once per group, for the percentile
    responses = cube.groupBy(*keys, "response_s").agg(F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("n")).where("n > 0")
    p90 = cube_quantile(responses, keys, "response_s", 0.9, "p90").withColumnsRenamed({"battalion": "b", "year": "y"})
    stats = cube.groupBy(*keys).agg(
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("incidents"), F.sum(F.when(kept, 0).otherwise(F.col("n"))).alias("removed"),
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s", where=kept),
        *weighted_mean_stddev("handling_s", "mean_handling_s", "stddev_handling_s", where=kept))
    same = F.col("battalion").eqNullSafe(F.col("b")) & (F.col("year") == F.col("y"))
    return stats.join(p90, same, "left").drop("b", "y").withColumn("p90_response_s", F.col("p90").cast("bigint")).drop("p90")


def sf_station_area_response(spark: SparkSession, root: str) -> DataFrame:
    """Response per station area beside the station's listed ZIP (smallest
    when listed with several), flagging areas with no listed station."""
    df = with_times(sf_raw(spark, root), SAN_FRANCISCO).filter(
        F.col("station_area").isNotNull() & (F.col("response_s") > 0)
    )
    areas = df.groupBy("station_area").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("response_s").alias("mean_response_s")
    )
    stations = read_raw(spark, root, "sf_fire_stations").groupBy(F.col("fire_station").alias("station_area")).agg(
        F.min("zipcode").cast("string").alias("station_zip")
    ).withColumn("listed", F.lit(True))
    out = areas.join(stations, "station_area", "left")
    return out.select("station_area", "incidents", "mean_response_s", "station_zip",
                      F.coalesce("listed", F.lit(False)).alias("listed"))


def sf_sequential_trim_stages(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, fences and row counts of both trim stages."""
    return trim_stages(sf_positive(sf_raw(spark, root)), ["response_s", "handling_s"],
                       profiles.TUKEY_K, ["response", "handling"])


def with_load_lag(df: DataFrame, alarm_ts: str = "alarm_ts", loaded: str = "data_loaded_at") -> DataFrame:
    """Add ``lag_s``: whole seconds, truncated toward zero, from a wall-clock
    alarm read as UTC to the load instant."""
    micros = F.unix_micros(F.col(loaded)) - F.unix_timestamp(F.col(alarm_ts)) * F.lit(1_000_000)
    return df.withColumn("__lag_us", micros).withColumn(
        "lag_s", F.expr("__lag_us div 1000000").cast("bigint")
    ).drop("__lag_us")


def sf_load_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Load lag per UTC load month: median, 99th percentile, maximum and rows
    loaded more than 30 days after the alarm."""
    df = sf_raw(spark, root).select(
        parse_wallclock("alarm_dttm", profiles.SF_TIME_PATTERN).alias("alarm_ts"), "data_loaded_at"
    ).filter(F.col("alarm_ts").isNotNull())
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("data_loaded_at") / 86400).cast("int"))
    df = with_load_lag(df).select(F.trunc(utc_day, "month").alias("load_month"), "lag_s")
    counts = checkpointed(value_cube(df, ["load_month"], "lag_s"))
    stats = counts.groupBy("load_month").agg(F.sum("n").alias("rows"), F.max("lag_s").alias("max_lag_s"),
                                             F.sum(F.when(F.col("lag_s") > LATE_LOAD_S, F.col("n")).otherwise(0)).alias("late_rows"))
    for p, name in ((0.5, "p50_lag_s"), (0.99, "p99_lag_s")):
        stats = stats.join(cube_quantile(counts, ["load_month"], "lag_s", p, name), "load_month")
    return stats.select("load_month", "rows", "p50_lag_s", "p99_lag_s", "max_lag_s", "late_rows")


def sf_multi_exposure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with more than one exposure record and their record ids."""
    df = sf_raw(spark, root)
    out = df.groupBy("incident_number").agg(
        F.count_distinct("exposure_number").alias("exposures"),
        F.array_sort(F.collect_set("id")).alias("record_ids"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.filter(F.col("exposures") > 1)


def merge_into_curated(spark: SparkSession, delivery: DataFrame, folder: str, key: str,
                       order) -> DataFrame:
    """Merge ``delivery`` by ``key`` into the curated table kept as
    versions ``<folder>/v=<n>`` (update or insert, latest version wins) and
    return the new version.

    The newest version is read, merged with the delivery, and written as
    the next version, so a reader never sees a half-written table and a
    failed merge leaves the previous version current. Merging is
    associative and idempotent: re-delivering rows changes nothing."""
    versions = table_versions(spark, folder)
    current = spark.read.schema(delivery.schema).parquet(f"{folder}/v={versions[-1]}") if versions else None
    merged = upsert_latest(current, delivery, key, order)
    target = f"{folder}/v={(versions[-1] + 1) if versions else 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(delivery.schema).parquet(target)


def sf_calls_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the call deliveries under ``root`` into the curated
    latest-version-per-id table for that source and return it."""
    raw = sf_raw(spark, root)
    return merge_into_curated(spark, raw, output_path(spark, "tables", "sf_calls_curated", source_tag(root)), "id", LATEST_ORDER)


def sf_monthly_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """San Francisco's monthly figures as they stood after each load month, to
    tell when a month's figures can be trusted.

    A record counts for its latest version loaded so far. So each version adds
    its figures to its alarm month when it is loaded and takes away those of the
    version before it; the figures after a load month are running sums of these
    changes. Only one row per pair of months is carried on."""
    raw = sf_raw(spark, root)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("data_loaded_at") / 86400).cast("int"))
    dated = raw.select("id", "data_loaded_at", "close_dttm", "alarm_dttm", "arrival_dttm", F.trunc(utc_day, "month").alias("load_month"))
    last = F.max(F.struct("data_loaded_at", "close_dttm", "alarm_dttm", "arrival_dttm")).alias("last")
    versions = with_times(dated.groupBy("id", "load_month").agg(last).select("id", "load_month", "last.*"), SAN_FRANCISCO)
    timed = (F.col("response_s") > 0) & (F.col("handling_s") > 0)
    state = F.struct(F.trunc(F.to_date("alarm_ts"), "month").alias("alarm_month"), F.lit(1).alias("incidents"),
                     *[F.when(timed, c).otherwise(0).cast("bigint").alias(name) for name, c in
                       (("timed", F.lit(1)), ("response", F.col("response_s")), ("handling", F.col("handling_s")))])
    by_id = Window.partitionBy("id").orderBy("load_month")
    versions = versions.select("load_month", state.alias("now"), F.lag(state).over(by_id).alias("before"))
    sums = ("incidents", "timed", "response", "handling")
    added = versions.select("load_month", "now.*")
    removed = versions.where("before is not null").select("load_month", "before.alarm_month", *[(-F.col(f"before.{c}")).alias(c) for c in sums])
    changes = checkpointed(added.union(removed).where("alarm_month is not null").groupBy("alarm_month", "load_month").agg(*[F.sum(c).alias(c) for c in sums]))
    months = raw.select(F.trunc(utc_day, "month").alias("load_month")).distinct()
    started = changes.groupBy("alarm_month").agg(F.min("load_month").alias("first"))
    every = started.join(F.broadcast(months), F.col("load_month") >= F.col("first")).select("alarm_month", "load_month")
    so_far = Window.partitionBy("alarm_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    figures = every.join(changes, ["alarm_month", "load_month"], "left").select("alarm_month", "load_month", *[F.sum(c).over(so_far).alias(c) for c in sums])
    final = F.last("incidents").over(Window.partitionBy("alarm_month").orderBy("load_month").rowsBetween(0, Window.unboundedFollowing))
    return figures.withColumn("final", final).where("incidents > 0").select(
        "alarm_month", "load_month", "incidents", F.try_divide("response", "timed").alias("mean_response_s"),
        F.try_divide("handling", "timed").alias("mean_handling_s"), F.try_divide("incidents", "final").alias("completeness"))
