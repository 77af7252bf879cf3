"""Data quality: typed loads, validation and quarantine, parse audits,
profiles, duplicate keys, ZIP normalisation and clock-change effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import classify_alarm, normalize_zip, parse_wallclock, zoned_seconds_between
from sirenstat.operators.dedup import duplicate_key_report
from sirenstat.operators.profiling import column_profile
from sirenstat.plans.incidents import (
    NY_TYPED_COLUMNS,
    ny_raw,
    ny_typed,
    ny_typed_from_times,
    sf_raw,
    sf_typed,
    with_times,
)
from sirenstat.plans.reports import publish_parquet
from sirenstat.profiles import NEW_YORK
from sirenstat.sources.tables import RAW_SCHEMAS, read_raw

# Logs and lists that the cities deliver anew; positions and areas are fixed.
DELIVERED_TABLES = ("ny_fire_incidents", "sf_fire_calls", "ny_traffic_counts", "ny_firehouses", "sf_fire_stations")


def ny_validation_rules() -> list[tuple[str, Column, Column]]:
    """(rule, failed, offending raw text) for each New York validation rule:
    missing_key, bad_alarm_time, bad_arrival_time, bad_close_time,
    unknown_borough, unknown_alarm_level. Expects the parsed time columns of
    ``with_times``."""
    arrival, close = F.col("arrival_date_time"), F.col("last_unit_cleared_date_time")
    return [
        ("missing_key", F.col("im_incident_key").isNull(), F.lit(None).cast("string")),
        ("bad_alarm_time", F.col("alarm_ts").isNull(), F.col("incident_date_time")),
        ("bad_arrival_time", arrival.isNotNull() & F.col("arrival_ts").isNull(), arrival),
        ("bad_close_time", close.isNotNull() & F.col("close_ts").isNull(), close),
        ("unknown_borough",
         ~F.coalesce(F.col("borough_desc").isin(*profiles.NY_BOROUGH_LABELS), F.lit(False)),
         F.col("borough_desc")),
        ("unknown_alarm_level",
         ~F.coalesce(F.col("highest_level_desc").isin(*profiles.RECOGNISED_ALARM_LABELS), F.lit(False)),
         F.col("highest_level_desc")),
    ]


def checked_rows(raw: DataFrame) -> DataFrame:
    """Every raw row once, typed, with its failed rules and their offending
    texts in ``failures`` (empty if it passes). Times are parsed once; each
    rule is a plain boolean column, so validation stays in generated code."""
    failures = F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(name).alias("rule"), value.alias("raw_value")))
        for name, failed, value in ny_validation_rules()
    ]))
    typed = ny_typed_from_times(with_times(raw, NEW_YORK).withColumn("failures", failures), extra=["failures"])
    return typed.select(*NY_TYPED_COLUMNS, "failures")


def validated_rows(raw: DataFrame) -> DataFrame:
    """Every raw row routed by validation, in one frame: a passing row once
    with ``status`` 'clean', a failing row once per failed rule with
    ``status`` 'quarantine', ``rule`` and the offending ``raw_value``; all
    rows carry the typed columns."""
    exploded = checked_rows(raw).select(*NY_TYPED_COLUMNS, F.explode_outer("failures").alias("__f"))
    return exploded.select(
        *NY_TYPED_COLUMNS,
        F.when(F.col("__f").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
        F.col("__f.rule").alias("rule"), F.col("__f.raw_value").alias("raw_value"),
    )


def ny_incident_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw New York rows in one pass and write them as one table
    partitioned by ``status``: the clean typed rows under ``status=clean``,
    one row per failed rule under ``status=quarantine``. Returns the
    quarantine rows."""
    table = publish_parquet(spark, root, validated_rows(ny_raw(spark, root)), "ny_incidents_validated",
                            partition_by=["status"])
    return table.filter(F.col("status") == "quarantine").select(
        F.col("incident_id").alias("im_incident_key"), "rule", "raw_value"
    )


def ny_incident_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed canonical New York table, one row per raw row; written as a
    table partitioned by alarm year and clustered by alarm time."""
    raw = read_raw(spark, root, "ny_fire_incidents", RAW_SCHEMAS["ny_fire_incidents"])
    return publish_parquet(spark, root, ny_typed(raw), "ny_incidents_typed", partition_by=["year"],
                           cluster_by=["year", "alarm_ts", "incident_id"])


def sf_incident_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed canonical San Francisco table, one row per raw row; written as a
    table partitioned by alarm year and clustered by alarm time."""
    raw = read_raw(spark, root, "sf_fire_calls", RAW_SCHEMAS["sf_fire_calls"])
    return publish_parquet(spark, root, sf_typed(raw), "sf_incidents_typed", partition_by=["year"],
                           cluster_by=["year", "alarm_ts", "id"])


def ny_data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per alarm year (NULL for an unparseable alarm): rows and how many have
    each fault, and how many are usable."""
    df = with_times(ny_raw(spark, root), NEW_YORK)
    faults = {
        "missing_key": F.col("im_incident_key").isNull(),
        "bad_borough": ~F.coalesce(F.col("borough_desc").isin(*profiles.NY_BOROUGH_LABELS), F.lit(False)),
        "bad_arrival": F.col("arrival_ts").isNull(),
        "bad_close": F.col("close_ts").isNull(),
        "negative_response": F.coalesce(F.col("response_s") < 0, F.lit(False)),
    }
    any_fault = faults["missing_key"]
    for f in list(faults.values())[1:]:
        any_fault = any_fault | f
    usable = ~any_fault & F.col("highest_level_desc").isNotNull() & F.col("incident_type_desc").isNotNull()
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(c).alias(n) for n, c in faults.items()],
        F.count_if(usable).alias("usable"),
    )


def ny_timestamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per time column: missing, parsed and failed values, and the number of
    distinct failing texts."""
    df = with_times(ny_raw(spark, root), NEW_YORK)
    parsed = {"incident_date_time": "alarm_ts", "arrival_date_time": "arrival_ts",
              "last_unit_cleared_date_time": "close_ts"}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.col(ts).isNotNull().alias("ok"))
        for c, ts in parsed.items()
    ])))
    failed = F.col("text").isNotNull() & ~F.col("ok")
    return long.groupBy("column_name").agg(
        F.count_if(F.col("text").isNull()).alias("missing"),
        F.count_if(F.col("ok")).alias("parsed"),
        F.count_if(failed).alias("failed"),
        F.count_distinct(F.when(failed, F.col("text"))).alias("distinct_failed"),
    )


def alarm_level_classification(spark: SparkSession, root: str) -> DataFrame:
    """Every raw alarm-level label with its severity group and row count."""
    return ny_raw(spark, root).groupBy("highest_level_desc").agg(F.count(F.lit(1)).alias("rows")).select(
        "highest_level_desc", classify_alarm("highest_level_desc").alias("alarm_group"), "rows"
    )


def zip_code_normalization_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ZIP text form of both incident logs, its five-digit
    normalisation, and row counts (each side pre-aggregated before the union)."""
    ny = ny_raw(spark, root).groupBy(F.col("zip_code").alias("raw_zip")).agg(F.count(F.lit(1)).alias("rows"))
    sf = sf_raw(spark, root).groupBy(F.col("zipcode").alias("raw_zip")).agg(F.count(F.lit(1)).alias("rows"))
    both = ny.withColumn("source", F.lit("ny")).unionByName(sf.withColumn("source", F.lit("sf")))
    norm = normalize_zip("raw_zip")
    return both.select(
        "source", "raw_zip", norm.alias("normalized"),
        F.coalesce(norm == F.lit("99999"), F.lit(False)).alias("placeholder"),
        (~F.col("raw_zip").eqNullSafe(norm)).alias("changed"),
        "rows",
    )


def ny_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Incident keys delivered more than once: exact re-deliveries versus
    conflicting versions, with the columns that differ."""
    return duplicate_key_report(ny_raw(spark, root), "im_incident_key")


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, position, type and non-null count of every raw column beside
    its table's row count."""
    frames = [column_profile(read_raw(spark, root, name), name) for name in DELIVERED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ny_dst_affected_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents whose wall-clock response differs from the true elapsed time
    in New York because a clock change fell between alarm and arrival."""
    df = with_times(ny_raw(spark, root), NEW_YORK).filter(
        F.col("alarm_ts").isNotNull() & F.col("arrival_ts").isNotNull()
    )
    zoned = zoned_seconds_between("alarm_ts", "arrival_ts", profiles.NEW_YORK_ZONE)
    return df.select(
        "im_incident_key", "incident_date_time", "arrival_date_time",
        F.col("response_s").alias("wall_response_s"), zoned.alias("zoned_response_s"),
    ).filter(F.col("wall_response_s") != F.col("zoned_response_s"))


def ny_alarm_level_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How the alarm level of corrected New York incidents changed from each
    version to the next.

    The versions of a key are its distinct pairs of close time and label, in
    that order, NULL first, so exact repeats change nothing."""
    versions = ny_raw(spark, root).where("im_incident_key is not null").select(
        "im_incident_key", parse_wallclock(NEW_YORK.close, NEW_YORK.time_pattern).alias("close_ts"), "highest_level_desc").distinct()
    order = Window.partitionBy("im_incident_key").orderBy(F.col("close_ts").asc_nulls_first(), F.col("highest_level_desc").asc_nulls_first())
    steps = versions.select("im_incident_key", F.lag(F.struct("highest_level_desc")).over(order).alias("before"),
                            (F.row_number().over(order) - 1).alias("step"), F.col("highest_level_desc").alias("to_level")).where("step > 0")
    steps = steps.select("im_incident_key", "step", F.col("before.highest_level_desc").alias("from_level"), "to_level")
    steps = steps.withColumns({"from_group": classify_alarm("from_level"), "to_group": classify_alarm("to_level")})
    severity = F.array(*[F.lit(name) for name, _ in profiles.ALARM_GROUPS])
    before, after = (F.array_position(severity, F.col(c)) for c in ("from_group", "to_group"))
    change = (F.when((before == 0) | (after == 0), "unknown").when(after > before, "raised").when(after < before, "lowered").otherwise("same"))
    return steps.withColumn("change", change)
