"""Road traffic counts: yearly totals, validated loads and coverage reports.

A count is identified by (request_id, segment_id, direction, yr, m, d, hh,
mm); the table guarantees that rows equal in those columns are copies, so
exact repeats are removed by de-duplicating on that identity over only the
columns a report needs, which keeps the long WKT geometry text out of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import canonical_borough
from sirenstat.operators.aggregates import group_sum
from sirenstat.operators.filters import year_range_filter
from sirenstat.plans.reports import publish_csv, publish_parquet
from sirenstat.sources.tables import read_raw

COUNT_IDENTITY = ["request_id", "segment_id", "direction", "yr", "m", "d", "hh", "mm"]
INTERVALS_PER_DAY = 96


def traffic_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "ny_traffic_counts")


def distinct_counts(raw: DataFrame, *extra: str) -> DataFrame:
    """One row per count identity, with the ``extra`` columns."""
    return raw.select(*COUNT_IDENTITY, *extra).dropDuplicates(COUNT_IDENTITY)


def interval_start(yr="yr", m="m", d="d", hh="hh", mm="mm") -> Column:
    """Wall-clock start of a 15-minute interval; NULL unless the fields form
    a real date and time with minutes on a quarter hour."""
    ts = F.expr(f"try_make_timestamp_ntz({yr}, {m}, {d}, {hh}, {mm}, 0)")
    return F.when(F.col(mm).isin(0, 15, 30, 45), ts)


def count_day(yr="yr", m="m", d="d") -> Column:
    """Calendar date of a count (NULL for an impossible date)."""
    return F.to_date(F.expr(f"try_make_timestamp_ntz({yr}, {m}, {d}, 0, 0, 0)"))


def borough_year_traffic(spark: SparkSession, root: str, first: int = profiles.FIRST_YEAR,
                         last: int = profiles.LAST_YEAR) -> DataFrame:
    """Total volume per raw borough text and year, as delivered: repeats are
    summed as often as they occur, and case variants and NULL are groups."""
    df = year_range_filter(traffic_raw(spark, root), "yr", first, last)
    df = df.select(F.col("boro").alias("borough"), F.col("yr").alias("year"), "vol")
    return group_sum(df, ["borough", "year"], "vol", "traffic_volume")


def ny_borough_year_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic volume per borough and year 2013-2023, written as the
    ``borough_year_traffic`` CSV report."""
    return publish_csv(spark, root, borough_year_traffic(spark, root), "borough_year_traffic")


CLEAN = "clean"


def checked_counts(raw: DataFrame, *extra: str) -> DataFrame:
    """Distinct counts, with ``extra`` columns, their interval start and
    ``status``: 'clean', or why the count is set aside. That is for a NULL or
    negative volume, or time fields that do not form a real date and
    quarter-hour time."""
    df = distinct_counts(raw, "boro", "vol", *extra).withColumn("interval_start", interval_start())
    return df.withColumn("status", F.when(F.col("vol").isNull(), "missing_volume").when(F.col("vol") < 0, "negative_volume")
                         .when(F.col("interval_start").isNull(), "invalid_time").otherwise(CLEAN))


def clean_counts(checked: DataFrame, *extra: str) -> DataFrame:
    """The clean rows of ``checked_counts``, with the canonical borough."""
    return checked.where(F.col("status") == CLEAN).select(
        "request_id", "segment_id", "direction", "interval_start", canonical_borough("boro").alias("borough"), "vol", *extra)


def traffic_counts_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Validated traffic load: reads the counts once and writes one table
    partitioned by ``status``, the faulty ones beside the clean ones. Returns
    the clean counts."""
    checked = checked_counts(traffic_raw(spark, root))
    return clean_counts(publish_parquet(spark, root, checked, "traffic_counts_checked", partition_by=["status"]))


def _normalised(raw: DataFrame) -> DataFrame:
    """Distinct counts with a volume and a canonical, non-null borough."""
    df = distinct_counts(raw, "boro", "vol").filter(F.col("vol").isNotNull())
    return df.withColumn("borough", canonical_borough("boro")).filter(F.col("borough").isNotNull())


def segment_daily_volume(raw: DataFrame) -> DataFrame:
    df = distinct_counts(raw, "vol").filter(F.col("vol").isNotNull())
    out = df.groupBy("segment_id", "direction", count_day().alias("day")).agg(
        F.sum("vol").alias("volume"),
        F.count_distinct(F.col("hh") * 100 + F.col("mm")).alias("intervals"),
    )
    return out.withColumn("complete", F.col("intervals") == INTERVALS_PER_DAY)


def traffic_segment_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per segment and direction and how many of the day's 96
    quarter hours were counted."""
    return segment_daily_volume(traffic_raw(spark, root))


def traffic_borough_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per borough and year, the hour with the highest mean volume per
    15-minute interval (smallest hour on ties)."""
    df = _normalised(traffic_raw(spark, root))
    hourly = df.groupBy("borough", "yr", "hh").agg(
        F.avg("vol").alias("avg_vol"), F.count(F.lit(1)).alias("n")
    )
    best = F.max(F.struct(F.col("avg_vol"), (-F.col("hh")).alias("neg_hh")))
    out = hourly.groupBy("borough", F.col("yr").alias("year")).agg(
        best.alias("best"), F.sum("n").alias("rows")
    )
    return out.select(
        "borough", "year", (-F.col("best.neg_hh")).cast("int").alias("peak_hour"),
        F.col("best.avg_vol").alias("peak_avg_vol"), "rows",
    )


def traffic_borough_month_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume per borough with distinct segments and studies."""
    df = _normalised(traffic_raw(spark, root))
    return df.groupBy("borough", F.col("yr").alias("year"), F.col("m").alias("month")).agg(
        F.sum("vol").alias("volume"),
        F.count_distinct("segment_id").alias("segments"),
        F.count_distinct("request_id").alias("studies"),
    )


def traffic_incomplete_study_days(spark: SparkSession, root: str) -> DataFrame:
    """Study days lacking some of the 96 quarter hours (a NULL volume still
    counts as a present interval, and is reported)."""
    df = distinct_counts(traffic_raw(spark, root), "vol")
    slot = F.col("hh") * 100 + F.col("mm")
    out = df.groupBy("request_id", count_day().alias("day")).agg(
        F.count_distinct(slot).alias("intervals"),
        F.count_distinct(F.when(F.col("vol").isNull(), slot)).alias("null_volumes"),
    )
    return out.filter(F.col("intervals") < INTERVALS_PER_DAY).select(
        "request_id", "day", "intervals",
        (F.lit(INTERVALS_PER_DAY) - F.col("intervals")).alias("missing"), "null_volumes",
    )


def traffic_segment_top_volume(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` segments with the largest mean daily volume over complete
    counted days (directions summed per day); ties by segment id."""
    daily = segment_daily_volume(traffic_raw(spark, root)).filter("complete")
    per_day = daily.groupBy("segment_id", "day").agg(F.sum("volume").alias("volume"))
    seg = per_day.groupBy("segment_id").agg(
        F.avg("volume").alias("avg_daily_volume"), F.count(F.lit(1)).alias("days")
    )
    top = seg.orderBy(F.col("avg_daily_volume").desc(), F.col("segment_id").asc()).limit(n)
    w = Window.orderBy(F.col("avg_daily_volume").desc(), F.col("segment_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "segment_id", "avg_daily_volume", "days")
