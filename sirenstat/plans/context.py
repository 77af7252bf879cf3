"""What New York response times depend on: how busy the borough's crews and its
streets are, and whether differences between areas are more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import strip_code_prefix
from sirenstat.functions.distributions import f_tail
from sirenstat.operators.cubes import cube_fences, trim_cube, value_cube, weighted_mean_stddev
from sirenstat.operators.filters import allowlist_filter, require_complete
from sirenstat.operators.intervals import with_open_others
from sirenstat.operators.outliers import within_fences
from sirenstat.operators.quantiles import percentile_disc
from sirenstat.operators.regression import fit_cells
from sirenstat.plans.incidents import ny_pretrim, ny_raw, sf_raw, trimmed_cube, with_times
from sirenstat.plans.traffic import checked_counts, clean_counts, traffic_raw
from sirenstat.sources.storage import checkpointed


def ny_response_under_load(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of New York response per borough and number of
    other incidents open there at the alarm.

    All rows of one key and borough are one incident, from the earliest alarm
    and arrival to the latest close, so repeats and corrections count once."""
    rows = allowlist_filter(ny_raw(spark, root), "borough_desc", profiles.NY_BOROUGH_LABELS).where("im_incident_key is not null")
    incidents = with_times(rows, profiles.NEW_YORK).groupBy("im_incident_key", strip_code_prefix("borough_desc").alias("borough")).agg(
        F.min("alarm_ts").alias("alarm_ts"), F.min("arrival_ts").alias("arrival_ts"), F.max("close_ts").alias("close_ts"))
    incidents = require_complete(incidents, ["alarm_ts", "arrival_ts", "close_ts"]).select(
        "borough", "alarm_ts", "close_ts", (F.unix_timestamp("arrival_ts") - F.unix_timestamp("alarm_ts")).alias("response_s"))
    return with_open_others(incidents, ["borough"], "alarm_ts", "close_ts").groupBy("borough", "open_others").agg(
        F.count(F.lit(1)).alias("incidents"), percentile_disc("response_s", 0.5).cast("bigint").alias("p50_response_s"),
        percentile_disc("response_s", 0.9).cast("bigint").alias("p90_response_s"))


def hourly_traffic_ratio(counts: DataFrame) -> DataFrame:
    """Per borough and clock hour, the counted volume relative to what the same
    segments and directions usually carry; no row without a usual volume.

    Counts are added up per segment and hour first, and the usual volume is a
    mean over these sums, so both come from one shuffle of the counts."""
    segment = ["segment_id", "direction"]
    hourly = (counts.where("borough is not null").groupBy("borough", *segment, F.date_trunc("hour", "interval_start").alias("hour"))
              .agg(F.sum("vol").alias("volume"), F.count(F.lit(1)).alias("rows")))
    usual = hourly.groupBy(*segment).agg((F.sum("volume") / F.sum("rows")).alias("usual"))
    ratio = hourly.join(usual, segment).groupBy("borough", "hour").agg(
        F.try_divide(F.sum("volume"), F.sum(F.col("rows") * F.col("usual"))).alias("ratio"))
    return ratio.where("ratio is not null")


def ny_response_by_traffic_level(spark: SparkSession, root: str, light: float = 0.5, heavy: float = 1.5) -> DataFrame:
    """New York response in hours of light, usual and heavy traffic of the same
    borough, over the cleaned, trimmed incidents; hours without counts are a
    level of their own."""
    ratio = hourly_traffic_ratio(clean_counts(checked_counts(traffic_raw(spark, root))))
    level = (F.when(F.col("ratio") < light, "light").when(F.col("ratio") > heavy, "heavy").when(F.col("ratio").isNotNull(), "usual")
             .otherwise("not counted"))
    rows = ny_pretrim(ny_raw(spark, root)).select("borough", F.date_trunc("hour", "alarm_ts").cast("timestamp_ntz").alias("hour"), "response_s")
    rows = rows.join(ratio.withColumn("hour", F.col("hour").cast("timestamp_ntz")), ["borough", "hour"], "left").withColumn("traffic_level", level)
    cube = trim_cube(checkpointed(value_cube(rows, ["borough", "traffic_level"], "response_s")), "response_s", profiles.TUKEY_K)
    return cube.groupBy("borough", "traffic_level").agg(
        F.sum("n").alias("incidents"), *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"))


def variance_between_groups(cube: DataFrame, key: str, more_than: int) -> DataFrame:
    """One-way analysis of variance of ``response_s`` over the groups of a cube
    with more than ``more_than`` rows: one row with the number of groups and
    rows, the F statistic, the explained share and the tail probability."""
    n, v = F.col("n").cast("decimal(20,0)"), F.col("response_s").cast("decimal(18,0)")
    groups = cube.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("n").alias("rows"), F.sum(n * v).cast("decimal(38,0)").alias("total"), F.sum(n * v * v).cast("decimal(38,0)").alias("squares"))
    groups = groups.where(F.col("rows") > more_than)
    # whole numbers, so that equal responses leave exactly nothing within
    spread = F.col("rows").cast("decimal(18,0)") * F.col("squares") - F.col("total") * F.col("total")
    groups = checkpointed(groups.select("rows", (F.col("total").cast("double") / F.col("rows")).alias("mean"),
                                        (spread.cast("double") / F.col("rows")).alias("within")))
    overall = groups.select(F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).scalar()
    sums = groups.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("within").alias("within"),
                      F.sum(F.col("rows") * (F.col("mean") - overall) ** 2).alias("between"))
    tested = (F.col("groups") > 1) & (F.col("within") > 0)
    between_df, within_df = F.col("groups") - 1, F.col("rows") - F.col("groups")
    return (sums.withColumn("f_statistic", F.when(tested, (F.col("between") / between_df) / (F.col("within") / within_df)))
            .select("groups", "rows", "f_statistic", F.when(tested, F.col("between") / (F.col("between") + F.col("within"))).alias("eta_squared"),
                    F.when(tested, f_tail(F.col("f_statistic"), between_df, within_df)).alias("p_value")))


def zip_response_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether mean response differs between each city's ZIPs by more than
    chance, over the trimmed incidents of ZIPs with enough of them."""
    cities = ((profiles.NEW_YORK, ny_raw(spark, root)), (profiles.SAN_FRANCISCO, sf_raw(spark, root)))
    tested = [variance_between_groups(trimmed_cube(with_times(raw, city), [city.zip_code]), city.zip_code, profiles.MIN_ZIP_INCIDENTS)
              .select(F.lit(city.city).alias("city"), F.col("groups").alias("zips"), F.col("rows").alias("incidents"), "f_statistic", "eta_squared", "p_value")
              for city, raw in cities]
    return tested[0].unionByName(tested[1])


FACTORS = ("borough", "alarm_group", "hour")


def ny_response_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which factors slow New York response while the others are held equal:
    least squares over the cleaned, trimmed incidents on borough, alarm group,
    alarm hour and the mean traffic of the incident's street.

    Incidents are first counted per combination of factors, so the fit sees a
    table that stays small however many incidents there are."""
    street = lambda c: F.upper(F.trim(c)).alias("street")
    counts = clean_counts(checked_counts(traffic_raw(spark, root), "street"), "street")
    traffic = counts.groupBy("borough", street("street")).agg(F.avg("vol").alias("traffic"))
    rows = ny_pretrim(ny_raw(spark, root)).select("borough", "alarm_group", F.hour("alarm_ts").alias("hour"), street("street_highway"), "response_s")
    rows = within_fences(rows, "response_s", cube_fences(checkpointed(value_cube(rows, [], "response_s")), "response_s", profiles.TUKEY_K))
    y = F.col("response_s").cast("double")
    streets = rows.groupBy(*FACTORS, "street").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares"))
    cells = streets.join(traffic, ["borough", "street"], "left").select(
        *FACTORS, F.col("traffic").isNotNull().cast("int").alias("counted"), F.coalesce("traffic", F.lit(0.0)).alias("traffic"), "n", "total", "squares")
    return fit_cells(cells, FACTORS, ("counted", "traffic"))
