"""New York borough study: response time per borough, year and severity,
set beside firehouse counts and road traffic volume.

All reports here share one population (``incidents.ny_clean``): valid
borough, complete record, alarm year 2013-2023, response inside the global
Tukey fences. Reports that only aggregate response build it as a
checkpointed (keys x response value) cube, so the raw incidents are read
once; the fences then come from the cube's value histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import is_critical_alarm, parse_wallclock, strip_code_prefix
from sirenstat.operators.aggregates import mean_stddev, pivot_stats, station_counts
from sirenstat.operators.cubes import (
    cube_fences,
    cube_quantile,
    moment_sums,
    moments_mean_stddev,
    trim_cube,
    value_cube,
    weighted_mean_stddev,
)
from sirenstat.operators.filters import allowlist_filter
from sirenstat.operators.joins import left_enrich, period_enrich
from sirenstat.operators.outliers import iqr_filter, iterative_trim, within_fences
from sirenstat.operators.ranking import top_k_per_group
from sirenstat.plans.incidents import ny_pretrim, ny_raw
from sirenstat.plans.reports import publish_csv, publish_parquet
from sirenstat.plans.traffic import borough_year_traffic
from sirenstat.sources.tables import read_raw
from sirenstat.sources.storage import checkpointed

SEVERITY_COLUMNS = (
    (profiles.INITIAL_ALARM, "initial"),
    (profiles.STANDARD_ALARM, "standard"),
    (profiles.CRITICAL_ALARM, "critical"),
)


# ---------------------------------------------------------------- builders
def clean_cube(raw: DataFrame, keys) -> DataFrame:
    """The borough study's clean population as a (keys..., response_s, n)
    cube: pre-trim rows collapsed in one pass and checkpointed (the cube is
    bounded by keys x distinct response values, so it is small at any
    volume), then trimmed by the global fences of all pre-trim responses.
    The raw incidents are scanned once; the fences and the statistics both
    read the checkpointed cube."""
    cube = checkpointed(value_cube(ny_pretrim(raw), keys, "response_s"))
    return trim_cube(cube, "response_s", profiles.TUKEY_K)


def borough_response_stats_from_cube(cube: DataFrame, firehouses: DataFrame) -> DataFrame:
    """``borough_response_stats`` from a (borough, response_s, n) clean cube."""
    stats = cube.groupBy("borough").agg(*weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"))
    stations = station_counts(firehouses, "borough", out_key="station_borough")
    return left_enrich(stats, stations, "borough", "station_borough").select(
        "borough", "mean_response_s", "stddev_response_s", "station_count"
    )


def severity_stats_from_cube(cube: DataFrame, keys) -> DataFrame:
    """Per ``keys``, mean and deviation of response for the three severity
    groups, from a (keys..., alarm_group, response_s, n) clean cube."""
    aggs = []
    for group, prefix in SEVERITY_COLUMNS:
        aggs += weighted_mean_stddev("response_s", f"{prefix}_mean_s", f"{prefix}_stddev_s",
                                     where=F.col("alarm_group") == F.lit(group))
    return cube.groupBy(*keys).agg(*aggs)


def borough_response_stats(clean: DataFrame, firehouses: DataFrame) -> DataFrame:
    """Mean and sample deviation of response per borough beside the number of
    firehouse rows listed under exactly that borough name (NULL if none)."""
    stats = clean.groupBy("borough").agg(*mean_stddev("response_s", "mean_response_s", "stddev_response_s"))
    stations = station_counts(firehouses, "borough", out_key="station_borough")
    return left_enrich(stats, stations, "borough", "station_borough").select(
        "borough", "mean_response_s", "stddev_response_s", "station_count"
    )


def yearly_alarm_trend(clean: DataFrame) -> DataFrame:
    """Per year, mean and deviation of response for the three severity groups."""
    return pivot_stats(clean, ["year"], "alarm_group", SEVERITY_COLUMNS, "response_s")


def borough_year_alarm_traffic(clean: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per borough and year, severity statistics beside that borough-year's
    traffic total (matched on the raw traffic borough text)."""
    stats = pivot_stats(clean, ["borough", "year"], "alarm_group", SEVERITY_COLUMNS, "response_s")
    return period_enrich(stats, traffic, ["borough", "year"])


# ---------------------------------------------------------------- reports
def ny_borough_response_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: how fast each borough is served, and with how many firehouses.

    Computed from the clean (borough, response) cube, so the raw incidents
    are scanned once. Written as the ``borough_response`` CSV report."""
    cube = clean_cube(ny_raw(spark, root), ["borough"])
    result = borough_response_stats_from_cube(cube, read_raw(spark, root, "ny_firehouses"))
    return publish_csv(spark, root, result, "borough_response", order_by=["borough"])


def ny_yearly_alarm_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per year, response for initial, standard and critical alarms; a year
    with only unclassified alarms still gets a row of NULLs."""
    result = severity_stats_from_cube(clean_cube(ny_raw(spark, root), ["year", "alarm_group"]), ["year"])
    return publish_csv(spark, root, result, "yearly_alarm_trend", order_by=["year"])


def ny_borough_year_alarm_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Severity statistics per borough and year beside the year's traffic;
    stored partitioned by year so year filters prune folders."""
    cube = clean_cube(ny_raw(spark, root), ["borough", "year", "alarm_group"])
    result = period_enrich(severity_stats_from_cube(cube, ["borough", "year"]), borough_year_traffic(spark, root),
                           ["borough", "year"])
    return publish_parquet(spark, root, result, "borough_year_alarm_traffic", partition_by=["year"])


def ny_borough_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the borough study end to end and return how many rows each
    written report folder holds.

    The raw incident file is scanned and parsed once: the pre-trim rows are
    collapsed into a (borough, year, alarm group, response) cube, which is
    checkpointed to the shared folder (small, and safe from executor loss);
    the fences, the trim and both incident reports read that cube. The
    firehouse and traffic files are read once each. The borough, traffic
    and yearly-trend reports are written as CSV folders, replacing earlier
    output."""
    keys = ["borough", "year", "alarm_group"]
    cube = trim_cube(checkpointed(value_cube(ny_pretrim(ny_raw(spark, root)), keys, "response_s")),
                     "response_s", profiles.TUKEY_K)
    firehouses = read_raw(spark, root, "ny_firehouses")
    written = {
        "borough_response": publish_csv(spark, root, borough_response_stats_from_cube(cube, firehouses),
                                        "borough_response"),
        "borough_year_traffic": publish_csv(spark, root, borough_year_traffic(spark, root), "borough_year_traffic"),
        "yearly_alarm_trend": publish_csv(spark, root, severity_stats_from_cube(cube, ["year"]), "yearly_alarm_trend"),
    }
    counts = [df.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ny_response_fences(spark: SparkSession, root: str) -> DataFrame:
    """The exact quartiles and Tukey fences of the borough study's trim,
    with the number of responses kept."""
    counts = checkpointed(value_cube(ny_pretrim(ny_raw(spark, root)), [], "response_s"))
    fences = cube_fences(counts, "response_s", profiles.TUKEY_K)
    kept = within_fences(counts, "response_s", fences).select(F.sum("n")).scalar()
    return fences.select(
        "n", "q1", "q3", "iqr", "lower", "upper", F.coalesce(kept, F.lit(0)).cast("bigint").alias("kept")
    )


def ny_borough_alarm_stats(spark: SparkSession, root: str) -> DataFrame:
    """Response per borough and severity group, unclassified included."""
    cube = clean_cube(ny_raw(spark, root), ["borough", "alarm_group"])
    return cube.groupBy("borough", "alarm_group").agg(
        F.sum("n").alias("incidents"),
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
    )


def ny_borough_total_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Handling and total (alarm to last unit cleared) time per borough over
    rows whose close time parses; one raw scan through a response cube
    whose cells carry handling and total moment sums."""
    cube = value_cube(ny_pretrim(ny_raw(spark, root)), ["borough"], "response_s",
                      [*moment_sums("handling_s", "h"), *moment_sums("total_s", "t")])
    cube = trim_cube(checkpointed(cube), "response_s", profiles.TUKEY_K)
    return cube.groupBy("borough").agg(
        F.sum("n").alias("incidents"),
        F.sum("h_n").alias("closed"),
        *moments_mean_stddev("h", "mean_handling_s", "stddev_handling_s"),
        *moments_mean_stddev("t", "mean_total_s", "stddev_total_s"),
    )


def ny_alarm_group_handling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Handling time per severity group and year, over closed incidents; one
    raw scan through a response cube carrying handling moment sums and
    maxima."""
    cube = value_cube(ny_pretrim(ny_raw(spark, root)), ["alarm_group", "year"], "response_s",
                      [*moment_sums("handling_s", "h"), F.max("handling_s").alias("h_max")])
    cube = trim_cube(checkpointed(cube), "response_s", profiles.TUKEY_K)
    out = cube.groupBy("alarm_group", "year").agg(
        F.sum("h_n").alias("incidents"),
        *moments_mean_stddev("h", "mean_handling_s", "stddev_handling_s"),
        F.max("h_max").alias("max_handling_s"),
    )
    return out.filter(F.col("incidents") > 0)


def ny_borough_monthly_response(spark: SparkSession, root: str) -> DataFrame:
    """Monthly response series per borough (months without incidents absent)."""
    pre = ny_pretrim(ny_raw(spark, root)).withColumn("month", F.trunc(F.to_date("alarm_ts"), "month"))
    cube = trim_cube(checkpointed(value_cube(pre, ["borough", "month"], "response_s")), "response_s",
                     profiles.TUKEY_K)
    return cube.groupBy("borough", "month").agg(
        F.sum("n").alias("incidents"),
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
    )


def ny_hourly_response_profile(spark: SparkSession, root: str) -> DataFrame:
    """Response by hour of day and borough, with the exact median."""
    pre = ny_pretrim(ny_raw(spark, root)).withColumn("hour", F.hour("alarm_ts"))
    cube = trim_cube(checkpointed(value_cube(pre, ["borough", "hour"], "response_s")), "response_s",
                     profiles.TUKEY_K)
    stats = cube.groupBy("borough", "hour").agg(
        F.sum("n").alias("incidents"),
        (F.sum(F.col("n") * F.col("response_s")) / F.sum("n")).alias("mean_response_s"),
    )
    median = cube_quantile(cube, ["borough", "hour"], "response_s", 0.5, "p50_s")
    return stats.join(median, ["borough", "hour"]).select(
        "borough", "hour", "incidents", "mean_response_s", F.col("p50_s").cast("bigint")
    )


def ny_borough_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of mean response per borough, against the
    calendar year before (NULL when that year has no rows)."""
    cube = clean_cube(ny_raw(spark, root), ["borough", "year"])
    yearly = cube.groupBy("borough", "year").agg(
        (F.sum(F.col("n") * F.col("response_s")) / F.sum("n")).alias("mean_response_s")
    )
    prev = yearly.select(
        "borough", (F.col("year") + 1).alias("year"), F.col("mean_response_s").alias("prev_mean_s")
    )
    out = yearly.join(prev, ["borough", "year"], "left")
    change = F.col("mean_response_s") - F.col("prev_mean_s")
    return out.select(
        "borough", "year", "mean_response_s", "prev_mean_s", change.alias("change_s"),
        F.when(F.col("prev_mean_s") != 0, F.lit(100.0) * change / F.col("prev_mean_s")).alias("change_pct"),
    )


def ny_borough_rolling_28d(spark: SparkSession, root: str) -> DataFrame:
    """Daily 28-day rolling mean response per borough, row-weighted.

    The pre-trim rows are collapsed once into a (borough, day, response)
    cube and checkpointed, so the raw incidents are read once; after the
    trim each borough-day becomes one (count, sum) row, and the window runs
    over at most one row per calendar day, whatever the volume."""
    pre = ny_pretrim(ny_raw(spark, root)).withColumn("day", F.to_date("alarm_ts"))
    cube = trim_cube(checkpointed(value_cube(pre, ["borough", "day"], "response_s")), "response_s",
                     profiles.TUKEY_K)
    daily = cube.groupBy("borough", "day").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("response_s")).alias("total")
    )
    w = Window.partitionBy("borough").orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    n = F.sum("n").over(w)
    return daily.select(
        "borough", "day", n.alias("window_incidents"), (F.sum("total").over(w) / n).alias("rolling_mean_s")
    )


def ny_critical_alarm_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of incidents per borough and year that reached a critical alarm.
    Population: valid borough and a parseable alarm in the study years (no
    completeness check, no trim)."""
    raw = allowlist_filter(ny_raw(spark, root), "borough_desc", profiles.NY_BOROUGH_LABELS)
    df = raw.select(
        strip_code_prefix("borough_desc").alias("borough"),
        F.year(parse_wallclock("incident_date_time", profiles.NY_TIME_PATTERN)).alias("year"),
        is_critical_alarm("highest_level_desc").alias("critical"),
    ).filter(F.col("year").between(profiles.FIRST_YEAR, profiles.LAST_YEAR))
    out = df.groupBy("borough", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("critical").alias("critical")
    )
    return out.withColumn("critical_share", F.col("critical") / F.col("incidents"))


def ny_borough_year_response_vs_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per borough and year: incidents and response beside the year's traffic
    volume, and responses per million counted vehicles."""
    cube = clean_cube(ny_raw(spark, root), ["borough", "year"])
    stats = cube.groupBy("borough", "year").agg(
        F.sum("n").alias("incidents"),
        *weighted_mean_stddev("response_s", "mean_response_s", "stddev_response_s"),
    )
    out = period_enrich(stats, borough_year_traffic(spark, root), ["borough", "year"])
    tv = F.col("traffic_volume")
    return out.withColumn(
        "responses_per_million_vehicles",
        F.when(tv != 0, F.col("incidents") * F.lit(1e6) / tv),
    )


def borough_traffic_response_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per borough, Pearson correlation across years of yearly traffic volume
    and yearly mean response (NULL with fewer than three paired years or a
    constant side)."""
    cube = clean_cube(ny_raw(spark, root), ["borough", "year"])
    yearly = cube.groupBy("borough", "year").agg(
        (F.sum(F.col("n") * F.col("response_s")) / F.sum("n")).alias("mean_response_s")
    )
    traffic = borough_year_traffic(spark, root).filter(F.col("traffic_volume").isNotNull())
    paired = yearly.join(traffic, ["borough", "year"], "left").withColumn(
        "paired", F.col("traffic_volume").isNotNull()
    )
    x = F.when(F.col("paired"), F.col("traffic_volume").cast("double"))
    y = F.when(F.col("paired"), F.col("mean_response_s"))
    out = paired.groupBy("borough").agg(
        F.count_if("paired").alias("years"),
        F.corr(x, y).alias("r"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    ok = (F.col("years") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return out.select("borough", "years", F.when(ok, F.col("r")).alias("pearson_r"))


def iterative_iqr_trim_fixpoint(spark: SparkSession, root: str, max_rounds: int = 50) -> DataFrame:
    """Repeat the global Tukey trim of the borough study's pre-trim
    responses until a round removes nothing (or ``max_rounds``), reporting
    each round's quartiles, fences and rows in and out."""
    return iterative_trim(ny_pretrim(ny_raw(spark, root)), "response_s", profiles.TUKEY_K, max_rounds)


def stratified_incident_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                               seed: int = 17) -> DataFrame:
    """Exactly round_half_up(fraction * r) rows drawn uniformly without
    replacement from each borough of the clean population (r rows).

    Each row gets an independent uniform key; a row is drawn when its key
    ranks within the borough's quota. The quota rank is found from a
    per-borough histogram of keys bucketed to 1/4096, so no window ever
    spans a whole borough: only the one boundary bucket per borough is
    ranked row by row."""
    pre = ny_pretrim(ny_raw(spark, root)).select(
        F.col("im_incident_key"), "borough", F.col("highest_level_desc").alias("alarm_level"), "response_s"
    ).withColumn("u", F.rand(seed)).withColumn("bucket", F.floor(F.col("u") * 4096).cast("int"))
    # one raw scan: the narrow pre-trim rows are checkpointed with their
    # random keys frozen, and the trim reads that copy
    clean = iqr_filter(checkpointed(pre), "response_s", profiles.TUKEY_K)
    hist = clean.groupBy("borough", "bucket").agg(F.count(F.lit(1)).alias("c"))
    totals = hist.groupBy("borough").agg(F.sum("c").alias("r"))
    w = Window.partitionBy("borough").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    quota = F.floor(F.col("r") * F.lit(fraction) + F.lit(0.5)).cast("bigint")
    cum = hist.join(totals, "borough").select(
        "borough", "bucket", "c", quota.alias("quota"), F.sum("c").over(w).alias("cum")
    ).withColumn("before", F.col("cum") - F.col("c"))
    plan = cum.select(
        "borough", "bucket",
        F.when(F.col("cum") <= F.col("quota"), F.lit("all"))
        .when(F.col("before") < F.col("quota"), F.lit("part")).alias("take"),
        (F.col("quota") - F.col("before")).alias("need"),
    ).filter(F.col("take").isNotNull())
    picked = clean.join(plan, ["borough", "bucket"])
    full = picked.filter(F.col("take") == "all")
    wb = Window.partitionBy("borough", "bucket").orderBy("u", "im_incident_key", "response_s")
    part = picked.filter(F.col("take") == "part").withColumn("rn", F.row_number().over(wb)).filter(
        F.col("rn") <= F.col("need")
    )
    cols = ["im_incident_key", "borough", "alarm_level", "response_s"]
    return full.select(*cols).unionByName(part.select(*cols))


def ny_incident_type_mix(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent incident types per borough and their share of
    the borough's rows (ties by type text, NULL type last)."""
    df = allowlist_filter(ny_raw(spark, root), "borough_desc", profiles.NY_BOROUGH_LABELS)
    counts = df.groupBy(strip_code_prefix("borough_desc").alias("borough"),
                        F.col("incident_type_desc").alias("incident_type")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("borough").agg(F.sum("rows").alias("__total"))
    order = [F.col("rows").desc(), F.col("incident_type").asc_nulls_last()]
    top = top_k_per_group(counts, ["borough"], order, k, spread_by="incident_type")
    return top.join(totals, "borough").select(
        "borough", "rank", "incident_type", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )
