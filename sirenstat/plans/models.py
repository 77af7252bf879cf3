"""Learned models over the incident tables (Spark ML pipelines).

* ``response_time_model``     - regression of response time, trained on
  2013-2021 and scored on 2022-2023;
* ``critical_alarm_classifier`` - probability that an incident escalates to
  a critical alarm, from what is known at alarm time;
* ``sf_station_site_clusters``  - k-means of San Francisco incident
  positions, a first cut at where stations would shorten response;
* ``borough_incident_forecast`` - next year's monthly incidents and mean
  response per borough from a linear trend and monthly seasonality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.functions import is_critical_alarm, parse_wallclock
from sirenstat.operators.cubes import trim_cube, value_cube
from sirenstat.plans.incidents import ny_clean, ny_pretrim, ny_raw, sf_positive, sf_raw
from sirenstat.profiles import NY_TIME_PATTERN, TUKEY_K
from sirenstat.sources.storage import checkpointed, output_path, source_tag
from sirenstat.sources.tables import read_raw

TRAIN_LAST_YEAR = 2021


HASHED_FEATURES = 1 << 12  # room for the categories of a model, all columns together


def _hashed(columns: Sequence[str]) -> FeatureHasher:
    """Text categories as positions in a fixed vector, found by hashing. No list
    of the distinct texts is made, however many free-text types there are."""
    return FeatureHasher(inputCols=list(columns), outputCol="features", numFeatures=HASHED_FEATURES)


def response_features(clean: DataFrame) -> DataFrame:
    """Model inputs known at alarm time, as text categories."""
    return clean.select(
        "im_incident_key", "year", F.col("response_s").alias("actual_s"),
        F.col("borough"), F.coalesce(F.col("zip_code"), F.lit("none")).alias("zip"),
        "alarm_group",
        F.concat_ws("|", "borough", F.hour("alarm_ts").cast("string")).alias("borough_hour"),
        F.dayofweek("alarm_ts").cast("string").alias("weekday"),
        F.month("alarm_ts").cast("string").alias("month"),
    )


VALID_FIRST_YEAR = 2020

# Candidate feature sets, from coarse to fine, and L2 strengths tried.
RESPONSE_FEATURE_SETS = (
    ("borough",),
    ("borough", "alarm_group"),
    ("borough_hour",),
    ("borough_hour", "alarm_group", "weekday", "month"),
    ("borough_hour", "zip", "alarm_group", "weekday", "month"),
)
RESPONSE_REG_PARAMS = (0.01, 1.0, 10.0)


def response_cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows counted per combination of ``features``, with the sum and the squares
    of their response. Least squares and its errors need no more of them."""
    return rows.groupBy(*features).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))


def fit_response(cells: DataFrame, features: Sequence[str], reg: float) -> PipelineModel:
    """Linear regression of the mean response of each cell, weighted by its
    rows. The L2 strength is scaled to what it would be on single rows, as Spark
    takes it relative to the spread of outcome and features."""
    rows, uneven, total, squares, between = cells.agg(
        F.sum("n"), F.sum(F.col("n").cast("double") ** 2), F.sum("total"), F.sum("squares"), F.sum(F.col("total") ** 2 / F.col("n"))).first()
    middle = total**2 / rows
    freedom = rows - uneven / rows  # of the cells, as Spark counts it
    if rows > 1 and freedom > 0 and squares > middle:
        row_spread, cell_spread = ((squares - middle) / (rows - 1)) ** 0.5, (max(between - middle, 0.0) / freedom) ** 0.5
        reg *= cell_spread / row_spread * freedom / (rows - 1)
    return Pipeline(stages=[
        _hashed(features),
        LinearRegression(featuresCol="features", labelCol="mean_s", weightCol="n", predictionCol="predicted_s",
                         regParam=reg, elasticNetParam=0.0, maxIter=50, solver="l-bfgs"),
    ]).fit(cells.withColumn("mean_s", F.col("total") / F.col("n")))


def response_error(scored: DataFrame) -> float:
    """Root-mean-square error over all rows that the scored cells count."""
    p = F.col("predicted_s")
    return scored.select(F.sqrt(F.sum(F.col("squares") - 2 * p * F.col("total") + F.col("n") * p * p) / F.sum("n"))).first()[0]


def response_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict response time from borough, ZIP, alarm group, alarm hour,
    weekday and month.

    Model selection is by time: every candidate (feature set x L2 strength)
    is fitted on 2013-2019 and scored on 2020-2021; the best one is refitted
    on 2013-2021, saved, and scores every 2022-2023 row of the clean
    population. The rows to learn from are read once and counted per combination
    of features, of which there are only so many however many the incidents."""
    feats = response_features(ny_clean(ny_raw(spark, root)))
    y = F.col("actual_s").cast("double")
    single = feats.filter(F.col("year") <= TRAIN_LAST_YEAR).select(
        "*", F.lit(1).alias("n"), y.alias("total"), (y * y).alias("squares"), (F.col("year") < VALID_FIRST_YEAR).alias("early"))
    train = checkpointed(response_cells(single, ["early", *dict.fromkeys(c for names in RESPONSE_FEATURE_SETS for c in names)]))
    best = None
    for features in RESPONSE_FEATURE_SETS:
        fit_part = checkpointed(response_cells(train.filter("early"), features))
        valid_part = checkpointed(response_cells(train.filter("not early"), features))
        for reg in RESPONSE_REG_PARAMS:
            err = response_error(fit_response(fit_part, features, reg).transform(valid_part))
            if best is None or err < best[0]:
                best = (err, features, reg)
    model = fit_response(checkpointed(response_cells(train, best[1])), best[1], best[2])
    model.write().overwrite().save(output_path(spark, "models", "response_time", source_tag(root)))
    test = feats.filter(F.col("year") > TRAIN_LAST_YEAR)
    return model.transform(test).select(
        "im_incident_key", "year", "actual_s", F.col("predicted_s").cast("double")
    )


CLASSIFIER_REG_PARAMS = (0.001, 0.01, 0.1, 1.0)


def _logistic_pipeline(features, reg: float) -> Pipeline:
    return Pipeline(stages=[
        _hashed(features),
        LogisticRegression(featuresCol="features", labelCol="critical", weightCol="n", regParam=reg, maxIter=50),
    ])


def _log_loss(scored: DataFrame) -> float:
    """Mean loss over all rows that the scored cells count."""
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("critical")
    return scored.select(F.sum(-(y * F.log(p) + (1 - y) * F.log(1 - p)) * F.col("n")) / F.sum("n")).first()[0]


def critical_alarm_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that an incident escalates to a critical alarm, from
    incident type, borough, ZIP and alarm hour (all known at alarm time).

    The L2 strength is chosen by log loss on 2020-2021 after fitting on
    2013-2019; the chosen model is refitted on 2013-2021, saved, and scores
    the 2022-2023 incidents."""
    raw = ny_raw(spark, root)
    alarm = parse_wallclock("incident_date_time", NY_TIME_PATTERN)
    df = raw.select(
        "im_incident_key",
        F.year(alarm).alias("year"),
        is_critical_alarm("highest_level_desc").cast("double").alias("critical"),
        F.coalesce("incident_type_desc", F.lit("none")).alias("incident_type"),
        F.coalesce("borough_desc", F.lit("none")).alias("borough"),
        F.coalesce("zip_code", F.lit("none")).alias("zip"),
        F.hour(alarm).cast("string").alias("hour"),
    ).filter(F.col("year").isNotNull())
    cats = ["incident_type", "borough", "zip", "hour"]
    train = checkpointed(df.filter(F.col("year") <= TRAIN_LAST_YEAR).groupBy("year", "critical", *cats).agg(F.count(F.lit(1)).alias("n")))
    fit_part = train.filter(F.col("year") < VALID_FIRST_YEAR)
    valid_part = train.filter(F.col("year") >= VALID_FIRST_YEAR)
    best = min(((_log_loss(_logistic_pipeline(cats, reg).fit(fit_part).transform(valid_part)), reg)
                for reg in CLASSIFIER_REG_PARAMS))
    model = _logistic_pipeline(cats, best[1]).fit(train)
    model.write().overwrite().save(output_path(spark, "models", "critical_alarm", source_tag(root)))
    scored = model.transform(df.filter(F.col("year") > TRAIN_LAST_YEAR))
    return scored.select(
        "im_incident_key", "year", F.col("critical").cast("boolean").alias("actual_critical"),
        vector_to_array("probability")[1].alias("critical_probability"),
        (F.col("prediction") == 1.0).alias("predicted_critical"),
    )


def sf_station_site_clusters(spark: SparkSession, root: str, k: int = 10, seed: int = 7) -> DataFrame:
    """k-means of located San Francisco incidents (positive durations); one
    row per cluster with its centre, incident count and mean response, beside the
    stations listed in the ZIPs that have most of their incidents in it."""
    df = sf_positive(sf_raw(spark, root)).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & (F.col("longitude") != 0.0) & (F.col("latitude") != 0.0)
    ).select("longitude", "latitude", "response_s", F.col("zipcode").alias("zip"))
    vec = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    model.write().overwrite().save(output_path(spark, "models", "sf_site_clusters", source_tag(root)))
    assigned = model.transform(vec)
    clusters = assigned.groupBy("cluster").agg(
        F.avg("longitude").alias("center_longitude"),
        F.avg("latitude").alias("center_latitude"),
        F.count(F.lit(1)).alias("incidents"),
        F.avg("response_s").alias("mean_response_s"),
    )
    areas = assigned.where("zip is not null").groupBy("zip", "cluster").agg(F.count(F.lit(1)).alias("n")).groupBy("zip").agg(
        F.max_by("cluster", F.struct("n", "cluster")).alias("cluster"))
    listed = read_raw(spark, root, "sf_fire_stations").select(F.col("zipcode").cast("string").alias("zip"), "fire_station")
    stations = listed.join(areas, "zip").groupBy("cluster").agg(F.array_sort(F.collect_set("fire_station")).alias("stations"))
    return clusters.join(stations, "cluster", "left").withColumn("stations", F.coalesce("stations", F.array().cast("array<bigint>")))


def borough_incident_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next year's monthly incidents and mean response per borough.

    The clean population is read once, as a checkpointed (borough, year,
    month, response) cube. Yearly incident totals and mean response per
    borough get a least-squares
    linear trend (``regr_slope``/``regr_intercept`` aggregates); each month
    takes its historical share of the year's incidents and its historical
    offset from the yearly mean response."""
    pre = ny_pretrim(ny_raw(spark, root)).withColumn("m", F.month("alarm_ts"))
    cube = trim_cube(checkpointed(value_cube(pre, ["borough", "year", "m"], "response_s")), "response_s", TUKEY_K)
    weighted = (F.sum(F.col("n") * F.col("response_s")) / F.sum("n")).alias("mean_r")
    monthly = cube.groupBy("borough", "year", "m").agg(F.sum("n").alias("n"), weighted)
    yearly = cube.groupBy("borough", "year").agg(F.sum("n").alias("n"), weighted)
    trend = yearly.groupBy("borough").agg(
        F.max("year").alias("last_year"),
        F.expr("regr_slope(n, year)").alias("n_slope"), F.expr("regr_intercept(n, year)").alias("n_icpt"),
        F.expr("regr_slope(mean_r, year)").alias("r_slope"), F.expr("regr_intercept(mean_r, year)").alias("r_icpt"),
        F.avg("n").alias("n_avg"), F.avg("mean_r").alias("r_avg"),
    )
    season = monthly.join(yearly.select("borough", "year", F.col("n").alias("yn"), F.col("mean_r").alias("yr_r")),
                          ["borough", "year"]).groupBy("borough", "m").agg(
        (F.sum("n") / F.sum("yn")).alias("share"), F.avg(F.col("mean_r") - F.col("yr_r")).alias("offset")
    )
    nxt = F.col("last_year") + 1
    n_year = F.coalesce(F.col("n_slope") * nxt + F.col("n_icpt"), F.col("n_avg"))
    r_year = F.coalesce(F.col("r_slope") * nxt + F.col("r_icpt"), F.col("r_avg"))
    out = season.join(trend, "borough")
    return out.select(
        "borough",
        F.make_date(nxt, F.col("m"), F.lit(1)).alias("month"),
        F.greatest(n_year * F.col("share"), F.lit(0.0)).alias("forecast_incidents"),
        (r_year + F.col("offset")).alias("forecast_mean_response_s"),
    )
