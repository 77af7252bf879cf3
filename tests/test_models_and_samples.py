"""Checks of the reports without a fixed result: held-out accuracy,
brute-force recomputation and tolerance bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sirenstat.operators.outliers import tukey_fences
from sirenstat.plans import approx, borough, models
from sirenstat.plans.incidents import ny_clean, ny_pretrim, ny_raw


def nearest_rank(sorted_values, p):
    return sorted_values[math.ceil(p * len(sorted_values)) - 1]


def test_response_model_beats_cell_mean_baseline(spark, sf001):
    scored = models.response_time_model(spark, sf001)
    clean = ny_clean(ny_raw(spark, sf001))
    test_rows = clean.filter(F.col("year") >= 2022)
    assert scored.count() == test_rows.count()
    # every test row appears once with its actual response
    mism = scored.groupBy("im_incident_key", "year", "actual_s").count().join(
        test_rows.groupBy(F.col("im_incident_key"), "year", F.col("response_s").alias("actual_s")).count(),
        ["im_incident_key", "year", "actual_s", "count"], "left_anti")
    assert mism.count() == 0
    train = clean.filter(F.col("year") <= 2021).withColumn("hour", F.hour("alarm_ts"))
    cell = train.groupBy("borough", "hour").agg(F.avg("response_s").alias("cell_mean"))
    overall = train.agg(F.avg("response_s")).first()[0]
    base = test_rows.withColumn("hour", F.hour("alarm_ts")).join(cell, ["borough", "hour"], "left").select(
        F.sqrt(F.avg((F.col("response_s") - F.coalesce("cell_mean", F.lit(overall))) ** 2))).first()[0]
    model = scored.select(F.sqrt(F.avg((F.col("actual_s") - F.col("predicted_s")) ** 2))).first()[0]
    assert model <= base


def test_response_model_learns_the_same_from_counted_rows(spark):
    rows = spark.range(4000).select(
        F.concat(F.lit("b"), F.col("id") % 3).alias("borough"), F.concat(F.lit("h"), F.pmod(F.xxhash64("id"), F.lit(7))).alias("hour"), F.lit(1).alias("n"),
        (200.0 + 30 * (F.col("id") % 3) + F.pmod(F.xxhash64("id"), F.lit(7)) * 5 + F.pmod(F.hash("id"), F.lit(100))).alias("total"))
    rows = rows.withColumn("squares", F.col("total") ** 2).cache()
    features = ["borough", "hour"]
    cells = models.response_cells(rows, features)
    assert cells.count() == 21
    for reg in (0.01, 10.0):
        one, all_ = models.fit_response(cells, features, reg), models.fit_response(rows, features, reg)
        assert math.isclose(models.response_error(one.transform(cells)), models.response_error(all_.transform(rows)), rel_tol=1e-6)
        predicted = [{(r.borough, r.hour): r.predicted_s for r in m.transform(cells).collect()} for m in (one, all_)]
        assert all(math.isclose(p, predicted[1][k], rel_tol=1e-4) for k, p in predicted[0].items())


def test_stratified_sample_counts_and_membership(spark, sf001):
    sample = borough.stratified_incident_sample(spark, sf001)
    clean = ny_clean(ny_raw(spark, sf001))
    sizes = {r.borough: r["count"] for r in clean.groupBy("borough").count().collect()}
    drawn = {r.borough: r["count"] for r in sample.groupBy("borough").count().collect()}
    for b, r in sizes.items():
        assert drawn.get(b, 0) == math.floor(0.01 * r + 0.5)
    pop = clean.select("im_incident_key", "borough", F.col("highest_level_desc").alias("alarm_level"), "response_s")
    extra = sample.groupBy(*sample.columns).count().join(
        pop.groupBy(*pop.columns).count().withColumnRenamed("count", "avail"), sample.columns, "left")
    assert extra.filter(F.col("avail").isNull() | (F.col("count") > F.col("avail"))).count() == 0


def test_fixpoint_trim_matches_python(spark, sf001):
    values = sorted(r.response_s for r in ny_pretrim(ny_raw(spark, sf001)).select("response_s").collect())
    rounds = borough.iterative_iqr_trim_fixpoint(spark, sf001).orderBy("round").collect()
    current = values
    for r in rounds:
        q1, q3 = nearest_rank(current, 0.25), nearest_rank(current, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        kept = [v for v in current if lo <= v <= hi]
        assert (r.rows_in, r.q1, r.q3, r.lower, r.upper, r.rows_out) == (len(current), q1, q3, lo, hi, len(kept))
        current = kept
    assert rounds[-1].rows_in == rounds[-1].rows_out or len(rounds) == 50


def test_fences_match_python(spark, sf001):
    values = sorted(r.response_s for r in ny_pretrim(ny_raw(spark, sf001)).select("response_s").collect())
    f = tukey_fences(ny_pretrim(ny_raw(spark, sf001)), "response_s").first()
    assert (f.n, f.q1, f.q3) == (len(values), nearest_rank(values, 0.25), nearest_rank(values, 0.75))


def test_approx_quantiles_within_rank_error(spark, sf001):
    from sirenstat.plans.zips import ny_zip_response_percentiles

    exact = {r.zip_code: r for r in ny_zip_response_percentiles(spark, sf001).collect()}
    rows = ny_raw(spark, sf001)
    from sirenstat.plans.incidents import with_times
    from sirenstat.profiles import NEW_YORK

    vals = {}
    for r in with_times(rows, NEW_YORK).filter("zip_code IS NOT NULL AND response_s IS NOT NULL").select(
            "zip_code", "response_s").collect():
        vals.setdefault(r.zip_code, []).append(r.response_s)
    for r in approx.approx_zip_response_quantiles(spark, sf001).collect():
        v = sorted(vals[r.zip_code])
        n = len(v)
        assert r.n == n == exact[r.zip_code].n
        for p, got in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_within_five_percent(spark, sf001):
    from sirenstat.plans.incidents import with_times
    from sirenstat.profiles import NEW_YORK

    df = with_times(ny_raw(spark, sf001), NEW_YORK).filter("im_incident_key IS NOT NULL AND alarm_ts IS NOT NULL")
    exact = {(r.borough_desc, r.year): r.d for r in
             df.groupBy("borough_desc", "year").agg(F.count_distinct("im_incident_key").alias("d")).collect()}
    for r in approx.approx_distinct_incidents_by_borough_year(spark, sf001).collect():
        d = exact[(r.borough_desc, r.year)]
        assert abs(r.approx_distinct_keys - d) <= 0.05 * d and r.approx_distinct_keys <= r.rows


def test_clusters_and_forecast_shapes(spark, sf001):
    clusters = models.sf_station_site_clusters(spark, sf001, k=5).collect()
    assert 1 <= len(clusters) <= 5 and all(c.incidents > 0 for c in clusters)
    placed = [station for c in clusters for station in c.stations]
    assert placed and len(placed) == len(set(placed))  # a station's ZIP belongs to one cluster
    forecast = models.borough_incident_forecast(spark, sf001)
    per_borough = {r.borough: r["count"] for r in forecast.groupBy("borough").count().collect()}
    assert set(per_borough) == {"Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"}
    assert all(v == 12 for v in per_borough.values())
    assert forecast.filter(F.col("forecast_incidents") < 0).count() == 0


def test_classifier_log_loss_not_worse_than_base_rate(spark, sf001):
    scored = models.critical_alarm_classifier(spark, sf001)
    from sirenstat.functions import is_critical_alarm, parse_wallclock
    from sirenstat.profiles import NY_TIME_PATTERN

    raw = ny_raw(spark, sf001)
    year = F.year(parse_wallclock("incident_date_time", NY_TIME_PATTERN))
    base = raw.filter(year <= 2021).select(F.avg(is_critical_alarm("highest_level_desc").cast("double"))).first()[0]
    p = F.least(F.greatest(F.col("critical_probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("actual_critical").cast("double")
    model_loss = scored.select(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    base_loss = scored.select(F.avg(-(y * math.log(base) + (1 - y) * math.log(1 - base)))).first()[0]
    assert scored.count() == raw.filter(year >= 2022).count()
    assert model_loss <= base_loss * 1.01
