"""Property tests: invariants that hold for any input."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sirenstat.operators.quantiles import exact_quantiles, histogram_quantiles, value_histogram
from sirenstat.plans import borough, zips
from sirenstat.plans.borough import borough_response_stats
from sirenstat.plans.incidents import ny_clean, ny_raw, ny_typed
from sirenstat.sources.tables import read_raw
from tests.compare import assert_same_bag

values = st.lists(st.one_of(st.none(), st.integers(min_value=-10_000, max_value=10_000)), max_size=60)


def lookup(vs, p):
    vs = sorted(v for v in vs if v is not None)
    return float(vs[math.ceil(p * len(vs)) - 1]) if vs else None


@settings(max_examples=25, deadline=None)
@given(values)
def test_quantiles_equal_sorted_lookup(spark, vs):
    df = spark.createDataFrame([(v,) for v in vs], "v long")
    probs = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    row = exact_quantiles(df, "v", probs, names).first()
    hrow = histogram_quantiles(value_histogram(df, "v"), probs, names).first()
    for p, name in zip(probs, names):
        assert row[name] == lookup(vs, p) == hrow[name]


def test_results_ignore_partitioning(spark, sf001):
    raw = ny_raw(spark, sf001)
    houses = read_raw(spark, sf001, "ny_firehouses")
    a = borough_response_stats(ny_clean(raw), houses).collect()
    b = borough_response_stats(ny_clean(raw.repartition(13)), houses.repartition(3)).collect()
    assert_same_bag(a, b)


def test_total_is_response_plus_handling(spark, sf001):
    t = ny_typed(ny_raw(spark, sf001)).filter("response_s IS NOT NULL AND handling_s IS NOT NULL")
    assert t.filter(F.col("total_s") != F.col("response_s") + F.col("handling_s")).count() == 0
    assert t.count() > 0


def test_full_join_preserves_station_total(spark, sf001):
    table = zips.ny_zip_response_untrimmed(spark, sf001)
    listed = read_raw(spark, sf001, "ny_firehouses").filter("postcode IS NOT NULL").count()
    assert table.select(F.sum("station_count")).first()[0] == listed


def test_building_plans_runs_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "plans are only built")
    try:
        borough_response_stats(ny_clean(ny_raw(spark, sf001)), read_raw(spark, sf001, "ny_firehouses"))
        borough.yearly_alarm_trend(ny_clean(ny_raw(spark, sf001)))
        zips.ny_zip_stats(spark, sf001, with_coordinates=True)
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setJobGroup(None, None)
