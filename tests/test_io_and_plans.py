"""CSV round trips, overwrite behaviour, and plan properties."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenstat.plans import borough, zips
from sirenstat.plans.incidents import ny_clean, ny_raw
from sirenstat.sources.csv import csv_scan, write_csv

SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("mean_s", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def test_csv_round_trip_keeps_text_and_nulls(spark):
    rows = [("02134", 1.5, 3), (None, None, None), (" 10453 ", 2.0000000000000004, 7), ("", 1e-300, 0),
            ("10453-0001", float("nan"), 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    back = csv_scan(spark, write_csv(df, path), SCHEMA).collect()
    got = sorted(((r.zip_code, None if r.mean_s is None else repr(r.mean_s), r.n) for r in back), key=str)
    want = sorted(((z, None if m is None else repr(m), n) for z, m, n in rows), key=str)
    assert got == want


def test_second_write_replaces_first(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    write_csv(spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 2)], SCHEMA), path)
    write_csv(spark.createDataFrame([("c", 3.0, 3)], SCHEMA), path)
    assert [r.zip_code for r in csv_scan(spark, path, SCHEMA).collect()] == ["c"]


def test_reports_run_twice_gives_same_counts(spark, sf0001):
    first = sorted(map(tuple, borough.ny_borough_reports_run(spark, sf0001).collect()))
    second = sorted(map(tuple, borough.ny_borough_reports_run(spark, sf0001).collect()))
    assert first == second
    assert dict(first)["borough_response"] == borough.ny_borough_response_report(spark, sf0001).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_prunes_and_pushes_down(spark, sf0001):
    clean = ny_clean(ny_raw(spark, sf0001)).groupBy("borough").agg(F.avg("response_s"))
    plan = _plan(clean)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(borough_desc" in plan or "PushedFilters: [IsNotNull" in plan
    # the unused raw columns never leave the scan
    assert "street_highway" not in plan and "fire_box" not in plan and "units_onscene" not in plan


def test_zip_plan_has_no_python_and_no_cross_join(spark, sf0001):
    plan = _plan(zips.sf_zip_response_trimmed(spark, sf0001)) + _plan(zips.ny_zip_response_untrimmed(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_curated_merge_is_idempotent_and_incremental(spark):
    from sirenstat.plans.sf_reports import merge_into_curated

    schema = "id long, data_loaded_at long, close_dttm string, zipcode string"
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "curated")
    first = [(1, 1, "a", "94103"), (2, 1, None, "94110")]
    second = [(1, 2, "b", "94103"), (3, 1, "c", None), (2, 1, "z", "94110")]
    merge_into_curated(spark, spark.createDataFrame(first, schema), folder, "id", ["data_loaded_at", "close_dttm"])
    merge_into_curated(spark, spark.createDataFrame(second, schema), folder, "id", ["data_loaded_at", "close_dttm"])
    again = merge_into_curated(spark, spark.createDataFrame(second, schema), folder, "id",
                               ["data_loaded_at", "close_dttm"])
    assert sorted(map(tuple, again.collect())) == [(1, 2, "b", "94103"), (2, 1, "z", "94110"), (3, 1, "c", None)]
