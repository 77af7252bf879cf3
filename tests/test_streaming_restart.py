"""Streaming jobs give the same final table whether they run once or are
stopped and restarted between batches while files keep landing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sirenstat.streaming import jobs
from tests.compare import assert_same_bag

CASES = [
    ("ny_fire_incidents", jobs.ny_borough_year_stream_restart),
    ("ny_fire_incidents", jobs.stream_ny_zip_daily_percentiles),
    ("ny_fire_incidents", jobs.stream_ny_validated_ingest),
    ("sf_fire_calls", jobs.sf_calls_stream_upsert),
    ("sf_fire_calls", jobs.stream_sf_first_delivery),
    ("sf_fire_calls", jobs.stream_sf_zip_incident_bursts),
    ("ny_traffic_counts", jobs.stream_traffic_hourly_volume),
]


@pytest.fixture(scope="module")
def landed_parts(spark, sf001):
    """Each table cut into four files in load order, in a scratch folder."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = {}
    for table in {t for t, _ in CASES}:
        staged = os.path.join(scratch, "staged", table)
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        df.coalesce(1).write.option("maxRecordsPerFile", df.count() // 4 + 1).parquet(staged)
        files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
        parts[table] = [os.path.join(staged, f) for f in files]
    return scratch, parts


@pytest.mark.parametrize("table,job", CASES, ids=[j.__name__ for _, j in CASES])
def test_restart_gives_same_result(spark, landed_parts, table, job, monkeypatch):
    # compact keyed results after every run, so reads mix a base snapshot
    # with the log batches written after it
    read = jobs.KeyedUpdateSink.read

    def compact_and_read(sink, session):
        sink.compact(session)
        return read(sink, session)

    monkeypatch.setattr(jobs.KeyedUpdateSink, "read", compact_and_read)
    scratch, parts = landed_parts
    once = os.path.join(scratch, f"{job.__name__}-once")
    step = os.path.join(scratch, f"{job.__name__}-step")
    os.makedirs(once)
    os.makedirs(step)
    for p in parts[table]:
        shutil.copy(p, once)
    expected = job(spark, scratch, source_dir=once).collect()
    # Files land two at a time; the job is run (and stopped) after each landing,
    # and once more with nothing new.
    for i in range(0, len(parts[table]), 2):
        for p in parts[table][i:i + 2]:
            shutil.copy(p, step)
        result = job(spark, scratch, max_files_per_trigger=1, source_dir=step)
    result = job(spark, scratch, max_files_per_trigger=1, source_dir=step)
    assert_same_bag(result.collect(), expected, result.columns)


ALL_JOBS = [
    jobs.ny_borough_year_stream_restart, jobs.stream_ny_borough_running_stats, jobs.stream_sf_zip_hourly_counts,
    jobs.stream_sf_first_delivery, jobs.stream_traffic_hourly_volume, jobs.stream_sf_late_load_alerts,
    jobs.stream_ny_critical_alarm_feed, jobs.stream_ny_response_breaches, jobs.stream_sf_zip_incident_bursts,
    jobs.stream_ny_validated_ingest, jobs.stream_ny_zip_daily_percentiles, jobs.sf_calls_stream_upsert,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_input_yet_gives_empty_table(spark, job):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = job(spark, empty, source_dir=empty)
    assert result.count() == 0 and len(result.columns) > 0


def test_each_row_goes_to_one_table(spark, landed_parts):
    scratch, parts = landed_parts
    source = os.path.dirname(parts["ny_fire_incidents"][0])
    routed = jobs.validated_ingest(spark, scratch, max_files_per_trigger=1, source_dir=source)
    assert routed.count() == spark.read.parquet(source).count()
    assert routed.filter("status = 'quarantine' and size(failures) > 1").count() > 0
    assert routed.filter("(status = 'clean') <> (size(failures) = 0)").count() == 0


def test_first_delivery_is_the_earliest_in_any_order(spark, sf0001):
    calls = spark.read.parquet(f"{sf0001}/sf_fire_calls.parquet")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in range(3):  # the latest load lands first
        later = calls.limit(500).withColumn("data_loaded_at", F.col("data_loaded_at") + F.make_interval(days=F.lit(2 - day)))
        later.coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_sf_first_delivery(spark, source, source_dir=source)
        want = spark.read.parquet(source).groupBy("id").agg(F.min("data_loaded_at").alias("data_loaded_at"))
        assert_same_bag(got.select("id", "data_loaded_at").collect(), want.collect(), ["id", "data_loaded_at"])
