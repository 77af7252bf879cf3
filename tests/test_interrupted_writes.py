"""What an interrupted write left behind is never read, and one source's
reports never replace another's."""

from __future__ import annotations

from pyspark.sql import functions as F

from sirenstat.plans import traffic
from sirenstat.plans.sf_reports import merge_into_curated
from sirenstat.sources.csv import csv_scan, write_csv
from sirenstat.streaming.sinks import KeyedUpdateSink


def test_merge_skips_an_unfinished_version(spark, tmp_path):
    frame = lambda *ids: spark.createDataFrame([(i, 1) for i in ids], "id long, seq int")
    folder = str(tmp_path / "curated")
    merge_into_curated(spark, frame(1, 2), folder, "id", [F.col("seq")])
    (tmp_path / "curated" / "v=2").mkdir()
    merged = merge_into_curated(spark, frame(3), folder, "id", [F.col("seq")])
    assert sorted(r.id for r in merged.collect()) == [1, 2, 3]


def test_result_skips_an_unfinished_base(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    sink = KeyedUpdateSink(str(tmp_path), ["k"], rows.schema)
    sink.write(rows, 0)
    sink.compact(spark)
    sink.write(rows.where("k = 'a'").withColumn("n", F.lit(5)), 1)
    (tmp_path / "base" / "upto=1").mkdir()
    assert sorted(map(tuple, sink.read(spark).collect())) == [("a", 5), ("b", 2)]


def test_line_breaks_in_csv_text(spark, tmp_path):
    rows = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "id int, note string")
    path = write_csv(rows, str(tmp_path / "c"))
    assert sorted(map(tuple, csv_scan(spark, path, rows.schema).collect())) == [(1, "two\nlines"), (2, "one")]


def test_reports_of_two_sources_stay_apart(spark, sf0001, sf001):
    first = traffic.ny_borough_year_traffic(spark, sf0001)
    before = first.collect()
    second = traffic.ny_borough_year_traffic(spark, sf001)
    assert first.collect() == before and second.collect() != before
    assert traffic.ny_borough_year_traffic(spark, sf0001).collect() == before
