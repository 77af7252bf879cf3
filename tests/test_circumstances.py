"""Open intervals, nearest points, the F distribution, label changes and CSV
input on small rows made up here, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenstat.functions.distributions import f_tail
from sirenstat.operators.cubes import value_cube
from sirenstat.operators import components, regression
from sirenstat.operators.intervals import with_open_others
from sirenstat.operators.nearest import with_nearest
from sirenstat.plans import borough, context, events, models, quality, refresh, reports_run, traffic
from sirenstat.sources.city_csv import PUBLISHED_COLUMNS, csv_path
from sirenstat.sources.csv import write_csv
from sirenstat.sources.storage import output_path, source_tag
from sirenstat.sources.tables import RAW_SCHEMAS, read_raw


def test_open_others_equal_pairwise_count(spark):
    rng = random.Random(1)
    day = dt.datetime(2020, 3, 1)
    rows = []
    for i in range(400):
        start = day + dt.timedelta(minutes=rng.randrange(600))
        rows.append((i, rng.choice("ab"), start, start + dt.timedelta(minutes=rng.choice([-30, 0, 1, 60, 61, 500]))))
    df = spark.createDataFrame(rows, "id int, area string, start timestamp_ntz, end timestamp_ntz")
    found = {r.id: r.open_others for r in with_open_others(df, ["area"], "start", "end").collect()}
    for i, area, start, _ in rows:
        assert found[i] == sum(j != i and b == area and s <= start < e for j, b, s, e in rows)
    assert with_open_others(df.limit(0), ["area"], "start", "end").count() == 0


def km(a, b):
    (lon, lat), (lon_b, lat_b) = (tuple(map(math.radians, p)) for p in (a, b))
    chord = math.sin((lat_b - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat_b) * math.sin((lon_b - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


@pytest.mark.parametrize("block_points", [2000, 7])
def test_nearest_point(spark, block_points):
    rng = random.Random(2)
    place = lambda: (rng.uniform(-122.5, -122.3), rng.uniform(37.7, 37.8))
    points = [(i, *place()) for i in range(30)]
    points += [(99, *points[3][1:]), points[3], (50, None, 37.7), (51, 0.0, 0.0), (52, float("nan"), 37.7)]
    rows = [(i, *place()) for i in range(100)] + [(100, *points[3][1:]), (101, None, None), (102, 0.0, 0.0), (103, 500.0, 1.0)]
    schema = "{} int, longitude double, latitude double"
    df, listed = spark.createDataFrame(rows, schema.format("id")), spark.createDataFrame(points, schema.format("station"))
    found = {r.id: r for r in with_nearest(df, listed, "station", block_points=block_points).collect()}
    for i, *at in rows[:101]:
        want = min((km(at, p), s) for s, *p in points[:30])
        assert found[i].nearest == want[1] and math.isclose(found[i].distance_km, want[0], rel_tol=1e-9, abs_tol=1e-9)
    assert all(found[i].nearest is None and found[i].distance_km is None for i in (101, 102, 103))
    assert with_nearest(df, listed.limit(0), "station").where("nearest is not null").count() == 0


def test_f_tail_against_closed_forms(spark):
    rows = [(f, 2, d, math.exp(-d / 2 * math.log1p(2 * f / d))) for f in (0.0, 0.5, 3.7, 20.0) for d in (5, 1000, 10**9)]
    rows += [(f, 1, 1, 1 - 2 / math.pi * math.atan(math.sqrt(f))) for f in (0.1, 1.0, 50.0)]
    for f, d in ((0.7, 10), (4.5, 10**5)):
        y = 4 * f / (4 * f + d)
        rows.append((f, 4, d, (1 - y) ** (d / 2) * (1 + d / 2 * y)))
    df = spark.createDataFrame([(float(f), a, b, w) for f, a, b, w in rows], "f double, a long, b long, want double")
    assert all(abs(r.p - r.want) < 1e-7 for r in df.withColumn("p", f_tail(F.col("f"), F.col("a"), F.col("b"))).collect())


def test_variance_without_groups_or_spread(spark):
    def tested(rows):
        cube = value_cube(spark.createDataFrame(rows, "zip string, response_s long"), ["zip"], "response_s")
        return tuple(context.variance_between_groups(cube, "zip", 1).first())

    assert tested([]) == (0, 0, None, None, None)
    assert tested([("a", 5)] * 3 + [("b", 7), (None, 1), (None, 2)]) == (1, 3, None, None, None)
    assert tested([("a", 5)] * 3 + [("b", 7)] * 3) == (2, 6, None, None, None)
    groups, rows, f, eta, p = tested([("a", v) for v in (1, 2, 3)] + [("b", v) for v in (2, 3, 4)])
    assert (groups, rows) == (2, 6) and math.isclose(f, 1.5) and math.isclose(eta, 1.5 / 5.5) and math.isclose(p, 0.2878641, abs_tol=1e-6)


@pytest.fixture
def incidents(spark, tmp_path):
    """Writes New York incident rows as a raw table and returns its folder."""
    def write(rows: list[dict]) -> str:
        schema = RAW_SCHEMAS["ny_fire_incidents"]
        values = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(values, schema).write.mode("overwrite").parquet(f"{tmp_path}/ny_fire_incidents.parquet")
        return str(tmp_path)
    return write


def test_alarm_level_transitions(spark, incidents):
    initial, second, fifth = "0 - Initial alarm", "2 - 2nd alarm", "55 - Fifth Alarm"
    version = lambda key, close, level: {"im_incident_key": key, "last_unit_cleared_date_time": close, "highest_level_desc": level}
    late, early = "01/02/2020 11:00:00 PM", "01/02/2020 01:00:00 PM"
    rows = [version(1, late, fifth), version(1, early, initial), version(1, early, initial), version(1, "soon", None), version(2, late, second),
            version(2, late, second), version(3, late, second), version(3, early, fifth), version(3, late, initial), version(None, late, second),
            version(4, early, initial), version(4, late, initial)]
    found = sorted(tuple(r) for r in quality.ny_alarm_level_transitions(spark, incidents(rows)).collect())
    assert [(key, step, before, after, change) for key, step, before, after, _, _, change in found] == [
        (1, 1, None, initial, "unknown"), (1, 2, initial, fifth, "raised"), (3, 1, fifth, initial, "lowered"), (3, 2, initial, second, "raised"),
        (4, 1, initial, initial, "same")]


def test_repeated_rows_do_not_add_load(spark, incidents):
    at = lambda minute: f"01/02/2020 01:{minute:02d}:00 PM"
    rows = [{"im_incident_key": i, "borough_desc": "2 - Bronx", "incident_date_time": at(i), "arrival_date_time": at(i + 5),
             "last_unit_cleared_date_time": at(i + 20)} for i in range(30)]
    once = sorted(map(tuple, context.ny_response_under_load(spark, incidents(rows)).collect()))
    assert sum(r[2] for r in once) == 30 and max(r[1] for r in once) == 19
    assert sorted(map(tuple, context.ny_response_under_load(spark, incidents(rows * 3)).collect())) == once


def test_city_csv_keeps_text(spark, tmp_path):
    texts = ['a "quoted", text', "two\nlines", " outer spaces ", "00501", "10453.0", "", None, '"', "back\\slash"]
    rows = [(i, t, "B01", 7) for i, t in enumerate(texts)]
    headings = PUBLISHED_COLUMNS["sf_fire_calls"]
    df = spark.createDataFrame(rows, "id long, zipcode string, battalion string, further int")
    renamed = df.select("further", *[F.col(c).alias(headings[c]) for c in ("battalion", "zipcode", "id")])
    write_csv(renamed, csv_path(str(tmp_path), "sf_fire_calls"))
    back = read_raw(spark, str(tmp_path), "sf_fire_calls")
    assert sorted(map(tuple, back.select("id", "zipcode", "battalion").collect())) == [r[:3] for r in rows]


def test_reports_stay_readable_after_a_rerun(spark, sf0001):
    for report in (traffic.ny_borough_year_traffic, borough.ny_borough_year_alarm_traffic, traffic.traffic_counts_clean_load):
        first = report(spark, sf0001)
        report(spark, sf0001)
        assert first.count() > 0 and first.collect()


def test_refresh_counts_each_delivery_once(spark, sf001, tmp_path, monkeypatch):
    tables = ("ny_fire_incidents", "sf_fire_calls")
    inbox = str(tmp_path / "inbox")
    read = []
    counted = {report: (table, lambda raw, count=count: read.append(1) or count(raw)) for report, (table, count) in refresh.COUNTED.items()}
    monkeypatch.setattr(refresh, "COUNTED", counted)
    rows = lambda df: sorted(((r.report, str(r.area), *(None if v is None else float(f"{v:.8g}") for v in r[2:])) for r in df.collect()))
    for part, cut in enumerate(("r < 0.2", "r >= 0.2 and r < 0.7", "r >= 0.7")):
        for name in tables:
            table = read_raw(spark, sf001, name)
            table.withColumn("r", F.rand(3)).where(cut).drop("r").write.parquet(f"{inbox}/{part}/{name}.parquet")
        found = refresh.refresh_city_reports(spark, inbox, sf001)
        if part == 0:  # as if the write had been stopped
            (state,) = [p.parent for p in Path(output_path(spark, "deliveries", source_tag(inbox))).glob("sf_zip/0/_SUCCESS")]
            (state / "_SUCCESS").unlink()
    assert len(read) == 10  # three deliveries, and one report's part of the first again
    assert rows(found) == rows(reports_run.city_reports(spark, sf001))
    assert rows(refresh.refresh_city_reports(spark, inbox, sf001)) == rows(found) and len(read) == 10


def test_classifier_finds_a_planted_type(spark, incidents):
    rng = random.Random(4)
    rows = []
    for i in range(3000):  # one of many invented types always escalates
        kind = rng.randrange(300) if i % 5 else 7
        rows.append({"im_incident_key": i, "incident_type_desc": f"{kind} - type", "borough_desc": "2 - Bronx", "zip_code": "10453",
                     "incident_date_time": f"01/02/{2013 + i % 11} 01:00:00 PM", "highest_level_desc": "33 - Third Alarm" if kind == 7 else "0 - Initial alarm"})
    scored = models.critical_alarm_classifier(spark, incidents(rows)).groupBy("actual_critical").agg(F.avg("critical_probability")).collect()
    means = dict(map(tuple, scored))
    assert means[True] > 0.9 and means[False] < 0.1


@pytest.mark.parametrize("size", [400, 3, 0])
def test_least_squares_on_counted_rows(spark, size):
    rng = random.Random(size)
    rows = []
    for _ in range(size):
        kind, hour, load = rng.choice("abc"), rng.randrange(3), rng.choice([0.0, 1.5, 40.0])
        rows.append((kind, hour, int(kind == "b"), load, 100.0 + 7 * hour + load + rng.random()))
    df = spark.createDataFrame(rows, "kind string, hour int, same int, load double, y double")
    cells = df.groupBy("kind", "hour", "same", "load").agg(F.count("*").alias("n"), F.sum("y").alias("total"), F.sum(F.col("y") ** 2).alias("squares"))
    found = regression.fit_cells(cells, ["kind", "hour"], ["same", "load"]).collect()
    kinds, hours = sorted({r[0] for r in rows})[1:], sorted({r[1] for r in rows})[1:]
    assert [r.term for r in found] == ["intercept", *(f"kind={k}" for k in kinds), *(f"hour={h}" for h in hours), "same", "load"]
    x = np.array([[1.0, *(r[0] == k for k in kinds), *(r[1] == h for h in hours), r[2], r[3]] for r in rows]).reshape(size, len(found))
    assert [r.incidents for r in found] == np.count_nonzero(x, axis=0).tolist()
    rank = lambda columns: np.linalg.matrix_rank(x[:, :columns]) if columns and size else 0
    kept = [i for i in range(len(found)) if rank(i + 1) > rank(i)]
    assert [i for i, r in enumerate(found) if r.coefficient_s is not None] == kept
    if size == 400:
        y = np.array([r[4] for r in rows])
        best, rest, *_ = np.linalg.lstsq(x[:, kept], y)
        errors = np.sqrt(np.diag(np.linalg.inv(x[:, kept].T @ x[:, kept])) * rest[0] / (size - len(kept)))
        assert np.allclose([found[i].coefficient_s for i in kept], best) and np.allclose([found[i].std_error_s for i in kept], errors)


def test_links_nearby_connect_like_all_pairs(spark):
    rng = random.Random(8)
    spots = [(-122.4 + rng.uniform(0, 0.02), 37.75 + rng.uniform(0, 0.02)) for _ in range(60)]
    rows = [(i, rng.randrange(20000), *rng.choice(spots)) for i in range(300)] + [(i, rng.randrange(4000), *spots[0]) for i in range(300, 400)]
    group = list(range(len(rows)))
    for i, second, *at in rows:
        for j, second_b, *at_b in rows[:i]:
            if abs(second - second_b) <= 900 and km(at, at_b) <= 0.3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(rows, "id long, second long, longitude double, latitude double")
    links = events.links_nearby(df, 900, 0.3)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(rows))] == group and len(set(group)) > 20


def test_components_join_without_a_broadcast(spark):
    links = spark.range(40).select((F.col("id") + F.expr("if(id % 10 = 9, 0, 1)")).alias("a"), F.col("id").alias("b"))
    plan = components._star(links, F.col("b") < F.col("a"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {node: lowest for node, lowest in found.items() if node != lowest} == {i: i - i % 10 for i in range(40) if i % 10}
