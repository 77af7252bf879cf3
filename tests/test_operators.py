"""Edge cases and brute-force checks of the building blocks on small rows
built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sirenstat.functions import (
    canonical_borough,
    classify_alarm,
    normalize_zip,
    parse_wallclock,
    seconds_between,
    strip_code_prefix,
    zoned_seconds_between,
)
from sirenstat.operators.dedup import duplicate_key_report, upsert_latest
from sirenstat.operators.filters import drop_missing, min_support_filter
from sirenstat.operators.joins import full_coverage_join
from sirenstat.operators.outliers import iqr_filter, sequential_iqr_filter, trim_stages, tukey_fences
from sirenstat.operators.quantiles import exact_quantiles, grouped_quantiles
from sirenstat.operators.ranking import top_k_per_group
from sirenstat.operators.sessions import gap_sessions
from sirenstat.profiles import NY_TIME_PATTERN


def nearest_rank(values, p):
    values = sorted(v for v in values if v is not None)
    return values[math.ceil(p * len(values)) - 1] if values else None


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "v long")
    row = exact_quantiles(df, "v", [0.25, 0.75], ["q1", "q3"]).first()
    assert (row.n, row.q1, row.q3) == (4, 1.0, 3.0)


def test_grouped_quantiles_match_sorted_lookup(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, rng.randint(-50, 500)])) for g in range(40) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g int, v long")
    probs = [0.25, 0.5, 0.9, 0.99]
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d"]).collect()}
    for g in range(40):
        vals = [v for gg, v in rows if gg == g]
        expected = [nearest_rank(vals, p) for p in probs]
        assert [got[g].a, got[g].b, got[g].c, got[g].d] == expected
        assert got[g].n == sum(v is not None for v in vals)


@pytest.mark.parametrize("values,kept", [
    ([10, 20, 30, 40, 50, 60, 70, 120], 8),
    ([10, 20, 30, 40, 50, 60, 70, 121], 7),
    ([5, 5, 5, 5, 6], 4),
    ([], 0),
    ([None, None], 0),
])
def test_iqr_filter_edges(spark, values, kept):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert iqr_filter(df, "v").count() == kept


def test_fences_of_ten_to_seventy(spark):
    df = spark.createDataFrame([(v,) for v in [10, 20, 30, 40, 50, 60, 70, 120]], "v long")
    f = tukey_fences(df, "v").first()
    assert (f.lower, f.upper) == (-40.0, 120.0)


def test_sequential_trim_recomputes_quartiles(spark):
    rows = [(10, 10), (11, 20), (12, 21), (13, 22), (14, 23), (15, 24), (16, 25), (900, 1)]
    df = spark.createDataFrame(rows, "r long, h long")
    out = sorted(tuple(r) for r in sequential_iqr_filter(df, ["r", "h"]).collect())
    assert out == rows[1:7]
    stages = {r.stage: r for r in trim_stages(df, ["r", "h"], 1.5, ["response", "handling"]).collect()}
    assert (stages["response"].rows_in, stages["response"].rows_out) == (8, 7)
    assert (stages["handling"].rows_in, stages["handling"].rows_out) == (7, 6)


def test_min_support_boundary(spark):
    df = spark.createDataFrame([("a", 999), ("b", 1000), ("c", 1001), (None, 5000)], "k string, n long")
    assert min_support_filter(df, "n", 1000, inclusive=True).count() == 3
    assert [r.k for r in min_support_filter(df, "n", 1000, inclusive=False, key="k").collect()] == ["c"]


def test_drop_missing_drops_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r.x for r in drop_missing(df, ["x"]).collect()] == [1.0]


def test_parse_wallclock(spark):
    texts = ["01/02/2020 12:00:05 AM", "01/02/2020 12:00:05 PM", "junk", "", "02/30/2020 01:00:05 PM",
             "1/2/2020 1:00:05 PM", None, "03/08/2020 02:30:00 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_wallclock("t", NY_TIME_PATTERN).alias("ts")).collect()]
    assert got == [dt.datetime(2020, 1, 2, 0, 0, 5), dt.datetime(2020, 1, 2, 12, 0, 5), None, None, None, None,
                   None, dt.datetime(2020, 3, 8, 2, 30)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wallclock_and_zoned_durations_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("03/08/2020 01:58:00 AM", "03/08/2020 03:02:00 AM"),
             ("03/08/2020 02:30:00 AM", "03/08/2020 03:30:00 AM"),
             ("11/01/2020 01:30:00 AM", "11/01/2020 01:40:00 AM")], "a string, b string")
        a, b = parse_wallclock("a", NY_TIME_PATTERN), parse_wallclock("b", NY_TIME_PATTERN)
        rows = df.select(seconds_between(a, b).alias("wall"),
                         zoned_seconds_between(a, b, "America/New_York").alias("zoned")).collect()
        assert [(r.wall, r.zoned) for r in rows] == [(3840, 240), (3600, 0), (600, 600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_labels(spark):
    df = spark.createDataFrame(
        [("0 - Initial alarm",), ("0 - initial alarm",), ("22 - Second Alarm",), ("75 - All Hands Working",),
         ("9 - Level not determined",), (None,)], "l string")
    got = [r.g for r in df.select(classify_alarm("l").alias("g")).collect()]
    assert got == ["Initial Alarm", "Unclassified Alarm", "Standard Alarm", "Critical Alarm",
                   "Unclassified Alarm", "Unclassified Alarm"]
    df = spark.createDataFrame([("3 - Staten Island",), ("Bronx",), ("12 - X",), (None,)], "b string")
    assert [r.b for r in df.select(strip_code_prefix("b").alias("b")).collect()] == [
        "Staten Island", "Bronx", "X", None]
    df = spark.createDataFrame([("BROOKLYN",), (" staten island ",), ("Elsewhere",), (None,)], "b string")
    assert [r.b for r in df.select(canonical_borough("b").alias("b")).collect()] == [
        "Brooklyn", "Staten Island", "Elsewhere", None]
    df = spark.createDataFrame([("02134",), ("10453-0001",), ("10453.0",), (" 10453 ",), ("1045",), ("abcde",),
                                (None,)], "z string")
    assert [r.z for r in df.select(normalize_zip("z").alias("z")).collect()] == [
        "02134", "10453", "10453", "10453", None, None, None]


def test_full_coverage_join_keeps_both_sides(spark):
    stats = spark.createDataFrame([("1", 1.0), ("2", 2.0)], "zip_code string, m double")
    stations = spark.createDataFrame([("2", 1), ("3", 1), (None, 0)], "zip_code string, station_count long")
    got = sorted((r.zip_code or "", r.m, r.station_count) for r in full_coverage_join(stats, stations, "zip_code").collect())
    assert got == [("", None, 0), ("1", 1.0, None), ("2", 2.0, 1), ("3", None, 1)]


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() < gap:
                last, n = t, n + 1
            else:
                out.append((k, start, last, n))
                start, last, n = t, t, 1
        out.append((k, start, last, n))
    return sorted(out)


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1, 22, 0, 0)
    events = []
    for key in ["a", "b", "c"]:
        t = base
        for _ in range(300):
            # mostly short gaps so sessions run across midnight and over days
            t += dt.timedelta(seconds=rng.choice([0, 60, 600, 1799, 1800, 1801, 4000, 90000]))
            events.append((key, t))
            if rng.random() < 0.1:
                events.append((key, t))  # a repeated alarm time
    df = spark.createDataFrame(events, "k string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "ts", 1800).collect())
    assert got == brute_sessions(events, 1800)


def test_top_k_per_group_matches_full_ranking(spark):
    rng = random.Random(5)
    rows = [(g, f"t{rng.randint(0, 60)}", rng.randint(1, 9)) for g in "xyz" for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, t string, n long").groupBy("g", "t").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("t").asc()]
    spread = top_k_per_group(df, ["g"], order, 5, spread_by="t", spread=7)
    plain = top_k_per_group(df, ["g"], order, 5)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))


def test_duplicate_key_report(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", "x"), (2, "b", None), (3, "c", "z"), (None, "q", "q"),
            (None, "q", "q")]
    df = spark.createDataFrame(rows, "k long, c1 string, c2 string")
    got = {r.k: r for r in duplicate_key_report(df, "k").collect()}
    assert set(got) == {1, 2}
    assert (got[1].row_count, got[1].version_count, got[1].conflicting, got[1].differing_columns) == (2, 1, False, [])
    assert (got[2].row_count, got[2].version_count, got[2].conflicting, got[2].differing_columns) == (
        2, 2, True, ["c1", "c2"])


def test_upsert_is_associative_and_idempotent(spark):
    rows = [(1, 1, "a"), (1, 3, "b"), (2, 2, None), (2, 2, "c"), (3, 5, "d"), (1, 2, "e")]
    schema = "id long, loaded long, close string"
    df = spark.createDataFrame(rows, schema)
    order = ["loaded", "close"]
    once = sorted(map(tuple, upsert_latest(None, df, "id", order).collect()))
    cur = None
    for part in (rows[:2], rows[2:4], rows[4:]):
        cur = upsert_latest(cur, spark.createDataFrame(part, schema), "id", order)
    again = upsert_latest(cur, spark.createDataFrame(rows[2:4], schema), "id", order)
    assert sorted(map(tuple, cur.collect())) == once == sorted(map(tuple, again.collect()))
    assert once == [(1, 3, "b"), (2, 2, "c"), (3, 5, "d")]


def brute_fixpoint(values, k=1.5, max_rounds=50):
    out, current = [], sorted(v for v in values if v is not None)
    for rnd in range(1, max_rounds + 1):
        if not current:
            out.append((rnd, 0, None, None, None, None, 0))
            break
        q1, q3 = nearest_rank(current, 0.25), nearest_rank(current, 0.75)
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        kept = [v for v in current if lo <= v <= hi]
        out.append((rnd, len(current), float(q1), float(q3), lo, hi, len(kept)))
        if len(kept) == len(current):
            break
        current = kept
    return out


def test_iterative_trim_matches_brute_force(spark):
    from sirenstat.operators.outliers import iterative_trim

    rng = random.Random(23)
    cases = [
        [rng.choice([rng.randint(0, 20), rng.randint(0, 2000), None]) for _ in range(300)],
        # a tight core with a far tail: fences move in both directions
        [5] * 50 + [6] * 50 + [7] * 5 + [60, 61, 400, -300] + [rng.randint(0, 12) for _ in range(40)],
        [None, None],
        [3],
    ]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values], "v long")
        got = [tuple(r) for r in iterative_trim(df, "v").orderBy("round").collect()]
        assert got == brute_fixpoint(values)


def test_cube_statistics_match_row_statistics(spark):
    from sirenstat.operators.cubes import cube_quantile, trim_cube, value_cube, weighted_mean_stddev

    rng = random.Random(31)
    rows = [(rng.choice("abc"), rng.choice([None, rng.randint(-20, 200), rng.randint(0, 5000)]))
            for _ in range(600)] + [("d", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    cube = trim_cube(value_cube(df, ["g"], "v"), "v")
    got = {r.g: r for r in cube.groupBy("g").agg(*weighted_mean_stddev("v", "m", "s", count_name="n")).collect()}
    med = {r.g: r.p for r in cube_quantile(cube, ["g"], "v", 0.5, "p").collect()}
    trimmed = iqr_filter(df, "v")
    want = {r.g: r for r in trimmed.groupBy("g").agg(F.avg("v").alias("m"), F.stddev_samp("v").alias("s"),
                                                     F.count("v").alias("n")).collect()}
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g].n == w.n and math.isclose(got[g].m, w.m, rel_tol=1e-12)
        assert (got[g].s is None and w.s is None) or math.isclose(got[g].s, w.s, rel_tol=1e-9)
        vals = [r.v for r in trimmed.filter(F.col("g") == g).collect()]
        assert med[g] == nearest_rank(vals, 0.5)
