"""Every report with a stated result agrees with its DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from sirenstat.plans import borough, context, cross_city, events, quality, reports_run, sf_reports, stations, traffic, zips
from sirenstat.plans.expected_sql import BY_QUERY
from sirenstat.streaming import jobs
from tests.compare import assert_same_bag, duckdb_rows

MODULES = (borough, traffic, zips, cross_city, quality, sf_reports, jobs, context, stations, reports_run, events)


def _report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_expected_sql(spark, sf001, name):
    df = _report(name)(spark, sf001)
    actual = df.collect()
    expected = duckdb_rows(sf001, BY_QUERY[name])
    assert_same_bag(actual, expected, df.columns)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    """The same on a copy of the tables with extra NULLs, repeated rows and
    repeated keys."""
    df = _report(name)(spark, odd)
    actual = df.collect()
    expected = duckdb_rows(odd, BY_QUERY[name])
    assert_same_bag(actual, expected, df.columns)
