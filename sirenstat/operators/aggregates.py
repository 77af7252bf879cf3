"""Grouped statistics: means, sample deviations, counts, sums, pivots.

All are algebraic aggregates, so Spark combines them map-side before the
shuffle and a hot key costs one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_stddev(measure: str, mean_name: str, stddev_name: str) -> list[Column]:
    """Mean and sample standard deviation (NULL for one row) of ``measure``."""
    return [F.avg(measure).alias(mean_name), F.stddev_samp(measure).alias(stddev_name)]


def group_duration_stats(df: DataFrame, key: str, counted: str | None = None,
                         response: str = "response_s", handling: str = "handling_s",
                         extra: Sequence[Column] = ()) -> DataFrame:
    """Per ``key``: mean and sample deviation of response and handling time
    and ``incident_count`` (non-null ``counted`` values, or rows)."""
    count = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(key).agg(
        *mean_stddev(response, "mean_response_s", "stddev_response_s"),
        *mean_stddev(handling, "mean_handling_s", "stddev_handling_s"),
        count.alias("incident_count"),
        *extra,
    )


def station_counts(stations: DataFrame, key: str, counted: str | None = None,
                   out_key: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Stations per ``key`` without de-duplication: non-null ``counted``
    values (rows when ``counted`` is None)."""
    count = F.count(counted) if counted else F.count(F.lit(1))
    out = stations.groupBy(key).agg(count.alias("station_count"), *extra)
    return out.withColumnRenamed(key, out_key) if out_key and out_key != key else out


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` per group (NULLs ignored, NULL when all are)."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def pivot_stats(df: DataFrame, keys: Sequence[str], category: str,
                values: Sequence[tuple[str, str]], measure: str) -> DataFrame:
    """Cross-tab with ``<prefix>_mean_s`` and ``<prefix>_stddev_s`` for each
    (category value, prefix) in ``values``; categories not listed get no
    column but their rows still create the group. The value list is fixed,
    so no job runs to discover it."""
    aggs = []
    for value, prefix in values:
        m = F.when(F.col(category) == F.lit(value), F.col(measure))
        aggs += [F.avg(m).alias(f"{prefix}_mean_s"), F.stddev_samp(m).alias(f"{prefix}_stddev_s")]
    return df.groupBy(*keys).agg(*aggs)


def summary_of_groups(stats: DataFrame, measure: str, mean_name: str, stddev_name: str) -> DataFrame:
    """Unweighted mean and sample deviation of per-group values (one row)."""
    return stats.agg(*mean_stddev(measure, mean_name, stddev_name))


def area_centroid(longitude: str = "longitude", latitude: str = "latitude") -> list[Column]:
    """Aggregates: arithmetic mean of the coordinates (NULLs ignored)."""
    return [F.avg(longitude).alias("longitude"), F.avg(latitude).alias("latitude")]
