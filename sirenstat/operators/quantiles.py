"""Exact nearest-rank quantiles.

The p-quantile of n values is the value at 1-based rank ceil(p * n) of the
sorted non-null values. Spark's ``percentile_disc`` computes exactly that.
Its aggregation buffer is a value -> count map, so partial aggregation
collapses repeated values before the shuffle and the final merge holds one
counter per distinct value, not one entry per row; whole-second durations
have few distinct values even over billions of rows, which keeps a hot
group (one ZIP holding a third of all rows) cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentile_disc(column: str, p: float) -> Column:
    """Aggregate: exact nearest-rank ``p``-quantile of ``column`` (a double)."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row: ``n`` (non-null count) and one column per probability."""
    names = names or [f"q{int(round(p * 100))}" for p in probabilities]
    return df.agg(
        F.count(column).alias("n"),
        *[percentile_disc(column, p).alias(n) for p, n in zip(probabilities, names)],
    )


def grouped_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                      probabilities: Sequence[float], names: Sequence[str],
                      count_name: str | None = "n", as_long: bool = True) -> DataFrame:
    """Exact nearest-rank quantiles of ``column`` per group of ``keys``."""
    aggs = []
    if count_name:
        aggs.append(F.count(column).alias(count_name))
    for p, n in zip(probabilities, names):
        q = percentile_disc(column, p)
        aggs.append((q.cast("bigint") if as_long else q).alias(n))
    return df.groupBy(*keys).agg(*aggs)


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """(value, n) for each distinct non-null value of ``column``. Partial
    aggregation makes this one cheap pass; its size is the number of
    distinct values, not of rows."""
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def histogram_quantiles(hist: DataFrame, probabilities: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row: total count ``n`` and the exact nearest-rank quantiles of a
    (value, n) histogram - the smallest value whose cumulative count reaches
    ceil(p * total). The running sum spans the histogram in one ordered
    window, so it suits histograms of bounded size (distinct whole-second
    durations), not raw rows."""
    w = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("value", "n", F.sum("n").over(w).alias("cum"))
    total = hist.select(F.sum("n")).scalar()
    return cum.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * total), F.col("value"))).cast("double").alias(name)
          for p, name in zip(probabilities, names)],
    )
