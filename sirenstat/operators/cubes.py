"""Trimmed statistics from a value cube, in one pass over the rows.

A Tukey trim keeps or drops all rows with the same value together, and the
mean and deviation of a group only need row counts per value. So rows are
first collapsed to a cube of (group keys..., value, n): one pass over the
raw rows, with partial aggregation before the shuffle, and a result whose
size is bounded by keys x distinct values (whole-second durations), not by
rows. The fences come from the cube's value histogram (the cube's shuffle
is reused by that subquery rather than recomputed), and the statistics are
weighted sums over the values inside the fences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenstat.operators.quantiles import histogram_quantiles


def value_cube(df: DataFrame, keys: Sequence[str], value: str, extra: Sequence[Column] = ()) -> DataFrame:
    """(keys..., value, n, extra...) for rows whose ``value`` is not NULL;
    ``extra`` are further aggregates per cell (for example sums of another
    measure), which stay exact under a trim on ``value`` because a trim
    keeps or drops whole cells."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"), *extra)


def moment_sums(measure: str, prefix: str) -> list[Column]:
    """Per-cell count, sum and sum of squares of ``measure`` (NULLs skipped),
    named ``<prefix>_n``, ``<prefix>_s1``, ``<prefix>_s2``."""
    v = F.col(measure).cast("double")
    return [F.count(measure).alias(f"{prefix}_n"), F.sum(v).alias(f"{prefix}_s1"), F.sum(v * v).alias(f"{prefix}_s2")]


def moments_mean_stddev(prefix: str, mean_name: str, stddev_name: str) -> list[Column]:
    """Aggregates over cube cells carrying ``moment_sums``: mean and sample
    deviation of the measure (NULL without rows, deviation NULL for one)."""
    cnt = F.sum(f"{prefix}_n")
    s1, s2 = F.sum(f"{prefix}_s1"), F.sum(f"{prefix}_s2")
    var = F.greatest((s2 - s1 * s1 / cnt) / (cnt - 1), F.lit(0.0))
    return [F.when(cnt > 0, s1 / cnt).alias(mean_name), F.when(cnt > 1, F.sqrt(var)).alias(stddev_name)]


def cube_fences(cube: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """One row: n, q1, q3, iqr, lower, upper of the values in ``cube``
    (nearest-rank quartiles over all its rows)."""
    hist = cube.groupBy(F.col(value).alias("value")).agg(F.sum("n").alias("n"))
    q = histogram_quantiles(hist, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("n", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def trim_cube(cube: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """The cube cells whose value lies inside the global Tukey fences."""
    fences = cube_fences(cube, value, k)
    return cube.filter(F.col(value).between(fences.select("lower").scalar(), fences.select("upper").scalar()))


def mark_sequential_trim(cube: DataFrame, values: Sequence[str], k: float = 1.5) -> DataFrame:
    """Add ``kept`` to a cube of several values: whether a cell survives Tukey
    trims of one value after the other, each with the survivors' quartiles. The
    cube is read once per value to find two numbers, so it should be checkpointed."""
    kept = F.lit(True)
    for value in values:
        fences = cube_fences(cube.where(kept), value, k).first()
        kept = kept & F.col(value).between(fences["lower"], fences["upper"])
    return cube.withColumn("kept", F.coalesce(kept, F.lit(False)))


def weighted_mean_stddev(value: str, mean_name: str, stddev_name: str, where: Column | None = None,
                         count_name: str | None = None) -> list[Column]:
    """Aggregates over cube cells: mean and sample deviation of ``value``
    weighted by the cell counts ``n`` (NULL deviation for one row, NULL for
    no rows), optionally restricted to cells matching ``where``."""
    n = F.col("n") if where is None else F.when(where, F.col("n"))
    v = F.col(value).cast("double")
    cnt = F.sum(n)
    s1 = F.sum(n * v)
    s2 = F.sum(n * v * v)
    mean = s1 / cnt
    var = F.greatest((s2 - s1 * s1 / cnt) / (cnt - 1), F.lit(0.0))
    out = [mean.alias(mean_name), F.when(cnt > 1, F.sqrt(var)).alias(stddev_name)]
    if count_name:
        out.append(F.coalesce(cnt, F.lit(0)).cast("bigint").alias(count_name))
    return out


def cube_quantile(cube: DataFrame, keys: Sequence[str], value: str, p: float, name: str) -> DataFrame:
    """Per ``keys``: the exact nearest-rank ``p``-quantile of ``value`` over
    a (keys..., value, n) cube - the smallest value whose cumulative count
    reaches ceil(p * group rows). Each window spans one group's distinct
    values, never its rows."""
    order = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = cube.select(*keys, value, F.sum("n").over(order).alias("__cum"), F.sum("n").over(whole).alias("__tot"))
    reached = F.col("__cum") >= F.ceil(F.lit(p) * F.col("__tot"))
    return cum.groupBy(*keys).agg(F.min(F.when(reached, F.col(value))).alias(name))
