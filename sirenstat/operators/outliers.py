"""Tukey (interquartile-range) outlier trims with exact quartiles.

The fences come from one global aggregate over the population being trimmed.
They reach the row filter as scalar subqueries: Spark evaluates the merged
subquery once, broadcasts two numbers, and the trim stays one lazy plan with
no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.operators.cubes import cube_fences
from sirenstat.operators.quantiles import histogram_quantiles, percentile_disc, value_histogram
from sirenstat.sources.storage import checkpointed


def tukey_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: n, q1, q3, iqr, lower, upper for ``column`` (all NULL but
    n when there are no values)."""
    q = df.agg(
        F.count(column).alias("n"),
        percentile_disc(column, 0.25).alias("q1"),
        percentile_disc(column, 0.75).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "n", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def within_fences(df: DataFrame, column: str, fences: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose ``column`` lies in [lower, upper] of the
    one-row ``fences``; NULL values and NULL fences keep nothing."""
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    return df.filter(F.col(column).between(lower, upper))


def iqr_filter(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Keep values inside the global Tukey fences of ``column``, ends included."""
    return within_fences(df, column, tukey_fences(df, column, k))


def sequential_iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Trim column by column; each trim's quartiles come from the rows that
    survived the previous trims."""
    for c in columns:
        df = iqr_filter(df, c, k)
    return df


def trim_stages(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                stage_names: Sequence[str] | None = None) -> DataFrame:
    """One row per stage of a sequential trim: stage, rows_in, q1, q3,
    lower, upper, rows_out. ``df`` is read once, into row counts per combination
    of values; all stages work on these."""
    current = checkpointed(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    total = lambda cube: F.coalesce(cube.select(F.sum("n")).scalar(), F.lit(0)).cast("bigint")
    rows = []
    for name, c in zip(stage_names or columns, columns):
        fences = cube_fences(current.where(F.col(c).isNotNull()), c, k)
        survivors = within_fences(current, c, fences)
        rows.append(fences.select(F.lit(name).alias("stage"), total(current).alias("rows_in"), "q1", "q3", "lower", "upper",
                                  total(survivors).alias("rows_out")))
        current = survivors
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


FIXPOINT_SCHEMA = ("round int, rows_in bigint, q1 double, q3 double, lower double, upper double, "
                   "rows_out bigint")


def iterative_trim(df: DataFrame, column: str, k: float = 1.5, max_rounds: int = 50) -> DataFrame:
    """Repeat the global Tukey trim of ``column`` until a round removes
    nothing (or ``max_rounds``); one row per round: round, rows_in, q1, q3,
    lower, upper, rows_out.

    A trim keeps or drops all rows of one value together, so the rounds run
    on the (value, rows) histogram: ``df`` is scanned once, the histogram
    (bounded by the number of distinct values) is checkpointed, and the
    rows surviving round k are the values inside every fence so far. The
    driver reads one small statistics row per round to decide whether to
    stop."""
    spark = df.sparkSession
    hist = checkpointed(value_histogram(df, column))
    low, high = None, None
    rows = []
    for rnd in range(1, max_rounds + 1):
        current = hist if low is None else hist.filter(F.col("value").between(low, high))
        q = histogram_quantiles(current, [0.25, 0.75], ["q1", "q3"]).first()
        if q["n"] == 0:
            rows.append((rnd, 0, None, None, None, None, 0))
            break
        iqr = q["q3"] - q["q1"]
        lo, hi = q["q1"] - k * iqr, q["q3"] + k * iqr
        kept = current.filter(F.col("value").between(lo, hi)).select(F.sum("n")).first()[0] or 0
        rows.append((rnd, q["n"], q["q1"], q["q3"], lo, hi, kept))
        if kept == q["n"]:
            break
        low = lo if low is None else max(low, lo)
        high = hi if high is None else min(high, hi)
    return spark.createDataFrame(rows, FIXPOINT_SCHEMA)
