"""Gap-based sessions (bursts) per key, computed without ranking a whole key
in one task.

A session is a maximal run of events per key in which each event follows
the previous one by less than ``gap_s`` seconds. Events are first collapsed
to one row per (key, timestamp) with a count. Gaps are found inside
(key, calendar day) partitions, the previous event of a day's first event
comes from a per-day summary, and a session that runs across midnight
inherits its start from the per-day summary chain; windows over whole keys
only ever see one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, key: str, ts: str, gap_s: int) -> DataFrame:
    """One row per session: key, session_start, session_last (last event
    time) and incidents (events, repeats counted). Requires ``gap_s`` shorter
    than a day."""
    if gap_s >= 86400:
        raise ValueError("gap_s must be shorter than one day")
    ev = df.groupBy(key, ts).agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date(ts))
    secs = F.unix_timestamp(F.col(ts))
    daily = ev.groupBy(key, "day").agg(F.max(ts).alias("day_last"))
    w_days = Window.partitionBy(key).orderBy("day")
    daily = daily.withColumn("prev_day_last", F.lag("day_last").over(w_days))
    w_in_day = Window.partitionBy(key, "day").orderBy(ts)
    ev = ev.join(daily.select(key, "day", "prev_day_last"), [key, "day"])
    prev = F.coalesce(F.lag(ts).over(w_in_day), F.col("prev_day_last"))
    ev = ev.withColumn("starts", prev.isNull() | ((secs - F.unix_timestamp(prev)) >= gap_s))
    upto = w_in_day.rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("start_in_day", F.last(F.when(F.col("starts"), F.col(ts)), ignorenulls=True).over(upto))
    # Start of the session still open at the end of each day, carried forward
    # across days that open no session of their own.
    day_starts = ev.groupBy(key, "day").agg(F.max(F.when(F.col("starts"), F.col(ts))).alias("last_start"))
    carry = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("carried", F.last("last_start", ignorenulls=True).over(carry))
    ev = ev.join(day_starts.select(key, "day", "carried"), [key, "day"])
    ev = ev.withColumn("session_start", F.coalesce("start_in_day", "carried"))
    return ev.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_last"), F.sum("n").alias("incidents")
    )
