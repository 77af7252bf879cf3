"""One-pass approximate summaries for dashboards that refresh often.

They use Spark's mergeable sketches (a Greenwald-Khanna quantile summary,
HyperLogLog++), so each group carries a fixed-size state through the
shuffle however many rows it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenstat.plans.incidents import ny_raw, with_times
from sirenstat.profiles import NEW_YORK

# Sketch settings: quantile rank error 1/accuracy, distinct-count relative
# standard deviation.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_zip_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of response per ZIP, exact n."""
    df = with_times(ny_raw(spark, root), NEW_YORK).filter(
        F.col("zip_code").isNotNull() & F.col("response_s").isNotNull()
    )
    q = F.percentile_approx("response_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return df.groupBy("zip_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "zip_code", "n", F.col("q")[0].cast("bigint").alias("p50_s"), F.col("q")[1].cast("bigint").alias("p90_s")
    )


def approx_distinct_incidents_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct incident keys per raw borough text and alarm
    year, never above the exact row count."""
    df = with_times(ny_raw(spark, root), NEW_YORK).filter(
        F.col("im_incident_key").isNotNull() & F.col("alarm_ts").isNotNull()
    )
    out = df.groupBy("borough_desc", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("im_incident_key", DISTINCT_RSD).alias("est"),
    )
    return out.select("borough_desc", "year", "rows", F.least("est", "rows").alias("approx_distinct_keys"))


def approx_top_incident_types(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent incident types with their counts.

    One aggregation pass with map-side combining gives exact counts (zero
    estimation error) at the cost of one partial row per distinct type and
    partition; the top ``n`` are then taken with a distributed ordered
    limit."""
    counts = ny_raw(spark, root).filter(F.col("incident_type_desc").isNotNull()).groupBy(
        F.col("incident_type_desc").alias("incident_type")
    ).agg(F.count(F.lit(1)).alias("est_rows"))
    order = [F.col("est_rows").desc(), F.col("incident_type").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "incident_type", "est_rows")
