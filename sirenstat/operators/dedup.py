"""Latest-version and first-delivery de-duplication, and duplicate-key
analysis. Every operator here is an aggregation, so Spark keeps one
candidate row per key and input partition before the shuffle and a key that
holds a large share of all rows never lands whole in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Sequence[Column | str], largest: bool) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is largest (or
    smallest). Struct comparison orders NULL below any value."""
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(key).agg(agg.alias("__best")).select(key, *[F.col(f"__best.{c}").alias(c) for c in others])


def latest_version(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` tuple."""
    return _pick(df, key, order, largest=True).select(*df.columns)


def upsert_latest(curated: DataFrame | None, delivery: DataFrame, key: str,
                  order: Sequence[Column | str]) -> DataFrame:
    """Merge ``delivery`` into ``curated`` by ``key`` (update or insert),
    keeping the latest version. Merging is associative and idempotent:
    merging deliveries one by one, all at once, or the same one twice gives
    the same table."""
    merged = delivery if curated is None else curated.select(*delivery.columns).unionByName(delivery)
    return latest_version(merged, key, order)


def duplicate_key_report(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: row_count, version_count
    (distinct rows, NULL equal to NULL), conflicting, and the sorted names
    of columns taking more than one value (NULL counted as a value).

    Repeated keys are found first, from the key column alone, so only their rows
    are shuffled whole. Exact copies are collapsed (group by every column), then each key
    is summarised with min/max/count per column: a column varies when its
    min and max differ or when it holds both NULL and non-NULL values."""
    cols = [c for c in df.columns if c != key]
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(key)
    versions = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("version_count")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}"), F.count(c).alias(f"__cnt{i}")]
    per_key = versions.groupBy(key).agg(*aggs).filter(F.col("row_count") > 1)
    flags = [
        F.when(
            (F.col(f"__min{i}") != F.col(f"__max{i}"))
            | ((F.col(f"__cnt{i}") > 0) & (F.col(f"__cnt{i}") < F.col("version_count"))),
            F.lit(c),
        )
        for i, c in enumerate(cols)
    ]
    differing = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return per_key.select(
        key, "row_count", "version_count", (F.col("version_count") > 1).alias("conflicting"),
        differing.alias("differing_columns"),
    )
