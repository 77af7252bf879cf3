"""Joins and set operations between aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def left_enrich(stats: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Attach ``dim``'s columns by differently named keys; no match gives
    NULL and the right key is dropped. Both sides are aggregates, so AQE
    picks a broadcast from their measured sizes."""
    return stats.join(dim, stats[left_key] == dim[right_key], "left").drop(dim[right_key])


def full_coverage_join(stats: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join on ``key`` with one coalesced key column: rows
    from either side or both; NULL keys never match."""
    return stats.join(dim, on=key, how="full")


def period_enrich(stats: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach the same area's and period's facts (e.g. yearly traffic)."""
    return stats.join(facts, on=list(keys), how="left")


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def ordered_head(df: DataFrame, keys: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending key order (NULLs first)."""
    return df.orderBy(*keys).limit(n)
