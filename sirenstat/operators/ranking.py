"""Top-k per group without ranking a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", spread_by: str | None = None, spread: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` by ``order`` (ties must
    be broken by ``order`` itself for a deterministic result).

    With ``spread_by``, rows are first ranked inside ``spread`` hash slices
    of that column and only each slice's top k go on to the final ranking:
    a global top-k row is always in its slice's top k, so the answer is
    exact while no task ever ranks a whole large group."""
    if spread_by is not None:
        df = df.withColumn("__slice", F.abs(F.xxhash64(spread_by)) % spread)
        w_local = Window.partitionBy(*keys, "__slice").orderBy(*order)
        df = df.withColumn("__r", F.row_number().over(w_local)).filter(F.col("__r") <= k).drop("__r", "__slice")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)
