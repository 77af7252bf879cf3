"""Column profile of a table: name, position, type and non-null count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, position,
    data_type, non_null (NaN counts as a value) and the table's row_count.
    Computed with a single aggregate over the table, then unpivoted."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
                         F.inline(entries)).select(
        "table_name", "column_name", "position", "data_type", "non_null", "row_count"
    )
