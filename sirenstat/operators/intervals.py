"""How many intervals are open at a moment.

The sweep over opening and closing events is split into hours. Each hour starts
from the sum of all changes before it, so no key has to be swept by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_S = 3600


def with_open_others(df: DataFrame, keys: Sequence[str], start: str, end: str, name: str = "open_others") -> DataFrame:
    """Add the number of other rows with the same ``keys`` whose interval is open
    at the row's ``start``. An interval holds its start but not its end; one that
    doesn't end after its start is never open. Starts and ends are not NULL."""
    held = [c for c in df.columns if c not in keys]
    opens = F.when(F.col(end) > F.col(start), 1).otherwise(0)
    row = F.struct(*held)
    events = (df.select(*keys, F.col(start).alias("__at"), opens.alias("__change"), row.alias("__row"))
              .unionByName(df.where(F.col(end) > F.col(start))
                           .select(*keys, F.col(end).alias("__at"), F.lit(-1).alias("__change"), F.lit(None).cast(df.select(row).schema[0].dataType).alias("__row")))
              .withColumn("__slice", F.floor(F.unix_timestamp("__at") / SLICE_S)))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*keys, "__slice").agg(F.sum("__change").alias("__net"))
               .select(*keys, "__slice", F.coalesce(F.sum("__net").over(earlier), F.lit(0)).alias("__carried")))
    within = Window.partitionBy(*keys, "__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("__open", F.sum("__change").over(within)).where("__row IS NOT NULL")
    return (swept.join(carried, [*keys, "__slice"])
            .select(*keys, "__row.*", (F.col("__carried") + F.col("__open") - F.col("__change")).alias(name)))
