"""From raw documents to packed training windows, stage by stage.

Every stage takes (spark, docs, root), works on all that the stage before kept
and returns a table; ``root`` is the folder with the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenstat.llm import queries
from sirenstat.llm.scratch import Scratch
from sirenstat.sources.storage import output_path

STAGES = [
    ("quality", queries.keep_good_quality),
    ("passages", queries.drop_shared_passages),
    ("near duplicates", queries.keep_one_of_group),
    ("decontamination", queries.drop_benchmark_leaks),
    ("packing", queries.pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read
    again by the next. Returns the packed windows, which stay on disk."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.save(stage(spark, docs, root))
        path = output_path(spark, "windows", scratch.path.rsplit("/", 1)[-1])
        STAGES[-1][1](spark, docs, root).write.parquet(path)
    return spark.read.parquet(path)
