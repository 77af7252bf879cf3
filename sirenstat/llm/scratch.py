"""Tables an operator writes on its way, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sirenstat.sources.storage import output_path


class Scratch:
    """A new folder for intermediate Parquet tables, removed on leaving the
    ``with`` block. What is read from it must be used up or saved by then."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = output_path(spark, "llm", uuid.uuid4().hex)
        self._tables = 0

    def __enter__(self) -> Scratch:
        return self

    def save(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, write it and return it as read back."""
        self._tables += 1
        path = f"{self.path}/{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
