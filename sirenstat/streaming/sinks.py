"""Restart-safe streaming plumbing: sources over the raw tables, checkpoint
locations, and an idempotent keyed-update sink.

Exactly-once comes from Spark's checkpoint (offsets and state) plus sinks
whose writes are keyed by the micro-batch id: a batch replayed after a
failure rewrites the same folder with the same rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from sirenstat import __version__
from sirenstat.sources.storage import finished_folders, output_path
from sirenstat.sources.tables import RAW_SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_raw(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
               source_dir: str | None = None) -> DataFrame:
    """Stream raw table ``name`` in file order with its declared schema.

    ``source_dir``, when given, is a folder of files landing over time (one
    micro-batch per ``max_files_per_trigger`` files); otherwise the table
    under ``root`` is read, whether it is one file or a folder of files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_dir:
        return reader.parquet(source_dir)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


# Folder layout of the sinks below; part of every job folder name, so that a
# job never resumes from a checkpoint whose outputs it would misread.
SINK_LAYOUT = "log-base-v3"


def job_folder(spark: SparkSession, job: str, root: str, source_dir: str | None = None,
               fingerprint: str = "") -> str:
    """Shared folder of one job over one input, holding its checkpoint and
    outputs; reruns over the same input resume from it. ``fingerprint``
    (the job's output schema) and the library version are part of the
    name, so a changed job starts a fresh checkpoint instead of resuming
    from state it cannot read."""
    key = "|".join([(source_dir or root).rstrip("/"), fingerprint, __version__, SINK_LAYOUT])
    return output_path(spark, "streams", job, hashlib.sha1(key.encode()).hexdigest()[:16])


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable later)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under ``path``, or no rows (with ``schema``) when no
    micro-batch has written there yet."""
    if not _is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class KeyedUpdateSink:
    """Sink for update-mode aggregations.

    Each micro-batch's changed rows go to ``<path>/log/batch_id=<n>``,
    overwritten on replay; the current table is the row of the highest
    batch id per key. ``compact`` writes that table as a base snapshot
    ``<path>/base/upto=<n>``; later reads combine the newest base with only
    the log batches after it (a partition filter skips the older folders),
    so reading stays bounded however long the stream runs."""

    def __init__(self, path: str, keys: Sequence[str], schema):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.logged = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/log/batch_id={batch_id}")

    def _bases(self, spark: SparkSession) -> list[int]:
        return finished_folders(spark, f"{self.path}/base", "upto=")

    def log_batches(self, spark: SparkSession) -> list[int]:
        return _numbered_folders(spark, f"{self.path}/log", "batch_id=")

    def _latest_rows(self, spark: SparkSession) -> DataFrame:
        bases = self._bases(spark)
        log = read_folder(spark, f"{self.path}/log", self.logged)
        if not bases:
            rows = log
        else:
            base = spark.read.schema(self.logged).parquet(f"{self.path}/base/upto={bases[-1]}")
            rows = base.unionByName(log.filter(F.col("batch_id") > bases[-1]))
        others = [c for c in self.logged.fieldNames() if c not in self.keys and c != "batch_id"]
        latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in others])).alias("__s")
        return rows.groupBy(*self.keys).agg(latest).select(
            *self.keys, F.col("__s.batch_id").alias("batch_id"), *[F.col(f"__s.{c}").alias(c) for c in others]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest_rows(spark).select(*self.schema.fieldNames())

    def pending(self, spark: SparkSession) -> int:
        """Log batches written after the newest base."""
        bases = self._bases(spark)
        return sum(1 for b in self.log_batches(spark) if not bases or b > bases[-1])

    def compact(self, spark: SparkSession) -> None:
        """Write the current table as a new base snapshot."""
        batches = self.log_batches(spark)
        if batches:
            self._latest_rows(spark).write.mode("overwrite").parquet(f"{self.path}/base/upto={batches[-1]}")


def _numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


class BatchFolderSink:
    """Append sink writing each micro-batch to ``<path>/batch_id=<n>``
    (overwritten on replay), optionally transformed first."""

    def __init__(self, path: str, schema, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.schema = schema
        self.transform = transform

    def write(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_folder(spark, self.path, self.schema)
