"""Writing finished reports to the shared output folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sirenstat.sources.csv import csv_scan, write_csv
from sirenstat.sources.storage import checkpointed, output_path, source_tag, table_versions


def publish_csv(spark: SparkSession, root: str, df: DataFrame, name: str,
                order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite report ``name`` of source ``root`` with ``df`` as headered CSV
    and return the typed rows read back from it (optionally sorted). Reports are
    small, so a checkpointed copy is returned: a later run that replaces the
    folder leaves it readable."""
    path = write_csv(df, output_path(spark, "reports", name, source_tag(root)))
    back = csv_scan(spark, path, df.schema)
    return checkpointed(back.orderBy(*order_by) if order_by else back)


def publish_parquet(spark: SparkSession, root: str, df: DataFrame, name: str,
                    partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` of source ``root``
    (Parquet) and return it read back. Earlier versions stay as they are, so
    what was read from them stays valid.

    ``partition_by`` gives one folder per value (for folder pruning on
    filters); ``cluster_by`` range-partitions and sorts the rows by those
    columns first, so each task writes a few files covering a narrow key
    range and Parquet min/max statistics can skip row groups."""
    folder = output_path(spark, "tables", name, source_tag(root))
    path = f"{folder}/v={max(table_versions(spark, folder), default=0) + 1}"
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
