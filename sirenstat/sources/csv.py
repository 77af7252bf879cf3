"""Headered CSV source and sink.

The sink writes NULL as an empty field and keeps surrounding spaces, so a
typed read-back with the same schema returns the same rows; ZIP text stays
text, leading zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite folder ``path`` with ``df`` as headered CSV; returns ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')  # a quote inside a field is doubled
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Read-side stand-in for a quoted empty field, so that "" (empty text) and an
# empty field (NULL) stay distinct; it is mapped back to "" after reading.
_EMPTY_MARK = "\u0000empty\u0000"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV folder.

    Without a schema, types are inferred. With one, every column is read as
    text and cast by *name* (a CSV schema otherwise binds by position), so
    the file may hold extra columns or a different order. An empty field is
    NULL, a quoted empty field is empty text.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)  # quoted text may hold line breaks
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.option("inferSchema", False).csv(path)

    def column(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if f.dataType == T.StringType():
            return F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        return c.try_cast(f.dataType).alias(f.name)

    return raw.select(*[column(f) for f in schema.fields])
