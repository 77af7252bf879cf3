"""Explicit schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, binds columns by name and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sirenstat.sources.city_csv import PUBLISHED_COLUMNS, csv_path, read_published_csv
from sirenstat.sources.storage import path_exists

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NY_INCIDENTS = _schema(
    ("im_incident_key", L),
    ("fire_box", S),
    ("incident_type_desc", S),
    ("incident_date_time", S),
    ("arrival_date_time", S),
    ("last_unit_cleared_date_time", S),
    ("highest_level_desc", S),
    ("units_onscene", I),
    ("street_highway", S),
    ("zip_code", S),
    ("borough_desc", S),
)

SF_CALLS = _schema(
    ("id", L),
    ("incident_number", L),
    ("exposure_number", I),
    ("call_number", L),
    ("address", S),
    ("incident_date", S),
    ("alarm_dttm", S),
    ("arrival_dttm", S),
    ("close_dttm", S),
    ("city", S),
    ("zipcode", S),
    ("battalion", S),
    ("station_area", L),
    ("suppression_units", I),
    ("primary_situation", S),
    ("neighborhood_district", S),
    ("longitude", D),
    ("latitude", D),
    ("data_loaded_at", T.TimestampType()),
)

NY_TRAFFIC = _schema(
    ("request_id", L),
    ("boro", S),
    ("yr", I),
    ("m", I),
    ("d", I),
    ("hh", I),
    ("mm", I),
    ("vol", L),
    ("segment_id", L),
    ("wkt_geom", S),
    ("street", S),
    ("from_st", S),
    ("to_st", S),
    ("direction", S),
)

NY_FIREHOUSES = _schema(
    ("facility_name", S),
    ("facility_address", S),
    ("borough", S),
    ("postcode", S),
    ("latitude", D),
    ("longitude", D),
    ("community_board", I),
    ("council_district", I),
)

SF_STATIONS = _schema(
    ("fire_station", L),
    ("zipcode", L),
    ("battalion", S),
)

SF_STATION_SITES = _schema(
    ("fire_station", L),
    ("address", S),
    ("longitude", D),
    ("latitude", D),
)

ZIP_AREAS = _schema(
    ("zip_code", S),
    ("city", S),
    ("longitude", D),
    ("latitude", D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "ny_fire_incidents": NY_INCIDENTS,
    "sf_fire_calls": SF_CALLS,
    "ny_traffic_counts": NY_TRAFFIC,
    "ny_firehouses": NY_FIREHOUSES,
    "sf_fire_stations": SF_STATIONS,
    "sf_station_sites": SF_STATION_SITES,
    "zip_areas": ZIP_AREAS,
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema: from
    Parquet, or from the city's own CSV file where that is what ``root`` holds."""
    schema = schema or RAW_SCHEMAS.get(name)
    if name in PUBLISHED_COLUMNS and path_exists(spark, csv_path(root, name)):
        return read_published_csv(spark, csv_path(root, name), name, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))
