"""The CSV files that the cities publish, read as the raw tables.

Columns are found by their published names, so their order and further columns
don't matter. A column that a report needs but the file lacks is an error when
the report reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenstat.sources.csv import csv_scan

# Raw column -> name in the published file.
PUBLISHED_COLUMNS: dict[str, dict[str, str]] = {
    "ny_fire_incidents": {
        "im_incident_key": "IM_INCIDENT_KEY",
        "fire_box": "FIRE_BOX",
        "incident_type_desc": "INCIDENT_TYPE_DESC",
        "incident_date_time": "INCIDENT_DATE_TIME",
        "arrival_date_time": "ARRIVAL_DATE_TIME",
        "last_unit_cleared_date_time": "LAST_UNIT_CLEARED_DATE_TIME",
        "highest_level_desc": "HIGHEST_LEVEL_DESC",
        "units_onscene": "UNITS_ONSCENE",
        "street_highway": "STREET_HIGHWAY",
        "zip_code": "ZIP_CODE",
        "borough_desc": "BOROUGH_DESC",
    },
    "ny_firehouses": {
        "facility_name": "FacilityName",
        "facility_address": "FacilityAddress",
        "borough": "Borough",
        "postcode": "Postcode",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "community_board": "Community Board",
        "council_district": "Community Council",
    },
    "sf_fire_calls": {
        "id": "ID",
        "incident_number": "Incident Number",
        "exposure_number": "Exposure Number",
        "call_number": "Call Number",
        "address": "Address",
        "incident_date": "Incident Date",
        "alarm_dttm": "Alarm DtTm",
        "arrival_dttm": "Arrival DtTm",
        "close_dttm": "Close DtTm",
        "city": "City",
        "zipcode": "zipcode",
        "battalion": "Battalion",
        "station_area": "Station Area",
        "suppression_units": "Suppression Units",
        "primary_situation": "Primary Situation",
        "neighborhood_district": "neighborhood_district",
        "longitude": "longitude",
        "latitude": "latitude",
        "data_loaded_at": "data_loaded_at",
    },
    "sf_fire_stations": {
        "fire_station": "Fire Station",
        "zipcode": "zipcode",
        "battalion": "Battalion",
    },
}


def csv_path(root: str, name: str) -> str:
    """Location of a city's own file for raw table ``name``."""
    return f"{root.rstrip('/')}/{name}.csv"


def read_published_csv(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Raw table ``name`` from a headered CSV file or folder with published
    column names; columns that the file lacks are left out."""
    names = PUBLISHED_COLUMNS[name]
    present = set(spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns)
    fields = [f for f in schema.fields if names[f.name] in present]
    table = csv_scan(spark, path, T.StructType([T.StructField(names[f.name], f.dataType) for f in fields]))
    return table.select(*[F.col(f"`{names[f.name]}`").alias(f.name) for f in fields])
