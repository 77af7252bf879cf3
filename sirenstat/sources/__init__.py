"""Raw table schemas, readers, CSV sources and sinks, output locations."""

from sirenstat.sources.csv import csv_scan, write_csv
from sirenstat.sources.storage import output_path, work_root
from sirenstat.sources.tables import RAW_SCHEMAS, read_raw, table_path

__all__ = ["RAW_SCHEMAS", "csv_scan", "output_path", "read_raw", "table_path", "work_root", "write_csv"]
