"""Column expressions: everything here maps Columns to Columns and runs
inside Spark's generated code (no Python per row)."""

from sirenstat.functions.labels import (
    canonical_borough,
    classify_alarm,
    is_critical_alarm,
    normalize_zip,
    strip_code_prefix,
)
from sirenstat.functions.timestamps import (
    incident_year,
    parse_wallclock,
    seconds_between,
    zoned_seconds_between,
)

__all__ = [
    "canonical_borough",
    "classify_alarm",
    "incident_year",
    "is_critical_alarm",
    "normalize_zip",
    "parse_wallclock",
    "seconds_between",
    "strip_code_prefix",
    "zoned_seconds_between",
]
