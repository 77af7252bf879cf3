"""Canonical incident tables and the shared cleaning policies.

* ``with_times``            - parsed times and durations for any city
* ``ny_typed`` / ``sf_typed`` - one canonical row per raw row
* ``ny_pretrim`` / ``ny_clean`` - the New York borough-study population
* ``sf_positive`` / ``sf_trimmed`` - the San Francisco ZIP-study population
* ``trimmed_cube``            - either city's rows under that policy, as counts
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions import (
    classify_alarm,
    incident_year,
    parse_wallclock,
    seconds_between,
    strip_code_prefix,
)
from sirenstat.operators.cubes import cube_fences, mark_sequential_trim, value_cube
from sirenstat.operators.filters import (
    allowlist_filter,
    require_complete,
    require_positive,
    year_range_filter,
)
from sirenstat.operators.outliers import iqr_filter, within_fences
from sirenstat.profiles import NEW_YORK, SAN_FRANCISCO, SourceProfile
from sirenstat.sources.tables import read_raw
from sirenstat.sources.storage import checkpointed


def with_times(df: DataFrame, profile: SourceProfile) -> DataFrame:
    """Add alarm/arrival/close timestamps, whole-second response, handling
    and total durations (negative values kept) and the alarm year.

    The parsed frame is observed under a unique name with counts of rows
    and of parsed alarm times, so a job can report how much of its input
    had an unusable alarm time. Spark never pushes a
    filter below an observation, so each time text is parsed exactly once
    per row rather than once for every later filter term that uses it.
    """
    p = profile.time_pattern
    df = df.withColumns({
        "alarm_ts": parse_wallclock(profile.alarm, p),
        "arrival_ts": parse_wallclock(profile.arrival, p),
        "close_ts": parse_wallclock(profile.close, p),
    })
    df = df.observe(
        f"parsed_times_{uuid.uuid4().hex}",
        F.count(F.lit(1)).alias("rows"),
        F.count("alarm_ts").alias("alarm_parsed"),
    )
    return df.withColumns({
        "response_s": seconds_between("alarm_ts", "arrival_ts"),
        "handling_s": seconds_between("arrival_ts", "close_ts"),
        "total_s": seconds_between("alarm_ts", "close_ts"),
        "year": incident_year("alarm_ts"),
    })


def ny_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, NEW_YORK.table)


def sf_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, SAN_FRANCISCO.table)


NY_TYPED_COLUMNS = [
    "incident_id", "incident_type", "alarm_ts", "arrival_ts", "close_ts", "borough",
    "alarm_level", "zip_code", "response_s", "handling_s", "total_s", "year", "alarm_group",
]


def ny_typed(raw: DataFrame) -> DataFrame:
    """One canonical row per raw New York row, bad rows included."""
    return ny_typed_from_times(with_times(raw, NEW_YORK))


def ny_typed_from_times(df: DataFrame, extra=()) -> DataFrame:
    """Canonical New York columns (plus ``extra`` passthrough columns) from
    raw rows that already carry times."""
    return df.select(
        F.col("im_incident_key").alias("incident_id"),
        F.col("incident_type_desc").alias("incident_type"),
        "alarm_ts", "arrival_ts", "close_ts",
        strip_code_prefix("borough_desc").alias("borough"),
        F.col("highest_level_desc").alias("alarm_level"),
        "zip_code", "response_s", "handling_s", "total_s", "year",
        classify_alarm("highest_level_desc").alias("alarm_group"),
        *extra,
    )


SF_TYPED_COLUMNS = [
    "id", "incident_number", "alarm_ts", "arrival_ts", "close_ts", "zip_code", "longitude",
    "latitude", "response_s", "handling_s", "total_s", "year", "data_loaded_at",
]


def sf_typed(raw: DataFrame) -> DataFrame:
    """One canonical row per raw San Francisco row."""
    df = with_times(raw, SAN_FRANCISCO)
    return df.select(
        "id", "incident_number", "alarm_ts", "arrival_ts", "close_ts",
        F.col("zipcode").alias("zip_code"), "longitude", "latitude",
        "response_s", "handling_s", "total_s", "year", "data_loaded_at",
    )


def ny_pretrim(raw: DataFrame, first_year: int = profiles.FIRST_YEAR,
               last_year: int = profiles.LAST_YEAR) -> DataFrame:
    """New York borough-study rows before the outlier trim.

    Valid prefixed borough, complete raw record (key, type, three time texts
    and alarm level checked as text, so a malformed close time survives),
    alarm year in range and a computable response time. Adds canonical
    columns ``borough`` (prefix stripped) and ``alarm_group``.
    """
    df = allowlist_filter(raw, "borough_desc", profiles.NY_BOROUGH_LABELS)
    df = require_complete(df, [
        "im_incident_key", "incident_type_desc", NEW_YORK.alarm, NEW_YORK.arrival,
        NEW_YORK.close, "highest_level_desc",
    ])
    df = with_times(df, NEW_YORK)
    df = year_range_filter(df, "year", first_year, last_year).filter(F.col("response_s").isNotNull())
    return df.withColumns({
        "borough": strip_code_prefix("borough_desc"),
        "alarm_group": classify_alarm("highest_level_desc"),
    })


def ny_clean(raw: DataFrame, k: float = profiles.TUKEY_K) -> DataFrame:
    """The cleaned, trimmed New York population: ``ny_pretrim`` rows whose
    response lies within the global Tukey fences of all pre-trim rows."""
    return iqr_filter(ny_pretrim(raw), "response_s", k)


def positive_times(df: DataFrame) -> DataFrame:
    """Rows with computable, strictly positive response and handling times."""
    return require_positive(require_complete(df, ["response_s", "handling_s"]), ["response_s", "handling_s"])


def sf_positive(raw: DataFrame) -> DataFrame:
    """San Francisco rows with positive times (any ZIP, NULL included)."""
    return positive_times(with_times(raw, SAN_FRANCISCO))


TRIMMED_TIMES = ["response_s", "handling_s"]


def marked_cube(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = (), k: float = profiles.TUKEY_K) -> DataFrame:
    """Rows with positive times, counted per ``keys``, response and handling
    time, with ``kept`` telling which survive the sequential trim of response
    and then handling. The rows are read once; what is checkpointed are counts,
    bounded by keys x distinct times."""
    cube = value_cube(positive_times(df), [*keys, "handling_s"], "response_s", extra)
    return mark_sequential_trim(checkpointed(cube), TRIMMED_TIMES, k)


def trimmed_cube(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = (), k: float = profiles.TUKEY_K) -> DataFrame:
    """The cells of ``marked_cube`` that survive both trims."""
    return marked_cube(df, keys, extra, k).where("kept").drop("kept")


def sf_trimmed(raw: DataFrame, k: float = profiles.TUKEY_K) -> DataFrame:
    """``sf_positive`` rows after the sequential response-then-handling trim,
    for reports that need more than counts. The fences come from a first pass
    that only counts rows per pair of times."""
    positive = sf_positive(raw)
    counts = checkpointed(value_cube(positive, ["handling_s"], "response_s"))
    fences = cube_fences(counts, "response_s", k)
    inner = cube_fences(within_fences(counts, "response_s", fences), "handling_s", k)
    return within_fences(within_fences(positive, "response_s", fences), "handling_s", inner)
