"""Code lists and per-city source profiles.

A profile says how one city's raw incident log maps onto the canonical
incident columns and which cleaning policy its reports use by default.
"""

from __future__ import annotations

from dataclasses import dataclass

# Borough labels accepted by the New York cleaning step, exactly as keyed in
# the incident log (prefix, case and spacing all matter).
NY_BOROUGH_LABELS = (
    "1 - Manhattan",
    "2 - Bronx",
    "3 - Staten Island",
    "4 - Brooklyn",
    "5 - Queens",
)

# Canonical borough names, used to fold case and spacing variants in the
# traffic counts and firehouse list.
BOROUGH_NAMES = ("Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island")

# Highest-alarm labels per severity group, matched on the whole label.
INITIAL_ALARM_LABELS = ("0 - Initial alarm", "00 - Complaint/Still")
STANDARD_ALARM_LABELS = (
    "1 - More than initial alarm, less than Signal 7-5",
    "11 - First Alarm",
    "2 - 2nd alarm",
    "22 - Second Alarm",
)
CRITICAL_ALARM_LABELS = (
    "7 - Signal 7-5",
    "75 - All Hands Working",
    "3 - 3rd alarm",
    "33 - Third Alarm",
    "4 - 4th alarm",
    "44 - Fourth Alarm",
    "5 - 5th alarm",
    "55 - Fifth Alarm",
    "66 - Sixth Alarm",
    "77 - Seventh Alarm",
    "88 - Eighth Alarm",
)
RECOGNISED_ALARM_LABELS = INITIAL_ALARM_LABELS + STANDARD_ALARM_LABELS + CRITICAL_ALARM_LABELS

INITIAL_ALARM = "Initial Alarm"
STANDARD_ALARM = "Standard Alarm"
CRITICAL_ALARM = "Critical Alarm"
UNCLASSIFIED_ALARM = "Unclassified Alarm"

# (group name, labels) in the order the severity reports lay out columns.
ALARM_GROUPS = (
    (INITIAL_ALARM, INITIAL_ALARM_LABELS),
    (STANDARD_ALARM, STANDARD_ALARM_LABELS),
    (CRITICAL_ALARM, CRITICAL_ALARM_LABELS),
)

# Timestamp text formats of the two incident logs (12-hour clock, no zone).
NY_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"
SF_TIME_PATTERN = "yyyy/MM/dd hh:mm:ss a"

NEW_YORK_ZONE = "America/New_York"

# Default study window of the borough reports and the Tukey multiplier.
FIRST_YEAR = 2013
LAST_YEAR = 2023
TUKEY_K = 1.5
MIN_ZIP_INCIDENTS = 1000


@dataclass(frozen=True)
class SourceProfile:
    """How one raw incident log maps onto canonical incident columns."""

    city: str
    table: str
    time_pattern: str
    alarm: str
    arrival: str
    close: str
    zip_code: str
    counted: str | None  # column whose non-null values form the incident count


NEW_YORK = SourceProfile(
    city="New York",
    table="ny_fire_incidents",
    time_pattern=NY_TIME_PATTERN,
    alarm="incident_date_time",
    arrival="arrival_date_time",
    close="last_unit_cleared_date_time",
    zip_code="zip_code",
    counted="im_incident_key",
)

SAN_FRANCISCO = SourceProfile(
    city="San Francisco",
    table="sf_fire_calls",
    time_pattern=SF_TIME_PATTERN,
    alarm="alarm_dttm",
    arrival="arrival_dttm",
    close="close_dttm",
    zip_code="zipcode",
    counted="id",
)
