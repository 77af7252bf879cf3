"""Timestamp text parsing and whole-second durations.

Incident logs carry local wall-clock times as text without a zone. They are
parsed to ``timestamp_ntz`` so that the value, and every difference of two
values, is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Fixed-width pattern fields: token -> (regex, field name).
_FIELDS = {
    "yyyy": (r"[0-9]{4}", "year"),
    "MM": (r"[0-9]{2}", "month"),
    "dd": (r"[0-9]{2}", "day"),
    "hh": (r"[0-9]{2}", "hour12"),
    "HH": (r"[0-9]{2}", "hour"),
    "mm": (r"[0-9]{2}", "minute"),
    "ss": (r"[0-9]{2}", "second"),
    "a": (r"[AP]M", "ampm"),
}


def _fixed_width_layout(pattern: str):
    """(regex, {field: (1-based start, length)}) for a pattern made only of
    fixed-width fields and non-letter separators; None otherwise."""
    regex, fields, i = "", {}, 0
    while i < len(pattern):
        for token in ("yyyy", "MM", "dd", "hh", "HH", "mm", "ss", "a"):
            if pattern.startswith(token, i):
                rx, name = _FIELDS[token]
                if name in fields:
                    return None
                fields[name] = (i + 1, len(token) if token != "a" else 2)
                regex += rx
                i += len(token)
                break
        else:
            ch = pattern[i]
            if ch.isalpha() or ch == "'":
                return None
            regex += "\\" + ch if not ch.isalnum() else ch
            i += 1
    if not {"year", "month", "day", "minute", "second"} <= set(fields):
        return None
    if ("hour12" in fields) == ("hour" in fields) or (("hour12" in fields) != ("ampm" in fields)):
        return None
    return "^" + regex + "$", fields


def parse_wallclock(column: ColumnLike, pattern: str) -> Column:
    """Parse text in ``pattern`` to a zone-less timestamp; NULL otherwise.

    For fixed-width patterns such as ``MM/dd/yyyy hh:mm:ss a`` the text must
    match the layout exactly (two-digit fields, 12-hour clock 01-12, AM or PM in capitals);
    the fields are cut out by position and assembled with
    ``try_make_timestamp_ntz``, which rejects impossible dates. This stays in
    generated code, costs a fraction of a formatter parse, never raises under
    ANSI mode, and does not depend on the session time zone (a time inside a
    daylight-saving gap keeps its face value). Other patterns fall back to
    Spark's formatter.
    """
    c = _col(column)
    layout = _fixed_width_layout(pattern)
    if layout is None:
        fmt = F.lit(pattern)
        return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))
    regex, fields = layout

    def part(name: str) -> Column:
        start, length = fields[name]
        return F.substring(c, start, length).try_cast("int")

    minute, second = part("minute"), part("second")
    ok = c.rlike(regex) & (minute <= 59) & (second <= 59)
    if "hour12" in fields:
        h12 = part("hour12")
        start, _ = fields["ampm"]
        pm = F.substring(c, start, 1) == F.lit("P")
        hour = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
        ok = ok & h12.between(1, 12)
    else:
        hour = part("hour")
        ok = ok & (hour <= 23)
    ts = F.call_function("try_make_timestamp_ntz", part("year"), part("month"), part("day"), hour, minute, second)
    return F.when(ok, ts)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (NULL if either is)."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def zoned_seconds_between(start: ColumnLike, end: ColumnLike, zone: str) -> Column:
    """Elapsed seconds when both wall-clock values are local times in ``zone``.

    A nonexistent spring-forward time moves forward by the gap; an ambiguous
    fall-back time takes the earlier offset.
    """
    tz, utc = F.lit(zone), F.lit("UTC")
    return F.unix_timestamp(F.convert_timezone(tz, utc, _col(end))) - F.unix_timestamp(
        F.convert_timezone(tz, utc, _col(start))
    )


def incident_year(column: ColumnLike) -> Column:
    """Calendar year of a timestamp."""
    return F.year(_col(column))
