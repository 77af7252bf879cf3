"""Label handling: alarm severity groups, borough names, ZIP text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenstat import profiles
from sirenstat.functions.timestamps import ColumnLike, _col


def classify_alarm(
    column: ColumnLike,
    groups=profiles.ALARM_GROUPS,
    default: str = profiles.UNCLASSIFIED_ALARM,
) -> Column:
    """Map a highest-alarm label to its severity group by exact whole match."""
    c = _col(column)
    expr = None
    for name, labels in groups:
        cond = c.isin(*labels)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def is_critical_alarm(column: ColumnLike) -> Column:
    """True for the critical highest-alarm labels, false otherwise (NULL too)."""
    return F.coalesce(_col(column).isin(*profiles.CRITICAL_ALARM_LABELS), F.lit(False))


def strip_code_prefix(column: ColumnLike) -> Column:
    """Drop a leading ``<digits> - `` code, e.g. ``3 - Staten Island``."""
    return F.regexp_replace(_col(column), r"^\d+ - ", "")


def canonical_borough(column: ColumnLike) -> Column:
    """Fold case and surrounding spaces of a borough name to its canonical
    form; other text is returned unchanged and NULL stays NULL."""
    c = _col(column)
    folded = F.lower(F.trim(c))
    expr = None
    for name in profiles.BOROUGH_NAMES:
        cond = folded == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(c)


def normalize_zip(column: ColumnLike) -> Column:
    """Five-digit ZIP from raw text: ``10453``, ``10453-0001`` and ``10453.0``
    (surrounding spaces allowed) give ``10453``; anything else gives NULL."""
    t = F.trim(_col(column))
    return F.when(t.rlike(r"^[0-9]{5}(-[0-9]{4}|\.0)?$"), F.substring(t, 1, 5))
