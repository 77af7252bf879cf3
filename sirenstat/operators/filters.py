"""Row filters used by the cleaning policies."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def allowlist_filter(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep exact, case-sensitive matches of ``values``; NULL is dropped."""
    return df.filter(F.col(column).isin(*values))


def require_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null."""
    return df.filter(_all(F.col(c).isNotNull() for c in columns))


def require_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all strictly above zero."""
    return df.filter(_all(F.col(c) > 0 for c in columns))


def year_range_filter(df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Keep rows with ``first <= column <= last``."""
    return df.filter(F.col(column).between(first, last))


def min_support_filter(df: DataFrame, count_column: str, n: int, inclusive: bool = True,
                       key: str | None = None) -> DataFrame:
    """HAVING on a group size: ``>= n`` when inclusive, else ``> n``;
    optionally also requires a non-null group ``key``."""
    c = F.col(count_column)
    cond = c >= n if inclusive else c > n
    if key is not None:
        cond = cond & F.col(key).isNotNull()
    return df.filter(cond)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with NULL, or NaN in numeric columns, in any listed column."""
    return df.na.drop(how="any", subset=list(subset))


def fill_missing(df: DataFrame, value=0, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN in numeric columns by ``value``."""
    return df.na.fill(value, subset=list(subset) if subset else None)
