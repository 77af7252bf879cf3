"""Tail of the F distribution as a column expression.

The tail is an incomplete beta integral, evaluated by its continued fraction.
Logarithms of gamma functions are taken as differences, so that large degrees of
freedom cost no precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 8  # Stirling's series is used from this argument on


def _series(z: Column) -> Column:
    """What Stirling's formula lacks to log gamma(z)."""
    return 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)


def _log_gamma(z: Column) -> Column:
    far = z + _SHIFT
    below = sum((F.log(z + i) for i in range(1, _SHIFT)), F.log(z))
    return (far - 0.5) * F.log(far) - far + 0.5 * math.log(2 * math.pi) + _series(far) - below


def _log_gamma_step(z: Column, step: Column) -> Column:
    """log gamma(z + step) - log gamma(z)."""
    far = z + _SHIFT
    below = sum((F.log1p(step / (z + i)) for i in range(1, _SHIFT)), F.log1p(step / z))
    return (far - 0.5) * F.log1p(step / far) + step * F.log(far + step) - step + _series(far + step) - _series(far) - below


def _fraction(a: Column, b: Column, x: Column) -> Column:
    """Continued fraction of the incomplete beta integral over 0..x, from the
    front with the ratios of neighbouring numerators and denominators."""
    steps = F.sequence(F.lit(1), F.ceil(4 * F.sqrt(F.greatest(a, b))).cast("int") + 60)
    start = F.struct(F.lit(1.0).alias("top"), (1 / (1 - (a + b) * x / (a + 1))).alias("low"), (1 / (1 - (a + b) * x / (a + 1))).alias("value"))

    def add(state: Column, part: Column) -> Column:
        top, low = 1 + part / state["top"], 1 / (1 + part * state["low"])
        return F.struct(top.alias("top"), low.alias("low"), (state["value"] * top * low).alias("value"))

    # each step adds an even and an odd term
    terms = F.flatten(F.transform(steps, lambda m: F.array(
        m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)))))
    return F.aggregate(terms, start, add, lambda state: state["value"])


def f_tail(value: Column, groups_df: Column, rows_df: Column) -> Column:
    """Probability that an F variable with these degrees of freedom exceeds
    ``value`` (0 or more); NULL if any of them is."""
    a, b = groups_df / 2.0, rows_df / 2.0
    odds = groups_df * value / rows_df
    x = odds / (1 + odds)
    front = F.exp(a * F.log(x) - b * F.log1p(odds) + _log_gamma_step(b, a) - _log_gamma(a))
    below = 1 - front * _fraction(a, b, x) / a
    above = front * _fraction(b, a, 1 / (1 + odds)) / b
    return F.when(value == 0, 1.0).otherwise(F.when(x < (a + 1) / (a + b + 2), below).otherwise(above))
