"""Least squares on rows already counted per combination of factors.

Each task adds up the products of all pairs of terms over its cells. What
reaches the driver is one small matrix, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_SCHEMA = "term string, incidents bigint, coefficient_s double, std_error_s double"
DEPENDENT = 1e-9  # share of a term that the earlier ones must leave unexplained


def _products(levels: Sequence[tuple[str, object]], measures: Sequence[str]):
    """Sums (i, j, value) over a task's cells. Term i is the intercept, then the
    levels, then the measures; behind them stand the outcome and, in a row of its
    own, the number of rows in which a term isn't 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 1 + len(levels) + len(measures)
        sums = np.zeros((width + 2, width + 1))
        for batch in batches:
            cells = {name: np.array(column.to_pylist()) for name, column in zip(batch.schema.names, batch.columns)}
            x = np.stack([np.ones(batch.num_rows), *[cells[c] == value for c, value in levels], *[cells[m] for m in measures]], axis=1).astype(float)
            weighted = x * cells["n"][:, None]
            sums[:width, :width] += x.T @ weighted
            sums[width, :width] += cells["total"] @ x
            sums[width, width] += cells["squares"].sum()
            sums[width + 1, :width] += cells["n"] @ (x != 0)
        i, j = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(sums.ravel())], ["i", "j", "value"])
    return run


def _independent(gram: np.ndarray) -> list[int]:
    """Terms that are no linear combination of earlier ones."""
    kept: list[int] = []
    for term in range(len(gram)):
        explained = gram[term, kept] @ np.linalg.solve(gram[np.ix_(kept, kept)], gram[kept, term]) if kept else 0.0
        if gram[term, term] - explained > DEPENDENT * gram[term, term]:
            kept.append(term)
    return kept


def fit_cells(cells: DataFrame, factors: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Ordinary least squares of an outcome on categorical and numeric terms.

    Each cell has the ``factors`` (few values each, not NULL), the ``measures``,
    the number of rows ``n`` and the ``total`` and ``squares`` of their outcome.
    Returns a row per term in order: the intercept, ``factor=value`` for every
    value but the lowest, and the measures, each with the rows in which it isn't
    0, its coefficient and classical standard error. A combination of earlier
    terms is left out of the fit and has neither; without residual degrees of
    freedom there are no errors."""
    found = cells.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in factors]).first()
    levels = [(c, value) for c in factors for value in found[c][1:]]
    terms = ["intercept", *(f"{c}={value}" for c, value in levels), *measures]
    width = len(terms)
    sums = np.zeros((width + 2, width + 1))
    parts = cells.select(*factors, *measures, "n", "total", "squares").mapInArrow(_products(levels, measures), "i long, j long, value double")
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        sums[i, j] = value
    gram, product = sums[:width, :width], sums[width, :width]
    kept = _independent(gram)
    result = [[term, int(rows), None, None] for term, rows in zip(terms, sums[width + 1])]
    if kept:
        inverse = np.linalg.inv(gram[np.ix_(kept, kept)])
        best = inverse @ product[kept]
        freedom = round(gram[0, 0]) - len(kept)
        residual = max(sums[width, width] - best @ product[kept], 0.0)
        for place, term in enumerate(kept):
            result[term][2] = float(best[place])
            result[term][3] = float(np.sqrt(residual / freedom * inverse[place, place])) if freedom > 0 else None
    return cells.sparkSession.createDataFrame(result, FIT_SCHEMA)
