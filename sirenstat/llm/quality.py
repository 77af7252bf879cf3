"""Text-quality classifier on random-indexing word vectors.

Every word and every word shape (``Xx,`` for "Hello,") has a fixed sparse
random index vector. Its context vector is the sum of the index vectors around
it in a sample of labelled texts. A document is the mean of its words' and
shapes' context vectors; a two-layer network maps that to a probability, whose
temperature is set on labelled texts that the network did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import TextBlock, blocks

WORDS, SHAPES, SIZE = 1 << 15, 1 << 12, 32

_KIND = np.arange(256, dtype=np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58] = 88, 120, 120, 57


def _index_vectors() -> np.ndarray:
    """Four +1 and four -1 in random places of each row."""
    rng = np.random.default_rng(5)
    places = np.argsort(rng.random((WORDS + SHAPES, SIZE)), axis=1)[:, :8]
    out = np.zeros((WORDS + SHAPES, SIZE), dtype=np.float32)
    np.put_along_axis(out, places[:, :4], 1, axis=1)
    np.put_along_axis(out, places[:, 4:], -1, axis=1)
    return out


def _units(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word and of its shape among the vectors, and each text's
    bounds among the words. A word equal to the one before has another shape."""
    starts, ends, bounds = block.words()
    words = block.hashes(starts, ends)
    kind = _KIND[block.data]
    keep = np.ones(len(kind), dtype=bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes = TextBlock(kind[keep], place[block.offsets]).hashes(place[starts], place[ends])
    again = np.zeros(len(words), dtype=np.uint64)
    again[1:] = words[1:] == words[:-1]
    return (words % np.uint64(WORDS)).astype(np.int64), ((shapes + again) % np.uint64(SHAPES)).astype(np.int64) + WORDS, bounds


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, total = _index_vectors(), np.zeros((WORDS + SHAPES, SIZE), dtype=np.float32)
    for batch in batches:
        for _, _, block in blocks(batch.column(0)):
            words, shapes, bounds = _units(block)
            if not len(words):
                continue
            own = index[words] + index[shapes]
            near = index[shapes].copy()
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in (1, 2):
                same = (text[step:] == text[:-step])[:, None]
                near[step:] += own[:-step] * same
                near[:-step] += own[step:] * same
            for column in range(SIZE):
                total[:, column] += np.bincount(words, near[:, column], WORDS + SHAPES) + np.bincount(shapes, near[:, column], WORDS + SHAPES)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def _pooled(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector beside mean shape vector of every text."""
    words, shapes, bounds = _units(block)
    out = np.zeros((len(block), 2 * SIZE), dtype=np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for side, rows in enumerate((words, shapes)):
            out[full, side * SIZE : (side + 1) * SIZE] = np.add.reduceat(vectors[rows], bounds[full], axis=0)
        out[full] /= np.diff(bounds)[full, None]
    return out


@dataclass
class QualityModel:
    """Context vectors, the scale of pooled vectors, and the network."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum((pooled - self.centre) / self.spread @ inner + inner_bias, 0) @ outer + outer_bias[0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 400, rate: float = 0.01) -> list[np.ndarray]:
    """Two layers trained by Adam on the log loss, with weight decay."""
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, 0.1, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, rounds + 1):
        inner = np.maximum(x @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3][0], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (inner > 0)
        for w, m, v, slope in zip(layers, first, second, (x.T @ back, back.sum(0), inner.T @ error, np.array([error.sum()]))):
            slope = slope + 1e-4 * w
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def train_quality(labelled: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Learn from (text, label) rows with label 0 or 1.

    At most ``sample_rows`` rows, those with the smallest text hashes, are
    used; vectors, network and temperature come from them alone. Null labels
    are ignored. Without rows of both labels every score is the share of 1,
    or 0.5 if there is none.
    """
    with Scratch(labelled.sparkSession) as scratch:
        sample = scratch.save(labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"))
                              .orderBy(F.xxhash64("text"), "label").limit(sample_rows)).coalesce(4)
        total = np.zeros((WORDS + SHAPES, SIZE), dtype=np.float32)
        for row in sample.select("text").mapInArrow(_context_sums, "total binary").toLocalIterator():
            total += np.frombuffer(row.total, dtype=np.float32).reshape(total.shape)
        vectors = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)

        def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high, block in blocks(batch.column(0)):
                    pooled = [x.tobytes() for x in _pooled(block, vectors)]
                    yield pa.RecordBatch.from_arrays([pa.array(pooled, pa.binary()), batch.column(1).slice(low, high - low)], ["pooled", "label"])

        rows = sample.mapInArrow(pool, "pooled binary, label double").collect()
    x = np.array([np.frombuffer(r.pooled, dtype=np.float32) for r in rows], dtype=np.float64).reshape(len(rows), 2 * SIZE)
    y = np.array([r.label for r in rows])
    centre, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
        constant = [np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, centre, spread, constant)
    aside = np.arange(len(x)) % 5 == 0
    model = QualityModel(vectors, centre, spread, _fit_network((x[~aside] - centre) / spread, y[~aside]))
    logits = model.logits(x[aside])
    loss = lambda t: np.logaddexp(0, np.where(y[aside] == 1, -logits, logits) / t).sum()
    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 given the text
    alone. Texts are read whole; null, empty and blank ones have the score of
    a text without words. A column named score is replaced."""
    columns = [c for c in docs.columns if c != "score"]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a fixed size: 5 MB of vectors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            scores = [known.scores(_pooled(block, known.vectors)) for _, _, block in blocks(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*batch.schema.names, "score"])

    kept = docs.select(*columns)
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))
