"""The part of a suffix tree that reaches over whole words.

A run is two or three tokens next to each other in one text, which begins and
ends with a mark. Its context is the run without its last token. A context is
kept if it is frequent enough and tells the tokens after it better than the
context without its first token, where each occurrence is judged by the others
only. The tree is a table in Spark, so it grows with the texts: every run that
occurs twice after a kept context has a row. The probability of a run's last
token adds up, as logarithms, from one value of every run and context that ends
there, so a text is scored by looking up sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import blocks, mix

MARK = np.uint64(0)
LONGEST_RUN = 3
#: Taken from the count of every run and given to the shorter context's tokens.
DISCOUNT = 0.75
#: Rows of a batch whose runs are held at once.
ROWS = 4000
FILTER_BITS = 26


def with_marks(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes with a mark before the first text and after every one,
    and for each of these tokens the text that it belongs to."""
    tokens = np.concatenate([[MARK], np.insert(words, bounds[1:], MARK)])
    ended = np.cumsum(tokens == MARK)
    return tokens, np.concatenate([[0], ended[:-1] - 1])


def runs(tokens: np.ndarray, longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from two: whether a run of one text ends at a token, and
    the hashes of its context, of the run without its first token and its own."""
    own, inside = tokens, np.ones(len(tokens), dtype=bool)
    for length in range(2, longest + 1):
        inside = inside.copy()
        inside[: length - 1] = False
        if length > 2:
            inside[length - 2 :] &= tokens[: len(tokens) - length + 2] != MARK
        context, shorter = np.concatenate([[MARK], own[:-1]]), own
        own = _run_hash(context, shorter)
        yield inside, context, shorter, own


def _run_hash(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter + np.uint64(1))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the low bits of all ``key``: what it lacks is surely not among
    them. It has 8 MB at most; false hits cost time but change no result."""
    rows = (keys.groupBy(F.shiftright(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1), 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) > 0


def _count_runs(length: int, usual, repeated):
    """Count the runs of one length whose context may be a usual one. Only those
    that can occur twice matter, so the rest of the run must be ``repeated``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                words, bounds = [], [np.zeros(1, np.int64)]
                for _, _, block in blocks(batch.column(0).slice(low, ROWS), lower=True):
                    starts, ends, cuts = block.words()
                    bounds.append(cuts[1:] + bounds[-1][-1])
                    words.append(block.hashes(starts, ends))
                tokens, _ = with_marks(np.concatenate(words), np.concatenate(bounds))
                *_, (inside, context, shorter, own) = runs(tokens, length)
                chosen = np.flatnonzero(inside & may_hold(usual.value, context) & may_hold(repeated.value, shorter))
                _, first, times = np.unique(own[chosen], return_index=True, return_counts=True)
                at = chosen[first]
                yield pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(shorter[at].view(np.int64)), pa.array(times.astype(np.int64))],
                                                 ["context", "shorter", "n"])
    return run


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, shorter = (np.asarray(batch.column(i)).view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(_run_hash(context, shorter).view(np.int64)), *batch.columns], ["key", *batch.schema.names])


def grow_contexts(texts: DataFrame, words: DataFrame, scratch: Scratch, least: int = 8, divergence: float = 10.0) -> DataFrame:
    """Learn contexts of words from the ``text`` column.

    ``words`` has every token's key, count n and log10 probability without
    context, ``chance``. A context needs ``least`` occurrences, and the tokens
    after it must gain ``divergence`` nats. Returns what each run and context
    adds to the log10 probability of a text that it occurs in (key, times, value).
    """
    share = texts.sparkSession.sparkContext.broadcast
    nodes, values = words, []
    for length in range(2, LONGEST_RUN + 1):
        usual = nodes.where(F.col("n") >= least)
        count = _count_runs(length, share(key_filter(usual)), share(key_filter(nodes.where("n > 1"))))
        # dealt before they are added up: most runs occur once, so adding them up first saves nothing
        counted = (texts.select("text").mapInArrow(count, "context long, shorter long, n long")
                   .repartition("context", "shorter").groupBy("context", "shorter").agg(F.sum("n").alias("n")).where("n > 1")
                   .mapInArrow(_with_key, "key long, context long, shorter long, n long"))
        steps = scratch.save(counted.join(usual.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
                             .join(nodes.select(F.col("key").alias("shorter"), "chance"), "shorter").drop("shorter"))
        rest = steps.groupBy("context").agg((1 - F.sum(F.col("n") - DISCOUNT) / F.max("total")).alias("rest"))
        more = lambda n: F.log10((n - DISCOUNT) / (F.col("total") * F.col("rest") * F.pow(F.lit(10.0), "chance")) + 1)
        # without one occurrence, a run that occurs twice would have no row
        gained = F.coalesce(F.sum(F.when(F.col("n") > 2, F.col("n") * more(F.col("n") - 1))), F.lit(0.0)) + F.max("total") * F.log10(F.max("rest"))
        kept = scratch.save(steps.join(rest, "context").groupBy("context").agg(F.max("rest").alias("rest"), gained.alias("gained"))
                            .where(F.col("gained") >= divergence / math.log(10)).select("context", F.log10("rest").cast("float").alias("back"), "rest"))
        nodes = steps.join(kept, "context", "left").withColumn("value", more(F.col("n")).cast("float")).select(
            "key", "n", (F.col("chance") + F.coalesce(F.col("back") + F.col("value"), F.lit(0))).cast("float").alias("chance"), "value")
        if length < LONGEST_RUN:
            nodes = scratch.save(nodes)
        values += [nodes.where("value is not null").select("key", F.col("n").alias("times"), "value"),
                   kept.select(F.col("context").alias("key"), F.lit(0).cast("long").alias("times"), F.col("back").alias("value"))]
    return reduce(DataFrame.union, values)
