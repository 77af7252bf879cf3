"""Removing passages that a document shares with an earlier one.

Texts are cut into lines, at line breaks and after sentences, so a passage is
found wherever it was pasted. Every line begins and ends a run of lines that is
just long enough to be a passage. A run that an earlier document has leaves the
later one, wherever and however often it stands in either. The runs cover each
longer passage entirely, and only their hashes are compared, each with its
earliest holder, so the work grows with the number of lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import _BASE, TextBlock, _power_tables, blocks, mix, release_memory
from sirenstat.sources.storage import checkpointed

RUNS = "doc_id long, key long, run long, start int, stop int"


def text_lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines: hash of the words, number of words and first byte; and
    each text's bounds among the lines."""
    starts, ends, bounds = block.words()
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), starts, np.zeros(len(block) + 1, np.int64)
    breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
    new = np.ones(len(starts), dtype=bool)
    mark = np.isin(block.data, np.frombuffer(b".!?", np.uint8))  # a doubled one is decoration, not an end
    ended = mark[ends[:-1] - 1] & ~mark[np.maximum(ends[:-1] - 2, 0)]
    new[1:] = (breaks[starts[1:]] > breaks[ends[:-1]]) | ended
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.flatnonzero(new)
    powers, inverses = _power_tables(len(starts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block.hashes(starts, ends) * powers[: len(starts)])])
    after = np.append(first[1:], len(starts))
    return mix((sums[after] - sums[first]) * inverses[first] + _BASE), after - first, starts[first], np.searchsorted(first, bounds)


def common_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Blocks of ``later`` (start, end) that patience diff aligns with equal
    lines of ``earlier``: lines that occur once in both are matched in their
    longest common order and extended; the gaps between are treated alike."""
    if earlier == later:
        return [(0, len(later))]
    out, open_ = [], [(0, len(earlier), 0, len(later))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        if a >= a_end or b >= b_end:
            continue
        once = Counter(earlier[a:a_end])
        place = {line: i for i, line in enumerate(earlier[a:a_end], a) if once[line] == 1}
        there = Counter(later[b:b_end])
        pairs = [(place[line], i) for i, line in enumerate(later[b:b_end], b) if there[line] == 1 and line in place]
        tails, ends, back = [], [], [-1] * len(pairs)  # longest rising sequence of places in ``earlier``
        for i, (x, _) in enumerate(pairs):
            at = bisect_left(tails, x)
            back[i] = ends[at - 1] if at else -1
            tails[at:at + 1], ends[at:at + 1] = [x], [i]
        anchors, i = [], ends[-1] if ends else -1
        while i >= 0:
            anchors.append(pairs[i])
            i = back[i]
        for x, y in reversed(anchors):
            if y < b:
                continue  # inside the block before
            low = 0
            while x - low > a and y - low > b and earlier[x - low - 1] == later[y - low - 1]:
                low += 1
            high = 1
            while x + high < a_end and y + high < b_end and earlier[x + high] == later[y + high]:
                high += 1
            out.append((y - low, y + high))
            open_.append((a, x - low, b, y - low))
            a, b = x + high, y + high
        if anchors:
            open_.append((a, a_end, b, b_end))
    return out


def line_runs(lines: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of ``least_words`` words or more from each line on and
    up to each line, inside its text: hash, first line and line after the last."""
    words, at = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(lines))
    low, high = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
    stop = np.searchsorted(words, words[:-1] + least_words)
    start = np.searchsorted(words, words[1:] - least_words, side="right") - 1
    onward, back = stop <= high, start >= low
    back[onward[start] & (stop[start] == at + 1)] = False  # the same run
    starts, stops = np.concatenate([at[onward], start[back]]), np.concatenate([stop[onward], at[back] + 1])
    powers, inverses = _power_tables(len(lines))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * powers[: len(lines)])])
    return mix((sums[stops] - sums[starts]) * inverses[starts] + _BASE), starts, stops


def _runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(2), lower=True):
                lines, sizes, _, bounds = text_lines(block)
                if not len(lines):
                    continue
                hashes, starts, stops = line_runs(lines, sizes, bounds, least_words)
                text = np.searchsorted(bounds, starts, side="right") - 1
                rows = pa.array(text + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes.view(np.int64)),
                     pa.array((starts - bounds[text]).astype(np.int32)), pa.array((stops - bounds[text]).astype(np.int32))],
                    ["doc_id", "key", "run", "start", "stop"])
    return run


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed_words", T.IntegerType())]))
def _without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """Texts without the runs of lines in ``gone`` (start, stop, start, stop
    and so on); null where that is null."""
    out = []
    for text, runs in zip(texts, gone):
        if text is None or runs is None:
            out.append((None, 0))
            continue
        raw = text.encode()
        _, sizes, starts, _ = text_lines(TextBlock(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), lower=True))
        ends = np.append(starts[1:], len(raw))
        drop = np.zeros(len(starts), dtype=bool)
        for start, stop in np.asarray(runs, dtype=np.int64).reshape(-1, 2).tolist():
            drop[start:stop] = True
        kept = raw[: starts[0]] + b"".join(raw[s:e] for s, e, d in zip(starts.tolist(), ends.tolist(), drop.tolist()) if not d)
        out.append((kept.decode(), int(sizes[drop].sum())))
    release_memory()
    return pd.DataFrame(out, columns=["text", "removed_words"])


def remove_shared_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with passages removed that an earlier document has as well.

    Earlier means a smaller doc_id (null comes last), then a smaller hash of
    the text. A passage is a run of lines with ``least_words`` words or more.
    An exact copy of so many words is left without any. Rows equal in doc_id and text are one document: what
    is removed from one is removed from all. Null, empty and blank texts stay.
    Returns all columns of ``docs``, with ``removed_words`` added (or replaced).
    """
    text_key = F.xxhash64("text")
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.save(docs.select("doc_id", F.xxhash64("doc_id", text_key).alias("key"), "text").mapInArrow(_runs(least_words), RUNS))
        ranked = runs.select("run", "start", "stop", F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "key").alias("rank"))
        first = ranked.groupBy("run").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first <> last").select("run", "first")
        gone = (ranked.join(first, "run").where("rank <> first").groupBy(F.col("rank.key").alias("key"))
                .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("gone")))
        gone = checkpointed(gone)
    columns = [c for c in docs.columns if c != "removed_words"]
    keyed = docs.select(*columns, F.xxhash64("doc_id", text_key).alias("__key")).join(
        gone.select(F.col("key").alias("__key"), F.col("gone").alias("__gone")), "__key", "left")
    new = keyed.withColumn("__new", _without(F.when(F.col("__gone").isNotNull(), F.col("text")), "__gone"))
    return new.select(*[F.coalesce("__new.text", "text").alias(c) if c == "text" else F.col(c) for c in columns],
                      F.col("__new.removed_words").alias("removed_words"))
