"""Aligning the tokens of two tokenizers on the same texts.

The alignment divides and conquers: in each text it looks for a byte offset near
the middle at which both tokenizers end a token, and goes on with both halves. A
part without such an offset is a group; every token of one side in it is linked
with every token of the other. All texts of a block are divided at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sirenstat.llm.encoding import byte_letters, read_spec
from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import release_memory
from sirenstat.sources.storage import checkpointed

KNOWN_PIECES = 3 << 17  # pieces of text whose ids a task remembers
PIECES_AT_ONCE = 1 << 13
CHARS_AT_ONCE = 1 << 19
LARGE_GROUP = 1 << 12  # links from which a group's repeated ids are counted first
FREQUENT_PAIRS = 1 << 19  # most id pairs whose counts are broadcast

_OUTER_OR_WIDE_SPACE = re.compile(r"\A[ ]|\s[ ]|[ ]\Z")
_CUT = re.compile(r"(?<=\S)[ ](?=.)", re.DOTALL)


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def group_ends(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into groups of tokens between neighbouring common ends.

    ``a`` and ``b`` hold the ascending offsets at which the tokens of both sides
    end; text i has the tokens up to a_ends[i] and b_ends[i] and ends with both.
    Returns the same two bounds for each group.
    """
    low_a, high_a = np.append(0, a_ends)[:-1], a_ends
    low_b, high_b = np.append(0, b_ends)[:-1], b_ends
    found = []
    while len(low_a):
        middle = (low_a + high_a - 1) // 2
        cut_a, cut_b = np.zeros((2, len(middle)), dtype=np.int64)
        left, step = np.flatnonzero(high_a - low_a > 1), 0
        while len(left):  # from the middle outwards, until a common end is met
            for at in (middle[left] - step, middle[left] + step):
                inside = (at >= low_a[left]) & (at < high_a[left] - 1)
                one, at = left[inside], at[inside]
                met = np.searchsorted(b, a[at])
                same = b[met] == a[at]
                cut_a[one[same]], cut_b[one[same]] = at[same] + 1, met[same] + 1
            step += 1
            left = left[(cut_a[left] == 0) & (step <= high_a[left] - 1 - low_a[left] - (middle[left] - low_a[left]))]
        whole = cut_a == 0
        found.append((high_a[whole], high_b[whole]))
        split = ~whole
        low_a, high_a = np.append(low_a[split], cut_a[split]), np.append(cut_a[split], high_a[split])
        low_b, high_b = np.append(low_b[split], cut_b[split]), np.append(cut_b[split], high_b[split])
    ends = np.concatenate([np.stack(x) for x in found], axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    return ends[0][np.argsort(ends[0])], ends[1][np.argsort(ends[1])]


def _decimals(size: int) -> np.ndarray:
    """The digits of 0 .. size - 1 as characters, right-aligned behind zeros,
    and room for a mark."""
    width = len(str(size - 1))
    table = np.zeros((size, width + 1), dtype=np.uint8)
    for place in range(width):
        left = np.arange(size) // 10**place
        table[:, width - 1 - place] = np.where((left > 0) | (place == 0), 48 + left % 10, 0)
    return table


def _pieces(text: str) -> list[str]:
    """A text behind one more space, cut before every space that follows a word
    and doesn't end the text. The pieces come without their leading space."""
    if not text:
        return []
    return _CUT.split(text) if _OUTER_OR_WIDE_SPACE.search(text) else text.split(" ")


class Aligner:
    """Aligns the tokens of a byte-level tokenizer of the tokenizers library
    with those of a sentencepiece model."""

    def __init__(self, spec: str, model: bytes):
        self.first = Tokenizer.from_str(spec)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        value = {letter: byte for byte, letter in byte_letters().items()}
        special = {i: token.content.encode() for i, token in self.first.get_added_tokens_decoder().items()}
        tokens = {i: t for t, i in self.first.get_vocab(with_added_tokens=True).items()}
        self.first_bytes = {i: special.get(i) or bytes(value[c] for c in t) for i, t in tokens.items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.width = len(pieces).bit_length()  # an id pair is first << width | second
        self.room = self.width + max(tokens).bit_length()
        self.lengths = [np.array([len(self.first_bytes.get(i, b"")) for i in range(max(tokens) + 1)]), np.array(list(map(len, self.second_bytes)))]
        self.decimals = _decimals(max(max(tokens), len(pieces)) + 1)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.spelt = np.zeros(0, dtype=bool)  # both sides' tokens give the piece's bytes
        self.ids = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)]
        self.starts = [np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)]

    def _learn(self, pieces: list[str]) -> None:
        whole = [" " + p for p in pieces]
        spelt = np.ones(len(pieces), dtype=bool)
        first = [e.ids for e in self.first.encode_batch_fast(whole, add_special_tokens=False)]
        whole = [w.encode() for w in whole]
        for side, (found, value) in enumerate([(first, self.first_bytes), (self.second.encode(pieces, num_threads=1), self.second_bytes)]):
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = list(chain.from_iterable(found))
            self.starts[side] = np.append(self.starts[side], self.starts[side][-1] + np.cumsum(sizes))
            self.ids[side] = np.append(self.ids[side], np.array(ids, dtype=np.int64))
            if b"".join([value[i] for i in ids]) != b"".join(whole):
                spelt &= np.array([b"".join([value[i] for i in own]) == w for own, w in zip(found, whole)], dtype=bool)
        self.spelt = np.append(self.spelt, spelt)
        self.slots.update(zip(pieces, range(len(self.slots), len(self.slots) + len(pieces))))

    def _tokens(self, slots: np.ndarray, bounds: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of one side, the offsets at which they end, and each text's bounds."""
        sizes = self.starts[side][slots + 1] - self.starts[side][slots]
        ids = self.ids[side][_expand(self.starts[side][slots], sizes)]
        return ids, np.cumsum(self.lengths[side][ids]), np.append(0, np.cumsum(sizes))[bounds]

    def align(self, texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Per text: tokens of both sides, groups and links; its groups as text;
        and the bounds of its rows in the last result: ids of both sides and the
        number of links between them. All empty for a text that the tokens of
        either side don't spell exactly."""
        if len(self.slots) > KNOWN_PIECES:
            self._forget()
        cut = [_pieces(text) for text in texts]
        new = sorted({p for pieces in cut for p in pieces if p not in self.slots})
        for low in range(0, len(new), PIECES_AT_ONCE):
            self._learn(new[low : low + PIECES_AT_ONCE])
        slots = [np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces)) for pieces in cut]
        slots = [found if self.spelt[found].all() else found[:0] for found in slots]
        bounds = np.append(0, np.cumsum([len(found) for found in slots]))
        flat = np.concatenate(slots)
        (a, ends_a, text_a), (b, ends_b, text_b) = (self._tokens(flat, bounds, side) for side in (0, 1))
        filled = np.diff(bounds) > 0
        high_a, high_b = group_ends(ends_a, ends_b, text_a[1:][filled], text_b[1:][filled])
        low_a, low_b = (np.append(0, high)[:-1] for high in (high_a, high_b))
        n_a, n_b = high_a - low_a, high_b - low_b
        text = np.searchsorted(text_a, high_a) - 1
        text_groups = np.searchsorted(high_a, text_a, side="right")
        links = np.append(0, np.cumsum(n_a * n_b))[text_groups]
        counts = np.stack([np.diff(x) for x in (text_a, text_b, text_groups, links)])
        return counts, self._shown(a, b, low_a, high_a, low_b, high_b, text_a + text_b), *self._linked(a, b, low_a, n_a, low_b, n_b, text, len(texts))

    def _shown(self, a, b, low_a, high_a, low_b, high_b, bounds) -> pa.Array:
        """The groups of each text, written a1,a2|b1;a3|b2."""
        ids = np.zeros(len(a) + len(b), dtype=np.int64)
        marks = np.full(len(ids), ord(","), dtype=np.uint8)
        ids[np.arange(len(a)) + np.repeat(low_b, high_a - low_a)] = a
        ids[np.arange(len(b)) + np.repeat(high_a, high_b - low_b)] = b
        marks[high_a + low_b - 1], marks[high_a + high_b - 1] = ord("|"), ord(";")
        marks[bounds[1:][np.diff(bounds) > 0] - 1] = 0
        written = self.decimals[ids]
        written[:, -1] = marks
        used = written > 0
        offsets = np.append(0, np.cumsum(np.count_nonzero(used, axis=1)))[bounds]
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(written[used])).cast(pa.string())

    def _linked(self, a, b, low_a, n_a, low_b, n_b, text, texts) -> tuple[np.ndarray, np.ndarray]:
        """Distinct id pairs of each text and their numbers of links."""
        small = n_a * n_b <= LARGE_GROUP
        links = (n_a * n_b)[small]
        place = _expand(np.zeros(len(links), np.int64), links)
        width = np.repeat(n_b[small], links)
        keys = [np.repeat(text[small], links) << self.room | a[np.repeat(low_a[small], links) + place // width] << self.width
                | b[np.repeat(low_b[small], links) + place % width]]
        times = [np.ones(len(place), dtype=np.int64)]
        for g in np.flatnonzero(~small):
            (x, n), (y, m) = (np.unique(ids[low : low + size], return_counts=True) for ids, low, size in ((a, low_a[g], n_a[g]), (b, low_b[g], n_b[g])))
            keys.append((text[g] << self.room | x[:, None] << self.width | y).ravel())
            times.append((n[:, None] * m).ravel())
        keys, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        keys = keys[first]
        pair = keys & ((1 << self.room) - 1)
        return (np.searchsorted(keys >> self.room, np.arange(texts + 1)),
                np.stack([pair >> self.width, pair & ((1 << self.width) - 1), times], axis=1))


LINKS = "array<struct<a: int, b: int, links: long>>"


def align_tokens(docs: DataFrame, tokenizer: str, sentencepiece: str) -> DataFrame:
    """Align two tokenizers' tokens of each text behind one more space.

    ``tokenizer`` is the file of a byte-level tokenizer of the tokenizers
    library (side a), ``sentencepiece`` that of a sentencepiece model that adds
    the space itself (side b). Special tokens are not added, and their names in
    a text are plain text. Takes ``doc_id`` and ``text`` (other columns are
    ignored) and returns, per input row, doc_id, the numbers of tokens, groups
    and links, the groups as text (``a1,a2|b1;a3|b2``) and each id pair with its
    number of links. Null and empty texts, and texts that the tokens of either
    side don't spell exactly, have no tokens.
    """
    spec = read_spec(tokenizer)
    with open(sentencepiece, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine's cores
        aligner = Aligner(spec, model)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            block = np.cumsum([len(text) for text in texts]) // CHARS_AT_ONCE
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(texts)]):
                counts, groups, bounds, linked = aligner.align(texts[low:high])
                links = pa.StructArray.from_arrays(
                    [pa.array(linked[:, 0], pa.int32()), pa.array(linked[:, 1], pa.int32()), pa.array(linked[:, 2])], ["a", "b", "links"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high].cast(pa.int64()), *map(pa.array, counts), groups,
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "linked"])
        del aligner
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, linked {LINKS}")


def rate_links(aligned: DataFrame) -> DataFrame:
    """How usual each row's links are, from its column ``linked``.

    An id pair counts once for every row that has it linked. Replaces ``linked``
    by n_best, the number of the row's links whose pair has the highest count of
    all pairs with the same id on side a (ties included), and count_sum, the sum
    of the counts over the row's links; both are 0 without links. Counts of the
    most frequent pairs are broadcast (at most ``FREQUENT_PAIRS``, as no more can
    have that share of all), the others are joined.
    """
    with Scratch(aligned.sparkSession) as scratch:
        rows = scratch.save(aligned.withColumn("row", F.monotonically_increasing_id()))
        links = rows.select("row", F.inline("linked"))
        counts = links.groupBy("a", "b").agg(F.count("*").alias("count"))
        highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
        counts = scratch.save(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")))
        total = counts.agg(F.sum("count")).first()[0] or 0
        frequent = F.broadcast(counts.where(F.col("count") > total / FREQUENT_PAIRS))
        sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")]
        usual = links.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
        rare = links.join(frequent, ["a", "b"], "left_anti").join(counts, ["a", "b"]).groupBy("row").agg(*sums)
        rated = usual.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        return checkpointed(rows.drop("linked").join(rated, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"]))
