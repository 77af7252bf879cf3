"""Packing documents into training windows beside lexically similar ones.

Similar documents are first brought together from the whole table: each is
led to the one with which it shares the rarest word pairs (:func:`place_by_likeness`),
and the table is sorted along these links. It is then cut into shards of a few
million ids, which bounds memory, and a large group of copies goes on in the
next shard. Each shard has a BM25 index over its token ids. A window starts
with the next unused document; the unused neighbours that the index returns for it fill the rest,
best first. The last one is cut where the window is full and goes on in the
next window, so only a shard's last window is short. That one is cut into
sequences of falling powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.llm.encoding import encode_column, read_spec, release_encoder
from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import blocks, release_memory, shingle_hashes
from sirenstat.sources.storage import checkpointed

SHARD_IDS = 2 << 20
SAMPLED_PAIRS = 12
ROWS_AT_ONCE = 64
BEST_AT_ONCE = 32
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class BM25Index:
    """BM25 weights of token ids in the documents of one shard: postings, and a
    row over all documents for each id that over an eighth of them have. Such
    rows take at most eight times the memory of the postings they replace."""

    def __init__(self, docs: list[np.ndarray], k: float = 1.2, b: float = 0.75):
        sizes = np.array([len(x) for x in docs], dtype=np.int64)
        pairs = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), sizes)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, owner = (pairs // len(docs)).astype(np.int32), (pairs % len(docs)).astype(np.int32)
        del pairs
        self.terms, first, found = np.unique(terms, return_index=True, return_counts=True)
        rare = found <= max(2, len(docs) // 8)
        idf = np.log1p((len(docs) - found + 0.5) / (found + 0.5))
        norm = (k * (1 - b + b * sizes / max(1.0, sizes.mean()))).astype(np.float32)
        times = times.astype(np.float32)
        weight = np.repeat(idf.astype(np.float32), found) * times * np.float32(k + 1) / (times + norm[owner])
        del times
        keep = np.repeat(rare, found)
        line = np.repeat(np.cumsum(~rare) - 1, found)[~keep]
        self.rows = np.zeros((np.count_nonzero(~rare), len(docs)), dtype=np.float32)
        self.rows[line, owner[~keep]] = weight[~keep]
        self.row_of = line[np.argsort(owner[~keep], kind="stable")]
        self.row_bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[~keep], minlength=len(docs)))])
        self.owner, self.weight, self.terms = owner[keep], weight[keep], self.terms[rare]
        self.first = np.concatenate([[0], np.cumsum(found[rare])])
        by_doc = np.argsort(self.owner, kind="stable")
        self.term_of = np.repeat(np.arange(len(self.terms), dtype=np.int32), found[rare])[by_doc]
        self.bounds = np.searchsorted(self.owner[by_doc], np.arange(len(docs) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the terms of ``doc``."""
        terms = self.term_of[self.bounds[doc] : self.bounds[doc + 1]]
        low, count = self.first[terms], self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + count, count)
        total = np.bincount(self.owner[at], weights=self.weight[at], minlength=len(self.bounds) - 1).astype(np.float64)
        frequent = self.row_of[self.row_bounds[doc] : self.row_bounds[doc + 1]]
        for low in range(0, len(frequent), ROWS_AT_ONCE):
            total += self.rows[frequent[low : low + ROWS_AT_ONCE]].sum(axis=0)
        return total


def best_first(near: np.ndarray, score: np.ndarray) -> Iterator[int]:
    """``near`` by falling ``score``, equal ones in their order. A window takes
    few of them, so they are sorted by parts, each four times the one before."""
    size = BEST_AT_ONCE
    while len(near) > size:
        least = np.partition(score, len(score) - size)[len(score) - size]
        best = score >= least
        yield from near[best][np.argsort(-score[best], kind="stable")].tolist()
        near, score, size = near[~best], score[~best], 4 * size
    yield from near[np.argsort(-score, kind="stable")].tolist()


def fill_windows(docs: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every id
    of ``docs`` once, in sequences of ``window`` ids and, at the end, of
    smaller powers of two."""
    index = BM25Index(docs)
    used = np.zeros(len(docs), dtype=bool)
    pieces, sequence, offset = [], 0, 0
    left = sum(map(len, docs))
    room = size = 0

    def open_sequence() -> int:
        return window if left >= window else 1 << (left.bit_length() - 1)

    def put(doc: int) -> None:
        nonlocal sequence, offset, left, room, size
        used[doc], start = True, 0
        while start < len(docs[doc]):
            if not room:
                room, offset = open_sequence(), 0
                size = room
            length = min(room, len(docs[doc]) - start)
            pieces.append((doc, start, length, sequence, offset))
            start, offset, room, left = start + length, offset + length, room - length, left - length
            if not room:
                sequence += 1

    for seed in range(len(docs)):
        if used[seed]:
            continue
        put(seed)
        query = seed
        while room:
            current = sequence
            score = index.scores(query)
            near = np.flatnonzero((score > 0) & ~used)
            for doc in best_first(near, score[near]):
                put(doc)
                if sequence != current:  # full: what was cut off seeds the next window
                    query = doc
                    break
            else:
                break  # no similar document left: go on with the next unused one
    return pieces


def _sample_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word pairs of each text with the smallest hashes: texts that have
    much in common have some of them in common."""
    for batch in batches:
        for low, high, block in blocks(batch.column(1), lower=True):
            starts, ends, bounds = block.words()
            hashes, cuts = shingle_hashes(block.hashes(starts, ends), bounds, 2)
            picked = [np.unique(hashes[a:b])[:SAMPLED_PAIRS] for a, b in zip(cuts[:-1], cuts[1:])]
            rows = np.repeat(np.asarray(batch.column(0))[low:high], [len(x) for x in picked])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(picked).view(np.int64))], ["row", "pair"])


def place_by_likeness(docs: DataFrame) -> DataFrame:
    """Where each document stands in an order that keeps similar ones together.

    Returns row (hash of doc_id and text) and place, an array to sort by, for
    the documents that have a similar one with a smaller row. Each of them
    follows the one with which its shared word pairs weigh most by rarity;
    place lists the rows on the way to it, so a document stands right behind
    the one it follows, among the others that do.
    """
    with Scratch(docs.sparkSession) as scratch:
        pairs = scratch.save(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(_sample_pairs, "row long, pair long"))
        total = float(pairs.count())
        first = pairs.groupBy("pair").agg(F.min("row").alias("first"), F.count("*").alias("found")).where("found > 1")
        follows = (pairs.join(first, "pair").where("row <> first").groupBy("row", "first").agg(F.sum(F.log(total / F.col("found"))).alias("weight"))
                   .groupBy("row").agg(F.max(F.struct("weight", "first")).alias("best")))
        places = scratch.save(follows.select("row", F.array("best.first", "row").alias("place"), F.lit(True).alias("grown")))
        while not places.where("grown").isEmpty():  # each turn doubles the ways
            above = places.select(F.col("row").alias("head"), F.col("place").alias("above"))
            longer = F.concat("above", F.slice("place", 2, F.size("place")))
            places = scratch.save(places.withColumn("head", F.col("place")[0]).join(above, "head", "left")
                                  .select("row", F.coalesce(longer, "place").alias("place"), F.col("above").isNotNull().alias("grown")))
        return checkpointed(places.select("row", "place"))


def _pack(spec: str, end_id: int, window: int):
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        names, docs, size = [], [], 0

        def shard() -> pa.RecordBatch:
            pieces = fill_windows(docs, window)
            release_memory()
            rows = [(names[d], start, length, docs[d][start : start + length].astype("<u4").tobytes(), len(docs[d]), sequence + number, offset)
                    for d, start, length, number, offset in pieces]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), spec, end_id)):
                names.append(doc_id)
                docs.append(ids)
                size += len(ids)
                if size >= SHARD_IDS:
                    packed = shard()
                    yield packed
                    sequence, names, docs, size = packed.column(5)[-1].as_py() + 1, [], [], 0
        release_encoder()
        if docs:
            yield shard()
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """Encode ``text`` and pack all ids into sequences of ``window`` ids (a
    power of two), or of a smaller power of two at the end of a shard.

    One row per piece of a document: doc_id, start (its document's ids before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence. Each document ends with ``end_id``; a null text
    is empty and has only that. Repeated rows are packed as often as they
    occur. Other columns are left out.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.monotonically_increasing_id().alias("at"))
    placed = rows.join(place_by_likeness(docs), "row", "left").withColumn("place", F.coalesce("place", F.array("row")))
    near = placed.repartitionByRange("place", "at").sortWithinPartitions("place", "at")
    return near.select("doc_id", "text").mapInArrow(_pack(read_spec(tokenizer_path), end_id, window), PIECES)
