"""Token-id files: frequency-ranked ids in byte-aligned variable-length code.

A table of blocks in Parquet files. A block holds consecutive documents and
about a million ids. Each id is replaced by its rank among the block's ids by
frequency, so common ids take one byte, and is stored in one to four bytes.
Two-bit lengths stand apart in control bytes, four to each, so a block is
decoded by table lookup without a loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.llm.encoding import encode_column, read_spec

BLOCK_IDS = 1 << 20
SCHEMA = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "ranked binary, control binary, data binary")

#: For every control byte, the lengths of its four values.
_LENGTHS = np.stack([(np.arange(256) >> (2 * i) & 3) + 1 for i in range(4)], axis=1).astype(np.uint8)


def pack_ranks(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Encode ids as (ids by falling frequency, control bytes, data bytes)."""
    distinct, which = np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint32), ids
    if len(distinct) > 1 << 22:  # no vocabulary is that large
        distinct, which = np.unique(ids, return_inverse=True)
    counts = np.bincount(which, minlength=len(distinct))
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(distinct), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[which]
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[: len(values)] = size - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    four = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), four[np.arange(4) < size[:, None]].tobytes()


def unpack_ranks(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that :func:`pack_ranks` encoded."""
    size = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    four = np.zeros((count, 4), dtype=np.uint8)
    four[np.arange(4) < size[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(ranked, dtype="<u4")[four.view("<u4").ravel()]


def _write(spec: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, names, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, start, len(ids), names, [len(x) for x in held], *pack_ranks(ids)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              ["part", "start", "n_ids", "doc_ids", "lengths", "ranked", "control", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), spec, end_id)):
                held.append(ids)
                names.append(doc_id)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    start, held, names, size = start + size, [], [], 0
        if held:
            yield block()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` of all rows and write the ids to ``path``, a new folder.

    Files follow each other in ascending ``doc_id``, null ids first; rows of
    one doc_id are ordered by a hash of their text. A null text is empty and
    has the end id only. Other columns are left out.
    """
    tie = F.xxhash64("text")
    (docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(_write(read_spec(tokenizer_path), end_id), SCHEMA).write.parquet(path))


def _read(before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, count, doc_ids, lengths, *coded = (c[row].as_py() for c in batch.columns)
                ids = unpack_ranks(*coded, count).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(before[part] + start + ends - lengths), pa.array(lengths, pa.int64()),
                     pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens
    and ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SCHEMA).parquet(path)
    before, total = {}, 0
    for row in files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():  # one row per file
        before[row.part] = total
        total += row.n
    return files.mapInArrow(_read(before), "doc_id long, start long, n_tokens long, ids binary")
