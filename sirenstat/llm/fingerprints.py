"""Near copies by SimHash fingerprints that differ in few bits.

Fingerprints meet at anchor points. The anchors are pairs of words of the
perfect binary Golay code, laid over the low 46 bits: every 23-bit value lies
within 3 bits of exactly one code word. A fingerprint is copied to every anchor
within that radius plus the threshold, so it meets each similar fingerprint at
the similar one's own anchor. There are 2^24 anchors, and a fingerprint has
about 60 copies whatever the size of the table.

Where an anchor is crowded (a large group of near copies), every 64-bit value
is an anchor of its own: two fingerprints at most 2 bits apart share one that
is at most 1 bit from either, and no such anchor has more than 65 members.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import SPACE, TextBlock, blocks
from sirenstat.operators.components import connected_components
from sirenstat.sources.storage import checkpointed

THRESHOLD = 2  # most differing bits of linked fingerprints
SEED = 42
CROWD = 64  # members from which an anchor is split into finer ones

CODE_BITS, RADIUS = 23, 3
GENERATOR = 0b110001110101  # of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_CODE_MASK = np.uint64((1 << CODE_BITS) - 1)
_HASHES_AT_ONCE = 1 << 16
_PRINTS_AT_ONCE = 1 << 13


def _shingle_bounds(block: TextBlock, width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The block with single spaces between words, the byte range of each
    shingle in it, and each text's number of shingles."""
    starts, ends, first = block.words()
    kept = ~SPACE[block.data]
    kept[ends[ends < len(kept)]] = True  # one space after a word, if any
    place = np.cumsum(kept) - kept
    lengths, starts = ends - starts, place[starts]
    spaced = np.where(SPACE[block.data], np.uint8(32), block.data)[kept].tobytes()
    words = np.diff(first)
    made = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    before = np.cumsum(made) - made
    low = np.arange(made.sum()) + np.repeat(first[:-1] - before, made)
    high = low + np.repeat(np.minimum(words, width), made) - 1
    return spaced, starts[low], starts[high] + lengths[high], made


def fingerprints(block: TextBlock, width: int = 3) -> np.ndarray:
    """SimHash of each text: a bit is set if more than half of the hashes of
    the text's shingles have it. A text without words has no bit set."""
    raw, starts, ends, made = _shingle_bounds(block, width)
    text = np.repeat(np.arange(len(block)), made)
    counts = np.zeros((len(block), 64), dtype=np.int64)
    for low in range(0, len(text), _HASHES_AT_ONCE):
        part = slice(low, low + _HASHES_AT_ONCE)
        spans = zip(starts[part].tolist(), ends[part].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in spans), "<u8", len(text[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cuts = np.flatnonzero(np.diff(text[part], prepend=-1))
        counts[text[part][cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > made[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the code's generator; 0 for code words."""
    left = values.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        left ^= (left >> bit & 1) * (GENERATOR << (bit - 11))
    return left


@functools.cache
def _flips() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bits to flip to reach each code word within the
    radius plus the threshold, and how far beyond the radius that word is."""
    reach = RADIUS + THRESHOLD
    patterns = np.array([sum(1 << b for b in bits) for n in range(reach + 1) for bits in itertools.combinations(range(CODE_BITS), n)])
    syndromes = _syndromes(patterns)
    order = np.argsort(syndromes, kind="stable")
    syndromes, patterns = syndromes[order], patterns[order]
    place = np.arange(len(order)) - np.searchsorted(syndromes, syndromes)
    flips = np.zeros((2048, place.max() + 1), dtype=np.uint64)
    beyond = np.full(flips.shape, THRESHOLD + 1, dtype=np.int8)
    flips[syndromes, place] = patterns
    beyond[syndromes, place] = np.maximum(np.bitwise_count(patterns).astype(np.int8) - RADIUS, 0)
    return flips, beyond


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: (index of the fingerprint, anchor)."""
    flips, beyond = _flips()
    low, high = prints & _CODE_MASK, prints >> np.uint64(CODE_BITS) & _CODE_MASK
    one, two = _syndromes(low), _syndromes(high)
    which, i, j = np.nonzero(beyond[one][:, :, None] + beyond[two][:, None, :] <= THRESHOLD)
    return which, (high[which] ^ flips[two[which], j]) << np.uint64(CODE_BITS) | (low[which] ^ flips[one[which], i])


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, block in blocks(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high].cast(pa.int64()), pa.array(fingerprints(block, width).view(np.int64))], ["doc_id", "print"])
    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of each fingerprint for the anchors near it."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for low in range(0, len(prints), _PRINTS_AT_ONCE):
            part = prints[low : low + _PRINTS_AT_ONCE]
            which, anchor = anchors(part)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(part[which].view(np.int64))], ["anchor", "print"])


def _at_home(anchor: np.ndarray, prints: np.ndarray) -> np.ndarray:
    apart = anchor ^ prints
    return ((np.bitwise_count(apart & _CODE_MASK) <= RADIUS)
            & (np.bitwise_count(apart >> np.uint64(CODE_BITS) & _CODE_MASK) <= RADIUS))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints at one anchor, from rows sorted by
    anchor. Those at a crowded anchor come out alone, with a null b."""
    anchor = prints = np.zeros(0, dtype=np.uint64)
    crowded = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        if not len(anchor):
            continue
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        sizes = np.diff(np.append(starts, len(anchor)))
        dense = (sizes > CROWD) | (anchor[starts] == crowded if crowded is not None else False)
        # the last anchor may go on in the next batch
        done = len(anchor) if batch is None or dense[-1] else starts[-1]
        crowded = anchor[-1] if dense[-1] else None
        alone = np.repeat(dense, sizes)[:done]
        at, own, rest = anchor[:done][~alone], prints[:done][~alone], prints[:done][alone]
        home = _at_home(at, own)
        first, found = np.arange(len(at)), []
        for step in range(1, CROWD):
            first = first[first + step < len(at)]
            first = first[at[first + step] == at[first]]
            if not len(first):
                break
            near = (np.bitwise_count(own[first] ^ own[first + step]) <= THRESHOLD) & (home[first] | home[first + step])
            found.append(np.stack([own[first[near]], own[first[near] + step]]))
        pairs = np.concatenate(found, axis=1).view(np.int64) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(rest.view(np.int64)), pa.nulls(len(rest), pa.int64())], ["a", "b"])
        anchor, prints = anchor[done:], prints[done:]


def _links_of_crowds(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that share a value at most one bit from each."""
    points = F.array(F.col("a"), *[F.col("a").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)])
    shared = prints.select("a", F.explode(points).alias("point")).groupBy("point").agg(F.collect_list("a").alias("members"))
    return (shared.where(F.size("members") > 1)
            .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b"))


def fingerprint_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """Group documents connected by fingerprints at most ``THRESHOLD`` bits apart.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per
    input row, doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id of its group. A text with fewer words than ``width``
    has its word sequence as its only shingle. Null, empty and blank texts have
    the fingerprint zero and are linked like any other. Repeated rows are
    copies of each other. A row without doc_id can connect others, and has a
    null component_id only if no member of its group has an id.
    """
    with Scratch(docs.sparkSession) as scratch:
        described = scratch.save(docs.select("doc_id", "text").mapInArrow(_describe(width), "doc_id long, print long"))
        distinct = scratch.save(described.groupBy("print").agg(F.min("doc_id").alias("first")))
        met = scratch.save(distinct.select("print").mapInArrow(_spread, "anchor long, print long")
                           .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "a long, b long"))
        links = met.where("b is not null").union(_links_of_crowds(met.where("b is null").select("a").distinct()))
        groups = connected_components(links)  # without a row for each group's smallest fingerprint
        grouped = scratch.save(distinct.join(groups, distinct.print == groups.node, "left")
                               .select("print", "first", F.coalesce("component", "print").alias("group")))
        smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
        ids = scratch.save(grouped.join(smallest, "group").select("print", "component_id"))
        return checkpointed(described.join(ids, "print").select(
            "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
