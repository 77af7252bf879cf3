"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations are sorted by their turns and cut into shards. Each shard's tree
is a sequence of balanced parentheses, in which a node's subtree lies between
its parenthesis and the closing one. Only the nodes on the first and the last
conversation of a shard (its spines) can go on in a neighbouring shard; their
figures are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenstat.llm.scratch import Scratch
from sirenstat.sources.storage import checkpointed

SHARD_TURNS = 1 << 18
BLOCK = 512
DIGEST = 16  # bytes that stand for a turn

NODE = ("conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, n_convs long, n_children long, "
        "n_leaves long, read_chars long, kept_chars long, ends_sha256 string, shard string, leads boolean, head binary, tail binary, head_chars array<long>")


class Parentheses:
    """A balanced sequence (true opens) with the smallest and largest excess of
    opening over closing ones in each block."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1))
        starts = np.arange(0, len(opening), BLOCK)
        self.low = np.minimum.reduceat(self.excess, starts)
        self.high = np.maximum.reduceat(self.excess, starts)
        leaf = opening & ~np.append(opening[1:], True)
        self.leaf_rank = np.cumsum(leaf) - leaf  # pairs "()" before each position

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Positions of the closing parentheses of those at ``opens``."""
        close = np.empty(len(opens), dtype=np.int64)
        left, at, want = np.arange(len(opens)), opens + 1, self.excess[opens] - 1
        while len(left):
            block = at // BLOCK
            skip = (at % BLOCK == 0) & ((self.low[block] > want) | (self.high[block] < want))
            hit = ~skip & (self.excess[at] == want)
            close[left[hit]] = at[hit]
            at = np.where(skip, at + BLOCK, at + 1)[~hit]
            left, want = left[~hit], want[~hit]
        return close


def _shared_turns(digests: np.ndarray, begin: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Turns that each conversation begins with like the one before it; -1 for
    the first, which has not even the root in common with another."""
    shared = np.minimum(depths[1:], depths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    other = np.flatnonzero((digests[begin[pair] + turn] != digests[begin[pair + 1] + turn]).any(axis=1))
    np.minimum.at(shared, pair[other], turn[other])
    return np.concatenate([[-1], shared])


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one included."""
    digest, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(digest.digest())
        digest.update(path[at : at + DIGEST])
    return keys


def _shard_nodes(paths: list[bytes], chars: list[np.ndarray], members: list[int], first: list[int], hashes: list) -> pa.RecordBatch:
    """All nodes of a shard, from its different conversations in ascending order:
    turn digests, characters of each turn, copies, smallest id, and a hash object
    that took the copies' ids."""
    depths = np.array([len(p) // DIGEST for p in paths])
    begin = np.cumsum(depths) - depths
    digests = np.frombuffer(b"".join(paths), dtype="<u8").reshape(-1, 2)
    shared = _shared_turns(digests, begin, depths)
    runs = np.zeros(2 * len(paths) + 1, dtype=np.int64)  # closing and opening ones in turn
    runs[2:-1:2] = depths[:-1] - shared[1:]
    runs[1::2] = depths - shared
    runs[-1] = depths[-1] + 1
    tree = Parentheses(np.repeat(np.arange(len(runs)) % 2 == 1, runs))
    opens = np.flatnonzero(tree.opening)
    close = tree.find_close(opens)
    count = len(opens)
    node = np.arange(count)
    after = node + (close - opens + 1) // 2  # first node behind the subtree
    path = np.repeat(np.arange(len(paths)), runs[1::2])
    depth = tree.excess[opens] - 1
    last = np.cumsum(runs[1::2]) - 1  # node at which each conversation ends
    path_end = np.searchsorted(last, after)
    copies = np.concatenate([[0], np.cumsum(members)])
    n_convs = copies[path_end] - copies[path]
    smallest = np.minimum.reduceat(np.append(first, np.iinfo(np.int64).max), np.stack([path, path_end], axis=1).ravel())[::2]
    length = np.append(np.concatenate(chars), 0)[np.where(depth > 0, begin[path] + depth - 1, -1)]
    read, kept = (np.concatenate([[0], np.cumsum(x)]) for x in (n_convs * length, length))
    by_depth = np.sort(depth * count + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + node) - 1] % count
    parent[0] = -1
    leads, trails = path == 0, after == count
    keys = np.full(count, None, dtype=object)
    keys[leads], keys[trails] = _prefix_keys(paths[0]), _prefix_keys(paths[-1])
    inner = (parent >= 0) & ~(leads | trails)[parent]  # all conversations of the parent are in this shard
    ended = np.full(count, None, dtype=object)
    ended[last] = [h.hexdigest() for h in hashes]
    rest = [None] * (count - 1)
    columns = [
        smallest, depth, pa.array(smallest[parent], mask=~inner), pa.array(keys, pa.binary()),
        pa.array(np.where(parent >= 0, keys[parent], None), pa.binary()), n_convs, np.bincount(parent[1:], minlength=count),
        tree.leaf_rank[close] - tree.leaf_rank[opens], read[after] - read[node], kept[after] - kept[node], pa.array(ended, pa.string()),
        pa.array([hashlib.md5(paths[0]).hexdigest()] * count), leads, pa.array([paths[0], *rest], pa.binary()),
        pa.array([paths[-1], *rest], pa.binary()), pa.array([np.cumsum(np.append(0, chars[0])), *rest], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in NODE.split(", ")])


def _build(shard_turns: int):
    """Trees of conversations that come sorted by turns and id, one for each
    ``shard_turns`` turns. Copies follow each other, so only their number and a
    running hash are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, chars, members, first, hashes = shard = [], [], [], [], []
        held = 0
        for batch in batches:
            for conv_id, digests, lengths in zip(*(column.to_pylist() for column in batch.columns)):
                path = b"".join(digests)
                if paths and path == paths[-1]:
                    members[-1] += 1
                    hashes[-1].update(b",%d" % conv_id)
                    continue
                if held > shard_turns:
                    yield _shard_nodes(*shard)
                    held = 0
                    for column in shard:
                        column.clear()
                paths.append(path)
                chars.append(np.array(lengths, dtype=np.int64))
                members.append(1)
                first.append(conv_id)
                hashes.append(hashlib.sha256(b"%d" % conv_id))
                held += len(digests) + 1
        if paths:
            yield _shard_nodes(*shard)
    return run


def _merge_spines(nodes: DataFrame) -> DataFrame:
    """Add up the parts that shards have of the same nodes.

    The nodes that a shard's first conversation has in common with the last one
    of the shard before were counted there already: as children, with their
    characters, and as a leaf if the earlier conversation ends among them."""
    turn = f"{DIGEST} * i - {DIGEST - 1}, {DIGEST}"
    shards = (nodes.where("head is not null").select("shard", "head", "head_chars", F.lag("tail").over(Window.orderBy("head")).alias("before"))
              .withColumn("most", F.expr(f"int(least(length(head), length(before)) / {DIGEST})"))
              .withColumn("common", F.expr(f"""CASE WHEN before IS NULL THEN -1 WHEN most = 0 THEN 0 ELSE coalesce(array_min(
                  filter(sequence(1, most), i -> substring(head, {turn}) <> substring(before, {turn}))) - 1, most) END"""))
              .select("shard", "common", F.col("head_chars").alias("chars"),
                      F.coalesce(F.col("common") * DIGEST == F.length("before"), F.lit(False)).alias("goes_on")))
    again = F.col("leads") & (F.col("depth") <= F.col("common"))
    less = lambda total, condition, known: F.sum(F.col(total) - F.when(again & condition, known).otherwise(0)).alias(total)
    known_chars = F.expr("get(chars, common) - coalesce(get(chars, int(depth) - 1), 0)")
    return (nodes.where("key is not null").join(shards, "shard").groupBy("key")
            .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
                 F.sum("n_convs").alias("n_convs"), less("n_children", F.col("depth") < F.col("common"), 1),
                 less("n_leaves", F.col("goes_on"), 1), F.sum("read_chars").alias("read_chars"), less("kept_chars", F.lit(True), known_chars),
                 F.max("ends_sha256").alias("ends_sha256")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    Takes conv_id, turn, role and text, a row per turn (other columns are
    ignored). ``conversations`` may list further conv_ids, of conversations
    without turns. Turns are ordered by ``turn``, null first, then by role and by
    the text's digest; a repeated row is a further turn. Null roles and texts are
    empty ones, and rows without conv_id are left out. Without any conversation
    there is no row.

    Returns conv_id (the smallest that begins so) and depth (turns), which
    together identify a node; parent_conv_id; n_convs, the conversations that
    begin so; n_children; n_leaves below it, itself if childless; saved_chars,
    the characters below and in its last turn that copies repeat; and
    ends_sha256, the hash of the ids of conversations that end there (decimal,
    ascending, comma-joined). A conversation's digests, 16 bytes a turn, have to
    fit in a task; its texts don't.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    listed = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))))
    paths = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(listed.alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(ids, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType)))
    with Scratch(turns.sparkSession) as scratch:
        paths = scratch.save(paths.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars")))
        nodes = scratch.save(paths.repartitionByRange("digests").sortWithinPartitions("digests", "conv_id")
                             .select("conv_id", "digests", "chars").mapInArrow(_build(shard_turns), NODE))
        spines = scratch.save(_merge_spines(nodes))
        parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
        figures = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "read_chars", "kept_chars", "ends_sha256"]
        inner = nodes.where("key is null and parent_conv_id is not null").select("parent_conv_id", *figures)
        outer = (nodes.where("key is null and parent_conv_id is null").select("parent_key", *figures)
                 .union(spines.select("parent_key", *figures)).join(parents, "parent_key", "left").select("parent", *figures))
        return checkpointed(inner.union(outer).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("read_chars") - F.col("kept_chars")).alias("saved_chars"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
