"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard builds a hierarchical
navigable small-world graph, whose neighbour lists are rows of flat integer
arrays, and answers every query; the shards' answers are merged. Distances are
Euclidean, in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096


class SmallWorld:
    """Navigable graph over distinct vectors. Level 0 has ``2 * links``
    neighbours a node at most, higher levels ``links``; -1 fills free places."""

    def __init__(self, vectors: np.ndarray, links: int = 16, breadth: int = 80, seed: int = 1):
        self.vectors = vectors
        self.norms = np.einsum("ij,ij->i", vectors, vectors)
        levels = np.minimum((-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(links)).astype(int), 8)
        self.graph = [np.full((len(vectors), links * (1 if level else 2)), -1, dtype=np.int32) for level in range(levels.max(initial=0) + 1)]
        self.degree = np.zeros((len(self.graph), len(vectors)), dtype=np.int32)
        self.entry, self.top = 0, int(levels[0]) if len(levels) else 0
        for node in range(1, len(vectors)):
            self._insert(node, int(levels[node]), links, breadth)

    def _distances(self, nodes: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        return self.norms[nodes] - 2 * (self.vectors[nodes] @ query) + norm

    def _walk(self, query: np.ndarray, norm: float, level: int, start: list[tuple[float, int]], breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes found from ``start``, nearest first."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[node for _, node in start]] = True
        open_, best = list(start), [(-d, node) for d, node in start]
        heapq.heapify(open_)
        heapq.heapify(best)
        neighbours, degree = self.graph[level], self.degree[level]
        while open_:
            distance, node = heapq.heappop(open_)
            if len(best) >= breadth and distance > -best[0][0]:
                break
            near = neighbours[node, : degree[node]]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, other in zip(self._distances(near, query, norm).tolist(), near.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, other))
                else:
                    continue
                heapq.heappush(open_, (d, other))
        return sorted((-d, node) for d, node in best)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` of the found nodes, each nearer to the query than to
        those already taken, so that links lead in different directions; free
        places go to the nearest of the others."""
        nodes = np.array([node for _, node in found])
        near = np.array([d for d, _ in found])
        points = self.vectors[nodes]
        between = self.norms[nodes][:, None] + self.norms[nodes] - 2 * (points @ points.T)
        taken: list[int] = []
        closest = np.full(len(nodes), np.inf)
        for i in range(len(nodes)):
            if near[i] < closest[i]:
                taken.append(i)
                if len(taken) == most:
                    break
                np.minimum(closest, between[i], out=closest)
        if len(taken) < most:
            chosen = set(taken)
            taken += [i for i in range(len(nodes)) if i not in chosen][: most - len(taken)]
        return nodes[taken].tolist()

    def _link(self, node: int, other: int, level: int) -> None:
        """Add ``other`` to the neighbours of ``node``; a full list is pruned."""
        row, used = self.graph[level][node], self.degree[level, node]
        if used < len(row):
            row[used] = other
            self.degree[level, node] = used + 1
            return
        nodes = np.append(row, other)
        distances = self._distances(nodes, self.vectors[node], self.norms[node])
        order = np.argsort(distances, kind="stable")
        row[:] = self._spread(list(zip(distances[order].tolist(), nodes[order].tolist())), len(row))

    def _insert(self, node: int, height: int, links: int, breadth: int) -> None:
        query, norm = self.vectors[node], float(self.norms[node])
        start = [(float(self._distances(np.array([self.entry]), query, norm)[0]), self.entry)]
        for level in range(self.top, height, -1):
            start = self._walk(query, norm, level, start, 1)[:1]
        for level in range(min(height, self.top), -1, -1):
            start = self._walk(query, norm, level, start, breadth)
            for other in self._spread(start, links):
                self._link(node, other, level)
                self._link(other, node, level)
        if height > self.top:
            self.entry, self.top = node, height

    def search(self, query: np.ndarray, count: int, breadth: int) -> list[int]:
        """About the ``count`` nearest nodes, nearest first."""
        norm = float(query @ query)
        start = [(float(self._distances(np.array([self.entry]), query, norm)[0]), self.entry)]
        for level in range(self.top, 0, -1):
            start = self._walk(query, norm, level, start, 1)[:1]
        return [node for _, node in self._walk(query, norm, 0, start, max(breadth, count))[:count]]


def _answer(count: int, breadth: int):
    """Build a shard's graph and let it answer all queries of its table."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_query", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        ids = table.column("vec_id").to_numpy()
        vectors = np.stack([np.asarray(x, dtype=np.float64) for x in table.column("vector").to_numpy()])
        asked = table.column("is_query").to_numpy()
        own, points = ids[~asked], vectors[~asked]
        out: list[tuple[int, int, float]] = []
        if len(own):
            distinct, which = np.unique(points, axis=0, return_inverse=True)  # equal vectors share a node
            which = which.ravel()
            members = np.argsort(which, kind="stable")  # ascending ids within a node
            bounds = np.searchsorted(which[members], np.arange(len(distinct) + 1))
            world = SmallWorld(distinct)
            for query, vector in zip(ids[asked].tolist(), vectors[asked]):
                nodes = world.search(vector, count + 1, breadth)
                near = np.concatenate([members[bounds[n] : bounds[n + 1]][: count + 1] for n in nodes])
                near = near[own[near] != query]
                distance = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((own[near], distance))[:count]
                out += zip([query] * len(best), own[near][best].tolist(), distance[best].tolist())
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, breadth: int = 160) -> DataFrame:
    """For every row of ``queries`` its ``count`` nearest rows of ``vectors``.

    Both have vec_id and embedding (an array of numbers); other columns are
    ignored. Returns query_id, rank (from 1), vec_id and score, the Euclidean
    distance of the original vectors; ties go to the smaller vec_id. A query
    does not find its own id. Rows without id, and embeddings that are null,
    empty, zero or hold null or non-finite numbers, take no part, and vectors
    of different lengths never meet. Repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return (df.where("vec_id is not null and vector is not null").where(~F.exists("vector", bad))
                .where(F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector")))

    vectors, queries = usable(vectors), usable(queries)
    shards = vectors.count() // SHARD_ROWS + 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("is_query", F.lit(False))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(int(shards) - 1)))).withColumn("is_query", F.lit(True))
    found = (dealt.union(asked).groupBy("shard", "width")
             .applyInArrow(_answer(count, breadth), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
