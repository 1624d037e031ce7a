"""Approximate nearest neighbours from a forest of random-projection trees.

Largest inner product becomes nearest direction by one more dimension that gives all vectors the same length. Each tree splits the space by
random directions at medians, which are fitted on a bounded sample. Every vector is then sent down every tree to its leaf. A query
searches all trees through one shared priority queue, ordered by how far it is from the splits it would have to cross, and takes the leaves
that come up first, until they hold a set share of the sample. Leaves meet their queries in Spark, in blocks of a bounded number of vectors; each block scores its pairs exactly and
returns its best, and a query's best over all blocks are the result. The sampled vectors in a query's leaves tell beforehand what score a result has at least,
so that blocks don't return what can't be one.

Equal vectors are one vector here, with the smallest ids that a result can need, so that many copies can't fill a leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on.
SAMPLE = 50_000
#: Sampled vectors in a leaf, at most.
LEAF = 1024
#: Vectors of one leaf that a task scores at a time.
BLOCK = 8192

HITS_SCHEMA = "query_id long, ids array<long>, score double"


class Tree:
    """Splits of one tree as flat arrays; children below 0 are leaves, -1 - leaf."""

    def __init__(self, points: np.ndarray, random: np.random.Generator):
        self.directions, self.cuts, self.children, self.leaves = [], [], [], 0
        self._split(points, random)
        self.directions = np.array(self.directions).reshape(len(self.cuts), points.shape[1])
        self.cuts, self.children = np.array(self.cuts), np.array(self.children, dtype=np.int64).reshape(-1, 2)

    def _split(self, points: np.ndarray, random: np.random.Generator) -> int:
        if len(points) > LEAF:
            a, b = points[random.choice(len(points), 2, replace=False)]
            direction = a - b
            norm = np.linalg.norm(direction)
            if norm > 0:
                direction = direction / norm
                heights = points @ direction
                cut = float(np.median(heights))
                low = heights < cut
                if low.any():
                    node = len(self.cuts)
                    self.directions.append(direction), self.cuts.append(cut), self.children.append([0, 0])
                    self.children[node] = [self._split(points[low], random), self._split(points[~low], random)]
                    return node
        self.leaves += 1
        return -self.leaves

    def leaf(self, points: np.ndarray) -> np.ndarray:
        at = np.full(len(points), 0 if len(self.cuts) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            high = np.einsum("ij,ij->i", points[inner], self.directions[node]) >= self.cuts[node]
            at[inner] = self.children[node, high.astype(int)]
        return -1 - at


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, seed: int):
        self.longest = float(np.linalg.norm(sample, axis=1).max()) if len(sample) else 1.0
        random = np.random.default_rng(seed)
        points = self.lifted(sample)
        self.trees = [Tree(points, random) for _ in range(trees)]
        #: For each tree, the sampled vectors in each leaf.
        self.members = []
        for tree in self.trees:
            leaf = tree.leaf(points)
            self.members.append(np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf, minlength=tree.leaves))[:-1]))
        self.sample = sample

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of equal length: one more dimension holds what is missing to the longest."""
        missing = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.c_[vectors, missing]

    def near_leaves(self, query: np.ndarray, share: float) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Leaves of all trees that the query reaches by crossing the nearest splits, as many as hold ``share`` of the different sampled vectors.

        Also returns which of the sampled vectors they hold.
        """
        point = np.r_[query / max(np.linalg.norm(query), 1e-300) * self.longest, 0.0]
        heights = [t.directions @ point - t.cuts if len(t.cuts) else None for t in self.trees]
        queue = [(0.0, t, 0 if h is not None else -1) for t, h in enumerate(heights)]
        found: list[tuple[int, int]] = []
        seen, left = np.zeros(len(self.sample), dtype=bool), math.ceil(share * len(self.sample))
        while queue and left > 0:
            far, t, node = heapq.heappop(queue)
            while node >= 0:
                height = heights[t][node]
                near, other = self.trees[t].children[node][::-1] if height >= 0 else self.trees[t].children[node]
                heapq.heappush(queue, (max(far, abs(height)), t, int(other)))
                node = int(near)
            found.append((t, -1 - node))
            own = self.members[t][-1 - node]
            left -= len(own) - np.count_nonzero(seen[own])
            seen[own] = True
        return found, seen

    def floor(self, query: np.ndarray, seen: np.ndarray, count: int) -> float:
        """A score that at least ``count`` of the ``seen`` sampled vectors reach."""
        scores = (self.sample @ query)[seen]
        if len(scores) < count:
            return -math.inf
        # Less what rounding can change in an inner product.
        return float(np.partition(scores, -count)[-count] - 1e-12 * np.linalg.norm(query) * self.longest)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _best(hits: list[np.ndarray], query_ids: np.ndarray, ids: pa.Array) -> pa.Table:
    query, vector, score = hits
    return pa.table({"query_id": pa.array(query_ids[query], pa.int64()), "ids": ids.take(pa.array(vector)), "score": pa.array(score, pa.float64())})


def _score(vectors: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """The best vectors of one block for each query that asked for its leaf; ties at the end of the list are all kept."""
    empty = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
    ids = vectors["ids"].combine_chunks() if vectors.num_rows else pa.array([], pa.list_(pa.int64()))
    if not vectors.num_rows or not queries.num_rows:
        return _best(empty, np.zeros(0, dtype=np.int64), ids)
    stored, asked, floor, hits = _matrix(vectors["vector"]), _matrix(queries["vector"]), queries["floor"].to_numpy(), []
    for start in range(0, len(asked), 512):
        scores = asked[start:start + 512] @ stored.T
        # One more than asked for, since a query may meet itself; rounding must not part equal scores.
        worst = np.partition(scores, max(0, scores.shape[1] - count - 1), axis=1)[:, max(0, scores.shape[1] - count - 1)]
        least = np.maximum(worst - 1e-12 * (1 + np.abs(worst)), floor[start:start + 512])
        query, vector = np.nonzero(scores >= least[:, None])
        exact = np.array([math.fsum(x) for x in asked[start + query] * stored[vector]])
        hits.append((query + start, vector, exact))
    return _best([np.concatenate(x) for x in zip(*hits)], queries["query_id"].to_numpy(), ids)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, trees: int = 4, share: float = 0.8, seed: int = 3) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, as found by the forest.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in
    double precision on the given vectors), nearest first, ties to the smaller ``vec_id``. A row is not its own neighbour: a query's own id is left out. Rows with a NULL id or
    vector, a zero vector, another number of components than most, or NULL or non-finite components take no part. Every
    other row is in the index. ``share`` sets how many of the vectors a query is compared with: it looks into leaves of all ``trees`` until they
    hold that share of the different vectors. Vectors without any structure need a large one: of random directions in 64 dimensions, 0.8 finds 93 % of
    the nearest among 1,100 vectors and 98 % among 50,000.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        wide = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
        return wide.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad & F.exists("vector", lambda x: x != 0))

    stored, asked = usable(vectors), usable(queries)
    sizes = stored.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("c")).orderBy(F.desc("c"), "n").first()
    width = sizes["n"] if sizes else 0
    stored, asked = stored.where(F.size("vector") == width), asked.where(F.size("vector") == width)
    # A result needs at most count + 1 of the ids that share a vector.
    one = Window.partitionBy("vector", "salt").orderBy("vec_id")
    few = stored.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64))).withColumn("i", F.row_number().over(one)).where(F.col("i") <= count + 1)
    distinct = few.groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, count + 1).alias("ids"))
    sample = distinct.orderBy(F.xxhash64("vector", F.lit(seed)), "vector").limit(SAMPLE).select("vector").toArrow()
    points = _matrix(sample["vector"]) if sample.num_rows else np.zeros((0, max(width, 1)))
    fitted = Forest(points, trees, seed)
    forest = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = forest.value.lifted(_matrix(batch["vector"])) if len(batch) else np.zeros((0, 1))
            for t, tree in enumerate(forest.value.trees if len(batch) else []):
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaf(lifted) * trees + t), batch["vector"], batch["ids"]], ["leaf", "vector", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, floors = [], [], []
            for i, query in enumerate(_matrix(batch["vector"]) if len(batch) else []):
                found, seen = forest.value.near_leaves(query, share)
                rows += [i] * len(found)
                places += [leaf * trees + t for t, leaf in found]
                floors += [forest.value.floor(query, seen, count + 1)] * len(found)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), batch["vec_id"].take(at), batch["vector"].take(at), pa.array(floors, pa.float64())],
                                             ["leaf", "query_id", "vector", "floor"])

    leaf_rows = distinct.mapInArrow(place, "leaf long, vector array<double>, ids array<long>")
    blocks = leaf_rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    left = leaf_rows.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks"))).drop("blocks")
    right = asked.mapInArrow(ask, "leaf long, query_id long, vector array<double>, floor double").join(blocks, "leaf") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    hits = left.groupBy("leaf", "block").cogroup(right.groupBy("leaf", "block")).applyInArrow(lambda v, q: _score(v, q, count), HITS_SCHEMA)
    found = hits.select("query_id", "score", F.explode("ids").alias("vec_id")).where("query_id <> vec_id").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
