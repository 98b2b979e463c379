"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are cut into shards and each shard becomes a balanced tree of balls. No vector of a
ball scores above  <q, centre> + |q| * radius,  so balls are visited from the highest bound on,
until it falls below the k-th score found so far. That score is shared: a first pass over the
best ball of every shard sets it for all, and a task carries it from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pawprint.llm.storage import stored
from pawprint.tables import read_table

#: Vectors of a shard and of a leaf at most, and queries that are searched for at a time.
SHARD = 1 << 15
LEAF = 128
QUERY_BLOCK = 20_000
NONE = np.iinfo(np.int64).min


@dataclass
class BallTree:
    """The leaves of a balanced ball tree; ``levels`` holds (centres, radii) from the root down."""

    ids: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order, edges, levels = np.argsort(ids, kind="stable"), np.array([0, len(ids)]), []
        while True:
            centres, radii = [], []
            for a, b in zip(edges, edges[1:], strict=False):
                centre = vectors[order[a:b]].mean(0)
                centres.append(centre)
                radii.append(np.sqrt(((vectors[order[a:b]] - centre) ** 2).sum(1).max()))
            levels.append((np.array(centres), np.array(radii)))
            if np.diff(edges).max() <= LEAF:
                return cls(ids[order], vectors[order], edges, levels)
            halves = [0]
            for a, b, centre in zip(edges, edges[1:], centres, strict=False):
                points = vectors[order[a:b]]
                far = points[((points - centre) ** 2).sum(1).argmax()]
                other = points[((points - far) ** 2).sum(1).argmax()]
                order[a:b] = order[a:b][np.argsort(points @ (far - other), kind="stable")]
                halves += [(a + b) // 2, b]
            edges = np.array(halves)

    def bounds(self, queries: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """Upper bound of each query's scores in each leaf; minus infinity below a pruned ball."""
        norms, bound = np.sqrt((queries ** 2).sum(1)), None
        for centres, radii in self.levels:
            own = queries @ centres.T + norms[:, None] * radii
            own += 1e-9 * (np.abs(own) + norms[:, None] * (np.sqrt((centres ** 2).sum(1)) + radii)) + 1e-6
            if bound is not None:
                own = np.minimum(own, np.repeat(bound, 2, axis=1))
            bound = np.where(own < kth[:, None], -np.inf, own)
        return bound


@dataclass
class Best:
    """The k best (score, id) of each query so far, ties by the smaller id."""

    ids: np.ndarray
    queries: np.ndarray
    scores: np.ndarray
    found: np.ndarray
    kth: np.ndarray

    @classmethod
    def start(cls, ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> Best:
        return cls(ids, queries, np.full((len(ids), k), NONE), np.zeros((len(ids), k), np.int64), kth.astype(float))

    def search(self, tree: BallTree, leaves: int | None = None) -> None:
        """Visit the tree's leaves for all queries, each from its highest bound on."""
        bound = tree.bounds(self.queries, self.kth)
        order = np.argsort(-bound, axis=1, kind="stable")
        for turn in range(min(leaves or order.shape[1], order.shape[1])):
            leaf = order[:, turn]
            top = bound[np.arange(len(leaf)), leaf]
            active = np.flatnonzero((top >= self.kth) & (top > -np.inf))
            if not len(active):
                return
            for one in np.unique(leaf[active]):
                self._take(active[leaf[active] == one], tree, slice(tree.edges[one], tree.edges[one + 1]))

    def _take(self, rows: np.ndarray, tree: BallTree, leaf: slice) -> None:
        ids = tree.ids[leaf]
        scores = products(self.queries[rows], tree.vectors[leaf])
        scores[ids == self.ids[rows][:, None]] = NONE
        better = (scores >= self.kth[rows][:, None]).any(1)
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((found, -np.maximum(scores, NONE + 1)), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows], self.found[rows] = (np.take_along_axis(x, order, 1) for x in (scores, found))
        last = self.scores[rows, -1]
        self.kth[rows] = np.maximum(self.kth[rows], np.where(last == NONE, -np.inf, last))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held in doubles, exact; those beyond a long end at its bounds."""
    scores = queries @ vectors.T
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2.0 ** 53:
        return scores.astype(np.int64)
    # Sums of longs are right modulo 2^64, whatever overflows on the way.
    exact = queries.astype(np.int64) @ vectors.astype(np.int64).T
    most = np.iinfo(np.int64).max - 1
    return np.where(np.abs(scores) < 2.0 ** 63 - 2.0 ** 12, exact, np.where(scores > 0, most, -most))


def _numbers(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def whole_numbers(vector: Column) -> Column:
    """256 times each component, rounded down; null if the vector has a null or non-finite component.

    Components are kept within 2^62 on either side, so that they fit a long.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-2.0 ** 62), F.least(
        F.lit(2.0 ** 62), x.cast("double") * 256))).cast("double")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product: (query_id, rank, vec_id, score).

    Both tables have (vec_id, vector) with whole numbers as doubles. A query meets vectors of its
    own length only, and never one with its own id. Ties go to the smaller id. Null ids and null or
    empty vectors take no part. Rows that repeat an id are vectors and queries of their own.
    """
    usable = "vec_id is not null and vector is not null and size(vector) > 0"
    spark, results = vectors.sparkSession, None
    queries = stored(queries.where(usable).select("vec_id", "vector", F.size("vector").alias("dim")), "queries")
    counts = queries.groupBy("dim").agg(F.count("*").alias("n")).collect()
    for dim, n in counts:
        trees = _trees(vectors.where(usable).where(F.size("vector") == dim), dim)
        blocks = -(-n // QUERY_BLOCK)
        for block in range(blocks):
            own = queries.where(F.col("dim") == dim).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            own = own.combine_chunks().sort_by("vec_id")
            ids = own["vec_id"].to_numpy()
            points = _numbers(own["vector"].combine_chunks(), dim)
            first = _searched(trees, ids, points, np.full(len(ids), -np.inf), k, leaves=1)
            known = first.where("rank = " + str(k)).select("query", "score").toArrow()
            kth = np.full(len(ids), -np.inf)
            kth[known["query"].to_numpy()] = known["score"].to_numpy()
            found = _searched(trees, ids, points, kth, k).drop("query")
            results = found if results is None else results.unionByName(found)
    return results if results is not None else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def _trees(vectors: DataFrame, dim: int) -> DataFrame:
    """Store the vectors as shards, each a tree in one row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = [], []

        def shard() -> pa.RecordBatch:
            tree = BallTree.build(np.concatenate(ids), np.concatenate(points))
            balls = [np.column_stack([c, r]) for c, r in tree.levels]
            return pa.RecordBatch.from_pydict({
                "ids": [tree.ids.tobytes()], "vectors": [tree.vectors.astype(np.int64 if np.abs(tree.vectors).max() >= 2 ** 31 else np.int32).tobytes()],
                "edges": [tree.edges.astype(np.int64).tobytes()], "balls": [[b.tobytes() for b in balls]]})

        for batch in batches:
            if len(batch):
                ids.append(batch.column("vec_id").to_numpy())
                points.append(_numbers(batch.column("vector"), dim))
            if sum(map(len, ids)) >= SHARD:
                yield shard()
                ids, points = [], []
        if ids:
            yield shard()

    return stored(vectors.select("vec_id", "vector").mapInArrow(
        build, "ids binary, vectors binary, edges binary, balls array<binary>"), "ball-trees")


def _searched(trees: DataFrame, ids: np.ndarray, points: np.ndarray, kth: np.ndarray, k: int,
              leaves: int | None = None) -> DataFrame:
    shared = trees.sparkSession.sparkContext.broadcast((ids, points, kth))
    dim = points.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.start(*shared.value, k)
        for batch in batches:
            for row in batch.to_pylist():
                balls = [np.frombuffer(b).reshape(-1, dim + 1) for b in row["balls"]]
                wide = len(row["vectors"]) == dim * len(row["ids"])
                vectors = np.frombuffer(row["vectors"], np.int64 if wide else np.int32).reshape(-1, dim)
                best.search(BallTree(
                    np.frombuffer(row["ids"], np.int64), vectors.astype(float),
                    np.frombuffer(row["edges"], np.int64), [(b[:, :-1], b[:, -1]) for b in balls]), leaves)
        query, place = np.nonzero(best.scores != NONE)
        yield pa.RecordBatch.from_pydict({"query": query, "query_id": best.ids[query], "vec_id": best.found[query, place],
                                          "score": best.scores[query, place]})

    found = trees.mapInArrow(search, "query long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query", "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
