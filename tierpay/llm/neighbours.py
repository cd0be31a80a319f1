"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on the driver from a bounded sample; every vector is then
put into its leaf. A query walks the tree best bin first: a priority queue
holds the nodes seen so far and the nearest is opened next, which orders the
leaves by promise. How many leaves to visit is calibrated: for some queries
the true neighbours are found by brute force, and visits are widened until
their leaves hold the wanted share of them, also for the most isolated of these
queries alone. A walk goes on beyond that until its leaves hold enough vectors
for a full answer.

Vectors and queries meet by leaf in packed blocks of bounded size, so a leaf
with very many vectors is spread over many tasks and no pair becomes a row.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tierpay.llm.shared import Shared

NEAREST = 10
#: Sampled vectors that shape the tree, and how many of them a leaf holds at most.
SAMPLE_VECTORS = 20_000
LEAF_SAMPLE = 64
BRANCHES = 8
CALIBRATION_QUERIES = 500
#: The recall must also hold for these shares of the calibration queries, taken from the most isolated on.
ISOLATED_SHARES = (1, 0.1, 0.02)
RECALL = 0.96
BLOCK_ROWS = 1000


@dataclass
class VectorTree:
    """Nodes of a k-means tree; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 3) -> VectorTree:
        tree, rng = cls(), np.random.default_rng(seed)
        tree._grow(vectors, rng)
        return tree

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(vectors.mean(0) if len(vectors) else np.zeros(1))
        self.children.append([])
        if len(vectors) > LEAF_SAMPLE:
            groups = self._k_means(vectors, rng)
            if len(groups) > 1:
                self.children[node] = [self._grow(g, rng) for g in groups]
        return node

    @staticmethod
    def _k_means(vectors: np.ndarray, rng: np.random.Generator, steps: int = 8) -> list[np.ndarray]:
        centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(steps):
            own = ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)
            centres = np.stack([vectors[own == i].mean(0) for i in np.unique(own)])
        return [vectors[own == i] for i in np.unique(own)]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        out, open_nodes = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                out[rows] = node
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            own = ((centres ** 2).sum(1) - 2 * vectors[rows] @ centres.T).argmin(1)
            open_nodes += [(child, rows[own == i]) for i, child in enumerate(self.children[node]) if (own == i).any()]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the best-bin-first walk opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (float(((self.centres[child] - query) ** 2).sum()), child))

    def opened(self, query: np.ndarray, visits: int, ids: dict[int, int], least: int) -> list[int]:
        """The first ``visits`` leaves of the walk, and more until they hold ``least`` of the ``ids`` counted by leaf."""
        out, held = [], 0
        for leaf in self.best_bins(query):
            if len(out) >= visits and held >= least:
                break
            out.append(leaf)
            held += ids.get(leaf, 0)
        return out


class Nearest:
    """The nearest vectors found so far for any number of queries; ties go to the smaller id."""

    def __init__(self, count: int):
        self.count = count
        self.found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, query: int, vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray) -> None:
        rough = ((vectors - vector) ** 2).sum(1)
        old = self.found.get(query)
        limit = old[1][-1] ** 2 * (1 + 1e-9) if old and len(old[0]) == self.count else np.inf
        near = np.flatnonzero((rough <= limit) & (ids != query))
        if not len(near):
            return
        own = ids[near], np.sqrt(rough[near]), leaves[near]
        ids, far, leaves = (np.concatenate(x) for x in zip(old, own)) if old else own
        order = np.lexsort((ids, far))
        _, first = np.unique(ids[order], return_index=True)
        order = order[np.sort(first)][:self.count]
        self.found[query] = ids[order], far[order], leaves[order]

    def rows(self) -> pa.RecordBatch:
        """All finds, one row each; the queries start anew."""
        queries = [q for q, found in self.found.items() for _ in found[0]]
        columns = [np.concatenate(c) for c in zip(*self.found.values())] or [[], [], []]
        self.found = {}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            (queries, *columns), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))], ["query_id", "vec_id", "score", "leaf"])


FOUND = "query_id bigint, vec_id bigint, score double, leaf bigint"


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vec`` (doubles) of the vectors that can take part.

    NULL and zero vectors, vectors with a NULL, infinite or NaN component, rows
    without an id, and vectors of another length than most are left out.
    """
    found = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vec")) \
        .where(F.col("vec_id").isNotNull() & F.exists("vec", lambda x: x != 0)
               & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = found.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return found.where(F.size("vec") == (lengths["n"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _sample(vectors: DataFrame, limit: int, salt: str) -> DataFrame:
    """About ``limit`` rows chosen by a hash of the id."""
    share = limit / max(1, vectors.count())
    return vectors.where(F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(1 << 30)) < share * (1 << 30))


def _packed(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Vectors of each leaf in blocks of about BLOCK_ROWS: arrays ``ids`` and ``vecs``."""
    parts = counts.select("leaf", F.ceil(F.col("n") / BLOCK_ROWS).alias("parts"))
    return rows.join(F.broadcast(parts), "leaf") \
        .groupBy("leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")) \
        .agg(F.collect_list(F.struct("vec_id", "vec")).alias("rows")) \
        .select("leaf", F.col("rows.vec_id").alias("ids"), F.col("rows.vec").alias("vecs"))


def _leaf_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))  # one row per leaf, as many as the sample allows


def calibrated_visits(placed: DataFrame, queries: DataFrame, tree: VectorTree, recall: float, count: int) -> int:
    """Leaf visits after which sampled queries, and the isolated among them, have found ``recall`` of their true neighbours."""
    tried = [(r["vec_id"], np.array(r["vec"])) for r in _sample(queries, CALIBRATION_QUERIES, "calibrate").collect()]
    shared = placed.sparkSession.sparkContext.broadcast(tried)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Nearest(count)
        for batch in batches:
            ids, vectors, leaves = batch["vec_id"].to_numpy(), _matrix(batch["vec"]), batch["leaf"].to_numpy()
            for query, vector in shared.value:
                best.add(query, vector, ids, vectors, leaves)
        yield best.rows()

    true = _top(placed.mapInArrow(brute_force, FOUND), count).toPandas()  # at most queries tried times count
    found = []
    for query, vector in tried:
        order = {leaf: i for i, leaf in enumerate(tree.best_bins(vector), 1)}
        own = true[true.query_id == query]
        if len(own):
            found.append((own["score"].max(), [order[leaf] for leaf in own["leaf"]]))
    found.sort(key=lambda f: -f[0])
    tails = [found[:math.ceil(len(found) * share)] for share in ISOLATED_SHARES] if found else []
    return max((int(np.quantile([r for _, ranks in tail for r in ranks], recall, method="higher")) for tail in tails), default=1)


def _top(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of each query with their rank, counted from 1."""
    nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), F.min("leaf").alias("leaf"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= count)


def nearest_neighbours(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                       count: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """For each row where ``is_query`` holds, its ``count`` nearest other rows: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id, and ``is_query`` is a condition on ``vec_id``. See ``usable``
    for vectors that take no part. Rows that share an id count as one, as near
    as their nearest.
    """
    rows = usable(vectors, vec_id, vector)
    sample = _sample(rows, SAMPLE_VECTORS, "tree").orderBy("vec_id").collect()
    tree = VectorTree.fit(np.array([r["vec"] for r in sample]) if sample else np.zeros((0, 1)))
    shared = Shared(vectors.sparkSession, tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.leaves(_matrix(batch["vec"])))], ["vec_id", "vec", "leaf"])

    placed = rows.mapInArrow(place, "vec_id bigint, vec array<double>, leaf bigint").checkpoint()
    queries = placed.where(is_query).select("vec_id", "vec")
    visits = calibrated_visits(placed, queries, tree, recall, count)
    once = placed.groupBy("vec_id").agg(F.min("leaf").alias("leaf"))  # an id in several leaves counts in one of them
    ids_of = {r["leaf"]: r["n"] for r in _leaf_counts(once).collect()}

    @F.pandas_udf("array<bigint>")
    def bins(queries: pd.Series) -> pd.Series:
        return pd.Series([shared.value.opened(q, visits, ids_of, count + 1) for q in queries])

    visited = queries.select("vec_id", "vec", F.explode(bins("vec")).alias("leaf")).checkpoint()
    sides = [_packed(side, _leaf_counts(side)) for side in (placed, visited)]
    blocks = sides[0].join(sides[1].withColumnsRenamed({"ids": "query_ids", "vecs": "queries"}), "leaf")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Nearest(count)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = batch["ids"][i].values.to_numpy(), _matrix(batch["vecs"][i].values)
                for query, one in zip(batch["query_ids"][i].as_py(), _matrix(batch["queries"][i].values)):
                    best.add(query, one, ids, vectors, np.zeros(len(ids), np.int64))
                if len(best.found) > 100 * BLOCK_ROWS:
                    yield best.rows()
        yield best.rows()

    return _top(blocks.mapInArrow(search, FOUND), count).select("query_id", "rank", "vec_id", "score")
