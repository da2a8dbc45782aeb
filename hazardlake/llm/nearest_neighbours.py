"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf. A search
walks the tree best bin first: a priority queue holds the branches seen so far by distance
from the query, and the nearest one is opened next until enough leaves were visited. How
many are enough is calibrated: searches within the sample are widened until they find the
wanted share of the true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.tables import Workspace
from hazardlake.llm.vectors import is_usable, joined, matrix, sample, vector_sizes

# Vectors that the tree is fitted and calibrated on, and searches used for calibration.
SAMPLE_VECTORS = 20_000
CALIBRATION_SEARCHES = 200
BRANCHES = 8
LEAF_SAMPLE = 150
TARGET_RECALL = 0.97
BLOCK_VECTORS = 4096


@dataclass
class Tree:
    """Nodes in order of creation; node 0 is the root. A leaf has no children."""

    centers: np.ndarray
    children: list[list[int]]
    leaves: dict[int, int]
    longest: float
    visits: int = 1

    def lifted(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        """Add a component that makes the largest inner product the smallest distance."""
        missing = np.zeros(len(rows)) if query else np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack((rows, missing))

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return (self.centers**2).sum(axis=1) - 2 * rows @ self.centers.T

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf number of each vector."""
        far = self.distances(self.lifted(rows))
        node = np.zeros(len(rows), np.int64)
        for parent, below in enumerate(self.children):  # children are created after their parent
            if below:
                here = np.flatnonzero(node == parent)
                node[here] = np.array(below)[far[here][:, below].argmin(axis=1)]
        number = np.full(len(self.children), -1)
        number[list(self.leaves)] = list(self.leaves.values())
        return number[node]

    def search(self, rows: np.ndarray, visits: int) -> list[list[int]]:
        """Leaves for each query, best bin first."""
        far = self.distances(self.lifted(rows, query=True))
        out = []
        for own in far.tolist():
            queue, found = [(0.0, 0)], []
            while queue and len(found) < visits:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (own[child], child))
                else:
                    found.append(self.leaves[node])
            out.append(found)
        return out


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Cluster of each row."""
    centers = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(steps):
        near = ((centers**2).sum(axis=1) - 2 * rows @ centers.T).argmin(axis=1)
        for c in range(k):
            if (near == c).any():
                centers[c] = rows[near == c].mean(axis=0)
    return near


def build_tree(rows: np.ndarray, longest: float, neighbours: int, recall: float, seed: int = 5) -> Tree:
    """Fit the tree and find how many leaves a search must visit."""
    random = np.random.default_rng(seed)
    tree = Tree(np.zeros((1, rows.shape[1] + 1)), [[]], {}, longest)
    lifted = tree.lifted(rows)
    centers, open_nodes = [lifted.mean(axis=0)], [(0, np.arange(len(rows)))]
    while open_nodes:
        node, members = open_nodes.pop(0)
        near = _k_means(lifted[members], BRANCHES, random) if len(members) > LEAF_SAMPLE else np.zeros(len(members), int)
        groups = [members[near == c] for c in np.unique(near)]
        if len(groups) < 2:
            tree.leaves[node] = len(tree.leaves)
            continue
        for group in groups:
            tree.children[node].append(len(centers))
            tree.children.append([])
            open_nodes.append((len(centers), group))
            centers.append(lifted[group].mean(axis=0))
    tree.centers = np.array(centers)
    queries = random.choice(len(rows), min(len(rows), CALIBRATION_SEARCHES), replace=False)
    scores = rows[queries] @ rows.T
    scores[np.arange(len(queries)), queries] = -np.inf
    true = np.argsort(-scores, axis=1)[:, : min(neighbours, len(rows) - 1)]
    leaf = tree.file(rows)
    visited = np.array(tree.search(rows[queries], len(tree.leaves)))
    turn = np.argsort(visited, axis=1)  # when each leaf is opened
    needed = np.sort(turn[np.arange(len(queries))[:, None], leaf[true]].reshape(-1))
    tree.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else 1
    return tree


def _file(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.value.file(matrix(batch["v"])), pa.int32()))

    return run


def _search(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaves", pa.array(tree.value.search(matrix(batch["v"]), tree.value.visits), pa.list_(pa.int32())))

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one leaf's rows: node numbers, smallest ids and vectors as bytes."""
    for table in joined(batches, BLOCK_VECTORS):
        leaf, node, least, rows = *(table[c].to_numpy() for c in ("leaf", "node", "least")), matrix(table["v"].chunk(0))
        cuts = np.flatnonzero(np.diff(leaf)) + 1
        edges = [0, *cuts.tolist(), len(leaf)]
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        arrays = [pa.array([int(leaf[a]) for a, _ in spans], pa.int32())]
        arrays += [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (node, least, rows)]
        yield pa.RecordBatch.from_arrays(arrays, ["leaf", "nodes", "ids", "rows"])


BLOCK = "leaf int, nodes binary, ids binary, rows binary"


def _blocks(rows: DataFrame) -> DataFrame:
    order = ["leaf", "node"]
    return rows.select("leaf", "node", "least", "v").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_packed, BLOCK)


def best_of_block(x: np.ndarray, y: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each x row's ``most`` largest inner products with y rows, ties to the smaller id: places and scores."""
    scores = x @ y.T
    last = np.partition(scores, len(y) - most, axis=1)[:, len(y) - most]
    # The product of whole matrices rounds in another order than that of two vectors.
    slack = 1e-12 * np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1).max()
    near = scores >= (last - slack)[:, None]
    tied = np.flatnonzero(near.sum(axis=1) > most)
    for k in tied:
        among = np.flatnonzero(near[k])
        exact = np.einsum("j,ij->i", x[k], y[among])
        near[k, among[np.lexsort((ids[among], -exact))[most:]]] = False
    i, j = np.nonzero(near)
    return i, j, np.einsum("ij,ij->i", x[i], y[j])


def _best(neighbours: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b, ids = (np.frombuffer(row[k], np.int64) for k in ("query_nodes", "nodes", "ids"))
                x, y = (np.frombuffer(row[k]).reshape(-1, size) for k in ("query_rows", "rows"))
                # One of them may be the query's own vector.
                i, j, exact = best_of_block(x, y, ids, min(neighbours + 1, len(b)))
                yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j]), pa.array(exact)], ["query_node", "node", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for each query row.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (numbers); ``is_query`` is a
    condition on it. Every row is a candidate except those with the query's own id. Ties
    go to the smaller id. Vectors that are null, zero or hold a null or non-finite component
    take no part; those with different numbers of components are searched apart. Equal
    vectors are filed and searched once: of a group of copies no search can return more than
    its first ids.

    Returns query_id, rank (from 1), vec_id and score. The search is approximate; it is
    calibrated to find at least ``recall`` of the true neighbours.
    """
    rows = vectors.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    found = [_nearest_of_size(rows, size, neighbours, recall) for size in vector_sizes(rows, "v")]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest_of_size(rows: DataFrame, size: int, neighbours: int, recall: float) -> DataFrame:
    """The search among vectors of ``size`` components."""
    spark = rows.sparkSession
    space = Workspace(spark, "nearest_vectors")
    rows = rows.where(F.size("v") == size).withColumn("node", F.xxhash64("v"))
    known = sample(rows.select("v").distinct(), "v", SAMPLE_VECTORS)
    longest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x)))).first()[0]
    tree = spark.sparkContext.broadcast(build_tree(known, longest, neighbours, recall))
    # Copies: a search needs a group's smallest ids only, one more in case the query is among them.
    nth = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    ids = rows.select("node", "vec_id").distinct().withColumn("nth", nth).where(F.col("nth") <= neighbours + 1).select("node", "vec_id")
    distinct = rows.groupBy("node").agg(F.min("vec_id").alias("least"), F.first("v").alias("v"), F.max("asks").alias("asks"))
    schema = "node long, least long, v array<double>"
    filed = space.save(distinct.mapInArrow(_file(tree), f"{schema}, asks boolean, leaf int"), "filed")
    asked = filed.where("asks").drop("leaf", "asks").mapInArrow(_search(tree), f"{schema}, leaves array<int>")
    asked = _blocks(asked.select("node", "least", "v", F.explode("leaves").alias("leaf")))
    asked = asked.toDF("leaf", "query_nodes", "query_ids", "query_rows").drop("query_ids")
    best = asked.join(_blocks(filed), "leaf").drop("leaf").mapInArrow(_best(neighbours, size), "query_node long, node long, score double")
    # All copies at one score may be needed, so cut by rank of the score.
    best = best.withColumn("nth", F.rank().over(Window.partitionBy("query_node").orderBy(F.desc("score")))).where(F.col("nth") <= neighbours + 1)
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query_node")).distinct()
    found = best.join(ids, "node").join(queries, "query_node").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return found.select("query_id", "rank", "vec_id", "score")
