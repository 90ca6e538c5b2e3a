"""Approximate nearest neighbours: a forest of random-projection trees.

The trees are fitted on a bounded sample and hold only their splitting planes; every vector is
filed under its leaf in each tree. A query walks all trees through one priority queue, nearest
planes first, until it has seen its share of the leaves; the vectors in them are ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.tables import materialise, read_table

TREES = 20
SAMPLE = 20_000  # vectors that the trees are fitted on
LEAF = 40  # sampled vectors in a leaf, at most
SHARE = 0.65  # of a tree's leaves that a query sees, over all trees together
ROWS, QUERIES = 20_000, 4_000  # vectors and queries that meet in one task


@dataclass(frozen=True)
class Forest:
    """Planes of trees of one depth: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    normals: np.ndarray  # tree, node, dimension
    offsets: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        out = np.empty((len(vectors), len(self.normals)), np.int32)
        for t, (normals, offsets) in enumerate(zip(self.normals, self.offsets, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node]
                node = 2 * node + 1 + side
            out[:, t] = node - (2**self.depth - 1) + t * 2**self.depth
        return out

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The leaves to look through for ``query``, from one queue over all trees."""
        margins = self.normals @ query - self.offsets
        inner, width = 2**self.depth - 1, 2**self.depth
        queue, found = [(-np.inf, t, 0) for t in range(len(margins))], []
        most = max(len(margins), int(np.ceil(share * width)))
        while queue and len(found) < most:
            distance, t, node = heapq.heappop(queue)
            if node >= inner:
                found.append(node - inner + t * width)
                continue
            margin = float(margins[t, node])
            heapq.heappush(queue, (max(distance, margin), t, 2 * node + 1))
            heapq.heappush(queue, (max(distance, -margin), t, 2 * node + 2))
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Split ``sample`` in halves, again and again, between the centres of two random groups."""
    random = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / leaf))))
    normals = np.zeros((trees, 2**depth - 1, sample.shape[1]))
    offsets = np.zeros((trees, 2**depth - 1))
    for t in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = rows.pop(node)
            some = sample[random.choice(own, min(len(own), 256), replace=False)]
            a, b = some[0], some[-1]
            for _ in range(5):
                near = ((some - a) ** 2).sum(1) < ((some - b) ** 2).sum(1)
                if near.all() or not near.any():
                    break
                a, b = some[near].mean(0), some[~near].mean(0)
            normals[t, node] = (b - a) / (np.linalg.norm(b - a) or 1.0)
            order = own[np.argsort(sample[own] @ normals[t, node], kind="stable")]
            half = len(order) // 2
            edge = sample[order[half - 1 : half + 1]] @ normals[t, node]
            offsets[t, node] = edge.mean()
            rows[2 * node + 1], rows[2 * node + 2] = order[:half], order[half:]
    return Forest(normals, offsets, depth)


def _with_leaves(rows: DataFrame, leaves_of) -> DataFrame:
    """``rows`` with the column ``leaves``, which ``leaves_of`` computes from a matrix of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = leaves_of(np.array(batch.column("vector").to_pylist(), np.float64))
                yield batch.append_column("leaves", pa.array(list(leaves), pa.list_(pa.int32())))

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("leaves", T.ArrayType(T.IntegerType()))]))


def _nearest(leaf_count: int, k: int):
    """Ranks the vectors of one block for the queries of one block."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            vectors, leaves = np.stack(rows["vector"]).astype(np.float64), np.stack(rows["leaves"])
            owners = [np.asarray(x) for x in rows["ids"]]
            seen = np.zeros(leaf_count, bool)
            for query, vector, probes in zip(queries["id"], queries["vector"], queries["leaves"], strict=True):
                vector = np.asarray(vector, np.float64)
                seen[:] = False
                seen[probes] = True
                near = np.flatnonzero(seen[leaves].any(axis=1))
                scores = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                if len(near) > k + 1:  # the query's own vector may be one
                    close = scores <= np.partition(scores, k)[k]
                    near, scores = near[close], scores[close]
                pairs = sorted((s, i) for s, r in zip(scores.tolist(), near, strict=True) for i in owners[r].tolist() if i != query)
                found += [(query, i, s) for s, i in pairs[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    return run


def nearest_vectors(vectors: DataFrame, queries: F.Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                    share: float = SHARE) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` selects, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the exact distance; ties go to
    the smaller id. Up to ``share`` of the table is ranked for a query, so a few of the true
    neighbours may be missing. Vectors that are null, zero or of another length than most, or
    that hold null or non-finite components, take no part, nor do rows without an id. Of rows
    that repeat an id and vector one counts. Ids are whole numbers; other columns are ignored.

    Equal vectors are filed once with their ``k + 1`` smallest ids, which is all that a query can
    return of them, so a vector that fills a third of the table does not fill a leaf.
    """
    v = F.col("vector")
    usable = vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")).where(
        F.col("id").isNotNull() & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    sizes = usable.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, id long, score double"
    spark = vectors.sparkSession
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    usable = usable.where(F.size(v) == sizes["n"])

    same = Window.partitionBy("vector").orderBy("id")
    kept = usable.select("id", "vector").withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1)
    distinct = materialise(kept.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "vectors")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()
    forest = fit_forest(np.array([r["vector"] for r in sample]))

    filed = _with_leaves(distinct, forest.leaves)
    asked = materialise(_with_leaves(usable.where("asks").select("id", "vector").dropDuplicates(),
                                     lambda vectors: [forest.search(v, share) for v in vectors]), "queries")
    row_blocks, query_blocks = max(64, distinct.count() // ROWS), 1 + asked.count() // QUERIES
    block = lambda *c, n: F.pmod(F.xxhash64(*c), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("q", block("id", n=query_blocks)).withColumn("r", each(row_blocks))
    right = filed.withColumn("r", block("vector", n=row_blocks)).withColumn("q", each(query_blocks))
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(_nearest(len(forest.normals) * 2**forest.depth, k), schema)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
