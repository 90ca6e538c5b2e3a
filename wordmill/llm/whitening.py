"""Whitening of embeddings: their leading principal components, each scaled to a variance of one.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. It needs
X only in products with a vector, Xv and X'u, and both fit in one pass: a left vector u has a number
for each row and is never stored, since it is X times a short vector that the tasks are given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.tables import materialise, read_table

COMPONENTS = 8
_ROWS = 2048  # vectors multiplied at once
_PRECISION = 1e-15


@dataclass(frozen=True)
class Whitening:
    """What was fitted to ``count`` vectors: their sum, and the components by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # a unit vector in each row
    deviations: np.ndarray
    explained: np.ndarray  # shares of the total variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with a column ``whitened``: a number for each component."""
        centre, scaled = self.sums / max(1, self.count), (self.components / self.deviations[:, None]).T

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.concatenate([np.zeros((0, scaled.shape[1])), *((x - centre) @ scaled for x in _blocks(batch))])
                yield batch.append_column("whitened", pa.array(list(found), pa.list_(pa.float64())))

        return vectors.mapInArrow(run, vectors.withColumn("whitened", F.lit(None).cast("array<double>")).schema)


def _blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of a bounded number of rows."""
    for start in range(0, batch.num_rows, _ROWS):
        part = batch.column("vector").slice(start, _ROWS)
        yield part.flatten().to_numpy().astype(np.float64).reshape(len(part), -1)


def _totals(vectors: DataFrame, size: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums of the ``size`` numbers that ``of_block`` finds in each block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in _blocks(batch):
                total += of_block(block)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], names=["i", "part"])

    found = np.zeros(size)
    for row in vectors.select("vector").mapInArrow(run, "i int, part double").groupBy("i").agg(F.sum("part").alias("total")).collect():
        found[row["i"]] = row["total"]
    return found


def _away_from(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What a vector has outside the space of orthonormal rows; twice, for full precision."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of ``vectors.vector``, which are arrays of one length without nulls.

    The covariance is over all rows, centred, with their number as divisor. Components without
    variance are left out, so there may be fewer than asked for. A step reads the vectors once and
    brings back a number for each dimension and each step before. Steps end when the components
    are exact to double precision and what variance is left could not hold a larger one, so that
    components of equal variance are all found; this takes as many steps as dimensions at most.
    """
    first = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    count, size = first["n"], first["size"] or 0
    sums = _totals(vectors, size, lambda x: x.sum(axis=0))
    centre, random = sums / max(1, count), np.random.default_rng(7)
    total = _totals(vectors, 1, lambda x: np.square(x - centre).sum(keepdims=True).reshape(1))[0]
    scale = np.sqrt(total)

    right = np.zeros((0, size))  # the vectors v, in rows
    left, products = np.zeros((0, size)), np.zeros((0, size))  # for each u the short vector that gives it, and X'u
    band = np.zeros((size + 1, size + 1))
    start, beta = random.normal(size=size), 0.0
    values, turn = np.zeros(0), np.zeros((0, 0))
    while len(right) < size and total > 0:
        k = len(right)
        if beta <= _PRECISION * scale:  # this space is exhausted: go on in what is left
            start, beta = _away_from(random.normal(size=size), right), 0.0
        v = start / np.linalg.norm(start)
        right = np.vstack([right, v])
        # Xv without its part along the u before, then X' times that.
        ahead = v - beta * left[-1] if k else v

        def of_block(x: np.ndarray, every=np.vstack([left, ahead]).T) -> np.ndarray:
            x = x - centre
            u = x @ every
            return np.concatenate([u[:, -1] @ x, u[:, -1] @ u])

        found = _totals(vectors, size + k + 1, of_block)
        product, overlap, square = found[:size], found[size:-1], found[-1]
        ahead, product = ahead - overlap @ left, product - overlap @ products
        alpha = np.sqrt(max(0.0, square - overlap @ overlap))
        if alpha <= _PRECISION * scale:
            alpha, ahead, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            ahead, product = ahead / alpha, product / alpha
        left, products = np.vstack([left, ahead]), np.vstack([products, product])
        band[k, k] = alpha
        if k:
            band[k - 1, k] = beta
        start = _away_from(product, right)
        beta = np.linalg.norm(start)

        turned, values, turn = np.linalg.svd(band[: k + 1, : k + 1])
        least = values[components - 1] ** 2 if k + 1 >= components else 0.0
        unseen = total - np.square(band).sum()
        if unseen <= max(least, _PRECISION * total) and (beta * np.abs(turned[-1, :components]) <= _PRECISION * scale).all():
            break
    kept = int((values[:components] > 1e-12 * scale).sum())
    return Whitening(count, sums, (turn @ right)[:kept] if kept else np.zeros((0, size)), values[:kept] / np.sqrt(max(1, count)),
                     values[:kept] ** 2 / total if total else values[:kept])


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of ``whitened`` vectors differs from the identity."""
    k = len(fitted.components)
    products = _totals(whitened.select(F.col("whitened").alias("vector")), k * k, lambda x: (x.T @ x).reshape(-1))
    return float(np.abs(products.reshape(k, k) / max(1, fitted.count) - np.eye(k)).max(initial=0.0))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector is not null or empty, holds only finite numbers and is as long as most."""
    v = F.col("vector")
    found = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = found.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size(v) == (usual["n"] if usual else 0))


def whiten_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``id_col`` and ``whitened``, an array with a number for each component, of every usable row.

    Over all rows each component has mean 0 and variance 1, and no two are correlated. Vectors that
    are null or empty, hold nulls or numbers that are not finite, or are not as long as most are
    left out. Ids may be null or repeat: each row counts. Other columns are ignored.
    """
    vectors = materialise(usable_vectors(table, id_col, vector_col), "vectors")
    return fit_whitening(vectors, components).apply(vectors).select(F.col("id").alias(id_col), "whitened")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading components of all embeddings, in steps of 1/1024: a row for each vector and component.

    ``deviation`` is the exact squared distance from the mean, times the squared number of vectors.
    """
    usable = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    in_steps = F.transform("vector", lambda c: (F.floor(1024 * c) + 100_000).cast("double"))
    vectors = materialise(usable.select("id", in_steps.alias("vector")), "vectors")
    fitted = fit_whitening(vectors)
    whitened = materialise(fitted.apply(vectors), "whitened")
    error = identity_error(whitened, fitted)

    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    gaps = F.zip_with("vector", sums, lambda x, s: x.cast("long") * F.lit(fitted.count) - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return (whitened.select("id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("i") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))
