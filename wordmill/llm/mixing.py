"""Mixing documents to target weights when a document belongs to several domains in part.

A classifier trained on labelled documents gives every document a probability for each domain.
Projected-gradient least squares then finds a rate for every document, zero or more, with which
the expected tokens of each domain meet their targets.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.tables import materialise, read_table

MAX_LABELLED = 20_000  # labelled documents that the classifier is trained on, at most
MAX_WORDS = 2_000  # words that the classifier knows
SHAPES = 5  # features beside the words
DOMAINS = ("clean", "poor", "toxic")
#: Tokens of each domain to aim for, as a share of what the documents hold of it.
TARGETS = {"clean": 1.0, "poor": 0.5, "toxic": 0.1}
_STRIP = b".,;:!?\"'()[]{}<>|*#$%&"


def text_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return (text or b"").lower().split()


def text_features(text: bytes | None, vocabulary: Mapping[bytes, int]) -> dict[int, float]:
    """What the classifier sees: the shape of a text and which known words it holds."""
    text = text or b""
    words = text_words(text)
    n, size = max(len(words), 1), max(len(text), 1)
    capitals = size - len(re.sub(rb"[A-Z]+", b"", text))
    marks = size - len(re.sub(rb"[#*$%&|<>!]+", b"", text))
    different = set(words)
    found = {0: capitals / size, 1: 10 * marks / size, 2: 1 - len(different) / n, 3: np.log1p(len(words)) / 10,
             4: float(len(words) < 20)}
    found.update((vocabulary[w] + SHAPES, 1.0) for w in {w.strip(_STRIP) for w in different} & vocabulary.keys())
    return found


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``MAX_LABELLED`` documents with the number of their domain."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    some = (labels.select(F.col("doc_id").alias("id"), domain.cast("double").alias("label")).dropna().dropDuplicates(["id"])
            .orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    return materialise(texts.join(F.broadcast(some), "id"), "labelled")


def _telling_words(labelled: DataFrame) -> dict[bytes, int]:
    """The words whose share of documents differs most between domains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(label, w) for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True)
                     for w in {w.strip(_STRIP) for w in text_words(text.as_py())}]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in pairs], pa.float64()), pa.array([w for _, w in pairs], pa.binary())],
                                             names=["label", "word"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    shares = [F.sum((F.col("label") == k).cast("long")) / n for k, n in sizes.items()]
    counted = labelled.mapInArrow(run, "label double, word binary").groupBy("word").agg(
        F.count("*").alias("n"), (F.greatest(*shares, F.lit(0.0)) - F.least(*shares, F.lit(1.0))).alias("gap"))
    top = counted.where("n >= 5").orderBy(F.desc("gap"), "word").limit(MAX_WORDS).collect()
    return {bytes(r["word"]): i for i, r in enumerate(top)}


def fit_domains(docs: DataFrame, labels: DataFrame) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the words of each text of a column, and its probability per domain.

    Without labelled documents of at least two domains, all domains are alike in every document.
    """
    labelled = _labelled(docs, labels)
    kinds = len(DOMAINS)
    if labelled.select("label").distinct().count() > 1:
        vocabulary = _telling_words(labelled)
        size = SHAPES + len(vocabulary)

        @F.udf(VectorUDT())
        def features(text):
            return SparseVector(size, text_features(bytes(text) if text is not None else None, vocabulary))

        train = materialise(labelled.select("label", features("text").alias("features")), "features")
        model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, standardization=False).fit(train)
        weights, bias = np.zeros((kinds, size)), np.full(kinds, -30.0)
        matrix = model.coefficientMatrix.toArray()
        weights[: len(matrix)], bias[: len(matrix)] = matrix, model.interceptVector.toArray()
    else:
        vocabulary, weights, bias = {}, np.zeros((kinds, SHAPES)), np.zeros(kinds)

    def judged(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, found = np.ones(len(texts)), np.empty((len(texts), kinds))
        for row, text in enumerate(texts):
            data = text.as_py()
            seen = text_features(data, vocabulary)
            score = bias + weights[:, list(seen)] @ np.array(list(seen.values()))
            share = np.exp(score - score.max())
            found[row] = share / share.sum()
            sizes[row] = max(1, len(text_words(data)))
        return sizes, found

    return judged


def domain_posteriors(docs: DataFrame, judged: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``(id, weight, posteriors)`` of every document by a fitted function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = judged(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(list(found), pa.list_(pa.float64()))],
                                             names=["id", "weight", "posteriors"])

    source = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("weight", T.DoubleType()), T.StructField("posteriors", T.ArrayType(T.DoubleType()))])
    return source.mapInArrow(run, schema)


def _rates(posteriors: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after ``steps`` projected gradient steps from 1."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0.0, rates - posteriors @ step)
    return rates


def _with_rates(members: DataFrame, steps: list[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.array(batch.column("posteriors").to_pylist()).reshape(batch.num_rows, -1)
            yield batch.append_column("rate", pa.array(_rates(p, steps), pa.float64()))

    return members.mapInArrow(run, T.StructType([*members.schema, T.StructField("rate", T.DoubleType())]))


def _domain_tokens(members: DataFrame, steps: list[np.ndarray], kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens by domain at the current rates, and the products of posteriors, by weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, gram = np.zeros(kinds), np.zeros((kinds, kinds))
        for batch in batches:
            p = np.array(batch.column("posteriors").to_pylist()).reshape(batch.num_rows, kinds)
            w = np.asarray(batch.column("weight"))
            total += (w * _rates(p, steps)) @ p
            gram += (p * w[:, None]).T @ p
        names = [f"v{i}" for i in range(kinds + kinds * kinds)]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*total, *gram.reshape(-1))], names=names)

    columns = [f"v{i}" for i in range(kinds + kinds * kinds)]
    found = members.mapInArrow(run, ", ".join(f"{c} double" for c in columns)).agg(*[F.sum(c) for c in columns]).first()
    values = np.array([x or 0.0 for x in found])
    return values[:kinds], values[kinds:].reshape(kinds, kinds)


def fit_steps(members: DataFrame, targets: np.ndarray, tolerance: float = 1e-4, max_steps: int = 40) -> list[np.ndarray]:
    """Gradient steps that give each of ``members``, ``(id, weight, posteriors)``, its rate, zero or more.

    Minimises the squared distance between the expected tokens of the domains and ``targets``,
    measured in the products of the posteriors so that one step settles what no bound holds
    back. A step needs only the distance, one number per domain, from all rows; each task works
    out the rates of its rows from the steps so far.
    """
    steps: list[np.ndarray] = []
    scale = None
    while len(steps) < max_steps:
        tokens, gram = _domain_tokens(members, steps, len(targets))
        if scale is None:
            scale = np.linalg.pinv(gram + 1e-9 * np.trace(gram) * np.eye(len(gram)))
        if np.abs(tokens - targets).max(initial=0) <= tolerance * max(targets.sum(), 1e-9):
            break
        steps.append(scale @ (tokens - targets))
    return steps


def fit_rates(members: DataFrame, targets: np.ndarray) -> DataFrame:
    """``members`` with the ``rate`` that ``fit_steps`` finds for each."""
    return _with_rates(members, fit_steps(members, targets))


def _targets(members: DataFrame, shares: Mapping[str, float]) -> np.ndarray:
    return _domain_tokens(members, [], len(DOMAINS))[0] * np.array([shares[d] for d in DOMAINS])


def mixing_rates(docs: DataFrame, labels: DataFrame, shares: Mapping[str, float] = TARGETS) -> DataFrame:
    """Rates with which documents enter a mix: ``doc_id``, ``n_words``, one probability for each of
    ``DOMAINS``, and ``rate``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). ``shares`` says how much of each
    domain's tokens to aim for. One row per input row; null and empty texts count as one word.
    Labels that are null, repeat an id or name no document are passed over. Ids may be null or
    repeat; other columns are ignored.
    """
    members = materialise(domain_posteriors(docs, fit_domains(docs, labels)), "posteriors")
    fitted = fit_rates(members, _targets(members, shares))
    chances = [F.col("posteriors")[i].alias(d) for i, d in enumerate(DOMAINS)]
    return fitted.select(F.col("id").alias("doc_id"), F.col("weight").cast("long").alias("n_words"), *chances, "rate")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing rates of all documents."""
    return mixing_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mix_documents(docs: DataFrame, labels: DataFrame, shares: Mapping[str, float] = TARGETS) -> DataFrame:
    """``docs`` with each row taken as often as its rate says, with all its columns.

    A hash of the id, the same in every run, decides whether the fraction of a rate gives one more
    copy. Over many documents the copies add up to the rates, so the documents taken meet the
    targets that the rates meet. Rows without an id are taken once. A document's rate is worked out
    where it is read, so no table of rates is joined to the documents.
    """
    judged = fit_domains(docs, labels)
    members = materialise(domain_posteriors(docs, judged), "posteriors")
    steps = fit_steps(members, _targets(members, shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = batch.column("chance").to_numpy(zero_copy_only=False)
            rates = _rates(judged(batch.column("text"))[1], steps)
            copies = np.where(np.isnan(chance), 1, np.floor(rates + np.nan_to_num(chance))).astype(np.int64)
            yield batch.select(["doc"]).take(pa.array(np.repeat(np.arange(batch.num_rows), copies)))

    chance = F.when(F.col("doc_id").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000)
    source = docs.select(F.struct("*").alias("doc"), F.col("text").cast("binary").alias("text"), chance.alias("chance"))
    return source.mapInArrow(run, source.select("doc").schema).select("doc.*")
