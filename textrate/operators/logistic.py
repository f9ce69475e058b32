"""Logistic regression on sparse TF-IDF features, fitted to its minimum.

Each step of the optimiser is one pass over the training vectors, whose tasks
add up loss and gradient.  The steps follow the limited-memory BFGS method,
started from the curvature along each single weight: word frequencies differ so
much that plain gradients would need many times as many passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators.features import idf_from_docs, tf_idf, vocabulary_index
from textrate.operators.text import document_terms
from textrate.session import new_output_dir

#: Weight of the squared length of the weights beside the mean loss.
PENALTY = 0.00005
#: Fitting ends when the gradient is shorter than this part of the penalty: probabilities are then within 1%.
PRECISION = 0.01
#: Past steps that shape the next one.
MEMORY = 10
#: Weights whose gradients are added up in one task.
CHUNK = 1 << 16


class LogisticModel(NamedTuple):
    """One weight for each training word, by its index, and the intercept."""

    weights: np.ndarray
    intercept: float


def unit_tfidf_vectors(train_docs: DataFrame, docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "split", "label")) -> tuple[DataFrame, int]:
    """Every document's TF-IDF weights as a sparse vector of length 1 (or 0), and the number of distinct words.

    Columns are ``keep``, ``indices`` and ``values``.  Words and their weights
    come from ``train_docs``.  The table is written, because fitting reads it
    once for every step.
    """
    idf = idf_from_docs(train_docs).checkpoint()
    index = vocabulary_index(idf).checkpoint()
    weights = tf_idf(document_terms(docs, "whitespace"), idf).join(index, "term")
    entries = weights.groupBy("doc_id").agg(
        F.collect_list(F.struct("term_id", "tfidf")).alias("x"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length")
    )
    # Words of every training document weigh 0; a text of such words alone has length 0.
    x = F.when(F.col("length") > 0, F.col("x"))
    rows = docs.select(*keep).join(entries, "doc_id", "left").select(
        *keep,
        F.coalesce(F.transform(x, lambda e: e["term_id"]), F.array().cast("array<bigint>")).alias("indices"),
        F.coalesce(F.transform(x, lambda e: e["tfidf"] / F.col("length")), F.array().cast("array<double>")).alias("values"),
    )
    path = new_output_dir(docs.sparkSession, "tfidf-vectors")
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path), index.count()


def _sparse(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of every entry of a batch whose last two columns are ``indices`` and ``values``."""
    indices, values = batch.columns[-2:]
    rows = np.repeat(np.arange(len(batch)), np.diff(indices.offsets.to_numpy()))
    return rows, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _sum_over(vectors: DataFrame, size: int, terms) -> np.ndarray:
    """Sum over all tasks of the ``size`` numbers that ``terms(label, rows, indices, values)`` gives for a batch."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += terms(batch.column(0).to_numpy(), *_sparse(batch))
        starts = range(0, size, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int64()), pa.array([total[at : at + CHUNK].tobytes() for at in starts], pa.binary())], ["start", "sums"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(*(c.to_pylist() for c in batch.columns)):
                held[start] = held.get(start, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int64()), pa.array([v.tobytes() for v in held.values()], pa.binary())], ["start", "sums"]
        )

    schema = "start bigint, sums binary"
    parts = vectors.select("label", "indices", "values").mapInArrow(part, schema)
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(parts.repartition("start").mapInArrow(add, schema).collect())])


def minimise(loss, start: np.ndarray, curvature: np.ndarray, shortest: float) -> np.ndarray:
    """Follow ``loss`` (value and gradient at a point) down until its gradient is shorter than ``shortest``.

    ``curvature`` estimates the second derivative along each coordinate.
    """
    x, (value, gradient), past = start, loss(start), []
    while np.linalg.norm(gradient) >= shortest:
        step, parts = gradient.copy(), []
        for s, t in reversed(past):
            parts.append(s @ step / (s @ t))
            step -= parts[-1] * t
        step /= curvature
        if past:
            s, t = past[-1]
            step *= s @ t / (t @ (t / curvature))
        for (s, t), part in zip(past, reversed(parts)):
            step += s * (part - t @ step / (s @ t))
        size, slope = 1.0, gradient @ step
        while True:
            there = x - size * step
            new_value, new_gradient = loss(there)
            if new_value <= value - 1e-4 * size * slope:
                break
            if size < 1e-10:  # as low as rounding lets it go
                return x
            size /= 2
        s, t = there - x, new_gradient - gradient
        if s @ t > 0:
            past = [*past, (s, t)][-MEMORY:]
        x, value, gradient = there, new_value, new_gradient
    return x


def fit_logistic(vectors: DataFrame, n_words: int, penalty: float = PENALTY) -> LogisticModel:
    """Minimise the mean logistic loss plus ``penalty`` times the squared length of the weights; the intercept is free.

    The minimum is unique, so the order of rows does not matter.  Some twenty
    vectors of ``n_words`` numbers are held by Spark's driver.
    """
    classes = {r["label"]: r["count"] for r in vectors.groupBy("label").count().collect()}
    if set(classes) != {0, 1}:
        raise ValueError("logistic regression needs training documents of both classes")
    n = sum(classes.values())
    context = vectors.sparkSession.sparkContext

    def squares(label, rows, indices, values):
        return np.bincount(indices, values * values, n_words)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        shared = context.broadcast(x)

        def terms(label, rows, indices, values):
            weights, sign = shared.value, 2.0 * label - 1
            margin = sign * (np.bincount(rows, values * weights[indices], len(label)) + weights[-1])
            slope = -sign * np.exp(-np.logaddexp(0, margin))
            return np.concatenate((np.bincount(indices, values * slope[rows], n_words), [slope.sum(), np.logaddexp(0, -margin).sum()]))

        sums = _sum_over(vectors, n_words + 2, terms) / n
        shared.unpersist()
        gradient = sums[:-1]
        gradient[:-1] += 2 * penalty * x[:-1]
        return sums[-1] + penalty * (x[:-1] @ x[:-1]), gradient

    curvature = np.append(_sum_over(vectors, n_words, squares) / (4 * n) + 2 * penalty, 0.25) if n_words else np.array([0.25])
    # How far the weights are from the minimum is at most the gradient's length over twice the penalty.
    found = minimise(loss, np.zeros(n_words + 1), curvature, 2 * penalty * PRECISION)
    return LogisticModel(found[:-1], float(found[-1]))


def predict_logistic(model: LogisticModel, vectors: DataFrame) -> DataFrame:
    """``doc_id, label, probability, prediction``; the prediction is 1 if its probability exceeds one half."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        for batch in batches:
            rows, indices, values = _sparse(batch)
            margin = np.bincount(rows, values * weights[indices], len(batch)) + intercept
            probability = np.exp(-np.logaddexp(0, -margin))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(probability)], ["doc_id", "label", "probability"])

    scored = vectors.select("doc_id", "label", "indices", "values").mapInArrow(run, "doc_id string, label int, probability double")
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
