"""Text quality classifier: random-indexing word vectors, pooled per document, under a small neural network.

Every word has a fixed sparse random index vector.  A word's own vector is the
sum of the index vectors of its neighbours over the whole corpus, so words used
alike get like vectors, without a co-occurrence table.  A document is the mean
of its words' vectors; a two-layer network scores it, and a temperature fitted
on rows it was not trained on makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textrate.llm.common import id_and
from textrate.llm.words import hash_words, kinds, text_slices

#: Rows of the word table (words share them by hash) and length of a word vector.
WORD_ROWS = 1 << 15
WIDTH = 64
#: Words of a text whose vectors are summed at once.
PART = 1 << 14
#: Most labelled documents that the network is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: ASCII punctuation stands apart from words and is a word of its own.
_KINDS = kinds(bytes(range(33)) + b"\x7f", bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the word table, the hash behind each, and where each text's words begin."""
    hashes, first = hash_words(data, offsets, _KINDS, fold=False)
    return (hashes % np.uint64(WORD_ROWS)).astype(np.int64), hashes, first


def _index_vectors(seed: int) -> np.ndarray:
    """For each row of the word table a vector with two entries of 1 and two of -1."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((WORD_ROWS, WIDTH), np.float32)
    at = np.argsort(rng.random((WORD_ROWS, WIDTH)), axis=1)[:, :4]
    np.put_along_axis(vectors, at, np.array([1, 1, -1, -1], np.float32), axis=1)
    return vectors


def word_vectors(docs: DataFrame, text: str = "text", seed: int = 0) -> np.ndarray:
    """Vectors of all words over the whole texts of ``docs``: ``WORD_ROWS`` x ``WIDTH`` numbers, at any corpus size.

    Tasks count neighbouring pairs of table rows through the index vectors and
    pass on one partial sum for each table row they met.  Vectors are scaled to
    length 1 and weighted down for frequent words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index_vectors(seed)
        sums, uses = np.zeros((WORD_ROWS, WIDTH), np.float32), np.zeros(WORD_ROWS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                rows, _, first = _words(data, offsets)
                if not len(rows):
                    continue
                uses += np.bincount(rows, minlength=WORD_ROWS)
                apart = np.zeros(len(rows) + 1, bool)
                apart[first] = True  # neighbours across two texts don't count
                left, right = rows[:-1][~apart[1:-1]], rows[1:][~apart[1:-1]]
                _add_neighbours(sums, left, right, index)
                _add_neighbours(sums, right, left, index)
        met = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(met.astype(np.int32)),
                pa.array(uses[met]),
                pa.array([v.tobytes() for v in sums[met].astype(np.float32)], pa.binary()),
            ],
            ["row", "n", "sums"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = {}, {}
        for batch in batches:
            for row, n, v in zip(*(c.to_pylist() for c in batch.columns)):
                sums[row] = sums.get(row, 0) + np.frombuffer(v, np.float32).astype(np.float64)
                uses[row] = uses.get(row, 0) + n
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(uses), pa.int32()),
                pa.array(list(uses.values()), pa.int64()),
                pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary()),
            ],
            ["row", "n", "sums"],
        )

    schema = "row int, n long, sums binary"
    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, schema)
    table, total = np.zeros((WORD_ROWS, WIDTH), np.float32), 0
    uses = np.zeros(WORD_ROWS)
    for r in parts.repartition("row").mapInArrow(add, schema).toLocalIterator():
        table[r["row"]], uses[r["row"]] = np.frombuffer(r["sums"], np.float32), r["n"]
    total = max(1.0, uses.sum())
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return (table * (1e-3 / (1e-3 + uses / total))[:, None]).astype(np.float32)


def _add_neighbours(sums: np.ndarray, words: np.ndarray, beside: np.ndarray, index: np.ndarray) -> None:
    """Add to each word's sum the index vectors of the words beside it."""
    order = np.argsort(words, kind="stable")
    words, beside = words[order], beside[order]
    for at in range(0, len(words), 1 << 16):
        some = words[at : at + (1 << 16)]
        starts = np.flatnonzero(np.concatenate(([True], some[1:] != some[:-1])))
        sums[some[starts]] += np.add.reduceat(index[beside[at : at + (1 << 16)]], starts, axis=0)


def _pool(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, and the logarithm of its number of words; zeros for a text without words."""
    rows, _, first = _words(data, offsets)
    out = np.zeros((len(first) - 1, WIDTH + 1), np.float32)
    count = np.diff(first)
    full = np.flatnonzero(count)
    if len(full):
        # Sums over parts of a text keep the gathered vectors small for texts of any length.  Parts are counted from
        # the text's own start, so that equal texts have equal sums whatever texts lie beside them.
        parts_of = -(-count[full] // PART)
        begin = np.cumsum(parts_of) - parts_of
        cuts = np.repeat(first[:-1][full], parts_of) + (np.arange(parts_of.sum()) - np.repeat(begin, parts_of)) * PART
        parts = np.empty((len(cuts), WIDTH), np.float32)
        for i in range(0, len(cuts), 64):
            end = cuts[i + 64] if i + 64 < len(cuts) else len(rows)
            parts[i : i + 64] = np.add.reduceat(table[rows[cuts[i] : end]], cuts[i : i + 64] - cuts[i], axis=0)
        out[full, :WIDTH] = np.add.reduceat(parts, begin, axis=0) / count[full, None]
    out[:, WIDTH] = np.log1p(count)
    return out


class Network(NamedTuple):
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        """One value per row; plain sums, because a matrix product may round a row differently among other rows."""
        hidden = (((x - self.mean) / self.scale)[:, :, None] * self.w1).sum(axis=1) + self.b1
        return (np.maximum(hidden, 0) * self.w2).sum(axis=1) + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> Network:
    """Fit with Adam on four fifths of the rows and choose the temperature by the likelihood of the rest.

    With labels of one class only, or none, the network gives that class's share everywhere (0.5 for none).
    """
    rng = np.random.default_rng(seed)
    x = x.astype(np.float64)
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(WIDTH + 1), np.ones(WIDTH + 1))
    w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Network(mean, scale, w[0], w[1], np.zeros(hidden), float(np.log(share / (1 - share))), 1.0)
    order = rng.permutation(len(x))
    held, rest = order[: len(x) // 5], order[len(x) // 5 :]
    z = (x - mean) / scale
    m, v, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        for at in range(0, len(rest), 256):
            rows = rng.choice(rest, min(256, len(rest)))
            h = np.maximum(z[rows] @ w[0] + w[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (h > 0)
            step += 1
            for i, g in enumerate((z[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2], error.sum(keepdims=True))):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                w[i] = w[i] - 3e-3 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(mean, scale, w[0], w[1], w[2], float(w[3][0]), 1.0)
    out, want = net.logits(x[held]), np.where(y[held] > 0, 1, -1)
    losses = {t: np.logaddexp(0, -want * out / t).mean() for t in np.geomspace(0.5, 20, 60)} if len(held) else {1.0: 0}
    return net._replace(temperature=float(min(losses, key=losses.get)))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label",
    rows: int = TRAINING_ROWS, seed: int = 0,
) -> tuple[np.ndarray, Network]:
    """Word vectors from all ``docs`` and a network from those that ``labels`` marks (``doc_id`` and a 0/1 ``label``).

    Of more than ``rows`` labels of documents in ``docs`` those with the
    smallest hashes of their id are taken.  Null labels, null texts and labels
    without a document teach nothing.  Texts are never shuffled: the chosen
    labels, at most ``rows``, are sent to where the texts lie.
    """
    table = word_vectors(docs, text, seed)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(0)):
                x = _pool(data, offsets, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1).slice(at, len(x))], ["x", "label"]
                )

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marks = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    marks = marks.join(texts.select("id"), "id", "left_semi").withColumn("h", F.xxhash64("id", F.lit(seed)))
    if (total := marks.count()) > rows:
        # A threshold on the hash leaves few rows beyond the limit, so that only those few are sorted.
        share = min(1.0, 1.1 * rows / total)
        marks = marks.where(F.col("h") < int(-(1 << 63) + share * ((1 << 64) - 1)))
    chosen = marks.orderBy("h", "id", "label").limit(rows).select("id", "label")
    taken = texts.join(F.broadcast(chosen), "id").where(F.col("text").isNotNull())
    found = taken.select("text", "label").mapInArrow(pool, "x binary, label int").limit(rows).toPandas()
    found = found.sort_values(["label", "x"])  # rows arrive in any order, the network must not depend on it
    x = np.array([np.frombuffer(r, np.float32) for r in found["x"]]).reshape(len(found), WIDTH + 1)
    return table, fit_network(x, found["label"].to_numpy(np.float64), seed=seed)


def score_quality(
    docs: DataFrame, model: tuple[np.ndarray, Network], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``, from its whole text.

    A null text counts as an empty one; both get the score of a text without
    words.  Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # WORD_ROWS x WIDTH numbers, at any corpus size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, net = shared.value
        for batch in batches:
            scores = [net.score(_pool(data, offsets, table)) for _, data, offsets in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, id_and(docs, "score double"))
