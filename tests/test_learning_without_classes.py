"""Naive Bayes with unclassed documents, and intervals for accuracies."""

import math
from collections import Counter

import numpy as np
import pytest

from textrate.operators.resampling import accuracy_intervals
from textrate.operators.semi_supervised import predict, train_with_unlabelled
from textrate.plans import classifiers, corpus

from .helpers import assert_same_rows, duckdb_rows, rows_of
from .test_classifiers import DOCS, reviews


def dense_rounds(train, free, test, rounds):
    """The same learning on full matrices: the test scores, and what each round's model makes of all documents."""
    words = sorted({w for r in [*train, *free] for w in r[3].split()})
    table = lambda rows: np.array([[Counter(r[3].split())[w] for w in words] for r in rows], dtype=float).reshape(len(rows), len(words))
    x, u, t = table(train), table(free), table(test)
    y = np.array([[r[2], 1 - r[2]] for r in train], dtype=float)
    share, fits = np.zeros((len(free), 2)), []
    for i in range(rounds + 1):
        weight = y.sum(0) + share.sum(0)
        n = x.T @ y + u.T @ share
        p = np.log((n + 1) / (n.sum(0) + len(words) + 1))
        unknown = -np.log(n.sum(0) + len(words) + 1)
        prior = np.log(weight / weight.sum())
        scores = u @ p + prior
        fits.append(((x @ p + prior) * y).sum() + np.logaddexp(*scores.T).sum() + p.sum() + unknown.sum())
        share = np.exp(scores - np.logaddexp(*scores.T)[:, None])
    return {r[0]: tuple(s) for r, s in zip(test, t @ p + prior)}, fits


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_shares_equal_dense_rounds(spark, rounds):
    rows = reviews(260, 5)
    train, free, test = rows[:20], [*rows[20:180], ("empty", "train", 0, "")], rows[180:]
    unclassed = spark.createDataFrame([(r[0], None, r[3]) for r in free], "doc_id string, label int, text string")
    first, last = train_with_unlabelled(spark.createDataFrame(train, DOCS), unclassed.repartition(3), rounds)
    docs = spark.createDataFrame(test, DOCS)
    for model, n in ((first, 0), (last, rounds)):
        want, fits = dense_rounds(train, free, test, n)
        found = predict(model, docs).collect()
        assert {r.doc_id: (r.score_pos, r.score_neg) for r in found} == {i: pytest.approx(s, rel=1e-9) for i, s in want.items()}
        # From the first model that has seen all documents on, no round fits them worse.
        assert all(b >= a - 1e-9 for a, b in zip(fits[1:], fits[2:]))


def test_without_unclassed_reviews_it_is_the_model_with_priors(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/review_lines.parquet")
    lines.where("file_path NOT LIKE 'reviews/train/unsup/%'").write.parquet(f"{tmp_path}/review_lines.parquet")
    found = classifiers.semi_supervised_nb(spark, str(tmp_path))
    assert_same_rows(rows_of(found), duckdb_rows(sf0001, corpus.NB_PRIOR_PREDICTIONS_SQL))


def test_both_classes_are_needed(spark):
    docs = spark.createDataFrame([("a", "train", 1, "good")], DOCS)
    with pytest.raises(ValueError):
        train_with_unlabelled(docs, docs)


def binomial_point(n, p, tail):
    total = 0.0
    for i in range(n + 1):
        total += math.comb(n, i) * p**i * (1 - p) ** (n - i)
        if total >= tail:
            return i / n


def test_intervals_are_those_of_all_resamples(spark):
    n, schema = 200, "doc_id int, label int, prediction int"
    a = spark.createDataFrame([(i, 1, 1 if i < 150 else None) for i in range(n)], schema)
    b = spark.createDataFrame([(i, 1, int(i >= 80)) for i in reversed(range(n))], schema)
    found = {(r.model, r.against): r for r in accuracy_intervals({"a": a, "b": b}).collect()}
    assert set(found) == {("a", "none"), ("b", "none"), ("a", "b")}
    for name, p in (("a", 0.75), ("b", 0.6)):
        row = found[name, "none"]
        assert row.value == p
        assert [row.low, row.high] == pytest.approx([binomial_point(n, p, t) for t in (0.025, 0.975)], abs=1 / n)
    # Always one right and one wrong model, or both right: the difference has the variance of its three values.
    gain = np.array([1] * 80 + [0] * 70 + [-1] * 50)
    row, spread = found["a", "b"], 1.96 * gain.std() / math.sqrt(n)
    assert row.value == pytest.approx(0.15) and [row.low, row.high] == pytest.approx([0.15 - spread, 0.15 + spread], abs=2 / n)
    shuffled = accuracy_intervals({"a": a.orderBy("prediction"), "b": b.repartition(5)}).collect()
    assert shuffled == list(found.values())
    assert accuracy_intervals({"a": a.limit(0), "b": b}).count() == 0


def test_intervals_lie_around_the_accuracies_of_the_variants(spark, sf0001):
    found = {(r.model, r.against): r for r in classifiers.accuracy_intervals(spark, sf0001).collect()}
    want = {m: right / n for m, n, right, _ in duckdb_rows(sf0001, corpus.NB_VARIANT_COMPARISON_SQL)}
    assert len(found) == 6 and all(r.low <= r.value <= r.high for r in found.values())
    assert all(r.value == pytest.approx(want[m] - (0 if other == "none" else want[other])) for (m, other), r in found.items())
