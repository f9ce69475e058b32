"""Logistic regression, the choice of smoothing and a saved model in another process."""

import math
import os
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.operators.evaluation import iteration_models, stratified_folds
from textrate.operators.logistic import fit_logistic, predict_logistic, unit_tfidf_vectors
from textrate.operators.smoothing import choose_smoothing, held_out_correct, held_out_counts
from textrate.plans import classifiers, corpus

from .helpers import assert_same_rows, duckdb_rows, rows_of

DOCS = "doc_id string, split string, label int, text string"


def reviews(n, seed):
    """Made-up reviews whose words lean to one class."""
    rng = np.random.default_rng(seed)
    words, rows = [f"w{i}" for i in range(60)], []
    for i in range(n):
        label = int(rng.random() < 0.6)
        weights = np.exp(np.linspace(-1, 1, 60) * (1 if label else -1)) * np.geomspace(1, 0.02, 60)
        text = " ".join(rng.choice(words, rng.integers(0, 25), p=weights / weights.sum()))
        rows.append((f"d{seed}-{i}", "train" if i % 3 else "test", label, text))
    return rows


def dense_minimum(rows, penalty):
    """The same regression by Newton's method on a full matrix."""
    train = [r for r in rows if r[1] == "train"]
    df = Counter(w for r in train for w in set(r[3].split()))
    words = sorted(df)
    idf = np.array([math.log((len(train) + 1) / (df[w] + 1)) for w in words])
    x = np.array([[r[3].split().count(w) for w in words] for r in rows]) * idf
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    x = np.column_stack((x, np.ones(len(x))))
    fit, y = x[[r[1] == "train" for r in rows]], np.array([r[2] for r in train])
    w, ridge = np.zeros(x.shape[1]), np.append(np.full(len(words), 2 * penalty), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-fit @ w))
        w -= np.linalg.solve(fit.T * (p * (1 - p)) @ fit / len(y) + np.diag(ridge), fit.T @ (p - y) / len(y) + ridge * w)
    return {r[0]: 1 / (1 + math.exp(-v)) for r, v in zip(rows, x @ w)}


def test_logistic_probabilities_are_those_of_the_minimum(spark):
    rows = reviews(300, 1)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    vectors, n_words = unit_tfidf_vectors(docs.where("split = 'train'"), docs)
    found = predict_logistic(fit_logistic(vectors.where("split = 'train'"), n_words), vectors).collect()
    want = dense_minimum(rows, 0.00005)
    assert len(found) == 300 and all(math.isclose(r.probability, want[r.doc_id], rel_tol=0.01) for r in found)
    assert all(r.prediction == (r.probability > 0.5) for r in found)
    with pytest.raises(ValueError):
        fit_logistic(vectors.where("label = 1"), n_words)


def test_texts_without_words_follow_the_intercept(spark):
    docs = spark.createDataFrame([("a", "train", 1, ""), ("b", "train", 1, ""), ("c", "train", 0, "")], DOCS)
    vectors, n_words = unit_tfidf_vectors(docs, docs)
    found = predict_logistic(fit_logistic(vectors, n_words), vectors).collect()
    assert all(abs(r.probability - 2 / 3) < 0.005 for r in found)


def test_smoothing_choice_equals_separate_trainings(spark):
    docs = spark.createDataFrame(reviews(240, 2), DOCS)
    train, test, values = docs.where("split = 'train'"), docs.where("split = 'test'"), (0.1, 2.0)
    folds = stratified_folds(train, 2, 7).checkpoint()
    right = lambda predictions: predictions.where(F.col("prediction") == F.col("label")).count()
    want = {
        a: sum(right(B.predict_with_prior(B.train(folds.where(F.col("fold") != i), "clean", a), folds.where(F.col("fold") == i))) for i in range(2))
        for a in values
    }
    assert held_out_correct(folds, 2, values) == (160, want)
    found = {r.smoothing: r for r in choose_smoothing(train, test, values, 2, 7).collect()}
    best = min(values, key=lambda a: (-want[a], a))
    assert {a: (round(want[a] / 160 + 1e-12, 4), a == best) for a in values} == {a: (r.cv_accuracy, r.chosen) for a, r in found.items()}
    assert found[best].test_accuracy == round(right(B.predict_with_prior(B.train(train, "clean", best), test)) / 80 + 1e-12, 4)
    assert all(r.test_accuracy is None for a, r in found.items() if a != best)


def test_smoothing_counts_repeated_reviews_once_and_takes_empty_ones(spark):
    rows = reviews(90, 5)
    rows += [*rows[:20], ("empty", "train", 1, ""), ("none", "train", 0, None), ("marks", "train", 1, "... !")]
    folds = stratified_folds(spark.createDataFrame(rows, DOCS), 3, 7).checkpoint()
    want = 0
    for i in range(3):
        found = B.predict_with_prior(B.train(folds.where(F.col("fold") != i), "clean", 0.5), folds.where(F.col("fold") == i).dropDuplicates(["doc_id"]))
        want += found.where(F.col("prediction") == F.col("label")).count()
    assert held_out_correct(folds, 3, (0.5,)) == (93, {0.5: want})


def test_held_out_words_are_neither_grouped_nor_sorted(spark):
    """Grouping or sorting the words of all documents fills a task's memory."""
    folds = stratified_folds(spark.createDataFrame(reviews(60, 3), DOCS), 3, 7).checkpoint()
    plan = held_out_counts(folds, iteration_models(folds, 3, "clean")[1])._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Aggregate" not in plan and "Sort " not in plan


JOBS = {
    "classify_unlabelled_reviews": (classifiers.classify_unlabelled_reviews, classifiers.CLASSIFY_UNLABELLED_REVIEWS_SQL),
    "review_phrases": (classifiers.review_phrases, classifiers.REVIEW_PHRASES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, dataset, name):
    data_dir, (job, sql) = request.getfixturevalue(dataset), JOBS[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duckdb_rows(data_dir, sql), name)


SCORE_ALONE = """
import sys
from pyspark.sql import SparkSession
from textrate.plans.classifiers import classify_with_saved_model
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
classify_with_saved_model(spark, *sys.argv[1:3]).write.parquet(sys.argv[3])
"""


def test_a_saved_model_scores_alike_in_a_new_process(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    model, changed, out = (str(tmp_path / name) for name in ("model", "changed", "out"))
    B.save_model(B.train(corpus.lines(spark, sf0001, "train")), model)
    # The training reviews are gone when the model is used.
    lines.where("file_path LIKE 'reviews/train/unsup/%'").write.parquet(f"{changed}/review_lines.parquet")
    root = os.path.dirname(os.path.dirname(os.path.abspath(corpus.__file__)))
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    subprocess.run([sys.executable, "-c", SCORE_ALONE, model, changed, out], env=env, check=True, capture_output=True)
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(classifiers.classify_with_saved_model(spark, model, sf0001)))
