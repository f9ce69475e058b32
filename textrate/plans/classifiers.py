"""Further classifiers of the line corpus and phrases as their features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.operators import resampling, semi_supervised
from textrate.operators.logistic import fit_logistic, predict_logistic, unit_tfidf_vectors
from textrate.operators.phrases import associated_pairs
from textrate.operators.smoothing import VALUES, choose_smoothing
from textrate.plans.corpus import _CORPUS_VIEWS, CV_SEED, NB_PRIOR_PREDICTIONS_SQL, lines, variant_predictions
from textrate.session import new_output_dir, table_path
from textrate.sources.corpus import unlabelled_lines

LOG = logging.getLogger(__name__)


def logistic_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews classified by a logistic regression on the TF-IDF features of the training reviews."""
    vectors, n_words = unit_tfidf_vectors(lines(spark, data_dir, "train"), lines(spark, data_dir))
    model = fit_logistic(vectors.where("split = 'train'"), n_words)
    found = predict_logistic(model, vectors.where("split = 'test'"))
    right = found.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    LOG.info("test accuracy of the logistic regression: %s", right)
    return found


def classify_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model with priors on the classed training reviews, save it, and classify the reviews without a class."""
    model_dir = new_output_dir(spark, "review-model")
    B.save_model(B.train(lines(spark, data_dir, "train")), model_dir)
    return classify_with_saved_model(spark, model_dir, data_dir)


def classify_with_saved_model(spark: SparkSession, model_dir: str, data_dir: str) -> DataFrame:
    """Scores and classes of the reviews without a class, by the model in ``model_dir`` alone."""
    docs = unlabelled_lines(spark.read.parquet(table_path(data_dir, "review_lines")))
    found = B.predict_with_prior(B.load_model(spark, model_dir), docs)
    return found.select("doc_id", "score_pos", "score_neg", "prediction")


def nb_smoothing_selection(
    spark: SparkSession, data_dir: str, values: tuple[float, ...] = VALUES, k: int = 3, seed: int = CV_SEED
) -> DataFrame:
    """Cross-validated accuracy of each smoothing value, and the test accuracy of the best one."""
    return choose_smoothing(lines(spark, data_dir, "train"), lines(spark, data_dir, "test"), values, k, seed)


def review_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Word pairs that stand together in the training reviews more often than chance explains."""
    return associated_pairs(lines(spark, data_dir, "train"), min_count)


def semi_supervised_nb(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Test reviews classified by the model with priors after it also learned from the reviews without a class.

    The test accuracy is logged beside that of the model that knows the training reviews alone.
    """
    unclassed = unlabelled_lines(spark.read.parquet(table_path(data_dir, "review_lines")))
    first, last = semi_supervised.train_with_unlabelled(lines(spark, data_dir, "train"), unclassed, rounds)
    test = lines(spark, data_dir, "test")
    found = semi_supervised.predict(last, test).checkpoint()
    right = [p.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] for p in (semi_supervised.predict(first, test), found)]
    LOG.info("test accuracy: %s from the training reviews alone, %s with the reviews without a class", *right)
    return found


def accuracy_intervals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """95% intervals for the accuracy of the three Naive Bayes variants and for their differences: real gain or chance?"""
    return resampling.accuracy_intervals(variant_predictions(spark, data_dir), seed)


#: The model's own statement with the unclassed reviews as a third split (DuckDB dialect).
CLASSIFY_UNLABELLED_REVIEWS_SQL = "SELECT doc_id, score_pos, score_neg, prediction FROM (" + NB_PRIOR_PREDICTIONS_SQL.replace(
    "FROM review_lines WHERE regexp_matches(file_path, '^reviews/(train|test)/(pos|neg)/')",
    """FROM review_lines WHERE regexp_matches(file_path, '^reviews/(train|test)/(pos|neg)/')
    UNION ALL
    SELECT file_path || ':' || CAST(line_no AS VARCHAR), 'unsup', NULL, coalesce(text, '')
    FROM review_lines WHERE starts_with(file_path, 'reviews/train/unsup/')""",
).replace("split = 'test'", "split = 'unsup'") + ")"

REVIEW_PHRASES_SQL = _CORPUS_VIEWS + """
, o AS (
    SELECT unnest(list_zip(tokens[:-2], tokens[2:])) AS w FROM al WHERE split = 'train' AND len(tokens) > 1
), p AS (SELECT w[1] AS first_word, w[2] AS next_word, count(*)::DOUBLE AS n FROM o GROUP BY ALL),
t AS (
    SELECT *, sum(n) OVER (PARTITION BY first_word) AS r, sum(n) OVER (PARTITION BY next_word) AS c, sum(n) OVER () AS t FROM p
), k AS (
    SELECT *, [n, r - n, c - n, t - r - c + n] AS seen, [r * c / t, r * (t - c) / t, (t - r) * c / t, (t - r) * (t - c) / t] AS expected
    FROM t WHERE n >= 5 AND n * t > r * c
)
SELECT first_word, next_word, n::BIGINT AS n,
       round(2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / expected[i]) ELSE 0 END for i in range(1, 5)]), 4) AS score
FROM k
"""
