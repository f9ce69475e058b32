"""Sketch-based queries stay within their error bounds; plans stay in the JVM and prune columns."""

import pytest
from pyspark.sql import functions as F

from textrate.plans import corpus, ratings


def test_approx_vocabulary_size_within_5_percent(spark, sf001):
    est = {r["scope"]: r["est_distinct"] for r in corpus.approx_vocabulary_size(spark, sf001).collect()}
    counts = corpus.class_term_counts(spark, sf001)
    exact = {"pos": counts.where("label = 1").count(), "neg": counts.where("label = 0").count(),
             "all": counts.select("term").distinct().count()}
    for scope, n in exact.items():
        assert abs(est[scope] - n) <= 0.05 * n


def test_approx_distinct_raters_within_5_percent(spark, sf001):
    est = {r["city"]: r["est_readers"] for r in ratings.approx_distinct_raters_by_city(spark, sf001).collect()}
    exact = {r["city"]: r["n"] for r in ratings.ratings_with_city(spark, sf001)
             .groupBy("city").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(est[city] - n) <= max(0.05 * n, 0)


def test_approx_top_terms_are_the_top_terms(spark, sf001):
    top = corpus.approx_top_terms(spark, sf001).collect()
    vocab = {r["term"]: r["n"] for r in corpus.training_vocabulary(spark, sf001).collect()}
    assert [r["rank"] for r in top] == list(range(1, 21))
    kth = sorted(vocab.values(), reverse=True)[19]
    assert all(r["est_n"] == vocab[r["term"]] for r in top)
    assert {r["term"] for r in top} >= {t for t, n in vocab.items() if n > kth}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["avg_rating_by_city", "city_author_counts", "user_activity_profile",
                                  "rating_histogram", "top_cities"])
def test_rating_plans_prune_columns_and_avoid_python(spark, sf001, name):
    plan = _plan(getattr(ratings, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<user_id:string,isbn:string,rating:string,rated_at" not in plan


@pytest.mark.parametrize("name", ["doc_term_counts", "tf_idf", "tfidf_top_terms_per_doc", "nb_no_prior_predictions"])
def test_text_plans_avoid_python(spark, sf001, name):
    plan = _plan(getattr(corpus, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _plan(corpus.top_terms_by_class(spark, sf001))
    assert "WindowGroupLimit" in plan
