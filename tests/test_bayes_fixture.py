"""The Naive Bayes variants on a three-document training set, with test
documents covering unknown words, the prior, empty text and ties."""

import math

import pytest

from textrate.operators import bayes as B
from textrate.operators import evaluation as E

TRAIN = [("1", 1, "great great plot"), ("2", 1, "great cast"), ("3", 0, "dull plot")]
TEST = [("4", 1, "great plot"), ("5", 0, "dull dull"), ("6", 1, "zebra"), ("7", 1, "plot"), ("8", 0, "")]


@pytest.fixture(scope="module")
def sets(spark):
    schema = "doc_id string, label int, text string"
    return spark.createDataFrame(TRAIN, schema), spark.createDataFrame(TEST, schema)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("tokenizer", ["clean", "alpha"])
def test_model_totals_and_probabilities(sets, tokenizer):
    train, _ = sets
    model = B.train(train, tokenizer)
    s = model.stats
    assert (s.vocab_size, s.n_tokens[1], s.n_tokens[0], s.denom(1), s.denom(0)) == (4, 5, 2, 10, 7)
    assert close(s.prior(1), 2 / 3)
    probs = {(r["label"], r["term"]): r["prob"] for r in B.likelihoods_long(model.terms).collect()}
    expected = {"cast": (2 / 10, 1 / 7), "dull": (1 / 10, 2 / 7), "great": (4 / 10, 1 / 7), "plot": (2 / 10, 2 / 7)}
    for term, (p1, p0) in expected.items():
        assert close(probs[(1, term)], p1) and close(probs[(0, term)], p0)
    for c in (0, 1):
        total = sum(p for (lab, _t), p in probs.items() if lab == c) + 1 / s.denom(c)
        assert close(total, 1.0)


def test_prior_model_scores_and_accuracy(sets):
    train, test = sets
    preds = {r["doc_id"]: r for r in B.predict_with_prior(B.train(train, "clean"), test).collect()}
    expected = {"4": (4 / 75, 2 / 147, 1), "5": (1 / 150, 4 / 147, 0), "6": (2 / 3, 1 / 3, 1),
                "7": (2 / 15, 2 / 21, 1), "8": (2 / 3, 1 / 3, 1)}
    for doc_id, (pos, neg, pred) in expected.items():
        r = preds[doc_id]
        assert close(r["score_pos"], math.log(pos)) and close(r["score_neg"], math.log(neg))
        assert r["prediction"] == pred
    acc = E.accuracy(B.predict_with_prior(B.train(train, "clean"), test)).first()
    assert (acc["n_test"], acc["n_correct"], acc["accuracy"]) == (5, 4, 0.8)


def test_no_prior_model_counts_unknown_words_and_ties(sets):
    train, test = sets
    preds = {r["doc_id"]: r for r in B.predict_without_prior(B.train(train, "alpha"), test).collect()}
    expected = {"4": (2 / 25, 2 / 49, 1), "5": (1 / 100, 4 / 49, 0), "6": (1 / 10, 1 / 7, 0),
                "7": (1 / 5, 2 / 7, 0), "8": (1, 1, None)}
    for doc_id, (pos, neg, pred) in expected.items():
        r = preds[doc_id]
        assert close(r["score_pos"], math.log(pos)) and close(r["score_neg"], math.log(neg))
        assert r["prediction"] == pred
    acc = E.accuracy(B.predict_without_prior(B.train(train, "alpha"), test)).first()
    assert acc["accuracy"] == 0.4


def test_count_model_uses_library_smoothing(sets):
    train, test = sets
    preds = {r["doc_id"]: r for r in B.predict_count_model(B.train(train), test).collect()}
    # priors (d_c + 1) / (d + 2); weights (n + 1) / (N_c + V)
    assert close(preds["8"]["score_pos"], math.log(3 / 5)) and close(preds["8"]["score_neg"], math.log(2 / 5))
    assert close(preds["4"]["score_pos"], math.log(3 / 5) + math.log(4 / 9) + math.log(2 / 9))
    assert close(preds["4"]["score_neg"], math.log(2 / 5) + math.log(1 / 6) + math.log(2 / 6))
    assert close(preds["6"]["score_pos"], math.log(3 / 5))


def test_models_refuse_a_single_class(spark, sets):
    _, test = sets
    only_pos = spark.createDataFrame([("1", 1, "great plot")], "doc_id string, label int, text string")
    with pytest.raises(ValueError):
        B.predict_count_model(B.train(only_pos), test).collect()
    with pytest.raises(ValueError):
        B.predict_tfidf_model(only_pos, test).collect()


def test_tfidf_table_model_matches_ml_pipeline(spark, sf0001):
    from textrate.plans.corpus import lines

    docs = lines(spark, sf0001)
    train, test = docs.where("split = 'train'"), docs.where("split = 'test'")
    table = {r["doc_id"]: r["prediction"] for r in B.predict_tfidf_model(train, test).collect()}
    hashed = {r["doc_id"]: r["prediction"] for r in B.predict_tfidf_hashed(train, test).collect()}
    assert table.keys() == hashed.keys()
    differ = sum(table[k] != hashed[k] for k in table)
    assert differ <= max(1, len(table) // 100)
