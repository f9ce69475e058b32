"""Stratified folds and cross-validation."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.operators import evaluation as E
from textrate.plans.corpus import files


def _docs(spark, sizes):
    rows = [(f"{label}-{i}", label, "") for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, label int, text string")


@pytest.mark.parametrize("n,expected", [(1, [0, 0, 1]), (2, [0, 1, 1]), (3, [1, 1, 1]), (4, [1, 1, 2]),
                                        (5, [1, 2, 2]), (1000, [333, 333, 334])])
def test_fold_sizes(spark, n, expected):
    folds = E.stratified_folds(_docs(spark, {1: n}), k=3, seed=7, bucket_digits=1)
    sizes = Counter(r["fold"] for r in folds.collect())
    assert [sizes.get(j, 0) for j in range(3)] == expected


@settings(max_examples=8, deadline=None)
@given(n_pos=st.integers(0, 40), n_neg=st.integers(0, 40), k=st.integers(2, 5), seed=st.integers(0, 10**6))
def test_folds_partition_each_class(spark, n_pos, n_neg, k, seed):
    folds = E.stratified_folds(_docs(spark, {1: n_pos, 0: n_neg}), k=k, seed=seed, bucket_digits=1).collect()
    assert len(folds) == n_pos + n_neg
    for label, n in ((1, n_pos), (0, n_neg)):
        sizes = Counter(r["fold"] for r in folds if r["label"] == label)
        assert [sizes.get(j, 0) for j in range(k)] == [(j + 1) * n // k - j * n // k for j in range(k)]


def test_folds_are_fixed_by_the_seed(spark):
    docs = _docs(spark, {1: 50, 0: 30})
    a = {r["doc_id"]: r["fold"] for r in E.stratified_folds(docs, seed=1).collect()}
    b = {r["doc_id"]: r["fold"] for r in E.stratified_folds(docs.repartition(7), seed=1).collect()}
    c = {r["doc_id"]: r["fold"] for r in E.stratified_folds(docs, seed=2).collect()}
    assert a == b and a != c


def test_fold_splits_roles(spark):
    folds = E.stratified_folds(_docs(spark, {1: 10, 0: 4}), k=3)
    splits = E.fold_splits(folds, 3).collect()
    tests = Counter(r["doc_id"] for r in splits if r["role"] == "test")
    assert len(splits) == 42 and set(tests.values()) == {1}


def test_cv_report_equals_separate_trainings(spark, sf0001):
    corpus = files(spark, sf0001)
    # Two made-up documents: one with no three-letter run (a tie) and one of unseen words.
    extra = spark.createDataFrame([("pos/zz-empty.txt", 1, "1 2 ok"), ("neg/zz-new.txt", 0, "qqqzzz xxyyzz")],
                                  "doc_id string, label int, text string")
    folds = E.stratified_folds(corpus.unionByName(extra), k=3, seed=42).cache()
    report = {r["iteration"]: r for r in E.cv_report(folds, 3).collect()}
    for i in (1, 2, 3):
        train = folds.where(F.col("fold") != i - 1)
        test = folds.where(F.col("fold") == i - 1)
        preds = B.predict_without_prior(B.train(train, "alpha"), test).collect()
        r = report[i]
        for label, prefix in ((1, "pos"), (0, "neg")):
            mine = [p for p in preds if p["label"] == label]
            assert r[f"n_{prefix}_test"] == len(mine)
            assert r[f"n_{prefix}_correct"] == sum(p["prediction"] == label for p in mine)
            assert r[f"n_{prefix}_train"] == train.where(F.col("label") == label).count()
        tested = r["n_pos_test"] + r["n_neg_test"]
        assert r["accuracy_pct"] == round(100.0 * (r["n_pos_correct"] + r["n_neg_correct"]) / tested + 1e-12, 1)
    mean = E.cv_mean_accuracy(E.cv_report(folds, 3)).first()["mean_accuracy_pct"]
    values = [report[i]["accuracy_pct"] for i in (1, 2, 3)]
    assert min(values) <= mean <= max(values)


def test_assigning_folds_shuffles_no_text(spark, sf0001):
    folds = E.stratified_folds(files(spark, sf0001), k=3, seed=42)
    plan = spark._jvm.PythonSQLUtils.explainString(folds._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not [columns for columns in moved if "text" in columns or "content" in columns]
