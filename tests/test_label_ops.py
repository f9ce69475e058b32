"""Labelled union and joining labels by key."""

import math

import pytest

from textrate.operators.text import attach_labels, labeled_union
from textrate.plans import corpus


@pytest.fixture()
def review_dir(spark, tmp_path):
    """Made-up reviews: one delivered twice, one empty, one without text, one without a line number and one without a class."""
    rows = [
        ("reviews/train/pos/a.txt", 0, "good good film"), ("reviews/train/neg/b.txt", 0, "bad film"), ("reviews/train/neg/b.txt", 1, ""),
        ("reviews/test/pos/c.txt", 0, "good new"), ("reviews/test/pos/c.txt", 0, "good new"), ("reviews/test/neg/d.txt", 7, None),
        ("reviews/test/neg/d.txt", None, "bad"), ("reviews/train/unsup/e.txt", 0, "good"), (None, 3, "film"),
    ]
    table = spark.createDataFrame(rows, "file_path string, line_no bigint, text string")
    table.repartition(3).write.parquet(str(tmp_path / "review_lines.parquet"))
    return str(tmp_path)


def test_labeled_union_keeps_duplicates(spark):
    pos = spark.createDataFrame([("a", "good"), ("a", "good")], "doc_id string, text string")
    neg = spark.createDataFrame([("b", "bad")], "doc_id string, text string")
    rows = sorted(tuple(r) for r in labeled_union(pos, neg).collect())
    assert rows == [("a", "good", 1), ("a", "good", 1), ("b", "bad", 0)]


def test_attach_labels_joins_by_key_not_position(spark):
    preds = spark.createDataFrame([("b", 1), ("a", 0), ("z", 1)], "doc_id string, prediction int").repartition(3)
    labels = spark.createDataFrame([("a", 0), ("b", 0)], "doc_id string, label int")
    rows = sorted(tuple(r) for r in attach_labels(preds, labels).collect())
    assert rows == [("a", 0, 0), ("b", 1, 0)]


def test_labelled_vectors_of_odd_reviews(spark, review_dir):
    one, two = math.log(4 / 2), math.log(4 / 3)
    twice = ("reviews/test/pos/c.txt:0", "test", 1, ["good", "good"], [one, one])
    want = [
        ("reviews/test/neg/d.txt", "test", 0, ["bad"], [one]), ("reviews/test/neg/d.txt:7", "test", 0, [], []), *[twice] * 4,
        ("reviews/train/neg/b.txt:0", "train", 0, ["bad", "film"], [one, two]), ("reviews/train/neg/b.txt:1", "train", 0, [], []),
        ("reviews/train/pos/a.txt:0", "train", 1, ["film", "good"], [two, 2 * one]),
    ]
    found = sorted(tuple(r) for r in corpus.attach_labels(spark, review_dir).collect())
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert all(r[4] == pytest.approx(w[4]) for r, w in zip(found, want, strict=True))


def test_words_are_not_sorted_to_join_weights_and_labels(spark, sf0001):
    """Sorting the words of all reviews fills a task's memory; only the narrow sides of the joins are held."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = corpus.attach_labels(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("ShuffledHashJoin") == 3 and "Sort " not in plan
