"""A saved model scores as on the day it was trained."""

import pytest
from pyspark.errors import AnalysisException

from textrate.operators import bayes as B

DOCS = "doc_id string, label int, text string"


def test_a_loaded_model_ignores_later_training_data(spark, tmp_path):
    rows = [("a", 1, "fine fine film"), ("b", 0, "dull film")]
    table = str(tmp_path / "train")
    spark.createDataFrame(rows, DOCS).write.parquet(table)
    B.save_model(B.train(spark.read.parquet(table)), str(tmp_path / "model"))
    new = spark.createDataFrame([("x", 1, "fine"), ("y", 0, "dull dull"), ("z", 1, "")], DOCS)
    score = lambda model: sorted(tuple(r) for r in B.predict_with_prior(model, new).collect())
    before = score(B.load_model(spark, str(tmp_path / "model")))
    assert before == score(B.train(spark.createDataFrame(rows, DOCS)))
    spark.createDataFrame([("c", 0, "fine fine fine")], DOCS).write.mode("append").parquet(table)
    assert score(B.load_model(spark, str(tmp_path / "model"))) == before
    assert score(B.train(spark.read.parquet(table))) != before


def test_an_existing_model_is_not_overwritten(spark, tmp_path):
    model = B.train(spark.createDataFrame([("a", 1, "fine"), ("b", 0, "dull")], DOCS))
    B.save_model(model, str(tmp_path / "model"))
    with pytest.raises(AnalysisException):
        B.save_model(model, str(tmp_path / "model"))
