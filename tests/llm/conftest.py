"""A local session with a shared folder of its own for the corpus operators."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


#: Made-up documents with every odd case: nulls, empty and blank texts, one word, copies, a very long text.
ODD = [
    (1, None), (2, ""), (3, " \t\n "), (4, "word"), (5, "word"), (6, "WORD"),
    (7, "the cat sat on the mat and the dog lay by the door of the house"),
    (8, "the cat sat on the mat and the dog lay by the door of the house"),
    (9, "so " * 30_000), (10, "12 34 !?"), (11, "é ß 日本 🙂"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``ODD`` with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1.5, "x") for i, t in ODD], "doc_id long, text string, score double, component_id string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
