"""Feature tables: IDF against pyspark.ml, dense vocabulary ids, hashed vectors."""

import math

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from textrate.functions.text import whitespace_tokens
from textrate.operators import features as FT
from textrate.operators.text import document_terms
from textrate.plans.corpus import lines


def test_idf_table_matches_ml_idf(spark, sf0001):
    train = lines(spark, sf0001).where("split = 'train'")
    table = {r["term"]: r["idf"] for r in FT.idf_from_docs(train).collect()}
    n = 1 << 20
    tokens = train.select(whitespace_tokens("text").alias("tokens"))
    tf = HashingTF(numFeatures=n, inputCol="tokens", outputCol="tf").transform(tokens)
    model = IDF(inputCol="tf", outputCol="x").fit(tf)
    idf = model.idf
    hasher = HashingTF(numFeatures=n)
    buckets = {}
    for term in table:
        buckets.setdefault(hasher.indexOf(term), []).append(term)
    checked = 0
    for b, terms in buckets.items():
        if len(terms) == 1:
            assert math.isclose(idf[b], table[terms[0]], rel_tol=1e-9)
            checked += 1
    assert checked > 0.9 * len(table)


def test_vocabulary_index_is_dense_in_byte_order(spark):
    terms = ["zeta", "Zeta", "é", "e", "10", "ab", "a", "été", "\U0001f600", "~"]
    vocab = spark.createDataFrame([(t,) for t in terms], "term string").repartition(5)
    got = FT.dense_index(vocab, "term", "term_id", num_partitions=4).collect()
    ids = {r["term"]: r["term_id"] for r in got}
    expected = sorted(terms, key=lambda t: t.encode("utf-8"))
    assert [t for t, _ in sorted(ids.items(), key=lambda kv: kv[1])] == expected
    assert sorted(ids.values()) == list(range(len(terms)))


def test_hashed_vectors_count_every_token(spark, sf0001):
    docs = lines(spark, sf0001)
    vecs = FT.hashed_term_frequencies(docs)
    n_tok = docs.select("doc_id", F.size(whitespace_tokens("text")).alias("n"))
    got = {r["doc_id"]: sum(r["features"].values) for r in vecs.collect()}
    for r in n_tok.collect():
        assert got[r["doc_id"]] == r["n"]


def test_dense_index_with_many_partitions(spark):
    import random

    rng = random.Random(3)
    terms = sorted({"".join(rng.choice("abcxyzé1") for _ in range(rng.randint(1, 6))) for _ in range(3000)})
    vocab = spark.createDataFrame([(t,) for t in terms], "term string").repartition(13)
    got = FT.dense_index(vocab, "term", "term_id", num_partitions=64).collect()
    ids = {r["term"]: r["term_id"] for r in got}
    expected = sorted(terms, key=lambda t: t.encode("utf-8"))
    assert [ids[t] for t in expected] == list(range(len(terms)))


def test_terms_are_counted_in_the_row_of_their_document(spark):
    docs = spark.createDataFrame([("a", "x y x  Z x"), ("b", ""), ("c", None), ("d", "y")], "doc_id string, text string")
    counts = document_terms(docs, "whitespace")
    assert {tuple(r) for r in counts.collect()} == {("a", 5, "x", 3), ("a", 5, "y", 1), ("a", 5, "Z", 1), ("d", 1, "y", 1)}
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
