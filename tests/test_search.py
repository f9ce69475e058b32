"""Search of many queries in blocks against scoring every document."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textrate.operators.search import build_index, candidates, query_terms, search


def brute_force(docs, queries, k):
    words = {i: (t or "").split() for i, t in docs}
    mean = sum(map(len, words.values())) / len(docs)
    df = Counter(w for ws in words.values() for w in set(ws))
    out = set()
    for q, asked in queries:
        scored = []
        for i, ws in words.items():
            known = set(asked) & set(ws)
            score = sum(
                math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * ws.count(w) / (ws.count(w) + 0.3 + 0.9 * len(ws) / mean)
                for w in known
            )
            if known:
                scored.append((-round(score, 6), i))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def library():
    """Made-up texts: a few words stand nearly everywhere, most are rare; some texts repeat, one is very long."""
    rng = random.Random(8)
    words = [a + b + c + "x" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(f"d{i:04}", " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(1500)]
    docs += [(f"copy{i:02}", docs[7][1]) for i in range(40)] + [("none", None), ("empty", ""), ("long", " ".join(rng.choices(words, weights, k=20000)))]
    queries = [(f"q{i}", rng.choices(words, weights, k=2) + rng.sample(words, rng.randint(0, 3))) for i in range(60)]
    return docs, [*queries, ("copies", docs[7][1].split()), ("unknown", ["zzz"]), ("wordless", [])]


@pytest.mark.parametrize("k", [1, 10])
def test_best_documents_equal_brute_force(spark, library, k):
    docs, queries = library
    index = build_index(spark.createDataFrame(docs, "doc_id string, text string").repartition(4))
    found = search(index, spark.createDataFrame(queries, "query string, words array<string>"), k)
    key = lambda rows: {(q, rank, i): score for q, rank, i, score in rows}
    assert key(found.collect()) == pytest.approx(key(brute_force(docs, queries, k)), abs=1.5e-6)


def test_most_matching_entries_are_not_read(spark, library):
    docs, queries = library
    index = build_index(spark.createDataFrame(docs, "doc_id string, text string"))
    asked = spark.createDataFrame([q for q in queries if len(q[1]) < 6], "query string, words array<string>")
    terms = query_terms(index, asked, 3)
    matching = terms.join(index.postings, "term").select("query", "doc_id").distinct().count()
    assert 0 < candidates(index, terms).count() < 0.25 * matching


def test_index_of_chosen_words_and_of_nothing(spark):
    docs = spark.createDataFrame([("a", "red green"), ("b", "green green blue")], "doc_id string, text string")
    index = build_index(docs, spark.createDataFrame([("green",)], "term string"))
    queries = spark.createDataFrame([("q", ["green", "blue"])], "query string, words array<string>")
    assert [r.doc_id for r in search(index, queries).orderBy("rank").collect()] == ["b", "a"]
    assert search(build_index(docs.limit(0)), queries).count() == 0


def test_blocks_of_documents_and_groups_of_queries(spark, library, monkeypatch):
    """Many small blocks give the same results, and a task returns no more than the best of its block."""
    docs, queries = library
    index = build_index(spark.createDataFrame(docs, "doc_id string, text string"))
    asked = spark.createDataFrame(queries, "query string, words array<string>")
    whole = {tuple(r) for r in search(index, asked, 5).collect()}
    monkeypatch.setattr("textrate.operators.search.BLOCK_DOCS", 100)
    monkeypatch.setattr("textrate.operators.search.GROUP_QUERIES", 7)
    assert {tuple(r) for r in search(index, asked, 5).collect()} == whole
    found = candidates(index, query_terms(index, asked, 5), 5).groupBy("query", (F.col("number") / 100).cast("int")).count()
    assert found.agg(F.max("count")).first()[0] <= 5
