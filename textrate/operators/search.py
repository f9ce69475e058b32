"""Full-text search of many queries at once: an inverted index ranked by BM25.

The index keeps, for each word and document, how much the word counts there.
Documents are dealt to blocks, and a task searches one block for a group of
queries, so no table of all queries and their matching documents exists.  A
query looks only at entries that can lead to one of its k best documents:

* The k-th highest entry of any single word is a score that k documents reach.
* A query's words are put in order of what they can add at most.  A document is
  found by the first of its words in this order, and all words after it can
  only add their maximum, so its entry must make up for the rest.

Common words come last and can add little, so their long lists are hardly
ever read.  The documents found are then scored in full: results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textrate.functions.text import alpha_tokens
from textrate.operators.ranking import dense_index, top_k_per_group
from textrate.operators.text import document_terms

#: BM25 parameters: how soon repeated words stop counting, and how much long documents are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Documents of a block, and most queries that one task searches it for, on average.
BLOCK_DOCS, GROUP_QUERIES = 65_536, 65_536
#: Scores are rounded to 6 places, so documents this far below a bound can still tie with it.
SLACK = 2e-6


@dataclass(frozen=True)
class SearchIndex:
    """``postings``: ``term, doc_id, number, weight``; ``n_docs``: all documents, those without words included.

    ``number`` counts the documents in binary order of ``doc_id``.
    """

    postings: DataFrame
    n_docs: int


def build_index(docs: DataFrame, words: DataFrame | None = None) -> SearchIndex:
    """Index the letter words of ``doc_id, text``; with ``words`` (column ``term``) only those can be searched.

    Null texts are documents without words.
    """
    tokens = docs.select("doc_id", alpha_tokens("text").alias("tokens"))
    # A pass of its own: it moves no text, and the words that nobody searches need not be counted per document.
    totals = tokens.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("tokens")).alias("words")).first()
    mean = float(totals.words or 0) / max(totals.n, 1)
    found = document_terms(docs, "alpha")
    if words is not None:
        found = found.join(words.select("term").distinct(), "term")
    discount = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    weight = (SATURATION + 1) * F.col("tf") / (F.col("tf") + discount)
    numbers = dense_index(docs.select("doc_id").distinct(), "doc_id", "number")
    postings = found.join(numbers, "doc_id").select("term", "doc_id", "number", weight.alias("weight"))
    return SearchIndex(postings.checkpoint(), totals.n)


def query_terms(index: SearchIndex, queries: DataFrame, k: int) -> DataFrame:
    """``query, term, idf, least, top, reached`` for ``queries`` (``query, words``).

    Entries under ``least`` can't lead to a result, and ``k`` documents score ``reached`` or more.
    """
    # The k highest entries of each word; words found in fewer documents give no bound.
    kth = top_k_per_group(index.postings.select("term", "weight"), ["term"], [F.desc("weight")], k)
    kth = kth.groupBy("term").agg(F.max("weight").alias("top"), F.max(F.when(F.col("rank") == k, F.col("weight"))).alias("kth"))
    n = F.col("n")
    idf = F.ln(1 + (index.n_docs - n + 0.5) / (n + 0.5))
    terms = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n")).join(kth, "term").withColumn("idf", idf)
    asked = queries.select("query", F.explode(F.array_distinct("words")).alias("term")).join(terms, "term")
    query = Window.partitionBy("query")  # the words of one query
    after = query.orderBy(F.desc(F.col("idf") * F.col("top")), "term").rowsBetween(1, Window.unboundedFollowing)
    reached = F.coalesce(F.max(F.col("idf") * F.col("kth")).over(query), F.lit(0.0))
    rest = F.coalesce(F.sum(F.col("idf") * F.col("top")).over(after), F.lit(0.0))
    least = F.greatest((reached - rest - SLACK) / F.col("idf"), F.lit(0.0))
    return asked.select("query", "term", "idf", least.alias("least"), "top", reached.alias("reached"))


def candidates(index: SearchIndex, terms: DataFrame, k: int | None = None) -> DataFrame:
    """``query, number, score``: every document that can be among a query's best; with ``k`` only the best ``k`` of each block."""
    import numpy as np
    import pyarrow as pa

    asked = terms.groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("term", "idf", "least"))).alias("words"), F.max("reached").alias("reached")).checkpoint()
    last = index.postings.agg(F.max("number")).first()[0] or 0
    blocks = last // BLOCK_DOCS + 1
    tasks = 3 * terms.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-tasks // blocks), -(-asked.count() // GROUP_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    block = F.floor(F.col("number") / BLOCK_DOCS).alias("block")
    # A list holds a block's documents at most.
    lists = index.postings.groupBy("term", block).agg(F.sort_array(F.collect_list(F.struct("number", "weight"))).alias("entries"))
    lists = lists.select("term", "block", "entries.number", "entries.weight", every(groups).alias("group"))
    asked = asked.select("query", "words.term", "words.idf", "words.least", "reached",
                         F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group"), every(blocks).alias("block"))

    def best(queries: pa.Table, lists: pa.Table) -> pa.Table:
        flat = lambda column: column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *lists["number"].combine_chunks().value_lengths().to_pylist()])
        numbers, weights = flat(lists["number"]), flat(lists["weight"])
        place = {term: slice(ends[i], ends[i + 1]) for i, term in enumerate(lists["term"].to_pylist())}
        heaviest = {}  # a word's entries from the highest weight down
        owners, found, scores = [], [], []
        columns = [queries[c].to_pylist() for c in ("term", "idf", "least", "reached")]
        for i, (words, idfs, leasts, reached) in enumerate(zip(*columns)):
            known = [(word, place[word], idf, least) for word, idf, least in zip(words, idfs, leasts) if word in place]
            parts = []
            for word, at, _, least in known:
                if word not in heaviest:
                    order = np.argsort(-weights[at])
                    heaviest[word] = -weights[at][order], numbers[at][order]
                falling, docs = heaviest[word]
                parts.append(docs[: np.searchsorted(falling, -least, "right")])
            docs = np.unique(np.concatenate(parts)) if parts else numbers[:0]
            if not len(docs):
                continue
            score = np.zeros(len(docs))
            for _, at, idf, _ in known:
                near = np.minimum(np.searchsorted(numbers[at], docs), at.stop - at.start - 1)
                score += np.where(numbers[at][near] == docs, idf * weights[at][near], 0.0)
            able = score >= reached - SLACK
            docs, score = docs[able], np.floor(score[able] * 1e6 + 0.5) / 1e6
            if k and len(docs) > k:
                top = np.argsort(-score, kind="stable")[:k]  # equal scores stay in order of the documents
                docs, score = docs[top], score[top]
            owners.append(np.full(len(docs), i))
            found.append(docs)
            scores.append(score)
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        owner = pa.array(joined(owners, np.int64))
        return pa.table({"query": queries["query"].take(owner), "number": joined(found, np.int64), "score": joined(scores, float)})

    keys = ("block", "group")
    kind = terms.schema["query"].dataType.simpleString()
    # Little data makes much work here, so Spark must not merge small partitions.
    dealt = lambda side: side.repartition(blocks * groups, *keys).groupBy(*keys)
    return dealt(asked).cogroup(dealt(lists)).applyInArrow(best, f"query {kind}, number long, score double")


def search(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query, rank, doc_id, score``: the k best documents of each query (``query, words``), ties by ``doc_id``.

    Scores are rounded half up to 6 places before ranking.  Documents without
    any word of a query are never among its results.  Queries that hold the
    same words of the index are searched once.
    """
    terms = query_terms(index, queries, k).checkpoint()
    known = terms.groupBy("query").agg(F.sort_array(F.collect_list("term")).alias("known"))
    alike = known.groupBy("known").agg(F.min("query").alias("first")).checkpoint()
    found = candidates(index, terms.join(alike.select(F.col("first").alias("query")), "query"), k)
    found = top_k_per_group(found, ["query"], [F.desc("score"), F.asc("number")], k)
    found = found.join(index.postings.select("number", "doc_id").distinct(), "number").withColumnRenamed("query", "first")
    return known.join(alike, "known").join(found, "first").select("query", "rank", "doc_id", "score")
