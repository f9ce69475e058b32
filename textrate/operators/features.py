"""Bag-of-words features: vocabulary, dense term ids, IDF, TF-IDF and count vectors.

All features are long tables keyed by document and term; no vocabulary is
ever collected to the driver or held in one row.  ``hashed_term_frequencies``
gives the sparse-vector form for ``pyspark.ml`` consumers.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators.ranking import dense_index, top_k_per_group
from textrate.operators.text import with_tokens

HASHED_FEATURES = 1 << 20


def training_vocabulary(train_occurrences: DataFrame) -> DataFrame:
    """``term, n``: distinct training terms with their total occurrences; its size is V."""
    return train_occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_index(vocabulary: DataFrame) -> DataFrame:
    """``term, term_id``: dense ids 0..V-1 in ascending binary (UTF-8 byte) order."""
    return dense_index(vocabulary.select("term"), "term", "term_id")


def document_frequencies(docs: DataFrame, by: tuple[str, ...] = (), tokenizer: str = "whitespace") -> DataFrame:
    """``by..., term, df``: documents containing each term.

    Terms are de-duplicated inside each document's token array before the
    explode, so the only shuffle is the count per term.
    """
    tokens = with_tokens(docs, tokenizer, by).select(*by, F.explode(F.array_distinct("tokens")).alias("term"))
    return tokens.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("df"))


def idf_from_docs(docs: DataFrame, by: tuple[str, ...] = (), tokenizer: str = "whitespace") -> DataFrame:
    """``by..., term, df, idf`` fitted on ``docs`` (all of them count towards ``m``, empty ones included)."""
    df_counts = document_frequencies(docs, by, tokenizer)
    if by:
        # One row per group: bounded by the number of groups, safe to broadcast.
        m = docs.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
        joined = df_counts.join(F.broadcast(m), list(by))
    else:
        joined = df_counts.withColumn("m", F.lit(docs.count()))
    return joined.select(*by, "term", "df", F.ln((F.col("m") + 1) / (F.col("df") + 1)).alias("idf"))


def tf_idf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``doc_id, term, tf, tfidf``: unnormalised tf * idf of ``doc_id, term, tf`` for terms present in the fitted weights."""
    return counts.join(idf.select("term", "idf"), "term").select(
        "doc_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_tfidf_terms(tfidf: DataFrame, k: int = 5) -> DataFrame:
    """``doc_id, rank, term, tfidf``: each document's k heaviest terms, ties by term."""
    ranked = top_k_per_group(tfidf, ["doc_id"], [F.desc("tfidf"), F.asc("term")], k)
    return ranked.select("doc_id", "rank", "term", "tfidf")


def count_vectors(occurrences: DataFrame, index: DataFrame, keep: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """``keep..., term_id, tf``: sparse count vectors over the indexed vocabulary.

    Tokens outside the vocabulary are dropped; a document with none has no rows.
    """
    tf = occurrences.groupBy(*keep, "term").agg(F.count(F.lit(1)).alias("tf"))
    return tf.join(index, "term").select(*keep, "term_id", "tf")


def hashed_term_frequencies(docs: DataFrame, num_features: int = HASHED_FEATURES,
                            keep: tuple[str, ...] = ("doc_id", "split", "label")) -> DataFrame:
    """``keep..., features``: whitespace-token counts hashed into a sparse vector."""
    tokens = with_tokens(docs, "whitespace", keep)
    return HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="features").transform(tokens).drop("tokens")
