"""Naive Bayes that also learns from documents without a class, by expectation-maximisation.

Each round gives every such document its two class probabilities under the
latest model and counts its words in both classes by these shares.  Words are
counted per document once; a round then moves one number per document to the
words and one per word to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.operators.text import term_frequencies, token_occurrences


@dataclass(frozen=True)
class SharedModel:
    """Log probabilities ``term, lp1, lp0`` and totals by class; documents and tokens count by their shares."""

    terms: DataFrame
    stats: B.ClassStats


def _model(vocabulary: DataFrame, stats: B.ClassStats) -> SharedModel:
    """The smoothed model of the weighted counts ``term, n1, n0``."""
    weights = [F.ln((F.col(f"n{c}") + 1) / F.lit(float(stats.denom(c)))).alias(f"lp{c}") for c in B.LABELS]
    return SharedModel(vocabulary.select("term", *weights), stats)


def train_with_unlabelled(train_docs: DataFrame, unlabelled: DataFrame, rounds: int = 10) -> tuple[SharedModel, SharedModel]:
    """The model of ``train_docs`` alone and the one after ``rounds`` rounds with ``unlabelled``.

    Both know the words of all these documents.  Documents without words count
    towards the priors.  Training documents of both classes are required.
    """
    counts = B.class_term_counts(token_occurrences(train_docs, "clean", ("doc_id", "label"))).checkpoint()
    known = B.class_stats(train_docs, counts)
    known.require_both_classes()
    tf = term_frequencies(token_occurrences(unlabelled, "clean")).checkpoint()

    by_class = [F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in B.LABELS]
    both = counts.unionByName(tf.groupBy("term").agg(F.sum("tf").alias("n")).withColumn("label", F.lit(None).cast("int")))
    vocabulary = both.groupBy("term").agg(*by_class, F.sum(F.when(F.col("label").isNull(), F.col("n")).otherwise(0)).alias("free")).checkpoint()
    size = vocabulary.count()
    first = latest = _model(vocabulary, B.ClassStats(known.n_docs, known.n_tokens, size))

    for _ in range(rounds):
        shares = class_shares(latest, unlabelled, tf).checkpoint()
        sums = shares.agg(
            F.count(F.lit(1)).alias("docs"), F.sum("share").alias("docs1"),
            F.sum("length").alias("tokens"), F.sum(F.col("share") * F.col("length")).alias("tokens1"),
        ).first()
        if not sums.docs:
            break
        stats = B.ClassStats(
            {1: known.n_docs[1] + sums.docs1, 0: known.n_docs[0] + sums.docs - sums.docs1},
            {1: known.n_tokens[1] + sums.tokens1, 0: known.n_tokens[0] + sums.tokens - sums.tokens1},
            size,
        )
        positive = tf.join(shares, "doc_id").groupBy("term").agg(F.sum(F.col("tf") * F.col("share")).alias("part"))
        part = F.coalesce("part", F.lit(0.0))
        weighted = vocabulary.join(positive, "term", "left")
        latest = _model(weighted.select("term", (F.col("n1") + part).alias("n1"), (F.col("n0") + F.col("free") - part).alias("n0")), stats)
    return first, SharedModel(latest.terms.checkpoint(), latest.stats)


def class_shares(model: SharedModel, docs: DataFrame, tf: DataFrame) -> DataFrame:
    """``doc_id, share, length``: each document's probability of class 1 and its number of tokens."""
    odds = tf.join(model.terms, "term").select("doc_id", "tf", (F.col("tf") * (F.col("lp1") - F.col("lp0"))).alias("odds"))
    rows = docs.select("doc_id", F.lit(0).cast("bigint").alias("tf"), F.lit(0.0).alias("odds")).unionByName(odds)
    prior = F.lit(model.stats.log_prior(1) - model.stats.log_prior(0))
    return rows.groupBy("doc_id").agg(
        (1 / (1 + F.exp(-(F.sum("odds") + prior)))).alias("share"), F.sum("tf").alias("length"))


def predict(model: SharedModel, docs: DataFrame) -> DataFrame:
    """``doc_id, label, score_pos, score_neg, prediction``, by the rules of the model with priors."""
    base = {c: model.stats.log_prior(c) for c in B.LABELS}
    return B.predict_strict(B.score_documents(docs, token_occurrences(docs, "clean"), model.terms, base))
