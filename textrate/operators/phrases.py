"""Word pairs that stand together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators.text import with_tokens


def associated_pairs(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """``first_word, next_word, n, score``: neighbouring words with at least ``min_count`` occurrences.

    The score is the log-likelihood ratio of the pair's 2x2 table: how much
    better the counts are explained if the second word depends on the first.
    Pairs that are rarer than chance are left out.
    """
    tokens = with_tokens(docs, "alpha")
    following = F.transform(
        F.slice("tokens", 2, F.size("tokens")), lambda word, i: F.struct(F.get("tokens", i).alias("first_word"), word.alias("next_word"))
    )
    # Counted once: what a word has in first or second place is the sum over its pairs.
    pairs = tokens.select(F.explode(following).alias("pair")).groupBy("pair.first_word", "pair.next_word").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.checkpoint()
    total = F.lit(float(pairs.agg(F.sum("n")).first()[0] or 0))
    places = [pairs.groupBy(w).agg(F.sum("n").cast("double").alias(name)) for w, name in (("first_word", "r"), ("next_word", "c"))]
    found = pairs.where(F.col("n") >= min_count).join(places[0], "first_word").join(places[1], "next_word")
    n, r, c = F.col("n").cast("double"), F.col("r"), F.col("c")
    cells = [(n, r * c), (r - n, r * (total - c)), (c - n, (total - r) * c), (total - r - c + n, (total - r) * (total - c))]
    score = 2 * sum((F.when(seen > 0, seen * F.ln(seen * total / product)).otherwise(0.0) for seen, product in cells), F.lit(0.0))
    return found.where(n * total > r * c).select("first_word", "next_word", "n", F.round(score, 4).alias("score"))
