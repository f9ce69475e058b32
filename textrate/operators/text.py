"""Tokenised documents and token occurrences.

Documents are rows with ``doc_id`` and ``text`` plus any carried columns
(``split``, ``label``, ``fold`` ...).  The *array* forms keep one row per
document; the *occurrence* forms keep one row per token occurrence, which is
what counting, joining and scoring need, and lets Spark spread a very long
document over the token rows instead of one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.functions import text as T

TOKENIZERS = ("whitespace", "clean", "alpha")


def with_tokens(docs: DataFrame, tokenizer: str = "clean", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``tokens``: the document's tokens in order, repeats kept."""
    if tokenizer == "whitespace":
        tokens = T.whitespace_tokens("text")
    elif tokenizer == "clean":
        tokens = T.clean_tokens("text")
    elif tokenizer == "alpha":
        tokens = T.alpha_tokens("text")
    else:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {TOKENIZERS}")
    return docs.select(*keep, tokens.alias("tokens"))


def whitespace_tokens_without_stop_words(docs: DataFrame, stop_words=T.BASE_STOP_WORDS) -> DataFrame:
    """``doc_id, tokens``: whitespace tokens minus exact stop-word matches."""
    return docs.select("doc_id", T.without_stop_words(T.whitespace_tokens("text"), stop_words).alias("tokens"))


def token_occurrences(docs: DataFrame, tokenizer: str = "clean", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``term``.  Empty documents give no rows."""
    if tokenizer == "whitespace":
        return docs.select(*keep, F.explode(T.whitespace_tokens("text")).alias("term"))
    if tokenizer == "clean":
        # Punctuation is deleted inside the array, so each token is cleaned once
        # (a filter over an exploded, cleaned column would clean it twice).
        cleaned = F.transform(T.whitespace_tokens("text"), T.clean_term)
        return docs.select(*keep, F.explode(cleaned).alias("term")).where(T.is_kept_clean_term(F.col("term")))
    if tokenizer == "alpha":
        letters = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(T.ASCII_LETTER_RUN_PATTERN), 0)
        runs = docs.select(*keep, F.explode(letters).alias("_run"))
        return runs.where(T.is_kept_alpha_run(F.col("_run"))).select(*keep, F.lower("_run").alias("term"))
    raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {TOKENIZERS}")


def document_terms(docs: DataFrame, tokenizer: str = "clean", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep..., length, term, tf``: each document's distinct tokens, how often they occur there, and all its tokens' number.

    A document's tokens are in its own row, so they are sorted and counted
    there and nothing is shuffled.  Empty documents give no rows.
    """
    tokens = with_tokens(docs, tokenizer, keep).withColumn("tokens", F.sort_array("tokens"))
    at = lambda i: F.get("tokens", i)
    first = F.filter(F.sequence(F.lit(0), F.size("tokens") - 1), lambda i: (i == 0) | (at(i) != at(i - 1)))
    runs = tokens.withColumn("first", F.when(F.size("tokens") > 0, first))
    counted = F.transform("first", lambda i, n: F.struct(
        at(i).alias("term"), (F.coalesce(F.get("first", n + 1), F.size("tokens")) - i).cast("bigint").alias("tf")))
    return runs.select(*keep, F.size("tokens").alias("length"), F.inline(counted))


def term_frequencies(occurrences: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, term, tf``: occurrences of each term per key (document, class, ...)."""
    return occurrences.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def corpus_profile(docs: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """Per group: documents, empty documents, whitespace tokens and distinct texts."""
    n_tok = F.size(T.whitespace_tokens("text"))
    return docs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(n_tok == 0).alias("n_empty"),
        F.sum(n_tok).cast("bigint").alias("n_tokens"),
        # Distinct texts are counted by SHA-256 fingerprint, so the shuffle moves
        # 32 bytes per document instead of the text itself.
        F.count_distinct(F.sha2(F.col("text"), 256)).alias("n_distinct_texts"),
    )


def labeled_union(positive: DataFrame, negative: DataFrame, label_col: str = "label") -> DataFrame:
    """Tag one set 1 and the other 0 and concatenate them; duplicates are kept."""
    return positive.withColumn(label_col, F.lit(1)).unionByName(negative.withColumn(label_col, F.lit(0)))


def attach_labels(rows: DataFrame, labels: DataFrame, key: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """Pair rows (features, predictions) with their labels, and columns ``also``, by key rather than by position."""
    return rows.join(labels.select(key, *also, "label"), key, "inner")
