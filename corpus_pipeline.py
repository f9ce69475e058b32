"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the
stage before it kept.  ``run`` writes every stage's rows to the shared folder
and reads them again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textrate.llm.common import materialize
from textrate.llm.language import UNDETERMINED, identify_language, language_profiles
from textrate.llm.ngram_join import ngram_components
from textrate.llm.packing import pack_documents
from textrate.llm.quality import score_quality, train_quality_model
from textrate.llm.queries import default_tokenizer, quality_labels
from textrate.session import table_path

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
#: Least likeness to the nearest language.  Of unseen texts, those in a language without a profile mostly score 0.2 to
#: 0.35, the others 0.5 and more.
LEAST_LIKENESS = 0.4


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that it passes through an operator unchanged."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts, texts without a letter, and texts unlike every profile.

    Profiles come from the rows of ``docs`` that name their language; without any, nothing is known and nothing stays.
    Every row is judged by itself, so repeated rows stay or go together.
    """
    found = identify_language(_whole(docs), language_profiles(docs), doc_id="row")
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS)
    return found.where(known).select("doc_id.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, scores under ``LEAST_QUALITY``.

    Equal texts score equally, so repeated rows stay or go together; a null text counts as an empty one.
    """
    model = train_quality_model(docs.select("doc_id", "text"), quality_labels(spark, data_dir))
    found = score_quality(_whole(docs), model, doc_id="row")
    return found.where(F.col("score") >= LEAST_QUALITY).select("doc_id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of rows connected by near-equal five-word runs (Jaccard similarity of 0.8 or more), keep one with the smallest id.

    Each row is judged by its own text, so different texts that share an id
    stand for themselves.  Texts without a word are copies if they share an id.
    """
    # Written first, so that every later read sees the same row numbers.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = ngram_components(rows, words=5, threshold="0.8", doc_id="number", text="row.text")
    found = groups.withColumnRenamed("doc_id", "number").join(rows.select("number", "row.doc_id"), "number")
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    group = F.when(wordless.isNull(), F.col("component_id"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "number")).alias("first")
    kept = found.groupBy(wordless.alias("wordless"), group.alias("group")).agg(first).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens; repeated rows are packed as documents of their own."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
