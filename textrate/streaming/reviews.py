"""Streaming jobs over arriving review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.sources.corpus import line_corpus
from textrate.streaming.common import REVIEW_LINES_SCHEMA, foreach_batch_sink, parquet_stream, run, write_batch


def ingest_review_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Append every arriving classed line to a document table ``doc_id, split, label, text``.

    Lines outside the four class folders are skipped.  The file sink records
    each committed batch in its metadata log, so readers of ``out_dir`` see
    each line exactly once even across restarts.
    """
    docs = line_corpus(parquet_stream(spark, source_dir, REVIEW_LINES_SCHEMA, max_files_per_trigger))
    writer = docs.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return run(writer, checkpoint_dir, available_now, processing_time)


def score_review_stream(spark: SparkSession, model: B.TrainedModel, source_dir: str, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Classify arriving test-split lines with a model trained before the stream starts.

    The model's term table is checkpointed once, hash-partitioned on the term,
    so a micro-batch shuffles only its own tokens to meet it; every batch of
    test documents is scored and appended under its batch id.
    Training and unclassed lines produce no rows.
    """
    terms = model.terms.repartition("term").checkpoint()
    fixed = B.TrainedModel(model.stats, model.counts, terms, model.tokenizer)
    docs = line_corpus(parquet_stream(spark, source_dir, REVIEW_LINES_SCHEMA, max_files_per_trigger))
    test_docs = docs.where(F.col("split") == "test")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(B.predict_with_prior(fixed, batch), out_dir, batch_id)

    return run(foreach_batch_sink(test_docs, handle), checkpoint_dir, available_now, processing_time)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predictions appended so far by ``score_review_stream``."""
    return spark.read.parquet(out_dir).select("doc_id", "label", "score_pos", "score_neg", "prediction")
