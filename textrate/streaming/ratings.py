"""Streaming jobs over arriving rating records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.functions.ratings import is_explicit
from textrate.operators.ratings import current_ratings
from textrate.sources.tables import known_reader_cities, rejected_ratings, usable_ratings
from textrate.streaming.common import (
    RATINGS_SCHEMA,
    compact,
    current_state,
    foreach_batch_sink,
    latest_snapshot,
    parquet_stream,
    read_batches,
    run,
    write_batch,
)


def ingest_ratings(spark: SparkSession, source_dir: str, clean_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Split arriving rating rows into a clean table and a quarantine table.

    Usable rows (rating text, trimmed, a decimal integer) go to ``clean_dir``
    typed; the others go to ``quarantine_dir`` with their reason.  Repeated
    input rows are kept.  Each batch is written once per sink under its batch
    id, so a restart neither loses nor duplicates rows.
    """
    stream = parquet_stream(spark, source_dir, RATINGS_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(usable_ratings(batch).select("user_id", "isbn", "rating", "rated_at"), clean_dir, batch_id)
            write_batch(rejected_ratings(batch), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return run(foreach_batch_sink(stream, handle), checkpoint_dir, available_now, processing_time)


CLEAN_SCHEMA = "user_id string, isbn string, rating int, rated_at timestamp"
USER_COUNTS_SCHEMA = "user_id string, n bigint"
CITY_COUNTS_SCHEMA = "city string, n bigint"
DAILY_COUNTS_SCHEMA = "day date, n_explicit bigint, n_implicit bigint"
CURRENT_RATINGS_KEYS = ["user_id", "isbn"]
CURRENT_RATINGS_SCHEMA = CLEAN_SCHEMA
QUARANTINE_SCHEMA = "user_id string, isbn string, rating string, rated_at timestamp, reason string"


def read_ingested(spark: SparkSession, table_dir: str, schema: str = CLEAN_SCHEMA) -> DataFrame:
    """Rows written so far by ``ingest_ratings`` to one of its tables (``QUARANTINE_SCHEMA`` for the quarantine)."""
    return read_batches(spark, table_dir, schema).drop("batch_id")


def _usable_stream(spark: SparkSession, source_dir: str, max_files_per_trigger) -> DataFrame:
    return usable_ratings(parquet_stream(spark, source_dir, RATINGS_SCHEMA, max_files_per_trigger))


def rating_histogram_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Counts per rating value; each batch writes the complete result table as a new snapshot."""
    counts = _usable_stream(spark, source_dir, max_files_per_trigger).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"))
    sink = foreach_batch_sink(counts, lambda df, bid: write_batch(df, out_dir, bid), "complete")
    return run(sink, checkpoint_dir, available_now, processing_time)


def read_rating_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current histogram: the newest complete snapshot."""
    return latest_snapshot(spark, out_dir, "rating int, n bigint").select("rating", "n")


def user_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Explicit rating counts per reader key; each batch writes what it adds.

    No streaming state is kept, however many readers there are: the current
    counts are the sums of all batch additions.
    """
    explicit = _usable_stream(spark, source_dir, max_files_per_trigger).where(is_explicit("rating"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), out_dir, batch_id)

    return run(foreach_batch_sink(explicit, handle), checkpoint_dir, available_now, processing_time)


def read_user_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current explicit counts per reader key: the sum of every batch's additions."""
    return current_state(spark, out_dir, ["user_id"], USER_COUNTS_SCHEMA, "sum").select("user_id", "n")


def city_counts_stream(spark: SparkSession, source_dir: str, readers: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = 1000,
                       processing_time: str | None = None):
    """All-rating counts per reader city: each arriving rating joins the static readers table.

    Each micro-batch is first collapsed to one row per reader, so a reader
    holding a large share of the ratings is a single row before the join; the
    batch's per-city additions are then written under its batch id.  The
    readers' cities are checkpointed once, hash-partitioned on ``user_id``, so
    a batch shuffles only its own rows to meet them.  No streaming state is
    kept: the current counts are the sums of all batch additions.
    """
    cities = known_reader_cities(readers).repartition("user_id").checkpoint()
    stream = _usable_stream(spark, source_dir, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_reader = batch.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        added = per_reader.join(cities, "user_id").groupBy("city").agg(F.sum("n").alias("n"))
        write_batch(added, out_dir, batch_id)

    return run(foreach_batch_sink(stream, handle), checkpoint_dir, available_now, processing_time)


def read_city_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rating counts per city: the sum of every batch's additions."""
    return current_state(spark, out_dir, ["city"], CITY_COUNTS_SCHEMA, "sum").select("city", "n")


def daily_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = 1000,
                        processing_time: str | None = None):
    """Explicit and implicit counts per UTC day of ``rated_at``, late rows included.

    The state is one row per calendar day, so it needs no watermark and no row
    is ever dropped for lateness: rows 21 days late, and re-deliveries of rows
    from months ago, all count.  Rows without a timestamp are ignored.
    """
    usable = _usable_stream(spark, source_dir, max_files_per_trigger).where(F.col("rated_at").isNotNull())
    counts = (
        usable
        .groupBy(F.window("rated_at", "1 day").alias("w"))
        .agg(F.count_if(is_explicit("rating")).alias("n_explicit"),
             F.count_if(~is_explicit("rating")).alias("n_implicit"))
        .select(
            # Day windows are aligned on the UTC epoch, so this is the UTC date.
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            "n_explicit", "n_implicit",
        )
    )
    sink = foreach_batch_sink(counts, lambda df, bid: write_batch(df, out_dir, bid), "update")
    return run(sink, checkpoint_dir, available_now, processing_time)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current explicit and implicit counts per UTC day."""
    return current_state(spark, out_dir, ["day"], DAILY_COUNTS_SCHEMA, "latest").select(
        "day", "n_explicit", "n_implicit")


def compact_running_counts(spark: SparkSession, out_dir: str, kind: str) -> int:
    """Snapshot the state of a running-count sink (``kind``: ``users``, ``cities`` or ``days``).

    Reads after a compaction touch the snapshot and the newer batches only.
    Returns the newest batch id the snapshot covers (-1 when nothing was written yet).
    """
    layouts = {
        "users": (["user_id"], USER_COUNTS_SCHEMA, "sum"),
        "cities": (["city"], CITY_COUNTS_SCHEMA, "sum"),
        "days": (["day"], DAILY_COUNTS_SCHEMA, "latest"),
    }
    if kind not in layouts:
        raise ValueError(f"kind must be one of {sorted(layouts)}")
    keys, schema, combine = layouts[kind]
    return compact(spark, out_dir, keys, schema, combine)


def current_ratings_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = 1000,
                           processing_time: str | None = None, merge_every: int = 10):
    """Keep a table of each reader's current rating of each book, which every batch updates.

    A batch writes the newest rating of each pair that it touches; every
    ``merge_every`` batches these updates are merged into a new version of the
    table, so that readers never face many of them.  Merging takes the newest
    rating, so late, repeated and replayed rows change nothing, and no
    streaming state is kept.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_ratings(batch), table_dir, batch_id)
        if (batch_id + 1) % merge_every == 0:
            compact(spark, table_dir, CURRENT_RATINGS_KEYS, CURRENT_RATINGS_SCHEMA, current_ratings)

    stream = _usable_stream(spark, source_dir, max_files_per_trigger)
    return run(foreach_batch_sink(stream, handle), checkpoint_dir, available_now, processing_time)


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """``user_id, isbn, rating, rated_at``: one row per pair that has a usable rating."""
    return current_state(spark, table_dir, CURRENT_RATINGS_KEYS, CURRENT_RATINGS_SCHEMA, current_ratings)
