"""Sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RATINGS_SCHEMA = "user_id string, isbn string, rating string, rated_at timestamp"
REVIEW_LINES_SCHEMA = "file_path string, line_no bigint, text string"
# Compaction snapshots live in a hidden folder, which Spark's readers of the batch folders skip.
SNAPSHOT_DIR = "_snapshot"


def parquet_stream(spark: SparkSession, source_dir: str, schema: str,
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """An append-only stream of the rows of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch to its own ``batch_id=N`` folder.

    The folder belongs to that batch alone: only an earlier, unrecorded attempt
    of the same batch by this job can have written it, and that attempt is replaced.
    """
    df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")


def run(writer, checkpoint_dir: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a stream.

    With ``available_now`` the job processes what has arrived and stops;
    otherwise it keeps running, one micro-batch every ``processing_time``
    (for example ``"1 minute"``) or as fast as data arrives, and the started
    query is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def foreach_batch_sink(stream: DataFrame, handler: Callable[[DataFrame, int], None], output_mode: str = "append"):
    """A writer that hands each micro-batch to ``handler(batch, batch_id)``."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(handler)


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All ``batch_id=N`` folders of a sink with a known schema; no rows before the first batch."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(out_dir)


def latest_snapshot(spark: SparkSession, snapshot_dir: str, schema: str) -> DataFrame:
    """The newest complete-mode snapshot (the highest ``batch_id`` folder)."""
    log = read_batches(spark, snapshot_dir, schema)
    last = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, "batch_id").drop("batch_id")


def _latest_snapshot_state(spark: SparkSession, out_dir: str, schema: str):
    """``(state, upto)`` of the newest finished compaction under ``out_dir``, or ``(None, -1)`` when there is none.

    Spark marks a folder with ``_SUCCESS`` once all of it is written; what a
    crash left behind has no mark and is passed over.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{SNAPSHOT_DIR}/upto=*/run=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [mark.getPath().getParent() for mark in found]
    newest = max(((int(f.getParent().getName().removeprefix("upto=")), f.toString()) for f in folders), default=None)
    if newest is None:
        return None, -1
    return spark.read.schema(schema).parquet(newest[1]), newest[0]


def _combine(rows: DataFrame, keys: list[str], schema: str, combine: str | Callable[[DataFrame], DataFrame]) -> DataFrame:
    if callable(combine):
        return combine(rows)
    values = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    if combine == "sum":
        return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
    if combine == "latest":
        latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")
    raise ValueError("combine must be 'latest' or 'sum'")


def _state(spark: SparkSession, out_dir: str, keys: list[str], schema: str, combine: str | Callable[[DataFrame], DataFrame],
           upto: int | None = None) -> DataFrame:
    snapshot, done = _latest_snapshot_state(spark, out_dir, schema)
    rows = read_batches(spark, out_dir, schema).where(F.col("batch_id") > done)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    if snapshot is not None:
        rows = snapshot.withColumn("batch_id", F.lit(done).cast("bigint")).unionByName(rows)
    return _combine(rows, keys, schema, combine)


def current_state(spark: SparkSession, out_dir: str, keys: list[str], schema: str, combine: str | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The state of a sink written per batch: ``combine`` is ``"latest"`` for changelogs of
    running values, ``"sum"`` for per-batch additions, or a function that merges the rows of a key.

    The newest compaction snapshot (if any) stands for every batch up to its
    ``upto``; only the batch folders after it are read.
    """
    return _state(spark, out_dir, keys, schema, combine)


def compact(spark: SparkSession, out_dir: str, keys: list[str], schema: str, combine: str | Callable[[DataFrame], DataFrame]) -> int:
    """Write the state as of the newest batch to a new folder under ``_snapshot/upto=N`` and return N.

    Nothing is deleted: later reads skip the batch folders the snapshot
    covers.  Safe to run while the stream keeps writing newer batches, which
    stay outside the snapshot.
    """
    upto = read_batches(spark, out_dir, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    _, done = _latest_snapshot_state(spark, out_dir, schema)
    if done >= upto:
        return done
    state = _state(spark, out_dir, keys, schema, combine, upto=int(upto))
    state.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{SNAPSHOT_DIR}/upto={upto}/run={uuid.uuid4().hex}")
    return int(upto)
