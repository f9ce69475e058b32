"""Sessions of readers: ratings without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_sessions(ratings: DataFrame, gap_hours: float = 24) -> DataFrame:
    """``user_id, started_at, ended_at, n_ratings, n_books``: one row per session of each reader.

    A rating that comes less than the gap after the one before belongs to its
    session.  Time is cut into slots as long as the gap: a reader's ratings in
    one slot always belong together, so only slots have to be put in order, and
    a reader with very many ratings is spread over all tasks until then.
    Each rating carries the slot in which its reader last rated the same book:
    the book is new to a session if that slot lies before it, so sessions
    need not be joined with ratings again.  One task puts a reader's slots in
    order, with at most one row for each pair of them, however many ratings
    there are.  Ratings without a time are left out.
    """
    gap = round(gap_hours * 3_600_000_000)
    at = F.unix_micros("rated_at")
    rated = ratings.where(F.col("rated_at").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "isbn", "rated_at", (at - F.pmod(at, F.lit(gap))).alias("slot"))
    same_book = Window.partitionBy("user_id", "isbn").orderBy("slot")
    slots = rated.withColumn("book_before", F.lag("slot").over(same_book)).groupBy("user_id", "slot", "book_before").agg(
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("user_id").orderBy("first")
    last_before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first") - F.unix_micros(last_before)
    slots = slots.withColumn("start", F.when(F.coalesce(pause, F.lit(gap)) >= gap, F.col("first")))
    slots = slots.withColumn("started_at", F.max("start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    known_book = F.col("book_before") + gap > F.unix_micros("started_at")
    return slots.groupBy("user_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_ratings"), F.sum(F.when(known_book, 0).otherwise(F.col("n"))).alias("n_books"),
    )
