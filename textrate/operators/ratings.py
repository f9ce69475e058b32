"""Rating reports over typed ratings, readers and catalog DataFrames.

Inputs:

* ``ratings``: usable ratings ``user_id, isbn, rating int`` (see
  ``sources.tables.usable_ratings``); repeated rows all count;
* ``readers``: ``user_id, location``; a repeated readers row yields a joined
  row per copy, as an inner join does;
* ``catalog``: ``isbn, title, author``; likewise for repeated books.

Joins match exact key strings.  Reports that only need counts or sums per
city or author first collapse the ratings to one row per reader (or book)
before joining: one reader may hold a large share of all ratings, and the
partial aggregation before the shuffle turns that hot key into one row per
task instead of one huge join partition.  The results are identical because
every readers (catalog) row of a key multiplies all of that key's ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textrate.functions.ratings import is_explicit
from textrate.sources.tables import known_reader_cities


def _explicit():
    return is_explicit("rating")


def explicit_ratings(ratings: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Explicit ratings only (value not 0), repeats kept."""
    return ratings.where(_explicit()).select("user_id", "isbn", "rating", *also)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, isbn, rating, rated_at``: each reader's latest rating of each book.

    A rating without a time is older than any other; of ratings at the same
    time the highest counts.  So rows may come in any order and more than once.
    """
    newest = ratings.groupBy("user_id", "isbn").agg(F.max(F.struct("rated_at", "rating")).alias("newest"))
    return newest.select("user_id", "isbn", "newest.rating", "newest.rated_at")


def rating_kind_counts(ratings: DataFrame) -> DataFrame:
    """One row: ``n_explicit, n_implicit``."""
    return ratings.agg(
        F.count_if(_explicit()).alias("n_explicit"),
        F.count_if(~_explicit()).alias("n_implicit"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n`` for every usable value, 0 included, in numeric order."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


def _per_reader(ratings: DataFrame) -> DataFrame:
    """One row per reader key: all, explicit and summed explicit ratings."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(_explicit()).alias("n_explicit"),
        F.sum(F.when(_explicit(), F.col("rating"))).alias("sum_explicit"),
    )


def _per_book_explicit(ratings: DataFrame) -> DataFrame:
    return ratings.where(_explicit()).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")
    )


def _authors(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("author").isNotNull()).select("isbn", "author")


def city_rating_summary(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Per city: ``n_all, n_explicit, n_implicit, avg_explicit`` (null without explicit ratings)."""
    joined = _per_reader(ratings).join(known_reader_cities(readers), "user_id")
    return joined.groupBy("city").agg(
        F.sum("n_all").alias("n_all"),
        F.sum("n_explicit").alias("n_explicit"),
        (F.sum("n_all") - F.sum("n_explicit")).alias("n_implicit"),
        F.try_divide(F.sum("sum_explicit").cast("double"), F.sum("n_explicit")).alias("avg_explicit"),
    )


def rating_count_by_city(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """``city, n``: all joined ratings per city, implicit included."""
    per_reader = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_reader.join(known_reader_cities(readers), "user_id")
    return joined.groupBy("city").agg(F.sum("n").alias("n"))


def avg_rating_by_city(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """``city, avg_rating``: plain mean of explicit joined ratings; implicit-only cities are absent."""
    per_reader = ratings.where(_explicit()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_reader.join(known_reader_cities(readers), "user_id")
    return joined.groupBy("city").agg((F.sum("s").cast("double") / F.sum("n")).alias("avg_rating"))


def top_cities(ratings: DataFrame, readers: DataFrame, k: int = 10) -> DataFrame:
    """``rank, city, n``: the k busiest cities, ties by city in binary order."""
    counts = rating_count_by_city(ratings, readers)
    top = counts.orderBy(F.desc("n"), F.asc("city")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("city"))).cast("int").alias("rank"), "city", "n"
    )


def top_city(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """``city, n``: the city with the most ratings (implicit included), ties to the smallest name."""
    return rating_count_by_city(ratings, readers).orderBy(F.desc("n"), F.asc("city")).limit(1)


def rating_count_by_author(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``author, n``: explicit ratings per exact author string; null authors ignored."""
    joined = _per_book_explicit(ratings).join(_authors(catalog), "isbn")
    return joined.groupBy("author").agg(F.sum("n").alias("n"))


def top_authors(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """``rank, author, n``: the k authors with the most explicit ratings."""
    top = rating_count_by_author(ratings, catalog).orderBy(F.desc("n"), F.asc("author")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("author"))).cast("int").alias("rank"), "author", "n"
    )


def author_rating_summary(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per author: ``n, avg_rating, n_readers, n_books`` over explicit joined ratings."""
    per_pair = ratings.where(_explicit()).groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_pair.join(_authors(catalog), "isbn")
    return joined.groupBy("author").agg(
        F.sum("n").alias("n"),
        (F.sum("s").cast("double") / F.sum("n")).alias("avg_rating"),
        F.count_distinct("user_id").alias("n_readers"),
        F.count_distinct("isbn").alias("n_books"),
    )


def rating_count_by_user(ratings: DataFrame) -> DataFrame:
    """``user_id, n``: explicit ratings per reader key, no join."""
    return ratings.where(_explicit()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def user_activity_profile(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Per reader key with a usable rating: counts, mean explicit rating, distinct books and city."""
    stats = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(_explicit()).alias("n_explicit"),
        F.count_if(~_explicit()).alias("n_implicit"),
        F.avg(F.when(_explicit(), F.col("rating"))).alias("avg_explicit"),
        F.count_distinct("isbn").alias("n_books"),
    )
    # Copies of a readers row are identical, so this is one city per key.
    cities = readers.select("user_id", F.substring_index("location", ",", 1).alias("city")).distinct()
    return stats.join(cities, "user_id", "left").select(
        "user_id", "n_all", "n_explicit", "n_implicit", "avg_explicit", "n_books", "city"
    )


def book_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per rated isbn: ``n_all, n_explicit, avg_explicit, title`` (title null when unknown)."""
    stats = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(_explicit()).alias("n_explicit"),
        F.avg(F.when(_explicit(), F.col("rating"))).alias("avg_explicit"),
    )
    # Copies of a catalog row are identical, so this is one title per key.
    titles = catalog.select("isbn", "title").distinct()
    return stats.join(titles, "isbn", "left").select("isbn", "n_all", "n_explicit", "avg_explicit", "title")


def city_author_counts(ratings: DataFrame, readers: DataFrame, catalog: DataFrame) -> DataFrame:
    """``city, author, n``: explicit ratings per pair, joining both dimensions."""
    per_pair = ratings.where(_explicit()).groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("n"))
    per_reader_author = (
        per_pair.join(_authors(catalog), "isbn").groupBy("user_id", "author").agg(F.sum("n").alias("n"))
    )
    joined = per_reader_author.join(known_reader_cities(readers), "user_id")
    return joined.groupBy("city", "author").agg(F.sum("n").alias("n"))


def ratings_with_city(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Every usable rating with its reader's city; one row per matching readers row."""
    return ratings.join(known_reader_cities(readers), "user_id").select("user_id", "isbn", "rating", "city")


def ratings_with_author(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every usable rating with its book's author; one row per matching catalog row, null authors kept."""
    return ratings.join(catalog.select("isbn", "author"), "isbn").select("isbn", "user_id", "rating", "author")


def unmatched_rating_keys(ratings: DataFrame, readers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows and distinct keys of usable ratings whose reader or book is missing from its dimension."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    per_book = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
    lost_users = per_user.join(readers.select("user_id"), "user_id", "left_anti")
    lost_books = per_book.join(catalog.select("isbn"), "isbn", "left_anti")
    return _key_loss(lost_users, "unknown_reader").unionByName(_key_loss(lost_books, "unknown_book"))


def _key_loss(lost: DataFrame, kind: str) -> DataFrame:
    return lost.agg(
        F.lit(kind).alias("kind"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
    )


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Reader and book pairs with two or more usable rows, and how their values vary."""
    return (
        ratings.groupBy("user_id", "isbn")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def approx_distinct_raters_by_city(ratings: DataFrame, readers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``city, est_readers``: HyperLogLog estimate of distinct raters per city (about 1% error)."""
    raters = ratings.select("user_id").distinct()
    joined = raters.join(known_reader_cities(readers), "user_id")
    return joined.groupBy("city").agg(F.approx_count_distinct("user_id", rsd).alias("est_readers"))


def median_rating_by_city(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """``city, n, median_rating`` over explicit joined ratings.

    Ratings are collapsed to a value histogram per reader, joined to cities and
    summed to a histogram per city; the lower median is the first value whose
    running count reaches half of n.  The work is a few rows per reader and
    per (city, value), whatever the skew.
    """
    per_reader = ratings.where(_explicit()).groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    hist = (
        per_reader.join(known_reader_cities(readers), "user_id")
        .groupBy("city", "rating").agg(F.sum("c").alias("c"))
    )
    by_value = Window.partitionBy("city").orderBy("rating")
    hist = hist.withColumn("running", F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
    hist = hist.withColumn("n", F.sum("c").over(Window.partitionBy("city")))
    return hist.where(F.col("running") * 2 >= F.col("n")).groupBy("city").agg(
        F.first("n").alias("n"), F.min("rating").alias("median_rating")
    )


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """``month, n_explicit, n_implicit`` per UTC calendar month of ``rated_at``; rows without a time are left out."""
    dated = ratings.where(F.col("rated_at").isNotNull())
    # Month start in UTC, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    return dated.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count_if(_explicit()).alias("n_explicit"), F.count_if(~_explicit()).alias("n_implicit")
    )


def reader_retention(ratings: DataFrame) -> DataFrame:
    """``month, n_readers, n_returning`` per UTC month: its active readers, and those active in any later month too.

    Ratings are first collapsed per reader and month, so a reader is as many rows as there are months.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    active = ratings.where(F.col("rated_at").isNotNull()).select("user_id", F.trunc(day, "month").alias("month")).distinct()
    last = F.max("month").over(Window.partitionBy("user_id"))
    return active.withColumn("last", last).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_readers"), F.count_if(F.col("month") < F.col("last")).alias("n_returning")
    )


def monthly_author_trend(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``author, month, n, avg_rating``: explicit ratings per author and UTC month of ``rated_at``.

    Ratings are first collapsed per ``(isbn, month)``, so a popular book is a
    handful of rows before it meets the catalog.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    per_book = (
        ratings.where(_explicit() & F.col("rated_at").isNotNull())
        .groupBy("isbn", F.trunc(day, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    joined = per_book.join(_authors(catalog), "isbn")
    return joined.groupBy("author", "month").agg(
        F.sum("n").alias("n"), (F.sum("s").cast("double") / F.sum("n")).alias("avg_rating"))


def city_rating_drift(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Per city: explicit ratings and their mean in the first (January to June) and second half of the year
    (UTC months of ``rated_at``), and ``drift = avg_second - avg_first`` (null unless both halves have ratings).

    Ratings are collapsed per ``(user_id, half)`` before the join, so the hot reader is two rows per task.
    """
    month = F.month(F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int")))
    half = F.when(month <= 6, F.lit(1)).otherwise(F.lit(2))
    per_reader = (
        ratings.where(_explicit() & F.col("rated_at").isNotNull())
        .groupBy("user_id", half.alias("half"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    joined = per_reader.join(known_reader_cities(readers), "user_id")
    out = joined.groupBy("city").agg(
        F.coalesce(F.sum(F.when(F.col("half") == 1, F.col("n"))), F.lit(0)).alias("n_first"),
        (F.sum(F.when(F.col("half") == 1, F.col("s"))).cast("double")
         / F.sum(F.when(F.col("half") == 1, F.col("n")))).alias("avg_first"),
        F.coalesce(F.sum(F.when(F.col("half") == 2, F.col("n"))), F.lit(0)).alias("n_second"),
        (F.sum(F.when(F.col("half") == 2, F.col("s"))).cast("double")
         / F.sum(F.when(F.col("half") == 2, F.col("n")))).alias("avg_second"),
    )
    return out.withColumn("drift", F.col("avg_second") - F.col("avg_first"))
