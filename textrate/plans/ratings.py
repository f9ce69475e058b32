"""Rating reports over the ``book_ratings``, ``readers`` and ``book_catalog`` tables.

Every report reads only the usable ratings: rows whose rating text, trimmed
of spaces, is a decimal integer.  Rating 0 is an implicit rating, any other
value explicit.  Joins match exact key strings; a repeated readers or catalog
row yields a joined row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.operators import ratings as R
from textrate.session import new_output_dir, table_path
from textrate.sources import delimited
from textrate.sources.tables import (
    catalog_books,
    read_catalog_table,
    read_ratings_table,
    read_readers_table,
    reader_cities,
    usable_ratings,
    write_ratings_load,
)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ratings(read_ratings_table(spark, table_path(data_dir, "book_ratings")))


def _readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readers_table(spark, table_path(data_dir, "readers"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_table(spark, table_path(data_dir, "book_catalog"))


# ---------------------------------------------------------------- loads

def run_ratings_load(spark: SparkSession, ratings_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ratings with a fixed schema and write the clean and quarantine tables in one pass."""
    return write_ratings_load(read_ratings_table(spark, ratings_path), out_dir)


def load_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings, typed: ``user_id, isbn, rating int, rated_at``; unusable rows go to the quarantine table."""
    clean, _ = run_ratings_load(spark, table_path(data_dir, "book_ratings"), new_output_dir(spark, "ratings-load"))
    return clean


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the ratings load rejects, as given, with ``reason``, read back from the quarantine table."""
    _, quarantine = run_ratings_load(spark, table_path(data_dir, "book_ratings"), new_output_dir(spark, "ratings-load"))
    return quarantine


def load_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, location, city`` for every readers row."""
    return reader_cities(_readers(spark, data_dir))


def load_book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """``isbn, title, author`` exactly as stored."""
    return catalog_books(_catalog(spark, data_dir))


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings only (value not 0), repeats kept."""
    return R.explicit_ratings(_ratings(spark, data_dir))


def reader_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, city`` for readers rows with a location."""
    return reader_cities(_readers(spark, data_dir)).where(F.col("location").isNotNull()).select("user_id", "city")


# ---------------------------------------------------------------- joins and reports

def ratings_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with its reader's city; ratings by unknown readers drop out."""
    return R.ratings_with_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def ratings_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with its book's author; ratings of unknown books drop out."""
    return R.ratings_with_author(_ratings(spark, data_dir), _catalog(spark, data_dir))


def rating_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: explicit and implicit usable ratings."""
    return R.rating_kind_counts(_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings per value, 0 included, in numeric order."""
    return R.rating_histogram(_ratings(spark, data_dir))


def avg_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean explicit rating per reader city; cities with only implicit ratings are absent."""
    return R.avg_rating_by_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def rating_count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ratings per reader city, implicit included."""
    return R.rating_count_by_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def rating_count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings per exact author string."""
    return R.rating_count_by_author(_ratings(spark, data_dir), _catalog(spark, data_dir))


def rating_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings per reader key, readers table not consulted."""
    return R.rating_count_by_user(_ratings(spark, data_dir))


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city with the most ratings (implicit included), ties to the smallest name."""
    return R.top_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest cities, ranked."""
    return R.top_cities(_ratings(spark, data_dir), _readers(spark, data_dir), k)


def city_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: all, explicit and implicit ratings and the mean explicit rating."""
    return R.city_rating_summary(_ratings(spark, data_dir), _readers(spark, data_dir))


def author_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: explicit ratings, their mean, distinct raters and distinct books."""
    return R.author_rating_summary(_ratings(spark, data_dir), _catalog(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader key: rating counts, mean explicit rating, distinct books and city."""
    return R.user_activity_profile(_ratings(spark, data_dir), _readers(spark, data_dir))


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated isbn: rating counts, mean explicit rating and catalog title."""
    return R.book_rating_stats(_ratings(spark, data_dir), _catalog(spark, data_dir))


def city_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings per (city, author), joining both dimensions."""
    return R.city_author_counts(_ratings(spark, data_dir), _readers(spark, data_dir), _catalog(spark, data_dir))


def unmatched_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality: usable ratings whose reader or book key is unknown."""
    return R.unmatched_rating_keys(_ratings(spark, data_dir), _readers(spark, data_dir), _catalog(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader and book pairs rated more than once, with how the values vary."""
    return R.repeated_rating_pairs(_ratings(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k authors with the most explicit ratings, ranked."""
    return R.top_authors(_ratings(spark, data_dir), _catalog(spark, data_dir), k)


def approx_distinct_raters_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct raters per city."""
    return R.approx_distinct_raters_by_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def approx_median_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median explicit rating per city from per-city value histograms."""
    return R.median_rating_by_city(_ratings(spark, data_dir), _readers(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit and implicit ratings per UTC month: the batch view of the daily stream."""
    return R.monthly_rating_counts(_ratings(spark, data_dir))


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active readers per UTC month and how many of them rate again in a later month, to track engagement."""
    return R.reader_retention(_ratings(spark, data_dir))


def monthly_author_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings and their mean per author and UTC month: who gains or loses readers over the year."""
    return R.monthly_author_trend(_ratings(spark, data_dir), _catalog(spark, data_dir))


def city_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the change in mean explicit rating from the first to the second half of the year."""
    return R.city_rating_drift(_ratings(spark, data_dir), _readers(spark, data_dir))


# ---------------------------------------------------------------- the ratings job

REPORTS = ("kind", "histogram", "city_avg", "top_city", "author_count", "user_count")


def run_ratings_reports(spark: SparkSession, ratings_path: str, readers_path: str, catalog_path: str,
                        output_dir: str, source_format: str = "parquet") -> DataFrame:
    """The ratings job: read the three inputs and write the six reports, each as its own table.

    ``source_format`` is ``"parquet"`` for the typed tables or ``"dump"`` for
    the original delimited dumps.  ``output_dir`` must not exist yet (nothing
    is overwritten).  Reports are written under ``output_dir`` as
    ``report=<name>`` folders with columns ``group_key string, value double``;
    the returned DataFrame reads all of them back as ``report, group_key, value``.

    Ratings are collapsed once to counts per ``(user_id, rating)`` and that
    table is checkpointed; five reports are derived from it, so the fact table
    is scanned twice in all (once more for the per-book counts of authors).
    """
    if source_format == "parquet":
        raw = read_ratings_table(spark, ratings_path)
        readers = read_readers_table(spark, readers_path)
        catalog = read_catalog_table(spark, catalog_path)
    elif source_format == "dump":
        raw = delimited.read_ratings_dump(spark, ratings_path)
        readers = delimited.read_readers_dump(spark, readers_path)
        catalog = delimited.read_catalog_dump(spark, catalog_path)
    else:
        raise ValueError("source_format must be 'parquet' or 'dump'")
    ratings = usable_ratings(raw.select("user_id", "isbn", "rating"))
    per_value = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    explicit = F.col("rating") != 0

    kind = per_value.groupBy(F.when(explicit, "explicit").otherwise("implicit").alias("group_key")).agg(
        F.sum("c").cast("double").alias("value"))
    histogram = per_value.groupBy(F.col("rating").cast("string").alias("group_key")).agg(
        F.sum("c").cast("double").alias("value"))
    cities = readers.where(F.col("location").isNotNull()).select(
        "user_id", F.substring_index("location", ",", 1).alias("city"))
    with_city = per_value.join(cities, "user_id")
    city_avg = with_city.where(explicit).groupBy(F.col("city").alias("group_key")).agg(
        (F.sum(F.col("rating") * F.col("c")).cast("double") / F.sum("c")).alias("value"))
    top = (with_city.groupBy("city").agg(F.sum("c").alias("n"))
           .orderBy(F.desc("n"), F.asc("city")).limit(1)
           .select(F.col("city").alias("group_key"), F.col("n").cast("double").alias("value")))
    author_count = R.rating_count_by_author(ratings, catalog).select(
        F.col("author").alias("group_key"), F.col("n").cast("double").alias("value"))
    user_count = per_value.where(explicit).groupBy(F.col("user_id").alias("group_key")).agg(
        F.sum("c").cast("double").alias("value"))

    out = output_dir.rstrip("/")
    for name, df in zip(REPORTS, (kind, histogram, city_avg, top, author_count, user_count)):
        df.write.mode("errorifexists").parquet(f"{out}/report={name}")
    return spark.read.parquet(out).select(
        F.col("report").cast("string").alias("report"), "group_key", "value")


def ratings_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports in one run, written under a fresh folder of the shared checkpoint location."""
    return run_ratings_reports(
        spark,
        table_path(data_dir, "book_ratings"),
        table_path(data_dir, "readers"),
        table_path(data_dir, "book_catalog"),
        new_output_dir(spark, "ratings-reports"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement restates one report over the raw tables registered as views
# under their own names; tests compare the Spark jobs with them.

_RATING_VIEWS = r"""
WITH r AS (
    SELECT user_id, isbn, TRY_CAST(trim(rating, ' ') AS INTEGER) AS rating, rated_at
    FROM book_ratings
    WHERE regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
      AND TRY_CAST(trim(rating, ' ') AS INTEGER) IS NOT NULL
      AND user_id IS NOT NULL AND isbn IS NOT NULL
),
u AS (SELECT user_id, split_part(location, ',', 1) AS city FROM readers WHERE location IS NOT NULL),
b AS (SELECT isbn, author FROM book_catalog WHERE author IS NOT NULL)
"""

LOAD_BOOK_RATINGS_SQL = _RATING_VIEWS + "SELECT user_id, isbn, rating, rated_at FROM r"

QUARANTINE_BAD_RATINGS_SQL = r"""
SELECT user_id, isbn, rating, rated_at,
       CASE WHEN user_id IS NULL OR isbn IS NULL THEN 'missing_key'
            WHEN rating IS NULL OR trim(rating, ' ') = '' THEN 'missing'
            ELSE 'not_integer' END AS reason
FROM book_ratings
WHERE user_id IS NULL OR isbn IS NULL
   OR NOT coalesce(regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(rating, ' ') AS INTEGER) IS NOT NULL, false)
"""

LOAD_READERS_SQL = "SELECT user_id, location, split_part(location, ',', 1) AS city FROM readers"

LOAD_BOOK_CATALOG_SQL = "SELECT isbn, title, author FROM book_catalog"

EXPLICIT_RATINGS_SQL = _RATING_VIEWS + "SELECT user_id, isbn, rating FROM r WHERE rating <> 0"

READER_CITY_SQL = _RATING_VIEWS + "SELECT user_id, city FROM u"

RATINGS_WITH_CITY_SQL = _RATING_VIEWS + "SELECT r.user_id, r.isbn, r.rating, u.city FROM r JOIN u USING (user_id)"

RATINGS_WITH_AUTHOR_SQL = _RATING_VIEWS + (
    "SELECT r.isbn, r.user_id, r.rating, c.author FROM r JOIN book_catalog c USING (isbn)")

RATING_KIND_COUNTS_SQL = _RATING_VIEWS + """
SELECT CAST(count(*) FILTER (WHERE rating <> 0) AS BIGINT) AS n_explicit,
       CAST(count(*) FILTER (WHERE rating = 0) AS BIGINT) AS n_implicit
FROM r
"""

RATING_HISTOGRAM_SQL = _RATING_VIEWS + "SELECT rating, count(*) AS n FROM r GROUP BY rating ORDER BY rating"

AVG_RATING_BY_CITY_SQL = _RATING_VIEWS + """
SELECT city, avg(rating) AS avg_rating FROM r JOIN u USING (user_id) WHERE rating <> 0 GROUP BY city
"""

RATING_COUNT_BY_CITY_SQL = _RATING_VIEWS + "SELECT city, count(*) AS n FROM r JOIN u USING (user_id) GROUP BY city"

RATING_COUNT_BY_AUTHOR_SQL = _RATING_VIEWS + """
SELECT author, count(*) AS n FROM r JOIN b USING (isbn) WHERE rating <> 0 GROUP BY author
"""

RATING_COUNT_BY_USER_SQL = _RATING_VIEWS + "SELECT user_id, count(*) AS n FROM r WHERE rating <> 0 GROUP BY user_id"

TOP_CITY_SQL = _RATING_VIEWS + """
SELECT city, count(*) AS n FROM r JOIN u USING (user_id) GROUP BY city ORDER BY n DESC, city LIMIT 1
"""

TOP_CITIES_SQL = _RATING_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, city) AS INTEGER) AS rank, city, n
FROM (SELECT city, count(*) AS n FROM r JOIN u USING (user_id) GROUP BY city)
ORDER BY n DESC, city LIMIT 10
"""

CITY_RATING_SUMMARY_SQL = _RATING_VIEWS + """
SELECT city, count(*) AS n_all,
       count(*) FILTER (WHERE rating <> 0) AS n_explicit,
       count(*) FILTER (WHERE rating = 0) AS n_implicit,
       avg(rating) FILTER (WHERE rating <> 0) AS avg_explicit
FROM r JOIN u USING (user_id) GROUP BY city
"""

AUTHOR_RATING_SUMMARY_SQL = _RATING_VIEWS + """
SELECT author, count(*) AS n, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_readers, count(DISTINCT isbn) AS n_books
FROM r JOIN b USING (isbn) WHERE rating <> 0 GROUP BY author
"""

USER_ACTIVITY_PROFILE_SQL = _RATING_VIEWS + """
SELECT s.*, c.city FROM (
    SELECT user_id, count(*) AS n_all,
           count(*) FILTER (WHERE rating <> 0) AS n_explicit,
           count(*) FILTER (WHERE rating = 0) AS n_implicit,
           avg(rating) FILTER (WHERE rating <> 0) AS avg_explicit,
           count(DISTINCT isbn) AS n_books
    FROM r GROUP BY user_id) s
LEFT JOIN (SELECT user_id, any_value(split_part(location, ',', 1)) AS city FROM readers GROUP BY user_id) c
USING (user_id)
"""

BOOK_RATING_STATS_SQL = _RATING_VIEWS + """
SELECT s.*, c.title FROM (
    SELECT isbn, count(*) AS n_all,
           count(*) FILTER (WHERE rating <> 0) AS n_explicit,
           avg(rating) FILTER (WHERE rating <> 0) AS avg_explicit
    FROM r GROUP BY isbn) s
LEFT JOIN (SELECT isbn, any_value(title) AS title FROM book_catalog GROUP BY isbn) c USING (isbn)
"""

CITY_AUTHOR_COUNTS_SQL = _RATING_VIEWS + """
SELECT city, author, count(*) AS n
FROM r JOIN u USING (user_id) JOIN b USING (isbn) WHERE rating <> 0 GROUP BY city, author
"""

UNMATCHED_RATING_KEYS_SQL = _RATING_VIEWS + """
SELECT 'unknown_reader' AS kind, count(*) AS n_rows, count(DISTINCT user_id) AS n_keys
FROM r WHERE user_id NOT IN (SELECT user_id FROM readers WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'unknown_book', count(*), count(DISTINCT isbn)
FROM r WHERE isbn NOT IN (SELECT isbn FROM book_catalog WHERE isbn IS NOT NULL)
"""

REPEATED_RATING_PAIRS_SQL = _RATING_VIEWS + """
SELECT user_id, isbn, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM r GROUP BY user_id, isbn HAVING count(*) >= 2
"""

TOP_AUTHORS_SQL = _RATING_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM (SELECT author, count(*) AS n FROM r JOIN b USING (isbn) WHERE rating <> 0 GROUP BY author)
ORDER BY n DESC, author LIMIT 10
"""

LOWER_MEDIAN_RATING_BY_CITY_SQL = _RATING_VIEWS + """
, h AS (
    SELECT city, rating, count(*) AS c FROM r JOIN u USING (user_id) WHERE rating <> 0 GROUP BY city, rating
), run AS (
    SELECT city, rating,
           sum(c) OVER (PARTITION BY city ORDER BY rating ROWS UNBOUNDED PRECEDING) AS running,
           sum(c) OVER (PARTITION BY city) AS n
    FROM h
)
SELECT city, CAST(any_value(n) AS BIGINT) AS n, min(rating) AS median_rating
FROM run WHERE running * 2 >= n GROUP BY city
"""

RATINGS_REPORTS_SQL = _RATING_VIEWS + """
SELECT 'kind' AS report, CASE WHEN rating <> 0 THEN 'explicit' ELSE 'implicit' END AS group_key,
       CAST(count(*) AS DOUBLE) AS value FROM r GROUP BY 2
UNION ALL
SELECT 'histogram', CAST(rating AS VARCHAR), CAST(count(*) AS DOUBLE) FROM r GROUP BY rating
UNION ALL
SELECT 'city_avg', city, avg(rating) FROM r JOIN u USING (user_id) WHERE rating <> 0 GROUP BY city
UNION ALL
SELECT * FROM (SELECT 'top_city', city, CAST(count(*) AS DOUBLE) AS n FROM r JOIN u USING (user_id)
               GROUP BY city ORDER BY n DESC, city LIMIT 1)
UNION ALL
SELECT 'author_count', author, CAST(count(*) AS DOUBLE) FROM r JOIN b USING (isbn) WHERE rating <> 0 GROUP BY author
UNION ALL
SELECT 'user_count', user_id, CAST(count(*) AS DOUBLE) FROM r WHERE rating <> 0 GROUP BY user_id
"""

MONTHLY_RATING_COUNTS_SQL = _RATING_VIEWS + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) FILTER (WHERE rating <> 0) AS n_explicit, count(*) FILTER (WHERE rating = 0) AS n_implicit
FROM r WHERE rated_at IS NOT NULL GROUP BY 1
"""

READER_RETENTION_SQL = _RATING_VIEWS + """
, m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month
        FROM r WHERE rated_at IS NOT NULL)
SELECT month, count(*) AS n_readers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m AS n WHERE n.user_id = m.user_id AND n.month > m.month)) AS n_returning
FROM m GROUP BY month
"""

MONTHLY_AUTHOR_TREND_SQL = _RATING_VIEWS + """
SELECT author, CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS n, avg(rating) AS avg_rating
FROM r JOIN b USING (isbn) WHERE rating <> 0 AND rated_at IS NOT NULL GROUP BY 1, 2
"""

CITY_RATING_DRIFT_SQL = _RATING_VIEWS + """
, h AS (
    SELECT u.city, CASE WHEN month(timezone('UTC', r.rated_at)) <= 6 THEN 1 ELSE 2 END AS half, r.rating
    FROM r JOIN u USING (user_id) WHERE r.rating <> 0 AND r.rated_at IS NOT NULL
), agg AS (
    SELECT city,
           count(*) FILTER (WHERE half = 1) AS n_first, avg(rating) FILTER (WHERE half = 1) AS avg_first,
           count(*) FILTER (WHERE half = 2) AS n_second, avg(rating) FILTER (WHERE half = 2) AS avg_second
    FROM h GROUP BY city
)
SELECT city, n_first, avg_first, n_second, avg_second, avg_second - avg_first AS drift FROM agg
"""
