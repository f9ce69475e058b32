"""Typed loads of the ratings, readers and catalog tables.

Every reader binds columns by position to a fixed schema, so a dump whose
header uses other names (or has extra trailing fields) still loads.  Keys stay
strings exactly as written: no trimming or case change, so leading zeros and
stray spaces survive and simply match nothing on the other side of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.functions.ratings import city_of, parsed_rating, rejection_reason

RATINGS_COLUMNS = (("user_id", "string"), ("isbn", "string"), ("rating", "string"), ("rated_at", "timestamp"))
READERS_COLUMNS = (("user_id", "string"), ("location", "string"), ("age", "string"))
CATALOG_COLUMNS = (
    ("isbn", "string"), ("title", "string"), ("author", "string"),
    ("year_published", "string"), ("publisher", "string"),
)


def bind_by_position(df: DataFrame, columns) -> DataFrame:
    """Rename and type the first ``len(columns)`` columns; extra columns are ignored.

    A source narrower than the schema gets nulls for the missing trailing columns.
    """
    src = df.columns
    out = []
    for i, (name, dtype) in enumerate(columns):
        c = F.col(f"`{src[i]}`") if i < len(src) else F.lit(None)
        out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw ratings table, rating still text."""
    return bind_by_position(spark.read.parquet(path), RATINGS_COLUMNS)


def read_readers_table(spark: SparkSession, path: str) -> DataFrame:
    """The readers table: ``user_id, location, age``."""
    return bind_by_position(spark.read.parquet(path), READERS_COLUMNS)


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """The catalog table: ``isbn, title, author, year_published, publisher``."""
    return bind_by_position(spark.read.parquet(path), CATALOG_COLUMNS)


def usable_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating text is a usable integer, with the rating typed.

    Repeated rows are kept: each delivered row counts.  Rows without a key
    cannot be attributed and are left out as well.
    """
    cols = [c for c in raw.columns if c != "rating"]
    typed = raw.select(*cols[:2], parsed_rating("rating").alias("rating"), *cols[2:])
    return typed.where(F.col("rating").isNotNull() & F.col("user_id").isNotNull() & F.col("isbn").isNotNull())


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """The rows ``usable_ratings`` leaves out, as given, with the reason."""
    reason = (
        F.when(F.col("user_id").isNull() | F.col("isbn").isNull(), F.lit("missing_key"))
        .otherwise(rejection_reason("rating"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def reader_cities(readers: DataFrame) -> DataFrame:
    """``user_id, location, city`` for every readers row, repeats kept."""
    return readers.select("user_id", "location", city_of("location").alias("city"))


def known_reader_cities(readers: DataFrame) -> DataFrame:
    """``user_id, city`` for readers rows with a location; the join side of city reports."""
    return readers.where(F.col("location").isNotNull()).select("user_id", city_of("location").alias("city"))


def catalog_books(catalog: DataFrame) -> DataFrame:
    """``isbn, title, author`` exactly as stored."""
    return catalog.select("isbn", "title", "author")


def write_ratings_load(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load ratings in one pass: usable rows to ``status=clean``, the rest to ``status=quarantine``.

    Both tables are written together (one scan of the input, one write,
    partitioned by status) into ``out_dir``, which must not exist yet, then read back: ``(clean, quarantine)`` where
    clean is ``user_id, isbn, rating int, rated_at`` and quarantine keeps the
    rows as given plus ``reason``.
    """
    spark = raw.sparkSession
    reason = (
        F.when(F.col("user_id").isNull() | F.col("isbn").isNull(), F.lit("missing_key"))
        .otherwise(rejection_reason("rating"))
    )
    tagged = raw.select(
        "user_id", "isbn", F.col("rating").alias("rating_text"), parsed_rating("rating").alias("rating"),
        "rated_at", reason.alias("reason"),
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    schema = ("user_id string, isbn string, rating_text string, rating int, rated_at timestamp, "
              "reason string, status string")
    written = spark.read.schema(schema).parquet(out_dir)
    # Reading by status prunes to one partition folder; an empty side reads as no rows.
    clean = written.where(F.col("status") == "clean").select("user_id", "isbn", "rating", "rated_at")
    quarantine = written.where(F.col("status") == "quarantine").select(
        "user_id", "isbn", F.col("rating_text").alias("rating"), "rated_at", "reason")
    return clean, quarantine
