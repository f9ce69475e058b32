"""Readers for the original delimited dumps of the rating tables.

The dumps are ';'-separated ISO-8859-1 text with one header line; every value
is double-quoted with inner quotes doubled, and a null is an unquoted NULL.
Parsing is quote-aware, so a ';' inside a title never shifts the author.
Files stay splittable (one record per line), so large dumps are read in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.sources.tables import CATALOG_COLUMNS, RATINGS_COLUMNS, READERS_COLUMNS

#: A code point that Unicode keeps out of text: no line holds it.
NO_TEXT = "\uffff"
#: Every line of a dump as one value, without the header line of each file.
LINE_OPTIONS = {"sep": NO_TEXT, "quote": "", "header": "true"}
FIELD_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "NULL", "mode": "PERMISSIVE"}


def read_dump(spark: SparkSession, path: str, columns, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read one dump, skip exactly one header line per file, bind fields by position.

    Spark's parser takes a quoted ``"NULL"`` for a null as well, so such a
    field is marked before the line is parsed and becomes the text ``NULL``
    again afterwards.  Surplus fields are ignored, missing ones are null.
    """
    lines = spark.read.schema("line string").options(**LINE_OPTIONS, encoding=encoding).csv(path)
    marked = F.regexp_replace("line", '(^|;)"NULL"(?=;|$)', f'$1"{NO_TEXT}"')
    fields = ", ".join(f"{name} string" for name, _ in columns)
    # As a generated column the parsed line is kept; Spark would otherwise parse it again for every use of a field.
    rows = lines.select(F.explode(F.array(F.from_csv(marked, fields, FIELD_OPTIONS))).alias("row"))
    value = lambda name: F.when(F.col(f"row.{name}") == NO_TEXT, "NULL").otherwise(F.col(f"row.{name}"))
    return rows.select(*[value(name).cast(dtype).alias(name) for name, dtype in columns])


def read_ratings_dump(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw ``user_id, isbn, rating`` text; the dump carries no timestamp."""
    return read_dump(spark, path, RATINGS_COLUMNS[:3], encoding)


def read_readers_dump(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw ``user_id, location, age`` text of the users dump."""
    return read_dump(spark, path, READERS_COLUMNS, encoding)


def read_catalog_dump(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw ``isbn, title, author, year_published, publisher`` of the books dump, quotes honoured."""
    return read_dump(spark, path, CATALOG_COLUMNS, encoding)
