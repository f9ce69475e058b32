"""The two review corpora.

* The **line corpus** holds one review per line in files under
  ``reviews/{train,test}/{pos,neg}/``; the directories give the split and the
  class (pos 1, neg 0).  Lines elsewhere (for instance ``reviews/train/unsup``)
  belong to no class and are not part of the corpus.
* The **file corpus** holds one review per file under ``pos/`` and ``neg/``;
  only names ending in lower-case ``.txt`` are reviews.

Both are available from their Parquet tables and straight from the files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_PATH_PATTERN = r"^reviews/(train|test)/(pos|neg)/"
LINE_FILE_PATTERN = r"(reviews/(train|test)/(pos|neg)/[^/]*)$"
FILE_PATH_PATTERN = r"^(pos|neg)/[^/]+\.txt$"
FILE_FILE_PATTERN = r"((pos|neg)/[^/]*)$"
#: Partitions of a scan of small files (32 files or 128 MB each) that one task reads.
SCANS_PER_TASK = 64


def _label_of(class_dir) -> F.Column:
    return F.when(class_dir == "pos", F.lit(1)).when(class_dir == "neg", F.lit(0)).cast("int")


def _plain(uri: F.Column) -> F.Column:
    """A file's address without URL encoding; a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def line_corpus(review_lines: DataFrame, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Classed lines as documents: ``doc_id, split, label, text``.

    ``doc_id`` is ``file_path:line_no``; repeated texts stay separate documents.
    Only the class folders of ``splits`` are kept; the selection is a set of
    path-prefix tests, which Parquet scans can use to skip row groups.
    """
    p = F.col("file_path")
    prefixes = [f"reviews/{s}/{c}/" for s in splits for c in ("pos", "neg")]
    selected = reduce(or_, [p.startswith(x) for x in prefixes])
    return review_lines.where(selected).select(
        F.concat_ws(":", p, F.col("line_no").cast("string")).alias("doc_id"),
        F.regexp_extract(p, LINE_PATH_PATTERN, 1).alias("split"),
        _label_of(F.regexp_extract(p, LINE_PATH_PATTERN, 2)).alias("label"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def unlabelled_lines(review_lines: DataFrame) -> DataFrame:
    """Lines that belong to no class as documents: ``doc_id, label, text`` with a null label, empty texts included."""
    return review_lines.where(F.col("file_path").startswith("reviews/train/unsup/")).select(
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("doc_id"),
        F.lit(None).cast("int").alias("label"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def file_corpus(review_files: DataFrame) -> DataFrame:
    """Review files as documents: ``doc_id, label, text``; ``doc_id`` is the relative path."""
    p = F.col("file_path")
    return review_files.where(p.rlike(FILE_PATH_PATTERN)).select(
        p.alias("doc_id"),
        _label_of(F.regexp_extract(p, FILE_PATH_PATTERN, 1)).alias("label"),
        F.coalesce(F.col("content"), F.lit("")).alias("text"),
    )


def _scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line below the class folders with its file, the start of its block and its place in the scan."""
    return spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/reviews/{{train,test}}/{{pos,neg}}/*txt").select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
    )


def read_line_documents(spark: SparkSession, root: str) -> DataFrame:
    """The lines of ``root/reviews/{train,test}/{pos,neg}/*txt`` as documents ``doc_id, split, label, text``.

    ``doc_id`` is the file and the line's place in the scan.  It is unique,
    which is all that training and scoring need, and costs no second pass;
    ``read_line_corpus_files`` numbers the lines of each file.
    """
    rel = F.regexp_extract(_plain(F.col("uri")), LINE_FILE_PATTERN, 1)
    return _scan_lines(spark, root).select(
        F.concat_ws(":", rel, F.col("row_pos").cast("string")).alias("doc_id"),
        F.regexp_extract(rel, LINE_PATH_PATTERN, 1).alias("split"),
        _label_of(F.regexp_extract(rel, LINE_PATH_PATTERN, 2)).alias("label"),
        "text",
    )


def read_line_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``root/reviews/{train,test}/{pos,neg}/*txt``, one row per line.

    Returns ``file_path, line_index, split, label, text`` where ``file_path`` is
    relative to ``root`` and ``line_index`` is the 0-based position of the line
    in its file.  Files are read in splits, so a very large file is spread over
    many tasks; a line's position is the number of lines in earlier splits of
    its file plus its position within its own split.  The scan is checkpointed
    once so both uses of the row positions see the same data.
    """
    scanned = _scan_lines(spark, root).checkpoint()
    blocks = scanned.groupBy("uri", "block_start").agg(
        F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("uri").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    rel = F.regexp_extract(_plain(F.col("uri")), LINE_FILE_PATTERN, 1)
    return scanned.join(blocks, ["uri", "block_start"]).select(
        rel.alias("file_path"),
        (F.col("lines_before") + F.col("row_pos") - F.col("first_pos")).alias("line_index"),
        F.regexp_extract(rel, LINE_PATH_PATTERN, 1).alias("split"),
        _label_of(F.regexp_extract(rel, LINE_PATH_PATTERN, 2)).alias("label"),
        F.col("text"),
    )


def read_file_corpus_files(spark: SparkSession, root: str, encoding: str = "UTF-8") -> DataFrame:
    """Read ``root/{pos,neg}/*.txt``, one document per whole file: ``doc_id, label, text``.

    File content is read as bytes and decoded, so line breaks are kept.
    DataFrame scans leave out zero-byte files, which a second pass restores as
    empty documents.  Review files are small, so a task reads many of them.
    """
    root = root.rstrip("/")
    # Folders are listed as a whole; a pattern for the files would be listed file by file.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(f"{root}/{{pos,neg}}")
    scans = files.rdd.getNumPartitions()
    tasks = max(3 * spark.sparkContext.defaultParallelism, scans // SCANS_PER_TASK)
    doc_id = F.regexp_extract("path", FILE_FILE_PATTERN, 1).alias("doc_id")
    read = files.coalesce(tasks).select(doc_id, F.decode(F.col("content"), encoding).alias("text"))
    # A comma separates paths here, unless it stands in braces.
    every = spark.sparkContext.wholeTextFiles(root.replace(",", r"{\,}") + "/{pos,neg}/*.txt", tasks)
    empty = spark.createDataFrame(every.filter(lambda file: not file[1]), "path string, text string")
    docs = read.unionByName(empty.select(doc_id, "text"))
    return docs.select(
        "doc_id",
        _label_of(F.regexp_extract(F.col("doc_id"), FILE_FILE_PATTERN, 2)).alias("label"),
        "text",
    )
