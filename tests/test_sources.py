"""Reading the corpora straight from files."""

import os
from collections import Counter

from pyspark.sql import functions as F

from textrate.sources.corpus import read_file_corpus_files, read_line_corpus_files, read_line_documents
from textrate.sources.delimited import read_catalog_dump


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_line_positions_survive_split_reads(spark, tmp_path):
    root = str(tmp_path)
    big = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    big[10] = ""  # an empty line is a document too
    big[11] = "carriage\rreturn inside a line"  # only a line feed ends a line
    _write(root, "reviews/train/pos/big.txt", ("\n".join(big) + "\n").encode())
    _write(root, "reviews/test/neg/small.txt", "neg one\nneg two\n".encode())
    _write(root, "reviews/train/unsup/skip.txt", "unclassed\n".encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_line_corpus_files(spark, root)
        got = {(r["file_path"], r["line_index"]): (r["split"], r["label"], r["text"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3002
    for i, text in enumerate(big):
        assert got[("reviews/train/pos/big.txt", i)] == ("train", 1, text)
    assert got[("reviews/test/neg/small.txt", 1)] == ("test", 0, "neg two")


def test_file_corpus_restores_empty_files_and_skips_other_names(spark, tmp_path):
    root = str(tmp_path)
    _write(root, "pos/a.txt", "first line\nsecond line".encode())
    _write(root, "pos/empty.txt", b"")
    _write(root, "neg/b.txt", "négatif".encode())
    _write(root, "neg/notes.md", b"not a review")
    _write(root, "pos/LOUD.TXT", b"not a review either")
    got = {r["doc_id"]: (r["label"], r["text"]) for r in read_file_corpus_files(spark, root).collect()}
    assert got == {"pos/a.txt": (1, "first line\nsecond line"), "pos/empty.txt": (1, ""), "neg/b.txt": (0, "négatif")}


def test_review_files_are_not_listed_one_by_one(spark, tmp_path):
    """Listing file by file would start a job with a task for every file."""
    root = str(tmp_path / "a, b")
    for i in range(40):
        _write(root, f"pos/{i}.txt", b"text" if i % 2 else b"")
    _write(root, "pos/neg/deeper.txt", b"not a review")
    _write(root, "neg/0.txt", b"")
    spark.sparkContext.setJobGroup("listing", "reading review files")
    try:
        docs = read_file_corpus_files(spark, root)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert Counter((r.label, r.text) for r in docs.collect()) == {(1, "text"): 20, (1, ""): 20, (0, ""): 1}


def test_line_corpus_table_form(spark, odd):
    from textrate.plans.corpus import lines

    docs = lines(spark, odd)
    assert docs.where(F.col("doc_id").contains("/unsup/")).count() == 0
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_a_quoted_null_is_text(spark, tmp_path):
    # A made-up dump: semicolons, doubled quotes and the word NULL in every form.
    lines = ['"ISBN";"Title";"Author";"Year";"Publisher";"Image"', '"1";"NULL";NULL;"2001";"NULL";"x"',
             'NULL;"a;""NULL"";b";"NULL";NULL;""', '"3";"é";"NULLS"']
    _write(str(tmp_path), "books.csv", "\n".join(lines).encode("latin-1"))
    got = {tuple(r) for r in read_catalog_dump(spark, str(tmp_path / "books.csv")).collect()}
    assert got == {("1", "NULL", None, "2001", "NULL"), (None, 'a;"NULL";b', "NULL", None, ""), ("3", "é", "NULLS", None, None)}


def test_line_documents_have_unique_ids(spark, tmp_path):
    for name in ("train/pos/a b.txt", "train/neg/c.txt", "test/pos/d.txt"):
        _write(str(tmp_path), f"reviews/{name}", b"same\nsame\n")
    rows = read_line_documents(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in rows}) == 6
    assert Counter((r.split, r.label, r.text) for r in rows) == {
        ("train", 1, "same"): 2, ("train", 0, "same"): 2, ("test", 1, "same"): 2}
