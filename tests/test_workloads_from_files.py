"""The workloads read straight from files give the same answers as from the tables."""

import os

import pyarrow.parquet as pq
import pytest

from textrate.plans import corpus, ratings


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def line_root(sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("lines")
    files = {}
    for row in _table(sf0001, "review_lines"):
        files.setdefault(row["file_path"], []).append((row["line_no"], row["text"] or ""))
    for rel, rows in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(t + "\n" for _, t in sorted(rows)).encode("utf-8"))
    return str(root)


@pytest.fixture(scope="module")
def file_root(sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    for row in _table(sf0001, "review_files"):
        path = root / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((row["content"] or "").encode("utf-8"))
    return str(root)


def test_prior_holdout_from_files(spark, sf0001, line_root):
    assert corpus.nb_prior_holdout_from_files(spark, line_root).first() == corpus.nb_prior_holdout(spark, sf0001).first()


def test_tfidf_holdout_from_files(spark, sf0001, line_root):
    assert corpus.tfidf_nb_holdout_from_files(spark, line_root).first() == corpus.tfidf_nb_holdout(spark, sf0001).first()


def test_cv_report_from_files(spark, sf0001, file_root):
    got = [tuple(r) for r in corpus.nb_cv_report_from_files(spark, file_root, seed=42).collect()]
    assert got == [tuple(r) for r in corpus.nb_cv_report(spark, sf0001, seed=42).collect()]
    mean = corpus.nb_cv_mean_from_files(spark, file_root, seed=42).first()[0]
    assert mean == corpus.nb_cv_mean_accuracy(spark, sf0001).first()[0]


def _dump(path, header, rows):
    def q(v):
        return "NULL" if v is None else '"' + str(v).replace('"', '""') + '"'
    with open(path, "wb") as fh:
        fh.write((";".join(q(h) for h in header) + "\n").encode("iso-8859-1"))
        for r in rows:
            fh.write((";".join(q(v) for v in r) + "\n").encode("iso-8859-1"))


def test_ratings_job_from_dumps_matches_tables(spark, sf0001, tmp_path):
    d = str(tmp_path)
    _dump(f"{d}/ratings.csv", ["User-ID", "ISBN", "Book-Rating"],
          [(r["user_id"], r["isbn"], r["rating"]) for r in _table(sf0001, "book_ratings")])
    _dump(f"{d}/users.csv", ["User-ID", "Location", "Age"],
          [(r["user_id"], r["location"], r["age"]) for r in _table(sf0001, "readers")])
    _dump(f"{d}/books.csv", ["ISBN", "Book-Title", "Book-Author", "Year-Of-Publication", "Publisher"],
          [(r["isbn"], r["title"], r["author"], r["year_published"], r["publisher"]) for r in _table(sf0001, "book_catalog")])
    from_dumps = ratings.run_ratings_reports(spark, f"{d}/ratings.csv", f"{d}/users.csv", f"{d}/books.csv",
                                             f"{d}/out", source_format="dump")
    from_tables = ratings.ratings_reports(spark, sf0001)
    def norm(df):
        return sorted((r[0], r[1], round(r[2], 9)) for r in df.collect())

    assert norm(from_dumps) == norm(from_tables)
