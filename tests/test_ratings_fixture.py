"""Rating reports on small hand-made dumps: a quoted delimiter, escaped quotes,
extra columns, unknown keys, and cities that are empty, non-ASCII, shared
between countries or implicit-only.  All names and values are made up."""

import os

import pytest
from pyspark.sql import functions as F

from textrate.operators import ratings as R
from textrate.sources import delimited
from textrate.sources.tables import rejected_ratings, usable_ratings

RATINGS = '''"User-ID";"ISBN";"Book-Rating"
"1";"000000001X";"10"
"1";"0000000028";"2"
"2";"0000000036";"9"
"3";"000000001X";"0"
"3";"0000000028";"0"
"3";"0000000044";"0"
"3";"0000000036";"5"
"4";"9999999999";"7"
"5";"0000000028";"2"
"6";"0000000044";"0"
"99";"0000000036";"1"
"7";"0000000036";"n/a"
"7";"0000000036";" 8 "
"7";"0000000036";NULL
'''

USERS = '''"User-ID";"Location";"Age"
"1";"porto, norte, portugal";"34"
"2";"porto, piaui, brazil";NULL
"3";"köln, nrw, germany";"51"
"4";"oslo";NULL
"5";", , spain";"20"
"6";"lima, lima, peru";"44"
'''

BOOKS = '''"ISBN";"Book-Title";"Book-Author";"Year"
"000000001X";"Salt &amp; Stone";"Author A";"1999"
"0000000028";"Tides; a ""novel""";"Author A";"2001"
"0000000036";"The ""Long"" Road";"Author B";"1987"
"0000000044";"Unread";"Author C";"2003"
'''


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("dumps")
    for name, body in (("ratings.csv", RATINGS), ("users.csv", USERS), ("books.csv", BOOKS)):
        (d / name).write_bytes(body.encode("iso-8859-1"))
    raw = delimited.read_ratings_dump(spark, str(d / "ratings.csv"))
    return {
        "raw": raw,
        "ratings": usable_ratings(raw),
        "readers": delimited.read_readers_dump(spark, str(d / "users.csv")),
        "catalog": delimited.read_catalog_dump(spark, str(d / "books.csv")),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dump_parsing_keeps_quoted_fields_whole(dumps):
    books = {r["isbn"]: (r["title"], r["author"]) for r in dumps["catalog"].collect()}
    assert books["0000000028"] == ('Tides; a "novel"', "Author A")
    assert books["0000000036"] == ('The "Long" Road', "Author B")
    users = {r["user_id"]: r["location"] for r in dumps["readers"].collect()}
    assert users["3"] == "köln, nrw, germany"


def test_unusable_ratings_are_quarantined(dumps):
    reasons = sorted(r["reason"] for r in rejected_ratings(dumps["raw"]).collect())
    assert reasons == ["missing", "not_integer"]
    assert dumps["ratings"].count() + 2 == dumps["raw"].count()


def test_rating_kind_counts(dumps):
    assert rows(R.rating_kind_counts(dumps["ratings"])) == [(8, 4)]


def test_rating_histogram_numeric_order(dumps):
    got = [tuple(r) for r in R.rating_histogram(dumps["ratings"]).collect()]
    assert got == [(0, 4), (1, 1), (2, 2), (5, 1), (7, 1), (8, 1), (9, 1), (10, 1)]


def test_avg_rating_by_city(dumps):
    assert rows(R.avg_rating_by_city(dumps["ratings"], dumps["readers"])) == [
        ("", 2.0), ("köln", 5.0), ("oslo", 7.0), ("porto", 7.0)]


def test_rating_count_by_city_includes_implicit(dumps):
    assert rows(R.rating_count_by_city(dumps["ratings"], dumps["readers"])) == [
        ("", 1), ("köln", 4), ("lima", 1), ("oslo", 1), ("porto", 3)]


def test_rating_count_by_author_and_user(dumps):
    assert rows(R.rating_count_by_author(dumps["ratings"], dumps["catalog"])) == [("Author A", 3), ("Author B", 4)]
    assert rows(R.rating_count_by_user(dumps["ratings"])) == [
        ("1", 2), ("2", 1), ("3", 1), ("4", 1), ("5", 1), ("7", 1), ("99", 1)]


def test_top_city_counts_implicit_ratings(dumps):
    assert rows(R.top_city(dumps["ratings"], dumps["readers"])) == [("köln", 4)]
    assert [tuple(r) for r in R.top_cities(dumps["ratings"], dumps["readers"], 2).collect()] == [
        (1, "köln", 4), (2, "porto", 3)]


def test_city_summary_laws(dumps):
    summary = {r["city"]: r for r in R.city_rating_summary(dumps["ratings"], dumps["readers"]).collect()}
    assert summary["lima"]["avg_explicit"] is None
    for r in summary.values():
        assert r["n_all"] == r["n_explicit"] + r["n_implicit"]


def test_unmatched_keys(dumps):
    got = {r["kind"]: (r["n_rows"], r["n_keys"]) for r in
           R.unmatched_rating_keys(dumps["ratings"], dumps["readers"], dumps["catalog"]).collect()}
    assert got == {"unknown_reader": (2, 2), "unknown_book": (1, 1)}


def test_median_rating_by_city(dumps):
    got = rows(R.median_rating_by_city(dumps["ratings"], dumps["readers"]))
    assert got == [("", 1, 2), ("köln", 1, 5), ("oslo", 1, 7), ("porto", 3, 9)]


def test_header_is_skipped_once_not_by_content(spark, tmp_path):
    # A data line equal to the header must survive: only the first line is a header.
    path = os.path.join(tmp_path, "r.csv")
    with open(path, "wb") as fh:
        fh.write('"User-ID";"ISBN";"Book-Rating"\n"1";"a";"3"\n"User-ID";"ISBN";"Book-Rating"\n'.encode("iso-8859-1"))
    raw = delimited.read_ratings_dump(spark, path)
    assert raw.count() == 2
    assert usable_ratings(raw).count() == 1


def test_load_writes_clean_and_quarantine_tables(spark, dumps, tmp_path):
    from textrate.sources.tables import write_ratings_load

    raw = dumps["raw"].withColumn("rated_at", F.lit(None).cast("timestamp"))
    clean, quarantine = write_ratings_load(raw, str(tmp_path / "load"))
    assert clean.count() == 12 and quarantine.count() == 2
    assert sorted(r["reason"] for r in quarantine.collect()) == ["missing", "not_integer"]
    assert os.path.isdir(tmp_path / "load" / "status=quarantine")
