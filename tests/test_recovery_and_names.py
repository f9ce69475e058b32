"""What a crash leaves behind, odd file names, and small hand-made reports."""

import datetime as dt

from textrate.functions.ratings import parsed_rating
from textrate.operators.ratings import reader_retention
from textrate.sources.corpus import read_file_corpus_files, read_line_corpus_files
from textrate.streaming.common import SNAPSHOT_DIR, compact, current_state, write_batch

COUNTS = "user_id string, n bigint"


def test_unfinished_snapshots_are_passed_over(spark, tmp_path):
    out = str(tmp_path / "counts")
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], COUNTS), out, 0)
    write_batch(spark.createDataFrame([("b", 2), ("c", 5)], COUNTS), out, 1)
    want = {("a", 1), ("b", 2), ("c", 5)}
    state = lambda: {tuple(r[c] for c in ("user_id", "n")) for r in current_state(spark, out, ["user_id"], COUNTS, "latest").collect()}
    # Two runs that broke off: one wrote part of the keys, one nothing.
    part = tmp_path / "counts" / SNAPSHOT_DIR / "upto=1" / "run=broken"
    spark.createDataFrame([("a", 1)], COUNTS).write.parquet(str(part))
    (part / "_SUCCESS").unlink()
    (tmp_path / "counts" / SNAPSHOT_DIR / "upto=1" / "run=empty").mkdir()
    assert state() == want
    assert compact(spark, out, ["user_id"], COUNTS, "latest") == 1
    assert state() == want
    write_batch(spark.createDataFrame([("a", 7)], COUNTS), out, 2)
    assert state() == (want - {("a", 1)}) | {("a", 7)}


def test_file_names_come_back_unchanged(spark, tmp_path):
    names = ["a b.txt", "c+d.txt", "e%20f.txt", "é.txt"]
    for top in ("pos", "neg", "reviews/train/pos"):
        (tmp_path / top).mkdir(parents=True)
    for name in names:
        (tmp_path / "pos" / name).write_text("good")
        (tmp_path / "neg" / name).write_text("")
        (tmp_path / "reviews/train/pos" / name).write_text("one\ntwo\n")
    files = sorted((r.doc_id, r.text) for r in read_file_corpus_files(spark, str(tmp_path)).collect())
    assert files == sorted([(f"pos/{n}", "good") for n in names] + [(f"neg/{n}", "") for n in names])
    lines = sorted((r.file_path, r.line_index) for r in read_line_corpus_files(spark, str(tmp_path)).collect())
    assert lines == sorted((f"reviews/train/pos/{n}", i) for n in names for i in (0, 1))


def test_a_line_break_makes_a_rating_unusable(spark):
    rows = spark.createDataFrame([("8\n",), (" 8 ",), ("8",)], "rating string")
    assert [r[0] for r in rows.select(parsed_rating()).collect()] == [None, 8, 8]


def test_reader_retention_counts_any_later_month(spark):
    at = lambda month, day=1: dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)
    rows = [("a", at(1)), ("a", at(1, 9)), ("a", at(3)), ("b", at(1)), ("c", at(2)), ("c", at(3)), ("d", None)]
    found = reader_retention(spark.createDataFrame(rows, "user_id string, rated_at timestamp")).collect()
    assert {(r.month.month, r.n_readers, r.n_returning) for r in found} == {(1, 2, 1), (2, 1, 1), (3, 2, 0)}
