"""Stages of the corpus pipeline."""

from corpus_pipeline import keep_good_text, keep_known_languages, keep_one_of_each_group, pack

WORDS = [f"w{i}" for i in range(100)]


def test_one_row_of_each_group_stays(spark):
    copy, near, other = " ".join(WORDS), " ".join([*WORDS[:-1], "end"]), "a text of its own that nothing else is like"
    rows = [
        (5, near, "x"), (3, copy, "x"), (3, copy, "x"), (None, copy, "x"),  # one group, with a repeated row
        (5, other, "y"), (5, other, "y"),  # another text under an id that is surplus above
        (7, "", "z"), (7, "", "z"), (8, "", "z"), (None, None, "z"),  # no words: copies only under the same id
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, copy, "x"), (5, other, "y"), (7, "", "z"), (8, "", "z"), (None, None, "z")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_only_documents_in_a_known_language_stay(spark):
    english = "the house and the water with that this from have they were their people would go there"
    rows = [(i, f"{english} {i}", "en") for i in range(20)]
    rows += [(100, english, None), (100, english, None), (101, None, "en"), (102, "12 34", "en"), (103, "", None)]
    rows += [(104, "Tämä on suomenkielinen lause jota kukaan ei ole opettanut", None), (105, "это русский текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 100, 100]
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_only_good_texts_stay(spark, tmp_path):
    good, bad = "a calm and careful sentence about the garden", "$$$ buy buy now now $$$ click"
    rows = [(i, (good, bad)[i % 2] + f" {i}", "x") for i in range(300)] + [(7, bad, "y"), (8, good, "y"), (8, good, "y")]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = keep_good_text(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if good in r[1])


def test_remaining_documents_are_packed(spark):
    docs = spark.createDataFrame([(1, "some words", "x"), (1, "some words", "x"), (2, None, "x")], "doc_id long, text string, length string")
    assert sorted(r.doc_id for r in pack(spark, docs, "").collect()) == [1, 1, 2]
    assert pack(spark, docs.limit(0), "").count() == 0
