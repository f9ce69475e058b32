"""Language, quality, licenses, fingerprints and archives on small made-up texts."""

import base64
import hashlib
import random
import re

import numpy as np

from textrate.llm.language import identify_language, language_profiles
from textrate.llm.licenses import scan_licenses
from textrate.llm.quality import score_quality, train_quality_model
from textrate.llm.spotsigs import fingerprint, likeness, spot_signatures
from textrate.llm.warc import CHUNK, read_archives, write_archives
from textrate.llm.words import SPACES, hash_words, kinds, text_slices

import pyarrow as pa
from pyspark.sql import functions as F

WORDS = {
    "en": "the house and water with that this from have they were their people would".split(),
    "de": "das haus und wasser mit dass diese von haben sie waren ihre leute würden".split(),
    "fr": "la maison et eau avec que cette depuis avoir ils étaient leurs gens voudraient".split(),
}


def texts(seed, n):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=25)), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=n))]


def test_words_equal_a_regular_expression():
    rng = random.Random(0)
    found = ["".join(rng.choices(["a", "B", "é", " ", "\n", "\x00", "日", "-"], k=rng.randrange(9))) for _ in range(500)] + [None]
    names = {}
    for at, data, offsets in text_slices(pa.array(found), size=40):
        words = hash_words(data, offsets, kinds(SPACES))
        for i in range(len(offsets) - 1):
            own = re.findall(r"[^\x20\x09-\x0D]+", (found[at + i] or "").replace("B", "b"))
            hashes = words.hashes[words.first[i] : words.first[i + 1]].tolist()
            assert len(own) == len(hashes)
            assert all(names.setdefault(w, h) == h for w, h in zip(own, hashes))
    assert len(set(names.values())) == len(names)


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    schema = "doc_id long, text string, lang string"
    profiles = language_profiles(spark.createDataFrame([*texts(1, 60), (99, None, "en"), (98, "xyz", None)], schema))
    held_out = spark.createDataFrame(texts(2, 60), schema)
    found = identify_language(held_out, profiles).join(held_out, "doc_id").collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd_docs, profiles).collect()}
    assert [odd[i] for i in (1, 2, 3, 10)] == [("und", 0.0)] * 4
    assert odd[4] == odd[5] == odd[6] and len(odd) == 11
    assert {r.lang_pred for r in identify_language(odd_docs, language_profiles(no_docs.withColumn("lang", F.lit("en")))).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, odd_docs, no_docs):
    def rows(seed):
        rng = random.Random(seed)
        return [(i, " ".join(w + rng.choice(["$$$", "###"]) * (i % 2) for w in t.split()), 1 - i % 2) for i, t, _ in texts(seed, 400)]

    schema = "doc_id long, text string, label int"
    labelled = spark.createDataFrame([*rows(3), (999, None, 1), (998, "x", None)], schema)
    model = train_quality_model(labelled, labelled)
    held_out = spark.createDataFrame(rows(4), schema)
    found = score_quality(held_out, model).join(held_out, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    odd = {r.doc_id: r.score for r in score_quality(odd_docs, model).collect()}
    assert len(odd) == 11 and all(0 <= s <= 1 for s in odd.values()) and odd[1] == odd[2] == odd[3]
    assert score_quality(no_docs, train_quality_model(no_docs, no_docs.withColumn("label", F.lit(1)))).count() == 0


def test_equal_texts_score_equally_among_any_neighbours(spark):
    """The same texts, short and long, alone and in batches with others before and after them."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    own = [" ".join(rng.choices(words, k=k)) for k in (1, 7, 500, 40_000)]
    labelled = spark.createDataFrame([(i, " ".join(rng.choices(words, k=30)), i % 2) for i in range(200)], "doc_id long, text string, label int")
    model = train_quality_model(labelled, labelled)
    scores = {t: set() for t in own}
    for n in range(6):
        rows = [(" ".join(rng.choices(words, k=rng.randrange(300))), 0) for _ in range(5 * n)] + [(t, 1) for t in own] * (n + 1)
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "text string, mine int").coalesce(1)
        for r in score_quality(docs.selectExpr("named_struct('text', text, 'mine', mine) AS doc_id", "text"), model).collect():
            if r.doc_id.mine:
                scores[r.doc_id.text].add(r.score)
    assert all(len(found) == 1 for found in scores.values())


def test_quality_labels_without_a_document_teach_nothing(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, 1) for i in range(20)), *((i, 0) for i in range(100, 200))], "doc_id long, label int")
    scores = [r.score for r in score_quality(docs, train_quality_model(docs, labels, rows=10)).collect()]
    assert len(scores) == 20 and min(scores) > 0.9  # all labels that count are 1


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    filler = "word " * 300
    docs = spark.createDataFrame(
        [
            (1, filler + "Released under the MIT License. " + filler + "under the mit licenses"),
            (2, "Licensed under the\nApache License, Version 2.0"),
            (3, filler + "This work is licensed, under the GNU General Public License (version 3)."),
            (4, "the general public license of words"),
            (5, "UNDER THE MIT LICENSE under the mit license"),
        ],
        "doc_id long, text string",
    )
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [(p.label, p.word) for p in found[1].phrases] == [("mit", 301)]
    assert {n.label for n in found[2].notices} == {"apache-2"} == {p.label for p in found[2].phrases}
    assert {n.label for n in found[3].notices} == {"gpl-3"} and not found[3].phrases
    assert not found[4].phrases and not found[4].notices
    assert [p.word for p in found[5].phrases] == [0, 4] and found[5].n_words == 8
    odd = {r.doc_id: r.n_words for r in scan_licenses(odd_docs).collect()}
    assert [odd[i] for i in (1, 2, 3, 4, 9, 10, 11)] == [0, 0, 0, 1, 30_000, 2, 4]
    assert scan_licenses(no_docs).count() == 0


def test_a_notice_is_not_taken_for_that_of_a_similar_license(spark):
    lesser = "licensed under the GNU Lesser General Public License, version 3"
    full = "licensed under the GNU General Public License, version 3"
    texts = [lesser, full, f"One part is {lesser}, another is {full}.", f"{full} (version 2 does not apply)", "Licensed under CC BY-NC 4.0", f"{'word ' * 37}{lesser}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(docs).collect()}
    assert found == {0: {"lgpl"}, 1: {"gpl-3"}, 2: {"lgpl", "gpl-3"}, 3: {"gpl-3"}, 4: {"cc-by-nc"}, 5: {"lgpl"}}


def test_fingerprints_follow_the_prose(spark, odd_docs):
    text = "the quick fox ran over the lazy dog and a small cat was in the garden of an old friend"
    rows = spark.createDataFrame([(text, text.upper().replace(" ", ", "), "und das kleine haus am see mit dem boot", None)], "a string, b string, c string, d string")
    sigs = rows.select(*(spot_signatures(F.col(c)).alias(c) for c in "abcd"))
    near = lambda x, y, least=0.0: likeness(F.col(x), F.col(y), least)
    r = sigs.select(near("a", "b").alias("ab"), near("a", "c").alias("ac"), near("d", "d").alias("dd"), near("a", "d").alias("ad"), F.size("a").alias("n")).first()
    assert (r.ab, r.ac, r.dd, r.ad) == (1.0, 0.0, 1.0, 0.0) and r.n > 4
    prints = {r.doc_id: r.p for r in odd_docs.select("doc_id", fingerprint(spot_signatures(F.col("text"))).alias("p")).collect()}
    assert prints[1] == prints[2] == prints[3] == "" and prints[7] == prints[8] != "" and prints[4] == prints[6]


def test_archives_give_back_every_payload(spark, tmp_path):
    big = "".join(f"<p>{i}</p>\r\n" for i in range(60_000))
    pages = [(1, "http://a/ b", "x"), (2, None, "x"), (3, "u", None), (4, "u", ""), (5, "u", "é\n\nWARC/1.1\r\n\r\n"), (6, "u", big), (7, "u", "x")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    chunks = {}
    for r in sorted(read_archives(spark, str(tmp_path / "archives")).collect(), key=lambda r: r.chunk_no):
        chunks.setdefault(int(r.record_id.rsplit(":", 1)[1]), []).append(r)
    html = {i: (h or "").encode() for i, _, h in pages}
    assert chunks.keys() == html.keys() and len(chunks[6]) > 2
    for i, rows in chunks.items():
        assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True]
        assert rows[-1].payload_bytes == len(html[i])
        assert rows[-1].payload_digest == base64.b32encode(hashlib.sha1(html[i]).digest()).decode()
        if rows[0].record_type == "response":
            assert b"".join(bytes(r.chunk) for r in rows) == html[i]
    assert {i: r[0].refers_to for i, r in chunks.items() if r[0].record_type == "revisit"} == {
        1: "urn:record:7", 2: "urn:record:7", 3: "urn:record:4",
    }


def test_payloads_without_line_ends_come_in_chunks_of_fixed_size(spark, tmp_path):
    pages = [
        (1, "é" * (CHUNK + 5)), (2, "a" * 2 * CHUNK), (3, "\n" * (CHUNK + 1)), (4, "b" * (CHUNK - 1) + "\n" + "\r\n" * 9), (5, "c" * CHUNK),
        (6, "d" * (CHUNK - 1) + "\r\n0\r\n\r\n"), (7, "a" * 2 * CHUNK),
    ]
    # Extra columns, also under names that the archives use, change nothing.
    table = spark.createDataFrame([(*p, None, "x", 1) for p in pages], "page_id long, html string, url string, digest string, salt int")
    write_archives(table, str(tmp_path / "archives"))
    found = read_archives(spark, str(tmp_path / "archives"))
    assert found.where("record_type = 'revisit'").select("record_id", "refers_to", "payload_bytes").collect() == [("urn:record:2", "urn:record:7", 2 * CHUNK)]
    rows = sorted(found.where("record_type = 'response'").collect(), key=lambda r: (r.record_id, r.chunk_no))
    for i, html in pages:
        if i != 2:
            chunks = [bytes(r.chunk) for r in rows if r.record_id == f"urn:record:{i}"]
            assert b"".join(chunks) == html.encode() and {len(c) for c in chunks[:-1]} <= {CHUNK} and 0 < len(chunks[-1]) <= CHUNK
    # No line of an archive is much longer than a chunk.
    assert spark.read.text(str(tmp_path / "archives"), lineSep="\n").selectExpr("max(octet_length(value))").first()[0] <= CHUNK + 1


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
