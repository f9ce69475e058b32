"""Whole-table jobs: each applies one operator to its table and returns one row per record.

All take ``(spark, data_dir)``; ``data_dir`` holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from textrate.llm.bpe import decode_ids, encode_texts
from textrate.llm.common import materialize
from textrate.llm.embeddings import embedding_components
from textrate.llm.language import identify_language, language_profiles
from textrate.llm.licenses import scan_licenses
from textrate.llm.merkle import folded, joined_digest, prove_rows, row_digest
from textrate.llm.ngram_join import ngram_components
from textrate.llm.packing import pack_documents
from textrate.llm.quality import score_quality, train_quality_model
from textrate.llm.sharding import shuffle_into_shards
from textrate.llm.warc import read_archives, write_archives
from textrate.llm.whitening import whiten_vectors
from textrate.llm.whole_packing import pack_whole_documents
from textrate.session import new_output_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names, the byte-level one if none is asked for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> F.Column:
    """Fold of a document by its id, for holding rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents (``held_out``) teaches nothing."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(_fold(4) != 2))
    found = identify_language(docs, profiles)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents that may teach; a fifth of all is held out."""
    return _table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it; a fifth of them (``held_out``) is kept from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, quality_labels(spark, data_dir))
    found = score_quality(docs, model)
    return found.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most, in uniformly random order."""
    dealt = shuffle_into_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), 16)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    tokenizer = tokenizer or default_tokenizer()
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece, its tokens as a checksum."""
    packed = pack_documents(_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in web archives, which are written to the shared folder and read back."""
    path = new_output_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^urn:record:(.*)$", 1).cast("long")
    return read_archives(spark, path).where("last").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with where the first and last phrase begin."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    words, labels = F.col("phrases.word"), F.col("phrases.label")
    joined = lambda c: F.array_join(F.sort_array(F.array_distinct(c)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices.score")), F.lit(0.0))).alias("score"),
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word runs, Jaccard similarity of 0.9 or more."""
    return ngram_components(_table(spark, data_dir, "documents"), words=3, threshold="0.9")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors (cosine of 0.9 or more); the smallest id of each is kept."""
    found = embedding_components(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy of the table in which a fifth of the texts are lower-cased.

    ``folded_root`` follows from the copy and the proof; ``verified`` says whether it is the manifest's root, which
    it is unless lower-casing changed the text.
    """
    docs = _table(spark, data_dir, "documents")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(_fold(5) == 0, digest(F.translate("text", capitals, capitals.lower())))
    # Digests are computed once and written; the texts are neither sorted nor shuffled.
    leaves = materialize(docs.select("doc_id", "source", digest(F.col("text")).alias("digest"), altered.alias("altered")), "digests")
    siblings = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    found = prove_rows(leaves, "source", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        joined_digest(F.array_join(siblings, "")).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened coordinates of every embedding vector, a row for each."""
    found = whiten_vectors(_table(spark, data_dir, "embeddings"), 16)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def whole_packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed whole into as few sequences of 4096 tokens as possible; a piece's tokens as a checksum."""
    packed = pack_whole_documents(_table(spark, data_dir, "documents"), tokenizer or default_tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
