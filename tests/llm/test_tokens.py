"""BPE, packing and sharding: exact round trips and exact sizes."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from textrate.llm.bpe import ByteTokenizer, decode_ids, encode_texts
from textrate.llm.packing import pack_documents
from textrate.llm.queries import document_shards
from textrate.llm.sharding import communication_matrix, shuffle_into_shards

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@needs_vocabulary
def test_streamed_tokens_equal_the_tokenizers_library():
    with open(PATH, encoding="utf-8") as f:
        own = ByteTokenizer(f.read())
    other, rng = Tokenizer.from_file(PATH), random.Random(5)
    parts = [" ", "  ", "\n", "\t", "the", " The", "é", "日本", "12", "'s", "!", "$$$", "<|endoftext|>", " ", "🙂", "ab" * 700, "=" * 900]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts += ["".join(rng.choices("abcdefgh", k=6000)), "a" * 5000]
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.int32)
        assert ids.tolist() == other.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
        some = np.array(rng.choices(range(50257), k=5))  # bytes that are mostly no valid UTF-8
        assert own.decode(some) == other.decode(some.tolist(), skip_special_tokens=False)


@needs_vocabulary
def test_texts_survive_encoding_and_decoding(odd_docs, no_docs):
    coded = decode_ids(encode_texts(odd_docs, PATH), PATH)
    assert {r.doc_id: r.text for r in coded.collect()} == {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert encode_texts(no_docs, PATH).count() == 0


@needs_vocabulary
def test_packed_sequences_hold_every_token_once(odd_docs, no_docs):
    coder = Tokenizer.from_file(PATH)
    width, places, docs = 64, defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs.repartition(3), PATH, width=width, open_windows=2).collect():
        assert len(r.ids) == 4 * r.length > 0
        places[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= width
    for r in odd_docs.collect():
        want = [*coder.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert sum((ids for _, ids, _ in sorted(docs[r.doc_id])), []) == want
        assert {n for *_, n in docs[r.doc_id]} == {len(want)}
    assert pack_documents(no_docs, PATH).count() == 0


@needs_vocabulary
@pytest.mark.parametrize("text", ["a b" + " " * 3_000_000 + "c  d", "x" + "\n" * 3_000_000, "\t " * 1_500_000 + "<|endoftext|> y"])
def test_millions_of_blanks_in_a_row_are_packed(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = sorted(pack_documents(docs, PATH).select("start", "ids").collect())
    found = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
    assert found.tolist() == [*Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids, 0]


def test_matrix_has_the_right_margins():
    blocks = [0, 1, 17, 400, 3, 99]
    matrix = communication_matrix(blocks, 7, seed=3)
    assert matrix.sum(axis=1).tolist() == blocks
    assert set(matrix.sum(axis=0)) <= {520 // 7, 520 // 7 + 1}
    huge = communication_matrix([3_000_000_000, 5], 4, seed=1)
    assert huge.sum(axis=1).tolist() == [3_000_000_000, 5] and np.ptp(huge.sum(axis=0)) <= 1


def test_shards_are_even_complete_and_repeatable(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs).unionByName(odd_docs)  # repeated rows are rows of their own
    first, again = (sorted(map(repr, shuffle_into_shards(docs, 4, seed=s).collect())) for s in (1, 1))
    assert first == again
    rows = shuffle_into_shards(docs, 4, seed=1).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [8, 8, 8, 9]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert shuffle_into_shards(no_docs, 4).count() == 0


def test_shards_are_a_uniform_shuffle(spark):
    """Neighbouring rows part as often as chance says."""
    rows = shuffle_into_shards(spark.range(4000), 8, seed=2).collect()
    shard = {r.id: r.shard for r in rows}
    together = sum(shard[i] == shard[i + 1] for i in range(3999)) / 3999
    assert abs(together - 1 / 8) < 0.03


def test_whole_texts_reach_their_shards(spark, odd_docs, tmp_path):
    """Sizes and checksums are taken from the dealt texts, not carried along in their place."""
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_shards(spark, str(tmp_path))
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.collect()} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "crc32(" in plan[: plan.index("Window")] and "crc32(" not in plan[plan.index("Window") :]
