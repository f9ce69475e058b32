"""Byte-level BPE as a streaming transducer.

How far a text's continuation can reach back into its tokens follows from the
merge list alone (``sufficient_lookahead``).  A long stretch is therefore
encoded window by window: tokens that end before that reach are final and leave
at once, and encoding goes on at the last final boundary.  Decoding feeds the
tokens' bytes to an incremental UTF-8 decoder.  Neither holds more than a window.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from textrate.llm.common import id_and

#: How byte-level vocabularies split a text before merging; merges never cross these pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece always starts at a blank between two characters that are not white space.
_SAFE_CUT = re.compile(r"\S \S")
_BLOCK = 1 << 16
#: Pieces whose tokens a worker remembers.
CACHE = 400_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Bytes after a token's end that settle it for good, for ``merges`` (left, right, merged) in order of rank.

    Take two texts with a common beginning.  Their tokens first differ where
    the beginnings end.  The difference moves left only if a merge joins a
    common token to one that starts at the difference in one of the texts; the
    next such merge has a later rank, and its right part begins with the token
    just reached.  The longest chain of this kind bounds the reach.
    """
    begins: dict[int, int] = {merged: left for left, _, merged in merges}
    reach: dict[int, int] = {}
    for left, right, _ in merges:
        longest, token = 0, right
        while token is not None:
            longest = max(longest, reach.get(token, 0))
            token = begins.get(token)
        reach[left] = max(reach.get(left, 0), lengths[left] + longest)
    return max(reach.values(), default=0)


class ByteTokenizer:
    """Encoder and decoder for the vocabulary and merges of a ``tokenizers`` JSON document with byte-level BPE."""

    def __init__(self, document: str):
        spec = json.loads(document)
        ids, to_byte = spec["model"]["vocab"], byte_characters()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(to_byte[c] for c in token)
        for token, i in self.specials.items():
            self.tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(merges)))}
        self.merged = [merged for _, _, merged in merges]
        self.bytes = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        self.lookahead = sufficient_lookahead(merges, [len(t) for t in self.tokens])
        self.window = 2 * self.lookahead + max(map(len, self.tokens))
        self._known: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> list[int]:
        """Tokens of ``data`` as a whole: always join the pair of the lowest rank, the leftmost of equals."""
        ids = [self.bytes[b] for b in data]
        rank, never = self.ranks.get, len(self.merged)
        ranks = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i : i + 2] = (self.merged[best],)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
        return ids

    def _stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece; a long one passes through a window, from which only settled tokens leave."""
        at, seen, tokens = 0, b"", []
        while len(data) - at > self.window:
            settled = at + self.window - self.lookahead
            if (window := data[at : at + self.window]) != seen:  # long stretches often repeat one character
                seen, tokens = window, self._merge(window)
            for token in tokens:
                end = at + len(self.tokens[token])
                if end > settled:
                    break
                yield token
                at = end
        yield from self._merge(data[at:])

    def _blocks(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            cut = _SAFE_CUT.search(text, at + _BLOCK)
            end = cut.start() + 1 if cut else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str) -> bytes:
        """Token ids of a text as consecutive 32-bit integers; names of special tokens become those tokens."""
        parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text) if self.specials else [text]
        out, known = [], self._known
        pieces = regex.compile(PIECES)
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.int32(self.specials[part]).tobytes())
                continue
            for block in self._blocks(part):
                for piece in pieces.findall(block):
                    ids = known.get(piece)
                    if ids is None:
                        ids = np.fromiter(self._stream(piece.encode()), np.int32).tobytes()
                        if len(known) >= CACHE:
                            known.clear()
                        if len(piece) < 64:
                            known[piece] = ids
                    out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens; bytes that are no valid UTF-8 become U+FFFD."""
        machine, out, tokens = codecs.getincrementaldecoder("utf-8")("replace"), [], self.tokens
        for at in range(0, len(ids), _BLOCK):
            out.append(machine.decode(b"".join([tokens[i] for i in ids[at : at + _BLOCK].tolist()])))
        return "".join(out) + machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer_of(document: str) -> ByteTokenizer:
    """The tokenizer of a JSON document, kept by a worker from task to task."""
    return ByteTokenizer(document)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the JSON file at ``path``, which only Spark's driver needs to see, to all workers."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int), the tokens of every row's whole text.

    ``tokenizer`` is the path of the JSON file, read on Spark's driver only.  A
    null or empty text has an empty array.  Rows are independent: repeated ids
    stay separate rows, other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_of(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                found = [coder.encode(v.as_py() or "") for v in some.column(1)]
                ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, id_and(docs, "ids array<int>"))


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with a column ``text`` decoded from the arrays in ``ids``; null or empty arrays give empty texts."""
    shared = share_tokenizer(encoded.sparkSession, tokenizer)
    encoded = encoded.drop(text) if text in encoded.columns else encoded
    place = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_of(shared.value)
        for batch in batches:
            texts = [coder.decode(v.values.to_numpy(zero_copy_only=False) if v.is_valid else np.zeros(0, int)) for v in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(text, T.StringType())]))
