"""Packing of tokenized documents into training sequences of fixed width.

Each partition keeps a fixed number of open windows.  A piece goes where it
leaves the least room; if it fits nowhere, the fullest window is closed.  What
is still open at the end of all partitions is merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from textrate.llm.bpe import PIECES, share_tokenizer, tokenizer_of
from textrate.llm.common import id_and, materialize

#: Partitions whose open windows are merged with each other.
MERGED_PARTITIONS = 64
#: A piece is cut to fill a window that is about to close only if it fills at least so many places.
LEAST_CUT = 32


@lru_cache(maxsize=2)
def _encoder(document: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text, for the tokenizer of a JSON document."""
    own = tokenizer_of(document)
    special = set(own.specials.values())
    ranks = {token: i for i, token in enumerate(own.tokens) if i not in special}
    fast = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=own.specials)

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(fast.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # about a million blanks in a row are too many for its regular expression
            return np.frombuffer(own.encode(text), "<u4")

    return encode


class OpenWindows:
    """The open windows of one partition: pieces with their window's number and offset, handed out as windows close."""

    def __init__(self, width: int, most: int):
        self.width, self.most = width, most
        self.fill: dict[int, int] = {}
        self.held: dict[int, list[tuple]] = {}
        self.number = 0

    def _open(self) -> int:
        self.number += 1
        self.fill[self.number], self.held[self.number] = 0, []
        return self.number

    def _put(self, window: int, doc: tuple, start: int, ids: np.ndarray) -> None:
        self.held[window].append((*doc, start, ids, window, self.fill[window]))
        self.fill[window] += len(ids)

    def _close(self, window: int) -> list[tuple]:
        del self.fill[window]
        return self.held.pop(window)

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document's tokens; yield the pieces of every window that this closes."""
        start = 0
        while start < len(ids):
            left = len(ids) - start
            fits = [(self.width - n, w) for w, n in self.fill.items() if n + left <= self.width]
            if left >= self.width or not fits and len(self.fill) < self.most:
                window = self._open()
            elif fits:
                window = min(fits)[1]
            else:
                window = max(self.fill, key=self.fill.get)
                if self.width - self.fill[window] < LEAST_CUT:
                    yield from self._close(window)
                    continue
            end = start + min(left, self.width - self.fill[window])
            self._put(window, doc, start, ids[start:end])
            start = end
            if self.fill[window] == self.width:
                yield from self._close(window)

    def rest(self) -> Iterator[tuple]:
        for window in list(self.fill):
            yield from self._close(window)


def pack_documents(
    docs: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 0, open_windows: int = 32,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``width`` tokens.

    A document is the tokens of its whole text (none for null) and ``end_id``.
    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place there, gapless from 0).  Every token
    lies in exactly one piece; rows with a repeated id are packed as documents
    of their own, other columns are ignored, an empty table packs to nothing.
    Only the last sequence of every ``MERGED_PARTITIONS`` partitions, and
    gaps of under ``LEAST_CUT`` places, need padding.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "doc_tokens", "start", "length", "ids", "part", "window", "offset", "closed"]

    def table(rows: list[tuple], part: int, closed: bool, kind: pa.DataType) -> pa.RecordBatch:
        doc, total, start, ids, window, offset = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc, kind), pa.array(total, pa.int64()), pa.array(start, pa.int64()),
                pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([part] * len(rows), pa.int64()), pa.array(window, pa.int64()), pa.array(offset, pa.int64()),
                pa.array([closed] * len(rows)),
            ],
            names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = _encoder(shared.value), OpenWindows(width, open_windows)
        part, out, kind = TaskContext.get().partitionId(), [], pa.int64()
        for batch in batches:
            kind = batch.schema[0].type
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(value.as_py() or ""), np.uint32(end_id))
                out.extend(windows.add((i, len(ids)), ids))
                if len(out) >= 2_000:
                    yield table(out, part, True, kind)
                    out = []
        if out:
            yield table(out, part, True, kind)
        if rest := list(windows.rest()):
            yield table(rest, part, False, kind)

    schema = id_and(
        docs, "doc_tokens long, start long, length long, ids binary, part long, window long, offset long, closed boolean"
    )
    placed = materialize(docs.mapInArrow(run, schema), "packed")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    # Even numbers are closed windows, odd ones merged leftovers.
    number = F.shiftleft("part", 32) + F.col("window") * 2
    closed = placed.where("closed").withColumn("sequence_id", number)

    # Leftovers of a group of partitions lie end to end and are cut anew at every multiple of the width.
    group = F.floor(F.col("part") / MERGED_PARTITIONS)
    line = Window.partitionBy("group").orderBy("part", "window", "offset")
    laid = (
        placed.where("not closed")
        .withColumn("group", group)
        .withColumn("at", F.sum("length").over(line) - F.col("length"))
        .withColumn("n", F.explode(F.sequence(F.floor(F.col("at") / width), F.floor((F.col("at") + F.col("length") - 1) / width))))
        .withColumn("skip", F.greatest(F.lit(0), F.col("n") * width - F.col("at")))
        .withColumn("length", F.least(F.col("length"), (F.col("n") + 1) * width - F.col("at")) - F.col("skip"))
        .withColumn("ids", F.substring("ids", F.col("skip").cast("int") * 4 + 1, F.col("length").cast("int") * 4))
        .withColumn("start", F.col("start") + F.col("skip"))
        .withColumn("offset", F.col("at") + F.col("skip") - F.col("n") * width)
        .withColumn("sequence_id", F.shiftleft("group", 32) + F.col("n") * 2 + 1)
    )
    return closed.select(columns).unionByName(laid.select(columns))
