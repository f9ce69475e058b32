"""Packing of whole documents into as few sequences as possible.

Which sequences to build depends only on how many pieces there are of each
length, so it is decided once, for numbers that are bounded by the width.
First sets that provably dominate every alternative are fixed (Martello and
Toth's reduction): if a piece and one partner fill a sequence at least as well
as the piece and anything else that fits, some best solution has that pair.
What is left is packed by best fit, longest pieces first.  The pieces are then
numbered within their length and take the places that the plan has for them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from textrate.llm.bpe import share_tokenizer
from textrate.llm.common import materialize
from textrate.llm.word_bpe import word_encoder

#: Sequences of one make: how many, and (length, number) of the pieces in each.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def reachable_sums(lengths: list[int], width: int) -> int:
    """Bit ``i`` is set if ``i`` is a sum of ``lengths``, each used any number of times."""
    sums, mask = 1, (1 << (width + 1)) - 1
    for length in lengths:
        step = length
        while step <= width:
            sums |= sums << step & mask
            step *= 2
    return sums


def fix_dominating(counts: dict[int, int], width: int) -> list[Pattern]:
    """Take out of ``counts`` (pieces by length) all sets that dominate every alternative, and return them.

    A piece is fixed alone if nothing fits beside it.  It is fixed with the
    longest piece that fits if no sum of other pieces would fill the rest
    better: whatever stood beside it could take that piece's place elsewhere.
    """
    fixed: list[Pattern] = []
    while True:
        before = len(fixed)
        lengths = sorted(counts)
        sums = reachable_sums(lengths, width)
        for long in reversed(lengths):
            while n := counts.get(long, 0):
                room = width - long
                at = bisect_left(lengths, room + 1) - 1
                while at >= 0 and counts.get(lengths[at], 0) <= (lengths[at] == long):
                    at -= 1
                if at < 0:
                    fixed.append((n, ((long, 1),)))
                    del counts[long]
                    break
                best = lengths[at]
                if sums >> (best + 1) & ((1 << (room - best)) - 1):
                    break  # others may fill the room better
                n = n // 2 if best == long else min(n, counts[best])
                fixed.append((n, ((long, 2),) if best == long else ((long, 1), (best, 1))))
                for length in (long, best):
                    counts[length] -= n
                    if not counts[length]:
                        del counts[length]
        if len(fixed) == before:
            return fixed


def best_fit(counts: dict[int, int], width: int) -> list[Pattern]:
    """Longest pieces first, each where it leaves the least room; equal sequences are handled together."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(n: int, room: int, items: tuple) -> None:
        if n:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append((n, items))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n, room, items = left, width, ()  # new ones, as many as are needed
            else:
                room = rooms[at]
                n, items = by_room[room].pop()
                if not by_room[room]:
                    del rooms[at]
            each = min(room // length, left)
            filled = min(n, left // each)
            put(filled, room - each * length, (*items, (length, each)))
            if items:
                put(n - filled, room, items)
            left -= filled * each
    return [pattern for held in by_room.values() for pattern in held]


class Places(NamedTuple):
    """Where the pieces of each length go: rows in order of ``first``, a length and a number of a piece of that length."""

    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by their length and their number among the pieces of that length."""
        keys = (lengths << 44) + numbers
        row = np.searchsorted(self.first, keys, "right") - 1
        nth = keys - self.first[row]
        return self.sequence[row] + nth // self.each[row], self.offset[row] + nth % self.each[row] * lengths


def plan_places(counts: dict[int, int], width: int) -> Places:
    """Places for ``counts`` pieces by length in as few sequences of ``width`` as are found."""
    counts = dict(counts)
    patterns = fix_dominating(counts, width)
    patterns += best_fit(counts, width)
    rows, used, sequence = [], defaultdict(int), 0
    for n, items in patterns:
        offset = 0
        for length, each in items:
            rows.append(((length << 44) + used[length], sequence, each, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_whole_documents(
    docs: DataFrame, tokenizer: str, width: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents with their places in as few sequences of at most ``width`` tokens as are found.

    A document is the tokens of its whole text (none for null) and ``end_id``.
    Only documents over ``width`` are cut, into pieces of ``width`` and a rest.
    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there, gapless from 0).  Rows with
    a repeated id are documents of their own, other columns are ignored, an
    empty table packs to nothing.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(width + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, some = [], batch.slice(at, 1000)
                for i, value in enumerate(some.column(1)):
                    ids = np.append(encode(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), width):
                        piece = ids[start : start + width]
                        rows.append((i, start // width, start, len(piece), piece.tobytes(), part, seen[len(piece)]))
                        seen[len(piece)] += 1
                own, *others = zip(*rows)
                columns = [some.column(0).take(pa.array(own)), *(pa.array(c) for c in others)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    schema = T.StructType([kind, *T.StructType.fromDDL("piece long, start long, length long, ids binary, part long, nth long")])
    pieces = materialize(docs.mapInArrow(cut, schema), "pieces")
    # Pieces are numbered within their length: those of earlier partitions first.
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most width rows
    places = docs.sparkSession.sparkContext.broadcast(plan_places(counts, width))  # bounded by the width too

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(i).to_numpy() for i in (3, 5))
            sequence, offset = places.value.find(lengths, numbers)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    numbered = pieces.join(held.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("number")
    )
    schema = T.StructType([kind, *T.StructType.fromDDL("piece long, start long, length long, ids binary, sequence_id long, offset long")])
    return numbered.mapInArrow(place, schema)
