"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric.  Unrelated documents all lie at a distance near 1
from each other and from any pivot, where triangle inequalities separate
nothing, so the join first finds regions that can hold links at all, and only
then works with distances:

1. The universe of n-grams is split into parts by hash.  A pair within the
   threshold differs in too few n-grams to differ in all parts, so it has the
   same n-grams in one of them.  All documents that agree in a part form a
   region around a pivot, the smallest id among them.
2. A region's documents are assigned to the nearest of a few pivots (Voronoi
   cells).  A document also goes to every cell whose pivot is less than two
   thresholds farther off than its own: by the triangle inequality, a partner
   beyond that window is out of reach.  Cells are split again until they are
   small or no longer shrink, then joined pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textrate.llm.common import connected_components, materialize, smallest_of_group
from textrate.llm.words import SPACES, hash_words, kinds, mix, text_slices

#: Most documents of one region that a task joins; larger regions are dealt to tasks as pairs of blocks.
REGION_DOCS = 4096
#: Cells of so many documents are joined pair by pair.
CELL_DOCS = 512
#: Pivots that split a cell.
PIVOTS = 8
#: Documents whose parts meet in one bucket, on average.
BUCKET_DOCS = 2000

_KINDS = kinds(SPACES)


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one has none."""
    for _, data, offsets in text_slices(texts):
        hashes, first = hash_words(data, offsets, _KINDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            words, n = hashes[a:b], min(size, b - a)
            if not n:
                yield words
                continue
            runs = np.full(b - a - n + 1, n, np.uint64)
            for k in range(n):
                runs = mix(runs + words[k : len(words) - n + k + 1])
            yield np.unique(runs)


class Parts:
    """How sets of similar size are split so that similar ones agree in a part."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * 3 // 2))

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Keys of the parts by which a set meets all sets that reach the threshold with it.

        Two such sets differ in at most ``apart`` n-grams, so all but as many of
        their filled parts agree.  Of its parts each set may therefore leave out
        as many as are sure to agree, less one; it leaves out those with the
        fewest n-grams, which say least.
        """
        n = len(grams)
        apart = int(n * (1 - self.threshold) / self.threshold)
        own = int(np.searchsorted(self.bounds, n, "right"))
        largest = int(np.searchsorted(self.bounds, int(n / self.threshold), "right"))
        out = []
        for size_class in range(own, largest + 1):
            most = int(2 * self.bounds[size_class] * (1 - self.threshold) / (1 + self.threshold))
            n_parts = most + most // 3 + 3
            part = (mix(grams + np.uint64(size_class)) % np.uint64(n_parts)).astype(np.int64)
            count = np.bincount(part, minlength=n_parts)
            order = np.argsort(part, kind="stable")
            filled = np.flatnonzero(count)
            sums = np.add.reduceat(mix(grams[order]), np.cumsum(count)[filled] - count[filled])
            names = mix(sums + mix(np.uint64(size_class << 40) + filled.astype(np.uint64)))
            if len(filled) <= apart:
                # All filled parts may differ, and then a partner's are as few.  Such sets also meet by single n-grams:
                # in any common order, the first ones of both hold a common one (``grams`` are sorted).
                names = np.append(names, mix(grams[: n - ceil(n * self.threshold) + 1] ^ mix(np.array([size_class], np.uint64))))
            else:
                names = names[np.lexsort((names, -count[filled]))[: apart + 1]]
            out.append(names)
        return np.concatenate(out)


def link_within(ids: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> list[tuple]:
    """Edges that connect exactly what the links among ``sets`` connect, at most one per document."""
    parent = np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    limit = float(1 - threshold)
    cells = [np.arange(len(ids))]
    sizes = np.array([len(s) for s in sets])
    while cells:
        cell = cells.pop()
        if len(cell) > CELL_DOCS:
            pivots = cell[np.linspace(0, len(cell) - 1, PIVOTS).astype(int)]
            far = np.stack([_distances(sets[p], [sets[i] for i in cell]) for p in pivots], axis=1)
            inside = far <= far.min(axis=1, keepdims=True) + 2 * limit + 1e-9
            if inside.sum(axis=0).max() < 0.7 * len(cell):
                cells += [cell[inside[:, k]] for k in range(PIVOTS) if inside[:, k].sum() > 1]
                continue
        for i, j in _pairs(cell, sets, sizes, threshold):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = [root(i) for i in range(len(ids))]
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(roots) if i != r]


def _distances(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    at = np.minimum(np.searchsorted(pivot, values), len(pivot) - 1)
    common = np.add.reduceat((pivot[at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
    return 1 - common / (len(pivot) + sizes - common)


def _pairs(cell: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, threshold: Fraction) -> Iterator[tuple]:
    """Links among the documents of a cell, by counting the n-grams that each pair has in common."""
    own = sizes[cell]
    owner = np.repeat(np.arange(len(cell)), own)
    values = np.concatenate([sets[i] for i in cell])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.append(starts, len(values)))
    common = np.zeros((len(cell), len(cell)), np.float32)
    # N-grams of few documents are counted pair by pair, frequent ones as products of 0/1 matrices.
    for n in range(2, 17):
        some = starts[counts == n]
        docs = owner[some[:, None] + np.arange(n)] if len(some) else np.zeros((0, n), int)
        for i in range(n):
            for j in range(i + 1, n):
                np.add.at(common, (docs[:, i], docs[:, j]), 1)
    frequent = np.flatnonzero(counts > 16)
    for at in range(0, len(frequent), 2048):
        some = frequent[at : at + 2048]
        held = np.zeros((len(some), len(cell)), np.float32)
        for k, f in enumerate(some):
            held[k, owner[starts[f] : starts[f] + counts[f]]] = 1
        common += np.triu(held.T @ held, 1)
    i, j = np.nonzero(common)
    shared = common[i, j].astype(np.int64)
    union = own[i] + own[j] - shared
    linked = shared * threshold.denominator >= union * threshold.numerator
    return zip(cell[i[linked]].tolist(), cell[j[linked]].tolist())


def _regions(parts: DataFrame, n_buckets: int) -> DataFrame:
    """``doc`` and ``pivot`` for every document that shares a part with another one; pivots belong to themselves too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = [np.frombuffer(k, np.uint64) for k in batch.column(1).to_pylist()]
            owner = np.repeat(ids, [len(k) for k in keys])
            keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            pieces = list(zip(starts.tolist(), [*starts.tolist()[1:], len(order)]))
            keys, owner = keys[order], owner[order]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found, pa.int64()),
                    pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()),
                    pa.array([owner[a:b].tobytes() for a, b in pieces], pa.binary()),
                ],
                ["bucket", "keys", "docs"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            keys = np.frombuffer(b"".join(r[1] for r in group), np.uint64)
            docs = np.frombuffer(b"".join(r[2] for r in group), np.int64)
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            new = np.concatenate(([True], keys[1:] != keys[:-1]))
            starts = np.flatnonzero(new)
            size = np.diff(np.append(starts, len(keys)))
            shared = np.repeat(size > 1, size)
            pairs = np.unique(np.stack((docs[shared], np.repeat(docs[starts], size)[shared])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["doc", "pivot"])

    dealt = parts.mapInArrow(deal, "bucket long, keys binary, docs binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "doc long, pivot long").distinct()


def ngram_components(
    docs: DataFrame, words: int = 5, threshold: str | float = "0.8", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    runs is ``threshold`` or more, A to Z counting as lower case;
    ``component_id`` is the smallest id reachable by links, itself included.
    Every link between different texts is found: sets are compared whole, as
    64-bit hashes.  Texts that are null, empty or all white space have no
    n-grams and link with nothing; nor do rows without an id, whose
    ``component_id`` is null.  Rows that share an id (integers only) are
    one document if their texts are equal; of unequal texts each one's links
    count for the id.  Other columns are ignored.
    """
    limit = Fraction(str(threshold))
    parts = Parts(limit)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys = [], [], []
            for grams in shingles(batch.column(1), words):
                counts.append(len(grams))
                sums = [int(np.add.reduce(mix(grams ^ np.uint64(s)))) for s in (1, 2)] if len(grams) else None
                prints.append(sums and b"".join(s.to_bytes(8, "little") for s in sums))
                keys.append(parts.keys(grams).tobytes() if len(grams) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.binary())],
                ["doc_id", "n", "print", "keys"],
            )

    seen = materialize(docs.mapInArrow(split, "doc_id long, n long, print binary, keys binary"), "parts")
    able = seen.where("n > 0 and doc_id is not null")
    # Equal sets are one point of the space: the smallest id stands for all of them.
    same = materialize(
        smallest_of_group(able.select(F.col("print").alias("u"), F.col("doc_id").alias("v"))).select(
            F.col("v").alias("doc"), F.col("m").alias("first")
        ),
        "copies",
    )
    # One row per set: the id that stands for it is the only one whose parts are dealt.
    lone = able.join(same.where("doc <> first").select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_anti")
    n_buckets = max(64, seen.count() // BUCKET_DOCS)
    regions = materialize(_regions(lone.select("doc_id", "keys"), n_buckets), "regions")

    # Large regions become pairs of blocks; a block meets every other one in a task of its own.
    large = regions.groupBy("pivot").count().where(F.col("count") > REGION_DOCS)
    large = large.select("pivot", F.ceil(F.col("count") / REGION_DOCS * 2).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pair = lambda other: F.struct("pivot", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
    cells = F.when(F.col("blocks").isNull(), F.array(F.struct("pivot", F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1), pair)
    )
    # At most one row for every REGION_DOCS documents is broadcast.
    placed = regions.join(F.broadcast(large), "pivot", "left").select("doc", F.explode(cells).alias("cell"))
    placed = placed.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set("cell").alias("cells"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                rows = [
                    (c["pivot"], c["i"], c["j"], doc, grams.tobytes())
                    for doc, cells, grams in zip(some.column(0).to_pylist(), some.column(2).to_pylist(), shingles(some.column(1), words))
                    for c in cells
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["pivot", "i", "j", "doc", "grams"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            group = sorted(group, key=lambda r: r[3])
            found += link_within(np.array([r[3] for r in group]), [np.frombuffer(r[4], np.uint64) for r in group], limit)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"]
        )

    # The list of candidates grows with the corpus, so it is never broadcast, whatever its size today.
    sets = docs.join(placed.hint("merge"), "doc_id").select("doc_id", "text", "cells").mapInArrow(
        gather, "pivot long, i long, j long, doc long, grams binary"
    )
    links = sets.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j").mapInArrow(join, "a long, b long")
    edges = links.unionByName(same.select(F.col("doc").alias("a"), F.col("first").alias("b")))
    found = connected_components(edges)
    return seen.join(found, seen["doc_id"] == found["id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
