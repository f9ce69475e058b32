"""Exact near-duplicate join of embedding vectors by cosine similarity.

Vectors are scaled to length 1 and rotated at random, which spreads their
differences evenly, and then cut into blocks of coordinates.  A pair within the
threshold has a squared distance of at most ``2 - 2 * threshold``; so in one
block at least it keeps within that block's share of it.  Each block is joined
by range under its own share, and what any block finds is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textrate.llm.common import connected_components, materialize, smallest_of_group

#: Blocks into which the coordinates are cut.
BLOCKS = 4
#: Vectors of one tile; a task joins two tiles.
TILE = 8192


def rotation(width: int, seed: int = 0) -> np.ndarray:
    """A uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def candidates(a: np.ndarray, b: np.ndarray, budget: float, blocks: int = BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rotated vectors that keep within a block's share of the squared distance ``budget`` in any block.

    Shares are proportional to the blocks' numbers of coordinates.
    """
    found = []
    width = a.shape[1]
    for part in np.array_split(np.arange(width), min(blocks, width)):
        x, y = a[:, part], b[:, part]
        share = budget * len(part) / width + 1e-5  # single precision is for the search only
        # |x - y|^2 <= share, as one product: x.y - |x|^2 / 2 - |y|^2 / 2 >= -share / 2
        x = np.column_stack((x, -(x * x).sum(1) / 2, np.ones(len(x)))).astype(np.float32)
        y = np.column_stack((y, np.ones(len(y)), -(y * y).sum(1) / 2)).astype(np.float32)
        for at in range(0, len(x), 512):
            near = np.flatnonzero((x[at : at + 512] @ y.T).ravel() >= np.float32(-share / 2))
            found.append(near + at * len(y))
    return np.divmod(np.unique(np.concatenate(found)), len(b))


def embedding_components(
    vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding", seed: int = 0
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Rows link when the cosine of their vectors is ``threshold`` or more, in
    double precision; ``component_id`` is the smallest id (integers) reachable
    by links.  Vectors that are null, zero, of another length than most, or
    hold a null or non-finite number link with nothing.  Equal vectors link
    with each other and are compared once.  Other columns are ignored.  Tasks
    report link counts and connecting edges, never all pairs.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"))
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = rows.where(F.col("x").isNotNull() & ~bad & F.exists("x", lambda v: v != 0))
    widths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    usable = usable.where(F.size("x") == width)

    copies = materialize(smallest_of_group(usable.select(F.col("x").alias("u"), F.col("vec_id").alias("v"))), "vectors")
    copies = copies.select(F.col("u").alias("x"), F.col("v").alias("id"), F.col("m").alias("first"))
    sizes = copies.groupBy("first").agg(F.count("*").alias("copies"))
    points = copies.where("id = first").select("first", "x").distinct().join(sizes, "first")
    tiles = max(1, -(-copies.count() // TILE))
    tile = F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("long")
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")),
        lambda other: F.struct(F.least(F.col("tile"), other).alias("i"), F.greatest(F.col("tile"), other).alias("j")),
    )
    dealt = points.withColumn("tile", tile).select("first", "x", "copies", "tile", F.explode(pairs).alias("p"))
    dealt = dealt.select("p.i", "p.j", "tile", "first", "copies", "x")
    turn = rotation(width, seed)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for b in batches:
                x = b.column(5).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                yield from zip(*(c.to_pylist() for c in b.columns[:5]), x)

        for (i, j), group in groupby(rows(), key=lambda r: r[:2]):
            group = list(group)
            ids = np.array([r[3] for r in group])
            copies = np.array([r[4] for r in group])
            x = np.stack([r[5] for r in group])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            left = np.array([r[2] == i for r in group])
            a, b = np.flatnonzero(left), np.flatnonzero(~left) if i != j else np.flatnonzero(left)
            turned = x @ turn
            links = np.zeros(len(ids), np.int64)
            parent = np.arange(len(ids))
            for at in range(0, len(a), 1024):
                p, q = candidates(turned[a[at : at + 1024]], turned[b], 2 - 2 * threshold) if len(b) else (a[:0], a[:0])
                p, q = a[at + p], b[q]
                if i == j:
                    p, q = p[p < q], q[p < q]
                for k in range(0, len(p), 1 << 16):
                    u, v = p[k : k + (1 << 16)], q[k : k + (1 << 16)]
                    sure = np.einsum("ij,ij->i", x[u], x[v]) >= threshold
                    u, v = u[sure], v[sure]
                    links += np.bincount(u, copies[v], len(ids)).astype(np.int64)
                    links += np.bincount(v, copies[u], len(ids)).astype(np.int64)
                    _unite(parent, u, v)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[parent[linked]])], ["id", "links", "other"]
            )

    found = materialize(
        dealt.repartition("i", "j").sortWithinPartitions("i", "j").mapInArrow(join, "id long, links long, other long"), "links"
    )
    edges = found.select(F.col("id").alias("a"), F.col("other").alias("b"))
    same = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    component = connected_components(edges.unionByName(same)).withColumnRenamed("id", "vec_id")
    links = sizes.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
    links = links.select("first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    counted = copies.select(F.col("id").alias("vec_id"), "first").distinct().join(links, "first").drop("first")
    return (
        rows.select("vec_id")
        .join(counted.groupBy("vec_id").agg(F.max("n_links").alias("n_links")), "vec_id", "left")
        .join(component, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def _unite(parent: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give linked points the same, smallest root: every point takes its neighbours' least root until none changes."""
    while True:
        low = np.minimum(parent[u], parent[v])
        before = parent.copy()
        np.minimum.at(parent, parent[u], low)
        np.minimum.at(parent, parent[v], low)
        while not np.array_equal(parent, parent[parent]):
            parent[:] = parent[parent]
        if np.array_equal(parent, before):
            return
