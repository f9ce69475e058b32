"""Uniform shuffle of a table into shards of exact size.

The rows lie in source blocks.  A random matrix with the right margins says
how many rows of each block go to each shard; it is drawn from the
multivariate hypergeometric law, so it is distributed as if all rows had been
permuted at once.  Each block then permutes its rows locally and deals them out
by its row of the matrix, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

#: Rows that one local permutation should hold on average.
BLOCK_ROWS = 100_000


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Counts of rows by block and shard: rows add up to ``blocks``, columns differ by one at most.

    Which shards get the odd rows is random too.
    """
    rng = np.random.default_rng(seed)
    total = int(sum(blocks))
    room = np.full(shards, total // shards, np.int64)
    room[rng.permutation(shards)[: total % shards]] += 1
    matrix = np.zeros((len(blocks), shards), np.int64)
    for i, n in enumerate(blocks):
        matrix[i] = _draw(rng, room, int(n))
        room -= matrix[i]
    return matrix


def _draw(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """Rows of one block per shard: a multivariate hypergeometric draw without replacement from ``room``."""
    left, out = int(room.sum()), np.zeros(len(room), np.int64)
    for j, r in enumerate(map(int, room)):
        left -= r
        # numpy's generator takes populations below a billion; larger ones follow the normal limit within the margins.
        if r + left < 1_000_000_000:
            out[j] = rng.hypergeometric(r, left, n) if n and r else 0
        else:
            share, total = r / (r + left), r + left
            sd = np.sqrt(n * share * (1 - share) * (total - n) / max(1, total - 1))
            out[j] = min(r, n, max(0, n - left, round(rng.normal(n * share, sd))))
        n -= int(out[j])
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row of ``df``.

    Rows are told apart by their values: equal rows are dealt like others and
    may land anywhere, nulls and empty texts are values like others, an empty
    table gives an empty result.  Columns of ``df`` named ``shard`` or ``slot``
    are replaced.  Shard sizes differ by one row at most.

    Blocks, and the parts in which shards are permuted, are ranges of seeded
    hashes, so that a task run again deals the same rows the same way.
    Only block sizes and the matrix reach Spark's driver: one number for every
    ``BLOCK_ROWS`` rows and shard.
    """
    df = df.drop("shard", "slot")
    names = [F.col(f"`{c}`") for c in df.columns]
    key = F.hash(*names).cast("long")  # tells rows apart beside the 64-bit hashes
    rows = df.select(
        F.struct(*names).alias("row"),
        F.xxhash64(F.lit(f"source-{seed}"), *names).alias("h1"),
        F.xxhash64(F.lit(f"target-{seed}"), *names).alias("h2"),
        key.alias("tie"),
    )
    total = df.count()
    n_blocks = max(256, -(-total // BLOCK_ROWS))
    block = F.pmod("h1", F.lit(n_blocks)).cast("int")
    sizes = {r[0]: r[1] for r in rows.groupBy(block.alias("block")).count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)], shards, seed)

    spark = df.sparkSession
    ends = spark.createDataFrame(
        [(b, row.tolist()) for b, row in enumerate(np.cumsum(matrix, axis=1))], "block int, ends array<long>"
    )
    local = Window.partitionBy("block").orderBy("h1", "h2", "tie")
    dealt = (
        rows.withColumn("block", block)
        .withColumn("at", F.row_number().over(local))
        .join(ends, "block")
        .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("at"))).cast("int"))
        .drop("ends", "block", "at")
    )
    # The second permutation: a shard's rows in the order of another hash, by ranges of it.
    n_parts = max(16, -(-n_blocks // shards))
    width = (1 << 32) // n_parts + 1
    part = F.floor(F.shiftrightunsigned("h2", 32) / F.lit(width)).cast("int")
    dealt = dealt.withColumn("part", part)
    counts = sorted(dealt.groupBy("shard", "part").count().collect())
    before, offsets = dict.fromkeys(range(shards), 0), []
    for shard, p, n in counts:
        offsets.append((shard, p, before[shard]))
        before[shard] += n
    offset = spark.createDataFrame(offsets, "shard int, part int, before long")
    within = Window.partitionBy("shard", "part").orderBy("h2", "h1", "tie")
    return (
        dealt.withColumn("rank", F.row_number().over(within))
        .join(offset, ["shard", "part"])
        .select("row.*", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))
    )
