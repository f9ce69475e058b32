"""Helpers shared by the corpus operators: intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from textrate.session import new_output_dir

#: Keys over which the rows of one hot key are spread.
SALTS = 64


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: a lost executor costs no earlier stage again, and later
    readers all see the same rows even where the plan above was not
    deterministic.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and(ids: DataFrame, fields: str) -> T.StructType:
    """Schema of a result: the first column of ``ids`` as ``doc_id``, then ``fields`` in DDL."""
    return T.StructType([T.StructField("doc_id", ids.schema[0].dataType), *T.StructType.fromDDL(fields)])


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that occurs in ``edges`` (columns ``a``, ``b``; longs).

    Alternates two contractions until nothing changes.  Large star: every node
    links its larger neighbours to its smallest one.  Small star: every node
    links its smaller neighbours and itself to the smallest.  Both keep what is
    connected, never add edges and shrink the diameter geometrically.  Returns
    ``id`` and ``component``; ids without an edge to another id are absent.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    signature = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest_of_group(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = smallest_of_group(large)
        linked = small.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("x"))
        edges = materialize(
            linked.select(F.col("x.v").alias("u"), F.col("x.m").alias("v")).where("u <> v").distinct(), "edges"
        )
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == signature:  # stars only: nothing moves any more
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
        signature = now


def smallest_of_group(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of each ``u``, to every row of ``edges``.

    The rows of a hot ``u`` are spread over ``SALTS`` keys, so no task holds them all.
    """
    edges = edges.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS)))
    partial = edges.groupBy("u", "salt").agg(F.min("v").alias("v"))
    least = partial.select("u", "salt", F.min("v").over(Window.partitionBy("u")).alias("m"))
    return edges.join(least, ["u", "salt"])
