"""Merkle manifest of a table: digests that prove which rows it holds.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of the tree above.  Every node carries the interval of leaf ranks that it
covers.  A node's parent is the one node of the next level whose interval
contains its own, and its siblings are what remains of the parent's interval
without its own; so proofs come from joins level by level, in which no task
sees more than ``FANOUT`` nodes of one parent at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from textrate.llm.common import materialize

#: Nodes under one parent.
FANOUT = 16

#: Digests beside a node under its parent, as joined text; one entry for each level, from the leaf up.
PATH = "array<struct<left: string, right: string>>"


def joined_digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts one after the other, in UTF-8."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: of each column ``-`` for null, else its length in UTF-8 bytes, a colon and its value."""
    texts = [c.cast("string") for c in columns]
    return joined_digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


class Trees(NamedTuple):
    """Trees over groups of rows.

    ``levels[k]`` holds the nodes that cover up to ``FANOUT ** (k + 1)``
    leaves: ``tree`` (numbers in order of the groups), ``size`` (the tree's
    leaves), the covered ranks from ``lo`` to before ``hi``, ``digest``, and
    ``children`` (``lo``, ``hi``, ``digest``; at the lowest level also the
    leaf's ``row``).  ``roots`` has one row per tree: ``tree``, ``digest``.
    """

    levels: list[DataFrame]
    roots: DataFrame


def _ranked(leaves: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Each row as ``row`` with ``tree``, ``size`` and ``lo``, its rank in its group; a large group is spread over many tasks."""
    by, keys = [f"row.{c}" for c in group], [f"row.{c}" for c in [*group, *order]]
    # Rows get ascending numbers, with the partition in the upper bits.  They are written, so the numbers stay.
    sorted_rows = leaves.select(F.struct("*").alias("row")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = materialize(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.select("row", "at", F.struct(F.shiftright("at", 33).alias("part"), *by).alias("span"))
    # A row for each group and each partition that holds some of it.
    spans = rows.groupBy("span").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    whole = Window.partitionBy(*[f"span.{c}" for c in group] or [F.lit(0)])
    spans = spans.select(
        F.col("span").alias("of"),
        F.min("begin").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
        (F.col("begin") - F.sum("n").over(whole.orderBy("span.part")) + F.col("n")).alias("shift"),
    )
    return rows.join(spans, F.col("span").eqNullSafe(F.col("of"))).select("tree", "size", (F.col("at") - F.col("shift")).alias("lo"), "row")


def build_trees(leaves: DataFrame, group: list[str], order: list[str], digest: str = "digest") -> Trees:
    """Trees over ``leaves``, one for each value of ``group``, whose leaves ascend by ``order`` and then ``digest``.

    While a tree has several nodes, every ``FANOUT`` consecutive ones are
    joined to one, the last run with as many as are left; a single leaf is its
    own root.  Nulls come first; rows that are equal throughout are leaves of
    their own.
    """
    nodes = _ranked(leaves, group, [*order, digest])
    child = F.struct("lo", (F.col("lo") + 1).alias("hi"), F.col(f"row.{digest}").alias("digest"), "row")
    levels, span = [], FANOUT
    while True:
        runs = nodes.groupBy("tree", "size", F.floor(F.col("lo") / span).alias("run")).agg(
            F.sort_array(F.collect_list(child)).alias("children")
        )
        alone = F.col("children")[0]["digest"]
        nodes = materialize(
            runs.select(
                "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.array_max("children.hi").alias("hi"),
                F.when(F.col("size") == 1, alone).otherwise(joined_digest(F.array_join("children.digest", ""))).alias("digest"),
                "children",
            ),
            "nodes",
        )
        levels.append(nodes)
        if nodes.where(F.col("size") > span).isEmpty():
            break
        nodes, child = nodes.where(F.col("size") > span), F.struct("lo", "hi", "digest")
        span *= FANOUT
    roots = [n.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).select("tree", "digest") for n in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return Trees(levels, out)


def _beside(children: Column, lo: Column, hi: Column) -> Column:
    """What a parent's interval holds besides the interval from ``lo`` to ``hi``, as an entry of a path."""
    text = lambda keep: F.array_join(F.transform(F.filter(children, keep), lambda c: c["digest"]), "")
    return F.struct(text(lambda c: c["hi"] <= lo).alias("left"), text(lambda c: c["lo"] >= hi).alias("right"))


def attach_paths(trees: Trees, above: DataFrame | None = None) -> DataFrame:
    """``tree``, ``path`` and ``row`` of every leaf; ``above`` (``tree``, ``path``) goes on from the roots."""
    parents, span = None, FANOUT ** len(trees.levels)
    for level in reversed(trees.levels):
        tops = level.where(F.col("size") <= span).withColumn("path", F.array().cast(PATH))
        if above is not None:
            tops = tops.drop("path").join(above, "tree")
        if parents is not None:
            # Nodes meet in buckets of the parents' level the parent whose interval contains theirs.
            bucket = lambda lo: F.floor(lo / (span * FANOUT))
            node, parent = level.where(F.col("size") > span).alias("node"), parents.alias("parent")
            lo, hi = F.col("node.lo"), F.col("node.hi")
            inside = (F.col("parent.lo") <= lo) & (hi <= F.col("parent.hi"))
            same = (F.col("node.tree") == F.col("parent.tree")) & (bucket(lo) == bucket(F.col("parent.lo")))
            path = F.concat(F.array(_beside(F.col("parent.children"), lo, hi)), "parent.path")
            tops = tops.unionByName(node.join(parent, same & inside).select("node.*", path.alias("path")))
        parents = tops
        span //= FANOUT
    leaves = parents.select("tree", "size", "children", "path", F.explode("children").alias("leaf"))
    own = F.array(_beside(F.col("children"), F.col("leaf.lo"), F.col("leaf.hi")))
    path = F.when(F.col("size") > 1, F.concat(own, "path")).otherwise(F.col("path"))
    return leaves.select("tree", path.alias("path"), "leaf.row")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its ancestors."""
    return F.aggregate(path, digest, lambda own, level: joined_digest(level["left"], own, level["right"]))


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """``rows`` with the roots that cover them and their proofs: ``subroot``, ``root`` and ``path``.

    ``rows`` should be narrow: they are sorted and kept beside the lowest
    nodes.  One tree is built for each value of ``group``, null included, and
    one over the roots of these trees in order of ``group`` (texts by their
    UTF-8 bytes).  An empty table gives no row.
    """
    trees = build_trees(rows, [group], [order], digest)
    top = build_trees(trees.roots, [], ["tree"])
    subroots = attach_paths(top).crossJoin(F.broadcast(top.roots.select(F.col("digest").alias("root"))))  # one root
    subroots = materialize(subroots.select("row.tree", "path", F.struct(F.col("row.digest").alias("subroot"), "root").alias("roots")), "subroots")
    found = attach_paths(trees, subroots.select("tree", "path")).join(subroots.select("tree", "roots"), "tree")
    return found.select("row.*", "roots.*", "path")
