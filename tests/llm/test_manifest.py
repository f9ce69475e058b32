"""Merkle manifest against a plain construction of the same trees."""

import hashlib

from pyspark.sql import functions as F

from textrate.llm.merkle import build_trees, folded, prove_rows, row_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reduced(nodes):
    """All levels of one tree, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 16 * 16
        out.append((digests := level[first : first + 16])[: at - first] + digests[at - first + 1 :])
        at //= 16
    return out


def test_proofs_equal_a_plain_construction(spark):
    sizes = {None: 3, "lone": 1, "Z": 16, "a": 17, "é": 256, "big": 700} | {f"s{i}": 2 for i in range(15)}
    rows = [(i if i % 50 else None, source, f"Text {i}") for source, n in sizes.items() for i in range(n)]
    rows += [(5, "a", "Text 5")] * 2  # repeated rows are leaves of their own
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    docs = docs.withColumn("digest", row_digest(*map(F.col, docs.columns)))
    extra = docs.withColumns({c: F.lit("x") for c in ("tree", "lo", "size", "path", "row", "at")}).drop("path")
    found = prove_rows(extra, "source", "doc_id").withColumn("again", folded(F.col("digest"), F.col("path"))).collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: reduced([d for *_, d in sorted(groups[s])]) for s in order}
    top = reduced([trees[s][-1][0] for s in order])
    want = []
    for place, s in enumerate(order):
        for at, own in enumerate(trees[s][0]):
            beside = siblings(trees[s], at) + siblings(top, place)
            want.append((own, trees[s][-1][0], top[-1][0], ["".join(x) for x in beside]))
    assert sorted((r.digest, r.subroot, r.root, [p.left + p.right for p in r.path]) for r in found) == sorted(want)
    assert all(r.again == r.root for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"{i:064}") for i in range(40)], "doc_id long, source string, digest string")
    found = prove_rows(docs, "source", "doc_id")
    changed = found.where(folded(F.lit("0" * 64), F.col("path")) == F.col("root")).select("doc_id").collect()
    assert [r.doc_id for r in changed] == [0]  # whose digest it is


def test_intervals_nest(spark):
    docs = spark.createDataFrame([(i, "s", str(i)) for i in range(300)], "doc_id long, source string, digest string")
    levels = build_trees(docs, ["source"], ["doc_id"]).levels
    assert [sorted((r.lo, r.hi) for r in n.collect()) for n in levels[1:]] == [[(0, 256), (256, 300)], [(0, 300)]]


def test_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], "doc_id long, source string, digest string"), "source", "doc_id").count() == 0
