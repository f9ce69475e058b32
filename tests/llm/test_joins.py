"""The two near-duplicate joins against brute force."""

import random
from fractions import Fraction

import numpy as np
import pytest

from textrate.llm.embeddings import embedding_components
from textrate.llm.ngram_join import Parts, link_within, ngram_components


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def runs(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_ngram_components_equal_brute_force(spark, size, threshold):
    rng, texts = random.Random(size), {}
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([2, 6, 30, 120, 400]))]
        for _ in range(10):
            text = [w if rng.random() > rng.choice([0, 0.01, 0.05]) else f"e{rng.random()}" for w in base]
            texts[len(texts)] = " ".join(text)
    limit = Fraction(threshold)
    sets = {i: runs(t, size) for i, t in texts.items()}
    want = components(sets, lambda a, b: len(sets[a] & sets[b]) >= limit * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, size, threshold).collect()}
    assert found == {i: (len(sets[i]), want[i]) for i in sets}


def test_unrelated_short_sets_share_no_key():
    rng = np.random.default_rng(2)
    for size in (1, 2, 4, 8, 12, 30):
        for threshold in ("0.8", "0.9"):
            parts = Parts(Fraction(threshold))
            sets = np.sort(rng.integers(0, 1 << 63, (3000, size)).astype(np.uint64), axis=1)
            keys = np.concatenate([np.unique(parts.keys(s)) for s in sets])
            assert len(np.unique(keys)) == len(keys)


def test_voronoi_cells_lose_no_link():
    """More sets than one cell holds, in well separated families, so that cells are split."""
    rng = np.random.default_rng(0)
    sets, family = [], []
    for f in range(40):
        base = rng.integers(0, 1 << 60, 50).astype(np.uint64)
        for _ in range(30):
            own = base.copy()
            own[: rng.integers(0, 6)] = rng.integers(0, 1 << 60)
            sets.append(np.unique(own))
            family.append(f)
    order = rng.permutation(len(sets))
    sets = [sets[i] for i in order]
    limit = Fraction("0.8")
    same = lambda a, b: len(np.intersect1d(sets[a], sets[b])) >= limit * len(np.union1d(sets[a], sets[b]))
    by_family = {}
    for i, o in enumerate(order):
        by_family.setdefault(family[o], []).append(i)
    want = {}
    for members in by_family.values():
        want |= components(members, same)
    edges = dict(link_within(np.arange(len(sets)), sets, limit))
    assert {i: edges.get(i, i) for i in range(len(sets))} == want


def test_ngram_components_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(odd_docs).collect()}
    assert {i: found[i] for i in range(1, 9)} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 4), 7: (12, 7), 8: (12, 7),
    }
    assert found[9] == (1, 9)
    assert ngram_components(no_docs).count() == 0


def test_rows_without_an_id_leave_other_links_alone(spark):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join([*words[:-1], f"end{i}"]) for i in range(4)]
    rows = [(7 << 40, near[0]), (None, near[1]), (None, near[1]), (8 << 40, near[2]), (9 << 40, "something else"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [tuple(r) for r in ngram_components(docs).collect()]
    want = [(7 << 40, 196, 7 << 40), (8 << 40, 196, 7 << 40), (9 << 40, 1, 9 << 40), (None, 196, None), (None, 196, None), (None, 0, None)]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_embedding_components_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    x = np.repeat(centres, 15, axis=0) + rng.normal(size=(300, 24)) * rng.choice([0, 0.1, 0.3], (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, None), (301, [0.0] * 24), (302, [None] + [1.0] * 23), (303, [float("nan")] * 24), (304, [1.0, 2.0])]
    found = embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9)
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = components(range(300), lambda a, b: near[a, b])
    assert found == {i: (int(near[i].sum()) - 1, want[i]) for i in range(300)} | {i: (0, i) for i in range(300, 305)}


def test_no_embeddings(spark):
    assert embedding_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
