"""Recommendations, related books and the table of current ratings."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from textrate.operators.sessions import reading_sessions
from textrate.operators.similarity import similar_books, similar_pairs
from textrate.streaming import ratings as SR

RATINGS = "user_id string, isbn string, rating int, rated_at timestamp"


@pytest.fixture(scope="module")
def tastes(spark):
    """Made-up ratings by readers of two tastes; one reader rated nearly everything."""
    rng = random.Random(4)
    rows = []
    for u in range(60):
        for b in rng.sample(range(40), 39 if u == 0 else 12):
            liked = u % 2 == b % 2
            rows.append((f"u{u}", f"b{b:02}", rng.choice([0, 8, 9, 10] if liked else [0, 2, 3, 4]), None))
    rows += rows[:20]
    return rows, spark.createDataFrame(rows, RATINGS).repartition(4)


@pytest.mark.parametrize(("min_shared", "threshold"), [(1, 0.0), (3, 0.3), (2, 0.9)])
def test_similar_books_equal_brute_force(spark, tastes, min_shared, threshold):
    rows, ratings = tastes
    vectors = defaultdict(dict)
    for u, b, r, _ in rows:
        if r:
            vectors[b][u] = max(r, vectors[b].get(u, 0))
    want = {}
    for a in vectors:
        for b in vectors:
            shared = vectors[a].keys() & vectors[b].keys()
            squares = [sum(v * v for v in vectors[x].values()) for x in (a, b)]
            cosine = round(sum(vectors[a][u] * vectors[b][u] for u in shared) / (squares[0] * squares[1]) ** 0.5, 6)
            if a < b and len(shared) >= min_shared and cosine >= threshold:
                want[a, b] = (len(shared), cosine)
    found = {(r.isbn_a, r.isbn_b): (r.n_shared, r.similarity) for r in similar_books(ratings, min_shared, threshold).collect()}
    assert found.keys() == want.keys() and all(found[p] == pytest.approx(want[p], abs=2e-6) for p in want)


def test_candidate_pairs_of_books_stay_in_their_task(spark, tastes):
    """Ratings are joined with readers, never with ratings: active readers would bring together too many pairs."""
    plan = similar_books(tastes[1])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_similar_pairs_do_not_depend_on_blocks_or_chunks(monkeypatch):
    """Made-up books of two blocks, looked at a few ratings at a time."""
    rng = np.random.default_rng(3)
    table = rng.integers(1, 11, (50, 30)) * (rng.random((50, 30)) < np.linspace(0.9, 0.1, 30)) + np.eye(50, 30, dtype=int)
    table[30:, 0] += 1
    norms = np.sqrt((table**2).sum(1))
    cosine, shared = table @ table.T / np.outer(norms, norms), (table > 0).astype(int) @ (table > 0).T
    want = {(a, b) for a in range(50) for b in range(a + 1, 50) if cosine[a, b] >= 0.6 and shared[a, b] >= 3}
    monkeypatch.setattr("textrate.operators.similarity.CHUNK", 20)
    book, reader = np.nonzero(table)
    first = np.arange(50) < 20
    found = []
    for left, right in ((first, first), (first, ~first), (~first, ~first)):
        some = left | right
        kept = some[book]
        ids, sizes = np.flatnonzero(some), np.bincount(book[kept], minlength=50)[some]
        for a, b, n, c in similar_pairs(sizes, reader[kept], table[book, reader][kept], left[some], right[some], 3, 0.6):
            found += zip(ids[a], ids[b])
            assert (n == shared[ids[a], ids[b]]).all() and np.allclose(c, cosine[ids[a], ids[b]])
    assert len(want) > 50 and sorted(tuple(sorted(p)) for p in found) == sorted(want)


def test_a_pause_of_exactly_the_gap_ends_a_session(spark):
    start = dt.datetime(2026, 3, 1, 7, 30)
    gap, tick = dt.timedelta(hours=2), dt.timedelta(microseconds=1)
    times = [start, start + gap - tick, start + gap - tick, start + 2 * gap - 2 * tick, start + 3 * gap - 2 * tick, None]
    rows = [("u", f"b{i % 2}", 5, t) for i, t in enumerate(times)]
    found = sorted(tuple(r) for r in reading_sessions(spark.createDataFrame(rows, RATINGS), gap_hours=2).collect())
    assert found == [("u", times[0], times[3], 4, 2), ("u", times[4], times[4], 1, 1)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_equal_those_found_rating_by_rating(spark, seed):
    """Made-up ratings of few books, many rated again within a session or in a later one, some delivered twice."""
    rng, start = random.Random(seed), dt.datetime(1969, 12, 25)
    rows = [(rng.choice("aab"), rng.choice(["x", "y", "z", None]), 5, start + dt.timedelta(minutes=rng.randrange(40_000))) for _ in range(400)]
    rows += [*rows[:40], (None, "x", 5, start), ("c", "x", 5, None)]
    want = []
    for u in "ab":
        found = []
        for t, b in sorted(((t, b) for v, b, _, t in rows if v == u), key=lambda x: x[0]):
            if not found or t - found[-1][-1][0] >= dt.timedelta(hours=3):
                found.append([])
            found[-1].append((t, b))
        want += [(u, s[0][0], s[-1][0], len(s), len({b for _, b in s})) for s in found]
    ratings = spark.createDataFrame(rows, RATINGS).repartition(3)
    assert any(n > m > 1 for *_, n, m in want) and sorted(tuple(r) for r in reading_sessions(ratings, 3).collect()) == want


def test_sessions_read_ratings_once_and_join_nothing(spark, tastes):
    """Joining sessions with the ratings again would shuffle all ratings several times."""
    plan = reading_sessions(tastes[1])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("seed", [1, 2])
def test_current_ratings_do_not_depend_on_arrival(spark, tmp_path, seed):
    """Made-up records in random order, cut into random batches, with repeats and restarts."""
    rng = random.Random(seed)
    day = lambda n: None if n is None else dt.datetime(2026, 5, n)
    pool = [("a", "x", "3", 1), ("a", "x", "9", 5), ("a", "x", "7", 5), ("a", "x", "10", None), ("b", "x", "2", None), ("b", "x", " 4 ", None),
            ("b", "y", "n/a", 9), ("b", "y", "0", 2), ("c", "z", None, 3), ("c", "z", "7.5", 4)]
    rows = [(u, b, r, day(n)) for u, b, r, n in pool + rng.sample(pool, 4)]
    rng.shuffle(rows)
    landing, table, progress = (str(tmp_path / name) for name in ("landing", "table", "progress"))
    while rows:
        n = rng.randrange(1, 6)
        arrived, rows = rows[:n], rows[n:]
        spark.createDataFrame(arrived, "user_id string, isbn string, rating string, rated_at timestamp").repartition(2).write.mode("append").parquet(landing)
        SR.current_ratings_stream(spark, landing, table, progress, max_files_per_trigger=1, merge_every=3)
    found = {tuple(r) for r in SR.read_current_ratings(spark, table).collect()}
    assert found == {("a", "x", 9, day(5)), ("b", "x", 4, None), ("b", "y", 0, day(2))}
