"""Reports stay exact when one reader holds a third of all ratings, and their
plans collapse ratings per key before the join."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textrate.operators import ratings as R


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        user = "73" if i % 3 == 0 else str(rng.randint(1, 400))
        rows.append((user, f"b{rng.randint(1, 300)}", rng.randint(0, 10)))
    # Made-up readers: one duplicated row, one without location, some users missing.
    readers = [(str(u), f"city{u % 17}, region") for u in range(1, 380) if u != 73]
    readers += [("73", "hot, x"), ("5", "city5, region")]
    readers.append(("390", None))
    ratings = spark.createDataFrame(rows, "user_id string, isbn string, rating int").repartition(8)
    return rows, readers, ratings, spark.createDataFrame(readers, "user_id string, location string")


def test_city_counts_match_brute_force(skewed):
    rows, readers, ratings, readers_df = skewed
    cities = {}
    for u, loc in readers:
        if loc is not None:
            cities.setdefault(u, []).append(loc.split(",")[0])
    expected = Counter()
    for u, _b, _r in rows:
        for c in cities.get(u, []):
            expected[c] += 1
    got = {r["city"]: r["n"] for r in R.rating_count_by_city(ratings, readers_df).collect()}
    assert got == dict(expected)


def test_explicit_means_match_brute_force(skewed):
    rows, readers, ratings, readers_df = skewed
    cities = {}
    for u, loc in readers:
        if loc is not None:
            cities.setdefault(u, []).append(loc.split(",")[0])
    sums, counts = Counter(), Counter()
    for u, _b, r in rows:
        if r != 0:
            for c in cities.get(u, []):
                sums[c] += r
                counts[c] += 1
    got = {r["city"]: r["avg_rating"] for r in R.avg_rating_by_city(ratings, readers_df).collect()}
    assert got.keys() == counts.keys()
    for c in counts:
        assert got[c] == pytest.approx(sums[c] / counts[c], rel=1e-12)


def test_join_input_is_aggregated_per_reader(skewed):
    _rows, _readers, ratings, readers_df = skewed
    df = R.rating_count_by_city(ratings, readers_df)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The ratings side below the join is an aggregate keyed by user_id.
    assert "Aggregate [user_id" in plan[join_at:]


def test_hot_reader_profile(skewed):
    rows, _readers, ratings, readers_df = skewed
    hot = [r for r in rows if r[0] == "73"]
    profs = R.user_activity_profile(ratings, readers_df).where(F.col("user_id") == "73").collect()
    assert len(profs) == 1
    prof = profs[0]
    assert prof["n_all"] == len(hot)
    assert prof["n_books"] == len({b for _u, b, _r in hot})
    assert prof["city"] == "hot"
