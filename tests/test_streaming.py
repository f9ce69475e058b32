"""Streaming jobs: every arriving row is counted once, across stops and restarts."""

import datetime as dt
import os

from textrate.streaming import ratings as SR

# Made-up rating records: usable, padded, implicit, unusable and a re-delivery.
BATCH_1 = [("1", "b1", "8", dt.datetime(2026, 3, 1, 10)), ("1", "b2", " 0 ", dt.datetime(2026, 3, 1, 23)),
           ("2", "b1", "n/a", dt.datetime(2026, 3, 2, 1))]
BATCH_2 = [("2", "b3", "7.5", None), ("3", "b1", "10", dt.datetime(2026, 2, 10, 5)),
           ("1", "b1", "8", dt.datetime(2026, 3, 1, 10)), ("4", "b4", "", dt.datetime(2026, 3, 3))]
SCHEMA = "user_id string, isbn string, rating string, rated_at timestamp"


def _deliver(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    base = str(tmp_path)
    landing, clean, bad, ckpt = (os.path.join(base, n) for n in ("landing", "clean", "bad", "ckpt"))
    _deliver(spark, BATCH_1, landing)
    SR.ingest_ratings(spark, landing, clean, bad, ckpt)
    _deliver(spark, BATCH_2, landing)
    SR.ingest_ratings(spark, landing, clean, bad, ckpt)
    SR.ingest_ratings(spark, landing, clean, bad, ckpt)  # nothing new: nothing added
    got = sorted((r["user_id"], r["isbn"], r["rating"]) for r in SR.read_ingested(spark, clean).collect())
    assert got == [("1", "b1", 8), ("1", "b1", 8), ("1", "b2", 0), ("3", "b1", 10)]
    reasons = sorted(r["reason"] for r in SR.read_ingested(spark, bad, SR.QUARANTINE_SCHEMA).collect())
    assert reasons == ["missing", "not_integer", "not_integer"]


def test_running_counts_match_batch_totals(spark, tmp_path):
    base = str(tmp_path)
    landing = os.path.join(base, "landing")
    readers = spark.createDataFrame([("1", "oslo, x"), ("3", "lima"), ("3", "lima")], "user_id string, location string")
    jobs = {
        "hist": lambda: SR.rating_histogram_stream(spark, landing, f"{base}/hist", f"{base}/c1"),
        "users": lambda: SR.user_counts_stream(spark, landing, f"{base}/users", f"{base}/c2"),
        "cities": lambda: SR.city_counts_stream(spark, landing, readers, f"{base}/cities", f"{base}/c3"),
        "days": lambda: SR.daily_counts_stream(spark, landing, f"{base}/days", f"{base}/c4"),
    }
    for rows in (BATCH_1, BATCH_2):
        _deliver(spark, rows, landing)
        for job in jobs.values():
            job()
    hist = sorted(tuple(r) for r in SR.read_rating_histogram(spark, f"{base}/hist").collect())
    assert hist == [(0, 1), (8, 2), (10, 1)]
    users = sorted(tuple(r) for r in SR.read_user_counts(spark, f"{base}/users").collect())
    assert users == [("1", 2), ("3", 1)]
    cities = sorted(tuple(r) for r in SR.read_city_counts(spark, f"{base}/cities").collect())
    assert cities == [("lima", 2), ("oslo", 3)]
    days = sorted(tuple(r) for r in SR.read_daily_counts(spark, f"{base}/days").collect())
    assert days == [(dt.date(2026, 2, 10), 1, 0), (dt.date(2026, 3, 1), 2, 1)]


def test_final_state_is_independent_of_batch_boundaries(spark, tmp_path):
    import random

    from textrate.operators import ratings as R
    from textrate.sources.tables import usable_ratings

    rng = random.Random(11)
    values = ["0", "3", " 7 ", "10", "n/a", "", None, "7.5"]
    # Made-up records spread over two months, delivered in a shuffled order.
    rows = [(str(rng.randint(1, 9)), f"b{rng.randint(1, 5)}", rng.choice(values),
             dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 60)))
            for _ in range(300)]
    batch = usable_ratings(spark.createDataFrame(rows, SCHEMA))
    expected_hist = sorted(tuple(r) for r in R.rating_histogram(batch).collect())
    expected_users = sorted(tuple(r) for r in R.rating_count_by_user(batch).collect())
    for trial in range(2):
        base = os.path.join(str(tmp_path), f"t{trial}")
        landing = os.path.join(base, "landing")
        cuts = sorted(rng.sample(range(1, len(rows)), 4))
        for lo, hi in zip([0] + cuts, cuts + [len(rows)]):
            _deliver(spark, rows[lo:hi], landing)
            SR.rating_histogram_stream(spark, landing, f"{base}/hist", f"{base}/c1", max_files_per_trigger=1)
            SR.user_counts_stream(spark, landing, f"{base}/users", f"{base}/c2", max_files_per_trigger=1)
        assert sorted(tuple(r) for r in SR.read_rating_histogram(spark, f"{base}/hist").collect()) == expected_hist
        assert sorted(tuple(r) for r in SR.read_user_counts(spark, f"{base}/users").collect()) == expected_users


def test_continuous_run_processes_arrivals(spark, tmp_path):
    base = str(tmp_path)
    landing = os.path.join(base, "landing")
    _deliver(spark, BATCH_1, landing)
    query = SR.user_counts_stream(spark, landing, f"{base}/users", f"{base}/ckpt",
                                  available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        _deliver(spark, BATCH_2, landing)
        query.processAllAvailable()
    finally:
        query.stop()
    users = sorted(tuple(r) for r in SR.read_user_counts(spark, f"{base}/users").collect())
    assert users == [("1", 2), ("3", 1)]


def test_compaction_keeps_reads_exact(spark, tmp_path):
    base = str(tmp_path)
    landing = os.path.join(base, "landing")
    readers = spark.createDataFrame([("1", "oslo, x"), ("3", "lima")], "user_id string, location string")
    expected = {}
    for step, rows in enumerate((BATCH_1, BATCH_2, BATCH_1)):
        _deliver(spark, rows, landing)
        SR.user_counts_stream(spark, landing, f"{base}/users", f"{base}/c1", max_files_per_trigger=1)
        SR.city_counts_stream(spark, landing, readers, f"{base}/cities", f"{base}/c2", max_files_per_trigger=1)
        SR.daily_counts_stream(spark, landing, f"{base}/days", f"{base}/c3", max_files_per_trigger=1)
        before = (sorted(tuple(r) for r in SR.read_user_counts(spark, f"{base}/users").collect()),
                  sorted(tuple(r) for r in SR.read_city_counts(spark, f"{base}/cities").collect()),
                  sorted(tuple(r) for r in SR.read_daily_counts(spark, f"{base}/days").collect()))
        if step < 2:
            assert SR.compact_running_counts(spark, f"{base}/users", "users") >= 0
            assert SR.compact_running_counts(spark, f"{base}/cities", "cities") >= 0
            assert SR.compact_running_counts(spark, f"{base}/days", "days") >= 0
        after = (sorted(tuple(r) for r in SR.read_user_counts(spark, f"{base}/users").collect()),
                 sorted(tuple(r) for r in SR.read_city_counts(spark, f"{base}/cities").collect()),
                 sorted(tuple(r) for r in SR.read_daily_counts(spark, f"{base}/days").collect()))
        assert before == after
        expected = after
    users, cities, days = expected
    assert users == [("1", 3), ("3", 1)]
    assert cities == [("lima", 1), ("oslo", 5)]
    assert days == [(dt.date(2026, 2, 10), 1, 0), (dt.date(2026, 3, 1), 3, 2)]
