"""Pairs of books that the same readers rate alike: an exact sparse cosine join.

Books are dealt to blocks, and each task compares the books of two blocks.
Candidate pairs never leave their task, only similar ones do.

Readers are in order of how many books they rated, fewest first.  A pair
first meets at its first common reader in this order, and all else that it
shares comes later.  So a reader brings two books together only if what comes
from that reader on can still reach the threshold and the least number of
common readers.  The readers with most books, who would pair up nearly
everything, come last and bring together few books or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators.ranking import dense_index
from textrate.operators.ratings import current_ratings, explicit_ratings

#: Ratings of one block of books; a task holds two blocks.
BLOCK_RATINGS = 3_000_000
#: Meetings, or ratings of candidate pairs, that a task looks at together; more only if a single book or pair has more.
CHUNK = 2_000_000


def similar_books(ratings: DataFrame, min_shared: int = 3, threshold: float = 0.3) -> DataFrame:
    """``isbn_a, isbn_b, n_shared, similarity`` for all pairs with enough common readers and similarity.

    A reader's value of a book is the current explicit rating; the similarity
    is the cosine of two books' values over all readers, rounded half up to 6
    places.  ``isbn_a`` is the smaller key in binary order.
    """
    import pyarrow as pa

    explicit = explicit_ratings(ratings, also=("rated_at",)).where(F.col("isbn").isNotNull())
    activity = explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # Readers are numbered from the most active one on.  Repeated ratings may change this order, but no result.
    readers = dense_index(activity.select("user_id", "n", F.struct(-F.col("n"), "user_id").alias("place")), "place", "reader")
    readers = readers.select("user_id", "n", F.col("reader").cast("int").alias("reader")).checkpoint()
    total = readers.agg(F.sum("n")).first()[0] or 0

    values = current_ratings(explicit).select("user_id", "isbn", "rating").join(readers.select("user_id", "reader"), "user_id")
    books = values.groupBy("isbn").agg(F.sort_array(F.collect_list(F.struct("reader", "rating"))).alias("ratings"))
    books = books.where(F.size("ratings") >= min_shared)

    # Little data makes much work here, so there are some tasks for every core.
    blocks = max(-(-total // BLOCK_RATINGS), int(2 * ratings.sparkSession.sparkContext.defaultParallelism ** 0.5) + 1)
    block = F.pmod(F.xxhash64("isbn"), F.lit(blocks)).cast("int")
    books = books.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    # Pairs of blocks in the order (0, 0), (0, 1), (1, 1), (0, 2) and so on: one partition each.
    pair = (high * (high + 1) / 2 + low).cast("int")
    dealt = books.select("isbn", "ratings", (F.col("block") == low).alias("left"), (F.col("block") == high).alias("right"), pair.alias("pair"))
    dealt = dealt.repartitionById(blocks * (blocks + 1) // 2, "pair").drop("pair")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        column = lambda name: pa.concat_arrays([b.column(name) for b in batches])
        lists = [b.column("ratings") for b in batches]
        part = lambda i: np.concatenate([x.flatten().field(i).to_numpy(zero_copy_only=False) for x in lists]).astype(np.int64)
        sizes = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists]).astype(np.int64)
        left, right = (column(name).to_numpy(zero_copy_only=False) for name in ("left", "right"))
        isbns = column("isbn")
        for a, b, shared, cosine in similar_pairs(sizes, part(0), part(1), left, right, min_shared, threshold - 1e-6):
            yield pa.RecordBatch.from_arrays(
                [isbns.take(pa.array(a)), isbns.take(pa.array(b)), pa.array(shared), pa.array(cosine)], ["isbn", "other", "n_shared", "cosine"])

    found = dealt.mapInArrow(compare, "isbn string, other string, n_shared long, cosine double")
    found = found.withColumn("similarity", F.round("cosine", 6)).where(F.col("similarity") >= threshold)
    return found.select(F.least("isbn", "other").alias("isbn_a"), F.greatest("isbn", "other").alias("isbn_b"), "n_shared", "similarity")


def similar_pairs(
    sizes: np.ndarray, reader: np.ndarray, value: np.ndarray, left: np.ndarray, right: np.ndarray, min_shared: int, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of a ``left`` and a ``right`` book, their common readers and cosine, for all pairs of at least ``least``.

    ``sizes`` has the number of ratings of each book, ``reader`` and ``value``
    the ratings book by book, each book's in order of the readers' numbers.
    Pairs of books that are both on both sides are found once.
    """
    least = max(least, 0.0)
    book = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    upto = np.concatenate([[0], np.cumsum(value * value)])
    squares = upto[ends] - upto[ends - sizes]
    # What a book has from each of its readers on, up to the most active one.
    share = np.sqrt((upto[1:] - upto[ends - sizes][book]) / squares[book])
    n_later = np.arange(1, len(book) + 1) - (ends - sizes)[book]
    able = (share >= least) & (n_later >= min_shared)

    # A reader's books on the right, largest share first: those that can reach the threshold with a book on the left come first.
    theirs = np.flatnonzero(able & right[book])
    order = 2.0 * reader[theirs] + 1 - share[theirs]
    by_share = np.argsort(order)
    theirs, order = book[theirs[by_share]], order[by_share]
    ours = np.flatnonzero(able & left[book])
    first = np.searchsorted(order, 2.0 * reader[ours] - 0.5)
    last = np.searchsorted(order, 2.0 * reader[ours] + 1 - least / np.maximum(share[ours], least or 1) + 1e-6, "right")
    ours, meetings = book[ours], last - first

    width = int(reader.max()) + 1
    keys = book * width + reader
    most = int(value.max()) ** 2
    begins = np.searchsorted(ours, np.arange(len(sizes) + 1))
    for some in _chunks(np.bincount(ours, meetings, len(sizes))):
        some = slice(begins[some.start], begins[some.stop])
        a, b = np.repeat(ours[some], meetings[some]), theirs[_ranges(first[some], meetings[some])]
        # A book with few ratings shares little of a book with many.
        fit = (least**2 * squares[b] <= most * sizes[a]) & (least**2 * squares[a] <= most * sizes[b])
        fit &= (a < b) | ~(left[b] & right[a])
        a, b = np.divmod(np.unique(a[fit] * len(sizes) + b[fit]), len(sizes))
        small, large = np.where(sizes[a] <= sizes[b], (a, b), (b, a))
        for part in _chunks(sizes[small]):
            n = sizes[small[part]]
            at = _ranges((ends - sizes)[small[part]], n)
            wanted = np.repeat(large[part] * width, n) + reader[at]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = np.flatnonzero(keys[place] == wanted)
            pair = np.repeat(np.arange(len(n)), n)[hit]
            shared = np.bincount(pair, minlength=len(n))
            product = np.bincount(pair, value[at[hit]] * value[place[hit]], len(n))
            cosine = product / np.sqrt(squares[a[part]].astype(float) * squares[b[part]])
            good = (shared >= min_shared) & (cosine >= least)
            yield a[part][good], b[part][good], shared[good], cosine[good]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _chunks(weights: np.ndarray) -> Iterator[slice]:
    """Slices of about ``CHUNK`` in weight each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(weights) // CHUNK)) + 1
    cuts = [0, *cuts.tolist(), len(weights)]
    return (slice(i, j) for i, j in zip(cuts, cuts[1:]) if i < j)
