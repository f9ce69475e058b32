"""Intervals for the accuracy of classifiers and for their differences, by resampling the test documents.

A resample only matters through how many documents each combination of right
and wrong models gets.  These numbers follow a multinomial distribution, so a
few counts replace the documents: one pass over the data serves any number of
resamples, and the order of the rows plays no part.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "model string, against string, value double, low double, high double"


def accuracy_intervals(
    predictions: dict[str, DataFrame], seed: int = 42, coverage: float = 0.95, resamples: int = 100_000
) -> DataFrame:
    """``model, against, value, low, high``: a row per model (against ``none``) and per pair of models.

    ``predictions`` (``doc_id, label, prediction``) are of the same documents
    with unique ids; a null prediction is wrong.  All models are judged on the
    same resamples.  Without documents there is no row.
    """
    names = list(predictions)
    right = lambda name: F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).alias(name)
    judged = reduce(lambda a, b: a.join(b, "doc_id"), [p.select("doc_id", right(name)) for name, p in predictions.items()])
    # Two to the number of models: a handful of rows.
    found = {tuple(r)[:-1]: r[-1] for r in judged.groupBy(*names).agg(F.count(F.lit(1))).collect()}
    spark = judged.sparkSession
    n = sum(found.values())
    if not n:
        return spark.createDataFrame([], SCHEMA)
    patterns = np.array(list(product((False, True), repeat=len(names))), dtype=np.int64)
    counts = np.array([found.get(tuple(map(bool, p)), 0) for p in patterns])
    drawn = np.random.default_rng(seed).multinomial(n, counts / n, size=resamples)

    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    rows = []
    for i, j in [*((i, None) for i in range(len(names))), *combinations(range(len(names)), 2)]:
        gain = patterns[:, i] - (patterns[:, j] if j is not None else 0)
        low, high = np.quantile(drawn @ gain, tails, method="inverted_cdf") / n
        rows.append((names[i], "none" if j is None else names[j], float(counts @ gain / n), float(low), float(high)))
    return spark.createDataFrame(rows, SCHEMA)
