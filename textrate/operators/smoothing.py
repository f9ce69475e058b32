"""Choice of the smoothing of the Naive Bayes model with priors by cross-validation.

Terms are counted once per fold and class.  The counts give every iteration's
model for every smoothing value, and one pass over the held-out documents
scores all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrate.operators import bayes as B
from textrate.operators.evaluation import iteration_models, stratified_folds
from textrate.operators.text import document_terms

VALUES = (0.1, 0.5, 1.0, 2.0)


def held_out_counts(folds: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, iteration, term, tf, n1, n0``: each document's words, with their counts in the model that it is held out from.

    Words are counted in the row of their document, and of the join only the
    model's side is held, so no task holds or sorts the words of its documents.
    """
    held_out = document_terms(folds, "clean", ("doc_id", "fold")).select("doc_id", (F.col("fold") + 1).alias("iteration"), "term", "tf")
    return held_out.join(terms.select("iteration", "term", "n1", "n0").hint("shuffle_hash"), ["iteration", "term"])


def held_out_correct(folds: DataFrame, k: int, values: tuple[float, ...] = VALUES) -> tuple[int, dict[float, int]]:
    """Documents of ``folds``, and how many of them each value classifies correctly while they are held out."""
    _, terms, _, totals = iteration_models(folds, k, "clean")
    docs = {(r["fold"], r["label"]): r["n"] for r in folds.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for i in range(1, k + 1):
        n_docs = {c: sum(n for (fold, label), n in docs.items() if fold != i - 1 and label == c) for c in B.LABELS}
        found = totals[i].asDict() if i in totals else {"v": 0, "t1": 0, "t0": 0}
        stats = B.ClassStats(n_docs, {c: int(found[f"t{c}"] or 0) for c in B.LABELS}, found["v"])
        if any(fold == i - 1 for fold, _ in docs):
            rows.append((i, *(stats.smoothed(c, a) for a in values for c in B.LABELS), *(stats.log_prior(c) for c in B.LABELS)))
    if not rows:
        return 0, dict.fromkeys(values, 0)
    names = [f"d{c}_{j}" for j in range(len(values)) for c in B.LABELS]
    schema = ", ".join(["iteration int", *(f"{n} double" for n in [*names, *(f"prior{c}" for c in B.LABELS)])])
    models = F.broadcast(folds.sparkSession.createDataFrame(rows, schema))  # one row for each iteration

    weights = held_out_counts(folds, terms).join(models, "iteration")
    scores = [
        (F.col("tf") * F.ln((F.col(f"n{c}") + F.lit(a)) / F.col(f"d{c}_{j}"))).alias(f"s{c}_{j}")
        for j, a in enumerate(values) for c in B.LABELS
    ]
    no_label = F.lit(None).cast("int").alias("label")
    base = folds.select("doc_id", "label", (F.col("fold") + 1).alias("iteration")).join(models, "iteration")
    sums = [f"s{c}_{j}" for j in range(len(values)) for c in B.LABELS]
    rows = base.select("doc_id", "label", *(F.col(f"prior{s[1]}").alias(s) for s in sums)).unionByName(
        weights.select("doc_id", no_label, *scores))
    scored = rows.groupBy("doc_id").agg(F.max("label").alias("label"), *(F.sum(s).alias(s) for s in sums))
    right = [F.count_if((F.col(f"s1_{j}") > F.col(f"s0_{j}")).cast("int") == F.col("label")).alias(f"n{j}") for j in range(len(values))]
    found = scored.agg(F.count(F.lit(1)).alias("n"), *right).first()
    return found.n, {a: found[f"n{j}"] for j, a in enumerate(values)}


def choose_smoothing(
    train_docs: DataFrame, test_docs: DataFrame, values: tuple[float, ...] = VALUES, k: int = 3, seed: int = 42
) -> DataFrame:
    """``smoothing, cv_accuracy, chosen, test_accuracy``: one row per value; only the chosen one meets the test documents.

    The value with most held-out documents right is chosen, the smallest of
    equals.  Accuracies are rounded half up to 4 places.
    """
    n, correct = held_out_correct(stratified_folds(train_docs, k, seed), k, values)
    best = min(values, key=lambda a: (-correct[a], a))
    model = B.train(train_docs, "clean", best)
    model.terms = model.terms.hint("shuffle_hash")  # a row per word; the words of the test documents are not sorted
    predictions = B.predict_with_prior(model, test_docs)
    test = predictions.agg(F.count_if(F.col("prediction") == F.col("label")).alias("right"), F.count(F.lit(1)).alias("n")).first()
    share = lambda right, total: F.round(F.try_divide(F.lit(right), F.lit(total)), 4)
    one = lambda a: test_docs.sparkSession.range(1).select(
        F.lit(float(a)).alias("smoothing"), share(correct[a], n).alias("cv_accuracy"), F.lit(a == best).alias("chosen"),
        (share(test.right, test.n) if a == best else F.lit(None).cast("double")).alias("test_accuracy"),
    )
    return reduce(DataFrame.unionByName, map(one, values))
