"""Evaluation of predictions, and stratified k-fold cross-validation.

Cross-validation tokenises the corpus once and counts terms per
``(fold, class, term)``.  An iteration's training counts are the sums over
its training folds, so every iteration retrains (vocabulary included) from one
counting pass instead of re-reading the corpus k times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textrate.operators.bayes import LABELS, TIE_TOLERANCE, predict_or_tie
from textrate.operators.text import token_occurrences


def accuracy(predictions: DataFrame, places: int = 4) -> DataFrame:
    """One row: ``n_test, n_correct, accuracy`` (a null prediction is wrong)."""
    correct = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(correct).alias("n_correct")
    ).select("n_test", "n_correct",
             F.round(F.try_divide(F.col("n_correct"), F.col("n_test")), places).alias("accuracy"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``label, prediction, n`` for all four cells of a two-class problem, zero cells included."""
    cells = predictions.agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == b)).alias(f"c{a}{b}")
        for a in (0, 1) for b in (0, 1)
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("n"))
        for a in (0, 1) for b in (0, 1)
    ])).alias("x")
    return cells.select(stacked).select("x.label", "x.prediction", "x.n")


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Per class: ``tp, fp, fn, precision, recall, f1``; a ratio is null when its denominator is 0.

    The four confusion cells are counted in one pass; both class rows are
    derived from that single row.
    """
    c = F.col
    cells = predictions.agg(*[
        F.count_if((c("label") == a) & (c("prediction") == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)
    ])
    other = {0: 1, 1: 0}
    per_class = F.explode(F.array(*[
        F.struct(
            F.lit(lab).alias("label"),
            c(f"c{lab}{lab}").alias("tp"),
            c(f"c{other[lab]}{lab}").alias("fp"),
            c(f"c{lab}{other[lab]}").alias("fn"),
        )
        for lab in (0, 1)
    ])).alias("x")
    out = cells.select(per_class).select("x.label", "x.tp", "x.fp", "x.fn")
    precision = F.try_divide(c("tp").cast("double"), c("tp") + c("fp"))
    recall = F.try_divide(c("tp").cast("double"), c("tp") + c("fn"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(2 * c("precision") * c("recall"), c("precision") + c("recall"))
    return out.withColumn("f1", f1).select("label", "tp", "fp", "fn", "precision", "recall", "f1")


def stratified_folds(docs: DataFrame, k: int = 3, seed: int = 42, bucket_digits: int = 3) -> DataFrame:
    """Add ``fold`` (0..k-1) to each document, stratified by ``label``.

    Each class is put in a random order fixed by ``seed``: ascending
    ``md5(seed:doc_id)`` as hex text, ties by ``doc_id``, an order any SQL
    engine can reproduce.  The class is cut at ``floor(j * n / k)``, so fold
    sizes differ by at most one and the larger folds come last.

    Only ids are ordered, and only near the cuts: the first ``bucket_digits``
    hex digits of the hash split each class into ordered buckets, whose sizes
    tell which buckets hold a cut.  The documents at the cuts (at most ``k - 1``
    per class, broadcast) then place every document where it is read, so no
    text is shuffled.  Documents without a label are left out.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id")))
    ids = docs.select("label", "doc_id", h.alias("_h"), F.substring(h, 1, bucket_digits).alias("_b"))
    sizes = ids.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    upto = F.sum("_bn").over(Window.partitionBy("label").orderBy("_b"))
    total = F.sum("_bn").over(Window.partitionBy("label"))
    cut = F.explode(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.floor(j * F.col("_n") / k)))
    # Position of each cut in its bucket, from 1.
    cuts = (
        sizes.select("label", "_b", "_bn", upto.alias("_upto"), total.alias("_n")).withColumn("_cut", cut)
        .where("_cut > _upto - _bn AND _cut <= _upto").select("label", "_b", (F.expr("_cut - _upto + _bn")).alias("_r"))
    )
    near = ids.join(F.broadcast(cuts.select("label", "_b").distinct()), ["label", "_b"])
    ranked = near.withColumn("_r", F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "doc_id")))
    last = ranked.join(F.broadcast(cuts), ["label", "_b", "_r"]).groupBy("label").agg(
        F.collect_list(F.struct("_h", "doc_id")).alias("_cuts"))
    # A document lies before the cuts whose last document does not come before it.
    before = F.size(F.filter("_cuts", lambda c: c >= F.struct(h.alias("_h"), F.col("doc_id"))))
    fold = F.lit(k - 1) - F.when(F.col("_cuts").isNull(), 0).otherwise(before)
    placed = docs.where(F.col("label").isNotNull()).join(F.broadcast(last), "label", "left")
    return placed.withColumn("fold", fold.cast("int")).drop("_cuts")


def fold_splits(folds: DataFrame, k: int = 3) -> DataFrame:
    """``doc_id, iteration, label, role``: in iteration i fold i-1 is 'test', the others 'train'."""
    it = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("iteration")
    return folds.select("doc_id", "label", "fold", it).select(
        "doc_id", F.col("iteration").cast("int").alias("iteration"), "label",
        F.when(F.col("fold") == F.col("iteration") - 1, F.lit("test")).otherwise(F.lit("train")).alias("role"),
    )


def _by_iteration(values: dict, default: float) -> Column:
    expr = None
    for i, v in values.items():
        expr = (F.when(F.col("iteration") == i, F.lit(float(v))) if expr is None
                else expr.when(F.col("iteration") == i, F.lit(float(v))))
    return expr.otherwise(F.lit(default))


def iteration_models(folds: DataFrame, k: int = 3, tokenizer: str = "alpha"):
    """Train one smoothed model per cross-validation iteration from a single counting pass.

    Returns ``(occurrences, terms, denom, totals)``: the token rows of every
    document (with its fold), the term table ``iteration, term, n1, n0, lp1,
    lp0`` of every iteration's vocabulary, the denominators ``D_ic`` per class
    and iteration, and the per-iteration training totals.
    """
    occ = token_occurrences(folds, tokenizer, ("doc_id", "label", "fold"))
    fold_counts = occ.groupBy("fold", "label", "term").agg(F.count(F.lit(1)).alias("n"))
    train_iterations = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda i: i != F.col("fold") + 1)
    # Built once and checkpointed: the totals and the term weights both read this copy.
    train_counts = (
        fold_counts.select(F.explode(train_iterations).alias("iteration"), "label", "term", "n")
        .groupBy("iteration", "term")
        .agg(*[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in LABELS])
        .checkpoint()
    )
    totals = {
        r["iteration"]: r for r in train_counts.groupBy("iteration").agg(
            F.count(F.lit(1)).alias("v"), *[F.sum(f"n{c}").alias(f"t{c}") for c in LABELS]
        ).collect()
    }
    denom = {c: {i: int(totals[i][f"t{c}"]) + int(totals[i]["v"]) + 1 if i in totals else 1 for i in range(1, k + 1)}
             for c in LABELS}
    terms = train_counts.select(
        "iteration", "term", "n1", "n0",
        *[F.ln((F.col(f"n{c}") + 1) / _by_iteration(denom[c], 1.0)).alias(f"lp{c}") for c in LABELS],
    )
    return occ, terms, denom, totals


def cross_validated_predictions(folds: DataFrame, k: int = 3, tokenizer: str = "alpha") -> tuple[DataFrame, dict]:
    """Score every document in the iteration where it is held out, with no prior.

    Iteration i trains on all folds but i-1: vocabulary size ``V_i``, tokens
    ``N_ic`` and ``D_ic = N_ic + V_i + 1``; a held-out document scores
    ``sum ln((n_tc + 1) / D_ic)`` over all its tokens (unknown ones give
    ``ln(1 / D_ic)``); the strictly larger score predicts and a tie is null.

    Returns the predictions ``doc_id, label, iteration, score_pos, score_neg,
    prediction`` and the per-iteration training totals.
    """
    occ, terms, denom, totals = iteration_models(folds, k, tokenizer)
    test_occ = occ.select("doc_id", (F.col("fold") + 1).alias("iteration"), "term")
    joined = test_occ.join(terms, ["iteration", "term"], "left")
    unknown = {c: {i: -math.log(d) for i, d in denom[c].items()} for c in LABELS}
    contrib = joined.select(
        "doc_id", F.lit(None).cast("int").alias("label"), F.lit(None).cast("int").alias("iteration"),
        *[F.coalesce(F.col(f"lp{c}"), _by_iteration(unknown[c], 0.0)).alias(f"s{c}") for c in LABELS],
    )
    base = folds.select("doc_id", "label", (F.col("fold") + 1).alias("iteration"),
                        F.lit(0.0).alias("s1"), F.lit(0.0).alias("s0"))
    summed = base.unionByName(contrib).groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("iteration").alias("iteration"),
        F.sum("s1").alias("score_pos"), F.sum("s0").alias("score_neg"),
    )
    return predict_or_tie(summed, TIE_TOLERANCE), totals


def cv_report(folds: DataFrame, k: int = 3, tokenizer: str = "alpha") -> DataFrame:
    """One row per iteration: test, training and correct counts per class and ``accuracy_pct``.

    Ties (including empty documents) count as tested and wrong.  Accuracy is
    ``100 * correct / tested`` rounded half up to one place.
    """
    preds, _ = cross_validated_predictions(folds, k, tokenizer)
    correct = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    per_iter = preds.groupBy("iteration").agg(
        F.count_if(F.col("label") == 1).alias("n_pos_test"),
        F.count_if((F.col("label") == 1) & correct).alias("n_pos_correct"),
        F.count_if(F.col("label") == 0).alias("n_neg_test"),
        F.count_if((F.col("label") == 0) & correct).alias("n_neg_correct"),
    )
    iterations = folds.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("iteration"))
    out = iterations.join(per_iter, "iteration", "left").na.fill(0)
    # Every document is tested in exactly one iteration, so the class sizes are
    # the sums of the test counts over the k rows.
    everything = Window.partitionBy()
    out = out.withColumn("pos", F.sum("n_pos_test").over(everything)).withColumn(
        "neg", F.sum("n_neg_test").over(everything))
    tested = F.col("n_pos_test") + F.col("n_neg_test")
    right = F.col("n_pos_correct") + F.col("n_neg_correct")
    return out.select(
        "iteration",
        "n_pos_test", (F.col("pos") - F.col("n_pos_test")).alias("n_pos_train"), "n_pos_correct",
        "n_neg_test", (F.col("neg") - F.col("n_neg_test")).alias("n_neg_train"), "n_neg_correct",
        F.round(F.try_divide(100.0 * right, tested), 1).alias("accuracy_pct"),
    ).orderBy("iteration")


def cv_mean_accuracy(report: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the already rounded fold accuracies, rounded again to one place."""
    return report.agg(F.round(F.avg("accuracy_pct"), 1).alias("mean_accuracy_pct"))


def log_ratio_stability(folds: DataFrame, k: int = 3, tokenizer: str = "alpha") -> DataFrame:
    """Per term: how its class log-likelihood ratio varies across the k iterations.

    ``term, n_iterations, min_log_ratio, max_log_ratio, spread`` where the
    ratio is ``ln p(t, 1) - ln p(t, 0)`` of each iteration whose vocabulary
    holds the term, and ``spread = max - min``.  A term whose weight swings
    between folds is one the classifier should not rely on.
    """
    _, terms, _, _ = iteration_models(folds, k, tokenizer)
    ratio = F.col("lp1") - F.col("lp0")
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_iterations"),
        F.min(ratio).alias("min_log_ratio"),
        F.max(ratio).alias("max_log_ratio"),
    ).withColumn("spread", F.col("max_log_ratio") - F.col("min_log_ratio"))
