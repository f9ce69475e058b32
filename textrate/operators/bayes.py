"""Two-class multinomial Naive Bayes as joins and sums over long tables.

A trained model is two parts:

* ``ClassStats``: a handful of numbers per class (documents, tokens, the
  smoothing denominator, the prior) plus the vocabulary size.  It is bounded by
  the number of classes, so it is computed once and inlined into the plans;
* a *term table* with one row per vocabulary term and the log weight of the
  term under each class.  It grows with the vocabulary and is only ever joined.

Scoring joins a document's token occurrences to the term table, sums the
weights per document, and adds a per-document base row so that documents with
no (known) token are scored too.  Classes are 1 (positive) and 0 (negative).

Three scoring rules are offered, matching three classic variants:

* ``prior``: ``ln prior_c + sum ln p(t, c)`` over in-vocabulary occurrences,
  ``p(t, c) = (n_tc + 1) / (N_c + V + 1)``; ties predict 0;
* ``no_prior``: ``sum ln p(t, c)`` over all occurrences, unknown terms
  weighing ``ln(1 / (N_c + V + 1))``; a tie predicts null;
* ``counts``: ``ln((d_c + 1) / (d + 2)) + sum ln((n_tc + 1) / (N_c + V))``
  over in-vocabulary occurrences (add-one smoothing on count vectors).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textrate.operators.features import document_frequencies
from textrate.operators.ranking import top_k_per_group
from textrate.operators.text import token_occurrences

LABELS = (1, 0)
TIE_TOLERANCE = 1e-9
MODEL_TOTALS = "label int, n_docs bigint, n_tokens bigint, vocab_size bigint, tokenizer string"


@dataclass(frozen=True)
class ClassStats:
    """Per-class totals of a training set: bounded by the number of classes."""

    n_docs: dict
    n_tokens: dict
    vocab_size: int

    @property
    def total_docs(self) -> int:
        return sum(self.n_docs.values())

    def denom(self, label: int) -> int:
        """Smoothing denominator ``N_c + V + 1``; the extra slot is for unknown words."""
        return self.n_tokens.get(label, 0) + self.vocab_size + 1

    def smoothed(self, label: int, smoothing: float) -> float:
        """The denominator if every term, and one unknown one, counts ``smoothing`` more."""
        return float(self.n_tokens.get(label, 0) + smoothing * (self.vocab_size + 1))

    def prior(self, label: int) -> float:
        if self.total_docs == 0:
            raise ValueError("the training data holds no documents")
        return self.n_docs.get(label, 0) / self.total_docs

    def log_prior(self, label: int) -> float:
        p = self.prior(label)
        return math.log(p) if p > 0 else float("-inf")

    def require_both_classes(self) -> None:
        missing = [c for c in LABELS if self.n_docs.get(c, 0) == 0]
        if missing:
            raise ValueError(f"training data holds no document of class {missing}; both classes are required")


def class_term_counts(train_occurrences: DataFrame, keys: tuple[str, ...] = ("label",)) -> DataFrame:
    """``keys..., term, n``: token occurrences of each term per class; zero counts are not stored."""
    return train_occurrences.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def class_stats(train_docs: DataFrame, counts: DataFrame) -> ClassStats:
    """Documents and tokens per class and the vocabulary size, from the term counts.

    ``counts`` should be materialised (checkpointed) by the caller when it is
    also used to build the term table, so the corpus is tokenised once.
    """
    docs = {r["label"]: r["n"] for r in train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    row = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in LABELS],
        F.count_distinct("term").alias("v"),
    ).first()
    return ClassStats(
        n_docs={c: int(docs.get(c, 0)) for c in LABELS},
        n_tokens={c: int(row[f"n{c}"]) for c in LABELS},
        vocab_size=int(row["v"]),
    )


def class_table(spark: SparkSession, stats: ClassStats) -> DataFrame:
    """The class totals as a two-row DataFrame: label, n_docs, prior, log_prior, n_tokens, vocab_size, denom."""
    rows = [
        (c, stats.n_docs[c], stats.prior(c), stats.log_prior(c), stats.n_tokens[c], stats.vocab_size, stats.denom(c))
        for c in sorted(LABELS)
    ]
    schema = ("label int, n_docs bigint, prior double, log_prior double, n_tokens bigint, vocab_size bigint, "
              "denom bigint")
    return spark.createDataFrame(rows, schema)


def _pivot_counts(counts: DataFrame) -> DataFrame:
    """One row per vocabulary term: ``term, n1, n0``."""
    return counts.groupBy("term").agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in LABELS]
    )


def likelihood_terms(counts: DataFrame, stats: ClassStats, smoothing: float = 1) -> DataFrame:
    """Term table of the smoothed model: ``term, n1, n0, p1, p0, lp1, lp0`` with
    ``p = (n + smoothing) / D_c`` and ``lp = ln p``."""
    t = _pivot_counts(counts)
    probs = t.select(
        "term", "n1", "n0",
        *[((F.col(f"n{c}") + smoothing) / F.lit(stats.smoothed(c, smoothing))).alias(f"p{c}") for c in LABELS],
    )
    return probs.select("*", *[F.ln(F.col(f"p{c}")).alias(f"lp{c}") for c in LABELS])


def likelihoods_long(terms: DataFrame) -> DataFrame:
    """``label, term, prob, log_prob`` for every class and vocabulary term."""
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"p{c}").alias("p"), F.col(f"lp{c}").alias("lp")) for c in LABELS
    ])).alias("x")
    return terms.select("term", per_class).select(
        F.col("x.label").alias("label"), "term", F.col("x.p").alias("prob"), F.col("x.lp").alias("log_prob"))


def count_model_terms(counts: DataFrame, stats: ClassStats) -> DataFrame:
    """Term table of the count-vector model: ``lp = ln((n + 1) / (N_c + V))``."""
    t = _pivot_counts(counts)
    return t.select(
        "term",
        *[F.ln((F.col(f"n{c}") + 1) / F.lit(float(stats.n_tokens[c] + stats.vocab_size))).alias(f"lp{c}")
          for c in LABELS],
    )


def score_documents(docs: DataFrame, occurrences: DataFrame, terms: DataFrame,
                    base: dict, unknown: dict | None = None) -> DataFrame:
    """``doc_id, label, score_pos, score_neg`` for every document of ``docs``.

    Each occurrence adds the term's ``lp1``/``lp0``; with ``unknown`` given,
    occurrences of terms missing from ``terms`` add those weights instead of
    being ignored.  ``base`` is added once per document (the log prior, or 0).
    """
    how = "inner" if unknown is None else "left"
    joined = occurrences.join(terms.select("term", "lp1", "lp0"), "term", how)

    def weight(c: int) -> Column:
        lp = F.col(f"lp{c}")
        return lp if unknown is None else F.coalesce(lp, F.lit(float(unknown[c])))

    contrib = joined.select("doc_id", F.lit(None).cast("int").alias("label"),
                            weight(1).alias("s1"), weight(0).alias("s0"))
    rows = docs.select("doc_id", "label", F.lit(0.0).alias("s1"), F.lit(0.0).alias("s0")).unionByName(contrib)
    summed = rows.groupBy("doc_id").agg(F.max("label").alias("label"), F.sum("s1").alias("s1"), F.sum("s0").alias("s0"))
    return summed.select(
        "doc_id", "label",
        (F.col("s1") + F.lit(float(base[1]))).alias("score_pos"),
        (F.col("s0") + F.lit(float(base[0]))).alias("score_neg"),
    )


def predict_strict(scored: DataFrame) -> DataFrame:
    """Predict 1 when the positive score is strictly larger, else 0."""
    return scored.withColumn("prediction", (F.col("score_pos") > F.col("score_neg")).cast("int"))


def predict_or_tie(scored: DataFrame, tolerance: float = TIE_TOLERANCE) -> DataFrame:
    """Predict the strictly larger score; null when the scores tie within a relative tolerance."""
    p, n = F.col("score_pos"), F.col("score_neg")
    scale = F.greatest(F.abs(p), F.abs(n))
    tie = F.abs(p - n) <= F.lit(tolerance) * scale
    return scored.withColumn(
        "prediction", F.when(tie, F.lit(None).cast("int")).when(p > n, F.lit(1)).otherwise(F.lit(0))
    )


@dataclass
class TrainedModel:
    """A trained hand-built model: totals and the term table of log probabilities."""

    stats: ClassStats
    counts: DataFrame
    terms: DataFrame
    tokenizer: str


def train(train_docs: DataFrame, tokenizer: str = "clean", smoothing: float = 1) -> TrainedModel:
    """Fit the smoothed model on labelled documents ``doc_id, label, text``.

    The per-class term counts are checkpointed once; the vocabulary size,
    token totals and the term table are all derived from that copy.
    """
    occ = token_occurrences(train_docs, tokenizer, ("doc_id", "label"))
    counts = class_term_counts(occ).checkpoint()
    stats = class_stats(train_docs, counts)
    return TrainedModel(stats, counts, likelihood_terms(counts, stats, smoothing), tokenizer)


def save_model(model: TrainedModel, path: str) -> None:
    """Write a trained model (smoothing 1) to the new folder ``path``; an existing folder is an error."""
    spark = model.terms.sparkSession
    s = model.stats
    model.counts.write.parquet(f"{path}/counts")
    totals = [(c, s.n_docs[c], s.n_tokens[c], s.vocab_size, model.tokenizer) for c in LABELS]
    # Written last: a model without its totals was cut short and does not load.
    spark.createDataFrame(totals, MODEL_TOTALS).coalesce(1).write.parquet(f"{path}/totals")


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """The model that ``save_model`` wrote to ``path``; it scores exactly as the saved one."""
    totals = spark.read.schema(MODEL_TOTALS).parquet(f"{path}/totals").collect()
    stats = ClassStats({r.label: r.n_docs for r in totals}, {r.label: r.n_tokens for r in totals}, totals[0].vocab_size)
    counts = spark.read.parquet(f"{path}/counts")
    return TrainedModel(stats, counts, likelihood_terms(counts, stats), totals[0].tokenizer)


def predict_with_prior(model: TrainedModel, docs: DataFrame) -> DataFrame:
    """Score with priors over in-vocabulary occurrences; ties predict 0 and empty documents follow the prior."""
    occ = token_occurrences(docs, model.tokenizer, ("doc_id",))
    base = {c: model.stats.log_prior(c) for c in LABELS}
    return predict_strict(score_documents(docs, occ, model.terms, base))


def predict_without_prior(model: TrainedModel, docs: DataFrame) -> DataFrame:
    """Score without priors over all occurrences; unknown terms weigh ``ln(1 / D_c)``; ties are null."""
    occ = token_occurrences(docs, model.tokenizer, ("doc_id",))
    unknown = {c: -math.log(model.stats.denom(c)) for c in LABELS}
    return predict_or_tie(score_documents(docs, occ, model.terms, {1: 0.0, 0: 0.0}, unknown))


def unknown_token_log_likelihoods(model: TrainedModel, docs: DataFrame) -> DataFrame:
    """``doc_id, class_label, term, tf, log_prob`` per document, class and distinct token, unknown tokens included."""
    occ = token_occurrences(docs, model.tokenizer, ("doc_id",))
    tf = occ.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    joined = tf.join(model.terms.select("term", "lp1", "lp0"), "term", "left")
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("class_label"),
                 F.coalesce(F.col(f"lp{c}"), F.lit(-math.log(model.stats.denom(c)))).alias("log_prob"))
        for c in LABELS
    ])).alias("x")
    return joined.select("doc_id", "term", "tf", per_class).select(
        "doc_id", F.col("x.class_label").alias("class_label"), "term", "tf", F.col("x.log_prob").alias("log_prob")
    )


def predict_count_model(model: TrainedModel, docs: DataFrame) -> DataFrame:
    """Add-one multinomial Naive Bayes on vocabulary count vectors, from the term counts of ``model``.

    ``score_c = ln((d_c + 1) / (d + 2)) + sum ln((n_tc + 1) / (N_c + V))`` over
    in-vocabulary occurrences; ties predict 0.  Both classes must be present.
    """
    stats = model.stats
    stats.require_both_classes()
    base = {c: math.log((stats.n_docs[c] + 1) / (stats.total_docs + 2)) for c in LABELS}
    occ = token_occurrences(docs, model.tokenizer, ("doc_id",))
    return predict_strict(score_documents(docs, occ, count_model_terms(model.counts, stats), base))


def train_tfidf_model(train_docs: DataFrame, num_features: int = 1 << 20):
    """Fit multinomial Naive Bayes (smoothing 1) on whitespace-token TF-IDF features.

    Features are ``tf * idf`` with ``idf = ln((m + 1) / (df + 1))`` fitted on the
    training documents.  The model spreads smoothing over ``num_features``
    feature slots: ``w(t, c) = ln((S_tc + 1) / (S_c + num_features))`` where
    ``S_tc = idf(t) * n_tc`` is the summed feature of t over class c.  Terms are
    kept as strings, so there are no hash collisions.

    Returns ``(terms, unknown, base)``: the term table whose ``lp`` columns are
    the per-occurrence contributions ``idf(t) * w(t, c)``, the contribution of
    a term never seen in training (``df = 0``), and the log priors
    ``ln((d_c + 1) / (d + 2))``.
    """
    occ = token_occurrences(train_docs, "whitespace", ("label",))
    per_class = occ.groupBy("term").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in LABELS])
    # Both sides are keyed by term, so the join needs no further shuffle.
    term_stats = document_frequencies(train_docs).join(per_class, "term").checkpoint()
    docs = {r["label"]: r["n"] for r in train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = {c: int(docs.get(c, 0)) for c in LABELS}
    ClassStats(n_docs, {}, 0).require_both_classes()
    m = sum(n_docs.values())
    idf = F.ln(F.lit(float(m + 1)) / (F.col("df") + 1))
    sums = term_stats.agg(*[F.sum(idf * F.col(f"n{c}")).alias(f"s{c}") for c in LABELS]).first()
    s_total = {c: float(sums[f"s{c}"] or 0.0) for c in LABELS}
    terms = term_stats.select(
        "term",
        *[(idf * F.ln((idf * F.col(f"n{c}") + 1) / F.lit(s_total[c] + num_features))).alias(f"lp{c}") for c in LABELS],
    )
    unknown_idf = math.log(m + 1)
    unknown = {c: unknown_idf * math.log(1.0 / (s_total[c] + num_features)) for c in LABELS}
    base = {c: math.log((n_docs[c] + 1) / (m + 2)) for c in LABELS}
    return terms, unknown, base


def predict_tfidf_model(train_docs: DataFrame, docs: DataFrame, num_features: int = 1 << 20) -> DataFrame:
    """``doc_id, label, score_pos, score_neg, prediction`` for ``docs`` under the TF-IDF model; ties predict 0."""
    terms, unknown, base = train_tfidf_model(train_docs, num_features)
    occ = token_occurrences(docs, "whitespace", ("doc_id",))
    return predict_strict(score_documents(docs, occ, terms, base, unknown))


def predict_tfidf_hashed(train_docs: DataFrame, docs: DataFrame, num_features: int = 1 << 20) -> DataFrame:
    """The same model through ``pyspark.ml``: HashingTF, IDF and NaiveBayes in one pipeline.

    Terms are hashed into ``num_features`` buckets, so colliding terms share a
    weight.  The fitted IDF and class weights hold ``num_features`` values per
    class, independent of the corpus size.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF

    from textrate.functions.text import whitespace_tokens

    def prepared(d: DataFrame) -> DataFrame:
        label = F.col("label").cast("double").alias("label")
        return d.select("doc_id", label, whitespace_tokens("text").alias("tokens"))

    counts = {r["label"] for r in train_docs.select("label").distinct().collect()}
    ClassStats({c: int(c in counts) for c in LABELS}, {}, 0).require_both_classes()
    pipeline = Pipeline(stages=[
        HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="features", labelCol="label"),
    ])
    fitted = pipeline.fit(prepared(train_docs))
    return fitted.transform(prepared(docs)).select(
        "doc_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def error_terms(model: TrainedModel, docs: DataFrame, predictions: DataFrame, k: int = 3) -> DataFrame:
    """For each misclassified document, the k terms that pushed it furthest towards the wrong class.

    ``doc_id, label, prediction, rank, term, tf, weight`` with ``weight = tf *
    (ln p(t, predicted) - ln p(t, true))`` over in-vocabulary terms, ranked by
    weight descending then term.  Only the misclassified documents' tokens
    are joined to the term table.
    """
    wrong = predictions.where(F.col("prediction") != F.col("label")).select("doc_id", "label", "prediction")
    occ = token_occurrences(docs, model.tokenizer, ("doc_id",)).join(wrong.select("doc_id"), "doc_id", "left_semi")
    tf = occ.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    joined = tf.join(model.terms.select("term", "lp1", "lp0"), "term").join(wrong, "doc_id")
    towards_wrong = F.when(F.col("prediction") == 1, F.col("lp1") - F.col("lp0")).otherwise(F.col("lp0") - F.col("lp1"))
    weighted = joined.withColumn("weight", F.col("tf") * towards_wrong)
    ranked = top_k_per_group(weighted, ["doc_id"], [F.desc("weight"), F.asc("term")], k)
    return ranked.select("doc_id", "label", "prediction", "rank", "term", "tf", "weight")
