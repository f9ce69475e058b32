"""Text preparation, features and Naive Bayes classification over the review corpora.

The line corpus (``review_lines``) gives one document per classed line, with
``doc_id = file_path:line_no``, a split (train or test) and a class (pos 1,
neg 0).  The file corpus (``review_files``) gives one document per ``.txt``
file under ``pos/`` or ``neg/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textrate.functions import text as T
from textrate.operators import bayes as B
from textrate.operators import evaluation as E
from textrate.operators import features as FT
from textrate.operators import text as TX
from textrate.operators.ranking import top_k_per_group
from textrate.session import table_path
from textrate.sources.corpus import file_corpus, line_corpus, read_file_corpus_files, read_line_documents


def lines(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Line-corpus documents of both splits, or of ``split`` only."""
    splits = (split,) if split else ("train", "test")
    return line_corpus(spark.read.parquet(table_path(data_dir, "review_lines")), splits)


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-corpus documents: one per ``.txt`` file under ``pos/`` or ``neg/``."""
    return file_corpus(spark.read.parquet(table_path(data_dir, "review_files")))


def _split(docs: DataFrame, split: str) -> DataFrame:
    return docs.where(F.col("split") == split)


# ---------------------------------------------------------------- corpora and tokens

def load_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-corpus documents ``doc_id, split, label, text``."""
    return lines(spark, data_dir)


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-corpus documents ``doc_id, label, text``, empty files included."""
    return files(spark, data_dir)


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each line-corpus review, case and punctuation kept."""
    return TX.with_tokens(lines(spark, data_dir), "whitespace")


def tokenize_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens of each line-corpus review (punctuation deleted, extended stop words dropped)."""
    return TX.with_tokens(lines(spark, data_dir), "clean")


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased letter words of three or more letters of each file-corpus review, stop words removed."""
    return TX.with_tokens(files(spark, data_dir), "alpha")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each line-corpus review minus exact stop words."""
    return TX.whitespace_tokens_without_stop_words(lines(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, empty documents, tokens and distinct texts per corpus, split and class."""
    line_docs = lines(spark, data_dir).select(F.lit("lines").alias("corpus"), "split", "label", "text")
    file_docs = files(spark, data_dir).select(
        F.lit("files").alias("corpus"), F.lit("all").alias("split"), "label", "text")
    return TX.corpus_profile(line_docs.unionByName(file_docs), ("corpus", "split", "label"))


# ---------------------------------------------------------------- features

def _train_clean_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.token_occurrences(lines(spark, data_dir, "train"), "clean", ("doc_id", "label"))


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of clean words per line-corpus document."""
    return TX.document_terms(lines(spark, data_dir), "clean").select("doc_id", "term", "tf")


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean training tokens with their occurrences; its size is V."""
    return FT.training_vocabulary(_train_clean_occurrences(spark, data_dir))


def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..V-1 for the training vocabulary in byte order."""
    return FT.vocabulary_index(FT.training_vocabulary(_train_clean_occurrences(spark, data_dir)))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse count vectors of every line-corpus document over the vocabulary ids."""
    docs = lines(spark, data_dir)
    index = FT.vocabulary_index(FT.training_vocabulary(_train_clean_occurrences(spark, data_dir)))
    occ = TX.token_occurrences(docs, "clean", ("doc_id", "label"))
    return FT.count_vectors(occ, index, ("doc_id", "label"))


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts hashed into sparse vectors of 2^20 buckets."""
    return FT.hashed_term_frequencies(lines(spark, data_dir))


def _train_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.idf_from_docs(lines(spark, data_dir, "train"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each whitespace token, fitted on the training split."""
    return _train_idf(spark, data_dir)


def idf_by_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF fitted separately for each (split, class) group."""
    return FT.idf_from_docs(lines(spark, data_dir), by=("split", "label"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of each document's whitespace tokens seen in training."""
    docs = lines(spark, data_dir)
    return FT.tf_idf(TX.document_terms(docs, "whitespace"), _train_idf(spark, data_dir))


def labeled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative reviews of both corpora as one set, labelled 1 and 0."""
    reviews = lines(spark, data_dir).select("doc_id", "label", "text").unionByName(
        files(spark, data_dir).select("doc_id", "label", "text"))
    of = lambda label: reviews.where(F.col("label") == label).select("doc_id", "text")
    return TX.labeled_union(of(1), of(0)).select("doc_id", "label", "text")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vector of every labelled line-corpus review (terms in byte order and their weights) with its label."""
    table = spark.read.parquet(table_path(data_dir, "review_lines"))
    reviews = table.select(F.concat_ws(":", "file_path", "line_no").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The narrow sides (a row per word, a row per review) are hashed, so that the words of all reviews are never sorted to join them.
    idf = _train_idf(spark, data_dir).hint("shuffle_hash")
    weights = FT.tf_idf(TX.document_terms(reviews, "whitespace"), idf)
    # A vector is as long as the review has distinct terms.
    vectors = weights.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term", "tfidf"))).alias("v"))
    features = reviews.select("doc_id").hint("shuffle_hash").join(vectors, "doc_id", "left").withColumn(
        "v", F.coalesce("v", F.array().cast("array<struct<term:string,tfidf:double>>")))
    labelled = TX.attach_labels(features, lines(spark, data_dir).hint("shuffle_hash"), also=("split",))
    return labelled.select("doc_id", "split", "label", F.col("v.term").alias("terms"), F.col("v.tfidf").alias("weights"))


def tfidf_top_terms_per_doc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k heaviest TF-IDF terms of each test document."""
    counts = TX.document_terms(lines(spark, data_dir, "test"), "whitespace")
    return FT.top_tfidf_terms(FT.tf_idf(counts, _train_idf(spark, data_dir)), k)


# ---------------------------------------------------------------- hand-built model

def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each clean token per class of the training split."""
    return B.class_term_counts(_train_clean_occurrences(spark, data_dir))


def top_terms_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent clean training tokens of each class."""
    counts = B.class_term_counts(_train_clean_occurrences(spark, data_dir))
    ranked = top_k_per_group(counts, ["label"], [F.desc("n"), F.asc("term")], k)
    return ranked.select("label", "rank", "term", "n")


def _model(spark: SparkSession, data_dir: str, tokenizer: str = "clean") -> B.TrainedModel:
    return B.train(lines(spark, data_dir, "train"), tokenizer)


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per class, V and the smoothing denominator ``N_c + V + 1``."""
    model = _model(spark, data_dir)
    return B.class_table(spark, model.stats).select("label", "n_tokens", "vocab_size", "denom")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed share of training documents per class."""
    train = lines(spark, data_dir, "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    total = train.count()
    prior = F.col("n_docs") / F.lit(float(total))
    return counts.select("label", "n_docs", prior.alias("prior"), F.ln(prior).alias("log_prior"))


def nb_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed term probabilities for every class and vocabulary term."""
    return B.likelihoods_long(_model(spark, data_dir).terms)


def discriminative_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k vocabulary terms that most favour each class."""
    terms = _model(spark, data_dir).terms
    ratios = terms.select(
        "term",
        F.explode(F.array(
            F.struct(F.lit(1).alias("label"), (F.col("lp1") - F.col("lp0")).alias("log_ratio")),
            F.struct(F.lit(0).alias("label"), (F.col("lp0") - F.col("lp1")).alias("log_ratio")),
        )).alias("x"),
    ).select("x.label", "term", "x.log_ratio")
    ranked = top_k_per_group(ratios, ["label"], [F.desc("log_ratio"), F.asc("term")], k)
    return ranked.select("label", "rank", "term", "log_ratio")


def nb_prior_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split scores and predictions of the hand-built model with priors."""
    model = B.train(lines(spark, data_dir, "train"), "clean")
    return B.predict_with_prior(model, lines(spark, data_dir, "test"))


def nb_no_prior_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split scores and predictions of the no-prior model that counts unknown words."""
    model = B.train(lines(spark, data_dir, "train"), "alpha")
    return B.predict_without_prior(model, lines(spark, data_dir, "test"))


def test_token_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test document, class and token: count and log probability under the no-prior model."""
    model = B.train(lines(spark, data_dir, "train"), "alpha")
    return B.unknown_token_log_likelihoods(model, lines(spark, data_dir, "test"))


def count_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of add-one Naive Bayes on vocabulary count vectors."""
    model = B.train(lines(spark, data_dir, "train"), "clean")
    return B.predict_count_model(model, lines(spark, data_dir, "test"))


def tfidf_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of TF-IDF multinomial Naive Bayes."""
    preds = B.predict_tfidf_model(lines(spark, data_dir, "train"), lines(spark, data_dir, "test"))
    return preds.select("doc_id", "label", "prediction")


def tfidf_nb_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of TF-IDF multinomial Naive Bayes."""
    return E.accuracy(B.predict_tfidf_model(lines(spark, data_dir, "train"), lines(spark, data_dir, "test")))


def nb_prior_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the hand-built model with priors."""
    return E.accuracy(nb_prior_predictions(spark, data_dir))


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the model with priors on the test split."""
    return E.confusion_matrix(nb_prior_predictions(spark, data_dir))


def nb_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the model with priors."""
    return E.class_metrics(nb_prior_predictions(spark, data_dir))


def variant_predictions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Predictions of the three variants on the same test split; two of them share one training."""
    model, test = B.train(lines(spark, data_dir, "train"), "clean"), lines(spark, data_dir, "test")
    return {
        "prior": B.predict_with_prior(model, test),
        "no_prior": nb_no_prior_predictions(spark, data_dir),
        "counts": B.predict_count_model(model, test),
    }


def nb_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the three variants on the same test split."""
    out = None
    for name, preds in variant_predictions(spark, data_dir).items():
        row = E.accuracy(preds).select(F.lit(name).alias("model"), "n_test", "n_correct", "accuracy")
        out = row if out is None else out.unionByName(row)
    return out


def nb_top_errors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k test documents the model with priors gets wrong by the widest score margin.

    ``rank, doc_id, label, prediction, margin`` with ``margin = |score_pos - score_neg|``,
    ties by doc_id: the most confident mistakes, a starting point for error analysis.
    """
    preds = nb_prior_predictions(spark, data_dir)
    wrong = preds.where(F.col("prediction") != F.col("label")).select(
        "doc_id", "label", "prediction", F.abs(F.col("score_pos") - F.col("score_neg")).alias("margin"))
    # Margins equal up to float noise (identical texts) tie, and the tie goes to doc_id.
    order = [F.desc(F.round("margin", 9)), F.asc("doc_id")]
    top = wrong.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "doc_id", "label", "prediction", "margin")


def nb_error_terms(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each test document the model with priors gets wrong, the k terms that pulled it to the wrong class."""
    model = B.train(lines(spark, data_dir, "train"), "clean")
    test = lines(spark, data_dir, "test")
    return B.error_terms(model, test, B.predict_with_prior(model, test), k)


def score_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file corpus scored by the model with priors trained on the line corpus."""
    model = B.train(lines(spark, data_dir, "train"), "clean")
    return B.predict_with_prior(model, files(spark, data_dir))


# ---------------------------------------------------------------- cross-validation

CV_SEED = 42


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = CV_SEED) -> DataFrame:
    """Seeded stratified fold of every file-corpus document."""
    return E.stratified_folds(files(spark, data_dir), k, seed).select("doc_id", "label", "fold")


def cv_fold_splits(spark: SparkSession, data_dir: str, k: int = 3, seed: int = CV_SEED) -> DataFrame:
    """Train and test roles of every document in every cross-validation iteration."""
    return E.fold_splits(E.stratified_folds(files(spark, data_dir), k, seed), k)


def nb_cv_report(spark: SparkSession, data_dir: str, k: int = 3, seed: int = CV_SEED) -> DataFrame:
    """Per-iteration counts and accuracy of no-prior Naive Bayes under stratified k-fold cross-validation."""
    return E.cv_report(E.stratified_folds(files(spark, data_dir), k, seed), k)


def cv_log_ratio_stability(spark: SparkSession, data_dir: str, k: int = 3, seed: int = CV_SEED) -> DataFrame:
    """Per term, the spread of its class log-likelihood ratio across the cross-validation iterations."""
    return E.log_ratio_stability(E.stratified_folds(files(spark, data_dir), k, seed), k)


def nb_cv_mean_accuracy(spark: SparkSession, data_dir: str, k: int = 3, seed: int = CV_SEED) -> DataFrame:
    """Mean of the rounded per-iteration accuracies."""
    return E.cv_mean_accuracy(nb_cv_report(spark, data_dir, k, seed))


# ---------------------------------------------------------------- sketches

def approx_vocabulary_size(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct clean training tokens per class and overall, from mergeable HyperLogLog sketches.

    One sketch per class is built in a single pass; the overall estimate is the
    union of the two class sketches, so the tokens are never deduplicated.
    """
    occ = _train_clean_occurrences(spark, data_dir)
    per_class = occ.groupBy("label").agg(F.hll_sketch_agg("term", lg_config_k).alias("sketch"))
    scoped = per_class.select(
        F.when(F.col("label") == 1, F.lit("pos")).otherwise(F.lit("neg")).alias("scope"), "sketch")
    overall = per_class.agg(F.lit("all").alias("scope"), F.hll_union_agg("sketch").alias("sketch"))
    return scoped.unionByName(overall).select("scope", F.hll_sketch_estimate("sketch").alias("est_distinct"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent clean training tokens.

    Counts come from a partially aggregated group-by (exact, so within any
    error bound), and the top k from a per-task top-k merged once.
    """
    vocab = FT.training_vocabulary(_train_clean_occurrences(spark, data_dir))
    top = vocab.orderBy(F.desc("n"), F.asc("term")).limit(k)

    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("term"))).cast("int").alias("rank"),
        "term", F.col("n").alias("est_n"),
    )


# ---------------------------------------------------------------- workloads straight from files

def nb_prior_holdout_from_files(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Workload: hand-built model with priors, trained on ``corpus_root/reviews/train`` and
    evaluated on ``corpus_root/reviews/test``; ``corpus_root`` is any Hadoop file system URI."""
    docs = read_line_documents(spark, corpus_root)
    model = B.train(_split(docs, "train"), "clean")
    return E.accuracy(B.predict_with_prior(model, _split(docs, "test")))


def tfidf_nb_holdout_from_files(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Workload: TF-IDF features and multinomial Naive Bayes read from the line-corpus files."""
    docs = read_line_documents(spark, corpus_root)
    return E.accuracy(B.predict_tfidf_model(_split(docs, "train"), _split(docs, "test")))


def nb_cv_report_from_files(spark: SparkSession, corpus_root: str, seed: int = CV_SEED, k: int = 3) -> DataFrame:
    """Workload: no-prior Naive Bayes under stratified k-fold cross-validation of the
    file corpus read from ``corpus_root/{pos,neg}/*.txt``, each file whole."""
    folds = E.stratified_folds(read_file_corpus_files(spark, corpus_root), k, seed)
    return E.cv_report(folds, k)


def nb_cv_mean_from_files(spark: SparkSession, corpus_root: str, seed: int = CV_SEED, k: int = 3) -> DataFrame:
    """Mean cross-validated accuracy, reading the file corpus from files."""
    return E.cv_mean_accuracy(nb_cv_report_from_files(spark, corpus_root, seed, k))




# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# The statements restate the jobs over the raw ``review_lines`` and
# ``review_files`` tables, registered as views under their own names.

def _sql_words(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def alpha_words_sql(column: str) -> str:
    """The list of lower-cased letter words of a text column, without stop words."""
    return (
        f"list_transform(list_filter(regexp_extract_all(coalesce({column}, ''), '[a-zA-Z]+'), "
        f"lambda t: length(t) >= 3 AND NOT list_contains({_sql_words(T.BASE_STOP_WORDS)}, t)), lambda t: lower(t))"
    )


_CORPUS_VIEWS = r"""
WITH d AS (
    SELECT file_path || ':' || CAST(line_no AS VARCHAR) AS doc_id,
           regexp_extract(file_path, '^reviews/(train|test)/(pos|neg)/', 1) AS split,
           CASE regexp_extract(file_path, '^reviews/(train|test)/(pos|neg)/', 2) WHEN 'pos' THEN 1 ELSE 0 END AS label,
           coalesce(text, '') AS text
    FROM review_lines WHERE regexp_matches(file_path, '^reviews/(train|test)/(pos|neg)/')
),
f AS (
    SELECT file_path AS doc_id,
           CASE regexp_extract(file_path, '^(pos|neg)/', 1) WHEN 'pos' THEN 1 ELSE 0 END AS label,
           coalesce(content, '') AS text
    FROM review_files WHERE regexp_full_match(file_path, '(pos|neg)/[^/]+\.txt')
),
ws AS (SELECT doc_id, split, label, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS tokens FROM d),
cl AS (
    SELECT doc_id, split, label,
           list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[[:punct:]]', '', 'g')),
                       lambda t: t <> '' AND NOT list_contains(@EXTENDED@, t)) AS tokens
    FROM ws
),
al AS (
    SELECT doc_id, split, label,
           list_transform(list_filter(regexp_extract_all(text, '[a-zA-Z]+'),
                                      lambda t: length(t) >= 3 AND NOT list_contains(@BASE@, t)),
                          lambda t: lower(t)) AS tokens
    FROM d
),
cl_occ AS (SELECT doc_id, split, label, unnest(tokens) AS term FROM cl),
ws_occ AS (SELECT doc_id, split, label, unnest(tokens) AS term FROM ws),
al_occ AS (SELECT doc_id, split, label, unnest(tokens) AS term FROM al)
""".replace("@EXTENDED@", _sql_words(T.EXTENDED_STOP_WORDS)).replace("@BASE@", _sql_words(T.BASE_STOP_WORDS))

LOAD_REVIEW_LINES_SQL = _CORPUS_VIEWS + "SELECT doc_id, split, label, text FROM d"

LOAD_REVIEW_FILES_SQL = _CORPUS_VIEWS + "SELECT doc_id, label, text FROM f"

TOKENIZE_WHITESPACE_SQL = _CORPUS_VIEWS + "SELECT doc_id, tokens FROM ws"

TOKENIZE_CLEAN_SQL = _CORPUS_VIEWS + "SELECT doc_id, tokens FROM cl"

TOKENIZE_ALPHA_SQL = (_CORPUS_VIEWS + r"""
SELECT doc_id, list_transform(list_filter(regexp_extract_all(text, '[a-zA-Z]+'),
                                          lambda t: length(t) >= 3 AND NOT list_contains(@BASE@, t)),
                              lambda t: lower(t)) AS tokens
FROM f
""").replace("@BASE@", _sql_words(T.BASE_STOP_WORDS))

REMOVE_STOPWORDS_SQL = (_CORPUS_VIEWS + """
SELECT doc_id, list_filter(tokens, lambda t: NOT list_contains(@BASE@, t)) AS tokens FROM ws
""").replace("@BASE@", _sql_words(T.BASE_STOP_WORDS))

DOC_TERM_COUNTS_SQL = _CORPUS_VIEWS + "SELECT doc_id, term, count(*) AS tf FROM cl_occ GROUP BY doc_id, term"

TRAINING_VOCABULARY_SQL = _CORPUS_VIEWS + "SELECT term, count(*) AS n FROM cl_occ WHERE split = 'train' GROUP BY term"

VOCABULARY_INDEX_SQL = _CORPUS_VIEWS + """
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_id
FROM (SELECT DISTINCT term FROM cl_occ WHERE split = 'train')
"""

COUNT_VECTORS_SQL = _CORPUS_VIEWS + """
, v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_id
        FROM (SELECT DISTINCT term FROM cl_occ WHERE split = 'train'))
SELECT doc_id, label, term_id, count(*) AS tf FROM cl_occ JOIN v USING (term) GROUP BY doc_id, label, term_id
"""

CLASS_TERM_COUNTS_SQL = _CORPUS_VIEWS + """
SELECT label, term, count(*) AS n FROM cl_occ WHERE split = 'train' GROUP BY label, term
"""

TOP_TERMS_BY_CLASS_SQL = _CORPUS_VIEWS + """
SELECT label, rank, term, n FROM (
    SELECT label, term, n, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS INTEGER) AS rank
    FROM (SELECT label, term, count(*) AS n FROM cl_occ WHERE split = 'train' GROUP BY label, term))
WHERE rank <= 20
"""

_MODEL = """
, cnt AS (SELECT label, term, count(*) AS n FROM cl_occ WHERE split = 'train' GROUP BY label, term),
voc AS (SELECT DISTINCT term FROM cnt),
cls AS (
    SELECT l.label, coalesce(t.n_tokens, 0) AS n_tokens, (SELECT count(*) FROM voc) AS vocab_size,
           coalesce(t.n_tokens, 0) + (SELECT count(*) FROM voc) + 1 AS denom,
           l.n_docs, l.n_docs / (SELECT count(*) FROM d WHERE split = 'train') AS prior
    FROM (SELECT label, count(*) AS n_docs FROM d WHERE split = 'train' GROUP BY label) l
    LEFT JOIN (SELECT label, sum(n) AS n_tokens FROM cnt GROUP BY label) t USING (label)
),
lik AS (
    SELECT c.label, v.term, (coalesce(n.n, 0) + 1) / c.denom AS prob, ln((coalesce(n.n, 0) + 1) / c.denom) AS log_prob
    FROM voc v CROSS JOIN cls c LEFT JOIN cnt n ON n.label = c.label AND n.term = v.term
)
"""

CLASS_TOKEN_TOTALS_SQL = _CORPUS_VIEWS + _MODEL + """
SELECT label, CAST(n_tokens AS BIGINT) AS n_tokens, CAST(vocab_size AS BIGINT) AS vocab_size,
       CAST(denom AS BIGINT) AS denom FROM cls
"""

CLASS_PRIORS_SQL = _CORPUS_VIEWS + _MODEL + "SELECT label, n_docs, prior, ln(prior) AS log_prior FROM cls"

NB_LIKELIHOODS_SQL = _CORPUS_VIEWS + _MODEL + "SELECT label, term, prob, log_prob FROM lik"

DISCRIMINATIVE_TERMS_SQL = _CORPUS_VIEWS + _MODEL + """
, ratio AS (
    SELECT a.label, a.term, a.log_prob - b.log_prob AS log_ratio
    FROM lik a JOIN lik b ON a.term = b.term AND a.label <> b.label
)
SELECT label, rank, term, log_ratio FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY log_ratio DESC, term) AS INTEGER) AS rank FROM ratio)
WHERE rank <= 20
"""

NB_PRIOR_PREDICTIONS_SQL = _CORPUS_VIEWS + _MODEL + """
, sc AS (
    SELECT t.doc_id,
           sum(CASE WHEN l.label = 1 THEN l.log_prob END) AS s1,
           sum(CASE WHEN l.label = 0 THEN l.log_prob END) AS s0
    FROM cl_occ t JOIN lik l USING (term) WHERE t.split = 'test' GROUP BY t.doc_id
), scored AS (
    SELECT d.doc_id, d.label,
           ln((SELECT prior FROM cls WHERE label = 1)) + coalesce(sc.s1, 0) AS score_pos,
           ln((SELECT prior FROM cls WHERE label = 0)) + coalesce(sc.s0, 0) AS score_neg
    FROM d LEFT JOIN sc USING (doc_id) WHERE d.split = 'test'
)
SELECT doc_id, label, score_pos, score_neg, CASE WHEN score_pos > score_neg THEN 1 ELSE 0 END AS prediction
FROM scored
"""

NB_PRIOR_HOLDOUT_SQL = (
    "SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct, "
    "round(count(*) FILTER (WHERE prediction = label) / count(*), 4) AS accuracy FROM ("
    + NB_PRIOR_PREDICTIONS_SQL + ")"
)

NB_CONFUSION_MATRIX_SQL = """
SELECT a.label, b.prediction, count(p.doc_id) AS n
FROM (VALUES (0), (1)) a(label) CROSS JOIN (VALUES (0), (1)) b(prediction)
LEFT JOIN (""" + NB_PRIOR_PREDICTIONS_SQL + """) p ON p.label = a.label AND p.prediction = b.prediction
GROUP BY a.label, b.prediction
"""

_ALPHA_MODEL = """
, acnt AS (SELECT label, term, count(*) AS n FROM al_occ WHERE split = 'train' GROUP BY label, term),
acls AS (
    SELECT l.label, coalesce(t.n_tokens, 0) + (SELECT count(DISTINCT term) FROM acnt) + 1 AS denom
    FROM (VALUES (0), (1)) l(label)
    LEFT JOIN (SELECT label, sum(n) AS n_tokens FROM acnt GROUP BY label) t USING (label)
),
atf AS (SELECT doc_id, term, count(*) AS tf FROM al_occ WHERE split = 'test' GROUP BY doc_id, term),
alp AS (
    SELECT t.doc_id, c.label AS class_label, t.term, t.tf, ln((coalesce(n.n, 0) + 1) / c.denom) AS log_prob
    FROM atf t CROSS JOIN acls c LEFT JOIN acnt n ON n.label = c.label AND n.term = t.term
)
"""

TEST_TOKEN_LOG_LIKELIHOODS_SQL = _CORPUS_VIEWS + _ALPHA_MODEL + (
    "SELECT doc_id, class_label, term, tf, log_prob FROM alp")

NB_NO_PRIOR_PREDICTIONS_SQL = _CORPUS_VIEWS + _ALPHA_MODEL + """
, sc AS (
    SELECT doc_id, sum(CASE WHEN class_label = 1 THEN tf * log_prob END) AS s1,
           sum(CASE WHEN class_label = 0 THEN tf * log_prob END) AS s0
    FROM alp GROUP BY doc_id
), scored AS (
    SELECT d.doc_id, d.label, coalesce(sc.s1, 0) AS score_pos, coalesce(sc.s0, 0) AS score_neg
    FROM d LEFT JOIN sc USING (doc_id) WHERE d.split = 'test'
)
SELECT doc_id, label, score_pos, score_neg,
       CASE WHEN abs(score_pos - score_neg) <= 1e-9 * greatest(abs(score_pos), abs(score_neg)) THEN NULL
            WHEN score_pos > score_neg THEN 1 ELSE 0 END AS prediction
FROM scored
"""

COUNT_NB_PREDICTIONS_SQL = _CORPUS_VIEWS + _MODEL + """
, sc AS (
    SELECT t.doc_id,
           sum(CASE WHEN c.label = 1 THEN ln((coalesce(n.n, 0) + 1) / (c.n_tokens + c.vocab_size)) END) AS s1,
           sum(CASE WHEN c.label = 0 THEN ln((coalesce(n.n, 0) + 1) / (c.n_tokens + c.vocab_size)) END) AS s0
    FROM cl_occ t JOIN voc USING (term) CROSS JOIN cls c LEFT JOIN cnt n ON n.label = c.label AND n.term = t.term
    WHERE t.split = 'test' GROUP BY t.doc_id
), tot AS (SELECT sum(n_docs) AS d FROM cls), scored AS (
    SELECT d.doc_id, d.label,
           ln(((SELECT n_docs FROM cls WHERE label = 1) + 1) / ((SELECT d FROM tot) + 2))
               + coalesce(sc.s1, 0) AS score_pos,
           ln(((SELECT n_docs FROM cls WHERE label = 0) + 1) / ((SELECT d FROM tot) + 2))
               + coalesce(sc.s0, 0) AS score_neg
    FROM d LEFT JOIN sc USING (doc_id) WHERE d.split = 'test'
)
SELECT doc_id, label, score_pos, score_neg, CASE WHEN score_pos > score_neg THEN 1 ELSE 0 END AS prediction
FROM scored
"""

_IDF = """
, m AS (SELECT count(*) AS m FROM d WHERE split = 'train'),
idf AS (
    SELECT term, count(DISTINCT doc_id) AS df, ln(((SELECT m FROM m) + 1) / (count(DISTINCT doc_id) + 1)) AS idf
    FROM ws_occ WHERE split = 'train' GROUP BY term
)
"""

IDF_WEIGHTS_SQL = _CORPUS_VIEWS + _IDF + "SELECT term, df, idf FROM idf"

IDF_BY_CLASS_SPLIT_SQL = _CORPUS_VIEWS + """
, m AS (SELECT split, label, count(*) AS m FROM d GROUP BY split, label)
SELECT o.split, o.label, o.term, count(DISTINCT o.doc_id) AS df,
       ln((any_value(m.m) + 1) / (count(DISTINCT o.doc_id) + 1)) AS idf
FROM ws_occ o JOIN m USING (split, label) GROUP BY o.split, o.label, o.term
"""

TF_IDF_SQL = _CORPUS_VIEWS + _IDF + """
SELECT o.doc_id, o.term, count(*) AS tf, count(*) * any_value(idf.idf) AS tfidf
FROM ws_occ o JOIN idf USING (term) GROUP BY o.doc_id, o.term
"""

LABELED_UNION_SQL = _CORPUS_VIEWS + """
SELECT doc_id, label, text FROM d UNION ALL SELECT doc_id, label, text FROM f
"""

ATTACH_LABELS_SQL = _CORPUS_VIEWS + _IDF + """
, w AS (
    SELECT o.doc_id, o.term, count(*) * any_value(idf.idf) AS tfidf
    FROM ws_occ o JOIN idf USING (term) GROUP BY o.doc_id, o.term
), v AS (SELECT doc_id, list(term ORDER BY term) AS terms, list(tfidf ORDER BY term) AS weights FROM w GROUP BY doc_id)
SELECT d.doc_id, d.split, d.label, coalesce(v.terms, []) AS terms, coalesce(v.weights, []) AS weights
FROM d LEFT JOIN v USING (doc_id)
"""

TFIDF_TOP_TERMS_PER_DOC_SQL = _CORPUS_VIEWS + _IDF + """
, w AS (
    SELECT o.doc_id, o.term, count(*) * any_value(idf.idf) AS tfidf
    FROM ws_occ o JOIN idf USING (term) WHERE o.split = 'test' GROUP BY o.doc_id, o.term
)
SELECT doc_id, rank, term, tfidf FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank FROM w)
WHERE rank <= 5
"""

_TFIDF_MODEL = _IDF + """
, tcnt AS (
    SELECT term, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n1, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0
    FROM ws_occ WHERE split = 'train' GROUP BY term
),
s AS (SELECT sum(i.idf * t.n1) AS s1, sum(i.idf * t.n0) AS s0 FROM tcnt t JOIN idf i USING (term)),
pri AS (
    SELECT ln((count(*) FILTER (WHERE label = 1) + 1) / (count(*) + 2)) AS p1,
           ln((count(*) FILTER (WHERE label = 0) + 1) / (count(*) + 2)) AS p0
    FROM d WHERE split = 'train'
),
sc AS (
    SELECT o.doc_id,
           sum(coalesce(i.idf, ln((SELECT m FROM m) + 1))
               * ln((coalesce(i.idf * t.n1, 0) + 1) / ((SELECT s1 FROM s) + 1048576))) AS s1,
           sum(coalesce(i.idf, ln((SELECT m FROM m) + 1))
               * ln((coalesce(i.idf * t.n0, 0) + 1) / ((SELECT s0 FROM s) + 1048576))) AS s0
    FROM ws_occ o LEFT JOIN idf i USING (term) LEFT JOIN tcnt t USING (term)
    WHERE o.split = 'test' GROUP BY o.doc_id
),
tpred AS (
    SELECT d.doc_id, d.label,
           CASE WHEN (SELECT p1 FROM pri) + coalesce(sc.s1, 0) > (SELECT p0 FROM pri) + coalesce(sc.s0, 0)
                THEN 1 ELSE 0 END AS prediction
    FROM d LEFT JOIN sc USING (doc_id) WHERE d.split = 'test'
)
"""

TFIDF_NB_PREDICTIONS_SQL = _CORPUS_VIEWS + _TFIDF_MODEL + "SELECT doc_id, label, prediction FROM tpred"

TFIDF_NB_HOLDOUT_SQL = _CORPUS_VIEWS + _TFIDF_MODEL + """
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       round(count(*) FILTER (WHERE prediction = label) / count(*), 4) AS accuracy
FROM tpred
"""

CORPUS_PROFILE_SQL = _CORPUS_VIEWS + r"""
, allx AS (
    SELECT 'lines' AS corpus, split, label, text FROM d
    UNION ALL SELECT 'files', 'all', label, text FROM f
)
SELECT corpus, split, label, count(*) AS n_docs,
       count(*) FILTER (WHERE len(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) = 0) AS n_empty,
       CAST(sum(len(regexp_extract_all(text, '[^ \t\n\v\f\r]+'))) AS BIGINT) AS n_tokens,
       count(DISTINCT text) AS n_distinct_texts
FROM allx GROUP BY corpus, split, label
"""

NB_TOP_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(margin, 9) DESC, doc_id) AS INTEGER) AS rank,
       doc_id, label, prediction, margin
FROM (SELECT doc_id, label, prediction, abs(score_pos - score_neg) AS margin
      FROM (""" + NB_PRIOR_PREDICTIONS_SQL + """) WHERE prediction <> label)
ORDER BY round(margin, 9) DESC, doc_id LIMIT 20
"""

_FOLDS = """
, folds AS (
    SELECT doc_id, label,
           CAST((3 * row_number() OVER (PARTITION BY label ORDER BY md5('42:' || doc_id), doc_id) - 1)
                // count(*) OVER (PARTITION BY label) AS INTEGER) AS fold
    FROM f
)
"""

STRATIFIED_FOLDS_SQL = _CORPUS_VIEWS + _FOLDS + "SELECT doc_id, label, fold FROM folds"

CV_FOLD_SPLITS_SQL = _CORPUS_VIEWS + _FOLDS + """
SELECT doc_id, CAST(i.iteration AS INTEGER) AS iteration, label,
       CASE WHEN fold = i.iteration - 1 THEN 'test' ELSE 'train' END AS role
FROM folds CROSS JOIN (VALUES (1), (2), (3)) i(iteration)
"""

NB_CV_REPORT_SQL = (_CORPUS_VIEWS + _FOLDS + r"""
, fa AS (
    SELECT doc_id,
           list_transform(list_filter(regexp_extract_all(text, '[a-zA-Z]+'),
                                      lambda t: length(t) >= 3 AND NOT list_contains(@BASE@, t)),
                          lambda t: lower(t)) AS tokens
    FROM f
),
occ AS (SELECT fo.doc_id, fo.label, fo.fold, unnest(fa.tokens) AS term FROM fa JOIN folds fo USING (doc_id)),
it AS (SELECT * FROM (VALUES (1), (2), (3)) t(iteration)),
tc AS (SELECT it.iteration, o.label, o.term, count(*) AS n FROM occ o JOIN it ON o.fold <> it.iteration - 1
       GROUP BY it.iteration, o.label, o.term),
v AS (SELECT iteration, count(DISTINCT term) AS v FROM tc GROUP BY iteration),
nt AS (SELECT iteration, label, sum(n) AS n_tokens FROM tc GROUP BY iteration, label),
den AS (
    SELECT it.iteration, l.label, coalesce(nt.n_tokens, 0) + v.v + 1 AS denom
    FROM it CROSS JOIN (VALUES (0), (1)) l(label) JOIN v USING (iteration) LEFT JOIN nt USING (iteration, label)
),
sc AS (
    SELECT o.doc_id,
           sum(CASE WHEN d.label = 1 THEN ln((coalesce(tc.n, 0) + 1) / d.denom) END) AS s1,
           sum(CASE WHEN d.label = 0 THEN ln((coalesce(tc.n, 0) + 1) / d.denom) END) AS s0
    FROM occ o JOIN den d ON d.iteration = o.fold + 1
    LEFT JOIN tc ON tc.iteration = o.fold + 1 AND tc.label = d.label AND tc.term = o.term
    GROUP BY o.doc_id
),
pred AS (
    SELECT fo.fold + 1 AS iteration, fo.label,
           CASE WHEN abs(coalesce(s1, 0) - coalesce(s0, 0))
                     <= 1e-9 * greatest(abs(coalesce(s1, 0)), abs(coalesce(s0, 0))) THEN NULL
                WHEN coalesce(s1, 0) > coalesce(s0, 0) THEN 1 ELSE 0 END AS prediction
    FROM folds fo LEFT JOIN sc USING (doc_id)
),
report AS (
    SELECT CAST(iteration AS INTEGER) AS iteration,
           count(*) FILTER (WHERE label = 1) AS n_pos_test,
           (SELECT count(*) FROM folds WHERE label = 1) - count(*) FILTER (WHERE label = 1) AS n_pos_train,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n_pos_correct,
           count(*) FILTER (WHERE label = 0) AS n_neg_test,
           (SELECT count(*) FROM folds WHERE label = 0) - count(*) FILTER (WHERE label = 0) AS n_neg_train,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n_neg_correct,
           round(100.0 * count(*) FILTER (WHERE prediction = label) / count(*), 1) AS accuracy_pct
    FROM pred GROUP BY iteration
)
""").replace("@BASE@", _sql_words(T.BASE_STOP_WORDS)) + "SELECT * FROM report"

NB_CV_MEAN_ACCURACY_SQL = NB_CV_REPORT_SQL.replace(
    "SELECT * FROM report", "SELECT round(avg(accuracy_pct), 1) AS mean_accuracy_pct FROM report")

SCORE_REVIEW_FILES_SQL = (_CORPUS_VIEWS + _MODEL + r"""
, ftok AS (
    SELECT doc_id, unnest(list_filter(
               list_transform(regexp_extract_all(text, '[^ \t\n\v\f\r]+'),
                              lambda t: regexp_replace(t, '[[:punct:]]', '', 'g')),
               lambda t: t <> '' AND NOT list_contains(@EXTENDED@, t))) AS term
    FROM f
),
sc AS (
    SELECT t.doc_id,
           sum(CASE WHEN l.label = 1 THEN l.log_prob END) AS s1,
           sum(CASE WHEN l.label = 0 THEN l.log_prob END) AS s0
    FROM ftok t JOIN lik l USING (term) GROUP BY t.doc_id
), scored AS (
    SELECT f.doc_id, f.label,
           ln((SELECT prior FROM cls WHERE label = 1)) + coalesce(sc.s1, 0) AS score_pos,
           ln((SELECT prior FROM cls WHERE label = 0)) + coalesce(sc.s0, 0) AS score_neg
    FROM f LEFT JOIN sc USING (doc_id)
)
SELECT doc_id, label, score_pos, score_neg, CASE WHEN score_pos > score_neg THEN 1 ELSE 0 END AS prediction
FROM scored
""").replace("@EXTENDED@", _sql_words(T.EXTENDED_STOP_WORDS))

TOP_TRAINING_TERMS_SQL = _CORPUS_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n AS est_n
FROM (SELECT term, count(*) AS n FROM cl_occ WHERE split = 'train' GROUP BY term)
ORDER BY n DESC, term LIMIT 20
"""

NB_CLASS_METRICS_SQL = """
WITH p AS (""" + NB_PRIOR_PREDICTIONS_SQL + """),
c AS (
    SELECT l.label,
           count(*) FILTER (WHERE p.label = l.label AND p.prediction = l.label) AS tp,
           count(*) FILTER (WHERE p.label <> l.label AND p.prediction = l.label) AS fp,
           count(*) FILTER (WHERE p.label = l.label AND p.prediction <> l.label) AS fn
    FROM (VALUES (0), (1)) l(label) CROSS JOIN p GROUP BY l.label
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
    FROM c
)
SELECT label, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def _accuracy_sql(model: str, predictions_sql: str) -> str:
    return (f"SELECT '{model}' AS model, count(*) AS n_test, "
            "count(*) FILTER (WHERE prediction = label) AS n_correct, "
            "round(count(*) FILTER (WHERE prediction = label) / count(*), 4) AS accuracy "
            f"FROM ({predictions_sql})")


NB_VARIANT_COMPARISON_SQL = " UNION ALL ".join([
    _accuracy_sql("prior", NB_PRIOR_PREDICTIONS_SQL),
    _accuracy_sql("no_prior", NB_NO_PRIOR_PREDICTIONS_SQL),
    _accuracy_sql("counts", COUNT_NB_PREDICTIONS_SQL),
])

NB_ERROR_TERMS_SQL = _CORPUS_VIEWS + _MODEL + """
, lp AS (
    SELECT term, max(CASE WHEN label = 1 THEN log_prob END) AS lp1, max(CASE WHEN label = 0 THEN log_prob END) AS lp0
    FROM lik GROUP BY term
),
sc AS (
    SELECT t.doc_id, sum(lp.lp1) AS s1, sum(lp.lp0) AS s0
    FROM cl_occ t JOIN lp USING (term) WHERE t.split = 'test' GROUP BY t.doc_id
),
pred AS (
    SELECT d.doc_id, d.label,
           CASE WHEN ln((SELECT prior FROM cls WHERE label = 1)) + coalesce(sc.s1, 0)
                   > ln((SELECT prior FROM cls WHERE label = 0)) + coalesce(sc.s0, 0) THEN 1 ELSE 0 END AS prediction
    FROM d LEFT JOIN sc USING (doc_id) WHERE d.split = 'test'
),
tf AS (SELECT doc_id, term, count(*) AS tf FROM cl_occ WHERE split = 'test' GROUP BY doc_id, term),
w AS (
    SELECT p.doc_id, p.label, p.prediction, tf.term, tf.tf,
           tf.tf * CASE WHEN p.prediction = 1 THEN lp.lp1 - lp.lp0 ELSE lp.lp0 - lp.lp1 END AS weight
    FROM pred p JOIN tf USING (doc_id) JOIN lp USING (term) WHERE p.prediction <> p.label
)
SELECT doc_id, label, prediction, rank, term, tf, weight FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS INTEGER) AS rank FROM w)
WHERE rank <= 3
"""

CV_LOG_RATIO_STABILITY_SQL = NB_CV_REPORT_SQL.replace("SELECT * FROM report", """
, ratio AS (
    SELECT tc1.iteration, tc1.term,
           ln((coalesce(max(CASE WHEN tc1.label = 1 THEN tc1.n END), 0) + 1) / any_value(d1.denom))
         - ln((coalesce(max(CASE WHEN tc1.label = 0 THEN tc1.n END), 0) + 1) / any_value(d0.denom)) AS r
    FROM tc tc1
    JOIN den d1 ON d1.iteration = tc1.iteration AND d1.label = 1
    JOIN den d0 ON d0.iteration = tc1.iteration AND d0.label = 0
    GROUP BY tc1.iteration, tc1.term
)
SELECT term, count(*) AS n_iterations, min(r) AS min_log_ratio, max(r) AS max_log_ratio, max(r) - min(r) AS spread
FROM ratio GROUP BY term
""")
