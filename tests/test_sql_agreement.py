"""Every job that has reference SQL returns exactly the rows of that SQL.

The SQL runs in DuckDB over the same Parquet tables; both sides are compared
as multisets, with doubles rounded to 6 places.
"""

import pytest

from textrate.plans import corpus, ratings

from .helpers import assert_same_rows, duckdb_rows, rows_of

PAIRS = {
    "load_book_ratings": (ratings.load_book_ratings, ratings.LOAD_BOOK_RATINGS_SQL),
    "quarantine_bad_ratings": (ratings.quarantine_bad_ratings, ratings.QUARANTINE_BAD_RATINGS_SQL),
    "load_readers": (ratings.load_readers, ratings.LOAD_READERS_SQL),
    "load_book_catalog": (ratings.load_book_catalog, ratings.LOAD_BOOK_CATALOG_SQL),
    "explicit_ratings": (ratings.explicit_ratings, ratings.EXPLICIT_RATINGS_SQL),
    "reader_city": (ratings.reader_city, ratings.READER_CITY_SQL),
    "ratings_with_city": (ratings.ratings_with_city, ratings.RATINGS_WITH_CITY_SQL),
    "ratings_with_author": (ratings.ratings_with_author, ratings.RATINGS_WITH_AUTHOR_SQL),
    "rating_kind_counts": (ratings.rating_kind_counts, ratings.RATING_KIND_COUNTS_SQL),
    "rating_histogram": (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    "avg_rating_by_city": (ratings.avg_rating_by_city, ratings.AVG_RATING_BY_CITY_SQL),
    "rating_count_by_city": (ratings.rating_count_by_city, ratings.RATING_COUNT_BY_CITY_SQL),
    "rating_count_by_author": (ratings.rating_count_by_author, ratings.RATING_COUNT_BY_AUTHOR_SQL),
    "rating_count_by_user": (ratings.rating_count_by_user, ratings.RATING_COUNT_BY_USER_SQL),
    "top_city": (ratings.top_city, ratings.TOP_CITY_SQL),
    "top_cities": (ratings.top_cities, ratings.TOP_CITIES_SQL),
    "city_rating_summary": (ratings.city_rating_summary, ratings.CITY_RATING_SUMMARY_SQL),
    "author_rating_summary": (ratings.author_rating_summary, ratings.AUTHOR_RATING_SUMMARY_SQL),
    "user_activity_profile": (ratings.user_activity_profile, ratings.USER_ACTIVITY_PROFILE_SQL),
    "book_rating_stats": (ratings.book_rating_stats, ratings.BOOK_RATING_STATS_SQL),
    "city_author_counts": (ratings.city_author_counts, ratings.CITY_AUTHOR_COUNTS_SQL),
    "unmatched_rating_keys": (ratings.unmatched_rating_keys, ratings.UNMATCHED_RATING_KEYS_SQL),
    "repeated_rating_pairs": (ratings.repeated_rating_pairs, ratings.REPEATED_RATING_PAIRS_SQL),
    "top_authors": (ratings.top_authors, ratings.TOP_AUTHORS_SQL),
    "approx_median_rating_by_city": (ratings.approx_median_rating_by_city, ratings.LOWER_MEDIAN_RATING_BY_CITY_SQL),
    "ratings_reports": (ratings.ratings_reports, ratings.RATINGS_REPORTS_SQL),
    "monthly_rating_counts": (ratings.monthly_rating_counts, ratings.MONTHLY_RATING_COUNTS_SQL),
    "monthly_author_trend": (ratings.monthly_author_trend, ratings.MONTHLY_AUTHOR_TREND_SQL),
    "city_rating_drift": (ratings.city_rating_drift, ratings.CITY_RATING_DRIFT_SQL),
    "nb_top_errors": (corpus.nb_top_errors, corpus.NB_TOP_ERRORS_SQL),
    "nb_error_terms": (corpus.nb_error_terms, corpus.NB_ERROR_TERMS_SQL),
    "cv_log_ratio_stability": (corpus.cv_log_ratio_stability, corpus.CV_LOG_RATIO_STABILITY_SQL),
    "stratified_folds": (corpus.stratified_folds, corpus.STRATIFIED_FOLDS_SQL),
    "cv_fold_splits": (corpus.cv_fold_splits, corpus.CV_FOLD_SPLITS_SQL),
    "nb_cv_report": (corpus.nb_cv_report, corpus.NB_CV_REPORT_SQL),
    "nb_cv_mean_accuracy": (corpus.nb_cv_mean_accuracy, corpus.NB_CV_MEAN_ACCURACY_SQL),
    "score_review_files": (corpus.score_review_files, corpus.SCORE_REVIEW_FILES_SQL),
    "approx_top_terms": (corpus.approx_top_terms, corpus.TOP_TRAINING_TERMS_SQL),
    "nb_class_metrics": (corpus.nb_class_metrics, corpus.NB_CLASS_METRICS_SQL),
    "nb_variant_comparison": (corpus.nb_variant_comparison, corpus.NB_VARIANT_COMPARISON_SQL),
    "load_review_lines": (corpus.load_review_lines, corpus.LOAD_REVIEW_LINES_SQL),
    "load_review_files": (corpus.load_review_files, corpus.LOAD_REVIEW_FILES_SQL),
    "tokenize_whitespace": (corpus.tokenize_whitespace, corpus.TOKENIZE_WHITESPACE_SQL),
    "tokenize_clean": (corpus.tokenize_clean, corpus.TOKENIZE_CLEAN_SQL),
    "tokenize_alpha": (corpus.tokenize_alpha, corpus.TOKENIZE_ALPHA_SQL),
    "remove_stopwords": (corpus.remove_stopwords, corpus.REMOVE_STOPWORDS_SQL),
    "corpus_profile": (corpus.corpus_profile, corpus.CORPUS_PROFILE_SQL),
    "doc_term_counts": (corpus.doc_term_counts, corpus.DOC_TERM_COUNTS_SQL),
    "training_vocabulary": (corpus.training_vocabulary, corpus.TRAINING_VOCABULARY_SQL),
    "vocabulary_index": (corpus.vocabulary_index, corpus.VOCABULARY_INDEX_SQL),
    "count_vectors": (corpus.count_vectors, corpus.COUNT_VECTORS_SQL),
    "class_term_counts": (corpus.class_term_counts, corpus.CLASS_TERM_COUNTS_SQL),
    "top_terms_by_class": (corpus.top_terms_by_class, corpus.TOP_TERMS_BY_CLASS_SQL),
    "class_token_totals": (corpus.class_token_totals, corpus.CLASS_TOKEN_TOTALS_SQL),
    "class_priors": (corpus.class_priors, corpus.CLASS_PRIORS_SQL),
    "nb_likelihoods": (corpus.nb_likelihoods, corpus.NB_LIKELIHOODS_SQL),
    "discriminative_terms": (corpus.discriminative_terms, corpus.DISCRIMINATIVE_TERMS_SQL),
    "nb_prior_predictions": (corpus.nb_prior_predictions, corpus.NB_PRIOR_PREDICTIONS_SQL),
    "nb_prior_holdout": (corpus.nb_prior_holdout, corpus.NB_PRIOR_HOLDOUT_SQL),
    "nb_confusion_matrix": (corpus.nb_confusion_matrix, corpus.NB_CONFUSION_MATRIX_SQL),
    "test_token_log_likelihoods": (corpus.test_token_log_likelihoods, corpus.TEST_TOKEN_LOG_LIKELIHOODS_SQL),
    "nb_no_prior_predictions": (corpus.nb_no_prior_predictions, corpus.NB_NO_PRIOR_PREDICTIONS_SQL),
    "count_nb_predictions": (corpus.count_nb_predictions, corpus.COUNT_NB_PREDICTIONS_SQL),
    "idf_weights": (corpus.idf_weights, corpus.IDF_WEIGHTS_SQL),
    "idf_by_class_split": (corpus.idf_by_class_split, corpus.IDF_BY_CLASS_SPLIT_SQL),
    "labeled_union": (corpus.labeled_union, corpus.LABELED_UNION_SQL),
    "attach_labels": (corpus.attach_labels, corpus.ATTACH_LABELS_SQL),
    "reader_retention": (ratings.reader_retention, ratings.READER_RETENTION_SQL),
    "tf_idf": (corpus.tf_idf, corpus.TF_IDF_SQL),
    "tfidf_top_terms_per_doc": (corpus.tfidf_top_terms_per_doc, corpus.TFIDF_TOP_TERMS_PER_DOC_SQL),
    "tfidf_nb_predictions": (corpus.tfidf_nb_predictions, corpus.TFIDF_NB_PREDICTIONS_SQL),
    "tfidf_nb_holdout": (corpus.tfidf_nb_holdout, corpus.TFIDF_NB_HOLDOUT_SQL),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    job, sql = PAIRS[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duckdb_rows(data_dir, sql), f"{name}@{dataset}")
