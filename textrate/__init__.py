"""textrate: rating reports and Naive Bayes text classification as Spark jobs.

The package is organised by role:

* ``sources``   -- readers for the ratings, readers and catalog tables, their
  delimited dumps, and the two review corpora (line files and whole files).
* ``functions`` -- column expressions shared by every job: rating parsing,
  city extraction, stop lists and the three tokenisers.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: rating
  reports, bag-of-words features, Naive Bayes training and scoring,
  evaluation, cross-validation folds, ranking and sketches.
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)``, read the
  tables and return the result DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest, count and
  scoring jobs, restartable from their checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
