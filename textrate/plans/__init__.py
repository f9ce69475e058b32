"""End-to-end jobs.  Each query function takes ``(spark, data_dir)``, where
``data_dir`` holds the Parquet tables, and returns the result DataFrame."""
