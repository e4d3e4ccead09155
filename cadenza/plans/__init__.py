"""End-to-end jobs.

Each job takes ``(spark, data_dir)``, reads the named Parquet tables of ``data_dir``, runs the operators
with the job's parameters, writes whatever the job must leave behind below the session's shared folder,
and returns the result as a DataFrame (lazy unless the job had to write it). SQL beside a job states the
same result for DuckDB over the same tables and is used by the test-suite as an independent check.
"""
