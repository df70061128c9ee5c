"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is either a directory of staged Parquet input tables or a loaded warehouse. It is
treated as read-only: a query that wraps a job runs it in a scratch warehouse under
``spark.checkpoint.dir`` and returns the job's persisted output.
"""
