"""Batch jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries for the matching
job module, which the tests compare the jobs against.
"""
