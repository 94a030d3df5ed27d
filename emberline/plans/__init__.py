"""Batch jobs and reports.

Each module defines jobs that take DataFrames or a `Lake`, along with `(spark, data_dir)` entry
points that run one job on a directory of Parquet tables and return its result.
"""
