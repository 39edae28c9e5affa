"""Whole jobs over a data folder of stored tables, one function per job.

Each job takes a SparkSession and the folder holding ``<table>.parquet`` files and returns a
DataFrame. Jobs that write tables, files or models do so in a fresh folder below the cluster's
shared checkpoint folder and return what they read back. Reference SQL (DuckDB dialect, over
the tables as views) sits beside the jobs whose result SQL can state.
"""
