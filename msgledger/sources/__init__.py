"""Readers and writers: Parquet tables, the training CSV dialect, upload bodies."""
