"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

A job reads the raw tables stored as ``<base_dir>/<table>.parquet``, applies the
library's operators with its business parameters (analysis date, date floor,
run time) and returns the result. Jobs that maintain tables write them under
the session's shared checkpoint folder and return what they read back.
"""
