"""Batch jobs and named queries: each query takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the trip tables as ``<name>.parquet``.
"""
