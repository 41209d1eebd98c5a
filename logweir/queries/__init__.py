"""Predefined queries: each takes ``(spark, data_dir)`` and runs one job on a data directory.

Jobs write to a new directory under ``spark.checkpoint.dir`` and never modify the data directory.
The ``sql`` directory holds the DuckDB reference queries that tests use for expected results.
"""
