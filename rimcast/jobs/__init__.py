"""Batch jobs: each reads its inputs, applies ``plans`` and returns a DataFrame.

Every job takes a session and ``data_dir``, the input table directory. Jobs that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory has DuckDB reference queries for many jobs, and the tests compare the results.
"""
