"""Batch jobs.

A job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write data
also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds the DuckDB reference queries used to test the deterministic jobs.
"""
