"""Readers and writers: Parquet tables, CSV files, databases, summary files, models and logs."""
