"""Predefined jobs. Each takes a SparkSession and a data directory (see ``Snapshot``) and returns a DataFrame.

Jobs that write output use a new warehouse under ``spark.checkpoint.dir``; the data directory is never
modified. Each module has a matching ``*_sql`` module with DuckDB reference queries used by the tests.
"""
