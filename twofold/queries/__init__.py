"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the input directory and returns a DataFrame. Queries that write
output also accept ``out_dir``, which defaults to a new directory in the cluster's shared storage.
Where a query can be expressed in plain SQL, ``<topic>_sql`` provides a DuckDB reference for tests.
"""
