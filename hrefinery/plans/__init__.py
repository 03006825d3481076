"""Predefined queries: each takes a SparkSession and a directory of crawl tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and never modify their input.
To keep the output, call the underlying job with your own paths.

Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
