"""Predefined queries that take ``(spark, data_dir)`` and read a directory of Parquet tables.

A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests compare their
results. Queries that persist outputs write to a new directory under ``spark.checkpoint.dir``.
"""
