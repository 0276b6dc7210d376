"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame of scalar columns. Queries that
run a job write its output to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
