"""Predefined queries and jobs over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take an ``output_dir``, which defaults
to a new directory in the shared scratch space.

A ``<NAME>_SQL`` constant holds the equivalent reference query in plain DuckDB SQL. It is written independently of the
Spark code, and the tests compare the two results.
"""
