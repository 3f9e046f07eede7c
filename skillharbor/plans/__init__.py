"""Runnable jobs: each reads tables from ``source``, applies operators and returns a DataFrame.

Jobs that write output also accept a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
