"""Predefined queries: each takes ``(spark, data_dir)`` and runs one job on that directory with default parameters.

Queries that write use their own scratch directory and never modify ``data_dir``. Companion ``<module>_sql`` modules
provide the DuckDB reference SQL that the tests compare results against.
"""
