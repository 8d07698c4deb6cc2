"""Predefined jobs over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

A plan only wires sources, operators and sinks together. Any output files and tables are written to
scratch space under ``spark.checkpoint.dir``. The companion ``*_sql`` modules hold equivalent
DuckDB queries, which the tests use as reference results.
"""
