"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries write any output to a scratch directory that lasts for the lifetime of the application; the
underlying jobs accept permanent paths. `sql/` holds DuckDB reference SQL for queries with exact results.
"""
