"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables
(``{folder}/{table}.parquet``) and returns a DataFrame; defaults are the reports' usual parameters.

Beside a job, a ``*_SQL`` constant states the same result as plain SQL over the input tables
registered as views under their names; the test suite runs it on DuckDB and compares.
"""
