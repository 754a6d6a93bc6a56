"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Where a job's result can be stated in SQL, a DuckDB query over the same
tables (registered as views under their table names) sits beside it as a
``*_SQL`` constant; the tests compare the job with it.
"""
