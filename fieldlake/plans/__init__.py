"""Reports and analytics.

Each plan is a function from a mapping of table name to DataFrame to a
DataFrame, plus a ``run_*`` job that reads the tables of a folder and calls
it.  Where a plan's answer can be stated in plain SQL, the module also holds
that SQL as a constant; the test suite runs it on DuckDB over the same Parquet
files and compares results.
"""
