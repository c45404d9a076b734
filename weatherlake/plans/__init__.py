"""Reports and end-to-end jobs.

Every report has a DataFrame-level function taking its input tables and a
``(spark, folder)`` function that reads those tables from a folder of Parquet
files.  Where DuckDB can state the answer, a SQL constant beside the report
gives it over views named like the tables.
"""
