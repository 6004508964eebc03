"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that write tables use a new workspace under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, an equivalent DuckDB statement is defined next to it and the tests compare the two.
"""
