"""Built-in queries: functions that take a SparkSession and an input data directory and return a DataFrame.

Queries that wrap a job run it against an empty scratch warehouse and return the stored output.
Queries that can be expressed in SQL have an equivalent DuckDB `.sql` file in the same package; see `catalog`.
"""
