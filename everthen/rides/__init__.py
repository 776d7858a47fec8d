"""Feature repository and data jobs for a ride-hailing service.

Every job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
persist data write to a new directory under `spark.checkpoint.dir`. Where a job can be expressed in SQL,
it is paired with an equivalent DuckDB query, and the tests compare the two results.
"""
