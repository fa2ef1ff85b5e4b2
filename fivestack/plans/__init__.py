"""Predefined queries on a dataset directory, each mapping ``(spark, dataset)`` to a DataFrame.

Queries that run a job write under the shared checkpoint directory and return the job's output.
To keep a job's files, run it from ``fivestack.jobs`` or the command line with your own output path.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
